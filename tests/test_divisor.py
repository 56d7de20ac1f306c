"""Apportionment by divisor: packs handed out one by one, and rising budgets."""

import random

import pytest
from pyspark.sql import functions as F

from packwise.operators.apportion import apportion, divisor_classes


def one_by_one(weights, packs):
    has = [0] * len(weights)
    for _ in range(packs if any(weights) else 0):
        best = 0
        for i, w in enumerate(weights):
            # w / (2 * has + 1) against the best so far, without rounding
            if w * (2 * has[best] + 1) > weights[best] * (2 * has[i] + 1):
                best = i
        has[best] += 1
    return has


def shared_out(spark, groups, range_bits):
    rows = [(g, i, w) for g, (_, weights) in enumerate(groups) for i, w in enumerate(weights)]
    packs = spark.createDataFrame([(g, p) for g, (p, _) in enumerate(groups)], "g int, packs long")
    rows = spark.createDataFrame(rows, "g int, row_ord long, wt long")
    out = apportion(rows, packs, ["g"], pack=1, method=divisor_classes, range_bits=range_bits)
    got = out.groupBy("g").agg(F.sort_array(F.collect_list(F.struct("row_ord", "units"))).alias("u")).collect()
    by_group = {r.g: [u.units for u in r.u] for r in got}
    return [by_group.get(g, []) for g in range(len(groups))]


@pytest.mark.parametrize("range_bits", [1, 16])
def test_equal_to_handing_out_one_by_one(spark, range_bits):
    pick = random.Random(range_bits)
    groups = [(7, [0, 0]), (0, [3, 4]), (5, [9]), (1, [2, 2, 2]), (4, [1, 3, 1, 3, 9]), (9, [10_000_000, 1, 1, 1])]
    for _ in range(60):
        weights = pick.choice([range(4), range(0, 10_000_001, 500_000), range(1, 10**7)])
        groups.append((pick.randint(0, 60), pick.choices(weights, k=pick.randint(1, 25))))
    assert shared_out(spark, groups, range_bits) == [one_by_one(w, p) for p, w in groups]


def test_a_larger_budget_takes_nothing_away(spark):
    weights = [6_000_000, 6_000_000, 2_000_000, 0, 333_333, 9_999_999, 2_000_000]
    steps = shared_out(spark, [(p, weights) for p in range(80)], 16)
    assert [sum(s) for s in steps] == list(range(80))
    for before, after in zip(steps, steps[1:], strict=False):
        assert all(a <= b for a, b in zip(before, after, strict=True))
