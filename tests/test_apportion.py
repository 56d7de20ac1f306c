"""Largest-remainder apportionment: worked examples, properties, and
ties spread over many ranges of order keys."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.functions.numeric import round_up_to_pack
from packwise.functions.scores import score_weight_micros
from packwise.operators.apportion import apportion, apportion_breakdown

ROW_SCHEMA = T.StructType(
    [
        T.StructField("g", T.StringType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def as_rows(groups):
    return [(g, i, None if s is None else float(s)) for g, (_, scores) in groups.items() for i, s in enumerate(scores)]


def run(spark, groups, **kw):
    """groups: {name: (raw_budget, [scores])} -> {name: [units in row order]}"""
    rows = as_rows(groups)
    budgets = [(g, float(budget)) for g, (budget, _) in groups.items()]
    df = spark.createDataFrame(rows, ROW_SCHEMA).withColumn("wt", score_weight_micros("score"))
    b = spark.createDataFrame(budgets, "g string, raw double")
    packs = b.select("g", (round_up_to_pack("raw") / 12).cast("long").alias("packs"))
    out = apportion(df, packs, ["g"], **kw).orderBy("g", "row_ord").collect()
    res = {}
    for r in out:
        res.setdefault(r.g, []).append(r.units)
    return res


def test_worked_examples(spark):
    cases = {
        "remainders": (100, [5, 3, 2]),
        "null_zero": (48, [10, None, 0, 5]),
        "exact": (96, [7.5, 2.5]),
        "few_packs": (1, [9, 8, 7]),
        "zero_budget": (0, [4, 6]),
        "ungraded": (120, [None, None]),
        "all_zero": (120, [0, 0]),
        "tie": (48, [1, 1, 1]),
        "alabama_before": (120, [6, 6, 2]),
        "alabama_after": (132, [6, 6, 2]),
    }
    got = run(spark, cases)
    assert got == {
        "remainders": [48, 36, 24],
        "null_zero": [36, 0, 0, 12],
        "exact": [72, 24],
        "few_packs": [12, 0, 0],
        "zero_budget": [0, 0],
        "ungraded": [0, 0],
        "all_zero": [0, 0],
        "tie": [24, 12, 12],
        "alabama_before": [48, 48, 24],
        "alabama_after": [60, 60, 12],
    }


def brute_force(budget, scores, pack=12):
    packs = -(-int(budget) // pack) if budget else 0
    wts = [round((s or 0) * 10**6) for s in scores]
    total = sum(wts)
    if total == 0:
        return [0] * len(scores)
    base = [w * packs // total for w in wts]
    rem = [w * packs % total for w in wts]
    spare = packs - sum(base)
    order = sorted(range(len(scores)), key=lambda i: (-rem[i], i))
    extra = {i for i in order[:spare]}
    return [pack * (base[i] + (1 if i in extra else 0)) for i in range(len(scores))]


def random_groups(seed, n_groups=12):
    rnd = random.Random(seed)
    groups = {}
    for gi in range(n_groups):
        n = rnd.randint(1, 40)
        scores = [rnd.choice([None, 0, 0.5, 1, 2.5, 5, 5, 5, 7.5, 10, 12]) for _ in range(n)]
        groups[f"g{gi}"] = (rnd.choice([0, 12, 100, 250, 1000, 5000]), scores)
    return groups


def test_matches_brute_force_and_laws(spark):
    groups = random_groups(7)
    got = run(spark, groups)
    for g, (budget, scores) in groups.items():
        expect = brute_force(budget, scores)
        assert got[g] == expect, g
        units = got[g]
        assert all(u % 12 == 0 and u >= 0 for u in units)
        if any((s or 0) > 0 for s in scores):
            assert sum(units) == -(-budget // 12) * 12
        for s, u in zip(scores, units):
            if not s:
                assert u == 0


def test_width_of_key_ranges_changes_nothing(spark):
    # Ranges of 1 and 4 keys spread every tie over many ranges.
    groups = random_groups(11)
    plain = run(spark, groups)
    assert plain == {g: brute_force(*group) for g, group in groups.items()}
    assert plain == run(spark, groups, range_bits=0) == run(spark, groups, range_bits=2)


def test_breakdown_ranks_and_units(spark):
    groups = random_groups(3, n_groups=6)
    rows = as_rows(groups)
    df = spark.createDataFrame(rows, ROW_SCHEMA).withColumn("wt", score_weight_micros("score"))
    packs = spark.createDataFrame([(g, -(-b // 12)) for g, (b, _) in groups.items()], "g string, packs long")
    plain = {(r.g, r.row_ord): r.units for r in apportion(df, packs, ["g"]).collect()}
    for bits in (16, 2):
        bd = apportion_breakdown(df, packs, ["g"], range_bits=bits).collect()
        assert {(r.g, r.row_ord): r.units for r in bd} == plain
        by_group = {}
        for r in bd:
            by_group.setdefault(r.g, []).append(r)
        for g, rs in by_group.items():
            ranks = [r.rank for r in rs]
            if rs[0].total_weight > 0:
                assert sorted(ranks) == list(range(1, len(rs) + 1))
            else:
                assert all(x is None for x in ranks)


def test_repartitioning_changes_nothing(spark):
    groups = random_groups(5)
    rows = as_rows(groups)
    df = spark.createDataFrame(rows, ROW_SCHEMA).withColumn("wt", score_weight_micros("score"))
    packs = spark.createDataFrame([(g, -(-b // 12)) for g, (b, _) in groups.items()], "g string, packs long")
    a = {(r.g, r.row_ord): r.units for r in apportion(df, packs, ["g"]).collect()}
    b = {(r.g, r.row_ord): r.units for r in apportion(df.repartition(7, F.rand(1)), packs, ["g"]).collect()}
    assert a == b
