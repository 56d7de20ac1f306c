"""Misspelt keys against all pairs, and shared styles against exact sets."""

import random
import re
from itertools import combinations

from packwise.operators import misspelt_keys as misspelt
from packwise.operators.market_overlap import market_overlap, style_summaries
from packwise.operators.misspelt_keys import misspelt_keys


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def loose(text):
    return re.sub(r"\s+", " ", text).strip().lower()


def test_misspelt_keys_equal_all_pairs(spark):
    pick = random.Random(8)
    targets = {"A", "ATHLETIC M", "Athletic  F", "NIÑOS K", "x" * 40 + "end", "ab", ""}
    targets |= {f"{pick.randint(1000, 1999)}-{pick.randint(10, 19)}" for _ in range(60)}
    keys = {"NINOS  k", "B", "", "abcd", "athletic m", "ATHLETICM F", "x" * 38 + "END", "zzzzzzzz"}
    for target in sorted(targets):
        text = list(target)
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(text))
            text[at : at + pick.randint(0, 1)] = pick.choice(["", "1", "ñ", "-"])
        keys.add("".join(text))
    expected = set()
    for i, key in enumerate(sorted(keys)):
        near = {t: distance(loose(key), loose(t)) for t in targets}
        least = min(near.values())
        expected |= {("k", key, t, d, i) for t, d in near.items() if d == least and 0 < least <= 2}
    uses = spark.createDataFrame([(k, i) for i, k in enumerate(sorted(keys))], "key_text string, uses long")
    got = misspelt_keys("k", uses, spark.createDataFrame([(t,) for t in targets], "target string"))
    assert set(map(tuple, got.collect())) == expected


def test_keys_one_error_off_are_not_looked_up_within_two(spark, monkeypatch):
    looked_up, filed = {}, misspelt._filed

    def noted(texts, name, errors):
        if name == "loose_key":
            looked_up[errors] = {row[0] for row in texts.select(name).collect()}
        return filed(texts, name, errors)

    monkeypatch.setattr(misspelt, "_filed", noted)
    uses = spark.createDataFrame([("100-1", 3), ("109-x", 4), (" 100-1", 5), (None, 6)], "key_text string, uses long")
    targets = spark.createDataFrame([("100-2",), ("100-2",), ("100-X",), ("199-1",), (None,)], "target string")
    got = sorted(map(tuple, misspelt_keys("k", uses, targets).collect()))
    pairs = [("100-1", "100-2", 3), ("100-1", "100-X", 3), (" 100-1", "100-2", 5), (" 100-1", "100-X", 5), ("109-x", "100-X", 4)]
    assert got == sorted(("k", key, target, 1, n) for key, target, n in pairs)
    assert looked_up == {1: {"100-1", "109-x", None}, 2: {None}}


def test_market_sets_equal_exact_counts(spark):
    pick = random.Random(2)
    rows = [(pick.choice("AB"), pick.choice(["X", "Y", "Z"]), pick.choice([None, *map(str, range(40))]), pick.choice([0, 12])) for _ in range(150)]
    plan = spark.createDataFrame(rows, "division string, market string, style string, units long")
    bought = {m: {s or "nan" for _, market, s, u in rows if market == m and u} for m in ["X", "Y", "Z", "none"]}
    expected = {}
    for size in (2, 3, 4):
        for chosen in combinations(bought, size):
            sets = [bought[m] for m in chosen]
            expected["+".join(chosen)] = (len(set.intersection(*sets)), len(set.union(*sets)))
    for summaries, wanted in ((style_summaries(plan), expected), (style_summaries(plan.limit(0)), dict.fromkeys(expected, (0, 0)))):
        got = {r.markets: (r.common_styles, r.any_styles) for r in market_overlap(summaries, list(bought)).collect()}
        assert got == wanted
