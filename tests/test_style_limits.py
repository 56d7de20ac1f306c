"""Plans with a maximum per style: margins, the closest plan, and dead ends."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from packwise.operators.style_limits import allocate_with_style_limits, allowed_markets

MARKETS = ["A", "B", "C"]
SCORES = "division string, sku string, market string, row_ord long, style string, score double"


def plan(spark, scores, budget, limit):
    """scores: (division, style, market, score) of one SKU each; budget in packs."""
    rows = [(d, f"{s}-{i}", m, i, s, v) for i, (d, s, m, v) in enumerate(scores)]
    budget = spark.createDataFrame([(d, m, 12 * p) for (d, m), p in budget.items()], "division string, market string, units long")
    out = allocate_with_style_limits(spark.createDataFrame(rows, SCORES), budget, MARKETS, 12 * limit)
    return {r.row_ord: r for r in out.collect()}


def closest(weights, packs, limit, rounds=20_000):
    """The plan by plain alternating scaling, for one weight per style and market."""
    market = np.ones(len(packs))
    for _ in range(rounds):
        style = np.minimum(1, limit / (weights @ market))
        market = packs / (style @ weights)
    style = np.minimum(1, limit / (weights @ market))
    return weights * market * style[:, None]


@pytest.fixture(scope="module")
def season(spark):
    pick = random.Random(4)
    scores, budget, grids = [], {}, {}
    for d, (styles, limit_use) in enumerate([(30, 0.5), (40, 0.9), (8, 0.99), (25, 1.0)]):
        grid = np.array([[pick.choice([1, 3, 7.5, 10]) for _ in MARKETS] for _ in range(styles)])
        total = int(styles * 6 * limit_use)
        packs = np.array([total // 2, total // 3, total - total // 2 - total // 3])
        grids[f"D{d}"] = (len(scores), grid, packs)
        scores += [(f"D{d}", f"S{s}", m, float(grid[s, k])) for s in range(styles) for k, m in enumerate(MARKETS)]
        budget |= {(f"D{d}", m): int(p) for m, p in zip(MARKETS, packs, strict=True)}
    return grids, plan(spark, scores, budget, 6)


def test_budgets_are_spent_and_limits_kept(season):
    grids, found = season
    for start, grid, packs in grids.values():
        rows = [found[start + i] for i in range(grid.size)]
        units = np.array([r.units for r in rows]).reshape(grid.shape)
        quota = np.array([r.quota for r in rows]).reshape(grid.shape)
        assert all(r.fits for r in rows)
        assert (units % 12 == 0).all() and (units >= 0).all()
        assert (units.sum(axis=0) == 12 * packs).all()
        assert (units.sum(axis=1) <= 72).all()
        assert np.abs(units - 12 * quota).max() <= 12 + 1e-6


def test_quotas_are_those_of_alternating_scaling(season):
    grids, found = season
    for start, grid, packs in grids.values():
        quota = np.array([found[start + i].quota for i in range(grid.size)]).reshape(grid.shape)
        assert np.allclose(quota, closest(grid, packs, 6), rtol=1e-6)


def test_dead_ends_and_divisions_without_budget(spark):
    scores = [
        ("full", "x", "A", 5.0), ("full", "y", "A", 5.0), ("full", "y", "B", 9.0), ("full", "z", "B", 1.0), ("full", "z", "C", None),
        ("over", "x", "A", 5.0), ("over", None, "A", 0.0), ("over", "x", "B", 1.0),
        ("none", "x", "A", 5.0),
        ("plain", "x", "A", 3.0), ("plain", "x", "A", 1.0), ("plain", None, "B", 2.0),
    ]
    # In "full" market A needs all that x and y may give, so B is left to z.
    budget = {("full", "A"): 8, ("full", "B"): 3, ("full", "C"): 9, ("over", "A"): 3, ("over", "B"): 2, ("plain", "A"): 3}
    found = plan(spark, scores, budget, 4)
    got = [(r.fits, None if r.quota is None else round(r.quota, 6), r.units) for _, r in sorted(found.items())]
    assert got == [
        (True, 4, 48), (True, 4, 48), (True, 0, 0), (True, 3, 36), (True, 0, 0),
        (False, None, None), (False, None, None), (False, None, None),
        (True, 0, 0),
        (True, 2.25, 24), (True, 0.75, 12), (True, 0, 0),
    ]


def test_sets_of_markets_that_ask_for_too_much():
    assert allowed_markets({0b01: 1, 0b11: 1}, [3, 1], 2) == {0b01: 0b01, 0b11: 0b11}
    assert allowed_markets({0b01: 1, 0b11: 1}, [4, 0], 2) == {0b01: 0b01, 0b11: 0b01}
    assert allowed_markets({0b01: 1, 0b11: 1}, [4, 1], 2) is None
    assert allowed_markets({}, [0, 0], 2) == {}


def test_no_skus(spark):
    empty = spark.createDataFrame([], SCORES)
    budget = spark.createDataFrame([("d", "A", 12)], "division string, market string, units long")
    assert allocate_with_style_limits(empty, budget, MARKETS).agg(F.count("*")).first()[0] == 0
