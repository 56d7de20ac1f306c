"""Level shifts, compared with trying every way to cut a series."""

import random
from itertools import combinations
from math import log

import numpy as np

from packwise.operators.change_points import level_shifts, sales_change_points


def every_way(values):
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in zip(values, values[1:], strict=False)) / (n - 1) / 2 if n > 1 else 0

    def cost(cuts):
        runs = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n], strict=True)]
        return sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + 3 * noise * log(n) * len(cuts)

    ways = [list(c) for size in range(n) for c in combinations(range(1, n), size)]
    return min(ways, key=lambda c: (round(cost(c), 6), len(c), c))


def test_equal_to_every_way_to_cut():
    pick = random.Random(6)
    series = [[5.0], [3.0, 3.0], [0.0] * 9, [1.0, 9.0], [0.0, 0.0, 8.0, 8.0], [4.0, 4.0, 0.0, 4.0, 4.0]]
    for _ in range(80):
        levels = [pick.choice([0, 10, 50]) for _ in range(3)]
        series.append([float(levels[i // 4] + pick.randint(0, 6)) for i in range(pick.randint(2, 11))])
    for values in series:
        expected = every_way(values)
        assert level_shifts(np.array(values)) == expected
        assert level_shifts(np.array(values) * 1e7) == expected


def test_planted_shift(spark):
    months = [f"{2021 + i // 12}-{i % 12 + 1:02}" for i in range(36)]
    rows = [("A", "GT", m, 100.0 + i % 3 + 400 * (i >= 20)) for i, m in enumerate(months)]
    rows += [("A", "ES", m, 7.0) for m in months] + [("B", "GT", months[0], 1.0)]
    random.Random(1).shuffle(rows)
    trends = spark.createDataFrame(rows, "division string, country string, year_month string, sales double")
    (shift,) = sales_change_points(trends).collect()
    assert tuple(shift)[:3] == ("A", "GT", "2022-09")
    assert abs(shift.level_before - 101) < 0.1 and abs(shift.level_after - 501) < 0.1
    assert sales_change_points(trends.limit(0)).count() == 0
