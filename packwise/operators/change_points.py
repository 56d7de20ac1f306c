"""Months in which a series of monthly sales moves to another level."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# What one more level costs, in units of the series' month-to-month noise.
PENALTY = 3.0
# Costs that differ by less than this share of the whole are equal.
_EQUAL = 1e-9


def level_shifts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where to cut a series so that its runs are closest to their means.

    The cost is the sum of squared differences from the means, plus ``penalty`` *
    noise * ln(length) for each cut.  The noise is half the mean squared
    difference between neighbours.  Equal costs go to fewer cuts, then earlier ones.
    """
    n = len(values)
    spread = values - values.mean() if n else values
    if n < 2 or not np.abs(np.diff(values)).max() > 0:
        return []
    spread = spread / np.abs(spread).max()
    cut = penalty * np.mean(np.diff(spread) ** 2) / 2 * log(n)
    sums, squares = np.append(0, np.cumsum(spread)), np.append(0, np.cumsum(spread**2))
    equal = _EQUAL * squares[-1]
    # For the first k months: the lowest cost, and the cuts that give it.
    best: list[tuple[float, list[int]]] = [(-cut, [])]
    for k in range(1, n + 1):
        starts = np.arange(k)
        costs = squares[k] - squares[:k] - (sums[k] - sums[:k]) ** 2 / (k - starts)
        costs = np.maximum(costs, 0) + cut + np.array([cost for cost, _ in best])
        lowest = costs.min()
        ways = [best[i][1] + [i] * (i > 0) for i in np.flatnonzero(costs <= lowest + equal).tolist()]
        best.append((lowest, min(ways, key=lambda cuts: (len(cuts), cuts))))
    return best[n][1]


def sales_change_points(trends: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The level shifts of every division and country in ``trends`` (division,
    country, year_month, sales; months without sales as 0).

    year_month is the first month at the new level; level_before and level_after are
    the mean monthly sales of the runs it parts.  A group is one series, as
    long as the sales history has months.
    """

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year_month")
        values = series["sales"].to_numpy(float)
        cuts = level_shifts(values, penalty)
        levels = [run.mean() for run in np.split(values, cuts)]
        return pd.DataFrame(
            {
                "division": series["division"].iloc[0],
                "country": series["country"].iloc[0],
                "year_month": series["year_month"].to_numpy()[cuts],
                "level_before": levels[:-1],
                "level_after": levels[1:],
            }
        )

    return (
        trends.select("division", "country", "year_month", "sales")
        .groupBy("division", "country")
        .applyInPandas(shifts, "division string, country string, year_month string, level_before double, level_after double")
    )
