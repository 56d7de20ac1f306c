"""The purchase suggestion: split each (division, market) budget across the
division's SKUs in proportion to score, in whole packs.

One plan covers all divisions and markets; there is no loop over groups on the
driver.  Only the small table of weight classes is computed ahead.  A single division is a filter, which
Catalyst pushes below the apportionment because division is a group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packwise.functions.numeric import DEFAULT_PACK
from packwise.functions.scores import score_weight_micros
from packwise.operators.apportion import apportion, apportion_breakdown, divisor_classes, weight_classes

GROUP = ["division", "market"]
PLAN_COLUMNS = ["division", "sku", "market", "row_ord", "score", "units"]


def budget_packs(budget_long: DataFrame, pack: int = DEFAULT_PACK) -> DataFrame:
    """(division, market, packs): whole packs in each rounded budget cell."""
    return budget_long.select(*GROUP, F.floor(F.col("units") / F.lit(pack)).cast("long").alias("packs"))


def weighted_rows(scores_long: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Plan rows with their integer weight ``wt`` (score to 6 decimals x 10^6)."""
    return scores_long.select(
        "division", "sku", "market", "row_ord", "score", *carry, score_weight_micros("score").alias("wt")
    )


def allocate(
    scores_long: DataFrame,
    budget_long: DataFrame,
    pack: int = DEFAULT_PACK,
    division: str | Column | None = None,
    carry: tuple[str, ...] = (),
    by_divisor: bool = False,
) -> DataFrame:
    """Units for every SKU and market, optionally for one division only.

    ``scores_long`` has one row per SKU and market (division, sku, market,
    row_ord, score); ``budget_long`` one row per division and market with
    ``units`` already rounded up to whole packs.  A group whose weights sum
    to 0, or whose division has no budget row, gets 0 everywhere.  Columns
    named in ``carry`` are kept after those of the plan.  With ``by_divisor``, a larger budget
    never lowers the units of any SKU, but a SKU may lie more than a pack
    from its exact share.
    """
    rows = weighted_rows(scores_long, carry)
    budget = budget_long
    if division is not None:
        d = F.lit(division) if isinstance(division, str) else division
        rows = rows.where(F.col("division") == d)
        budget = budget.where(F.col("division") == d)
    method = divisor_classes if by_divisor else weight_classes
    out = apportion(rows, budget_packs(budget, pack), GROUP, order_col="row_ord", pack=pack, method=method)
    return out.select(*PLAN_COLUMNS, *carry)


def allocation_breakdown(scores_long: DataFrame, budget_long: DataFrame, pack: int = DEFAULT_PACK) -> DataFrame:
    """How each SKU's units arise: weight, total weight, packs, quota, floor,
    remainder rank, spare pack and units."""
    rows = weighted_rows(scores_long)
    out = apportion_breakdown(rows, budget_packs(budget_long, pack), GROUP, order_col="row_ord", pack=pack)
    micro = F.lit(1000000.0)
    return out.select(
        "division",
        "sku",
        "market",
        (F.col("wt").cast("double") / micro).alias("weight"),
        (F.col("total_weight").cast("double") / micro).alias("total_weight"),
        F.col("packs").cast("long").alias("packs"),
        "quota",
        F.col("base").cast("long").alias("base"),
        "rank",
        "extra",
        "units",
    )


def unbudgeted_groups(scores_long: DataFrame, budget_long: DataFrame) -> DataFrame:
    """Scored (division, market) groups with no budget row: they get 0 units."""
    scored = (
        scores_long.groupBy(*GROUP)
        .agg(F.count(F.col("score")).alias("graded_skus"), F.sum("score").alias("total_score"))
        .where(F.col("total_score") > 0)
    )
    return scored.join(budget_long.select(*GROUP), GROUP, "left_anti")
