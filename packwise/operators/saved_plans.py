"""Plans that buyers saved: comparing two, and merging their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.functions.text import key_text
from packwise.sources.markets import Market


def saved_plans_long(plans: DataFrame, markets: tuple[Market, ...]) -> DataFrame:
    """plan_id, sku, market, score and units of saved plans.  Of rows that repeat
    a SKU within a plan the first one counts; null units are 0."""
    cells = F.array(
        *[
            F.struct(
                F.lit(m.market).alias("market"),
                F.col(m.score_column).alias("score"),
                F.coalesce(F.col(m.units_column), F.lit(0)).cast("long").alias("units"),
            )
            for m in markets
        ]
    )
    return (
        plans.groupBy("plan_id", key_text("sku").alias("sku"))
        .agg(F.min_by(cells, "row_ord").alias("cells"))
        .select("plan_id", "sku", F.inline("cells"))
    )


def compare_saved_plans(plans: DataFrame, before: str, after: str, markets: tuple[Market, ...]) -> DataFrame:
    """One row per SKU and market whose score or units differ between two plans.

    A SKU that only one plan has differs in every market.
    """
    cells = saved_plans_long(plans, markets)
    old = cells.where(F.col("plan_id") == before).select(
        "sku", "market", F.col("score").alias("score_before"), F.col("units").alias("units_before")
    )
    new = cells.where(F.col("plan_id") == after).select(
        "sku", "market", F.col("score").alias("score_after"), F.col("units").alias("units_after")
    )
    status = (
        F.when(F.col("units_before").isNull(), "added").when(F.col("units_after").isNull(), "removed").otherwise("changed")
    )
    same = F.col("score_before").eqNullSafe(F.col("score_after")) & F.col("units_before").eqNullSafe(F.col("units_after"))
    return (
        old.join(new, ["sku", "market"], "full")
        .where(~same)
        .select("sku", "market", status.alias("status"), "score_before", "score_after", "units_before", "units_after")
    )


def merge_saved_scores(scores_long: DataFrame, plans: DataFrame, markets: tuple[Market, ...]) -> DataFrame:
    """``scores_long`` with the scores that buyers gave in their own sessions.

    Of each buyer the plan with the highest plan_id counts.  Where several of
    these plans score a SKU in a market, the highest plan_id wins; where none
    does, the catalog's score stays.  ``source_plan`` names the plan used.
    """
    last = plans.groupBy("buyer").agg(F.max("plan_id").alias("plan_id"))
    given = saved_plans_long(plans.join(last, ["buyer", "plan_id"], "left_semi"), markets).where("score is not null")
    best = given.groupBy("sku", "market").agg(
        F.max("plan_id").alias("source_plan"), F.max_by("score", "plan_id").alias("_given")
    )
    merged = scores_long.join(best, ["sku", "market"], "left")
    return merged.withColumn("score", F.coalesce("_given", "score")).drop("_given")
