"""What the log of score edits tells: past scores, and how late edits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwise.functions.scores import parse_score
from packwise.operators.apportion import key_range, rows_before
from packwise.operators.edits import distinct_edits


def score_history(scores_long: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per period in which an edited score stayed the same.

    Period 1 holds the catalog's score; each later one begins with the edit
    that changed it.  ``edits`` counts the edits submitted within the period.
    """
    texts = distinct_edits(edits).select(
        "sku", "market", "edit_seq", "submitted_at", parse_score("score_text")["score"].alias("score")
    )
    matched = texts.join(scores_long.select("sku", "market"), ["sku", "market"])
    edited = matched.select("sku", "market").distinct()
    first = scores_long.join(edited, ["sku", "market"]).select("sku", "market", "score")
    states = first.unionByName(matched, allowMissingColumns=True)
    # The catalog's score has no edit_seq, which sorts first.
    in_order = Window.partitionBy("sku", "market").orderBy(F.col("edit_seq").asc_nulls_first())
    starts = F.col("edit_seq").isNull() | ~F.col("score").eqNullSafe(F.lag("score").over(in_order))
    periods = (
        states.withColumn("_starts", starts)
        .withColumn("period", F.count_if("_starts").over(in_order))
        .groupBy("sku", "market", "period")
        .agg(
            F.max(F.when(F.col("_starts"), F.struct("score", "edit_seq", "submitted_at"))).alias("_start"),
            F.count("edit_seq").alias("edits"),
        )
    )
    following = F.lead("_start.edit_seq").over(Window.partitionBy("sku", "market").orderBy("period"))
    return periods.select(
        "sku",
        "market",
        "period",
        F.col("_start.score").alias("score"),
        F.col("_start.edit_seq").alias("from_seq"),
        following.alias("to_seq"),
        F.col("_start.submitted_at").alias("changed_at"),
        "edits",
    )


def edit_lags(edits: DataFrame) -> DataFrame:
    """market, day and lag (seconds) of every distinct edit.

    The lag is how far an edit's time lies before the latest time of any edit
    with a lower edit_seq.  That maximum is found per range of edit_seq first,
    so no task sorts the whole log.
    """
    placed = distinct_edits(edits).select("market", "edit_seq", "submitted_at", key_range("edit_seq").alias("_range"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.max("submitted_at").alias("_top"))
    ranges = ranges.select("_range", F.max("_top").over(earlier).alias("_before"))
    within = Window.partitionBy("_range").orderBy("edit_seq").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("_before", F.max("submitted_at").over(within))
    behind = (latest - F.col("submitted_at")).cast("interval second").cast("decimal(18,6)")
    return placed.join(ranges, "_range").select(
        "market",
        F.to_date("submitted_at").alias("day"),
        F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).cast("decimal(18,6)").alias("lag"),
    )


def score_edit_latency(edits: DataFrame) -> DataFrame:
    """Per market text and day: edits, late ones, and the lag that 99% of them
    don't exceed, beside the largest.

    Equal lags are counted together.  Counts per whole second tell in which
    second the 99% mark lies; only the lags within it are put in order.
    """
    group = ["market", "day"]
    lags = edit_lags(edits).groupBy(*group, "lag").agg(F.count(F.lit(1)).alias("_n"))
    lags = lags.withColumn("_range", F.floor("lag"))
    totals = lags.groupBy(*group).agg(
        F.sum("_n").alias("edits"),
        F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("_n"))), F.lit(0)).alias("late_edits"),
        F.max("lag").cast("double").alias("max_lag"),
    )
    mark = F.expr("(99 * edits + 99) div 100")
    seconds = rows_before(lags.groupBy(*group, "_range").agg(F.sum("_n").alias("_n")), group)
    hit = (
        seconds.join(totals, group)
        .where((F.col("_before") < mark) & (mark <= F.col("_before") + F.col("_n")))
        .drop("_n")
    )
    up_to = F.sum("_n").over(Window.partitionBy(*group).orderBy("lag"))
    return (
        lags.join(hit, [*group, "_range"])
        .withColumn("_up_to", F.col("_before") + up_to)
        .where(F.col("_up_to") >= mark)
        .groupBy(*group, "edits", "late_edits", "max_lag")
        .agg(F.min("lag").cast("double").alias("p99_lag"))
        .select(*group, "edits", "late_edits", "p99_lag", "max_lag")
    )
