"""How the purchase plan changed day by day while score edits came in.

The plan after a day uses the edits submitted until then.  It is never worked out
row by row for each day.  A SKU's scores over time are a few periods, each with one weight,
and a day's edits move SKUs from one weight to another.  So each group keeps how many
SKUs have each weight, adds up the moves, and shares out its packs among the weights.
Rows are only looked at where their weight's share changed, or their own weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwise.functions.numeric import DEFAULT_PACK
from packwise.functions.scores import parse_score, score_weight_micros
from packwise.operators.allocation import GROUP, budget_packs
from packwise.operators.apportion import key_range, last_of_ties, spare_pack, tied_ranges, weight_classes
from packwise.operators.edits import distinct_edits
from packwise.session import materialize

# The plan before all edits counts as that of this day.
_START = "date'0001-01-01'"
_DAILY = ["day", *GROUP]


def score_periods(scores_long: DataFrame, edits: DataFrame) -> DataFrame:
    """division, market, sku, row_ord, day, until, wt and wt_before: one row for each
    period in which a SKU keeps its weight, and the weight it had before.

    day is the first day, until the first one after; null if the period lasts.
    Of all edits until a day, the one with the highest edit_seq counts.
    """
    keys = scores_long.select("sku", "market")
    edited = (
        distinct_edits(edits)
        .join(keys, ["sku", "market"])
        .groupBy("sku", "market", F.to_date("submitted_at").alias("day"))
        .agg(F.max(F.struct("edit_seq", "score_text")).alias("best"))
    )
    # A SKU has one row per market and day at most, so these windows stay small.
    by_day = Window.partitionBy("sku", "market").orderBy("day")
    best = F.max("best").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    changes = edited.select("sku", "market", "day", score_weight_micros(parse_score(best["score_text"])["score"]).alias("wt"))
    changes = changes.groupBy("sku", "market").agg(F.array_sort(F.collect_list(F.struct("day", "wt"))).alias("changes"))
    first = F.struct(F.expr(_START).alias("day"), score_weight_micros("score").alias("wt"))
    none = F.array().cast("array<struct<day: date, wt: bigint>>")
    return (
        scores_long.select(*GROUP, "sku", "row_ord", "score")
        .join(changes, ["sku", "market"], "left")
        .withColumn("all", F.concat(F.array(first), F.coalesce("changes", none)))
        .select(*GROUP, "sku", "row_ord", "all", F.posexplode("all").alias("i", "now"))
        .select(
            *GROUP,
            "sku",
            "row_ord",
            "now.day",
            F.get("all", F.col("i") + 1)["day"].alias("until"),
            "now.wt",
            F.get("all", F.col("i") - 1)["wt"].alias("wt_before"),
        )
    )


def _counts_by_day(periods: DataFrame, days: DataFrame) -> DataFrame:
    """_DAILY + wt, _range and _n: SKUs per weight after each day with edits in the group."""
    place = [*GROUP, "wt", key_range("row_ord").alias("_range")]
    began = periods.select(*place, "day", F.lit(1).alias("move"))
    ended = periods.filter("until is not null").select(*place, F.col("until").alias("day"), F.lit(-1).alias("move"))
    moves = began.unionByName(ended).groupBy(*GROUP, "wt", "_range", "day").agg(F.sum("move").alias("move"))
    moves = materialize(moves, "weight-moves")
    still = moves.select(*GROUP, "wt", "_range").distinct().join(days, GROUP).withColumn("move", F.lit(0).cast("long"))
    until_day = Window.partitionBy(*GROUP, "wt", "_range").orderBy("day")
    return (
        moves.unionByName(still.select(moves.columns))
        .groupBy(*GROUP, "wt", "_range", "day")
        .agg(F.sum("move").alias("move"))
        .withColumn("_n", F.sum("move").over(until_day))
        .filter("_n > 0")
        .drop("move")
    )


def plan_change_log(
    scores_long: DataFrame, budget_long: DataFrame, edits: DataFrame, pack: int = DEFAULT_PACK
) -> DataFrame:
    """day, sku, market, units_before and units_after of every change of a SKU's units.

    Edits count on the day they were submitted; days without edits change nothing.
    """
    periods = materialize(score_periods(scores_long, edits), "score-periods")
    days = periods.select(*GROUP, "day").distinct()
    previous = F.lag("day").over(Window.partitionBy(*GROUP).orderBy("day"))
    days = materialize(days.withColumn("day_before", previous), "edit-days")
    packs = days.join(budget_packs(budget_long, pack), GROUP)
    counts = _counts_by_day(periods, days.select(*GROUP, "day"))
    classes = materialize(weight_classes(counts, packs, _DAILY), "weight-classes")

    on_day = (F.col("from") <= F.col("day")) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    rows = periods.withColumnRenamed("day", "from").withColumn("_range", key_range("row_ord"))
    tied = rows.join(tied_ranges(classes, _DAILY), [*GROUP, "wt", "_range"]).filter(on_day)
    shares = (
        classes.filter("wt > 0")
        .join(last_of_ties(tied, _DAILY, "row_ord"), _DAILY, "left")
        .select(*_DAILY, "wt", "ranges", F.struct("base", "status", F.when(F.col("status") == "cut", F.col("_cut_ord")).alias("_cut_ord")).alias("share"))
    )
    shares = materialize(shares, "weight-shares")

    def units(share: str) -> Column:
        """The units that a row with this share gets; a weight of 0 has none."""
        packs = F.col(f"{share}.base") + spare_pack("row_ord", share)
        return F.coalesce(F.lit(pack) * packs, F.lit(0)).cast("long")

    # Rows that keep their weight, where what it gets changed since the group's last edits.
    same = Window.partitionBy(*GROUP, "wt").orderBy("day")
    moved = (
        shares.join(days, _DAILY)
        .withColumns({"known": F.lag("day").over(same), "before": F.lag("share").over(same)})
        .filter("known = day_before and not share <=> before")
        .select(*_DAILY, "wt", "before", "share", F.inline("ranges"))
        .drop("_n")
    )
    kept = rows.join(moved, [*GROUP, "wt", "_range"]).filter(on_day & (F.col("from") < F.col("day")))
    # Rows with a new weight.
    old = shares.select(*GROUP, F.col("day").alias("day_before"), F.col("wt").alias("wt_before"), F.col("share").alias("before"))
    edited = (
        periods.filter("wt_before is not null")
        .join(days, _DAILY)
        .join(old, [*GROUP, "day_before", "wt_before"], "left")
        .join(shares.drop("ranges"), [*_DAILY, "wt"], "left")
    )
    columns = ["day", "sku", "market", units("before").alias("units_before"), units("share").alias("units_after")]
    return kept.select(*columns).unionByName(edited.select(*columns)).filter("units_before != units_after")
