"""How many styles markets buy in common, from summaries that are kept.

A theta sketch summarises a set of any size in a few hundred kilobytes at most.
Sketches can be united and intersected, so one per division and market, written
once, answers for every set of markets without the plan being read again.
Counts up to 2^16 styles are exact; beyond that the usual error is 0.4% of the
styles that any market of the set buys.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.functions.text import key_text

_SIZE = 16  # as a power of two: entries a sketch keeps


def style_summaries(plan: DataFrame) -> DataFrame:
    """division, market and a sketch of the styles bought there, from plan rows
    with a style; a null style counts as one style 'nan'."""
    bought = plan.filter("units > 0").select("division", "market", key_text("style").alias("style"))
    return bought.groupBy("division", "market").agg(F.theta_sketch_agg("style", _SIZE).alias("styles"))


def market_overlap(summaries: DataFrame, markets: list[str]) -> DataFrame:
    """One row per set of two or more markets: markets (joined by '+' in the order
    given), common_styles (bought in all of them) and any_styles (in at least one)."""
    sets = [s for size in range(2, len(markets) + 1) for s in combinations(markets, size)]
    members = summaries.sparkSession.createDataFrame(
        [("+".join(s), len(s), market) for s in sets for market in s], "markets string, size int, market string"
    )
    by_market = summaries.groupBy("market").agg(F.theta_union_agg("styles", _SIZE).alias("styles"))
    combined = (
        members.join(by_market, "market")
        .groupBy("markets")
        .agg(
            F.count("styles").alias("buying"),
            F.theta_intersection_agg("styles").alias("common"),
            F.theta_union_agg("styles", _SIZE).alias("any"),
        )
    )

    def count(sketch: str):
        return F.theta_sketch_estimate(sketch).cast("double")

    # A market that buys nothing has no sketch.
    return members.select("markets", "size").distinct().join(combined, "markets", "left").select(
        "markets",
        F.when(F.col("buying") == F.col("size"), count("common")).otherwise(0.0).alias("common_styles"),
        F.when(F.col("buying") > 0, count("any")).otherwise(0.0).alias("any_styles"),
    )
