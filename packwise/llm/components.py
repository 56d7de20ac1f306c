"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node each linked node can reach.

    ``links`` has columns a and b; direction, repeats and self-links do not
    matter, rows with a null end are ignored.  Each round hangs every node and
    its larger neighbours on the smallest node in sight, first for larger then
    for smaller neighbours, until each component is a star.  Rounds grow with
    the logarithm of the longest path; minima are combined before shuffles
    and each round is written to shared storage, so nothing gathers on the
    Spark driver or in one task.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter("a is not null and b is not null and u > v")
        .distinct(),
        "links",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = materialize(
            both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "minima"
        )
        outer = materialize(
            both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
            "links",
        )
        lowest = materialize(outer.groupBy("u").agg(F.min("v").alias("m")), "minima")
        hung = outer.join(lowest, "u")
        edges = materialize(
            hung.select("u", F.col("m").alias("v"))
            .unionByName(hung.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .filter("u > v")
            .distinct(),
            "links",
        )
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Count and combined hash of all links; equal links give equal values."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
