"""Keys that miss their target only by case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def loose_text(c: str) -> Column:
    """A text without outer white space, inner runs as one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def near_targets(kind: str, uses: DataFrame, targets: DataFrame) -> DataFrame:
    """``uses`` (key_text, uses) without an exact match in ``targets`` (target),
    each with every target that is equal in :func:`loose_text`."""
    targets = targets.distinct()
    missed = uses.join(targets, F.col("key_text") == F.col("target"), "left_anti")
    near = missed.withColumn("_loose", loose_text("key_text")).join(
        targets.withColumn("_loose", loose_text("target")), "_loose"
    )
    return near.select(F.lit(kind).alias("kind"), "key_text", "target", "uses")
