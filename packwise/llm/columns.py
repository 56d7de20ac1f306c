"""Passing the columns of an input through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_row(df: DataFrame, without: tuple[str, ...] = ()) -> Column:
    """All columns but some as one struct, so that their names cannot clash."""
    return F.struct(*[column(c) for c in df.columns if c.lower() not in without] or [F.lit(0).alias("none")])


def restored(df: DataFrame, row: str, **changed: Column) -> list[Column]:
    """The columns of ``df`` in order, read from struct ``row``; those named in
    ``changed`` hold the given value instead."""
    return [
        changed[c.lower()].alias(c) if c.lower() in changed else F.col(row).getField(c).alias(c) for c in df.columns
    ]


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A table of texts, with the session set to hand them on in small batches.

    A text can be thousands of times longer than a usual row; with Spark's
    default of 10,000 rows a batch, Python workers would hold gigabytes.
    """
    small_batches(spark)
    return spark.read.parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Send Python workers at most a thousand rows at a time from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
