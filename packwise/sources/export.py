"""Export the current plan as a wide catalog that the catalog loader reads back.

The export holds every clean catalog row, whatever a user is viewing: SKU
first, then row_ord and the descriptive columns unchanged, then per market
the score after edits and the units after reallocation.  Reading it with the
catalog loader and allocating again reproduces the plan, so work can resume
from an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packwise.sources.catalog import DESCRIPTIVE_COLUMNS, catalog_from_long, named
from packwise.sources.markets import DEFAULT_MARKETS, Market


def export_columns(markets: tuple[Market, ...] = DEFAULT_MARKETS) -> list[str]:
    return (
        ["sku", "row_ord", "style", "color", "division", *DESCRIPTIVE_COLUMNS]
        + [m.score_column for m in markets]
        + [m.units_column for m in markets]
    )


def export_frame(clean: DataFrame, plan: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """The wide export: clean catalog rows with scores and units from ``plan``
    (long rows with sku, market, score, units).  Columns of the catalog that
    planning doesn't know come last, unchanged."""
    columns = export_columns(markets)
    others = [named(c) for c in clean.columns if c not in columns]
    return catalog_from_long(plan, clean, markets).select(*columns, *others)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a table; by default refuse to replace an existing one."""
    df.write.format(fmt).mode(mode).save(path)
    return path


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
