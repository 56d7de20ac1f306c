"""Budget: read the division-by-market unit budget and turn it long.

The sheet has one row per division and one column per market, and its last
row (highest row_ord) is a footer of column sums.  Loading drops that footer,
keeps the first row of each division text, and rounds each cell up to whole
packs.  The sheet has one row per division, so it stays small whatever the
data volume; the long budget is broadcast in joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwise.functions.numeric import DEFAULT_PACK, round_up_to_pack
from packwise.sources.markets import DEFAULT_MARKETS, Market, column_suffix


def read_budget(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return reader.load(path)


def footer_row_ord(budget: DataFrame):
    """Scalar subquery: the row_ord of the footer (the highest one)."""
    return budget.select(F.max("row_ord")).scalar()


def drop_footer(budget: DataFrame) -> DataFrame:
    """Drop the last row by position, whatever it holds."""
    return budget.where(F.col("row_ord") < footer_row_ord(budget))


def first_division_rows(budget: DataFrame) -> DataFrame:
    """Keep the first row (lowest row_ord) of each exact division text; drop
    rows without a division."""
    named = budget.where(F.col("division").isNotNull())
    firsts = named.groupBy("division").agg(F.min("row_ord").alias("row_ord"))
    return named.join(firsts, ["division", "row_ord"], "left_semi")


def budget_cells(budget: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """One row per sheet row and market: row_ord, division, market, market_ord, raw_units."""
    entries = [
        F.struct(
            F.lit(m.market).alias("market"),
            F.lit(m.market_ord).cast("int").alias("market_ord"),
            F.col(column_suffix(m)).cast("double").alias("raw_units"),
        )
        for m in markets
    ]
    return budget.select(F.col("row_ord").cast("long"), F.col("division").cast("string"), F.inline(F.array(*entries)))


def load_budget_long(
    raw: DataFrame,
    markets: tuple[Market, ...] = DEFAULT_MARKETS,
    pack: int = DEFAULT_PACK,
    has_footer: bool = True,
) -> DataFrame:
    """The clean long budget: division, market, row_ord, raw_units, units.

    units is raw_units rounded up to a multiple of ``pack``; a null cell
    gives 0 and a negative one fails the job.
    """
    body = drop_footer(raw) if has_footer else raw
    cells = budget_cells(first_division_rows(body), markets)
    return cells.select(
        "division",
        "market",
        "row_ord",
        "raw_units",
        round_up_to_pack("raw_units", pack).alias("units"),
    )
