"""The market list: which markets a plan covers and how their columns are named."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Market:
    market: str
    market_ord: int
    units_column: str
    score_column: str
    sales_country: str


# The five markets of the pre-order, in their fixed order: code, position,
# catalog units column, catalog score column, country code of its sales files.
DEFAULT_MARKETS = (
    Market("GT", 0, "units_gt", "score_gt", "GT"),
    Market("ES", 1, "units_es", "score_es", "ES"),
    Market("RD", 2, "units_rd", "score_rd", "RD"),
    Market("HN TGU", 3, "units_hn_tgu", "score_hn_tgu", "HN"),
    Market("HN SPS", 4, "units_hn_sps", "score_hn_sps", "HN"),
)

MARKET_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType(), False),
        T.StructField("market_ord", T.IntegerType(), False),
        T.StructField("units_column", T.StringType(), False),
        T.StructField("score_column", T.StringType(), False),
        T.StructField("sales_country", T.StringType(), False),
    ]
)


def read_markets(spark: SparkSession, path: str) -> tuple[Market, ...]:
    """Read a market list table.

    The list is configuration (one row per market, a handful of rows), so it
    is brought to the driver: plans need the market codes and column names
    to build their projections.
    """
    rows = (
        spark.read.parquet(path)
        .select("market", F.col("market_ord").cast("int"), "units_column", "score_column", "sales_country")
        .orderBy("market_ord")
        .collect()
    )
    return tuple(Market(r.market, r.market_ord, r.units_column, r.score_column, r.sales_country) for r in rows)


def markets_frame(spark: SparkSession, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    """The market list as a small DataFrame (broadcast in joins)."""
    return spark.createDataFrame(
        [(m.market, m.market_ord, m.units_column, m.score_column, m.sales_country) for m in markets],
        MARKET_SCHEMA,
    )


def column_suffix(m: Market) -> str:
    """The lower-case suffix of a market's wide columns ('hn_tgu' for 'HN TGU')."""
    return m.units_column.removeprefix("units_")
