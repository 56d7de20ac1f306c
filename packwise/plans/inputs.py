"""Access to the planning inputs stored as Parquet tables in one folder.

Tables: ``catalog_skus`` (wide catalog), ``budget_rows`` (budget sheet with a
footer), ``market_list``, ``sales_csv`` (sales files, one row per text line)
and ``score_edits`` (buyers' submitted score fields).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from packwise.functions.numeric import DEFAULT_PACK
from packwise.session import table_path
from packwise.sources import budget as budget_src
from packwise.sources import catalog as catalog_src
from packwise.sources.markets import Market, read_markets


@dataclass
class PlanningInputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    @cached_property
    def markets(self) -> tuple[Market, ...]:
        return read_markets(self.spark, table_path(self.data_dir, "market_list"))

    def catalog_raw(self) -> DataFrame:
        return self.table("catalog_skus")

    def budget_raw(self) -> DataFrame:
        return self.table("budget_rows")

    def sales_lines(self) -> DataFrame:
        return self.table("sales_csv")

    def edits(self) -> DataFrame:
        return self.table("score_edits")

    def normalized_catalog(self) -> DataFrame:
        return catalog_src.normalize_catalog(self.catalog_raw(), self.markets)

    def clean_catalog(self) -> DataFrame:
        return catalog_src.split_repeated_skus(self.normalized_catalog())[0]

    def quarantine(self) -> DataFrame:
        return catalog_src.split_repeated_skus(self.normalized_catalog())[1]

    def scores_long(self) -> DataFrame:
        return catalog_src.scores_long(self.clean_catalog(), self.markets)

    def budget_long(self, pack: int = DEFAULT_PACK) -> DataFrame:
        return budget_src.load_budget_long(self.budget_raw(), self.markets, pack=pack)
