"""Next season's budget, proposed from what each division sold.

A market keeps its total; the total is shared out again over the divisions of
the catalog in proportion to recent sales in the market's country, in whole
packs, by the method that splits a division's budget over its SKUs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwise.functions.numeric import DEFAULT_PACK
from packwise.functions.scores import score_weight_micros
from packwise.operators.apportion import apportion
from packwise.session import materialize
from packwise.sources.markets import Market, column_suffix

MONTHS = 12
FOOTER = "TOTAL"


def _month_number(year_month: str) -> Column:
    """Months since year 0 of a text like 2024-03."""
    year, month = (F.substring_index(year_month, "-", n).cast("int") for n in (1, -1))
    return year * 12 + month


def recent_sales(monthly: DataFrame, months: int = MONTHS) -> DataFrame:
    """division, sales_country and recent_sales over the last months of the whole history."""
    monthly = materialize(monthly, "monthly-sales")  # read twice here, and its sums more often later
    latest = monthly.select(F.max(_month_number("year_month"))).scalar()
    return (
        monthly.where(_month_number("year_month") > latest - months)
        .groupBy(F.col("division_gender").alias("division"), F.col("country").alias("sales_country"))
        .agg(F.sum("sales").alias("recent_sales"))
    )


def propose_budget(
    divisions: DataFrame,
    budget_long: DataFrame,
    monthly: DataFrame,
    markets: tuple[Market, ...],
    months: int = MONTHS,
    pack: int = DEFAULT_PACK,
) -> DataFrame:
    """row_ord, division, market, budget, recent_sales and proposed units.

    ``divisions`` holds the catalog's divisions, repeated or not; only their
    budgets are shared out.  Returns weigh as no sales.  A market in which no
    division sold anything keeps its budget.  ``row_ord`` numbers the divisions
    in the order of their names, which also settles ties.
    """
    countries = [F.struct(F.lit(m.market).alias("market"), F.lit(m.sales_country).alias("sales_country")) for m in markets]
    grid = divisions.select("division").distinct().select("division", F.inline(F.array(*countries)))
    budget = budget_long.select("division", "market", F.col("units").alias("budget"))
    cells = (
        grid.join(budget, ["division", "market"], "left")
        .join(recent_sales(monthly, months), ["division", "sales_country"], "left")
        .select(
            F.row_number().over(Window.partitionBy("market").orderBy("division")).cast("long").alias("row_ord"),
            "division",
            "market",
            F.coalesce("budget", F.lit(0)).cast("long").alias("budget"),
            F.coalesce("recent_sales", F.lit(0.0)).alias("recent_sales"),
        )
        .withColumn("wt", score_weight_micros(F.greatest("recent_sales", F.lit(0.0))))
    )
    totals = cells.groupBy("market").agg(
        F.floor(F.sum("budget") / pack).cast("long").alias("packs"), F.max("wt").alias("top")
    )
    shared = apportion(cells, totals.select("market", "packs"), ["market"], pack=pack)
    sold = totals.select("market", (F.col("top") > 0).alias("sold"))
    return shared.join(F.broadcast(sold), "market").select(
        "row_ord",
        "division",
        "market",
        "budget",
        "recent_sales",
        F.when(F.col("sold"), F.col("units")).otherwise(F.col("budget")).cast("long").alias("proposed"),
    )


def budget_sheet(proposal: DataFrame, markets: tuple[Market, ...]) -> DataFrame:
    """The proposal as planners upload a budget: a row per division, a column
    per market, and the sums as the last row."""
    columns = [
        F.sum(F.when(F.col("market") == m.market, F.col("proposed"))).cast("double").alias(column_suffix(m))
        for m in markets
    ]
    body = proposal.groupBy("row_ord", "division").agg(*columns)
    last = (F.coalesce(F.max("row_ord"), F.lit(0)) + 1).alias("row_ord")
    return body.unionByName(proposal.agg(last, F.lit(FOOTER).alias("division"), *columns))
