"""Reports over sales history: trends, copies of files, plan vs history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.functions.text import MISSING_TEXT, division_gender

_DEC = "decimal(38,0)"


def monthly_sales_by_country(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("year_month", "country").agg(F.sum("sales").alias("sales"))


def label_prefixes(monthly: DataFrame) -> DataFrame:
    """Monthly rows with every prefix of their label, so that "label starts
    with division" becomes an equi-join on (prefix = division).  Labels are
    short, so each row yields a few dozen prefixes at most."""
    n = F.length("division_gender")
    return monthly.withColumn(
        "prefix",
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring("division_gender", 1, i))),
    )


def division_trends(monthly: DataFrame, divisions: DataFrame) -> DataFrame:
    """For each division: sales per month and country of the labels that
    start with it (literal, case-sensitive), on the grid of months and
    countries occurring among those rows, with 0 for empty cells."""
    kept = label_prefixes(monthly).join(
        divisions.select(F.col("division").alias("prefix")).distinct(), "prefix"
    ).withColumnRenamed("prefix", "division")
    cells = kept.groupBy("division", "year_month", "country").agg(F.sum("sales").alias("sales"))
    months = cells.select("division", "year_month").distinct()
    countries = cells.select("division", "country").distinct()
    return (
        months.join(countries, "division")
        .join(cells, ["division", "year_month", "country"], "left")
        .select("division", "year_month", "country", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    )


def label_mismatches(parsed: DataFrame, divisions: DataFrame) -> DataFrame:
    """Labels that start with no catalog division, per file that holds them.

    ``parsed`` has the typed lines of accepted files.
    """
    label = division_gender("sales_division", "gender").alias("division_gender")
    held = parsed.groupBy(label, "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("sales"),
    )
    known = label_prefixes(held.select("division_gender").distinct()).join(
        divisions.select(F.col("division").alias("prefix")), "prefix", "left_semi"
    )
    return held.join(known, "division_gender", "left_anti")


def sales_trend(monthly: DataFrame, division: str) -> DataFrame:
    """The trend of one division: rows whose label starts with it."""
    kept = monthly.where(F.col("division_gender").startswith(F.lit(division))).withColumn("division", F.lit(division))
    cells = kept.groupBy("division", "year_month", "country").agg(F.sum("sales").alias("sales"))
    months = cells.select("division", "year_month").distinct()
    countries = cells.select("division", "country").distinct()
    return (
        months.join(countries, "division")
        .join(cells, ["division", "year_month", "country"], "left")
        .select("year_month", "country", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose lines equal, line by line, those of a file with a lower name.

    Each file gets a fingerprint (line count and two independent sums of
    64-bit hashes of (line_no, line)) from one partial aggregate.  Files
    sharing a fingerprint are candidates; each candidate is then checked
    line by line against the lowest name of its group with an equi-join on
    (file, line_no), so the answer is exact and no file is compared with
    more than one other.
    """
    h1 = F.xxhash64("line_no", "line").cast(_DEC)
    h2 = F.xxhash64(F.lit("second"), "line", "line_no").cast(_DEC)
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    groups = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min("file_name").alias("original"), F.count(F.lit(1)).alias("_copies")
    ).where(F.col("_copies") > 1)
    candidates = prints.join(groups, ["lines", "_h1", "_h2"]).where(F.col("file_name") != F.col("original"))
    cand_lines = lines.join(candidates.select("file_name", "original"), "file_name").select(
        "file_name", "original", "line_no", F.col("line").alias("_line")
    )
    originals = candidates.select(F.col("original").alias("file_name"))
    orig_lines = lines.join(originals, "file_name", "left_semi").select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("_orig_line"))
    matched = (
        cand_lines.join(orig_lines, ["original", "line_no"])
        .where(F.col("_line") == F.col("_orig_line"))
        .groupBy("file_name", "original")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return (
        candidates.join(matched, ["file_name", "original"])
        .where(F.col("_matched") == F.col("lines"))
        .select("file_name", "original", F.col("lines").cast("long"))
    )


def plan_vs_history(plan: DataFrame, monthly: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Planned units per division and market beside the units sold in the
    market's country, for labels equal to the division, in the latest year
    of history.  The plan has a row for every SKU and market, so its
    (division, market) groups are the full grid."""
    year = F.substring("year_month", 1, 4).cast("int")
    latest = monthly.select(F.max(year)).scalar()
    history = (
        monthly.where(year == latest)
        .groupBy(F.col("division_gender").alias("division"), F.col("country").alias("sales_country"))
        .agg(F.sum("sales").alias("history_units"))
    )
    planned = plan.groupBy("division", "market").agg(F.sum("units").alias("planned")).join(
        F.broadcast(markets_df.select("market", "sales_country")), "market"
    )
    return (
        planned.join(history, ["division", "sales_country"], "left")
        .select(
            "division",
            "market",
            F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
            F.lit(latest).cast("int").alias("history_year"),
            F.coalesce("history_units", F.lit(0.0)).alias("history_units"),
        )
    )


__all__ = [
    "MISSING_TEXT",
    "division_trends",
    "duplicate_files",
    "label_prefixes",
    "monthly_sales_by_country",
    "plan_vs_history",
    "sales_trend",
]
