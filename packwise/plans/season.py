"""A whole season in one run: raw uploads in, one consistent set of tables out.

Every run writes into a folder of its own.  Only when all its tables are
complete does it add itself to the list of finished runs, so readers who go by
``latest_run`` never see half a season, and a failed run leaves the tables of
the last complete one in place.  Earlier runs stay until somebody deletes them.

Tables of a run: ``catalog`` and ``catalog_set_aside``, ``budget``,
``monthly_sales`` and ``sales_rejects``, ``plan``, ``purchase_status``,
``coverage``, ``export`` (a catalog to resume from) and ``row_outcomes``, which
says what became of every input row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwise.functions.csv import strip_cr
from packwise.functions.numeric import DEFAULT_PACK
from packwise.operators import edits as edit_ops
from packwise.operators import reports
from packwise.plans.jobs import read_sales_lines
from packwise.session import new_work_path, table_path
from packwise.sources import budget as budget_src
from packwise.sources import catalog as catalog_src
from packwise.sources import export as export_src
from packwise.sources import sales as sales_src
from packwise.sources.markets import DEFAULT_MARKETS, read_markets

FINISHED = "finished_runs"


def plan_season_job(
    spark: SparkSession,
    catalog_path: str,
    budget_path: str,
    sales_path: str,
    edits_path: str,
    out_path: str,
    markets_path: str | None = None,
    pack: int = DEFAULT_PACK,
) -> str:
    """Load, clean, apply edits, plan and export; returns the run's folder.

    ``sales_path`` is a folder of CSV files or a ``.parquet`` table of lines, the
    other inputs are Parquet tables.  Each table is computed once and read back
    for what builds on it.
    """
    markets = DEFAULT_MARKETS if markets_path is None else read_markets(spark, markets_path)
    run = f"run-{uuid.uuid4().hex}"
    folder = f"{out_path.rstrip('/')}/{run}"

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    raw_catalog = catalog_src.read_catalog(spark, catalog_path)
    clean, repeated = catalog_src.split_repeated_skus(catalog_src.normalize_catalog(raw_catalog, markets))
    clean, repeated = written(clean, "catalog"), written(repeated, "catalog_set_aside")

    raw_budget = budget_src.read_budget(spark, budget_path)
    budget = written(budget_src.load_budget_long(raw_budget, markets, pack=pack), "budget")

    lines = read_sales_lines(spark, sales_path)
    verdicts, _, monthly = sales_src.ingest(lines)
    rejects = written(verdicts.where(~F.col("accepted")).select("file_name", "reason"), "sales_rejects")
    written(monthly.select(*sales_src.MONTHLY_COLUMNS), "monthly_sales")

    edits = spark.read.parquet(edits_path)
    scores = catalog_src.scores_long(clean, markets)
    plan = written(edit_ops.reallocate_after_edits(scores, budget, edits, pack=pack), "plan")
    written(reports.purchase_status(plan, markets), "purchase_status")
    styles = clean.select("sku", "style", "catalog_group")
    written(reports.coverage_after_edits(plan.join(styles, "sku")), "coverage")
    written(export_src.export_frame(clean, plan, markets), "export")

    outcomes = {
        "catalog_skus": _counted(clean, "used").unionByName(_counted(repeated, "repeated_sku")),
        "budget_rows": budget_outcomes(raw_budget),
        "sales_csv": sales_outcomes(lines, rejects),
        "score_edits": edit_outcomes(edits, plan),
    }
    every = [o.select(F.lit(name).alias("input_table"), "outcome", "rows") for name, o in outcomes.items()]
    written(every[0].unionByName(every[1]).unionByName(every[2]).unionByName(every[3]).where("rows > 0"), "row_outcomes")

    finished = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"))
    finished.coalesce(1).write.mode("append").parquet(f"{out_path.rstrip('/')}/{FINISHED}")
    return folder


def latest_run(spark: SparkSession, out_path: str) -> str:
    """The folder of the run that finished last."""
    finished = spark.read.parquet(f"{out_path.rstrip('/')}/{FINISHED}")
    return f"{out_path.rstrip('/')}/{finished.agg(F.max_by('run', 'finished_at')).first()[0]}"


def _counted(table: DataFrame, outcome: str) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(outcome).alias("outcome"), "rows")


def budget_outcomes(raw: DataFrame) -> DataFrame:
    """Rows of the budget sheet by what became of them: outcome, rows."""
    used = budget_src.first_division_rows(budget_src.drop_footer(raw)).select("row_ord", F.lit(True).alias("used"))
    outcome = (
        F.when(F.col("row_ord") == budget_src.footer_row_ord(raw), "footer")
        .when(F.col("division").isNull(), "null_division")
        .when(F.col("used"), "used")
        .otherwise("repeated_division")
    )
    placed = raw.select("row_ord", "division").join(used, "row_ord", "left").select(outcome.alias("outcome"))
    return placed.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def sales_outcomes(lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """Sales lines by what became of them.  Lines are counted per file first, so
    that only those counts meet the list of rejected files."""
    kind = F.when(F.col("line_no") <= 1, "header").when(strip_cr("line") == "", "blank").otherwise("used")
    per_file = lines.groupBy("file_name", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    rejected = rejects.select("file_name", F.lit("rejected_file").alias("rejected"))
    return (
        per_file.join(rejected, "file_name", "left")
        .groupBy(F.coalesce("rejected", "kind").alias("outcome"))
        .agg(F.sum("n").alias("rows"))
    )


def edit_outcomes(edits: DataFrame, plan: DataFrame) -> DataFrame:
    """Score edits by what became of them.  Of the edits of one SKU and market in
    the plan, the latest is used and the others are superseded."""
    known = plan.select("sku", "market", F.lit(True).alias("known"))
    per_cell = edit_ops.latest_edits(edits).join(known, ["sku", "market"], "left")
    n, hit = F.col("edit_count"), F.col("known").isNotNull()
    sums = per_cell.agg(
        F.count_if(hit).alias("used"),
        F.coalesce(F.sum(F.when(hit, n - 1)), F.lit(0)).alias("superseded"),
        F.coalesce(F.sum(F.when(~hit, n)), F.lit(0)).alias("unmatched"),
    )
    delivered = edits.agg(F.count(F.lit(1)).alias("delivered"))
    counts = sums.withColumn("redelivered", delivered.scalar() - F.col("used") - F.col("superseded") - F.col("unmatched"))
    return counts.unpivot([], ["used", "superseded", "unmatched", "redelivered"], "outcome", "rows")


def run_season_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the season of a folder of input tables and say what became of every
    row: input_table, outcome, rows.  The tables go to the shared work folder."""
    names = ("catalog_skus", "budget_rows", "sales_csv", "score_edits")
    folder = plan_season_job(
        spark,
        *(table_path(data_dir, name) for name in names),
        out_path=new_work_path(spark, "season"),
        markets_path=table_path(data_dir, "market_list"),
    )
    return spark.read.parquet(f"{folder}/row_outcomes")
