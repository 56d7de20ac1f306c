"""Score edits as a stream: keep current scores and the plan up to date.

The edit log is read with Structured Streaming.  Redelivered rows are
dropped by a stateful de-duplication on ``edit_seq`` (the state lives in the
checkpoint, so a restart neither loses nor re-counts edits), and a streaming
aggregation keeps, per (sku, market), the edit with the highest
``edit_seq`` and the number of distinct edits -- whatever order rows arrive
in.  The current scores and the plan are kept in parts by division and market
(see :mod:`packwise.streaming.batch_tables`).  Each micro-batch reads and writes
only the parts in which it changed a score, and the plan refresh recomputes the
groups of those parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.functions.numeric import DEFAULT_PACK
from packwise.functions.scores import parse_score
from packwise.operators.allocation import GROUP, allocate
from packwise.operators.edits import apply_score_edits
from packwise.plans.inputs import PlanningInputs
from packwise.session import materialize, new_work_path, stream_path
from packwise.sources.catalog import scores_long
from packwise.streaming.batch_tables import BatchTables, parts_of, write_in_parts

EDIT_SCHEMA = T.StructType(
    [
        T.StructField("edit_seq", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("score_text", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("edit_seq", T.LongType()),
        T.StructField("score_text", T.StringType()),
        T.StructField("edit_count", T.LongType()),
    ]
)

CURRENT_SCHEMA = T.StructType(
    [
        *LATEST_SCHEMA.fields[:4],
        T.StructField("valid", T.BooleanType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("edit_count", T.LongType()),
    ]
)
# As stored: the division tells the part.
STORED_SCHEMA = T.StructType([*CURRENT_SCHEMA.fields, T.StructField("division", T.StringType())])

# Part files of a stored table that make up one micro-batch.
FILES_PER_BATCH = 1_000

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("division", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("units", T.LongType()),
        T.StructField("edited", T.BooleanType()),
    ]
)


def read_edit_stream(
    spark: SparkSession, folder: str, files_per_trigger: int = 1
) -> DataFrame:
    """The edit log as a stream of the Parquet files landing in ``folder``,
    a path or a pattern of paths, oldest first."""
    return (
        spark.readStream.schema(EDIT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def latest_edit_updates(stream: DataFrame, keys: DataFrame) -> DataFrame:
    """Streaming per-key winner: matched edits, de-duplicated by edit_seq,
    aggregated to the highest edit_seq and the distinct edit count."""
    matched = stream.join(keys, ["sku", "market"])
    return (
        matched.dropDuplicates(["edit_seq"])
        .groupBy("sku", "market")
        .agg(
            F.max_by(F.struct("edit_seq", "score_text"), "edit_seq").alias("_win"),
            F.count(F.lit(1)).alias("edit_count"),
        )
        .select(
            "sku",
            "market",
            F.col("_win.edit_seq").alias("edit_seq"),
            F.col("_win.score_text").alias("score_text"),
            F.col("edit_count").cast("long"),
        )
    )


def with_updates(current: DataFrame, changed: DataFrame) -> DataFrame:
    """The current edits after a batch: its winners replace those of the same
    key.  They already count every edit seen so far, so no history is read."""
    return current.join(changed.select("sku", "market"), ["sku", "market"], "left_anti").unionByName(
        current_from_batch(changed).select(*current.columns)
    )


def store_edits(tables: BatchTables, changed: DataFrame, parts: list[int], attempt: str) -> DataFrame:
    """Bring the given parts of the current scores up to date and return them."""
    known = tables.read_parts("current_scores", STORED_SCHEMA, parts)
    return tables.replace_parts("current_scores", with_updates(known, changed), GROUP, parts, attempt)


def run_score_edit_stream(
    spark: SparkSession,
    edits_folder: str,
    clean_catalog: DataFrame,
    markets,
    output_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Run the current-scores stream until all available edits are processed.

    Returns the current scores table.  Calling it again with the same
    folders resumes from the checkpoint.
    """
    keys = materialize(scores_long(clean_catalog, markets).select("sku", *GROUP), "edit-keys")
    tables = BatchTables(spark, output_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.is_committed(batch_id):
            return
        attempt = tables.new_attempt()
        changed = tables.stage("latest", batch.join(keys, ["sku", "market"]), attempt)
        store_edits(tables, changed, parts_of(changed, *GROUP), attempt)
        tables.commit(batch_id, attempt)

    updates = latest_edit_updates(
        read_edit_stream(spark, edits_folder, files_per_trigger), keys.select("sku", "market")
    )
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read_parts("current_scores", STORED_SCHEMA).select(*CURRENT_SCHEMA.fieldNames())


def run_plan_refresh_stream(
    spark: SparkSession,
    edits_folder: str,
    scores: DataFrame,
    budget_long: DataFrame,
    output_dir: str,
    checkpoint: str,
    pack: int = DEFAULT_PACK,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Keep the plan current while edits stream in.

    ``scores`` is the long catalog (one row per SKU and market).  Each
    micro-batch recomputes the parts of the plan in which a winning edit
    changed.  Returns the latest committed plan.
    """
    catalog_path = new_work_path(spark, "scores-in-parts")
    write_in_parts(scores, GROUP, catalog_path)
    catalog = spark.read.parquet(catalog_path)
    keys = catalog.select("sku", *GROUP)
    tables = BatchTables(spark, output_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.is_committed(batch_id):
            return
        attempt = tables.new_attempt()
        changed = tables.stage("latest", batch.join(keys, ["sku", "market"]), attempt)
        # The first batch plans everything.
        first = not tables.commits().limit(1).count()
        parts = parts_of(catalog if first else changed, *GROUP)
        current = store_edits(tables, changed, parts, attempt)
        edited = apply_score_edits(catalog.where(F.col("_part").isin(parts)).drop("_part"), current)
        plan = allocate(edited, budget_long, pack=pack, carry=("edited",))
        tables.replace_parts("plan", plan.select(*PLAN_SCHEMA.fieldNames()), GROUP, parts, attempt)
        tables.commit(batch_id, attempt)

    updates = latest_edit_updates(
        read_edit_stream(spark, edits_folder, files_per_trigger), keys.select("sku", "market")
    )
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not tables.commits().limit(1).count():
        edited = apply_score_edits(scores, spark.createDataFrame([], LATEST_SCHEMA))
        return allocate(edited, budget_long, pack=pack, carry=("edited",))
    return tables.read_parts("plan", PLAN_SCHEMA)


def current_from_batch(batch: DataFrame) -> DataFrame:
    p = parse_score(F.col("score_text"))
    return batch.select(
        "sku",
        "market",
        "edit_seq",
        "score_text",
        p["valid"].alias("valid"),
        p["score"].alias("score"),
        "edit_count",
        "division",
    )


def stream_score_edits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edit table once through the current-scores job (fresh
    checkpoint and output) and return the current scores."""
    inp = PlanningInputs(spark, data_dir)
    out = new_work_path(spark, "stream-score-edits")
    return run_score_edit_stream(
        spark,
        stream_path(data_dir, "score_edits"),
        inp.clean_catalog(),
        inp.markets,
        f"{out}/tables",
        f"{out}/checkpoint",
        files_per_trigger=FILES_PER_BATCH,
    )


def stream_plan_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edit table once through the plan refresh job and return
    the final plan."""
    inp = PlanningInputs(spark, data_dir)
    out = new_work_path(spark, "stream-plan-refresh")
    return run_plan_refresh_stream(
        spark,
        stream_path(data_dir, "score_edits"),
        inp.scores_long(),
        inp.budget_long(),
        f"{out}/tables",
        f"{out}/checkpoint",
        files_per_trigger=FILES_PER_BATCH,
    ).select(*PLAN_SCHEMA.fieldNames())
