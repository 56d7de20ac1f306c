"""Styles that a buyer began to grade in a market and then left unfinished.

A streaming aggregation keeps, per SKU and market, the winning edit and the time of
the last one.  They only ever move to higher edit numbers and later times, so disorder
and redelivery don't matter.  An edited SKU counts as graded or not by its winning
edit, the other SKUs of its style as in the catalog.

Each micro-batch reports the SKUs it touched.  They replace their former state in a
table, from which their styles are summed up again.  The list is then written anew
from all styles: time moves on for those without edits too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.functions.scores import parse_score
from packwise.functions.text import key_text
from packwise.plans.inputs import PlanningInputs
from packwise.session import RECOMMENDED_CONF, materialize, new_work_path, stream_path
from packwise.sources.catalog import scores_long
from packwise.streaming.batch_tables import PARTS, BatchTables, parts_of
from packwise.streaming.edits_stream import FILES_PER_BATCH, read_edit_stream

DEFAULT_DAYS = 7
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# ``matched`` is false for the one group of edits that match no SKU and market;
# they only tell how late it is.
_GROUP = ["matched", "style", "market"]
_KEYS = T.StructType().add("matched", "boolean").add("style", "string").add("market", "string")
LIST_SCHEMA = (
    T.StructType().add("style", "string").add("market", "string").add("last_edit", "timestamp_ntz").add("remaining_skus", "long")
)
_STYLES = T.StructType([*_KEYS, *T.StructType().add("last_edit", "timestamp_ntz").add("remaining_skus", "long")])
_EDITED = T.StructType(
    [
        *_KEYS,
        *T.StructType()
        .add("sku", "string")
        .add("last_edit", "timestamp_ntz")
        .add("graded", "boolean")
        .add("was_open", "boolean")
        .add("open_skus", "long"),
    ]
)


def _touched_skus(stream: DataFrame, skus: DataFrame) -> DataFrame:
    """The SKUs that a batch of edits touches, as they stand afterwards."""
    matched = F.col("open_skus").isNotNull()
    edits = stream.join(skus, ["sku", "market"], "left").select(
        matched.alias("matched"),
        *(F.when(matched, F.col(c)).otherwise("").alias(c) for c in ("style", "market", "sku")),
        "edit_seq",
        "submitted_at",
        parse_score("score_text")["score"].isNotNull().alias("graded"),
        F.coalesce("was_open", F.lit(False)).alias("was_open"),
        F.coalesce("open_skus", F.lit(0)).alias("open_skus"),
    )
    return edits.groupBy(*_GROUP, "sku").agg(
        F.max("submitted_at").alias("last_edit"),
        F.max_by("graded", "edit_seq").alias("graded"),
        F.max("was_open").alias("was_open"),
        F.max("open_skus").alias("open_skus"),
    )


def _styles_of(edited: DataFrame) -> DataFrame:
    """What is left to grade of each style and market, from its edited SKUs."""
    change = (~F.col("graded")).cast("long") - F.col("was_open").cast("long")
    return edited.groupBy(*_GROUP).agg(
        F.max("last_edit").alias("last_edit"), (F.max("open_skus") + F.sum(change)).alias("remaining_skus")
    )


def stalled_styles(styles: DataFrame, days: int) -> DataFrame:
    """Unfinished styles without an edit for more than ``days`` days before the latest edit of all."""
    now = styles.agg(F.max("last_edit").alias("now"))  # one row
    return (
        styles.join(F.broadcast(now), F.col("last_edit") < F.col("now") - F.make_dt_interval(F.lit(days)))
        .filter("matched and remaining_skus > 0")
        .select("style", "market", "last_edit", "remaining_skus")
    )


def run_stalled_grading_stream(
    spark: SparkSession,
    edits_folder: str,
    clean_catalog: DataFrame,
    markets,
    output_dir: str,
    checkpoint: str,
    days: int = DEFAULT_DAYS,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process all available edits and return the list as it stands: style, market,
    last_edit and remaining_skus.

    Calling it again with the same folders resumes from the checkpoint.  The list
    after each batch is table ``stalled`` in ``output_dir``.
    """
    cells = scores_long(clean_catalog, markets).select(
        "sku", "market", key_text("style").alias("style"), F.col("score").isNull().alias("was_open")
    )
    open_skus = cells.groupBy("style", "market").agg(F.count_if("was_open").alias("open_skus"))
    skus = materialize(cells.join(open_skus, ["style", "market"]), "skus-to-grade")
    tables = BatchTables(spark, output_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.is_committed(batch_id):
            return
        attempt = tables.new_attempt()
        touched = tables.stage("touched", batch, attempt)
        parts = parts_of(touched, *_GROUP)
        before = tables.read_parts("edited", _EDITED, parts)
        edited = before.join(touched, [*_GROUP, "sku"], "left_anti").unionByName(touched)
        edited = tables.replace_parts("edited", edited, _GROUP, parts, attempt)
        tables.replace_parts("styles", _styles_of(edited), _GROUP, parts, attempt)
        # Time passes for every style, so the list is made from all of them.
        stalled = stalled_styles(tables.read_parts("styles", _STYLES, pending=True), days)
        tables.replace_parts("stalled", stalled, ["style", "market"], list(range(PARTS)), attempt)
        tables.commit(batch_id, attempt)

    writer = (
        _touched_skus(read_edit_stream(spark, edits_folder, files_per_trigger), skus)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    # State on disk, not in memory; a stream takes the setting over when it starts.
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, RECOMMENDED_CONF[_PROVIDER])
    try:
        query = writer.start()
    finally:
        spark.conf.unset(_PROVIDER) if before is None else spark.conf.set(_PROVIDER, before)
    query.awaitTermination()
    return tables.read_parts("stalled", LIST_SCHEMA)


def stalled_grading(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Stream the edit table once and return the styles left unfinished."""
    inp = PlanningInputs(spark, data_dir)
    out = new_work_path(spark, "stalled-grading")
    return run_stalled_grading_stream(
        spark,
        stream_path(data_dir, "score_edits"),
        inp.clean_catalog(),
        inp.markets,
        f"{out}/tables",
        f"{out}/checkpoint",
        days,
        files_per_trigger=FILES_PER_BATCH,
    )
