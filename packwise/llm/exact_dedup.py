"""Exact deduplication of documents as a stateful stream.

Documents arrive as a stream.  A streaming aggregation keyed by the SHA-256 of
the normalised text keeps, without expiry and on disk (RocksDB), the smallest
doc_id seen, how many rows carried the text, and the file that holds the
smallest doc_id.  Each micro-batch appends the keys it changed to a table of
classes; the smallest id only falls and the count only grows, so re-delivered
appends after a restart change nothing.

``resolve`` then gives every document its class and compares the full text of
each member with that of the document that stays.  Only built-in functions
run on the executors.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packwise.session import materialize, new_work_path

# State lives in RocksDB on local disk and is backed up to the progress folder
# as a log of changes.  Without fallocate a small partition takes little room.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


@contextmanager
def _session_conf(spark: SparkSession, settings: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_classes(arriving: DataFrame, classes_path: str, progress_path: str) -> None:
    """Consume all documents that have arrived (doc_id, text, source file in
    ``_metadata``) and append the changed classes to ``classes_path``.

    A later call with the same two folders goes on where the last one stopped.
    """
    spark = arriving.sparkSession
    state = (
        arriving.select(
            F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
            "doc_id",
            F.col("_metadata.file_name").alias("file"),
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
            F.min_by("file", "doc_id").alias("locator"),
        )
    )

    def save(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{classes_path}/batch={batch_id}")

    with _session_conf(spark, _STATE):
        (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", progress_path)
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
            .awaitTermination()
        )


def latest_classes(spark: SparkSession, classes_path: str) -> DataFrame:
    """One row per distinct text: digest, keep_id, group_size, locator."""
    return (
        spark.read.schema("digest binary, keep_id long, group_size long, locator string, batch int")
        .parquet(classes_path)
        .groupBy("digest")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
            F.min_by("locator", "keep_id").alias("locator"),
        )
    )


def resolve(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    On every hit (a class of several rows) the whole normalised text is
    compared with that of the document that stays.  Should two different texts
    ever share a SHA-256, the query fails rather than drop one of them.  Of
    repeated rows with the smallest doc_id each counts as kept.  Rows with a
    null doc_id never stay unless no copy has an id.
    """
    spark = docs.sparkSession
    text = normalised(F.col("text"))
    hashed = docs.select("doc_id", text.alias("norm")).withColumn("digest", F.unhex(F.sha2("norm", 256)))
    placed = materialize(
        hashed.join(materialize(classes, "text-classes"), "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            "digest",
            F.when(F.col("group_size") > 1, F.col("norm")).alias("norm"),
        ),
        "placed-documents",
    )
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        stays.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    ]
    single = placed.filter("group_size = 1").select(*columns)
    keepers = materialize(
        placed.filter((F.col("group_size") > 1) & stays)
        .groupBy("digest")
        .agg(F.first("norm").alias("kept_text")),
        "kept-texts",
    )
    hits = placed.filter("group_size > 1").join(keepers, "digest")
    same = F.when(
        F.col("norm") != F.col("kept_text"), F.raise_error(F.lit("different texts share a SHA-256"))
    ).otherwise(F.col("group_size"))
    return single.unionByName(hits.withColumn("group_size", same).select(*columns))


def dedup_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream the documents table at ``path`` once and resolve every row.

    The table may be a file or a folder of Parquet files.
    """
    table = spark.read.parquet(path)
    classes_path = new_work_path(spark, "text-classes-log")
    # A glob that matches only the table itself lets a stream read a single file too.
    arriving = spark.readStream.schema(table.schema).parquet(f"{path[:-1]}[{path[-1]}]")
    track_classes(arriving, classes_path, new_work_path(spark, "text-classes-progress"))
    return resolve(table, latest_classes(spark, classes_path))
