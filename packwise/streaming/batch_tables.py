"""Idempotent micro-batch outputs for ``foreachBatch`` sinks.

Tables are kept in parts by a hash of some key columns.  A micro-batch reads
and writes only the parts it touches, each in a new folder, and then appends
one commit row that lists which folder holds each part from now on.  Readers
follow the last commit row, and a batch found committed is skipped when the
stream replays it after a restart.  So a batch that fails half-way leaves
nothing visible, and a replay never counts twice -- without deleting files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("_batch", T.LongType(), False),
        T.StructField("_attempt", T.StringType(), False),
        # table name -> part -> the attempt that wrote it last
        T.StructField("_parts", T.MapType(T.StringType(), T.MapType(T.IntegerType(), T.StringType()))),
    ]
)
PARTS = 64


def part_of(*keys: str) -> Column:
    """The part that rows with these key values belong to."""
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")


def parts_of(df: DataFrame, *keys: str) -> list[int]:
    """The parts that ``df`` has rows of, ``PARTS`` at most."""
    return sorted(row[0] for row in df.select(part_of(*keys)).distinct().collect())


def write_in_parts(df: DataFrame, keys: Iterable[str], path: str, mode: str = "error") -> None:
    """One folder per part; a large part is written by several tasks."""
    placed = df.withColumn("_part", part_of(*keys)).hint("rebalance", F.col("_part"))
    placed.write.mode(mode).partitionBy("_part").parquet(path)


class BatchTables:
    """A folder of tables that one stream keeps current, batch by batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._written: dict[str, dict[int, str]] = {}

    def _path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def commits(self) -> DataFrame:
        if not self._exists(COMMITS):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._path(COMMITS))

    def _last_commit(self):
        return self.commits().orderBy(F.col("_batch").desc()).first()

    def is_committed(self, batch_id: int) -> bool:
        return self.commits().where(F.col("_batch") == batch_id).limit(1).count() > 0

    def new_attempt(self) -> str:
        self._written = {}
        return uuid.uuid4().hex

    def commit(self, batch_id: int, attempt: str) -> None:
        """Make all that this attempt wrote visible at once."""
        last = self._last_commit()
        parts = dict(last["_parts"]) if last else {}
        for name, written in self._written.items():
            parts[name] = parts.get(name, {}) | written
        row = self.spark.createDataFrame([(batch_id, attempt, parts)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._path(COMMITS))

    def stage(self, name: str, df: DataFrame, attempt: str) -> DataFrame:
        """Write a batch's rows once and read them back, free of their lineage."""
        path = f"{self._path(name)}/{attempt}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_parts(
        self, name: str, df: DataFrame, keys: Iterable[str], parts: list[int], attempt: str
    ) -> DataFrame:
        """Put ``df`` in place of the given parts of a table; returns what was written."""
        write_in_parts(df, keys, f"{self._path(name)}/_attempt={attempt}")
        self._written[name] = dict.fromkeys(parts, attempt)
        return self._read(name, df.schema, self._written[name])

    def read_parts(
        self, name: str, schema: T.StructType, parts: list[int] | None = None, pending: bool = False
    ) -> DataFrame:
        """A table, or some of its parts, as of the last committed batch; with
        ``pending``, including what the current attempt has written."""
        last = self._last_commit()
        held = (last["_parts"].get(name) or {}) if last else {}
        if pending:
            held = held | self._written.get(name, {})
        return self._read(name, schema, {p: a for p, a in held.items() if parts is None or p in parts})

    def _read(self, name: str, schema: T.StructType, held: dict[int, str]) -> DataFrame:
        if not held:
            return self.spark.createDataFrame([], schema)
        placed = T.StructType([*schema.fields, *_PLACE])
        folders = [f"{self._path(name)}/_attempt={attempt}" for attempt in sorted(set(held.values()))]
        rows = self.spark.read.schema(placed).option("basePath", self._path(name)).parquet(*folders)
        valid = [f"{attempt}/{part}" for part, attempt in held.items()]
        return rows.where(F.concat_ws("/", "_attempt", "_part").isin(valid)).select(*schema.fieldNames())

    def append(self, name: str, df: DataFrame, keys: Iterable[str], attempt: str) -> None:
        """Add rows to a table whose earlier rows all stay."""
        write_in_parts(df.withColumn("_attempt", F.lit(attempt)), keys, self._path(name), mode="append")

    def read_appended(self, name: str, schema: T.StructType, parts: list[int], attempt: str) -> DataFrame:
        """Some parts of an appended table: committed rows and those of ``attempt``."""
        folders = [f"{name}/_part={part}" for part in parts]
        folders = [self._path(folder) for folder in folders if self._exists(folder)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, _PLACE[0]])).parquet(*folders)
        this = self.spark.range(1).select(F.lit(attempt).alias("_attempt"))
        valid = self.commits().select("_attempt").union(this)
        return rows.join(valid, "_attempt", "left_semi").select(*schema.fieldNames())


_PLACE = [T.StructField("_attempt", T.StringType()), T.StructField("_part", T.IntegerType())]
