"""Sales files as they land: keep monthly sales and the rejects list current.

The landing folder receives Parquet files of sales lines (``file_name``,
``line_no``, ``line``), in any order; the lines of one sales file may be spread
over several of them.  Every micro-batch stores its lines, then judges each
sales file it touches again on all lines stored so far, with the batch rules of
:mod:`packwise.sources.sales`.  A file's newest verdict replaces the one before,
and a line that arrives again counts once.  So once all lines have arrived, the
result is that of the batch job, whatever the order and however often the job
was restarted.

Lines and verdicts are kept in parts by file name, monthly sums by month.  A
verdict names the months its file counted in, so a batch reads and writes the
parts of its own files and of their months before and now, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.session import materialize, new_work_path, stream_path
from packwise.sources import sales as sales_src
from packwise.streaming.batch_tables import BatchTables, parts_of

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
REJECT_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("reason", T.StringType())])
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("division_gender", T.StringType()),
        T.StructField("sales", T.DoubleType()),
    ]
)


def read_sales_stream(
    spark: SparkSession, folder: str, files_per_trigger: int = 1
) -> DataFrame:
    """Sales lines as a stream of the Parquet files landing in ``folder``, a
    path or a pattern of paths."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


FILE_MONTHS_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), *MONTHLY_SCHEMA.fields])
VERDICT_SCHEMA = T.StructType(
    [
        *REJECT_SCHEMA.fields,
        T.StructField("accepted", T.BooleanType()),
        T.StructField("months", T.ArrayType(T.StringType())),
    ]
)


def replaced(before: DataFrame, touched: DataFrame, now: DataFrame) -> DataFrame:
    """Rows of the files a batch touched give way to the new ones."""
    return before.join(touched, "file_name", "left_anti").unionByName(now.select(*before.columns))


def run_sales_stream(
    spark: SparkSession,
    landing_folder: str,
    output_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Process all landed files; returns (monthly sales, rejects)."""
    tables = BatchTables(spark, output_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.is_committed(batch_id):
            return
        attempt = tables.new_attempt()
        touched = materialize(batch.select("file_name").distinct(), "touched-sales-files")
        file_parts = parts_of(touched, "file_name")
        tables.append("lines", batch, ["file_name"], attempt)
        lines = tables.read_appended("lines", LINE_SCHEMA, file_parts, attempt).join(touched, "file_name", "left_semi")
        files, months = sales_src.judge(
            materialize(lines.dropDuplicates(["file_name", "line_no"]), "touched-sales-lines")
        )
        months = tables.stage("judged_months", months, attempt)
        counted = months.groupBy("file_name").agg(F.collect_set("year_month").alias("months"))

        before = tables.read_parts("verdicts", VERDICT_SCHEMA, file_parts)
        left = before.join(touched, "file_name", "left_semi").select(F.explode("months").alias("year_month"))
        month_parts = parts_of(months.select("year_month").union(left), "year_month")
        verdicts = replaced(before, touched, files.join(counted, "file_name", "left"))
        tables.replace_parts("verdicts", verdicts, ["file_name"], file_parts, attempt)

        sums = replaced(tables.read_parts("file_months", FILE_MONTHS_SCHEMA, month_parts), touched, months)
        sums = tables.replace_parts("file_months", sums, ["year_month"], month_parts, attempt)
        monthly = sums.groupBy("year_month", "country", "division_gender").agg(
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales")
        )
        tables.replace_parts("monthly_sales", monthly, ["year_month"], month_parts, attempt)
        tables.commit(batch_id, attempt)

    query = (
        read_sales_stream(spark, landing_folder, files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rejects = tables.read_parts("verdicts", VERDICT_SCHEMA).where("not accepted").select(*REJECT_SCHEMA.fieldNames())
    return tables.read_parts("monthly_sales", MONTHLY_SCHEMA), rejects


def stream_sales_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales line table once through the ingest job (fresh
    checkpoint and output) and return the monthly sales."""
    out = new_work_path(spark, "stream-sales")
    monthly, _ = run_sales_stream(
        spark, stream_path(data_dir, "sales_csv"), f"{out}/tables", f"{out}/checkpoint", files_per_trigger=1_000
    )
    return monthly
