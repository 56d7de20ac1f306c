"""Streaming jobs over inputs split into several landed files, with a stop
and restart in the middle."""

import pathlib
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from packwise.operators import edits as edit_ops
from packwise.plans import queries
from packwise.plans.inputs import PlanningInputs
from packwise.streaming import edits_stream
from packwise.streaming.batch_tables import BatchTables
from packwise.streaming.edits_stream import run_score_edit_stream
from packwise.streaming.sales_stream import run_sales_stream


def land(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, in order of ``key``, into ``folder``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")


def test_score_stream_with_restart(spark, tiny):
    inp = PlanningInputs(spark, tiny)
    work = tempfile.mkdtemp(prefix="packwise-test-")
    edits = inp.edits()
    land(edits.where(F.col("edit_seq") % 2 == 0), f"{work}/landing", 2, "edit_seq")
    clean = inp.clean_catalog()
    run_score_edit_stream(spark, f"{work}/landing", clean, inp.markets, f"{work}/out", f"{work}/ckpt")
    # more files land, including redelivered copies, then the job restarts
    land(edits.where(F.col("edit_seq") % 2 == 1).unionByName(edits.limit(50)), f"{work}/landing2", 2, "edit_seq")
    for p in ("part-001", "part-002"):
        spark.read.parquet(f"{work}/landing2/{p}").write.parquet(f"{work}/landing/late-{p}")
    current = run_score_edit_stream(
        spark, f"{work}/landing", clean, inp.markets, f"{work}/out", f"{work}/ckpt"
    )
    got = {(r.sku, r.market): (r.edit_seq, r.edit_count) for r in current.collect()}
    keys = inp.scores_long().select("sku", "market")
    expect = edit_ops.latest_edits(edits).join(keys, ["sku", "market"])
    assert got == {(r.sku, r.market): (r.edit_seq, r.edit_count) for r in expect.collect()}


def folder_tables(spark, tiny, parts=3):
    """A copy of the tables in which the streamed ones are folders of part
    files with their rows out of order."""
    work = tempfile.mkdtemp(prefix="packwise-test-")
    for name in ("catalog_skus", "budget_rows", "market_list", "sales_csv", "score_edits"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        if name in ("sales_csv", "score_edits"):
            table = table.repartition(parts, F.rand(7))
        table.write.parquet(f"{work}/{name}.parquet")
    return work


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_plan_refresh_over_several_batches(spark, tiny):
    inp, work = PlanningInputs(spark, folder_tables(spark, tiny)), tempfile.mkdtemp(prefix="packwise-test-")
    plan = edits_stream.run_plan_refresh_stream(
        spark, f"{inp.data_dir}/score_edits.parquet", inp.scores_long(), inp.budget_long(), f"{work}/out", f"{work}/ckpt"
    )
    assert rows(plan) == rows(queries.reallocate_after_edits(spark, tiny))


def test_a_batch_rewrites_only_the_parts_it_touches(spark):
    """Made-up sales files: the second of three batches concerns one month, the
    last one spoils a file that counted in two."""
    work = tempfile.mkdtemp(prefix="packwise-test-")
    header = "Anio,Mes,Dia,U_Division,U_Genero,Cantidad"
    arrivals = [
        [(f"ventas_GT-{i}.csv", 1, header) for i in range(20)]
        + [(f"ventas_GT-{i}.csv", 2 + m, f"2023,{1 + (i + m) % 12},5,ATHLETIC,M,{i + 1}") for i in range(20) for m in (0, 1)],
        [("ventas_RD-new.csv", 1, header), ("ventas_RD-new.csv", 2, "2024,3,1,ATHLETIC,M,7")],
        [("ventas_GT-0.csv", 4, "2023,2,31,ATHLETIC,M,1")],
    ]
    parts, sums = [], []
    for n, rows_ in enumerate(arrivals):
        spark.createDataFrame(rows_, "file_name string, line_no long, line string").coalesce(1).write.parquet(f"{work}/in/{n}")
        monthly, rejects = run_sales_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt")
        parts.append(BatchTables(spark, f"{work}/out").commits().orderBy(F.desc("_batch")).first()["_parts"])
        sums.append({(r.year_month, r.country): r.sales for r in monthly.collect()})

    def rewritten(table, batch):
        return sum(parts[batch - 1][table].get(p) != attempt for p, attempt in parts[batch][table].items())

    assert [rewritten(t, 1) for t in ("verdicts", "file_months", "monthly_sales")] == [1, 1, 1]
    assert rewritten("verdicts", 2) == 1 and rewritten("monthly_sales", 2) in (1, 2)
    assert sums[1] == sums[0] | {("2024-03", "RD"): 7.0}
    # File 0 counted 1 in January and in February.
    assert sums[2] == sums[1] | {(m, "GT"): sums[1][m, "GT"] - 1 for m in ("2023-01", "2023-02")}
    assert [tuple(r) for r in rejects.collect()] == [("ventas_GT-0.csv", "bad_date")]
