"""Styles left unfinished, while edits land late, twice and over a restart."""

from datetime import datetime

from packwise.session import new_work_path
from packwise.sources.markets import Market
from packwise.streaming.edits_stream import EDIT_SCHEMA
from packwise.streaming.stalled_grading import _touched_skus, run_stalled_grading_stream

MARKETS = (Market("GT", 0, "units_gt", "score_gt", "GT"), Market("ES", 1, "units_es", "score_es", "ES"))
CATALOG = (
    "row_ord long, sku string, style string, catalog_group string, division string,"
    " score_gt double, units_gt long, score_es double, units_es long"
)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def on(day, hour=0):
    return datetime(2026, 3, day, hour)


def test_list_follows_the_edits(spark):
    cells = [("a1", "A", None, 3.0), ("a2", "A", 5.0, None), ("a3", "A", None, None), ("b1", "B", None, None), ("n1", None, None, None), ("n2", None, None, None)]
    catalog = spark.createDataFrame([(i, sku, style, "G1", "D", gt, 0, es, 0) for i, (sku, style, gt, es) in enumerate(cells)], CATALOG)
    work = new_work_path(spark, "stalled-test")
    landed = []

    def after(*edits):
        landed.append(edits)
        rows = spark.createDataFrame(edits, EDIT_SCHEMA)
        rows.coalesce(1).write.parquet(f"{work}/landing/part-{len(landed):03d}")
        found = run_stalled_grading_stream(spark, f"{work}/landing", catalog, MARKETS, f"{work}/tables", f"{work}/progress")
        return set(map(tuple, found.collect()))

    first = (1, "a1", "GT", "7", on(1))
    assert after(first, (2, "n1", "ES", "7", on(1, 5)), (3, "b1", "GT", "7", on(1))) == set()
    # An edit of nothing known only tells how late it is; B has no SKU left to grade.
    stalled = {("A", "GT", on(1), 1), ("nan", "ES", on(1, 5), 1)}
    assert after((4, "zz", "GT", "7", on(8, 6)), first) == stalled
    # Exactly seven days are not more than seven; clearing a score opens a SKU again.
    assert after((5, "a2", "GT", "", on(1, 6))) == {("nan", "ES", on(1, 5), 1)}
    # A late edit with a lower number changes the time but not the score.
    assert after((0, "a2", "GT", "4", on(1, 2)), (9, "zz", "GT", "7", on(20))) == {("A", "GT", on(1, 6), 2), ("nan", "ES", on(1, 5), 1)}
    assert after((10, "n2", "ES", "1", on(2))) == {("A", "GT", on(1, 6), 2)}
    assert after((11, "a2", "GT", "1", on(3)), (12, "a3", "GT", "0", on(3))) == set()


def test_provider_of_the_session_stays(spark):
    before = spark.conf.get(PROVIDER)
    plain = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    catalog = spark.createDataFrame([(0, "a", "A", "G1", "D", None, 0, None, 0)], CATALOG)
    work = new_work_path(spark, "stalled-test")
    spark.createDataFrame([(1, "a", "GT", "x", on(1)), (2, "a", "XX", "1", on(28))], EDIT_SCHEMA).write.parquet(f"{work}/landing")
    try:
        spark.conf.set(PROVIDER, plain)
        found = run_stalled_grading_stream(spark, f"{work}/landing", catalog, MARKETS, f"{work}/tables", f"{work}/progress", files_per_trigger=99)
        assert [tuple(r) for r in found.collect()] == [("A", "GT", on(1), 1)]
        assert spark.conf.get(PROVIDER) == plain
    finally:
        spark.conf.set(PROVIDER, before)


def test_edits_are_combined_without_python(spark, capsys):
    """Millions of styles would each cost a call to Python; Spark's own aggregates hold the state."""
    edits = spark.createDataFrame([(1, "a", "GT", "7", on(3)), (2, "a", "GT", "", on(1)), (3, "zz", "GT", "7", on(2))], EDIT_SCHEMA)
    skus = spark.createDataFrame([("a", "GT", "A", True, 2)], "sku string, market string, style string, was_open boolean, open_skus long")
    touched = _touched_skus(edits, skus)
    assert set(map(tuple, touched.collect())) == {(True, "A", "GT", "a", on(3), False, True, 2), (False, "", "", "", on(2), True, False, 0)}
    capsys.readouterr()
    touched.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Pandas" not in plan
