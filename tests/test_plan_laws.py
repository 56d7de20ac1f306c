"""Laws of the catalog, plan, edit and export queries on the small tables."""

from pyspark.sql import functions as F

from packwise.plans import queries as q


def test_quarantine_and_clean_partition_rows(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/catalog_skus.parquet").select("row_ord").collect()
    kept = {r.row_ord for r in q.load_catalog(spark, tiny).select("row_ord").collect()}
    aside = {r.row_ord for r in q.catalog_quarantine(spark, tiny).select("row_ord").collect()}
    assert not kept & aside
    assert kept | aside == {r.row_ord for r in raw}


def test_plan_sums_to_budget_when_graded(spark, tiny):
    plan = q.allocate_purchase_plan(spark, tiny)
    util = q.budget_utilization(spark, tiny).collect()
    weights = {
        (r.division, r.market): r.total_score for r in q.score_totals(spark, tiny).collect()
    }
    for r in util:
        if weights.get((r.division, r.market), 0) > 0:
            assert r.allocated == r.budget
        else:
            assert r.allocated == 0
    assert plan.where(F.col("units") % 12 != 0).count() == 0


def test_one_division_equals_its_slice(spark, tiny):
    whole = {tuple(r) for r in q.allocate_purchase_plan(spark, tiny).where(F.col("division") == "ATHLETIC M").collect()}
    one = {tuple(r) for r in q.allocate_one_division(spark, tiny, "ATHLETIC M").collect()}
    assert whole == one


def test_pack_twelve_equals_plan(spark, tiny):
    a = {tuple(r) for r in q.allocate_with_pack_size(spark, tiny, pack=12).collect()}
    b = {tuple(r) for r in q.allocate_purchase_plan(spark, tiny).collect()}
    assert a == b


def test_change_log_replays_to_reallocation(spark, tiny):
    initial = {(r.sku, r.market): r.units for r in q.allocate_purchase_plan(spark, tiny).collect()}
    for r in sorted(q.plan_change_log(spark, tiny).collect(), key=lambda r: r.day):
        assert initial[(r.sku, r.market)] == r.units_before
        initial[(r.sku, r.market)] = r.units_after
    final = {(r.sku, r.market): r.units for r in q.reallocate_after_edits(spark, tiny).collect()}
    assert initial == final


def test_resume_reproduces_reallocation(spark, tiny):
    resumed = q.resume_plan_from_export(spark, tiny).collect()
    assert all(r.units == r.stored_units for r in resumed)
    realloc = {(r.sku, r.market): (r.score, r.units) for r in q.reallocate_after_edits(spark, tiny).collect()}
    assert {(r.sku, r.market): (r.score, r.units) for r in resumed} == realloc


def test_division_suggestions_sum_to_status(spark, tiny):
    rows = q.division_suggestions(spark, tiny, "ATHLETIC M").collect()
    status = [r for r in q.purchase_status(spark, tiny).collect() if r.division == "ATHLETIC M"][0]
    assert sum(r.gt for r in rows) == status.gt
    assert sum(r.total for r in rows) == status.total
