"""Saved plans compared by hand-made rows."""

from packwise.operators.saved_plans import compare_saved_plans
from packwise.sources.markets import Market


def test_changes_between_two_plans(spark):
    markets = (Market("GT", 0, "units_gt", "score_gt", "GT"), Market("ES", 1, "units_es", "score_es", "ES"))
    rows = [
        ("A", 0, "1", 5.0, None, 12, None),
        ("A", 1, "1", 9.0, 9.0, 99, 99),
        ("A", 2, None, 1.0, 1.0, 0, 0),
        ("B", 0, "1", 5.0, 0.0, 12, 0),
        ("B", 1, "2", None, 3.0, None, 24),
    ]
    plans = spark.createDataFrame(
        rows, "plan_id string, row_ord long, sku string, score_gt double, score_es double, units_gt long, units_es long"
    )
    got = {tuple(r) for r in compare_saved_plans(plans, "A", "B", markets).collect()}
    assert got == {
        ("1", "ES", "changed", None, 0.0, 0, 0),
        ("2", "GT", "added", None, None, None, 0),
        ("2", "ES", "added", None, 3.0, None, 24),
        ("nan", "GT", "removed", 1.0, None, 0, None),
        ("nan", "ES", "removed", 1.0, None, 0, None),
    }
    assert compare_saved_plans(plans, "A", "A", markets).count() == 0
    assert compare_saved_plans(plans, "A", "Z", markets).count() == 4
