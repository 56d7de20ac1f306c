"""A season planned in one run: its tables, and what became of every input row."""

import os

import pytest

from packwise.plans import queries, season
from packwise.session import table_path

INPUTS = ("catalog_skus", "budget_rows", "sales_csv", "score_edits")


def plan_season(spark, data_dir, out, **changed):
    paths = {name: table_path(data_dir, name) for name in INPUTS} | changed
    return season.plan_season_job(
        spark, *(paths[name] for name in INPUTS), out_path=out, markets_path=table_path(data_dir, "market_list")
    )


def same_rows(left, right):
    assert left.columns == right.columns
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_outcomes_of_budget_rows_and_edits(spark):
    sheet = [(0, "A"), (1, None), (2, "B"), (3, "A"), (4, "A"), (5, None)]
    budget = spark.createDataFrame(sheet, "row_ord long, division string")
    assert dict(season.budget_outcomes(budget).collect()) == {
        "used": 2, "null_division": 1, "repeated_division": 2, "footer": 1,
    }
    edits = [(1, "s", "GT"), (1, "s", "GT"), (2, "s", "GT"), (3, "s", "ES"), (4, "t", "GT"), (4, "t", "GT"), (5, "s", "gt")]
    log = spark.createDataFrame([(*e, "5") for e in edits], "edit_seq long, sku string, market string, score_text string")
    plan = spark.createDataFrame([("s", "GT"), ("s", "ES")], "sku string, market string")
    assert dict(season.edit_outcomes(log, plan).collect()) == {
        "used": 2, "superseded": 1, "unmatched": 2, "redelivered": 2,
    }
    assert {n for _, n in season.edit_outcomes(log.limit(0), plan).collect()} == {0}


def test_failed_run_leaves_the_last_complete_one(spark, tiny, tmp_path):
    out = str(tmp_path / "season")
    first = plan_season(spark, tiny, out)
    broken = str(tmp_path / "edits.parquet")
    spark.createDataFrame([(1, "no score text")], "edit_seq long, sku string").write.parquet(broken)
    with pytest.raises(Exception, match="market"):
        plan_season(spark, tiny, out, score_edits=broken)
    assert season.latest_run(spark, out) == first
    assert spark.read.parquet(f"{first}/plan").count() > 0
