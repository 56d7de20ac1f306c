"""Queries and jobs over a made-up catalog of four SKUs, with results worked
out by hand."""

from datetime import date, datetime

import pytest

from packwise.plans import queries

CATALOG = (
    "row_ord long, sku string, style string, color string, division string, catalog_group string, price double,"
    " outsole string, key_item string, features string, description string, score_gt string, score_es string,"
    " `buyer.note` string"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("season")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{base}/{name}.parquet")

    def sku(order, sku, style, division, group, price, gt, es):
        return (order, sku, style, "red", division, group, price, "o", "k", "f", "d", gt, es, f"note {order}")

    write(
        "catalog_skus",
        [
            sku(0, "10", "S2", "B M", "G2", 50.0, "6", "x"),
            sku(1, "11", "S1", "A W", "G1", 40.0, "6", "0"),
            sku(2, "12", "S2", "B M", "G2", 55.0, "2", None),
            sku(3, "13", "S3", "C M", "G1", 60.0, "5", "11"),
            sku(4, "10", "S9", "B M", "G2", 1.0, None, None),
        ],
        CATALOG,
    )
    budget = [(0, "B M", 30.5, 24.0), (1, "A W", 12.0, None), (2, "B M", 99.0, 99.0), (3, "Z K", 5.0, 5.0), (4, "SUM", 1.0, 1.0)]
    write("budget_rows", budget, "row_ord long, division string, gt double, es double")
    markets = [("GT", 0, "units_gt", "score_gt", "GT"), ("ES", 1, "units_es", "score_es", "ES")]
    write("market_list", markets, "market string, market_ord int, units_column string, score_column string, sales_country string")
    when = datetime(2025, 3, 1, 12)
    edits = [(1, "13", "GT", "", when), (2, "10", "GT", "9", when), (3, "10", "GT", "1", when), (3, "10", "GT", "1", when)]
    write("score_edits", edits, "edit_seq long, sku string, market string, score_text string, submitted_at timestamp")
    return str(base)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_lists_and_cards(spark, folder):
    assert rows(queries.list_styles(spark, folder)) == {("A W", "S1", 1), ("B M", "S2", 1), ("C M", "S3", 1)}
    cards = queries.style_cards(spark, folder).select("style", "first_row_ord", "position", "price", "skus").collect()
    assert sorted(map(tuple, cards)) == [("S1", 1, 2, 40.0, ["11"]), ("S2", 0, 1, 50.0, ["10", "12"]), ("S3", 3, 3, 60.0, ["13"])]


def test_findings(spark, folder):
    assert rows(queries.budget_issues(spark, folder)) == {
        ("repeated_division", "B M", None, 2),
        ("no_catalog_division", "Z K", None, 3),
        ("missing_division", "C M", None, None),
        ("fractional_cell", "B M", "GT", 0),
        ("null_cell", "A W", "ES", 1),
    }
    assert rows(queries.unbudgeted_groups(spark, folder)) == {("C M", "GT", 1, 5.0), ("C M", "ES", 1, 11.0)}
    issues = queries.catalog_score_issues(spark, folder).select("row_ord", "sku", "market", "raw")
    assert rows(issues) == {(0, "10", "ES", "x"), (3, "13", "ES", "11")}


def test_plan_with_catalog_columns(spark, folder):
    assert rows(queries.catalog_group_listing(spark, folder, "G2")) == {
        ("G2", "S2", "B M", "10", "GT", 6.0, 24),
        ("G2", "S2", "B M", "12", "GT", 2.0, 12),
        ("G2", "S2", "B M", "10", "ES", None, 0),
        ("G2", "S2", "B M", "12", "ES", None, 0),
    }
    assert rows(queries.approx_coverage(spark, folder)) == {("GT", 2.0, 3.0, 4.0), ("ES", 0.0, 0.0, 4.0)}


def test_edits(spark, folder):
    coverage = rows(queries.coverage_after_edits(spark, folder))
    assert (None, "GT", 2, 3, 2, 3, 3, 4) in coverage
    assert ("C M", "GT", 0, 0, 0, 0, 1, 1) in coverage
    day = date(2025, 3, 1)
    assert rows(queries.plan_change_log(spark, folder)) == {(day, "10", "GT", 24, 12), (day, "12", "GT", 12, 24)}
