"""Spark queries against the DuckDB statements of what they return."""

import os

import duckdb
import pytest

from packwise.plans import queries as q
from packwise.plans import query_sql

TABLES = ["catalog_skus", "budget_rows", "market_list", "sales_csv", "score_edits"]


def normalized(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(query_sql.QUERIES))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expected = normalized(con.execute(query_sql.QUERIES[name]).fetchall())
    got = normalized(tuple(r) for r in getattr(q, name)(spark, data_dir).collect())
    assert got == expected
