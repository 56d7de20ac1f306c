"""DuckDB SQL stating what some planning queries return.

Each constant is a complete query over the raw input tables, registered as
views under their table names (catalog_skus, budget_rows, market_list,
sales_csv, score_edits).  Tests run them in DuckDB and compare the result
with the Spark query of the same name.  The shared steps -- the clean
catalog, the long scores and the long budget -- are common table
expressions written once below.
"""

# Score text that counts as a number: trimmed ASCII decimal with optional
# sign, point and exponent.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_MARKETS = (("GT", "gt"), ("ES", "es"), ("RD", "rd"), ("HN TGU", "hn_tgu"), ("HN SPS", "hn_sps"))

_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CLEAN_CATALOG_CTE = (
    """
norm AS (
  SELECT CAST(row_ord AS BIGINT) AS row_ord,
         coalesce(CAST(sku AS VARCHAR), 'nan') AS sku,
         coalesce(CAST(style AS VARCHAR), 'nan') AS style,
         division, catalog_group, """
    + ", ".join(
        f"CASE WHEN regexp_matches(score_{m}, '{_NUMBER}') "
        f"THEN TRY_CAST(trim(score_{m}, {_TRIM}) AS DOUBLE) END AS score_{m}, "
        f"coalesce(units_{m}, 0) AS units_{m}"
        for _, m in _MARKETS
    )
    + """
  FROM catalog_skus
),
clean AS (
  SELECT n.* FROM norm n
  JOIN (SELECT sku, min(row_ord) AS row_ord FROM norm GROUP BY sku) f USING (sku, row_ord)
),
scores AS ("""
    + " UNION ALL ".join(
        f"SELECT row_ord, sku, style, division, '{code}' AS market, score_{m} AS score, units_{m} AS units FROM clean"
        for code, m in _MARKETS
    )
    + ")"
)

BUDGET_CTE = (
    """
body AS (SELECT * FROM budget_rows
         WHERE row_ord < (SELECT max(row_ord) FROM budget_rows) AND division IS NOT NULL),
kept AS (SELECT b.* FROM body b
         JOIN (SELECT division, min(row_ord) AS row_ord FROM body GROUP BY division) f USING (division, row_ord)),
budget AS ("""
    + " UNION ALL ".join(
        f"SELECT division, '{code}' AS market, row_ord, {m} AS raw_units, "
        f"CAST(coalesce(ceil({m} / 12) * 12, 0) AS BIGINT) AS units FROM kept"
        for code, m in _MARKETS
    )
    + ")"
)

PLAN_CTE = """
w AS (
  SELECT s.*, CAST(coalesce(CAST(score AS DECIMAL(38,6)) * 1000000, 0) AS HUGEINT) AS wt FROM scores s
),
g AS (SELECT division, market, sum(wt) AS total FROM w GROUP BY division, market),
q AS (
  SELECT w.*, g.total, CAST(coalesce(b.units // 12, 0) AS HUGEINT) AS packs
  FROM w JOIN g USING (division, market) LEFT JOIN budget b USING (division, market)
),
q2 AS (
  SELECT q.*,
         CASE WHEN total > 0 THEN (wt * packs) // total ELSE 0 END AS base,
         CASE WHEN total > 0 THEN (wt * packs) % total END AS rem
  FROM q
),
r AS (
  SELECT q2.*, packs - sum(base) OVER (PARTITION BY division, market) AS spare,
         row_number() OVER (PARTITION BY division, market ORDER BY rem DESC, row_ord) AS rk
  FROM q2
),
plan AS (
  SELECT division, sku, market, row_ord, score,
         CAST(12 * (base + CASE WHEN total > 0 AND rk <= spare THEN 1 ELSE 0 END) AS BIGINT) AS units
  FROM r
)"""

ALLOCATE_PURCHASE_PLAN_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT division, sku, market, row_ord, score, units FROM plan
"""

LOAD_BUDGET_SQL = f"""
WITH {BUDGET_CTE}
SELECT division, market, CAST(row_ord AS BIGINT) AS row_ord, raw_units, units FROM budget
"""

CATALOG_SCORES_LONG_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT s.row_ord, s.sku, s.style, s.division, s.market, CAST(m.market_ord AS INTEGER) AS market_ord,
       s.score, CAST(s.units AS BIGINT) AS units
FROM scores s JOIN market_list m USING (market)
"""

PURCHASE_STATUS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT division, """ + ", ".join(
    f"CAST(sum(CASE WHEN market = '{code}' THEN units ELSE 0 END) AS BIGINT) AS {m}" for code, m in _MARKETS
) + """, CAST(sum(units) AS BIGINT) AS total
FROM plan GROUP BY division
"""

SCORE_TOTALS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT division, market, coalesce(sum(score), 0.0) AS total_score,
       CAST(count(score) AS BIGINT) AS graded, CAST(count(*) AS BIGINT) AS skus
FROM scores GROUP BY division, market
"""

GRADED_COVERAGE_SQL = f"""
WITH {CLEAN_CATALOG_CTE},
levels AS (
  SELECT division, market, count(DISTINCT style) FILTER (WHERE score IS NOT NULL) AS gs,
         count(DISTINCT sku) FILTER (WHERE score IS NOT NULL) AS gk,
         count(DISTINCT style) AS st, count(DISTINCT sku) AS sk
  FROM scores GROUP BY division, market
  UNION ALL
  SELECT NULL, market, count(DISTINCT style) FILTER (WHERE score IS NOT NULL),
         count(DISTINCT sku) FILTER (WHERE score IS NOT NULL), count(DISTINCT style), count(DISTINCT sku)
  FROM scores GROUP BY market
)
SELECT division, market, CAST(gs AS BIGINT) AS graded_styles, CAST(gk AS BIGINT) AS graded_skus,
       CAST(st - gs AS BIGINT) AS remaining_styles, CAST(sk - gk AS BIGINT) AS remaining_skus
FROM levels
"""

PARSE_SCORE_EDITS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (edit_seq) * FROM score_edits ORDER BY edit_seq),
v AS (
  SELECT d.*, CASE WHEN regexp_matches(score_text, '{_NUMBER}')
                   THEN TRY_CAST(trim(score_text, {_TRIM}) AS DOUBLE) END AS value
  FROM d
)
SELECT edit_seq, sku, market, score_text, submitted_at,
       (score_text IS NULL OR score_text = '' OR coalesce(value BETWEEN 0 AND 10, false)) AS valid,
       (score_text IS NULL OR score_text = '') AS cleared,
       CASE WHEN value BETWEEN 0 AND 10 THEN value END AS score
FROM v
"""

CATALOG_QUARANTINE_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT n.row_ord, n.sku, f.kept AS kept_row_ord, 'repeated_sku' AS reason
FROM norm n JOIN (SELECT sku, min(row_ord) AS kept FROM norm GROUP BY sku) f USING (sku)
WHERE n.row_ord <> f.kept
"""

LIST_DIVISIONS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT division, CAST(row_number() OVER (ORDER BY division) AS BIGINT) AS position
FROM (SELECT DISTINCT division FROM clean)
"""

AVAILABLE_COUNTS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT division, CAST(count(DISTINCT style) AS BIGINT) AS styles, CAST(count(DISTINCT sku) AS BIGINT) AS skus
FROM clean GROUP BY division
UNION ALL
SELECT NULL, CAST(count(DISTINCT style) AS BIGINT), CAST(count(DISTINCT sku) AS BIGINT) FROM clean
"""

SELECTED_COVERAGE_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE},
p AS (SELECT plan.*, c.style FROM plan JOIN clean c USING (sku))
SELECT division, market,
       CAST(count(DISTINCT style) FILTER (WHERE units > 0) AS BIGINT) AS selected_styles,
       CAST(count(DISTINCT sku) FILTER (WHERE units > 0) AS BIGINT) AS selected_skus,
       CAST(count(DISTINCT style) AS BIGINT) AS available_styles,
       CAST(count(DISTINCT sku) AS BIGINT) AS available_skus
FROM p GROUP BY division, market
UNION ALL
SELECT NULL, market,
       CAST(count(DISTINCT style) FILTER (WHERE units > 0) AS BIGINT),
       CAST(count(DISTINCT sku) FILTER (WHERE units > 0) AS BIGINT),
       CAST(count(DISTINCT style) AS BIGINT), CAST(count(DISTINCT sku) AS BIGINT)
FROM p GROUP BY market
"""

SUGGESTION_MATRIX_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT sku, division, """ + ", ".join(
    f"CAST(sum(CASE WHEN market = '{code}' THEN units ELSE 0 END) AS BIGINT) AS {m}" for code, m in _MARKETS
) + """, CAST(sum(units) AS BIGINT) AS total
FROM plan GROUP BY sku, division
"""

BUDGET_SUMMARY_SQL = f"""
WITH {BUDGET_CTE},
wide AS (
  SELECT division, """ + ", ".join(
    f"CAST(sum(CASE WHEN market = '{code}' THEN units ELSE 0 END) AS BIGINT) AS {m}" for code, m in _MARKETS
) + """, CAST(sum(units) AS BIGINT) AS total
  FROM budget GROUP BY division
)
SELECT *, CAST(row_number() OVER (ORDER BY division) AS BIGINT) AS position FROM wide
"""

BUDGET_FOOTER_CHECK_SQL = """
WITH cells AS (""" + " UNION ALL ".join(
    f"SELECT row_ord, '{code}' AS market, {m} AS raw FROM budget_rows" for code, m in _MARKETS
) + """),
top AS (SELECT max(row_ord) AS f FROM budget_rows),
agg AS (
  SELECT market, max(raw) FILTER (WHERE row_ord = (SELECT f FROM top)) AS footer_units,
         sum(raw) FILTER (WHERE row_ord <> (SELECT f FROM top)) AS rows_sum
  FROM cells GROUP BY market
)
SELECT market, footer_units, rows_sum, footer_units - coalesce(rows_sum, 0) AS difference,
       coalesce(abs(footer_units - coalesce(rows_sum, 0)) < 0.001, false) AS matches
FROM agg
"""

SCORE_SHARES_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT division, sku, market, score,
       coalesce(score / nullif(sum(score) OVER (PARTITION BY division, market), 0), 0.0) AS share
FROM scores
"""

ORPHAN_SCORE_EDITS_SQL = f"""
WITH {CLEAN_CATALOG_CTE},
d AS (SELECT DISTINCT ON (edit_seq) * FROM score_edits ORDER BY edit_seq)
SELECT edit_seq, sku, market, score_text,
       CASE WHEN market NOT IN (SELECT market FROM market_list) THEN 'unknown_market' ELSE 'unknown_sku' END AS reason
FROM d
WHERE market NOT IN (SELECT market FROM market_list) OR sku NOT IN (SELECT sku FROM clean)
"""

SCORE_EDIT_SUMMARY_SQL = f"""
WITH p AS ({PARSE_SCORE_EDITS_SQL})
SELECT market, CAST(submitted_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS edits,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE cleared) AS BIGINT) AS cleared
FROM p GROUP BY market, CAST(submitted_at AS DATE)
"""

BUDGET_UTILIZATION_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE},
a AS (SELECT division, market, sum(units) AS allocated, count(*) AS skus, count(score) AS graded
      FROM plan GROUP BY division, market)
SELECT b.division, b.market, b.units AS budget,
       CAST(coalesce(a.allocated, 0) AS BIGINT) AS allocated,
       CAST(b.units - coalesce(a.allocated, 0) AS BIGINT) AS unallocated,
       CAST(coalesce(a.skus, 0) AS BIGINT) AS skus,
       CAST(coalesce(a.graded, 0) AS BIGINT) AS graded_skus
FROM budget b LEFT JOIN a USING (division, market)
"""

UNALLOCATED_BUDGET_GROUPS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE},
s AS (SELECT division, market, count(score) AS graded, max(score) AS top FROM scores GROUP BY division, market)
SELECT b.division, b.market, b.units AS budget,
       CASE WHEN s.graded IS NULL THEN 'no_skus' WHEN s.graded = 0 THEN 'ungraded' ELSE 'all_zero' END AS reason
FROM budget b LEFT JOIN s USING (division, market)
WHERE b.units > 0 AND (s.graded IS NULL OR s.graded = 0 OR s.top = 0)
"""

LIST_STYLES_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT division, style, CAST(row_number() OVER (PARTITION BY division ORDER BY style) AS BIGINT) AS position
FROM (SELECT DISTINCT division, style FROM clean)
"""

BUDGET_RANKING_SQL = f"""
WITH s AS ({BUDGET_SUMMARY_SQL})
SELECT division, gt, es, rd, hn_tgu, hn_sps, total,
       CAST(row_number() OVER (ORDER BY total DESC, division) AS BIGINT) AS position
FROM s
"""

BUDGET_HEAT_SCALE_SQL = f"""
WITH {BUDGET_CTE}
SELECT division, market, units,
       coalesce(CAST(units - min(units) OVER (PARTITION BY market) AS DOUBLE)
                / nullif(max(units) OVER (PARTITION BY market) - min(units) OVER (PARTITION BY market), 0), 0.0)
         AS scaled
FROM budget
"""

SELECTED_PLAN_ROWS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT division, sku, market, row_ord, score, units FROM plan WHERE units > 0
"""

GRADED_PLAN_ROWS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT division, sku, market, row_ord, score, units FROM plan WHERE score IS NOT NULL
"""

STYLE_PLAN_TOTALS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT c.style, p.market, CAST(sum(p.units) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE p.units > 0) AS BIGINT) AS bought_skus, CAST(count(*) AS BIGINT) AS skus
FROM plan p JOIN clean c USING (sku)
GROUP BY c.style, p.market
"""

PURCHASE_STATUS_HEAT_SCALE_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE},
u AS (SELECT division, market, CAST(sum(units) AS BIGINT) AS units FROM plan GROUP BY division, market)
SELECT division, market, units,
       coalesce(CAST(units - min(units) OVER (PARTITION BY division) AS DOUBLE)
                / nullif(max(units) OVER (PARTITION BY division) - min(units) OVER (PARTITION BY division), 0), 0.0)
         AS scaled
FROM u
"""

PLAN_CHANGES_VS_SAVED_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT p.division, p.sku, p.market, CAST(s.units AS BIGINT) AS saved_units, p.units AS new_units,
       CAST(p.units - s.units AS BIGINT) AS change
FROM plan p JOIN scores s USING (sku, market)
WHERE p.units <> s.units
"""

LIST_CATALOG_GROUPS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT catalog_group, first_row_ord, CAST(row_number() OVER (ORDER BY first_row_ord) AS BIGINT) AS position
FROM (SELECT catalog_group, min(row_ord) AS first_row_ord FROM clean GROUP BY catalog_group)
"""

PRODUCT_KEYS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}
SELECT row_ord, sku,
       coalesce(division, 'nan') || '_' || sku || '_' || coalesce(catalog_group, 'nan') AS product_key
FROM clean
"""

CATALOG_GROUP_STATUS_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE}
SELECT c.catalog_group, p.market, CAST(sum(p.units) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS skus
FROM plan p JOIN clean c USING (sku)
GROUP BY c.catalog_group, p.market
"""

COVERAGE_PROGRESS_LABELS_SQL = f"""
WITH g AS ({GRADED_COVERAGE_SQL})
SELECT division, market,
       printf('%d calificados, faltan %d', graded_styles, remaining_styles) AS styles_label,
       printf('%d calificados, faltan %d', graded_skus, remaining_skus) AS skus_label
FROM g
"""

DIVISION_OVERVIEW_SQL = f"""
WITH {CLEAN_CATALOG_CTE}, {BUDGET_CTE}, {PLAN_CTE},
b AS (SELECT division, sum(units) AS budget FROM budget GROUP BY division),
a AS (
  SELECT division, sum(units) AS allocated,
         count(DISTINCT sku) FILTER (WHERE units > 0) AS bought_skus,
         count(DISTINCT sku) FILTER (WHERE score IS NOT NULL) AS graded_skus
  FROM plan GROUP BY division
),
c AS (SELECT division, count(DISTINCT style) AS styles, count(DISTINCT sku) AS skus FROM clean GROUP BY division)
SELECT c.division, CAST(coalesce(b.budget, 0) AS BIGINT) AS budget, CAST(coalesce(a.allocated, 0) AS BIGINT) AS allocated,
       CAST(c.styles AS BIGINT) AS styles, CAST(c.skus AS BIGINT) AS skus,
       CAST(coalesce(a.bought_skus, 0) AS BIGINT) AS bought_skus, CAST(coalesce(a.graded_skus, 0) AS BIGINT) AS graded_skus
FROM c LEFT JOIN a USING (division) LEFT JOIN b USING (division)
"""

QUERIES = {
    "allocate_purchase_plan": ALLOCATE_PURCHASE_PLAN_SQL,
    "load_budget": LOAD_BUDGET_SQL,
    "catalog_scores_long": CATALOG_SCORES_LONG_SQL,
    "purchase_status": PURCHASE_STATUS_SQL,
    "score_totals": SCORE_TOTALS_SQL,
    "graded_coverage": GRADED_COVERAGE_SQL,
    "parse_score_edits": PARSE_SCORE_EDITS_SQL,
    "catalog_quarantine": CATALOG_QUARANTINE_SQL,
    "list_divisions": LIST_DIVISIONS_SQL,
    "available_counts": AVAILABLE_COUNTS_SQL,
    "selected_coverage": SELECTED_COVERAGE_SQL,
    "suggestion_matrix": SUGGESTION_MATRIX_SQL,
    "budget_summary": BUDGET_SUMMARY_SQL,
    "budget_footer_check": BUDGET_FOOTER_CHECK_SQL,
    "score_shares": SCORE_SHARES_SQL,
    "orphan_score_edits": ORPHAN_SCORE_EDITS_SQL,
    "score_edit_summary": SCORE_EDIT_SUMMARY_SQL,
    "budget_utilization": BUDGET_UTILIZATION_SQL,
    "unallocated_budget_groups": UNALLOCATED_BUDGET_GROUPS_SQL,
    "list_styles": LIST_STYLES_SQL,
    "budget_ranking": BUDGET_RANKING_SQL,
    "budget_heat_scale": BUDGET_HEAT_SCALE_SQL,
    "selected_plan_rows": SELECTED_PLAN_ROWS_SQL,
    "graded_plan_rows": GRADED_PLAN_ROWS_SQL,
    "style_plan_totals": STYLE_PLAN_TOTALS_SQL,
    "purchase_status_heat_scale": PURCHASE_STATUS_HEAT_SCALE_SQL,
    "plan_changes_vs_saved": PLAN_CHANGES_VS_SAVED_SQL,
    "list_catalog_groups": LIST_CATALOG_GROUPS_SQL,
    "product_keys": PRODUCT_KEYS_SQL,
    "catalog_group_status": CATALOG_GROUP_STATUS_SQL,
    "coverage_progress_labels": COVERAGE_PROGRESS_LABELS_SQL,
    "division_overview": DIVISION_OVERVIEW_SQL,
}
