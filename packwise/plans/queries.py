"""Named planning queries over a folder of input tables.

Each function takes ``(spark, data_dir)`` -- ``data_dir`` holds the input
tables as ``<name>.parquet`` -- and returns a DataFrame.  Plan queries compute
the small table of weight classes when called, the rest is lazy.  They are the
building blocks of the jobs in :mod:`packwise.plans.jobs` and the catalogue of
reports a planning team runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packwise.functions.numeric import DEFAULT_PACK
from packwise.functions.scores import score_issue
from packwise.functions.text import key_text
from packwise.operators import (
    allocation,
    budget_proposal,
    change_log,
    change_points,
    feature_range,
    key_repair,
    market_overlap,
    reports,
    sales_reports,
    saved_plans,
    score_log,
    style_limits,
)
from packwise.operators import edits as edit_ops
from packwise.operators import misspelt_keys as misspelt
from packwise.session import materialize, new_work_path
from packwise.sources import catalog as catalog_src
from packwise.sources import export as export_src
from packwise.plans.inputs import PlanningInputs
from packwise.sources import budget as budget_src
from packwise.sources.markets import markets_frame

DEFAULT_DIVISION = "ATHLETIC M"
DEFAULT_CATALOG_GROUP = "G1"
CATALOG_COLUMNS = ("style", "catalog_group")


# ----------------------------------------------------------------- catalog


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean wide catalog: text keys, coerced scores, defaulted units,
    one row per SKU (its first row)."""
    return PlanningInputs(spark, data_dir).clean_catalog()


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows set aside because their SKU repeats an earlier row."""
    return PlanningInputs(spark, data_dir).quarantine()


def catalog_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept SKU and market with coerced score and stored units."""
    return PlanningInputs(spark, data_dir).scores_long().select(
        "row_ord", "sku", "style", "division", "market", "market_ord", "score", "units"
    )


# ------------------------------------------------------------------ budget


def load_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long budget: footer dropped, first row per division, rounded up to dozens."""
    return PlanningInputs(spark, data_dir).budget_long()


# -------------------------------------------------------------- allocation


def allocate_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every division-market budget split across its SKUs in whole dozens."""
    inp = PlanningInputs(spark, data_dir)
    return allocation.allocate(inp.scores_long(), inp.budget_long())


def allocate_one_division(spark: SparkSession, data_dir: str, division: str = DEFAULT_DIVISION) -> DataFrame:
    """The purchase suggestion for one division (exact text)."""
    inp = PlanningInputs(spark, data_dir)
    return allocation.allocate(inp.scores_long(), inp.budget_long(), division=division)


def allocate_with_pack_size(spark: SparkSession, data_dir: str, pack: int = 6) -> DataFrame:
    """The purchase plan in whole packs of ``pack`` units."""
    inp = PlanningInputs(spark, data_dir)
    return allocation.allocate(inp.scores_long(), inp.budget_long(pack=pack), pack=pack)


def allocation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota, floor packs, remainder rank and spare pack of every plan row."""
    inp = PlanningInputs(spark, data_dir)
    return allocation.allocation_breakdown(inp.scores_long(), inp.budget_long())


def unbudgeted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored division-market groups without a budget row."""
    inp = PlanningInputs(spark, data_dir)
    return allocation.unbudgeted_groups(inp.scores_long(), inp.budget_long())


def allocate_by_divisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase plan to which a raised budget only adds."""
    inp = PlanningInputs(spark, data_dir)
    return allocation.allocate(inp.scores_long(), inp.budget_long(), by_divisor=True)


def allocate_with_style_limits(
    spark: SparkSession, data_dir: str, limit: int = style_limits.DEFAULT_LIMIT
) -> DataFrame:
    """The purchase plan in which no style exceeds a maximum over all markets.

    The divisions that no such plan fits are also written to a table of their own.
    """
    inp = PlanningInputs(spark, data_dir)
    markets = [m.market for m in inp.markets]
    plan = style_limits.allocate_with_style_limits(inp.scores_long(), inp.budget_long(), markets, limit)
    plan = materialize(plan, "limited-plan")
    export_src.write_table(style_limits.divisions_without_plan(plan), new_work_path(spark, "divisions-without-plan"))
    return plan


def _plan(inp: PlanningInputs, pack: int = DEFAULT_PACK) -> DataFrame:
    return allocation.allocate(inp.scores_long(), inp.budget_long(pack=pack), pack=pack)


def _plan_with_catalog(inp: PlanningInputs) -> DataFrame:
    """Plan rows with each SKU's style and catalog group."""
    return allocation.allocate(inp.scores_long(), inp.budget_long(), carry=CATALOG_COLUMNS)


# ------------------------------------------------------------ catalog lists


def list_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog divisions in code-point order."""
    return reports.list_divisions(PlanningInputs(spark, data_dir).clean_catalog())


def list_catalog_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog groups in order of first appearance."""
    return reports.list_catalog_groups(PlanningInputs(spark, data_dir).clean_catalog())


def list_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each division's styles in code-point order."""
    return reports.list_styles(PlanningInputs(spark, data_dir).clean_catalog())


def style_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card per style with its first row's description and its SKUs."""
    return reports.style_cards(PlanningInputs(spark, data_dir).clean_catalog())


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The division_sku_group listing key of every catalog row."""
    return reports.product_keys(PlanningInputs(spark, data_dir).clean_catalog())


def smallest_feature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few styles per division that show every feature on offer."""
    return feature_range.smallest_feature_range(PlanningInputs(spark, data_dir).clean_catalog())


# ----------------------------------------------------------------- coverage


def available_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct styles and SKUs per division and overall."""
    return reports.available_counts(PlanningInputs(spark, data_dir).clean_catalog())


def selected_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought vs available styles and SKUs per division and market."""
    return reports.selected_coverage(_plan_with_catalog(PlanningInputs(spark, data_dir)))


def graded_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded and remaining styles and SKUs per division and market."""
    return reports.graded_coverage(PlanningInputs(spark, data_dir).scores_long())


def coverage_progress_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grading progress cell texts per division and market."""
    return reports.coverage_progress_labels(graded_coverage(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate bought styles/SKUs per market for very large plans."""
    return reports.approx_coverage(_plan_with_catalog(PlanningInputs(spark, data_dir)))


# ----------------------------------------------------------- plan summaries


def selected_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows that buy at least one unit."""
    return allocate_purchase_plan(spark, data_dir).where(F.col("units") > 0)


def graded_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows with a score (zero included)."""
    return allocate_purchase_plan(spark, data_dir).where(F.col("score").isNotNull())


def suggestion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per SKU with units per market and a total."""
    inp = PlanningInputs(spark, data_dir)
    return reports.suggestion_matrix(_plan(inp), inp.markets)


def division_suggestions(spark: SparkSession, data_dir: str, division: str = DEFAULT_DIVISION) -> DataFrame:
    """Suggestion matrix rows of one division's SKUs."""
    inp = PlanningInputs(spark, data_dir)
    matrix = reports.suggestion_matrix(_plan(inp), inp.markets)
    return reports.division_suggestions(matrix, inp.clean_catalog(), division)


def purchase_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated units by division and market with a row total."""
    inp = PlanningInputs(spark, data_dir)
    return reports.purchase_status(_plan(inp), inp.markets)


def purchase_status_heat_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated units scaled 0..1 across each division's markets."""
    return reports.purchase_status_heat_scale(_plan(PlanningInputs(spark, data_dir)))


def score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed scores and graded SKUs per division and market."""
    return reports.score_totals(PlanningInputs(spark, data_dir).scores_long())


def score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's share of its division-market score total."""
    return reports.score_shares(PlanningInputs(spark, data_dir).scores_long())


def style_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned units and bought SKUs per style and market."""
    return reports.style_plan_totals(_plan_with_catalog(PlanningInputs(spark, data_dir)))


def catalog_group_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated units and SKUs per catalog group and market."""
    return reports.catalog_group_status(_plan_with_catalog(PlanningInputs(spark, data_dir)))


def catalog_group_listing(spark: SparkSession, data_dir: str, catalog_group: str = DEFAULT_CATALOG_GROUP) -> DataFrame:
    """One catalog group's plan rows; the plan itself covers the whole catalog."""
    rows = _plan_with_catalog(PlanningInputs(spark, data_dir))
    return rows.where(F.col("catalog_group") == F.lit(catalog_group)).select(
        "catalog_group", "style", "division", "sku", "market", "score", "units"
    )


def plan_changes_vs_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows whose units differ from those saved in the catalog."""
    inp = PlanningInputs(spark, data_dir)
    return reports.plan_changes_vs_saved(_plan(inp), inp.scores_long())


def division_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget, allocation and coverage, one row per division."""
    inp = PlanningInputs(spark, data_dir)
    return reports.division_overview(inp.budget_long(), _plan(inp), inp.clean_catalog(), inp.scores_long())


# ------------------------------------------------------------------- budget


def budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded budget per division and market with a total, by division."""
    inp = PlanningInputs(spark, data_dir)
    return reports.budget_summary(inp.budget_long(), inp.markets)


def budget_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget table ranked by total, largest first."""
    return reports.budget_ranking(budget_summary(spark, data_dir))


def budget_heat_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget units scaled 0..1 within each market."""
    return reports.budget_heat_scale(PlanningInputs(spark, data_dir).budget_long())


def budget_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The footer row against the sum of the rows above it, per market."""
    inp = PlanningInputs(spark, data_dir)
    raw = inp.budget_raw()
    cells = budget_src.budget_cells(raw, inp.markets)
    return reports.budget_footer_check(cells, budget_src.footer_row_ord(raw))


def budget_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, unmatched or missing divisions and blank or fractional cells."""
    inp = PlanningInputs(spark, data_dir)
    body = budget_src.drop_footer(inp.budget_raw())
    body_cells = budget_src.budget_cells(body, inp.markets)
    kept_cells = budget_src.budget_cells(budget_src.first_division_rows(body), inp.markets)
    return reports.budget_issues(body_cells, kept_cells, inp.clean_catalog())


def budget_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget vs allocated units per division and market."""
    inp = PlanningInputs(spark, data_dir)
    return reports.budget_utilization(inp.budget_long(), _plan(inp), inp.scores_long())


def unallocated_budget_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budgets the plan cannot spend, with the reason."""
    inp = PlanningInputs(spark, data_dir)
    return reports.unallocated_budget_groups(inp.budget_long(), inp.scores_long())



# -------------------------------------------------------------------- sales


def duplicate_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered twice under different names."""
    return sales_reports.duplicate_files(PlanningInputs(spark, data_dir).sales_lines())


# -------------------------------------------------------------------- edits


def parse_score_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct submitted edit with its validity and value."""
    return edit_ops.parse_score_edits(PlanningInputs(spark, data_dir).edits())


def orphan_score_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits naming an unknown market or SKU."""
    inp = PlanningInputs(spark, data_dir)
    return edit_ops.orphan_score_edits(inp.edits(), inp.clean_catalog(), markets_frame(spark, inp.markets))


def score_edit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily valid, invalid and clearing edits per market text."""
    return edit_ops.score_edit_summary(parse_score_edits(spark, data_dir))


def catalog_score_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored catalog scores that are not numbers or lie outside 0..10."""
    inp = PlanningInputs(spark, data_dir)
    raw = inp.catalog_raw()
    entries = [
        F.struct(F.lit(m.market).alias("market"), F.col(m.score_column).cast("string").alias("raw"))
        for m in inp.markets
        if m.score_column in raw.columns
    ]
    cells = raw.select(F.col("row_ord").cast("long"), key_text("sku").alias("sku"), F.inline(F.array(*entries)))
    return cells.withColumn("issue", score_issue("raw")).where(F.col("issue").isNotNull())


def _reallocated(inp: PlanningInputs, carry: tuple[str, ...] = ()) -> DataFrame:
    return edit_ops.reallocate_after_edits(inp.scores_long(), inp.budget_long(), inp.edits(), carry=carry)


def reallocate_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole plan recomputed after applying buyers' edits."""
    return _reallocated(PlanningInputs(spark, data_dir))


def coverage_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per division and market after buyers' edits."""
    inp = PlanningInputs(spark, data_dir)
    return reports.coverage_after_edits(_reallocated(inp, CATALOG_COLUMNS))


def export_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current plan as a wide catalog, SKU first."""
    inp = PlanningInputs(spark, data_dir)
    return export_src.export_frame(inp.clean_catalog(), _reallocated(inp), inp.markets)


def resume_plan_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export, read it back as the catalog and recompute the plan."""
    inp = PlanningInputs(spark, data_dir)
    path = export_src.write_table(export_plan(spark, data_dir), new_work_path(spark, "export"))
    return resume_from(spark, path, inp.budget_long(), inp.markets)


def resume_from(spark: SparkSession, export_path: str, budget_long: DataFrame, markets) -> DataFrame:
    """Plan recomputed from a written export, beside the units it stored."""
    exported = export_src.read_export(spark, export_path)
    long = catalog_src.scores_long(catalog_src.clean_catalog(exported, markets), markets)
    plan = allocation.allocate(long, budget_long)
    stored = long.select("sku", "market", F.col("units").alias("stored_units"))
    return plan.join(stored, ["sku", "market"]).select(
        "division", "sku", "market", "row_ord", "score", "units", "stored_units"
    )


def plan_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day unit changes as the edit log is replayed."""
    inp = PlanningInputs(spark, data_dir)
    return change_log.plan_change_log(inp.scores_long(), inp.budget_long(), inp.edits())


def compare_saved_plans(spark: SparkSession, data_dir: str, before: str = "P01", after: str = "P04") -> DataFrame:
    """What changed from one saved plan of the season to another."""
    inp = PlanningInputs(spark, data_dir)
    return saved_plans.compare_saved_plans(inp.table("saved_plans"), before, after, inp.markets)


def merge_saved_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan recomputed on the scores of all buyers' latest saved plans.

    The merged scores and units are also written as a catalog, so that planning
    can go on from them.
    """
    inp = PlanningInputs(spark, data_dir)
    merged = saved_plans.merge_saved_scores(inp.scores_long(), inp.table("saved_plans"), inp.markets)
    plan = materialize(allocation.allocate(merged, inp.budget_long(), carry=("source_plan",)), "merged-plan")
    export_src.write_table(
        export_src.export_frame(inp.clean_catalog(), plan, inp.markets), new_work_path(spark, "merged-catalog")
    )
    return plan


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score that buyers edited, with the values it had and when."""
    inp = PlanningInputs(spark, data_dir)
    return materialize(score_log.score_history(inp.scores_long(), inp.edits()), "score-history")


def score_edit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late score edits arrive, per market text and day."""
    return score_log.score_edit_latency(PlanningInputs(spark, data_dir).edits())


def _key_uses(inp: PlanningInputs) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each kind of key that refers to the catalog: keys with their uses, and targets."""
    clean, edits = inp.clean_catalog(), edit_ops.distinct_edits(inp.edits())
    budget = budget_src.first_division_rows(budget_src.drop_footer(inp.budget_raw()))

    def uses(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(F.col(key).alias("key_text")).agg(F.count(F.lit(1)).alias("uses"))

    def targets(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.col(key).alias("target"))

    markets = markets_frame(inp.spark, inp.markets)
    return {
        "budget_division": (uses(budget, "division"), targets(clean, "division")),
        "edit_sku": (uses(edits, "sku"), targets(clean, "sku")),
        "edit_market": (uses(edits, "market"), targets(markets, "market")),
    }


def key_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget divisions and edit keys that miss the catalog by case or white
    space only, with what they probably mean."""
    keys = _key_uses(PlanningInputs(spark, data_dir))
    return reduce(DataFrame.union, (key_repair.near_targets(kind, *pair) for kind, pair in keys.items()))


def misspelt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget divisions and edit SKUs that miss the catalog by one or two typing
    errors, with the keys they may mean."""
    keys = _key_uses(PlanningInputs(spark, data_dir))
    kinds = ("budget_division", "edit_sku")
    return reduce(DataFrame.union, (misspelt.misspelt_keys(kind, *keys[kind]) for kind in kinds))


def market_assortment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many styles each set of markets buys in common, from written summaries."""
    inp = PlanningInputs(spark, data_dir)
    summaries = materialize(market_overlap.style_summaries(_plan_with_catalog(inp)), "style-summaries")
    return market_overlap.market_overlap(summaries, [m.market for m in inp.markets])


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "DataFrame", "SparkSession")]
