"""Reports over the catalog, the budget and the plan.

All of them are grouped aggregates with partial (map-side) aggregation, so a
large division or market never reaches one task whole.  Pivots use the fixed
market list, so no job runs to discover pivot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwise.functions.numeric import min_max_scale, row_total
from packwise.functions.text import progress_label
from packwise.operators.apportion import key_range, rows_before
from packwise.session import materialize
from packwise.sources.markets import DEFAULT_MARKETS, Market, column_suffix

# ------------------------------------------------------------------ helpers


def pivot_markets(
    long: DataFrame,
    keys: list[str],
    value: str,
    markets: tuple[Market, ...] = DEFAULT_MARKETS,
    with_total: bool = True,
) -> DataFrame:
    """Long (keys, market, value) rows to one column per market (0 when
    absent), plus ``total``."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("market") == m.market, F.col(value))), F.lit(0)).cast("long").alias(column_suffix(m))
        for m in markets
    ]
    out = long.groupBy(*keys).agg(*aggs)
    if with_total:
        out = out.withColumn("total", row_total([column_suffix(m) for m in markets]).cast("long"))
    return out


def position_by(df: DataFrame, order_cols, partition_cols: list[str] | None = None, name: str = "position") -> DataFrame:
    """1-based position in the given order.

    Used on lists of divisions, styles or groups -- one row per distinct
    value, not per data row.  Without partition columns it ranks the whole
    list, which then runs in one task.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols) if partition_cols else Window.orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def codepoint_key(c: str):
    """Sort key giving Unicode code-point order for any text.

    Spark compares strings by UTF-8 bytes, which already follows code points.
    """
    return F.col(c).cast("binary")


# ------------------------------------------------------------ catalog lists


def list_divisions(clean: DataFrame) -> DataFrame:
    divisions = clean.select("division").distinct()
    return position_by(divisions, [codepoint_key("division")]).select("division", "position")


def list_catalog_groups(clean: DataFrame) -> DataFrame:
    groups = clean.groupBy("catalog_group").agg(F.min("row_ord").alias("first_row_ord"))
    return position_by(groups, ["first_row_ord"]).select("catalog_group", "first_row_ord", "position")


def list_styles(clean: DataFrame) -> DataFrame:
    """Each division's styles with their position in code-point order.

    Styles are dealt to tasks by range, so a position is the number of the
    division's styles in earlier ranges plus the position within the range.
    The ranges are drawn anew in every run, hence the written table.
    """
    ranges = clean.select("division", "style").distinct().repartitionByRange("division", "style")
    styles = materialize(ranges.withColumn("_range", F.spark_partition_id()), "styles")
    counts = styles.groupBy("division", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = rows_before(counts, ["division"]).select(F.col("division").alias("_of"), F.col("_range").alias("_at"), "_before")
    ranked = position_by(styles, [codepoint_key("style")], ["division", "_range"])
    same_range = F.col("division").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_at"))
    return ranked.join(before, same_range).select("division", "style", (F.col("_before") + F.col("position")).alias("position"))


def style_cards(clean: DataFrame) -> DataFrame:
    """One card per style: descriptive fields of its first row, SKUs in order.

    A card lists all SKUs of its style, so the longest card grows with the
    catalog (rows without a style share one).  Positions are counted per range
    of first rows; no task sorts all cards.
    """
    first = F.min_by(
        F.struct("price", "outsole", "key_item", "features", "description"), F.col("row_ord")
    )
    cards = clean.groupBy("style").agg(
        F.min("row_ord").alias("first_row_ord"),
        first.alias("_first"),
        F.sort_array(F.collect_list(F.struct("row_ord", "sku"))).alias("_skus"),
    )
    firsts = clean.groupBy("style").agg(F.min("row_ord").alias("first_row_ord"))
    counts = firsts.groupBy(key_range("first_row_ord").alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    cards = position_by(cards.withColumn("_range", key_range("first_row_ord")), ["first_row_ord"], ["_range"])
    return cards.join(rows_before(counts, []), "_range").select(
        "style",
        "first_row_ord",
        (F.col("_before") + F.col("position")).alias("position"),
        "_first.price",
        "_first.outsole",
        "_first.key_item",
        "_first.features",
        "_first.description",
        F.transform("_skus", lambda s: s["sku"]).alias("skus"),
    )


def product_keys(clean: DataFrame) -> DataFrame:
    from packwise.functions.text import product_key

    return clean.select("row_ord", "sku", product_key("division", "sku", "catalog_group").alias("product_key"))


# ----------------------------------------------------------------- coverage


def _style_level(df: DataFrame, keys: list[str], flags: dict[str, object]) -> DataFrame:
    """Counts at one grouping level, computed in two aggregation steps.

    SKU is unique in a clean catalog, so SKUs are counted as rows; styles
    are counted after a first aggregation by (keys, style).  Both steps
    combine map-side, and no count-distinct expansion is needed.
    """
    first = [F.count(F.lit(1)).alias("_skus")]
    for name, cond in flags.items():
        first.append(F.count_if(cond).alias(f"_{name}_skus"))
        first.append(F.max(cond).alias(f"_{name}_any"))
    per_style = df.groupBy(*keys, "style").agg(*first)
    second = [F.sum("_skus").cast("long").alias("skus"), F.count(F.lit(1)).cast("long").alias("styles")]
    for name in flags:
        second.append(F.coalesce(F.sum(f"_{name}_skus"), F.lit(0)).cast("long").alias(f"{name}_skus"))
        second.append(F.count_if(F.col(f"_{name}_any")).cast("long").alias(f"{name}_styles"))
    return per_style.groupBy(*keys).agg(*second) if keys else per_style.agg(*second)


def available_counts(clean: DataFrame) -> DataFrame:
    """Distinct styles and SKUs per division and over the whole catalog."""
    per = _style_level(clean, ["division"], {})
    whole = _style_level(clean, [], {}).withColumn("division", F.lit(None).cast("string"))
    return per.select("division", "styles", "skus").unionByName(whole.select("division", "styles", "skus"))


def _coverage(long: DataFrame, flags: dict[str, object]) -> DataFrame:
    """Per (division, market), and per market over the whole catalog: SKUs
    and styles overall and under each flag; zero counts stay."""
    per = _style_level(long, ["market", "division"], flags)
    whole = _style_level(long, ["market"], flags).withColumn("division", F.lit(None).cast("string"))
    return per.unionByName(whole)


def selected_coverage(plan_with_style: DataFrame) -> DataFrame:
    cov = _coverage(plan_with_style, {"selected": F.col("units") > 0})
    return cov.select(
        "division",
        "market",
        F.col("selected_styles").cast("long"),
        F.col("selected_skus").cast("long"),
        F.col("styles").cast("long").alias("available_styles"),
        F.col("skus").cast("long").alias("available_skus"),
    )


def graded_coverage(scores_long: DataFrame) -> DataFrame:
    cov = _coverage(scores_long, {"graded": F.col("score").isNotNull()})
    return cov.select(
        "division",
        "market",
        F.col("graded_styles").cast("long"),
        F.col("graded_skus").cast("long"),
        (F.col("styles") - F.col("graded_styles")).cast("long").alias("remaining_styles"),
        (F.col("skus") - F.col("graded_skus")).cast("long").alias("remaining_skus"),
    )


def coverage_after_edits(plan_with_style: DataFrame) -> DataFrame:
    cov = _coverage(
        plan_with_style,
        {"selected": F.col("units") > 0, "graded": F.col("score").isNotNull()},
    )
    return cov.select(
        "division",
        "market",
        F.col("selected_styles").cast("long"),
        F.col("selected_skus").cast("long"),
        F.col("graded_styles").cast("long"),
        F.col("graded_skus").cast("long"),
        F.col("styles").cast("long"),
        F.col("skus").cast("long"),
    )


def coverage_progress_labels(graded: DataFrame) -> DataFrame:
    return graded.select(
        "division",
        "market",
        progress_label("graded_styles", "remaining_styles").alias("styles_label"),
        progress_label("graded_skus", "remaining_skus").alias("skus_label"),
    )


def approx_coverage(plan_with_style: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bought styles/SKUs per market (HyperLogLog++).

    With rsd=0.01 the estimate is within 5% of the exact count with a wide
    margin (5 standard errors); small counts are effectively exact.
    """
    bought = F.col("units") > 0
    return plan_with_style.groupBy("market").agg(
        F.approx_count_distinct(F.when(bought, F.col("style")), rsd).cast("double").alias("selected_styles"),
        F.approx_count_distinct(F.when(bought, F.col("sku")), rsd).cast("double").alias("selected_skus"),
        F.approx_count_distinct("sku", rsd).cast("double").alias("available_skus"),
    )


# ----------------------------------------------------------- plan summaries


def suggestion_matrix(plan: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    out = pivot_markets(plan, ["sku", "division"], "units", markets)
    return out.select("sku", "division", *[column_suffix(m) for m in markets], "total")


def purchase_status(plan: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    return pivot_markets(plan, ["division"], "units", markets)


def purchase_status_heat_scale(plan: DataFrame) -> DataFrame:
    by = plan.groupBy("division", "market").agg(F.sum("units").cast("long").alias("units"))
    return by.select("division", "market", "units", min_max_scale("units", ["division"]).alias("scaled"))


def division_suggestions(matrix: DataFrame, clean: DataFrame, division: str) -> DataFrame:
    members = clean.where(F.col("division") == F.lit(division)).select("sku")
    return matrix.join(members, "sku", "left_semi")


def score_totals(scores_long: DataFrame) -> DataFrame:
    return scores_long.groupBy("division", "market").agg(
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("total_score"),
        F.count("score").alias("graded"),
        F.count(F.lit(1)).alias("skus"),
    )


def score_shares(scores_long: DataFrame) -> DataFrame:
    """share = score / (sum of scores in its division and market).

    The group totals come from an aggregate joined back (broadcast when
    small), not a window, so a large group is not held in one task.
    """
    totals = scores_long.groupBy("division", "market").agg(F.sum("score").alias("_total"))
    return scores_long.join(totals, ["division", "market"]).select(
        "division",
        "sku",
        "market",
        "score",
        F.coalesce(F.try_divide(F.col("score"), F.col("_total")), F.lit(0.0)).alias("share"),
    )


def style_plan_totals(plan_with_style: DataFrame) -> DataFrame:
    return plan_with_style.groupBy("style", "market").agg(
        F.sum("units").cast("long").alias("units"),
        F.count_if(F.col("units") > 0).alias("bought_skus"),
        F.count(F.lit(1)).alias("skus"),
    )


def catalog_group_status(plan_with_group: DataFrame) -> DataFrame:
    return plan_with_group.groupBy("catalog_group", "market").agg(
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("skus"),
    )


def plan_changes_vs_saved(plan: DataFrame, scores_long: DataFrame) -> DataFrame:
    saved = scores_long.select("sku", "market", F.col("units").alias("saved_units"))
    return (
        plan.join(saved, ["sku", "market"])
        .where(F.col("units") != F.col("saved_units"))
        .select(
            "division",
            "sku",
            "market",
            "saved_units",
            F.col("units").alias("new_units"),
            (F.col("units") - F.col("saved_units")).alias("change"),
        )
    )


# ------------------------------------------------------------------- budget


def budget_summary(budget_long: DataFrame, markets: tuple[Market, ...] = DEFAULT_MARKETS) -> DataFrame:
    wide = pivot_markets(budget_long, ["division"], "units", markets)
    return position_by(wide, [codepoint_key("division")])


def budget_ranking(summary: DataFrame) -> DataFrame:
    return position_by(summary.drop("position"), [F.col("total").desc(), codepoint_key("division")])


def budget_heat_scale(budget_long: DataFrame) -> DataFrame:
    return budget_long.select("division", "market", "units", min_max_scale("units", ["market"]).alias("scaled"))


def budget_footer_check(cells: DataFrame, footer_ord) -> DataFrame:
    """Footer cell vs the sum of all other rows' cells, per market."""
    is_footer = F.col("row_ord") == footer_ord
    out = cells.groupBy("market").agg(
        F.max(F.when(is_footer, F.col("raw_units"))).alias("footer_units"),
        F.sum(F.when(~is_footer, F.col("raw_units"))).alias("rows_sum"),
    )
    diff = F.col("footer_units") - F.coalesce(F.col("rows_sum"), F.lit(0.0))
    return out.select(
        "market",
        "footer_units",
        "rows_sum",
        diff.alias("difference"),
        F.coalesce(F.abs(diff) < 0.001, F.lit(False)).alias("matches"),
    )


def budget_issues(body_cells: DataFrame, kept_cells: DataFrame, clean: DataFrame) -> DataFrame:
    """Findings on the budget sheet (footer already dropped).

    body_cells: every non-footer row and market; kept_cells: the first row of
    each division.  Divisions compare as exact text.
    """
    rows = body_cells.select("row_ord", "division").distinct()
    kept_rows = kept_cells.select("row_ord", "division").distinct()
    catalog_divisions = clean.select("division").distinct()
    repeated = (
        rows.where(F.col("division").isNotNull())
        .join(kept_rows.select("row_ord"), "row_ord", "left_anti")
        .select(F.lit("repeated_division").alias("issue"), "division", F.lit(None).cast("string").alias("market"), "row_ord")
    )
    unmatched = kept_rows.join(catalog_divisions, "division", "left_anti").select(
        F.lit("no_catalog_division").alias("issue"), "division", F.lit(None).cast("string").alias("market"), "row_ord"
    )
    missing = catalog_divisions.join(kept_rows, "division", "left_anti").select(
        F.lit("missing_division").alias("issue"),
        "division",
        F.lit(None).cast("string").alias("market"),
        F.lit(None).cast("long").alias("row_ord"),
    )
    cell_issue = (
        F.when(F.col("raw_units").isNull(), F.lit("null_cell"))
        .when(F.col("raw_units") != F.floor(F.col("raw_units")), F.lit("fractional_cell"))
    )
    cells = kept_cells.select(cell_issue.alias("issue"), "division", "market", "row_ord").where(
        F.col("issue").isNotNull()
    )
    return repeated.unionByName(unmatched).unionByName(missing).unionByName(cells)


def budget_utilization(budget_long: DataFrame, plan: DataFrame, scores_long: DataFrame) -> DataFrame:
    allocated = plan.groupBy("division", "market").agg(F.sum("units").alias("allocated"))
    graded = scores_long.groupBy("division", "market").agg(
        F.count(F.lit(1)).alias("skus"), F.count("score").alias("graded_skus")
    )
    return (
        budget_long.select("division", "market", F.col("units").alias("budget"))
        .join(allocated, ["division", "market"], "left")
        .join(graded, ["division", "market"], "left")
        .select(
            "division",
            "market",
            "budget",
            F.coalesce("allocated", F.lit(0)).cast("long").alias("allocated"),
            (F.col("budget") - F.coalesce("allocated", F.lit(0))).cast("long").alias("unallocated"),
            F.coalesce("skus", F.lit(0)).cast("long").alias("skus"),
            F.coalesce("graded_skus", F.lit(0)).cast("long").alias("graded_skus"),
        )
    )


def unallocated_budget_groups(budget_long: DataFrame, scores_long: DataFrame) -> DataFrame:
    stats = scores_long.groupBy("division", "market").agg(
        F.count("score").alias("_graded"), F.max("score").alias("_max_score")
    )
    reason = (
        F.when(F.col("_graded").isNull(), F.lit("no_skus"))
        .when(F.col("_graded") == 0, F.lit("ungraded"))
        .when(F.col("_max_score") == 0, F.lit("all_zero"))
    )
    return (
        budget_long.where(F.col("units") > 0)
        .join(stats, ["division", "market"], "left")
        .select("division", "market", F.col("units").alias("budget"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def division_overview(budget_long: DataFrame, plan: DataFrame, clean: DataFrame, scores_long: DataFrame) -> DataFrame:
    budget = budget_long.groupBy("division").agg(F.sum("units").alias("budget"))
    per_sku = plan.groupBy("division", "sku").agg(
        F.sum("units").alias("_units"), F.max(F.col("units") > 0).alias("_bought")
    )
    graded = scores_long.groupBy("division", "sku").agg(F.count("score").alias("_graded"))
    alloc = (
        per_sku.join(graded, ["division", "sku"], "left")
        .groupBy("division")
        .agg(
            F.sum("_units").alias("allocated"),
            F.count(F.when(F.col("_bought"), 1)).alias("bought_skus"),
            F.count(F.when(F.col("_graded") > 0, 1)).alias("graded_skus"),
        )
    )
    assortment = _style_level(clean, ["division"], {})
    return (
        assortment.join(alloc, "division", "left")
        .join(budget, "division", "left")
        .select(
            "division",
            F.coalesce("budget", F.lit(0)).cast("long").alias("budget"),
            F.coalesce("allocated", F.lit(0)).cast("long").alias("allocated"),
            F.col("styles").cast("long"),
            F.col("skus").cast("long"),
            F.coalesce("bought_skus", F.lit(0)).cast("long").alias("bought_skus"),
            F.coalesce("graded_skus", F.lit(0)).cast("long").alias("graded_skus"),
        )
    )
