"""Buyers' score edits: validation, latest-edit-wins, reallocation.

Edits arrive as an at-least-once event log: a row may be delivered twice
(identical copies share ``edit_seq``), rows come out of order, and
``submitted_at`` is the client's clock.  Per (sku, market) the edit with the
highest ``edit_seq`` wins; an empty or invalid text clears the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.functions.numeric import DEFAULT_PACK
from packwise.functions.scores import parse_score
from packwise.operators.allocation import allocate

EDIT_COLUMNS = ["edit_seq", "sku", "market", "score_text", "submitted_at"]


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per edit_seq (redelivered copies are identical)."""
    return edits.dropDuplicates(["edit_seq"])


def parse_score_edits(edits: DataFrame) -> DataFrame:
    """Every distinct edit with valid, cleared and score."""
    p = parse_score("score_text")
    return distinct_edits(edits).select(
        *EDIT_COLUMNS,
        p["valid"].alias("valid"),
        p["cleared"].alias("cleared"),
        p["score"].alias("score"),
    )


def orphan_score_edits(edits: DataFrame, clean: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Distinct edits naming an unknown market or a SKU not in the catalog."""
    known_market = distinct_edits(edits).join(
        F.broadcast(markets_df.select("market", F.lit(True).alias("_known"))), "market", "left"
    )
    unknown_market = known_market.where(F.col("_known").isNull()).select(
        "edit_seq", "sku", "market", "score_text", F.lit("unknown_market").alias("reason")
    )
    unknown_sku = (
        known_market.where(F.col("_known"))
        .join(clean.select("sku"), "sku", "left_anti")
        .select("edit_seq", "sku", "market", "score_text", F.lit("unknown_sku").alias("reason"))
    )
    return unknown_market.unionByName(unknown_sku)


def score_edit_summary(parsed: DataFrame) -> DataFrame:
    """Daily counts per submitted market text: edits, valid, invalid, cleared."""
    return parsed.groupBy("market", F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if("cleared").alias("cleared"),
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per (sku, market): the winning edit (highest edit_seq) and the number
    of distinct edits.  Copies are removed first (a shuffle on edit_seq,
    which is spread evenly), then a partial aggregate per key, so a SKU
    edited very often is combined map-side."""
    return distinct_edits(edits).groupBy("sku", "market").agg(
        F.max_by(F.struct("edit_seq", "score_text"), "edit_seq").alias("_win"),
        F.count(F.lit(1)).alias("edit_count"),
    ).select(
        "sku",
        "market",
        F.col("_win.edit_seq").alias("edit_seq"),
        F.col("_win.score_text").alias("score_text"),
        "edit_count",
    )


def current_scores(latest: DataFrame) -> DataFrame:
    """The winning edits with their validity and value."""
    p = parse_score("score_text")
    return latest.select(
        "sku", "market", "edit_seq", "score_text", p["valid"].alias("valid"), p["score"].alias("score"), "edit_count"
    )


def apply_score_edits(scores_long: DataFrame, latest: DataFrame) -> DataFrame:
    """Scores after edits.  An edit matches by exact sku and market; its
    parsed score replaces the stored one (null when cleared or invalid).
    Adds ``edited``.  No rows are inserted."""
    wins = current_scores(latest).select("sku", "market", F.col("score").alias("_new"), F.lit(True).alias("_hit"))
    joined = scores_long.join(wins, ["sku", "market"], "left")
    edited = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumn("score", F.when(edited, F.col("_new")).otherwise(F.col("score"))).withColumn(
        "edited", edited
    ).drop("_new", "_hit")


def reallocate_after_edits(
    scores_long: DataFrame,
    budget_long: DataFrame,
    edits: DataFrame,
    pack: int = DEFAULT_PACK,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The whole plan recomputed on the edited scores, with ``edited`` and the
    columns named in ``carry``."""
    edited = apply_score_edits(scores_long, latest_edits(edits))
    return allocate(edited, budget_long, pack=pack, carry=("edited", *carry))
