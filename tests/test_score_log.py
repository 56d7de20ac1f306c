"""History and lateness of score edits, key repair, merged plans and sales
labels, compared with plain Python over small made-up rows."""

import random
from datetime import datetime, timedelta

from packwise.operators.key_repair import near_targets
from packwise.operators.sales_reports import label_mismatches
from packwise.operators.saved_plans import merge_saved_scores
from packwise.operators.score_log import score_edit_latency, score_history
from packwise.sources.markets import Market

EDITS = "edit_seq long, sku string, market string, score_text string, submitted_at timestamp_ntz"
NOON = datetime(2026, 3, 1, 12)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_periods_of_a_score(spark):
    catalog = spark.createDataFrame(
        [("1", "GT", 7.0), ("2", "GT", None), ("3", "GT", 1.0)], "sku string, market string, score double"
    )
    texts = [(5, "1", "7."), (2, "1", "7"), (9, "1", ""), (9, "1", ""), (11, "1", "x"), (12, "1", "4"), (3, "2", "0"), (4, "9", "5")]
    at = {seq: NOON + timedelta(minutes=seq) for seq, _, _ in texts}
    edits = spark.createDataFrame([(seq, sku, "GT", text, at[seq]) for seq, sku, text in texts], EDITS)
    assert rows(score_history(catalog, edits)) == {
        ("1", "GT", 1, 7.0, None, 9, None, 2),
        ("1", "GT", 2, None, 9, 12, at[9], 2),
        ("1", "GT", 3, 4.0, 12, None, at[12], 1),
        ("2", "GT", 1, None, None, 3, None, 0),
        ("2", "GT", 2, 0.0, 3, None, at[3], 1),
    }
    assert rows(score_history(catalog, edits.limit(0))) == set()


def test_lateness_against_a_loop(spark):
    rng = random.Random(3)
    # Sequence numbers spread over several ranges.
    log = [
        (seq * 700, "1", rng.choice(["GT", " gt"]), "1", NOON + timedelta(minutes=seq * 5, microseconds=-rng.choice([0, 0, 1, 10**9, 3 * 10**9 + 7])))
        for seq in range(600)
    ]
    latest, groups = None, {}
    for _, _, market, _, at in log:
        lag = max(0.0, (latest - at).total_seconds()) if latest else 0.0
        groups.setdefault((market, at.date()), []).append(lag)
        latest = max(latest or at, at)
    expected = {
        (*key, len(lags), sum(lag > 0 for lag in lags), sorted(lags)[-(-99 * len(lags) // 100) - 1], max(lags))
        for key, lags in groups.items()
    }
    delivered = log + log[::50]
    rng.shuffle(delivered)
    assert rows(score_edit_latency(spark.createDataFrame(delivered, EDITS))) == expected


def test_keys_that_miss_by_case_or_space(spark):
    uses = spark.createDataFrame([("NIÑOS", 1), (" niños  m", 2), ("ninos m", 3), ("Niños M", 4)], "key_text string, uses long")
    targets = spark.createDataFrame([("NIÑOS M",), ("Niños M",), ("Niños M",)], "target string")
    assert rows(near_targets("division", uses, targets)) == {
        ("division", " niños  m", "NIÑOS M", 2),
        ("division", " niños  m", "Niños M", 2),
    }


def test_merged_scores(spark):
    markets = (Market("GT", 0, "units_gt", "score_gt", "GT"),)
    catalog = spark.createDataFrame([(s, "GT", 9.0) for s in "1234"], "sku string, market string, score double")
    saved = [
        ("A", "ana", 0, "1", 1.0, 0), ("B", "ana", 0, "2", 2.0, 0), ("B", "ana", 1, "2", 8.0, 0), ("B", "ana", 2, "3", 0.0, 0),
        ("C", "luz", 0, "2", None, 0), ("C", "luz", 1, "3", 3.0, 0), ("C", "luz", 2, "7", 3.0, 0),
    ]
    plans = spark.createDataFrame(saved, "plan_id string, buyer string, row_ord long, sku string, score_gt double, units_gt long")
    merged = merge_saved_scores(catalog, plans, markets).select("sku", "score", "source_plan")
    assert rows(merged) == {("1", 9.0, None), ("2", 2.0, "B"), ("3", 3.0, "C"), ("4", 9.0, None)}


def test_labels_without_a_division(spark):
    lines = [("f", 2, "A M", "X", 1.0), ("f", 3, "a m", None, None), ("g", 5, "a m", None, 2.0), ("g", 4, "a m", None, -5.0)]
    parsed = spark.createDataFrame(lines, "file_name string, line_no long, sales_division string, gender string, quantity double")
    divisions = spark.createDataFrame([("A M",), ("B",)], "division string")
    assert rows(label_mismatches(parsed, divisions)) == {("a m nan", "f", 1, 3, 0.0), ("a m nan", "g", 2, 4, -3.0)}
