"""The change log against whole plans, recomputed for the edits up to each day."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from packwise.operators.change_log import plan_change_log
from packwise.operators.edits import reallocate_after_edits
from packwise.streaming.edits_stream import EDIT_SCHEMA

SCORES = "division string, market string, sku string, row_ord long, score double"


def test_each_day_leads_from_one_plan_to_the_next(spark):
    pick = random.Random(12)
    skus = [(pick.choice("AB"), f"s{i}", i * 40_000) for i in range(14)]
    scores = [(d, m, sku, at, pick.choice([None, 0.0, 5.0, 5.0, 8.5])) for d, sku, at in skus for m in ("GT", "ES")]
    scores = spark.createDataFrame(scores, SCORES)
    budget = spark.createDataFrame([("A", "GT", 120), ("A", "ES", 36), ("B", "GT", 84)], "division string, market string, units long")
    start = datetime(2026, 3, 1, 22)
    edits = [
        # Client clocks differ, so a higher number may come with an earlier day.
        (n, pick.choice(skus)[1], pick.choice(["GT", "ES", "XX"]), pick.choice(["", "5", "5", "8.5", "junk"]), start + timedelta(hours=pick.randint(0, 90)))
        for n in range(40)
    ]
    edits = spark.createDataFrame(edits + edits[:5], EDIT_SCHEMA).cache()
    changes = {}
    for r in plan_change_log(scores, budget, edits).collect():
        changes.setdefault(r.day, {})[r.sku, r.market] = (r.units_before, r.units_after)

    def plan(until):
        known = edits.filter(F.to_date("submitted_at") <= until)
        return {(r.sku, r.market): r.units for r in reallocate_after_edits(scores, budget, known).collect()}

    days = [(start + timedelta(days=i)).date() for i in range(-1, 5)]
    plans = [plan(day) for day in days]
    for day, before, after in zip(days[1:], plans, plans[1:], strict=False):
        assert changes.pop(day, {}) == {k: (before[k], after[k]) for k in after if before[k] != after[k]}
    assert not changes
