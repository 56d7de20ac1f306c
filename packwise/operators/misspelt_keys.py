"""Keys that miss their target by one or two typing errors.

Two texts within k errors share a text that each becomes by losing k characters or
fewer.  So every text is filed under all that it becomes that way, and only
texts that meet there are compared.  Long texts are filed by their first
characters, for which the same holds; a text never has more than 79 entries.

Only the closest targets count, so keys are first looked up within one error, and
those that found a target are not looked up within two.  The fuller a catalog, the
more texts lie within two errors of a key, but the fewer keys get that far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packwise.operators.key_repair import loose_text
from packwise.session import materialize

MAX_ERRORS = 2
# Characters of a text that are filed.
_FILED = 12


def _one_less(text: Column) -> Column:
    """All texts that this one becomes by losing one character."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(_FILED))))


def _filed(texts: DataFrame, name: str, errors: int) -> DataFrame:
    """``texts`` with a hash of each entry that column ``name`` is filed under."""
    start = F.substring(name, 1, _FILED)
    filed = texts.withColumn("_less", F.array(start))
    for _ in range(errors):
        filed = filed.withColumn("_less", F.array_distinct(F.concat("_less", F.flatten(F.transform("_less", _one_less)))))
    return filed.withColumn("entry", F.explode(F.transform("_less", lambda t: F.xxhash64(t)))).drop("_less")


def _within(keys: DataFrame, known: DataFrame, errors: int) -> DataFrame:
    """Pairs (loose_key, loose_target, distance) of different texts within ``errors``."""
    # A text's entries take many times its room, which sizes measured before don't show.
    # So neither side is ever broadcast.
    met = _filed(keys, "loose_key", errors).hint("merge").join(_filed(known, "loose_target", errors), "entry")
    near = met.withColumn("distance", F.levenshtein("loose_key", "loose_target", errors)).filter("distance > 0")
    return near.select("loose_key", "loose_target", "distance").distinct()


def misspelt_keys(kind: str, uses: DataFrame, targets: DataFrame) -> DataFrame:
    """``uses`` (key_text, uses) that no target (target) equals, not even apart from case
    and white space, each with the targets it is closest to.

    distance counts the characters to insert, delete or replace, again apart from case and
    white space; keys without a target within two are left out.
    """
    targets = materialize(targets.distinct().withColumn("loose_target", loose_text("target")), "key-targets")
    known = targets.select("loose_target").distinct()
    missed = materialize(
        uses.withColumn("loose_key", loose_text("key_text")).join(
            known, F.col("loose_key") == F.col("loose_target"), "left_anti"
        ),
        "missed-keys",
    )
    left = missed.select("loose_key").distinct()
    closest = []
    for errors in range(1, MAX_ERRORS + 1):
        closest.append(materialize(_within(left, known, errors), "near-keys"))
        left = left.join(closest[-1], "loose_key", "left_anti")
    return (
        reduce(DataFrame.union, closest)
        .join(missed, "loose_key")
        .join(targets, "loose_target")
        .select(F.lit(kind).alias("kind"), "key_text", "target", "distance", "uses")
    )
