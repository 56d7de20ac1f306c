"""A few sample styles that together show every feature on offer.

Styles are chosen greedily: always the one that shows the most features not seen
before.  What a style adds can only shrink as others are chosen.  So each round
ranks all styles once and hands the best few of every division to one task, which goes
on choosing for as long as its best is ahead of all that it wasn't given.
That gives the same choice as ranking all styles again after each one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packwise.functions.text import key_text
from packwise.session import materialize

# Styles per division that a round looks at, and groups they are ranked in first.
CANDIDATES = 500
_GROUPS = 16

_SCOPE = ["whole", "division"]
_CHOSEN = "whole boolean, division string, style string, new array<string>, place int"


def style_features(catalog: DataFrame) -> DataFrame:
    """whole, division, style, row_ord and feature: each feature of a style once.

    Every style is listed for its division, and once more for the whole catalog (whole
    true, no division); row_ord is its first row there.  ``features`` is split at
    semicolons; case and outer white space don't count.
    """
    rows = catalog.select("division", key_text("style").alias("style"), "row_ord", "features")
    both = rows.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("whole"), "*").withColumn(
        "division", F.when(~F.col("whole"), F.col("division")).otherwise("")
    )
    first = both.groupBy(*_SCOPE, "style").agg(F.min("row_ord").alias("row_ord"))
    parts = F.transform(F.split("features", ";"), lambda f: F.lower(F.regexp_replace(f, r"(?U)^\s+|\s+$", "")))
    shown = both.select(*_SCOPE, "style", F.explode(parts).alias("feature")).filter("feature != ''").distinct()
    return shown.join(first, [*_SCOPE, "style"])


def _choose(ranked: pd.DataFrame, looked_at: int) -> pd.DataFrame:
    """Choose among the first styles of one division while they are ahead of the rest."""
    rest = [(-r.gain, r.row_ord) for r in ranked.itertuples() if r.rank > looked_at]
    left = {(r.row_ord, r.style): set(r.features) for r in ranked.itertuples() if r.rank <= looked_at}
    chosen = []
    while left:
        row_ord, style = best = min(left, key=lambda s: (-len(left[s]), s))
        new = left.pop(best)
        if not new or (rest and (-len(new), row_ord) > min(rest)):
            break
        chosen.append((ranked["whole"].iloc[0], ranked["division"].iloc[0], style, sorted(new), len(chosen)))
        for features in left.values():
            features -= new
    return pd.DataFrame(chosen, columns=["whole", "division", "style", "new", "place"])


def smallest_feature_range(catalog: DataFrame, looked_at: int = CANDIDATES) -> DataFrame:
    """division, style, position and new_features of the chosen styles, in order of
    choice; the choice for the whole catalog has a null division.

    Ties go to the style that comes first in the division.  Divisions without features
    give no rows.  ``looked_at`` styles per division take part in a round; it doesn't
    change the choice.
    """
    left = materialize(style_features(catalog), "style-features")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        gains = left.groupBy(*_SCOPE, "style", "row_ord").agg(F.count(F.lit(1)).alias("gain"))
        best = [F.desc("gain"), "row_ord"]
        # One more than are looked at, to know what the others can add at most.
        within = Window.partitionBy(*_SCOPE, F.pmod(F.xxhash64("style"), F.lit(_GROUPS))).orderBy(*best)
        ranked = (
            gains.withColumn("rank", F.row_number().over(within))
            .filter(F.col("rank") <= looked_at + 1)
            .withColumn("rank", F.row_number().over(Window.partitionBy(*_SCOPE).orderBy(*best)))
            .filter(F.col("rank") <= looked_at + 1)
        )
        features = left.join(ranked.select(*_SCOPE, "style", "gain", "rank"), [*_SCOPE, "style"])
        candidates = features.groupBy(*_SCOPE, "style", "row_ord", "gain", "rank").agg(F.collect_list("feature").alias("features"))
        chosen = materialize(candidates.groupBy(*_SCOPE).applyInPandas(lambda ranked: _choose(ranked, looked_at), _CHOSEN), "chosen-styles")
        rounds.append(chosen.withColumn("round", F.lit(len(rounds))))
        seen = chosen.select(*_SCOPE, F.explode("new").alias("feature"))
        left = materialize(left.join(seen, [*_SCOPE, "feature"], "left_anti"), "style-features")
    if not rounds:
        return catalog.sparkSession.createDataFrame([], "division string, style string, position long, new_features long")
    every = rounds[0]
    for more in rounds[1:]:
        every = every.unionByName(more)
    # As many rows as styles were chosen.
    position = F.row_number().over(Window.partitionBy(*_SCOPE).orderBy("round", "place"))
    return every.select(
        F.when(~F.col("whole"), F.col("division")).alias("division"),
        "style",
        position.cast("long").alias("position"),
        F.size("new").cast("long").alias("new_features"),
    )
