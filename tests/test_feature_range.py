"""Sample styles, compared with choosing them one after another."""

import random

import pytest

from packwise.operators import feature_range


def one_after_another(rows):
    found = []
    for scope in sorted({r[0] for r in rows}) + [None]:
        shown, first = {}, {}
        for division, style, row_ord, features in rows:
            if scope in (None, division):
                style = style or "nan"
                first[style] = min(first.get(style, row_ord), row_ord)
                shown.setdefault(style, set()).update(f.strip().lower() for f in (features or "").split(";") if f.strip())
        position = 0
        while any(shown.values()):
            best = min(shown, key=lambda s: (-len(shown[s]), first[s]))
            new = set(shown[best])
            position += 1
            found.append((scope, best, position, len(new)))
            for features in shown.values():
                features -= new
    return sorted(found, key=str)


@pytest.mark.parametrize("candidates", [1, 3, 500])
def test_equal_to_choosing_one_after_another(spark, candidates):
    pick = random.Random(candidates)
    names = ["Mesh", " mesh", "GEL", "Ñandú", "grip ", "wide", "light", "retro", "vegan", "zip", "", " "]
    rows = [
        (pick.choice("AB"), pick.choice([None, *"stuvwxyz"]), i, pick.choice([None, ";".join(pick.sample(names, pick.randint(0, 4)))]))
        for i in range(40)
    ]
    rows.append(("C", "plain", 99, " ; "))
    catalog = spark.createDataFrame(rows, "division string, style string, row_ord long, features string")
    got = sorted(map(tuple, feature_range.smallest_feature_range(catalog, candidates).collect()), key=str)
    assert got == one_after_another(rows)


def test_no_catalog(spark):
    empty = spark.createDataFrame([], "division string, style string, row_ord long, features string")
    assert feature_range.smallest_feature_range(empty).count() == 0
