"""Collocations, compared with counting in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from packwise.llm import phrases


def plain_collocations(rows, top, min_count, max_words, max_within=50):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= min_count}
        inner = {
            longer[i : i + size]
            for longer, a in frequent.items()
            for size in range(2, len(longer))
            for i in range(len(longer) - size + 1)
            if 100 * a >= max_within * known[longer[i : i + size]]
        }
        best = []
        for p, a in frequent.items():
            score, k = min((1_000_000 * a * a // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                best.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    stock = ["New York", "new  York city", "ein Haus", "señor\tLópez", "a", "the", "of", "the", "x.", "y\n", ","]
    texts = [" ".join(pick.choices(stock, k=pick.randint(0, 60))) for _ in range(120)]
    return [(pick.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), (None, "the " * 5000)]


@pytest.mark.parametrize("limits", [(2000, 10, 3), (5, 3, 4), (50, 2, 2)])
def test_equal_to_plain_counting(spark, rows, limits):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, *limits).collect())) == plain_collocations(rows, *limits)


def test_colliding_fingerprints_change_no_count(spark, rows, monkeypatch):
    """With a map this small nearly every phrase shares its place with others."""
    monkeypatch.setattr(phrases, "MAP_BITS", 1 << 15)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, 2000, 3).collect())) == plain_collocations(rows, 2000, 3, 3)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
