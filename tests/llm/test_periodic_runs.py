"""Periodic runs, compared with trying every period at every word."""

import random

import numpy as np
import pyarrow as pa

from packwise.llm import periodic_runs
from packwise.llm.word_arrays import portions, split_words


def every_run(words, min_repeats, min_words):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_words, min_repeats * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def runs_of(texts, min_repeats=4, min_words=6):
    words = split_words(pa.array(texts, pa.string()))
    start, end, period = periodic_runs.find_runs(words.ids()[0], words.row, words.rest(), min_repeats, min_words)
    first = np.searchsorted(words.row, words.row[start])
    found = [[] for _ in texts]
    for row, *run in zip(words.row[start], start - first, period, end - start, strict=True):
        found[row].append(tuple(map(int, run)))
    return found


def test_runs_equal_brute_force():
    pick = random.Random(3)
    texts = [None, "", "a", " \n ", "a " * 400, "a b " * 200 + "a", "x y x y x y x y"]
    for letters in ("ab", "abc", "abcdefgh"):
        for _ in range(150):
            unit = pick.choices(letters, k=pick.randint(1, 6))
            texts.append(" ".join(pick.choices(letters, k=pick.randint(0, 20)) + unit * pick.randint(1, 9) + pick.choices(letters, k=9)))
    for repeats, least in ((4, 6), (2, 2), (3, 1)):
        expected = [every_run((t or "").split(), repeats, least) for t in texts]
        assert runs_of(texts, repeats, least) == expected


def test_runs_keep_their_first_period(spark):
    rows = [
        (1, "intro " + "one two three " * 5 + "end", "a"),
        (2, None, "b"),
        (3, " no\trun \n here ", None),
        (3, " no\trun \n here ", None),
        (4, "é " * 50_000, "long"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(periodic_runs.collapse_runs(docs).collect())
    assert [r.text for r in got] == ["intro one two three end", "", "no run here", "no run here", "é"]
    assert [[tuple(x) for x in r.runs] for r in got] == [[(1, 15, 3)], [], [], [], [(0, 50_000, 1)]]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_portions_hold_every_row_once():
    texts = pa.array(["", "abc", None, "d" * 50, "", "ef"] * 7).slice(3)
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for size in (1, 10, 1000):
        parts = list(portions(batch, size=size))
        assert pa.Table.from_batches(parts).column("text").to_pylist() == texts.to_pylist()
