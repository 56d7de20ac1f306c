"""Stretches of text that say the same words over and over.

A run is a stretch of words with a period: words that many places apart are
equal.  Generated text and broken pages hold runs of hundreds of words, which
teach a language model to loop.  :func:`collapse_runs` finds every run that
repeats at least ``min_repeats`` times and keeps its first period only.

Runs are found by their squares, that is, something said twice in a row.  The
suffixes of a text, sorted, fall into intervals that share their first words.
If two suffixes that lie as far apart as their shared beginning is long are in
different parts of an interval, a square starts at the earlier one, and another
word follows it.  Only the smaller part has to be looked through; for the
partners, their places in the sorted order tell whether they are in the other
part.  No tree is built.  Each square is then turned back word by word, in steps
of powers of two, to where its run begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.llm.columns import as_row, column, restored
from packwise.llm.word_arrays import lists, portions, split_words

MIN_REPEATS = 4
MIN_WORDS = 6


def prefix_ranks(ids: np.ndarray, row: np.ndarray, rest: np.ndarray, up_to: int | None = None) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, one array each.

    Suffixes end with their text, and texts are ranked in their order, so equal
    ranks mean equal words within one text.  A rank is the number of suffixes
    before all that share it.  Doubling ends at ``up_to`` words, or when no two
    suffixes share a rank; only those that do are sorted again.
    """
    n = len(ids)
    rank = np.zeros(n, np.int64)
    open_ = np.arange(n)
    key = row * (int(ids.max(initial=0)) + 1) + ids
    found, length = [], 1
    while True:
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        before = rank[open_]
        place = np.arange(len(open_))
        starts = np.append(True, key[1:] != key[:-1])[: len(open_)]
        groups = np.append(True, before[1:] != before[:-1])[: len(open_)]
        first = np.maximum.accumulate(np.where(starts, place, 0))
        rank[open_] = before + first - np.maximum.accumulate(np.where(groups, place, 0))
        found.append(rank.copy())
        alone = starts & np.append(starts[1:], True)[: len(open_)]
        open_ = open_[~alone]
        if not len(open_) or length == up_to:
            return found
        ahead = open_ + length
        within = ahead < rest[open_]
        key = rank[open_] * (n + 1) + np.where(within, rank[np.minimum(ahead, n - 1)] + 1, 0)
        length *= 2


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share."""
    shared = np.zeros(len(a), np.int64)
    for level in reversed(range(len(ranks))):
        rank = np.append(ranks[level], -1)
        shared += (rank[a + shared] == rank[b + shared]) << level
    return shared


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where sorted suffixes part, and the interval each such place is in.

    ``shared`` holds how many words each suffix shares with the one before it.
    At place k the suffixes from ``left`` to k - 1 part from those from k to
    ``right`` - 1: within either side, they share that many words or more.
    """
    places = np.flatnonzero(shared)
    left, right = [0] * len(places), [0] * len(places)
    open_: list[tuple[int, int, int]] = []  # number, place and depth, each deeper than the last
    start = after = -1
    for i, (k, depth) in enumerate(zip(places.tolist(), shared[places].tolist(), strict=True)):
        if k != after:  # the two suffixes before share nothing
            for j, _, _ in open_:
                right[j] = after
            open_, start = [], k - 1
        while open_ and open_[-1][2] >= depth:
            right[open_.pop()[0]] = k
        left[i] = open_[-1][1] if open_ else start
        open_.append((i, k, depth))
        after = k + 1
    for j, _, _ in open_:
        right[j] = after
    return places, np.array(left, np.int64), np.array(right, np.int64)


def find_runs(
    ids: np.ndarray, row: np.ndarray, rest: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start, end and smallest period of every run, by start, then period.

    ``ids`` numbers the words of all texts, ``row`` tells their text and
    ``rest`` where it ends.  A run is as long as its period holds.
    """
    if not len(ids):
        return (np.zeros(0, np.int64),) * 3
    ranks = prefix_ranks(ids, row, rest)
    place = ranks[-1]
    order = np.empty(len(ids), np.int64)
    order[place] = np.arange(len(ids))
    shared = np.zeros(len(ids), np.int64)
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    shared[near] = shared_words(ranks, order[near - 1], order[near])

    parting, left, right = _intervals(shared)
    first = parting - left <= right - parting
    begin, size = np.where(first, left, parting), np.minimum(parting - left, right - parting)
    low, high = np.where(first, parting, left), np.where(first, right, parting)
    each = np.repeat(np.arange(len(parting)), size)
    suffix = order[np.arange(len(each)) + np.repeat(begin - np.cumsum(size) + size, size)]
    period = shared[parting][each]
    starts, periods = [], []
    for partner in (suffix + period, suffix - period):
        known = np.flatnonzero((partner >= 0) & (partner < len(ids)))
        at = place[partner[known]]
        known = known[(at >= low[each[known]]) & (at < high[each[known]])]
        starts.append(np.minimum(suffix[known], partner[known]))
        periods.append(period[known])
    start, period = np.concatenate(starts), np.concatenate(periods)

    end = start + 2 * period
    for level in reversed(range(len(ranks))):
        back = start - (1 << level)
        able = np.flatnonzero(back >= 0)
        able = able[ranks[level][back[able]] == ranks[level][back[able] + period[able]]]
        start[able] = back[able]
    long = end - start >= np.maximum(min_words, min_repeats * period)
    start, end, period = start[long], end[long], period[long]
    # A run is found with each multiple of its period too.
    by_run = np.lexsort((period, end, start))
    start, end, period = start[by_run], end[by_run], period[by_run]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    by_period = np.lexsort((period, start))
    return start[by_period], end[by_period], period[by_period]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` reduced to its words, joined by one space, where
    each run keeps its first period only.

    Adds runs, an array of (start, length, period) in words, by start, then
    period.  Other columns pass through; an input column named ``runs`` is
    replaced.  A null text has no words and becomes empty.  Rows are treated one
    by one, so repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                words = split_words(part.column("text"))
                start, end, period = find_runs(words.ids()[0], words.row, words.rest(), min_repeats, min_words)
                inside = np.zeros(len(words.row) + 1, np.int64)
                np.add.at(inside, start + period, 1)
                np.add.at(inside, end, -1)
                kept = np.cumsum(inside)[:-1] == 0
                texts = lists(words.text.filter(pa.array(kept)), words.row[kept], part.num_rows)
                row = words.row[start]
                runs = [start - np.searchsorted(words.row, row), end - start, period]
                runs = pa.StructArray.from_arrays(map(pa.array, runs), fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pc.binary_join(texts, " "), lists(runs, row, part.num_rows)],
                    ["row", "text", "runs"],
                )

    kept = docs.select([column(c) for c in docs.columns if c.lower() != "runs"])
    rows = kept.select(as_row(kept, without=("text",)).alias("row"), "text")
    runs = T.ArrayType(T.StructType([T.StructField(f.name, T.LongType()) for f in _RUN]))
    found = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("runs", runs)]))
    return found.select(*restored(kept, "row", text=F.col("text")), "runs")
