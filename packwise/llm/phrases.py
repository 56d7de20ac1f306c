"""Phrases whose words stand together more often than chance explains.

Every run of words gets a fingerprint: a polynomial over its words' hashes, which
are polynomials over their letters.  Prefix sums give all of them at once, in
numpy.  Tasks add up equal fingerprints before the shuffle that counts them.
A phrase is no more frequent than its parts, so a longer one is only counted if
both parts one word shorter were frequent.

Frequent fingerprints are entered in a bit map of fixed size.  A last pass
over the texts spells out the phrases that hit the map and counts them by their
own text, so neither a shared fingerprint nor a shared place in the map can
change a count.  Phrases that are rare never become text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packwise.llm.word_arrays import Words, portions, split_words
from packwise.session import materialize

MIN_COUNT = 10
MAX_WORDS = 3
# A phrase goes if a longer one holds this many percent of its occurrences.
MAX_WITHIN = 50
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
UNKNOWN = "und"

# Places in the map of frequent fingerprints: 16 MB.
MAP_BITS = 1 << 27
_BUCKET = 1 << 15  # bits in one row of Spark's bitmap functions
# Fingerprints a task gathers before it adds them up.
_GATHERED = 3_000_000
# Groups that rows of a hot key are dealt to.
SPREAD = 16

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial over each slice of ``values``, modulo 2^64."""
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64))
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


class _Phrases:
    """The phrases of a batch of texts with their fingerprints, by language."""

    def __init__(self, batch: pa.RecordBatch):
        self.words: Words = split_words(batch.column("text"), SPACES, BREAKS, lower=True)
        self.ids, self.known = self.words.ids()
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[self.words.row]
        self._hashes = self._of_texts(self.known)[self.ids]
        self._seeds = self._of_texts(self.langs)[self.lang]

    @staticmethod
    def _of_texts(texts: pa.StringArray) -> np.ndarray:
        _, places, data = texts.buffers()
        places = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
        return slice_hashes(_LETTERS[np.frombuffer(data or b"", np.uint8)], places[:-1], places[1:])

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their fingerprints."""
        count = max(0, len(self.ids) - size + 1)
        starts = np.flatnonzero(self.words.piece[:count] == self.words.piece[size - 1 :][:count])
        return starts, _mixed(slice_hashes(self._hashes, starts, starts + size) + self._seeds[starts])


def _hits(frequent: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints & np.uint64(8 * len(frequent) - 1)
    return (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _count_fingerprints(docs: DataFrame, sizes: list[int], frequent: Broadcast | None) -> DataFrame:
    """fingerprint and n of the phrases of the given sizes, added up by task.

    With a map of ``frequent`` ones, phrases with a rare part are left out."""

    def summed(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values, counts = np.unique(np.concatenate(gathered), return_counts=True)
        both = pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["fingerprint", "n"])
        for start in range(0, len(values), 1 << 18):
            yield both.slice(start, 1 << 18)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [np.zeros(0, np.uint64)]
        for batch in batches:
            for part in portions(batch):
                phrases = _Phrases(part)
                for size in sizes:
                    starts, found = phrases.fingerprints(size)
                    if frequent is not None:
                        parts, shorter = phrases.fingerprints(size - 1)
                        common = np.zeros(len(phrases.ids) + 1, bool)
                        common[parts] = _hits(frequent.value, shorter)
                        found = found[common[starts] & common[starts + 1]]
                    gathered.append(found)
                if sum(map(len, gathered)) >= _GATHERED:
                    yield from summed(gathered)
                    gathered = [np.zeros(0, np.uint64)]
        yield from summed(gathered)

    return docs.mapInArrow(run, "fingerprint long, n long")


def _enter(frequent: np.ndarray, fingerprints: DataFrame) -> None:
    """Enter fingerprints in the map; no more bits than the map has come to the driver."""
    place = F.col("fingerprint").bitwiseAND(F.lit(8 * len(frequent) - 1)) + 1
    rows = (
        fingerprints.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .toLocalIterator()
    )
    for row in rows:
        start = (row.bucket - 1) * _BUCKET // 8
        frequent[start : start + _BUCKET // 8] |= np.frombuffer(row.bits, np.uint8)


def _count_texts(docs: DataFrame, max_words: int, frequent: Broadcast) -> DataFrame:
    """lang, phrase and n of the phrases that hit the map, and the number of all
    words as that of the empty phrase."""

    def counted(phrases: _Phrases, size: int) -> pa.RecordBatch:
        starts, found = phrases.fingerprints(size)
        starts = starts[_hits(frequent.value, found)]
        # Equal keys mean equal words; the language comes first.
        key = phrases.lang[starts]
        for i in range(size):
            key = np.unique(key * len(phrases.known) + phrases.ids[starts + i], return_inverse=True)[1]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        first = starts[first]
        words = [phrases.known.take(pa.array(phrases.ids[first + i])) for i in range(size)]
        return _batch(phrases.langs.take(pa.array(phrases.lang[first])), pc.binary_join_element_wise(*words, " "), counts)

    def _batch(langs: pa.Array, texts: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs, texts, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, size=1 << 22):
                phrases = _Phrases(part)
                words = np.bincount(phrases.lang, minlength=len(phrases.langs))
                yield _batch(phrases.langs, pa.array([""] * len(words), pa.string()), words)
                for size in range(1, max_words + 1):
                    yield counted(phrases, size)

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """lang, phrase and n of every run of up to ``max_words`` words that occurs at
    least ``min_count`` times in a language, single words among them.

    A-Z count as small letters, and phrases don't cross punctuation or line
    ends.  The empty phrase stands for the number of all words of the language.  A null
    language is ``und``; a null text has no words; repeated rows count each.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    taken = np.zeros(MAP_BITS // 8, np.uint8)
    context = docs.sparkSession.sparkContext
    frequent = None
    for size in range(2, max(2, max_words) + 1):
        sizes = [1, 2] if size == 2 else [size]
        counts = _count_fingerprints(docs, sizes, frequent).groupBy("fingerprint").agg(F.sum("n").alias("n"))
        _enter(taken, counts.filter(F.col("n") >= min_count))
        frequent = context.broadcast(taken)
    counts = _count_texts(docs, max_words, frequent)
    return materialize(counts.filter((F.col("n") >= min_count) | (F.col("phrase") == "")), "frequent-phrases")


def _words(phrase: str, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(phrase, start, length), " ")


def collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    max_within: int = MAX_WITHIN,
) -> DataFrame:
    """The ``top`` phrases of two words or more of each language, best first.

    A phrase that occurs a times is cut in two after each of its words; if the
    parts occur l and r times, that cut scores a * a / (l * r), in millionths
    rounded down, and the lowest counts.  A phrase is left out if a longer
    frequent one holds at least ``max_within`` percent of its occurrences.  n is the number of
    words of the language.  An empty table gives no rows.
    """
    counts = frequent_phrases(docs, min_count, max_words)
    phrases = counts.filter("phrase != ''").withColumn("words", F.split("phrase", " "))
    longer = phrases.filter(F.size("words") >= 2).withColumnRenamed("n", "a")

    # Single words are parts of many phrases: each comes once for every group.
    parts = phrases.select(
        "lang",
        F.col("phrase").alias("part"),
        F.explode(F.when(F.size("words") == 1, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))).alias("deal"),
        "n",
    )

    def count_of(cuts: DataFrame, side: str, alone: Column, name: str) -> DataFrame:
        deal = F.when(alone, F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).otherwise(0).cast("int")
        return cuts.withColumns({"part": F.col(side), "deal": deal}).join(parts, ["lang", "part", "deal"]).drop("part", "deal").withColumnRenamed("n", name)

    size = F.size("words")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", size.alias("size"),
        _words("words", 1, F.col("k")).alias("before"), _words("words", F.col("k") + 1, size).alias("after"),
    )
    cuts = count_of(cuts, "before", F.col("k") == 1, "l")
    cuts = count_of(cuts, "after", F.col("k") == F.col("size") - 1, "r")
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns(
        {"above": F.lit(1_000_000).cast("decimal(38,0)") * exact["a"] * exact["a"], "below": exact["l"] * exact["r"]}
    )
    scored = (
        cuts.groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    inner = (
        longer.filter(size > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
        .withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
        .groupBy("lang", _words("words", F.col("at"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("within"))
    )
    left = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < max_within * F.col("a"))
    )
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Each group's best phrases first, so that no task sorts a whole language.
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*best)
    ranked = (
        left.withColumn("rank", F.row_number().over(group))
        .filter(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
        .filter(F.col("rank") <= top)
    )
    words = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
