"""Detection and removal of benchmark text in training documents.

The benchmark's items are held in a generalised suffix automaton over words: a
graph that recognises every run of words of every item.  A document's words
stream through it once; at each word the automaton knows the longest run,
ending there, that some item contains.  Where that run reaches ``window``
words, those words are marked as hit; an item shorter than a window counts
when it occurs whole.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.llm.columns import as_row, column, restored
from packwise.llm.words import in_portions
from packwise.session import new_work_path

WINDOW = 13
# Characters of items per automaton; a larger benchmark gets several.  Every
# document passes each of them, one loaded at a time, so a task's memory doesn't
# grow with the benchmark.
BLOCK_CHARS = 600_000

# Digits, letters and every character outside ASCII, once A-Z is lower-cased.
_WORDS = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").translate(_LOWER))


@dataclass
class ItemAutomaton:
    """Generalised suffix automaton of word sequences with their item ids.

    State 0 is the start.  ``follow`` maps a word to the next state, ``back``
    leads to the state of the longest suffix that occurs in more places, and
    ``longest`` is the length of the longest run a state stands for.
    """

    window: int
    follow: list[dict[str, int]] = field(default_factory=lambda: [{}])
    back: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    # Items that hold the state's run of exactly `window` words.
    windows: dict[int, set] = field(default_factory=dict)
    # For items shorter than a window: state -> {words: item ids}.
    whole: dict[int, dict[int, set]] = field(default_factory=dict)
    shortest: int = 0

    @classmethod
    def build(cls, items: Iterable[tuple[object, list[str]]], window: int) -> ItemAutomaton:
        items = [(item, words) for item, words in items if words]
        automaton = cls(window)
        for _, words in items:
            at = 0
            for word in words:
                at = automaton._extend(at, sys.intern(word))
        automaton.shortest = min((min(window, len(words)) for _, words in items), default=window)
        for item, words in items:
            automaton._register(item, words)
        return automaton

    def _state(self, follow: dict[str, int], back: int, longest: int) -> int:
        self.follow.append(follow)
        self.back.append(back)
        self.longest.append(longest)
        return len(self.follow) - 1

    def _split(self, parent: int, word: str, target: int) -> int:
        """The state for parent's run plus word, apart from target's longer ones."""
        if self.longest[target] == self.longest[parent] + 1:
            return target
        copy = self._state(dict(self.follow[target]), self.back[target], self.longest[parent] + 1)
        self.back[target] = copy
        while parent >= 0 and self.follow[parent].get(word) == target:
            self.follow[parent][word] = copy
            parent = self.back[parent]
        return copy

    def _extend(self, at: int, word: str) -> int:
        known = self.follow[at].get(word)
        if known is not None:
            return self._split(at, word, known)
        new = self._state({}, 0, self.longest[at] + 1)
        while at >= 0 and word not in self.follow[at]:
            self.follow[at][word] = new
            at = self.back[at]
        if at >= 0:
            self.back[new] = self._split(at, word, self.follow[at][word])
        return new

    def _register(self, item: object, words: list[str]) -> None:
        state = 0
        for position, word in enumerate(words, 1):
            state = self.follow[state][word]
            if position >= self.window:
                while self.longest[self.back[state]] >= self.window:
                    state = self.back[state]
                self.windows.setdefault(state, set()).add(item)
        if len(words) < self.window:
            self.whole.setdefault(state, {}).setdefault(len(words), set()).add(item)

    def scan(self, words: list[str]) -> tuple[list[tuple[int, int]], set]:
        """Hit runs of words (start, end), merged and in order, and the items."""
        runs: list[tuple[int, int]] = []
        items: set = set()
        vocabulary, size = self.follow[0], len(words)
        at = 0
        # A run of known words shorter than any window cannot hold one.
        step = max(1, self.shortest)
        while at + step <= size:
            ahead = at + step - 1
            while ahead >= at and words[ahead] in vocabulary:
                ahead -= 1
            if ahead >= at:
                at = ahead + 1
                continue
            at = self._scan_run(words, at, runs, items)
        return runs, items

    def _scan_run(self, words: list[str], at: int, runs: list[tuple[int, int]], items: set) -> int:
        """Follow the automaton until a word that no item has."""
        follow, back, longest = self.follow, self.back, self.longest
        state = length = 0
        while at < len(words):
            word = words[at]
            if word not in follow[0]:
                return at + 1
            while word not in follow[state]:
                state = back[state]
                length = longest[state]
            state = follow[state][word]
            length += 1
            at += 1
            # Nothing longer than a window matters from here on.
            while longest[back[state]] >= self.window:
                state = back[state]
                length = longest[state]
            reach = 0
            if length >= self.window:
                reach = self.window
                items |= self.windows[state]
            if self.whole:
                up = state
                while up > 0:
                    for words_in_item, held in self.whole.get(up, {}).items():
                        if words_in_item <= length:
                            reach = max(reach, words_in_item)
                            items |= held
                    up = back[up]
            if reach:
                start = at - reach
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, at))
        return at


def _store_automata(items: DataFrame, window: int, block_chars: int) -> list[str]:
    """Build the automata in tasks, one per block of items, and have Spark hand
    their files to every executor.  Returns the files' names."""
    spark = items.sparkSession
    texts = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("None")).alias("item_id"), F.col("text").alias("text")
    )
    texts = texts.filter("text is not null").distinct()
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0

    def build(block: pd.DataFrame) -> pd.DataFrame:
        held = zip(block["item_id"], map(words_of, block["text"]), strict=True)
        return pd.DataFrame({"automaton": [pickle.dumps(ItemAutomaton.build(held, window))]})

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(math.ceil(chars / block_chars) or 1))
    automata = texts.groupBy(block.alias("block")).applyInPandas(build, "automaton binary")
    folder = new_work_path(spark, "benchmark-automata")
    automata.write.option("maxRecordsPerFile", 1).parquet(folder)
    files = spark.read.parquet(folder).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[-1] for file in files]


@lru_cache(maxsize=1)
def _load_automata(file: str) -> list[ItemAutomaton]:
    """What a file holds: one automaton, or none.  A worker process keeps it only
    until it needs the next file."""
    return [pickle.loads(stored) for stored in pq.read_table(SparkFiles.get(file))["automaton"].to_pylist()]


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_words(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without the given runs of words; what stands between the last
    word of a run and the next word goes too."""
    starts = [m.start() for m in _WORDS.finditer(text.translate(_LOWER))] + [len(text)]
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at : starts[start]])
        at = starts[end]
    return "".join(kept) + text[at:]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    max_share: float = 0.05,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Every column of ``docs`` plus n_words, n_hit, items (ids as sorted
    strings), contaminated and clean_text.

    A document is contaminated if hit words make up ``max_share`` of its words
    or more; its clean_text then lacks the hit spans, else it is the text as it
    was.  A null text has no words.  Input columns named like an added one are
    replaced.  Of ``items`` (item_id, text), those without words match nothing, and
    repeated ids are one item.
    """
    added = {
        "n_words": T.LongType(),
        "n_hit": T.LongType(),
        "items": T.ArrayType(T.StringType()),
        "contaminated": T.BooleanType(),
        "clean_text": T.StringType(),
    }
    kept = docs.select(*[column(c) for c in docs.columns if c.lower() not in added])
    files = _store_automata(items, window, block_chars)
    schema = T.StructType([*kept.schema.fields, *(T.StructField(n, t) for n, t in added.items())])
    text_at = [c.lower() for c in kept.columns].index("text")

    def scan(texts: list[str | None]) -> Iterator[tuple[int, int, list[str], bool, str | None]]:
        words = [words_of(text) for text in texts]
        runs: list[list[tuple[int, int]]] = [[] for _ in texts]
        found: list[set] = [set() for _ in texts]
        for file in files:
            for automaton in _load_automata(file):
                for i, own in enumerate(words):
                    more, ids = automaton.scan(own)
                    runs[i] += more
                    found[i] |= ids
        for text, own, spans, ids in zip(texts, words, map(_merged, runs), found, strict=True):
            hit = sum(end - start for start, end in spans)
            bad = hit > 0 and hit / len(own) >= max_share
            yield len(own), hit, sorted(ids), bad, cut_words(text, spans) if bad else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.string()]
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            for start, end in in_portions([t or "" for t in texts]):
                columns = zip(*scan(texts[start:end]), strict=True)
                new = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, *new], names=schema.names)

    return kept.mapInArrow(run, schema)


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.05, drop_share: float = 0.5
) -> DataFrame:
    """``docs`` with benchmark spans cut out of contaminated documents.

    A document that is ``drop_share`` benchmark text or more goes as a whole.
    Documents below ``max_share`` stay exactly as they are.
    """
    found = find_contamination(docs.select(as_row(docs, without=("text",)).alias("row"), "text"), items, window, max_share)
    return found.filter(~F.col("contaminated") | (F.col("n_hit") < drop_share * F.col("n_words"))).select(
        *restored(docs, "row", text=F.col("clean_text"))
    )
