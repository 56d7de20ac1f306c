"""Personal data: direct identifiers, and the words that give them away.

Four kinds of identifier are found by pattern: e-mail addresses, IPv4
addresses, payment cards and phone numbers.  Each identifier is a protected
entity.  A word can reveal an entity too: if most documents with an unusual
surname also hold one certain address, the surname alone points to it.

How strongly a word reveals an entity is told by co-occurrence over the whole
corpus.  Once the word is known, -log2(P(entity | word)) bits are left to guess.
If no more than ``generalise_within`` bits are left, and word and entity are
together in at least ``min_docs`` documents, the word becomes a span too,
wherever it occurs; within ``remove_within`` bits it is taken out of the text
instead of generalised.  These limits mean the same in a corpus of any size.

An entity that is common anyway is not given away by every word beside it: the
word has to make it twice as likely at least, that is, to tell one bit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packwise.llm.columns import as_row, restored
from packwise.session import materialize

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "general", "remove")

# Each run is taken whole, so that a long one that leads nowhere is read once.
_EMAIL = regex.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = regex.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = regex.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = regex.compile(r"[0-9]")
# Any run of letters and digits: short names, user names and case numbers too.
_WORD = regex.compile(r"[^\W_]++")

# Candidate words are looked up in a bit map of fixed size before an exact join.
MAP_BITS = 1 << 20  # a power of two


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        digit *= 1 + place % 2
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the direct identifiers, by start, then kind."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _map_place(word: str) -> int:
    return xxhash.xxh64_intdigest(word, 42) % MAP_BITS


def _entity(text: str, span: tuple[str, int, int]) -> str:
    """What an identifier stands for, however it is written."""
    kind, start, end = span
    value = text[start:end].lower()
    return f"{kind}:{''.join(_DIGIT.findall(value)) if kind in ('card', 'phone') else value}"


def _free_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[regex.Match]:
    """The words that touch none of the identifiers, which come by start."""
    at = covered = 0
    for m in _WORD.finditer(text):
        while at < len(spans) and spans[at][1] < m.end():
            covered = max(covered, spans[at][2])
            at += 1
        if m.start() >= covered:
            yield m


def revealing_words(
    docs: DataFrame, min_docs: int = 3, generalise_within: float = 1.0, remove_within: float = 0.5
) -> DataFrame:
    """word and kind ('general' or 'remove') of the words that reveal entities.

    A word and an entity belong together wherever one document holds both.
    Pairs are only built of entities in ``min_docs`` documents or more, and of
    words that are in as many of their documents.  Only words that could still be
    within ``generalise_within`` bits, had they no other documents, are
    counted over the whole corpus.
    """
    # The shares of a word's documents that must hold the entity.
    general, remove = 2.0**-generalise_within, 2.0**-remove_within

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entities, words = [], [], []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if spans := identifiers(text or ""):
                    rows.append(row)
                    entities.append(list({_entity(text, s) for s in spans}))
                    words.append(list({m[0].lower() for m in _free_words(text, spans)}))
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(entities, strings), pa.array(words, strings)],
                ["row", "entities", "words"],
            )

    text = docs.select("text")
    numbered = text.select(F.monotonically_increasing_id().alias("row"), "text")
    held = materialize(
        numbered.mapInArrow(scan, "row long, entities array<string>, words array<string>"), "identifier-documents"
    )
    size = text.count()
    entities = held.select("row", F.explode("entities").alias("entity"))
    known = (
        entities.groupBy("entity")
        .agg(F.count(F.lit(1)).alias("entity_docs"))
        .filter((F.col("entity_docs") >= min_docs) & (F.col("entity_docs") * 2 <= size))
    )
    entities = materialize(entities.join(known, "entity"), "document-entities")
    reach = entities.groupBy("row").agg(F.max("entity_docs").alias("reach"))
    words = held.join(reach, "row").select("row", "reach", F.explode("words").alias("word"))
    often = words.groupBy("word").agg(F.count(F.lit(1)).alias("beside"), F.max("reach").alias("reach"))
    often = often.filter((F.col("beside") >= min_docs) & (F.col("beside") * general <= F.col("reach")))
    # A word is in all documents in which it is beside an entity, at least.
    pairs = materialize(
        words.select("row", "word")
        .join(often.select("word", "beside"), "word")
        .join(entities, "row")
        .filter(F.col("beside") * general <= F.col("entity_docs"))
        .groupBy("word", "entity", "beside", "entity_docs")
        .agg(F.count(F.lit(1)).alias("together"))
        .filter((F.col("together") >= min_docs) & (F.col("together") >= F.col("beside") * general)),
        "word-entity-pairs",
    )
    pairs = pairs.join(_documents_with(text, pairs.select("word").distinct()), "word")
    share = F.col("together") / F.col("docs")
    return (
        pairs.filter((share >= general) & (share * size >= F.col("entity_docs") * 2))
        .groupBy("word")
        .agg(F.max(share).alias("share"))
        .select("word", F.when(F.col("share") >= remove, "remove").otherwise("general").alias("kind"))
    )


def _bit_map(words: DataFrame) -> np.ndarray:
    """Which places of the map the words take: at most MAP_BITS short rows."""
    places = words.select(F.xxhash64("word").bitwiseAND(F.lit(MAP_BITS - 1)).alias("p"))
    taken = np.zeros(MAP_BITS, bool)
    taken[[row.p for row in places.distinct().collect()]] = True
    return taken


def _lookup(taken: np.ndarray) -> Callable[[Iterable[str]], set[str]]:
    """A function that keeps the words whose places in the map are taken."""
    known: dict[str, bool] = {}

    def look(words: Iterable[str]) -> set[str]:
        hits = set()
        for word in words:
            hit = known.get(word)
            if hit is None:
                if len(known) > 500_000:
                    known.clear()
                hit = known[word] = bool(taken[_map_place(word.lower())])
            if hit:
                hits.add(word)
        return hits

    return look


def _documents_with(text: DataFrame, words: DataFrame) -> DataFrame:
    """word and the number of documents that hold it outside identifiers, for
    the given words, each of them given once."""
    wanted = text.sparkSession.sparkContext.broadcast(_bit_map(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look, none = _lookup(wanted.value), not wanted.value.any()
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words, docs = pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())
            return pa.RecordBatch.from_arrays([words, docs], ["word", "docs"])

        for batch in batches:
            for text in () if none else batch.column("text"):
                text = text.as_py() or ""
                hits = look(set(_WORD.findall(text)))
                if hits and (spans := identifiers(text)):
                    hits &= {m[0] for m in _free_words(text, spans)}
                counts.update({word.lower() for word in hits})
            if len(counts) > 100_000:
                yield counted()
                counts.clear()
        yield counted()

    counted = text.mapInArrow(count, "word string, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    # A semi-join would be moved below the sums, where it meets every part count.
    return materialize(counted.join(words, "word"), "word-documents")


def find_spans(docs: DataFrame, **thresholds: float) -> DataFrame:
    """doc_id, text_hash and spans of every row of ``docs`` (doc_id, text).

    spans is an array of (kind, start, end) by start, then kind, in
    characters, end exclusive.  Words inside an identifier are not listed
    again.  A null text has no spans.  text_hash tells rows apart that share a
    doc_id.
    """
    words = materialize(revealing_words(docs, **thresholds), "revealing-words")
    wanted = docs.sparkSession.sparkContext.broadcast(_bit_map(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look, none = _lookup(wanted.value), not wanted.value.any()
        for batch in batches:
            direct, possible = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = identifiers(text)
                direct.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                hits = set() if none else look(set(_WORD.findall(text)))
                found = [
                    {"word": m[0].lower(), "start": m.start(), "end": m.end()}
                    for m in (_free_words(text, spans) if hits else ())
                    if m[0] in hits
                ]
                possible.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(direct, _SPANS), pa.array(possible, _FOUND)],
                ["doc_id", "text_hash", "direct", "possible"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = materialize(
        docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text").mapInArrow(
            run,
            f"doc_id {kind}, text_hash long, direct array<struct<kind: string, start: long, end: long>>,"
            " possible array<struct<word: string, start: long, end: long>>",
        ),
        "identifier-spans",
    )
    revealing = (
        scanned.select("doc_id", "text_hash", F.explode("possible").alias("w"))
        .select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), "w.word", "w.start", "w.end")
        .join(words, "word")
        .groupBy("d", "t")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    )
    every = F.concat("direct", F.coalesce("more", F.array().cast("array<struct<kind: string, start: long, end: long>>")))
    order = F.transform(
        every,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")
        ),
    )
    ordered = F.transform(
        F.array_sort(order), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t"))
    return scanned.join(revealing, same, "left").select("doc_id", "text_hash", ordered.alias("spans"))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_FOUND = pa.list_(pa.struct([("word", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def span_text(spans: Column) -> Column:
    """The spans as kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with identifiers replaced by their kind in square brackets,
    revealing words by ``[name]``, and the strongest of them taken out.

    Where spans overlap, the one that begins first is replaced and the rest of
    the other one goes with it.  Null texts stay null.
    """
    spans = find_spans(docs, **thresholds).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    own = docs.select(as_row(docs, without=("text",)).alias("row"), F.col("doc_id").alias("d"), "text")
    same = F.col("d").eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("text_hash"))
    rows = own.join(spans, same, "left").select("row", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                kept, at = [], 0
                for s in spans or []:
                    if s["start"] >= at:
                        kept += [text[at : s["start"]], {"remove": "", "general": "[name]"}.get(s["kind"], f"[{s['kind']}]")]
                    at = max(at, s["end"])
                texts.append(text if text is None else "".join(kept) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    schema = rows.select("row", "text").schema
    return rows.mapInArrow(run, schema).select(*restored(docs, "row", text=F.col("text")))
