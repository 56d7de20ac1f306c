"""Removal of passages that occurred before, byte by byte.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts
earlier, in a document with a smaller id or further up in the same one.

The index that finds such strings is a logarithmic family of suffix arrays:
each new batch of suffixes is sorted, merge-scanned against the levels there
are, and added as a level of its own; levels of equal size merge, so there are
never more than log(n) of them.  Only equality over a fixed length matters, so
suffixes are sorted by the fingerprint of that length.

Indexing every byte would move many times the corpus.  Instead texts are cut
into pieces: a window is anchored at its smallest k-gram hash, and neighbouring
windows with the same anchor form a piece (about one per 43 bytes).  Equal
windows have equal anchors wherever they stand, so all decisions can be made
anchor by anchor:

1. A piece that occurred before as a whole goes.  Most repetition ends here.
2. Where an anchor has several different pieces, such as the edges of a shared
   passage, their windows are compared one by one.

Both steps spread anchors over buckets.  Each task first settles what repeats
among its own documents, so a passage in every document reaches its bucket once
per task.  Anchors with very many different pieces have their windows spread
over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.session import materialize

WINDOW = 100
GRAM = 20
# Bytes of text per bucket, which bounds what a task holds.
BUCKET_BYTES = 16 << 20
# Entries that enter an index at a time.
BATCH = 1 << 18
# Different pieces of one anchor from which its windows are spread.
MANY_PIECES = 1_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


class SuffixLevels:
    """Suffixes seen so far, as sorted arrays of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Take in a batch in reading order; True where a suffix occurred before.

        keys and checks together are the fingerprint.
        """
        order = np.argsort(keys, kind="stable")
        key, check = keys[order], checks[order]
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        start = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
        seen = ~first & (check == check[start])
        known = np.zeros(len(key), bool)
        for level_keys, level_checks in self.levels:
            at = np.minimum(np.searchsorted(level_keys, key), len(level_keys) - 1)
            known |= (level_keys[at] == key) & (level_checks[at] == check)
        new = first & ~known
        if new.any():
            self.levels.append((key[new], check[new]))
        while len(self.levels) > 1 and len(self.levels[-1][0]) >= len(self.levels[-2][0]):
            (k1, c1), (k2, c2) = self.levels.pop(), self.levels.pop()
            merged, both = np.concatenate((k2, k1)), np.concatenate((c2, c1))
            place = np.argsort(merged, kind="stable")
            self.levels.append((merged[place], both[place]))
        out = np.empty(len(key), bool)
        out[order] = seen | known
        return out


class Entries(NamedTuple):
    """Suffixes of documents: where they start, how many windows they span,
    and their fingerprint in two parts, the first of which is the anchor."""

    doc: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray

    def take(self, which: np.ndarray) -> Entries:
        return Entries(*(column[which] for column in self))

    def pack(self) -> bytes:
        columns = [np.diff(self.doc, prepend=0), *self[1:]]
        return zstandard.compress(b"".join([np.int64(len(self.doc)).tobytes(), *(c.tobytes() for c in columns)]), 1)


_KINDS = (np.int64, np.int32, np.int32, np.int32, np.uint64, np.uint64)


def _unpack(data: bytes) -> Entries:
    raw = zstandard.decompress(data)
    size, at, columns = int(np.frombuffer(raw, np.int64, 1)[0]), 8, []
    for kind in _KINDS:
        columns.append(np.frombuffer(raw, kind, size, at))
        at += columns[-1].nbytes
    return Entries(np.cumsum(columns[0]), *columns[1:])


def _joined(parts: list[Entries]) -> Entries:
    if not parts:
        return Entries(*(np.empty(0, kind) for kind in _KINDS))
    return Entries(*(np.concatenate(columns) for columns in zip(*parts, strict=True)))


def settle(entries: Entries) -> tuple[Entries, Entries]:
    """(first occurrences, repeats) of the entries, both in reading order.

    The same place of the same text given twice counts once.
    """
    entries = entries.take(np.lexsort((entries.start, entries.text, entries.doc)))
    if len(entries.doc):
        again = np.zeros(len(entries.doc), bool)
        again[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in entries[:3]])
        entries = entries.take(~again)
    index = SuffixLevels()
    seen = [
        index.add(entries.digest[at : at + BATCH], entries.anchor[at : at + BATCH])
        for at in range(0, len(entries.doc), BATCH)
    ]
    seen = np.concatenate(seen) if seen else np.zeros(0, bool)
    return entries.take(~seen), entries.take(seen)


def _gram_hashes(text: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A hash of every ``size`` neighbouring bytes, built up by doubling."""
    now = (text.astype(np.uint64) + np.uint64(1)) * _MIX
    now ^= now >> np.uint64(29)
    out, covered, width = np.zeros(len(text) - size + 1, np.uint64), 0, 1
    while width <= size:
        if size & width:
            out = out * _MIX + now[covered : covered + len(out)]
            out ^= out >> np.uint64(30)
            covered += width
        if 2 * width <= size:
            now = now[:-width] * _STEP + now[width:]
            now ^= now >> np.uint64(31)
        width *= 2
    return out


def _anchors(low: np.ndarray) -> np.ndarray:
    """The smallest k-gram hash of every window, from those of all k-grams."""
    span, width = WINDOW - GRAM + 1, 1
    size = len(low) - span + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:size], low[span - width : span - width + size])


def pieces(doc: int, text_hash: int, text: bytes) -> Entries | None:
    """The text's pieces, or None if it is shorter than a window."""
    if len(text) < WINDOW:
        return None
    grams = _gram_hashes(np.frombuffer(text, np.uint8))
    anchors = _anchors(grams)
    new = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    starts = np.flatnonzero(new)
    # Where an anchor occurs twice in a piece, the piece can repeat itself, so
    # each of its windows becomes a piece.
    inside = np.diff(starts, append=len(anchors)) + WINDOW - GRAM
    edges = np.cumsum(inside) - inside
    place = np.arange(inside.sum()) + np.repeat(starts - edges, inside)
    times = np.add.reduceat(grams[place] == np.repeat(anchors[starts], inside), edges, dtype=np.int64)
    if (times > 1).any():
        new |= np.repeat(times > 1, np.diff(starts, append=len(anchors)))
        starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(anchors))
    digest = xxhash.xxh64_intdigest
    bounds = zip(starts.tolist(), (ends + WINDOW - 1).tolist(), strict=True)
    digests = np.fromiter((digest(text[a:b]) for a, b in bounds), np.uint64, len(starts))
    size = len(starts)
    return Entries(
        np.full(size, doc, np.int64),
        np.full(size, text_hash, np.int32),
        starts.astype(np.int32),
        (ends - starts).astype(np.int32),
        anchors[starts],
        digests,
    )


def _windows(entries: Entries, texts: list[bytes]) -> Entries:
    """Every window of the given pieces as an entry of its own."""
    digest = xxhash.xxh64_intdigest
    counts = entries.windows
    hashes = np.fromiter(
        (digest(t[i : i + WINDOW]) for t, n in zip(texts, counts.tolist(), strict=True) for i in range(n)),
        np.uint64,
        int(counts.sum()),
    )
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return Entries(
        np.repeat(entries.doc, counts),
        np.repeat(entries.text, counts),
        (np.repeat(entries.start, counts) + within).astype(np.int32),
        np.ones(len(hashes), np.int32),
        np.repeat(entries.anchor, counts),
        hashes,
    )


def _dealt(entries: Entries, key: np.ndarray, buckets: int) -> Iterator[tuple[int, Entries]]:
    """The entries by bucket of their key, each in reading order."""
    bucket = (key >> np.uint64(8)) * _MIX % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, edges):
        if len(part):
            yield int(bucket[part[0]]), entries.take(part)


_SENT = "bucket long, settled binary, entries binary, lengths binary, texts binary"


def _sent(bucket: int, settled: bytes | None = None, entries: bytes | None = None, lengths: bytes | None = None, texts: bytes | None = None) -> dict:
    return {"bucket": bucket, "settled": settled, "entries": entries, "lengths": lengths, "texts": texts}


_SENT_ARROW = pa.schema([("bucket", pa.int64())] + [(n, pa.binary()) for n in ("settled", "entries", "lengths", "texts")])
_SPAN = "doc long, text_hash int, start int, windows int, anchor long, kind int"
# Kinds of span: one to remove; a piece whose windows need a look, either with
# its anchor's other pieces or, where these are many, spread.
REPEATED, OPEN, SPREAD = 0, 1, 2


def _spans(entries: Entries, kind: np.ndarray | int) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "doc": entries.doc,
            "text_hash": entries.text,
            "start": entries.start,
            "windows": entries.windows,
            "anchor": entries.anchor.view(np.int64),
            "kind": np.broadcast_to(np.int32(kind) if np.isscalar(kind) else kind, len(entries.doc)),
        }
    )


def _repeated_pieces(keyed: DataFrame, buckets: int) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for doc, text_hash, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                found = pieces(doc.as_py(), text_hash.as_py(), text.as_py())
                if found:
                    held.append(found)
        first, again = settle(_joined(held))
        if len(again.doc):
            # Any bucket will do for what is settled; the first id spreads them.
            for bucket, part in _dealt(again, again.digest, buckets):
                yield pa.RecordBatch.from_pylist([_sent(bucket, settled=part.pack())], schema=_SENT_ARROW)
        for bucket, part in _dealt(first, first.anchor, buckets):
            yield pa.RecordBatch.from_pylist([_sent(bucket, entries=part.pack())], schema=_SENT_ARROW)

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        settled = _joined([_unpack(d) for d in rows["settled"] if d is not None])
        first, again = settle(_joined([_unpack(d) for d in rows["entries"] if d is not None]))
        _, place, count = np.unique(first.anchor, return_inverse=True, return_counts=True)
        several = count[place]
        kind = np.where(several > MANY_PIECES, SPREAD, OPEN).astype(np.int32)
        mixed = several > 1
        return pd.concat(
            [_spans(settled, REPEATED), _spans(again, REPEATED), _spans(first.take(mixed), kind[mixed])], ignore_index=True
        )

    return keyed.mapInArrow(send, _SENT).groupBy("bucket").applyInPandas(decide, _SPAN)


def _repeated_windows(texts: DataFrame, buckets: int) -> DataFrame:
    """Spans of repeated windows; ``texts`` has text and the open pieces."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, strings, kinds = [], [], []
            for row in batch.to_pylist():
                for p in row["open"]:
                    held.append((row["doc"], row["text_hash"], p["start"], p["windows"], p["anchor"]))
                    strings.append(row["bytes"][p["start"] : p["start"] + p["windows"] + WINDOW - 1])
                    kinds.append(p["kind"])
            if not held:
                continue
            doc, text, start, windows, anchor = (np.array(c, np.int64) for c in zip(*held, strict=True))
            every = Entries(
                doc, text.astype(np.int32), start.astype(np.int32), windows.astype(np.int32), anchor.view(np.uint64), np.arange(len(doc)).astype(np.uint64)
            )
            spread = np.array(kinds) == SPREAD
            for bucket, part in _dealt(every.take(~spread), every.anchor[~spread], buckets):
                own = [strings[i] for i in part.digest.tolist()]
                lengths = np.array([len(s) for s in own], np.int64).tobytes()
                row = _sent(bucket, entries=part.pack(), lengths=lengths, texts=zstandard.compress(b"".join(own), 1))
                yield pa.RecordBatch.from_pylist([row], schema=_SENT_ARROW)
            single = _windows(every.take(spread), [strings[i] for i in np.flatnonzero(spread)])
            first, again = settle(single)
            for bucket, part in _dealt(again, again.digest, buckets):
                yield pa.RecordBatch.from_pylist([_sent(bucket, settled=part.pack())], schema=_SENT_ARROW)
            for bucket, part in _dealt(first, first.digest, buckets):
                yield pa.RecordBatch.from_pylist([_sent(bucket, entries=part.pack())], schema=_SENT_ARROW)

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        settled = [_unpack(d) for d in rows["settled"] if d is not None]
        parts = []
        for data, lengths, packed in zip(rows["entries"], rows["lengths"], rows["texts"], strict=True):
            if data is None:
                continue
            entries = _unpack(data)
            if packed is not None:
                raw, ends = zstandard.decompress(packed), np.cumsum(np.frombuffer(lengths, np.int64)).tolist()
                entries = _windows(entries, [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)])
            parts.append(entries)
        _, again = settle(_joined(parts))
        return _spans(_runs(_joined([*settled, again])), REPEATED)

    return texts.mapInArrow(send, _SENT).groupBy("bucket").applyInPandas(decide, _SPAN)


def _runs(windows: Entries) -> Entries:
    """Neighbouring single windows as one entry each."""
    if not len(windows.doc):
        return windows
    windows = windows.take(np.lexsort((windows.start, windows.text, windows.doc)))
    new = np.ones(len(windows.doc), bool)
    new[1:] = (
        (windows.doc[1:] != windows.doc[:-1])
        | (windows.text[1:] != windows.text[:-1])
        | (windows.start[1:] > windows.start[:-1] + 1)
    )
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(new)) - 1
    return windows.take(firsts)._replace(windows=(windows.start[lasts] - windows.start[firsts] + 1).astype(np.int32))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, kept (the bytes that stay, concatenated),
    n_bytes, n_removed and n_spans (runs of removed bytes).

    Texts are taken as UTF-8; null is empty.  Ids are whole numbers; a null id
    comes before all others.  Of rows with the same id, those with equal texts
    are treated alike and different texts as documents of their own.
    """
    first_id = -(1 << 63)
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(first_id)).alias("doc"),
        F.hash(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    size = keyed.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    buckets = max(1, size // BUCKET_BYTES) * 2 + 1
    found = materialize(_repeated_pieces(keyed, buckets), "repeated-pieces")

    key = ["doc", "text_hash"]
    pending = materialize(
        found.filter(F.col("kind") != REPEATED)
        .groupBy(*key)
        .agg(F.collect_list(F.struct("start", "windows", "anchor", "kind")).alias("open")),
        "open-pieces",
    )
    texts = keyed.join(pending, key).dropDuplicates(key)
    windows = materialize(_repeated_windows(texts.select(*key, "bytes", "open"), buckets), "repeated-windows")
    spans = materialize(
        found.filter(F.col("kind") == REPEATED)
        .unionByName(windows)
        .groupBy(*key)
        .agg(F.collect_list(F.struct("start", "windows")).alias("spans")),
        "repeated-spans",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for text, spans in zip(batch.column("bytes"), batch.column("spans"), strict=True):
                text, parts, at, n = text.as_py(), [], 0, 0
                # A span of n windows covers n + WINDOW - 1 bytes.
                for start, end in sorted((s["start"], s["start"] + s["windows"] + WINDOW - 1) for s in spans.as_py() or []):
                    if start > at or not n:
                        parts.append(text[at:start])
                        n += 1
                    at = max(at, end)
                stays = b"".join(parts) + text[at:]
                kept.append(stays)
                sizes.append(len(text))
                removed.append(len(text) - len(stays))
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs))],
                ["doc", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    done = keyed.join(spans, key, "left").select("doc", "bytes", "spans")
    return done.mapInArrow(cut, "doc long, kept binary, n_bytes long, n_removed long, n_spans long").select(
        F.nullif("doc", F.lit(first_id)).alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans"
    )
