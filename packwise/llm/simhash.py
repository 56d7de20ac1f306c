"""Near-duplicate documents by SimHash, found with pigeonring filtering.

A document's fingerprint has 64 bits; a bit is set if more than half of the
hashes of its word shingles (repeats included) have it set.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups.

Candidates come from the pigeonring principle.  The 64 bits are cut into
``max_bits + 1`` segments laid out in a ring.  If two fingerprints differ in at
most ``max_bits`` bits, then from some segment on, every chain of l following
segments holds at most l * max_bits / (max_bits + 1) differing bits.  So the
first segment of that chain is equal and the first two differ in at most one
bit.  Each fingerprint is therefore filed under its first segment together
with the second one, once for each bit of the second that may differ.  Chains
of all lengths are then checked before the full Hamming distance is.

Fingerprints are distinct here: any number of equal ones is one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwise.llm.columns import column
from packwise.llm.components import connected_components
from packwise.session import materialize

BITS = 64
_WORDS = regex.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Shingles hashed at a time, so that a very long text needs little memory.
_CHUNK = 1 << 16
# Fingerprints compared with each other at a time.
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text; 0 if it has no words.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  A text of fewer words than a shingle is one shingle.
    """
    words = _WORDS.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    # With one space between words, every shingle is a slice of the joined text.
    encoded = " ".join(words).encode("utf-8", "surrogatepass")
    spaces = np.flatnonzero(np.frombuffer(encoded, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(encoded)]))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        pairs = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist(), strict=True)
        hashes = np.array([digest(encoded[a:b], 42) for a, b in pairs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (long, the 64 bits as a signed number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, len(batch)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def ring_keys(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """All keys of the fingerprints, one array for each pair of neighbouring
    segments and bit that may differ."""
    parts = segments(max_bits)
    number = 0
    for i, (low, width) in enumerate(parts):
        next_low, next_width = parts[(i + 1) % len(parts)]
        first = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
        second = (prints >> np.uint64(next_low)) & np.uint64((1 << next_width) - 1)
        for bit in range(next_width):
            free = second & ~np.uint64(1 << bit)
            yield (np.uint64(number) << np.uint64(width + next_width)) | (first << np.uint64(next_width)) | free
            number += 1


def in_ring(difference: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether some chain of segments stays within its budget at every length;
    the longest chain is the whole fingerprint."""
    parts = segments(max_bits)
    counts = [
        np.bitwise_count((difference >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int16)
        for low, width in parts
    ]
    found = np.zeros(difference.shape, bool)
    for start in range(len(parts)):
        total = np.zeros(difference.shape, np.int16)
        fits = np.ones(difference.shape, bool)
        for length in range(1, len(parts) + 1):
            total += counts[(start + length - 1) % len(parts)]
            fits &= total <= length * max_bits // len(parts)
        found |= fits
    return found


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Enough pairs within the distance to connect all that are connected:
    at most one per fingerprint, however many links there are."""
    links, todo = [], np.arange(len(prints))
    while len(todo):
        frontier, todo = todo[:1], todo[1:]
        while len(frontier) and len(todo):
            here, frontier = frontier[0], frontier[1:]
            difference = prints[todo] ^ prints[here]
            near = in_ring(difference, max_bits) & (np.bitwise_count(difference) <= max_bits)
            links.extend((int(here), int(x)) for x in todo[near])
            frontier, todo = np.concatenate((frontier, todo[near])), todo[~near]
    return links


def near_links(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of nodes that connect all fingerprints within ``max_bits``.

    ``nodes`` has one row per distinct fingerprint: node, fingerprint.  Not all
    pairs are returned, but every linked pair is connected through the rows.
    """

    def file_under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                prints = part.column("fingerprint").to_numpy().view(np.uint64)
                for keys in ring_keys(prints, max_bits):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), part.column("node"), part.column("fingerprint")],
                        ["key", "node", "fingerprint"],
                    )

    kind = nodes.schema["node"].dataType.simpleString()
    filed = nodes.select("node", "fingerprint").mapInArrow(
        file_under_keys, f"key long, node {kind}, fingerprint long"
    )
    # A key with many members is cut into blocks, and each pair of blocks is a
    # group of its own; every other key is one group.
    large = materialize(
        filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK), "large-ring-keys"
    )
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("long")
    members = (
        filed.join(large, "key", "left")
        .withColumn("blocks", blocks)
        .withColumn("mine", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "node", "fingerprint"
        )
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = ["key", "low", "high"]
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[group] == rows[group].iloc[-1]).all(axis=1) if len(rows) else None
            if last is None:
                continue
            rest = rows[last]
            yield links_of(rows[~last])
        if rest is not None:
            yield links_of(rest)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        node = rows["node"].to_numpy()
        changes = np.zeros(len(rows), bool)
        for column in ("key", "low", "high"):
            values = rows[column].to_numpy()
            changes[1:] |= values[1:] != values[:-1]
        edges = np.concatenate(([0], np.flatnonzero(changes), [len(rows)])) if len(rows) else np.zeros(1, int)
        sizes = np.diff(edges)
        # Most groups are pairs; they are compared in one go.
        pairs = edges[:-1][sizes == 2]
        difference = prints[pairs] ^ prints[pairs + 1]
        near = pairs[in_ring(difference, max_bits) & (np.bitwise_count(difference) <= max_bits)]
        a, b = [node[near]], [node[near + 1]]
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            found = spanning_links(prints[start : start + size], max_bits)
            if found:
                left, right = np.array(found).T
                a.append(node[start + left])
                b.append(node[start + right])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return (
        members.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInPandas(compare, f"a {kind}, b {kind}")
    )


def group_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id,
    the smallest doc_id that links lead to, its own included.

    Texts without words share fingerprint 0 and are linked like any other.
    Rows with a null doc_id belong to the group of their fingerprint but never
    name it; a group of only such rows has a null component_id.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    groups = connected_components(near_links(nodes.filter("node is not null"), max_bits))
    named = materialize(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents whose doc_id names their group, with all their columns.

    Rows with a null doc_id stay, as nothing tells them apart.
    """
    firsts = (
        group_near_duplicates(docs.filter("doc_id is not null"), shingle_words, max_bits)
        .filter("doc_id = component_id")
        .select("doc_id")
        .distinct()
    )
    return docs.join(firsts, "doc_id", "left_semi").select(*map(column, docs.columns)).unionByName(
        docs.filter("doc_id is null")
    )
