"""Token-id files with per-document compression and random access.

Documents are encoded in ascending doc_id order.  Each document's ids
(unsigned 32-bit, little-endian, closed by an end id) are compressed on their own with a
Zstandard dictionary trained on a sample of such arrays: short documents
compress well, and one can be read without its neighbours.

A folder written here holds three Parquet tables, so that it can live in any
store Spark reaches:

* ``dictionary``: dictionary_hash and content, one row;
* ``blocks``: part, block, dictionary_hash, payload (the compressed documents
  one after the other), and the offset index: doc_ids, ends (offsets into
  payload), tokens and starts (ids before the document within its part);
* ``parts``: part and start, the ids in all parts before it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packwise.llm.words import LIMIT, in_portions

# Documents and characters of text the dictionary is trained on, and its size.
SAMPLE_DOCS = 2_000
SAMPLE_CHARS = 4_000
DICTIONARY_BYTES = 64 * 1024
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
# All ASCII punctuation but the bar, which stands inside special tokens, after
# any letter but \u0130: that one lower-cases to a letter and a mark.
_AFTER_LETTER = re.compile("[!-/:-@[-`{}~](?<=[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f].)")


class WordEncoder(dict[str, bytes]):
    """Ids of whole texts from a tokenizer that lower-cases, never joins across
    white space and splits letters from the punctuation after them.

    It maps words to their ids, works out those that it does not know, and
    starts afresh when it holds ``LIMIT`` of them.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        # How the model spells each Latin letter.
        letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        """Lower-case Latin words need no normalising or splitting, so they go
        straight to the model, at a third of the time."""
        if word.isalpha() and word.islower() and not _BEYOND_LATIN.search(word):
            ids = [token.id for token in self.model.tokenize(word.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= LIMIT:
            self.clear()
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(map(self.__getitem__, _split(text))) for text in texts]


def _split(text: str) -> list[str]:
    """Words to encode one by one, with as few different ones as possible.

    Lower-casing ahead is only safe for Latin letters, and where no special
    token may stand.
    """
    if "<|" not in text and not _BEYOND_LATIN.search(text):
        text = text.lower()
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    return _AFTER_LETTER.sub(r" \g<0>", text).split(" ")


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process, so that its known words serve all tasks."""
    return WordEncoder(tokenizer)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary; where there is too little to train on, the samples
    themselves serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_tokens(docs: DataFrame, tokenizer_path: str, out: str, end_id: int, block_bytes: int = 1 << 20) -> None:
    """Encode all documents (doc_id, text; null is empty) into folder ``out``."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    # Ids are drawn first, so that tasks don't each send their texts to the driver.
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).collect()
    sample = docs.filter(F.col("doc_id").isin([r.doc_id for r in drawn])).filter("text is not null")
    # A piece of each text, from anywhere in it: by a hash, so that a second run draws the same.
    room = F.greatest(F.char_length("text") - SAMPLE_CHARS + 1, F.lit(1))
    start = F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1
    rows = sample.select(F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).limit(SAMPLE_DOCS).collect()
    dictionary = train_dictionary([ids + end for ids in WordEncoder(tokenizer.value).encode([r.text for r in rows])])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary_hash string, content binary").coalesce(1).write.parquet(
        f"{out}/dictionary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        part, block, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int, bytes, int]] = []

        def closed() -> pa.RecordBatch:
            nonlocal block, before
            doc_ids, payloads, tokens = zip(*held, strict=True)
            totals = np.cumsum([0, *tokens])
            known = [i for i in doc_ids if i is not None]
            row = {
                "part": part,
                "block": block,
                "dictionary_hash": name,
                "payload": b"".join(payloads),
                "first_id": min(known, default=None),
                "last_id": max(known, default=None),
                "doc_ids": list(doc_ids),
                "ends": np.cumsum([len(p) for p in payloads]).tolist(),
                "tokens": list(tokens),
                "starts": (before + totals[:-1]).tolist(),
            }
            block, before = block + 1, before + int(totals[-1])
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        size = 0
        for batch in batches:
            texts, ids = [t or "" for t in batch.column("text").to_pylist()], batch.column("doc_id").to_pylist()
            for start, stop in in_portions(texts):
                for doc_id, encoded in zip(ids[start:stop], encoder.encode(texts[start:stop]), strict=True):
                    payload = compressor.compress(encoded + end)
                    held.append((doc_id, payload, len(encoded) // 4 + 1))
                    size += len(payload)
                    if size >= block_bytes:
                        yield closed()
                        size = 0
        if held:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCK_DDL).write.option("compression", "none").parquet(f"{out}/blocks")

    blocks = spark.read.parquet(f"{out}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row per part: as many as the write had tasks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).write.parquet(f"{out}/parts")


_BLOCK_DDL = (
    "part long, block long, dictionary_hash string, payload binary, first_id long, last_id long, doc_ids array<long>, ends array<long>,"
    " tokens array<long>, starts array<long>"
)
_BLOCK = pa.schema(
    [("part", pa.int64()), ("block", pa.int64()), ("dictionary_hash", pa.string()), ("payload", pa.binary()), ("first_id", pa.int64()), ("last_id", pa.int64())]
    + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "ends", "tokens", "starts")]
)


def _dictionary(spark: SparkSession, path: str) -> zstandard.ZstdCompressionDict:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row.content).hexdigest() != row.dictionary_hash:
        raise ValueError("the dictionary is not the one it says it is")
    return zstandard.ZstdCompressionDict(bytes(row.content))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (binary,
    the end id included) of every document of a folder."""
    dictionary = _dictionary(spark, path).as_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                bounds = zip([0, *row["ends"]], row["ends"], strict=False)
                ids = [reader.decompress(row["payload"][a:b]) for a, b in bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["start"] + s for s in row["starts"]], pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return blocks.select("start", "payload", "doc_ids", "ends", "starts").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, from its slice of one block; None if absent."""
    found = (
        spark.read.parquet(f"{path}/blocks")
        .filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))  # skips other blocks unread
        .withColumn("at", F.array_position("doc_ids", F.lit(doc_id)).cast("int"))
        .filter("at > 0")
        .withColumn("from", F.when(F.col("at") > 1, F.expr("ends[at - 2]")).otherwise(F.lit(0)))
        .select(F.expr("substring(payload, int(`from`) + 1, int(ends[at - 1] - `from`))").alias("slice"))
        .first()
    )
    if found is None:
        return None
    reader = zstandard.ZstdDecompressor(dict_data=_dictionary(spark, path))
    return np.frombuffer(reader.decompress(bytes(found.slice)), "<u4").tolist()
