"""The corpus operators applied to the tables of a folder.

Each function takes (spark, data_dir); the folder holds ``<table>.parquet`` for
documents, labels and benchmark.  Tokenizer files are looked for in the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packwise.llm import (
    decontamination,
    exact_dedup,
    host_quality,
    line_dedup,
    passages,
    phrases,
    pii,
    sentencepiece_codec,
    simhash,
    token_files,
    toxicity,
)
from packwise.llm.columns import read_texts
from packwise.session import new_work_path, table_path

# Closes each document in token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_texts(spark, table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.find_spans(_table(spark, data_dir, "documents"))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    direct = pii.KINDS[:4]
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in direct),
        F.sha2(pii.span_text(of(*direct)), 256).alias("base_sha256"),
        pii.span_text(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document.

    A fifth of the documents, by a checksum of their id, never takes part in
    training, so that accuracy can be measured on them.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_table(docs, labels.filter(~_held_out("doc_id")))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "row.doc_id",
        _held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text that stays."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back."""
    out = new_work_path(spark, "token-files")
    token_files.write_tokens(
        _table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), out, end_id=END_ID
    )
    return token_files.read_tokens(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one among its exact copies that stays."""
    return exact_dedup.dedup_table(spark, table_path(data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and a digest of the text they decode to."""
    return sentencepiece_codec.encode_and_check(
        _table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.group_near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and what stays."""
    return passages.remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return host_quality.judge(docs, host="source").select(
        "doc_id", *host_quality.MEASURES, "base_failed", "kept", "host_failed"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Number and digest of each document's periodic runs, the longest one, and
    a digest of the text without their repeats."""
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
            ),
        )
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select("doc_id", "runs", "text", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
