"""The corpus cleaning pipeline: documents in, token ids out.

Toxic documents go first, then repeated lines, near-duplicate documents and
benchmark passages; what is left is encoded.  Each stage is a function of
(spark, docs, data_dir) that works on all its predecessor kept and returns a
DataFrame; all but the last return the columns of the documents.  ``run``
writes each stage's result to the shared checkpoint folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packwise.llm import decontamination, line_dedup, sentencepiece_codec, simhash, toxicity
from packwise.llm.columns import read_texts
from packwise.llm.queries import tokenizer_file
from packwise.session import materialize, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones calls toxic go."""
    labels = read_texts(spark, table_path(data_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_table(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that other documents hold too stay in one document only."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Benchmark passages are cut out of contaminated documents."""
    return decontamination.remove_contamination(docs, read_texts(spark, table_path(data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, with a digest of the text decoded from them."""
    return sentencepiece_codec.encode_and_check(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = read_texts(spark, table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
