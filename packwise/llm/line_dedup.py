"""Removal of lines that repeat across documents.

Boilerplate (navigation, licences, disclaimers) shows up as the same line in
many documents.  Every line gets a key: white space stripped at both ends and
A-Z lower-cased.  A key of at least ``min_chars`` characters that at least
``min_docs`` different documents hold keeps its lines only in the smallest
doc_id; all other lines stay where they are.

Only built-in functions are used.  Keys travel as two independent 64-bit
hashes, so the shuffles that count them carry no text, and counting is
combined before each shuffle, so a line that a third of all documents hold
costs no task more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packwise.llm.columns import as_row, column, restored
from packwise.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The text two lines must share to count as the same line."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``.

    Adds n_lines (lines before) and n_dropped.  Other columns pass through; an
    input column named like one of these two is replaced.  A null or empty
    text is one empty line.  Rows that share a doc_id count as one document;
    rows with a null doc_id together form one document, whose lines stay only
    if no other document holds them.
    """
    added = ("n_lines", "n_dropped")
    split = docs.select(
        as_row(docs, without=("text", *added)).alias("_row"),
        F.col("doc_id").alias("_doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text_hash"),
        F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("_lines"),
    )
    lines = (
        split.select("_doc", "_text_hash", F.posexplode("_lines").alias("pos", "line"))
        .select("_doc", "_text_hash", "pos", line_key(F.col("line")).alias("key"))
        .filter(F.char_length("key") >= min_chars)
        .select(
            "_doc",
            "_text_hash",
            "pos",
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), F.col("key")).alias("h2"),
        )
    )
    repeated = materialize(
        lines.select("h1", "h2", "_doc")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min("_doc").alias("home"))
        .filter(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "home"),
        "repeated-lines",
    )
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .filter(~F.col("_doc").eqNullSafe(F.col("home")))
        .groupBy(F.col("_doc").alias("d"), F.col("_text_hash").alias("t"))
        .agg(F.collect_set("pos").alias("_gone"))
    )
    joined = split.join(
        dropped, F.col("_doc").eqNullSafe(F.col("d")) & (F.col("_text_hash") == F.col("t")), "left"
    )
    positions = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.when(F.col("_gone").isNull(), F.col("_lines")).otherwise(
        F.transform(F.array_except(positions, "_gone"), lambda i: F.col("_lines")[i])
    )
    return joined.select(
        *restored(docs.select([column(c) for c in docs.columns if c.lower() not in added]), "_row", text=F.array_join(kept, "\n")),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
