"""Quality rules judged by document and by host.

A document fails by itself if it is too short or says the same words again and
again.  Further rules (odd word lengths, symbols, repeated lines) are too weak
to judge one document by, but a host most of whose pages break one of them
serves little worth keeping.

For each rule, the share of a host's documents that fail it is shrunk towards
the share over all hosts.  How far is told by a beta prior fitted to the hosts'
own shares by the method of moments: the less hosts differ, the more evidence
it takes to single one out.  A host whose shrunk share passes ``max_share`` for
any rule is rejected, with all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.llm.columns import as_row, column, restored
from packwise.llm.periodic_runs import prefix_ranks
from packwise.llm.word_arrays import WHITE_SPACE, contents, portions, split_words
from packwise.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SHARE = 0.5
WINDOW = 8  # words, a power of two
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*MEASURES, "base_failed", "host_failed", "kept")
# Rows that each rejected host gets in the join, so that no task has all its documents.
SPREAD = 16

# When a document breaks a rule; the first two are enough to drop it.
BASE_RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repeated_words": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
}
HOST_RULES = BASE_RULES | {
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
}


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text; null counts as empty.

    Words are runs of characters other than ASCII white space.  n_dup_lines
    counts lines with a word that equal an earlier line, n_repeat_words the
    words in windows of eight that the text holds twice or more.
    """
    rows = len(texts)
    words = split_words(texts)
    chars = pc.utf8_length(words.text).to_numpy(zero_copy_only=False)
    data, offsets = contents(texts)
    symbol = np.zeros(256, np.int64)
    symbol[list(SYMBOLS)] = 1
    symbols = np.append(0, np.cumsum(symbol[data]))

    lines = split_words(texts, spaces=b"\n")
    worded = pc.binary_length(pc.ascii_trim(lines.text, WHITE_SPACE.decode())).to_numpy(zero_copy_only=False) > 0
    ids, known = lines.ids()
    line = (lines.row * max(1, len(known)) + ids)[worded]
    different = np.unique(line) // max(1, len(known))

    ids, _ = words.ids()
    ranks = prefix_ranks(ids, words.row, words.rest(), up_to=WINDOW)
    again = np.zeros(len(ids) + 1, np.int64)
    if len(ids) and 1 << (len(ranks) - 1) == WINDOW:
        starts = np.flatnonzero(np.bincount(ranks[-1])[ranks[-1]] > 1)
        np.add.at(again, starts, 1)
        np.add.at(again, starts + WINDOW, -1)
    repeated = words.row[np.cumsum(again)[:-1] > 0]

    def per_row(row: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row, weights, minlength=rows).astype(np.int64)

    return {
        "n_words": per_row(words.row),
        "word_chars": per_row(words.row, chars),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": per_row(lines.row[worded]) - per_row(different),
        "n_repeat_words": per_row(repeated),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, as a struct ``row``, with the measures of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch):
                found = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["row", *MEASURES]
                )

    rows = docs.select(as_row(docs, without=("text",)).alias("row"), "text")
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], *(T.StructField(m, T.LongType()) for m in MEASURES)]))


def prior(hosts: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """The beta prior (a, b) of each rule over ``hosts``: docs and, named like the
    rules, how many of them fail.

    The moments give how far hosts differ beyond what chance explains; if they
    don't, the prior outweighs any host.
    """
    n = F.col("docs")
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("docs").alias("docs"),
        F.sum(n.cast("double") * n).alias("squares"),
        *(F.sum(r).alias(r) for r in rules),
        *(F.sum(F.col(r).cast("double") * F.col(r) / n).alias(f"{r}_spread") for r in rules),
    ).first()
    found = {}
    for rule in rules:
        share = (sums[rule] or 0) / (sums["docs"] or 1)
        free = (sums["hosts"] or 1) - 1
        room = (sums["docs"] or 0) - (sums["squares"] or 0) / (sums["docs"] or 1) - free
        alike = 0.0
        if 0 < share < 1 and room > 0:
            spread = sums[f"{rule}_spread"] - share * sums[rule]
            alike = (spread / (share * (1 - share)) - free) / room
        weight = 1 / min(max(alike, 1e-9), 1.0) - 1
        found[rule] = (share * weight, (1 - share) * weight)
    return found


def rejected_hosts(judged: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """host and the shrunk share by rule of the hosts that fail, from documents'
    ``host`` and measures.  Documents without a host belong to none."""
    rules = list(HOST_RULES)
    hosts = materialize(
        judged.filter("host is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("docs"), *(F.count_if(F.expr(test)).alias(r) for r, test in HOST_RULES.items())),
        "hosts",
    )
    shares = [
        ((F.col(r) + a) / (F.col("docs") + a + b)).alias(r) for r, (a, b) in prior(hosts, rules).items()
    ]
    return hosts.select("host", *shares).filter(F.greatest(*rules) > max_share)


def host_of(address: Column) -> Column:
    """The host of a web address in small letters; other text is a host's name already."""
    host = F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", F.lower(host)).otherwise(address)


def judge(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` without ``text``, with its measures and verdicts.

    Column ``host`` names each document's host or web address.  Adds the
    measures, base_failed (the document fails by itself), host_failed and kept
    (neither).  Input columns named like these are replaced.  Each row is judged, repeated
    ones too; a null text is empty and fails.
    """
    rest = docs.select([column(c) for c in docs.columns if c.lower() not in (*ADDED, "text")])
    own = measured(docs.select(as_row(rest).alias("own"), host_of(column(host).cast("string")).alias("host"), "text"))
    own = materialize(own.select("row.own", "row.host", *MEASURES), "measures")
    failing = (
        materialize(rejected_hosts(own, max_share), "rejected-hosts")
        .select(F.col("host").alias("failing"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )
    part = F.pmod(F.xxhash64("own", *MEASURES), F.lit(SPREAD))
    joined = own.join(failing, (F.col("host") == F.col("failing")) & (part == F.col("part")), "left")
    base = F.expr(" or ".join(BASE_RULES.values()))
    host_failed = F.col("failing").isNotNull()
    return joined.select(
        *restored(rest, "own"),
        *MEASURES,
        base.alias("base_failed"),
        host_failed.alias("host_failed"),
        (~base & ~host_failed).alias("kept"),
    )
