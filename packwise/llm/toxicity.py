"""A toxicity classifier that neutral mentions of groups don't mislead.

The model is a logistic regression over words and word beginnings (stems),
counted once per text.  Texts about a group of people are often labelled toxic
more than others, so a plain model learns to distrust the group's name.
Against this, training makes counterfactuals: in each labelled sentence the
identity terms are swapped for those of another group, and the squared change
of the score is added to the loss.  The terms themselves then carry no weight
that differs between groups.

Statistics and weights come from a bounded sample of labelled documents;
every document is scored, over its whole text.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwise.llm.columns import as_row, restored

# Terms for groups of people that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrant", "native", "refugee"),
    ("immigrants", "natives", "refugees"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)

STEM_LENGTHS = (4, 5, 6)
# Labelled documents of each class used for fitting, and the longest text used.
SAMPLE_PER_CLASS = 1_500
SAMPLE_CHARS = 20_000
MAX_FEATURES = 4_000
_WORDS = regex.compile(r"[^\W\d_]+")
# Words whose features a worker remembers.
_REMEMBERED = 100_000


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a trailing asterisk."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


def _features(words: Iterable[str]) -> set[str]:
    return {f for w in words for f in features_of(w)}


def counterfactuals(words: set[str]) -> Iterator[set[str]]:
    """The set of words with each identity term swapped for its counterparts."""
    for group in IDENTITY_TERMS:
        for term in group:
            if term in words:
                for other in group:
                    if other != term:
                        yield (words - {term}) | {other}


@dataclass
class ToxicityModel:
    """Weights by feature, and the bias."""

    weights: dict[str, float]
    bias: float

    def logit(self, words: Iterable[str]) -> float:
        weights = self.weights
        return self.bias + sum(weights[f] for f in _features(words) if f in weights)


def _matrix(rows: list[set[str]], index: dict[str, int]) -> np.ndarray:
    """Which features each set of words has; rows are worked out one by one."""
    out = np.zeros((len(rows), len(index)), np.float32)
    for i, words in enumerate(rows):
        out[i, [index[f] for f in _features(words) if f in index]] = 1
    return out


def fit(
    texts: list[str], toxic: list[int], fairness: float = 10.0, ridge: float = 1e-3, steps: int = 400
) -> ToxicityModel:
    """Fit on texts held in memory; ``fairness`` weighs the penalty on score
    changes between counterfactuals.

    Features are those whose presence says most about the label (likelihood
    ratio), identity terms always among them.  With no label or only one of
    the two, every score is that label's rate, or 0 without any.
    """
    words = [set(map(sys.intern, _WORDS.findall(t.lower()))) for t in texts]
    y = np.array(toxic, np.float32)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, 20.0 if len(y) and y.min() > 0 else -20.0)
    counts = [Counter(f for w, label in zip(words, toxic, strict=True) if label == k for f in _features(w)) for k in (0, 1)]
    totals = [max(1, int((y == k).sum())) for k in (0, 1)]

    def says(feature: str) -> float:
        clean, bad = counts[0][feature], counts[1][feature]
        share = (clean + bad) / sum(totals)
        gain = 0.0
        for seen, n in ((clean, totals[0]), (bad, totals[1])):
            for part, base in ((seen, share), (n - seen, 1 - share)):
                if part:
                    gain += 2 * part * np.log(part / n / base)
        return gain

    names = {f: says(f) for f in counts[0].keys() | counts[1].keys() if counts[0][f] + counts[1][f] >= 3}
    chosen = sorted((f for f in names if names[f] > 12), key=lambda f: (-names[f], f))[:MAX_FEATURES]
    terms = [t for group in IDENTITY_TERMS for t in group]
    index = {f: i for i, f in enumerate(dict.fromkeys([*chosen, *_features(terms)]))}
    x = _matrix(words, index)
    pairs = [(w, other) for w in words for other in counterfactuals(w)]
    shift = _matrix([b for _, b in pairs], index) - _matrix([a for a, _ in pairs], index)

    # Both classes weigh the same, whatever their share of the sample.
    balance = np.where(y > 0, 0.5 / totals[1], 0.5 / totals[0]).astype(np.float32)
    w, bias = np.zeros(len(index), np.float32), 0.0
    mean, spread = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - y) * balance
        slope = x.T @ error + ridge * w
        if len(shift):
            slope += fairness * 2 * shift.T @ (shift @ w) / len(shift)
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        w -= move[:-1].astype(np.float32)
        bias -= float(move[-1])
    return ToxicityModel({f: float(w[i]) for f, i in index.items() if w[i]}, bias)


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """text and toxic of up to ``per_class`` labelled documents of each label,
    chosen by a hash of their id, among texts of at most SAMPLE_CHARS.

    The ids are chosen first, so only the sample's own texts leave their
    tasks.  Rows that share an id count as one document.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("id"), "toxic")
    short = docs.filter(F.char_length("text") <= SAMPLE_CHARS)
    able = short.select("doc_id").join(known, F.col("doc_id") == F.col("id")).select("id", "toxic").distinct()
    order = [F.xxhash64("id"), F.col("id")]
    parts = [able.filter(F.col("toxic") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    chosen = parts[0].unionByName(parts[1])  # 2 * per_class ids at most, so they can be broadcast
    return (
        short.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )


def fit_table(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on the labelled documents (docs: doc_id, text; labels: doc_id, toxic)."""
    sample = training_sample(docs, labels, per_class).toPandas()
    return fit(sample["text"].tolist(), sample["toxic"].astype(int).tolist())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """text, the other columns of ``docs`` in a struct ``row``, and score from 0 to 1.

    Null and empty texts score as a text without any known feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            logits = []
            for text in batch.column("text"):
                found: set[str] = set()
                for word in set(_WORDS.findall((text.as_py() or "").lower())):
                    hit = known.get(word)
                    if hit is None:
                        if len(known) >= _REMEMBERED:
                            known.clear()
                        hit = known[word] = tuple(f for f in features_of(word) if f in weights)
                    if hit:
                        found.update(hit)
                logits.append(bias + sum(weights[f] for f in sorted(found)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], ["row", "text", "score"]
            )

    rows = docs.select(as_row(docs, without=("text",)).alias("row"), "text")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, unchanged."""
    return score(docs, model).filter(F.col("score") < threshold).select(*restored(docs, "row", text=F.col("text")))
