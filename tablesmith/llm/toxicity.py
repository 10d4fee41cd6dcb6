"""Toxicity scores by positive-unlabelled learning.

Only confirmed toxic examples are used as labels; every other text may or may not be toxic. A linear
classifier over words minimises an estimate of the classification risk that corrects for the toxic
texts among the unlabelled ones by their class prior, with the estimated risk on negatives kept from
falling below zero (which is where such classifiers overfit). Several classifiers are trained, each in
a task of its own on its own bounded sample, and their mean scores every text.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import crc_remainder
from tablesmith.sources.tables import read_table

# Training rows of each classifier, confirmed toxic and unlabelled, and the number of classifiers.
POSITIVES = 2_000
UNLABELLED = 4_000
CLASSIFIERS = 3
HELD_OUT_OF = 5
# Words count as features when their share among toxic examples differs from that among unlabelled
# texts by this many standard errors.
_LEAST_DEVIATION = 4.0
_STEPS = 400
_RATE = 0.05
_DECAY = 3e-5
# Characters of a word's beginning that count as features of their own, as inflected forms share them.
_BEGINNINGS = (5, 7)


def text_words(text: str) -> set[str]:
    """Distinct words of a text in lower case without punctuation around them, and their beginnings."""
    words = {w.strip(string.punctuation) for w in set(text.lower().split())}
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in _BEGINNINGS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], positive: np.ndarray, prior: float) -> tuple[dict[str, float], float]:
    """Word weights and bias from ``positive`` rows and unlabelled ones (the rest).

    Only words whose frequency clearly differs between the two groups become features, so that a few
    examples with thousands of words cannot be learned by heart.
    """
    # Words become numbers text by text, so that only distinct words are held as text.
    numbers: dict[str, int] = {}
    sets = [np.array([numbers.setdefault(w, len(numbers)) for w in text_words(t)], np.int32) for t in texts]
    n = np.maximum(1, [(~positive).sum(), positive.sum()])
    seen = np.zeros((len(numbers), 2))
    for words, toxic in zip(sets, positive.astype(int), strict=True):
        seen[words, toxic] += 1
    pooled = (seen.sum(axis=1) + 1) / (n.sum() + 2)
    deviation = np.abs(seen[:, 1] / n[1] - seen[:, 0] / n[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum())
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, d in zip(numbers, deviation, strict=True) if d >= _LEAST_DEVIATION))}
    feature = np.full(len(numbers), -1)
    feature[[numbers[w] for w in vocabulary]] = np.arange(len(vocabulary))
    rows = [(found := feature[words])[found >= 0] for words in sets]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)
    share = np.where(positive, 1 / max(1, positive.sum()), 0), np.where(positive, 0, 1 / max(1, (~positive).sum()))
    weights, bias = np.zeros(len(vocabulary)), math.log(prior / (1 - prior))
    first, second = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, _STEPS + 1):
        score = np.bincount(row, weights[column], len(rows)) + bias
        p = _sigmoid(score)
        as_negative = np.logaddexp(0, score)
        negative_risk = (share[1] * as_negative).sum() - prior * (share[0] * as_negative).sum()
        slope = share[1] * p - prior * share[0] * p
        if negative_risk >= 0:
            slope = slope + prior * share[0] * (p - 1)
        else:
            slope = -slope  # climb back to where the estimate makes sense
        gradient = np.append(np.bincount(column, slope[row], len(weights)) + _DECAY * weights, slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        move = _RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return {w: float(weights[i]) for w, i in vocabulary.items()}, float(bias)


def train(documents: DataFrame, labels: DataFrame, held_out_of: int = HELD_OUT_OF) -> list[tuple[dict[str, float], float]]:
    """Classifiers from labelled rows outside the held-out fold (crc32 of the id, remainder 0).

    Each draws ``POSITIVES`` confirmed toxic rows and ``UNLABELLED`` rows whose label it doesn't read;
    the class prior is the toxic share of all training labels, kept below 1 by one more harmless row. Rows without id or text are left out.
    Returns an empty list when there is no toxic row to learn from.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (crc_remainder("doc_id", held_out_of) != 0))
    known = known.groupBy("doc_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    totals = known.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not totals["toxic"]:
        return []
    prior = totals["toxic"] / (totals["n"] + 1)
    draws = []
    for bag in range(CLASSIFIERS):
        order = F.xxhash64("doc_id", F.lit(bag)), "doc_id"
        draws.append(known.where("toxic = 1").orderBy(*order).limit(POSITIVES).select("doc_id", F.lit(bag).alias("bag"), F.lit(True).alias("positive")))
        draws.append(known.orderBy(*order).limit(UNLABELLED).select("doc_id", F.lit(bag).alias("bag"), F.lit(False).alias("positive")))
    drawn = draws[0]
    for more in draws[1:]:
        drawn = drawn.unionAll(more)
    # At most CLASSIFIERS * (POSITIVES + UNLABELLED) ids, so the documents are not shuffled.
    rows = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("positive", "ascending"), ("doc_id", "ascending")])
        words, bias = fit(table.column("text").to_pylist(), table.column("positive").to_numpy(), prior)
        return pa.table({"words": pa.array([list(words)], pa.list_(pa.string())), "weights": pa.array([list(words.values())], pa.list_(pa.float64())), "bias": [bias]})

    models = rows.groupBy("bag").applyInArrow(learn, "words array<string>, weights array<double>, bias double").collect()
    return [(dict(zip(m["words"], m["weights"], strict=True)), m["bias"]) for m in models]


def scorer(models: list[tuple[dict[str, float], float]]):
    """A function of a text column: the probability (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without known words; without models every score is 0.
    """
    weights: dict[str, float] = {}
    for words, _ in models:
        for w, x in words.items():
            weights[w] = weights.get(w, 0.0) + x / len(models)
    bias = sum(b for _, b in models) / len(models) if models else 0.0

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        sums = [bias + math.fsum(weights[w] for w in text_words(t or "") & known) for t in texts]
        return pd.Series(_sigmoid(np.array(sums, dtype=float)) if models else np.zeros(len(sums)))

    return score


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the fold that training never saw marked as held out."""
    documents = read_table(spark, folder, "documents")
    models = train(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", scorer(models)("text").alias("score"))
    return scored.select("doc_id", (crc_remainder("doc_id", HELD_OUT_OF) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
