"""Benchmark items planted in made-up documents are found, verbatim and reworded."""

import random

import numpy as np
from pyspark.sql import functions as F

from tablesmith.llm import decontamination


def test_planted_items_are_found(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(3000)]

    def text(n):
        return [rng.choice(vocabulary[: rng.choice([30, 3000])]) for _ in range(n)]

    items = [text(rng.randint(14, 60)) for _ in range(100)]
    docs, kept = [], {}
    for i in range(1000):
        docs.append((i, " ".join(text(rng.randint(0, 150)) + items[i % 100] + text(rng.randint(0, 150)))))
    for i in range(1000, 1300):
        item = items[i % 100]
        changed = [w if rng.random() < 0.75 else rng.choice(vocabulary) for w in item]
        kept[i] = decontamination.common_in_order([w.encode() for w in item], [w.encode() for w in changed]) / len(item)
        docs.append((i, " ".join(text(80) + changed + text(80))))
    docs += [(i, " ".join(text(200))) for i in range(1300, 1800)] + [(1800, None), (1801, ""), (None, "x y")]
    df = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, cosine double").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(100, None), (101, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_passages(df, benchmark).collect()}
    assert {(i, i % 100) for i in range(1000)} <= found
    reworded = [i for i, share in kept.items() if share >= 0.65]
    assert sum((i, i % 100) in found for i in reworded) >= 0.9 * len(reworded) > 200
    assert sum(d >= 1300 for d, _ in found) <= 5
    assert decontamination.find_benchmark_passages(df.limit(0), benchmark).count() == 0


def test_latent_space_is_fitted_on_all_documents(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(90)).cast("string")))
    texts = spark.range(0, 60_000, 1, 4).select("id", F.concat_ws(" ", words).alias("text"))
    one, other = (decontamination.latent_space(texts.select((F.col("id") + shift).alias("doc_id"), "text")) for shift in (0, 1_000_000))
    # Which ids the documents have is no part of the model.
    assert np.allclose(one, other, atol=1e-3)
