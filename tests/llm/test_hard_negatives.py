"""Hard-negative mining against a plain version, with nulls, ties, copies and odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, score string"


def expected(rows, anchors, steps=256):
    ints = {i: ([math.floor(steps * x) for x in v], y) for i, v, y in rows}
    out = set()
    for a in anchors:
        vector, label = ints[a]
        scored = sorted((-sum(p * q for p, q in zip(vector, v)), i) for i, (v, _) in ints.items() if i != a)
        for p, positive in [x for x in scored if ints[x[1]][1] == label][:5]:
            found = [(s, i) for s, i in scored if ints[i][1] != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_negatives_equal_a_plain_version(spark, scale):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 20))
    rows = [(i, (scale * (centres[i % 4] + 0.7 * rng.standard_normal(20))).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(i, rows[8][1], i % 3) for i in range(400, 560)]  # one very common vector
    odd = [(900, None, 1), (901, [1.0, None] * 10, 1), (902, [float("nan")] * 20, 1), (903, [float("inf")] * 20, 1), (904, rows[0][1], None), (None, rows[0][1], 1), (905, [1.0], 1), (906, [1e30] * 20, 1), rows[20], rows[21]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], COLUMNS).repartition(4)
    out = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 20 == 0, rows_per_block=100, anchors_per_block=7)
    found = [tuple(r) for r in out.collect()]
    wanted = expected(rows, range(0, 560, 20))
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 100


def test_empty_tables_and_lonely_anchors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 2, "x")], COLUMNS)
    assert hard_negatives.mine_hard_negatives(alone, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(alone, F.lit(False)).count() == 0


def test_scan_drops_rows_early_and_keeps_the_best():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (500, 32)).astype(float)
    anchor = vectors[3] * np.repeat([10, 0], 16)
    near, scores = hard_negatives.scan(vectors.T, vectors.min(axis=0), vectors.max(axis=0), anchor, np.arange(500), [None], 5)
    exact = vectors @ anchor
    assert len(near) < 20 and set(np.sort(exact)[-5:]) <= set(scores) and (exact[near] == scores).all()
