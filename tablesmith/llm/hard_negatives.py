"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Vectors are stored by dimension. An anchor reads the dimensions in descending order of its own
magnitudes, so that most of a score is known early. The smallest and largest values of the unread
dimensions bound what is still to come; rows that can no longer win leave the candidate bitmap, and
the few that stay get exact scores.

Two scans of all rows follow each other: the first finds each anchor's positives, the second the rows
of other labels within a window below each positive's score. Components are rounded down to integer
steps, so every score is exact and doesn't depend on the order of reading.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.common import block_count, record_batch
from tablesmith.session import stage_table

STEPS = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of its positive.
MARGIN_PERCENT = 80
ROWS_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 1_024
# Dimensions read between two looks at the bounds.
_READ_AT_ONCE = 8
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"
_FOUND_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in _FOUND.split(", ")])


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def scan(columns: np.ndarray, least: np.ndarray, most: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, windows: list[tuple[int, int] | None], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``k`` highest scores inside any window, with their exact scores.

    ``columns`` holds one array per dimension, ``least`` and ``most`` its bounds, ``candidates`` the row
    numbers to start from. A window is a lowest and a highest score; None allows every score.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    low, high = np.minimum(anchor * least, anchor * most)[order], np.maximum(anchor * least, anchor * most)[order]
    known = np.zeros(len(candidates), columns.dtype)
    for at in range(0, len(order), _READ_AT_ONCE):
        for d in order[at : at + _READ_AT_ONCE]:
            known = known + anchor[d] * columns[d][candidates]
        rest = at + _READ_AT_ONCE
        floor, ceiling = known + low[rest:].sum(), known + high[rest:].sum()
        keep = np.zeros(len(candidates), bool)
        for window in windows:
            bottom, top = window or (-np.inf, np.inf)
            sure = floor[(floor >= bottom) & (ceiling <= top)]
            keep |= (ceiling >= max(bottom, _kth_largest(sure, k))) & (floor <= top)
        candidates, known = candidates[keep], known[keep]
        if not len(candidates):
            break
    return candidates, known


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    margin_percent: int = MARGIN_PERCENT,
    steps: int = STEPS,
    rows_per_block: int = ROWS_PER_BLOCK,
    anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels below it.

    A score is the inner product of the vectors after each component x became floor(steps * x). An
    anchor's positives are the ``positives`` other rows of its label with the highest scores. For each,
    up to ``negatives`` rows follow whose score is at least ``margin_percent`` of the positive's and not
    above it. Ties go to the smaller id. Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score`` and ``negative_score``; positives without such rows have none.

    Rows with a null id, label or vector, or with null or non-finite components, take no part, nor do
    vectors of another length than the most common one or with components so large that scores may
    exceed 64 bits. Of rows that share an id, the one with the smallest label and then vector counts.
    An empty table gives no rows; other columns are ignored.

    Vectors are packed into blocks of bounded size, and every anchor block meets every block once a scan.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = df.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    sizes = rows.groupBy(F.size("v").alias("dim")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("anchor").cast("long")).alias("anchors"))
    size = sizes.orderBy(F.desc("n"), "dim").first()
    final = [F.col(c) for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")]
    if size is None:
        return df.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    dim, n_blocks = size["dim"], block_count(size["n"], rows_per_block)
    anchor_blocks = block_count(size["anchors"], anchors_per_block)

    def pack(table: pa.Table) -> pa.Table:
        """One row for a block: ids, labels, anchor marks, and the vectors by dimension."""
        table = table.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()
        ids = table.column("id").to_numpy()
        vectors = np.floor(table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), dim) * steps)
        if len(np.unique(ids)) < len(ids):
            labels = np.unique(table.column("label").to_numpy(), return_inverse=True)[1]
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.unique(ids[order], return_index=True)[1]]
            table, ids, vectors = table.take(pa.array(order)), ids[order], vectors[order]
        return pa.table({
            "block": table.column("block")[:1], "ids": pa.array([ids.tolist()], pa.list_(pa.int64())), "labels": pa.array([table.column("label").to_pylist()]),
            "anchors": pa.array([table.column("anchor").to_pylist()]), "vectors": pa.array([np.ascontiguousarray(vectors.T).tobytes()], pa.binary()),
        })

    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block")
    largest = (2.0**62 / max(1, dim)) ** 0.5 / steps
    usable = rows.where((F.size("v") == dim) & F.forall("v", lambda x: F.abs(x) < largest))
    blocks = usable.select(block, "*").groupBy("block")
    blocks = stage_table(blocks.applyInArrow(pack, "block int, ids array<long>, labels array<string>, anchors array<boolean>, vectors binary"), "vectors")

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor_id", pa.int64()), ("label", pa.string()), ("vector", pa.binary())])
        for batch in batches:
            for x in batch.to_pylist():
                own = np.flatnonzero(x["anchors"])
                vectors = np.frombuffer(x["vectors"]).reshape(dim, -1)
                yield record_batch(schema, [[x["ids"][i] for i in own], [x["labels"][i] for i in own], [vectors[:, i].tobytes() for i in own]])

    def search(anchors: DataFrame, wanted: Callable[[dict], tuple[list, list, bool]], k: int) -> DataFrame:
        """Every anchor's best rows in every block; ``wanted`` names its windows and whether labels must agree."""

        def scan_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for x in batch.to_pylist():
                    ids, labels = np.array(x["ids"]), np.array(x["labels"], object)
                    columns = np.frombuffer(x["vectors"]).reshape(dim, -1)
                    # Doubles hold these integers exactly unless components are huge.
                    exact = dim * np.abs(columns).max(initial=0) * max(np.abs(np.frombuffer(a["vector"])).max(initial=0) for a in x["members"]) < 2.0**53
                    columns = columns if exact else np.array([[int(v) for v in c] for c in columns], object).reshape(columns.shape)
                    least, most = columns.min(axis=1), columns.max(axis=1)
                    found = []
                    for a in x["members"]:
                        vector = np.frombuffer(a["vector"])
                        vector = vector if exact else np.array([int(v) for v in vector], object)
                        positive, windows, same = wanted(a)
                        candidates = np.flatnonzero(((labels == a["label"]) == same) & (ids != a["anchor_id"]))
                        near, scores = scan(columns, least, most, vector, candidates, windows, k)
                        for (positive_id, positive_score), window in zip(positive, windows, strict=True):
                            bottom, top = window or (-np.inf, np.inf)
                            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                            best = inside[np.lexsort((ids[near[inside]], -scores[inside]))[:k]]
                            found += [(a["anchor_id"], positive_id, positive_score, i, int(s)) for i, s in zip(ids[near[best]].tolist(), scores[best].tolist(), strict=True)]
                    yield record_batch(_FOUND_SCHEMA, zip(*found, strict=True) if found else [[]] * len(_FOUND_SCHEMA))

        group = F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).alias("group")
        groups = anchors.groupBy(group).agg(F.collect_list(F.struct(*anchors.columns)).alias("members"))
        groups = groups.select("members", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
        found = groups.join(blocks.select("block", "ids", "labels", "vectors"), "block").mapInArrow(scan_block, _FOUND)
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def below(anchor: dict) -> tuple[list, list, bool]:
        pairs = [(p["id"], p["score"]) for p in anchor["positives"]]
        return pairs, [(-(-margin_percent * score // 100), score) for _, score in pairs], False

    anchors = stage_table(blocks.select("ids", "labels", "anchors", "vectors").mapInArrow(anchors_of, "anchor_id long, label string, vector binary"), "anchors")
    own = search(anchors, lambda _: ([(None, None)], [None], True), positives)
    own = own.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = search(anchors.join(own, "anchor_id"), below, negatives)
    return found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).select(*final)
