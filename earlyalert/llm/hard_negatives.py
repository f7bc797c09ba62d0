"""Hard negatives for embedding training: rows of other classes that score almost like a positive.

The vectors lie in R-trees packed by sort-tile-recursive ordering: rows are
sorted by class, cut into slabs, sorted by the next coordinate in each slab, and
so on, until a tile fits a leaf.  The box around a tile gives an interval for
every coordinate, and so an interval for the inner product with any anchor.  A
search opens the box with the highest possible score first.  It leaves out boxes
whose interval lies outside the score windows, and ends when the best box left
is strictly below the worst score kept.

Spark deals the rows out to trees of bounded size.  Anchors are sent to the
trees in blocks of bounded size, each tree answers with its own best rows, and a
window keeps the best of all trees.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlyalert.llm.text import slices
from earlyalert.session import store

# Rows of a tree and of a leaf, and boxes under a box.
TREE_ROWS = 1 << 13
LEAF_ROWS = 128
FAN_OUT = 8
# Anchors that search the trees at a time.
ANCHORS = 50_000

TREES = "ids array<long>, labels array<long>, vectors array<double>"
FOUND = "anchor_id long, slot int, row_id long, score long"


def _tiles(keys: np.ndarray, rows: np.ndarray, depth: int = 0) -> Iterator[np.ndarray]:
    """Sort rows by one key, cut them into slabs and go on with the next key; ends with tiles of a leaf's size."""
    leaves = -(-len(rows) // LEAF_ROWS)
    rows = rows[np.argsort(keys[rows, depth], kind="stable")]
    left = keys.shape[1] - depth
    if leaves <= 1 or left == 1:
        yield rows
        return
    slab = LEAF_ROWS * -(-leaves // int(np.ceil(leaves ** (1 / left))))
    for start in range(0, len(rows), slab):
        yield from _tiles(keys, rows[start : start + slab], depth + 1)


def _pack(batches: Iterable[pa.RecordBatch], dimensions: int, split: list[int]) -> Iterator[pa.RecordBatch]:
    """Pack the rows of a partition, which come in class order, into trees."""
    parts: list[tuple] = []

    def tree() -> pa.RecordBatch:
        ids, labels, vectors = (np.concatenate(column) for column in zip(*parts))
        order = np.concatenate(list(_tiles(np.column_stack([labels, vectors[:, split]]), np.arange(len(ids)))))
        columns = [pa.array([c], pa.list_(t)) for c, t in (
            (ids[order], pa.int64()), (labels[order], pa.int64()), (vectors[order].ravel(), pa.float64()))]
        return pa.record_batch(columns, names=["ids", "labels", "vectors"])

    for batch in slices(batches, LEAF_ROWS):
        vectors = np.zeros((batch.num_rows, dimensions))
        for row, vector in zip(vectors, batch["vector"]):
            row[: len(vector)] = vector.values.to_numpy()
        parts.append((batch["id"].to_numpy(), batch["label"].to_numpy(), vectors))
        if len(parts) * LEAF_ROWS >= TREE_ROWS:
            yield tree()
            parts = []
    if parts:
        yield tree()


class Tree:
    """A packed tree, ready to be searched.  The packed order of the rows determines all boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        starts = np.arange(0, len(ids), LEAF_ROWS)
        box = [np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts),
               np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)]
        self.levels = [box]
        while len(box[0]) > 1:
            starts = np.arange(0, len(box[0]), FAN_OUT)
            box = [(np.maximum if i % 2 else np.minimum).reduceat(side, starts) for i, side in enumerate(box)]
            self.levels.append(box)

    def search(
        self, anchor_id: int, label: int, vector: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int
    ) -> list[list[tuple[int, int]]]:
        """The ``k`` best rows in each score window [low, high], as (-score, id), best first.

        Rows have the anchor's label if ``same``, else any other label.  Equal
        scores are ordered by id.
        """
        best: list[list[tuple[int, int]]] = [[] for _ in low]
        floor = low.astype(np.float64)  # what a row must reach to enter a window's list
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        queue: list[tuple[float, int, int]] = []

        def push(level: int, first: int, last: int) -> None:
            lo, hi, label_lo, label_hi = (side[first:last] for side in self.levels[level])
            most, least = hi @ up + lo @ down, lo @ up + hi @ down
            apt = (label_lo <= label) & (label <= label_hi) if same else (label_lo != label) | (label_hi != label)
            for i in np.flatnonzero(apt & ((most[:, None] >= floor) & (least[:, None] <= high)).any(axis=1)):
                heapq.heappush(queue, (-most[i], level, first + int(i)))

        push(len(self.levels) - 1, 0, 1)
        while queue and -queue[0][0] >= floor.min():
            _, level, node = heapq.heappop(queue)
            if level:
                push(level - 1, node * FAN_OUT, (node + 1) * FAN_OUT)
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores, ids = self.vectors[rows] @ vector, self.ids[rows]
            apt = ((self.labels[rows] == label) == same) & (ids != anchor_id)
            inside = apt & (scores >= floor[:, None]) & (scores <= high[:, None])
            for w in np.flatnonzero(inside.any(axis=1)):
                met = inside[w]
                best[w] = heapq.nsmallest(k, best[w] + list(zip((-scores[met]).astype(np.int64).tolist(), ids[met].tolist())))
                if len(best[w]) == k:
                    floor[w] = max(low[w], -best[w][-1][0])
        return best


def _answers(batches: Iterable[pa.RecordBatch], anchors: list[tuple], same: bool, k: int) -> Iterator[pa.RecordBatch]:
    """Best rows of each tree for every window of every anchor."""
    for batch in slices(batches, 1):
        ids, labels, vectors = (batch[c][0].values.to_numpy() for c in ("ids", "labels", "vectors"))
        tree = Tree(ids, labels, vectors.reshape(len(ids), -1))
        found = []
        for anchor_id, label, vector, low, high in anchors:
            for slot, rows in enumerate(tree.search(anchor_id, label, vector, same, low, high, k)):
                found += [(anchor_id, slot, row_id, -score) for score, row_id in rows]
        columns = zip(*found) if found else [[]] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor_id", "slot", "row_id", "score"])


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows of all trees, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("row_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(trees: DataFrame, anchors: DataFrame, dimensions: int, same: bool, k: int, at_once: int) -> DataFrame:
    """Search all trees with anchors (id, label, vector, low, high), one block of anchors after the other."""
    blocks = max(1, -(-anchors.count() // at_once))
    numbered = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    results = []
    for block in range(blocks):
        some = []
        for row in numbered.where(F.col("block") == block).drop("block").toLocalIterator():
            vector = np.zeros(dimensions)
            vector[: len(row.vector)] = row.vector
            some.append((row.id, row.label, vector, np.array(row.low), np.array(row.high)))
        sent = trees.sparkSession.sparkContext.broadcast(some)
        results.append(store(trees.mapInArrow(lambda batches, sent=sent: _answers(batches, sent.value, same, k), FOUND), "tree-answers"))
        sent.unpersist()
    return reduce(DataFrame.unionByName, results)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    low_percent: int = 50, high_percent: int = 95, anchors_at_once: int = ANCHORS,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a score window.

    ``rows`` holds ``id`` (unique), ``label`` and ``vector`` of whole numbers; a
    shorter vector counts as filled up with zeros.  The score is the inner
    product with the anchor, exact up to 2**53.  A negative scores at least
    ``low_percent`` and at most ``high_percent`` of the positive.  Higher scores
    come first, then smaller ids.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part.  Anchors without positives or without
    negatives in the window give no rows.
    """
    whole = store(
        rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), is_anchor.alias("is_anchor"))
        .where("id is not null and label is not null and vector is not null")
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))),
        "vectors",
    )
    count, dimensions = whole.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    dimensions = max(dimensions, 1)
    spread = whole.agg(*[F.coalesce(F.var_pop(F.get("vector", F.lit(d))), F.lit(0.0)) for d in range(dimensions)]).first()
    split = sorted(range(dimensions), key=lambda d: -spread[d])[:3]
    dealt = whole.repartitionByRange(max(1, -(-count // TREE_ROWS)), "label", F.get("vector", F.lit(split[0])), "id")
    trees = store(
        dealt.sortWithinPartitions("label").select("id", "label", "vector").mapInArrow(lambda b: _pack(b, dimensions, split), TREES), "trees"
    )

    anchors = whole.where("is_anchor").drop("is_anchor")
    anywhere = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    nearest = _ranked(_search(trees, anchors.withColumns(anywhere), dimensions, True, positives, anchors_at_once), positives, "anchor_id")
    pairs = store(nearest.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # window ends as whole numbers: 100 * score lies between the two percentages of the positive's score
    ends = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("p"))
    ends = ends.select(
        "id", F.transform("p", lambda p: F.ceil(p["positive_score"] * low_percent / 100).cast("double")).alias("low"),
        F.transform("p", lambda p: F.floor(p["positive_score"] * high_percent / 100).cast("double")).alias("high"),
    )
    found = _search(trees, anchors.join(ends, "id"), dimensions, False, negatives, anchors_at_once)
    return _ranked(found, negatives, "anchor_id", "slot").join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
