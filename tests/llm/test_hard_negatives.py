"""Hard negatives against a comparison of all rows in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlyalert.llm import hard_negatives as H

SCHEMA = "id long, label long, vector array<double>, score string, rank int"


def by_hand(rows, positives=5, negatives=3):
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in usable), default=0)
    vectors = np.array([r[2] + [0.0] * (width - len(r[2])) for r in usable]).astype(int)
    out = []
    for i, (anchor, label, *_) in enumerate(usable):
        if anchor % 5:
            continue
        scores = vectors @ vectors[i]
        ranked = sorted((-int(s), r[0], r[1]) for s, r in zip(scores, usable) if r[0] != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:negatives]
            out += [(anchor, positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(inside)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [10_000, 30])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, at_once):
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 60, (4, 6))
    rows = [(i, int(draw.integers(4)), np.floor(centres[draw.integers(4)] + draw.normal(0, 30, 6)).tolist(), "x", 1) for i in range(900)]
    rows += [(1000 + i, i % 2, [50.0, 40.0, 0.0, 0.0, 0.0, 0.0], "x", 1) for i in range(400)]  # one vector, many times
    rows += [
        (2000, None, [1.0] * 6, "x", 1), (2005, 1, None, "x", 1), (2010, 1, [1.0, None], "x", 1), (2015, 1, [float("nan")] * 6, "x", 1),
        (2020, 1, [float("inf")] * 6, "x", 1), (2025, 1, [], "x", 1), (2030, 2, [90.0, 80.0], "x", 1), (2035, 77, [5.0] * 6, "x", 1),
        (None, 1, [1.0] * 6, "x", 1),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    found = H.hard_negatives(table, F.col("id") % 5 == 0, anchors_at_once=at_once)
    assert sorted(map(tuple, found.collect())) == by_hand(rows)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, 1, [1.0], "x", 1)], SCHEMA)
    assert H.hard_negatives(table, F.lit(True)).collect() == []
    assert H.hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_search_opens_few_boxes_on_grouped_vectors():
    """In few dimensions most leaves are never opened."""
    draw = np.random.default_rng(0)
    vectors = np.floor(draw.normal(0, 100, (8000, 2)))
    labels = np.zeros(len(vectors), int)
    order = np.concatenate(list(H._tiles(np.column_stack([labels, vectors]), np.arange(len(vectors)))))
    assert sorted(order) == list(range(len(vectors)))
    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, item):
            opened.append(item)
            return super().__getitem__(item)

    tree = H.Tree(order, labels, vectors[order])
    tree.ids = order.view(Counted)
    best = tree.search(-1, 0, np.array([3.0, 1.0]), True, np.array([-np.inf]), np.array([np.inf]), 5)[0]
    scores = vectors @ [3.0, 1.0]
    assert best == sorted((-int(s), i) for i, s in enumerate(scores))[:5]
    assert len(opened) < len(tree.levels[0][0]) / 4
