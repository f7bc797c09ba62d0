"""Nearest neighbours, SMOTE and the SMOTE forest against brute force and their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from earlyalert import jobs

NUMERIC = ["num_of_prev_attempts", "studied_credits", "score", "sum_click"]


def _brute_knn(points, k):
    vec = np.array([p[0] for p in points])
    mult = np.array([p[1] for p in points])
    out = []
    for i in range(len(points)):
        d = np.sqrt(((vec - vec[i]) ** 2).sum(axis=1))
        dist = []
        for j in range(len(points)):
            dist += [d[j]] * int(mult[j] - 1 if i == j else mult[j])
        out.append(sorted(dist)[:k])
    return out


def test_minority_neighbours_match_brute_force(spark, sf001):
    out = jobs.minority_neighbours(spark, sf001).collect()
    rows = (
        jobs.interaction_rows(spark, sf001)
        .where("label = 1")
        .groupBy(*NUMERIC)
        .count()
        .collect()
    )
    pts = [(tuple(float(r[c]) for c in NUMERIC), r["count"]) for r in rows]
    expected = dict(zip([p[0] for p in pts], _brute_knn(pts, 5)))
    got = {}
    for r in out:
        got.setdefault(tuple(r[c] for c in NUMERIC), {})[r["rank"]] = r.distance
    assert set(got) == set(expected)
    for key, exp in expected.items():
        assert np.allclose([got[key][i + 1] for i in range(len(exp))], exp)


def test_smote_oversample_balances_classes(spark, sf001):
    out = jobs.smote_oversample(spark, sf001)
    counts = {(r.label, r.synthetic): r["count"] for r in out.groupBy("label", "synthetic").count().collect()}
    n0, n1 = counts[(0, 0)], counts[(1, 0)]
    assert counts.get((1, 1), 0) == n0 - n1
    assert (0, 1) not in counts
    lo = out.where("label = 1 AND synthetic = 0").agg(*[F.min(c) for c in NUMERIC]).collect()[0]
    hi = out.where("label = 1 AND synthetic = 0").agg(*[F.max(c) for c in NUMERIC]).collect()[0]
    for r in out.where("synthetic = 1").collect():
        for i, c in enumerate(NUMERIC):
            assert lo[i] - 1e-9 <= r[c] <= hi[i] + 1e-9


def test_smote_forest_workflow_laws(spark, sf001):
    pred = jobs.smote_forest_workflow(spark, sf001).collect()
    n = jobs.interaction_rows(spark, sf001).count()
    assert len(pred) == math.ceil(0.2 * n)
    positive = [r.p for r in pred if r.prediction == 1]
    negative = [r.p for r in pred if r.prediction == 0]
    if positive and negative:
        assert min(positive) > max(negative)
