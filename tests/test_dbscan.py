"""DBSCAN against a brute-force NumPy version and a hand-sized fixture."""

from __future__ import annotations

import numpy as np

from earlyalert import jobs

NUMERIC = ["num_of_prev_attempts", "studied_credits", "score", "sum_click"]


def brute_dbscan(vec, mult, eps, min_samples):
    d = np.sqrt(((vec[:, None, :] - vec[None, :, :]) ** 2).sum(-1))
    adj = d <= eps
    core = (adj * mult[None, :]).sum(1) >= min_samples
    comp = -np.ones(len(vec), dtype=int)
    c = 0
    for i in range(len(vec)):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for k in np.nonzero(adj[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    border = [(not core[i]) and bool((adj[i] & core).any()) for i in range(len(vec))]
    return core, comp, np.array(border)


def _partition(labels, mask):
    groups = {}
    for i, lab in enumerate(labels):
        if mask[i]:
            groups.setdefault(lab, set()).add(i)
    return sorted(sorted(g) for g in groups.values())


def test_dbscan_clusters_job_matches_brute_force(spark, sf001):
    out = jobs.dbscan_clusters(spark, sf001).collect()
    vec = np.array([[r[c] for c in NUMERIC] for r in out])
    mult = np.array([r.m for r in out])
    core, comp, border = brute_dbscan(vec, mult, 0.5, 6)
    assert [bool(r.is_core) for r in out] == list(core)
    assert _partition([r.cluster for r in out], core) == _partition(comp, core)
    assert [r.cluster == -1 for r in out] == [not core[i] and not border[i] for i in range(len(out))]


def test_dbscan_workflow_predictions_follow_clusters(spark, sf001):
    pred = jobs.dbscan_workflow(spark, sf001).collect()
    assert all(r.prediction == 0 for r in pred if r.cluster == -1)
    by_cluster = {}
    for r in pred:
        by_cluster.setdefault(r.cluster, set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_cluster.values())
