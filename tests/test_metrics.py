"""Metric operators: golden reports, hand-sized ROC fixture, approximations and upserts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from earlyalert import jobs
from earlyalert.operators import metrics as M
from earlyalert.plans import scores as sc
from earlyalert.sources.tables import CourseTables


def _report_from_counts(spark, tn, fp, fn, tp):
    counts = spark.createDataFrame([(0, tn, fp, fn, tp)], "g int, tn long, fp long, fn long, tp long")
    return {r.row_name: r for r in M.classification_report(counts, ["g"]).collect()}


def test_golden_logistic_report(spark):
    rep = _report_from_counts(spark, 299, 30, 93, 263)
    assert round(rep["0"].precision, 4) == 0.7628 and round(rep["0"].recall, 4) == 0.9088
    assert round(rep["0"].f1, 4) == 0.8294 and rep["0"].support == 329
    assert round(rep["1"].precision, 4) == 0.8976 and round(rep["1"].recall, 4) == 0.7388
    assert round(rep["1"].f1, 4) == 0.8105 and rep["1"].support == 356
    assert round(rep["accuracy"].f1, 4) == 0.8204
    assert [round(v, 4) for v in (rep["macro avg"].precision, rep["macro avg"].recall, rep["macro avg"].f1)] == [
        0.8302, 0.8238, 0.8199,
    ]
    assert [round(v, 4) for v in (rep["weighted avg"].precision, rep["weighted avg"].recall, rep["weighted avg"].f1)] == [
        0.8328, 0.8204, 0.8196,
    ]


def test_golden_network_report(spark):
    rep = _report_from_counts(spark, 275, 54, 79, 277)
    assert [round(rep["0"].precision, 4), round(rep["0"].recall, 4), round(rep["0"].f1, 4)] == [0.7768, 0.8359, 0.8053]
    assert [round(rep["1"].precision, 4), round(rep["1"].recall, 4), round(rep["1"].f1, 4)] == [0.8369, 0.7781, 0.8064]
    assert round(rep["accuracy"].f1, 4) == 0.8058


def test_roc_fixture(spark):
    rows = [(0.9, 1), (0.8, 1), (0.8, 0), (0.65, 1), (0.4, 0), (0.1, 0)]
    df = spark.createDataFrame(rows, "p double, label int")
    auc = M.roc_auc(df).collect()[0]
    assert abs(auc.auc - 7.5 / 9) < 1e-12
    y = M.youden_threshold(df).collect()[0]
    assert y.threshold == 0.65
    assert (y.tn, y.fp, y.fn, y.tp) == (2, 1, 0, 3)
    pts = {r.threshold: (r.fpr, r.tpr) for r in M.roc_curve(df).collect()}
    assert pts[float("inf")] == (0.0, 0.0)
    assert pts[0.1] == (1.0, 1.0)


def test_auc_invariant_under_monotone_transform(spark):
    rows = [(i / 50.0, int((i * 7) % 3 == 0)) for i in range(50)]
    df = spark.createDataFrame(rows, "p double, label int")
    a = M.roc_auc(df).collect()[0].auc
    b = M.roc_auc(df.withColumn("p", F.col("p") * F.col("p"))).collect()[0].auc
    assert abs(a - b) < 1e-12


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {(r.model_name, r.scored_day): r.auc for r in jobs.roc_auc(spark, sf001).collect()}
    approx = {(r.model_name, r.scored_day): r.auc_approx for r in jobs.approx_roc_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) <= 0.005


def test_latest_scores_same_for_any_batch_split(spark, sf001):
    scores = CourseTables(spark, sf001).risk_scores
    whole = sorted(map(tuple, sc.latest_scores(scores).collect()))
    early = scores.where("scored_day = 14")
    late = scores.where("scored_day <> 14 OR scored_day IS NULL")
    merged = sc.merge_latest_scores(sc.merge_latest_scores(None, early), late)
    assert sorted(map(tuple, merged.collect())) == whole
    path = tempfile.mkdtemp(prefix="scores-", dir="/tmp") + "/current"
    sc.write_latest_scores(early, path)
    sc.write_latest_scores(late, path)
    again = sc.write_latest_scores(late, path)
    assert sorted(map(tuple, again.select(*sc.latest_scores(scores).columns).collect())) == whole


def test_approx_quantiles_and_distinct_within_tolerance(spark, sf001):
    from earlyalert.plans import engagement as eng

    clicks = CourseTables(spark, sf001).student_vle
    per = {}
    for r in eng.early_engagement(clicks).collect():
        per.setdefault((r.code_module, r.code_presentation), []).append(r.total_clicks_4w)
    for r in jobs.approx_click_quantiles(spark, sf001).collect():
        vals = sorted(per[(r.code_module, r.code_presentation)])
        n = len(vals)
        assert r.enrolments == n
        for q, got in ((25, r.q25), (50, r.q50), (75, r.q75), (90, r.q90)):
            target = -(-q * n // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    exact = {
        (r.code_module, r.code_presentation, r.week): r.s
        for r in clicks.groupBy("code_module", "code_presentation", F.floor(F.col("date") / 7).cast("int").alias("week"))
        .agg(F.count_distinct("id_student").alias("s"))
        .collect()
    }
    for r in jobs.approx_distinct_students(spark, sf001).collect():
        e = exact[(r.code_module, r.code_presentation, r.week)]
        assert abs(r.students_approx - e) <= 0.05 * e + 1


def test_auc_and_curve_with_crowded_scores(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    p = 0.5 + rng.random(3000) * 1e-6
    y = (rng.random(3000) < 0.3 + 0.4 * (p - 0.5) / 1e-6).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "p double, label int")
    pos, neg = p[y == 1], p[y == 0]
    expected = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(M.roc_auc(df).collect()[0].auc - expected) < 1e-12
    curve = M.roc_curve(df).collect()
    assert max(r.fpr for r in curve) == 1.0 and max(r.tpr for r in curve) == 1.0


def test_no_scores_give_no_rows(spark):
    empty = spark.createDataFrame([], "g int, p double, label int")
    for metric in (M.roc_auc, M.roc_curve, M.youden_threshold, M.approx_roc_auc):
        assert metric(empty, ["g"]).collect() == []


def test_approximate_auc_tells_crowded_scores_apart(spark):
    df = spark.range(4000).selectExpr("int(id % 2) as label", "0.5D + (id % 2) * 1e-7 + id * 1e-12 as p")
    assert M.approx_roc_auc(df).first()["auc_approx"] == pytest.approx(1.0, abs=0.005)
