"""Model workflows: quotas, decision rules, importances and an independent solver check."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlyalert import jobs
from earlyalert.operators import models as ML
from earlyalert.plans import preparation as prep
from earlyalert.plans import workflows as wf
from earlyalert.sources.tables import CourseTables


def _auc(rows):
    pos = [p for lab, p in rows if lab == 1]
    neg = [p for lab, p in rows if lab == 0]
    if not pos or not neg:
        return None
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_forest_workflow_laws(spark, sf001):
    t = CourseTables(spark, sf001)
    res = wf.forest_workflow(t, num_trees=30)
    pred = res.predictions.collect()
    split = prep.behaviour_split(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    )
    quotas = {r.label: r.n for r in split.where("split='test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    got = {}
    for r in pred:
        got[r.label] = got.get(r.label, 0) + 1
        assert 0.0 <= r.p <= 1.0
        assert r.prediction == int(r.p >= 0.65)
    assert got == quotas
    imp = res.tables["importances"].collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in imp)
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))


def test_logistic_coefficients_match_newton_solution(spark, sf001):
    t = CourseTables(spark, sf001)
    coefs = {r.feature: r.coefficient for r in wf.logistic_coefficients(t).collect()}
    rows = prep.behaviour_split(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    )
    feats = wf.feature_columns(rows)
    data = np.array([[float(r[c]) for c in feats] + [float(r.label)] for r in rows.collect()])
    x, y = data[:, :-1], data[:, -1]
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    x = (x - x.mean(axis=0)) / sd
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    xb = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0  # the intercept is not penalised
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = reg @ beta + xb.T @ (w * (p - y))
        hess = reg + (xb * (w * p * (1 - p))[:, None]).T @ xb
        beta -= np.linalg.solve(hess, grad)
    expected = dict(zip(feats + ["(intercept)"], beta))
    for name, value in expected.items():
        assert math.isclose(coefs[name], value, rel_tol=1e-4, abs_tol=1e-6), (name, coefs[name], value)


def test_logistic_workflow_predictions(spark, sf001):
    res = wf.logistic_workflow(CourseTables(spark, sf001))
    pred = res.predictions.collect()
    assert all(r.prediction == int(r.p > 0.5) for r in pred)
    top = res.tables["top_coefficients"].collect()
    assert len(top) == 10
    assert [r.rank for r in sorted(top, key=lambda r: r.rank)] == list(range(1, 11))


def test_early_warning_scores_every_later_student(spark, sf001):
    t = CourseTables(spark, sf001)
    out = wf.early_warning_scoring(t)
    ids = [r.id_student for r in out.collect()]
    later = t.student_info.where("code_module='FFF' AND code_presentation='2014J'").select("id_student")
    assert len(ids) == len(set(ids))
    assert set(ids) >= {r.id_student for r in later.collect()}


def test_mean_split_gains_of_one_tree(spark):
    # made-up rows: x0 alone decides the label, so the only split is on it
    df = spark.range(40).selectExpr("double(id % 2) as x0", "double(id % 5) as x1", "double(id % 2) as label", "1.0D as weight", "id as row_id")
    model = ML.boosting_pipeline(["x0", "x1"], 1, 3, 0.1, 1.0, 1.0, 1).fit(df)
    assert ML.mean_split_gains(model.stages[-1], 2) == [1.0, 0.0]


def test_fitted_results_follow_their_input(spark, scratch_dir):
    folder = f"{scratch_dir}/changing"
    fits = []
    fit = lambda tables: fits.append(1) or len(fits)
    spark.range(3).write.parquet(f"{folder}/rows.parquet")
    assert [jobs._fitted(spark, folder, "x", fit) for _ in range(2)] == [1, 1]
    spark.range(4).write.mode("overwrite").parquet(f"{folder}/rows.parquet")
    assert jobs._fitted(spark, folder, "x", fit) == 2


def test_boosting_workflow_laws(spark, sf001):
    t = CourseTables(spark, sf001)
    found = wf.boosting_workflow(t, rounds=3, max_depth=2)
    rows = found.predictions.collect()
    split = prep.behaviour_split(t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment)
    test = {r.row_id: r.label for r in split.where("split = 'test'").collect()}
    assert {r.row_id: r.label for r in rows} == test
    assert all(r.prediction == int(r.p >= 0.65) for r in rows)
    auc = _auc([(r.label, r.p) for r in rows])
    assert found.tables["roc_auc"].first()["auc"] == (None if auc is None else pytest.approx(auc))
    gains = [r.importance for r in found.tables["importances"].orderBy("rank").collect()]
    assert gains == sorted(gains, reverse=True) and sum(gains) == pytest.approx(1) and len(gains) == len(wf.feature_columns(split))


def test_importance_under_another_metric(spark):
    """With the share of right answers as metric, only the column that the score follows matters."""
    test = spark.createDataFrame([(i, float(i % 2), float(i), i % 2) for i in range(80)], "id_student long, a double, b double, label int")

    def right_answers(rows, groups):
        return rows.groupBy(*groups).agg(F.avg((F.col("p") == F.col("label")).cast("double")).alias("value"))

    found = wf.permutation_importance(test, ["a", "b"], lambda df: df.withColumn("p", F.col("a")), 4, metric=right_answers).collect()
    assert [r.feature for r in found] == ["a", "b"] and found[0].importance == pytest.approx(0.5, abs=0.2) and found[1].importance == 0


def test_training_rows_are_spread_over_tasks(spark):
    """A few ten thousand rows of a large forest are work for more than one core."""
    rows = spark.range(25_000).withColumnRenamed("id", "row_id")
    for spread in (ML.stable_partitioning(rows), ML.sized_partitions(rows)):
        assert spread.rdd.getNumPartitions() == 3 and spread.count() == 25_000


def test_forest_settings_for_large_tables_keep_the_trees(spark):
    """Rows remember their node instead of walking every tree from its root at each level."""
    rows = spark.range(300).selectExpr(
        "id AS row_id", "double(id % 7) AS x0", "double(id % 11) AS x1", "int(id % 7 > 2 AND id % 11 > 3) AS label", "1.0D AS weight"
    )
    pipeline = ML.forest_pipeline(["x0", "x1"], 5, 4, 42)
    forest = pipeline.getStages()[-1]
    assert forest.getCacheNodeIds()
    fast = pipeline.fit(ML.stable_partitioning(rows, partitions=2)).stages[-1].toDebugString
    forest.setCacheNodeIds(False).setMaxMemoryInMB(256)
    plain = pipeline.fit(ML.stable_partitioning(rows, partitions=2)).stages[-1].toDebugString
    assert fast.split("\n")[1:] == plain.split("\n")[1:]


def test_partitions_grow_more_slowly_than_many_training_rows():
    assert [ML.training_partitions(n) for n in (0, 9_000, 35_000, 240_000, 3_000_000, 60_000_000)] == [1, 1, 4, 24, 24, 240]
