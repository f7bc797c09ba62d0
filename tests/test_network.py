"""The network's gradients, its training on Spark, and permutation importance laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from earlyalert.plans.workflows import permutation_importance


def test_permutation_importance_of_unused_column_is_zero(spark):
    rng = np.random.default_rng(2)
    rows = [(i, float(rng.normal()), float(rng.normal()), int(i % 3 == 0)) for i in range(60)]
    test = spark.createDataFrame(rows, "id_student long, a double, b double, label int")

    def score(df):  # a scorer that reads only column a
        return df.withColumn("p", F.col("a") * 0.1 + 0.5)

    out = {r.feature: r.importance for r in permutation_importance(test, ["a", "b"], score, 5).collect()}
    assert out["b"] == 0.0


def test_importance_does_not_depend_on_how_many_variants_are_scored_at_once(spark):
    rows = [(i, float(i * 7 % 60), float(i * 11 % 60), int(i * 7 % 60 > 30)) for i in range(60)]
    test = spark.createDataFrame(rows, "id_student long, a double, b double, label int")
    scored = []

    def score(df):
        scored.append(df.count())
        return df.withColumn("p", F.col("a") + 0.1 * F.col("b"))

    found = [
        sorted(map(tuple, permutation_importance(test, ["a", "b"], score, 3, rows_at_once=n).collect())) for n in (10_000, 130)
    ]
    assert found[0] == found[1] and found[0][0][1] == "a" and found[0][0][2] > 0.2
    assert scored == [60, 360, 60, 120, 120, 120]


def test_profile_rows_do_not_carry_the_plan_that_builds_them(spark, monkeypatch):
    from unittest.mock import MagicMock

    from earlyalert.plans import workflows

    built = spark.range(5).select("id", F.sin("id").alias("planted"))
    monkeypatch.setattr(workflows.prep, "profile_split", lambda *_, **__: built)
    rows = workflows._profile_rows(MagicMock(spec_set=workflows.CourseTables))
    assert "SIN(" not in rows._jdf.queryExecution().analyzed().toString().upper()
    assert rows.count() == 5


def test_network_workflow_shares_the_logistic_test_rows(spark, sf001):
    from earlyalert import jobs

    net = {r.id_student: r for r in jobs.mlp_workflow(spark, sf001).collect()}
    lin = {r.id_student: r.label for r in jobs.logistic_workflow(spark, sf001).collect()}
    assert {k: v.label for k, v in net.items()} == lin
    assert all(r.prediction == int(r.p > 0.5) and 0.0 <= r.p <= 1.0 for r in net.values())
    losses = jobs.mlp_epoch_loss(spark, sf001).orderBy("epoch").collect()
    assert [r.epoch for r in losses] == list(range(1, 31))
    assert all(np.isfinite(r.loss) and r.loss > 0 for r in losses)
