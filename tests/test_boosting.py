"""Boosted trees: what they learn, and how their training spreads over Spark."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from earlyalert.operators import models as ML


def _rows(spark):
    """Made-up rows whose label follows from two features together; the third is noise."""
    rows = spark.range(600).select(F.col("id").alias("row_id"), *[(F.xxhash64(F.lit(i), "id") % 7).cast("double").alias(f"x{i}") for i in range(3)])
    return rows.selectExpr("*", "int(x0 > 0 AND x1 > -3) AS label", "1.0D AS weight")


def _fit(rows, rounds, depth=2):
    return ML.boosting_pipeline(["x0", "x1", "x2"], rounds, depth, 0.3, 0.8, 1.0, 7).fit(rows)


def test_more_rounds_take_no_more_spark_jobs(spark):
    rows, jobs = _rows(spark).persist(), []
    rows.count()
    for rounds in (2, 40):
        spark.sparkContext.setJobGroup(f"boosting-{rounds}", "boosting")
        model = _fit(rows, rounds)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] < 10
    assert model.transform(rows).where("int(p > 0.5) != label").count() == 0
