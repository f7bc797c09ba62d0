"""Published tables, the stored study and the search for forest settings."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from earlyalert.plans.tuning import forest_tuning, with_folds
from earlyalert.plans.workflows import WorkflowResult
from earlyalert.sources.tables import CourseTables


def test_folds_deal_out_each_label_evenly(spark):
    rows = spark.range(83).select(F.col("id").alias("row_id"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    counts = with_folds(rows, 5, 42).groupBy("label", "fold").count().collect()
    for label, n in ((0, 71), (1, 12)):
        sizes = [r["count"] for r in counts if r.label == label]
        assert len(sizes) == 5 and sum(sizes) == n and max(sizes) - min(sizes) <= 1


def test_search_ranks_settings_and_saves_the_best_forest(spark, sf001, tmp_path):
    model = str(tmp_path / "model")
    found = forest_tuning(CourseTables(spark, sf001), ((2, 1), (2, 5), (3, 1)), folds=2, num_trees=3, model_path=model).collect()
    ordered = sorted(found, key=lambda r: (-(r.mean_auc if r.mean_auc is not None else -1), r.max_depth, -r.min_leaf_rows))
    assert [r["rank"] for r in ordered] == [1, 2, 3]
    assert [r.test_auc is not None for r in ordered] == [True, False, False]
    forest = PipelineModel.load(model).stages[-1]
    assert forest.getNumTrees == 3 and forest.getOrDefault("maxDepth") == ordered[0].max_depth
