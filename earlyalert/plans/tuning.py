"""Settings of the failure forest, chosen by cross-validated search."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlyalert.functions.random import uniform01
from earlyalert.operators import metrics as M
from earlyalert.operators import models as ML
from earlyalert.operators.ranking import exact_rank
from earlyalert.plans import preparation as prep
from earlyalert.plans.workflows import feature_columns, fit_forest
from earlyalert.session import store
from earlyalert.sources.tables import CourseTables

# Maximum depth and smallest leaf, in rows.
CANDIDATES = ((8, 1), (8, 5), (11, 1), (11, 5))
# Forests that are fitted at a time.
AT_ONCE = 4


def with_folds(rows: DataFrame, folds: int, seed: int, key: str = "row_id", label: str = "label") -> DataFrame:
    """Add ``fold`` (0 to folds - 1).  The rows of each label are dealt out evenly, in the order of a seeded draw."""
    drawn = rows.withColumn("_draw", uniform01(seed, key))
    ranked = exact_rank(drawn, "_draw", partition_cols=[label], tie_cols=[key], rank_col="_place", size_col=None)
    return ranked.withColumn("fold", F.pmod("_place", F.lit(folds)).cast("int")).drop("_draw", "_place")


def forest_tuning(
    t: CourseTables, candidates: Iterable[tuple[int, int]] = CANDIDATES, folds: int = 5, num_trees: int = 150,
    seed: int = prep.SEED, model_path: str | None = None, at_once: int = AT_ONCE,
) -> DataFrame:
    """Compare forest settings on held-out folds of the training students, and test the best one.

    One row per candidate: max_depth, min_leaf_rows, mean_auc over the folds with
    both labels, rank (1 is best; of equal ones the smaller depth, then the larger
    leaf), and for rank 1 test_auc: the setting refitted on all training students
    and scored on the test students, who take no part in the search.  That model
    is saved to ``model_path`` if given, replacing an earlier one.  What can't be
    measured because a label is missing is null.
    """
    spark, candidates = t.spark, list(candidates)
    rows = store(
        prep.behaviour_split(t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, seed=seed),
        "tuning-rows",
    )
    features = feature_columns(rows)
    train = with_folds(rows.where("split = 'train'"), folds, seed).persist(StorageLevel.MEMORY_AND_DISK)

    def held_out(task: tuple[int, int, int]) -> DataFrame | None:
        depth, leaf, fold = task
        model = fit_forest(train.where(F.col("fold") != fold).drop("fold"), features, num_trees, depth, seed, leaf)
        if model is None:
            return None
        scored = ML.probability_of_one(model.transform(train.where(F.col("fold") == fold)))
        return store(scored.select(F.lit(depth).alias("max_depth"), F.lit(leaf).alias("min_leaf_rows"), "fold", "label", "p"), "tuning-scores")

    tasks = [(depth, leaf, fold) for depth, leaf in candidates for fold in range(folds)]
    with ThreadPoolExecutor(at_once) as pool:
        scored = [s for s in pool.map(inheritable_thread_target(spark)(held_out), tasks) if s is not None]
    key = ["max_depth", "min_leaf_rows"]
    out = spark.createDataFrame(candidates, "max_depth int, min_leaf_rows int")
    if scored:
        aucs = M.roc_auc(reduce(DataFrame.unionByName, scored), [*key, "fold"])  # null where a label is missing
        out = out.join(aucs.groupBy(*key).agg(F.avg("auc").alias("mean_auc")), key, "left")
    else:
        out = out.withColumn("mean_auc", F.lit(None).cast("double"))
    best_first = Window.orderBy(F.desc_nulls_last("mean_auc"), "max_depth", F.desc("min_leaf_rows"))  # one row per candidate
    ranked = store(out.withColumn("rank", F.row_number().over(best_first)), "tuning")

    depth, leaf = ranked.where("rank = 1").select(*key).first()
    best = fit_forest(train.drop("fold"), features, num_trees, depth, seed, leaf)
    test_auc = None
    if best is not None:
        if model_path:
            best.write().overwrite().save(model_path)
        test = ML.probability_of_one(best.transform(rows.where("split = 'test'"))).select("label", "p")
        measured = M.roc_auc(store(test, "tuning-test")).first()
        test_auc = measured["auc"] if measured else None
    train.unpersist()
    return ranked.select(*key, "mean_auc", "rank", F.when(F.col("rank") == 1, F.lit(test_auc).cast("double")).alias("test_auc"))
