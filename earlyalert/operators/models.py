"""Classifier fitting and scoring with MLlib pipelines, with the class-weighting schemes the workflows use.

Training data stays on the executors: weights are derived from a class-count
aggregate (two numbers reach the Spark driver), features are assembled into
MLlib vectors by a ``VectorAssembler`` stage, and probabilities come back as
a double column ``p`` (probability of class 1).  Fitted models expose only
their parameters (importances, coefficients) to the driver.

Mapping of the regularised logistic objective: minimising
``0.5 * |w|^2 + C * sum_i w_i * logloss_i`` is the same as MLlib's
``(1 / sum_i w_i) * sum_i w_i * logloss_i + regParam / 2 * |w|^2`` with
``regParam = 1 / (C * sum_i w_i)`` and ``standardization=False``; MLlib never
penalises the intercept.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.operators.boosting import BoostedTrees, BoostedTreesModel
from earlyalert.operators.encoding import PopulationScaler

FEATURES = "features"
WEIGHT = "weight"


def class_counts(df: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Rows per class (a two-row aggregate)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label_col).count().collect()}


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """n / (classes * n_c) per class."""
    n = sum(counts.values())
    k = len(counts)
    return {c: n / (k * m) for c, m in counts.items()}


def ratio_weights(counts: dict[int, int]) -> dict[int, float]:
    """Class 0 weighs 1, class 1 weighs negatives / positives."""
    return {0: 1.0, 1: counts.get(0, 0) / counts[1] if counts.get(1) else 1.0}


def with_weights(df: DataFrame, weights: dict[int, float], label_col: str = "label") -> DataFrame:
    """Attach a ``weight`` column from a per-class weight map."""
    expr = F.lit(1.0)
    for c, w in sorted(weights.items()):
        expr = F.when(F.col(label_col) == c, F.lit(float(w))).otherwise(expr)
    return df.withColumn(WEIGHT, expr)


# Training rows per partition for iterative MLlib fits: each boosting round or
# tree level is a Spark job, so tiny partitions only add scheduling overhead.  Large
# ones leave cores idle: each row takes part in every tree of a forest.
ROWS_PER_TRAINING_PARTITION = 10_000
# From this many partitions on they get larger instead, up to a limit.  Every partition sends the split statistics
# of all nodes of a tree level, however few rows it has, so their number must not grow as fast as the rows.
ENOUGH_TRAINING_PARTITIONS = 24
MOST_ROWS_PER_TRAINING_PARTITION = 250_000


def training_partitions(rows: int) -> int:
    """Partitions for a number of training rows."""
    return max(
        1,
        min(ENOUGH_TRAINING_PARTITIONS, -(-rows // ROWS_PER_TRAINING_PARTITION)),
        -(-rows // MOST_ROWS_PER_TRAINING_PARTITION),
    )


# Memory of a task for the split statistics of a tree level.  What doesn't fit takes another pass over all rows.
FOREST_LEVEL_MB = 512


def stable_partitioning(df: DataFrame, key: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Hash-partition by ``key``, sorted within partitions.

    Seeded MLlib ensembles depend on row placement; a fixed partitioning of
    the training rows makes a fit repeatable for the same input, whatever the
    session's settings.  Without ``partitions`` their number follows from that of
    the rows.
    """
    return df.repartition(partitions or training_partitions(df.count()), key).sortWithinPartitions(key)


def sized_partitions(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition training rows as :func:`stable_partitioning` does, in no fixed order.

    For fits whose result does not depend on row placement (convex
    objectives), so no key is needed.
    """
    return df.repartition(partitions or training_partitions(df.count()))


def mean_split_gains(trees: BoostedTreesModel, n_features: int) -> list[float]:
    """Mean gain of the splits on each feature over all trees, scaled to sum to 1."""
    features, gains = np.array(trees.getOrDefault("splitFeatures")), np.array(trees.getOrDefault("splitGains"))
    splits = np.bincount(features[gains > 0], minlength=n_features)
    means = np.bincount(features, gains, n_features) / np.maximum(splits, 1)
    return (means / (means.sum() or 1.0)).tolist()


def probability_of_one(scored: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Add ``p`` = probability of class 1 from an MLlib probability vector."""
    return scored.withColumn("p", vector_to_array(F.col(prob_col))[1])


def forest_pipeline(
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int,
    min_instances_per_node: int = 1,
    feature_subset: str = "sqrt",
) -> Pipeline:
    """VectorAssembler + weighted random forest."""
    rf = RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol="label",
        weightCol=WEIGHT,
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_instances_per_node,
        featureSubsetStrategy=feature_subset,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=FOREST_LEVEL_MB,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=FEATURES), rf])


def boosting_pipeline(
    features: Sequence[str],
    rounds: int,
    max_depth: int,
    step: float,
    row_subsample: float,
    column_subsample: float,
    seed: int,
) -> Pipeline:
    """VectorAssembler + gradient-boosted trees on log loss with row and column subsampling."""
    trees = BoostedTrees(rounds, max_depth, step, row_subsample, column_subsample, seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol=FEATURES), trees])


def preprocessing_stages(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    """Scale numerics (training mean, population deviation) and one-hot categoricals.

    Categorical levels are indexed in code-point order; unseen or null values
    fall into the dropped extra slot, i.e. encode as all zeros.  The vector
    holds the numerics first, then each categorical's levels.
    """
    scaled = [f"{c}__scaled" for c in numeric]
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    stages = [PopulationScaler(inputCols=list(numeric), outputCols=scaled)]
    if categorical:
        stages += [
            StringIndexer(
                inputCols=list(categorical), outputCols=idx, stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
        ]
    stages.append(VectorAssembler(inputCols=scaled + ohe, outputCol=FEATURES))
    return stages


def logistic_pipeline(
    numeric: Sequence[str], categorical: Sequence[str], reg_param: float, max_iter: int = 1000, tol: float = 1e-10
) -> Pipeline:
    """Preprocessing + weighted L2 logistic regression, fitted as one unit."""
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol="label",
        weightCol=WEIGHT,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=False,
        tol=tol,
        family="binomial",
    )
    return Pipeline(stages=[*preprocessing_stages(numeric, categorical), lr])


def encoded_names(model: PipelineModel, numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    """Name of every slot of the assembled vector: numerics, then column_level per known level."""
    names = list(numeric)
    for stage in model.stages:
        if hasattr(stage, "labelsArray") and categorical:
            for c, labels in zip(categorical, stage.labelsArray):
                names += [f"{c}_{v}" for v in labels]
    return names


def ranked_values(spark, names: Sequence[str], values: Sequence[float], value_col: str = "importance") -> DataFrame:
    """(rank, feature, value) ranked by value descending, ties by feature ascending."""
    pairs = sorted(zip(names, [float(v) for v in values]), key=lambda t: (-t[1], t[0]))
    rows = [(i + 1, n, v) for i, (n, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, f"rank int, feature string, {value_col} double")
