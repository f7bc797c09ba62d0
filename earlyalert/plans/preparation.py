"""Preparing feature tables for models: samples, splits, scaling, encodings, summaries.

All randomness is a seeded hash of row identity (see ``operators.sampling``),
so the same seed gives the same sample or split on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earlyalert.operators import encoding as enc
from earlyalert.operators import sampling as smp
from earlyalert.plans import features as feat
from earlyalert.plans.features import DEMOGRAPHIC_COLUMNS, ENROLMENT_KEY, INTERACTION_NUMERIC

SEED = 42
BEHAVIOUR_TEST_FRACTION = 0.2
PROFILE_TEST_FRACTION = 0.3
ROW_TEST_FRACTION = 0.2
SAMPLE_FRACTION = 0.1

# Fixed class weights of the cost-sensitive forest: class 0 -> 1, class 1 -> 22.
FIXED_CLASS_WEIGHTS = {0: 1.0, 1: 22.0}


def sample_enrolments(
    student_info: DataFrame, module: str = "AAA", fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Exactly round(fraction * n) of a module's enrolments, drawn without replacement."""
    enrolments = student_info.where(F.col("code_module") == F.lit(module))
    return smp.exact_sample(enrolments, fraction, seed, ENROLMENT_KEY)


def sampled_interaction_rows(
    student_info: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    module: str = "AAA",
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    keys_path: str | None = None,
) -> DataFrame:
    """The interaction fan-out of a seeded exact-size sample of a module's enrolments.

    With ``keys_path`` the drawn enrolment keys are written there (Parquet,
    overwritten on rerun) so the draw can be audited.
    """
    drawn = sample_enrolments(student_info, module, fraction, seed)
    if keys_path:
        drawn.select(*ENROLMENT_KEY).write.mode("overwrite").parquet(keys_path)
    rows = feat.interaction_rows_for(drawn, student_assessment, student_vle, module=module)
    return rows.select("code_presentation", "id_student", *INTERACTION_NUMERIC, "label")


def interaction_rows_with_ids(
    enrolments: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    columns: Sequence[str],
    module: str | None = None,
) -> DataFrame:
    """Interaction rows (restricted to ``columns``) with a stable ``row_id`` per row.

    Built from the collapsed multiset, so identical rows are counted by one
    aggregation and re-expanded in parallel; the id hashes the row values and
    the occurrence number.
    """
    points = feat.interaction_points_for(
        enrolments, student_assessment, student_vle, list(columns), module=module
    )
    return smp.expand_points(points, list(columns))


def interaction_random_split(
    student_info: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    module: str = "AAA",
    test_fraction: float = ROW_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Row-level train/test split of a module's interaction rows: row_id, label, split."""
    enrolments = student_info.where(F.col("code_module") == F.lit(module))
    rows = interaction_rows_with_ids(
        enrolments, student_assessment, student_vle, feat.INTERACTION_COLUMNS, module
    )
    return smp.random_split(rows, test_fraction, seed, ["row_id"]).select("row_id", "label", "split")


def behaviour_split(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
    student_assessment: DataFrame,
    test_fraction: float = BEHAVIOUR_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Behaviour features of FFF 2013J with ``row_id`` and a stratified ``split`` column."""
    rows = feat.behaviour_features(
        student_info, student_registration, student_vle, vle, student_assessment, with_row_id=True
    )
    return split_behaviour(rows, test_fraction, seed)


def split_behaviour(rows: DataFrame, test_fraction: float = BEHAVIOUR_TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Add the stratified ``split`` column to behaviour features with a ``row_id``."""
    return smp.stratified_split(rows, test_fraction, seed, ["row_id"])


def profile_split(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    test_fraction: float = PROFILE_TEST_FRACTION,
    seed: int = SEED,
    module: str = "FFF",
    presentation: str = "2013J",
) -> DataFrame:
    """Profile features of a presentation with a stratified ``split`` column (by student)."""
    rows = feat.profile_features(
        student_info, student_registration, student_vle, vle, student_assessment, assessments,
        module, presentation,
    )
    return smp.stratified_split(rows, test_fraction, seed, ["id_student"])


def sampled_split(
    student_info: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    module: str = "AAA",
    seed: int = SEED,
) -> DataFrame:
    """Sampled interaction rows with ``row_id`` and a row-level 80/20 ``split``."""
    drawn = sample_enrolments(student_info, module, SAMPLE_FRACTION, seed)
    cols = ["code_presentation", "id_student", *INTERACTION_NUMERIC, "label"]
    rows = interaction_rows_with_ids(drawn, student_assessment, student_vle, cols, module)
    return smp.random_split(rows, ROW_TEST_FRACTION, seed, ["row_id"])


def standard_scale(split_rows: DataFrame, features: Sequence[str] = INTERACTION_NUMERIC) -> DataFrame:
    """Z-score ``features`` with training-row statistics, applied to every row."""
    model = enc.fit_scaler(split_rows.where(F.col("split") == "train"), list(features))
    return model.transform(split_rows).select("row_id", "split", *list(features))


def one_hot_long(split_rows: DataFrame, categoricals: Sequence[str] = DEMOGRAPHIC_COLUMNS) -> DataFrame:
    """Long-form one-hot indicators with a vocabulary learned on training rows.

    One row per (student, column, vocabulary value); the (bounded)
    vocabulary is exploded per student row, so no cross join is needed.
    """
    vocab = enc.category_levels(split_rows.where(F.col("split") == "train"), list(categoricals))
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("value"), F.col(c).alias("actual"))
            for c in categoricals
            for v in vocab[c]
        ]
    )
    return split_rows.select("id_student", F.explode(cells).alias("x")).select(
        "id_student",
        "x.column_name",
        "x.value",
        F.coalesce((F.col("x.actual") == F.col("x.value")).cast("int"), F.lit(0)).alias("indicator"),
    )


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = ("id_student", "label")) -> list[str]:
    """Numeric columns of ``df`` in table order, minus ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]


def encoded_feature_names(
    split_rows: DataFrame, categoricals: Sequence[str] = DEMOGRAPHIC_COLUMNS
) -> DataFrame:
    """Name each slot of the assembled vector: numeric columns, then column_level per training level."""
    spark = split_rows.sparkSession
    numeric = numeric_feature_columns(split_rows.drop("split"))
    vocab = enc.category_levels(split_rows.where(F.col("split") == "train"), list(categoricals))
    names = numeric + [name for name, _, _ in enc.one_hot_columns({c: vocab[c] for c in categoricals})]
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


def dummy_encode(points: DataFrame, categoricals: Sequence[str] = DEMOGRAPHIC_COLUMNS) -> DataFrame:
    """Drop-first dummies of the interaction rows' categoricals, with row counts per level.

    ``points`` holds each different row once, with its number of copies in ``m``.
    """
    return enc.dummy_level_counts(points, list(categoricals), m_col="m")


def dataset_summary(split_rows: DataFrame, exclude: Sequence[str] = ("row_id", "id_student", "label", "split")) -> DataFrame:
    """Rows, feature count and positive share overall and per split part."""
    n_features = len([c for c in split_rows.columns if c not in set(exclude)])
    per = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("label").cast("double")).alias("positive_share")
    )
    overall = split_rows.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("label").cast("double")).alias("positive_share")
    ).withColumn("split", F.lit("all"))
    return per.unionByName(overall).select(
        F.col("split").alias("part"),
        "rows",
        F.lit(n_features).cast("int").alias("features"),
        "positive_share",
    )


def class_weights(labelled: DataFrame, fixed: dict[int, float] = FIXED_CLASS_WEIGHTS) -> DataFrame:
    """Class counts with balanced, ratio and fixed weights (one row per label present).

    Totals come from a window over the class-count table, which has one row
    per class.
    """
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_class"))
    every = Window.partitionBy()
    n = F.sum("n_class").over(every)
    n0 = F.sum(F.when(F.col("label") == 0, F.col("n_class")).otherwise(0)).over(every)
    n1 = F.sum(F.when(F.col("label") == 1, F.col("n_class"))).over(every)
    fixed_expr = F.lit(None).cast("double")
    for lab, w in sorted(fixed.items()):
        fixed_expr = F.when(F.col("label") == lab, F.lit(float(w))).otherwise(fixed_expr)
    return counts.select(
        F.col("label").cast("int").alias("label"),
        "n_class",
        (n / (2.0 * F.col("n_class"))).alias("balanced_weight"),
        F.when(F.col("label") == 0, F.lit(1.0)).otherwise(n0 / n1).alias("ratio_weight"),
        fixed_expr.alias("fixed_weight"),
    )
