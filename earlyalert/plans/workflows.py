"""End-to-end model workflows: build features, split, fit, score, report.

Each workflow returns a ``WorkflowResult``: the hold-out predictions (one row
per test row), a classification report, optional extra tables (importances,
coefficients, thresholds, losses) and the fitted model.  ``write`` stores
every table under one folder, overwriting on rerun.

Known limits inherited from the feature definitions: ``registration_days``
and ``has_withdrawn`` look past day 28, so hold-out quality overstates what
can be predicted in week four.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.functions.columns import argmax_binary, at_or_above
from earlyalert.operators import metrics as M
from earlyalert.operators import models as ML
from earlyalert.plans import preparation as prep
from earlyalert.plans.features import DEMOGRAPHIC_COLUMNS
from earlyalert.session import cut_lineage, store
from earlyalert.sources.tables import CourseTables

NON_FEATURES = ("row_id", "id_student", "label", "split", "code_module", "code_presentation")
# Forests fitted at the same time.  The Spark driver holds the nodes of each.
FORESTS_AT_ONCE = 4


@dataclass
class WorkflowResult:
    predictions: DataFrame
    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    model: object | None = None
    train_classes: dict[int, int] | None = None  # training rows of each label

    def write(self, path: str) -> None:
        """Write predictions, report and extra tables as Parquet folders under ``path``."""
        self.predictions.write.mode("overwrite").parquet(f"{path}/predictions")
        self.report.write.mode("overwrite").parquet(f"{path}/report")
        for name, df in self.tables.items():
            df.write.mode("overwrite").parquet(f"{path}/{name}")


def feature_columns(df: DataFrame, exclude=NON_FEATURES) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def _report(pred: DataFrame) -> DataFrame:
    rows = pred.withColumn("_all", F.lit(0))
    return M.classification_report(M.confusion_counts(rows, ["_all"]), ["_all"]).drop("_all")


def fit_forest(
    train: DataFrame, features: list[str], num_trees: int = 150, max_depth: int = 8, seed: int = prep.SEED, min_leaf: int = 1
):
    """Fit the class-balanced forest on rows with a ``row_id``; None when they lack a class."""
    counts = ML.class_counts(train)
    if len([k for k, n in counts.items() if n]) < 2:
        return None
    fit_rows = ML.stable_partitioning(ML.with_weights(train, ML.balanced_weights(counts)))
    return ML.forest_pipeline(features, num_trees, max_depth, seed, min_leaf).fit(fit_rows)


def _behaviour_rows(t: CourseTables, seed: int = prep.SEED) -> DataFrame:
    """Split behaviour features, stored: every job of a fit would otherwise carry the plan that builds them."""
    return store(
        prep.behaviour_split(t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, seed=seed),
        "behaviour-rows",
    )


def forest_workflow(
    t: CourseTables,
    num_trees: int = 150,
    max_depth: int = 8,
    threshold: float = 0.65,
    seed: int = prep.SEED,
    rows: DataFrame | None = None,
) -> WorkflowResult:
    """Class-balanced random forest on the behaviour features (stratified 80/20).

    ``rows`` are the split behaviour features, if they were made before.
    """
    rows = _behaviour_rows(t, seed) if rows is None else rows
    features = feature_columns(rows)
    train = rows.where(F.col("split") == "train")
    model = fit_forest(train, features, num_trees, max_depth, seed)
    if model is None:
        raise ValueError("the training rows lack a class")
    scored = ML.probability_of_one(model.transform(rows.where(F.col("split") == "test")))
    pred = cut_lineage(
        scored.select(
            "row_id", F.col("label").cast("int").alias("label"), "p", at_or_above("p", threshold).alias("prediction")
        )
    )
    importances = ML.ranked_values(
        rows.sparkSession, features, model.stages[-1].featureImportances.toArray().tolist()
    )
    return WorkflowResult(pred, _report(pred), {"importances": importances}, model)


def _held_out_quality(model, test: DataFrame, threshold: float = 0.65) -> tuple[int, int, float | None, float | None]:
    """(rows, fails, ROC-AUC, fail recall) of a forest on test rows; what cannot be measured is None."""
    rows, fails = test.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if model is None or not fails:
        return rows, fails, None, None
    scored = cut_lineage(ML.probability_of_one(model.transform(test)).select("label", "p"))
    recall = scored.where("label = 1").agg(F.avg(at_or_above("p", threshold))).first()[0]
    return rows, fails, M.roc_auc(scored).first()["auc"] if fails < rows else None, recall


def early_signal_auc_by_cutoff(
    t: CourseTables, cutoffs: tuple[int, ...] = (7, 14, 21, 28), num_trees: int = 150, max_depth: int = 8, seed: int = prep.SEED
) -> DataFrame:
    """Hold-out ROC-AUC of the balanced forest trained with what is known at each cutoff day.

    Registration dates after the cutoff count as unknown.  The split depends on
    rows and labels only, so the test rows are the same at every cutoff.
    """
    from earlyalert.plans import features as feat

    stacked = store(
        feat.behaviour_features_by_cutoff(
            t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, cutoffs,
            with_row_id=True, known_dates_only=True,
        ),
        "features-by-cutoff",
    )

    def quality(cutoff: int) -> tuple:
        rows = store(prep.split_behaviour(stacked.where(F.col("cutoff_day") == cutoff).drop("cutoff_day"), seed=seed), "cutoff-rows")
        train = rows.where(F.col("split") == "train")
        model = fit_forest(train, feature_columns(rows), num_trees, max_depth, seed)
        test_rows, test_fails, auc, _ = _held_out_quality(model, rows.where(F.col("split") == "test"))
        return cutoff, train.count(), test_rows, test_fails, auc

    # A forest is many short jobs, which leave cores idle when they run one after another.
    work = [inheritable_thread_target(t.spark)(partial(quality, cutoff)) for cutoff in cutoffs]
    with ThreadPoolExecutor(FORESTS_AT_ONCE) as pool:
        out = list(pool.map(lambda fit: fit(), work))
    return t.spark.createDataFrame(out, "cutoff_day int, train_rows long, test_rows long, test_fails long, auc double")


def cross_course_transfer(
    t: CourseTables, num_trees: int = 150, max_depth: int = 8, threshold: float = 0.65, seed: int = prep.SEED
) -> DataFrame:
    """Quality of the balanced forest on each module when trained on the others.

    Students of the held-out module are left out of its training rows.
    """
    from earlyalert.plans import features as feat

    table = feat.behaviour_features_all_courses(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    )
    features = feature_columns(table)
    rows = store(table.withColumn("row_id", F.xxhash64(*table.columns)), "all-courses")
    out = []
    for (module,) in rows.select("code_module").distinct().orderBy("code_module").collect():
        test = rows.where(F.col("code_module") == module)
        train = rows.where(F.col("code_module") != module).join(test.select("id_student").distinct(), "id_student", "left_anti")
        model = fit_forest(train, features, num_trees, max_depth, seed)
        out.append((module, train.count(), *_held_out_quality(model, test, threshold)))
    return t.spark.createDataFrame(
        out, "code_module string, train_rows long, test_rows long, test_fails long, auc double, fail_recall double"
    )


def boosting_workflow(
    t: CourseTables,
    rounds: int = 200,
    max_depth: int = 6,
    step: float = 0.05,
    row_subsample: float = 0.8,
    column_subsample: float = 0.8,
    threshold: float = 0.65,
    seed: int = prep.SEED,
    rows: DataFrame | None = None,
) -> WorkflowResult:
    """Gradient-boosted trees on the behaviour features; positives weighted by negatives / positives.

    ``rows`` are the split behaviour features, if they were made before.
    """
    rows = _behaviour_rows(t, seed) if rows is None else rows
    features = feature_columns(rows)
    train = rows.where(F.col("split") == "train")
    counts = ML.class_counts(train)
    weights = ML.ratio_weights(counts)
    model = ML.boosting_pipeline(
        features, rounds, max_depth, step, row_subsample, column_subsample, seed
    ).fit(ML.with_weights(train, weights))
    scored = model.transform(rows.where(F.col("split") == "test"))
    pred = cut_lineage(
        scored.select(
            "row_id", F.col("label").cast("int").alias("label"), "p", at_or_above("p", threshold).alias("prediction")
        )
    )
    importances = ML.ranked_values(rows.sparkSession, features, ML.mean_split_gains(model.stages[-1], len(features)))
    auc = M.roc_auc(pred)
    return WorkflowResult(pred, _report(pred), {"importances": importances, "roc_auc": auc}, model, counts)


def _profile_columns(rows: DataFrame) -> tuple[list[str], list[str]]:
    numeric = prep.numeric_feature_columns(rows, exclude=("id_student", "label", "split"))
    return numeric, list(DEMOGRAPHIC_COLUMNS)


def fit_logistic(train: DataFrame, numeric: list[str], categorical: list[str], c: float = 1.0):
    """Fit scaling, one-hot and balanced L2 logistic regression (C = ``c``) as one pipeline."""
    counts = ML.class_counts(train)
    weights = ML.balanced_weights(counts)
    sum_w = sum(weights[k] * n for k, n in counts.items())
    fit_rows = ML.sized_partitions(ML.with_weights(train, weights)).persist(StorageLevel.MEMORY_AND_DISK)
    model = ML.logistic_pipeline(numeric, categorical, reg_param=1.0 / (c * sum_w)).fit(fit_rows)
    fit_rows.unpersist()
    return model


def logistic_workflow(
    t: CourseTables, c: float = 1.0, seed: int = prep.SEED, rows: DataFrame | None = None
) -> WorkflowResult:
    """Balanced logistic regression on the profile features (stratified 70/30).

    ``rows`` are the split profile features, if they were made before.
    """
    rows = _profile_rows(t, seed) if rows is None else rows
    numeric, categorical = _profile_columns(rows)
    train = rows.where(F.col("split") == "train")
    counts = ML.class_counts(train)
    model = fit_logistic(train, numeric, categorical, c)
    scored = ML.probability_of_one(model.transform(rows.where(F.col("split") == "test")))
    pred = cut_lineage(
        scored.select(
            "id_student", F.col("label").cast("int").alias("label"), "p", argmax_binary("p").alias("prediction")
        )
    )
    names = ML.encoded_names(model, numeric, categorical)
    coefs = model.stages[-1].coefficients.toArray().tolist()
    ranked = ML.ranked_values(rows.sparkSession, names, [abs(v) for v in coefs], "abs_coefficient")
    signed = rows.sparkSession.createDataFrame(list(zip(names, coefs)), "feature string, coefficient double")
    top = ranked.join(signed, "feature").where(F.col("rank") <= 10).select(
        "rank", "feature", "coefficient", "abs_coefficient"
    )
    auc = M.roc_auc(pred)
    return WorkflowResult(pred, _report(pred), {"top_coefficients": top, "roc_auc": auc}, model, counts)


def logistic_coefficients(t: CourseTables, c: float = 1.0) -> DataFrame:
    """Balanced L2 logistic regression on all behaviour rows, z-scored over those rows.

    One row per feature plus '(intercept)': feature, coefficient, abs_coefficient.
    """
    rows = _behaviour_rows(t)
    features = feature_columns(rows)
    model = fit_logistic(rows, features, [], c)
    lr = model.stages[-1]
    names = features + ["(intercept)"]
    values = lr.coefficients.toArray().tolist() + [float(lr.intercept)]
    return rows.sparkSession.createDataFrame(
        [(n, float(v), abs(float(v))) for n, v in zip(names, values)],
        "feature string, coefficient double, abs_coefficient double",
    )


def top_coefficients(coefficients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest coefficients by absolute value (intercept excluded), ranked."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("abs_coefficient"), F.asc("feature"))
    return (
        coefficients.where(F.col("feature") != "(intercept)")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "feature", "coefficient", "abs_coefficient")
    )


def align_profile(profile: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Shape a profile table like the training one: unknown columns dropped, missing ones 0."""
    return profile.select(
        "id_student",
        "label",
        *[F.col(n) if n in profile.columns else F.lit(0).alias(n) for n in numeric],
        *categorical,
    )


def fit_early_warning(
    t: CourseTables, module: str = "FFF", presentation: str = "2013J", c: float = 1.0
):
    """Fit the early-warning pipeline on every profile row of a finished presentation.

    Returns (pipeline model, numeric columns, categorical columns).
    """
    from earlyalert.plans import features as feat

    train = feat.profile_features(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment,
        t.assessments, module, presentation,
    )
    numeric, categorical = _profile_columns(train)
    return fit_logistic(train, numeric, categorical, c), numeric, categorical


def early_warning_scoring(
    t: CourseTables,
    module: str = "FFF",
    train_presentation: str = "2013J",
    score_presentation: str = "2014J",
    c: float = 1.0,
    model_path: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Train on a finished presentation, score every student of a later one.

    The later profile table is aligned to the training columns: columns the
    training vocabulary lacks are dropped, missing ones are 0, and unseen
    categories encode as all zeros.  With ``model_path`` the fitted pipeline
    is saved (overwritten); with ``scores_path`` the scores are written to a
    folder partitioned by presentation, replacing only that presentation.
    """
    args = (t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, t.assessments)
    from earlyalert.plans import features as feat

    train = feat.profile_features(*args, module, train_presentation)
    numeric, categorical = _profile_columns(train)
    model = fit_logistic(train, numeric, categorical, c)
    if model_path:
        model.write().overwrite().save(model_path)
    later = feat.profile_features(*args, module, score_presentation)
    aligned = align_profile(later, numeric, categorical)
    scored = ML.probability_of_one(model.transform(aligned))
    out = scored.select(
        "id_student", "p", argmax_binary("p").alias("prediction"), F.col("label").cast("int").alias("label")
    )
    if scores_path:
        (
            out.withColumn("code_module", F.lit(module))
            .withColumn("code_presentation", F.lit(score_presentation))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("code_module", "code_presentation")
            .parquet(scores_path)
        )
    return out


def risk_score_reasons(
    t: CourseTables, model, numeric: list[str], categorical: list[str], module: str = "FFF", presentation: str = "2014J"
) -> DataFrame:
    """How much every profile column raises or lowers each student's early-warning score.

    ``contribution`` is coefficient times encoded value, summed over the
    encoded features of a column; all of a student's contributions and the
    model's intercept add up to the log-odds of ``p``.  Rank 1 raises it most.
    """
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import Window

    from earlyalert.plans import features as feat

    profile = feat.profile_features(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, t.assessments,
        module, presentation,
    )
    scored = ML.probability_of_one(model.transform(align_profile(profile, numeric, categorical)))
    coefficients = model.stages[-1].coefficients.toArray().tolist()
    levels = [len(labels) for labels in model.stages[1].labelsArray]
    parts, at = [], 0
    for column, width in zip([*numeric, *categorical], [1] * len(numeric) + levels, strict=True):
        total = F.lit(0.0)
        for slot in range(at, at + width):
            total = total + F.col("encoded")[slot] * F.lit(coefficients[slot])
        parts.append(F.struct(F.lit(column).alias("feature"), total.alias("contribution")))
        at += width
    best_first = Window.partitionBy("id_student").orderBy(F.desc("contribution"), F.asc("feature"))
    return (
        scored.select("id_student", "p", vector_to_array(ML.FEATURES).alias("encoded"))
        .select("id_student", "p", F.inline(F.array(*parts)))
        .select("id_student", "feature", "contribution", F.row_number().over(best_first).alias("rank"), "p")
    )


def _profile_rows(t: CourseTables, seed: int = prep.SEED) -> DataFrame:
    """Split profile features, stored as :func:`_behaviour_rows` does."""
    return store(
        prep.profile_split(
            t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, t.assessments, seed=seed
        ),
        "profile-rows",
    )


def _encode(preprocessing, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return preprocessing.transform(df).withColumn("features", vector_to_array(F.col(ML.FEATURES)))


def mlp_workflow(
    t: CourseTables,
    preprocessing=None,
    hidden: tuple[int, ...] = (128, 64),
    epochs: int = 30,
    batch: int = 64,
    lr: float = 1e-3,
    dropout: float = 0.2,
    repeats: int = 10,
    seed: int = prep.SEED,
    rows: DataFrame | None = None,
) -> WorkflowResult:
    """Two-hidden-layer network on the profile features, same split and preprocessing as logistic.

    ``preprocessing`` is the fitted preprocessing of the logistic workflow
    (all of its stages but the classifier); when omitted it is fitted here on
    the same training rows, which gives the same encoder.  ``rows`` are the
    split profile features, if they were made before.
    """
    from pyspark.ml import Pipeline, PipelineModel

    from earlyalert.operators.mlp import fit_network

    rows = _profile_rows(t, seed) if rows is None else rows
    numeric, categorical = _profile_columns(rows)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    counts = ML.class_counts(train)
    if preprocessing is None:
        preprocessing = Pipeline(stages=ML.preprocessing_stages(numeric, categorical)).fit(train)
    elif not isinstance(preprocessing, PipelineModel):
        raise TypeError("preprocessing must be a fitted PipelineModel")
    net = fit_network(
        _encode(preprocessing, train).select("id_student", "features", "label"),
        hidden, epochs, batch, lr, dropout, seed, key_col="id_student",
    )
    model = PipelineModel(stages=[*preprocessing.stages, net])
    scored = model.transform(test)
    pred = scored.select(
        "id_student", F.col("label").cast("int").alias("label"), "p", argmax_binary("p").alias("prediction")
    )
    spark = rows.sparkSession
    losses = spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(net.losses)], "epoch int, loss double"
    )
    pred = cut_lineage(pred)
    importance = cut_lineage(
        permutation_importance(
            test, numeric + categorical, model.transform, repeats, seed
        )
    )
    return WorkflowResult(
        pred,
        _report(pred),
        {"epoch_loss": losses, "roc_auc": M.roc_auc(pred), "permutation_importance": importance},
        model,
        counts,
    )


def permutation_importance(
    test: DataFrame,
    raw_columns: list[str],
    score,
    repeats: int = 10,
    seed: int = prep.SEED,
    key: str = "id_student",
    top: int = 10,
    metric=None,
    rows_at_once: int = 10_000_000,
) -> DataFrame:
    """Mean fall in a metric (default ROC-AUC) when one raw column is shuffled among the test rows.

    For every (column, repeat) each test row takes the column's value from
    another row.  As many of these variants as make up ``rows_at_once`` rows are
    stacked, scored in one pass by ``score`` (a function adding ``p``) and
    evaluated with one grouped metric; only their metrics are kept.  ``metric`` is
    a function ``(scored_rows, group_cols) -> DataFrame`` with a ``value`` column;
    the default is the exact ROC-AUC.  Returns the ``top`` columns ranked by mean
    importance (ties by column name).
    """
    from earlyalert.functions.random import shuffled_places, uniform01
    from earlyalert.operators.ranking import exact_rank

    metric = metric or (lambda df, g: M.roc_auc(df, g).withColumnRenamed("auc", "value"))
    drawn = test.withColumn("_u", uniform01(seed, key))
    base = store(exact_rank(drawn, "_u", tie_cols=[key], rank_col="_base", size_col=None).drop("_u"), "permutation-rows")
    donors = base.select(F.col("_base").alias("_donor_row"), F.struct(*raw_columns).alias("_donor"))
    n = max(1, base.count())
    unshuffled = metric(score(test).withColumn("_all", F.lit(0)), ["_all"]).collect()[0]["value"]
    variants = [(c, r, *shuffled_places(n, seed, i, r)) for i, c in enumerate(raw_columns) for r in range(repeats)]
    size, parts = max(1, rows_at_once // n), []
    for start in range(0, len(variants), size):
        some = F.broadcast(test.sparkSession.createDataFrame(variants[start : start + size], "feature string, repeat int, _factor long, _offset long"))
        donor_row = (F.col("_base") * F.col("_factor") + F.col("_offset")) % n
        stacked = base.crossJoin(some).withColumn("_donor_row", donor_row).drop("_factor", "_offset").join(donors, "_donor_row")
        permuted = stacked.withColumns(
            {c: F.when(F.col("feature") == F.lit(c), F.col(f"_donor.{c}")).otherwise(F.col(c)) for c in raw_columns}
        ).drop("_donor", "_donor_row", "_base")
        parts.append(store(metric(score(permuted), ["feature", "repeat"]), "permutation-metrics"))
    scores = reduce(DataFrame.unionByName, parts)
    mean_drop = scores.groupBy("feature").agg(
        F.avg(F.lit(unshuffled) - F.col("value")).alias("importance"),
        F.stddev_pop(F.lit(unshuffled) - F.col("value")).alias("importance_std"),
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (
        mean_drop.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("rank", "feature", "importance", "importance_std")
    )


def compare_workflows(
    results: dict[str, WorkflowResult], top_tables: dict[str, str], untrained: dict[str, str] | None = None
) -> DataFrame:
    """Accuracy, fail recall, ROC-AUC and top feature of each trained workflow, one row per model.

    ``top_tables`` names, per model, the ranked table (rank, feature, ...) whose
    rank-1 feature is reported; a model without one reports null.  A model
    whose predictions carry no score ``p`` reports a null AUC.  ``untrained``
    maps models that could not be trained to the reason; their figures are null.
    """
    scored, tops = [], []
    for name, res in results.items():
        p = F.col("p") if "p" in res.predictions.columns else F.lit(None)
        scored.append(res.predictions.select(F.lit(name).alias("model"), "label", "prediction", p.cast("double").alias("p")))
        if (table := top_tables.get(name)) in res.tables:
            tops.append(res.tables[table].where(F.col("rank") == 1).select(F.lit(name).alias("model"), F.col("feature").alias("top_feature")))
    # One plan for all models: the Spark driver needs memory for every shuffle of a plan.
    rows = reduce(DataFrame.unionByName, scored)
    rights, fails = F.col("tn") + F.col("tp"), F.col("tp") + F.col("fn")
    quality = M.confusion_counts(rows, ["model"]).select(
        "model",
        (rights + F.col("fp") + F.col("fn")).alias("test_rows"),
        (rights / (rights + F.col("fp") + F.col("fn"))).alias("accuracy"),
        F.when(fails == 0, F.lit(0.0)).otherwise(F.col("tp") / fails).alias("recall_1"),
    )
    out = quality.join(M.roc_auc(rows.where("p IS NOT NULL"), ["model"]).select("model", "auc"), "model", "left")
    none = out.sparkSession.createDataFrame([], "model string, top_feature string")
    out = out.join(reduce(DataFrame.unionByName, tops, none), "model", "left")
    out = out.withColumn("reason", F.lit(None).cast("string"))
    missing = out.sparkSession.createDataFrame(list((untrained or {}).items()), "model string, reason string")
    return out.unionByName(missing, allowMissingColumns=True)
