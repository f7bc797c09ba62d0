"""Evaluation and upkeep of exported risk scores.

Risk scores arrive from earlier early-warning models as one row per model
run, enrolment and scoring day.  The evaluation jobs keep non-null scores,
count exact repeats once, attach the known outcome from ``student_info``
(fail label) and report metrics per model and scoring day.  The upkeep jobs
keep one current score per model and enrolment and list enrolments at risk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.functions.columns import at_or_above, label_fail
from earlyalert.operators import metrics as M
from earlyalert.plans.features import ENROLMENT_KEY
from earlyalert.session import cut_lineage

MODEL_DAY = ["model_name", "scored_day"]
SCORE_KEY = ["model_name", *ENROLMENT_KEY]
SCORE_COLUMNS = ["model_name", *ENROLMENT_KEY, "scored_day", "scored_at", "p"]

# Inclusive decision threshold used when reporting exported scores.
REPORT_THRESHOLD = 0.65


def scored_outcomes(risk_scores: DataFrame, student_info: DataFrame) -> DataFrame:
    """Non-null, de-duplicated scores joined to the enrolment's fail label.

    Scores of enrolments missing from ``student_info`` are dropped.
    """
    scores = risk_scores.where(F.col("p").isNotNull()).select(*SCORE_COLUMNS).distinct()
    outcomes = student_info.select(*ENROLMENT_KEY, label_fail().alias("label")).dropDuplicates(
        ENROLMENT_KEY
    )
    return scores.join(outcomes, ENROLMENT_KEY, "inner")


def _with_prediction(rows: DataFrame, threshold: float) -> DataFrame:
    return rows.withColumn("prediction", at_or_above("p", threshold))


def confusion_matrix(
    risk_scores: DataFrame, student_info: DataFrame, threshold: float = REPORT_THRESHOLD
) -> DataFrame:
    """True by predicted fail label per model and scoring day, all four cells."""
    rows = _with_prediction(scored_outcomes(risk_scores, student_info), threshold)
    return M.confusion_matrix(M.confusion_counts(rows, MODEL_DAY), MODEL_DAY)


def classification_report(
    risk_scores: DataFrame, student_info: DataFrame, threshold: float = REPORT_THRESHOLD
) -> DataFrame:
    """Per-class precision, recall, F1 and support plus averages, per model and day."""
    rows = _with_prediction(scored_outcomes(risk_scores, student_info), threshold)
    return M.classification_report(M.confusion_counts(rows, MODEL_DAY), MODEL_DAY)


def roc_curve(risk_scores: DataFrame, student_info: DataFrame) -> DataFrame:
    """ROC points per model and scoring day."""
    return M.roc_curve(scored_outcomes(risk_scores, student_info), MODEL_DAY)


def roc_auc(risk_scores: DataFrame, student_info: DataFrame) -> DataFrame:
    """Exact ROC-AUC per model and scoring day."""
    return M.roc_auc(scored_outcomes(risk_scores, student_info), MODEL_DAY)


def roc_auc_by_presentation(risk_scores: DataFrame, student_info: DataFrame) -> DataFrame:
    """Exact ROC-AUC per model, presentation and scoring day."""
    return M.roc_auc(
        scored_outcomes(risk_scores, student_info),
        ["model_name", "code_module", "code_presentation", "scored_day"],
    )


def youden_threshold(risk_scores: DataFrame, student_info: DataFrame) -> DataFrame:
    """Threshold maximising TPR - FPR per model and day, with its confusion counts."""
    return M.youden_threshold(scored_outcomes(risk_scores, student_info), MODEL_DAY)


def approx_roc_auc(risk_scores: DataFrame, student_info: DataFrame, bins: int = 250) -> DataFrame:
    """Histogram-based ROC-AUC per model and day, for very large score tables."""
    return M.approx_roc_auc(scored_outcomes(risk_scores, student_info), MODEL_DAY, bins)


def log_loss(risk_scores: DataFrame, student_info: DataFrame) -> DataFrame:
    """Mean cross-entropy of the scores against the fail label, per model and day."""
    return M.log_loss(scored_outcomes(risk_scores, student_info), MODEL_DAY)


def model_comparison(
    risk_scores: DataFrame, student_info: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Rows, accuracy, fail recall and ROC-AUC per model and scoring day."""
    rows = _with_prediction(scored_outcomes(risk_scores, student_info), threshold)
    counts = M.confusion_counts(rows, MODEL_DAY)
    quality = counts.select(
        *MODEL_DAY,
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n"),
        ((F.col("tn") + F.col("tp")) / (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))).alias(
            "accuracy"
        ),
        F.when(F.col("tp") + F.col("fn") == 0, F.lit(0.0))
        .otherwise(F.col("tp") / (F.col("tp") + F.col("fn")))
        .alias("recall_1"),
    )
    auc = M.roc_auc(rows, MODEL_DAY).select(*MODEL_DAY, "auc")
    return quality.join(auc, MODEL_DAY, "inner")


def latest_scores(risk_scores: DataFrame) -> DataFrame:
    """One current row per model and enrolment: latest scored_at, then latest day, then greatest p.

    The choice is a per-key maximum, which is associative: applying it to
    any split of the table into batches, and then to the union of the
    results, gives the same answer.
    """
    best = risk_scores.groupBy(*SCORE_KEY).agg(
        F.max(
            F.struct(
                F.col("scored_at"),
                F.col("scored_day"),
                F.col("p").isNotNull().alias("has_p"),
                F.col("p"),
            )
        ).alias("b")
    )
    return best.select(*SCORE_KEY, "b.scored_day", "b.scored_at", "b.p")


def merge_latest_scores(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current-scores table (same columns as ``latest_scores``)."""
    fresh = latest_scores(updates.select(*SCORE_COLUMNS))
    if current is None:
        return fresh
    return latest_scores(current.select(*SCORE_COLUMNS).unionByName(fresh))


def write_latest_scores(updates: DataFrame, path: str) -> DataFrame:
    """Merge ``updates`` into the current-scores table stored at ``path`` (Parquet).

    The merged result is checkpointed to the shared checkpoint folder before
    ``path`` is overwritten, so the job never reads the files it replaces.
    Rerunning with the same updates leaves the table unchanged.
    """
    spark = updates.sparkSession
    try:
        current = spark.read.parquet(path)
    except Exception:  # no table yet
        current = None
    merged = cut_lineage(merge_latest_scores(current, updates))
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def at_risk_list(
    risk_scores: DataFrame,
    student_info: DataFrame,
    model_name: str = "forest_v1",
    scored_day: int = 28,
    threshold: float = REPORT_THRESHOLD,
) -> DataFrame:
    """Enrolments whose latest score from a model on a scoring day is at least ``threshold``."""
    chosen = risk_scores.where(
        (F.col("model_name") == F.lit(model_name))
        & (F.col("scored_day") == F.lit(scored_day))
        & F.col("p").isNotNull()
    )
    latest = chosen.groupBy(*ENROLMENT_KEY).agg(F.max(F.struct("scored_at", "p")).alias("b")).select(
        *ENROLMENT_KEY, F.col("b.p").alias("p")
    )
    flagged = latest.where(F.col("p") >= F.lit(threshold))
    info = student_info.select(
        *ENROLMENT_KEY, "region", "imd_band", "age_band", "disability"
    ).dropDuplicates(ENROLMENT_KEY)
    return flagged.join(info, ENROLMENT_KEY, "inner").select(
        *ENROLMENT_KEY, "p", "region", "imd_band", "age_band", "disability"
    )


GROUP_ATTRIBUTES = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]


def score_rates_by_group(
    risk_scores: DataFrame, student_info: DataFrame, threshold: float = REPORT_THRESHOLD
) -> DataFrame:
    """How often each demographic group is flagged, rightly and wrongly, per model and scoring day.

    ``tpr`` is the flagged share of a group's failing rows and ``fpr`` that of
    its other rows; a rate without rows is null.  A missing deprivation band
    is a group of its own, and both spellings of the 10-20% band are one.
    Rows are counted per combination of attributes before each attribute gets
    its own row.
    """
    band = F.coalesce(F.when(F.col("imd_band") == "10-20", "10-20%").otherwise(F.col("imd_band")), F.lit("missing"))
    people = student_info.dropDuplicates(ENROLMENT_KEY).withColumn("imd_band", band)
    rows = _with_prediction(scored_outcomes(risk_scores, student_info), threshold).join(
        people.select(*ENROLMENT_KEY, *GROUP_ATTRIBUTES), ENROLMENT_KEY
    )
    combined = rows.groupBy(*MODEL_DAY, *GROUP_ATTRIBUTES, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    groups = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in GROUP_ATTRIBUTES])
    )

    def counted(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    counts = (
        combined.select(*MODEL_DAY, groups.alias("g"), "label", "prediction", "n")
        .groupBy(*MODEL_DAY, "g.attribute", "g.group_value")
        .agg(
            F.sum("n").alias("n"),
            counted("label = 1").alias("fails"),
            counted("prediction = 1").alias("flagged"),
            counted("label = 1 and prediction = 1").alias("hits"),
        )
    )
    others = F.col("n") - F.col("fails")
    return counts.select(
        *MODEL_DAY, "attribute", "group_value", "n", "fails", "flagged",
        F.when(F.col("fails") > 0, F.col("hits") / F.col("fails")).alias("tpr"),
        F.when(others > 0, (F.col("flagged") - F.col("hits")) / others).alias("fpr"),
    )
