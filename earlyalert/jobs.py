"""Named jobs: one function of ``(spark, data_dir)`` per job.

Each job reads the course extracts in ``data_dir`` (Parquet files named after
the tables) with declared schemas and returns a lazy DataFrame.  The
parameters of each job are the defaults of the plan it calls; call the plan
functions directly to change cohort, cutoff or model settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlyalert.plans import engagement as eng
from earlyalert.plans import features as feat
from earlyalert.plans import interactions as inter
from earlyalert.plans import preparation as prep
from earlyalert.plans import quality as qual
from earlyalert.plans import scores as sc
from earlyalert.plans import studies
from earlyalert.plans import tuning
from earlyalert.plans import workflows as wf
from earlyalert.plans.features import ENROLMENT_KEY
from earlyalert.session import scratch_path
from earlyalert.sources import ingest
from earlyalert.sources.tables import CourseTables
from earlyalert.streaming import clicks as st


def _t(spark: SparkSession, data_dir: str) -> CourseTables:
    return CourseTables(spark, data_dir)


_FITTED: dict[tuple[str, str, str], tuple[object, object]] = {}


def _input_state(spark: SparkSession, data_dir: str):
    """Changes whenever a file below ``data_dir`` is added, removed or rewritten; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    state = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return files.agg(F.count(F.lit(1)).alias("files"), state.alias("state")).first()


def _fitted(spark: SparkSession, data_dir: str, name: str, fit):
    """Fit a workflow once per Spark application and state of a data folder.

    Several jobs report on the same fitted model (predictions, importances,
    losses); fitting is the expensive, iterative part, so its result is kept
    until the folder's files change.
    """
    key = (spark.sparkContext.applicationId, data_dir, name)
    state = _input_state(spark, data_dir)
    if key not in _FITTED or _FITTED[key][0] != state:
        _FITTED[key] = state, fit(_t(spark, data_dir))
    return _FITTED[key][1]


def _fitted_on(spark: SparkSession, data_dir: str, name: str, workflow, rows_name: str, make_rows):
    """As :func:`_fitted`, on rows that several workflows share and that are made once."""
    return _fitted(spark, data_dir, name, lambda t: workflow(t, rows=_fitted(spark, data_dir, rows_name, make_rows)))


def _forest(spark: SparkSession, data_dir: str):
    return _fitted_on(spark, data_dir, "forest_workflow", wf.forest_workflow, "behaviour_rows", wf._behaviour_rows)


def _boosting(spark: SparkSession, data_dir: str):
    return _fitted_on(spark, data_dir, "boosting_workflow", wf.boosting_workflow, "behaviour_rows", wf._behaviour_rows)


def _logistic(spark: SparkSession, data_dir: str):
    return _fitted_on(spark, data_dir, "logistic_workflow", wf.logistic_workflow, "profile_rows", wf._profile_rows)


# --- feature tables ---------------------------------------------------------------


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-four-week behaviour features and fail label of the FFF 2013J cohort."""
    t = _t(spark, data_dir)
    return feat.behaviour_features(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    )


def behaviour_features_all_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features of every presentation, prefixed by module and presentation."""
    t = _t(spark, data_dir)
    return feat.behaviour_features_all_courses(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-student profile features and fail-or-withdrawn label of FFF 2013J."""
    t = _t(spark, data_dir)
    return feat.profile_features(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment,
        t.assessments,
    )


def interaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment x submission x early-click fan-out of module AAA."""
    t = _t(spark, data_dir)
    return feat.interaction_rows(t.student_info, t.student_assessment, t.student_vle)


# --- engagement, enrolment and outcome tables -------------------------------------


def cohort_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct FFF 2013J students and their number of other enrolments."""
    return eng.cohort_students(_t(spark, data_dir).student_info)


def early_click_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early FFF 2013J click rows with activity types."""
    t = _t(spark, data_dir)
    return eng.early_click_activity(t.student_vle, t.vle)


def early_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early click totals, active days and density per enrolment."""
    return eng.early_engagement(_t(spark, data_dir).student_vle)


def activity_click_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form early clicks per FFF 2013J student and activity type, zeros included."""
    t = _t(spark, data_dir)
    return eng.activity_click_pivot(t.student_vle, t.vle)


def early_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early score statistics per FFF 2013J student over all courses."""
    t = _t(spark, data_dir)
    return eng.early_score_stats(t.student_info, t.student_assessment)


def assessment_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and attempts per student and type for FFF 2013J assessments due by day 28."""
    t = _t(spark, data_dir)
    return eng.assessment_type_scores(t.student_assessment, t.assessments)


def registration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment length and withdrawal flag per registration row."""
    return eng.registration_features(_t(spark, data_dir).student_registration)


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both outcome labels per enrolment."""
    return eng.outcome_labels(_t(spark, data_dir).student_info)


def cohort_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments, share and mean early clicks per presentation and result."""
    t = _t(spark, data_dir)
    return eng.cohort_outcome_summary(t.student_info, t.student_vle)


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-clicked early sites per presentation."""
    t = _t(spark, data_dir)
    return eng.top_sites(t.student_vle, t.vle)


def site_type_share_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of early clicks per activity type for each final result, per presentation."""
    t = _t(spark, data_dir)
    return eng.site_type_share_by_outcome(t.student_vle, t.vle, t.student_info)


def withdrawal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled, leaving and remaining students per presentation and course week."""
    t = _t(spark, data_dir)
    return eng.withdrawal_timeline(t.courses, t.student_registration)


def enrolment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed row per enrolment with registration features."""
    t = _t(spark, data_dir)
    return eng.enrolment_table(t.student_info, t.student_registration)


def approx_click_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of early clicks per enrolment, per presentation."""
    return eng.approx_click_quantiles(_t(spark, data_dir).student_vle)


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active students per presentation and week."""
    return eng.approx_distinct_students(_t(spark, data_dir).student_vle)


# --- data checks ------------------------------------------------------------------


def orphan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows on sites missing from the catalogue, per presentation."""
    t = _t(spark, data_dir)
    return qual.orphan_clicks(t.student_vle, t.vle)


def repeated_click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats among click rows, per presentation."""
    return qual.repeated_click_rows(_t(spark, data_dir).student_vle)


def enrolment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment keys missing from one table or with conflicting outcome and withdrawal."""
    t = _t(spark, data_dir)
    return qual.enrolment_mismatch(t.student_info, t.student_registration)


def submission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-assessment submission counts and score summary."""
    t = _t(spark, data_dir)
    return qual.submission_summary(t.student_assessment, t.assessments)


# --- exported risk scores ---------------------------------------------------------


def _scores(spark: SparkSession, data_dir: str):
    t = _t(spark, data_dir)
    return t.risk_scores, t.student_info


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of exported scores at 0.65 per model and scoring day."""
    return sc.confusion_matrix(*_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of exported scores at 0.65 per model and scoring day."""
    return sc.classification_report(*_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of exported scores per model and scoring day."""
    return sc.roc_curve(*_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of exported scores per model and scoring day."""
    return sc.roc_auc(*_scores(spark, data_dir))


def roc_auc_by_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per model, presentation and scoring day."""
    return sc.roc_auc_by_presentation(*_scores(spark, data_dir))


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youden-optimal threshold per model and scoring day."""
    return sc.youden_threshold(*_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram ROC-AUC per model and scoring day."""
    return sc.approx_roc_auc(*_scores(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of exported scores per model and scoring day."""
    return sc.log_loss(*_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, fail recall and ROC-AUC per exported model and scoring day."""
    return sc.model_comparison(*_scores(spark, data_dir))


def score_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, rightly flagged and wrongly flagged shares per demographic group."""
    return sc.score_rates_by_group(*_scores(spark, data_dir))


def latest_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current exported score per model and enrolment."""
    return sc.latest_scores(_t(spark, data_dir).risk_scores)


def at_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments whose latest day-28 forest_v1 score is at least 0.65."""
    return sc.at_risk_list(*_scores(spark, data_dir))


# --- samples, splits and encodings ------------------------------------------------


def sample_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 10% sample of module AAA's enrolments."""
    t = _t(spark, data_dir)
    return prep.sample_enrolments(t.student_info).select(
        "code_module", "code_presentation", "id_student", "final_result"
    )


def sampled_interaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction fan-out of the seeded 10% sample of module AAA's enrolments."""
    t = _t(spark, data_dir)
    return prep.sampled_interaction_rows(t.student_info, t.student_assessment, t.student_vle)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded row-level 80/20 split of module AAA's interaction rows."""
    t = _t(spark, data_dir)
    return prep.interaction_random_split(t.student_info, t.student_assessment, t.student_vle)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 80/20 split of the behaviour feature rows."""
    t = _t(spark, data_dir)
    return prep.behaviour_split(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    ).select("row_id", "label", "split")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled interaction features z-scored with training-row statistics."""
    t = _t(spark, data_dir)
    return prep.standard_scale(prep.sampled_split(t.student_info, t.student_assessment, t.student_vle))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot indicators of the profile categoricals (training vocabulary)."""
    t = _t(spark, data_dir)
    return prep.one_hot_long(_profile_split(t))


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-first dummies of module AAA's interaction categoricals with row counts."""
    t = _t(spark, data_dir)
    columns = list(feat.DEMOGRAPHIC_COLUMNS)
    return prep.dummy_encode(feat.interaction_points(t.student_info, t.student_assessment, t.student_vle, columns))


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the assembled profile feature vector's slots."""
    return prep.encoded_feature_names(_profile_split(_t(spark, data_dir)))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, feature count and positive share of the behaviour table, overall and per split."""
    t = _t(spark, data_dir)
    return prep.dataset_summary(
        prep.behaviour_split(
            t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
        )
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and weighting schemes over the behaviour table's fail labels."""
    return prep.class_weights(behaviour_features(spark, data_dir).select("label"))


def _profile_split(t: CourseTables) -> DataFrame:
    return prep.profile_split(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment,
        t.assessments,
    )


# --- model workflows --------------------------------------------------------------


def forest_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the balanced forest on behaviour features."""
    return _forest(spark, data_dir).predictions


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked impurity importances of the balanced forest."""
    return _forest(spark, data_dir).tables["importances"]


def boosting_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the boosted trees on behaviour features."""
    return _boosting(spark, data_dir).predictions


def boosting_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked gain importances of the boosted trees."""
    return _boosting(spark, data_dir).tables["importances"]


def logistic_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of balanced logistic regression on profile features."""
    return _logistic(spark, data_dir).predictions


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of balanced L2 logistic regression on scaled behaviour features."""
    return _fitted(spark, data_dir, "logistic_coefficients", wf.logistic_coefficients)


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest behaviour coefficients by absolute value."""
    return wf.top_coefficients(
        _fitted(spark, data_dir, "logistic_coefficients", wf.logistic_coefficients)
    )


def early_warning_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of FFF 2014J students from a model trained on FFF 2013J."""
    return wf.early_warning_scoring(_t(spark, data_dir))


def risk_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution of every profile column to each FFF 2014J student's early-warning score."""
    return wf.risk_score_reasons(
        _t(spark, data_dir), *_fitted(spark, data_dir, "early_warning_model", wf.fit_early_warning)
    )


def early_signal_auc_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC-AUC of the balanced forest at cutoff days 7, 14, 21 and 28."""
    return wf.early_signal_auc_by_cutoff(_t(spark, data_dir))


def cross_course_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the balanced forest on each module when trained on the others."""
    return wf.cross_course_transfer(_t(spark, data_dir))


# --- interaction rows: neighbours, oversampling, density clusters ------------------


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest failing rows of each distinct failing interaction point (module AAA)."""
    return inter.minority_neighbours(_t(spark, data_dir))


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module AAA interaction rows with SMOTE rows balancing the fail class."""
    return inter.smote_oversample(_t(spark, data_dir))


def smote_forest_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the SMOTE + cost-weighted forest at the Youden threshold."""
    return _fitted(spark, data_dir, "smote_forest_workflow", inter.smote_forest_workflow).predictions


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of module AAA's distinct z-scored interaction points."""
    return _fitted(spark, data_dir, "dbscan_clusters", inter.dbscan_clusters)


def dbscan_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, largest flag and predicted label of each density cluster."""
    return inter.dbscan_cluster_summary(dbscan_clusters(spark, data_dir))


def dbscan_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density-cluster predictions for the test rows of the sampled interaction table."""
    return _fitted(spark, data_dir, "dbscan_workflow", inter.dbscan_workflow).predictions


# --- network ------------------------------------------------------------------------


def _mlp(spark: SparkSession, data_dir: str):
    def fit(t: CourseTables):
        from pyspark.ml import PipelineModel

        logistic = _logistic(spark, data_dir)
        rows = _fitted(spark, data_dir, "profile_rows", wf._profile_rows)
        return wf.mlp_workflow(t, preprocessing=PipelineModel(stages=logistic.model.stages[:-1]), rows=rows)

    return _fitted(spark, data_dir, "mlp_workflow", fit)


def mlp_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions of the profile network (same split and encoder as logistic)."""
    return _mlp(spark, data_dir).predictions


def mlp_epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training cross-entropy per epoch of the profile network."""
    return _mlp(spark, data_dir).tables["epoch_loss"]


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten raw profile columns by mean fall in hold-out ROC-AUC when shuffled."""
    return _mlp(spark, data_dir).tables["permutation_importance"]


# --- streaming ----------------------------------------------------------------------


def click_stream_early_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the click log through the early-activity state and returns the keyed result."""

    out = scratch_path(spark, "early-activity")
    query = st.early_activity_stream(
        spark, os.path.join(data_dir, "student_vle.parquet"), f"{out}/checkpoint", f"{out}/table"
    )
    st.run_to_completion(query)
    return st.read_keyed(spark, f"{out}/table", ENROLMENT_KEY)


def daily_engagement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the click log into per-day engagement partials and returns the final table."""

    out = scratch_path(spark, "daily-engagement")
    query = st.daily_engagement_stream(
        spark, os.path.join(data_dir, "student_vle.parquet"), f"{out}/checkpoint", f"{out}/table"
    )
    st.run_to_completion(query)
    return st.read_daily_engagement(spark, f"{out}/table")


# --- ingest -------------------------------------------------------------------------


def raw_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row counts read, kept and rejected per course extract.

    The tables are written below ``out_dir``, replacing an earlier load there;
    without one they go to a new folder below the checkpoint folder.
    """
    return ingest.raw_ingest(spark, data_dir, out_dir or scratch_path(spark, "ingest"))


def live_risk_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams clicks and submissions of FFF 2014J and rescores each student they touch.

    The model is that of ``early_warning_scoring``, fitted on FFF 2013J.
    """
    from earlyalert.streaming import scoring

    model, numeric, categorical = _fitted(spark, data_dir, "early_warning_model", wf.fit_early_warning)
    out = scratch_path(spark, "risk-scoring")
    query = scoring.risk_scoring_stream(
        spark, _t(spark, data_dir), os.path.join(data_dir, "student_vle.parquet"),
        os.path.join(data_dir, "student_assessment.parquet"), f"{out}/checkpoint", f"{out}/table",
        model, numeric, categorical,
    )
    st.run_to_completion(query)
    return scoring.current_scores(spark, f"{out}/table")


def streaming_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current risk of every FFF 2014J student after both streams: id_student, p, prediction."""
    return live_risk_rescoring(spark, data_dir).select("id_student", "p", "prediction")


def trained_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, fail recall, ROC-AUC and top feature of every trained workflow."""
    from earlyalert.operators.smote import TooFewMinorityRows

    results = {
        "forest": _forest(spark, data_dir),
        "boosting": _boosting(spark, data_dir),
        "logistic": _logistic(spark, data_dir),
        "network": _mlp(spark, data_dir),
        "dbscan": _fitted(spark, data_dir, "dbscan_workflow", inter.dbscan_workflow),
    }
    untrained = {}
    try:
        results["smote_forest"] = _fitted(
            spark, data_dir, "smote_forest_workflow", inter.smote_forest_workflow
        )
    except TooFewMinorityRows as few:
        untrained["smote_forest"] = str(few)
    tops = {
        "forest": "importances",
        "boosting": "importances",
        "logistic": "top_coefficients",
        "network": "permutation_importance",
        "smote_forest": "importances",
    }
    return wf.compare_workflows(results, tops, untrained)


def stored_study_run(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Inventory of the stored results of all six model workflows.

    They are published below ``path``, replacing those of an earlier run there;
    without one they go to a new folder below the checkpoint folder.
    """
    fitted = lambda name, fit: lambda: _fitted(spark, data_dir, name, fit)
    workflows = {
        "forest_workflow": lambda: _forest(spark, data_dir),
        "boosting_workflow": lambda: _boosting(spark, data_dir),
        "logistic_workflow": lambda: _logistic(spark, data_dir),
        "mlp_workflow": lambda: _mlp(spark, data_dir),
        "smote_forest_workflow": fitted("smote_forest_workflow", inter.smote_forest_workflow),
        "dbscan_workflow": fitted("dbscan_workflow", inter.dbscan_workflow),
    }
    return studies.stored_study_run(spark, path or scratch_path(spark, "study"), workflows)


def forest_tuning(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Cross-validated forest settings; the best one is refitted, tested and saved.

    Without a ``model_path`` the model goes to a new folder below the checkpoint folder.
    """
    return tuning.forest_tuning(_t(spark, data_dir), model_path=model_path or scratch_path(spark, "tuned-forest"))


def behaviour_features_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """FFF 2013J behaviour features at cutoff days 7, 14, 21 and 28, stacked."""
    t = _t(spark, data_dir)
    return feat.behaviour_features_by_cutoff(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    )


def weekly_engagement_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly clicks and active days per enrolment up to day 28."""
    return eng.weekly_engagement(_t(spark, data_dir).student_vle)
