"""Writers: reruns keep one row per key, and fitted pipelines save and load."""

from __future__ import annotations

import tempfile

from pyspark.ml import PipelineModel

from earlyalert import jobs
from earlyalert.operators.models import probability_of_one
from earlyalert.plans import features as feat
from earlyalert.plans import workflows as wf
from earlyalert.sources.sinks import upsert_keyed, write_partitioned
from earlyalert.sources.tables import CourseTables

KEYS = ["code_module", "code_presentation", "id_student"]


def test_enrolment_upsert_is_idempotent(spark, sf0001):
    path = tempfile.mkdtemp(prefix="enrol-", dir="/tmp") + "/enrolments"
    table = jobs.enrolment_table(spark, sf0001)
    upsert_keyed(table, path, KEYS)
    again = upsert_keyed(table, path, KEYS)
    assert again.count() == table.count() == again.select(*KEYS).distinct().count()


def test_partitioned_rewrite_replaces_partitions(spark, sf0001):
    path = tempfile.mkdtemp(prefix="feat-", dir="/tmp") + "/behaviour"
    feats = jobs.behaviour_features_all_courses(spark, sf0001)
    write_partitioned(feats, path, ["code_module", "code_presentation"])
    write_partitioned(feats.where("code_module = 'AAA'"), path, ["code_module", "code_presentation"])
    assert spark.read.parquet(path).count() == feats.count()


def test_early_warning_pipeline_saves_and_loads(spark, sf0001):
    t = CourseTables(spark, sf0001)
    path = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/early_warning"
    scores = wf.early_warning_scoring(t, model_path=path)
    model = PipelineModel.load(path)
    later = feat.profile_features(
        t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment,
        t.assessments, "FFF", "2014J",
    )
    numeric = list(model.stages[0].getInputCols())
    aligned = wf.align_profile(later, numeric, list(feat.DEMOGRAPHIC_COLUMNS))
    reloaded = {r.id_student: r.p for r in probability_of_one(model.transform(aligned)).collect()}
    for r in scores.collect():
        assert abs(r.p - reloaded[r.id_student]) < 1e-9
