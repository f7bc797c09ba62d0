"""Streaming jobs: same result as the batch computation, and restarts do not double count."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from earlyalert import jobs
from earlyalert.plans import engagement as eng
from earlyalert.plans import workflows as wf
from earlyalert.sources.tables import CourseTables
from earlyalert.streaming import clicks as st
from earlyalert.streaming import scoring
from tests.compare import normalise


def _split_into_files(spark, sf_dir, folder, parts):
    clicks = CourseTables(spark, sf_dir).student_vle
    chunks = clicks.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"chunk-{i:03d}")
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        (part,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        paths.append(os.path.join(path, part))
    return clicks, paths


def _expected_early(clicks):
    early = clicks.where("date <= 28")
    return early.groupBy("code_module", "code_presentation", "id_student").agg(
        F.sum("sum_click").alias("total_clicks_4w"),
        F.count_distinct("date").alias("active_days_4w"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def test_early_activity_stream_restart_matches_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    staged = os.path.join(work, "staged")
    clicks, paths = _split_into_files(spark, sf0001, staged, 4)
    os.makedirs(landing)
    ck, out = os.path.join(work, "ck"), os.path.join(work, "out")
    # first run sees two files, then stops; the restart sees all four
    for p in paths[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(os.path.dirname(p)) + ".parquet"))
    st.run_to_completion(st.early_activity_stream(spark, landing, ck, out, max_files_per_trigger=1))
    for p in paths[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(os.path.dirname(p)) + ".parquet"))
    st.run_to_completion(st.early_activity_stream(spark, landing, ck, out, max_files_per_trigger=1))
    got = st.read_keyed(spark, out, ["code_module", "code_presentation", "id_student"])
    cols = got.columns
    exp = _expected_early(clicks).select(*cols)
    assert normalise([r.asDict() for r in got.collect()], cols) == normalise(
        [r.asDict() for r in exp.collect()], cols
    )


def test_daily_engagement_stream_matches_batch(spark, sf0001):
    got = jobs.daily_engagement_stream(spark, sf0001)
    clicks = CourseTables(spark, sf0001).student_vle
    exp = clicks.groupBy("code_module", "code_presentation", "date").agg(
        F.sum("sum_click").alias("clicks"),
        F.count(F.lit(1)).alias("click_rows"),
        F.count_distinct("id_student").alias("students"),
    )
    cols = exp.columns
    assert normalise([r.asDict() for r in got.collect()], cols) == normalise(
        [r.asDict() for r in exp.collect()], cols
    )


def test_click_stream_job_matches_engagement(spark, sf0001):
    got = jobs.click_stream_early_activity(spark, sf0001)
    exp = eng.early_engagement(CourseTables(spark, sf0001).student_vle)
    a = {(r.code_module, r.code_presentation, r.id_student): (r.total_clicks_4w, r.active_days_4w) for r in got.collect()}
    b = {(r.code_module, r.code_presentation, r.id_student): (r.total_clicks_4w, r.active_days_4w) for r in exp.collect()}
    assert a == b


def test_streaming_scores_match_batch_scoring(spark, sf001):
    got = {r.id_student: r for r in jobs.live_risk_rescoring(spark, sf001).collect()}
    batch = {r.id_student: r for r in jobs.early_warning_scoring(spark, sf001).collect()}
    assert set(got) == set(batch)
    for student, row in got.items():
        assert abs(row.p - batch[student].p) < 1e-4
    t = CourseTables(spark, sf001)
    clicks = t.student_vle.where("code_module = 'FFF' and code_presentation = '2014J' and date <= 28")
    due = t.assessments.where("code_module = 'FFF' and code_presentation = '2014J' and date <= 28")
    clicked = {r[0]: r[1] for r in clicks.groupBy("id_student").agg(F.sum("sum_click")).collect()}
    submitted = {r[0]: r[1] for r in t.student_assessment.join(due, "id_assessment").groupBy("id_student").count().collect()}
    assert {s: r.early_clicks for s, r in got.items()} == {s: clicked.get(s, 0) for s in got}
    assert {s: r.early_submissions for s, r in got.items()} == {s: submitted.get(s, 0) for s in got}


def test_a_submission_alone_rescores_its_student_after_a_restart(spark, sf001):
    t = CourseTables(spark, sf001)
    model, numeric, categorical = wf.fit_early_warning(t)
    work = tempfile.mkdtemp(prefix="rescore-", dir="/tmp")
    clicks, submissions = f"{work}/clicks", f"{work}/submissions"
    due = t.assessments.where("code_module = 'FFF' and code_presentation = '2014J' and date <= 28").first()
    students = [r[0] for r in t.student_info.where("code_module = 'FFF' and code_presentation = '2014J'").select("id_student").take(2)]
    t.student_vle.where(F.col("id_student").isin(students)).write.parquet(clicks)
    t.student_assessment.limit(0).write.parquet(submissions)

    def scores():
        st.run_to_completion(scoring.risk_scoring_stream(
            spark, t, clicks, submissions, f"{work}/checkpoint", f"{work}/out", model, numeric, categorical
        ))
        return {r.id_student: r for r in scoring.current_scores(spark, f"{work}/out").collect()}

    before = scores()
    new = spark.createDataFrame([(due.id_assessment, students[0], 20, 0, 1.0)], t.student_assessment.schema)
    new.write.mode("append").parquet(submissions)
    after = scores()
    assert after[students[0]].early_submissions == 1 and after[students[0]].p != before[students[0]].p
    assert after[students[0]].early_clicks == before[students[0]].early_clicks
    assert {s: r for s, r in after.items() if s != students[0]} == {s: r for s, r in before.items() if s != students[0]}


def test_tables_stored_as_folders_or_files_are_read_by_any_path(spark, sf0001, tmp_path):
    clicks = CourseTables(spark, sf0001).student_vle
    folder = tmp_path / "student_vle.parquet"
    clicks.repartition(3).write.parquet(str(folder))
    expected = clicks.groupBy(*st.PRESENTATION_DAY).agg(F.sum("sum_click").alias("clicks")).count()
    file = os.path.join(sf0001, "student_vle.parquet")
    for i, path in enumerate([str(folder), f"file://{folder}", file, f"file://{file}"]):
        out = str(tmp_path / f"out{i}")
        st.run_to_completion(st.daily_engagement_stream(spark, path, f"{out}-checkpoint", out))
        assert st.read_daily_engagement(spark, out).count() == expected
