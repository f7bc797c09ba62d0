"""Feature tables on a hand-sized fixture whose expected values are worked out by hand."""

from __future__ import annotations

import pytest

from earlyalert.plans import features as feat
from earlyalert.sources.tables import SCHEMAS

F_, A_, B_ = ("FFF", "2013J"), ("AAA", "2013J"), ("AAA", "2014J")


def _table(spark, name, columns, rows):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        d = dict(zip(columns, r))
        full.append(tuple(d.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def fixture(spark):
    # made-up enrolments, clicks and submissions for the test
    info_cols = ["code_module", "code_presentation", "id_student", "final_result", "gender", "region",
                 "highest_education", "imd_band", "age_band", "num_of_prev_attempts", "studied_credits",
                 "disability"]
    demo = ["M", "R", "E", "0-10%", "0-35", 0, 60, "N"]
    info = _table(spark, "student_info", info_cols, [
        (*F_, 1, "Pass", *demo), (*F_, 2, "Fail", *demo), (*F_, 3, "Withdrawn", *demo),
        (*A_, 1, "Fail", *demo), (*B_, 4, "Pass", *demo),
    ])
    reg = _table(spark, "student_registration",
                 ["code_module", "code_presentation", "id_student", "date_registration", "date_unregistration"], [
                     (*F_, 1, -10, None), (*F_, 2, None, None), (*F_, 3, -5, 20), (*A_, 1, -30, None), (*B_, 4, -1, None),
                 ])
    vle = _table(spark, "vle", ["id_site", "activity_type"], [(10, "quiz"), (11, "forumng"), (12, "dataplus")])
    clicks = _table(spark, "student_vle",
                    ["code_module", "code_presentation", "id_student", "id_site", "date", "sum_click"], [
                        (*F_, 1, 10, -2, 3), (*F_, 1, 11, 28, 4), (*F_, 1, 10, 29, 100), (*A_, 1, 10, 28, 5),
                        (*F_, 2, 99, 1, 7), (*F_, 2, 12, 1, 2), (*B_, 4, 11, 0, 6),
                    ])
    assessments = _table(spark, "assessments",
                         ["code_module", "code_presentation", "id_assessment", "assessment_type", "date"], [
                             (*F_, 100, "TMA", 19), (*F_, 101, "CMA", 40), (*F_, 102, "Exam", None), (*A_, 200, "TMA", 50),
                         ])
    subs = _table(spark, "student_assessment", ["id_assessment", "id_student", "date_submitted", "score"], [
        (100, 1, 30, 80.0), (101, 1, 20, 60.0), (200, 1, 25, 90.0), (100, 2, 18, None),
    ])
    return info, reg, clicks, vle, subs, assessments


def test_behaviour_fixture(fixture):
    info, reg, clicks, vle, subs, _ = fixture
    out = feat.behaviour_features(info, reg, clicks, vle, subs)
    assert [c for c in out.columns if c.startswith("resource_clicks_")] == [
        "resource_clicks_forumng_4w", "resource_clicks_quiz_4w",
    ]
    got = sorted(
        (r.id_student, r.total_clicks_4w, r.active_days_4w, round(r.click_density_4w, 5), r.avg_score_4w,
         round(r.score_std_4w, 6), r.quiz_count_4w, r.date_registration, r.registration_days,
         r.resource_clicks_forumng_4w, r.resource_clicks_quiz_4w, r.label)
        for r in out.collect()
    )
    assert got == [
        (1, 12, 2, 5.99997, 75.0, 21.213203, 2, -30, 1030, 4, 8, 0),
        (1, 12, 2, 5.99997, 75.0, 21.213203, 2, -10, 1010, 4, 8, 0),
        (2, 9, 1, 8.99991, 0.0, 0.0, 0, 0, 0, 0, 0, 1),
        (3, 0, 0, 0.0, 0.0, 0.0, 0, -5, 25, 0, 0, 0),
    ]


def test_profile_fixture(fixture):
    info, reg, clicks, vle, subs, assessments = fixture
    out = feat.profile_features(info, reg, clicks, vle, subs, assessments)
    assert "score_mean_CMA" not in out.columns and "attempts_Exam" not in out.columns
    got = sorted(
        (r.id_student, r.dataplus, r.forumng, r.quiz, r.score_mean_TMA, r.attempts_TMA, r.has_withdrawn, r.label)
        for r in out.collect()
    )
    assert got == [(1, 0, 4, 3, 80.0, 1, 0, 0), (2, 2, 0, 0, 0.0, 1, 0, 1), (3, 0, 0, 0, 0.0, 0, 1, 1)]


def test_interaction_fixture(fixture):
    info, _, clicks, _, subs, _ = fixture
    out = feat.interaction_rows(info, subs, clicks)
    got = sorted((r.id_student, r.score, r.sum_click, r.label) for r in out.collect())
    assert got == [(1, 60.0, 5, 1), (1, 80.0, 5, 1), (1, 90.0, 5, 1), (4, 0.0, 6, 0)]
    pts = feat.interaction_points(info, subs, clicks, ["id_student", "score", "sum_click", "label"])
    assert sorted((r.id_student, r.score, r.sum_click, r.label, r.m) for r in pts.collect()) == [
        (1, 60.0, 5, 1, 1), (1, 80.0, 5, 1, 1), (1, 90.0, 5, 1, 1), (4, 0.0, 6, 0, 1),
    ]


def test_every_cutoff_equals_the_table_of_that_day(spark, sf001):
    """Features counted from daily sums equal those counted from the click log up to the day."""
    from earlyalert.plans import features as feat
    from earlyalert.sources.tables import CourseTables

    t = CourseTables(spark, sf001)
    tables = t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment
    stacked = feat.behaviour_features_by_cutoff(*tables, cutoffs=(-3, 9)).persist()
    for cutoff in (-3, 9):
        alone = feat.behaviour_features(*tables, cutoff=cutoff)
        shared = [c for c in stacked.columns if c in alone.columns]
        assert set(alone.columns) <= set(stacked.columns)
        rows = lambda table: sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in table.select(*shared).collect())
        at = stacked.where(f"cutoff_day = {cutoff}")
        assert rows(at) == rows(alone)
        others = [c for c in stacked.columns if c not in [*shared, "cutoff_day"]]
        assert at.where(" or ".join([f"`{c}` != 0" for c in others]) or "false").count() == 0
