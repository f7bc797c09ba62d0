"""The all-courses behaviour table equals the union of per-presentation tables."""

from __future__ import annotations

from earlyalert import jobs
from earlyalert.plans import features as feat
from earlyalert.sources.tables import CourseTables
from tests.compare import normalise


def test_all_courses_equals_union_of_presentations(spark, sf0001):
    t = CourseTables(spark, sf0001)
    everything = jobs.behaviour_features_all_courses(spark, sf0001).collect()
    cohorts = sorted({(r.code_module, r.code_presentation) for r in everything})
    assert cohorts == sorted(
        {(r.code_module, r.code_presentation) for r in t.student_info.select("code_module", "code_presentation").collect()}
    )
    type_cols = [c for c in everything[0].asDict() if c.startswith("resource_clicks_")]
    for module, presentation in cohorts[:4]:
        one = feat.behaviour_features(
            t.student_info, t.student_registration, t.student_vle, t.vle, t.student_assessment, module, presentation
        )
        mine = [r.asDict() for r in everything if (r.code_module, r.code_presentation) == (module, presentation)]
        theirs = []
        for r in one.collect():
            d = r.asDict()
            for c in type_cols:
                d.setdefault(c, 0)
            theirs.append(d)
        cols = ["id_student", "total_clicks_4w", "active_days_4w", "click_density_4w", "avg_score_4w",
                "score_std_4w", "quiz_count_4w", "date_registration", "registration_days", *type_cols, "label"]
        assert normalise(mine, cols) == normalise(theirs, cols)
