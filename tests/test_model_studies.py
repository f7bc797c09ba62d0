"""Score explanations and the studies that refit the forest on other rows or days."""

from __future__ import annotations

import math
import threading
from collections import defaultdict

from earlyalert import jobs
from earlyalert.plans import workflows as wf
from earlyalert.sources.tables import CourseTables


def test_contributions_and_intercept_give_the_score(spark, sf001):
    rows = jobs.risk_score_reasons(spark, sf001).collect()
    model, numeric, categorical = wf.fit_early_warning(CourseTables(spark, sf001))
    intercept = model.stages[-1].intercept
    students = defaultdict(list)
    for r in rows:
        students[r.id_student].append(r)
    batch = {r.id_student: r.p for r in jobs.early_warning_scoring(spark, sf001).collect()}
    assert set(students) == set(batch)
    for student, reasons in students.items():
        assert sorted(r.feature for r in reasons) == sorted([*numeric, *categorical])
        expected = sorted(reasons, key=lambda r: (-r.contribution, r.feature))
        assert [r.rank for r in expected] == list(range(1, len(reasons) + 1))
        p = reasons[0].p
        assert abs(p - batch[student]) < 1e-4
        if 0.001 <= p <= 0.999:
            assert abs(math.log(p / (1 - p)) - sum(r.contribution for r in reasons) - intercept) < 1e-6


def test_every_cutoff_has_the_same_test_rows(spark, sf001):
    rows = wf.early_signal_auc_by_cutoff(CourseTables(spark, sf001), num_trees=5, max_depth=3).collect()
    assert [r.cutoff_day for r in rows] == [7, 14, 21, 28]
    assert len({(r.train_rows, r.test_rows, r.test_fails) for r in rows}) == 1
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in rows)


def test_students_of_the_held_out_module_are_not_trained_on(spark, sf001):
    t = CourseTables(spark, sf001)
    got = {r.code_module: r for r in wf.cross_course_transfer(t, num_trees=3, max_depth=2).collect()}
    table = [(r.code_module, r.id_student, r.label) for r in jobs.behaviour_features_all_courses(spark, sf001).collect()]
    assert set(got) == {m for m, _, _ in table}
    for module, row in got.items():
        inside = {s for m, s, _ in table if m == module}
        assert row.test_rows == sum(m == module for m, _, _ in table)
        assert row.test_fails == sum(label for m, _, label in table if m == module)
        assert row.train_rows == sum(m != module and s not in inside for m, s, _ in table)


def test_forests_of_all_cutoffs_are_fitted_at_the_same_time(spark, sf001, monkeypatch):
    together = threading.Barrier(4, timeout=120)  # breaks when the forests come one after another

    def fit(*_):
        together.wait()

    monkeypatch.setattr(wf, "fit_forest", fit)
    rows = wf.early_signal_auc_by_cutoff(CourseTables(spark, sf001)).collect()
    assert [(r.cutoff_day, r.auc) for r in rows] == [(7, None), (14, None), (21, None), (28, None)]


def test_comparison_shuffles_no_more_for_more_models(spark):
    scored = spark.createDataFrame([(0, 0.1, 0), (0, 0.6, 1), (1, 0.6, 1), (1, 0.9, 1)], "label int, p double, prediction int")
    ranked = spark.createDataFrame([(1, "x"), (2, "y")], "rank int, feature string")
    good, plain = wf.WorkflowResult(scored, scored, {"importances": ranked}), wf.WorkflowResult(scored.drop("p"), scored)
    shuffles = []
    for names in ("a", "abcde"):
        out = wf.compare_workflows(dict.fromkeys(names, good) | {"plain": plain}, dict.fromkeys(names, "importances"), {"none": "too few rows"})
        shuffles.append(out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        got = {r.model: tuple(r)[1:] for r in out.collect()}
        assert got == dict.fromkeys(names, (4, 0.75, 1.0, 0.875, "x", None)) | {
            "plain": (4, 0.75, 1.0, None, None, None), "none": (None, None, None, None, None, "too few rows")
        }
    assert shuffles[0] == shuffles[1]
