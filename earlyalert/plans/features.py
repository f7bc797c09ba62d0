"""Feature tables built from the first four weeks of a presentation.

* ``behaviour_features``  one row per registration of each cohort student:
  click totals, active days, click density, early scores, registration
  features, clicks per activity type and the fail label.
* ``behaviour_features_all_courses``  the same for every presentation at once.
* ``profile_features``  one row per student of a presentation: clicks by
  type, early assessment results by type, withdrawal flag, demographics and
  the fail-or-withdrawn label.
* ``interaction_rows``  the row-level fan-out enrolment x submission x early
  click of a module, and ``interaction_points``, the same multiset collapsed
  to distinct rows with multiplicities without ever materialising it.

The click log is the only large input.  It is filtered to the first four
weeks at the scan, reduced by a map-side-combined aggregation before any
shuffle, and joined to the site catalogue through a size-checked broadcast.
The catalogue must have unique site ids, which is checked before use.

Known limits of these definitions (kept for comparability with earlier
models): ``registration_days`` and ``has_withdrawn`` look past day 28, and in
the behaviour table clicks, scores and registrations of a cohort student
count from every course the student takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlyalert.functions.columns import (
    EARLY_CUTOFF_DAY,
    click_density,
    has_withdrawn,
    label_at_risk,
    label_fail,
    registration_days,
)
from earlyalert.operators.joins import broadcast_if_small, lookup, require_unique
from earlyalert.session import store

# Activity types whose click columns are left out of the behaviour table (low importance).
LOW_IMPORTANCE_TYPES = ("sharedsubpage", "dataplus", "questionnaire", "htmlactivity", "dualpane")

# Preferred column order of the known activity types; other types follow in code-point order.
ACTIVITY_TYPE_ORDER = (
    "resource", "oucontent", "subpage", "url", "forumng", "quiz", "ouwiki", "glossary",
    "externalquiz", "ouelluminate", "oucollaborate", "page", "folder", "repeatactivity",
    "homepage", "dataplus", "sharedsubpage", "questionnaire", "htmlactivity", "dualpane",
)

# Preferred order of assessment types (tutor-marked, computer-marked, exam).
ASSESSMENT_TYPE_ORDER = ("TMA", "CMA", "Exam")

DEMOGRAPHIC_COLUMNS = (
    "gender", "region", "highest_education", "imd_band", "age_band", "disability",
)

ENROLMENT_KEY = ["code_module", "code_presentation", "id_student"]


def ordered(values: Sequence[str], preferred: Sequence[str]) -> list[str]:
    """Known values in their preferred order, then the rest in code-point order."""
    vs = set(values)
    head = [v for v in preferred if v in vs]
    tail = sorted(v for v in vs if v not in set(preferred))
    return head + tail


def _cohort(student_info: DataFrame, module: str, presentation: str) -> DataFrame:
    return student_info.where(
        (F.col("code_module") == F.lit(module)) & (F.col("code_presentation") == F.lit(presentation))
    )


def _checked_sites(vle: DataFrame) -> DataFrame:
    sites = vle.select("id_site", "activity_type")
    require_unique(sites, ["id_site"], "vle")
    return sites


def _early_clicks(student_vle: DataFrame, cutoff: int = EARLY_CUTOFF_DAY) -> DataFrame:
    return student_vle.where(F.col("date") <= F.lit(cutoff))


def _daily_typed_clicks(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Clicks per (student, day, activity type), unknown sites under a null type.

    The catalogue join is a broadcast hash join when the catalogue is provably
    small, so the raw click rows are never shuffled before the map-side
    partial aggregation collapses them.
    """
    typed = lookup(clicks.select("id_student", "id_site", "date", "sum_click"), sites, "id_site")
    return typed.groupBy("id_student", "date", "activity_type").agg(
        F.sum("sum_click").alias("clicks")
    )


def _click_features(daily: DataFrame, types: list[str], name: str, keys: Sequence[str] = ("id_student",)) -> DataFrame:
    aggs = [
        F.sum("clicks").alias("total_clicks_4w"),
        F.count_distinct("date").alias("active_days_4w"),
    ] + [
        F.sum(F.when(F.col("activity_type") == F.lit(t), F.col("clicks"))).alias(name.format(t))
        for t in types
    ]
    return daily.groupBy(*keys).agg(*aggs).withColumn(
        "click_density_4w", click_density("total_clicks_4w", "active_days_4w")
    )


def _score_features(
    student_assessment: DataFrame, cutoff: int = EARLY_CUTOFF_DAY, keys: Sequence[str] = ("id_student",)
) -> DataFrame:
    subs = student_assessment.where(F.col("date_submitted") <= F.lit(cutoff))
    return subs.groupBy(*keys).agg(
        F.avg("score").alias("avg_score_4w"),
        F.stddev_samp("score").alias("score_std_4w"),
        F.count("score").alias("quiz_count_4w"),
    )


def _observed_types(daily: DataFrame) -> list[str]:
    """Distinct non-null activity types; bounded by the site catalogue's type list."""
    rows = daily.where(F.col("activity_type").isNotNull()).select("activity_type").distinct()
    return [r[0] for r in rows.collect()]


BEHAVIOUR_BASE_COLUMNS = [
    "total_clicks_4w", "active_days_4w", "click_density_4w", "avg_score_4w", "score_std_4w",
    "quiz_count_4w", "date_registration", "registration_days",
]


def _behaviour_for_students(
    students: DataFrame,
    student_registration: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
    student_assessment: DataFrame,
    key_cols: list[str],
    cutoff: int,
    drop_types: Sequence[str],
    with_row_id: bool = False,
) -> DataFrame:
    """Behaviour features for ``students`` (key_cols + id_student + label).

    With ``with_row_id`` a stable ``row_id`` column identifies each output
    row by its student and registration row (module, presentation).
    """
    sites = _checked_sites(vle)
    ids = broadcast_if_small(students.select("id_student").distinct())
    clicks = _early_clicks(student_vle, cutoff).join(ids, "id_student", "left_semi")
    daily = _daily_typed_clicks(clicks, sites).persist(StorageLevel.MEMORY_AND_DISK)
    types = [t for t in ordered(_observed_types(daily), ACTIVITY_TYPE_ORDER) if t not in drop_types]
    type_cols = [f"resource_clicks_{t}_4w" for t in types]
    click_feats = _click_features(daily, types, "resource_clicks_{}_4w")
    score_feats = _score_features(student_assessment.join(ids, "id_student", "left_semi"), cutoff)
    reg = student_registration.join(ids, "id_student", "left_semi").select(
        "id_student",
        "date_registration",
        registration_days().alias("registration_days"),
        F.col("code_module").alias("_reg_module"),
        F.col("code_presentation").alias("_reg_presentation"),
    )
    joined = (
        students.join(reg, "id_student", "left")
        .join(click_feats, "id_student", "left")
        .join(score_feats, "id_student", "left")
    )
    long_cols = ["total_clicks_4w", "active_days_4w", "quiz_count_4w", *type_cols]
    row_id = [
        F.xxhash64(*[F.col(c) for c in key_cols], "id_student", "_reg_module", "_reg_presentation").alias(
            "row_id"
        )
    ] if with_row_id else []
    out = joined.select(
        *row_id,
        *key_cols,
        "id_student",
        *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in long_cols[:2]],
        F.coalesce(F.col("click_density_4w"), F.lit(0.0)).alias("click_density_4w"),
        F.coalesce(F.col("avg_score_4w"), F.lit(0.0)).alias("avg_score_4w"),
        F.coalesce(F.col("score_std_4w"), F.lit(0.0)).alias("score_std_4w"),
        F.coalesce(F.col("quiz_count_4w").cast("long"), F.lit(0).cast("long")).alias("quiz_count_4w"),
        F.coalesce(F.col("date_registration"), F.lit(0)).cast("int").alias("date_registration"),
        F.coalesce(F.col("registration_days"), F.lit(0)).cast("int").alias("registration_days"),
        *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in type_cols],
        F.col("label").cast("int").alias("label"),
    )
    return out


def behaviour_features(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
    student_assessment: DataFrame,
    module: str = "FFF",
    presentation: str = "2013J",
    cutoff: int = EARLY_CUTOFF_DAY,
    drop_types: Sequence[str] = LOW_IMPORTANCE_TYPES,
    with_row_id: bool = False,
) -> DataFrame:
    """First-four-week behaviour features and fail label of one presentation's students.

    One row per registration row of a cohort student (from any course), or a
    single row when the student has none.  Every missing value becomes 0.
    Activity-type columns appear only for types observed in the cohort's
    early clicks, minus ``drop_types``.
    """
    cohort = _cohort(student_info, module, presentation).select(
        "id_student", label_fail().alias("label")
    )
    return _behaviour_for_students(
        cohort, student_registration, student_vle, vle, student_assessment, [], cutoff, drop_types,
        with_row_id,
    )


def behaviour_features_all_courses(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
    student_assessment: DataFrame,
    cutoff: int = EARLY_CUTOFF_DAY,
    drop_types: Sequence[str] = LOW_IMPORTANCE_TYPES,
) -> DataFrame:
    """Behaviour features of every presentation at once, prefixed by its two cohort columns.

    A student's features do not depend on the cohort (they count every
    course), so they are computed once per student and joined to each of the
    student's enrolments; the result equals the union of per-presentation
    tables with activity columns filled with 0 where a cohort has none.
    """
    cohorts = student_info.select(
        "code_module", "code_presentation", "id_student", label_fail().alias("label")
    )
    return _behaviour_for_students(
        cohorts,
        student_registration,
        student_vle,
        vle,
        student_assessment,
        ["code_module", "code_presentation"],
        cutoff,
        drop_types,
    )


def enrolled_people(
    student_info: DataFrame, student_registration: DataFrame, module: str, presentation: str
) -> DataFrame:
    """Withdrawal flag, demographics and label of a presentation's students, from either table."""
    registered = _cohort(student_registration, module, presentation).select(
        "id_student", has_withdrawn().alias("has_withdrawn")
    )
    described = _cohort(student_info, module, presentation).select(
        "id_student",
        *DEMOGRAPHIC_COLUMNS[:5],
        "num_of_prev_attempts",
        "studied_credits",
        "disability",
        label_at_risk().alias("label"),
    )
    return registered.join(described, "id_student", "full")


def filled_people_columns() -> list[Column]:
    """The columns of ``enrolled_people`` with 0 or 'missing' in place of nulls."""
    return [
        F.coalesce(F.col("has_withdrawn"), F.lit(0)).cast("int").alias("has_withdrawn"),
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in DEMOGRAPHIC_COLUMNS[:5]],
        F.coalesce(F.col("num_of_prev_attempts"), F.lit(0)).cast("int").alias("num_of_prev_attempts"),
        F.coalesce(F.col("studied_credits"), F.lit(0)).cast("int").alias("studied_credits"),
        F.coalesce(F.col("disability"), F.lit("missing")).alias("disability"),
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
    ]


def profile_features(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    module: str = "FFF",
    presentation: str = "2013J",
    cutoff: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Per-student profile of one presentation, restricted to that presentation's rows.

    Early clicks by activity type (bare type names), mean score and attempt
    count per assessment type for assessments due by ``cutoff`` (whenever
    submitted), the withdrawal flag, demographics and the fail-or-withdrawn
    label.  One row per student found in any of the four parts; numeric gaps
    become 0 and categorical gaps 'missing'.
    """
    sites = _checked_sites(vle)
    clicks = _early_clicks(_cohort(student_vle, module, presentation), cutoff)
    typed = lookup(clicks.select("id_student", "id_site", "sum_click"), sites, "id_site")
    per_type = (
        typed.where(F.col("activity_type").isNotNull())
        .groupBy("id_student", "activity_type")
        .agg(F.sum("sum_click").alias("clicks"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    types = ordered(_observed_types(per_type), ACTIVITY_TYPE_ORDER)
    click_part = per_type.groupBy("id_student").agg(
        *[F.sum(F.when(F.col("activity_type") == F.lit(t), F.col("clicks"))).alias(t) for t in types]
    )

    due = _cohort(assessments, module, presentation).where(F.col("date") <= F.lit(cutoff))
    subs = student_assessment.join(
        broadcast_if_small(due.select("id_assessment", "assessment_type")), "id_assessment", "inner"
    )
    per_assessment_type = subs.groupBy("id_student", "assessment_type").agg(
        F.avg("score").alias("score_mean"), F.count(F.lit(1)).alias("attempts")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    atypes = ordered(
        [r[0] for r in per_assessment_type.select("assessment_type").distinct().collect()],
        ASSESSMENT_TYPE_ORDER,
    )
    score_part = per_assessment_type.groupBy("id_student").agg(
        *[
            F.max(F.when(F.col("assessment_type") == F.lit(t), F.col("score_mean"))).alias(
                f"score_mean_{t}"
            )
            for t in atypes
        ],
        *[
            F.max(F.when(F.col("assessment_type") == F.lit(t), F.col("attempts"))).alias(
                f"attempts_{t}"
            )
            for t in atypes
        ],
    )
    people = enrolled_people(student_info, student_registration, module, presentation)
    joined = click_part.join(score_part, "id_student", "full").join(people, "id_student", "full")
    score_cols = [f"score_mean_{t}" for t in atypes]
    attempt_cols = [f"attempts_{t}" for t in atypes]
    return joined.select(
        "id_student",
        *[F.coalesce(F.col(t), F.lit(0).cast("long")).alias(t) for t in types],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in score_cols],
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in attempt_cols],
        *filled_people_columns(),
    )


PROFILE_CATEGORICALS = list(DEMOGRAPHIC_COLUMNS)

INTERACTION_COLUMNS = [
    "code_presentation", "id_student", *DEMOGRAPHIC_COLUMNS[:5], "num_of_prev_attempts",
    "studied_credits", "disability", "score", "sum_click", "label",
]
INTERACTION_NUMERIC = ["num_of_prev_attempts", "studied_credits", "score", "sum_click"]


def _module_clicks(clicks: DataFrame, module: str | None) -> DataFrame:
    """Restrict clicks to a module at the scan (the join would imply it, stated here explicitly)."""
    return clicks if module is None else clicks.where(F.col("code_module") == F.lit(module))


def _module_enrolments(student_info: DataFrame, module: str) -> DataFrame:
    return student_info.where(F.col("code_module") == F.lit(module))


def interaction_rows_for(
    enrolments: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    cutoff: int = EARLY_CUTOFF_DAY,
    module: str | None = None,
) -> DataFrame:
    """The fan-out enrolment x submission x early click for the given enrolments.

    Submissions pair on the student alone (any course, any date); clicks pair
    on the full enrolment key and must fall on or before ``cutoff``.  The
    output is a multiset: identical rows are all kept.  The fan-out join is an
    inner equi-join, so adaptive execution can split a hot enrolment's click
    partition across tasks.
    """
    subs = student_assessment.select("id_student", "score")
    with_subs = enrolments.join(subs, "id_student", "left")
    clicks = _module_clicks(_early_clicks(student_vle, cutoff), module).select(*ENROLMENT_KEY, "sum_click")
    fan = with_subs.join(clicks, ENROLMENT_KEY, "inner")
    return fan.select(
        "code_presentation",
        "id_student",
        *[F.coalesce(F.col(c), F.lit("0")).alias(c) for c in DEMOGRAPHIC_COLUMNS[:5]],
        F.coalesce(F.col("num_of_prev_attempts"), F.lit(0)).cast("int").alias("num_of_prev_attempts"),
        F.coalesce(F.col("studied_credits"), F.lit(0)).cast("int").alias("studied_credits"),
        F.coalesce(F.col("disability"), F.lit("0")).alias("disability"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        F.col("sum_click").cast("int").alias("sum_click"),
        label_fail().alias("label"),
    )


def interaction_rows(
    student_info: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    module: str = "AAA",
    cutoff: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Row-level fan-out of one module's enrolments (all presentations)."""
    return interaction_rows_for(
        _module_enrolments(student_info, module), student_assessment, student_vle, cutoff, module
    )


def interaction_points_for(
    enrolments: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    columns: Sequence[str],
    cutoff: int = EARLY_CUTOFF_DAY,
    module: str | None = None,
) -> DataFrame:
    """The interaction multiset collapsed to distinct ``columns`` values with multiplicity ``m``.

    Equal to ``interaction_rows_for(...).groupBy(columns).count()`` but never
    materialises the fan-out: submissions are counted per (student, score),
    clicks per (enrolment, sum_click), and only those small tables are joined,
    with m = submissions x clicks.  ``columns`` may use any interaction column.
    """
    subs = (
        student_assessment.groupBy("id_student", "score").agg(F.count(F.lit(1)).alias("_ms"))
    )
    with_subs = enrolments.join(subs, "id_student", "left").withColumn(
        "_ms", F.coalesce(F.col("_ms"), F.lit(1).cast("long"))
    )
    clicks = (
        _module_clicks(_early_clicks(student_vle, cutoff), module)
        .groupBy(*ENROLMENT_KEY, "sum_click")
        .agg(F.count(F.lit(1)).alias("_mc"))
    )
    fan = with_subs.join(clicks, ENROLMENT_KEY, "inner")
    shaped = fan.select(
        "code_presentation",
        "id_student",
        *[F.coalesce(F.col(c), F.lit("0")).alias(c) for c in DEMOGRAPHIC_COLUMNS[:5]],
        F.coalesce(F.col("num_of_prev_attempts"), F.lit(0)).cast("int").alias("num_of_prev_attempts"),
        F.coalesce(F.col("studied_credits"), F.lit(0)).cast("int").alias("studied_credits"),
        F.coalesce(F.col("disability"), F.lit("0")).alias("disability"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        F.col("sum_click").cast("int").alias("sum_click"),
        label_fail().alias("label"),
        (F.col("_ms") * F.col("_mc")).alias("_m"),
    )
    return shaped.groupBy(*columns).agg(F.sum("_m").alias("m"))


def interaction_points(
    student_info: DataFrame,
    student_assessment: DataFrame,
    student_vle: DataFrame,
    columns: Sequence[str],
    module: str = "AAA",
    cutoff: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Distinct interaction rows of a module with multiplicities (see ``interaction_points_for``)."""
    return interaction_points_for(
        _module_enrolments(student_info, module), student_assessment, student_vle, columns, cutoff, module
    )


def _known_by(rows: DataFrame, day: str, cutoffs: Sequence[int]) -> DataFrame:
    """Each row once for every cutoff day that its ``day`` doesn't pass."""
    later = F.filter(F.array(*[F.lit(int(c)) for c in cutoffs]), lambda c: c >= F.col(day))
    return rows.withColumn("cutoff_day", F.explode(later))


def behaviour_features_by_cutoff(
    student_info: DataFrame,
    student_registration: DataFrame,
    student_vle: DataFrame,
    vle: DataFrame,
    student_assessment: DataFrame,
    cutoffs: Sequence[int] = (7, 14, 21, 28),
    module: str = "FFF",
    presentation: str = "2013J",
    drop_types: Sequence[str] = LOW_IMPORTANCE_TYPES,
    with_row_id: bool = False,
    known_dates_only: bool = False,
) -> DataFrame:
    """The behaviour table at several cutoff days, stacked with a ``cutoff_day`` column.

    Shows how early the fail signal appears.  Activity columns are the union
    over cutoffs, 0 where a cutoff has none.  With ``known_dates_only`` the dates
    of ``student_registration`` that lie after a cutoff count as unknown there.

    The click log is read once: it is summed by student, day and activity type,
    and only these sums are counted towards each cutoff.
    """
    students = _cohort(student_info, module, presentation).select("id_student", label_fail().alias("label"))
    ids = broadcast_if_small(students.select("id_student").distinct())
    clicks = _early_clicks(student_vle, max(cutoffs)).join(ids, "id_student", "left_semi")
    daily = store(_daily_typed_clicks(clicks, _checked_sites(vle)), "daily-clicks")
    types = [t for t in ordered(_observed_types(daily), ACTIVITY_TYPE_ORDER) if t not in drop_types]
    keys = ["id_student", "cutoff_day"]
    submitted = _known_by(student_assessment.join(ids, "id_student", "left_semi"), "date_submitted", cutoffs)
    known = lambda day: F.when(F.col(day) <= F.col("cutoff_day"), F.col(day)) if known_dates_only else F.col(day)
    every = F.explode(F.array(*[F.lit(int(c)) for c in cutoffs])).alias("cutoff_day")
    registered = (
        student_registration.join(ids, "id_student", "left_semi").select("*", every)
        .withColumns({day: known(day) for day in ("date_registration", "date_unregistration")})
        .select(*keys, "date_registration", registration_days().alias("registration_days"), "code_module", "code_presentation")
    )
    joined = (
        students.select("*", every).join(registered, keys, "left")
        .join(_click_features(_known_by(daily, "date", cutoffs), types, "resource_clicks_{}_4w", keys), keys, "left")
        .join(_score_features(submitted, max(cutoffs), keys), keys, "left")
    )
    whole = lambda c, kind="long": F.coalesce(F.col(c).cast(kind), F.lit(0).cast(kind)).alias(c)
    row_id = F.xxhash64("id_student", "code_module", "code_presentation").alias("row_id")
    return joined.select(
        *([row_id] if with_row_id else []), "cutoff_day", "id_student", whole("total_clicks_4w"), whole("active_days_4w"),
        *[whole(c, "double") for c in ("click_density_4w", "avg_score_4w", "score_std_4w")], whole("quiz_count_4w"),
        whole("date_registration", "int"), whole("registration_days", "int"),
        *[whole(f"resource_clicks_{t}_4w") for t in types], F.col("label").cast("int").alias("label"),
    )
