"""Engagement, enrolment and outcome tables over the raw extracts.

These are the building blocks of the feature tables exposed on their own:
cohort membership, early click rows and totals, clicks per activity type,
early score statistics, assessment results by type, registration features,
outcome labels, per-presentation summaries and approximate distributions.
All are single-pass aggregations with map-side combine, so a hot key (one
site or one presentation holding a large share of clicks) is reduced inside
each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlyalert.functions.columns import (
    EARLY_CUTOFF_DAY,
    click_density,
    has_withdrawn,
    label_at_risk,
    label_fail,
    registration_days,
)
from earlyalert.operators.joins import broadcast_if_small, lookup, require_unique, semi_join
from earlyalert.plans.features import ENROLMENT_KEY, _cohort, _early_clicks

PRESENTATION = ["code_module", "code_presentation"]


def cohort_students(student_info: DataFrame, module: str = "FFF", presentation: str = "2013J") -> DataFrame:
    """Distinct students of a presentation with their number of enrolments elsewhere."""
    ids = _cohort(student_info, module, presentation).select("id_student").distinct()
    elsewhere = (
        student_info.where(
            ~((F.col("code_module") == F.lit(module)) & (F.col("code_presentation") == F.lit(presentation)))
        )
        .join(ids, "id_student", "left_semi")
        .groupBy("id_student")
        .agg(F.count(F.lit(1)).alias("other_enrolments"))
    )
    return ids.join(elsewhere, "id_student", "left").select(
        "id_student", F.coalesce("other_enrolments", F.lit(0).cast("long")).alias("other_enrolments")
    )


def early_click_activity(
    student_vle: DataFrame,
    vle: DataFrame,
    module: str = "FFF",
    presentation: str = "2013J",
    cutoff: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Early click rows of a presentation with their site's activity type (null if unknown)."""
    sites = vle.select("id_site", "activity_type")
    require_unique(sites, ["id_site"], "vle")
    clicks = _early_clicks(_cohort(student_vle, module, presentation), cutoff)
    return lookup(clicks.select("id_student", "id_site", "date", "sum_click"), sites, "id_site").select(
        "id_student", "id_site", "date", "sum_click", "activity_type"
    )


def early_engagement(student_vle: DataFrame, cutoff: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Click total, exact active days and click density per enrolment over the first weeks."""
    return (
        _early_clicks(student_vle, cutoff)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.sum("sum_click").alias("total_clicks_4w"),
            F.count_distinct("date").alias("active_days_4w"),
        )
        .withColumn("click_density_4w", click_density("total_clicks_4w", "active_days_4w"))
    )


def activity_click_pivot(
    student_vle: DataFrame,
    vle: DataFrame,
    module: str = "FFF",
    presentation: str = "2013J",
    cutoff: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Long-form student x activity-type click totals, zero cells included.

    Clicks on sites missing from the catalogue are left out.  The zero cells
    are produced by exploding the (bounded) list of observed types per
    student row instead of a cross join.
    """
    sites = vle.select("id_site", "activity_type")
    require_unique(sites, ["id_site"], "vle")
    clicks = _early_clicks(_cohort(student_vle, module, presentation), cutoff)
    typed = clicks.select("id_student", "id_site", "sum_click").join(
        broadcast_if_small(sites), "id_site", "inner"
    )
    per = typed.groupBy("id_student", "activity_type").agg(F.sum("sum_click").alias("clicks"))
    types = sorted(r[0] for r in per.select("activity_type").distinct().collect())
    wide = per.groupBy("id_student").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_type", "clicks"))).alias("m")
    )
    return wide.select(
        "id_student", F.explode(F.array(*[F.lit(t) for t in types])).alias("activity_type"), "m"
    ).select(
        "id_student",
        "activity_type",
        F.coalesce(F.element_at(F.col("m"), F.col("activity_type")), F.lit(0).cast("long")).alias("clicks"),
    )


def early_score_stats(
    student_info: DataFrame,
    student_assessment: DataFrame,
    module: str = "FFF",
    presentation: str = "2013J",
    cutoff: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Mean, sample deviation and count of early scores per cohort student, over all courses."""
    ids = _cohort(student_info, module, presentation).select("id_student").distinct()
    subs = semi_join(student_assessment.where(F.col("date_submitted") <= F.lit(cutoff)), ids, "id_student")
    stats = subs.groupBy("id_student").agg(
        F.avg("score").alias("avg_score_4w"),
        F.stddev_samp("score").alias("score_std_4w"),
        F.count("score").alias("quiz_count_4w"),
    )
    return ids.join(stats, "id_student", "left").select(
        "id_student",
        F.coalesce("avg_score_4w", F.lit(0.0)).alias("avg_score_4w"),
        F.coalesce("score_std_4w", F.lit(0.0)).alias("score_std_4w"),
        F.coalesce("quiz_count_4w", F.lit(0).cast("long")).alias("quiz_count_4w"),
    )


def assessment_type_scores(
    student_assessment: DataFrame,
    assessments: DataFrame,
    module: str = "FFF",
    presentation: str = "2013J",
    cutoff: int = EARLY_CUTOFF_DAY,
) -> DataFrame:
    """Mean score and attempts per student and assessment type, for assessments due by the cutoff."""
    due = _cohort(assessments, module, presentation).where(F.col("date") <= F.lit(cutoff))
    subs = student_assessment.join(
        broadcast_if_small(due.select("id_assessment", "assessment_type")), "id_assessment", "inner"
    )
    return subs.groupBy("id_student", "assessment_type").agg(
        F.avg("score").alias("score_mean"), F.count(F.lit(1)).alias("attempts")
    )


def registration_features(student_registration: DataFrame) -> DataFrame:
    """Enrolment length and withdrawal flag for every registration row."""
    return student_registration.select(
        *ENROLMENT_KEY,
        "date_registration",
        registration_days().alias("registration_days"),
        has_withdrawn().alias("has_withdrawn"),
    )


def outcome_labels(student_info: DataFrame) -> DataFrame:
    """Fail-only and fail-or-withdrawn labels for every enrolment."""
    return student_info.select(
        *ENROLMENT_KEY, label_fail().alias("label_fail"), label_at_risk().alias("label_at_risk")
    )


def cohort_outcome_summary(
    student_info: DataFrame, student_vle: DataFrame, cutoff: int = EARLY_CUTOFF_DAY
) -> DataFrame:
    """Enrolments, share and mean early clicks per presentation and final result."""
    clicks = (
        _early_clicks(student_vle, cutoff)
        .groupBy(*ENROLMENT_KEY)
        .agg(F.sum("sum_click").alias("clicks"))
    )
    enrol = student_info.select(*ENROLMENT_KEY, "final_result").join(clicks, ENROLMENT_KEY, "left")
    per = enrol.groupBy(*PRESENTATION, "final_result").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.avg(F.coalesce(F.col("clicks"), F.lit(0)).cast("double")).alias("mean_clicks_4w"),
    )
    w = Window.partitionBy(*PRESENTATION)
    return per.select(
        *PRESENTATION,
        "final_result",
        "enrolments",
        (F.col("enrolments") / F.sum("enrolments").over(w)).alias("share"),
        "mean_clicks_4w",
    )


def top_sites(
    student_vle: DataFrame, vle: DataFrame, k: int = 10, cutoff: int = EARLY_CUTOFF_DAY
) -> DataFrame:
    """The ``k`` most-clicked sites of each presentation in the first weeks.

    Sites are aggregated first (one row per presentation and site), so the
    ranking window only sees the per-site table.
    """
    per_site = (
        _early_clicks(student_vle, cutoff)
        .groupBy(*PRESENTATION, "id_site")
        .agg(F.sum("sum_click").alias("clicks"), F.count_distinct("id_student").alias("students"))
    )
    w = Window.partitionBy(*PRESENTATION).orderBy(F.desc("clicks"), F.asc("id_site"))
    ranked = per_site.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    sites = vle.select("id_site", "activity_type")
    require_unique(sites, ["id_site"], "vle")
    return lookup(ranked, sites, "id_site").select(
        *PRESENTATION, F.col("rank").cast("int").alias("rank"), "id_site", "activity_type", "clicks", "students"
    )


def enrolment_table(student_info: DataFrame, student_registration: DataFrame) -> DataFrame:
    """One keyed row per enrolment with registration dates, withdrawal flag and length.

    Several registration rows for one key resolve to the smallest
    registration day (nulls last), then the smallest unregistration day
    (nulls last), through a per-key minimum that combines map-side.
    """
    reg = student_registration.groupBy(*ENROLMENT_KEY).agg(
        F.min(
            F.struct(
                F.col("date_registration").isNull().alias("rn"),
                F.col("date_registration").alias("r"),
                F.col("date_unregistration").isNull().alias("un"),
                F.col("date_unregistration").alias("u"),
            )
        ).alias("best")
    ).select(
        *ENROLMENT_KEY,
        F.col("best.r").alias("date_registration"),
        F.col("best.u").alias("date_unregistration"),
    )
    info = student_info.dropDuplicates(ENROLMENT_KEY)
    return info.join(reg, ENROLMENT_KEY, "left").select(
        *info.columns,
        "date_registration",
        "date_unregistration",
        has_withdrawn().alias("has_withdrawn"),
        registration_days().alias("registration_days"),
    )


def approx_click_quantiles(
    student_vle: DataFrame, accuracy: int = 10_000, cutoff: int = EARLY_CUTOFF_DAY
) -> DataFrame:
    """Approximate quartiles and 90th percentile of early clicks per enrolment, per presentation.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error
    at most 1/accuracy of the group size.
    """
    per = early_engagement(student_vle, cutoff)
    q = F.percentile_approx("total_clicks_4w", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        per.groupBy(*PRESENTATION)
        .agg(F.count(F.lit(1)).alias("enrolments"), q.alias("q"))
        .select(
            *PRESENTATION,
            "enrolments",
            *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])],
        )
    )


def approx_distinct_students(student_vle: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Click rows and approximate distinct students per presentation and course week.

    HyperLogLog++ with relative standard deviation ``rsd``; week is
    floor(date / 7), so negative days give negative weeks.
    """
    return (
        student_vle.withColumn("week", F.floor(F.col("date") / 7).cast("int"))
        .groupBy(*PRESENTATION, "week")
        .agg(
            F.count(F.lit(1)).alias("click_rows"),
            F.approx_count_distinct("id_student", rsd).alias("students_approx"),
        )
    )


def weekly_engagement(student_vle: DataFrame, cutoff: int = EARLY_CUTOFF_DAY) -> DataFrame:
    """Clicks, click rows and active days per enrolment and course week up to the cutoff day.

    week = floor(date / 7), so days before the start fall into negative weeks.
    """
    return (
        _early_clicks(student_vle, cutoff)
        .withColumn("week", F.floor(F.col("date") / 7).cast("int"))
        .groupBy(*ENROLMENT_KEY, "week")
        .agg(
            F.sum("sum_click").alias("clicks"),
            F.count(F.lit(1)).alias("click_rows"),
            F.count_distinct("date").alias("active_days"),
        )
    )


def site_type_share_by_outcome(
    student_vle: DataFrame, vle: DataFrame, student_info: DataFrame, cutoff: int = EARLY_CUTOFF_DAY
) -> DataFrame:
    """Share of early clicks per activity type for each final result of a presentation.

    Clicks of unknown enrolments are left out.  Clicks on sites missing from
    the catalogue count in the divisor only.  The click log is summed per
    enrolment and site before any join, and per site before the shares.
    """
    sites = vle.select("id_site", "activity_type")
    require_unique(sites, ["id_site"], "vle")
    per_student = _early_clicks(student_vle, cutoff).groupBy(*ENROLMENT_KEY, "id_site").agg(
        F.sum("sum_click").alias("clicks")
    )
    results = student_info.select(*ENROLMENT_KEY, "final_result")
    outcome = [*PRESENTATION, "final_result"]
    per_site = lookup(per_student, results, ENROLMENT_KEY, "inner").groupBy(*outcome, "id_site").agg(
        F.sum("clicks").alias("clicks")
    )
    listed = sites.withColumn("listed", F.lit(True))
    per_type = lookup(per_site, listed, "id_site").groupBy(*outcome, "activity_type", "listed").agg(
        F.sum("clicks").alias("clicks")
    )
    total = F.sum("clicks").over(Window.partitionBy(*outcome))
    return (
        per_type.withColumn("share", F.when(total != 0, F.col("clicks") / total))
        .where("listed")
        .select(*outcome, "activity_type", "clicks", "share")
    )


def withdrawal_timeline(courses: DataFrame, student_registration: DataFrame) -> DataFrame:
    """Enrolled, leaving and remaining students per presentation and course week.

    Week w covers days 7w to 7w + 6.  Who left before day 0 is not enrolled in
    week 0 but counts in the divisor of ``retained_share``.  Registrations are
    counted per leaving week first, so the running sums see a few dozen rows a
    presentation.
    """
    last_week = F.floor((F.col("module_presentation_length") - 1) / 7).cast("int")
    weeks = courses.where("module_presentation_length >= 1").select(
        *PRESENTATION, F.explode(F.sequence(F.lit(0), last_week)).alias("week")
    )
    week_left = F.greatest(F.floor(F.col("date_unregistration") / 7).cast("int"), F.lit(-1))
    leaving = student_registration.groupBy(
        *PRESENTATION, F.when(F.col("date_unregistration").isNotNull(), week_left).alias("week")
    ).agg(F.count(F.lit(1)).alias("left_in_week"))
    totals = leaving.groupBy(*PRESENTATION).agg(
        F.sum("left_in_week").alias("all"),
        F.sum(F.when(F.col("week") == -1, F.col("left_in_week")).otherwise(0)).alias("left_before"),
    )
    none = F.lit(0).cast("long")
    rows = weeks.join(leaving, [*PRESENTATION, "week"], "left").join(totals, PRESENTATION, "left").select(
        *PRESENTATION, "week", *[F.coalesce(c, none).alias(c) for c in ("left_in_week", "all", "left_before")]
    )
    so_far = F.sum("left_in_week").over(Window.partitionBy(*PRESENTATION).orderBy("week"))
    remaining = F.col("all") - F.col("left_before") - so_far
    return rows.select(
        *PRESENTATION,
        "week",
        (remaining + F.col("left_in_week")).alias("enrolled"),
        "left_in_week",
        F.when(F.col("all") > 0, remaining / F.col("all")).alias("retained_share"),
    )
