"""Data checks on the raw extracts.

Each check is one or two aggregations that combine map-side, so they scale
with the click log and survive a presentation or site holding a large share
of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.operators.joins import broadcast_if_small
from earlyalert.plans.features import ENROLMENT_KEY

PRESENTATION = ["code_module", "code_presentation"]
CLICK_COLUMNS = ["code_module", "code_presentation", "id_student", "id_site", "date", "sum_click"]


def orphan_clicks(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Click rows whose site is missing from the catalogue, totalled per presentation."""
    known = vle.select("id_site").distinct().withColumn("_known", F.lit(True))
    flagged = student_vle.join(broadcast_if_small(known), "id_site", "left")
    orphan = F.col("_known").isNull()
    per = flagged.groupBy(*PRESENTATION).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_rows"),
        F.sum(F.when(orphan, F.col("sum_click"))).alias("orphan_clicks"),
        F.count_distinct(F.when(orphan, F.col("id_site"))).alias("orphan_sites"),
    )
    return per.where(F.col("orphan_rows") > 0).select(
        *PRESENTATION,
        "orphan_rows",
        F.col("orphan_clicks").cast("long").alias("orphan_clicks"),
        "orphan_sites",
        (F.col("orphan_rows") / F.col("_rows")).alias("share"),
    )


def repeated_click_rows(student_vle: DataFrame) -> DataFrame:
    """How many click rows exactly repeat another row, per presentation."""
    groups = student_vle.groupBy(*CLICK_COLUMNS).agg(F.count(F.lit(1)).alias("m"))
    return groups.groupBy(*PRESENTATION).agg(
        F.sum("m").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("m") - 1).alias("repeated_rows"),
        F.sum((F.col("m") - 1) * F.col("sum_click")).alias("repeated_clicks"),
    )


def enrolment_mismatch(student_info: DataFrame, student_registration: DataFrame) -> DataFrame:
    """Enrolment keys missing from one table, or whose outcome and withdrawal disagree."""
    info = student_info.groupBy(*ENROLMENT_KEY).agg(
        F.max((F.col("final_result") == "Withdrawn").cast("int")).alias("withdrawn"),
        F.max(F.coalesce((F.col("final_result") != "Withdrawn"), F.lit(True)).cast("int")).alias(
            "not_withdrawn"
        ),
    )
    reg = student_registration.groupBy(*ENROLMENT_KEY).agg(
        F.max(F.col("date_unregistration").isNotNull().cast("int")).alias("has_unreg"),
    )
    both = info.withColumn("_i", F.lit(1)).join(reg.withColumn("_r", F.lit(1)), ENROLMENT_KEY, "full")
    issues = F.array_compact(
        F.array(
            F.when(F.col("_r").isNull(), F.lit("no_registration")),
            F.when(F.col("_i").isNull(), F.lit("no_info")),
            F.when(
                (F.col("has_unreg") == 1) & (F.col("not_withdrawn") == 1),
                F.lit("unregistered_not_withdrawn"),
            ),
            F.when(
                (F.col("withdrawn") == 1) & (F.coalesce(F.col("has_unreg"), F.lit(0)) == 0),
                F.lit("withdrawn_no_date"),
            ),
        )
    )
    return both.select(*ENROLMENT_KEY, F.explode(issues).alias("issue"))


def submission_summary(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per assessment: submissions, late ones, banked ones, mean score and missing scores."""
    meta = assessments.select(
        "id_assessment", "code_module", "code_presentation", "assessment_type", F.col("date").alias("due")
    ).dropDuplicates(["id_assessment"])
    subs = student_assessment.join(
        broadcast_if_small(meta.select("id_assessment", "due")), "id_assessment", "inner"
    )
    per = subs.groupBy("id_assessment").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(F.col("date_submitted") > F.col("due"), 1)).alias("late"),
        F.count(F.when(F.col("is_banked") == 1, 1)).alias("banked"),
        F.avg("score").alias("mean_score"),
        F.count(F.when(F.col("score").isNull(), 1)).alias("null_scores"),
    )
    return meta.join(per, "id_assessment", "left").select(
        "id_assessment",
        "code_module",
        "code_presentation",
        "assessment_type",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ["submissions", "late", "banked"]],
        "mean_score",
        F.coalesce("null_scores", F.lit(0).cast("long")).alias("null_scores"),
    )
