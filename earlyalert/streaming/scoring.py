"""Streaming rescoring of early-warning risk as clicks and submissions arrive.

Both logs are read as streams.  Their rows become events of one stream, and
Spark's state store keeps the running totals of every student: clicks by
activity type, and mean score and attempts by assessment type.  A micro-batch
gives the totals of the students it touched (and only theirs), which are
joined to the students' registration and demographics and scored with the
fitted pipeline, so no earlier row is read again.

Scores go to one folder per batch, overwritten when the batch is replayed
after a failure; the checkpoint records which files are done.  Students
without any event have their first score in the folder of batch -1.  The
current score of a student is that of the latest batch (``current_scores``).

The state holds one row per student.  For very many students, let it spill to
disk with Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earlyalert.functions.columns import EARLY_CUTOFF_DAY, argmax_binary
from earlyalert.operators.joins import broadcast_if_small, lookup, require_unique
from earlyalert.operators.models import probability_of_one
from earlyalert.plans import features as feat
from earlyalert.session import store
from earlyalert.sources.tables import CourseTables
from earlyalert.streaming.clicks import read_keyed, table_stream

SCORE_MEAN, ATTEMPTS = "score_mean_", "attempts_"
PERSON_NUMERIC = ("has_withdrawn", "num_of_prev_attempts", "studied_credits")
FIRST_BATCH = -1


def _events(clicks: DataFrame, submissions: DataFrame, t: CourseTables, module: str, presentation: str, cutoff: int) -> DataFrame:
    """Clicks and submissions that count, as rows of one shape."""
    here = (F.col("code_module") == F.lit(module)) & (F.col("code_presentation") == F.lit(presentation))
    sites = t.vle.select("id_site", "activity_type")
    require_unique(sites, ["id_site"], "vle")
    early = clicks.where(here & (F.col("date") <= F.lit(cutoff))).select("id_student", "id_site", "sum_click")
    due = t.assessments.where(here & (F.col("date") <= F.lit(cutoff))).select("id_assessment", "assessment_type")
    handed_in = submissions.select("id_student", "id_assessment", "score").join(broadcast_if_small(due), "id_assessment")
    return (
        lookup(early, sites, "id_site")
        .select("id_student", F.lit(False).alias("submitted"), F.col("activity_type").alias("kind"), "sum_click",
                F.lit(None).cast("double").alias("score"))
        .unionByName(
            handed_in.select("id_student", F.lit(True).alias("submitted"), F.col("assessment_type").alias("kind"),
                             F.lit(None).cast("int").alias("sum_click"), "score")
        )
    )


def _running_totals(events: DataFrame, numeric: list[str]) -> DataFrame:
    """Per student, the totals behind the model's numeric columns."""

    def total(column: str):
        if column.startswith(SCORE_MEAN):
            return F.avg(F.when(F.col("submitted") & (F.col("kind") == column.removeprefix(SCORE_MEAN)), F.col("score")))
        if column.startswith(ATTEMPTS):
            return F.count(F.when(F.col("submitted") & (F.col("kind") == column.removeprefix(ATTEMPTS)), 1))
        return F.sum(F.when(~F.col("submitted") & (F.col("kind") == column), F.col("sum_click")))

    return events.groupBy("id_student").agg(
        F.sum("sum_click").alias("early_clicks"),
        F.count(F.when(F.col("submitted"), 1)).alias("early_submissions"),
        F.max(F.col("submitted") | F.col("kind").isNotNull()).alias("profiled"),
        *[total(c).alias(c) for c in numeric if c not in PERSON_NUMERIC],
    )


def risk_scoring_stream(
    spark: SparkSession,
    t: CourseTables,
    clicks: str,
    submissions: str,
    checkpoint: str,
    output: str,
    model,
    numeric: list[str],
    categorical: list[str],
    module: str = "FFF",
    presentation: str = "2014J",
    cutoff: int = EARLY_CUTOFF_DAY,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the rescoring stream over two folders of files; returns the running query.

    ``t`` gives the other tables, which are read when the stream starts.
    """
    counted = [c for c in numeric if c not in PERSON_NUMERIC]
    people = store(
        feat.enrolled_people(t.student_info, t.student_registration, module, presentation).withColumn("enrolled", F.lit(True)),
        "risk-scoring-people",
    )

    def write_scores(totals: DataFrame, batch_id: int) -> None:
        filled = totals.select(
            "id_student",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("early_clicks", "early_submissions")],
            *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in counted],
            *feat.filled_people_columns(),
        )
        probability_of_one(model.transform(filled)).select(
            "id_student", "early_clicks", "early_submissions", "p", argmax_binary("p").alias("prediction")
        ).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    def rescore(batch: DataFrame, batch_id: int) -> None:
        write_scores(batch.join(people, "id_student", "left").where("profiled or enrolled"), batch_id)

    nothing = {c: F.lit(None).cast("double") for c in ("early_clicks", "early_submissions", *counted)}
    write_scores(people.withColumns(nothing), FIRST_BATCH)
    events = _events(
        table_stream(spark, clicks, "student_vle", max_files_per_trigger),
        table_stream(spark, submissions, "student_assessment", max_files_per_trigger),
        t, module, presentation, cutoff,
    )
    writer = _running_totals(events, numeric).writeStream.outputMode("update").foreachBatch(rescore).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_scores(spark: SparkSession, output: str) -> DataFrame:
    """Latest score per student: (id_student, early_clicks, early_submissions, p, prediction)."""
    return read_keyed(spark, output, ["id_student"])
