"""Structured Streaming jobs over the click log.

Both jobs read click files as they land in a folder (declared schema, any
order, any batch size) and write their results through ``foreachBatch``
into a keyed table stored as one Parquet folder per micro-batch
(``batch_id=<n>``).  A batch folder is overwritten if the batch is replayed
after a failure, and the streaming checkpoint records which batches are
done, so a restart neither loses nor double counts rows.  Readers get the
keyed view with ``read_keyed``.

* ``early_activity_stream`` keeps per-enrolment state (click total, set of
  active days, first and last day) for rows on or before day 28 in the
  streaming state store, emitting updated enrolments each batch.
* ``daily_engagement_stream`` writes per-batch partial aggregates at the
  grain (presentation, day, student); the final table sums the partials and
  counts distinct students, so no unbounded per-group state is held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earlyalert.functions.columns import EARLY_CUTOFF_DAY
from earlyalert.plans.features import ENROLMENT_KEY
from earlyalert.session import file_system
from earlyalert.sources.tables import SCHEMAS

PRESENTATION_DAY = ["code_module", "code_presentation", "date"]


def table_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a course table from ``source``: a folder of Parquet files, or one file in a folder."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files, place = file_system(spark, source)
    if files.exists(place) and files.getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", place.getName())
        source = place.getParent().toString()
    return reader.parquet(source)


def click_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the click log."""
    return table_stream(spark, source, "student_vle", max_files_per_trigger)


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def early_activity_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    cutoff: int = EARLY_CUTOFF_DAY,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-enrolment early-activity aggregation; returns the running query."""
    clicks = click_stream(spark, source, max_files_per_trigger).where(F.col("date") <= F.lit(cutoff))
    state = clicks.groupBy(*ENROLMENT_KEY).agg(
        F.sum("sum_click").alias("total_clicks_4w"),
        F.collect_set("date").alias("_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
    out = state.select(
        *ENROLMENT_KEY,
        "total_clicks_4w",
        F.size("_days").cast("long").alias("active_days_4w"),
        "first_day",
        "last_day",
    )
    writer = out.writeStream.outputMode("update").foreachBatch(_batch_writer(output)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_engagement_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-day engagement stream; each batch writes partial aggregates."""
    clicks = click_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*PRESENTATION_DAY, "id_student").agg(
            F.sum("sum_click").alias("clicks"), F.count(F.lit(1)).alias("click_rows")
        )
        partial.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = clicks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_keyed(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row from the latest batch that updated the key."""
    rows = spark.read.parquet(output)
    values = [c for c in rows.columns if c not in set(keys) | {"batch_id"}]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_daily_engagement(spark: SparkSession, output: str) -> DataFrame:
    """Final per-day table from the partial aggregates of all batches."""
    parts = spark.read.parquet(output)
    return parts.groupBy(*PRESENTATION_DAY).agg(
        F.sum("clicks").alias("clicks"),
        F.sum("click_rows").alias("click_rows"),
        F.count_distinct("id_student").alias("students"),
    )


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
