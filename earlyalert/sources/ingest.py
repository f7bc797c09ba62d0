"""Ingest of the raw course extracts: typed, key-checked, quarantined, idempotent.

Each extract is read by column name against its declared schema (a missing
required column fails the job; extra columns are ignored).  A row whose key
columns hold a null is rejected; every other row is kept exactly as read,
repeats and non-key nulls included.  With an output folder, each table is
written once, partitioned by ``status`` ('kept' or 'quarantine'), in
overwrite mode, so rerunning after a stop replaces partial output instead of
duplicating it.

Text extracts with malformed values go through :func:`load_text_extracts`: rows
with such values are set aside with the reason, and the load never stops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlyalert.session import unsorted_writes
from earlyalert.sources.tables import FAULTS, KEY_COLUMNS, NOT_A_NUMBER, OUT_OF_RANGE, read_table, read_text_table, table_path

INGEST_TABLES = (
    "courses", "assessments", "vle", "student_info", "student_registration",
    "student_assessment", "student_vle",
)


def key_is_missing(table: str) -> F.Column:
    """True when any key column of ``table`` is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in KEY_COLUMNS[table]])


def _write_by_status(rows: DataFrame, path: str) -> None:
    """Replace the table at ``path``; 'kept' and 'quarantine' rows go to a folder each."""
    with unsorted_writes(rows.sparkSession, folders=3):  # both folders stay below the limit
        rows.write.mode("overwrite").partitionBy("status").parquet(path)


def ingest_table(
    spark: SparkSession, source_dir: str, table: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Ingest one extract; returns its one-row count summary."""
    rows = read_table(spark, table_path(source_dir, table, fmt), table, fmt)
    flagged = rows.withColumn(
        "status", F.when(key_is_missing(table), F.lit("quarantine")).otherwise(F.lit("kept"))
    )
    if out_dir:
        _write_by_status(flagged, f"{out_dir}/{table}")
        flagged = spark.read.schema(flagged.schema).parquet(f"{out_dir}/{table}")
    return flagged.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("status") == "kept", 1)).alias("rows_kept"),
        F.count(F.when(F.col("status") == "quarantine", 1)).alias("rows_rejected"),
    )


def raw_ingest(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Ingest all seven extracts; one count row per table."""
    parts = [ingest_table(spark, source_dir, t, out_dir, fmt) for t in INGEST_TABLES]
    return reduce(DataFrame.unionByName, parts)


def load_text_extracts(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load headed CSV extracts (table name to path) into typed tables and quarantine.

    Each table goes to ``out_dir``, split by ``status``; read it back with
    :func:`loaded_rows` and :func:`quarantined_values`.  A rerun replaces it.
    Returns how many rows of each table were kept, and how many were set aside
    for which reason, zeros included: (table_name, outcome, row_count).  A row
    with several malformed values counts under the first one's reason.
    """
    counts = []
    for table, path in paths.items():
        rows = read_text_table(spark, path, table)
        status = F.when(F.size(FAULTS) == 0, F.lit("kept")).otherwise(F.lit("quarantine"))
        _write_by_status(rows.withColumn("status", status), f"{out_dir}/{table}")
        written = spark.read.schema(rows.schema.add("status", "string")).parquet(f"{out_dir}/{table}")
        outcome = F.coalesce(F.get(FAULTS, F.lit(0))["reason"], F.lit("kept"))
        found = written.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("n"))
        every = spark.createDataFrame([(table, o) for o in ("kept", NOT_A_NUMBER, OUT_OF_RANGE)], "table_name string, outcome string")
        counts.append(every.join(found, "outcome", "left").select("table_name", "outcome", F.coalesce("n", F.lit(0)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def loaded_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Typed rows of a loaded extract, without those set aside."""
    return spark.read.parquet(f"{out_dir}/{table}").where("status = 'kept'").drop("status", FAULTS)


def quarantined_values(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Malformed values of a loaded extract: (table_name, column, value, reason)."""
    aside = spark.read.parquet(f"{out_dir}/{table}").where("status = 'quarantine'")
    return aside.select(F.lit(table).alias("table_name"), F.inline(FAULTS))
