"""Typed reads of the course extracts.

Every table is read by column name against a declared schema: extra columns
are ignored, a missing required column fails the read, and values are cast by
name (never by position).  Parquet and headed CSV are supported.  CSV values
are read as text and cast: :func:`read_table` fails at a malformed number, and
:func:`read_text_table` keeps going and says what is wrong with each row.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "courses": _schema(
        ("code_module", S), ("code_presentation", S), ("module_presentation_length", I)
    ),
    "assessments": _schema(
        ("code_module", S), ("code_presentation", S), ("id_assessment", L),
        ("assessment_type", S), ("date", I), ("weight", D),
    ),
    "vle": _schema(
        ("id_site", L), ("code_module", S), ("code_presentation", S),
        ("activity_type", S), ("week_from", I), ("week_to", I),
    ),
    "student_info": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L), ("gender", S),
        ("region", S), ("highest_education", S), ("imd_band", S), ("age_band", S),
        ("num_of_prev_attempts", I), ("studied_credits", I), ("disability", S),
        ("final_result", S),
    ),
    "student_registration": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L),
        ("date_registration", I), ("date_unregistration", I),
    ),
    "student_assessment": _schema(
        ("id_assessment", L), ("id_student", L), ("date_submitted", I),
        ("is_banked", I), ("score", D),
    ),
    "student_vle": _schema(
        ("code_module", S), ("code_presentation", S), ("id_student", L),
        ("id_site", L), ("date", I), ("sum_click", I),
    ),
    "risk_scores": _schema(
        ("model_name", S), ("code_module", S), ("code_presentation", S),
        ("id_student", L), ("scored_day", I), ("scored_at", TS), ("p", D),
    ),
}

# Columns that identify a row of each extract; a row with a null key is rejected at ingest.
KEY_COLUMNS: dict[str, list[str]] = {
    "courses": ["code_module", "code_presentation"],
    "assessments": ["id_assessment"],
    "vle": ["id_site"],
    "student_info": ["code_module", "code_presentation", "id_student"],
    "student_registration": ["code_module", "code_presentation", "id_student"],
    "student_assessment": ["id_assessment", "id_student"],
    "student_vle": ["code_module", "code_presentation", "id_student", "id_site", "date"],
}

# File names of the CSV export of the extracts.
CSV_NAMES: dict[str, str] = {
    "courses": "courses.csv",
    "assessments": "assessments.csv",
    "vle": "vle.csv",
    "student_info": "studentInfo.csv",
    "student_registration": "studentRegistration.csv",
    "student_assessment": "studentAssessment.csv",
    "student_vle": "studentVle.csv",
}


class MissingColumnError(ValueError):
    """A required column is absent from an extract."""


def bind_by_name(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select and cast the declared columns by name; fail if one is missing."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    null_tokens: tuple[str, ...] = ("",),
) -> DataFrame:
    """Read one extract at ``path`` with the declared schema of ``table``."""
    schema = SCHEMAS[table]
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        for c in raw.columns:
            if null_tokens:
                raw = raw.withColumn(
                    c, F.when(F.col(c).isin(list(null_tokens)), F.lit(None)).otherwise(F.col(c))
                )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return bind_by_name(raw, schema, table)


FAULTS = "faults"
NOT_A_NUMBER, OUT_OF_RANGE = "not_a_number", "out_of_range"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def read_text_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV extract whose values may be malformed.

    Returns the declared columns of ``table``, bound by name, and ``faults``: an
    array of (column, value, reason) for the values that their column's type
    can't hold, which are null in the column itself.  The reason is
    ``out_of_range`` for numbers and ``not_a_number`` for other text.  Empty
    fields are nulls, not faults.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    text = bind_by_name(raw, T.StructType([T.StructField(f.name, S) for f in SCHEMAS[table].fields]), table)
    columns, faults = [], []
    for f in SCHEMAS[table].fields:
        value = F.nullif(F.col(f.name), F.lit(""))
        typed = value.try_cast(f.dataType)
        columns.append(typed.alias(f.name))
        if f.dataType != S:
            reason = F.when(value.rlike(_NUMBER), F.lit(OUT_OF_RANGE)).otherwise(F.lit(NOT_A_NUMBER))
            fault = F.struct(F.lit(f.name).alias("column"), value.alias("value"), reason.alias("reason"))
            faults.append(F.when(value.isNotNull() & typed.isNull(), fault))
    return text.select(*columns, F.array_compact(F.array(*faults)).alias(FAULTS))


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    if fmt == "csv":
        return os.path.join(data_dir, CSV_NAMES[table])
    return os.path.join(data_dir, f"{table}.parquet")


@dataclass
class CourseTables:
    """Lazy, typed handles on the course extracts of one folder.

    Each attribute is read on first use, so a job that needs two tables never
    touches the others.
    """

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, table_path(self.data_dir, name, self.fmt), name, self.fmt
            )
        return self._cache[name]

    @property
    def courses(self) -> DataFrame:
        return self.table("courses")

    @property
    def assessments(self) -> DataFrame:
        return self.table("assessments")

    @property
    def vle(self) -> DataFrame:
        return self.table("vle")

    @property
    def student_info(self) -> DataFrame:
        return self.table("student_info")

    @property
    def student_registration(self) -> DataFrame:
        return self.table("student_registration")

    @property
    def student_assessment(self) -> DataFrame:
        return self.table("student_assessment")

    @property
    def student_vle(self) -> DataFrame:
        return self.table("student_vle")

    @property
    def risk_scores(self) -> DataFrame:
        return self.table("risk_scores")
