"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

COURSE_TABLES = (
    "courses", "assessments", "vle", "student_info", "student_registration",
    "student_assessment", "student_vle", "risk_scores",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in COURSE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    return v


def normalise(rows, columns, places: int = 6):
    """Rows as tuples in ``columns`` order, doubles rounded, sorted."""
    out = [tuple(_norm(r[c], places) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(df, con, sql: str, places: int = 6):
    """The Spark DataFrame and the DuckDB statement return the same multiset of rows."""
    drows, dcols = duck_rows(con, sql)
    assert sorted(df.columns) == sorted(dcols), (df.columns, dcols)
    srows = spark_rows(df)
    a = normalise(srows, dcols, places)
    b = normalise(drows, dcols, places)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
