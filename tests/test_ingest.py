"""Ingest: binding by name, missing columns, quarantine and idempotent reruns."""

from __future__ import annotations

import os
import tempfile

import pytest

from earlyalert.sources.ingest import ingest_table, load_text_extracts, loaded_rows, quarantined_values, raw_ingest
from earlyalert.sources.tables import SCHEMAS, MissingColumnError, read_table
from tests.executions import plans_of


def test_reads_bind_by_name_and_ignore_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    # made-up course rows for the test, columns deliberately out of order plus one extra column
    df = spark.createDataFrame(
        [(1, "2013J", "AAA", 268), (2, None, "BBB", 240)],
        "extra int, code_presentation string, code_module string, module_presentation_length int",
    )
    df.write.mode("overwrite").parquet(os.path.join(folder, "courses.parquet"))
    got = read_table(spark, os.path.join(folder, "courses.parquet"), "courses")
    assert got.columns == ["code_module", "code_presentation", "module_presentation_length"]
    assert sorted(tuple(r) for r in got.collect() if r[1]) == [("AAA", "2013J", 268)]
    counts = ingest_table(spark, folder, "courses").collect()[0]
    assert (counts.rows_in, counts.rows_kept, counts.rows_rejected) == (2, 1, 1)


def test_rows_are_not_sorted_to_be_written(spark):
    """A sort by status would spill every large table."""
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    rows = [(None if i % 3 == 0 else "AAA", "2013J", i) for i in range(30)]
    spark.createDataFrame(rows, "code_module string, code_presentation string, module_presentation_length int").write.parquet(
        os.path.join(folder, "courses.parquet")
    )
    counts = []
    plans = plans_of(spark, lambda: counts.extend(ingest_table(spark, folder, "courses", f"{folder}/out").collect()))
    assert (counts[0].rows_in, counts[0].rows_kept, counts[0].rows_rejected) == (30, 20, 10)
    assert any("InsertIntoHadoopFsRelationCommand" in p for p in plans)
    assert not any("Sort" in p for p in plans)
    assert spark.read.parquet(f"{folder}/out/courses").where("status = 'quarantine'").count() == 10


def test_missing_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    spark.createDataFrame([("AAA",)], "code_module string").write.parquet(
        os.path.join(folder, "courses.parquet")
    )
    with pytest.raises(MissingColumnError):
        read_table(spark, os.path.join(folder, "courses.parquet"), "courses")


def test_rerun_does_not_duplicate_output(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-out-", dir="/tmp")
    first = {r.table_name: r for r in raw_ingest(spark, sf0001, out).collect()}
    second = {r.table_name: r for r in raw_ingest(spark, sf0001, out).collect()}
    assert first == second
    kept = spark.read.parquet(os.path.join(out, "student_vle")).where("status = 'kept'").count()
    assert kept == first["student_vle"].rows_kept
    for r in second.values():
        assert r.rows_in == r.rows_kept + r.rows_rejected


def test_csv_extracts_bind_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # made-up registration rows for the test, in an order that differs from the declared schema
    with open(os.path.join(folder, "studentRegistration.csv"), "w") as fh:
        fh.write("id_student,date_unregistration,code_presentation,code_module,date_registration\n")
        fh.write("11,,2013J,AAA,-5\n")
        fh.write("12,20,2013J,AAA,\n")
    df = read_table(spark, os.path.join(folder, "studentRegistration.csv"), "student_registration", fmt="csv")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("AAA", "2013J", 11, -5, None), ("AAA", "2013J", 12, None, 20)]


def test_malformed_values_are_set_aside_with_the_reason(spark, tmp_path):
    """The extract is made up for the test: other column order, an extra column, and values that don't fit."""
    lines = [
        "date_registration,extra,id_student,code_presentation,code_module,date_unregistration",
        "-10,x,1,2013J,AAA,", "n/a,x,2,2013J,AAA,5", "3000000000,x,3,2013J,AAA,", ",x,4,,AAA,7", "1.5,x,5,2013J,AAA,oops", "-10,x,1,2013J,AAA,",
    ]
    path, out = tmp_path / "registration.csv", str(tmp_path / "out")
    for _ in range(2):  # a rerun replaces what was loaded
        path.write_text("\n".join(lines) + "\n")
        counts = load_text_extracts(spark, {"student_registration": str(path)}, out).collect()
        assert {r.outcome: r.row_count for r in counts} == {"kept": 3, "not_a_number": 1, "out_of_range": 2}
    kept = loaded_rows(spark, out, "student_registration")
    assert kept.schema == SCHEMAS["student_registration"]
    assert sorted(kept.collect(), key=str) == sorted([("AAA", "2013J", 1, -10, None)] * 2 + [("AAA", None, 4, None, 7)], key=str)
    aside = {tuple(r)[1:] for r in quarantined_values(spark, out, "student_registration").collect()}
    assert aside == {
        ("date_registration", "n/a", "not_a_number"), ("date_registration", "3000000000", "out_of_range"),
        ("date_registration", "1.5", "out_of_range"), ("date_unregistration", "oops", "not_a_number"),
    }
