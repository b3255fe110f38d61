"""Columns and types found in delivered files, on files made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from harmonia.operators import discovery
from harmonia.plans import extracts as extract_jobs
from harmonia.sources import csv_files, extracts
from harmonia.sources.schemas import EXTRACT_LINES_SCHEMA

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
FILES = {
    ("a_20250301_1.csv", "a", 0): ["n,code,flag,n", "7,007,TRUE,x", "7.0,7,false,x", "NA,nan,,x", '"7,1,true,x', "7,1"],
    ("a_20250301_1.csv", "a", 1): ["n,later", "x,y"],  # delivered again with other columns: not read
    ("a_20250302_2.csv", "a", 0): [",code,big", "0,8,12345678901\r"],
    ("b_20250301_3.csv", "b", 0): ["n,city", "5,Ghent", "5,NULL"],
    ("c_20250301_4.csv", "c", 0): ["n,empty"],  # a header and nothing else
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (name, source, DAY + dt.timedelta(days=day), i, line)
        for (name, source, day), text in FILES.items()
        for i, line in enumerate(text, start=1)
    ]
    return spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA)


def test_explore_finds_types_nulls_and_distinct_values(lines):
    got = {(r.source, r.column): tuple(r)[2:] for r in discovery.explore(lines).collect()}
    assert got == {
        ("a", "n"): ("double", 4, 2, 50.0, 2, 50.0, "int"),  # 7 and 7.0 are one number; null in file 2
        ("a", "code"): ("int", 4, 1, 25.0, 3, 75.0, None),  # 007 and 7 are one number
        ("a", "flag"): ("boolean", 4, 2, 50.0, 3, 75.0, None),
        ("a", "big"): ("bigint", 4, 3, 75.0, 2, 50.0, None),
        ("b", "n"): ("int", 2, 0, 0.0, 1, 50.0, "double"),
        ("b", "city"): ("string", 2, 1, 50.0, 2, 100.0, None),
        ("c", "n"): ("string", 0, 0, None, 0, None, "double"),
        ("c", "empty"): ("string", 0, 0, None, 0, None, None),
    }


def test_drift_names_missing_added_and_retyped_columns(spark, lines):
    stored = {
        "a": spark.createDataFrame([], "n int, code bigint, flag string, big string"),
        "b": spark.createDataFrame([], "n double, City string"),
        "c": spark.createDataFrame([], "n int, empty date"),
    }
    got = {(r.file_name[-5], r.column): tuple(r)[2:] for r in discovery.schema_drift(lines, stored).collect()}
    assert got == {
        ("1", "n"): ("a", "type", "double", "int"),
        ("1", "big"): ("a", "missing", None, "string"),
        ("2", "n"): ("a", "missing", None, "int"),
        ("2", "flag"): ("a", "missing", None, "string"),
        ("3", "city"): ("b", "added", "string", None),
        ("3", "City"): ("b", "missing", None, "string"),
    }


def test_no_lines_have_no_columns(spark):
    none = spark.createDataFrame([], EXTRACT_LINES_SCHEMA)
    assert discovery.explore(none).count() == 0
    assert discovery.schema_drift(none, {"a": spark.createDataFrame([], "n int")}).count() == 0


@pytest.fixture(scope="module")
def odd_files(spark, tmp_path_factory):
    """A folder of deliveries with odd names, no data lines or no header."""
    files = {
        "notes.csv": ["Booking_ID", "BK1"],
        "customer_reservations_20251399_1.csv": ["hotel,,city"],
        "customer_reservations_20250228_2.csv": [None, "BK2,1", "", "BK3,2"],
    }
    rows = [
        (name, "customer_reservations", DAY, i, line)
        for name, text in files.items()
        for i, line in enumerate(text, start=1)
        if line is not None
    ]
    folder = str(tmp_path_factory.mktemp("odd-files"))
    spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA).write.parquet(os.path.join(folder, "extract_lines.parquet"))
    return folder


def test_audit_has_a_row_for_every_file_name(spark, odd_files):
    audit = extract_jobs.extract_file_audit(spark, odd_files).drop("source", "first_landed_at")
    assert {tuple(r) for r in audit.collect()} == {
        ("notes.csv", 1, None, 1, 0, 1, True, False),
        ("customer_reservations_20251399_1.csv", 1, None, 0, 0, 0, True, True),
        ("customer_reservations_20250228_2.csv", 1, 1, 2, 0, 2, True, False),
    }


def test_lines_without_a_header_are_rejected(spark, odd_files):
    rejected = extracts.quarantine(spark.read.parquet(f"{odd_files}/extract_lines.parquet"))
    assert {(r.file_name[-6:], r.line_no, r.reason) for r in rejected.collect()} == {
        ("es.csv", 2, "header"), ("_2.csv", 2, "header"), ("_2.csv", 4, "header")
    }


def test_columns_of_files_without_lines_are_listed(spark, odd_files):
    tokens = extract_jobs.na_token_profile(spark, odd_files).drop("source").collect()
    assert {tuple(r) for r in tokens} == {("Booking_ID", 1, 0, 0), ("hotel", 0, 0, 0), ("city", 0, 0, 0)}
    types = extract_jobs.infer_extract_types(spark, odd_files).drop("source").collect()
    assert {tuple(r) for r in types} == {
        ("Booking_ID", "string", "string", True), ("hotel", "string", None, False), ("city", "string", None, False)
    }


def test_null_tokens_do_not_decide_the_type_of_a_csv_column(spark, scratch_dir):
    rows = [("1", "2.5", "x", "2024-02-29", "2024-02-29 10:00:00", "TRUE"), ("NA", "NA", "NA", "NA", "NA", "NA"), ("7", "3", "7", "2024-03-01", "2024-03-01 00:00:00", "false")]
    csv_files.write_csv(spark.createDataFrame(rows, "n string, d string, s string, day string, at string, flag string"), f"{scratch_dir}/csv")
    back = csv_files.read_csv_inferred(spark, f"{scratch_dir}/csv", na_tokens=("NA",))
    assert [t for _, t in back.dtypes] == ["int", "double", "string", "date", "timestamp", "boolean"]
    assert {r.n for r in back.collect()} == {1, None, 7}
