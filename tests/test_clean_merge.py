"""Cleaning, date assembly, strict failure, code lookups and stacking."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from harmonia.functions.codes import code_set
from harmonia.functions.dates import lenient_date
from harmonia.operators import clean, merge
from harmonia.plans import harmonise
from harmonia.sources import tables
from tests.conftest import data_dir

MONTHS = [
    ("arrival_month", m, i + 1)
    for i, m in enumerate(
        ["January", "February", "March", "April", "May", "June", "July", "August",
         "September", "October", "November", "December"]
    )
] + [("booking_status", "Not_Canceled", 0), ("booking_status", "Canceled", 1)]


@pytest.fixture(scope="module")
def code_map(spark):
    return spark.createDataFrame(MONTHS, "code_set string, code string, code_value int")


def test_lenient_dates(spark):
    df = spark.createDataFrame(
        [(2023, 2, 29), (2024, 2, 29), (2024, 4, 31), (2024, 13, 1), (2024, 0, 1), (None, 1, 1), (2024, 12, 31), (2024, 1, 0)],
        "y int, m int, d int",
    )
    got = [r[0] for r in df.select(lenient_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [None, dt.date(2024, 2, 29), None, None, None, None, dt.date(2024, 12, 31), None]


def _a_rows(spark, rows):
    from harmonia.sources.schemas import HOTEL_BOOKING_SCHEMA

    return spark.createDataFrame(rows, HOTEL_BOOKING_SCHEMA)


def _a_row(month="May", year=2022, day=8, week=19):
    return ("H", 0, 5, year, month, week, day, 1, 2, "Web", "XYZ", 10.5, "g@example.org")


def test_strict_cleaning_fails_on_any_bad_row(spark, code_map):
    months = code_set(code_map, "arrival_month")
    for bad in (_a_row(month="may"), _a_row(day=31, month="April"), _a_row(year=None)):
        with pytest.raises(PySparkException, match="strict cleaning"):
            clean.clean_hotel_booking(_a_rows(spark, [_a_row(), bad]), months)


def test_strict_violations_reasons(spark, code_map):
    months = code_set(code_map, "arrival_month")
    rows = [_a_row(), _a_row(month=" July"), _a_row(day=30, month="February"), _a_row(year=None), _a_row(month=None)]
    got = sorted(r.reason for r in clean.strict_violations(_a_rows(spark, rows), months).collect())
    assert got == ["no_such_date", "null_part", "null_part", "unmapped_month"]


def test_lenient_cleaning_of_b_maps_exact_words(spark, code_map):
    from harmonia.sources.schemas import CUSTOMER_RESERVATIONS_SCHEMA

    b = spark.createDataFrame(
        [
            ("BK1", 0, 1, 5, 2023, 2, 29, "Web", 10.0, "Canceled"),
            ("BK2", 0, 1, 5, 2024, 2, 29, "Web", 10.0, "Not_Canceled"),
            ("BK3", 0, 1, 5, 2024, 3, 1, "Web", 10.0, "canceled"),
            ("BK4", 0, 1, 5, 2024, 3, 1, "Web", 10.0, None),
        ],
        CUSTOMER_RESERVATIONS_SCHEMA,
    )
    statuses = code_set(code_map, "booking_status")
    got = {r.Booking_ID: (r.is_canceled, r.arrival_date, r.arrival_day) for r in clean.clean_customer_reservations(b, statuses).collect()}
    assert got == {
        "BK1": (1, None, 29),
        "BK2": (0, dt.date(2024, 2, 29), 29),
        "BK3": (None, dt.date(2024, 3, 1), 1),
        "BK4": (None, dt.date(2024, 3, 1), 1),
    }


def test_stacking_refuses_conflicting_types_before_reading(spark, scratch_dir):
    # The folder holds no files: the refusal comes from the schemas alone.
    a = spark.read.schema("x int, y string").parquet(scratch_dir)
    b = spark.read.schema("x string").parquet(scratch_dir)
    with pytest.raises(merge.SchemaConflictError):
        merge.stack_by_name([a, b])


def test_stacking_fills_missing_columns_with_null(spark):
    a = spark.createDataFrame([(1, "p")], "x int, only_a string")
    b = spark.createDataFrame([(2, "q"), (2, "q")], "x int, only_b string")
    rows = merge.stack_by_name([a, b]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, "p", None), (2, None, "q"), (2, None, "q")], key=str)


def test_merge_laws(spark, small):
    merged = harmonise.merged_bookings(spark, small, labelled=True)
    a_rows = tables.hotel_booking(spark, small).count()
    b_rows = tables.customer_reservations(spark, small).count()
    counts = {r.source: r for r in merged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Booking_ID").isNull()).alias("no_id"),
        F.count_if(F.col("hotel").isNull() & F.col("email").isNull() & F.col("country").isNull()).alias("no_a_cols"),
    ).collect()}
    assert counts["hotel_booking"].n == a_rows == counts["hotel_booking"].no_id
    assert counts["customer_reservations"].n == b_rows == counts["customer_reservations"].no_a_cols
    assert "arrival_date_week_number" not in merged.columns


def test_strict_jobs_fail_on_odd_tables_and_lenient_ones_do_not(spark):
    odd = os.path.join(data_dir(), "odd")
    with pytest.raises(PySparkException, match="strict cleaning"):
        harmonise.merge_bookings(spark, odd)
    assert harmonise.strict_violations(spark, odd).count() > 0
    assert harmonise.clean_customer_reservations(spark, odd).count() == tables.customer_reservations(spark, odd).count()


def test_code_counts_include_null_and_unmapped(spark, code_map):
    df = spark.createDataFrame([("May",), ("May",), ("may",), (None,)], "arrival_month string")
    months = code_set(code_map, "arrival_month")
    got = {(r.code, r.code_value, r.n) for r in clean.code_counts(df, "arrival_month", months).collect()}
    assert got == {("May", 5, 2), ("may", None, 1), (None, None, 1)}
    unmapped = clean.unmapped_codes([("a", df, "arrival_month", months)]).collect()
    assert {(r.value, r.n) for r in unmapped} == {("may", 1), (None, 1)}


def test_period_overlap_closed_intervals(spark):
    a = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2022, 12, 31),), (None,)], "arrival_date date")
    b = spark.createDataFrame([(dt.date(2022, 12, 31),), (dt.date(2024, 1, 1),)], "arrival_date date")
    assert clean.period_overlap(a, b).collect()[0].overlaps is True
    b2 = spark.createDataFrame([(dt.date(2023, 1, 1),)], "arrival_date date")
    assert clean.period_overlap(a, b2).collect()[0].overlaps is False
    none = spark.createDataFrame([(None,)], "arrival_date date")
    assert clean.period_overlap(a, none).collect()[0].overlaps is None


def test_strict_check_sees_rows_a_later_filter_drops(spark, code_map):
    months = code_set(code_map, "arrival_month")
    rows = [_a_row(year=2021), _a_row(year=2022, month="Febuary")]
    with pytest.raises(PySparkException, match="strict cleaning"):
        clean.clean_hotel_booking(_a_rows(spark, rows), months).where(F.col("arrival_year") == 2021).count()


def test_week_numbers_are_iso_weeks(spark, code_map):
    months = code_set(code_map, "arrival_month")
    rows = [
        _a_row(year=2021, month="January", day=3, week=53),  # Sunday of ISO week 53 of 2020
        _a_row(year=2021, month="January", day=3, week=1),
        _a_row(year=2021, month="January", day=4, week=1),  # first Monday: ISO week 1
        _a_row(year=2021, month="February", day=30, week=9),  # no such date: not checked
        _a_row(year=2021, month="Jan", day=4, week=1),  # unmapped month: not checked
    ]
    got = clean.week_number_check(_a_rows(spark, rows), months).collect()
    assert [(r.arrival_year, r.checked, r.mismatched) for r in got] == [(2021, 3, 1)]


def test_invalid_dates_count_only_complete_parts(spark):
    df = spark.createDataFrame(
        [(2023, 2, 29), (2023, 2, 29), (2024, 2, 29), (2024, 4, 31), (2024, 13, 1), (None, 2, 30), (2024, 2, None)],
        "y int, m int, d int",
    )
    got = {(r.arrival_year, r.arrival_month, r.n) for r in clean.invalid_dates([("s", df, "y", "m", "d")]).collect()}
    assert got == {(2023, 2, 2), (2024, 4, 1)}
