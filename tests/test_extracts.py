"""Parsing delivered extract lines: against a plain-Python reading, and on made-up lines."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harmonia.plans import extracts as extract_jobs
from harmonia.sources import extracts, tables
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, EXTRACT_LINES_SCHEMA, HOTEL_BOOKING
from tests.conftest import data_dir
from tests.plain_extract_reader import read_extracts


def _norm(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _check_against_plain_reading(spark, lines_df):
    lines = [tuple(r) for r in lines_df.collect()]
    want_ok, want_rejected = read_extracts(lines)
    for source in (HOTEL_BOOKING, CUSTOMER_RESERVATIONS):
        got = extracts.ingest(lines_df, source, with_landed_at=True).collect()
        assert Counter(map(_norm, got)) == Counter(map(_norm, want_ok[source])), source
    got_rejected = extracts.quarantine(lines_df).collect()
    assert Counter(map(tuple, got_rejected)) == Counter(want_rejected)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ingest_and_quarantine_match_plain_reading(spark, folder):
    lines_df = tables.extract_lines(spark, os.path.join(data_dir(), folder))
    _check_against_plain_reading(spark, lines_df)


A_HEADER = (
    "hotel,booking_status,lead_time,arrival_year,arrival_month,arrival_date_week_number,"
    "arrival_date_day_of_month,stays_in_weekend_nights,stays_in_week_nights,market_segment_type,"
    "country,avg_price_per_room,email"
)
B_HEADER = (
    "Booking_ID,stays_in_weekend_nights,stays_in_week_nights,lead_time,arrival_year,arrival_month,"
    "arrival_date,market_segment_type,avg_price_per_room,booking_status"
)


def _lines(spark, files):
    rows = []
    for file_name, source, landed_at, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((file_name, source, landed_at, i, line))
    return spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA)


T0 = dt.datetime(2025, 3, 1, 1, 0, 0)
LATER = dt.datetime(2025, 3, 5, 1, 0, 0)


def _made_up_files():
    """Made-up delivered files covering each oddity of the format."""
    t0, later = T0, LATER
    return [
        ("hotel_booking_20250301_0000001.csv", HOTEL_BOOKING, t0, [
            A_HEADER + "\r",
            '"Inn, North",0,5,2021,May,19,8,1,2,Web,NA,10.5,"""a b""@x.example"\r',
            "Inn,1,12a,2021,May,19,8,1,2,Web,ABC,10.5,c@x.example\r",
            "\r",
            'Inn,1,3,2021,"May,19,8,1,2,Web,ABC,10.5,c@x.example\r',
            "Inn,1,3,2021,May\r",
            "Inn,1,3,2021,May,19,8,1,2,Web,,nan,d@x.example\r",
        ]),
        ("customer_reservations_20250301_0000002.csv", CUSTOMER_RESERVATIONS, t0, [
            "," + ",".join(reversed(B_HEADER.split(","))),
            "0,Canceled,99.5,Web,29,2,2023,5,1,0,BK1",
            "1,Not Canceled,NULL,Web,31,4,2024,5,1,0,BK2",
        ]),
        ("customer_reservations_20250301_0000002.csv", CUSTOMER_RESERVATIONS, later, [
            B_HEADER,
            "BK9,0,1,5,2024,5,1,Web,1.0,Canceled",
        ]),
        ("customer_reservations_20250302_0000003.csv", CUSTOMER_RESERVATIONS, t0, [
            B_HEADER.replace("booking_status", "status"),
            "BK3,0,1,5,2024,5,1,Web,1.0,Canceled",
        ]),
    ]


def test_made_up_deliveries(spark):
    t0 = T0
    lines_df = _lines(spark, _made_up_files())
    _check_against_plain_reading(spark, lines_df)
    a = extracts.ingest(lines_df, HOTEL_BOOKING).orderBy("line_no").collect()
    assert [(r.line_no, r.hotel, r.country, r.email, r.avg_price_per_room) for r in a] == [
        (2, "Inn, North", None, '"a b"@x.example', 10.5),
        (7, "Inn", None, "d@x.example", None),
    ]
    b = {r.Booking_ID: r for r in extracts.ingest(lines_df, CUSTOMER_RESERVATIONS, True).collect()}
    assert set(b) == {"BK1", "BK2"}
    assert b["BK2"].booking_status == "Not Canceled" and b["BK2"].avg_price_per_room is None
    assert b["BK1"].landed_at == t0
    reasons = {(r.file_name[-11:], r.line_no): r.reason for r in extracts.quarantine(lines_df).collect()}
    assert reasons == {
        ("0000001.csv", 3): "value",
        ("0000001.csv", 5): "quote",
        ("0000001.csv", 6): "field_count",
        ("0000003.csv", 2): "header",
    }


def test_file_audit_adds_up(spark, medium):
    audit = extract_jobs.extract_file_audit(spark, medium)
    bad = audit.where(F.col("accepted") + F.col("rejected") != F.col("data_lines")).count()
    assert bad == 0
    lines = tables.extract_lines(spark, medium)
    assert audit.count() == lines.select("file_name").distinct().count()
    accepted = sum(
        extracts.ingest(lines, s).count() for s in (HOTEL_BOOKING, CUSTOMER_RESERVATIONS)
    )
    assert audit.agg(F.sum("accepted")).collect()[0][0] == accepted
    assert audit.agg(F.sum("rejected")).collect()[0][0] == extracts.quarantine(lines).count()


def test_token_profile_and_inferred_types(spark, medium):
    tokens = {(r.source, r.column): r for r in extract_jobs.na_token_profile(spark, medium).collect()}
    assert tokens[(HOTEL_BOOKING, "country")].token_fields > 0
    inferred = {(r.source, r.column): r for r in extract_jobs.infer_extract_types(spark, medium).collect()}
    assert inferred[(HOTEL_BOOKING, "arrival_year")].inferred_type == "int"
    assert inferred[(HOTEL_BOOKING, "lead_time")].inferred_type == "string"
    assert inferred[(HOTEL_BOOKING, "lead_time")].agrees is False
    assert inferred[(CUSTOMER_RESERVATIONS, "Booking_ID")].inferred_type == "string"


def test_quarantine_summary_adds_up_to_quarantine(spark, medium):
    summary = extract_jobs.quarantine_summary(spark, medium)
    quarantined = extracts.quarantine(tables.extract_lines(spark, medium))
    by_reason = {(r.source, r.reason): r[2] for r in summary.groupBy("source", "reason").agg(F.sum("lines")).collect()}
    want = {(r.source, r.reason): r[2] for r in quarantined.groupBy("source", "reason").count().collect()}
    assert by_reason == want


def test_file_audit_of_made_up_deliveries(spark, scratch_dir):
    _lines(spark, _made_up_files()).write.parquet(os.path.join(scratch_dir, "extract_lines.parquet"))
    audit = {r.file_name[-11:]: r for r in extract_jobs.extract_file_audit(spark, scratch_dir).collect()}
    a, b, bad = audit["0000001.csv"], audit["0000002.csv"], audit["0000003.csv"]
    assert (a.deliveries, a.late_days, a.data_lines, a.accepted, a.rejected) == (1, 0, 5, 2, 3)
    assert (a.header_reordered, a.index_column) == (False, False)
    assert (b.deliveries, b.first_landed_at, b.data_lines, b.accepted, b.rejected) == (2, T0, 2, 2, 0)
    assert (b.header_reordered, b.index_column) == (True, True)
    assert (bad.late_days, bad.accepted, bad.rejected, bad.header_reordered) == (-1, 0, 1, True)


@pytest.mark.parametrize("source", [HOTEL_BOOKING, CUSTOMER_RESERVATIONS])
def test_parse_is_short_enough_to_be_compiled(spark, small, source):
    """The JVM runs a method of over 8000 bytes without ever compiling it."""
    lines = tables.extract_lines(spark, small)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        headers = tables.stored_once(extracts.delivery_headers(lines), "headers")
        parsed = extracts.parse_source(extracts.data_lines(lines, headers), source)
        code = spark._jvm.PythonSQLUtils.explainString(parsed._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def test_missing_and_repeated_columns_and_odd_fields(spark):
    """Made-up deliveries: null tokens, quoted tokens, a column named twice, one left out, no fields."""
    lines = _lines(spark, [
        ("customer_reservations_20250301_0000004.csv", CUSTOMER_RESERVATIONS, T0, [
            B_HEADER, "NA,NULL,nan,,NA,5,1,nan,NULL,", '"NA","1",2,"",2024,5,1,"W""eb",.5,x', "BK,1,2,3,2024,5,1,Web,NaN,x", "BK,99999999999,2,3,2024,5,1,Web,1,x",
        ]),
        ("customer_reservations_20250301_0000005.csv", CUSTOMER_RESERVATIONS, T0, [B_HEADER.replace("lead_time", "arrival_date"), "BK,1,2,3,2024,5,1,Web,1,x"]),
        ("customer_reservations_20250301_0000006.csv", CUSTOMER_RESERVATIONS, T0, [B_HEADER.replace("lead_time,", ""), "BK,1,2,2024,5,1,Web,1,x"]),
        ("customer_reservations_20250301_0000007.csv", CUSTOMER_RESERVATIONS, T0, [None, "BK,1,2,3,2024,5,1,Web,1,x", None]),
    ])
    rows = extracts.ingest(lines, CUSTOMER_RESERVATIONS).orderBy("line_no").collect()
    assert [tuple(r)[:10] for r in rows] == [
        (None, None, None, None, None, 5, 1, None, None, None), (None, 1, 2, None, 2024, 5, 1, 'W"eb', 0.5, "x")
    ]
    reasons = sorted((r.file_name[-5], r.line_no, r.reason) for r in extracts.quarantine(lines).collect())
    assert reasons == [("4", 4, "value"), ("4", 5, "value"), ("5", 2, "header"), ("6", 2, "header"), ("7", 2, "header")]


def test_opening_lines_tell_the_same_deliveries_as_all_lines(spark, small):
    """Also of made-up files: without a header, delivered twice, and with odd line numbers."""
    rows = [
        ("no-header", HOTEL_BOOKING, LATER, 3, "x"), ("no-header", HOTEL_BOOKING, T0, 4, "x"), ("no-header", HOTEL_BOOKING, T0, 5, None),
        ("late-header", HOTEL_BOOKING, T0, 2, "x"), ("late-header", HOTEL_BOOKING, LATER, 1, A_HEADER), ("late-header", HOTEL_BOOKING, LATER, 1, A_HEADER),
        ("null-header", None, T0, 1, None), ("null-header", None, T0, 2, "x"), ("zero", HOTEL_BOOKING, T0, 0, "x"), ("zero", HOTEL_BOOKING, T0, 2, "x"),
        ("no-number", HOTEL_BOOKING, T0, None, "x"), (None, HOTEL_BOOKING, T0, 2, "x"), ("no-time", HOTEL_BOOKING, None, 2, "x"),
    ]
    lines = tables.extract_lines(spark, small).unionByName(spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA))
    opening = extracts.opening_lines(lines)
    assert opening.columns == lines.columns
    for found in (lambda df: extracts.earliest_deliveries(extracts.delivery_headers(df)), extracts.headerless_deliveries):
        all_lines, few_lines = (Counter(map(repr, found(df).collect())) for df in (lines, opening))
        assert few_lines == all_lines and all_lines
    assert opening.count() <= 2 * lines.select("file_name", "landed_at").distinct().count() + 1
