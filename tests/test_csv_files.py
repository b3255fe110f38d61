"""CSV folders keep every value: an exact round trip on made-up odd rows and on a table."""

from __future__ import annotations

import os
from collections import Counter

from harmonia.sources import csv_files, tables
from harmonia.sources.schemas import HOTEL_BOOKING_SCHEMA
from tests.conftest import data_dir


def test_round_trip_keeps_odd_values(spark, scratch_dir):
    # Made-up rows: quotes, commas, white space, empty text, nulls, line breaks, accents.
    rows = [
        ('Pinecrest Lodge, Lakeside', 1, 0, 2021, " July", 27, 5, 0, 1, "Web", "abc", 0.0, '"jo doe"@x.example'),
        ("", None, None, None, "", None, None, None, None, "  ", None, -0.0, ""),
        ("a\nb", 0, 1, 2022, "May ", 1, 1, 1, 1, "Wéb", "ÄÖÜ", 1e-7, "x" * 600),
        ('say ""hi""', 0, 1, 2022, "\tMay", 1, 1, 1, 1, "NA", "NULL", 123456789.125, "ñ@ex.example "),
        ("\u0000", 0, 1, 2022, "\u0000 ", 1, 1, 1, 1, " ", '"', 2.5, ","),
        ("same", 0, 1, 2022, "May", 1, 1, 1, 1, "Web", "nan", 2.5, "same"),
        ("same", 0, 1, 2022, "May", 1, 1, 1, 1, "Web", "nan", 2.5, "same"),
    ]
    df = spark.createDataFrame(rows, HOTEL_BOOKING_SCHEMA)
    back = csv_files.write_and_read_back(spark, df, os.path.join(scratch_dir, "csv"))
    assert back.schema == HOTEL_BOOKING_SCHEMA
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    files = [f for f in os.listdir(os.path.join(scratch_dir, "csv")) if f.endswith(".csv")]
    for f in files:
        with open(os.path.join(scratch_dir, "csv", f), encoding="utf-8") as fh:
            assert fh.readline().startswith("hotel,booking_status,")


def test_round_trip_of_odd_table(spark, scratch_dir):
    a = tables.hotel_booking(spark, os.path.join(data_dir(), "odd"))
    back = csv_files.write_and_read_back(spark, a, os.path.join(scratch_dir, "odd"))
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0


def test_large_parts_are_written_as_several_files(spark, scratch_dir):
    # A file is read by one task, so what one task writes must not end up in one file.
    df = spark.range(csv_files.FILE_ROWS * 2 + 1).coalesce(1)
    back = csv_files.write_and_read_back(spark, df, os.path.join(scratch_dir, "large"))
    assert len(back.inputFiles()) == 3
    assert back.count() == back.distinct().count() == csv_files.FILE_ROWS * 2 + 1


def test_inferred_read_and_null_tokens(spark, scratch_dir):
    # Made-up rows with null-like text.
    df = spark.createDataFrame([("NA", 1, 2.5), ("x", 2, None), ("NULL", 3, 1.0)], "s string, i int, d double")
    path = os.path.join(scratch_dir, "inferred")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv_inferred(spark, path, na_tokens=("NA", "NULL"))
    assert dict(back.dtypes) == {"s": "string", "i": "int", "d": "double"}
    assert sorted(back.collect(), key=lambda r: r.i) == [(None, 1, 2.5), ("x", 2, None), (None, 3, 1.0)]
