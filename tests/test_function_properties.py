"""Column functions against plain Python on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harmonia.functions.dates import date_of, lenient_date
from harmonia.functions.text import converts

PART = st.one_of(st.none(), st.integers(min_value=-2, max_value=40))
YEAR = st.one_of(st.none(), st.sampled_from([0, 1, 1900, 2000, 2023, 2024, 9999, 10000]))


def python_date(y, m, d):
    if y is None or m is None or d is None or not 1 <= y <= 9999:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(YEAR, PART, PART), min_size=1, max_size=30))
def test_dates_equal_python_calendar(spark, rows):
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = df.select(
        lenient_date(F.col("y"), F.col("m"), F.col("d")).alias("a"), date_of("y", "m", "d").alias("b")
    ).collect()
    want = [python_date(*r) for r in rows]
    assert [r.a for r in got] == want
    assert [r.b for r in got] == want


TEXT = st.text(alphabet=st.sampled_from(list(" +-.0123456789eEaJ")), max_size=8)


def python_to_int(v: str) -> bool:
    t = v.strip()
    return re.fullmatch(r"[+-]?[0-9]+", t) is not None and -(2**31) <= int(t) < 2**31


def python_to_double(v: str) -> bool:
    t = v.strip()
    return re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", t) is not None


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_string_conversion_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        converts(F.col("v"), "string", "int").alias("i"), converts(F.col("v"), "string", "double").alias("d")
    ).collect()
    assert [r.i for r in got] == [python_to_int(v) for v in values]
    assert [r.d for r in got] == [python_to_double(v) for v in values]
