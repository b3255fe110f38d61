"""The maintained merged table and the history of reservations, on versions made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from harmonia.operators import upsert
from harmonia.plans import extracts as extract_jobs
from harmonia.plans import merged_table
from harmonia.sources import extracts, tables
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, SOURCE_SCHEMAS


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def test_history_spans_meet_without_gaps(spark):
    base = spark.createDataFrame([("a", "old"), ("b", "kept"), (None, "lost")], "id string, status string")
    rows = [
        ("a", "x", at(3), 1, "f"), ("a", "y", at(3), 2, "f"), ("a", "y", at(5), 1, "g"), ("a", None, at(5), 1, "h"),
        ("c", "new", at(4), 9, "g"), (None, "lost", at(4), 9, "g"),
    ]
    delivered = spark.createDataFrame(rows, "id string, status string, landed timestamp, line int, file string")
    found = upsert.history(base, delivered, "id", ("landed", "line", "file"), ("id", "status"))
    days = [F.dayofmonth(c).alias(c) for c in ("valid_from", "valid_to")]
    assert {tuple(r) for r in found.select("id", "status", *days).collect()} == {
        ("a", "old", None, 3), ("a", "y", 3, 5), ("a", None, 5, None), ("b", "kept", None, None), ("c", "new", 4, None)
    }


def test_history_at_any_time_is_the_snapshot_of_that_time(spark, small):
    history = extract_jobs.reservation_history(spark, small).cache()
    names = SOURCE_SCHEMAS[CUSTOMER_RESERVATIONS].names
    for moment in (dt.datetime(2024, 1, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 8, 15, 12)):
        t = F.lit(moment.replace(tzinfo=dt.timezone.utc))
        begun = F.coalesce(F.col("valid_from") <= t, F.lit(True))
        valid = history.where(begun & F.coalesce(F.col("valid_to") > t, F.lit(True))).select(*names)
        snapshot = extract_jobs.reservations_as_of(spark, small, moment.replace(tzinfo=dt.timezone.utc)).select(*names)
        assert Counter(map(tuple, valid.collect())) == Counter(map(tuple, snapshot.collect()))


def test_refreshes_add_up_and_a_second_one_changes_nothing(spark, small, scratch_dir):
    sources = tables.hotel_booking(spark, small), tables.customer_reservations(spark, small), tables.code_map(spark, small)
    lines = tables.extract_lines(spark, small)
    # The later half of the files is delivered first, so versions also arrive out of order.
    middle = lines.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    path = f"{scratch_dir}/merged"
    rows = lambda: Counter(map(tuple, merged_table.merged_table(spark, path).collect()))
    first = lines.join(lines.where(F.unix_micros("landed_at") <= middle).select("file_name").distinct(), "file_name", "left_anti")
    assert merged_table.refresh(spark, path, first, *sources) == 0
    half = rows()
    assert merged_table.refresh(spark, path, lines, *sources) == 1
    whole = rows()
    assert whole == Counter(map(tuple, merged_table.refresh_merged_bookings(spark, small).collect())) != half
    assert merged_table.refresh(spark, path, lines, *sources) == 1
    assert rows() == whole
    quarantined = spark.read.parquet(f"{path}/quarantine").drop("version")
    everything = extract_jobs.quarantine_extract_lines(spark, small)
    assert Counter(map(tuple, quarantined.collect())) == Counter(map(tuple, everything.collect()))


def test_a_refresh_finds_its_deliveries_in_one_read(spark, small, scratch_dir, monkeypatch):
    looked_at = []
    for name in ("delivery_headers", "headerless_deliveries"):
        find = getattr(extracts, name)
        monkeypatch.setattr(extracts, name, lambda df, find=find: looked_at.extend(df.inputFiles()) or find(df))
    sources = tables.hotel_booking(spark, small), tables.customer_reservations(spark, small), tables.code_map(spark, small)
    merged_table.refresh(spark, f"{scratch_dir}/merged", tables.extract_lines(spark, small), *sources)
    assert looked_at and not [file for file in looked_at if "extract_lines" in file]
