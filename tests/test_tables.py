"""Table reading helpers: pushed-down scans and work folders."""

from __future__ import annotations

import os

from harmonia.plans import comparison, extracts, profiling
from harmonia.sources import tables
from tests.conftest import data_dir


def test_extract_scans_read_one_source(spark):
    parsed = extracts.ingest_reservation_extracts(spark, os.path.join(data_dir(), "sf0.001"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(source,customer_reservations)") >= plan.count("FileScan parquet")


def test_schema_jobs_see_added_columns_and_changed_types(spark, small, scratch_dir):
    a = tables.hotel_booking(spark, small)
    a.selectExpr("*", "1 AS loyalty").withColumn("lead_time", a.lead_time.cast("string")).write.parquet(f"{scratch_dir}/hotel_booking.parquet")
    tables.customer_reservations(spark, small).write.parquet(f"{scratch_dir}/customer_reservations.parquet")
    assert ("loyalty", "a_only") in [tuple(r) for r in comparison.schema_diff(spark, scratch_dir).collect()]
    assert "lead_time" in [r.column for r in comparison.type_mismatch(spark, scratch_dir).collect()]
    count = lambda rows, dtype: next(r.n for r in rows if r.source == "hotel_booking" and r.dtype == dtype)
    before, after = (profiling.type_histogram(spark, f).collect() for f in (small, scratch_dir))
    assert count(after, "string") == count(before, "string") + 1


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    a, b = tables.work_folder(spark, "x"), tables.work_folder(spark, "x")
    assert a != b
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert a.startswith(base.rstrip("/"))
