"""Profiling jobs on source tables without rows give the defined empty results."""

from __future__ import annotations

import os

import pytest

from harmonia.plans import comparison, profiling
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS_SCHEMA, HOTEL_BOOKING_SCHEMA


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("hotel_booking", HOTEL_BOOKING_SCHEMA), ("customer_reservations", CUSTOMER_RESERVATIONS_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_counts_and_profiles_of_empty_sources(spark, empty_folder):
    assert {(r.source, r.n) for r in profiling.row_counts(spark, empty_folder).collect()} == {
        ("hotel_booking", 0),
        ("customer_reservations", 0),
    }
    nulls = profiling.null_profile(spark, empty_folder).collect()
    assert len(nulls) == 23 and all(r.null_count == 0 and r.null_pct is None for r in nulls)
    prof = profiling.column_profile(spark, empty_folder).collect()
    assert len(prof) == 23 and all(r.row_count == 0 and r.distinct_count == 0 for r in prof)
    approx = profiling.distinct_profile_approx(spark, empty_folder).collect()
    assert len(approx) == 23 and all(r.distinct_count == 0 and r.uniqueness_pct is None for r in approx)
    assert {r["class"] for r in profiling.cardinality_class(spark, empty_folder).collect()} == {"low"}
    assert profiling.key_candidates(spark, empty_folder).count() == 0
    assert profiling.columns_with_nulls(spark, empty_folder).count() == 0
    dups = profiling.duplicate_rows(spark, empty_folder).collect()
    assert all((r.rows, r.distinct_rows, r.duplicate_rows, r.max_copies) == (0, 0, 0, 0) for r in dups)
    explore = {r.source: r for r in profiling.explore_sources(spark, empty_folder).collect()}
    assert explore["hotel_booking"].row_count == 0 and explore["hotel_booking"].column_count == 13
    assert explore["customer_reservations"].key_columns == 0
    assert profiling.email_multiplicity(spark, empty_folder).count() == 0
    assert profiling.low_cardinality_values(spark, empty_folder).count() == 0
    assert comparison.value_overlap(spark, empty_folder).where("a_only + b_only + both > 0").count() == 0
