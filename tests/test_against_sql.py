"""Every job that has a SQL statement of its result equals it on the test tables."""

from __future__ import annotations

import os

import pytest

from harmonia.plans import comparison, discovery, extracts, harmonise, merged_table, profiling, reports, streams
from tests.compare import assert_same
from tests.conftest import data_dir

# Jobs that clean hotel_booking strictly; on the odd tables they fail, as they must.
STRICT = {
    "clean_hotel_booking", "merge_bookings", "null_profile_merged", "profile_merged",
    "merged_source_coverage", "merge_reconciliation", "cancel_share_by_source",
    "arrival_coverage", "assemble_date_strict", "profile_cleaned", "guest_summary", "monthly_booking_report",
}

CASES = {
    "row_counts": (profiling.row_counts, profiling.ROW_COUNTS_SQL),
    "null_profile": (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    "columns_with_nulls": (profiling.columns_with_nulls, profiling.COLUMNS_WITH_NULLS_SQL),
    "distinct_profile": (profiling.distinct_profile, profiling.DISTINCT_PROFILE_SQL),
    "column_profile": (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    "type_histogram": (profiling.type_histogram, profiling.TYPE_HISTOGRAM_SQL),
    "cardinality_class": (profiling.cardinality_class, profiling.CARDINALITY_CLASS_SQL),
    "key_candidates": (profiling.key_candidates, profiling.KEY_CANDIDATES_SQL),
    "duplicate_rows": (profiling.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    "email_multiplicity": (profiling.email_multiplicity, profiling.EMAIL_MULTIPLICITY_SQL),
    "spelling_variants": (profiling.spelling_variants, profiling.SPELLING_VARIANTS_SQL),
    "null_like_values": (profiling.null_like_values, profiling.NULL_LIKE_VALUES_SQL),
    "low_cardinality_values": (profiling.low_cardinality_values, profiling.LOW_CARDINALITY_VALUES_SQL),
    "explore_sources": (profiling.explore_sources, profiling.EXPLORE_SOURCES_SQL),
    "schema_diff": (comparison.schema_diff, comparison.SCHEMA_DIFF_SQL),
    "type_mismatch": (comparison.type_mismatch, comparison.TYPE_MISMATCH_SQL),
    "type_histogram_compare": (comparison.type_histogram_compare, comparison.TYPE_HISTOGRAM_COMPARE_SQL),
    "castability_profile": (comparison.castability_profile, comparison.CASTABILITY_PROFILE_SQL),
    "shared_column_compare": (comparison.shared_column_compare, comparison.SHARED_COLUMN_COMPARE_SQL),
    "value_overlap": (comparison.value_overlap, comparison.VALUE_OVERLAP_SQL),
    "clean_hotel_booking": (harmonise.clean_hotel_booking, harmonise.CLEAN_HOTEL_BOOKING_SQL),
    "clean_customer_reservations": (
        harmonise.clean_customer_reservations,
        harmonise.CLEAN_CUSTOMER_RESERVATIONS_SQL,
    ),
    "merge_bookings": (harmonise.merge_bookings, harmonise.MERGE_BOOKINGS_SQL),
    "csv_roundtrip": (harmonise.csv_roundtrip, harmonise.CSV_ROUNDTRIP_SQL),
    "null_profile_merged": (harmonise.null_profile_merged, harmonise.NULL_PROFILE_MERGED_SQL),
    "profile_merged": (harmonise.profile_merged, harmonise.PROFILE_MERGED_SQL),
    "merged_source_coverage": (harmonise.merged_source_coverage, harmonise.MERGED_SOURCE_COVERAGE_SQL),
    "merge_reconciliation": (harmonise.merge_reconciliation, harmonise.MERGE_RECONCILIATION_SQL),
    "cancel_share_by_source": (harmonise.cancel_share_by_source, harmonise.CANCEL_SHARE_BY_SOURCE_SQL),
    "arrival_coverage": (harmonise.arrival_coverage, harmonise.ARRIVAL_COVERAGE_SQL),
    "period_overlap": (harmonise.period_overlap, harmonise.PERIOD_OVERLAP_SQL),
    "invalid_dates": (harmonise.invalid_dates, harmonise.INVALID_DATES_SQL),
    "map_month_code": (harmonise.map_month_code, harmonise.MAP_MONTH_CODE_SQL),
    "map_status_code": (harmonise.map_status_code, harmonise.MAP_STATUS_CODE_SQL),
    "unmapped_codes": (harmonise.unmapped_codes, harmonise.UNMAPPED_CODES_SQL),
    "assemble_date_strict": (harmonise.assemble_date_strict, harmonise.ASSEMBLE_DATE_STRICT_SQL),
    "assemble_date_lenient": (harmonise.assemble_date_lenient, harmonise.ASSEMBLE_DATE_LENIENT_SQL),
    "strict_violations": (harmonise.strict_violations, harmonise.STRICT_VIOLATIONS_SQL),
    "week_number_check": (harmonise.week_number_check, harmonise.WEEK_NUMBER_CHECK_SQL),
    "profile_cleaned": (harmonise.profile_cleaned, harmonise.PROFILE_CLEANED_SQL),
    "ingest_hotel_booking_extracts": (extracts.ingest_hotel_booking_extracts, extracts.INGEST_HOTEL_BOOKING_EXTRACTS_SQL),
    "ingest_reservation_extracts": (extracts.ingest_reservation_extracts, extracts.INGEST_RESERVATION_EXTRACTS_SQL),
    "quarantine_extract_lines": (extracts.quarantine_extract_lines, extracts.QUARANTINE_EXTRACT_LINES_SQL),
    "quarantine_summary": (extracts.quarantine_summary, extracts.QUARANTINE_SUMMARY_SQL),
    "extract_file_audit": (extracts.extract_file_audit, extracts.EXTRACT_FILE_AUDIT_SQL),
    "na_token_profile": (extracts.na_token_profile, extracts.NA_TOKEN_PROFILE_SQL),
    "infer_extract_types": (extracts.infer_extract_types, extracts.INFER_EXTRACT_TYPES_SQL),
    "profile_extracts": (extracts.profile_extracts, extracts.PROFILE_EXTRACTS_SQL),
    "unmapped_codes_extracts": (extracts.unmapped_codes_extracts, extracts.UNMAPPED_CODES_EXTRACTS_SQL),
    "invalid_dates_extracts": (extracts.invalid_dates_extracts, extracts.INVALID_DATES_EXTRACTS_SQL),
    "upsert_reservations": (extracts.upsert_reservations, extracts.UPSERT_RESERVATIONS_SQL),
    "reservation_history": (extracts.reservation_history, extracts.RESERVATION_HISTORY_SQL),
    "refresh_merged_bookings": (merged_table.refresh_merged_bookings, merged_table.REFRESH_MERGED_BOOKINGS_SQL),
    "explore_raw_extracts": (discovery.explore_raw_extracts, discovery.EXPLORE_RAW_EXTRACTS_SQL),
    "extract_schema_drift": (discovery.extract_schema_drift, discovery.EXTRACT_SCHEMA_DRIFT_SQL),
    "reservation_status_changes": (extracts.reservation_status_changes, extracts.RESERVATION_STATUS_CHANGES_SQL),
    "stream_merge_extracts": (streams.stream_merge_extracts, extracts.STREAM_MERGE_EXTRACTS_SQL),
    "stream_distinct_profile": (streams.stream_distinct_profile, extracts.STREAM_DISTINCT_PROFILE_SQL),
    "match_columns": (comparison.match_columns, comparison.MATCH_COLUMNS_SQL),
    "column_dependencies": (harmonise.column_dependencies, harmonise.COLUMN_DEPENDENCIES_SQL),
    "guest_summary": (reports.guest_summary, reports.GUEST_SUMMARY_SQL),
    "monthly_booking_report": (reports.monthly_booking_report, reports.MONTHLY_BOOKING_REPORT_SQL),
    "nightly_occupancy": (reports.nightly_occupancy, reports.NIGHTLY_OCCUPANCY_SQL),
    "numeric_summary": (reports.numeric_summary, reports.NUMERIC_SUMMARY_SQL),
    "stream_null_profile": (streams.stream_null_profile, extracts.STREAM_NULL_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, medium, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium), sql, medium)


LENIENT = sorted(n for n in CASES if n not in STRICT)


@pytest.mark.parametrize("name", LENIENT)
def test_job_equals_sql_on_odd_tables(spark, name):
    odd = os.path.join(data_dir(), "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
