"""Plan shapes the jobs rely on at scale, read from the physical plans."""

from __future__ import annotations

import re

from harmonia.plans import extracts as extract_jobs
from harmonia.plans import harmonise, profiling


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merged_table_shuffles_only_the_code_sets(spark, medium):
    plan = plan_text(harmonise.merged_bookings(spark, medium))
    # The only hash exchanges de-duplicate the small code sets before their broadcast;
    # neither source table is shuffled.
    keys = re.findall(r"hashpartitioning\((\w+)#", plan)
    assert keys and set(keys) == {"code"}
    assert plan.count("BroadcastExchange") == 2


def test_profiles_combine_before_the_shuffle(spark, medium):
    plan = plan_text(profiling.column_profile(spark, medium))
    assert "partial_count" in plan
    plan = plan_text(profiling.email_multiplicity(spark, medium))
    assert "partial_count" in plan
    assert "ReadSchema: struct<email:string>" in plan


def test_extract_headers_push_the_line_filter_to_the_scan(spark, medium):
    plan = plan_text(extract_jobs.ingest_hotel_booking_extracts(spark, medium))
    assert "EqualTo(line_no,1)" in plan
    assert re.search(r"Filter .*line_no#\d+L > 1.*\n.*FileScan", plan)


def test_upsert_picks_latest_versions_map_side(spark, medium):
    plan = plan_text(extract_jobs.latest_reservations(spark, medium))
    assert "partial_max_by" in plan
