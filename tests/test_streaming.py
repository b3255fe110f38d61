"""The landing stream gives the batch results, survives restarts and ignores re-deliveries."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from harmonia.functions.dates import utc_day
from harmonia.plans import extracts as extract_jobs
from harmonia.plans import harmonise, streams
from harmonia.sources import extracts, tables
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, HOTEL_BOOKING
from harmonia.streaming import landing


def _land(lines, folder, days):
    """Write the extract lines landed on the given UTC days into ``folder``, one file per day."""
    part = lines.where(utc_day(F.col("landed_at")).isin(days))
    part.coalesce(1).write.mode("append").parquet(folder)


def _batch_merged(spark, lines, code_map):
    a = extracts.ingest(lines, HOTEL_BOOKING)
    b = extracts.ingest(lines, CUSTOMER_RESERVATIONS)
    return landing.merged_from_accepted(a, b, code_map)


def test_stream_restarts_without_loss_or_repeats(spark, small, scratch_dir):
    lines = tables.extract_lines(spark, small)
    code_map = tables.code_map(spark, small)
    days = sorted({r[0] for r in lines.select(utc_day(F.col("landed_at"))).distinct().collect()})
    assert len(days) > 3
    landing_dir, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    outputs = (landing.MERGED, landing.QUARANTINE, landing.NULL_COUNTS, landing.EMAIL_SKETCHES)

    def run():
        q = landing.run_landing_stream(spark, landing_dir, out, ckpt, outputs, code_map, max_files=1)
        q.awaitTermination()

    half = len(days) // 2
    for day in days[:half]:
        _land(lines, landing_dir, [day])
    run()
    first_rows = landing.merged_rows(spark, out).count()
    run()  # restart with nothing new: nothing changes
    assert landing.merged_rows(spark, out).count() == first_rows
    for day in days[half:]:
        _land(lines, landing_dir, [day])
    # Every early delivery is delivered again three days later: same file, later landing.
    again = lines.where(utc_day(F.col("landed_at")).isin(days[:2])).withColumn(
        "landed_at", F.col("landed_at") + F.expr("INTERVAL 3 DAYS")
    )
    again.coalesce(1).write.mode("append").parquet(landing_dir)
    run()

    got = landing.merged_rows(spark, out)
    want = _batch_merged(spark, lines, code_map)
    assert sorted(got.columns) == sorted(want.columns)
    assert Counter(map(tuple, got.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))
    quarantined = landing.quarantined_lines(spark, out)
    assert Counter(map(tuple, quarantined.collect())) == Counter(map(tuple, extracts.quarantine(lines).collect()))

    counts = {(r.source, r.column): r for r in landing.null_profile(spark, out).collect()}
    for source in (HOTEL_BOOKING, CUSTOMER_RESERVATIONS):
        accepted = extracts.ingest(lines, source)
        n = accepted.count()
        rejected = extracts.quarantine(lines).where(F.col("source") == source).count()
        for column in accepted.columns[:-2]:
            row = counts[(source, column)]
            assert row.row_count == n and row.rejected_lines == rejected
            assert row.null_count == accepted.where(F.col(column).isNull()).count()

    emails = {r.landing_day: r for r in landing.email_days(spark, out).collect()}
    accepted_a = extracts.ingest(lines, HOTEL_BOOKING)
    first = extracts.earliest_deliveries(extracts.delivery_headers(lines)).select("file_name", "landed_at")
    exact = (
        accepted_a.join(first, "file_name")
        .groupBy(utc_day(F.col("landed_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("email").alias("emails"))
        .collect()
    )
    assert {r.day for r in exact} == set(emails)
    for r in exact:
        assert emails[r.day].rows == r.rows
        assert abs(emails[r.day].distinct_emails - r.emails) <= 0.1 * r.emails


def test_merged_rows_use_the_batch_cleaning(spark, small):
    merged = _batch_merged(spark, tables.extract_lines(spark, small), tables.code_map(spark, small))
    assert merged.columns == harmonise.merged_bookings(spark, small).columns + ["file_name", "line_no"]


@pytest.mark.parametrize("header_first", [True, False])
def test_stream_reads_deliveries_landing_over_several_files(spark, small, scratch_dir, header_first):
    lines = tables.extract_lines(spark, small)
    code_map = tables.code_map(spark, small)
    landing_dir, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # Every delivery lands in two parts: its header and first lines, and the rest; the
    # rest may land first.
    head, rest = lines.where(F.col("line_no") <= 40), lines.where(F.col("line_no") > 40)
    first, second = (head, rest) if header_first else (rest, head)
    first.coalesce(1).write.parquet(f"{landing_dir}/part=1")
    second.coalesce(1).write.parquet(f"{landing_dir}/part=2")
    q = landing.run_landing_stream(
        spark, landing_dir, out, ckpt, (landing.MERGED, landing.QUARANTINE), code_map, max_files=1
    )
    q.awaitTermination()
    got = landing.merged_rows(spark, out)
    want = _batch_merged(spark, lines, code_map)
    assert Counter(map(tuple, got.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))
    quarantined = landing.quarantined_lines(spark, out).select("file_name", "line_no", "source", "reason", "line")
    assert Counter(map(tuple, quarantined.collect())) == Counter(map(tuple, extracts.quarantine(lines).collect()))


def test_stream_jobs_read_a_table_of_part_files(spark, small, scratch_dir):
    tables.extract_lines(spark, small).repartition(3).write.parquet(f"{scratch_dir}/extract_lines.parquet")
    tables.code_map(spark, small).write.parquet(f"{scratch_dir}/code_map.parquet")
    for job in (streams.stream_merge_extracts, streams.stream_null_profile):
        one, parts = job(spark, small), job(spark, scratch_dir)
        assert Counter(map(tuple, parts.collect())) == Counter(map(tuple, one.collect()))
    one, parts = ({r[0]: r for r in streams.stream_distinct_emails_approx(spark, f).collect()} for f in (small, scratch_dir))
    assert {d: r.rows for d, r in parts.items()} == {d: r.rows for d, r in one.items()}
    assert all(abs(parts[d].distinct_emails - r.distinct_emails) <= 0.05 * r.distinct_emails + 1 for d, r in one.items())


def test_a_rerun_batch_replaces_what_a_stopped_one_left(spark, small, scratch_dir):
    lines, code_map = tables.extract_lines(spark, small), tables.code_map(spark, small)
    want = _batch_merged(spark, lines, code_map)
    # A made-up remnant of a stopped batch: some rows, but no mark of success.
    want.limit(100).write.parquet(f"{scratch_dir}/remnant")
    os.makedirs(f"{scratch_dir}/out/merged/batch_id=0")
    for name in os.listdir(f"{scratch_dir}/remnant"):
        if name.startswith("part-"):
            shutil.copy(f"{scratch_dir}/remnant/{name}", f"{scratch_dir}/out/merged/batch_id=0/{name}")
    landing.LandingBatchWriter(spark, f"{scratch_dir}/out", (landing.MERGED,), code_map)(lines, 0)
    got = landing.merged_rows(spark, f"{scratch_dir}/out").select(*want.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_exact_distinct_counts_survive_restarts_and_repeats(spark, small, scratch_dir):
    lines = tables.extract_lines(spark, small)
    days = sorted({r[0] for r in lines.select(utc_day(F.col("landed_at"))).distinct().collect()})
    landing_dir, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"

    def run():
        outputs = (landing.NULL_COUNTS, landing.VALUES)
        landing.run_landing_stream(spark, landing_dir, out, f"{scratch_dir}/ckpt", outputs).awaitTermination()
        landing.run_distinct_stream(spark, out, f"{scratch_dir}/distinct-ckpt").awaitTermination()
        return {tuple(r) for r in landing.distinct_profile(spark, out).collect()}

    _land(lines, landing_dir, days[: len(days) // 2])
    half = run()
    assert run() == half  # a restart without new files
    _land(lines, landing_dir, days[len(days) // 2 :])
    again = lines.where(utc_day(F.col("landed_at")) == days[0]).withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 9 DAYS"))
    again.coalesce(1).write.mode("append").parquet(landing_dir)
    columns = ("source", "column", "row_count", "distinct_count", "uniqueness_pct")
    assert run() == {tuple(r) for r in extract_jobs.profile_extracts(spark, small).select(*columns).collect()} != half


def test_a_batch_stopped_after_choosing_its_files_is_completed(spark, small, scratch_dir, monkeypatch):
    lines, code_map = tables.extract_lines(spark, small), tables.code_map(spark, small)
    writer = landing.LandingBatchWriter(spark, f"{scratch_dir}/out", (landing.MERGED, landing.QUARANTINE), code_map)
    with monkeypatch.context() as stopping:
        stopping.setattr(extracts, "accepted_rows", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            writer(lines, 0)
    writer(lines, 0)
    writer(lines, 0)  # a complete batch adds nothing when it is run again
    got, want = landing.merged_rows(spark, f"{scratch_dir}/out"), _batch_merged(spark, lines, code_map)
    assert Counter(map(tuple, got.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))


def test_a_batch_chooses_its_deliveries_once(spark, small, scratch_dir, monkeypatch):
    """Lines meet the few chosen deliveries as stored, so they are not shuffled to be parsed."""
    plans, parse = [], extracts.parse_source

    def parsed(body, source):
        plans.append(parse(body, source)._jdf.queryExecution().executedPlan().toString())
        return parse(body, source)

    monkeypatch.setattr(extracts, "parse_source", parsed)
    landing.LandingBatchWriter(spark, f"{scratch_dir}/out", (landing.NULL_COUNTS,))(tables.extract_lines(spark, small), 0)
    assert len(plans) == 2
    for plan in plans:
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "Window" not in plan
