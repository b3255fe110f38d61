"""Upserts and status changes against a replay of the deliveries in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from harmonia.operators import upsert
from harmonia.plans import extracts as extract_jobs
from harmonia.sources import extracts, tables
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, SOURCE_SCHEMAS

NAMES = SOURCE_SCHEMAS[CUSTOMER_RESERVATIONS].names


def _replay(base_rows, delivered_rows):
    table = {r["Booking_ID"]: tuple(r[c] for c in NAMES) for r in base_rows}
    order = sorted(delivered_rows, key=lambda r: (r["landed_at"], r["line_no"], r["file_name"]))
    for r in order:
        table[r["Booking_ID"]] = tuple(r[c] for c in NAMES)
    return table


def test_upsert_matches_replay_and_is_idempotent(spark, medium, scratch_dir):
    base = tables.customer_reservations(spark, medium)
    delivered = extracts.ingest(tables.extract_lines(spark, medium), CUSTOMER_RESERVATIONS, True)
    want = _replay(
        [r.asDict() for r in base.collect()], [r.asDict() for r in delivered.collect()]
    )
    latest = extract_jobs.latest_reservations(spark, medium)
    path = f"{scratch_dir}/reservations"
    upsert.create_table(base, path)
    upsert.merge_into(spark, path, latest, "Booking_ID")
    first = Counter(map(tuple, upsert.read_table(spark, path).select(*NAMES).collect()))
    assert first == Counter(want.values())
    upsert.merge_into(spark, path, latest, "Booking_ID")
    again = Counter(map(tuple, upsert.read_table(spark, path).select(*NAMES).collect()))
    assert again == first
    # A stopped upsert leaves a version without its mark of success: it is not read.
    base.limit(1).write.parquet(f"{path}/version=3/half")
    assert Counter(map(tuple, upsert.read_table(spark, path).select(*NAMES).collect())) == first


def test_snapshots_match_replays_up_to_their_time(spark, medium):
    base = [r.asDict() for r in tables.customer_reservations(spark, medium).collect()]
    delivered = extracts.ingest(tables.extract_lines(spark, medium), CUSTOMER_RESERVATIONS, True).collect()
    for as_of in (dt.datetime(2024, 1, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 9, 1)):
        moment = as_of.replace(tzinfo=dt.timezone.utc)
        want = _replay(base, [r.asDict() for r in delivered if r.landed_at.astimezone(dt.timezone.utc) <= moment])
        got = extract_jobs.reservations_as_of(spark, medium, moment)
        assert Counter(map(tuple, got.select(*NAMES).collect())) == Counter(want.values())


def test_status_changes_match_replay(spark, medium):
    base = {r.Booking_ID: r.booking_status for r in tables.customer_reservations(spark, medium).collect()}
    delivered = extracts.ingest(tables.extract_lines(spark, medium), CUSTOMER_RESERVATIONS, True).collect()
    versions = {k: [v] for k, v in base.items()}
    for r in sorted(delivered, key=lambda r: (r.landed_at, r.line_no, r.file_name)):
        versions.setdefault(r.Booking_ID, []).append(r.booking_status)
    want = {}
    for key, vs in versions.items():
        changes = sum(1 for x, y in zip(vs, vs[1:]) if x != y)
        if changes:
            want[key] = (len(vs), changes, vs[0], vs[-1])
    got = {
        r.Booking_ID: (r.versions, r.changes, r.first_status, r.last_status)
        for r in extract_jobs.reservation_status_changes(spark, medium).collect()
    }
    assert got == want


def test_status_changes_across_and_within_deliveries(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    base = spark.createDataFrame([("K1", "A"), ("K2", "A"), ("K3", None)], "Booking_ID string, booking_status string")
    # Made-up deliveries: K1 flips inside one delivery and across two; K2 never changes.
    delivered = spark.createDataFrame(
        [
            ("K1", "A", t1, 5, "f1"), ("K1", None, t1, 7, "f1"), ("K1", None, t1, 9, "f1"),
            ("K1", "B", t2, 2, "f2"), ("K1", "B", t2, 2, "f3"),
            ("K2", "A", t1, 3, "f1"), ("K2", "A", t2, 4, "f2"),
            ("K3", None, t2, 1, "f2"), ("K4", "X", t1, 1, "f1"), ("K4", "Y", t1, 2, "f1"),
        ],
        "Booking_ID string, booking_status string, landed_at timestamp, line_no bigint, file_name string",
    )
    got = {
        r.Booking_ID: (r.versions, r.changes, r.first_status, r.last_status)
        for r in upsert.status_changes(base, delivered, "Booking_ID", "booking_status", ("landed_at", "line_no", "file_name")).collect()
    }
    assert got == {"K1": (6, 2, "A", "B"), "K4": (2, 1, "X", "Y")}
