"""Reports on bookings made up for these tests."""

from __future__ import annotations

import datetime as dt

from harmonia.operators import reports

BOOKINGS = (
    "hotel string, arrival_year int, arrival_month int, market_segment_type string, is_canceled int, arrival_date date, "
    "stays_in_weekend_nights int, stays_in_week_nights int, avg_price_per_room double, email string"
)
EVE = dt.date(2023, 12, 31)
ROWS = [
    ("Inn", 2023, 12, "Web", 0, EVE, 1, 1, 10.0, " Ann@x.example"),
    ("Inn", 2023, 12, "Web", 0, EVE, 1, 1, 10.0, "ann@X.example\t"),  # the same stay again
    ("Inn", 2023, 12, "Web", 1, EVE, 2, 2, 99.0, "ann@x.example"),  # canceled
    ("Inn", 2023, 12, "web", 0, None, 1, 0, 5.0, "bob@x.example"),  # its date does not exist
    ("Inn", 2024, 1, None, 0, dt.date(2024, 1, 1), 0, 1, None, "  "),
    (None, 2024, 1, None, None, dt.date(2024, 1, 1), None, 3, 7.0, None),
    (None, 2024, 1, None, 0, dt.date(2024, 1, 1), 0, 0, 7.0, None),
]


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_guests_are_known_by_any_spelling_of_their_email(spark):
    assert rows(reports.guest_summary(spark.createDataFrame(ROWS, BOOKINGS))) == {
        ("ann@x.example", 3, 1, EVE, EVE), ("bob@x.example", 1, 0, None, None)
    }


def test_monthly_report_counts_nights_of_kept_bookings(spark):
    assert rows(reports.monthly_report(spark.createDataFrame(ROWS, BOOKINGS))) == {
        (2023, 12, "Web", 3, 1, 4, 40.0), (2023, 12, "web", 1, 0, 1, 5.0), (2024, 1, None, 3, 0, 1, 0.0)
    }


def test_stays_fill_every_night_over_the_end_of_the_year(spark):
    assert rows(reports.nightly_occupancy(spark.createDataFrame(ROWS, BOOKINGS))) == {
        ("Inn", EVE, 2, 2, 20.0), ("Inn", dt.date(2024, 1, 1), 3, 1, 20.0)
    }


def test_quartiles_are_stored_values(spark):
    table = spark.createDataFrame([(i, float("nan") if i == 3 else None, "x") for i in (4, 1, 3, 2)], "n int, none double, s string")
    even = spark.createDataFrame([(v,) for v in [5.0] * 7 + [1.0] * 2 + [9.0]], "v double")
    got = {r.column: tuple(r)[2:] for r in reports.numeric_summary({"t": table, "u": even}).collect()}
    assert got["n"][:7] == (4, 1.0, 1.0, 2.0, 3.0, 4.0, 2.5)
    assert got["none"] == (0, None, None, None, None, None, None, None)
    assert got["v"][:6] == (10, 1.0, 5.0, 5.0, 5.0, 9.0)


def test_reports_of_no_bookings_are_empty(spark):
    none = spark.createDataFrame([], BOOKINGS)
    for report in (reports.guest_summary, reports.monthly_report, reports.nightly_occupancy):
        assert report(none).count() == 0
