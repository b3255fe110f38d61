"""The analyses that cleaning and merging the booking sources prepare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harmonia.operators import reports
from harmonia.plans import sqltext
from harmonia.plans.harmonise import cleaned_hotel_booking, merged_bookings
from harmonia.plans.merged_table import REFRESH_MERGED_BOOKINGS_SQL, refresh_merged_bookings
from harmonia.sources import tables
from harmonia.sources.schemas import SOURCE_SCHEMAS, type_name


def guest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, cancellations and first and last arrival of every guest of source A."""
    return reports.guest_summary(cleaned_hotel_booking(spark, folder))


def monthly_booking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, cancellations, nights and revenue per arrival month and market segment."""
    return reports.monthly_report(merged_bookings(spark, folder))


def nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms occupied, arrivals and revenue per night and hotel, deliveries included."""
    return reports.nightly_occupancy(refresh_merged_bookings(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Range, mean, spread and exact quartiles of every numeric column of both sources."""
    return reports.numeric_summary({s: tables.stored_table(spark, folder, s) for s in SOURCE_SCHEMAS})


# DuckDB SQL stating what the jobs above return, over the tables registered as views.

GUEST_SUMMARY_SQL = f"""
WITH {sqltext.CLEANED},
g AS (SELECT lower(regexp_replace(email, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS guest, is_canceled, arrival_date FROM clean_a)
SELECT guest, count(*) AS bookings, count(*) FILTER (WHERE is_canceled = 1) AS canceled,
       min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM g WHERE guest <> '' GROUP BY guest
"""

MONTHLY_BOOKING_REPORT_SQL = f"""
WITH {sqltext.CLEANED}
SELECT arrival_year, arrival_month, market_segment_type, count(*) AS bookings,
       count(*) FILTER (WHERE is_canceled = 1) AS canceled,
       CAST(coalesce(sum(stays_in_weekend_nights + stays_in_week_nights) FILTER (WHERE is_canceled = 0), 0) AS BIGINT) AS nights,
       coalesce(sum((stays_in_weekend_nights + stays_in_week_nights) * avg_price_per_room) FILTER (WHERE is_canceled = 0), 0) AS revenue
FROM merged GROUP BY ALL
"""

NIGHTLY_OCCUPANCY_SQL = f"""
WITH m AS ({REFRESH_MERGED_BOOKINGS_SQL}),
s AS (SELECT hotel, arrival_date, avg_price_per_room AS price,
             unnest(range(stays_in_weekend_nights + stays_in_week_nights)) AS after
      FROM m WHERE is_canceled = 0 AND arrival_date IS NOT NULL)
SELECT hotel, CAST(arrival_date + CAST(after AS INTEGER) AS DATE) AS night, count(*) AS rooms,
       count(*) FILTER (WHERE after = 0) AS arrivals, coalesce(sum(price), 0) AS revenue
FROM s GROUP BY hotel, night
"""

_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, '{f.name}' AS \"column\", CAST({sqltext.ident(f.name)} AS DOUBLE) AS v FROM {source}"
    for source, schema in SOURCE_SCHEMAS.items()
    for f in schema.fields
    if type_name(f.dataType) != "string"
)

NUMERIC_SUMMARY_SQL = f"""
WITH v AS ({_VALUES}),
c AS (SELECT *, cume_dist() OVER (PARTITION BY source, "column" ORDER BY v) AS share FROM v WHERE v IS NOT NULL)
SELECT source, "column", count(*) AS value_count, min(v) AS min, min(v) FILTER (WHERE share >= 0.25) AS q1,
       min(v) FILTER (WHERE share >= 0.5) AS median, min(v) FILTER (WHERE share >= 0.75) AS q3,
       max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
FROM c GROUP BY source, "column"
"""
