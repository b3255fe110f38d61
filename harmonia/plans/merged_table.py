"""A merged booking table that is kept up to date with what is delivered.

The table starts from the stored bookings of both sources. Each refresh reads only the files
that no refresh has read before, adds their hotel bookings and lets the latest version of every
reservation win. The result is a new version beside the current one:

* ``state/version=N``: the merged rows with the delivery each came from;
* ``bookings/version=N``: the merged rows as CSV files with a header line;
* ``quarantine/version=N``: lines of the new files that cannot be parsed;
* ``files/version=N``: all files read so far. It is written last and completes the version, so
  a stopped refresh changes nothing and is made good by the next one.

Without new files a refresh changes nothing. A file counts once, whatever is delivered later
under its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import codes
from harmonia.operators import clean, merge, upsert
from harmonia.operators.profile import union_all
from harmonia.plans import sqltext
from harmonia.plans.extracts import DELIVERY_ORDER
from harmonia.plans.harmonise import MERGED_DROP
from harmonia.sources import csv_files, extracts, tables
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, HOTEL_BOOKING, SOURCE_SCHEMAS

ORIGIN = "source"


def _stacked(bookings: DataFrame, reservations: DataFrame, code_map: DataFrame) -> DataFrame:
    """Rows of both sources, cleaned without failing and stacked, with their delivery."""
    a = clean.clean_hotel_booking(bookings, codes.month_codes(code_map), strict=False, keep=DELIVERY_ORDER)
    b = clean.clean_customer_reservations(reservations, codes.status_codes(code_map), keep=DELIVERY_ORDER)
    return merge.stack_by_name([a, b], drop=MERGED_DROP, labels=[HOTEL_BOOKING, CUSTOMER_RESERVATIONS], label_column=ORIGIN)


def _undelivered(stored: DataFrame) -> DataFrame:
    types = {"landed_at": "timestamp", "line_no": "bigint", "file_name": "string"}
    return stored.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in DELIVERY_ORDER])


def refresh(
    spark: SparkSession, path: str, lines: DataFrame, bookings: DataFrame, reservations: DataFrame, code_map: DataFrame
) -> int:
    """Bring the table at ``path`` up to date with ``lines``; returns its version.

    ``bookings`` and ``reservations`` are the stored tables that a new table starts from.
    """
    now = upsert.latest_version(spark, f"{path}/files")
    opening = tables.stored_once(extracts.opening_lines(lines), "opening-lines")
    new = extracts.earliest_deliveries(extracts.delivery_headers(opening)).unionByName(extracts.headerless_deliveries(opening))
    if now >= 0:
        read = spark.read.parquet(f"{path}/files/version={now}")
        new = new.join(read, "file_name", "left_anti")
        if new.isEmpty():
            return now
    new = tables.stored_once(new, "new-files")
    body = extracts.data_lines(lines, new)
    parsed = {s: tables.stored_once(extracts.parse_source(body, s), f"parsed-{s}") for s in SOURCE_SCHEMAS}
    accepted = {s: extracts.accepted_rows(p, s, with_landed_at=True) for s, p in parsed.items()}
    rows = _stacked(accepted[HOTEL_BOOKING], accepted[CUSTOMER_RESERVATIONS], code_map)
    if now >= 0:
        current = spark.read.parquet(f"{path}/state/version={now}")
    else:
        current = _stacked(_undelivered(bookings), _undelivered(reservations), code_map)
    both = current.unionByName(rows)
    keyed = both.where(F.col(ORIGIN) == CUSTOMER_RESERVATIONS)
    latest = upsert.latest_versions(keyed, "Booking_ID", DELIVERY_ORDER, both.columns)
    version = f"version={now + 1}"
    state = both.where(F.col(ORIGIN) == HOTEL_BOOKING).unionByName(latest)
    state.write.mode("overwrite").parquet(f"{path}/state/{version}")
    written = spark.read.schema(state.schema).parquet(f"{path}/state/{version}").drop(ORIGIN, *DELIVERY_ORDER)
    csv_files.write_csv(written, f"{path}/bookings/{version}", replace=True)
    rejected = union_all(extracts.rejected_lines(p) for p in parsed.values())
    rejected.write.mode("overwrite").parquet(f"{path}/quarantine/{version}")
    files = new.select("file_name", "landed_at")
    files = files.unionByName(read) if now >= 0 else files
    files.write.mode("overwrite").parquet(f"{path}/files/{version}")
    return now + 1


def merged_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table at ``path``, as its CSV files hold them."""
    version = f"version={upsert.latest_version(spark, f'{path}/files')}"
    schema = spark.read.parquet(f"{path}/state/{version}").drop(ORIGIN, *DELIVERY_ORDER).schema
    return csv_files.read_csv(spark, f"{path}/bookings/{version}", schema)


def refresh_merged_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bookings of both sources and everything delivered since, merged: every hotel
    booking, and each reservation in its latest version."""
    path = tables.work_folder(spark, "merged-bookings")
    sources = tables.hotel_booking(spark, folder), tables.customer_reservations(spark, folder)
    refresh(spark, path, tables.extract_lines(spark, folder), *sources, tables.code_map(spark, folder))
    return merged_table(spark, path)


# DuckDB SQL stating what the job above returns, over the tables registered as views.

_A = "hotel, lead_time, arrival_year, arrival_month, stays_in_weekend_nights, stays_in_week_nights, market_segment_type, country, avg_price_per_room, email, booking_status, arrival_date_day_of_month"
_B = "Booking_ID, stays_in_weekend_nights, stays_in_week_nights, lead_time, arrival_year, arrival_month, arrival_date, market_segment_type, avg_price_per_room, booking_status"

REFRESH_MERGED_BOOKINGS_SQL = f"""
WITH {sqltext.EXTRACTS},
months AS (SELECT code, code_value FROM code_map WHERE code_set = 'arrival_month'),
statuses AS (SELECT code, code_value FROM code_map WHERE code_set = 'booking_status'),
a AS (SELECT {_A} FROM {HOTEL_BOOKING} UNION ALL SELECT {_A} FROM parsed_a WHERE reason IS NULL),
b AS (SELECT {_B}, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS line_no, NULL::VARCHAR AS file_name FROM {CUSTOMER_RESERVATIONS}
      UNION ALL SELECT {_B}, landed_at, line_no, file_name FROM parsed_b WHERE reason IS NULL),
latest AS (SELECT *, row_number() OVER (PARTITION BY Booking_ID ORDER BY landed_at DESC NULLS LAST, line_no DESC, file_name DESC) AS k FROM b)
SELECT a.hotel, a.lead_time, a.arrival_year, m.code_value AS arrival_month, a.stays_in_weekend_nights, a.stays_in_week_nights,
       a.market_segment_type, a.country, a.avg_price_per_room, a.email, a.booking_status AS is_canceled,
       a.arrival_date_day_of_month AS arrival_day, {sqltext.date_of('a.arrival_year', 'm.code_value', 'a.arrival_date_day_of_month')} AS arrival_date,
       NULL AS Booking_ID
FROM a LEFT JOIN months m ON a.arrival_month = m.code
UNION ALL
SELECT NULL, b.lead_time, b.arrival_year, b.arrival_month, b.stays_in_weekend_nights, b.stays_in_week_nights,
       b.market_segment_type, NULL, b.avg_price_per_room, NULL, s.code_value, b.arrival_date,
       {sqltext.date_of('b.arrival_year', 'b.arrival_month', 'b.arrival_date')}, b.Booking_ID
FROM latest b LEFT JOIN statuses s ON b.booking_status = s.code WHERE b.k = 1
"""
