"""Jobs over delivered CSV extract lines: ingest, quarantine, audit, profiles and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions import codes
from harmonia.functions.dates import utc_day
from harmonia.functions.inference import found_type, type_counts
from harmonia.functions.text import NULL_TOKENS
from harmonia.operators import clean, profile, upsert
from harmonia.plans import sqltext
from harmonia.sources import extracts, tables
from harmonia.sources.schemas import (
    CUSTOMER_RESERVATIONS,
    HOTEL_BOOKING,
    SOURCE_SCHEMAS,
    type_name,
)

# Versions of one reservation are ordered by delivery time, then line number, then file.
DELIVERY_ORDER = ("landed_at", "line_no", "file_name")


def ingest_hotel_booking_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hotel_booking rows from the delivered extract lines, with file_name and line_no."""
    return extracts.ingest(tables.extract_lines(spark, folder), HOTEL_BOOKING)


def ingest_reservation_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer_reservations rows from the delivered extract lines, with file_name,
    line_no and landed_at of the delivery read."""
    return extracts.ingest(tables.extract_lines(spark, folder), CUSTOMER_RESERVATIONS, True)


def quarantine_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered data line that cannot be parsed, with the reason, written to a
    quarantine table (Parquet); returns the rows written."""
    rejected = extracts.quarantine(tables.extract_lines(spark, folder))
    out = tables.work_folder(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def extract_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: deliveries, lateness, header oddities, accepted and rejected lines."""
    lines = tables.extract_lines(spark, folder)
    headers = extracts.delivery_headers(lines).unionByName(extracts.headerless_deliveries(lines))
    # One window per file over its few deliveries gives the delivery count and the earliest
    # delivery's header in one read of the header lines.
    per_file = Window.partitionBy("file_name")
    first = (
        headers.withColumn("deliveries", F.count(F.lit(1)).over(per_file))
        .withColumn("__n", F.row_number().over(per_file.orderBy("landed_at")))
        .where(F.col("__n") == 1)
        .drop("__n")
    )
    parsed = profile.union_all(
        extracts.parse_source(extracts.data_lines(lines.where(F.col("source") == s), first.drop("deliveries")), s).select("file_name", "reason")
        for s in SOURCE_SCHEMAS
    )
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    named_day = F.try_to_date(F.regexp_extract("file_name", r"_([0-9]{8})_[0-9]+\.csv$", 1), "yyyyMMdd")
    return first.join(counts, "file_name", "left").select(
        "file_name",
        "source",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("landed_at").alias("first_landed_at"),
        F.datediff(utc_day(F.col("landed_at")), named_day).alias("late_days"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "header_reordered",
        "index_column",
    )


def na_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered column: fields, empty fields and fields holding a null token."""
    fields = extracts.delivered_fields(tables.extract_lines(spark, folder))
    v = F.col("value")
    return fields.groupBy("source", "column").agg(
        F.count(v).alias("fields"),
        F.count_if(v == F.lit("")).alias("empty_fields"),
        F.count_if(v.isin(*NULL_TOKENS)).alias("token_fields"),
    )


def infer_extract_types(spark: SparkSession, folder: str) -> DataFrame:
    """A type per delivered column inferred from its text (only empty fields are null),
    against the declared type."""
    fields = extracts.delivered_fields(tables.extract_lines(spark, folder))
    present = F.when(F.col("value") != F.lit(""), F.col("value"))
    found = fields.groupBy("source", "column").agg(*type_counts(present))
    declared_rows = [
        (source, f.name, type_name(f.dataType))
        for source, schema in SOURCE_SCHEMAS.items()
        for f in schema.fields
    ]
    declared = profile.literal_rows(
        spark,
        declared_rows,
        T.StructType(
            [
                T.StructField("source", T.StringType()),
                T.StructField("column", T.StringType()),
                T.StructField("declared_type", T.StringType()),
            ]
        ),
    )
    return (
        found.select("source", "column", found_type().alias("inferred_type"))
        .join(declared, ["source", "column"], "left")
        .select(
            "source",
            "column",
            "inferred_type",
            "declared_type",
            F.coalesce(F.col("inferred_type") == F.col("declared_type"), F.lit(False)).alias("agrees"),
        )
    )


def _accepted(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    lines = tables.extract_lines(spark, folder)
    return {
        HOTEL_BOOKING: extracts.ingest(lines, HOTEL_BOOKING),
        CUSTOMER_RESERVATIONS: extracts.ingest(lines, CUSTOMER_RESERVATIONS, True),
    }


def profile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the rows accepted from the extracts, per source."""
    accepted = _accepted(spark, folder)
    sources = {s: df.select(*SOURCE_SCHEMAS[s].names) for s, df in accepted.items()}
    return profile.column_profile(spark, sources).select(
        "source", "column", "row_count", "null_count", "null_pct", "distinct_count", "uniqueness_pct"
    )


def unmapped_codes_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Month names and status words in accepted extract rows that match no code, with files."""
    accepted = _accepted(spark, folder)
    return clean.unmapped_codes(
        [
            (HOTEL_BOOKING, accepted[HOTEL_BOOKING], "arrival_month", codes.month_codes(tables.code_map(spark, folder))),
            (
                CUSTOMER_RESERVATIONS,
                accepted[CUSTOMER_RESERVATIONS],
                "booking_status",
                codes.status_codes(tables.code_map(spark, folder)),
            ),
        ],
        with_files=True,
    )


def invalid_dates_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted extract rows whose complete date parts name no real date."""
    accepted = _accepted(spark, folder)
    months = codes.month_codes(tables.code_map(spark, folder))
    a = clean.with_month_number(accepted[HOTEL_BOOKING], months)
    return clean.invalid_dates(
        [
            (HOTEL_BOOKING, a, "arrival_year", "__month", "arrival_date_day_of_month"),
            (
                CUSTOMER_RESERVATIONS,
                accepted[CUSTOMER_RESERVATIONS],
                "arrival_year",
                "arrival_month",
                "arrival_date",
            ),
        ]
    )


def latest_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered row of every Booking_ID (latest landed_at, then line number, then file)."""
    delivered = extracts.ingest(tables.extract_lines(spark, folder), CUSTOMER_RESERVATIONS, True)
    return upsert.latest_versions(
        delivered, "Booking_ID", DELIVERY_ORDER, SOURCE_SCHEMAS[CUSTOMER_RESERVATIONS].names
    )


def upsert_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Store the reservation table, apply the delivered reservations to it in place (the
    latest delivery of each Booking_ID replaces or adds its row), and return the table."""
    path = tables.work_folder(spark, "reservations")
    upsert.create_table(tables.customer_reservations(spark, folder), path)
    upsert.merge_into(spark, path, tables.stored_once(latest_reservations(spark, folder), "latest"), "Booking_ID")
    return upsert.read_table(spark, path)


def reservations_as_of(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    """The reservation table as it stood at ``as_of``: the base table with the latest
    delivery of each Booking_ID among those landed by then."""
    delivered = extracts.ingest(tables.extract_lines(spark, folder), CUSTOMER_RESERVATIONS, True)
    landed = delivered.where((F.col("landed_at") <= F.lit(as_of)) & F.col("Booking_ID").isNotNull())
    names = SOURCE_SCHEMAS[CUSTOMER_RESERVATIONS].names
    latest = upsert.latest_versions(landed, "Booking_ID", DELIVERY_ORDER, names)
    return upsert.upsert(tables.customer_reservations(spark, folder), tables.stored_once(latest, "latest"), "Booking_ID")


def reservation_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The reservation table as of the start of April 2025 (UTC)."""
    return reservations_as_of(spark, folder, dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc))


def reservation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every reservation, from the base table and the deliveries, with the
    time span in which it was current."""
    delivered = extracts.ingest(tables.extract_lines(spark, folder), CUSTOMER_RESERVATIONS, True)
    names = SOURCE_SCHEMAS[CUSTOMER_RESERVATIONS].names
    return upsert.history(tables.customer_reservations(spark, folder), delivered, "Booking_ID", DELIVERY_ORDER, names)


def reservation_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations whose status changed between the base table and later deliveries."""
    delivered = extracts.ingest(tables.extract_lines(spark, folder), CUSTOMER_RESERVATIONS, True)
    return upsert.status_changes(
        tables.customer_reservations(spark, folder),
        delivered,
        "Booking_ID",
        "booking_status",
        DELIVERY_ORDER,
    ).select("Booking_ID", "versions", "changes", "first_status", "last_status")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected extract lines per source, reason and UTC landing day of the delivery read,
    with the files they came from: delivery quality over time."""
    lines = tables.extract_lines(spark, folder)
    headers = extracts.earliest_deliveries(extracts.delivery_headers(lines))
    headers = headers.unionByName(extracts.headerless_deliveries(lines))
    rejected = profile.union_all(
        extracts.parse_source(extracts.data_lines(lines.where(F.col("source") == s), headers), s).where(F.col("reason").isNotNull()).select(
            "source", "reason", "file_name", "landed_at"
        )
        for s in SOURCE_SCHEMAS
    )
    return rejected.groupBy("source", "reason", utc_day(F.col("landed_at")).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


# DuckDB SQL stating what the jobs above return, over the tables registered as views.

_A_COLS = ", ".join(sqltext.ident(c) for c in SOURCE_SCHEMAS[HOTEL_BOOKING].names)
_B_COLS = ", ".join(sqltext.ident(c) for c in SOURCE_SCHEMAS[CUSTOMER_RESERVATIONS].names)

INGEST_HOTEL_BOOKING_EXTRACTS_SQL = f"""
WITH {sqltext.EXTRACTS}
SELECT {_A_COLS}, file_name, line_no FROM parsed_a WHERE reason IS NULL
"""

INGEST_RESERVATION_EXTRACTS_SQL = f"""
WITH {sqltext.EXTRACTS}
SELECT {_B_COLS}, file_name, line_no, landed_at FROM parsed_b WHERE reason IS NULL
"""

QUARANTINE_EXTRACT_LINES_SQL = f"""
WITH {sqltext.EXTRACTS}
SELECT file_name, line_no, source, reason, line FROM parsed_a WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, source, reason, line FROM parsed_b WHERE reason IS NOT NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {sqltext.EXTRACTS},
r AS (SELECT source, reason, file_name, landed_at FROM parsed_a WHERE reason IS NOT NULL
      UNION ALL
      SELECT source, reason, file_name, landed_at FROM parsed_b WHERE reason IS NOT NULL)
SELECT source, reason, CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, count(*) AS lines,
       count(DISTINCT file_name) AS files
FROM r GROUP BY ALL
"""

EXTRACT_FILE_AUDIT_SQL = f"""
WITH {sqltext.EXTRACTS},
per_file AS (SELECT file_name, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed_at
             FROM extract_lines WHERE line_no = 1 GROUP BY file_name),
lines AS (SELECT file_name, reason FROM parsed_a UNION ALL SELECT file_name, reason FROM parsed_b),
counts AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM lines GROUP BY file_name)
SELECT p.file_name, h.source, p.deliveries, p.first_landed_at,
       CAST(CAST(timezone('UTC', p.first_landed_at) AS DATE)
            - strptime(regexp_extract(p.file_name, '_([0-9]{{8}})_[0-9]+\\.csv$', 1), '%Y%m%d')::DATE AS INTEGER) AS late_days,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.rejected, 0) AS rejected, h.header_reordered, h.index_column
FROM per_file p JOIN header_checks h ON p.file_name = h.file_name
LEFT JOIN counts c ON p.file_name = c.file_name
"""

_WELL_FORMED_FIELDS = """
fields_by_name AS (
  SELECT source, unnest(names) AS "column", unnest(fields) AS value
  FROM split_lines WHERE quotes_ok AND len(fields) = header_fields)
"""

NA_TOKEN_PROFILE_SQL = f"""
WITH {sqltext.DELIVERIES}, {_WELL_FORMED_FIELDS}
SELECT source, "column", count(*) AS fields, count(*) FILTER (WHERE value = '') AS empty_fields,
       count(*) FILTER (WHERE value IN ('NA', 'NULL', 'nan')) AS token_fields
FROM fields_by_name WHERE "column" <> '' GROUP BY source, "column"
"""

_DECLARED_TYPES = ", ".join(
    f"('{s}', '{f.name}', '{type_name(f.dataType)}')"
    for s, schema in SOURCE_SCHEMAS.items()
    for f in schema.fields
)

INFER_EXTRACT_TYPES_SQL = f"""
WITH {sqltext.DELIVERIES}, {_WELL_FORMED_FIELDS},
flags AS (
  SELECT source, "column",
         count(*) FILTER (WHERE value <> '') AS present,
         count(*) FILTER (WHERE value <> '' AND NOT (regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL)) AS not_int,
         count(*) FILTER (WHERE value <> '' AND NOT (regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)) AS not_bigint,
         count(*) FILTER (WHERE value <> '' AND NOT regexp_full_match(value, '-?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?')) AS not_double,
         count(*) FILTER (WHERE value <> '' AND lower(value) NOT IN ('true', 'false')) AS not_boolean
  FROM fields_by_name WHERE "column" <> '' GROUP BY source, "column"),
declared(source, "column", declared_type) AS (VALUES {_DECLARED_TYPES}),
inferred AS (
  SELECT source, "column",
         CASE WHEN present = 0 THEN 'string' WHEN not_int = 0 THEN 'int' WHEN not_bigint = 0 THEN 'bigint'
              WHEN not_double = 0 THEN 'double' WHEN not_boolean = 0 THEN 'boolean' ELSE 'string' END AS inferred_type
  FROM flags)
SELECT i.source, i."column", i.inferred_type, d.declared_type, coalesce(i.inferred_type = d.declared_type, false) AS agrees
FROM inferred i LEFT JOIN declared d ON i.source = d.source AND i."column" = d."column"
"""

PROFILE_EXTRACTS_SQL = (
    f"WITH {sqltext.EXTRACTS},\n"
    f"acc_a AS (SELECT * FROM parsed_a WHERE reason IS NULL), acc_b AS (SELECT * FROM parsed_b WHERE reason IS NULL),\n"
    f"s AS ({sqltext.column_stats('acc_a', list(SOURCE_SCHEMAS[HOTEL_BOOKING].names), source=HOTEL_BOOKING)}\n"
    f"UNION ALL\n{sqltext.column_stats('acc_b', list(SOURCE_SCHEMAS[CUSTOMER_RESERVATIONS].names), source=CUSTOMER_RESERVATIONS)})\n"
    f"SELECT source, \"column\", row_count, null_count, {sqltext.pct('null_count', 'row_count')} AS null_pct,\n"
    f"       distinct_count, {sqltext.pct('distinct_count', 'row_count')} AS uniqueness_pct FROM s"
)

UNMAPPED_CODES_EXTRACTS_SQL = f"""
WITH {sqltext.EXTRACTS},
months AS (SELECT code FROM code_map WHERE code_set = 'arrival_month'),
statuses AS (SELECT code FROM code_map WHERE code_set = 'booking_status')
SELECT '{HOTEL_BOOKING}' AS source, 'arrival_month' AS "column", arrival_month AS value, count(*) AS n,
       count(DISTINCT file_name) AS files
FROM parsed_a WHERE reason IS NULL AND (arrival_month IS NULL OR arrival_month NOT IN (SELECT code FROM months))
GROUP BY arrival_month
UNION ALL
SELECT '{CUSTOMER_RESERVATIONS}', 'booking_status', booking_status, count(*), count(DISTINCT file_name)
FROM parsed_b WHERE reason IS NULL AND (booking_status IS NULL OR booking_status NOT IN (SELECT code FROM statuses))
GROUP BY booking_status
"""

INVALID_DATES_EXTRACTS_SQL = f"""
WITH {sqltext.EXTRACTS},
months AS (SELECT code, code_value FROM code_map WHERE code_set = 'arrival_month'),
u AS (SELECT '{HOTEL_BOOKING}' AS source, a.arrival_year AS y, m.code_value AS mo, a.arrival_date_day_of_month AS d
      FROM parsed_a a LEFT JOIN months m ON a.arrival_month = m.code WHERE a.reason IS NULL
      UNION ALL
      SELECT '{CUSTOMER_RESERVATIONS}', arrival_year, arrival_month, arrival_date FROM parsed_b WHERE reason IS NULL)
SELECT source, y AS arrival_year, mo AS arrival_month, count(*) AS n FROM u
WHERE y IS NOT NULL AND mo IS NOT NULL AND d IS NOT NULL AND mo BETWEEN 1 AND 12
  AND {sqltext.date_of('y', 'mo', 'd')} IS NULL
GROUP BY source, y, mo
"""

UPSERT_RESERVATIONS_SQL = f"""
WITH {sqltext.EXTRACTS},
latest AS (
  SELECT {_B_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY Booking_ID ORDER BY landed_at DESC, line_no DESC, file_name DESC) AS k
    FROM parsed_b WHERE reason IS NULL) WHERE k = 1)
SELECT * FROM latest
UNION ALL
SELECT {_B_COLS} FROM {CUSTOMER_RESERVATIONS} WHERE Booking_ID NOT IN (SELECT Booking_ID FROM latest)
"""

RESERVATION_HISTORY_SQL = f"""
WITH {sqltext.EXTRACTS},
v AS (SELECT {_B_COLS}, NULL::TIMESTAMPTZ AS valid_from FROM {CUSTOMER_RESERVATIONS}
      UNION ALL
      SELECT {_B_COLS}, landed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY Booking_ID, landed_at ORDER BY line_no DESC, file_name DESC) AS k
        FROM parsed_b WHERE reason IS NULL) WHERE k = 1)
SELECT *, lead(valid_from) OVER (PARTITION BY Booking_ID ORDER BY valid_from NULLS FIRST) AS valid_to
FROM v WHERE Booking_ID IS NOT NULL
"""

RESERVATION_STATUS_CHANGES_SQL = f"""
WITH {sqltext.EXTRACTS},
v AS (SELECT Booking_ID, booking_status, 0 AS r, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS line_no, NULL::VARCHAR AS file_name
      FROM {CUSTOMER_RESERVATIONS}
      UNION ALL
      SELECT Booking_ID, booking_status, 1, landed_at, line_no, file_name FROM parsed_b WHERE reason IS NULL),
o AS (SELECT *, row_number() OVER w AS pos, lag(booking_status) OVER w AS prev,
             count(*) OVER (PARTITION BY Booking_ID) AS versions
      FROM v WINDOW w AS (PARTITION BY Booking_ID ORDER BY r, landed_at, line_no, file_name)),
g AS (SELECT Booking_ID, max(versions) AS versions,
             count(*) FILTER (WHERE pos > 1 AND booking_status IS DISTINCT FROM prev) AS changes,
             list(booking_status ORDER BY pos)[1] AS first_status,
             list(booking_status ORDER BY pos DESC)[1] AS last_status
      FROM o GROUP BY Booking_ID)
SELECT * FROM g WHERE changes > 0
"""

STREAM_MERGE_EXTRACTS_SQL = f"""
WITH {sqltext.EXTRACTS},
months AS (SELECT code, code_value FROM code_map WHERE code_set = 'arrival_month'),
statuses AS (SELECT code, code_value FROM code_map WHERE code_set = 'booking_status')
SELECT a.hotel, a.lead_time, a.arrival_year, m.code_value AS arrival_month, a.stays_in_weekend_nights,
       a.stays_in_week_nights, a.market_segment_type, a.country, a.avg_price_per_room, a.email,
       a.booking_status AS is_canceled, a.arrival_date_day_of_month AS arrival_day,
       {sqltext.date_of('a.arrival_year', 'm.code_value', 'a.arrival_date_day_of_month')} AS arrival_date,
       CAST(NULL AS VARCHAR) AS Booking_ID, a.file_name, a.line_no
FROM parsed_a a LEFT JOIN months m ON a.arrival_month = m.code WHERE a.reason IS NULL
UNION ALL
SELECT NULL, b.lead_time, b.arrival_year, b.arrival_month, b.stays_in_weekend_nights, b.stays_in_week_nights,
       b.market_segment_type, NULL, b.avg_price_per_room, NULL, s.code_value, b.arrival_date,
       {sqltext.date_of('b.arrival_year', 'b.arrival_month', 'b.arrival_date')}, b.Booking_ID, b.file_name, b.line_no
FROM parsed_b b LEFT JOIN statuses s ON b.booking_status = s.code WHERE b.reason IS NULL
"""


def _stream_null_sql(source: str, view: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{source}' AS source, '{c}' AS \"column\", count(*) FILTER (WHERE reason IS NULL) AS row_count, "
        f"count(*) FILTER (WHERE reason IS NULL AND {sqltext.ident(c)} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines FROM {view}"
        for c in SOURCE_SCHEMAS[source].names
    )


STREAM_NULL_PROFILE_SQL = (
    f"WITH {sqltext.EXTRACTS}\n"
    + _stream_null_sql(HOTEL_BOOKING, "parsed_a")
    + "\nUNION ALL\n"
    + _stream_null_sql(CUSTOMER_RESERVATIONS, "parsed_b")
)

STREAM_DISTINCT_PROFILE_SQL = (
    f"SELECT source, \"column\", row_count, distinct_count, uniqueness_pct FROM ({PROFILE_EXTRACTS_SQL}) WHERE row_count > 0"
)
