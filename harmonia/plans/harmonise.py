"""Clean both booking sources to one shape and stack them into one booking table,
with the checks that show what cleaning would otherwise hide silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import codes as code_fns
from harmonia.functions.dates import date_of
from harmonia.operators import clean, keys, merge, profile
from harmonia.plans import sqltext
from harmonia.sources import csv_files, tables
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, HOTEL_BOOKING

MERGED_DROP = ("arrival_date_week_number",)


def cleaned_hotel_booking(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Source A cleaned (strictly by default), lazily, without writing."""
    months = code_fns.month_codes(tables.code_map(spark, folder))
    return clean.clean_hotel_booking(tables.hotel_booking(spark, folder), months, strict)


def cleaned_customer_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Source B cleaned leniently, lazily, without writing."""
    statuses = code_fns.status_codes(tables.code_map(spark, folder))
    return clean.clean_customer_reservations(tables.customer_reservations(spark, folder), statuses)


def merged_bookings(spark: SparkSession, folder: str, labelled: bool = False) -> DataFrame:
    """Both cleaned sources stacked by name, week number dropped; no shuffle.

    With ``labelled`` a ``source`` column names the table each row came from.
    """
    a = cleaned_hotel_booking(spark, folder)
    b = cleaned_customer_reservations(spark, folder)
    labels = [HOTEL_BOOKING, CUSTOMER_RESERVATIONS] if labelled else None
    return merge.stack_by_name([a, b], drop=MERGED_DROP, labels=labels)


def clean_hotel_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Source A cleaned strictly and written as CSV; returns the rows written.

    Fails, writing nothing, on an unmapped month, a missing date part or an impossible date.
    """
    out = tables.work_folder(spark, "clean_hotel_booking")
    return csv_files.write_and_read_back(spark, cleaned_hotel_booking(spark, folder), out)


def clean_customer_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Source B cleaned leniently and written as CSV; returns the rows written."""
    out = tables.work_folder(spark, "clean_customer_reservations")
    return csv_files.write_and_read_back(spark, cleaned_customer_reservations(spark, folder), out)


def merge_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both sources, write each as CSV, stack them by column name and write the
    merged table as CSV; returns the merged rows written.

    The type check of the stack runs on the schemas before any data is read. The stack
    cleans the columnar sources again rather than parsing the cleaned CSV back: a second
    columnar read and the cheap cleaning cost less than CSV parsing, whose files are read
    one task each. A failing strict check stops the first write, so nothing is written.
    """
    a = cleaned_hotel_booking(spark, folder)
    b = cleaned_customer_reservations(spark, folder)
    merge.check_stackable([a.drop(*MERGED_DROP), b])
    base = tables.work_folder(spark, "merge_bookings")
    csv_files.write_csv(a, f"{base}/hotel_booking")
    csv_files.write_csv(b, f"{base}/customer_reservations")
    merged = merge.stack_by_name([a, b], drop=MERGED_DROP)
    return csv_files.write_and_read_back(spark, merged, f"{base}/merged")


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write hotel_booking as CSV and read it back with its declared schema."""
    out = tables.work_folder(spark, "csv_roundtrip")
    return csv_files.write_and_read_back(spark, tables.hotel_booking(spark, folder), out)


def null_profile_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and percentage of every merged column."""
    counts = profile.null_counts({"merged": merged_bookings(spark, folder)})
    return counts.select(
        "column",
        "row_count",
        "null_count",
        profile.percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
    )


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of columns of each cleaned source, how many rows keep the first from
    determining the second, so that a merge may drop what another column tells."""
    cleaned = {
        HOTEL_BOOKING: cleaned_hotel_booking(spark, folder, strict=False),
        CUSTOMER_RESERVATIONS: cleaned_customer_reservations(spark, folder),
    }
    return profile.union_all(keys.dependencies(df).select(F.lit(s).alias("source"), "*") for s, df in cleaned.items())


def profile_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Type, nulls and exact distinct values per merged column."""
    prof = profile.column_profile(spark, {"merged": merged_bookings(spark, folder)})
    return prof.select(
        "column", "dtype", "row_count", "null_count", "null_pct", "distinct_count", "uniqueness_pct"
    )


def merged_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every merged column split by the source of each row."""
    merged = merged_bookings(spark, folder, labelled=True)
    cols = [c for c in merged.columns if c != "source"]
    per_source = merged.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(cols)]
    )
    return per_source.select("source", "rows", F.inline(entries)).select(
        "source", "column", "rows", "null_count"
    )


def merge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out of the merge per source, with null dates, null cancel flags and
    status words that did not map."""
    merged = merged_bookings(spark, folder, labelled=True)
    out = merged.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("arrival_date").isNull()).alias("null_arrival_date"),
        F.count_if(F.col("is_canceled").isNull()).alias("null_is_canceled"),
    )
    statuses = code_fns.status_codes(tables.code_map(spark, folder))
    b = code_fns.lookup(
        tables.customer_reservations(spark, folder), "booking_status", statuses, "__status"
    )
    a = tables.hotel_booking(spark, folder)
    rows_in = (
        a.agg(F.count(F.lit(1)).alias("rows_in"), F.lit(0).cast("bigint").alias("unmapped_status"))
        .select(F.lit(HOTEL_BOOKING).alias("source"), "rows_in", "unmapped_status")
        .unionByName(
            b.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(F.col("booking_status").isNotNull() & F.col("__status").isNull()).alias(
                    "unmapped_status"
                ),
            ).select(F.lit(CUSTOMER_RESERVATIONS).alias("source"), "rows_in", "unmapped_status")
        )
    )
    return rows_in.join(out, "source", "left").select(
        "source",
        "rows_in",
        F.coalesce("rows_out", F.lit(0)).alias("rows_out"),
        F.coalesce("null_arrival_date", F.lit(0)).alias("null_arrival_date"),
        F.coalesce("null_is_canceled", F.lit(0)).alias("null_is_canceled"),
        "unmapped_status",
    )


def cancel_share_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Canceled, not canceled and unknown bookings per source after harmonisation."""
    merged = merged_bookings(spark, folder, labelled=True)
    flag = F.col("is_canceled")
    agg = merged.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag == 1).alias("canceled"),
        F.count_if(flag == 0).alias("not_canceled"),
    )
    return agg.select(
        "source",
        "rows",
        "canceled",
        "not_canceled",
        (F.col("rows") - F.col("canceled") - F.col("not_canceled")).alias("unknown"),
        profile.percent(F.col("canceled"), F.col("canceled") + F.col("not_canceled")).alias(
            "canceled_pct"
        ),
    )


def arrival_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source, arrival year and month number, with how many have a real date."""
    merged = merged_bookings(spark, folder, labelled=True)
    return merged.groupBy("source", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("n"), F.count("arrival_date").alias("valid_dates")
    )


def _lenient_dates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    months = code_fns.month_codes(tables.code_map(spark, folder))
    a = clean.with_month_number(tables.hotel_booking(spark, folder), months)
    a_dates = a.select(
        date_of("arrival_year", "__month", "arrival_date_day_of_month").alias("arrival_date")
    )
    b = tables.customer_reservations(spark, folder)
    b_dates = b.select(
        date_of("arrival_year", "arrival_month", "arrival_date").alias("arrival_date")
    )
    return a_dates, b_dates


def period_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest arrival date of each source and whether the periods overlap."""
    return clean.period_overlap(*_lenient_dates(spark, folder))


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose complete date parts name no real date, per source, year and month."""
    months = code_fns.month_codes(tables.code_map(spark, folder))
    a = clean.with_month_number(tables.hotel_booking(spark, folder), months)
    b = tables.customer_reservations(spark, folder)
    return clean.invalid_dates(
        [
            (HOTEL_BOOKING, a, "arrival_year", "__month", "arrival_date_day_of_month"),
            (CUSTOMER_RESERVATIONS, b, "arrival_year", "arrival_month", "arrival_date"),
        ]
    )


def map_month_code(spark: SparkSession, folder: str) -> DataFrame:
    """Month names of A with their month number and row counts."""
    months = code_fns.month_codes(tables.code_map(spark, folder))
    return clean.code_counts(tables.hotel_booking(spark, folder), "arrival_month", months)


def map_status_code(spark: SparkSession, folder: str) -> DataFrame:
    """Status words of B with their 0/1 value and row counts."""
    statuses = code_fns.status_codes(tables.code_map(spark, folder))
    return clean.code_counts(tables.customer_reservations(spark, folder), "booking_status", statuses)


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Month names of A and status words of B that match no code exactly."""
    return clean.unmapped_codes(
        [
            (HOTEL_BOOKING, tables.hotel_booking(spark, folder), "arrival_month", code_fns.month_codes(tables.code_map(spark, folder))),
            (
                CUSTOMER_RESERVATIONS,
                tables.customer_reservations(spark, folder),
                "booking_status",
                code_fns.status_codes(tables.code_map(spark, folder)),
            ),
        ]
    )


def assemble_date_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (year, month name, day) of A with their date and rows; fails on any row
    with a missing part, an unmapped month or an impossible date."""
    months = code_fns.month_codes(tables.code_map(spark, folder))
    a = clean.with_month_number(tables.hotel_booking(spark, folder), months)
    checked = a.where(clean.fail_on(clean.strict_reason(a), clean.STRICT_FAILURE))
    keys = ["arrival_year", "arrival_month", "arrival_date_day_of_month"]
    return checked.groupBy(*keys, "__month").agg(F.count(F.lit(1)).alias("n")).select(
        *keys,
        date_of("arrival_year", "__month", "arrival_date_day_of_month").alias("arrival_date"),
        "n",
    )


def assemble_date_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Booking_ID and arrival date of every B row; null where the parts name no date."""
    b = tables.customer_reservations(spark, folder)
    return b.select(
        "Booking_ID",
        date_of("arrival_year", "arrival_month", "arrival_date").alias("arrival_date"),
    )


def strict_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of A that would fail strict cleaning, with the reason."""
    months = code_fns.month_codes(tables.code_map(spark, folder))
    return clean.strict_violations(tables.hotel_booking(spark, folder), months)


def week_number_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored week numbers of A against the ISO week of the arrival date, per year."""
    months = code_fns.month_codes(tables.code_map(spark, folder))
    return clean.week_number_check(tables.hotel_booking(spark, folder), months)


def profile_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of both sources after cleaning (A strict, so this fails when A does)."""
    sources = {
        HOTEL_BOOKING: cleaned_hotel_booking(spark, folder),
        CUSTOMER_RESERVATIONS: cleaned_customer_reservations(spark, folder),
    }
    return profile.column_stats(spark, sources).select(
        "source", "column", "dtype", "row_count", "null_count", "distinct_count"
    )


# DuckDB SQL stating what the jobs above return, over the tables registered as views.
# Strict cleaning of hotel_booking cannot be stated as a failure in SQL; on tables where it
# succeeds the SQL gives the rows the job returns.

_MONTHS = "months AS (SELECT code, code_value FROM code_map WHERE code_set = 'arrival_month')"
_STATUSES = "statuses AS (SELECT code, code_value FROM code_map WHERE code_set = 'booking_status')"

CLEAN_HOTEL_BOOKING_SQL = f"""
WITH {sqltext.CLEANED}
SELECT * FROM clean_a
"""

CLEAN_CUSTOMER_RESERVATIONS_SQL = f"""
WITH {sqltext.CLEANED}
SELECT * FROM clean_b
"""

MERGE_BOOKINGS_SQL = f"""
WITH {sqltext.CLEANED}
SELECT * FROM merged
"""

CSV_ROUNDTRIP_SQL = f"SELECT * FROM {sqltext.A}"

NULL_PROFILE_MERGED_SQL = f"""
WITH {sqltext.CLEANED},
s AS ({sqltext.column_stats('merged', sqltext.MERGED_COLUMNS, source='merged')})
SELECT "column", row_count, null_count, {sqltext.pct('null_count', 'row_count')} AS null_pct FROM s
"""

_MERGED_TYPES = ", ".join(
    f"('{c}', '{t}')"
    for c, t in zip(
        sqltext.MERGED_COLUMNS,
        ["string", "int", "int", "int", "int", "int", "string", "string", "double", "string", "int", "int", "date", "string"],
    )
)

PROFILE_MERGED_SQL = f"""
WITH {sqltext.CLEANED},
s AS ({sqltext.column_stats('merged', sqltext.MERGED_COLUMNS, source='merged')}),
t("column", dtype) AS (VALUES {_MERGED_TYPES})
SELECT s."column", t.dtype, s.row_count, s.null_count, {sqltext.pct('s.null_count', 's.row_count')} AS null_pct,
       s.distinct_count, {sqltext.pct('s.distinct_count', 's.row_count')} AS uniqueness_pct
FROM s JOIN t ON s."column" = t."column"
"""

MERGED_SOURCE_COVERAGE_SQL = f"""
WITH {sqltext.CLEANED}
SELECT source, "column", count(*) AS rows, count(*) FILTER (WHERE is_null) AS null_count FROM (
  SELECT source, unnest([{', '.join(repr(c) for c in sqltext.MERGED_COLUMNS)}]) AS "column",
         unnest([{', '.join(sqltext.ident(c) + ' IS NULL' for c in sqltext.MERGED_COLUMNS)}]) AS is_null
  FROM merged_src)
GROUP BY source, "column"
"""

MERGE_RECONCILIATION_SQL = f"""
WITH {sqltext.CLEANED},
o AS (SELECT source, count(*) AS rows_out, count(*) FILTER (WHERE arrival_date IS NULL) AS null_arrival_date,
             count(*) FILTER (WHERE is_canceled IS NULL) AS null_is_canceled
      FROM merged_src GROUP BY source),
i AS (SELECT '{sqltext.A}' AS source, (SELECT count(*) FROM {sqltext.A}) AS rows_in, CAST(0 AS BIGINT) AS unmapped_status
      UNION ALL
      SELECT '{sqltext.B}', count(*), count(*) FILTER (WHERE r.booking_status IS NOT NULL AND s.code IS NULL)
      FROM {sqltext.B} r LEFT JOIN statuses s ON r.booking_status = s.code)
SELECT i.source, i.rows_in, coalesce(o.rows_out, 0) AS rows_out, coalesce(o.null_arrival_date, 0) AS null_arrival_date,
       coalesce(o.null_is_canceled, 0) AS null_is_canceled, i.unmapped_status
FROM i LEFT JOIN o USING (source)
"""

CANCEL_SHARE_BY_SOURCE_SQL = f"""
WITH {sqltext.CLEANED},
g AS (SELECT source, count(*) AS rows, count(*) FILTER (WHERE is_canceled = 1) AS canceled,
             count(*) FILTER (WHERE is_canceled = 0) AS not_canceled FROM merged_src GROUP BY source)
SELECT source, rows, canceled, not_canceled, rows - canceled - not_canceled AS unknown,
       {sqltext.pct('canceled', 'canceled + not_canceled')} AS canceled_pct
FROM g
"""

ARRIVAL_COVERAGE_SQL = f"""
WITH {sqltext.CLEANED}
SELECT source, arrival_year, arrival_month, count(*) AS n, count(arrival_date) AS valid_dates
FROM merged_src GROUP BY source, arrival_year, arrival_month
"""

PERIOD_OVERLAP_SQL = f"""
WITH {sqltext.CLEANED},
r AS (SELECT (SELECT min(arrival_date) FROM clean_a) AS a_min, (SELECT max(arrival_date) FROM clean_a) AS a_max,
             (SELECT min(arrival_date) FROM clean_b) AS b_min, (SELECT max(arrival_date) FROM clean_b) AS b_max)
SELECT a_min, a_max, b_min, b_max, (a_min <= b_max AND b_min <= a_max) AS overlaps FROM r
"""

INVALID_DATES_SQL = f"""
WITH {_MONTHS},
a AS (SELECT h.arrival_year AS y, m.code_value AS mo, h.arrival_date_day_of_month AS d
      FROM {sqltext.A} h LEFT JOIN months m ON h.arrival_month = m.code),
b AS (SELECT arrival_year AS y, arrival_month AS mo, arrival_date AS d FROM {sqltext.B}),
u AS (SELECT '{sqltext.A}' AS source, * FROM a UNION ALL SELECT '{sqltext.B}', * FROM b)
SELECT source, y AS arrival_year, mo AS arrival_month, count(*) AS n FROM u
WHERE y IS NOT NULL AND mo IS NOT NULL AND d IS NOT NULL AND mo BETWEEN 1 AND 12
  AND {sqltext.date_of('y', 'mo', 'd')} IS NULL
GROUP BY source, y, mo
"""

MAP_MONTH_CODE_SQL = f"""
WITH {_MONTHS}, c AS (SELECT arrival_month AS code, count(*) AS n FROM {sqltext.A} GROUP BY arrival_month)
SELECT c.code, m.code_value, c.n FROM c LEFT JOIN months m ON c.code = m.code
"""

MAP_STATUS_CODE_SQL = f"""
WITH {_STATUSES}, c AS (SELECT booking_status AS code, count(*) AS n FROM {sqltext.B} GROUP BY booking_status)
SELECT c.code, s.code_value, c.n FROM c LEFT JOIN statuses s ON c.code = s.code
"""

UNMAPPED_CODES_SQL = f"""
WITH {_MONTHS}, {_STATUSES}
SELECT '{sqltext.A}' AS source, 'arrival_month' AS "column", arrival_month AS value, count(*) AS n
FROM {sqltext.A} WHERE arrival_month IS NULL OR arrival_month NOT IN (SELECT code FROM months)
GROUP BY arrival_month
UNION ALL
SELECT '{sqltext.B}', 'booking_status', booking_status, count(*)
FROM {sqltext.B} WHERE booking_status IS NULL OR booking_status NOT IN (SELECT code FROM statuses)
GROUP BY booking_status
"""

ASSEMBLE_DATE_STRICT_SQL = f"""
WITH {_MONTHS}
SELECT h.arrival_year, h.arrival_month, h.arrival_date_day_of_month,
       {sqltext.date_of('h.arrival_year', 'm.code_value', 'h.arrival_date_day_of_month')} AS arrival_date,
       count(*) AS n
FROM {sqltext.A} h LEFT JOIN months m ON h.arrival_month = m.code
GROUP BY ALL
"""

ASSEMBLE_DATE_LENIENT_SQL = f"""
SELECT Booking_ID, {sqltext.date_of('arrival_year', 'arrival_month', 'arrival_date')} AS arrival_date
FROM {sqltext.B}
"""

STRICT_VIOLATIONS_SQL = f"""
WITH {_MONTHS},
r AS (SELECT h.*, CASE WHEN h.arrival_year IS NULL OR h.arrival_month IS NULL OR h.arrival_date_day_of_month IS NULL
                       THEN 'null_part'
                       WHEN m.code_value IS NULL THEN 'unmapped_month'
                       WHEN {sqltext.date_of('h.arrival_year', 'm.code_value', 'h.arrival_date_day_of_month')} IS NULL
                       THEN 'no_such_date' END AS reason
      FROM {sqltext.A} h LEFT JOIN months m ON h.arrival_month = m.code)
SELECT * FROM r WHERE reason IS NOT NULL
"""

WEEK_NUMBER_CHECK_SQL = f"""
WITH {_MONTHS},
r AS (SELECT h.arrival_year, h.arrival_date_week_number AS w,
             {sqltext.date_of('h.arrival_year', 'm.code_value', 'h.arrival_date_day_of_month')} AS d
      FROM {sqltext.A} h LEFT JOIN months m ON h.arrival_month = m.code)
SELECT arrival_year, count(*) AS checked, count(*) FILTER (WHERE w <> weekofyear(d)) AS mismatched
FROM r WHERE w IS NOT NULL AND d IS NOT NULL GROUP BY arrival_year
"""

_CLEAN_A_COLUMNS = [
    "hotel", "lead_time", "arrival_year", "arrival_month", "arrival_date_week_number",
    "stays_in_weekend_nights", "stays_in_week_nights", "market_segment_type", "country",
    "avg_price_per_room", "email", "is_canceled", "arrival_day", "arrival_date",
]
_CLEAN_B_COLUMNS = [
    "Booking_ID", "stays_in_weekend_nights", "stays_in_week_nights", "lead_time", "arrival_year",
    "arrival_month", "arrival_date", "market_segment_type", "avg_price_per_room", "is_canceled",
    "arrival_day",
]
_CLEAN_TYPES = {
    "hotel": "string", "market_segment_type": "string", "country": "string", "email": "string",
    "Booking_ID": "string", "avg_price_per_room": "double", "arrival_date": "date",
}

PROFILE_CLEANED_SQL = (
    f"WITH {sqltext.CLEANED}\n"
    "SELECT source, \"column\", dtype, row_count, null_count, distinct_count FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{source}' AS source, '{c}' AS \"column\", '{_CLEAN_TYPES.get(c, 'int')}' AS dtype, "
        f"count(*) AS row_count, count(*) FILTER (WHERE {sqltext.ident(c)} IS NULL) AS null_count, "
        f"{sqltext.distinct_with_null(sqltext.ident(c))} AS distinct_count FROM {view}"
        for source, view, cols in (
            (HOTEL_BOOKING, "clean_a", _CLEAN_A_COLUMNS),
            (CUSTOMER_RESERVATIONS, "clean_b", _CLEAN_B_COLUMNS),
        )
        for c in cols
    )
    + "\n)"
)

_CLEANED_COLUMNS = {
    "clean_a": (HOTEL_BOOKING, "hotel lead_time arrival_year arrival_month arrival_date_week_number stays_in_weekend_nights stays_in_week_nights market_segment_type country avg_price_per_room email is_canceled arrival_day arrival_date"),
    "clean_b": (CUSTOMER_RESERVATIONS, "Booking_ID stays_in_weekend_nights stays_in_week_nights lead_time arrival_year arrival_month arrival_date market_segment_type avg_price_per_room is_canceled arrival_day"),
}
_PAIRS = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, '{x}' AS determinant, '{y}' AS dependent, coalesce(sum(n - most), 0) AS exceptions, "
    f"{sqltext.pct('sum(n - most)', 'sum(n)')} AS exception_pct, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS shared_rows "
    f"FROM (SELECT {x}, sum(n) AS n, max(n) AS most FROM (SELECT {x}, {y}, count(*) AS n FROM {view} GROUP BY {x}, {y}) GROUP BY {x})"
    for view, (source, columns) in _CLEANED_COLUMNS.items()
    for x in columns.split()
    for y in columns.split()
    if x != y
)

COLUMN_DEPENDENCIES_SQL = f"WITH {sqltext.CLEANED}\n{_PAIRS}"
