"""Building blocks of the DuckDB SQL that states what the booking jobs return.

The SQL runs over the source tables registered as views under their table names. It is
an independent statement of each result, used to test the Spark jobs.
"""

from __future__ import annotations

from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, HOTEL_BOOKING, SOURCE_SCHEMAS

A = HOTEL_BOOKING
B = CUSTOMER_RESERVATIONS


def ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


# Spark's short type names for the DuckDB types of the source tables.
SPARK_TYPE = (
    "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' "
    "WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' "
    "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
    "ELSE lower(data_type) END"
)

# One row per column of both sources: source, column, ordinal, dtype.
COLUMNS = (
    f"SELECT table_name AS source, column_name AS \"column\", "
    f"CAST(ordinal_position AS INTEGER) AS ordinal, {SPARK_TYPE} AS dtype "
    f"FROM information_schema.columns WHERE table_name IN ('{A}', '{B}')"
)


def pct(count: str, total: str) -> str:
    """100 * count / total as double, null when total is 0."""
    return f"CASE WHEN {total} = 0 THEN NULL ELSE CAST({count} AS DOUBLE) * 100.0 / CAST({total} AS DOUBLE) END"


def distinct_with_null(col: str) -> str:
    return f"(count(DISTINCT {col}) + coalesce(max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END), 0))"


def column_stats(table: str, columns: list[str], source: str | None = None) -> str:
    """source, column, ordinal, row_count, null_count, distinct_count of a table's columns."""
    label = source or table
    parts = [
        f"SELECT '{label}' AS source, '{c}' AS \"column\", CAST({i + 1} AS INTEGER) AS ordinal, "
        f"count(*) AS row_count, count(*) FILTER (WHERE {ident(c)} IS NULL) AS null_count, "
        f"{distinct_with_null(ident(c))} AS distinct_count FROM {table}"
        for i, c in enumerate(columns)
    ]
    return "\nUNION ALL\n".join(parts)


def source_stats() -> str:
    return "\nUNION ALL\n".join(column_stats(s, list(schema.names)) for s, schema in SOURCE_SCHEMAS.items())


def date_of(y: str, m: str, d: str) -> str:
    """The date of three parts, null when a part is null or the date does not exist."""
    return f"try_cast(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"


# Both sources cleaned (A's strict check holds on the tables it is used with) and stacked.
CLEANED = f"""
months AS (SELECT code, code_value FROM code_map WHERE code_set = 'arrival_month'),
statuses AS (SELECT code, code_value FROM code_map WHERE code_set = 'booking_status'),
clean_a AS (
  SELECT h.hotel, h.lead_time, h.arrival_year, m.code_value AS arrival_month,
         h.arrival_date_week_number, h.stays_in_weekend_nights, h.stays_in_week_nights,
         h.market_segment_type, h.country, h.avg_price_per_room, h.email,
         h.booking_status AS is_canceled, h.arrival_date_day_of_month AS arrival_day,
         {date_of('h.arrival_year', 'm.code_value', 'h.arrival_date_day_of_month')} AS arrival_date
  FROM {A} h LEFT JOIN months m ON h.arrival_month = m.code),
clean_b AS (
  SELECT r.Booking_ID, r.stays_in_weekend_nights, r.stays_in_week_nights, r.lead_time,
         r.arrival_year, r.arrival_month,
         {date_of('r.arrival_year', 'r.arrival_month', 'r.arrival_date')} AS arrival_date,
         r.market_segment_type, r.avg_price_per_room, s.code_value AS is_canceled,
         r.arrival_date AS arrival_day
  FROM {B} r LEFT JOIN statuses s ON r.booking_status = s.code),
merged_src AS (
  SELECT hotel, lead_time, arrival_year, arrival_month, stays_in_weekend_nights,
         stays_in_week_nights, market_segment_type, country, avg_price_per_room, email,
         is_canceled, arrival_day, arrival_date, CAST(NULL AS VARCHAR) AS Booking_ID,
         '{A}' AS source
  FROM clean_a
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), lead_time, arrival_year, arrival_month, stays_in_weekend_nights,
         stays_in_week_nights, market_segment_type, CAST(NULL AS VARCHAR), avg_price_per_room,
         CAST(NULL AS VARCHAR), is_canceled, arrival_day, arrival_date, Booking_ID, '{B}'
  FROM clean_b),
merged AS (SELECT * EXCLUDE (source) FROM merged_src)
"""

MERGED_COLUMNS = [
    "hotel",
    "lead_time",
    "arrival_year",
    "arrival_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "market_segment_type",
    "country",
    "avg_price_per_room",
    "email",
    "is_canceled",
    "arrival_day",
    "arrival_date",
    "Booking_ID",
]


# Delivered extract lines, parsed in SQL: each file read once from its earliest delivery.
# RE2 needs no possessive quantifiers: the field grammar is unambiguous.
_FIELD = '"(?:[^"]|"")*"|[^,"]*'
LINE_RE = f"(?:{_FIELD})(?:,(?:{_FIELD}))*"
FIELDS_RE = f",({_FIELD})"
_UNQUOTE = "lambda x: CASE WHEN starts_with(x, '\"') THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"


def _declared(source: str) -> str:
    return "[" + ", ".join(f"'{c}'" for c in SOURCE_SCHEMAS[source].names) + "]"


DELIVERIES = f"""
first_delivery AS (
  SELECT file_name, min(landed_at) AS landed_at FROM extract_lines WHERE line_no = 1 GROUP BY file_name),
headers AS (
  SELECT l.file_name, l.source, l.landed_at,
         regexp_full_match(regexp_replace(l.line, '\\r$', ''), '{LINE_RE}') AS header_quotes,
         list_transform(regexp_extract_all(',' || regexp_replace(l.line, '\\r$', ''), '{FIELDS_RE}', 1), {_UNQUOTE}) AS names
  FROM extract_lines l JOIN first_delivery f ON l.file_name = f.file_name AND l.landed_at = f.landed_at
  WHERE l.line_no = 1),
header_checks AS (
  SELECT *, len(names) AS header_fields, list_contains(names, '') AS index_column,
         coalesce(header_quotes AND list_sort(list_filter(names, lambda x: x <> '')) =
           list_sort(CASE source WHEN '{A}' THEN {_declared(A)} WHEN '{B}' THEN {_declared(B)} END), false) AS header_ok,
         coalesce(list_filter(names, lambda x: x <> '') <>
           CASE source WHEN '{A}' THEN {_declared(A)} WHEN '{B}' THEN {_declared(B)} END, true) AS header_reordered
  FROM headers),
body AS (
  SELECT l.file_name, l.landed_at, l.line_no, l.line, regexp_replace(l.line, '\\r$', '') AS rec
  FROM extract_lines l JOIN first_delivery f ON l.file_name = f.file_name AND l.landed_at = f.landed_at
  WHERE l.line_no > 1),
split_lines AS (
  SELECT b.*, h.source, h.names, h.header_fields, h.header_ok,
         regexp_full_match(b.rec, '{LINE_RE}') AS quotes_ok,
         list_transform(regexp_extract_all(',' || b.rec, '{FIELDS_RE}', 1), {_UNQUOTE}) AS fields
  FROM body b JOIN header_checks h ON b.file_name = h.file_name AND b.landed_at = h.landed_at
  WHERE b.rec <> '')
"""


def _typed(v: str, dtype: str) -> str:
    nullish = f"({v} IS NULL OR {v} IN ('', 'NA', 'NULL', 'nan'))"
    if dtype == "int":
        conv = f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN try_cast({v} AS INTEGER) END"
    elif dtype == "double":
        conv = f"CASE WHEN regexp_full_match({v}, '-?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({v} AS DOUBLE) END"
    else:
        conv = v
    return f"CASE WHEN {nullish} THEN NULL ELSE {conv} END", f"(NOT {nullish} AND ({conv}) IS NULL)"


def parsed(source: str, name: str) -> str:
    """A CTE ``name``: every data line of ``source`` with typed columns and reason."""
    from harmonia.sources.schemas import type_name

    cols, fails = [], []
    for f in SOURCE_SCHEMAS[source].fields:
        v = f"fields[list_position(names, '{f.name}')]"
        typed, fail = _typed(v, type_name(f.dataType))
        cols.append(f"{typed} AS {ident(f.name)}")
        fails.append(fail)
    reason = (
        "CASE WHEN NOT header_ok THEN 'header' WHEN NOT quotes_ok THEN 'quote' "
        "WHEN len(fields) <> header_fields THEN 'field_count' "
        f"WHEN {' OR '.join(fails)} THEN 'value' END"
    )
    return (
        f"{name} AS (SELECT {', '.join(cols)}, file_name, line_no, landed_at, source, line, "
        f"{reason} AS reason FROM split_lines WHERE source = '{source}')"
    )


EXTRACTS = f"{DELIVERIES}, {parsed(A, 'parsed_a')}, {parsed(B, 'parsed_b')}"
