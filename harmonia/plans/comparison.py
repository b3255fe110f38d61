"""Compare source A (hotel_booking) with source B (customer_reservations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harmonia.operators import compare
from harmonia.plans import sqltext
from harmonia.sources import tables
from harmonia.sources.schemas import CUSTOMER_RESERVATIONS, HOTEL_BOOKING, SOURCE_SCHEMAS, type_name


def _sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.hotel_booking(spark, folder), tables.customer_reservations(spark, folder)


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both sources with the columns and types their files have, so that drift shows."""
    return tables.stored_table(spark, folder, HOTEL_BOOKING), tables.stored_table(spark, folder, CUSTOMER_RESERVATIONS)


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Column names shared by both sources or owned by one (exact, case-sensitive)."""
    return compare.schema_diff(spark, *_stored(spark, folder))


def type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Shared columns whose Spark type differs between the sources."""
    return compare.type_mismatch(spark, *_stored(spark, folder))


def type_histogram_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per type in A and B side by side."""
    return compare.type_histogram_compare(spark, *_stored(spark, folder))


def castability_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many values of each conflicting column convert to the other side's type."""
    a, b = _sources(spark, folder)
    return compare.castability_profile(spark, a, b, HOTEL_BOOKING, CUSTOMER_RESERVATIONS)


def shared_column_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Types, null counts and exact distinct counts of the shared columns side by side."""
    return compare.shared_column_compare(spark, *_sources(spark, folder))


def value_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values found in A only, B only and both, per shared column of equal type."""
    return compare.value_overlap(spark, *_sources(spark, folder))


def match_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of A and B correspond, judged by how their values are distributed."""
    return compare.match_columns(spark, *_sources(spark, folder))


# DuckDB SQL stating what the jobs above return, over the tables registered as views.

SCHEMA_DIFF_SQL = f"""
WITH c AS ({sqltext.COLUMNS}),
a AS (SELECT "column" FROM c WHERE source = '{sqltext.A}'),
b AS (SELECT "column" FROM c WHERE source = '{sqltext.B}')
SELECT coalesce(a."column", b."column") AS "column",
       CASE WHEN a."column" IS NOT NULL AND b."column" IS NOT NULL THEN 'both'
            WHEN a."column" IS NOT NULL THEN 'a_only' ELSE 'b_only' END AS side
FROM a FULL OUTER JOIN b ON a."column" = b."column"
"""

TYPE_MISMATCH_SQL = f"""
WITH c AS ({sqltext.COLUMNS})
SELECT a."column", a.dtype AS dtype_a, b.dtype AS dtype_b
FROM c a JOIN c b ON a."column" = b."column"
WHERE a.source = '{sqltext.A}' AND b.source = '{sqltext.B}' AND a.dtype <> b.dtype
"""

TYPE_HISTOGRAM_COMPARE_SQL = f"""
WITH c AS ({sqltext.COLUMNS}),
a AS (SELECT dtype, count(*) AS n FROM c WHERE source = '{sqltext.A}' GROUP BY dtype),
b AS (SELECT dtype, count(*) AS n FROM c WHERE source = '{sqltext.B}' GROUP BY dtype)
SELECT coalesce(a.dtype, b.dtype) AS dtype, CAST(coalesce(a.n, 0) AS INTEGER) AS n_a,
       CAST(coalesce(b.n, 0) AS INTEGER) AS n_b
FROM a FULL OUTER JOIN b ON a.dtype = b.dtype
"""

_TRIMMED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_TO_INT = (
    "regexp_full_match(" + _TRIMMED + ", '[+-]?[0-9]+') AND try_cast(" + _TRIMMED + " AS INTEGER) IS NOT NULL"
)

CASTABILITY_PROFILE_SQL = f"""
SELECT 'arrival_month' AS "column", '{sqltext.A}' AS source, 'string' AS from_type, 'int' AS to_type,
       count(arrival_month) AS n_values,
       count(*) FILTER (WHERE arrival_month IS NOT NULL AND {_TO_INT.format(c='arrival_month')}) AS n_castable
FROM {sqltext.A}
UNION ALL
SELECT 'arrival_month', '{sqltext.B}', 'int', 'string', count(arrival_month), count(arrival_month) FROM {sqltext.B}
UNION ALL
SELECT 'booking_status', '{sqltext.A}', 'int', 'string', count(booking_status), count(booking_status) FROM {sqltext.A}
UNION ALL
SELECT 'booking_status', '{sqltext.B}', 'string', 'int', count(booking_status),
       count(*) FILTER (WHERE booking_status IS NOT NULL AND {_TO_INT.format(c='booking_status')})
FROM {sqltext.B}
"""

_SHARED = [
    "booking_status",
    "lead_time",
    "arrival_year",
    "arrival_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "market_segment_type",
    "avg_price_per_room",
]

SHARED_COLUMN_COMPARE_SQL = f"""
WITH sa AS ({sqltext.column_stats(sqltext.A, _SHARED)}),
sb AS ({sqltext.column_stats(sqltext.B, _SHARED)}),
c AS ({sqltext.COLUMNS})
SELECT sa."column", ca.dtype AS dtype_a, cb.dtype AS dtype_b, sa.null_count AS nulls_a, sb.null_count AS nulls_b,
       sa.distinct_count AS distinct_a, sb.distinct_count AS distinct_b
FROM sa JOIN sb ON sa."column" = sb."column"
JOIN c ca ON ca.source = '{sqltext.A}' AND ca."column" = sa."column"
JOIN c cb ON cb.source = '{sqltext.B}' AND cb."column" = sa."column"
"""

_SAME_TYPE = [
    "lead_time",
    "arrival_year",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "market_segment_type",
    "avg_price_per_room",
]


def _overlap_sql(column: str) -> str:
    c = sqltext.ident(column)
    return (
        f"SELECT '{column}' AS \"column\", count(*) FILTER (WHERE m = 1) AS a_only, "
        f"count(*) FILTER (WHERE m = 2) AS b_only, count(*) FILTER (WHERE m = 3) AS both FROM ("
        f"SELECT v, bit_or(side) AS m FROM ("
        f"SELECT {c} AS v, 1 AS side FROM {sqltext.A} WHERE {c} IS NOT NULL UNION ALL "
        f"SELECT {c}, 2 FROM {sqltext.B} WHERE {c} IS NOT NULL) GROUP BY v)"
    )


VALUE_OVERLAP_SQL = "\nUNION ALL\n".join(_overlap_sql(c) for c in _SAME_TYPE)

_NUMBERS = {s: [f.name for f in schema.fields if type_name(f.dataType) != "string"] for s, schema in SOURCE_SCHEMAS.items()}


def _shares(source: str) -> str:
    """Each value of each column as (kind, value) with its share of the non-null rows."""
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS c, {c in _NUMBERS[source]} AS number, CAST({v} AS VARCHAR) AS v, "
        f"count(*) / CAST((SELECT count({sqltext.ident(c)}) FROM {source}) AS DOUBLE) AS share "
        f"FROM {source} WHERE {sqltext.ident(c)} IS NOT NULL GROUP BY {v}"
        for c in SOURCE_SCHEMAS[source].names
        for v in [f"CAST({sqltext.ident(c)} AS DOUBLE) + 0.0" if c in _NUMBERS[source] else sqltext.ident(c)]
    )


MATCH_COLUMNS_SQL = f"""
WITH a AS ({_shares(HOTEL_BOOKING)}),
b AS ({_shares(CUSTOMER_RESERVATIONS)}),
shared AS (SELECT a.c AS ca, b.c AS cb, sum(least(a.share, b.share)) AS overlap
           FROM a JOIN b ON a.number = b.number AND a.v = b.v GROUP BY a.c, b.c),
pairs AS (SELECT x."column" AS column_a, y."column" AS column_b, coalesce(s.overlap, 0) AS overlap
          FROM ({sqltext.COLUMNS}) x JOIN ({sqltext.COLUMNS}) y ON x.source = '{HOTEL_BOOKING}' AND y.source = '{CUSTOMER_RESERVATIONS}'
          LEFT JOIN shared s ON s.ca = x."column" AND s.cb = y."column")
SELECT *, overlap > 0 AND overlap >= greatest(max(overlap) OVER (PARTITION BY column_a), max(overlap) OVER (PARTITION BY column_b)) - 1e-12 AS proposed
FROM pairs
"""
