"""Profiles of each booking source: sizes, nulls, distinct values, types and key columns.

Each job reads hotel_booking and customer_reservations from a folder with their declared
schemas and labels every row with the table name as ``source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.operators import compare, keys, profile, quality
from harmonia.plans import sqltext
from harmonia.sources import tables
from harmonia.sources.schemas import (
    CUSTOMER_RESERVATIONS,
    HOTEL_BOOKING,
    SOURCE_SCHEMAS,
    type_name,
)


def booking_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Both booking sources read with their declared schemas, keyed by table name."""
    return {
        HOTEL_BOOKING: tables.hotel_booking(spark, folder),
        CUSTOMER_RESERVATIONS: tables.customer_reservations(spark, folder),
    }


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source, repeated rows counted each time."""
    return profile.row_counts(booking_sources(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and percentage of every column of each source (only SQL null counts)."""
    return profile.null_profile(booking_sources(spark, folder))


def columns_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Columns holding nulls, ranked by null count, with the number of columns per source."""
    return profile.columns_with_nulls(booking_sources(spark, folder))


def distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct count and uniqueness of every column, null counted as a value."""
    return profile.distinct_profile(spark, booking_sources(spark, folder))


def distinct_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct count and uniqueness per column, from one scan per source."""
    return profile.distinct_profile_approx(booking_sources(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, nulls, exact distinct values and percentages per column."""
    return profile.column_profile(spark, booking_sources(spark, folder))


def type_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per Spark type and source, ranked."""
    stored = {name: tables.stored_table(spark, folder, name) for name in booking_sources(spark, folder)}
    return compare.type_histogram(spark, stored)


def cardinality_class(spark: SparkSession, folder: str) -> DataFrame:
    """high / medium / low cardinality of every column."""
    return profile.cardinality_class(spark, booking_sources(spark, folder))


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Single columns that identify every row of their source."""
    return profile.key_candidates(spark, booking_sources(spark, folder))


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every smallest combination of columns that identifies the distinct rows of a source."""
    return keys.composite_keys(spark, booking_sources(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that repeat another row exactly, per source."""
    return quality.duplicate_rows(booking_sources(spark, folder))


def email_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """How many guest emails of hotel_booking occur once, twice, and so on."""
    return quality.multiplicity(tables.hotel_booking(spark, folder), "email")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Text values differing only by letter case or surrounding white space."""
    return quality.spelling_variants(booking_sources(spark, folder))


def null_like_values(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null text values that look like missing data."""
    return quality.null_like_values(booking_sources(spark, folder))


def low_cardinality_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every value with its row count for each column of at most 50 distinct values."""
    return quality.low_cardinality_values(spark, booking_sources(spark, folder))


def explore_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per source: size, columns with nulls, shared and own columns,
    type conflicts and key columns, all from one exact column profile."""
    sources = booking_sources(spark, folder)
    a, b = sources[HOTEL_BOOKING], sources[CUSTOMER_RESERVATIONS]
    shared = set(compare.shared_columns(a, b))
    conflicting = {c for c, _, _ in compare.type_conflicts(a, b)}
    stats = profile.column_stats(spark, sources)
    is_shared = F.col("column").isin(*shared) if shared else F.lit(False)
    is_conflict = F.col("column").isin(*conflicting) if conflicting else F.lit(False)
    is_key = (
        (F.col("row_count") > 0)
        & (F.col("null_count") == 0)
        & (F.col("distinct_count") == F.col("row_count"))
    )
    return stats.groupBy("source").agg(
        F.max("row_count").alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        F.count_if(is_shared).cast("int").alias("shared_columns"),
        F.count_if(~is_shared).cast("int").alias("own_columns"),
        F.count_if(is_conflict).cast("int").alias("type_conflicts"),
        F.count_if(is_key).cast("int").alias("key_columns"),
    )


# DuckDB SQL stating what the jobs above return, over the tables registered as views.

ROW_COUNTS_SQL = f"""
SELECT '{sqltext.A}' AS source, count(*) AS n FROM {sqltext.A}
UNION ALL
SELECT '{sqltext.B}' AS source, count(*) AS n FROM {sqltext.B}
"""

NULL_PROFILE_SQL = f"""
WITH s AS ({sqltext.source_stats()})
SELECT source, "column", ordinal, null_count, {sqltext.pct('null_count', 'row_count')} AS null_pct FROM s
"""

COLUMNS_WITH_NULLS_SQL = f"""
WITH s AS ({sqltext.source_stats()}),
t AS (SELECT source, CAST(count(*) AS INTEGER) AS columns_total FROM s GROUP BY source)
SELECT s.source, s."column", s.null_count, {sqltext.pct('s.null_count', 's.row_count')} AS null_pct,
       CAST(row_number() OVER (PARTITION BY s.source ORDER BY s.null_count DESC, s.ordinal) AS INTEGER) AS rank,
       t.columns_total
FROM s JOIN t USING (source) WHERE s.null_count > 0
"""

DISTINCT_PROFILE_SQL = f"""
WITH s AS ({sqltext.source_stats()})
SELECT source, "column", ordinal, distinct_count, {sqltext.pct('distinct_count', 'row_count')} AS uniqueness_pct FROM s
"""

COLUMN_PROFILE_SQL = f"""
WITH s AS ({sqltext.source_stats()}), c AS ({sqltext.COLUMNS})
SELECT s.source, s."column", s.ordinal, c.dtype, s.row_count, s.null_count,
       {sqltext.pct('s.null_count', 's.row_count')} AS null_pct, s.distinct_count,
       {sqltext.pct('s.distinct_count', 's.row_count')} AS uniqueness_pct
FROM s JOIN c ON s.source = c.source AND s."column" = c."column"
"""

TYPE_HISTOGRAM_SQL = f"""
WITH c AS ({sqltext.COLUMNS}),
h AS (SELECT source, dtype, CAST(count(*) AS INTEGER) AS n, min(ordinal) AS first_ordinal FROM c GROUP BY source, dtype)
SELECT source, dtype, n, CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, first_ordinal) AS INTEGER) AS rank
FROM h
"""

CARDINALITY_CLASS_SQL = f"""
WITH s AS ({sqltext.source_stats()}),
p AS (SELECT source, "column", distinct_count, {sqltext.pct('distinct_count', 'row_count')} AS uniqueness_pct FROM s)
SELECT source, "column", distinct_count, uniqueness_pct,
       CASE WHEN uniqueness_pct >= 90 THEN 'high' WHEN distinct_count <= 50 THEN 'low' ELSE 'medium' END AS class
FROM p
"""

KEY_CANDIDATES_SQL = f"""
WITH s AS ({sqltext.source_stats()})
SELECT source, "column" FROM s WHERE row_count > 0 AND null_count = 0 AND distinct_count = row_count
"""

DUPLICATE_ROWS_SQL = f"""
WITH ga AS (SELECT count(*) AS k FROM {sqltext.A} GROUP BY {", ".join(map(sqltext.ident, SOURCE_SCHEMAS[sqltext.A].names))}),
gb AS (SELECT count(*) AS k FROM {sqltext.B} GROUP BY {", ".join(map(sqltext.ident, SOURCE_SCHEMAS[sqltext.B].names))})
SELECT '{sqltext.A}' AS source, CAST(coalesce(sum(k), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(k), 0) AS BIGINT) - count(*) AS duplicate_rows, CAST(coalesce(max(k), 0) AS BIGINT) AS max_copies FROM ga
UNION ALL
SELECT '{sqltext.B}', CAST(coalesce(sum(k), 0) AS BIGINT), count(*), CAST(coalesce(sum(k), 0) AS BIGINT) - count(*),
       CAST(coalesce(max(k), 0) AS BIGINT) FROM gb
"""

EMAIL_MULTIPLICITY_SQL = f"""
WITH e AS (SELECT email, count(*) AS k FROM {sqltext.A} WHERE email IS NOT NULL GROUP BY email)
SELECT k, count(*) AS emails, count(*) * k AS rows FROM e GROUP BY k
"""


def _string_columns(source: str) -> list[str]:
    return [f.name for f in SOURCE_SCHEMAS[source].fields if type_name(f.dataType) == "string"]


def _spelling_sql(source: str, column: str) -> str:
    c = sqltext.ident(column)
    return (
        f"SELECT '{source}' AS source, '{column}' AS \"column\", nf AS normal_form, "
        f"count(*) AS spellings, CAST(sum(n) AS BIGINT) AS rows FROM ("
        f"SELECT lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS nf, count(*) AS n "
        f"FROM {source} WHERE {c} IS NOT NULL GROUP BY {c}) GROUP BY nf HAVING count(*) >= 2"
    )


SPELLING_VARIANTS_SQL = "\nUNION ALL\n".join(
    _spelling_sql(s, c) for s in SOURCE_SCHEMAS for c in _string_columns(s)
)


def _null_like_sql(source: str, column: str) -> str:
    c = sqltext.ident(column)
    norm = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return (
        f"SELECT '{source}' AS source, '{column}' AS \"column\", count({c}) AS \"values\", "
        f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blank, "
        f"count(*) FILTER (WHERE {norm} IN ('na', 'n/a', 'null', 'nan', 'none')) AS tokens FROM {source}"
    )


NULL_LIKE_VALUES_SQL = "\nUNION ALL\n".join(
    _null_like_sql(s, c) for s in SOURCE_SCHEMAS for c in _string_columns(s)
)


def _value_counts_sql(source: str, column: str, dtype: str) -> str:
    c = sqltext.ident(column)
    text = c if dtype == "string" else f"CAST({c} AS VARCHAR)"
    return (
        f"SELECT '{source}' AS source, '{column}' AS \"column\", {text} AS value, count(*) AS n, "
        f"count(*) OVER () AS d FROM {source} GROUP BY {c}"
    )


LOW_CARDINALITY_VALUES_SQL = (
    "SELECT source, \"column\", value, n FROM (\n"
    + "\nUNION ALL\n".join(
        _value_counts_sql(s, f.name, type_name(f.dataType))
        for s, schema in SOURCE_SCHEMAS.items()
        for f in schema.fields
    )
    + "\n) WHERE d <= 50"
)

EXPLORE_SOURCES_SQL = f"""
WITH s AS ({sqltext.source_stats()}), c AS ({sqltext.COLUMNS}),
shared AS (
  SELECT ca."column", ca.dtype <> cb.dtype AS conflict
  FROM c ca JOIN c cb ON ca."column" = cb."column" AND ca.source = '{sqltext.A}' AND cb.source = '{sqltext.B}')
SELECT s.source, max(s.row_count) AS row_count, CAST(count(*) AS INTEGER) AS column_count,
       CAST(count(*) FILTER (WHERE s.null_count > 0) AS INTEGER) AS columns_with_nulls,
       CAST(count(sh."column") AS INTEGER) AS shared_columns,
       CAST(count(*) - count(sh."column") AS INTEGER) AS own_columns,
       CAST(count(*) FILTER (WHERE sh.conflict) AS INTEGER) AS type_conflicts,
       CAST(count(*) FILTER (WHERE s.row_count > 0 AND s.null_count = 0 AND s.distinct_count = s.row_count) AS INTEGER) AS key_columns
FROM s LEFT JOIN shared sh ON s."column" = sh."column"
GROUP BY s.source
"""
