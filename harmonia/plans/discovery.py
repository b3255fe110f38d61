"""Jobs on delivered files whose schema is not known or not trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harmonia.operators import discovery
from harmonia.plans import sqltext
from harmonia.sources import tables
from harmonia.sources.schemas import SOURCE_SCHEMAS


def explore_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Types, nulls and distinct values found in the delivered files, without a declared schema,
    with columns whose type differs between the sources side by side."""
    return discovery.explore(tables.extract_lines(spark, folder))


def extract_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files whose columns or types depart from the stored table of their source."""
    stored = {source: tables.stored_table(spark, folder, source) for source in SOURCE_SCHEMAS}
    return discovery.schema_drift(tables.extract_lines(spark, folder), stored)


# DuckDB SQL stating what the jobs above return, over the tables registered as views.

_INT, _NUMBER = "'-?[0-9]+'", "'-?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?'"


def _found_type(v: str) -> str:
    every = lambda test: f"coalesce(bool_and({test}) FILTER (WHERE {v} IS NOT NULL), false)"
    return (
        f"CASE WHEN count({v}) = 0 THEN 'string' "
        f"WHEN {every(f'regexp_full_match({v}, {_INT}) AND try_cast({v} AS INTEGER) IS NOT NULL')} THEN 'int' "
        f"WHEN {every(f'regexp_full_match({v}, {_INT}) AND try_cast({v} AS BIGINT) IS NOT NULL')} THEN 'bigint' "
        f"WHEN {every(f'regexp_full_match({v}, {_NUMBER})')} THEN 'double' "
        f"WHEN {every(f'lower({v}) IN ($$true$$, $$false$$)')} THEN 'boolean' ELSE 'string' END"
    )


_FOUND = f"""{sqltext.DELIVERIES},
named AS (SELECT DISTINCT file_name, source, "column" FROM (SELECT file_name, source, unnest(names) AS "column" FROM header_checks) WHERE "column" <> ''),
kept AS (SELECT * FROM split_lines WHERE quotes_ok AND len(fields) = header_fields),
found AS (
  SELECT n.file_name, n.source, n."column", k.line_no IS NOT NULL AS filled,
         CASE WHEN k.fields[list_position(k.names, n."column")] NOT IN ('', 'NA', 'NULL', 'nan')
              THEN k.fields[list_position(k.names, n."column")] END AS value
  FROM named n LEFT JOIN kept k ON n.file_name = k.file_name)"""

EXPLORE_RAW_EXTRACTS_SQL = f"""
WITH {_FOUND},
rows_of AS (SELECT source, count(*) AS row_count FROM kept GROUP BY source),
types AS (SELECT source, "column", {_found_type('value')} AS inferred_type, count(value) AS present FROM found GROUP BY source, "column"),
compared AS (
  SELECT t.source, t."column", count(DISTINCT CASE WHEN t.inferred_type IN ('int', 'bigint') THEN CAST(try_cast(f.value AS BIGINT) AS VARCHAR)
         WHEN t.inferred_type = 'double' THEN CAST(try_cast(f.value AS DOUBLE) + 0.0 AS VARCHAR)
         WHEN t.inferred_type = 'boolean' THEN lower(f.value) ELSE f.value END) AS n
  FROM types t JOIN found f ON t.source = f.source AND t."column" = f."column" GROUP BY t.source, t."column"),
counts AS (
  SELECT t.source, t."column", t.inferred_type, coalesce(r.row_count, 0) AS row_count, coalesce(r.row_count, 0) - t.present AS null_count,
         c.n + CASE WHEN coalesce(r.row_count, 0) > t.present THEN 1 ELSE 0 END AS distinct_count
  FROM types t JOIN compared c ON t.source = c.source AND t."column" = c."column" LEFT JOIN rows_of r ON t.source = r.source)
SELECT a.source, a."column", a.inferred_type, a.row_count, a.null_count, {sqltext.pct('a.null_count', 'a.row_count')} AS null_pct,
       a.distinct_count, {sqltext.pct('a.distinct_count', 'a.row_count')} AS uniqueness_pct, b.inferred_type AS other_type
FROM counts a LEFT JOIN counts b ON a."column" = b."column" AND a.source <> b.source
"""

EXTRACT_SCHEMA_DRIFT_SQL = f"""
WITH {_FOUND},
declared AS ({sqltext.COLUMNS}),
files AS (SELECT file_name, "column", source, {_found_type('value')} AS file_type, count(value) AS present FROM found GROUP BY ALL),
expected AS (SELECT h.file_name, h.source, d."column", d.dtype FROM header_checks h JOIN declared d ON h.source = d.source)
SELECT file_name, "column", coalesce(f.source, e.source) AS source,
       CASE WHEN file_type IS NULL THEN 'missing' WHEN dtype IS NULL THEN 'added' ELSE 'type' END AS drift, file_type, dtype AS table_type
FROM files f FULL JOIN expected e USING (file_name, "column")
WHERE file_type IS NULL OR dtype IS NULL OR (present > 0 AND file_type <> dtype AND dtype <> 'string'
      AND (file_type, dtype) NOT IN (('int', 'bigint'), ('int', 'double'), ('bigint', 'double')))
"""
