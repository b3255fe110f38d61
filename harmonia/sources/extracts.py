"""Parse delivered CSV extract files, stored one row per line, into typed rows.

A delivery is one (file_name, landed_at). Its line 1 is the header; columns match the
declared schema by name in any order, and an empty header name marks a row-index field
that is dropped. Each later line, minus one trailing carriage return, is a record; empty
lines are skipped. Fields split at commas outside double quotes; a quoted field loses its
outer quotes and doubled inner quotes become one. A field that is empty or exactly one of
the null tokens is null. Each file is read once, from its earliest delivery.

Everything is a built-in expression: a possessive regular expression checks that quotes
pair up, ``regexp_extract_all`` splits the fields, ``array_position`` matches header
names, and typed values come from shape checks plus ``try_cast``. Headers are reduced to
one row per delivery before they meet the lines, so the only large input is read as a
stream of rows and joined to a table with one row per delivery (broadcast by the planner
when small, a skew-split sort-merge join otherwise).

A line is rejected with the first reason that applies: ``header`` when the header's
non-empty names are not exactly the source's columns, ``quote`` when its quotes do not
pair up into quoted fields, ``field_count`` when its field count differs from the
header's, ``value`` when a field does not convert to its column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.text import DECIMAL_TEXT, INT_TEXT, NULL_TOKENS
from harmonia.operators.profile import union_all
from harmonia.sources.schemas import SOURCE_SCHEMAS, type_name

# One field: a quoted field with doubled inner quotes, or a run without commas and quotes.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
FIELDS_PATTERN = rf",({_FIELD})"


def record(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def quotes_pair(rec: Column) -> Column:
    return rec.rlike(LINE_PATTERN)


def split_fields(rec: Column) -> Column:
    """Raw fields of a record whose quotes pair up, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(FIELDS_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """A quoted field without its outer quotes and with doubled quotes made single."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(raw)


def declared_names(source: Column) -> Column:
    """The declared column names of a source, in order; null for an unknown source."""
    out = F.lit(None).cast("array<string>")
    for name, schema in SOURCE_SCHEMAS.items():
        out = F.when(source == F.lit(name), F.array(*[F.lit(c) for c in schema.names])).otherwise(out)
    return out


def opening_lines(lines: DataFrame) -> DataFrame:
    """The header lines of all deliveries, and one line without text for the rest of each delivery.

    :func:`delivery_headers` and :func:`headerless_deliveries` find the same in these few lines as
    in all of them. Whoever needs both can store these and read ``lines`` once.
    """
    return lines.select(
        "file_name", "source", "landed_at",
        F.when(F.col("line_no") > 2, F.lit(2)).otherwise(F.col("line_no")).cast("bigint").alias("line_no"),
        F.when(F.col("line_no") == 1, F.col("line")).alias("line"),
    ).distinct()


def delivery_headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: file_name, source, landed_at, header names and their checks."""
    rec = record(F.col("line"))
    names = F.transform(split_fields(rec), unquote)
    named = F.filter(F.col("names"), lambda x: x != F.lit(""))
    declared = declared_names(F.col("source"))
    return (
        lines.where(F.col("line_no") == 1)
        .select(
            "file_name",
            "source",
            "landed_at",
            quotes_pair(rec).alias("__quotes"),
            names.alias("names"),
        )
        .select(
            "file_name",
            "source",
            "landed_at",
            "names",
            F.size("names").alias("header_fields"),
            F.array_contains("names", "").alias("index_column"),
            F.coalesce(
                F.col("__quotes")
                & (F.size(named) == F.size(declared))
                & (F.array_sort(named) == F.array_sort(declared)),
                F.lit(False),
            ).alias("header_ok"),
            F.coalesce(named != declared, F.lit(True)).alias("header_reordered"),
        )
    )


def earliest_deliveries(headers: DataFrame) -> DataFrame:
    """The headers of the earliest delivery of each file_name.

    A window per file: its partition holds the few deliveries of one file, and the header
    lines are read once.
    """
    first = Window.partitionBy("file_name").orderBy("landed_at")
    return (
        headers.withColumn("__delivery", F.row_number().over(first))
        .where(F.col("__delivery") == 1)
        .drop("__delivery")
    )


def headerless_deliveries(lines: DataFrame) -> DataFrame:
    """The earliest delivery of every file that came without line 1, as a header without names,
    so that all its lines are rejected for their header."""
    files = lines.groupBy("file_name").agg(
        F.min_by("source", "landed_at").alias("source"), F.min("landed_at").alias("landed_at"), F.min("line_no").alias("first")
    )
    return files.where(F.col("first") > 1).selectExpr(
        "file_name", "source", "landed_at", "CAST(array() AS array<string>) AS names", "0 AS header_fields",
        "false AS index_column", "false AS header_ok", "true AS header_reordered",
    )


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty lines after line 1 of the given deliveries, split into raw fields.

    Columns: file_name, landed_at, line_no, line, the header columns of
    :func:`delivery_headers`, positions (where in ``fields`` each declared column stands, from 0;
    -1 for one that the header lacks), quotes_ok and fields. Each step is its own projection, so
    an expensive expression (the record, the split) is computed once and referenced after.
    """
    body = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "landed_at", "line_no", "line", record(F.col("line")).alias("__rec"))
        .where(F.col("__rec") != F.lit(""))
    )
    # Found once per delivery instead of once per line.
    positions = F.transform(declared_names(F.col("source")), lambda name: F.array_position("names", name).cast("int") - 1)
    joined = body.join(headers.withColumn("positions", positions), ["file_name", "landed_at"])
    return joined.select(
        *[c for c in joined.columns if c != "__rec"],
        quotes_pair(F.col("__rec")).alias("quotes_ok"),
        split_fields(F.col("__rec")).alias("fields"),
    )


def _sql_text(value: str) -> str:
    """A Spark SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_NULL_TOKENS_SQL = ", ".join(_sql_text(t) for t in ("",) + NULL_TOKENS)

# How a field's text becomes a value of each declared type (SQL over ``{v}``).
_TYPED_SQL = {
    "int": "CASE WHEN {v} RLIKE " + _sql_text(INT_TEXT) + " THEN try_cast({v} AS INT) END",
    "bigint": "CASE WHEN {v} RLIKE " + _sql_text(INT_TEXT) + " THEN try_cast({v} AS BIGINT) END",
    "double": "CASE WHEN {v} RLIKE " + _sql_text(DECIMAL_TEXT) + " THEN try_cast({v} AS DOUBLE) END",
    "string": "{v}",
}


def parse_source(parsed_lines: DataFrame, source: str) -> DataFrame:
    """Typed columns of ``source`` for every data line of its deliveries, with ``reason``
    (null for an accepted line) and the delivery columns.

    Each step is its own projection written as SQL expressions, so an expensive expression
    (a field lookup, an unquoting) is computed once and referenced after, and the plan is
    built with one call per column. The expressions stay short because Spark compiles all of
    them into one method, and the JVM only ever interprets a method over 8000 bytes.
    """
    schema = SOURCE_SCHEMAS[source]
    fields = list(schema.fields)
    keep = ["file_name", "line_no", "landed_at", "source", "line", "header_ok", "quotes_ok"]
    df = parsed_lines.where(F.col("source") == F.lit(source))
    carry = [*keep, "__nfields", "header_fields"]
    df = df.selectExpr(
        *keep,
        "size(fields) AS __nfields",
        "header_fields",
        *[f"get(fields, get(positions, {i})) AS __r{i}" for i in range(len(fields))],
    )
    df = df.selectExpr(
        *carry,
        *[
            f"CASE WHEN startswith(__r{i}, '\"') THEN replace(substr(__r{i}, 2, length(__r{i}) - 2), "
            f"'\"\"', '\"') ELSE __r{i} END AS __v{i}"
            for i in range(len(fields))
        ],
    )
    # No null token reads as a number, so numbers need a look at the tokens only where none was read.
    typed, failed = [], []
    for i, f in enumerate(fields):
        kind, known = type_name(f.dataType), f"__v{i} NOT IN ({_NULL_TOKENS_SQL})"
        if kind == "string":
            typed.append(f"CASE WHEN {known} THEN __v{i} END AS `{f.name}`")
        else:
            typed.append(f"{_TYPED_SQL[kind].format(v=f'__v{i}')} AS `{f.name}`")
            failed.append(f"(`{f.name}` IS NULL AND {known})")
    df = df.selectExpr(*carry, *[f"__v{i}" for i in range(len(fields))], *typed)
    reason = (
        "CASE WHEN NOT header_ok THEN 'header' WHEN NOT quotes_ok THEN 'quote' "
        "WHEN __nfields <> header_fields THEN 'field_count' "
        f"WHEN {' OR '.join(failed)} THEN 'value' END"
    )
    out = [f"`{f.name}`" for f in fields] + ["file_name", "line_no", "landed_at", "source", "line"]
    # The result leaves through a one-row generator. A later filter on it (accepted lines,
    # rejected lines) then stays above the parse instead of being pushed into it, where the
    # optimizer would substitute, and so repeat, every staged expression in the condition.
    return df.selectExpr(f"inline(array(struct({', '.join(out)}, {reason} AS reason)))")


def parsed_extracts(lines: DataFrame, source: str, headerless: bool = True) -> DataFrame:
    """Every data line of ``source`` from the earliest delivery of each file, typed, with reason.
    Without ``headerless``, files that came without a header, all of whose lines are rejected, are
    not looked for."""
    own = lines.where(F.col("source") == source)
    headers = earliest_deliveries(delivery_headers(own))
    if headerless:
        headers = headers.unionByName(headerless_deliveries(own))
    return parse_source(data_lines(own, headers), source)


def accepted_rows(parsed: DataFrame, source: str, with_landed_at: bool = False) -> DataFrame:
    cols = list(SOURCE_SCHEMAS[source].names) + ["file_name", "line_no"]
    if with_landed_at:
        cols.append("landed_at")
    return parsed.where(F.col("reason").isNull()).select(*cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "source", "reason", "line"
    )


def ingest(lines: DataFrame, source: str, with_landed_at: bool = False) -> DataFrame:
    """Accepted rows of ``source``: its declared columns plus file_name and line_no."""
    return accepted_rows(parsed_extracts(lines, source, headerless=False), source, with_landed_at)


def quarantine(lines: DataFrame) -> DataFrame:
    """file_name, line_no, source, reason, line of every rejected data line of both sources."""
    return union_all(rejected_lines(parsed_extracts(lines, s)) for s in SOURCE_SCHEMAS)


def delivered_fields(lines: DataFrame) -> DataFrame:
    """source, column, value: every unquoted field of well-formed lines (quotes pair up,
    field count equals the header's) of the earliest deliveries, matched by header name;
    index fields left out. Every column named in a header also has one null value, so files
    without lines show their columns."""
    headers = earliest_deliveries(delivery_headers(lines))
    body = data_lines(lines, headers).where(
        F.col("quotes_ok") & (F.size("fields") == F.col("header_fields"))
    )
    pairs = body.select("source", F.inline(F.arrays_zip("names", "fields")))
    named = headers.select("source", F.explode("names").alias("names")).distinct()
    pairs = pairs.unionByName(named, allowMissingColumns=True)
    return pairs.where(F.col("names") != F.lit("")).select(
        "source", F.col("names").alias("column"), unquote(F.col("fields")).alias("value")
    )
