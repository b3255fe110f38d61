"""Columns and types found in delivered text, when no schema is known beforehand.

Both jobs read fields as text and let all values of a column together decide its type: whole
numbers, numbers, booleans or text. Lines are grouped once, combined map-side, so a column's
type, nulls and distinct values come from one pass over the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions.inference import as_boolean, as_double, as_long, found_type, type_counts
from harmonia.functions.text import NULL_TOKENS
from harmonia.operators import profile
from harmonia.sources import extracts

# The types a column of some found type may be loaded into.
FITS = {"int": ("int", "bigint", "double", "string"), "bigint": ("bigint", "double", "string")}


def delivered_columns(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two frames of (file_name, source, column, value) from the earliest deliveries.

    The first has a row per field of each well-formed line, null tokens as null, and one row
    without a column per line. The second names every column of every header. Empty names are
    left out; of a name repeated in a header, the first field counts.
    """
    places = "transform(filter(array_distinct(names), n -> n <> ''), n -> struct(n AS column, int(array_position(names, n)) AS place))"
    headers = extracts.earliest_deliveries(extracts.delivery_headers(lines)).withColumn("columns", F.expr(places))
    body = extracts.data_lines(lines, headers).where(F.col("quotes_ok") & (F.size("fields") == F.col("header_fields")))
    line = F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("raw"))
    field = F.transform("columns", lambda c: F.struct(c["column"].alias("column"), F.get("fields", c["place"] - 1).alias("raw")))
    text = extracts.unquote(F.col("raw"))
    fields = body.select("file_name", "source", F.inline(F.concat(field, F.array(line)))).select("file_name", "source", "column", text.alias("value"))
    named = headers.select("file_name", "source", F.explode("columns.column").alias("column"), F.lit(None).cast("string").alias("value"))
    return fields.withColumn("value", F.when(~F.col("value").isin("", *NULL_TOKENS), F.col("value"))), named


def explore(lines: DataFrame) -> DataFrame:
    """One row per source and delivered column: its found type, nulls and exact distinct values
    of that type (``7`` and ``7.0`` are one double), and the type it has in the other source."""
    fields, named = delivered_columns(lines)
    rows = fields.withColumn("n", F.lit(1)).unionByName(named.withColumn("n", F.lit(0)))
    values = rows.groupBy("source", "column", "value").agg(F.sum("n").alias("n"))
    value = F.col("value")
    found = values.groupBy("source", "column").agg(
        *type_counts(value),
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count_distinct(as_long(value)).alias("distinct_longs"),
        F.count_distinct(as_double(value)).alias("distinct_doubles"),
        F.count_distinct(as_boolean(value)).alias("distinct_booleans"),
    )
    kind = F.col("inferred_type")
    distinct = (
        F.when(kind.isin("int", "bigint"), F.col("distinct_longs"))
        .when(kind == "double", F.col("distinct_doubles"))
        .when(kind == "boolean", F.col("distinct_booleans"))
        .otherwise(F.col("present"))
    )
    total = F.max(F.when(F.col("column").isNull(), F.col("lines"))).over(Window.partitionBy("source"))
    types = F.array_sort(F.collect_list(F.struct("source", kind.alias("type"))).over(Window.partitionBy("column")))
    other = F.get(F.filter(types, lambda t: t["source"] != F.col("source")), F.lit(0))["type"]
    return (
        found.withColumn("inferred_type", found_type())
        .withColumn("row_count", F.coalesce(total, F.lit(0)))
        .where(F.col("column").isNotNull())
        .withColumn("null_count", F.col("row_count") - F.col("filled"))
        .withColumn("distinct_count", distinct + (F.col("null_count") > 0).cast("int"))
        .select(
            "source",
            "column",
            "inferred_type",
            "row_count",
            "null_count",
            profile.percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
            "distinct_count",
            profile.percent(F.col("distinct_count"), F.col("row_count")).alias("uniqueness_pct"),
            other.alias("other_type"),
        )
    )


def schema_drift(lines: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Columns of delivered files that the stored table of their source lacks, misses or holds
    with a type the file's values do not fit. ``stored`` holds the tables by source."""
    fields, named = delivered_columns(lines)
    spark = lines.sparkSession
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("source", "column", "table_type")])
    own = profile.literal_rows(spark, [(s, *c) for s, df in stored.items() for c in df.dtypes], schema)
    expected = extracts.earliest_deliveries(extracts.delivery_headers(lines)).select("file_name", "source").join(own, "source")
    rows = fields.unionByName(named.withColumn("named", F.lit(1)), allowMissingColumns=True)
    found = (
        rows.where(F.col("column").isNotNull())
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("file_name", "source", "column")
        .agg(F.count("named").alias("named"), F.max("table_type").alias("table_type"), *type_counts(F.col("value")))
        .withColumn("file_type", F.when(F.col("named") > 0, found_type()))
    )
    file_type, table_type = F.col("file_type"), F.col("table_type")
    fits = (file_type == table_type) | (table_type == "string")
    for narrow, wide in FITS.items():
        fits = fits | ((file_type == narrow) & table_type.isin(*wide))
    drift = (
        F.when(file_type.isNull(), "missing")
        .when(table_type.isNull(), "added")
        .when((F.col("present") > 0) & ~fits, "type")
    )
    return found.select("file_name", "column", "source", drift.alias("drift"), "file_type", "table_type").where("drift IS NOT NULL")
