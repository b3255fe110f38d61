"""Column profiles: row counts, nulls, exact and approximate distinct values, uniqueness.

Exact distinct counts treat a null as one value, like ``select(c).distinct().count()``.
They are computed in one pass: every row is unpivoted into (column, typed value key) pairs
that one aggregation groups, combined map-side before the shuffle, so a value that fills a
third of the table costs no more than any other and a derived input is computed once.

Null counts need no shuffle of values: one aggregate computes every column's count in a
single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.sources.schemas import type_name

COLUMN_META_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
    ]
)


def percent(count: Column, total: Column) -> Column:
    """100 * count / total as double; null when total is 0."""
    return F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))


def sql_text(value: str) -> str:
    """A Spark SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A Spark SQL identifier for a column name."""
    return "`" + name.replace("`", "``") + "`"


def _sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(v)
    return sql_text(str(v))


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small table of literal rows, planned as a local relation with known size.

    Used for tables as large as the schemas (one row per column), which the planner can
    then broadcast instead of shuffling. Built by one ``VALUES`` query.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    values = ", ".join("(" + ", ".join(_sql_value(v) for v in row) + ")" for row in rows)
    names = ", ".join(sql_name(f.name) for f in schema.fields)
    casts = [f"CAST({sql_name(f.name)} AS {f.dataType.simpleString()}) AS {sql_name(f.name)}" for f in schema.fields]
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})").selectExpr(*casts)


def column_meta(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    wanted: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """One row per column of each source: source, column, 1-based ordinal, type name.

    Built from the schemas alone; it is as large as the schemas, not the data. ``wanted``
    keeps only some columns per source.
    """
    rows = [
        (source, field.name, i + 1, type_name(field.dataType))
        for source, df in sources.items()
        for i, field in enumerate(df.schema.fields)
        if wanted is None or field.name in set(wanted.get(source, ()))
    ]
    return literal_rows(spark, rows, COLUMN_META_SCHEMA)


def row_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """source, n: rows of each source, 0 for an empty one."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(source).alias("source"), "n")
        for source, df in sources.items()
    ]
    return union_all(parts)


def null_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """source, column, ordinal, row_count, null_count: one scan per source, no shuffle of values."""
    parts = []
    for source, df in sources.items():
        cols = df.columns
        agg = df.selectExpr(
            "count(1) AS __rows",
            *[f"count_if({sql_name(c)} IS NULL) AS __n{i}" for i, c in enumerate(cols)],
        )
        entries = ", ".join(
            f"named_struct('column', {sql_text(c)}, 'ordinal', {i + 1}, 'null_count', __n{i})"
            for i, c in enumerate(cols)
        )
        parts.append(
            agg.selectExpr(
                f"{sql_text(source)} AS source", "__rows AS row_count", f"inline(array({entries}))"
            ).select("source", "column", "ordinal", "row_count", "null_count")
        )
    return union_all(parts)


def null_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """source, column, ordinal, null_count, null_pct for every column of each source."""
    return null_counts(sources).select(
        "source",
        "column",
        "ordinal",
        "null_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
    )


def columns_with_nulls(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Columns holding nulls, ranked per source by null count (ties by position)."""
    from pyspark.sql import Window

    counts = null_counts(sources)
    totals = counts.groupBy("source").agg(F.count(F.lit(1)).cast("int").alias("columns_total"))
    ranked = counts.where(F.col("null_count") > 0).withColumn(
        "rank",
        F.row_number()
        .over(Window.partitionBy("source").orderBy(F.desc("null_count"), F.asc("ordinal")))
        .cast("int"),
    )
    return ranked.join(totals, "source").select(
        "source",
        "column",
        "null_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        "rank",
        "columns_total",
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Stack frames of the same columns by name (a narrow union, no shuffle)."""
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_key(c: Column, data_type: T.DataType) -> Column:
    """A string that two values share exactly when they are the same value.

    Strings are their own key; numbers, dates and booleans use Spark's text form (doubles
    with -0.0 folded into 0.0, so equality is by numeric value); timestamps use their
    microseconds, which no time zone can make collide; nested values use JSON.
    """
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string")
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(data_type, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def typed_key_sql(name: str, data_type: T.DataType) -> tuple[str, str, str]:
    """Column ``name`` in one of three slots (text, integer, double), the others null, as SQL.

    Grouping on the three slots separates values exactly like grouping on the value, and
    spares the conversion of every number to text. Doubles group by numeric value (Spark
    folds -0.0 into 0.0 and all NaNs together in grouping keys); dates and timestamps use
    their day and microsecond counts; nested values their JSON text.
    """
    c = sql_name(name)
    none_s, none_l, none_d = "CAST(NULL AS STRING)", "CAST(NULL AS BIGINT)", "CAST(NULL AS DOUBLE)"
    if isinstance(data_type, _INTEGRAL):
        return none_s, f"CAST({c} AS BIGINT)", none_d
    if isinstance(data_type, T.DateType):
        return none_s, f"CAST(unix_date({c}) AS BIGINT)", none_d
    if isinstance(data_type, T.TimestampType):
        return none_s, f"unix_micros({c})", none_d
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return none_s, none_l, f"CAST({c} AS DOUBLE)"
    if isinstance(data_type, T.StringType):
        return c, none_l, none_d
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return f"to_json({c})", none_l, none_d
    if isinstance(data_type, T.BinaryType):
        return f"hex({c})", none_l, none_d
    return f"CAST({c} AS STRING)", none_l, none_d


def value_rows(df: DataFrame, source: str, columns: Iterable[str]) -> DataFrame:
    """(source, column, ks, kl, kd): each value of the given columns, in the slot of its type."""
    entries = []
    for c in columns:
        ks, kl, kd = typed_key_sql(c, df.schema[c].dataType)
        entries.append(f"named_struct('column', {sql_text(c)}, 'ks', {ks}, 'kl', {kl}, 'kd', {kd})")
    return df.selectExpr(f"{sql_text(source)} AS source", f"inline(array({', '.join(entries)}))")


def column_stats(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    columns: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """source, column, ordinal, dtype, row_count, null_count, distinct_count.

    Exact; a null counts as one distinct value. One pass per source: each row is unpivoted
    into (column, value key) pairs that are grouped once. The grouping combines map-side,
    so a value filling a third of a column is reduced inside each task before the shuffle,
    and only distinct values per task cross it. A derived input (a parse, a cleaning, a
    merge) is therefore computed once, not once per column. ``columns`` limits the profile
    to some columns per source; every listed column gets a row, also for an empty source.
    """
    wanted = {
        source: list(columns[source]) if columns and source in columns else list(df.columns)
        for source, df in sources.items()
    }
    parts = [value_rows(df, source, wanted[source]) for source, df in sources.items() if wanted[source]]
    groups = union_all(parts).groupBy("source", "column", "ks", "kl", "kd").agg(
        F.count(F.lit(1)).alias("n")
    )
    is_null = F.col("ks").isNull() & F.col("kl").isNull() & F.col("kd").isNull()
    stats = groups.groupBy("source", "column").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.sum(F.when(is_null, F.col("n")).otherwise(F.lit(0))).alias("null_count"),
        F.sum("n").alias("row_count"),
    )
    meta = column_meta(spark, sources, wanted)
    return (
        meta.join(stats, ["source", "column"], "left")
        .select(
            "source",
            "column",
            "ordinal",
            "dtype",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        )
    )


def distinct_profile(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """source, column, ordinal, distinct_count, uniqueness_pct (exact, null as a value)."""
    return column_stats(spark, sources).select(
        "source",
        "column",
        "ordinal",
        "distinct_count",
        percent(F.col("distinct_count"), F.col("row_count")).alias("uniqueness_pct"),
    )


def column_profile(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: type, rows, nulls, exact distinct values and percentages."""
    return column_stats(spark, sources).select(
        "source",
        "column",
        "ordinal",
        "dtype",
        "row_count",
        "null_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        "distinct_count",
        percent(F.col("distinct_count"), F.col("row_count")).alias("uniqueness_pct"),
    )


def sketch_key(c: Column, data_type: T.DataType) -> Column:
    """The value as a type the HyperLogLog sketch takes (int, bigint, string)."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return c
    if isinstance(data_type, T.StringType):
        return F.concat(F.lit("="), c)  # the sketch leaves empty strings out
    if isinstance(data_type, (T.ShortType, T.ByteType)):
        return c.cast("int")
    return value_key(c, data_type)


def distinct_profile_approx(sources: Mapping[str, DataFrame], lg_k: int = 12) -> DataFrame:
    """Approximate distinct counts from HyperLogLog sketches, one scan per source.

    Each task builds one fixed-size sketch per column (2^lg_k buckets, about 1.6 % relative
    error at the default) and only sketches cross the shuffle, so the cost does not grow
    with the number of distinct values. Sketches count small sets exactly. A null still
    counts as one value.
    """
    parts = []
    for source, df in sources.items():
        fields = df.schema.fields
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[
                (
                    F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(df[f.name], f.dataType), lg_k)), F.lit(0))
                    + F.coalesce(F.max(df[f.name].isNull().cast("int")), F.lit(0))
                ).alias(f"__d{i}")
                for i, f in enumerate(fields)
            ],
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column"),
                    F.lit(i + 1).alias("ordinal"),
                    F.col(f"__d{i}").cast("bigint").alias("distinct_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(
            agg.select(F.col("__rows").alias("row_count"), F.inline(entries)).select(
                F.lit(source).alias("source"),
                "column",
                "ordinal",
                "distinct_count",
                percent(F.col("distinct_count"), F.col("row_count")).alias("uniqueness_pct"),
            )
        )
    return union_all(parts)


def cardinality_class(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """high when uniqueness >= 90 %, else low when at most 50 distinct values, else medium."""
    prof = distinct_profile(spark, sources)
    pct = F.col("uniqueness_pct")
    return prof.select(
        "source",
        "column",
        "distinct_count",
        "uniqueness_pct",
        F.when(pct >= 90, "high")
        .when(F.col("distinct_count") <= 50, "low")
        .otherwise("medium")
        .alias("class"),
    )


def key_candidates(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Single columns without nulls whose distinct count equals the row count."""
    stats = column_stats(spark, sources)
    return stats.where(
        (F.col("row_count") > 0)
        & (F.col("null_count") == 0)
        & (F.col("distinct_count") == F.col("row_count"))
    ).select("source", "column")
