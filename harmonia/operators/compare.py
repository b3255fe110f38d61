"""Compare two sources: shared and own columns, type conflicts, castability, value overlap.

Schema comparisons are relational operators over one row per column (built from the
schemas, so as small as the schemas). Value-level comparisons scan the data once per
source and shuffle only distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions.text import converts
from harmonia.operators.profile import column_meta, column_stats, literal_rows, null_counts, sql_name, sql_text, union_all
from harmonia.sources.schemas import type_name


def column_types(df: DataFrame) -> dict[str, str]:
    return {f.name: type_name(f.dataType) for f in df.schema.fields}


def shared_columns(a: DataFrame, b: DataFrame) -> list[str]:
    """Names in both schemas (exact, case-sensitive), in A's column order."""
    names_b = set(b.columns)
    return [c for c in a.columns if c in names_b]


def type_conflicts(a: DataFrame, b: DataFrame) -> list[tuple[str, str, str]]:
    """(column, type in A, type in B) for shared names whose types differ, by name."""
    ta, tb = column_types(a), column_types(b)
    return sorted((c, ta[c], tb[c]) for c in shared_columns(a, b) if ta[c] != tb[c])


def schema_diff(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """column, side: 'both', 'a_only' or 'b_only' for every column name of either source."""
    meta = column_meta(spark, {"a": a, "b": b})
    names_a = meta.where(F.col("source") == "a").select("column", F.lit(True).alias("in_a"))
    names_b = meta.where(F.col("source") == "b").select("column", F.lit(True).alias("in_b"))
    return names_a.join(names_b, "column", "full").select(
        "column",
        F.when(F.col("in_a") & F.col("in_b"), "both")
        .when(F.col("in_a"), "a_only")
        .otherwise("b_only")
        .alias("side"),
    )


def type_mismatch(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """column, dtype_a, dtype_b for shared columns whose Spark types differ."""
    meta = column_meta(spark, {"a": a, "b": b})
    ta = meta.where(F.col("source") == "a").select("column", F.col("dtype").alias("dtype_a"))
    tb = meta.where(F.col("source") == "b").select("column", F.col("dtype").alias("dtype_b"))
    return ta.join(tb, "column").where(F.col("dtype_a") != F.col("dtype_b"))


def type_histogram(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """source, dtype, n, rank: columns per type, ranked by n then first position."""
    meta = column_meta(spark, sources)
    hist = meta.groupBy("source", "dtype").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.min("ordinal").alias("first_ordinal")
    )
    order = Window.partitionBy("source").orderBy(F.desc("n"), F.asc("first_ordinal"))
    return hist.select("source", "dtype", "n", F.row_number().over(order).cast("int").alias("rank"))


def type_histogram_compare(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """dtype, n_a, n_b: columns per type in A and in B, 0 where a side lacks the type."""
    hist = type_histogram(spark, {"a": a, "b": b})
    ha = hist.where(F.col("source") == "a").select("dtype", F.col("n").alias("n_a"))
    hb = hist.where(F.col("source") == "b").select("dtype", F.col("n").alias("n_b"))
    return ha.join(hb, "dtype", "full").select(
        "dtype",
        F.coalesce("n_a", F.lit(0)).cast("int").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("int").alias("n_b"),
    )


CASTABILITY_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("from_type", T.StringType()),
        T.StructField("to_type", T.StringType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("n_castable", T.LongType()),
    ]
)


def castability_profile(
    spark: SparkSession, a: DataFrame, b: DataFrame, name_a: str, name_b: str
) -> DataFrame:
    """For each conflicting shared column and each side, how many values convert to the
    other side's type. One scan per source computes every conflicting column."""
    conflicts = type_conflicts(a, b)
    if not conflicts:
        return spark.createDataFrame([], CASTABILITY_SCHEMA)
    parts = []
    for df, source, idx_from, idx_to in ((a, name_a, 1, 2), (b, name_b, 2, 1)):
        aggs, entries = [], []
        for i, conflict in enumerate(conflicts):
            column, from_type, to_type = conflict[0], conflict[idx_from], conflict[idx_to]
            c = df[column]
            aggs.append(F.count(c).alias(f"__v{i}"))
            aggs.append(F.count_if(c.isNotNull() & converts(c, from_type, to_type)).alias(f"__c{i}"))
            entries.append(
                F.struct(
                    F.lit(column).alias("column"),
                    F.lit(from_type).alias("from_type"),
                    F.lit(to_type).alias("to_type"),
                    F.col(f"__v{i}").alias("n_values"),
                    F.col(f"__c{i}").alias("n_castable"),
                )
            )
        parts.append(
            df.agg(*aggs)
            .select(F.inline(F.array(*entries)))
            .select("column", F.lit(source).alias("source"), "from_type", "to_type", "n_values", "n_castable")
        )
    return union_all(parts)


def shared_column_compare(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """column, dtype_a, dtype_b, nulls_a, nulls_b, distinct_a, distinct_b for shared columns."""
    shared = shared_columns(a, b)
    stats = column_stats(spark, {"a": a, "b": b}, columns={"a": shared, "b": shared})
    sa = stats.where(F.col("source") == "a").select(
        "column",
        F.col("dtype").alias("dtype_a"),
        F.col("null_count").alias("nulls_a"),
        F.col("distinct_count").alias("distinct_a"),
    )
    sb = stats.where(F.col("source") == "b").select(
        "column",
        F.col("dtype").alias("dtype_b"),
        F.col("null_count").alias("nulls_b"),
        F.col("distinct_count").alias("distinct_b"),
    )
    return sa.join(sb, "column").select(
        "column", "dtype_a", "dtype_b", "nulls_a", "nulls_b", "distinct_a", "distinct_b"
    )


VALUE_OVERLAP_SCHEMA = "column string, a_only bigint, b_only bigint, both bigint"


def value_overlap(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """For shared columns of equal type: distinct non-null values in A only, B only, both.

    Per column the values of both sides are unioned with a side bit and grouped once;
    the map-side combine keeps hot values from skewing the shuffle, and no join is needed.
    """
    ta, tb = column_types(a), column_types(b)
    same = [c for c in shared_columns(a, b) if ta[c] == tb[c]]
    if not same:
        return spark.createDataFrame([], VALUE_OVERLAP_SCHEMA)
    parts = []
    for c in same:
        tagged = (
            a.where(a[c].isNotNull())
            .select(a[c].alias("__v"), F.lit(1).alias("__side"))
            .unionByName(b.where(b[c].isNotNull()).select(b[c].alias("__v"), F.lit(2).alias("__side")))
        )
        sides = tagged.groupBy("__v").agg(F.bit_or("__side").alias("__mask"))
        parts.append(
            sides.agg(
                F.count_if(F.col("__mask") == 1).alias("a_only"),
                F.count_if(F.col("__mask") == 2).alias("b_only"),
                F.count_if(F.col("__mask") == 3).alias("both"),
            ).select(F.lit(c).alias("column"), "a_only", "b_only", "both")
        )
    return union_all(parts)


def shared_key(name: str, data_type: T.DataType) -> str:
    """SQL for (number, fraction, text): numbers of all types are equal by numeric value, and no
    number equals a text."""
    c = sql_name(name)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        whole = f"{c} = floor({c}) AND abs({c}) < 9.2e18"
        return f"IF({whole}, CAST({c} AS BIGINT), NULL) AS number, IF({whole}, NULL, CAST({c} AS DOUBLE)) AS fraction, CAST(NULL AS STRING) AS text"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST({c} AS BIGINT) AS number, CAST(NULL AS DOUBLE) AS fraction, CAST(NULL AS STRING) AS text"
    return f"CAST(NULL AS BIGINT) AS number, CAST(NULL AS DOUBLE) AS fraction, CAST({c} AS STRING) AS text"


def value_shares(df: DataFrame, side: str) -> DataFrame:
    """(column_<side>, share_<side>, number, fraction, text): each value of each column with its
    share of the column's non-null rows."""
    totals = null_counts({side: df}).collect()  # one row per column
    entries = ", ".join(
        f"struct({sql_text(r.column)} AS column_{side}, {float(r.row_count - r.null_count)}D AS total, {shared_key(r.column, df.schema[r.column].dataType)})"
        for r in totals
    )
    key = ["number", "fraction", "text"]
    values = df.selectExpr(f"inline(array({entries}))").where("number IS NOT NULL OR fraction IS NOT NULL OR text IS NOT NULL")
    counted = values.groupBy(f"column_{side}", "total", *key).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(f"column_{side}", (F.col("n") / F.col("total")).alias(f"share_{side}"), *key)


def match_columns(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """column_a, column_b, overlap, proposed: how far the values of each column of ``a`` and each
    of ``b`` have the same distribution, whatever the names.

    Only distinct values meet in the join. A pair is proposed when no other pair with one of its
    columns overlaps more.
    """
    one, other = value_shares(a, "a"), value_shares(b, "b")
    same = " AND ".join(f"{c} <=> other_{c}" for c in ("number", "fraction", "text"))
    renamed = other.select("column_b", "share_b", *[F.col(c).alias(f"other_{c}") for c in ("number", "fraction", "text")])
    shared = one.join(renamed, F.expr(same)).groupBy("column_a", "column_b").agg(F.sum(F.least("share_a", "share_b")).alias("overlap"))
    pairs = literal_rows(
        spark,
        [(c, d) for c in a.columns for d in b.columns],
        T.StructType([T.StructField("column_a", T.StringType()), T.StructField("column_b", T.StringType())]),
    )
    all_pairs = pairs.join(shared, ["column_a", "column_b"], "left").withColumn("overlap", F.coalesce("overlap", F.lit(0.0)))
    best = F.greatest(*[F.max("overlap").over(Window.partitionBy(c)) for c in ("column_a", "column_b")])
    # Sums of equal shares may differ in their last digits.
    proposed = (F.col("overlap") > 0) & (F.col("overlap") >= best * (1 - 1e-12))
    return all_pairs.select("column_a", "column_b", "overlap", proposed.alias("proposed"))
