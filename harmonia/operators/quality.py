"""Data quality checks that exact profiling does not show on its own.

All of them are aggregations whose first step combines map-side, so a value or a group
of copies that fills a large part of a table is reduced inside each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions.text import is_blank, is_null_like, normal_form
from harmonia.operators import profile
from harmonia.operators.profile import union_all
from harmonia.sources.schemas import type_name
from harmonia.sources.tables import stored_once


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if type_name(f.dataType) == "string"]


def duplicate_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """source, rows, distinct_rows, duplicate_rows, max_copies (nulls equal nulls).

    Rows are told apart by 128 bits of hashes, so a task holds two numbers for each distinct row
    and not its values.
    """
    parts = []
    for source, df in sources.items():
        values = [x for c in df.columns for x in (df[c].isNull(), df[c])]
        marks = [F.xxhash64(F.lit(seed), *order).alias(f"__h{seed}") for seed, order in enumerate((values, values[::-1]))]
        groups = df.select(*marks).groupBy("__h0", "__h1").agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.max("__n"), F.lit(0)).cast("bigint").alias("max_copies"),
            ).select(
                F.lit(source).alias("source"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                "max_copies",
            )
        )
    return union_all(parts)


def multiplicity(df: DataFrame, column: str) -> DataFrame:
    """k, emails, rows: how many distinct non-null values occur exactly k times."""
    per_value = (
        df.where(df[column].isNotNull())
        .groupBy(df[column])
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return per_value.groupBy("k").agg(F.count(F.lit(1)).alias("emails")).select(
        "k", "emails", (F.col("emails") * F.col("k")).alias("rows")
    )


def spelling_variants(sources: Mapping[str, DataFrame]) -> DataFrame:
    """source, column, normal_form, spellings, rows: stored values differing only by case or
    surrounding white space.

    Most values have no variant. Hashes of all values and their normal forms, which take little
    memory, tell the forms with several spellings; only values of these are counted as texts.
    """
    parts = []
    for source, df in sources.items():
        cols = string_columns(df)
        if cols:
            entries = [F.struct(F.lit(c).alias("column"), df[c].alias("__v")) for c in cols]
            parts.append(df.select(F.lit(source).alias("source"), F.inline(F.array(*entries))))
    if not parts:
        return _empty_variants(next(iter(sources.values())).sparkSession)
    values = union_all(parts).where(F.col("__v").isNotNull()).withColumn("normal_form", normal_form(F.col("__v")))
    values = values.withColumn("__form", F.xxhash64("source", "column", "normal_form"))
    forms = values.select("__form", F.xxhash64("__v").alias("__h")).groupBy("__form").agg(F.min("__h").alias("a"), F.max("__h").alias("b"))
    varied = stored_once(forms.where("a < b").select("__form"), "varied-forms")
    counts = (
        values.join(varied, "__form", "left_semi")
        .groupBy("source", "column", "normal_form", "__v")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    folded = counts.groupBy("source", "column", "normal_form").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("__n").cast("bigint").alias("rows")
    )
    return folded.where(F.col("spellings") >= 2)


def _empty_variants(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "source string, column string, normal_form string, spellings bigint, rows bigint"
    )


def null_like_values(sources: Mapping[str, DataFrame]) -> DataFrame:
    """source, column, values, blank, tokens for every string column; one scan per source."""
    parts = []
    for source, df in sources.items():
        cols = string_columns(df)
        if not cols:
            continue
        aggs, entries = [], []
        for i, c in enumerate(cols):
            v = df[c]
            aggs += [
                F.count(v).alias(f"__v{i}"),
                F.count_if(v.isNotNull() & is_blank(v)).alias(f"__b{i}"),
                F.count_if(v.isNotNull() & is_null_like(v)).alias(f"__t{i}"),
            ]
            entries.append(
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"__v{i}").alias("values"),
                    F.col(f"__b{i}").alias("blank"),
                    F.col(f"__t{i}").alias("tokens"),
                )
            )
        parts.append(
            df.agg(*aggs)
            .select(F.inline(F.array(*entries)))
            .select(F.lit(source).alias("source"), "column", "values", "blank", "tokens")
        )
    return union_all(parts)


def low_cardinality_values(
    spark: SparkSession, sources: Mapping[str, DataFrame], max_distinct: int = 50
) -> DataFrame:
    """source, column, value, n for every column with at most ``max_distinct`` distinct values.

    One pass: every row is unpivoted into (column, typed value key) pairs whose counts are
    grouped once; only the grouped values are turned into text. The distinct count of each
    column comes from those groups, and the table of qualifying columns — one row per
    column, so bounded by the schemas — is broadcast back onto the groups. Values are text:
    ints in plain digits, doubles in Spark's shortest round-trip form, strings as stored.
    """
    parts = []
    for source, df in sources.items():
        entries = []
        for f in df.schema.fields:
            if isinstance(f.dataType, (T.DateType, T.TimestampType)):
                ks, kl, kd = f"CAST({profile.sql_name(f.name)} AS STRING)", "CAST(NULL AS BIGINT)", "CAST(NULL AS DOUBLE)"
            else:
                ks, kl, kd = profile.typed_key_sql(f.name, f.dataType)
            entries.append(
                f"named_struct('column', {profile.sql_text(f.name)}, 'ks', {ks}, 'kl', {kl}, 'kd', {kd})"
            )
        parts.append(
            df.selectExpr(f"{profile.sql_text(source)} AS source", f"inline(array({', '.join(entries)}))")
        )
    groups = union_all(parts).groupBy("source", "column", "ks", "kl", "kd").agg(F.count(F.lit(1)).alias("n"))
    qualifying = (
        groups.groupBy("source", "column")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
        .where(F.col("distinct_count") <= max_distinct)
        .select("source", "column")
    )
    # An inner join on the unique (source, column) keys: unlike a semi join it is not
    # pushed below the grouping, so both uses of ``groups`` share one exchange.
    return groups.join(F.broadcast(qualifying), ["source", "column"]).selectExpr(
        "source",
        "column",
        "coalesce(ks, CAST(kl AS STRING), CAST(kd AS STRING)) AS value",
        "n",
    )
