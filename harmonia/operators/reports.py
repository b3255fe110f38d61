"""Reports over cleaned and merged bookings: guests, months, nights and the spread of numbers.

Every report reduces the bookings map-side before anything is shuffled, and stays of equal
length that begin on one day are counted once before they are spread over their nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions.text import normal_form
from harmonia.operators.profile import sql_name, sql_text, union_all
from harmonia.sources.tables import stored_once

NIGHTS = "CAST(stays_in_weekend_nights AS BIGINT) + stays_in_week_nights"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def guest_summary(bookings: DataFrame) -> DataFrame:
    """One row per guest email, whatever its letter case and surrounding white space."""
    named = bookings.withColumn("guest", normal_form(F.col("email"))).where("guest <> ''")
    return named.groupBy("guest").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("is_canceled") == 1).alias("canceled"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("arrival_date").alias("last_arrival"),
    )


def monthly_report(bookings: DataFrame) -> DataFrame:
    """Bookings, cancellations, and nights and revenue of kept bookings, per month and segment."""
    nights = F.when(F.col("is_canceled") == 0, F.expr(NIGHTS))
    return bookings.groupBy("arrival_year", "arrival_month", "market_segment_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("is_canceled") == 1).alias("canceled"),
        F.coalesce(F.sum(nights), F.lit(0)).cast("bigint").alias("nights"),
        F.coalesce(F.sum(nights * F.col("avg_price_per_room")), F.lit(0.0)).alias("revenue"),
    )


def nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Rooms, arrivals and revenue for every hotel and night with a guest."""
    stays = bookings.where("is_canceled = 0 AND arrival_date IS NOT NULL").withColumn("nights", F.expr(NIGHTS)).where("nights > 0")
    alike = stays.groupBy("hotel", "arrival_date", "nights").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("avg_price_per_room"), F.lit(0.0)).alias("price")
    )
    night = F.explode(F.sequence(F.lit(0), F.col("nights").cast("int") - 1))
    spread = alike.select("*", night.alias("after")).withColumn("night", F.date_add("arrival_date", F.col("after")))
    return spread.groupBy("hotel", "night").agg(
        F.sum("n").alias("rooms"),
        F.sum(F.when(F.col("after") == 0, F.col("n")).otherwise(0)).alias("arrivals"),
        F.sum("price").alias("revenue"),
    )


def numeric_summary(sources: dict[str, DataFrame]) -> DataFrame:
    """Count, range, mean, spread and exact quartiles of every numeric column.

    Quartiles are stored values. The distinct values are dealt into ranges, whose sizes tell in
    which range a quartile lies, so no task has to hold or sort a whole column.
    """
    moments, values = [], []
    for source, df in sources.items():
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        double = [f"nullif(CAST({sql_name(c)} AS DOUBLE), double('NaN'))" for c in names]
        label = f"{sql_text(source)} AS source"
        rows = df.selectExpr(label, f"inline(array({', '.join(f'struct({sql_text(c)} AS column, {v} AS value)' for c, v in zip(names, double))}))")
        values.append(rows)
        parts = [f"struct({sql_text(c)} AS column, count({v}) AS value_count, min({v}) AS min, max({v}) AS max, avg({v}) AS mean, stddev_samp({v}) AS stddev)" for c, v in zip(names, double)]
        moments.append(df.selectExpr(f"array({', '.join(parts)}) AS parts").selectExpr(label, "inline(parts)"))
    counts = union_all(values).where("value IS NOT NULL").groupBy("source", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = stored_once(counts.repartitionByRange("source", "column", "value").withColumn("part", F.spark_partition_id()), "value-ranges")
    by_part = Window.partitionBy("source", "column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source", "column")
    sizes = ranged.groupBy("source", "column", "part").agg(F.sum("n").alias("size"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(by_part), F.lit(0))).withColumn("total", F.sum("size").over(whole))
    inside = Window.partitionBy("source", "column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(sizes, ["source", "column", "part"]).withColumn("reached", F.col("before") + F.sum("n").over(inside))
    quartiles = placed.groupBy("source", "column").agg(
        *[F.min(F.when(F.col("reached") >= F.col("total") * p, F.col("value"))).alias(q) for q, p in QUARTILES.items()]
    )
    return union_all(moments).join(quartiles, ["source", "column"], "left").select(
        "source", "column", "value_count", "min", *QUARTILES, "max", "mean", "stddev"
    )
