"""Apply delivered versions of keyed rows to a stored table, and tell their history.

The latest version of each key is picked with ``max_by`` over an ordering struct, an
aggregate that combines map-side, so a key delivered millions of times is reduced inside
each task before the shuffle. A stored table is a folder of versions: an upsert writes the
next one beside the current one, which stays readable until the new one is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "key_bucket"


def latest_versions(
    delivered: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key: the delivered row with the greatest ``order`` values."""
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    picked = delivered.groupBy(key).agg(F.max_by(payload, ordering).alias("__row"))
    return picked.select(key, "__row.*")


def upsert(base: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Base rows whose key was not delivered, plus the latest delivered row of every key."""
    untouched = base.join(latest.select(key), key, "left_anti")
    return untouched.unionByName(latest.select(*base.columns))


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the latest complete version of the table at ``path``, -1 without one."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(marks) or []
    return max((int(s.getPath().getParent().getName().partition("=")[2]) for s in found), default=-1)


def create_table(base: DataFrame, path: str) -> None:
    """Store ``base`` as the first version of a new table at ``path``."""
    base.write.parquet(f"{path}/version=0")


def merge_into(spark: SparkSession, path: str, latest: DataFrame, key: str) -> None:
    """Upsert ``latest`` (one row per key) into the table at ``path``.

    The result is a new version beside the old one, which stays readable until the new one
    is complete: a stop at any time loses nothing, and what it left is replaced next time.
    """
    now = latest_version(spark, path)
    current = spark.read.parquet(f"{path}/version={now}")
    upsert(current, latest, key).write.mode("overwrite").parquet(f"{path}/version={now + 1}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/version={latest_version(spark, path)}")


def history(
    base: DataFrame, delivered: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Every version of every key with the time span in which it was current.

    ``columns`` of the base row, if any, and of one delivered row per delivery time, the one
    with the greatest further ``order`` values. valid_from is the delivery time (null for a base
    row), valid_to that of the next version (null for the latest). Rows without a key are left
    out. At most one row per key and delivery time meets in the window over a key.
    """
    landed, ties = order[0], list(order[1:])
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    versions = delivered.where(F.col(key).isNotNull()).groupBy(key, F.col(landed).alias("valid_from"))
    versions = versions.agg(F.max_by(payload, F.struct(*ties)).alias("__row")).select(key, "__row.*", "valid_from")
    stored = base.where(F.col(key).isNotNull()).select(*columns)
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from")))
    both = stored.unionByName(versions, allowMissingColumns=True)
    return both.withColumn("valid_to", following).select(*columns, "valid_from", "valid_to")


def status_changes(
    base: DataFrame, delivered: DataFrame, key: str, status: str, order: Sequence[str]
) -> DataFrame:
    """Keys whose status changed across versions: the base row first, then deliveries in
    ``order`` (a delivery time followed by tie breakers). versions, changes (consecutive
    pairs whose status differs, null equal to null), first_status and last_status.

    Consecutive pairs are found in two levels, so no window holds every version of a key:
    first within each (key, delivery time), a group no larger than the lines of the
    deliveries landing at that instant, each summarised as its size, inner changes and
    first and last status; then along those summaries per key, whose count is the number of
    deliveries of that key, comparing each summary's first status with the previous one's
    last.
    """
    landed, ties = order[0], list(order[1:])
    versions = base.select(
        key,
        status,
        F.lit(0).alias("__rank"),
        *[F.lit(None).cast(delivered.schema[c].dataType).alias(c) for c in order],
    ).unionByName(delivered.select(key, status, F.lit(1).alias("__rank"), *order))

    group = [key, "__rank", landed]
    inner = Window.partitionBy(*group).orderBy(*ties)
    has_previous = F.coalesce(F.lag(F.lit(True)).over(inner), F.lit(False))
    flagged = versions.withColumn(
        "__changed", has_previous & ~F.lag(status).over(inner).eqNullSafe(F.col(status))
    )
    tie_order = F.struct(*ties)
    groups = flagged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if("__changed").alias("__inner"),
        F.min_by(status, tie_order).alias("__first"),
        F.max_by(status, tie_order).alias("__last"),
    )

    along = Window.partitionBy(key).orderBy("__rank", landed)
    has_earlier = F.coalesce(F.lag(F.lit(True)).over(along), F.lit(False))
    linked = groups.withColumn(
        "__boundary", has_earlier & ~F.lag("__last").over(along).eqNullSafe(F.col("__first"))
    )
    group_order = F.struct("__rank", landed)
    out = linked.groupBy(key).agg(
        F.sum("__n").alias("versions"),
        (F.sum("__inner") + F.count_if("__boundary")).alias("changes"),
        F.min_by("__first", group_order).alias("first_status"),
        F.max_by("__last", group_order).alias("last_status"),
    )
    return out.where(F.col("changes") > 0)
