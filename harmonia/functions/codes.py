"""Translate coded values through the code table.

A code set (month names, status words) is a dimension with one row per code. It is
joined rather than collected into a literal map, so lookups stay declarative, and the
planner broadcasts it as long as it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH_CODES = "arrival_month"
STATUS_CODES = "booking_status"


def code_set(code_map: DataFrame, name: str) -> DataFrame:
    """(code, code_value) of one code set, one row per code."""
    return (
        code_map.where(F.col("code_set") == F.lit(name))
        .select("code", "code_value")
        .dropDuplicates(["code"])
    )


def lookup(df: DataFrame, column: str, codes: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the code value whose code equals ``column`` exactly, else null.

    ``codes`` is one code set as returned by :func:`code_set`. Matching is exact:
    case-sensitive, no trimming. Every input row is kept once.
    """
    renamed = codes.select(F.col("code").alias("__code"), F.col("code_value").alias(out))
    return df.join(renamed, df[column] == renamed["__code"], "left").drop("__code")


def month_codes(code_map: DataFrame) -> DataFrame:
    return code_set(code_map, MONTH_CODES)


def status_codes(code_map: DataFrame) -> DataFrame:
    return code_set(code_map, STATUS_CODES)
