"""The type that the text values of a column have in common."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harmonia.functions.text import INFER_NUMBER_TEXT, INT_TEXT

# ISO dates, and the same followed by a time.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]"


def as_long(value: Column) -> Column:
    return F.when(value.rlike(INT_TEXT), value.try_cast("bigint"))


def as_double(value: Column) -> Column:
    return F.when(value.rlike(INFER_NUMBER_TEXT), value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    return F.when(F.lower(value).isin("true", "false"), F.lower(value) == "true")


def type_counts(value: Column) -> list[Column]:
    """Aggregates from which :func:`found_type` tells the type of a text column."""
    whole = as_long(value)
    return [
        F.count(value).alias("present"),
        F.count_if(whole.between(-(2**31), 2**31 - 1)).alias("ints"),
        F.count(whole).alias("bigints"),
        F.count_if(value.rlike(INFER_NUMBER_TEXT)).alias("doubles"),
        F.count(as_boolean(value)).alias("booleans"),
    ]


def date_counts(value: Column) -> list[Column]:
    """Further aggregates, where dates and timestamps are told from text as well."""
    date, time = F.when(value.rlike(DATE_TEXT), value), F.when(value.rlike(TIMESTAMP_TEXT), value)
    return [F.count(date.try_cast("date")).alias("dates"), F.count(time.try_cast("timestamp")).alias("timestamps")]


def found_type(counts: str = "", dates: bool = False) -> Column:
    """The narrowest type that every non-null value has; string when there is none.

    ``counts`` is the prefix of the columns with the aggregates.
    """
    count = lambda name: F.col(counts + name)
    found = F.when(count("present") == 0, "string")
    kinds = ("int", "bigint", "double", "boolean") + (("date", "timestamp") if dates else ())
    for kind in kinds:
        found = found.when(count(f"{kind}s") == count("present"), kind)
    return found.otherwise("string")
