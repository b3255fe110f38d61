"""Calendar dates from separate year, month and day parts.

``make_date`` raises under ANSI mode on an impossible date, so the parts are checked first
and the date is built only for parts that name a real day. Everything stays a built-in
expression, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parts_present(year: Column, month: Column, day: Column) -> Column:
    return year.isNotNull() & month.isNotNull() & day.isNotNull()


def is_real_date(year: Column, month: Column, day: Column) -> Column:
    """True when the three parts name a day of the proleptic Gregorian calendar.

    Null when a part is null. Years outside 1..9999 count as no date.
    """
    first_of_month = F.make_date(year, month, F.lit(1))
    month_ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(
        month_ok,
        (day >= 1) & (day <= F.dayofmonth(F.last_day(first_of_month))),
    ).otherwise(F.when(parts_present(year, month, day), F.lit(False)))


def lenient_date(year: Column, month: Column, day: Column) -> Column:
    """The date of the parts, or null when a part is null or the date does not exist."""
    return F.when(is_real_date(year, month, day), F.make_date(year, month, day))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def real_date_sql(year: str, month: str, day: str) -> str:
    """:func:`is_real_date` as SQL over the named columns."""
    y, m, d = _q(year), _q(month), _q(day)
    return (
        f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 "
        f"THEN {d} >= 1 AND {d} <= day(last_day(make_date({y}, {m}, 1))) "
        f"WHEN {y} IS NOT NULL AND {m} IS NOT NULL AND {d} IS NOT NULL THEN false END"
    )


def real_date(year: str, month: str, day: str) -> Column:
    """:func:`is_real_date` of the named columns, as one SQL expression."""
    return F.expr(real_date_sql(year, month, day))


def date_of(year: str, month: str, day: str) -> Column:
    """:func:`lenient_date` of the named columns, as one SQL expression."""
    return F.expr(
        f"CASE WHEN {real_date_sql(year, month, day)} THEN make_date({_q(year)}, {_q(month)}, {_q(day)}) END"
    )
