"""Bring both booking sources to one shape, and report what the cleaning would hide.

Source A (hotel_booking) is cleaned strictly: an unmapped month name, a missing date part
or a date that does not exist fails the job. The check is a filter that raises, placed in
the same plan as the cleaning, so the table is read once and nothing is written when it
fails. Source B (customer_reservations) is cleaned leniently: such dates become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.codes import lookup
from harmonia.functions.dates import date_of, parts_present, real_date
from harmonia.operators.profile import union_all

STRICT_FAILURE = "strict cleaning of hotel_booking failed"


def with_month_number(a: DataFrame, months: DataFrame, out: str = "__month") -> DataFrame:
    """Add the month number of A's month name (exact English name), null when unmapped."""
    return lookup(a, "arrival_month", months, out)


def strict_reason(a_with_month: DataFrame, month: str = "__month") -> Column:
    """Why a row of A breaks strict cleaning: null_part, unmapped_month, no_such_date; else null."""
    y, name, d = F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month")
    m = F.col(month)
    return (
        F.when(~parts_present(y, name, d), F.lit("null_part"))
        .when(m.isNull(), F.lit("unmapped_month"))
        .when(~real_date("arrival_year", month, "arrival_date_day_of_month"), F.lit("no_such_date"))
    )


def fail_on(reason: Column, message: str) -> Column:
    """A filter condition that raises ``message`` for a row with a reason and keeps the rest."""
    return F.when(
        reason.isNotNull(), F.raise_error(F.concat(F.lit(message + ": "), reason))
    ).otherwise(F.lit(True))


def clean_hotel_booking(
    a: DataFrame, months: DataFrame, strict: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Source A in the common shape.

    arrival_month becomes 1..12, booking_status becomes is_canceled unchanged,
    arrival_date_day_of_month becomes arrival_day and arrival_date is built from the parts.
    With ``strict`` the date parts of all rows are checked here, before anything is
    returned, and any row that cannot be cleaned fails the job, whatever the caller does with
    the result. Without it such a row keeps a null month or date. ``keep`` names extra input columns passed through at the end.
    """
    df = with_month_number(a, months)
    if strict:
        df.agg(F.count_if(fail_on(strict_reason(df), STRICT_FAILURE))).collect()
    m = F.col("__month")
    return df.select(
        "hotel",
        "lead_time",
        "arrival_year",
        m.alias("arrival_month"),
        "arrival_date_week_number",
        "stays_in_weekend_nights",
        "stays_in_week_nights",
        "market_segment_type",
        "country",
        "avg_price_per_room",
        "email",
        F.col("booking_status").alias("is_canceled"),
        F.col("arrival_date_day_of_month").alias("arrival_day"),
        date_of("arrival_year", "__month", "arrival_date_day_of_month").alias("arrival_date"),
        *keep,
    )


def clean_customer_reservations(
    b: DataFrame, statuses: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Source B in the common shape: status word to is_canceled 0/1 (exact words only,
    anything else null), arrival_date (a day of month) to arrival_day, and a real
    arrival_date that is null when the parts name no date."""
    df = lookup(b, "booking_status", statuses, "__status")
    return df.select(
        "Booking_ID",
        "stays_in_weekend_nights",
        "stays_in_week_nights",
        "lead_time",
        "arrival_year",
        "arrival_month",
        date_of("arrival_year", "arrival_month", "arrival_date").alias("arrival_date"),
        "market_segment_type",
        "avg_price_per_room",
        F.col("__status").cast("int").alias("is_canceled"),
        F.col("arrival_date").alias("arrival_day"),
        *keep,
    )


def strict_violations(a: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of A that strict cleaning rejects, unchanged, with the first reason that applies."""
    df = with_month_number(a, months)
    return df.select(*a.columns, strict_reason(df).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def code_counts(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """code, code_value, n: each distinct value (null included) with its mapped value and rows.

    Values are counted first (combined map-side), so only one row per distinct value
    meets the code set.
    """
    counts = df.groupBy(df[column].alias("code")).agg(F.count(F.lit(1)).alias("n"))
    return lookup(counts, "code", codes, "code_value").select("code", "code_value", "n")


def unmapped_codes(
    checks: list[tuple[str, DataFrame, str, DataFrame]], with_files: bool = False
) -> DataFrame:
    """source, column, value, n (and files): values that a lookup would turn into null.

    ``checks`` holds (source, frame, column, code set). Null is listed as a value.
    """
    parts = []
    for source, df, column, codes in checks:
        aggs = [F.count(F.lit(1)).alias("n")]
        if with_files:
            aggs.append(F.count_distinct("file_name").alias("files"))
        counts = df.groupBy(df[column].alias("value")).agg(*aggs)
        keys = codes.select(F.col("code").alias("__code"))
        missing = counts.join(keys, counts["value"] == keys["__code"], "left_anti")
        cols = [F.lit(source).alias("source"), F.lit(column).alias("column"), "value", "n"]
        if with_files:
            cols.append("files")
        parts.append(missing.select(*cols))
    return union_all(parts)


def invalid_dates(parts: list[tuple[str, DataFrame, str, str, str]]) -> DataFrame:
    """source, arrival_year, arrival_month, n: rows whose present parts name no date.

    ``parts`` holds (source, frame, year column, month-number column, day column). Rows
    with a null part or a month outside 1..12 are not counted.
    """
    out = []
    for source, df, year, month, day in parts:
        y, m, d = F.col(year), F.col(month), F.col(day)
        bad = parts_present(y, m, d) & m.between(1, 12) & ~real_date(year, month, day)
        out.append(
            df.where(bad)
            .groupBy(y.alias("arrival_year"), m.alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(source).alias("source"), "arrival_year", "arrival_month", "n")
        )
    return union_all(out)


def week_number_check(a: DataFrame, months: DataFrame) -> DataFrame:
    """arrival_year, checked, mismatched: stored week numbers against the ISO week of the date."""
    df = with_month_number(a, months)
    w = F.col("arrival_date_week_number")
    date = date_of("arrival_year", "__month", "arrival_date_day_of_month")
    return (
        df.where(w.isNotNull() & date.isNotNull())
        .groupBy("arrival_year")
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if(w != F.weekofyear(date)).alias("mismatched"),
        )
    )


def period_overlap(a_dates: DataFrame, b_dates: DataFrame) -> DataFrame:
    """a_min, a_max, b_min, b_max, overlaps over the ``arrival_date`` of each side.

    Both sides are unioned with a side flag and reduced by one aggregate, so the answer
    is one row from one pass, with no join.
    """
    both = a_dates.select(F.lit(True).alias("__a"), "arrival_date").unionByName(
        b_dates.select(F.lit(False).alias("__a"), "arrival_date")
    )
    d, is_a = F.col("arrival_date"), F.col("__a")
    agg = both.agg(
        F.min(F.when(is_a, d)).alias("a_min"),
        F.max(F.when(is_a, d)).alias("a_max"),
        F.min(F.when(~is_a, d)).alias("b_min"),
        F.max(F.when(~is_a, d)).alias("b_max"),
    )
    return agg.select(
        "a_min",
        "a_max",
        "b_min",
        "b_max",
        ((F.col("a_min") <= F.col("b_max")) & (F.col("b_min") <= F.col("a_max"))).alias("overlaps"),
    )
