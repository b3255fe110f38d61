"""Declared schemas of the booking sources, the delivered extract lines and the code table.

Sources are always read with these schemas, never inferred, so a type change upstream
shows up as a read error instead of silently changing every profile.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOTEL_BOOKING = "hotel_booking"
CUSTOMER_RESERVATIONS = "customer_reservations"
EXTRACT_LINES = "extract_lines"
CODE_MAP = "code_map"

# Source A: one row per booking as exported; guests are known only by email.
HOTEL_BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("hotel", T.StringType()),
        T.StructField("booking_status", T.IntegerType()),
        T.StructField("lead_time", T.IntegerType()),
        T.StructField("arrival_year", T.IntegerType()),
        T.StructField("arrival_month", T.StringType()),
        T.StructField("arrival_date_week_number", T.IntegerType()),
        T.StructField("arrival_date_day_of_month", T.IntegerType()),
        T.StructField("stays_in_weekend_nights", T.IntegerType()),
        T.StructField("stays_in_week_nights", T.IntegerType()),
        T.StructField("market_segment_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("avg_price_per_room", T.DoubleType()),
        T.StructField("email", T.StringType()),
    ]
)

# Source B: one row per reservation; arrival_date holds a day of month, not a date.
CUSTOMER_RESERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("Booking_ID", T.StringType()),
        T.StructField("stays_in_weekend_nights", T.IntegerType()),
        T.StructField("stays_in_week_nights", T.IntegerType()),
        T.StructField("lead_time", T.IntegerType()),
        T.StructField("arrival_year", T.IntegerType()),
        T.StructField("arrival_month", T.IntegerType()),
        T.StructField("arrival_date", T.IntegerType()),
        T.StructField("market_segment_type", T.StringType()),
        T.StructField("avg_price_per_room", T.DoubleType()),
        T.StructField("booking_status", T.StringType()),
    ]
)

# One row per line of a delivered CSV file, header line included.
EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Lookup of coded values: month names and booking status words.
CODE_MAP_SCHEMA = T.StructType(
    [
        T.StructField("code_set", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("code_value", T.IntegerType()),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    HOTEL_BOOKING: HOTEL_BOOKING_SCHEMA,
    CUSTOMER_RESERVATIONS: CUSTOMER_RESERVATIONS_SCHEMA,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_SCHEMAS,
    EXTRACT_LINES: EXTRACT_LINES_SCHEMA,
    CODE_MAP: CODE_MAP_SCHEMA,
}


def type_name(data_type: T.DataType) -> str:
    """Spark's short type name as ``df.dtypes`` prints it: int, string, double, date, ..."""
    return data_type.simpleString()
