"""Streaming jobs over a folder's extract lines, run until what has landed is processed.

Each run gets new output and checkpoint folders under the session's checkpoint folder.
To keep a stream running across restarts, use :func:`harmonia.streaming.landing.run_landing_stream`
with fixed folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harmonia.sources import tables
from harmonia.sources.schemas import EXTRACT_LINES
from harmonia.streaming import landing


def _run(spark: SparkSession, folder: str, outputs, purpose: str) -> str:
    out = tables.work_folder(spark, purpose)
    query = landing.run_landing_stream(
        spark,
        f"{tables.table_path(folder, EXTRACT_LINES)}*",
        out_dir=f"{out}/tables",
        checkpoint=f"{out}/checkpoint",
        outputs=outputs,
        code_map=tables.code_map(spark, folder) if landing.MERGED in outputs else None,
    )
    query.awaitTermination()
    return f"{out}/tables"


def stream_merge_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Landing extract lines turned into cleaned, stacked booking rows appended to the
    merged table; malformed lines go to quarantine."""
    out = _run(spark, folder, (landing.MERGED, landing.QUARANTINE), "stream_merge")
    return landing.merged_rows(spark, out)


def stream_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column row and null counts of both sources kept up to date as files land."""
    out = _run(spark, folder, (landing.NULL_COUNTS,), "stream_null_profile")
    return landing.null_profile(spark, out)


def stream_distinct_emails_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct guest emails of hotel_booking extracts per landing day."""
    out = _run(spark, folder, (landing.EMAIL_SKETCHES,), "stream_emails")
    return landing.email_days(spark, out)


def stream_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values and uniqueness per column of both sources, kept up to date as
    files land."""
    out = _run(spark, folder, (landing.NULL_COUNTS, landing.VALUES), "stream_distinct")
    landing.run_distinct_stream(spark, out, f"{out}/distinct-checkpoint").awaitTermination()
    return landing.distinct_profile(spark, out)
