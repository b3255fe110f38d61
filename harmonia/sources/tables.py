"""Read the source tables of a folder with their declared schemas."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from harmonia.sources.schemas import (
    CODE_MAP,
    CUSTOMER_RESERVATIONS,
    EXTRACT_LINES,
    HOTEL_BOOKING,
    TABLE_SCHEMAS,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (Parquet; filters and projections push down)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with the columns and types that its files have, whatever was declared."""
    return spark.read.parquet(table_path(folder, name))


def hotel_booking(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOTEL_BOOKING)


def customer_reservations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMER_RESERVATIONS)


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACT_LINES)


def code_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CODE_MAP)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for the output of one job run.

    It lies under the shared folder the session names in ``spark.checkpoint.dir``, so every
    executor of a cluster can reach it. Only a local session without that setting gets a
    folder of its own, which then also becomes the context's checkpoint folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="harmonia-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a work folder and read it back, so that several uses compute it once."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
