"""Helpers the operators share: reading tables, storing intermediate tables, Arrow batches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
UPPER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    The files lie under the shared folder of ``spark.checkpoint.dir``, so the result
    survives lost executors and its lineage ends there. A session without that setting
    gets a folder of its own, which suits a single machine only.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="harmonia-")
        context.setCheckpointDir(base)
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_leaders(rows: DataFrame, same: list[str]) -> DataFrame:
    """``rows`` with ``leader``, the smallest id among the rows equal in ``same``, and
    ``copies``, their number.

    A group of copies may hold a third of all rows. Fewer than a thousand groups can each hold
    over a thousandth of all copies; these are broadcast, and their rows are dealt evenly over
    the tasks of the join that finds the other groups.
    """
    groups = stored(rows.groupBy(*same).agg(F.min("id").alias("leader"), F.count("*").alias("copies")).where("copies > 1"), "copies")
    bound = (groups.agg(F.sum("copies")).first()[0] or 0) / 1000
    large = groups.where(F.col("copies") > bound).withColumnsRenamed({"leader": "large_leader", "copies": "large_copies"})
    small = groups.where(F.col("copies") <= bound).withColumn("deal", F.lit(0).cast("long"))
    dealt = rows.join(F.broadcast(large), same, "left").withColumn("deal", F.when(F.col("large_leader").isNull(), 0).otherwise(F.xxhash64("id")))
    return dealt.join(small, [*same, "deal"], "left").select(
        *rows.columns,
        F.coalesce("large_leader", "leader", "id").alias("leader"),
        F.coalesce("large_copies", "copies", F.lit(1)).alias("copies"),
    )


def lower_ascii(text):
    """Lower-case A to Z and nothing else. ``lower`` does just that for pure ASCII text,
    and fast; other text goes through a character map."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def map_rows(df: DataFrame, make: Callable[[], Callable[[dict], dict]], schema: str | StructType, rows: int = 256) -> DataFrame:
    """Run a Python function over slices of Arrow batches.

    ``make`` is called once per task and returns the function, which takes a dict of
    column lists holding at most ``rows`` rows and returns a dict of output columns.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = work({n: part.column(i).to_pylist() for i, n in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def packed(documents: DataFrame) -> DataFrame:
    """(id, packed): compressed texts, so that a shuffle of whole texts stays small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [press.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.binary())], ["id", "packed"])

    return documents.mapInArrow(run, "id long, packed binary")


def unpacked(data: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(data).decode()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
