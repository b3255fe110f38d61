"""Ingest extract lines as they land, with Structured Streaming.

The stream reads landed extract-line files (Parquet, one row per line) from a folder. Each
micro-batch is handed to :class:`LandingBatchWriter` through ``foreachBatch``:

1. The deliveries in the batch are reduced to one row each (their header line).
2. A registry of files already read — a Parquet table with one row per file and its
   chosen delivery's header, partitioned by batch id — removes every delivery of a file
   that an earlier batch read, and of the rest the earliest delivery of each file is
   chosen. A file delivered again, or landing days late after a later delivery, adds
   nothing. The batch's own registry rows are written now, so that the steps below read
   these few rows instead of choosing again.
3. The batch's lines of the chosen deliveries, and of deliveries chosen by earlier
   batches, are parsed exactly as the batch ingest does; accepted rows, quarantined lines
   and per-batch aggregates are appended, each under ``batch_id=N``.
4. The lines that still wait for their header are written last and complete the batch.

A batch that is run again after a restart (Spark re-runs the last uncommitted batch with
the same input) skips every output already committed for its id, so nothing is lost or
repeated. Spark's checkpoint keeps which landed files were read. The lines of one delivery
may land over several files and in any order: data lines of a file whose header has not
landed yet are carried forward in a small pending table, written by every batch and read
by the next, until a delivery of that file is chosen.

Exact distinct counts take a second stream: each batch leaves its distinct values, and
:func:`run_distinct_stream` keeps those it has not seen before. Spark's state store remembers
them by value, so no batch reads earlier values again.

Aggregated outputs keep per-batch partial results (counts, HyperLogLog sketches) that are
merged when read, so the state survives restarts and never needs the raw rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harmonia.functions import codes as code_fns
from harmonia.functions.dates import utc_day
from harmonia.operators import clean, merge
from harmonia.operators.profile import percent, union_all, value_rows
from harmonia.sources import extracts
from harmonia.sources.schemas import (
    CUSTOMER_RESERVATIONS,
    EXTRACT_LINES_SCHEMA,
    HOTEL_BOOKING,
    SOURCE_SCHEMAS,
)

MERGED = "merged"
QUARANTINE = "quarantine"
NULL_COUNTS = "null_counts"
EMAIL_SKETCHES = "email_sketches"
VALUES = "values"
DISTINCT = "distinct_values"
FILES = "files"
PENDING = "pending"
OUTPUTS = (MERGED, QUARANTINE, NULL_COUNTS, EMAIL_SKETCHES, VALUES)

# HyperLogLog sketch size (log2 of buckets): about 1.6 % relative error.
SKETCH_LG_K = 12


def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Extract lines landing under ``path`` as a stream. ``path`` may be a glob, which also
    lets a table be a single file or a folder of part files."""
    reader = spark.readStream.schema(EXTRACT_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merged_from_accepted(
    accepted_a: DataFrame, accepted_b: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Accepted extract rows of both sources cleaned and stacked as the batch merge does,
    except that nothing aborts: an unmapped month or impossible date becomes null."""
    months = code_fns.month_codes(code_map)
    statuses = code_fns.status_codes(code_map)
    a_clean = clean.clean_hotel_booking(accepted_a, months, strict=False, keep=("file_name", "line_no"))
    b_clean = clean.clean_customer_reservations(accepted_b, statuses, keep=("file_name", "line_no"))
    stacked = merge.stack_by_name([a_clean, b_clean], drop=("arrival_date_week_number",))
    cols = [c for c in stacked.columns if c not in ("file_name", "line_no")] + ["file_name", "line_no"]
    return stacked.select(*cols)


class LandingBatchWriter:
    """The ``foreachBatch`` function of a landing stream (see the module description)."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        outputs: Sequence[str],
        code_map: DataFrame | None = None,
    ):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        if MERGED in outputs and code_map is None:
            raise ValueError("the merged output needs the code table")
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.outputs = tuple(outputs)
        self.code_map = code_map

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.out_dir}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _done(self, name: str, batch_id: int) -> bool:
        return _exists(self.spark, self.path(name, batch_id) + "/_SUCCESS")

    def _write(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write one output of a batch. What a stopped run of the same batch left is replaced."""
        if not self._done(name, batch_id):
            df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def _registered(self, batch_id: int, files: DataFrame) -> DataFrame | None:
        """Deliveries chosen by earlier batches for the given files, with their headers.

        The registry grows with every file ever read; it is narrowed to the batch's file
        names first (a semi join whose small side can be broadcast), so it is scanned but
        never shuffled.
        """
        if batch_id == 0 or not _exists(self.spark, self.path(FILES)):
            return None
        registry = self.spark.read.parquet(self.path(FILES))
        earlier = registry.where(F.col("batch_id") < batch_id).drop("batch_id")
        return earlier.join(files, "file_name", "left_semi")

    def _pending(self, batch_id: int) -> DataFrame | None:
        """Lines carried forward by the previous batch: data lines whose header had not
        landed yet."""
        previous = self.path(PENDING, batch_id - 1)
        if batch_id == 0 or not _exists(self.spark, previous + "/_SUCCESS"):
            return None
        return self.spark.read.schema(EXTRACT_LINES_SCHEMA).parquet(previous)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._done(FILES, batch_id) and self._done(PENDING, batch_id):
            return
        batch = batch.select(*EXTRACT_LINES_SCHEMA.names)
        pending = self._pending(batch_id)
        lines = batch if pending is None else batch.unionByName(pending)
        opening = extracts.opening_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write_batch(lines, opening, batch_id)
        finally:
            opening.unpersist()

    def _write_batch(self, lines: DataFrame, opening: DataFrame, batch_id: int) -> None:
        """Choose deliveries from the ``opening`` lines of the batch, and write all that it adds."""
        headers = extracts.delivery_headers(opening)
        registered = self._registered(batch_id, opening.select("file_name").distinct())
        if registered is not None:
            # A file read by an earlier batch adds nothing new, whichever delivery lands.
            headers = headers.join(registered.select("file_name"), "file_name", "left_anti")
        found = extracts.earliest_deliveries(headers)
        self._write(FILES, batch_id, found)
        chosen = self.spark.read.schema(found.schema).parquet(self.path(FILES, batch_id))
        # Lines are parsed against the deliveries chosen now and those chosen earlier, so a
        # delivery whose lines land over several files is read whole.
        readable = chosen if registered is None else chosen.unionByName(registered.select(*chosen.columns))
        body = extracts.data_lines(lines, readable)
        parsed = {s: extracts.parse_source(body, s) for s in SOURCE_SCHEMAS}
        # When several outputs read the parse, keep it instead of parsing again.
        keep = sum(o in self.outputs for o in OUTPUTS) > 1
        if keep:
            parsed = {s: p.persist(StorageLevel.MEMORY_AND_DISK) for s, p in parsed.items()}
        try:
            self._write_outputs(parsed, batch_id)
        finally:
            if keep:
                for p in parsed.values():
                    p.unpersist()
        # Lines of files no delivery has been chosen for wait for their header; lines of
        # other deliveries of a chosen file are dropped. Mostly no file waits, which the opening
        # lines tell without another read of all lines.
        files = readable.select("file_name")
        waits = not opening.join(files, "file_name", "left_anti").isEmpty()
        self._write(PENDING, batch_id, lines.join(files, "file_name", "left_anti").where(F.lit(waits)))

    def _write_outputs(self, parsed: dict[str, DataFrame], batch_id: int) -> None:
        accepted = {s: extracts.accepted_rows(p, s, with_landed_at=True) for s, p in parsed.items()}

        if MERGED in self.outputs:
            merged = merged_from_accepted(
                accepted[HOTEL_BOOKING], accepted[CUSTOMER_RESERVATIONS], self.code_map
            )
            self._write(MERGED, batch_id, merged)
        if QUARANTINE in self.outputs:
            rejected = union_all(extracts.rejected_lines(p) for p in parsed.values())
            self._write(QUARANTINE, batch_id, rejected)
        if NULL_COUNTS in self.outputs:
            self._write(NULL_COUNTS, batch_id, _null_counts(parsed))
        if EMAIL_SKETCHES in self.outputs:
            self._write(EMAIL_SKETCHES, batch_id, _email_sketches(accepted[HOTEL_BOOKING]))
        if VALUES in self.outputs:
            parts = (value_rows(df, s, SOURCE_SCHEMAS[s].names) for s, df in accepted.items())
            # Zero has two signs in floating point, which the state store would tell apart.
            values = union_all(parts).withColumn("kd", F.col("kd") + F.lit(0.0))
            self._write(VALUES, batch_id, values.distinct())


def _null_counts(parsed: dict[str, DataFrame]) -> DataFrame:
    """source, column, rows, nulls, rejected for one batch (one row per data column)."""
    parts = []
    for source, df in parsed.items():
        names = SOURCE_SCHEMAS[source].names
        ok = F.col("reason").isNull()
        agg = df.agg(
            F.count_if(ok).alias("__rows"),
            F.count_if(~ok).alias("__rejected"),
            *[F.count_if(ok & F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(names)],
        )
        entries = F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(names)]
        )
        parts.append(
            agg.select(
                F.lit(source).alias("source"),
                F.col("__rows").alias("rows"),
                F.col("__rejected").alias("rejected"),
                F.inline(entries),
            )
        )
    return union_all(parts)


def _email_sketches(accepted_a: DataFrame) -> DataFrame:
    """landing_day, rows, sketch of distinct emails for one batch."""
    return accepted_a.groupBy(utc_day(F.col("landed_at")).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.col("email"), SKETCH_LG_K).alias("sketch"),
    )


def run_landing_stream(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    checkpoint: str,
    outputs: Sequence[str],
    code_map: DataFrame | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the landing stream. With ``available_now`` it processes what has landed and
    stops; otherwise it keeps running until stopped."""
    writer = LandingBatchWriter(spark, out_dir, outputs, code_map)
    stream = landing_stream(spark, folder, max_files).writeStream.foreachBatch(writer)
    stream = stream.option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="10 seconds")
    return stream.start()


def run_distinct_stream(spark: SparkSession, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Add the values that the landing stream has left since the last run, each value once."""
    values = spark.readStream.schema("source string, column string, ks string, kl bigint, kd double")
    new = values.parquet(f"{out_dir.rstrip('/')}/{VALUES}/*").dropDuplicates()
    sink = new.writeStream.format("parquet").option("path", f"{out_dir.rstrip('/')}/{DISTINCT}")
    return sink.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def distinct_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """source, column, row_count, distinct_count, uniqueness_pct of all accepted rows so far."""
    found = spark.read.parquet(f"{out_dir.rstrip('/')}/{DISTINCT}").groupBy("source", "column").agg(F.count(F.lit(1)).alias("distinct_count"))
    counted = null_profile(spark, out_dir).where(F.col("row_count") > 0).join(found, ["source", "column"])
    share = percent(F.col("distinct_count"), F.col("row_count"))
    return counted.select("source", "column", "row_count", "distinct_count", share.alias("uniqueness_pct"))


def merged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged booking rows appended so far (merge columns plus file_name, line_no)."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{MERGED}").drop("batch_id")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{QUARANTINE}").drop("batch_id")


def null_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """source, column, row_count, null_count, rejected_lines: per-batch counts summed."""
    counts = spark.read.parquet(f"{out_dir.rstrip('/')}/{NULL_COUNTS}")
    return counts.groupBy("source", "column").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("nulls").cast("bigint").alias("null_count"),
        F.sum("rejected").cast("bigint").alias("rejected_lines"),
    )


def email_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """landing_day, rows, distinct_emails: per-batch sketches merged per landing day."""
    sketches = spark.read.parquet(f"{out_dir.rstrip('/')}/{EMAIL_SKETCHES}")
    return sketches.groupBy("landing_day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("distinct_emails"),
    )
