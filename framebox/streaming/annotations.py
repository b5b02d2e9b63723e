"""Structured Streaming jobs over arriving annotation files.

Annotation files land in a folder (Parquet with the raw annotation schema).
Each job reads them as a file stream, keeps its progress and state in a
checkpoint folder, and writes to a table folder. Restarting a job with the
same checkpoint resumes after the last committed batch:

- file sinks record committed files in their own log, and ``foreachBatch``
  writers only append rows, each attempt at a batch in a folder of its own; a
  replayed batch reads the same files and appends the same rows again, and the
  readers below take one attempt of each batch, so the result is exactly once
  and nothing is ever deleted;
- stateful operators (deduplication, windowed counts) keep their state in
  the checkpoint, so a restart neither forgets nor double counts.

Each job runs with an ``availableNow`` trigger: it processes everything that
has arrived and stops, which is how scheduled jobs and tests drive these
streams; a long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framebox import schemas
from framebox.functions.times import file_date, ingest_ts
from framebox.operators.numbering import dense_number
from framebox.sources import annotations as ann
from framebox.sources.tables import conform

# Boxes of one micro-batch are numbered without gaps in their own block of the id space.
BATCH_ID_SHIFT = 40


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw annotation rows from the Parquet files arriving in ``landing`` (a folder, or a pattern)."""
    reader = spark.readStream.schema(schemas.ANNOTATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


QUARANTINE = schemas.ANNOTATIONS + ", reason string"
HOURLY_COUNTS = "window_start timestamp_ntz, type_id int, n_rows bigint"

_ATTEMPT_FOLDER = re.compile(r"/batch=(\d+)/attempt=(\w+)/[^/]+$")


def _append_batch(df: DataFrame, path: str, ddl: str, batch_id: int) -> None:
    """Append one attempt at a batch, in a folder of its own; a batch replayed after a stop is a further attempt."""
    attempt = uuid.uuid4().hex
    tagged = conform(df, ddl).withColumn("batch", F.lit(batch_id).cast("bigint")).withColumn("attempt", F.lit(attempt))
    tagged.write.parquet(f"{path}/batch={batch_id}/attempt={attempt}")


def _appended(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows that :func:`_append_batch` wrote, with their tags as far as ``ddl`` names them."""
    return spark.read.schema(ddl).option("recursiveFileLookup", "true").parquet(path)


def _first_attempts(rows: DataFrame) -> DataFrame:
    """``batch, attempt``: one attempt at each batch of a table, found by the names of its folders.

    Tables begun before attempts had folders tell them only by their rows.
    """
    found = {m and (int(m[1]), m[2]) for m in map(_ATTEMPT_FOLDER.search, rows.inputFiles())}
    if None in found:
        return rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    first = dict(sorted(found, reverse=True))  # the last entry of a batch is the one that stays
    return rows.sparkSession.createDataFrame([*first.items()], "batch bigint, attempt string")


def _read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The rows of one attempt at each batch, whole; an attempt is there with all its rows or not at all."""
    rows = _appended(spark, path, ddl + ", batch bigint, attempt string")
    # one small row a batch; dealt out by batch instead, all rows of a large one would meet in one task
    return rows.join(F.broadcast(_first_attempts(rows)), ["batch", "attempt"], "left_semi").drop("attempt")


def import_stream(arrivals: DataFrame, frames: DataFrame, boxes_path: str, quarantine_path: str, checkpoint: str, prefix: str = ann.DEFAULT_PREFIX) -> None:
    """Append imported boxes (array form) and rejected rows for every arrived batch, exactly once."""
    # each batch looks frames up several times
    catalog = frames.select("id", "image").persist()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # parse and validate the batch once for both outputs
        rows = ann.checked(batch).persist()
        try:
            # ids are given below; without the ranks of frames that share a path, Spark need not sort the catalog
            boxes = ann.boxes_from_checked(rows, catalog, prefix).drop("_row", "_k").withColumn("_all", F.lit(0))
            first = F.lit(batch_id).cast("bigint") * F.lit(1 << BATCH_ID_SHIFT)
            _append_batch(dense_number(boxes, "_all", "id", first), boxes_path, schemas.BOXES_ARRAY_FORM, batch_id)
            rejected = ann.rejections_from_checked(rows, catalog, prefix)
            _append_batch(rejected, quarantine_path, QUARANTINE, batch_id)
        finally:
            rows.unpersist()

    try:
        _run(arrivals.writeStream.foreachBatch(each_batch), checkpoint)
    finally:
        catalog.unpersist()


def dedupe_stream(arrivals: DataFrame, out_path: str, checkpoint: str) -> None:
    """Pass each distinct row once; the seen-row state lives in the checkpoint."""
    distinct = arrivals.dropDuplicates(schemas.ANNOTATION_COLUMNS)
    _run(distinct.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)


def hourly_class_counts_stream(arrivals: DataFrame, out_path: str, checkpoint: str) -> None:
    """Rows per (hour of ingestion, class id); late rows update their hour whenever they arrive.

    No watermark is set, so no row is ever dropped for lateness; the state is
    bounded by hours in the data times classes. Each batch appends the
    windows it changed with their new totals; :func:`read_hourly_counts`
    keeps each window's latest total.
    """
    typed = arrivals.select(
        F.date_trunc("hour", ingest_ts(F.col("ingest_time"))).cast("timestamp_ntz").alias("window_start"),
        ann.parsed_type_id(F.col("type_id")).alias("type_id"),
    ).where(F.col("type_id").isNotNull() & F.col("window_start").isNotNull())
    counts = typed.groupBy("window_start", "type_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))

    def write(df: DataFrame, batch_id: int) -> None:
        _append_batch(df, out_path, HOURLY_COUNTS, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def late_rows(arrivals: DataFrame, min_days: int = 1) -> DataFrame:
    """Rows delivered more than ``min_days`` days after their ingest date (by the delivery folder's date)."""
    ts = ingest_ts(F.col("ingest_time"))
    fd = file_date(F.col("source_file"))
    days = F.datediff(fd, F.to_date(ts))
    return arrivals.select(
        "feature_id", "image_id", "source_file", ts.alias("ingest_ts"), fd.alias("file_date"), days.cast("int").alias("days_late")
    ).where(F.col("days_late") > min_days)


def late_rows_stream(arrivals: DataFrame, out_path: str, checkpoint: str) -> None:
    _run(late_rows(arrivals).writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)


def read_imported_boxes(spark: SparkSession, path: str) -> DataFrame:
    """Boxes appended by :func:`import_stream`, each once even if a batch was replayed."""
    return _read_batches(spark, path, schemas.BOXES_ARRAY_FORM).drop("batch")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected rows appended by :func:`import_stream`, each input row once."""
    return _read_batches(spark, path, QUARANTINE).drop("batch")


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest total of every (hour, class) window appended by :func:`hourly_class_counts_stream`."""
    rows = _appended(spark, path, HOURLY_COUNTS + ", batch bigint")
    return rows.groupBy("window_start", "type_id").agg(F.max_by("n_rows", "batch").alias("n_rows"))
