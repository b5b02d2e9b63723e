"""Annotation streams resumed across stops give the same final result as the batch jobs."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from framebox import schemas
from framebox.plans import jobs
from framebox.sources.tables import conform, read_table
from framebox.streaming import annotations as stream
from tests.compare import sort_key, spark_rows
from tests.conftest import data_dir

ROOT = data_dir("sf0.01")


def _drop_files(landing: str, part: int, parts: int = 3) -> None:
    """Write one third of the annotation rows, by delivery file, as a new Parquet file in ``landing``."""
    con = duckdb.connect()
    con.execute(
        f"""COPY (
            WITH f AS (SELECT source_file, ntile({parts}) OVER (ORDER BY source_file) AS g
                       FROM (SELECT DISTINCT source_file FROM read_parquet('{ROOT}/annotations.parquet')))
            SELECT a.* FROM read_parquet('{ROOT}/annotations.parquet') a JOIN f USING (source_file) WHERE f.g = {part + 1}
        ) TO '{landing}/arrival-{part}.parquet' (FORMAT parquet)"""
    )


def _run_in_stages(scratch, run):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _drop_files(landing, 0)
    run(landing)  # first start: one file has arrived
    _drop_files(landing, 1)
    _drop_files(landing, 2)
    run(landing)  # restart on the same checkpoint: the rest arrives


def _same(a, b):
    assert sorted(spark_rows(a), key=sort_key) == sorted(spark_rows(b), key=sort_key)


def test_dedupe_resumes_without_loss_or_repeat(spark, scratch_dir):
    out, ckpt = f"{scratch_dir}/rows", f"{scratch_dir}/ckpt"
    _run_in_stages(scratch_dir, lambda landing: stream.dedupe_stream(stream.read_arrivals(spark, landing), out, ckpt))
    got = spark.read.schema(schemas.ANNOTATIONS).parquet(out)
    _same(got, read_table(spark, ROOT, "annotations").distinct())


def test_import_stream_equals_batch_import(spark, scratch_dir):
    frames = read_table(spark, ROOT, "frames")
    boxes, quarantine, ckpt = f"{scratch_dir}/boxes", f"{scratch_dir}/quarantine", f"{scratch_dir}/ckpt"
    _run_in_stages(
        scratch_dir, lambda landing: stream.import_stream(stream.read_arrivals(spark, landing), frames, boxes, quarantine, ckpt)
    )
    got = stream.read_imported_boxes(spark, boxes)
    assert got.select("id").distinct().count() == got.count()
    _same(got.drop("id"), jobs.import_boxes(spark, ROOT).drop("id"))
    rejected = stream.read_quarantine(spark, quarantine)
    _same(rejected, jobs.quarantine_bad_annotations(spark, ROOT))


def test_rows_of_one_batch_stay_in_many_tasks(spark, scratch_dir):
    boxes = f"{scratch_dir}/boxes"
    rows = spark.range(8000, numPartitions=8).select("id", F.lit(1).alias("frame_id"))
    for _ in range(2):  # the batch was replayed after a stop
        stream._append_batch(rows, boxes, schemas.BOXES_ARRAY_FORM, 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        per_task = stream.read_imported_boxes(spark, boxes).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(r["count"] for r in per_task) == 8000
    assert max(r["count"] for r in per_task) < 8000


def test_attempts_are_found_without_reading_rows(spark, scratch_dir):
    boxes = f"{scratch_dir}/boxes"
    for batch, n in ((0, 5), (0, 5), (1, 3), (2, 0)):  # the first batch was replayed after a stop, the last has no boxes
        stream._append_batch(spark.range(n), boxes, schemas.BOXES_ARRAY_FORM, batch)
    got = stream.read_imported_boxes(spark, boxes)
    assert sorted(r["id"] for r in got.collect()) == [0, 0, 1, 1, 2, 2, 3, 4]
    assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_tables_without_attempt_folders_stay_readable(spark, scratch_dir):
    boxes, counts = f"{scratch_dir}/boxes", f"{scratch_dir}/counts"
    for attempt in ("a", "b"):  # both attempts at one batch lie beside each other
        rows = conform(spark.range(5), schemas.BOXES_ARRAY_FORM).withColumns({"batch": F.lit(0).cast("bigint"), "attempt": F.lit(attempt)})
        rows.write.mode("append").parquet(boxes)
    stream._append_batch(spark.range(5, 7), boxes, schemas.BOXES_ARRAY_FORM, 1)
    assert sorted(r["id"] for r in stream.read_imported_boxes(spark, boxes).collect()) == [*range(7)]

    hour = spark.sql("SELECT timestamp_ntz'2020-01-01 05:00:00' AS window_start, 7 AS type_id, 1L AS n_rows")
    hour.withColumns({"batch": F.lit(0).cast("bigint"), "attempt": F.lit("a")}).write.parquet(counts)
    stream._append_batch(hour.withColumns({"n_rows": F.lit(4), "type_id": F.lit(8)}), counts, stream.HOURLY_COUNTS, 1)
    assert sorted((r["type_id"], r["n_rows"]) for r in stream.read_hourly_counts(spark, counts).collect()) == [(7, 1), (8, 4)]


def test_hourly_counts_update_earlier_windows(spark, scratch_dir):
    out, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    _run_in_stages(scratch_dir, lambda landing: stream.hourly_class_counts_stream(stream.read_arrivals(spark, landing), out, ckpt))
    got = stream.read_hourly_counts(spark, out)
    want = jobs.stream_hourly_class_counts(spark, ROOT)
    _same(got, want)
    assert got.agg(F.sum("n_rows")).first()[0] == want.agg(F.sum("n_rows")).first()[0]


def test_late_rows_stream(spark, scratch_dir):
    out, ckpt = f"{scratch_dir}/late", f"{scratch_dir}/ckpt"
    _run_in_stages(scratch_dir, lambda landing: stream.late_rows_stream(stream.read_arrivals(spark, landing), out, ckpt))
    got = spark.read.parquet(out)
    _same(got, stream.late_rows(read_table(spark, ROOT, "annotations")))
    assert got.count() > 0 and got.where("days_late <= 1").count() == 0


def test_replayed_batch_appends_nothing_new(spark, scratch_dir):
    frames = read_table(spark, ROOT, "frames")
    boxes, quarantine, ckpt = f"{scratch_dir}/boxes", f"{scratch_dir}/quarantine", f"{scratch_dir}/ckpt"
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for part in range(3):
        _drop_files(landing, part)
    stream.import_stream(stream.read_arrivals(spark, landing, files_per_batch=1), frames, boxes, quarantine, ckpt)
    # forget that the last batch committed, as after a crash between its writes and its commit
    commits = sorted(os.listdir(f"{ckpt}/commits"), key=lambda n: (len(n), n))
    last = [n for n in commits if not n.startswith(".")][-1]
    os.remove(f"{ckpt}/commits/{last}")
    if os.path.exists(f"{ckpt}/commits/.{last}.crc"):
        os.remove(f"{ckpt}/commits/.{last}.crc")
    stream.import_stream(stream.read_arrivals(spark, landing, files_per_batch=1), frames, boxes, quarantine, ckpt)
    raw = spark.read.parquet(boxes)
    assert raw.count() > raw.select("id").distinct().count()  # the replay appended its rows again
    _same(stream.read_imported_boxes(spark, boxes).drop("id"), jobs.import_boxes(spark, ROOT).drop("id"))
    _same(stream.read_quarantine(spark, quarantine), jobs.quarantine_bad_annotations(spark, ROOT))


def test_stream_jobs_read_tables_stored_as_folders(spark, scratch_dir):
    for name in ("annotations", "frames"):
        read_table(spark, ROOT, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.stream_dedupe_features, jobs.stream_late_annotations, jobs.stream_hourly_class_counts):
        _same(job(spark, scratch_dir), job(spark, ROOT))
    _same(jobs.stream_import_annotations(spark, scratch_dir).drop("id"), jobs.import_boxes(spark, ROOT).drop("id"))
