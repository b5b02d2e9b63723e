"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# rows a task sorts or aggregates at once; they take some 100 MB
ROWS_PER_TASK = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming state below it, so it must be
    a folder every executor can reach (HDFS, S3, a shared mount).
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jvm_dir.isDefined():
        return _strip_uuid(jvm_dir.get())
    if spark.sparkContext.master.startswith("local"):
        # a single-machine session has no shared folder to name; use a fresh local one
        local = tempfile.mkdtemp(prefix="framebox-checkpoints-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running framebox jobs"
    )


def _strip_uuid(path: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; jobs place
    # their own folders beside it.
    return path.rsplit("/", 1)[0]


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/framebox-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable when only the conf key is set."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a plan reads the same rows twice and needs both reads to see
    identical partitions (dense numbering, iterative algorithms). A reliable
    checkpoint survives the loss of executors, unlike a local one.
    """
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table below the checkpoint root and read back.

    For large intermediate rows that several steps read, each only some columns of.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and Spark picks a shuffle join.
    The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over at least ``min_partitions`` tasks (default: the session's parallelism).

    Only inputs that arrive in fewer partitions are redistributed, such as a
    single large file before CPU-heavy parsing; a scan of many files already
    spreads and is returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def task_count(*frames: DataFrame) -> int:
    """How many tasks to deal the rows of ``frames`` to, so that none holds more as tables grow.

    Spark sizes tasks by compressed bytes, and repetitive rows may need many
    times that in memory. The frames are counted, so they should be cheap to read.
    """
    return max(1, -(-sum(df.count() for df in frames) // ROWS_PER_TASK))
