"""Approximate aggregates and seeded sampling.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles keep a small
sketch per group and merge sketches across tasks, so a group holding a third
of all rows costs the same memory as any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framebox.functions.geometry import abs_area
from framebox.functions.times import ingest_day
from framebox.operators.lookup import MAX_CLASSES
from framebox.session import broadcast_if_bounded

# Relative standard deviation of the HyperLogLog++ sketches: 1% gives a 5% bound with wide margin.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cat_ids(boxes: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return boxes.where(F.col("type_id").isNotNull()).groupBy("type_id").agg(
        F.approx_count_distinct("cat_id", rsd).cast("bigint").alias("n_scenes_estimate")
    )


def approx_daily_distinct_images(annotations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    days = annotations.select(ingest_day(F.col("ingest_time")).alias("day"), "image_id").where(F.col("day").isNotNull())
    return days.groupBy("day").agg(F.approx_count_distinct("image_id", rsd).cast("bigint").alias("n_images_estimate"))


def box_area_quantiles_by_class(boxes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of absolute box area per class; each value is an actual area."""
    b = F.col("bounds")
    sized = boxes.where(F.col("type_id").isNotNull() & b.isNotNull()).select("type_id", abs_area(b).alias("area"))
    q = sized.groupBy("type_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_boxes"),
        F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("type_id", "n_boxes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def stratified_box_sample(boxes: DataFrame, class_labels: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``k`` boxes per known class, uniformly without replacement.

    Each box gets a pseudo-random key from a seeded hash of its id, and the
    ``k`` smallest keys of each class win, so the sample does not depend on
    partitioning. The rank filter plans as a partial per-task top-k before the
    shuffle, so a class with a third of all boxes sends at most ``k`` rows per
    task.
    """
    labels = broadcast_if_bounded(class_labels.select(F.col("id").alias("type_id")), MAX_CLASSES)
    keyed = boxes.select("id", "type_id", "frame_id").join(labels, "type_id", "left_semi").withColumn(
        "_key", F.xxhash64(F.lit(int(seed)), F.col("id"))
    )
    w = Window.partitionBy("type_id").orderBy("_key", "id")
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).select("id", "type_id", "frame_id")
