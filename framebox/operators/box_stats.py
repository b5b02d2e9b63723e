"""Whole-table statistics and per-box measures over the box table.

Aggregations group first and join dimensions afterwards, so the class list
or the frame table meets already-reduced rows. Grouped counts aggregate
partially inside each task before any shuffle, which keeps a frame or class
that holds a large share of all boxes from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framebox.functions import geometry as G
from framebox.functions.tags import is_active, tag_value
from framebox.operators.lookup import MAX_CLASSES
from framebox.session import broadcast_if_bounded, spread


def _labels(class_labels: DataFrame) -> DataFrame:
    return broadcast_if_bounded(class_labels.select(F.col("id").alias("type_id"), "label_name"), MAX_CLASSES)


def class_histogram(boxes: DataFrame, class_labels: DataFrame) -> DataFrame:
    counts = boxes.groupBy("type_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_boxes"))
    return counts.join(_labels(class_labels), "type_id", "left").select("type_id", "label_name", "n_boxes")


def box_counts_by_frame(boxes: DataFrame) -> DataFrame:
    return (
        boxes.where(F.col("frame_id").isNotNull())
        .groupBy("frame_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_boxes"))
    )


def boxes_per_frame(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    counts = box_counts_by_frame(boxes)
    return frames.select(F.col("id").alias("frame_id"), "image").join(counts, "frame_id", "left").select(
        "frame_id", "image", F.coalesce("n_boxes", F.lit(0)).cast("bigint").alias("n_boxes")
    )


def frames_without_boxes(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    used = boxes.where(F.col("frame_id").isNotNull()).select("frame_id").distinct()
    return (
        frames.select(F.col("id").alias("frame_id"), "image", is_active(F.col("partitions")).alias("active"))
        .join(used, "frame_id", "left_anti")
    )


def box_size_stats_by_class(boxes: DataFrame, class_labels: DataFrame) -> DataFrame:
    b = F.col("bounds")
    sized = boxes.where(F.col("type_id").isNotNull() & b.isNotNull()).select(
        "type_id", G.abs_width(b).alias("w"), G.abs_height(b).alias("h")
    ).withColumn("area", F.col("w") * F.col("h"))
    stats = sized.groupBy("type_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_boxes"),
        F.min("area").alias("min_area"),
        F.max("area").alias("max_area"),
        F.avg("area").alias("mean_area"),
        F.avg("w").alias("mean_width"),
        F.avg("h").alias("mean_height"),
    )
    return stats.join(_labels(class_labels), "type_id", "left").select(
        "type_id", "label_name", "n_boxes", "min_area", "max_area", "mean_area", "mean_width", "mean_height"
    )


def unknown_class_boxes(boxes: DataFrame, class_labels: DataFrame) -> DataFrame:
    unknown = boxes.where(F.col("type_id").isNotNull()).join(_labels(class_labels), "type_id", "left_anti")
    return unknown.groupBy("type_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_boxes"),
        F.count_distinct("frame_id").cast("bigint").alias("n_frames"),
    )


def class_cooccurrence(boxes: DataFrame) -> DataFrame:
    """Frames holding boxes of both classes, per class pair.

    Boxes reduce to distinct (frame, class) first, so a crowded frame
    contributes one row per class; pairs come from a join on the frame id
    within that reduced set, whose size per frame is bounded by the number
    of classes.
    """
    pairs = (
        boxes.where(F.col("frame_id").isNotNull() & F.col("type_id").isNotNull())
        .select("frame_id", "type_id")
        .distinct()
    )
    a = pairs.select("frame_id", F.col("type_id").alias("type_a"))
    b = pairs.select("frame_id", F.col("type_id").alias("type_b"))
    return (
        a.join(b, "frame_id")
        .where(F.col("type_a") < F.col("type_b"))
        .groupBy("type_a", "type_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_frames"))
    )


def most_crowded_frames(frames: DataFrame, boxes: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` catalogued frames by box count, ties by frame id.

    ``orderBy().limit()`` plans as a distributed top-k; only ``k`` rows reach
    the final numbering.
    """
    top = boxes_per_frame(frames, boxes).orderBy(F.desc("n_boxes"), F.asc("frame_id")).limit(k)
    w = Window.orderBy(F.desc("n_boxes"), F.asc("frame_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "frame_id", "image", "n_boxes")


def box_center_density(boxes: DataFrame, cell: int = 256) -> DataFrame:
    b = F.col("bounds")
    centred = boxes.where(F.col("frame_id").isNotNull() & b.isNotNull()).select(
        "frame_id",
        F.floor((b["x1"] + b["x2"]) / 2 / F.lit(float(cell))).cast("int").alias("cell_x"),
        F.floor((b["y1"] + b["y2"]) / 2 / F.lit(float(cell))).cast("int").alias("cell_y"),
    )
    return centred.groupBy("frame_id", "cell_x", "cell_y").agg(F.count(F.lit(1)).cast("bigint").alias("n_boxes"))


def box_measures(boxes: DataFrame) -> DataFrame:
    b = F.col("bounds")
    return boxes.select(
        "id", G.box_width(b).alias("width"), G.box_height(b).alias("height"), G.box_area(b).alias("area")
    )


def bounds_as_polygons(boxes: DataFrame) -> DataFrame:
    return boxes.select("id", G.box_ring(F.col("bounds")).alias("ring"))


def footprints_as_wkt(boxes: DataFrame) -> DataFrame:
    return spread(boxes.select("id", "footprint")).select("id", G.footprint_wkt(F.col("footprint")).alias("footprint_wkt"))


def reversed_corner_boxes(boxes: DataFrame) -> DataFrame:
    b = F.col("bounds")
    return boxes.where(b.isNotNull() & G.is_reversed(b)).select(
        "id", "frame_id", "bounds", G.normalised(b).alias("normalised")
    )


def frame_geo_extent(boxes: DataFrame) -> DataFrame:
    """Lon/lat extent of each frame's footprints, reduced per box before grouping."""
    pts = G.footprint_points(F.col("footprint"))
    lon = F.transform(pts, lambda p: p[0])
    lat = F.transform(pts, lambda p: p[1])
    per_box = boxes.where(F.col("frame_id").isNotNull() & F.col("footprint").isNotNull()).select(
        "frame_id",
        F.array_min(lon).alias("lo_lon"),
        F.array_min(lat).alias("lo_lat"),
        F.array_max(lon).alias("hi_lon"),
        F.array_max(lat).alias("hi_lat"),
    )
    return per_box.groupBy("frame_id").agg(
        F.min("lo_lon").alias("min_lon"),
        F.min("lo_lat").alias("min_lat"),
        F.max("hi_lon").alias("max_lon"),
        F.max("hi_lat").alias("max_lat"),
        F.count(F.lit(1)).cast("bigint").alias("n_boxes"),
    )


def frame_class_sets(frames: DataFrame, boxes: DataFrame, class_labels: DataFrame) -> DataFrame:
    """Each frame's sorted distinct known classes; an empty array when it has none."""
    known = (
        boxes.where(F.col("frame_id").isNotNull())
        .select("frame_id", "type_id")
        .join(_labels(class_labels).select("type_id"), "type_id", "left_semi")
        .distinct()
    )
    sets = known.groupBy("frame_id").agg(F.array_sort(F.collect_list("type_id")).alias("class_ids"))
    return frames.select(F.col("id").alias("frame_id")).join(sets, "frame_id", "left").select(
        "frame_id", F.coalesce("class_ids", F.array().cast("array<int>")).alias("class_ids")
    )


def class_balance_by_split(frames: DataFrame, boxes: DataFrame, namespaces: DataFrame, namespace: str) -> DataFrame:
    """Boxes per class within each label of an enum namespace, over active frames, with the class's share of the label.

    Boxes are counted per (frame, class) before meeting the frames, so a
    crowded frame reaches the join as one row per class. Frames whose value
    is not a registered label are left out.
    """
    from framebox.operators.splits import MAX_LABEL_ROWS, label_rows

    labels = broadcast_if_bounded(label_rows(namespaces.where(F.col("name") == namespace)).select("label").distinct(), MAX_LABEL_ROWS)
    in_split = frames.where(is_active(F.col("partitions"))).select(
        F.col("id").alias("frame_id"), tag_value(F.col("partitions"), namespace).alias("label")
    ).join(labels, "label")
    per_frame = (
        boxes.where(F.col("type_id").isNotNull() & F.col("frame_id").isNotNull())
        .groupBy("frame_id", "type_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_frame.join(in_split, "frame_id").groupBy("label", "type_id").agg(F.sum("n").cast("bigint").alias("n_boxes"))
    totals = counts.groupBy("label").agg(F.sum("n_boxes").alias("_total"))
    return counts.join(totals, "label").select(
        "label", "type_id", "n_boxes", (F.col("n_boxes") / F.col("_total")).cast("double").alias("share")
    )
