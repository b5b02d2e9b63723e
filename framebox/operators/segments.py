"""Image segments: moments, shape, centroid class labels and feature vectors.

A segment is one ``segment_id`` with its frame and size class; its pixels
are its distinct ``(x, y)`` rows. De-duplication shuffles on the whole pixel
row and the per-segment moments aggregate partially inside each task before
their shuffle, so a segment holding a large share of all pixels is never
gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.functions import geometry as G
from framebox.operators.numbering import number_in_order
from framebox.operators.spatial import points_in_boxes
from framebox.session import task_count

SEGMENT_KEY = ["segment_id", "frame_id", "size_class"]


def distinct_pixels(pixels: DataFrame) -> DataFrame:
    """Distinct pixel rows; de-duplication hashes on all five columns, so even a huge segment spreads over many tasks.

    Rows are dealt out before any are compared: pixel files are so small for
    their rows that one task may read a hundred million of them.
    """
    rows = pixels.select(*SEGMENT_KEY, "x", "y")
    return rows.repartition(task_count(pixels), *rows.columns).dropDuplicates()


def _moment_sums(pixels: DataFrame) -> DataFrame:
    """Population variances and covariance of pixel coordinates from exact integer sums.

    ``n * sum(xy) - sum(x) * sum(y)`` is formed exactly in decimal arithmetic
    before the single division, so a covariance that is zero comes out as
    exactly zero and the eigenvector direction does not depend on rounding.
    """
    wide = "decimal(38,0)"
    px = distinct_pixels(pixels).select(*SEGMENT_KEY, F.col("x").cast(wide).alias("x"), F.col("y").cast(wide).alias("y"))
    sums = px.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).cast(wide).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    n2 = (F.col("n") * F.col("n")).cast("double")

    def moment(sp: str, sa: str, sb: str):
        return (F.col("n") * F.col(sp) - F.col(sa) * F.col(sb)).cast("double") / n2

    return sums.select(*SEGMENT_KEY, moment("sxx", "sx", "sx").alias("a"), moment("sxy", "sx", "sy").alias("b"), moment("syy", "sy", "sy").alias("d"))


def centroids(pixels: DataFrame) -> DataFrame:
    """``segment_id, frame_id, size_class, n (distinct pixels), cx, cy`` with means rounded half to even."""
    m = distinct_pixels(pixels).groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my")
    )
    return m.select(
        *SEGMENT_KEY, "n", F.bround("mx", 0).cast("int").alias("cx"), F.bround("my", 0).cast("int").alias("cy")
    )


def segment_moments(pixels: DataFrame) -> DataFrame:
    c = centroids(pixels)
    return c.select(
        *SEGMENT_KEY,
        F.col("n").cast("float").alias("area"),
        F.col("cx").alias("centroid_abs_x"),
        F.col("cy").alias("centroid_abs_y"),
    )


def segment_shape(pixels: DataFrame) -> DataFrame:
    """Population covariance of pixel coordinates, its eigenpairs and the eccentricity."""
    m = _moment_sums(pixels)
    a, b, d = F.col("a"), F.col("b"), F.col("d")
    half = (a + d) / 2
    root = F.sqrt((a - d) * (a - d) / 4 + b * b)
    l1 = half + root
    l2 = F.greatest(half - root, F.lit(0.0))
    theta = F.atan2(2 * b, a - d) / 2
    ecc = F.when(l1 == 0, F.lit(0.0)).otherwise(F.sqrt(F.greatest(F.lit(1.0) - l2 / l1, F.lit(0.0))))
    return m.select(
        "segment_id",
        a.alias("cov_11"),
        b.alias("cov_12"),
        d.alias("cov_22"),
        l1.alias("eigenvalue_1"),
        l2.alias("eigenvalue_2"),
        F.cos(theta).alias("eigenvector_1_x"),
        F.sin(theta).alias("eigenvector_1_y"),
        (-F.sin(theta)).alias("eigenvector_2_x"),
        F.cos(theta).alias("eigenvector_2_y"),
        ecc.alias("eccentricity"),
    )


def centroid_box_matches(pixels: DataFrame, boxes: DataFrame) -> DataFrame:
    """Every (segment, box of its frame strictly containing the centroid) pair."""
    hits = points_in_boxes(centroids(pixels), boxes, "cx", "cy")
    return hits.select("segment_id", "box_id", "type_id", "box_area")


def label_centroids(cents: DataFrame, boxes: DataFrame) -> DataFrame:
    """Adds ``class_label`` (class of the smallest containing box, ties to the lowest box id) and
    ``class_label_multiplicity`` (number of containing boxes, 0 on a miss).

    Boxes are numbered by area and id first. The smallest box is then the lowest
    number, and tasks keep one number and one count a segment however many boxes
    lie over it. Segments in no box stay, with count 0.
    """
    sized = boxes.where("id IS NOT NULL").select("id", "frame_id", "type_id", "bounds", G.box_area(F.col("bounds")).alias("_area"))
    tasks = task_count(boxes)
    ranked = number_in_order(sized, ["_area", "id", "type_id"], "_rank", tasks=tasks)
    hits = points_in_boxes(cents, ranked.drop("id").withColumnRenamed("_rank", "id"), "cx", "cy", how="left")
    smallest = hits.groupBy(*cents.columns).agg(
        F.min("box_id").alias("_rank"), F.count("box_id").cast("int").alias("class_label_multiplicity"))
    classes = ranked.select("_rank", F.col("type_id").alias("class_label")).repartition(tasks, "_rank")
    # segments in no box take numbers that no box has, each another one, so that they do not meet in one task
    none = -1 - F.pmod(F.xxhash64(*cents.columns), F.lit(1 << 62))
    return smallest.withColumn("_rank", F.coalesce("_rank", none)).repartition(tasks, "_rank").join(classes, "_rank", "left").select(
        *cents.columns, "class_label", "class_label_multiplicity")


def label_segment_centroids(pixels: DataFrame, boxes: DataFrame) -> DataFrame:
    labelled = label_centroids(centroids(pixels), boxes)
    return labelled.select(
        "segment_id",
        "frame_id",
        "size_class",
        F.col("cx").alias("centroid_x"),
        F.col("cy").alias("centroid_y"),
        F.col("class_label").cast("int").alias("class_label"),
        "class_label_multiplicity",
    )


def segment_label_distribution(pixels: DataFrame, boxes: DataFrame) -> DataFrame:
    labelled = label_centroids(centroids(pixels), boxes)
    return labelled.groupBy(F.col("class_label").cast("int").alias("class_label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_segments"),
        F.count_if(F.col("class_label_multiplicity") > 1).cast("bigint").alias("n_multi"),
        F.avg("class_label_multiplicity").alias("mean_multiplicity"),
    )


def model_vectors(features: DataFrame, model: str) -> DataFrame:
    """One feature row per segment for ``model`` (the lowest-sorting vector when there are several)."""
    rows = features.where(F.col("dcnn_name") == F.lit(model))
    order = F.struct(F.col("feature").isNull(), F.col("feature"))
    picked = rows.groupBy("segment_id").agg(F.min_by(F.struct("dcnn_name", "feature"), order).alias("_v"))
    return picked.select("segment_id", F.col("_v.dcnn_name").alias("dcnn_name"), F.col("_v.feature").alias("dcnn_feature"))


def segments(pixels: DataFrame) -> DataFrame:
    return pixels.select(*SEGMENT_KEY).distinct()


def attach_segment_features(pixels: DataFrame, features: DataFrame, model: str) -> DataFrame:
    return segments(pixels).join(model_vectors(features, model), "segment_id", "left").select(
        "segment_id", "frame_id", "size_class", "dcnn_name", "dcnn_feature"
    )


def build_segment_table(pixels, boxes, features, frames, model: str) -> DataFrame:
    """Whole segment rows for segments of catalogued frames.

    Labels are attached before the feature vectors so the vectors stay out of
    the spatial join's shuffle. ``id`` is unique per row: it packs the task's
    partition and the row's position, so a retried task reuses its own range.
    """
    known = frames.select(F.col("id").alias("frame_id")).distinct()
    cents = centroids(pixels.join(known, "frame_id", "left_semi"))
    labelled = label_centroids(cents, boxes)
    with_vec = labelled.join(model_vectors(features, model), "segment_id", "left")
    return with_vec.select(
        F.monotonically_increasing_id().alias("id"),
        "segment_id",
        "frame_id",
        "size_class",
        F.col("n").cast("float").alias("area"),
        F.col("cx").alias("centroid_abs_x"),
        F.col("cy").alias("centroid_abs_y"),
        "dcnn_name",
        "dcnn_feature",
        F.col("class_label").cast("int").alias("class_label"),
        F.col("class_label_multiplicity").cast("int").alias("class_label_multiplicity"),
    )


def segments_outside_catalog(pixels: DataFrame, frames: DataFrame) -> DataFrame:
    """Segments whose frame id is not catalogued (left out of the segment table)."""
    known = frames.select(F.col("id").alias("frame_id")).distinct()
    return segments(pixels).join(known, "frame_id", "left_anti").select(*SEGMENT_KEY)
