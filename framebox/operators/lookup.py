"""Exploratory queries over frames, boxes and classes.

Single-image queries find the frames of one image path first. That set is
tiny, so its ids are pushed into the box scan as an ``IN`` filter (Parquet
row groups of a table clustered by ``frame_id`` are skipped) and the frames
are broadcast. The broadcast happens only after a row-count check; past the
bound the plan falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.functions.geometry import box_area, contains_point, normalised, overlap_length
from framebox.session import broadcast_if_bounded

# Largest number of frames of one image whose ids are pushed into the box scan.
MAX_FRAMES_PER_IMAGE = 10_000
# Largest class list that is broadcast; the list is a fixed dimension of about 60 rows.
MAX_CLASSES = 100_000

BOX_COLUMNS = ["id", "frame_id", "type_id", "cat_id", "bounds", "footprint"]


def one_box_per_key(boxes: DataFrame, key: str) -> DataFrame:
    """One whole box row per distinct ``key`` value, NULL being a value of its own.

    The lowest box id wins. ``min_by`` aggregates partially before the shuffle,
    so a key holding a third of all boxes still leaves each task one row per key.
    """
    others = [c for c in BOX_COLUMNS if c != key]
    picked = boxes.groupBy(key).agg(F.min_by(F.struct(*others), F.col("id")).alias("_box"))
    return picked.select(*[F.col(key) if c == key else F.col("_box")[c].alias(c) for c in BOX_COLUMNS])


def one_box_per_frame(boxes: DataFrame) -> DataFrame:
    return one_box_per_key(boxes, "frame_id")


def one_box_per_class(boxes: DataFrame) -> DataFrame:
    return one_box_per_key(boxes, "type_id")


def class_count(boxes: DataFrame) -> DataFrame:
    """Distinct non-NULL class ids over all boxes, unknown ids included."""
    return boxes.agg(F.count_distinct("type_id").cast("bigint").alias("n_classes"))


def boxes_of_image(frames: DataFrame, boxes: DataFrame, image: str) -> DataFrame:
    """Boxes whose frame has exactly this image path, with the frame's ``image``.

    Every frame with that path counts, so a path catalogued twice returns its
    boxes once per frame.
    """
    chosen = frames.where(F.col("image") == F.lit(image)).select(F.col("id").alias("frame_id"), "image")
    ids = [r[0] for r in chosen.select("frame_id").limit(MAX_FRAMES_PER_IMAGE + 1).collect()]
    if len(ids) <= MAX_FRAMES_PER_IMAGE:
        scoped = boxes.where(F.col("frame_id").isin(ids)) if ids else boxes.where(F.lit(False))
        return scoped.join(F.broadcast(chosen), "frame_id")
    return boxes.join(chosen, "frame_id")


def with_labels(boxes: DataFrame, class_labels: DataFrame) -> DataFrame:
    """Boxes of known classes with their ``label_name``; unknown and NULL classes drop out."""
    labels = class_labels.select(F.col("id").alias("type_id"), "label_name")
    return boxes.join(broadcast_if_bounded(labels, MAX_CLASSES), "type_id")


def image_box_count(frames: DataFrame, boxes: DataFrame, image: str) -> DataFrame:
    return boxes_of_image(frames, boxes, image).agg(F.count(F.lit(1)).cast("bigint").alias("n_boxes"))


def image_class_count(frames: DataFrame, boxes: DataFrame, image: str) -> DataFrame:
    return boxes_of_image(frames, boxes, image).agg(F.count_distinct("type_id").cast("bigint").alias("n_classes"))


def known_boxes_of_image(frames: DataFrame, boxes: DataFrame, class_labels: DataFrame, image: str) -> DataFrame:
    return with_labels(boxes_of_image(frames, boxes, image), class_labels)


def image_class_examples(frames, boxes, class_labels, image: str) -> DataFrame:
    """One box per known class in the image (the lowest box id)."""
    known = known_boxes_of_image(frames, boxes, class_labels, image)
    picked = known.groupBy("type_id").agg(
        F.min_by(F.struct("frame_id", "image", "label_name", "bounds"), F.col("id")).alias("_b")
    )
    return picked.select("_b.frame_id", "_b.image", "_b.label_name", "_b.bounds")


def image_boxes(frames, boxes, class_labels, image: str) -> DataFrame:
    return known_boxes_of_image(frames, boxes, class_labels, image).select("image", "label_name", "bounds")


def image_class_histogram(frames, boxes, class_labels, image: str) -> DataFrame:
    """Known boxes per class name, rarest first (ties by name)."""
    known = known_boxes_of_image(frames, boxes, class_labels, image)
    counts = known.groupBy("label_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_boxes"))
    return counts.orderBy("n_boxes", "label_name")


def _named(frames, boxes, class_labels, image: str, names: Sequence[str]) -> DataFrame:
    known = known_boxes_of_image(frames, boxes, class_labels, image)
    return known.where(F.col("label_name").isin(list(names)))


def image_boxes_by_label(frames, boxes, class_labels, image: str, names: Sequence[str]) -> DataFrame:
    """Boxes of the named classes, ordered by name in code-point order (then box id)."""
    rows = _named(frames, boxes, class_labels, image, names)
    return rows.orderBy("label_name", "id").select("image", "label_name", "bounds")


def image_boxes_by_area(frames, boxes, class_labels, image: str, names: Sequence[str]) -> DataFrame:
    """Boxes of the named classes, smallest signed area first, NULL bounds last."""
    rows = _named(frames, boxes, class_labels, image, names)
    return rows.orderBy(box_area(F.col("bounds")).asc_nulls_last(), "id").select("image", "label_name", "bounds")


def boxes_at_point(frames, boxes, class_labels, image: str, names: Sequence[str], x: float, y: float) -> DataFrame:
    """Boxes of the named classes that strictly contain (x, y), smallest first."""
    rows = _named(frames, boxes, class_labels, image, names).where(contains_point(F.col("bounds"), x, y))
    return rows.orderBy(box_area(F.col("bounds")).asc_nulls_last(), "id").select("image", "label_name", "bounds")


def boxes_in_window(frames, boxes, class_labels, image: str, x_min, x_max, y_min, y_max) -> DataFrame:
    """Boxes of any class whose normalised extent shares a positive-length stretch with the window on both axes."""
    rows = boxes_of_image(frames, boxes, image)
    n = normalised(F.col("bounds"))
    hit = (overlap_length(n["x1"], n["x2"], F.lit(float(x_min)), F.lit(float(x_max))) > 0) & (
        overlap_length(n["y1"], n["y2"], F.lit(float(y_min)), F.lit(float(y_max))) > 0
    )
    labels = class_labels.select(F.col("id").alias("type_id"), "label_name")
    return (
        rows.where(F.col("bounds").isNotNull() & hit)
        .join(broadcast_if_bounded(labels, MAX_CLASSES), "type_id", "left")
        .select(F.col("id").alias("box_id"), "type_id", "label_name", "bounds")
    )
