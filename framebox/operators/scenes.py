"""Groups of frames that show the same ground, and cross-validation folds that keep each group together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.operators.catalog import catalog_parts
from framebox.operators.components import component_roots
from framebox.operators.numbering import number_in_order
from framebox.operators.splits import fold_labels


def _links(members: DataFrame) -> DataFrame:
    """Links ``u, v`` from every frame to the first frame that shares its ``shared`` value."""
    members = members.distinct()
    first = members.groupBy("shared").agg(F.min("frame_id").alias("u"))
    return members.join(first, "shared").where("frame_id > u").select("u", F.col("frame_id").alias("v"))


def scene_groups(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """``frame_id, group_id``: the smallest frame id reachable over shared image files and shared satellite scenes.

    Frames share a scene if both have a box with the same ``cat_id``. Boxes of
    frames that are not catalogued link nothing.
    """
    ids = frames.select(F.col("id").alias("frame_id"))
    files = catalog_parts(frames).select("frame_id", F.col("image_part").alias("shared"))
    scenes = boxes.where("cat_id IS NOT NULL").select("frame_id", F.col("cat_id").alias("shared")).distinct().join(ids, "frame_id", "left_semi")
    roots = component_roots(_links(files).unionByName(_links(scenes))).withColumnRenamed("node", "frame_id")
    return ids.join(roots, "frame_id", "left").select("frame_id", F.coalesce("root", "frame_id").alias("group_id"))


def scene_folds(frames: DataFrame, boxes: DataFrame, k: int, seed: int) -> DataFrame:
    """``frame_id, group_id, fold``: every group of :func:`scene_groups` in one of ``k`` folds of nearly equal size.

    Groups are dealt out in turn, the largest first. Between any two folds the
    differences of successive turns then add up to no more than the first
    group's size, so that is the most by which folds differ. The seed decides
    the order among groups of one size and which fold comes first.
    """
    labels = fold_labels(k)
    groups = scene_groups(frames, boxes)
    sizes = groups.groupBy("group_id").agg((-F.count(F.lit(1))).alias("order_1"))
    sizes = sizes.withColumn("order_2", F.xxhash64(F.lit(seed), "group_id"))
    dealt = number_in_order(sizes, ["order_1", "order_2", "group_id"], "turn")
    letter = F.array(*map(F.lit, labels))[F.pmod(F.col("turn") + F.xxhash64(F.lit(seed)) % k, F.lit(k)).cast("int")]
    return groups.join(dealt.select("group_id", letter.alias("fold")), "group_id").select("frame_id", "group_id", "fold")
