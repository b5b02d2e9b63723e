"""Connected components of a large graph, as repeated DataFrame rounds.

The alternating large-star / small-star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014) shrink every component to a
star around its smallest node in O(log n) rounds. Each round is a grouped
minimum and a join; nothing collects a component in one task. Edges are
checkpointed after every round so lineage stays short and a lost executor
recomputes one round, not the whole history.

Every join here has a row per node on both sides. They are merge joins, so that
no table of nodes passes through the driver to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.operators.spatial import extents
from framebox.operators.touching import touching_links
from framebox.session import materialize


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(low.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    down = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(low.hint("merge"), "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Every edge points from a node to a smaller root, each node has one root, and no root has a root."""
    roots_with_parent = e.select(F.col("v").alias("u")).distinct().join(e.select("u").distinct().hint("merge"), "u")
    if not roots_with_parent.isEmpty():
        return False
    return e.groupBy("u").count().where(F.col("count") > 1).isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge; ``root`` is the smallest node of its component.

    ``edges`` has columns ``u, v`` (undirected, self-loops ignored).
    """
    e = materialize(edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    # every round brings nodes closer to their root until only stars are left
    while not _is_star_forest(e):
        e = materialize(_small_star(_large_star(e)))
    members = e.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return members.unionByName(roots)


def overlap_links(boxes: DataFrame, same_class: bool = False) -> DataFrame:
    """Links ``u, v`` between box ids, enough to connect all boxes of a frame that overlap.

    Boxes with the same extent are linked to the first of them only, and that
    one stands for all when different extents are compared. The number of links
    grows with the boxes, not with the overlapping pairs.
    """
    found = extents(boxes)
    extent = ["frame_id", "l", "t", "r", "bt"]
    if same_class:
        found, extent = found.where("type_id IS NOT NULL"), [*extent, "type_id"]
    firsts = found.groupBy(extent).agg(F.min("id").alias("id"))
    copies = found.join(firsts.withColumnRenamed("id", "first"), extent).where("id > first").select(F.col("first").alias("u"), F.col("id").alias("v"))
    return copies.unionByName(touching_links(firsts, same_class))


def overlap_groups(boxes: DataFrame, same_class: bool = False) -> DataFrame:
    """Each box with the smallest box id of its cluster of transitively overlapping boxes, and the cluster size.

    Links join boxes of one frame whose normalised extents intersect with
    positive width and height; with ``same_class`` only boxes of one
    (non-NULL) class are linked. Boxes without links form their own group.
    """
    roots = component_roots(overlap_links(boxes, same_class))
    grouped = boxes.select(F.col("id").alias("box_id")).join(
        roots.withColumnRenamed("node", "box_id").hint("merge"), "box_id", "left"
    ).select("box_id", F.coalesce("root", "box_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return grouped.join(sizes.hint("merge"), "group_id").select("box_id", "group_id", "group_size")
