"""Spatial joins within frames on square pixel cells of several sizes.

Comparing every box of a frame with every other box (or every segment
centroid) does not scale: one frame can hold a large share of all boxes.
Instead each box is filed under cells about as large as itself. Cell sides are
powers of four, and a box takes the smallest one that holds its longer side, so
it touches four cells at most, however large it is. Small boxes in a dense spot
take small cells and spread over many join keys.

Whatever is compared with the boxes looks into the cells of every size in use:

- A point lies in one cell of each size, and a box is filed under one size
  only, so point-in-box matches are never duplicated.
- Of two boxes the smaller one looks up the larger. They may share several
  cells; a pair is kept only in the cell that holds the top-left corner of
  their intersection (the reference-point rule), so each pair is produced once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framebox.functions import geometry as G
from framebox.session import broadcast_if_bounded, materialize, task_count

MAX_LEVEL = 31
CELL = ["frame_id", "_level", "cell_x", "cell_y"]
# Boxes alike are sought by comparing all boxes of a frame with up to this many.
FEW_BOXES = 500
WHOLE_FRAME = 90  # a level whose cells are larger than any frame
# Crowded frames are broadcast up to this number.
MAX_BROADCAST_FRAMES = 500_000


def _level(width: Column, height: Column) -> Column:
    """The power of four that is the side of the cells for a box of this size."""
    side = F.greatest(width, height, F.lit(1.0))
    return F.least(F.ceil(F.log(4.0, side)), F.lit(MAX_LEVEL)).cast("int")


def _cell(v: Column) -> Column:
    return F.floor(v / F.pow(F.lit(4.0), F.col("_level"))).cast("long")


def _levels_in_use(leveled: DataFrame) -> Column:
    """All distinct levels of the boxes, at most ``MAX_LEVEL + 1``, as an array worked out once per query."""
    return leveled.agg(F.collect_set("_level")).scalar()


def touched_cells(df: DataFrame, left: Column, top: Column, right: Column, bottom: Column) -> DataFrame:
    """Adds ``cell_x, cell_y`` and one row per cell of side ``4 ** _level`` touched by ``[left, right] x [top, bottom]``."""
    return df.withColumn("cell_x", F.explode(F.sequence(_cell(left), _cell(right)))).withColumn(
        "cell_y", F.explode(F.sequence(_cell(top), _cell(bottom)))
    )


def points_in_boxes(points: DataFrame, boxes: DataFrame, x: str, y: str, how: str = "inner") -> DataFrame:
    """Pairs each point with every box of its frame that strictly contains it.

    ``points`` needs ``frame_id`` and the point columns; ``boxes`` needs
    ``id, frame_id, type_id, bounds``. Only boxes with ``x1 < x2`` and
    ``y1 < y2`` can contain a point under the strict rule, so others are
    dropped before the join. Returns the point's columns plus ``box_id,
    type_id, box_area``. With ``how="left"`` no point is lost: rows with NULL
    box columns come along, also beside a point's matches. Cells are dealt to
    as many tasks as the points and boxes need.
    """
    b = F.col("bounds")
    points = materialize(points)
    tasks = task_count(points, boxes)
    usable = boxes.where(F.col("frame_id").isNotNull() & (b["x1"] < b["x2"]) & (b["y1"] < b["y2"])).select(
        "frame_id", F.col("id").alias("box_id"), "type_id", "bounds", _level(b["x2"] - b["x1"], b["y2"] - b["y1"]).alias("_level")
    )
    box_cells = touched_cells(usable, b["x1"], b["y1"], b["x2"], b["y2"]).repartition(tasks, *CELL).alias("bx")
    pts = points.withColumn("_level", F.explode_outer(_levels_in_use(usable)))
    pts = pts.withColumn("cell_x", _cell(F.col(x))).withColumn("cell_y", _cell(F.col(y))).repartition(tasks, *CELL).alias("pt")
    on = G.contains_point(F.col("bx.bounds"), F.col(f"pt.{x}"), F.col(f"pt.{y}"))
    for c in CELL:
        on &= F.col(f"pt.{c}") == F.col(f"bx.{c}")
    hits = pts.join(box_cells, on, how)
    return hits.select(
        *[F.col(f"pt.{c}") for c in points.columns], "bx.box_id", "bx.type_id", G.box_area(F.col("bx.bounds")).alias("box_area")
    )


def extents(boxes: DataFrame) -> DataFrame:
    """``id, frame_id, type_id, l, t, r, bt``: normalised extents of the boxes that have an area and a frame."""
    b = F.col("bounds")
    return boxes.where(F.col("frame_id").isNotNull() & (b["x1"] != b["x2"]) & (b["y1"] != b["y2"])).select(
        F.col("id"),
        "frame_id",
        "type_id",
        F.least(b["x1"], b["x2"]).alias("l"),
        F.least(b["y1"], b["y2"]).alias("t"),
        F.greatest(b["x1"], b["x2"]).alias("r"),
        F.greatest(b["y1"], b["y2"]).alias("bt"),
    )


def _filed_and_looking(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each extent as struct ``big`` with its own level, and as struct ``small`` with every level in use from its own up."""
    whole = F.struct(*found.columns)
    leveled = found.withColumn("_level", _level(F.col("r") - F.col("l"), F.col("bt") - F.col("t")))
    filed = leveled.select("frame_id", "_level", whole.alias("big"))
    looking = leveled.withColumnRenamed("_level", "_own").select(
        "frame_id", "_own", F.explode(_levels_in_use(leveled)).alias("_level"), whole.alias("small")).where("_level >= _own")
    return filed, looking


def _struct_cells(df: DataFrame, box: str) -> DataFrame:
    b = F.col(box)
    return touched_cells(df, b["l"], b["t"], b["r"], b["bt"])


def overlapping_pairs(found: DataFrame) -> DataFrame:
    """Pairs of ``extents`` in one frame that intersect with positive width and height.

    Returns the two rows as structs ``a`` and ``b`` with ``a.id < b.id``, and
    the intersection's ``iw, ih``.
    """
    filed, looking = _filed_and_looking(found)
    j = _struct_cells(looking, "small").join(_struct_cells(filed, "big"), CELL)
    p, q = F.col("small"), F.col("big")
    once = (p["id"] < q["id"]) | ((p["id"] > q["id"]) & (F.col("_own") < F.col("_level")))
    left, top = F.greatest(p["l"], q["l"]), F.greatest(p["t"], q["t"])
    return _intersecting(j.where(once & (_cell(left) == F.col("cell_x")) & (_cell(top) == F.col("cell_y"))))


def _intersecting(pairs: DataFrame) -> DataFrame:
    """Of pairs of extents ``small`` and ``big`` those that intersect, as ``a, b, iw, ih`` with ``a.id < b.id``."""
    p, q = F.col("small"), F.col("big")
    iw = F.least(p["r"], q["r"]) - F.greatest(p["l"], q["l"])
    ih = F.least(p["bt"], q["bt"]) - F.greatest(p["t"], q["t"])
    ordered = p["id"] < q["id"]
    return pairs.where((iw > 0) & (ih > 0)).select(
        F.when(ordered, p).otherwise(q).alias("a"), F.when(ordered, q).otherwise(p).alias("b"), iw.alias("iw"), ih.alias("ih"))


def alike_pairs(found: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Like ``overlapping_pairs``, without most pairs whose intersection over union is below ``threshold`` (0.5 or more).

    Such boxes differ by a factor of two at most in width and in height, and their
    centres by half the smaller width and height. In a crowded frame a box is filed
    by the levels of both and by its centre, in cells of about its own size, and
    looks into the cells around its centre on its own and the neighbouring levels.
    Of two boxes only one looks for the other. A frame of few boxes is one cell.
    """
    factor = 2.1  # above two, so that rounding never puts boxes alike more than one level apart
    crowded = found.groupBy("frame_id").agg(F.count("*").alias("_boxes")).where(F.col("_boxes") > FEW_BOXES).select("frame_id", F.lit(True).alias("_crowded"))
    boxes = found.select("frame_id", F.struct("*").alias("small")).join(broadcast_if_bounded(crowded, MAX_BROADCAST_FRAMES), "frame_id", "left")
    box = F.col("small")
    size, centre = {"x": box["r"] - box["l"], "y": box["bt"] - box["t"]}, {"x": (box["l"] + box["r"]) / 2, "y": (box["t"] + box["bt"]) / 2}
    level = {d: F.when(F.col("_crowded"), F.floor(F.log(factor, size[d]))).otherwise(WHOLE_FRAME).cast("int") for d in size}
    side = {d: F.pow(F.lit(factor), F.col(f"level_{d}")) for d in size}
    filed = boxes.withColumns({f"level_{d}": level[d] for d in size}).withColumns({f"cell_{d}": F.floor(centre[d] / side[d]) for d in size})
    steps = [F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in some]) for some in ([(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)], [(0, 0)])]
    looking = boxes.withColumn("_step", F.explode(F.when(F.col("_crowded"), steps[0]).otherwise(steps[1])))
    looking = looking.withColumns({f"level_{d}": level[d] + F.col("_step")[d] for d in size})
    for d in size:
        reach = F.least(size[d], side[d] * factor) * ((1 - threshold) / threshold / 2 + 0.001)
        looking = looking.withColumn(f"cell_{d}", F.explode(F.sequence(F.floor((centre[d] - reach) / side[d]), F.floor((centre[d] + reach) / side[d]))))
    cell = ["frame_id", "level_x", "level_y", "cell_x", "cell_y"]
    other_level = (F.col("_step.x") != 0) | (F.col("_step.y") != 0)
    pairs = looking.select(*cell, "small", other_level.alias("_other")).join(filed.select(*cell, box.alias("big")), cell)
    return _intersecting(pairs.where((box["id"] < F.col("big.id")) | (F.col("_other") & (box["id"] > F.col("big.id")))))


def overlapping_box_pairs(boxes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs in one frame with intersection-over-union at least ``threshold`` (which must be positive)."""
    if threshold <= 0:
        raise ValueError("threshold must be positive; a zero threshold asks for every pair")
    a, b = F.col("a"), F.col("b")
    area = lambda box: (box["r"] - box["l"]) * (box["bt"] - box["t"])
    inter = F.col("iw") * F.col("ih")
    same = F.coalesce(a["type_id"] == b["type_id"], F.lit(False))
    found = extents(boxes)
    pairs = alike_pairs(found, threshold) if threshold >= 0.5 else overlapping_pairs(found)
    pairs = pairs.withColumn("iou", inter / (area(a) + area(b) - inter))
    return pairs.where(F.col("iou") >= F.lit(threshold)).select(
        a["id"].alias("box_a"), b["id"].alias("box_b"), a["frame_id"].alias("frame_id"), "iou", same.alias("same_class"))


def nested_box_pairs(boxes: DataFrame) -> DataFrame:
    """(outer, inner) pairs of one frame with the inner box strictly inside the outer one.

    Only boxes with ``x1 < x2`` and ``y1 < y2`` as stored take part. The pair
    is found in the cell holding the inner box's top-left corner.
    """
    stored = F.col("bounds")
    filed, looking = _filed_and_looking(extents(boxes.where((stored["x1"] < stored["x2"]) & (stored["y1"] < stored["y2"]))))
    i, o = F.col("small"), F.col("big")
    inner = looking.withColumn("cell_x", _cell(i["l"])).withColumn("cell_y", _cell(i["t"]))
    j = inner.join(_struct_cells(filed, "big"), CELL).where(
        (o["id"] != i["id"]) & (o["l"] < i["l"]) & (i["r"] < o["r"]) & (o["t"] < i["t"]) & (i["bt"] < o["bt"])
    )
    return j.select(
        o["id"].alias("outer_id"),
        i["id"].alias("inner_id"),
        "frame_id",
        o["type_id"].alias("outer_type_id"),
        i["type_id"].alias("inner_type_id"),
    )
