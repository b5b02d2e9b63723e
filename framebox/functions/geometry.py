"""Column expressions over pixel boxes, points and lon/lat polygons.

A box is ``struct<x1, y1, x2, y2: double>``: two corners as stored. Nothing
reorders corners unless a function says it normalises them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framebox.functions.text import plain_decimal


def box_width(b: Column) -> Column:
    """Signed width ``x2 - x1`` on the stored corners."""
    return b["x2"] - b["x1"]


def box_height(b: Column) -> Column:
    return b["y2"] - b["y1"]


def box_area(b: Column) -> Column:
    """Signed area on the stored corners, with no ``+1``; swapped corners on both axes give a positive area."""
    return box_width(b) * box_height(b)


def abs_width(b: Column) -> Column:
    return F.abs(box_width(b))


def abs_height(b: Column) -> Column:
    return F.abs(box_height(b))


def abs_area(b: Column) -> Column:
    """Area from absolute sides, so corner order does not matter."""
    return abs_width(b) * abs_height(b)


def contains_point(b: Column, x, y) -> Column:
    """Strict containment on stored corners: points on an edge are outside, swapped boxes contain nothing."""
    x = x if isinstance(x, Column) else F.lit(x)
    y = y if isinstance(y, Column) else F.lit(y)
    return (b["x1"] < x) & (x < b["x2"]) & (b["y1"] < y) & (y < b["y2"])


def make_box(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.struct(
        x1.cast("double").alias("x1"),
        y1.cast("double").alias("y1"),
        x2.cast("double").alias("x2"),
        y2.cast("double").alias("y2"),
    )


def normalised(b: Column) -> Column:
    """Corners reordered to (min x, min y, max x, max y); NULL stays NULL."""
    box = make_box(
        F.least(b["x1"], b["x2"]), F.least(b["y1"], b["y2"]), F.greatest(b["x1"], b["x2"]), F.greatest(b["y1"], b["y2"])
    )
    return F.when(b.isNotNull(), box)


def is_reversed(b: Column) -> Column:
    return (b["x2"] < b["x1"]) | (b["y2"] < b["y1"])


def box_ring(b: Column) -> Column:
    """Closed five-point ring (x1 y1, x1 y2, x2 y2, x2 y1, x1 y1) from the stored corners."""
    x1, y1, x2, y2 = b["x1"], b["y1"], b["x2"], b["y2"]
    ring = F.array(F.array(x1, y1), F.array(x1, y2), F.array(x2, y2), F.array(x2, y1), F.array(x1, y1))
    return F.when(b.isNotNull(), ring)


def overlap_length(lo_a: Column, hi_a: Column, lo_b: Column, hi_b: Column) -> Column:
    """Length shared by two intervals, 0 when they do not overlap."""
    return F.greatest(F.least(hi_a, hi_b) - F.greatest(lo_a, lo_b), F.lit(0.0))


def _point_text(p: Column) -> Column:
    return F.concat_ws(" ", plain_decimal(p[0]), plain_decimal(p[1]))


def polygon_wkt(rings: Column) -> Column:
    """``POLYGON((lon lat,...),(...))`` from ``array<array<array<double>>>``."""
    ring_text = F.transform(
        rings, lambda ring: F.concat(F.lit("("), F.array_join(F.transform(ring, _point_text), ","), F.lit(")"))
    )
    return F.concat(F.lit("POLYGON("), F.array_join(ring_text, ","), F.lit(")"))


def point_wkt(point: Column) -> Column:
    """``POINT(lon lat)`` from ``array<double>``."""
    return F.concat(F.lit("POINT("), _point_text(point), F.lit(")"))


def footprint_wkt(footprint: Column) -> Column:
    """WKT of a stored footprint struct; NULL footprint gives NULL."""
    return F.when(footprint.isNotNull(), polygon_wkt(footprint["coordinates"]))


def footprint_points(footprint: Column) -> Column:
    """Every [lon, lat] point of every ring of a footprint, flattened."""
    return F.flatten(footprint["coordinates"])
