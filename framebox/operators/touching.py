"""Which boxes of a frame hang together, found without listing every overlapping pair.

In a crowded scene the pairs grow with the square of the boxes. Here each frame
is cut into horizontal strips about as high as its mean box, and the boxes of a
strip are visited from left to right. For every height of the strip only the
box that reaches furthest right is remembered: whatever else is still open
there overlaps that box, so linking a new box to it is enough.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# lets executors run the helpers below without the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRIP = ["frame_id", "kind", "strip"]


class _Sweep:
    """The boxes of one strip seen so far. ``spans[i]`` is the right end and id of the box that reaches furthest from height ``starts[i]`` on."""

    def __init__(self) -> None:
        self.starts = [float("-inf")]
        self.spans = [(float("-inf"), None)]
        self.parent: dict[int, int] = {}

    def root(self, box: int) -> int:
        parent = self.parent
        while parent[box] != box:
            parent[box] = box = parent[parent[box]]
        return box

    def add(self, box: int, left: float, top: float, right: float, bottom: float) -> None:
        self.parent.setdefault(box, box)
        starts, spans = self.starts, self.spans
        i, j = bisect_right(starts, top) - 1, bisect_left(starts, bottom)
        below = starts[j] if j < len(starts) else float("inf")
        cuts, kept = ([starts[i]], [spans[i]]) if starts[i] < top else ([], [])
        for k in range(i, j):
            span = spans[k]
            if span[0] > left:
                a, b = self.root(box), self.root(span[1])
                self.parent[max(a, b)] = min(a, b)
            furthest = span if span[0] >= right else (right, box)
            if not kept or kept[-1] != furthest:
                cuts.append(max(starts[k], top))
                kept.append(furthest)
        if bottom < below and kept[-1] != spans[j - 1]:
            cuts.append(bottom)
            kept.append(spans[j - 1])
        starts[i:j], spans[i:j] = cuts, kept

    def links(self) -> list[tuple[int, int]]:
        return [(box, root) for box in self.parent if (root := self.root(box)) != box]


def _link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of rows that come strip by strip, each from left to right; a strip may span several batches."""
    current, sweep = None, _Sweep()
    for rows in batches:
        found: list[tuple[int, int]] = []
        for *strip, box, left, top, right, bottom in zip(*(rows[c].tolist() for c in [*STRIP, "id", "l", "t", "r", "bt"])):
            if strip != current:
                found += sweep.links()
                current, sweep = strip, _Sweep()
            sweep.add(box, left, top, right, bottom)
        yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")
    yield pd.DataFrame(sweep.links(), columns=["u", "v"], dtype="int64")


def touching_links(found: DataFrame, same_class: bool = False) -> DataFrame:
    """Links ``u, v`` that connect all ``extents`` of a frame that overlap, at most one a box and strip.

    With ``same_class`` only boxes of one class are linked. Strips as high as
    the mean box hold each box three times at most on average.
    """
    heights = found.groupBy("frame_id").agg(F.avg(F.col("bt") - F.col("t")).alias("height"))
    strip = [F.floor(F.col(edge) / F.col("height")) for edge in ("t", "bt")]
    kind = F.col("type_id") if same_class else F.lit(0)
    strips = found.where("id IS NOT NULL").join(heights, "frame_id").select(
        "frame_id", kind.alias("kind"), F.explode(F.sequence(*strip)).alias("strip"), "id", "l", "t", "r", "bt")
    return strips.repartition(*STRIP).sortWithinPartitions(*STRIP, "l").mapInPandas(_link, "u bigint, v bigint")
