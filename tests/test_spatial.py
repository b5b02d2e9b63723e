"""Spatial joins with very large boxes beside crowded corners, and with many coinciding boxes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from framebox import session
from framebox.operators import components, segments, spatial

BOX = "id bigint, frame_id bigint, type_id int, bounds struct<x1:double,y1:double,x2:double,y2:double>"


@pytest.fixture(scope="module")
def crowded(spark):
    """A crowded corner, scattered boxes of all sizes, and one box that covers everything."""
    rng = random.Random(3)
    rows = [(0, 1, 5, (-10.0, -10.0, 200_000.0, 200_000.0))]
    for i in range(1, 500):
        reach, side = (60, 9) if i % 2 else (5000, rng.choice([3, 64, 700]))
        x, y = float(rng.randint(0, reach)), float(rng.randint(0, reach))
        rows.append((i, 1 + i % 5 // 4, i % 3, (x, y, x + rng.randint(0, side), y + rng.randint(0, side))))
    return rows, spark.createDataFrame(rows, BOX)


def test_pairs_match_all_pairs(crowded):
    rows, boxes = crowded
    over, nested = set(), set()
    for i, f, _, (x1, y1, x2, y2) in rows:
        for j, g, _, (u1, v1, u2, v2) in rows:
            if f == g and i != j:
                if i < j and min(x2, u2) > max(x1, u1) and min(y2, v2) > max(y1, v1) and x1 < x2 and y1 < y2 and u1 < u2 and v1 < v2:
                    over.add((i, j))
                if x1 < u1 < u2 < x2 and y1 < v1 < v2 < y2:
                    nested.add((i, j))
    pairs = [tuple(r) for r in spatial.overlapping_pairs(spatial.extents(boxes)).select("a.id", "b.id").collect()]
    assert len(pairs) == len(over) and set(pairs) == over
    pairs = [(r.outer_id, r.inner_id) for r in spatial.nested_box_pairs(boxes).collect()]
    assert len(pairs) == len(nested) and set(pairs) == nested


def test_points_match_all_boxes(spark, crowded):
    rows, boxes = crowded
    rng = random.Random(4)
    points = [(n, 1 + n % 2, rng.randint(0, 60), rng.randint(0, 60)) for n in range(200)] + [(200, 1, None, 5), (201, 9, 1, 1)]
    df = spark.createDataFrame(points, "n int, frame_id bigint, x int, y int")
    want = {(n, i) for n, f, x, y in points if x is not None for i, g, _, b in rows if f == g and b[0] < x < b[2] and b[1] < y < b[3]}
    hits = [(r.n, r.box_id) for r in spatial.points_in_boxes(df, boxes, "x", "y").collect()]
    assert len(hits) == len(want) and set(hits) == want
    kept = spatial.points_in_boxes(df, boxes, "x", "y", how="left")
    assert kept.select("n").distinct().count() == len(points)
    assert {(r.n, r.box_id) for r in kept.where("box_id IS NOT NULL").collect()} == want
    assert spatial.points_in_boxes(df, boxes.limit(0), "x", "y", how="left").count() == len(points)


def test_a_box_of_any_size_touches_few_cells(crowded):
    found = spatial.extents(crowded[1])
    filed, _ = spatial._filed_and_looking(found)
    assert spatial._struct_cells(filed, "big").groupBy("big.id").count().agg(F.max("count")).first()[0] <= 4


@pytest.mark.parametrize("same_class", [False, True])
def test_coinciding_boxes_are_linked_once_each(spark, same_class):
    rows = [(i, 1, 7, (0.0, 0.0, 10.0, 10.0)) for i in range(2000)] + [(2000, 1, 7, (9.0, 9.0, 12.0, 12.0)), (2001, 1, 7, (20.0, 0.0, 20.0, 9.0)), (2002, 1, 7, (20.0, 0.0, 20.0, 9.0))]
    boxes = spark.createDataFrame(rows, BOX)
    assert components.overlap_links(boxes, same_class).count() == 2000
    groups = {r.box_id: (r.group_id, r.group_size) for r in components.overlap_groups(boxes, same_class).collect()}
    assert groups == {i: (0, 2001) for i in range(2001)} | {2001: (2001, 1), 2002: (2002, 1)}


def test_links_of_a_crowded_scene_grow_with_its_boxes(spark):
    rng = random.Random(8)
    corners = [(rng.uniform(0, 200), rng.uniform(0, 200)) for _ in range(1000)]
    rows = [(i, 1, 7, (x, y, x + rng.uniform(1, 40), y + rng.uniform(1, 40))) for i, (x, y) in enumerate(corners)]
    boxes = spark.createDataFrame(rows, BOX)
    assert spatial.overlapping_pairs(spatial.extents(boxes)).count() > 5000
    assert components.overlap_links(boxes).count() <= 3000


def test_labels_do_not_sort_every_box_around_a_centroid(spark, crowded):
    points = spark.createDataFrame([(n, 1, n % 60, n % 50) for n in range(100)], "segment_id bigint, frame_id bigint, cx int, cy int")
    labels = segments.label_centroids(points, crowded[1])
    want = {}
    for n in range(100):
        around = [((b[2] - b[0]) * (b[3] - b[1]), i, t) for i, f, t, b in crowded[0] if f == 1 and b[0] < n % 60 < b[2] and b[1] < n % 50 < b[3]]
        want[n] = (min(around)[2], len(around))
    assert {r.segment_id: (r.class_label, r.class_label_multiplicity) for r in labels.collect()} == want
    assert "SortAggregate" not in labels._jdf.queryExecution().executedPlan().toString()


def test_cells_are_dealt_to_tasks_by_rows(spark, crowded, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 60)
    points = spark.createDataFrame([(n, 1, n % 60, n % 50) for n in range(100)], "n int, frame_id bigint, x int, y int")
    plan = spatial.points_in_boxes(points, crowded[1], "x", "y")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count(", 10), REPARTITION_BY_NUM") == 2


def test_pixels_are_dealt_to_tasks_by_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    columns = "segment_id bigint, frame_id bigint, size_class int, x int, y int"
    pixels = spark.createDataFrame([(1, 2, 3, n % 500, 5) for n in range(1000)], columns).coalesce(1)
    found = segments.distinct_pixels(pixels)
    assert found.count() == 500
    assert found.select(F.spark_partition_id()).distinct().count() == 10


def test_classes_are_joined_in_tasks_sized_by_rows(spark, crowded, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    cents = spark.createDataFrame([(n, 1, n % 60, n % 50) for n in range(100)], "segment_id bigint, frame_id bigint, cx int, cy int")
    plan = segments.label_centroids(cents, crowded[1])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("hashpartitioning(_rank") == plan.count(", 5), REPARTITION_BY_NUM") == 2


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_heavy_overlaps_are_found_without_all_light_ones(spark, monkeypatch, threshold):
    monkeypatch.setattr(spatial, "FEW_BOXES", 100)
    rng = random.Random(5)
    rows = [(i, 1 if i < 600 else 2, i % 3 or None, (float(x := rng.randint(-90, 90)), float(y := rng.randint(-90, 90)), x + 2.0 ** rng.randint(1, 6), y + rng.choice([4.0, 8.0, 9.5, 30.0])))
            for i in range(680)]
    boxes = spark.createDataFrame(rows, BOX)
    want = set()
    for i, f, kind, (x1, y1, x2, y2) in rows:
        for j, g, other, (u1, v1, u2, v2) in rows[i + 1:]:
            inter = max(0, min(x2, u2) - max(x1, u1)) * max(0, min(y2, v2) - max(y1, v1))
            iou = inter / ((x2 - x1) * (y2 - y1) + (u2 - u1) * (v2 - v1) - inter)
            if f == g and iou >= threshold:
                want.add((i, j, f, iou, kind is not None and kind == other))
    got = [tuple(r) for r in spatial.overlapping_box_pairs(boxes, threshold).collect()]
    assert len(got) == len(want) and set(got) == want
    if threshold >= 0.5:
        in_crowd = spatial.extents(boxes.where("frame_id = 1"))
        assert spatial.alike_pairs(in_crowd, threshold).count() < spatial.overlapping_pairs(in_crowd).count() / 2
