"""Golden results on a small hand-built catalog covering edges, ties, unknown classes and NULL tags.

All rows are made up for the test.
"""

import datetime as dt

import pytest

from framebox import schemas
from framebox.operators import lookup, segments, splits
from framebox.plans import jobs

IMAGE = "train_images/1036.tif"
NAMES = ["Truck", "Small Car"]

FRAMES = [
    (1, "train_images/1036.tif", None, 0, {"active": "1", "train": "1", "fold": "A"}),
    (2, "train_images/2355.tif", None, 1, {"active": "1", "train": "1", "hard": "1", "fold": "B"}),
    (3, "train_images/7.tif", None, 2, {"train": "1", "fold": "A"}),
    (4, "val_images/10.tif", None, 3, {"active": "0", "val": "1", "fold": "Z"}),
    (5, "val_images/11.tif;val_images/11b.tif", None, 4, None),
]
CLASSES = [(18, "Small Car", "Small Car"), (23, "Truck", "Truck"), (25, "Truck 1", "Truck w/Box"), (73, "Building", "Building")]
BOXES = [
    (1, 1, 73, (0.0, 1700.0, 400.0, 2000.0)),
    (2, 1, 23, (100.0, 1850.0, 140.0, 1890.0)),
    (3, 1, 18, (110.0, 1860.0, 130.0, 1880.0)),
    (4, 1, 18, (120.0, 1865.0, 130.0, 1875.0)),
    (5, 1, 75, (300.0, 1900.0, 310.0, 1910.0)),
    (6, 1, 23, (115.0, 1850.0, 125.0, 1890.0)),
    (7, 2, 73, (2712.0, 1145.0, 2746.0, 1177.0)),
    (8, 2, 73, (2760.0, 2288.0, 2720.0, 2233.0)),
]
T0 = dt.datetime(2026, 1, 5, 9, 0)
NAMESPACES = [
    (1, "active", ["active"], T0, None, True, None),
    (2, "split", ["train", "val"], T0, None, True, 1),
    (3, "tags", ["train", "hard"], T0, None, True, 1),
    (4, "fold", ["A", "B", "C"], T0, None, True, 2),
    (5, "unused", ["X"], T0, None, True, 2),
    (6, "future", ["val"], T0, None, True, 3),
    (7, "hidden", ["train"], T0, None, False, 1),
]


@pytest.fixture(scope="module")
def t(spark):
    boxes = spark.createDataFrame(
        [(i, f, ty, "0123456789ABCDEF", b, None) for i, f, ty, b in BOXES], schemas.BOXES
    )
    return {
        "frames": spark.createDataFrame(FRAMES, schemas.FRAMES),
        "boxes": boxes,
        "class_labels": spark.createDataFrame(CLASSES, schemas.CLASS_LABELS),
        "namespaces": spark.createDataFrame(NAMESPACES, schemas.NAMESPACES),
    }


def ids(df, col="id"):
    return [r[col] for r in df.collect()]


def test_one_box_per_key(t):
    assert sorted(ids(lookup.one_box_per_frame(t["boxes"]))) == [1, 7]
    assert sorted(ids(lookup.one_box_per_class(t["boxes"]))) == [1, 2, 3, 5]


def test_counts(t):
    assert lookup.class_count(t["boxes"]).first()[0] == 4
    assert lookup.image_box_count(t["frames"], t["boxes"], IMAGE).first()[0] == 6
    assert lookup.image_class_count(t["frames"], t["boxes"], IMAGE).first()[0] == 4
    assert lookup.image_box_count(t["frames"], t["boxes"], "train_images/none.tif").first()[0] == 0


def _bounds_ids(df):
    by_bounds = {b: i for i, _, _, b in BOXES}
    return [by_bounds[tuple(r["bounds"])] for r in df.collect()]


def test_image_queries(t):
    f, b, c = t["frames"], t["boxes"], t["class_labels"]
    assert sorted(r["label_name"] for r in lookup.image_class_examples(f, b, c, IMAGE).collect()) == ["Building", "Small Car", "Truck"]
    assert sorted(_bounds_ids(lookup.image_boxes(f, b, c, IMAGE))) == [1, 2, 3, 4, 6]
    hist = [(r["label_name"], r["n_boxes"]) for r in lookup.image_class_histogram(f, b, c, IMAGE).collect()]
    assert hist == [("Building", 1), ("Small Car", 2), ("Truck", 2)]
    assert _bounds_ids(lookup.image_boxes_by_label(f, b, c, IMAGE, NAMES)) == [3, 4, 2, 6]
    assert _bounds_ids(lookup.image_boxes_by_area(f, b, c, IMAGE, NAMES)) == [4, 3, 6, 2]
    assert _bounds_ids(lookup.boxes_at_point(f, b, c, IMAGE, NAMES, 120, 1870)) == [3, 6, 2]


def test_split_summary(t):
    rows = splits.split_summary(t["frames"], t["namespaces"]).collect()
    got = {(r["namespace"], r["label"]): (r["namespaced"], r["n_active"], r["n_total"], r["percentage"]) for r in rows}
    assert got == {
        ("active", "active"): (False, 3, 5, "60.0%"),
        ("split", "train"): (False, 2, 3, "66.7%"),
        ("split", "val"): (False, 1, 3, "33.3%"),
        ("tags", "train"): (False, 2, 2, "100.0%"),
        ("tags", "hard"): (False, 1, 2, "50.0%"),
        ("fold", "A"): (True, 1, 3, "33.3%"),
        ("fold", "B"): (True, 1, 3, "33.3%"),
        ("fold", "C"): (True, 0, 3, "0.0%"),
        ("unused", "X"): (True, 0, 0, "0%"),
        ("future", "val"): (True, 1, 1, "100.0%"),
    }


def test_centroid_labels(spark, t):
    # single-pixel segments put each centroid exactly on the given point
    points = [(1, 120, 1870), (1, 125, 1870), (1, 305, 1905), (1, 900, 900), (2, 2730, 2250), (3, 120, 1870)]
    pixels = spark.createDataFrame(
        [(frame, 0, sid, x, y) for sid, (frame, x, y) in enumerate(points, start=1)], schemas.SEGMENT_PIXELS
    )
    got = {r["segment_id"]: (r["class_label"], r["class_label_multiplicity"]) for r in segments.label_segment_centroids(pixels, t["boxes"]).collect()}
    assert got == {1: (18, 4), 2: (18, 4), 3: (75, 2), 4: (None, 0), 5: (None, 0), 6: (None, 0)}


def test_segment_moments_and_shape(spark):
    rows = [(1, 0, 1, x, y) for x in range(4) for y in range(2)]
    rows += [(1, 0, 2, 10, 10), (1, 0, 2, 11, 11), (1, 0, 2, 12, 12), (1, 0, 2, 12, 12)]
    rows += [(1, 0, 3, 5, 5)]
    pixels = spark.createDataFrame(rows, schemas.SEGMENT_PIXELS)
    m = {r["segment_id"]: (r["area"], r["centroid_abs_x"], r["centroid_abs_y"]) for r in segments.segment_moments(pixels).collect()}
    assert m == {1: (8.0, 2, 0), 2: (3.0, 11, 11), 3: (1.0, 5, 5)}
    s = {r["segment_id"]: r for r in segments.segment_shape(pixels).collect()}
    assert s[1]["cov_11"] == pytest.approx(1.25) and s[1]["cov_22"] == pytest.approx(0.25)
    assert s[1]["eccentricity"] == pytest.approx(0.894427, abs=1e-6)
    assert s[2]["eigenvalue_1"] == pytest.approx(4 / 3) and s[2]["eigenvalue_2"] == pytest.approx(0.0, abs=1e-12)
    assert s[2]["eigenvector_1_x"] == pytest.approx(0.707107, abs=1e-6)
    assert s[2]["eccentricity"] == pytest.approx(1.0)
    assert (s[3]["eigenvector_1_x"], s[3]["eigenvector_1_y"], s[3]["eccentricity"]) == (1.0, 0.0, 0.0)


def test_frames_in_split_and_folds(t):
    f, ns = t["frames"], t["namespaces"]
    assert ids(splits.frames_in_split(f, ns, "fold", "B"), "frame_id") == [2]
    assert ids(splits.frames_in_split(f, ns, "fold", "Z"), "frame_id") == []
    assert sorted(ids(splits.frames_in_split(f, ns, "split", "train"), "frame_id")) == [1, 2]
    folded = {r["id"]: r["partitions"] for r in splits.assign_folds(f, 5, "xval5", 7).collect()}
    assert folded[5] is None
    assert all(folded[i]["xval5"] in "ABCDE" and folded[i]["fold"] for i in range(1, 5))
    again = {r["id"]: r["partitions"] for r in splits.assign_folds(f.repartition(3), 5, "xval5", 7).collect()}
    assert again == folded


def test_register_namespace_refuses_repeats(t):
    new = splits.register_namespace(t["namespaces"], "xval5", list("ABCDE"), True, 2)
    row = new.where("name = 'xval5'").first()
    assert row["id"] == 8 and row["labels"] == list("ABCDE") and row["impl_version"] == 2
    with pytest.raises(ValueError):
        splits.register_namespace(t["namespaces"], "fold", ["A"], True, 2)


def test_jobs_module_default_parameters():
    assert jobs.IMAGE == "train_images/100000.tif" and jobs.POINT == (630, 1267)
