"""Writing pipelines in fresh folders: guarded loads, snapshots and a bootstrap that a rerun leaves unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from framebox.plans import pipelines
from framebox.sources.tables import read_table
from tests.conftest import data_dir

SRC = data_dir("sf0.001")
ROOT = "file:/data/imagery/"


def _files(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(base, n)
            out[p] = os.path.getmtime(p)
    return out


def _copy_tables(spark, dst, names):
    for n in names:
        read_table(spark, SRC, n).write.parquet(f"{dst}/{n}.parquet")


def test_bootstrap_on_filled_tables_writes_nothing(spark, scratch_dir):
    _copy_tables(spark, scratch_dir, ["frames", "boxes", "class_labels", "namespaces"])
    before = _files(scratch_dir)
    listing, annotations = read_table(spark, SRC, "image_listing"), read_table(spark, SRC, "annotations")
    summary = pipelines.bootstrap(spark, scratch_dir, listing, annotations, ROOT).collect()
    assert summary and _files(scratch_dir) == before


def test_bootstrap_from_nothing_then_rerun(spark, scratch_dir):
    listing, annotations = read_table(spark, SRC, "image_listing"), read_table(spark, SRC, "annotations")
    labels = read_table(spark, SRC, "class_labels")
    first = sorted(map(tuple, pipelines.bootstrap(spark, scratch_dir, listing, annotations, ROOT, class_labels=labels).collect()))
    assert read_table(spark, scratch_dir, "class_labels").exceptAll(labels).isEmpty()
    assert read_table(spark, scratch_dir, "class_labels").count() == labels.count()
    frames = read_table(spark, scratch_dir, "frames")
    assert frames.count() > 0 and frames.select("id").distinct().count() == frames.count()
    assert read_table(spark, scratch_dir, "boxes").count() > 0
    assert [r["name"] for r in read_table(spark, scratch_dir, "namespaces").collect()] == ["active"]
    assert first == [("active", False, 1, "active", frames.count(), frames.count(), "100.0%")]
    after_first = _files(scratch_dir)
    second = sorted(map(tuple, pipelines.bootstrap(spark, scratch_dir, listing, annotations, ROOT, class_labels=labels).collect()))
    assert second == first and _files(scratch_dir) == after_first


def test_interrupted_box_load_starts_over_without_repeating_rejections(spark, scratch_dir):
    _copy_tables(spark, scratch_dir, ["frames"])
    pipelines.create_missing_tables(spark, scratch_dir)
    annotations = read_table(spark, SRC, "annotations")
    frames = read_table(spark, SRC, "frames")
    path = f"{scratch_dir}/rejected_annotations.parquet"
    expected = pipelines.ann.quarantine(annotations, frames, geometry_form=True)
    pipelines.set_aside(spark, expected, path, pipelines.REJECTED_ANNOTATIONS)  # a load that stopped here
    assert pipelines.import_boxes_if_empty(spark, scratch_dir, annotations) > 0
    stored = spark.read.parquet(path)
    assert stored.count() == expected.count() > 0
    assert {r[0] for r in stored.select("reason").distinct().collect()} >= {"bad_type_id", "bad_bounds"}


def test_catalog_upsert_adds_nothing_on_rerun(spark, scratch_dir):
    _copy_tables(spark, scratch_dir, ["frames"])
    listing = read_table(spark, SRC, "image_listing")
    n = pipelines.append_new_frames(spark, scratch_dir, listing, ROOT)
    assert n > 0
    assert pipelines.append_new_frames(spark, scratch_dir, listing, ROOT) == 0
    frames = read_table(spark, scratch_dir, "frames")
    assert frames.select("id").distinct().count() == frames.count()


def test_registry_snapshot_refuses_a_repeated_name(spark, scratch_dir):
    _copy_tables(spark, scratch_dir, ["namespaces"])
    pipelines.register_namespace(spark, scratch_dir, f"{scratch_dir}/registry-2", "xval5", list("ABCDE"), True, 2)
    assert spark.read.parquet(f"{scratch_dir}/registry-2").where("name = 'xval5'").count() == 1
    with pytest.raises(ValueError):
        pipelines.register_namespace(spark, scratch_dir, f"{scratch_dir}/registry-3", "fold", ["A"], True, 2)
    assert not os.path.exists(f"{scratch_dir}/registry-3")


def test_clustered_tables_keep_rows_and_sort(spark, scratch_dir):
    _copy_tables(spark, scratch_dir, ["boxes", "frames"])
    out = f"{scratch_dir}/clustered"
    pipelines.write_clustered_tables(spark, scratch_dir, out)
    a = read_table(spark, scratch_dir, "boxes")
    b = read_table(spark, out, "boxes")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = [(r[0], r[1]) for r in b.select("frame_id", "bounds.x1").collect()]
    key = [((f is not None, f if f is not None else 0), (x is not None, x if x is not None else 0.0)) for f, x in rows]
    assert key == sorted(key)


def test_array_import_is_guarded_and_quarantines(spark, scratch_dir):
    frames, annotations = read_table(spark, SRC, "frames"), read_table(spark, SRC, "annotations")
    boxes, quarantine = f"{scratch_dir}/boxes_array", f"{scratch_dir}/quarantine"
    n = pipelines.import_annotations_if_empty(spark, annotations, frames, boxes, quarantine)
    assert n and n == spark.read.parquet(boxes).count()
    assert spark.read.parquet(quarantine).count() > 0
    assert pipelines.import_annotations_if_empty(spark, annotations, frames, boxes, quarantine) is None
    assert spark.read.parquet(boxes).count() == n


def test_geojson_upload_import_numbers_new_ids_and_repeats_nothing(spark, scratch_dir):
    frames, docs = read_table(spark, SRC, "frames"), read_table(spark, SRC, "geojson_docs")
    boxes, rejected = f"{scratch_dir}/uploads", f"{scratch_dir}/rejected"
    # the same files are later delivered again under other ids
    again = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    n1 = pipelines.import_geojson_uploads(spark, docs, frames, boxes, rejected)
    docs = docs.unionByName(again)
    n2 = pipelines.import_geojson_uploads(spark, docs, frames, boxes, rejected)
    set_aside = spark.read.parquet(rejected).count()
    assert n1 and n2 and pipelines.import_geojson_uploads(spark, docs, frames, boxes, rejected) == 0
    assert spark.read.parquet(rejected).count() == set_aside
    ids = sorted(r[0] for r in spark.read.parquet(boxes).select("id").collect())
    assert ids == list(range(1, n1 + n2 + 1))


def test_validation_fails_on_broken_rules(spark):
    from framebox.schemas import NAMESPACES

    made_up = spark.createDataFrame([(1, "x" * 40, ["a"], None, None, True, 1)], NAMESPACES)
    tables = {n: read_table(spark, SRC, n) for n in ["frames", "boxes", "class_labels", "segment_pixels"]}
    tables["namespaces"] = made_up
    with pytest.raises(pipelines.ValidationError):
        pipelines.require_valid_columns(tables)


def test_snapshot_writers(spark, scratch_dir):
    _copy_tables(spark, scratch_dir, ["frames", "boxes", "namespaces", "segment_pixels", "segment_features"])
    left_out = pipelines.write_segment_table(spark, scratch_dir, f"{scratch_dir}/segments-1", "convnet_a")
    table = spark.read.parquet(f"{scratch_dir}/segments-1")
    assert table.count() > 0 and table.select("id").distinct().count() == table.count()
    assert left_out.join(table, ["segment_id", "frame_id"], "left_semi").count() == 0

    pipelines.assign_folds(spark, scratch_dir, f"{scratch_dir}/frames-2", f"{scratch_dir}/registry-2", 5, "xval5", 7)
    folded = spark.read.parquet(f"{scratch_dir}/frames-2")
    assert folded.count() == read_table(spark, scratch_dir, "frames").count()
    assert folded.where("partitions IS NOT NULL AND NOT (partitions['xval5'] IN ('A','B','C','D','E'))").count() == 0
    registry = spark.read.parquet(f"{scratch_dir}/registry-2").where("name = 'xval5'").first()
    assert registry["labels"] == list("ABCDE") and registry["impl_version"] == 2 and registry["summary"]

    pipelines.set_frame_tag(spark, scratch_dir, f"{scratch_dir}/frames-3", ("fold", "A"), ("review", "done"))
    tagged = spark.read.parquet(f"{scratch_dir}/frames-3")
    assert tagged.where("partitions['fold'] = 'A' AND partitions['review'] <> 'done'").count() == 0

    annotations = read_table(spark, SRC, "annotations")
    pipelines.write_latest_versions(annotations, f"{scratch_dir}/current")
    current = spark.read.parquet(f"{scratch_dir}/current")
    assert current.select("feature_id").distinct().count() == current.count()
    with pytest.raises(Exception):
        pipelines.write_latest_versions(annotations, f"{scratch_dir}/current")


def test_numbering_checkpoints_to_the_shared_folder(spark):
    from framebox.plans import jobs
    from framebox.session import checkpoint_root

    root = checkpoint_root(spark).replace("file:", "")
    before = {d for d, _, _ in os.walk(root)}
    jobs.build_catalog(spark, SRC).collect()
    written = {d for d, _, _ in os.walk(root)} - before
    assert any(os.path.basename(d).startswith("rdd-") for d in written)
