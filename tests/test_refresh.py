"""Refreshes that change several tables at once: stopped anywhere, they can be repeated, and readers never see half of one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from framebox.operators import scenes, splits
from framebox.plans import pipelines
from framebox.sources.tables import attach, read_table
from tests.conftest import data_dir

SRC = data_dir("sf0.01")
ROOT = "file:/data/imagery/"


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def dataset(spark, scratch_dir):
    attach(spark, scratch_dir, SRC, ["frames", "boxes", "namespaces"])
    return scratch_dir


def _refresh(spark, dataset):
    return pipelines.refresh_dataset(spark, dataset, read_table(spark, SRC, "image_listing"), read_table(spark, SRC, "annotations"), ROOT)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("steps", [1, 3])
def test_refresh_stopped_after_any_step_can_be_repeated(spark, dataset, monkeypatch, steps):
    before = {n: _rows(read_table(spark, dataset, n)) for n in ("frames", "boxes")}
    real, done = {f: getattr(pipelines, f) for f in ("stage", "publish")}, []

    def stopping(name):
        def call(*args, **kwargs):
            if len(done) == steps:
                raise Stopped
            done.append(name)
            return real[name](*args, **kwargs)
        return call

    for name in real:
        monkeypatch.setattr(pipelines, name, stopping(name))
    with pytest.raises(Stopped):
        _refresh(spark, dataset)
    assert {n: _rows(read_table(spark, dataset, n)) for n in before} == before
    monkeypatch.undo()

    new = _refresh(spark, dataset)
    frames, boxes = read_table(spark, dataset, "frames"), read_table(spark, dataset, "boxes")
    assert new.count() > 0 and boxes.count() == len(before["boxes"]) + new.count()
    assert frames.count() == frames.select("id").distinct().count() > len(before["frames"])
    assert boxes.groupBy("id").count().where("count > 1").isEmpty()
    after = _rows(boxes)
    assert _refresh(spark, dataset).isEmpty()
    assert _rows(read_table(spark, dataset, "boxes")) == after


def test_refreshed_boxes_belong_to_new_images_with_ids_beyond_all_earlier_ones(spark, dataset):
    last = read_table(spark, dataset, "frames").agg(F.max("id")).first()[0]
    new = _refresh(spark, dataset)
    rows = read_table(spark, SRC, "annotations").withColumn("image", F.concat(F.lit("train_images/"), "image_id"))
    waiting = rows.join(new.select("image").distinct(), "image", "left_semi")
    rejected = read_table(spark, dataset, "rejected_annotations")
    assert new.where(F.col("frame_id") <= last).isEmpty()
    assert new.select("image", "frame_id").distinct().count() == new.select("image").distinct().count()
    assert new.count() + rejected.join(waiting.select("image_id").distinct(), "image_id", "left_semi").count() == waiting.count()


def test_current_boxes_replace_the_table_and_keep_their_ids_on_a_second_run(spark, dataset):
    annotations = read_table(spark, SRC, "annotations")
    old = read_table(spark, dataset, "boxes")  # a reader that began before the switch
    n_old = old.count()
    pipelines.refresh_current_boxes(spark, dataset, annotations)
    first = _rows(read_table(spark, dataset, "boxes"))
    assert old.count() == n_old
    pipelines.refresh_current_boxes(spark, dataset, annotations.repartition(5, "cat_id"))
    assert _rows(read_table(spark, dataset, "boxes")) == first
    assert len(first) == read_table(spark, dataset, "boxes").select("id").distinct().count()


def test_a_load_that_breaks_a_column_rule_changes_nothing(spark, dataset):
    frames = read_table(spark, dataset, "frames")
    with pytest.raises(pipelines.ValidationError, match="frames.image not_null: 1"):
        pipelines.load(spark, dataset, {"frames": frames.limit(1).withColumn("image", F.lit(None).cast("string"))})
    assert read_table(spark, dataset, "frames").count() == frames.count()


def _groups(frames, boxes):
    """Groups of frames by plain union-find."""
    root = {f["id"]: f["id"] for f in frames}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    first = {}
    links = [((0, part), f["id"]) for f in frames for part in f["image"].split(";")]
    links += [((1, b["cat_id"]), b["frame_id"]) for b in boxes if b["cat_id"] is not None and b["frame_id"] in root]
    for key, frame in links:
        a, b = find(frame), find(first.setdefault(key, frame))
        root[max(a, b)] = min(a, b)
    return {f: find(f) for f in root}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_scene_folds_keep_groups_together_and_sizes_close(spark, folder):
    frames, boxes = (read_table(spark, data_dir(folder), n) for n in ("frames", "boxes"))
    folds = {r["frame_id"]: (r["group_id"], r["fold"]) for r in scenes.scene_folds(frames, boxes, 5, 7).collect()}
    groups = _groups(frames.collect(), boxes.select("frame_id", "cat_id").distinct().collect())
    assert {f: g for f, (g, _) in folds.items()} == groups
    assert all(folds[f][1] == folds[g][1] for f, g in groups.items())
    sizes = [sum(fold == letter for _, fold in folds.values()) for letter in "ABCDE"]
    members = list(groups.values())
    assert max(sizes) - min(sizes) <= max(map(members.count, set(members)))
    again = scenes.scene_folds(frames.repartition(3, "image"), boxes.repartition(7), 5, 7).collect()
    assert {r["frame_id"]: (r["group_id"], r["fold"]) for r in again} == folds


def test_scene_folds_register_their_namespace_once(spark, dataset):
    pipelines.assign_scene_folds(spark, dataset, 5, "scene_fold", 7)
    frames, row = read_table(spark, dataset, "frames"), read_table(spark, dataset, "namespaces").where("name = 'scene_fold'").first()
    assert (row["labels"], row["summary"], row["impl_version"]) == (list("ABCDE"), True, 2)
    assert frames.where("partitions IS NOT NULL AND partitions['scene_fold'] IS NULL").isEmpty()
    assert frames.where("partitions IS NULL").count() == read_table(spark, SRC, "frames").where("partitions IS NULL").count()
    with pytest.raises(ValueError, match="already registered"):
        pipelines.assign_scene_folds(spark, dataset, 5, "scene_fold", 7)


def test_conversion_switches_tags_and_registry_together(spark, dataset):
    several = pipelines.convert_namespace_to_enum(spark, dataset, "split")
    labels = read_table(spark, SRC, "namespaces").where("name = 'split'").first()["labels"]
    expected = {f["id"] for f in read_table(spark, SRC, "frames").collect() if sum(k in labels for k in f["partitions"] or {}) > 1}
    assert {r["frame_id"] for r in several.collect()} == expected
    assert read_table(spark, dataset, "namespaces").where("name = 'split'").first()["impl_version"] == 2
    after = _rows(read_table(spark, dataset, "frames"))
    pipelines.convert_namespace_to_enum(spark, dataset, "split")
    assert _rows(read_table(spark, dataset, "frames")) == after


def test_retired_frames_are_reported_once(spark, scratch_dir):
    larger = data_dir("sf0.1")
    attach(spark, scratch_dir, larger, ["frames"])
    listing = read_table(spark, larger, "image_listing")
    first = pipelines.retire_missing_images(spark, scratch_dir, listing, ROOT)
    assert first.count() > 0 and first.where("NOT map_contains_key(partitions, 'active')").isEmpty()
    assert pipelines.retire_missing_images(spark, scratch_dir, listing, ROOT).isEmpty()


def test_tag_lookups_read_few_files_of_the_clustered_table(spark, dataset):
    frames = read_table(spark, dataset, "frames")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = pipelines.cluster_tags(spark, dataset)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = stored.select("*", F.col("_metadata.file_name").alias("file"))
    order = [tuple(r) for r in files.selectExpr("file", "tag_key", "coalesce(tag_value, '')").collect()]
    assert [r[1:] for r in sorted(order)] == sorted(r[1:] for r in order)
    assert len({r[0] for r in order}) > 3 > len({r[0] for r in order if r[1:] == ("fold", "B")})
    found = splits.frames_with_tag(read_table(spark, dataset, "frame_tags"), "fold", "B")
    assert _rows(found) == _rows(frames.where("partitions['fold'] = 'B'").selectExpr("id AS frame_id", "image"))
    assert "EqualTo(tag_value,B)" in found._jdf.queryExecution().toString()
