"""Writing pipelines: table creation, guarded loads, refreshes, snapshots and the bootstrap entry point.

Loads write new folders, check the declared column rules on them and publish
all tables they change in one step (see ``framebox.sources.tables``). A load
that stops earlier changes nothing and simply runs again. Changed copies meant
for other places are written as snapshots, never over existing data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framebox import schemas
from framebox.functions import tags as T
from framebox.operators import catalog, quality, scenes, segments, splits
from framebox.operators.numbering import dense_number, number_in_order
from framebox.session import stored
from framebox.sources import annotations as ann
from framebox.sources import collection_files, geojson
from framebox.sources.tables import (
    append, conform, create_table_if_absent, is_empty, publish, read_staged, read_table, stage, table_path,
)

CATALOG_TABLES = ("frames", "boxes", "class_labels", "namespaces")
REJECTED_ANNOTATIONS = schemas.REJECTED_ANNOTATIONS


def load(spark: SparkSession, tables_root: str, tables: dict[str, DataFrame], replace: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Add rows to several tables in one step, or make them the whole table for names in ``replace``.

    Broken column rules raise :class:`ValidationError` before anything is
    published. Returns the rows as stored, with any further columns they had.
    """
    folders = {name: stage(tables_root, name, df) for name, df in tables.items()}
    rows = {name: read_staged(spark, tables_root, folder) for name, folder in folders.items()}
    if any(rule[0] in rows for rule in quality.COLUMN_RULES):
        require_valid_columns(rows)
    publish(spark, tables_root, folders, replace)
    return rows


def create_missing_tables(spark: SparkSession, tables_root: str, names: Sequence[str] = CATALOG_TABLES) -> list[str]:
    """Create each absent table empty with its schema; returns the names created."""
    return [n for n in names if create_table_if_absent(spark, table_path(tables_root, n), schemas.TABLES[n])]


def load_catalog_if_empty(spark: SparkSession, tables_root: str, listing: DataFrame, dataset_root: str, now: dt.datetime | None = None) -> bool:
    """First catalog load: frames from the listing and the ``active`` namespace, only when ``frames`` is empty."""
    if not read_table(spark, tables_root, "frames").isEmpty():
        return False
    tables = {"frames": catalog.build_catalog(listing, dataset_root)}
    registry = read_table(spark, tables_root, "namespaces")
    if registry.where(F.col("name") == "active").isEmpty():
        new = splits.register_namespace(registry, "active", ["active"], True, None, created_on=now)
        tables["namespaces"] = new.where(F.col("name") == "active")
    load(spark, tables_root, tables)
    return True


def load_class_labels_if_empty(spark: SparkSession, tables_root: str, class_labels: DataFrame) -> bool:
    """Fill the class list from ``class_labels`` (``id, label_name, label_name_long``), only when it is empty."""
    if not read_table(spark, tables_root, "class_labels").isEmpty():
        return False
    load(spark, tables_root, {"class_labels": class_labels})
    return True


def set_aside(spark: SparkSession, rejected: DataFrame, path: str, ddl: str) -> None:
    """Append rejected rows that the table at ``path`` does not hold yet.

    A load that stopped after this step can run again without repeating them.
    """
    create_table_if_absent(spark, path, ddl)
    append(conform(rejected, ddl).exceptAll(spark.read.schema(ddl).parquet(path)), path, ddl)


def import_boxes_if_empty(spark: SparkSession, tables_root: str, annotations: DataFrame, prefix: str = ann.DEFAULT_PREFIX) -> int | None:
    """Import annotations into ``boxes`` only when it is empty; returns the box count afterwards, None if skipped.

    The stored box table keeps bounds as a numeric struct and the footprint as
    a polygon, so the geometry form of the import is written. Rows it cannot
    use go to the table ``rejected_annotations`` with the reason. Boxes are
    written last, so a load that stopped earlier starts over.
    """
    if not read_table(spark, tables_root, "boxes").isEmpty():
        return None
    frames = read_table(spark, tables_root, "frames")
    rejected = ann.quarantine(annotations, frames, prefix, geometry_form=True)
    set_aside(spark, rejected, table_path(tables_root, "rejected_annotations"), REJECTED_ANNOTATIONS)
    load(spark, tables_root, {"boxes": ann.import_box_geometries(annotations, frames, prefix)})
    return read_table(spark, tables_root, "boxes").count()


def bootstrap(spark: SparkSession, tables_root: str, listing: DataFrame, annotations: DataFrame, dataset_root: str, prefix: str = ann.DEFAULT_PREFIX, class_labels: DataFrame | None = None) -> DataFrame:
    """Create missing tables, fill catalog, class list and boxes where they are empty, then report the split summary.

    Without ``class_labels`` the class list stays as it is. A second run finds
    the tables filled and writes nothing.
    """
    create_missing_tables(spark, tables_root)
    load_catalog_if_empty(spark, tables_root, listing, dataset_root)
    if class_labels is not None:
        load_class_labels_if_empty(spark, tables_root, class_labels)
    import_boxes_if_empty(spark, tables_root, annotations, prefix)
    return splits.split_summary(read_table(spark, tables_root, "frames"), read_table(spark, tables_root, "namespaces"))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a table as a new snapshot folder; an existing folder is an error, never overwritten."""
    df.write.mode("errorifexists").parquet(path)


def append_new_frames(spark: SparkSession, tables_root: str, listing: DataFrame, dataset_root: str) -> int:
    """Upsert the catalog with uncovered listed files; returns the number of frames appended."""
    new = catalog.catalog_new_images(read_table(spark, tables_root, "frames"), listing, dataset_root)
    staged = new.cache()
    n = staged.count()
    if n:
        load(spark, tables_root, {"frames": staged})
    staged.unpersist()
    return n


def _next_box_id(spark: SparkSession, tables_root: str) -> int:
    return read_table(spark, tables_root, "boxes").agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]


def refresh_dataset(spark: SparkSession, tables_root: str, listing: DataFrame, annotations: DataFrame, dataset_root: str, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Catalog newly listed images and import the annotations that were waiting for them.

    New frames, their boxes and the rejected rows appear together, so a run that
    stopped anywhere can be repeated, and a repeated run finds nothing to do.
    Only rows of new images are parsed. Returns the new boxes with their ``image``.
    """
    frames = stage(tables_root, "frames", catalog.catalog_new_images(read_table(spark, tables_root, "frames"), listing, dataset_root))
    new = read_staged(spark, tables_root, frames)
    image = F.concat(F.lit(prefix), F.col("image_id"))
    images = ann.broadcast_if_bounded(new.select("image"), ann.MAX_BROADCAST_FRAMES)
    waiting = annotations.withColumn("image", image).join(images, "image", "left_semi")
    rows = stored(ann.validated(waiting, geometry_form=True), "checked")
    boxes = catalog_numbering(ann.footprint_boxes(rows, new, prefix, "image"), _next_box_id(spark, tables_root))
    folders = {"boxes": stage(tables_root, "boxes", boxes), "rejected_annotations": stage(tables_root, "rejected_annotations", ann.invalid_rows(rows))}
    added = read_staged(spark, tables_root, folders["boxes"])
    require_valid_columns({"frames": new, "boxes": added})
    publish(spark, tables_root, folders | {"frames": frames})
    return added


def refresh_current_boxes(spark: SparkSession, tables_root: str, annotations: DataFrame, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Replace the box table by the current version of every delivered feature.

    The table and the rejected rows switch in one step. Ids follow the order of
    the rows' values, so a second run over the same deliveries gives every box
    the same id. Returns the boxes with their ``feature_id``.
    """
    rows = stored(ann.validated(ann.current_versions(annotations), geometry_form=True), "checked")
    boxes = ann.footprint_boxes(rows, read_table(spark, tables_root, "frames"), prefix, "feature_id")
    tables = {"boxes": number_in_order(boxes, boxes.columns, "id", 1), "rejected_annotations": ann.invalid_rows(rows)}
    return load(spark, tables_root, tables, replace=list(tables))["boxes"]


def import_collection_file(spark: SparkSession, tables_root: str, path: str, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Add the features of FeatureCollection files of any size to the box table, and set rejected ones aside.

    Returns the new boxes with their ``feature_id``. A file that is cut off
    raises ``ValueError`` and changes nothing.
    """
    rows = stored(ann.validated(collection_files.read_features(spark, path), geometry_form=True), "checked")
    boxes = ann.footprint_boxes(rows, read_table(spark, tables_root, "frames"), prefix, "feature_id")
    boxes = catalog_numbering(boxes, _next_box_id(spark, tables_root))
    return load(spark, tables_root, {"boxes": boxes, "rejected_annotations": ann.invalid_rows(rows)})["boxes"]


def export_annotations(spark: SparkSession, tables_root: str, folder: str) -> DataFrame:
    """Write the boxes of catalogued frames as FeatureCollection files; returns the boxes left out for lack of a frame."""
    frames, boxes = read_table(spark, tables_root, "frames"), read_table(spark, tables_root, "boxes")
    rows = collection_files.exported_boxes(boxes, frames)
    collection_files.write_collections(rows.withColumnRenamed("box_id", "feature_id").drop("frame_id"), folder)
    return boxes.join(frames.select(F.col("id").alias("frame_id")), "frame_id", "left_anti").select(boxes.columns)


def assign_scene_folds(spark: SparkSession, tables_root: str, k: int, name: str, seed: int) -> DataFrame:
    """Tag every frame with a fold that keeps images of one scene together, and register the namespace ``name``.

    Both tables switch in one step; a name already registered raises
    ``ValueError`` first. Returns ``frame_id, group_id, fold``.
    """
    registry = splits.register_namespace(read_table(spark, tables_root, "namespaces"), name, splits.fold_labels(k), True, 2)
    frames = read_table(spark, tables_root, "frames")
    folds = scenes.scene_folds(frames, read_table(spark, tables_root, "boxes"), k, seed)
    tagged = frames.join(folds.withColumnRenamed("frame_id", "id"), "id")
    tagged = tagged.withColumn("partitions", T.set_tag(F.col("partitions"), name, F.col("fold")))
    tables = {"frames": tagged, "namespaces": registry}
    return load(spark, tables_root, tables, replace=list(tables))["frames"].select(F.col("id").alias("frame_id"), "group_id", "fold")


def convert_namespace_to_enum(spark: SparkSession, tables_root: str, namespace: str) -> DataFrame:
    """Switch a namespace from the tag to the enum encoding, in frame tags and registry at once.

    Returns the frames that carry several of its labels and so are left without
    one. Nothing changes if the namespace is unknown or an enum already.
    """
    frames, registry = read_table(spark, tables_root, "frames"), read_table(spark, tables_root, "namespaces")
    version = F.when(F.col("name") == namespace, 2).otherwise(F.col("impl_version"))
    several = splits.frames_with_several_labels(frames, registry, namespace)
    tables = {"frames": splits.convert_to_enum(frames, registry, namespace), "namespaces": registry.withColumn("impl_version", version)}
    load(spark, tables_root, tables, replace=list(tables))
    return several


def retire_missing_images(spark: SparkSession, tables_root: str, listing: DataFrame, dataset_root: str) -> DataFrame:
    """Take frames out of use if one of their image files is not listed; returns the frames retired by this run."""
    frames = read_table(spark, tables_root, "frames")
    kept = load(spark, tables_root, {"frames": catalog.retire_missing(frames, listing, dataset_root)}, replace=["frames"])["frames"]
    inactive = kept.where(~T.is_active(F.col("partitions"))).select("id")
    return frames.where(T.is_active(F.col("partitions"))).join(inactive, "id", "left_semi")


def cluster_tags(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the table ``frame_tags`` anew: all tags, sorted so that a lookup by key or value reads few files."""
    tags = splits.tag_table(read_table(spark, tables_root, "frames"))
    ordered = quality.clustered_layout(tags, ["tag_key", "tag_value", "frame_id"])
    return load(spark, tables_root, {"frame_tags": ordered}, replace=["frame_tags"])["frame_tags"]


def register_namespace(spark: SparkSession, tables_root: str, snapshot_path: str, name: str, labels: Sequence[str], summary: bool, impl_version: int | None, reference: str | None = None) -> None:
    """Write the registry with one more namespace as a new snapshot; a repeated name fails before writing."""
    current = read_table(spark, tables_root, "namespaces")
    write_snapshot(splits.register_namespace(current, name, labels, summary, impl_version, reference), snapshot_path)


def assign_folds(spark: SparkSession, tables_root: str, frames_snapshot: str, registry_snapshot: str, k: int, name: str, seed: int) -> None:
    """Write frames with a new fold namespace as a snapshot, and the registry with that namespace."""
    registry = read_table(spark, tables_root, "namespaces")
    new_registry = splits.register_namespace(registry, name, splits.fold_labels(k), True, 2)
    write_snapshot(splits.assign_folds(read_table(spark, tables_root, "frames"), k, name, seed), frames_snapshot)
    write_snapshot(new_registry, registry_snapshot)


def check_before_load(tables: dict[str, DataFrame]) -> DataFrame:
    """Column-rule violations with a positive count; a load stops when this is not empty."""
    return quality.validate_columns(tables).where(F.col("n_violations") > 0)


def write_segment_table(spark: SparkSession, tables_root: str, out_path: str, model: str) -> DataFrame:
    """Write the segment training table; returns the segments left out because their frame is not catalogued."""
    pixels = read_table(spark, tables_root, "segment_pixels")
    frames = read_table(spark, tables_root, "frames")
    table = segments.build_segment_table(
        pixels, read_table(spark, tables_root, "boxes"), read_table(spark, tables_root, "segment_features"), frames, model
    )
    write_snapshot(table, out_path)
    return segments.segments_outside_catalog(pixels, frames)


def write_clustered_tables(spark: SparkSession, tables_root: str, out_root: str) -> None:
    """Write boxes clustered by ``frame_id, bounds.x1`` and frames clustered by ``image`` for fast lookups."""
    quality.write_clustered(read_table(spark, tables_root, "boxes"), ["frame_id", F.col("bounds.x1")], table_path(out_root, "boxes"))
    quality.write_clustered(read_table(spark, tables_root, "frames"), ["image"], table_path(out_root, "frames"))


def import_annotations_if_empty(
    spark: SparkSession, annotations: DataFrame, frames: DataFrame, boxes_path: str, quarantine_path: str, prefix: str = ann.DEFAULT_PREFIX
) -> int | None:
    """Array-form import: append boxes when the target box table is empty, set rejected rows aside.

    Returns the box table's row count afterwards, or None when the table
    already had rows and nothing was written.
    """
    create_table_if_absent(spark, boxes_path, schemas.BOXES_ARRAY_FORM)
    if not is_empty(spark, boxes_path, schemas.BOXES_ARRAY_FORM):
        return None
    set_aside(spark, ann.quarantine(annotations, frames, prefix), quarantine_path, REJECTED_ANNOTATIONS)
    append(ann.import_boxes(annotations, frames, prefix), boxes_path, schemas.BOXES_ARRAY_FORM)
    return spark.read.schema(schemas.BOXES_ARRAY_FORM).parquet(boxes_path).count()


def import_geojson_uploads(spark: SparkSession, docs: DataFrame, frames: DataFrame, boxes_path: str, rejected_path: str, prefix: str = ann.DEFAULT_PREFIX) -> int:
    """Append features of uploaded collections to a box table with new ids; set unreadable files and rejected features aside.

    New ids continue after the largest id already in the table. A feature
    already imported for a frame is not imported again. Returns the number of
    rows imported.
    """
    ddl = "id bigint, doc_id bigint, feature_pos int, frame_id bigint, type_id int, cat_id string, bounds array<int>, footprint_wkt string"
    create_table_if_absent(spark, boxes_path, ddl)
    unreadable = geojson.unreadable_docs(docs).select("doc_id", F.lit(None).cast("int").alias("feature_pos"), F.lit(None).cast("string").alias("image_id"), F.lit("unreadable").alias("reason"))
    set_aside(spark, unreadable.unionByName(geojson.rejected_features(docs)), rejected_path, "doc_id bigint, feature_pos int, image_id string, reason string")
    existing = spark.read.schema(ddl).parquet(boxes_path)
    start = existing.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    rows = geojson.import_geojson_docs(docs, frames, prefix).join(existing, ["doc_id", "feature_pos", "frame_id"], "left_anti")
    numbered = catalog_numbering(rows, start)
    staged = numbered.cache()
    n = staged.count()
    append(staged, boxes_path, ddl)
    staged.unpersist()
    return n


def catalog_numbering(df: DataFrame, start) -> DataFrame:
    """Gap-free ``id`` from ``start`` over rows of ``df`` (one bucket)."""
    return dense_number(df.withColumn("_bucket", F.lit(0)), "_bucket", "id", start).drop("_bucket")


def write_quarantine(annotations: DataFrame, frames: DataFrame, path: str, prefix: str = ann.DEFAULT_PREFIX) -> None:
    write_snapshot(ann.quarantine(annotations, frames, prefix), path)


def write_latest_versions(annotations: DataFrame, path: str) -> None:
    """Write the current-version table: one latest row per feature id, replacing older versions."""
    write_snapshot(ann.latest_feature_versions(annotations), path)


def set_frame_tag(spark: SparkSession, tables_root: str, snapshot_path: str, select: tuple[str, str], assign: tuple[str, str]) -> None:
    """Write frames with one tag set on the selected frames as a new snapshot."""
    frames = read_table(spark, tables_root, "frames")
    write_snapshot(splits.set_frame_tag(frames, select[0], select[1], assign[0], assign[1]), snapshot_path)


class ValidationError(RuntimeError):
    """Raised when stored tables break their declared column rules."""


def require_valid_columns(tables: dict[str, DataFrame]) -> None:
    """Fail a load when any column rule is broken, naming the rules and counts."""
    bad = check_before_load(tables).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['n_violations']}" for r in bad)
        raise ValidationError(f"column rules broken: {detail}")
