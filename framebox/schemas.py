"""Spark schemas of the stored tables, written as DDL strings."""

from __future__ import annotations

BOUNDS = "struct<x1:double,y1:double,x2:double,y2:double>"
FOOTPRINT = "struct<type:string,coordinates:array<array<array<double>>>>"

FRAMES = "id bigint, image string, class_label bigint, ptr bigint, partitions map<string,string>"
BOXES = f"id bigint, frame_id bigint, type_id int, cat_id string, bounds {BOUNDS}, footprint {FOOTPRINT}"
CLASS_LABELS = "id int, label_name string, label_name_long string"
NAMESPACES = (
    "id bigint, name string, labels array<string>, created_on timestamp_ntz, "
    "reference string, summary boolean, impl_version int"
)
IMAGE_LISTING = "path string, modification_time timestamp_ntz, length bigint"
ANNOTATIONS = (
    "feature_id bigint, image_id string, type_id string, cat_id string, bounds_imcoords string, "
    "geometry string, edited_by string, ingest_time string, index_right bigint, point_geom string, "
    "grid_file string, source_file string"
)
GEOJSON_DOCS = "doc_id bigint, file_name string, body string"
SEGMENT_PIXELS = "frame_id bigint, size_class int, segment_id bigint, x int, y int"
SEGMENT_FEATURES = "frame_id bigint, size_class int, segment_id bigint, dcnn_name string, feature array<float>"
SEGMENT_INFERENCE = (
    "id bigint, frame_id bigint, size_class int, area float, centroid_abs_x int, centroid_abs_y int, "
    "dcnn_name string, dcnn_feature array<float>"
)
FRAME_TAGS = "tag_key string, tag_value string, frame_id bigint, image string"
REJECTED_ANNOTATIONS = ANNOTATIONS + ", reason string"

# Boxes in array form, as the annotation import writes them.
BOXES_ARRAY_FORM = "id bigint, frame_id bigint, type_id int, cat_id string, bounds array<int>, footprint_wkt string"

SEGMENT_TABLE = (
    "id bigint, segment_id bigint, frame_id bigint, size_class int, area float, centroid_abs_x int, "
    "centroid_abs_y int, dcnn_name string, dcnn_feature array<float>, class_label int, "
    "class_label_multiplicity int"
)

TABLES = {
    "frames": FRAMES,
    "boxes": BOXES,
    "class_labels": CLASS_LABELS,
    "namespaces": NAMESPACES,
    "image_listing": IMAGE_LISTING,
    "annotations": ANNOTATIONS,
    "geojson_docs": GEOJSON_DOCS,
    "segment_pixels": SEGMENT_PIXELS,
    "segment_features": SEGMENT_FEATURES,
    "segment_inference": SEGMENT_INFERENCE,
    "frame_tags": FRAME_TAGS,
    "rejected_annotations": REJECTED_ANNOTATIONS,
}

ANNOTATION_COLUMNS = [c.split()[0] for c in ANNOTATIONS.split(", ")]
