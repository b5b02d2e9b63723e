"""Query jobs: each takes ``(spark, root)``, reads the stored tables under ``root`` and returns a DataFrame.

Parameters default to the values below; every job also accepts them as
keyword arguments. Jobs never change the tables under ``root``. Those that
refresh or rewrite tables run the pipeline of that name from
``framebox.plans.pipelines`` on a dataset of their own, below the checkpoint
folder, which starts from the tables under ``root`` without copying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framebox.operators import box_stats, catalog, lookup, quality, segments, spatial, splits, stored_segments
from framebox.session import materialize, task_count, work_dir
from framebox.sources import annotations as ann
from framebox.sources import collection_files, geojson
from framebox.sources.tables import attach, read_class_labels_csv, read_table, table_path

# Query parameters: the image and class names the lookups use by default, the
# point and window inside that image, and the dataset root of the file listing.
IMAGE = "train_images/100000.tif"
NAMES = ("Lorry", "Compact Car")
POINT = (630, 1267)
WINDOW = (500, 800, 1100, 1400)  # x from, x to, y from, y to
DATASET_ROOT = "file:/data/imagery/"
MODEL = "convnet_a"
FOLD_NAMESPACE = "fold"
STORED_MODEL = "convnet_c"  # the feature model of the stored segments


def _t(spark: SparkSession, root: str, *names: str):
    tables = [read_table(spark, root, n) for n in names]
    return tables[0] if len(tables) == 1 else tables


# ---- lookups over frames, boxes and classes


def one_box_per_frame(spark, root) -> DataFrame:
    """One whole box row per frame id (NULL included), the lowest box id."""
    return lookup.one_box_per_frame(_t(spark, root, "boxes"))


def one_box_per_class(spark, root) -> DataFrame:
    """One whole box row per class id (unknown and NULL included), the lowest box id."""
    return lookup.one_box_per_class(_t(spark, root, "boxes"))


def class_count(spark, root) -> DataFrame:
    """Distinct class ids used by all boxes, unknown ids included."""
    return lookup.class_count(_t(spark, root, "boxes"))


def image_box_count(spark, root, image: str = IMAGE) -> DataFrame:
    """Boxes of one image path, every class included."""
    return lookup.image_box_count(*_t(spark, root, "frames", "boxes"), image)


def image_class_count(spark, root, image: str = IMAGE) -> DataFrame:
    """Distinct class ids among the boxes of one image path."""
    return lookup.image_class_count(*_t(spark, root, "frames", "boxes"), image)


def image_class_examples(spark, root, image: str = IMAGE) -> DataFrame:
    """One box per known class present in one image."""
    return lookup.image_class_examples(*_t(spark, root, "frames", "boxes", "class_labels"), image)


def image_boxes(spark, root, image: str = IMAGE) -> DataFrame:
    """Every known-class box of one image with its class name and corners."""
    return lookup.image_boxes(*_t(spark, root, "frames", "boxes", "class_labels"), image)


def image_class_histogram(spark, root, image: str = IMAGE) -> DataFrame:
    """Known-class boxes of one image per class name, rarest first."""
    return lookup.image_class_histogram(*_t(spark, root, "frames", "boxes", "class_labels"), image)


def image_boxes_by_label(spark, root, image: str = IMAGE, names=NAMES) -> DataFrame:
    """Boxes of the named classes in one image, ordered by class name."""
    return lookup.image_boxes_by_label(*_t(spark, root, "frames", "boxes", "class_labels"), image, names)


def image_boxes_by_area(spark, root, image: str = IMAGE, names=NAMES) -> DataFrame:
    """Boxes of the named classes in one image, smallest first."""
    return lookup.image_boxes_by_area(*_t(spark, root, "frames", "boxes", "class_labels"), image, names)


def boxes_at_point(spark, root, image: str = IMAGE, names=NAMES, point=POINT) -> DataFrame:
    """Boxes of the named classes in one image that strictly contain a point, smallest first."""
    return lookup.boxes_at_point(*_t(spark, root, "frames", "boxes", "class_labels"), image, names, *point)


def boxes_in_window(spark, root, image: str = IMAGE, window=WINDOW) -> DataFrame:
    """Boxes of one image whose normalised extent overlaps a pixel window."""
    return lookup.boxes_in_window(*_t(spark, root, "frames", "boxes", "class_labels"), image, *window)


# ---- box statistics and measures


def class_histogram(spark, root) -> DataFrame:
    """Boxes per class id over the whole table, with the class name where known."""
    return box_stats.class_histogram(*_t(spark, root, "boxes", "class_labels"))


def boxes_per_frame(spark, root) -> DataFrame:
    """Box count of every catalogued frame, zero included."""
    return box_stats.boxes_per_frame(*_t(spark, root, "frames", "boxes"))


def frames_without_boxes(spark, root) -> DataFrame:
    """Catalogued frames that have no box."""
    return box_stats.frames_without_boxes(*_t(spark, root, "frames", "boxes"))


def box_size_stats_by_class(spark, root) -> DataFrame:
    """Count and area, width and height statistics per class, from absolute sides."""
    return box_stats.box_size_stats_by_class(*_t(spark, root, "boxes", "class_labels"))


def unknown_class_boxes(spark, root) -> DataFrame:
    """Class ids used by boxes but missing from the class list, with box and frame counts."""
    return box_stats.unknown_class_boxes(*_t(spark, root, "boxes", "class_labels"))


def class_cooccurrence(spark, root) -> DataFrame:
    """Frames holding boxes of both classes, per class pair."""
    return box_stats.class_cooccurrence(_t(spark, root, "boxes"))


def most_crowded_frames(spark, root, k: int = 10) -> DataFrame:
    """The k catalogued frames with the most boxes, ranked."""
    return box_stats.most_crowded_frames(*_t(spark, root, "frames", "boxes"), k)


def box_center_density(spark, root, cell: int = 256) -> DataFrame:
    """Box centres per frame and square grid cell."""
    return box_stats.box_center_density(_t(spark, root, "boxes"), cell)


def box_measures(spark, root) -> DataFrame:
    """Signed width, height and area of every box."""
    return box_stats.box_measures(_t(spark, root, "boxes"))


def bounds_as_polygons(spark, root) -> DataFrame:
    """Each box's corners as a closed five-point ring."""
    return box_stats.bounds_as_polygons(_t(spark, root, "boxes"))


def footprints_as_wkt(spark, root) -> DataFrame:
    """Each box's lon/lat footprint as well-known text."""
    return box_stats.footprints_as_wkt(_t(spark, root, "boxes"))


def reversed_corner_boxes(spark, root) -> DataFrame:
    """Boxes written with reversed corners, with normalised corners."""
    return box_stats.reversed_corner_boxes(_t(spark, root, "boxes"))


def frame_geo_extent(spark, root) -> DataFrame:
    """Lon/lat extent of each frame's box footprints."""
    return box_stats.frame_geo_extent(_t(spark, root, "boxes"))


def frame_class_sets(spark, root) -> DataFrame:
    """Each frame's sorted distinct known classes."""
    return box_stats.frame_class_sets(*_t(spark, root, "frames", "boxes", "class_labels"))


def class_balance_by_split(spark, root, namespace: str = FOLD_NAMESPACE) -> DataFrame:
    """Boxes per class within each label of an enum namespace, with the class's share."""
    return box_stats.class_balance_by_split(*_t(spark, root, "frames", "boxes", "namespaces"), namespace)


# ---- spatial pairs


def overlapping_box_pairs(spark, root, threshold: float = 0.5) -> DataFrame:
    """Pairs of boxes in one frame whose intersection over union reaches the threshold."""
    return spatial.overlapping_box_pairs(_t(spark, root, "boxes"), threshold)


def nested_box_pairs(spark, root) -> DataFrame:
    """Boxes lying strictly inside another box of the same frame."""
    return spatial.nested_box_pairs(_t(spark, root, "boxes"))


def overlap_groups(spark, root) -> DataFrame:
    """Connected clusters of overlapping boxes per frame, with the smallest id and size of each."""
    from framebox.operators import components

    return components.overlap_groups(_t(spark, root, "boxes"))


def overlap_groups_by_class(spark, root) -> DataFrame:
    """Clusters of transitively overlapping boxes of one class, to merge duplicate annotations of the same object."""
    from framebox.operators import components

    return components.overlap_groups(_t(spark, root, "boxes"), same_class=True)


# ---- splits and tags


def active_summary(spark, root) -> DataFrame:
    """Active frames as a share of all catalogued frames."""
    return splits.active_summary(_t(spark, root, "frames"))


def tag_summary(spark, root) -> DataFrame:
    """Each tag namespace's labels: active frames against active frames carrying any of its labels."""
    return splits.tag_summary(*_t(spark, root, "frames", "namespaces"))


def enum_summary(spark, root) -> DataFrame:
    """Each enum namespace's labels: active frames against active frames carrying the namespace key."""
    return splits.enum_summary(*_t(spark, root, "frames", "namespaces"))


def enum_totals(spark, root) -> DataFrame:
    """Frames per label of every enum namespace, active or not."""
    return splits.enum_totals(*_t(spark, root, "frames", "namespaces"))


def split_summary(spark, root) -> DataFrame:
    """How active frames divide among the labels of every flagged namespace, with a formatted share."""
    return splits.split_summary(*_t(spark, root, "frames", "namespaces"))


def frames_in_split(spark, root, namespace: str = FOLD_NAMESPACE, label: str = "B") -> DataFrame:
    """Active frames of one split of one namespace, as a training or evaluation set."""
    return splits.frames_in_split(*_t(spark, root, "frames", "namespaces"), namespace, label)


def tag_key_profile(spark, root) -> DataFrame:
    """Every tag key with its frame, active-frame and distinct-value counts."""
    return splits.tag_key_profile(_t(spark, root, "frames"))


def unregistered_tag_values(spark, root) -> DataFrame:
    """Values under an enum namespace's key that are not registered labels."""
    return splits.unregistered_tag_values(*_t(spark, root, "frames", "namespaces"))


def namespace_observed_labels(spark, root) -> DataFrame:
    """Registered labels merged with the values found in frame tags."""
    return splits.namespace_observed_labels(*_t(spark, root, "frames", "namespaces"))


def set_frame_tag(spark, root, select=("fold", "A"), assign=("review", "done")) -> DataFrame:
    """Frames with one tag set on those selected by another tag."""
    return splits.set_frame_tag(_t(spark, root, "frames"), select[0], select[1], assign[0], assign[1])


def assign_folds(spark, root, k: int = 5, name: str = "xval5", seed: int = 7) -> DataFrame:
    """Frames with a seeded, independent cross-validation fold letter under a new namespace."""
    return splits.assign_folds(_t(spark, root, "frames"), k, name, seed)


def register_namespace(spark, root, name: str = "xval5", labels=("A", "B", "C", "D", "E"), summary=True, impl_version=2) -> DataFrame:
    """The registry with one new namespace; a repeated name is refused."""
    return splits.register_namespace(_t(spark, root, "namespaces"), name, labels, summary, impl_version)


def expand_associated_images(spark, root) -> DataFrame:
    """One row per ';'-separated image of each frame."""
    return catalog.expand_associated_images(_t(spark, root, "frames"))


def duplicate_image_paths(spark, root) -> DataFrame:
    """Image paths catalogued by more than one frame."""
    return catalog.duplicate_image_paths(_t(spark, root, "frames"))


# ---- catalog


def list_image_files(spark, root, dataset_root: str = DATASET_ROOT) -> DataFrame:
    """Qualifying image files of the listing with relative path, size and time."""
    return catalog.list_image_files(_t(spark, root, "image_listing"), dataset_root)


def build_catalog(spark, root, dataset_root: str = DATASET_ROOT) -> DataFrame:
    """First catalog load: one active frame per qualifying file, numbered densely."""
    return catalog.build_catalog(_t(spark, root, "image_listing"), dataset_root)


def catalog_new_images(spark, root, dataset_root: str = DATASET_ROOT) -> DataFrame:
    """Frames for qualifying files no frame covers, continuing ids and pointers."""
    return catalog.catalog_new_images(*_t(spark, root, "frames", "image_listing"), dataset_root)


def catalog_listing_diff(spark, root, dataset_root: str = DATASET_ROOT) -> DataFrame:
    """Qualifying files not catalogued and catalogued images not listed."""
    return catalog.catalog_listing_diff(*_t(spark, root, "frames", "image_listing"), dataset_root)


# ---- annotation import


def import_boxes(spark, root, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Raw annotation rows imported as boxes in array form (integer bounds, WKT)."""
    return ann.import_boxes(*_t(spark, root, "annotations", "frames"), prefix)


def import_box_geometries(spark, root, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Raw annotation rows imported as boxes in geometry form (double bounds, polygon)."""
    return ann.import_box_geometries(*_t(spark, root, "annotations", "frames"), prefix)


def quarantine_bad_annotations(spark, root, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Raw annotation rows the import cannot use, with the first reason."""
    return ann.quarantine(*_t(spark, root, "annotations", "frames"), prefix)


def import_geojson_docs(spark, root, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Features of uploaded FeatureCollections imported as boxes of catalogued frames."""
    return geojson.import_geojson_docs(*_t(spark, root, "geojson_docs", "frames"), prefix)


def preview_geojson_docs(spark, root) -> DataFrame:
    """Features of uploaded FeatureCollections flattened with their properties as text."""
    return geojson.preview_geojson_docs(_t(spark, root, "geojson_docs"))


def duplicate_annotations(spark, root) -> DataFrame:
    """Raw annotation rows delivered more than once, with their copy count."""
    return ann.duplicate_annotations(_t(spark, root, "annotations"))


def latest_feature_versions(spark, root) -> DataFrame:
    """The latest delivered version of each annotation feature."""
    return ann.latest_feature_versions(_t(spark, root, "annotations"))


def annotator_daily_activity(spark, root) -> DataFrame:
    """Rows, distinct features and distinct images per annotator and day."""
    return ann.annotator_daily_activity(_t(spark, root, "annotations"))


# ---- segments


def segment_moments(spark, root) -> DataFrame:
    """Pixel area and integer centroid of every segment."""
    return segments.segment_moments(_t(spark, root, "segment_pixels"))


def segment_shape(spark, root) -> DataFrame:
    """Pixel covariance, eigenpairs and eccentricity of every segment."""
    return segments.segment_shape(_t(spark, root, "segment_pixels"))


def centroid_box_matches(spark, root) -> DataFrame:
    """Every segment paired with each box of its frame strictly containing its centroid."""
    return segments.centroid_box_matches(*_t(spark, root, "segment_pixels", "boxes"))


def label_segment_centroids(spark, root) -> DataFrame:
    """Each segment labelled with the class of the smallest box around its centroid."""
    return segments.label_segment_centroids(*_t(spark, root, "segment_pixels", "boxes"))


def segment_label_distribution(spark, root) -> DataFrame:
    """Segments per centroid class label, with multiplicity statistics."""
    return segments.segment_label_distribution(*_t(spark, root, "segment_pixels", "boxes"))


def attach_segment_features(spark, root, model: str = MODEL) -> DataFrame:
    """Each segment with the feature vector of one model."""
    return segments.attach_segment_features(*_t(spark, root, "segment_pixels", "segment_features"), model)


def build_segment_table(spark, root, model: str = MODEL) -> DataFrame:
    """The full segment training table for segments of catalogued frames."""
    pixels, boxes, feats, frames = _t(spark, root, "segment_pixels", "boxes", "segment_features", "frames")
    return segments.build_segment_table(pixels, boxes, feats, frames, model)


# ---- integrity checks


def _tables(spark, root, *names):
    return {n: read_table(spark, root, n) for n in names}


def validate_columns(spark, root) -> DataFrame:
    """NOT NULL and length violations of the declared column rules."""
    return quality.validate_columns(_tables(spark, root, "frames", "namespaces", "boxes", "class_labels", "segment_pixels"))


def validate_unique_keys(spark, root) -> DataFrame:
    """Key values held by more than one row, and NULL keys."""
    return quality.validate_unique_keys(_tables(spark, root, "frames", "boxes", "class_labels", "namespaces"))


def find_orphan_references(spark, root) -> DataFrame:
    """Reference values pointing to no parent row."""
    return quality.find_orphan_references(
        _tables(spark, root, "boxes", "segment_pixels", "segment_features", "frames", "class_labels")
    )


def cluster_tables_for_lookup(spark, root) -> DataFrame:
    """The box table in its lookup layout: range-partitioned and sorted by ``frame_id`` then ``bounds.x1``."""
    return quality.clustered_layout(_t(spark, root, "boxes"), ["frame_id", F.col("bounds.x1")])


# ---- sketches and sampling


def approx_distinct_cat_ids(spark, root) -> DataFrame:
    """Estimated distinct source scenes per class (HyperLogLog++)."""
    from framebox.operators import sketches

    return sketches.approx_distinct_cat_ids(_t(spark, root, "boxes"))


def approx_daily_distinct_images(spark, root) -> DataFrame:
    """Estimated distinct images annotated per day (HyperLogLog++)."""
    from framebox.operators import sketches

    return sketches.approx_daily_distinct_images(_t(spark, root, "annotations"))


def box_area_quantiles_by_class(spark, root) -> DataFrame:
    """Approximate median, 90th and 99th percentile of box area per class."""
    from framebox.operators import sketches

    return sketches.box_area_quantiles_by_class(_t(spark, root, "boxes"))


def stratified_box_sample(spark, root, k: int = 100, seed: int = 17) -> DataFrame:
    """A seeded sample of up to k boxes from every known class."""
    from framebox.operators import sketches

    return sketches.stratified_box_sample(*_t(spark, root, "boxes", "class_labels"), k, seed)


# ---- feature vectors


def _vectors(spark, root, model: str = MODEL):
    from framebox.operators import vectors

    return vectors.model_vectors(_t(spark, root, "segment_features"), model)


def feature_pca(spark, root, k: int = 3) -> DataFrame:
    """Leading principal components of the segment feature vectors."""
    from framebox.operators import vectors

    return vectors.principal_components(_vectors(spark, root), k)


def feature_kmeans(spark, root, k: int = 8, seed: int = 11) -> DataFrame:
    """k-means clusters of the segment feature vectors, at a fixed point."""
    from framebox.operators import vectors

    return vectors.kmeans(_vectors(spark, root), k, seed)


def segment_feature_neighbors(spark, root, k: int = 5) -> DataFrame:
    """The exact k nearest other segments of every segment by feature vector."""
    from framebox.operators import vectors

    return vectors.exact_neighbors(_vectors(spark, root), k)


def approx_feature_neighbors(spark, root, k: int = 5, probes: int = 8) -> DataFrame:
    """k near neighbours of every segment by feature vector, found approximately."""
    from framebox.operators import vectors

    return vectors.approx_neighbors(_vectors(spark, root), k, probes)


def _segment_labels(spark, root) -> DataFrame:
    # training and scoring both read the labels, so they are worked out once
    labelled = materialize(segments.label_segment_centroids(*_t(spark, root, "segment_pixels", "boxes")).select("segment_id", "class_label"))
    # vectors are kept per segment id, so a segment id repeated under several frames takes its smallest label
    return labelled.repartition(task_count(labelled), "segment_id").groupBy("segment_id").agg(F.min("class_label").alias("class_label"))


def segment_classifier(spark, root) -> DataFrame:
    """Train on segments whose centroid falls in a box; predict a class for every segment with a vector."""
    from framebox.operators import vectors

    vecs = _vectors(spark, root)
    labels = _segment_labels(spark, root)
    model = vectors.train_segment_classifier(vecs, labels)
    return vectors.classify_segments(model, vecs, labels)


def segment_classifier_evaluation(spark, root) -> DataFrame:
    """Held-out accuracy and per-class recall of the segment classifier."""
    from framebox.operators import vectors

    return vectors.evaluate_segment_classifier(_vectors(spark, root), _segment_labels(spark, root))


# ---- streams over the annotation table


def _stream_input(spark, root):
    from framebox.streaming import annotations as stream

    # a table may be one file or a folder of them; a stream reads either only if its path is a pattern
    return stream.read_arrivals(spark, table_path(root, "annotations")[:-1] + "[t]")


def stream_import_annotations(spark, root) -> DataFrame:
    """The annotation import run as a resumable stream; returns the appended boxes."""
    from framebox.session import work_dir
    from framebox.streaming import annotations as stream

    out = work_dir(spark, "stream-import")
    stream.import_stream(
        _stream_input(spark, root), _t(spark, root, "frames"), f"{out}/boxes", f"{out}/quarantine", f"{out}/checkpoint"
    )
    return stream.read_imported_boxes(spark, f"{out}/boxes")


def stream_dedupe_features(spark, root) -> DataFrame:
    """Exact repeats dropped from the annotation stream; returns the distinct rows."""
    from framebox import schemas
    from framebox.session import work_dir
    from framebox.streaming import annotations as stream

    out = work_dir(spark, "stream-dedupe")
    stream.dedupe_stream(_stream_input(spark, root), f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema(schemas.ANNOTATIONS).parquet(f"{out}/rows")


def stream_hourly_class_counts(spark, root) -> DataFrame:
    """Rows per class and hour of ingestion counted as a stream, late rows included."""
    from framebox.session import work_dir
    from framebox.streaming import annotations as stream

    out = work_dir(spark, "stream-hourly")
    stream.hourly_class_counts_stream(_stream_input(spark, root), f"{out}/counts", f"{out}/checkpoint")
    return stream.read_hourly_counts(spark, f"{out}/counts")


def stream_late_annotations(spark, root) -> DataFrame:
    """Annotation rows delivered more than a day after ingestion, found as a stream."""
    from framebox.session import work_dir
    from framebox.streaming import annotations as stream

    out = work_dir(spark, "stream-late")
    stream.late_rows_stream(_stream_input(spark, root), f"{out}/rows", f"{out}/checkpoint")
    return spark.read.schema(
        "feature_id bigint, image_id string, source_file string, ingest_ts timestamp_ntz, file_date date, days_late int"
    ).parquet(f"{out}/rows")


# ---- entry point


def bootstrap_dataset(spark, root, dataset_root: str = DATASET_ROOT, class_list: str | None = None) -> DataFrame:
    """Create missing tables, catalog and import only into empty tables, then report the split summary.

    ``class_list`` is a CSV file of class ids and names for a new dataset. With
    filled tables under ``root`` nothing is written.
    """
    from framebox.plans import pipelines

    listing, annotations = _t(spark, root, "image_listing", "annotations")
    labels = read_class_labels_csv(spark, class_list) if class_list else None
    return pipelines.bootstrap(spark, root, listing, annotations, dataset_root, class_labels=labels)


# ---- set-aside reports of the loads


def unreadable_geojson_docs(spark, root) -> DataFrame:
    """Uploaded files whose body is not valid JSON; the upload import sets them aside."""
    return geojson.unreadable_docs(_t(spark, root, "geojson_docs"))


def rejected_geojson_features(spark, root) -> DataFrame:
    """Features of readable uploads that the import rejects, with the first reason that applies."""
    return geojson.rejected_features(_t(spark, root, "geojson_docs"))


def segments_outside_catalog(spark, root) -> DataFrame:
    """Segments whose frame id is not catalogued; the segment table leaves them out."""
    return segments.segments_outside_catalog(*_t(spark, root, "segment_pixels", "frames"))


def import_reconciliation(spark, root, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Per delivered annotation file: rows, usable rows, boxes produced and rejected rows by reason."""
    return ann.import_reconciliation(*_t(spark, root, "annotations", "frames"), prefix)


# ---- refreshes and rewrites, on a dataset that starts from the tables under root


def _own_dataset(spark, root, *names: str) -> str:
    own = work_dir(spark, "dataset")
    attach(spark, own, root, names)
    return own


def refresh_dataset(spark, root, dataset_root: str = DATASET_ROOT, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """Catalog newly listed images and import the annotations waiting for them; returns the new boxes."""
    from framebox.plans import pipelines

    own = _own_dataset(spark, root, "frames", "boxes")
    boxes = pipelines.refresh_dataset(spark, own, *_t(spark, root, "image_listing", "annotations"), dataset_root, prefix)
    return boxes.select("image", "frame_id", "type_id", "cat_id", "bounds", "footprint")


def refresh_current_boxes(spark, root, prefix: str = ann.DEFAULT_PREFIX) -> DataFrame:
    """The box table rebuilt from the current version of every delivered feature."""
    from framebox.plans import pipelines

    boxes = pipelines.refresh_current_boxes(spark, _own_dataset(spark, root, "frames"), _t(spark, root, "annotations"), prefix)
    return boxes.select("feature_id", "frame_id", "type_id", "cat_id", "bounds", "footprint")


def export_annotations(spark, root) -> DataFrame:
    """Boxes of catalogued frames as written to FeatureCollection files, one row each."""
    from framebox.plans import pipelines

    pipelines.export_annotations(spark, root, work_dir(spark, "export"))
    return collection_files.exported_boxes(*_t(spark, root, "boxes", "frames"))


def assign_scene_folds(spark, root, k: int = 5, name: str = "scene_fold", seed: int = 7) -> DataFrame:
    """Cross-validation folds that never part images of one file or satellite scene."""
    from framebox.plans import pipelines

    return pipelines.assign_scene_folds(spark, _own_dataset(spark, root, "frames", "boxes", "namespaces"), k, name, seed)


def convert_namespace_to_enum(spark, root, namespace: str = "split") -> DataFrame:
    """Frames after a namespace changed from one tag key per label to a single enum entry."""
    from framebox.plans import pipelines

    own = _own_dataset(spark, root, "frames", "namespaces")
    pipelines.convert_namespace_to_enum(spark, own, namespace)
    return _t(spark, own, "frames")


def retire_missing_images(spark, root, dataset_root: str = DATASET_ROOT) -> DataFrame:
    """Frames after those with a file missing from the listing were taken out of use."""
    from framebox.plans import pipelines

    own = _own_dataset(spark, root, "frames")
    pipelines.retire_missing_images(spark, own, _t(spark, root, "image_listing"), dataset_root)
    return _t(spark, own, "frames")


def cluster_tags_for_lookup(spark, root) -> DataFrame:
    """All frame tags as rows, stored in an order that lets lookups by key or value read few files."""
    from framebox.plans import pipelines

    return pipelines.cluster_tags(spark, _own_dataset(spark, root, "frames"))


# ---- stored segments


def geolocate_segments(spark, root) -> DataFrame:
    """Longitude and latitude of every stored segment, from the boxes of its image."""
    return stored_segments.geolocate(*_t(spark, root, "segment_inference", "boxes"))


def suspect_segment_labels(spark, root, model: str = STORED_MODEL) -> DataFrame:
    """Stored segments whose feature vector looks more like another class than like that of the box around them."""
    return stored_segments.suspect_labels(*_t(spark, root, "segment_inference", "boxes"), model)
