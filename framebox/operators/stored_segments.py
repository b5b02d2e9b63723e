"""Uses of the stored segments: their place on the map, and labels that their feature vectors contradict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framebox.functions import geometry as G
from framebox.operators.segments import label_centroids
from framebox.session import broadcast_if_bounded, materialize

MAX_BROADCAST_FITS = 500_000
# class centres compared at once; 1,000 vectors of 32 numbers are 256 kB
CENTRES_PER_BLOCK = 1_000


def _corner_pairs(boxes: DataFrame) -> DataFrame:
    """Two rows per box with complete bounds and footprint: its top-left and its bottom-right corner, each in pixels and degrees."""
    b, points = F.col("bounds"), F.col("_points")
    complete = (
        F.col("frame_id").isNotNull()
        & F.forall(F.array(*[b[c] for c in ("x1", "y1", "x2", "y2")]), lambda v: v.isNotNull())
        & F.col("footprint.type").isNotNull()
        & (F.size(points) > 0)
        & F.forall(points, lambda p: (F.size(p) >= 2) & F.forall(p, lambda v: v.isNotNull()))
    )
    whole = boxes.withColumn("_points", G.footprint_points(F.col("footprint"))).where(complete)
    lon, lat = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])

    def corner(pixel, west_or_east: Column, north_or_south: Column) -> Column:
        return F.struct(
            pixel(b["x1"], b["x2"]).alias("x"), west_or_east.alias("lon"), pixel(b["y1"], b["y2"]).alias("y"), north_or_south.alias("lat")
        )

    corners = F.array(corner(F.least, F.array_min(lon), F.array_max(lat)), corner(F.greatest, F.array_max(lon), F.array_min(lat)))
    return whole.select("frame_id", F.inline(corners))


def _line(pixel: str, degrees: str) -> Column:
    """The least-squares line as its slope and its centre, NULL unless two pixel values differ.

    The centre in place of an intercept keeps precision where pixels or degrees
    are large and vary little.
    """
    line = F.struct(F.regr_slope(degrees, pixel).alias("slope"), F.avg(pixel).alias("pixel"), F.avg(degrees).alias("degrees"))
    return F.when(F.min(pixel) < F.max(pixel), line)


def geolocate(segments: DataFrame, boxes: DataFrame) -> DataFrame:
    """Longitude and latitude of every segment's centroid, from the boxes of its frame.

    Each frame gets one line from pixel columns to longitudes and one from rows
    to latitudes. The fits are sums that tasks add up before the shuffle, so a
    crowded frame is no burden. Segments whose frame has too few corners get NULL.
    """
    fits = _corner_pairs(boxes).groupBy("frame_id").agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("n_boxes"), _line("x", "lon").alias("to_lon"), _line("y", "lat").alias("to_lat")
    )

    def at(line: str, pixel: str) -> Column:
        fit = F.col(line)
        return fit["degrees"] + fit["slope"] * (F.col(pixel) - fit["pixel"])

    placed = segments.select("id", "frame_id", "centroid_abs_x", "centroid_abs_y").join(
        broadcast_if_bounded(fits, MAX_BROADCAST_FITS), "frame_id", "left")
    return placed.select(
        "id", "frame_id", F.coalesce("n_boxes", F.lit(0)).cast("bigint").alias("n_boxes"),
        at("to_lon", "centroid_abs_x").alias("lon"), at("to_lat", "centroid_abs_y").alias("lat"),
    )


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d))


def labelled_vectors(segments: DataFrame, boxes: DataFrame, model: str, size: int) -> DataFrame:
    """``id, frame_id, class_label, vector`` of segments inside a box of some class, with ``size`` finite values from ``model``.

    The label is the class of the smallest box around the centroid. Vectors stay
    out of the spatial join.
    """
    finite = F.forall("dcnn_feature", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = segments.where((F.col("dcnn_name") == model) & (F.size("dcnn_feature") == size) & finite)
    centroids = usable.select("id", "frame_id", F.col("centroid_abs_x").alias("cx"), F.col("centroid_abs_y").alias("cy"))
    labels = label_centroids(centroids, boxes).where("class_label IS NOT NULL").select("id", "class_label")
    vectors = usable.select("id", "frame_id", F.col("dcnn_feature").cast("array<double>").alias("vector"))
    return vectors.join(labels, "id").select("id", "frame_id", F.col("class_label").cast("int").alias("class_label"), "vector")


def suspect_labels(segments: DataFrame, boxes: DataFrame, model: str, size: int = 32, per_block: int = CENTRES_PER_BLOCK) -> DataFrame:
    """Segments whose feature vector is nearer to the centre of another class than to that of their own.

    A class centre is the mean vector of its segments. Centres are compared in
    blocks of ``per_block``, so their number has no limit; up to that many
    classes there is one block and the vectors are not shuffled. Of equally
    near centres the lowest class counts.
    """
    labelled = materialize(labelled_vectors(segments, boxes, model, size))
    mean = F.array(*[F.avg(F.col("vector")[i]) for i in range(size)])
    centres = materialize(labelled.groupBy("class_label").agg(mean.alias("centre")))
    n_blocks = max(1, -(-centres.count() // per_block))
    blocks = centres.groupBy(F.pmod("class_label", F.lit(n_blocks)).alias("block")).agg(
        F.collect_list(F.struct("class_label", "centre")).alias("centres"))

    own = labelled.join(broadcast_if_bounded(centres, per_block), "class_label").withColumn("own_distance", _distance(F.col("vector"), F.col("centre")))
    own = own.drop("centre").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    distances = F.transform("centres", lambda c: F.struct(_distance(F.col("vector"), c["centre"]).alias("distance"), c["class_label"].alias("class")))
    found = own.join(broadcast_if_bounded(blocks, 1), "block").withColumn("nearest", F.array_min(distances))
    columns = ["id", "frame_id", "class_label", "own_distance"]
    if n_blocks > 1:
        found = found.groupBy(*columns).agg(F.min("nearest").alias("nearest"))
    return found.where("nearest.distance < own_distance").select(
        "id", "frame_id", "class_label", F.col("nearest.class").alias("nearest_class"), "own_distance", F.col("nearest.distance").alias("nearest_distance")
    )
