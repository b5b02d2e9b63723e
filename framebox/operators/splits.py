"""Dataset splits: tag profiles, split summaries, folds and namespace registry.

The summaries read the frame table once per aggregate. Tags are exploded to
``(frame, key, value)`` entries and counted per key and per key/value pair;
those counts are tiny (bounded by the tag vocabulary) and are joined to the
registry's label rows, which are also tiny. No per-label query is issued.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.functions import tags as T
from framebox.functions.text import percentage
from framebox.session import broadcast_if_bounded

# The namespace registry holds a handful of rows; label rows above this bound are not broadcast.
MAX_LABEL_ROWS = 1_000_000


def label_rows(namespaces: DataFrame) -> DataFrame:
    """One row per (namespace, label): ``namespace, impl_version, summary, label_pos (1-based), label, labels``."""
    return namespaces.select(
        F.col("name").alias("namespace"),
        "impl_version",
        "summary",
        "labels",
        F.posexplode("labels").alias("_pos", "label"),
    ).select("namespace", "impl_version", "summary", "labels", (F.col("_pos") + 1).cast("int").alias("label_pos"), "label")


def tag_entries(frames: DataFrame) -> DataFrame:
    """``(frame_id, active, key, value)`` for every tag of every frame; NULL tags give none."""
    return frames.select(
        F.col("id").alias("frame_id"),
        T.is_active(F.col("partitions")).alias("active"),
        F.explode("partitions").alias("key", "value"),
    )


def _key_value_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("key", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _key_counts(kv: DataFrame) -> DataFrame:
    return kv.groupBy("key").agg(F.sum("n").cast("bigint").alias("n"))


def _with_percentage(df: DataFrame) -> DataFrame:
    return df.withColumn("percentage", percentage(F.col("n_active"), F.col("n_total")))


def active_summary(frames: DataFrame) -> DataFrame:
    counts = frames.agg(
        F.count_if(T.is_active(F.col("partitions"))).cast("bigint").alias("n_active"),
        F.count(F.lit(1)).cast("bigint").alias("n_total"),
    )
    return _with_percentage(counts)


def _rule_counts(frames: DataFrame, rows: DataFrame) -> DataFrame:
    """Counts behind every summary rule for the given label rows.

    Adds ``n_kv`` (active frames with tags[namespace] = label), ``n_label_key``
    (active frames with key label), ``n_ns_key`` (active frames with key
    namespace), ``n_any`` (active frames with any of the namespace's labels as
    key, each once) and ``n_all`` (all frames).
    """
    active = tag_entries(frames).where("active")
    kv = _key_value_counts(active)
    keys = _key_counts(kv)
    small_rows = broadcast_if_bounded(rows, MAX_LABEL_ROWS)
    any_label = (
        active.join(small_rows.select(F.col("label").alias("key"), "namespace").distinct(), "key")
        .select("namespace", "frame_id")
        .distinct()
        .groupBy("namespace")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_any"))
    )
    n_all = frames.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    out = (
        rows.join(
            kv.select(F.col("key").alias("namespace"), F.col("value").alias("label"), F.col("n").alias("n_kv")),
            ["namespace", "label"],
            "left",
        )
        .join(keys.select(F.col("key").alias("label"), F.col("n").alias("n_label_key")), "label", "left")
        .join(keys.select(F.col("key").alias("namespace"), F.col("n").alias("n_ns_key")), "namespace", "left")
        .join(any_label, "namespace", "left")
        .withColumn("n_all", n_all)
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        *rows.columns,
        *[F.coalesce(c, zero).alias(c) for c in ["n_kv", "n_label_key", "n_ns_key", "n_any"]],
        "n_all",
    )


def split_summary(frames: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Every flagged namespace's labels with active counts, totals and a percentage.

    Version 2 counts the enum value against frames having the namespace key;
    other versions count the label key against frames having any label key,
    except the namespace ``active``, whose total is every frame.
    """
    rows = label_rows(namespaces.where(F.col("summary") == F.lit(True)))
    c = _rule_counts(frames, rows)
    v2 = F.col("impl_version") == 2
    is_active_ns = F.col("namespace") == T.ACTIVE
    out = c.select(
        "namespace",
        F.coalesce(F.col("impl_version") >= 2, F.lit(False)).alias("namespaced"),
        "label_pos",
        "label",
        F.when(v2, F.col("n_kv")).otherwise(F.col("n_label_key")).alias("n_active"),
        F.when(v2, F.col("n_ns_key"))
        .when(is_active_ns, F.col("n_all"))
        .otherwise(F.col("n_any"))
        .alias("n_total"),
    )
    return _with_percentage(out)


def tag_summary(frames: DataFrame, namespaces: DataFrame) -> DataFrame:
    ns = namespaces.where(
        (F.col("summary") == F.lit(True))
        & ~F.coalesce(F.col("impl_version") == 2, F.lit(False))
        & (F.col("name") != T.ACTIVE)
    )
    c = _rule_counts(frames, label_rows(ns))
    return _with_percentage(
        c.select("namespace", "label_pos", "label", F.col("n_label_key").alias("n_active"), F.col("n_any").alias("n_total"))
    )


def enum_summary(frames: DataFrame, namespaces: DataFrame) -> DataFrame:
    ns = namespaces.where((F.col("summary") == F.lit(True)) & (F.col("impl_version") == 2))
    c = _rule_counts(frames, label_rows(ns))
    return _with_percentage(
        c.select("namespace", "label_pos", "label", F.col("n_kv").alias("n_active"), F.col("n_ns_key").alias("n_total"))
    )


def enum_totals(frames: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Frames per label of every enum namespace, active or not."""
    rows = label_rows(namespaces.where(F.col("impl_version") == 2))
    kv = _key_value_counts(tag_entries(frames))
    return rows.join(
        kv.select(F.col("key").alias("namespace"), F.col("value").alias("label"), "n"), ["namespace", "label"], "left"
    ).select("namespace", "label_pos", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_frames"))


def tag_key_profile(frames: DataFrame) -> DataFrame:
    return tag_entries(frames).groupBy(F.col("key").alias("tag_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_frames"),
        F.count_if("active").cast("bigint").alias("n_active"),
        F.count_distinct("value").cast("bigint").alias("n_values"),
    )


def unregistered_tag_values(frames: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Values under an enum namespace's key that are not its registered labels (NULL included)."""
    rows = broadcast_if_bounded(label_rows(namespaces.where(F.col("impl_version") == 2)), MAX_LABEL_ROWS)
    names = rows.select(F.col("namespace").alias("key")).distinct()
    entries = tag_entries(frames).join(names, "key", "left_semi")
    counts = entries.groupBy(F.col("key").alias("namespace"), F.col("value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_frames")
    )
    registered = rows.select("namespace", F.col("label").alias("value"))
    return counts.join(registered, ["namespace", "value"], "left_anti").select("namespace", "value", "n_frames")


def namespace_observed_labels(frames: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Registered labels merged with the values found under each namespace key, sorted, NULL last."""
    names = namespaces.select(F.col("name").alias("key")).distinct()
    observed = (
        tag_entries(frames)
        .join(broadcast_if_bounded(names, MAX_LABEL_ROWS), "key", "left_semi")
        .select("key", "value")
        .distinct()
        .groupBy(F.col("key").alias("namespace"))
        .agg(
            F.collect_list("value").alias("values"),
            F.max(F.col("value").isNull().cast("int")).alias("has_null"),
        )
    )
    seen = F.when(
        F.col("has_null") == 1, F.concat(F.col("values"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("values"))
    merged = F.array_union(F.coalesce("labels", F.array().cast("array<string>")), F.coalesce(seen, F.array().cast("array<string>")))
    return (
        namespaces.select(F.col("name").alias("namespace"), "labels")
        .join(observed, "namespace", "left")
        .select("namespace", F.when(F.size(merged) > 0, F.array_sort(merged)).alias("merged_labels"))
    )


def frames_in_split(frames: DataFrame, namespaces: DataFrame, namespace: str, label: str) -> DataFrame:
    """Active frames of one split. The registry row decides the encoding; an unknown namespace or label gives nothing."""
    found = (
        namespaces.where((F.col("name") == namespace) & F.array_contains("labels", F.lit(label)))
        .select(F.coalesce(F.col("impl_version") == 2, F.lit(False)).alias("enum"))
        .limit(1)
        .collect()
    )
    p = F.col("partitions")
    if not found:
        member = F.lit(False)
    elif found[0]["enum"]:
        member = T.tag_equals(p, namespace, label)
    else:
        member = T.has_tag(p, label)
    return frames.where(T.is_active(p) & member).select(F.col("id").alias("frame_id"), "image", "ptr")


def set_frame_tag(frames: DataFrame, select_key: str, select_value: str, key: str, value: str) -> DataFrame:
    """Set ``key = value`` on frames whose ``select_key`` equals ``select_value``; all other tags stay."""
    p = F.col("partitions")
    chosen = T.tag_equals(p, select_key, select_value)
    return frames.withColumn("partitions", F.when(chosen, T.set_tag(p, key, value)).otherwise(p))


def _label_tags(namespaces: DataFrame, namespace: str):
    """The labels of a tag-encoded namespace that a frame carries as keys; None if there is no such namespace."""
    tag_encoded = ~F.coalesce(F.col("impl_version") == 2, F.lit(False))
    found = namespaces.where((F.col("name") == namespace) & tag_encoded).select("labels").first()
    if found is None:
        return None
    labels = F.array(*[F.lit(label) for label in dict.fromkeys(found["labels"]) if label is not None]).cast("array<string>")
    return F.filter(labels, lambda label: F.map_contains_key("partitions", label))


def convert_to_enum(frames: DataFrame, namespaces: DataFrame, namespace: str) -> DataFrame:
    """Frames with ``namespace`` stored as one entry ``{namespace: label}`` instead of a key per label.

    Frames with no label or several get no entry, and lose an old one. The label
    keys stay, because other namespaces may use them. Nothing changes if the
    namespace is not registered or an enum already.
    """
    carried = _label_tags(namespaces, namespace)
    if carried is None:
        return frames
    p = F.col("partitions")
    return frames.withColumn("partitions", F.when(F.size(carried) == 1, T.set_tag(p, namespace, carried[0])).otherwise(T.remove_tag(p, namespace)))


def frames_with_several_labels(frames: DataFrame, namespaces: DataFrame, namespace: str) -> DataFrame:
    """``frame_id, image, labels`` of frames that carry more than one label of a tag-encoded namespace."""
    carried = _label_tags(namespaces, namespace)
    labels = F.lit(None).cast("array<string>") if carried is None else carried
    return frames.select(F.col("id").alias("frame_id"), "image", labels.alias("labels")).where(F.size("labels") > 1)


def tag_table(frames: DataFrame) -> DataFrame:
    """``tag_key, tag_value, frame_id, image``: one row per tag of every frame."""
    return frames.select(F.explode("partitions").alias("tag_key", "tag_value"), F.col("id").alias("frame_id"), "image")


def frames_with_tag(tag_rows: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """``frame_id, image`` of frames that carry a tag key, or a value under it.

    On the stored ``frame_tags`` table both tests reach the Parquet reader,
    which skips the files and row groups that hold other tags.
    """
    rows = tag_rows.where(F.col("tag_key") == key)
    return (rows if value is None else rows.where(F.col("tag_value") == value)).select("frame_id", "image")


def fold_letter(seed: int, name: str, frame_id, k: int):
    """A letter of ``A``.. for ``k`` folds, from a seeded hash of the frame id.

    The hash depends only on seed, namespace and id, so letters do not change
    with partitioning, and each frame's letter is independent and uniform.
    """
    if not 1 <= k <= 26:
        raise ValueError("k must be between 1 and 26")
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), frame_id)
    return F.char(F.pmod(h, F.lit(k)) + F.lit(65))


def assign_folds(frames: DataFrame, k: int, name: str, seed: int) -> DataFrame:
    """Every frame, active or not, gets ``name = <letter>``; NULL tags stay NULL."""
    p = F.col("partitions")
    return frames.withColumn("partitions", T.set_tag(p, name, fold_letter(seed, name, F.col("id"), k)))


def fold_labels(k: int) -> list[str]:
    return [chr(65 + i) for i in range(k)]


def register_namespace(
    namespaces: DataFrame,
    name: str,
    labels: Sequence[str],
    summary: bool,
    impl_version: int | None,
    reference: str | None = None,
    created_on: dt.datetime | None = None,
) -> DataFrame:
    """The registry with one new namespace appended; a repeated name raises ``ValueError``.

    The new id is one more than the largest id. The name check reads at most
    one row.
    """
    if not namespaces.where(F.col("name") == name).isEmpty():
        raise ValueError(f"namespace {name!r} is already registered")
    spark = namespaces.sparkSession
    created = created_on or dt.datetime.now().replace(tzinfo=None)
    new = spark.createDataFrame(
        [(name, list(labels), created, reference, summary, impl_version)],
        "name string, labels array<string>, created_on timestamp_ntz, reference string, summary boolean, impl_version int",
    ).withColumn("id", namespaces.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint")).scalar())
    return namespaces.unionByName(new.select(*namespaces.columns))
