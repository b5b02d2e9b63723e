"""Column expressions over frame tags, stored as ``map<string,string>``.

Two encodings share one map. Tag namespaces (version 1) mark membership by
the presence of a label key (``{"train": "1"}``); enum namespaces (version 2)
store the label under the namespace key (``{"fold": "B"}``). A frame is
active when the key ``active`` is present, whatever its value. Keys and values
compare as exact, case-sensitive text. NULL tags match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "active"


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def has_tag(tags: Column, key) -> Column:
    """The key exists, even with a NULL value; false for NULL tags."""
    return F.coalesce(F.map_contains_key(tags, _lit(key)), F.lit(False))


def is_active(tags: Column) -> Column:
    return has_tag(tags, ACTIVE)


def has_all_tags(tags: Column, keys: Column) -> Column:
    """Every key of the array exists."""
    return F.coalesce(F.forall(keys, lambda k: F.map_contains_key(tags, k)), F.lit(False))


def has_any_tag(tags: Column, keys: Column) -> Column:
    """At least one key of the array exists."""
    return F.coalesce(F.exists(keys, lambda k: F.map_contains_key(tags, k)), F.lit(False))


def tag_value(tags: Column, key) -> Column:
    """The value under a key, NULL when absent."""
    return F.try_element_at(tags, _lit(key))


def tag_equals(tags: Column, key, value) -> Column:
    """The value under ``key`` equals ``value`` exactly; false when absent."""
    return F.coalesce(tag_value(tags, key) == _lit(value), F.lit(False))


def remove_tag(tags: Column, key) -> Column:
    """All entries but the one under ``key``; NULL tags stay NULL."""
    return F.map_filter(tags, lambda k, _: k != _lit(key))


def set_tag(tags: Column, key, value) -> Column:
    """Set one entry, replacing an old value and keeping all others; NULL tags stay NULL."""
    k, v = _lit(key), _lit(value)
    merged = F.map_concat(remove_tag(tags, k), F.create_map(k, v))
    return F.when(tags.isNotNull(), merged)


def make_tags(*pairs) -> Column:
    """A tag map from literal key/value pairs."""
    items = []
    for k, v in pairs:
        items += [_lit(k), _lit(v).cast("string")]
    return F.create_map(*items)


def parse_tags(json_text: Column) -> Column:
    """A tag map from JSON object text; numbers and strings both read as text (``1`` and ``"1"`` give ``'1'``)."""
    return F.from_json(json_text, "map<string,string>")


def tags_to_json(tags: Column) -> Column:
    return F.to_json(tags)
