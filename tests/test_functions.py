"""Column functions against exact expectations and Python's own number formatting."""

from __future__ import annotations

import math
import struct
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framebox.functions import arrays, geometry, tags, text


def python_plain(x: float) -> str:
    """Shortest round-trip digits (Python's repr) written without an exponent."""
    return format(Decimal(repr(x)).normalize(), "f")


def _spark_plain(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [r[0] for r in df.select(text.plain_decimal(F.col("v"))).collect()]


def test_plain_decimal_examples(spark):
    values = [10.0, -0.5, 1e-05, 123456789.0, 1.5e300, -18.719496749999998, 0.001, 1e7, 2.5e-7, 0.0]
    assert _spark_plain(spark, values) == [python_plain(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**64 - 1), min_size=50, max_size=200))
def test_plain_decimal_round_trips_any_double(spark, bits):
    values = [struct.unpack("d", struct.pack("Q", b))[0] for b in bits]
    values = [v for v in values if math.isfinite(v)]
    got = _spark_plain(spark, values)
    for v, s in zip(values, got):
        assert float(s) == v
        assert s == python_plain(v), (v, s)


def test_percentage_rounds_the_double(spark):
    df = spark.createDataFrame([(1, 16), (3, 2000), (0, 0), (2, 3), (1, 8)], "a bigint, b bigint")
    got = [r[0] for r in df.select(text.percentage(F.col("a"), F.col("b"))).collect()]
    assert got == ["6.2%", "0.1%", "0%", "66.7%", "12.5%"]


def test_merge_arrays(spark):
    df = spark.createDataFrame(
        [(["b", "a"], ["a", None]), ([], []), (None, ["a"])], "a array<string>, b array<string>"
    )
    got = [r[0] for r in df.select(arrays.merge_arrays(F.col("a"), F.col("b"))).collect()]
    assert got == [["a", "b", None], None, None]


def test_element_is_one_based(spark):
    df = spark.createDataFrame([([5, 6],)], "a array<int>")
    r = df.select(arrays.element(F.col("a"), 1), arrays.element(F.col("a"), 3)).first()
    assert tuple(r) == (5, None)


def test_set_tag_keeps_other_tags_and_null(spark):
    df = spark.createDataFrame([({"a": "1", "b": "1"},), (None,)], "t map<string,string>")
    got = [r[0] for r in df.select(tags.set_tag(F.col("t"), "a", "2")).collect()]
    assert got == [{"a": "2", "b": "1"}, None]


def test_active_is_key_presence(spark):
    df = spark.createDataFrame([({"active": "0"},), ({"x": "1"},), (None,)], "t map<string,string>")
    assert [r[0] for r in df.select(tags.is_active(F.col("t"))).collect()] == [True, False, False]


def test_contains_point_is_strict_and_ignores_swapped(spark):
    df = spark.createDataFrame(
        [((100.0, 1850.0, 140.0, 1890.0),), ((120.0, 1865.0, 130.0, 1875.0),), ((140.0, 1890.0, 100.0, 1850.0),)],
        "b struct<x1:double,y1:double,x2:double,y2:double>",
    )
    got = [r[0] for r in df.select(geometry.contains_point(F.col("b"), 120, 1870)).collect()]
    assert got == [True, False, False]


def test_box_area_is_signed_without_plus_one(spark):
    df = spark.createDataFrame([((2760.0, 2288.0, 2720.0, 2233.0),)], "b struct<x1:double,y1:double,x2:double,y2:double>")
    assert df.select(geometry.box_area(F.col("b"))).first()[0] == 2200.0


def test_split_text_uses_a_literal_separator(spark):
    df = spark.createDataFrame([("a.b|c.",)], "t string")
    r = df.select(arrays.split_text(F.col("t"), "."), arrays.split_text(F.col("t"), "|")).first()
    assert r[0] == ["a", "b|c", ""] and r[1] == ["a.b", "c."]
