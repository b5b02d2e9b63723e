"""FeatureCollection files read in many byte ranges, and written by many tasks.

All collections are made up for the tests, with brackets and quotes inside strings.
"""

from __future__ import annotations

import glob
import json
import os

import pytest

from framebox import schemas
from framebox.plans import pipelines
from framebox.sources.tables import create_table_if_absent, read_table, table_path
from tests.conftest import data_dir

TRICKY = ['a}b', '{"x":[{', '\\"}', '],"features":[{"q":1}', '"', "\\", "é}", ",{", ""]
CRS = {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}}


def _feature(i: int) -> dict:
    properties = {"feature_id": i, "note": TRICKY[i % len(TRICKY)], "nested": {"features": [{"i": i}, {TRICKY[i % len(TRICKY)]: [i]}]}}
    return {"type": "Feature", "properties": properties, "geometry": None}


def _write(folder: str, text: str) -> str:
    path = os.path.join(folder, "collection.geojson")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def range_bytes(spark):
    """Sets the size of the byte ranges that files are read in."""
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = {k: spark.conf.get(k) for k in keys}

    def set_size(n: int) -> None:
        for k, v in zip(keys, (n, 1)):
            spark.conf.set(k, str(v))

    yield set_size
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("missing", [1, 2, 30])
def test_a_file_cut_off_is_an_error_and_imports_nothing(spark, scratch_dir, missing):
    path = _write(scratch_dir, json.dumps({"features": [_feature(i) for i in range(5)]})[:-missing])
    for name in ("frames", "boxes"):
        create_table_if_absent(spark, table_path(scratch_dir, name), schemas.TABLES[name])
    with pytest.raises(ValueError, match="not a complete JSON document"):
        pipelines.import_collection_file(spark, scratch_dir, path)
    assert read_table(spark, scratch_dir, "boxes").isEmpty()


def test_export_reports_boxes_without_a_frame(spark, scratch_dir):
    source = data_dir("sf0.01")
    left_out = pipelines.export_annotations(spark, source, os.path.join(scratch_dir, "export"))
    boxes, frames = read_table(spark, source, "boxes"), read_table(spark, source, "frames")
    known = {r["id"] for r in frames.select("id").collect()}
    expected = {r["id"] for r in boxes.select("id", "frame_id").collect() if r["frame_id"] not in known}
    assert {r["id"] for r in left_out.collect()} == expected != set()
