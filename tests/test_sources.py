"""File sources: image folders, collection files, one-feature-per-line files and the class list CSV.

All files are made up for the test in a fresh folder.
"""

import json
import os

from pyspark.sql import functions as F

from framebox.functions import arrays, tags
from framebox.sources.tables import read_class_labels_csv

FEATURE = {
    "type": "Feature",
    "properties": {"bounds_imcoords": "2712,1145,2746,1177", "cat_id": "1040010029990A00", "type_id": 73, "image_id": "2355.tif", "feature_id": 374410},
    "geometry": {"type": "Polygon", "coordinates": [[[-75.3, 5.2], [-75.3, 5.1], [-75.2, 5.1], [-75.2, 5.2], [-75.3, 5.2]]]},
}


def test_class_labels_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "labels.csv")
    with open(path, "w") as fh:
        fh.write("18,Small Car,Small Car\n23,Truck,Truck\n25,Truck 1,Truck w/Box\n")
    rows = read_class_labels_csv(spark, path).orderBy("id").collect()
    assert [(r["id"], r["label_name"]) for r in rows] == [(18, "Small Car"), (23, "Truck"), (25, "Truck 1")]


def test_split_text_and_tag_json(spark):
    df = spark.createDataFrame([("1,2,3",), ("",), (None,), ('{"active": 1, "fold": "A"}',)], "t string")
    got = [r[0] for r in df.select(arrays.split_text(F.col("t"), ",")).collect()]
    assert got[:3] == [["1", "2", "3"], [], None]
    parsed = df.select(tags.parse_tags(F.col("t"))).collect()[3][0]
    assert parsed == {"active": "1", "fold": "A"}
