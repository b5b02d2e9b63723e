"""Helpers to compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "frames", "boxes", "class_labels", "namespaces", "image_listing", "annotations",
    "geojson_docs", "segment_pixels", "segment_features", "segment_inference",
]


def run_duckdb(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A hashable, order-insensitive-for-maps form of a value, floats rounded to 9 significant digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v) and v.get("__map__") is None and getattr(v, "_is_struct", False):
            return tuple(norm(x) for x in v.values())
        return ("map",) + tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def _duck_value(v, spark_field_type):
    from pyspark.sql import types as T

    if v is None:
        return None
    if isinstance(spark_field_type, T.StructType) and isinstance(v, dict):
        return tuple(_duck_value(v[f.name], f.dataType) for f in spark_field_type.fields)
    if isinstance(spark_field_type, T.ArrayType) and isinstance(v, list):
        return [_duck_value(x, spark_field_type.elementType) for x in v]
    if isinstance(spark_field_type, T.MapType) and isinstance(v, dict):
        return {k: _duck_value(x, spark_field_type.valueType) for k, x in v.items()}
    return v


def _spark_value(v, t):
    from pyspark.sql import types as T

    if v is None:
        return None
    if isinstance(t, T.StructType):
        return tuple(_spark_value(v[f.name], f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return [_spark_value(x, t.elementType) for x in v]
    if isinstance(t, T.MapType):
        return {k: _spark_value(x, t.valueType) for k, x in v.items()}
    return v


def spark_rows(df):
    schema = df.schema
    return [tuple(norm(_spark_value(r[i], f.dataType)) for i, f in enumerate(schema.fields)) for r in df.collect()]


def duck_rows(root, sql, schema):
    cols, rows = run_duckdb(root, sql)
    return cols, [tuple(norm(_duck_value(r[i], f.dataType)) for i, f in enumerate(schema.fields)) for r in rows]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def same(a, b) -> bool:
    """Equal, or floats that rounding has put one unit of the ninth digit apart."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1.01e-8))


def assert_same_rows(df, root, sql, ordered=False):
    srows = spark_rows(df)
    cols, drows = duck_rows(root, sql, df.schema)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    if not ordered:
        srows, drows = sorted(srows, key=sort_key), sorted(drows, key=sort_key)
    assert len(srows) == len(drows), f"{len(srows)} spark rows vs {len(drows)} duckdb rows"
    for a, b in zip(srows, drows):
        assert same(a, b), f"spark {a}\nduckdb {b}"
