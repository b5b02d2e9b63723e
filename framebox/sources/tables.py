"""Readers and writers for the stored tables.

A table is the Parquet dataset ``<root>/<name>.parquet``, until a load is
published under ``root``. From then on the journal ``<root>/journal.parquet``
says which folders make up each table. A load writes its rows to new folders
first and then appends one journal row, a single file, so several tables change
in one step: readers see all of a load or nothing of it, and a load that
crashed leaves only folders that no journal row names. One writer at a time is
assumed.

Reads use the declared schema, so a scan never infers types and column pruning
and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framebox import schemas

JOURNAL = "version bigint, tables map<string,array<string>>"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _journal_row(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    path = table_path(root, "journal")
    if not table_exists(spark, path):
        return 0, {}
    last = spark.read.schema(JOURNAL).parquet(path).orderBy(F.desc("version")).first()
    return (last["version"], last["tables"]) if last else (0, {})


def _located(root: str, folder: str) -> str:
    """Folders below ``root`` are stored relative to it, so that a dataset can be moved."""
    return folder if folder.startswith("/") or ":" in folder else f"{root.rstrip('/')}/{folder}"


def table_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that make up a table now."""
    folders = _journal_row(spark, root)[1].get(name)
    return [_located(root, f) for f in folders] if folders else [table_path(root, name)]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(*table_folders(spark, root, name))


def stage(root: str, name: str, df: DataFrame) -> str:
    """Write rows for a table to a new folder that no reader sees yet; returns its name for :func:`publish`.

    Missing columns become NULL. Columns that the table does not declare are
    kept in the folder, where readers of the table ignore them.
    """
    folder = f"loads/{name}-{uuid.uuid4().hex}"
    extra = [c for c in df.columns if c not in column_names(df.sparkSession, schemas.TABLES[name])]
    conform(df, schemas.TABLES[name], extra).write.parquet(f"{root.rstrip('/')}/{folder}")
    return folder


def read_staged(spark: SparkSession, root: str, folder: str) -> DataFrame:
    return spark.read.parquet(_located(root, folder))


def publish(spark: SparkSession, root: str, folders: dict[str, str], replace: Collection[str] = ()) -> None:
    """Make staged folders part of their tables, all in one step.

    Tables named in ``replace`` then consist of the new folder alone; the old
    folders stay on disk for readers that still use them.
    """
    version, tables = _journal_row(spark, root)
    for name, folder in folders.items():
        old = tables.get(name) or ([f"{name}.parquet"] if table_exists(spark, table_path(root, name)) else [])
        tables[name] = [folder] if name in replace else [*old, folder]
    spark.createDataFrame([(version + 1, tables)], JOURNAL).coalesce(1).write.mode("append").parquet(table_path(root, "journal"))


def attach(spark: SparkSession, root: str, source: str, names: Collection[str]) -> None:
    """Start a dataset under ``root`` from the tables of another one, without copying them.

    Later loads under ``root`` leave ``source`` as it is.
    """
    tables = {n: table_folders(spark, source, n) for n in names}
    spark.createDataFrame([(1, tables)], JOURNAL).coalesce(1).write.parquet(table_path(root, "journal"))


def column_names(spark: SparkSession, ddl: str) -> list[str]:
    return spark.createDataFrame([], ddl).columns


def conform(df: DataFrame, ddl: str, extra: Collection[str] = ()) -> DataFrame:
    """Align ``df`` to a table schema: missing columns become NULL, others are cast; ``extra`` columns follow unchanged."""
    spark = df.sparkSession
    target = spark.createDataFrame([], ddl).schema
    cols = []
    for field in target.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *extra)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_table_if_absent(spark: SparkSession, path: str, ddl: str) -> bool:
    """Write an empty typed table where none exists. Returns True if it created one."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], ddl).write.mode("errorifexists").parquet(path)
    return True


def is_empty(spark: SparkSession, path: str, ddl: str) -> bool:
    """True when the table at ``path`` holds no rows (reads at most one row)."""
    return spark.read.schema(ddl).parquet(path).isEmpty()


def append(df: DataFrame, path: str, ddl: str) -> None:
    """Append rows aligned to the table schema; omitted columns become NULL."""
    conform(df, ddl).write.mode("append").parquet(path)


def read_class_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """The class list from a headerless CSV of ``id, label_name, label_name_long``."""
    return spark.read.schema(schemas.CLASS_LABELS).option("mode", "FAILFAST").csv(path)
