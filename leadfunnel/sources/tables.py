"""Reading the source tables.

Each table is a Parquet dataset (a file or a folder of files) named after the
table under one root path. Reads use the declared schema, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def _exists(path: str) -> bool:
    """Whether a path exists: on the local disk, or through the active session's file systems for URIs."""
    if "://" not in path:
        return os.path.exists(path)
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def table_path(root: str, name: str) -> str:
    """Location of a table under root: `<root>/<name>.parquet` if it exists, else `<root>/<name>`."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    if _exists(candidate):
        return candidate
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def large_table(table: DataFrame) -> DataFrame:
    """A table that joins never gather on the driver to send it whole to every task.

    Spark estimates a table's size from its files. These can compress so well
    that millions of rows pass for a small table.
    """
    return table.hint("merge")


def input_signature(spark: SparkSession, root: str, names: Iterable[str] = tuple(SCHEMAS)) -> str:
    """Size, file count and modification time of the named tables (all declared ones) under `root`.

    Any rewrite, added or removed file changes it, so it tells whether something
    built from an earlier read of the inputs is still current. Only file system
    metadata is read.
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    signature = []
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(hadoop_conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            newest = max((f.getModificationTime() for f in fs.listStatus(path)), default=0)
            signature.append(f"{name}:{summary.getLength()}:{summary.getFileCount()}:{newest}")
    return " ".join(signature)


def parquet_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read any Parquet dataset, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
