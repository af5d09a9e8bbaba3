"""Stored stage tables.

A job stores its result so that later jobs, reports and reruns read it instead
of recomputing, and so that a lost executor never forces a long recomputation:
reading a stored table cuts the lineage. Stages live under one root folder,
taken from the session (`leadfunnel.stage.dir`, else `spark.checkpoint.dir`),
in a namespace per input location, so runs on different inputs never mix.

Every write of a stage makes a new version in a folder of its own. The newest
complete version counts, so a failed write changes nothing, and tables that are
being read keep their files. Old versions stay until you remove them.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STAGE_DIR_CONF = "leadfunnel.stage.dir"
VERSION = "version-"
COMPLETE = "_SUCCESS"
PART_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Compressed size up to which shuffled parts are merged for one task while a stage is written.
PART_SIZE = 16 * 2**20
_writing, _writing_lock = {}, threading.Lock()


def stage_root(spark: SparkSession) -> str:
    """The shared folder for stored stages, as the session names it.

    In local mode with nothing configured, a fresh folder under the system
    temporary directory is taken and recorded in the session, so tests and
    one-off runs work; on a cluster an unset location is an error.
    """
    conf = spark.conf
    for key in (STAGE_DIR_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {STAGE_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    folder = tempfile.mkdtemp(prefix="leadfunnel-stages-")
    conf.set(STAGE_DIR_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable: point the context at the stage root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(stage_root(spark), "_checkpoints"))


@contextmanager
def small_parts(spark: SparkSession) -> Iterator[None]:
    """Keep a task's share of joins and groups small while a stage is written.

    Spark merges shuffled parts by their compressed size, and rows may take
    twenty times as much memory when they are sorted. A smaller size set in the
    session holds. Its own setting returns when the last of several concurrent
    writes is done.
    """
    session = spark.sparkContext.applicationId, id(spark)
    with _writing_lock:
        writers, before = _writing.get(session) or (0, spark.conf.get(PART_SIZE_CONF, None))
        _writing[session] = writers + 1, before
        size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(PART_SIZE_CONF))
        spark.conf.set(PART_SIZE_CONF, str(min(size, PART_SIZE)))
    try:
        yield
    finally:
        with _writing_lock:
            writers, before = _writing.pop(session)
            if writers > 1:
                _writing[session] = writers - 1, before
            elif before is None:
                spark.conf.unset(PART_SIZE_CONF)
            else:
                spark.conf.set(PART_SIZE_CONF, before)


class StageStore:
    """Named, versioned Parquet stages under `<root>/leadfunnel/<namespace>/<name>/`.

    A version may carry a signature: a text that says what it was made from.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        self.spark = spark
        self.root = root or stage_root(spark)
        self.base = _join(self.root, "leadfunnel", namespace)

    @classmethod
    def for_inputs(cls, spark: SparkSession, tables_dir: str) -> StageStore:
        """A store whose namespace is derived from the input location."""
        location = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
        digest = hashlib.sha1(location.encode()).hexdigest()[:12]
        return cls(spark, f"inputs-{digest}")

    def path(self, name: str) -> str:
        return _join(self.base, name)

    def _at(self, path: str):
        """A path as the session's file system sees it, and that file system."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def new_version(self, name: str, signature: str = "") -> str:
        """A folder for the next version of a stage. Spark marks it as complete when it has written a table there."""
        return _join(self.path(name), f"{VERSION}{time.time_ns():020d}-{signature or uuid.uuid4().hex}")

    def complete(self, version: str) -> None:
        """Mark a version that is made up of several tables as complete."""
        marker, fs = self._at(_join(version, COMPLETE))
        fs.create(marker, False).close()

    def current(self, name: str) -> str | None:
        """The folder of the newest complete version, or None."""
        folder, fs = self._at(self.path(name))
        if not fs.exists(folder):
            return None
        found = sorted((str(f.getPath().getName()) for f in fs.listStatus(folder)), reverse=True)
        versions = (_join(self.path(name), v) for v in found if v.startswith(VERSION))
        return next((v for v in versions if fs.exists(self._at(_join(v, COMPLETE))[0])), None)

    def save(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), signature: str = "",
             bucket_by: Sequence[str] = (), buckets: int = 1) -> DataFrame:
        """Write a new version of a stage and return it read back.

        With `bucket_by`, rows are divided by these columns once and for all:
        joins and groups on them then need no shuffle.
        """
        version = self.new_version(name, signature)
        if bucket_by:
            df = df.repartition(buckets, *bucket_by)
            writer = df.write.bucketBy(buckets, *bucket_by).sortBy(*bucket_by).format("parquet").option("path", version)
            with small_parts(self.spark):
                writer.saveAsTable(_table_name(version))
            return self.spark.table(_table_name(version))
        with small_parts(self.spark):
            df.write.partitionBy(*partition_by).parquet(version)
        return self.spark.read.parquet(version)

    def load(self, name: str, bucket_by: Sequence[str] = (), buckets: int = 1) -> DataFrame:
        """The current version of a stage; `bucket_by` and `buckets` as it was saved."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"no complete version of {self.path(name)}")
        if not bucket_by:
            return self.spark.read.parquet(version)
        table = _table_name(version)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(version).schema)
            keys = ", ".join(bucket_by)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                           f"INTO {buckets} BUCKETS LOCATION '{version}'")
        return self.spark.table(table)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def is_current(self, name: str, signature: str) -> bool:
        """Whether the current version was made from what `signature` says."""
        version = self.current(name)
        return version is not None and version.endswith(f"-{signature}")

    def load_or_compute(self, name: str, compute: Callable[[], DataFrame], signature: str = "", **layout) -> DataFrame:
        """Reuse a stored stage if it has this signature (any, if none is given), else compute and store it."""
        if self.is_current(name, signature) if signature else self.exists(name):
            return self.load(name, **layout)
        return self.save(compute(), name, signature=signature, **layout)


def _table_name(version: str) -> str:
    return f"leadfunnel_{hashlib.sha1(version.encode()).hexdigest()}"


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
