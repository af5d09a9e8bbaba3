"""Shuffled shards of a corpus that is larger than any machine's memory.

A first pass scatters the rows by a seeded hash into buckets that each fit into
a task's memory. A second pass shuffles every bucket there (Fisher-Yates) and
writes it. One bucket after the other, the rows are then in uniformly random
order, and equal stretches of this order are the shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import corpus_table, run_folder, stored

SHARDS = 40
# Text bytes of one bucket. A task holds a bucket about three times.
BUCKET_BYTES = 64 << 20
ROW_BYTES = 16
# Rows that a task hands back at once.
ROWS_OUT = 1000


def row_size() -> F.Column:
    """Bytes of a document: its text in UTF-8 and a fixed share for the other columns."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def scattered(docs: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Deal the rows to `buckets` partitions by a hash, which stays with each row as `_key`.

    The hash covers the row's partition too, so that even a row that is
    repeated very often spreads over buckets.
    """
    keyed = docs.withColumn("_key", F.xxhash64(F.lit(seed), F.spark_partition_id(), "doc_id", "text"))
    return keyed.repartitionById(buckets, F.pmod("_key", F.lit(buckets)).cast("int"))


def shuffled_buckets(scattered_docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle each partition in memory; adds `_bucket` and the row's `_place` in it.

    A task that runs again gives the same order, whatever order its rows arrive in.
    """
    names = [c for c in scattered_docs.columns if c != "_key"]

    def shuffle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table, bucket = pa.Table.from_batches(parts), TaskContext.get().partitionId()
        order = np.argsort(table["_key"].to_numpy(), kind="stable")
        np.random.default_rng([seed, bucket]).shuffle(order)  # Fisher-Yates
        for at in range(0, len(order), ROWS_OUT):
            rows = table.select(names).take(order[at:at + ROWS_OUT])
            rows = rows.append_column("_bucket", pa.array(np.full(rows.num_rows, bucket, np.int32)))
            rows = rows.append_column("_place", pa.array(np.arange(at, at + rows.num_rows)))
            yield from rows.combine_chunks().to_batches()

    schema = scattered_docs.drop("_key").schema.add("_bucket", "integer").add("_place", "long")
    return scattered_docs.mapInArrow(shuffle, schema)


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put the rows of `docs` (doc_id, text and any others) in random order into `shards` shards.

    Returns all columns with `shard` (from 0) and `slot`, the row's place in
    it (from 0, without gaps); columns of these names are replaced. The shards'
    row counts differ by one at most. The same stored table, seed and bucket
    size give the same shards. Every row is kept, also repeated ones and those
    without id or text; with fewer rows than shards, some shards stay empty.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(row_size())).first()[0] or 0
    mixed = scattered(docs, max(1, -(-total // bucket_bytes)), seed)
    written = stored(shuffled_buckets(mixed, seed), run_folder(docs.sparkSession, "shards"), "buckets")
    # One row per bucket from here on.
    counts = written.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin"),
                           F.sum("_n").over(Window.partitionBy()).alias("_rows"))
    placed = written.join(begins, "_bucket").withColumn("_at", F.col("_begin") + F.col("_place"))
    shard = placed.withColumn("shard", F.expr(f"int(_at * {shards} div _rows)"))
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")
    return shard.withColumn("slot", F.col("_at") - first).select(*docs.columns, "shard", "slot")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document of the corpus, with its size and a checksum of its text."""
    placed = shuffled_shards(corpus_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", row_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
