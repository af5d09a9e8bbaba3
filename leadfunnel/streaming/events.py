"""Continuous ingestion of marketing events and running daily counts per lead.

Two Structured Streaming queries, each with its own checkpoint:

1. Ingestion reads the marketing activity files as a stream (in file order),
   drops denied activity types, keeps each event id once however late or how
   often it arrives (keyed de-duplication state), tags polarity, and appends
   to a stored event table through the exactly-once file sink.
2. Daily counts read that event table as a stream, count events per lead,
   day and polarity with a 60-day watermark on the event time, and upsert the
   counts: every micro-batch writes its updated counts under its batch id
   (replacing that batch's output if it is replayed), and the current table
   takes the latest value per key.

A restart resumes from the checkpoints, so no event is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions.scalars import polarity
from ..operators.filters import filter_activity_types
from ..sources.schemas import MKT_ACTIVITIES
from ..sources.stages import StageStore
from ..sources.tables import table_path

EVENT_COLUMNS = ("id", "lead_id", "activity_type_id", "activity_date", "polarity")
LATENESS = "60 days"
# Batches of daily-count updates after which the current counts are written as a new snapshot.
COMPACT_EVERY = 100
# Files taken per micro-batch, oldest first; each batch commits the de-duplication state once.
FILES_PER_TRIGGER = 64


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def event_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The marketing activity table read as a stream of its files, oldest first.

    A table stored as a folder is streamed as the folder, so new part files in
    it are picked up. A table stored as single files next to the other tables
    (`mkt_activities*.parquet`) is streamed through a name filter on their
    folder, so later extracts named that way are picked up.
    """
    reader = (spark.readStream.schema(MKT_ACTIVITIES)
              .option("maxFilesPerTrigger", files_per_trigger)
              .option("latestFirst", "false"))
    path = table_path(tables_dir, "mkt_activities")
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "mkt_activities*.parquet").parquet(tables_dir)


def clean_events(stream: DataFrame, deny=presets.DENIED_ACTIVITY_TYPES) -> DataFrame:
    """Kept activity types, each id once, with polarity."""
    kept = filter_activity_types(stream, deny).dropDuplicates(["id"])
    return kept.select("id", "lead_id", "activity_type_id", "activity_date",
                       polarity(F.col("activity_type_id")).alias("polarity"))


def stream_marketing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all available marketing events into the stored event table and return that table."""
    store = StageStore.for_inputs(spark, tables_dir)
    out, checkpoint = store.path("streams/events/table"), store.path("streams/events/checkpoint")
    query = (clean_events(event_stream(spark, tables_dir)).writeStream
             .format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(clean_events_schema(spark)).parquet(out)


def clean_events_schema(spark: SparkSession):
    return spark.createDataFrame([], "id bigint, lead_id bigint, activity_type_id int, activity_date timestamp_ntz, "
                                     "polarity string").schema


def event_instant(ts_ntz):
    """A wall-clock timestamp read as UTC, as the instant type that watermarks require.

    Day windows on it start at midnight of the wall-clock date, whatever the
    session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts_ntz))


def _upsert_batch(updates_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{updates_path}/batch_id={batch_id}"))
    return write


def _numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers N of the complete `<prefix>N` folders directly under `path`."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    numbers = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                numbers.append(int(name[len(prefix):]))
    return sorted(numbers)


def current_counts(spark: SparkSession, updates_path: str, compacted_path: str | None = None) -> DataFrame:
    """Latest count per (lead, day, polarity): the newest compacted snapshot, updated by the batches after it.

    Batches up to the snapshot's batch id are not read; the batch id is the
    folder name, so the filter prunes whole folders.
    """
    columns = "lead_id bigint, day date, polarity string, n bigint, batch_id int"
    if _numbered_folders(spark, updates_path, "batch_id="):
        updates = spark.read.parquet(updates_path).select(
            "lead_id", "day", "polarity", F.col("n").cast("bigint"), F.col("batch_id").cast("int"))
    else:
        updates = spark.createDataFrame([], columns)
    snapshots = _numbered_folders(spark, compacted_path, "upto=") if compacted_path else []
    if snapshots:
        upto = snapshots[-1]
        base = spark.read.parquet(f"{compacted_path}/upto={upto}").select(
            "lead_id", "day", "polarity", F.col("n").cast("bigint"), F.lit(upto).alias("batch_id"))
        updates = updates.where(F.col("batch_id") > F.lit(upto)).unionByName(base)
    latest = updates.groupBy("lead_id", "day", "polarity").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("lead_id", "day", "polarity", F.col("n").cast("bigint"))


def compact_counts(spark: SparkSession, updates_path: str, compacted_path: str, every: int) -> int | None:
    """Write the current counts as a new snapshot once `every` batches have arrived since the last one.

    The snapshot is a new folder named by the last batch it covers; earlier
    snapshots and batch folders are left in place, and a folder that already
    exists is never written over. Returns that batch id, or None when no
    snapshot was written.
    """
    batches = _numbered_folders(spark, updates_path, "batch_id=")
    snapshots = _numbered_folders(spark, compacted_path, "upto=")
    newer = [b for b in batches if not snapshots or b > snapshots[-1]]
    if not newer or len(newer) < every:
        return None
    upto = newer[-1]
    target = f"{compacted_path}/upto={upto}"
    jvm = spark.sparkContext._jvm
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    if target_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target_path):
        return None  # an unfinished snapshot of an earlier run; the next batch gets a new folder
    current_counts(spark, updates_path, compacted_path).write.parquet(target)
    return upto


def stream_lead_daily_counts(spark: SparkSession, tables_dir: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Daily positive and negative event counts per lead, kept current as events arrive (up to 60 days late)."""
    store = StageStore.for_inputs(spark, tables_dir)
    events_path = store.path("streams/events/table")
    stream_marketing_events(spark, tables_dir)
    events = spark.readStream.schema(clean_events_schema(spark)).parquet(events_path)
    dated = events.where(F.col("lead_id").isNotNull() & F.col("activity_date").isNotNull())
    dated = dated.withColumn("event_time", event_instant(F.col("activity_date"))).withColumn(
        "day", F.to_date("activity_date"))
    counts = (dated.withWatermark("event_time", LATENESS)
              .groupBy("lead_id", "day", F.window("event_time", "1 day").alias("w"), "polarity")
              .agg(F.count(F.lit(1)).alias("n"))
              .select("lead_id", "day", "polarity", "n"))
    updates = store.path("streams/daily_counts/updates")
    query = (counts.writeStream.outputMode("update").foreachBatch(_upsert_batch(updates))
             .option("checkpointLocation", store.path("streams/daily_counts/checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    compacted = store.path("streams/daily_counts/compacted")
    compact_counts(spark, updates, compacted, compact_every)
    return current_counts(spark, updates, compacted)
