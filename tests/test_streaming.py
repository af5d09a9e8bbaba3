"""Streaming jobs resume from their checkpoints: a second run neither loses nor repeats rows."""

import os

from leadfunnel import presets
from leadfunnel.streaming import events as streams


def test_rerun_is_idempotent(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    first = sorted(streams.stream_marketing_events(spark, tables).collect())
    again = sorted(streams.stream_marketing_events(spark, tables).collect())
    assert first == again and len({r.id for r in first}) == len(first)
    counts = sorted(streams.stream_lead_daily_counts(spark, tables).collect())
    assert counts == sorted(streams.stream_lead_daily_counts(spark, tables).collect())
    by_key = {}
    for r in first:
        if r.lead_id is not None and r.activity_date is not None:
            key = (r.lead_id, r.activity_date.date(), r.polarity)
            by_key[key] = by_key.get(key, 0) + 1
    assert {(r.lead_id, r.day, r.polarity): r.n for r in counts} == by_key


def test_table_stored_as_a_folder_of_files(spark, data_root, tmp_path):
    tables = str(tmp_path / "tables")
    source = spark.read.parquet(os.path.join(data_root, "odd", "mkt_activities.parquet"))
    source.repartition(5).write.parquet(os.path.join(tables, "mkt_activities"))
    got = streams.stream_marketing_events(spark, tables).collect()
    deny = set(presets.DENIED_ACTIVITY_TYPES)
    want = {r.id for r in source.collect() if r.activity_type_id not in deny}
    assert len(got) == len({r.id for r in got}) and {r.id for r in got} == want


def test_daily_counts_read_the_same_after_compaction(spark, data_root, tmp_path):
    tables = str(tmp_path / "tables")
    os.makedirs(tables)
    source = spark.read.parquet(os.path.join(data_root, "odd", "mkt_activities.parquet"))
    source.write.parquet(os.path.join(tables, "mkt_activities"))
    plain = sorted(streams.stream_lead_daily_counts(spark, tables, compact_every=10**9).collect())
    compacted = sorted(streams.stream_lead_daily_counts(spark, tables, compact_every=1).collect())
    store = streams.StageStore.for_inputs(spark, tables)
    assert streams._numbered_folders(spark, store.path("streams/daily_counts/compacted"), "upto=")
    assert plain == compacted and plain
    source.limit(5).write.mode("append").parquet(os.path.join(tables, "mkt_activities"))
    again = sorted(streams.stream_lead_daily_counts(spark, tables, compact_every=10**9).collect())
    events = streams.stream_marketing_events(spark, tables).collect()
    by_key = {}
    for r in events:
        if r.lead_id is not None and r.activity_date is not None:
            key = (r.lead_id, r.activity_date.date(), r.polarity)
            by_key[key] = by_key.get(key, 0) + 1
    assert {(r.lead_id, r.day, r.polarity): r.n for r in again} == by_key
