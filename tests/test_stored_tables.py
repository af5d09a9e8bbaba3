"""Stored tables are reused while nothing they depend on changes, and survive failed writes."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from leadfunnel.plans import events, features, snapshots, spine
from leadfunnel.plans.refresh import refresh_study
from leadfunnel.plans.study import FEATURE_TABLES, Study, StudyConfig
from leadfunnel.sources.stages import PART_SIZE_CONF, StageStore


@pytest.fixture
def tables(data_root, tmp_path):
    """A copy of the tables that a test may change."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(os.path.join(data_root, "sf0.001")):
        if name.startswith(("crm_", "mkt_", "stage_", "event_visits", "activity_types")):
            shutil.copyfile(os.path.join(data_root, "sf0.001", name), folder / name)
    return str(folder)


def change(tables, name, where="true", columns="*"):
    """Replace a table by its rows that meet `where`."""
    path = f"{tables}/{name}.parquet"
    duckdb.execute(f"COPY (SELECT {columns} FROM '{path}' WHERE {where}) TO '{path}.new' (FORMAT parquet)")
    os.replace(f"{path}.new", path)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def test_refresh_rebuilds_only_what_a_change_affects(spark, tables):
    first = {r["stage"]: r for r in refresh_study(spark, tables).collect()}
    assert len(first) == 11 and all(r["rebuilt"] for r in first.values())
    assert first["build_spine"]["rows"] == first["modelling_table_counts"]["rows"] > 0
    again = {r["stage"]: r for r in refresh_study(spark, tables).collect()}
    assert not any(r["rebuilt"] for r in again.values())
    assert {k: r["rows"] for k, r in again.items()} == {k: r["rows"] for k, r in first.items()}
    change(tables, "event_visits", "priority = 'Hot'")
    third = {r["stage"]: r for r in refresh_study(spark, tables).collect()}
    assert {k for k, r in third.items() if r["rebuilt"]} == {"load_event_visits", "sales_features", "modelling_table_counts"}
    assert third["load_event_visits"]["rows"] < first["load_event_visits"]["rows"]
    assert features.modelling_table_counts(spark, tables).count() == first["build_spine"]["rows"]


def test_a_later_job_starts_from_stored_tables(spark, tables):
    n = events.enrich_events(spark, tables).count()
    later = features.lead_recency_features(spark, tables)
    study = Study(spark, tables)
    read = plan(study.recency_features())
    assert "mkt_activities" not in read and "crm_contacts" not in read and study.is_stored("enrich_events")
    assert later.count() > 0
    # Other settings have tables of their own.
    assert not Study(spark, tables, StudyConfig(denied_types=(1,))).is_stored("enrich_events")
    change(tables, "mkt_activities", "id % 2 = 0")
    assert not Study(spark, tables).is_stored("enrich_events") and Study(spark, tables).is_stored("build_spine")
    assert events.enrich_events(spark, tables).count() < n


def test_feature_tables_are_joined_without_a_shuffle(spark, tables):
    refresh_study(spark, tables)
    study = Study(spark, tables)
    joined = study._features("counts", None)
    assert "Exchange" not in plan(joined).replace("BroadcastExchange", "")
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, study.feature_table("counts").collect()), key=str)


def test_tasks_get_small_shares_while_a_stage_is_written(spark, tmp_path):
    before = spark.conf.get(PART_SIZE_CONF)
    numbers = spark.range(4_000_000).select(*[F.xxhash64("id", F.lit(i)).alias(f"x{i}") for i in range(4)]).repartition("x0")
    stored = StageStore(spark, "parts", root=str(tmp_path)).save(numbers, "t")
    # 128 MB, for which four cores would get one merged part each.
    assert len(stored.inputFiles()) == 8 and stored.count() == 4_000_000
    assert spark.conf.get(PART_SIZE_CONF) == before


def test_the_last_complete_version_counts(spark, tmp_path):
    store = StageStore(spark, "versions", root=str(tmp_path))
    one, two = spark.range(3), spark.range(5)
    reading = store.save(one, "t")
    with pytest.raises(Exception, match="(?i)division|divide"):
        store.save(spark.range(5).selectExpr("id / (id - 3) as x"), "t")
    assert store.load("t").count() == 3
    store.save(two, "t")
    # What was read before the rerun can still be read.
    assert store.load("t").count() == 5 and reading.count() == 3
    assert store.load_or_compute("t", lambda: spark.range(7), "made-from-a").count() == 7
    assert store.load_or_compute("t", lambda: spark.range(8), "made-from-a").count() == 7
    assert store.load_or_compute("t", lambda: spark.range(9), "made-from-b").count() == 9
    with pytest.raises(FileNotFoundError):
        store.load("missing")


def test_all_account_columns_are_returned(spark, tables):
    from leadfunnel.sources.schemas import CRM_ACCOUNTS
    found = snapshots.account_snapshot(spark, tables)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in CRM_ACCOUNTS][:-2]


def test_events_without_a_type(spark, tables):
    change(tables, "mkt_activities", columns="* REPLACE (CASE WHEN id % 7 > 0 THEN activity_type_id END AS activity_type_id)")
    assert events.enrich_events(spark, tables).where("activity_type_id is null").count() > 0
    assert spine.build_spine(spark, tables).count() > 0


def test_large_tables_are_not_gathered_on_the_driver(spark, tables):
    study = Study(spark, tables)
    for table in (study.cohort_opportunities(), study.marketing_counts()):
        assert "BroadcastHashJoin" not in plan(table)


def test_counts_per_target_are_not_gathered_on_the_driver(spark, tables):
    study = Study(spark, tables)
    # Built instead of stored, so that their joins show in the plan.
    study.keep -= set(FEATURE_TABLES)
    assert "BroadcastHashJoin" not in plan(study.marketing_counts())
    counts = study.sales_features()
    counts.collect()
    assert "BroadcastHashJoin" not in plan(counts)


def test_model_jobs_store_the_feature_tables(spark, tables):
    Study(spark, tables).feature_table("binary")
    later = Study(spark, tables)
    assert all(later.is_stored(name) for name in ("spine_profile", "sales_features", "marketing_counts"))
