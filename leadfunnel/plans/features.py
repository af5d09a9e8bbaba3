"""Feature table jobs: recency features and the modelling table variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..operators import splits, stats
from ..operators.reshape import unpivot_features
from ..sources.stages import StageStore
from .study import (
    CHANNEL_CELLS, CHARACTERISTIC_CELLS, FEATURE_TABLES, PROFILE_FEATURES, RECENCY_CELLS, SALES_FEATURES, SCORING, Study,
)


def recency_levels(spark: SparkSession) -> DataFrame:
    """The declared pivot levels of the recency features."""
    rows = [(pol, prefix, r, f"{prefix}_{r}") for pol, prefix in presets.POLARITY_PREFIX for r in presets.RECENCY_LEVELS]
    rows = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "position int, polarity string, prefix string, recency string, column_name string")


def lead_recency_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead and opportunity: positive and negative event counts in each recency bucket, plus the label.

    The declared pivot levels are stored next to the table.
    """
    store = StageStore.for_inputs(spark, tables_dir)
    store.save(recency_levels(spark), "recency_levels")
    return store.save(Study(spark, tables_dir).recency_features(), "recency_features")


def new_cohort_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency features for opportunities created after the snapshot, from current versions.

    The columns follow the stored pivot levels of the training table.
    """
    store = StageStore.for_inputs(spark, tables_dir)
    cols = list(RECENCY_CELLS)
    if store.exists("recency_levels"):
        levels = store.load("recency_levels").orderBy("position").select("column_name")
        cols = [r["column_name"] for r in levels.collect()]
    feats = Study(spark, tables_dir, SCORING).recency_features()
    return feats.select("lead_id", "opportunity_id", *cols, "qo")


def _modelling_table(spark: SparkSession, tables_dir: str, marketing: str, iteration: str) -> DataFrame:
    table = Study(spark, tables_dir, keep=FEATURE_TABLES).feature_table(marketing)
    return StageStore.for_inputs(spark, tables_dir).save(table, f"modelling_table/{iteration}")


def modelling_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled modelling table with event counts by polarity and traffic channel per spine row.

    The stored table also holds the profile and sales features; ids other than
    the keys and dates are dropped.
    """
    stored = Study(spark, tables_dir, keep=[*FEATURE_TABLES, "modelling_table_counts"]).feature_table("counts")
    return stored.select("account_id", "opportunity_id", "contact_id", "qo", *CHANNEL_CELLS)


def modelling_table_binary(spark: SparkSession, tables_dir: str, iteration: str = "binary") -> DataFrame:
    """The modelling table with a 0/1 flag per polarity and channel instead of counts."""
    stored = _modelling_table(spark, tables_dir, "binary", iteration)
    return stored.select("account_id", "opportunity_id", "contact_id", "qo",
                         *[F.col(c).cast("int").alias(c) for c in CHANNEL_CELLS])


def modelling_table_any_activity(spark: SparkSession, tables_dir: str, iteration: str = "any_activity") -> DataFrame:
    """The modelling table with one flag for any sales touch and one for any marketing event."""
    stored = _modelling_table(spark, tables_dir, "any_activity", iteration)
    return stored.select("opportunity_id", "contact_id", "has_sales", "has_marketing", "qo")


def modelling_table_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recency features in long form, one row per pair and feature, NULL counts as 0."""
    feats = Study(spark, tables_dir).recency_features()
    long = unpivot_features(feats, ["lead_id", "opportunity_id", "qo"], RECENCY_CELLS, nulls="zero")
    return long.select("lead_id", "opportunity_id", "variable", F.col("value").cast("bigint"), "qo")


def sales_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five sales-touch counts per spine row before conversion, stored for the modelling tables."""
    return Study(spark, tables_dir, keep=["sales_features"]).sales_features()


def modelling_table_by_characteristic(spark: SparkSession, tables_dir: str,
                                      characteristics: Sequence[str] = tuple(CHARACTERISTIC_CELLS),
                                      iteration: str = "characteristics") -> DataFrame:
    """The labelled modelling table with event counts by recency, activity type, page topic and content type.

    Each event of a row counts once per characteristic. `characteristics`
    chooses the columns returned; the stored table has all of them, beside the
    profile and sales features.
    """
    stored = _modelling_table(spark, tables_dir, "characteristics", iteration)
    return stored.select("account_id", "opportunity_id", "contact_id", "qo",
                         *[f"{c}_{level}" for c in characteristics for level in CHARACTERISTIC_CELLS[c]])


def last_event_recency_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency features measured back from the pair's last event, whether it converted or not.

    `lead_recency_features` measures converted pairs from their conversion, so
    its recency tells part of the label; this one doesn't. `moved` counts the
    events for which the two differ.
    """
    return Study(spark, tables_dir).last_event_recency()


def feature_distributions(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """How every model feature is distributed over the training rows, beside all modelling rows."""
    table = splits.grouped_split(Study(spark, tables_dir).feature_table("counts"), "account_id")
    return stats.level_distribution(table, [*PROFILE_FEATURES, *SALES_FEATURES, *CHANNEL_CELLS],
                                    {"train_rows": F.col("side") == "train", "all_rows": F.lit(True)}, bins)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model feature has moved between the study's rows and the new opportunities to be scored.

    `shift` is half the summed difference of the values' shares, from 0 (equal)
    to 1 (no value in common); `unseen` counts new rows with a value that no old
    row has. Shares of an empty set are NULL.
    """
    study = Study(spark, tables_dir)
    sets = {"old": study.feature_table("counts"), "new": Study(spark, tables_dir, SCORING).feature_table("counts", study.kept_levels())}
    features = [*PROFILE_FEATURES, *SALES_FEATURES, *CHANNEL_CELLS]
    counts = None
    for name, table in sets.items():
        values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]))
        part = table.select(values.alias("v")).groupBy("v.feature", "v.value").agg(F.count(F.lit(1)).alias("n")).withColumn("set", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    old, new = (F.sum(F.when(F.col("set") == s, F.col("n")).otherwise(0)) for s in sets)
    per_value = counts.groupBy("feature", "value").agg(old.alias("old"), new.alias("new"))
    totals = per_value.groupBy("feature").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    shares = per_value.join(totals, "feature").withColumns({
        s: F.try_divide(F.col(s).cast("double"), F.col(f"all_{s}")) for s in sets} | {"unseen": F.when(F.col("old") == 0, F.col("new")).otherwise(0)})
    missing = F.col("value").isNull()
    found = shares.groupBy("feature").agg(
        (F.sum(F.abs(F.col("old") - F.col("new"))) / 2).alias("shift"),
        *[F.when(F.max(f"all_{s}") > 0, F.coalesce(F.sum(F.when(missing, F.col(s))), F.lit(0.0))).alias(f"missing_{s}") for s in sets],
        F.sum("unseen").alias("unseen"))
    listed = spark.createDataFrame([(f,) for f in features], "feature string")
    return listed.join(found, "feature", "left").fillna(0, ["unseen"])
