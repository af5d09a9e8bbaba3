"""Sales activity and event visit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import strict_mean
from ..operators.filters import sales_activity_drop_counts
from ..sources.stages import StageStore
from .study import Study


def load_sales_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated sales activities up to the snapshot day.

    Also stores how many input rows each validation rule drops.
    """
    study = Study(spark, tables_dir, keep=["load_sales_activities"])
    StageStore.for_inputs(spark, tables_dir).save(sales_activity_drop_counts(study.table("crm_activities"), study.cfg.activity_limit),
               "sales_activity_drops")
    return study.sales_activities()


def load_event_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event registrations that count as visits, up to the snapshot day."""
    return Study(spark, tables_dir, keep=["load_event_visits"]).event_visits().select(
        "activity_id", "contact_id", "priority", "subscription_status", "non_attendance_reason", "created_on")


def sales_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target, type and state: distinct admitted activities and mean call duration over admitting rows."""
    return Study(spark, tables_dir).sales_activity_summary()


def mean_call_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target, the unweighted mean of its per-state phone-call means (NULL if any is NULL)."""
    summary = Study(spark, tables_dir).sales_activity_summary().where(F.col("activity_type") == "phonecall")
    return summary.groupBy("regarding_id").agg(strict_mean(F.col("mean_duration")).alias("mean_duration"))


def attendance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visits per contact, subscription status and non-attendance reason."""
    visits = Study(spark, tables_dir).event_visits()
    return visits.groupBy("contact_id", "subscription_status", "non_attendance_reason").agg(
        F.count_distinct("activity_id").alias("n"))
