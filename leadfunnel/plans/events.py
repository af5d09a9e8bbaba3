"""Marketing event jobs: loading, attribute pivot, classification and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .study import Study

ENRICHED_COLUMNS = ("id", "lead_id", "opportunity_id", "activity_type_id", "activity_date", "recency_days",
                    "recency", "polarity")


def load_marketing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated events of kept activity types with their type name.

    Stored partitioned by activity month, so date-bounded reads prune files.
    """
    return Study(spark, tables_dir, keep=["load_marketing_events"]).marketing_events()


def pivot_activity_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute rows widened to one column per declared attribute name."""
    return Study(spark, tables_dir).attributes()


def marketing_event_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic source, medium and channel per event, from its query string and referrer."""
    return Study(spark, tables_dir).event_channels().select("activity_id", "source", "medium", "source_medium",
                                                            "channel")


def marketing_event_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page topic per event from its webpage URL."""
    return Study(spark, tables_dir).event_channels().select("activity_id", "webpage_url", "topic")


def marketing_event_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content type per event from its webpage URL and primary attribute value."""
    return Study(spark, tables_dir).event_content().select("id", "content_type")


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept event paired with each opportunity of its lead up to conversion, with recency and polarity.

    The stored stage also carries channel, topic and content type per pair.
    """
    return Study(spark, tables_dir, keep=["enrich_events"]).enriched_events().select(*ENRICHED_COLUMNS)
