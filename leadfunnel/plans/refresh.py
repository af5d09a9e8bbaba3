"""Keeping the stored tables of the study up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .study import RECIPES, Study

# Steps between the reported tables.
INTERNAL = ("profile_levels", "classified_events", "marketing_counts")


def refresh_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored tables, from snapshots to modelling table, up to date and report each.

    Only tables that a change of the inputs, settings or rules affects are
    written again, each from the stored tables before it. Until a table's new
    version is complete, and if writing it fails, the last one stays current.
    `rebuilt` tells whether this run wrote the table.
    """
    study = Study(spark, tables_dir, keep=list(RECIPES))
    build = {
        "account_snapshot": lambda: study.accounts(None), "contact_snapshot": lambda: study.contacts(None),
        "opportunity_snapshot": lambda: study.opportunities(None), "load_sales_activities": study.sales_activities,
        "load_event_visits": study.event_visits, "load_marketing_events": study.marketing_events, "build_spine": study.spine,
        "spine_profile": study.profile, "sales_features": study.sales_features, "enrich_events": study.enriched_events,
        "modelling_table_counts": study.feature_table,
    }
    rows = [(name, build[name]().count(), not study.is_stored(name)) for name in RECIPES if name not in INTERNAL]
    return spark.createDataFrame(rows, "stage string, rows bigint, rebuilt boolean")
