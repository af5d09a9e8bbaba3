"""Snapshot jobs: the version of each entity valid at the end of the snapshot period.

Each job stores the full snapshot (all source columns) as a stage table for
later jobs. Accounts are returned with all columns, contacts and opportunities
with those that the study reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .study import Study, StudyConfig

CONTACT_COLUMNS = ("contact_id", "account_id", "lead_id", "department", "seniority", "contact_erp_system",
                   "status_code", "deleted_on")
OPPORTUNITY_COLUMNS = ("opportunity_id", "account_id", "state", "sales_process", "creation_source", "primary_bu",
                       "process_stage", "created_on", "deleted_on")


def account_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts as they stood at the end of the snapshot period, one row per account."""
    return Study(spark, tables_dir, keep=["account_snapshot"]).accounts(None)


def contact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts at the end of the snapshot period, account ids upper-cased, one row per contact."""
    return Study(spark, tables_dir, keep=["contact_snapshot"]).contacts(None).select(*CONTACT_COLUMNS)


def opportunity_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunities at the end of the snapshot period, one row per opportunity."""
    return Study(spark, tables_dir, keep=["opportunity_snapshot"]).opportunities(None).select(*OPPORTUNITY_COLUMNS)


def eligible_opportunities(spark: SparkSession, tables_dir: str, deny_accounts: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot opportunities that pass the business eligibility rules."""
    study = Study(spark, tables_dir, StudyConfig(deny_accounts=tuple(deny_accounts)))
    return study.eligible_opportunities().select("opportunity_id", "account_id", "created_on")
