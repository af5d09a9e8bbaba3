"""Checks of the source tables before a study run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stages import StageStore
from ..sources.tables import read_table

VERSIONED = {"crm_accounts": "account_id", "crm_contacts": "contact_id", "crm_opportunities": "opportunity_id"}
# Columns with ids, and the column in which each id should occur.
REFERENCES = (
    ("crm_accounts", "parent_account_id", "crm_accounts", "account_id"),
    ("crm_contacts", "account_id", "crm_accounts", "account_id"),
    ("crm_opportunities", "account_id", "crm_accounts", "account_id"),
    ("event_visits", "contact_id", "crm_contacts", "contact_id"),
    ("mkt_activities", "lead_id", "crm_contacts", "lead_id"),
    ("stage_dates", "opportunity_id", "crm_opportunities", "opportunity_id"),
    ("mkt_attributes", "activity_id", "mkt_activities", "id"),
    ("mkt_activities", "activity_type_id", "activity_types", "activity_type_id"),
)
# What a sales activity is about, by its id_type.
TARGETS = {"account": ("crm_accounts", "account_id"), "contact": ("crm_contacts", "contact_id"),
           "opportunity": ("crm_opportunities", "opportunity_id")}


def plain_id(column: str | Column) -> Column:
    """An id as text; upper and lower case are the same."""
    return F.upper((F.col(column) if isinstance(column, str) else column).cast("string"))


def version_findings(history: DataFrame, key: str) -> DataFrame:
    """Versions tested per finding, with `failed`: those that end before they start, and those valid together with another."""
    start, end = F.col("valid_from"), F.col("valid_to")
    reversed_ = F.coalesce(end <= start, F.lit(False))
    by_start = Window.partitionBy(plain_id(key)).orderBy("valid_from")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.bool_or(end.isNull()).over(earlier), F.lit(False))
    overlap = open_before | F.coalesce(F.max(end).over(earlier) > start, F.lit(False)) | F.coalesce(
        (F.lead("valid_from").over(by_start) < end) | (F.lead("valid_from").over(by_start).isNotNull() & end.isNull()), F.lit(False))
    return history.select("*", F.lit("reversed").alias("finding"), reversed_.alias("failed")).unionByName(
        history.where(~reversed_).select("*", F.lit("overlap").alias("finding"), overlap.alias("failed")))


def with_orphans(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """Rows with an id, with `failed`: whether the id is missing in `ids` (id).

    Each different id is looked up once, so that a frequent one doesn't burden a task.
    """
    keyed = rows.withColumn("_id", key).where(F.col("_id").isNotNull())
    missing = keyed.select("_id").distinct().join(ids, F.col("_id") == F.col("id"), "left_anti").withColumn("_missing", F.lit(True))
    return keyed.join(missing, "_id", "left").withColumn("failed", F.coalesce("_missing", F.lit(False))).drop("_id", "_missing")


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that overlap or end before they start, and ids that lead nowhere: rows tested and failed per finding.

    Every failing row is written to the stored table `audit/quarantine` with its
    finding, its subject and the row as JSON. Exact repeated rows count once.
    """
    tables = {}

    def table(name: str) -> DataFrame:
        if name not in tables:
            tables[name] = read_table(spark, tables_dir, name).distinct()
        return tables[name]

    def ids(name: str, column: str) -> DataFrame:
        return read_table(spark, tables_dir, name).select(plain_id(column).alias("id")).distinct()

    def reported(tested: DataFrame, subject: str, columns: list[str]) -> DataFrame:
        row = F.when(F.col("failed"), F.to_json(F.struct(*columns)))
        return tested.select("finding", F.lit(subject).alias("subject"), "failed", row.alias("row"))

    parts = [reported(version_findings(table(t), key), t, table(t).columns) for t, key in VERSIONED.items()]
    for name, column, other, other_column in REFERENCES:
        tested = with_orphans(table(name), plain_id(column), ids(other, other_column)).withColumn("finding", F.lit("orphan"))
        parts.append(reported(tested, f"{name}.{column}", table(name).columns))
    typed = reduce(DataFrame.unionByName, [ids(*target).select(F.concat(F.lit(f"{kind} "), "id").alias("id")) for kind, target in TARGETS.items()])
    activities = table("crm_activities").where(F.col("id_type").isin(*TARGETS))
    tested = with_orphans(activities, F.concat("id_type", F.lit(" "), plain_id("regarding_id")), typed).withColumn("finding", F.lit("orphan"))
    parts.append(reported(tested, "crm_activities.regarding_id", activities.columns))

    store = StageStore.for_inputs(spark, tables_dir)
    found = reduce(DataFrame.unionByName, parts)
    # All tests run once: rows that pass shrink to a number per subject, and both results are read from this table.
    tested = store.save(found.groupBy("finding", "subject", "failed", "row").agg(F.count(F.lit(1)).alias("n")), "audit/tested")
    counts = tested.groupBy("finding", "subject").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("failed"))
    # Different rows can look alike as JSON.
    copies = F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))
    store.save(tested.where("failed").select("finding", "subject", "row", copies).drop("col"), "audit/quarantine")
    subjects = [(f, t) for t in VERSIONED for f in ("reversed", "overlap")]
    subjects += [("orphan", f"{r[0]}.{r[1]}") for r in REFERENCES] + [("orphan", "crm_activities.regarding_id")]
    listed = spark.createDataFrame(subjects, "finding string, subject string")
    return listed.join(counts, ["finding", "subject"], "left").fillna(0, ["rows", "failed"])
