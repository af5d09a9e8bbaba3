"""Spine jobs: the study grain and its profile features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions import scalars
from ..sources.stages import StageStore
from .study import LUMPED_COLUMNS, Study, StudyConfig

PROFILE_COLUMNS = ("opportunity_id", "contact_id", "territory", "classification", "presence", "erp", "lead_source",
                   "industry", "email_known", "revenue_bn", "employees_bucket", "department", "seniority",
                   "type_wholesale", "type_distributor", "type_retail", "type_manufacturing", "type_services")


def build_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active contact of an account paired with every eligible, in-cohort opportunity of that account.

    Stored for the feature jobs, which start from it while its inputs are unchanged.
    """
    return Study(spark, tables_dir).spine()


def bucket_breaks(spark: SparkSession) -> DataFrame:
    """The bucket breaks used by the profile, as a small table stored with the levels."""
    rows = [("revenue_bn", float(i * presets.REVENUE_STEP)) for i in range(int(presets.REVENUE_LIMIT / presets.REVENUE_STEP) + 1)]
    rows += [("employees_bucket", float(b)) for b in presets.EMPLOYEE_BREAKS]
    return spark.createDataFrame(rows, "bucket_kind string, break double")


def spine_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, lumped and bucketed account and contact features per spine row.

    The kept levels of the lumped columns and the bucket breaks are stored, so
    scoring maps new rows exactly as training did.
    """
    StageStore.for_inputs(spark, tables_dir).save(bucket_breaks(spark), "profile_breaks")
    return Study(spark, tables_dir, keep=["spine_profile"]).profile().select(*PROFILE_COLUMNS)


def lump_rare_levels(spark: SparkSession, tables_dir: str, min_count: int = presets.RARE_MIN_CONTACTS) -> DataFrame:
    """Rare levels of ERP system, lead source and industry replaced by `Other`.

    A level counts distinct spine contacts; NULL is a level too. The kept
    levels are stored per column for scoring.
    """
    return Study(spark, tables_dir, StudyConfig(rare_min_contacts=min_count)).profile().select("opportunity_id", "contact_id", *LUMPED_COLUMNS)


def revenue_bucket_to_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-billion revenue buckets whose last break is the largest multiple of 5e9 not above the maximum."""
    rows = Study(spark, tables_dir).profile_unlumped().select("opportunity_id", "contact_id", "annual_revenue_usd")
    top = rows.select(F.max("annual_revenue_usd")).scalar()
    last_break = F.floor(top / F.lit(presets.REVENUE_STEP)) * F.lit(presets.REVENUE_STEP)
    bucket = scalars.step_label(F.col("annual_revenue_usd"), presets.REVENUE_STEP, last_break, 1e9)
    return rows.withColumn("bucket", bucket)


def bucket_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and distinct contacts per revenue and employee bucket."""
    prof = Study(spark, tables_dir).profile_unlumped()
    stacked = prof.select("contact_id", F.explode(F.array(
        F.struct(F.lit("revenue_bn").alias("bucket_kind"), F.col("revenue_bn").alias("bucket"),
                 F.col("annual_revenue_usd").cast("double").alias("v")),
        F.struct(F.lit("employees_bucket").alias("bucket_kind"), F.col("employees_bucket").alias("bucket"),
                 F.col("number_of_employees").cast("double").alias("v")))).alias("_b"))
    return stacked.groupBy("_b.bucket_kind", "_b.bucket").agg(
        F.min("_b.v").alias("min_value"), F.max("_b.v").alias("max_value"),
        F.count_distinct("contact_id").alias("contacts"))


def grouped_split(spark: SparkSession, tables_dir: str, seed: int = presets.SPLIT_SEED,
                  train: float = presets.TRAIN_SHARE) -> DataFrame:
    """Train or test side per spine row, about 70/30 by account, every account on one side.

    The side depends only on the account id and the seed.
    """
    from ..operators.splits import grouped_split as split
    rows = Study(spark, tables_dir).spine().select("account_id", "opportunity_id", "contact_id")
    return split(rows, "account_id", train, seed)


def grouped_folds(spark: SparkSession, tables_dir: str, seed: int = presets.FOLD_SEED, k: int = presets.N_FOLDS,
                  split_seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Ten cross-validation folds over the training side, each account whole in one fold."""
    from ..operators.splits import grouped_folds as folds
    train = grouped_split(spark, tables_dir, split_seed).where(F.col("side") == "train").drop("side")
    return folds(train, "account_id", k, seed)
