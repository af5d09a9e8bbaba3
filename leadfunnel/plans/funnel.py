"""Funnel jobs: how opportunities move through the stages, what they were known to be, and which channels brought them."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_id
from ..functions.timing import fractional_days
from ..operators import ordered, stats
from ..operators.temporal import snapshot_as_of
from .study import Study

STAGES = ("psl", "sal", "qo", "deal")
ACCOUNT_PROFILE = ("territory_name", "account_classification", "online_presence", "erp_system", "lead_source", "industry",
                   "number_of_employees", "annual_revenue_usd")
CONTACT_PROFILE = ("department", "seniority", "contact_erp_system")
NO_CHANNEL = "none"


def monthly_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of funnel entry and stage: opportunities that entered and reached the stage, and the median days it took.

    A stage counts as reached when it has a date, whatever the other dates.
    """
    study = Study(spark, tables_dir)
    dates = study.table("stage_dates").select("opportunity_id", "deal_date")
    opps = study.cohort_opportunities().join(dates, "opportunity_id").select(
        F.trunc("psl_date", "month").alias("month"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), fractional_days(F.col("psl_date"), F.col(f"{s}_date"))
                                     .alias("days")) for s in STAGES])).alias("_s")).select("month", "_s.*")
    counts = opps.groupBy("month", "stage").agg(F.count(F.lit(1)).alias("entered"), F.count("days").alias("reached"))
    medians = ordered.exact_quantiles(opps, "days", [0.5], ["month", "stage"])
    return counts.join(medians, ["month", "stage"], "left").select(
        "month", "stage", "entered", "reached", (F.col("reached") / F.col("entered")).alias("rate"),
        F.col("quantile").alias("median_days"))


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit of each traffic channel for converted opportunities: by first touch, by last touch, and in equal shares.

    A touch is a dated event with a channel, up to conversion; of touches at the
    same time the smaller id is earlier. Opportunities without touches credit `none`.
    """
    study = Study(spark, tables_dir)
    touch = F.struct("activity_date", "id")
    touches = study.enriched_events().where((F.col("qo") == 1) & F.col("activity_date").isNotNull() & F.col("channel").isNotNull())
    # One row per opportunity and channel, so an opportunity has only as many rows as there are channels.
    per_channel = touches.groupBy("opportunity_id", "channel").agg(
        F.count(F.lit(1)).alias("_n"), F.min(touch).alias("_first"), F.max(touch).alias("_last"))
    whole = per_channel.groupBy("opportunity_id").agg(
        F.sum("_n").alias("_all"), F.min("_first").alias("_earliest"), F.max("_last").alias("_latest"))
    converted = study.spine().where(F.col("qo") == 1).select("opportunity_id").distinct()
    credit = converted.join(per_channel, "opportunity_id", "left").join(whole, "opportunity_id", "left")
    untouched = F.col("channel").isNull()
    return credit.groupBy(F.coalesce("channel", F.lit(NO_CHANNEL)).alias("channel")).agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count_if(untouched | (F.col("_first") == F.col("_earliest"))).alias("first_touch"),
        F.count_if(untouched | (F.col("_last") == F.col("_latest"))).alias("last_touch"),
        F.sum(F.coalesce(F.col("_n") / F.col("_all"), F.lit(1.0))).alias("linear"))


def activity_density_by_source(spark: SparkSession, tables_dir: str, points: int = 512) -> DataFrame:
    """Density of the mean marketing activity per account, by the opportunity's creation source and outcome.

    The activity of a spine row is its number of events up to conversion; rows without events are left out.
    """
    study = Study(spark, tables_dir)
    keys = ["lead_id", "opportunity_id"]
    totals = study.enriched_events().groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    sources = study.opportunities().select("opportunity_id", F.col("validated_creation_source").alias("source"))
    rows = study.spine().join(totals, keys).join(sources, "opportunity_id", "left")
    per_account = rows.groupBy("account_id", "source", "qo").agg(F.avg("_total").alias("_mean"))
    return stats.gaussian_density(per_account, "_mean", ["source", "qo"], points).select(
        "source", "qo", "position", "n", "point", "density")


def _known_at_entry(rows: DataFrame, history: DataFrame, key: str, of: list[str], name: str) -> DataFrame:
    """Per `of`, the version of `key` valid at its `psl_date` as the struct `name`; of several the one that starts last."""
    values = [c for c in history.columns if c not in (key, "valid_from", "valid_to")]
    valid = (F.col("valid_from") <= F.col("psl_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("psl_date")))
    return rows.join(history, key).where(valid).groupBy(*of).agg(F.max_by(F.struct(*values), "valid_from").alias(name))


def profile_at_funnel_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account and contact profile of each spine row as known at its PSL date.

    `changed` counts the profile values that differ from the training snapshot,
    which the model's features are made of.
    """
    study = Study(spark, tables_dir)
    accounts = study.table("crm_accounts").select(normalize_id(F.col("account_id")).alias("account_id"), *ACCOUNT_PROFILE,
                                                  "valid_from", "valid_to")
    contacts = study.table("crm_contacts").select("contact_id", *CONTACT_PROFILE, "valid_from", "valid_to")
    spine = study.spine().select("account_id", "opportunity_id", "contact_id", "psl_date")
    entered = spine.select("account_id", "opportunity_id", "psl_date").distinct()
    ids = ["opportunity_id", "contact_id"]

    def snapshot(history: DataFrame, key: str, values: tuple[str, ...], name: str) -> DataFrame:
        return snapshot_as_of(history, key, study.cfg.snapshot_end).select(key, F.struct(*values).alias(name))

    rows = (spine.join(_known_at_entry(entered, accounts, "account_id", ["opportunity_id"], "_account"), "opportunity_id", "left")
            .join(_known_at_entry(spine.drop("account_id"), contacts, "contact_id", ids, "_contact"), ids, "left")
            .join(snapshot(accounts, "account_id", ACCOUNT_PROFILE, "_account_later"), "account_id", "left")
            .join(snapshot(contacts, "contact_id", CONTACT_PROFILE, "_contact_later"), "contact_id", "left"))
    profile = [f"_account.{c}" for c in ACCOUNT_PROFILE] + [f"_contact.{c}" for c in CONTACT_PROFILE]
    changes = [(~F.col(c).eqNullSafe(F.col(c.replace(".", "_later.")))).cast("int") for c in profile]
    return rows.select(*ids, "psl_date", F.col("_account").isNotNull().alias("account_known"),
                       F.col("_contact").isNotNull().alias("contact_known"), *profile, reduce(add, changes).alias("changed"))


def time_to_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of opportunities still unconverted after each number of days in the funnel, per creation source.

    A Kaplan-Meier estimate: an opportunity that hasn't converted by the end of
    the snapshot period counts as at risk for as long as it was watched, so
    recent ones don't lower the share.
    """
    study = Study(spark, tables_dir)
    end = F.lit(study.cfg.snapshot_end).cast("timestamp_ntz")
    dates = study.table("stage_dates").select("opportunity_id", "psl_date", "qo_date")
    entered = study.eligible_opportunities().select("opportunity_id", F.col("validated_creation_source").alias("source")).join(
        dates, "opportunity_id").where((F.col("psl_date") > F.lit(study.cfg.cohort_psl_after)) & (F.col("psl_date") < end))
    converts = F.coalesce(F.col("qo_date") < end, F.lit(False))
    watched = F.floor(fractional_days(F.col("psl_date"), F.when(converts, F.col("qo_date")).otherwise(end)))
    per_day = entered.select("source", F.greatest(watched, F.lit(0)).cast("int").alias("days"), converts.alias("_converts")).groupBy(
        "source", "days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_converts").alias("converted"))
    # One row per source and day from here on.
    by_day = Window.partitionBy("source").orderBy("days")
    longer = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    steps = per_day.withColumn("at_risk", F.sum("_n").over(longer)).where("converted > 0")
    still = F.product(1 - F.col("converted") / F.col("at_risk")).over(by_day)
    return steps.select("source", "days", "at_risk", "converted", still.alias("unconverted"))
