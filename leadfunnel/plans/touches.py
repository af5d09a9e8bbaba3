"""Jobs on touches: whom marketing reached, and what happened around each opportunity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timing import fractional_days
from ..operators.joins import semi_join_any_key, spread_join
from ..operators.ordered import row_positions, sequence_number
from ..sources.stages import StageStore
from .study import Study

TOUCH_KEYS = ("opportunity_id", "account_id", "contact_id")
# Touches without a time come last.
NO_TIME = "9999-12-31 00:00:00"


def monthly_bitmaps(reached: DataFrame) -> DataFrame:
    """One bit per (entity, key), set in every month in which it occurs in `reached` (entity, key, month).

    Keys are numbered without gaps, so a bitmap of 4 KB stands for 32,768 of
    them. Bitmaps of several months combine to exact distinct counts, which
    month-wise counts don't.
    """
    numbers = row_positions(reached.select("entity", "key").distinct(), ["entity", "key"], "number")
    return reached.join(numbers, ["entity", "key"]).groupBy("entity", "month", F.bitmap_bucket_number("number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))


def marketing_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different leads and accounts that marketing reached per month, within twelve months and ever, and how many were new.

    Months without events are included. The monthly bitmaps are stored.
    """
    study, store = Study(spark, tables_dir), StageStore.for_inputs(spark, tables_dir)
    events = study.marketing_events().where(F.col("lead_id").isNotNull() & F.col("activity_date").isNotNull()).select(
        "lead_id", F.trunc(F.col("activity_date").cast("date"), "month").alias("month")).distinct()
    owners = study.contacts().where(F.col("lead_id").isNotNull() & F.col("account_id").isNotNull()).select("lead_id", "account_id").distinct()
    leads = events.select(F.lit("lead").alias("entity"), F.col("lead_id").cast("string").alias("key"), "month")
    accounts = events.join(owners, "lead_id").select(F.lit("account").alias("entity"), F.col("account_id").alias("key"), "month")
    reached = store.save(leads.unionByName(accounts.distinct()), "reach/months")
    bitmaps = store.save(monthly_bitmaps(reached), "reach/bitmaps")

    keys, counted = ["entity", "month"], F.bitmap_count("bits")
    in_month = bitmaps.groupBy(*keys).agg(F.sum(counted).alias("in_month"))
    later = bitmaps.withColumn("month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months("month", k))))
    in_year = later.groupBy(*keys, "part").agg(F.bitmap_or_agg("bits").alias("bits")).groupBy(*keys).agg(F.sum(counted).alias("in_year"))
    by_month = Window.partitionBy("entity", "part").orderBy("month")
    so_far = F.bitmap_count(F.bitmap_or_agg("bits").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grown = bitmaps.select(*keys, "part", so_far.alias("so_far"))
    first_time = grown.withColumn("new", F.col("so_far") - F.lag("so_far", 1, 0).over(by_month)).groupBy(*keys).agg(
        F.sum("new").alias("first_time"))
    span = bitmaps.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull())
    months = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month")).select(
        F.explode(F.array(F.lit("lead"), F.lit("account"))).alias("entity"), "month")
    rows = months.join(in_month, keys, "left").join(in_year, keys, "left").join(first_time, keys, "left").fillna(0)
    # One row per entity and month from here on.
    ever = F.sum("first_time").over(Window.partitionBy("entity").orderBy("month"))
    return rows.select(*keys, "in_month", "in_year", ever.alias("ever"), "first_time")


def opportunity_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every marketing event, sales activity and event visit around each opportunity up to its conversion, in order.

    A touch counts once per opportunity, however many contacts or ids link them.
    """
    study = Study(spark, tables_dir)
    spine = study.spine()
    opportunities = spine.select("opportunity_id", "psl_date", "qo_date").distinct()
    targets = spine.select("opportunity_id", F.explode(F.array(*TOUCH_KEYS)).alias("key")).distinct()
    people = spine.select("opportunity_id", F.col("contact_id").alias("key")).distinct()

    def touches(facts: DataFrame, kind: str, key: str, touch_type: str, of: DataFrame) -> DataFrame:
        named = facts.select(F.col(key).alias("key"), F.lit(kind).alias("kind"), F.col("activity_id").alias("touch_id"),
                             F.col(touch_type).alias("type"), F.col("created_on").alias("touched_at"))
        return spread_join(named, of, ["key"], "touch_id").drop("key").distinct()

    # Most sales activities are about other targets.
    sales = semi_join_any_key(study.sales_activities(), "regarding_id", spine, TOUCH_KEYS)
    dated = touches(sales, "sales", "regarding_id", "activity_type", targets).unionByName(
        touches(study.event_visits(), "visit", "contact_id", "subscription_status", people))
    marketing = study.enriched_events().select(
        "opportunity_id", F.lit("marketing").alias("kind"), F.col("id").cast("string").alias("touch_id"),
        F.col("type_name").alias("type"), F.col("activity_date").alias("touched_at")).distinct()
    late = F.coalesce((F.col("kind") != "marketing") & (F.col("touched_at") > F.col("qo_date")), F.lit(False))
    found = dated.unionByName(marketing).join(opportunities, "opportunity_id").where(~late).withColumn(
        "_at", F.coalesce("touched_at", F.lit(NO_TIME).cast("timestamp_ntz")))
    stored = StageStore.for_inputs(spark, tables_dir).save(found, "journey/touches")
    ordered = sequence_number(stored, ["opportunity_id"], ["_at", "kind", "touch_id"], "seq")
    return ordered.select("opportunity_id", F.col("seq").cast("bigint").alias("seq"), "kind", "touch_id", "type", "touched_at",
                          fractional_days(F.col("psl_date"), F.col("touched_at")).alias("days"))
