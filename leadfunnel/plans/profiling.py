"""Profiling jobs: counts, rates, distributions and tests over the study tables.

These describe the cohort and the features before modelling: how many
entities the study covers, how conversion varies by segment and activity,
how values are distributed, and whether differences are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions.scalars import level_order, log_scale
from ..functions.timing import fractional_days
from ..operators import aggregates, ordered, reshape, splits, stats
from ..operators.joins import key_overlap
from .study import RECENCY_CELLS, Study

PROFILE_DIMENSIONS = ("territory", "classification", "presence", "erp", "lead_source", "industry", "department",
                      "seniority", "employees_bucket", "revenue_bn")
OUTCOME_DIMENSIONS = ("territory", "classification", "presence", "erp", "lead_source", "employees_bucket")
CONTACT_MISSING = ("department", "seniority", "contact_erp_system", "lead_id")
ACCOUNT_MISSING = ("account_classification", "erp_system", "lead_source", "online_presence", "industry",
                   "email_address", "number_of_employees", "annual_revenue_usd")


def distinct_entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spine rows and distinct contacts, accounts, opportunities and converted opportunities."""
    s = Study(spark, tables_dir).spine()
    return s.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("contact_id").alias("contacts"),
                 F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct("opportunity_id").alias("opportunities"),
                 F.count_distinct(F.when(F.col("qo") == 1, F.col("opportunity_id"))).alias("converted"))


def class_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative spine rows per positive spine row, the basis of the class weight."""
    s = Study(spark, tables_dir).spine()
    counts = s.agg(F.count_if(F.col("qo") == 0).alias("negatives"), F.count_if(F.col("qo") == 1).alias("positives"))
    return counts.withColumn("ratio", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def opportunity_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate per spine row and per opportunity (without the contact weighting)."""
    s = Study(spark, tables_dir).spine()
    row_rate = s.agg(F.avg("qo").alias("row_rate"))
    per_opp = s.groupBy("opportunity_id").agg(F.avg("qo").alias("_r"))
    return row_rate.withColumn("opportunity_rate", per_opp.select(F.avg("_r")).scalar())


def median_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median employee count over spine rows, linearly interpolated; each row counts once."""
    rows = Study(spark, tables_dir).profile_unlumped().select("number_of_employees")
    med = ordered.exact_quantiles(rows, "number_of_employees", [0.5])
    return rows.agg(F.count("number_of_employees").alias("n")).withColumn(
        "median", med.select("quantile").scalar())


def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of study contacts and accounts with a missing value in each profile column."""
    study = Study(spark, tables_dir)
    spine = study.spine()
    people = spine.select("contact_id").distinct().join(
        study.contacts().select("contact_id", *CONTACT_MISSING), "contact_id", "left")
    acc = study.accounts().select(F.upper("account_id").alias("account_id"), *ACCOUNT_MISSING)
    firms = spine.select("account_id").distinct().join(acc, "account_id", "left")
    return aggregates.missing_rates(people, "contact_id", CONTACT_MISSING, "contact").unionByName(
        aggregates.missing_rates(firms, "account_id", ACCOUNT_MISSING, "account"))


def conversion_rate_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-weighted conversion rate for every level of each profile and persona dimension."""
    prof = Study(spark, tables_dir).profile()
    return aggregates.rate_by_levels(prof, PROFILE_DIMENSIONS, "qo")


def outcome_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct opportunities per level and outcome for six profile dimensions."""
    prof = Study(spark, tables_dir).profile()
    out = aggregates.distinct_by_levels(prof, OUTCOME_DIMENSIONS, "opportunity_id", by=["qo"])
    return out.select("dimension", "level", "qo", F.col("opportunity_id").alias("opportunities"))


def activity_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest PSL, conversion and marketing-activity times, and the span in days."""
    study = Study(spark, tables_dir)
    s = study.spine()
    parts = [("psl", s.select(F.col("psl_date").alias("t"))), ("conversion", s.select(F.col("qo_date").alias("t"))),
             ("activity", study.enriched_events().select(F.col("activity_date").alias("t")))]
    out = None
    for name, df in parts:
        row = df.agg(F.min("t").alias("earliest"), F.max("t").alias("latest")).select(
            F.lit(name).alias("measure"), "earliest", "latest")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("span_days", fractional_days(F.col("earliest"), F.col("latest")))


def activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily marketing activity per contact, activity name and seniority, for account timelines."""
    study = Study(spark, tables_dir)
    ev = study.enriched_events().select("lead_id", "opportunity_id", "type_name", "activity_date")
    people = study._spine_wide().select("lead_id", "opportunity_id", "contact_id", "seniority")
    rows = ev.join(people, ["lead_id", "opportunity_id"], "inner").withColumn("day", F.to_date("activity_date"))
    daily = rows.groupBy("opportunity_id", "contact_id", "type_name", "day", "seniority").agg(
        F.count(F.lit(1)).alias("n"))
    return daily.select("contact_id", "type_name", "day", "seniority", "n").distinct()


def _long_features(study: Study) -> DataFrame:
    from ..operators.reshape import unpivot_features
    feats = study.recency_features()
    return unpivot_features(feats, ["lead_id", "opportunity_id", "qo"], RECENCY_CELLS, nulls="zero")


def rate_by_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate split by whether each recency feature is zero, per row and per opportunity."""
    long = _long_features(Study(spark, tables_dir))
    per_row = long.groupBy("variable", (F.col("value") == 0).alias("is_zero")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("qo").alias("rate")).select(F.lit("row").alias("grain"), "*")
    per_opp = long.groupBy("opportunity_id", "variable", "qo").agg(F.sum("value").alias("_s"))
    per_opp = per_opp.groupBy("variable", (F.col("_s") == 0).alias("is_zero")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("qo").alias("rate")).select(F.lit("opportunity").alias("grain"), "*")
    return per_row.unionByName(per_opp)


def _recency_totals(study: Study) -> DataFrame:
    """Per (lead, opportunity) with events: the sum of the eight recency counts."""
    total = None
    for c in RECENCY_CELLS:
        total = F.col(c) if total is None else total + F.col(c)
    feats = study.recency_features().select("lead_id", "opportunity_id", total.alias("total"))
    return feats.where(F.col("total").isNotNull())


def mean_activity_by_business_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total marketing activity per contact by outcome and account business size.

    The total is the sum of a spine row's eight recency counts (rows without
    events are left out). It is averaged per (contact, outcome, size) first,
    then per (outcome, size), so contacts with several opportunities weigh
    once. `size_rank` orders the bands from the smallest; a NULL size is its
    own group with a NULL rank.
    """
    study = Study(spark, tables_dir)
    sizes = study.accounts().select(F.upper("account_id").alias("account_id"), "business_size")
    rows = study.spine().select("account_id", "contact_id", "opportunity_id", "lead_id", "qo").join(
        _recency_totals(study), ["lead_id", "opportunity_id"], "inner").join(sizes, "account_id", "left")
    per_contact = rows.groupBy("contact_id", "qo", "business_size").agg(F.avg("total").alias("_m"))
    out = per_contact.groupBy("qo", "business_size").agg(F.count(F.lit(1)).alias("contacts"),
                                                        F.avg("_m").alias("mean_total"))
    return out.select("qo", "business_size", level_order(F.col("business_size"), presets.BUSINESS_SIZE_LEVELS)
                      .alias("size_rank"), "contacts", "mean_total")


def mean_activity_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total marketing activity by outcome and seniority, per row and per opportunity first."""
    study = Study(spark, tables_dir)
    rows = study._spine_wide().select("opportunity_id", "lead_id", "qo", "seniority").join(
        _recency_totals(study), ["lead_id", "opportunity_id"], "inner")
    per_row = rows.groupBy("qo", "seniority").agg(F.count(F.lit(1)).alias("n"), F.avg("total").alias("mean_total"))
    per_opp = rows.groupBy("opportunity_id", "qo", "seniority").agg(F.avg("total").alias("_m")).groupBy(
        "qo", "seniority").agg(F.count(F.lit(1)).alias("n"), F.avg("_m").alias("mean_total"))
    return per_row.select(F.lit("row").alias("grain"), "*").unionByName(
        per_opp.select(F.lit("opportunity").alias("grain"), "*")).select("grain", "qo", "seniority", "n", "mean_total")


EVENT_DIMENSIONS = ("recency", "content_type", "channel", "topic")


def event_pairs_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-opportunity pairs up to conversion and distinct leads per level of recency, content type,
    channel and topic, for converted and unconverted opportunities (NULL is a level).

    The pairs are unpivoted to one row per dimension (four per pair), so one
    grouping computes all four tables.
    """
    ev = Study(spark, tables_dir).enriched_events().select(
        "lead_id", "qo", *[F.col(d).cast("string").alias(d) for d in EVENT_DIMENSIONS])
    long = ev.unpivot(["lead_id", "qo"], list(EVENT_DIMENSIONS), "dimension", "level")
    return long.groupBy("dimension", "level", "qo").agg(F.count(F.lit(1)).alias("pairs"),
                                                      F.count_distinct("lead_id").alias("leads"))


def recency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average events per lead in each recency bucket, for converted and unconverted pairs."""
    ev = Study(spark, tables_dir).enriched_events()
    per_lead = ev.groupBy("lead_id", "recency", "qo").agg(F.count(F.lit(1)).alias("_n"))
    return per_lead.groupBy("recency", "qo").agg(F.count(F.lit(1)).alias("leads"), F.avg("_n").alias("mean_events"))


def employee_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of employee counts of the study's accounts, empty bins included."""
    prof = Study(spark, tables_dir).profile_unlumped()
    per_account = prof.select("account_id", "number_of_employees").dropDuplicates(["account_id"])
    return stats.equal_width_histogram(per_account, "number_of_employees", bins)


def revenue_density(spark: SparkSession, tables_dir: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of log revenue per spine row, by outcome, on 512 points."""
    prof = Study(spark, tables_dir).profile_unlumped().select("qo", log_scale(F.col("annual_revenue_usd")).alias("x"))
    return stats.gaussian_density(prof, "x", ["qo"], points).select("qo", "point", "density")


def funnel_date_density(spark: SparkSession, tables_dir: str, points: int = 512) -> DataFrame:
    """Kernel density of PSL, conversion and marketing-activity times, as a table for drawing the funnel over time.

    `point` is in fractional days since 1970-01-01. Spine rows give the `psl`
    and `conversion` series and the event pairs up to conversion give the
    `activity` series. Values are binned before the kernel is applied, so the
    cost does not grow with the number of distinct times.
    """
    study = Study(spark, tables_dir)
    s = study.spine()
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def days(col: str):
        return fractional_days(epoch, F.col(col)).alias("x")

    vals = (s.select(F.lit("psl").alias("series"), days("psl_date"))
            .unionByName(s.select(F.lit("conversion").alias("series"), days("qo_date")))
            .unionByName(study.enriched_events().select(F.lit("activity").alias("series"), days("activity_date"))))
    return stats.binned_gaussian_density(vals, "x", ["series"], points).select("series", "point", "density")


def conversion_by_employee_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spine rows, converted rows and conversion rate per employee count of the account (NULL is a group)."""
    prof = Study(spark, tables_dir).profile_unlumped()
    out = prof.groupBy("number_of_employees").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qo").cast("bigint").alias("converted"), F.avg("qo").alias("rate"))
    return out.select("number_of_employees", log_scale(F.col("number_of_employees")).alias("log_employees"),
                      "rows", "converted", "rate")


def conversion_by_source_and_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spine rows, converted rows and conversion rate per validated creation source of the opportunity
    and whether the row had any marketing event up to conversion (NULL source is a group)."""
    study = Study(spark, tables_dir)
    rows = study.any_activity().select("opportunity_id", (F.col("has_marketing") == 1).alias("had_marketing"), "qo")
    sources = study.opportunities().select("opportunity_id", "validated_creation_source")
    joined = rows.join(sources, "opportunity_id", "left")
    return joined.groupBy("validated_creation_source", "had_marketing").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qo").cast("bigint").alias("converted"), F.avg("qo").alias("rate"))


def sal_rate_by_inactivity(spark: SparkSession, tables_dir: str,
                           max_activities: int = presets.INACTIVITY_MAX_ACTIVITIES) -> DataFrame:
    """SAL and QO rates of spine rows split by whether each activity count is zero.

    Counts are the row's marketing events up to conversion of each of the
    study's seven activity types (`type_<id>`) and of all kept types
    (`total_activities`), a missing count being 0. Rows with more than
    `max_activities` events in total are a group of their own (`very_active`),
    so inactive rows can be compared with lightly active ones. A row reached
    SAL when its opportunity has a SAL date.
    """
    study = Study(spark, tables_dir)
    cells = [(f"type_{t}", F.col("activity_type_id") == F.lit(t)) for t in presets.LOGISTIC_ACTIVITY_TYPES]
    cells.append(("total_activities", F.lit(True)))
    names = [name for name, _ in cells]
    counts = reshape.count_cells(study.enriched_events(), ["lead_id", "opportunity_id"], cells)
    rows = study.spine_funnel_dates().select("lead_id", "opportunity_id",
                                             F.col("sal_date").isNotNull().cast("int").alias("sal"), "qo")
    table = rows.join(counts, ["lead_id", "opportunity_id"], "left").select(
        "sal", "qo", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    table = table.withColumn("very_active", F.col("total_activities") > F.lit(max_activities))
    long = table.unpivot(["very_active", "sal", "qo"], names, "variable", "value")
    return long.groupBy("variable", "very_active", (F.col("value") == 0).alias("is_zero")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("sal").alias("sal_rate"), F.avg("qo").alias("qo_rate"))


def lead_contact_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How marketing leads and CRM contacts overlap: contacts without leads, matches, leads without contacts."""
    study = Study(spark, tables_dir)
    people = study.contacts().groupBy("lead_id").agg(F.count(F.lit(1)).alias("_contacts"))
    leads = study.table("mkt_activities").select("lead_id").where(F.col("lead_id").isNotNull()).distinct().withColumn(
        "_lead", F.lit(True))
    both = people.join(leads, "lead_id", "full")
    counts = both.agg(
        F.sum(F.when(F.col("_contacts").isNotNull() & F.col("_lead").isNull(), F.col("_contacts")).otherwise(0)).alias(
            "contact_without_lead"),
        F.count_if(F.col("_contacts").isNotNull() & F.col("_lead").isNotNull() & F.col("lead_id").isNotNull()).alias(
            "matched"),
        F.count_if(F.col("_contacts").isNull() & F.col("_lead").isNotNull()).alias("lead_without_contact"))
    long = counts.unpivot([], ["contact_without_lead", "matched", "lead_without_contact"], "part", "n")
    long = long.withColumn("n", F.col("n").cast("bigint"))
    total = long.select(F.sum("n")).scalar()
    return long.withColumn("share", F.try_divide(F.col("n").cast("double"), total))


def opportunity_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's study opportunities numbered by PSL date (ties by opportunity id)."""
    opps = Study(spark, tables_dir).spine().select("account_id", "opportunity_id", "psl_date").distinct()
    return ordered.sequence_number(opps, ["account_id"], ["psl_date", "opportunity_id"]).select(
        "account_id", "opportunity_id", "psl_date", "seq")


def sample_accounts(spark: SparkSession, tables_dir: str, n: int = presets.SAMPLE_ACCOUNTS,
                    seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """All spine rows of n accounts drawn without replacement by a seeded hash of the account id."""
    s = Study(spark, tables_dir).spine()
    return splits.sample_entities(s, "account_id", n, seed).select("account_id", "opportunity_id", "contact_id", "qo")


def account_day_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day from each account's earliest to latest funnel or marketing date."""
    study = Study(spark, tables_dir)
    s = study.spine()
    owners = s.select("opportunity_id", "account_id").distinct()
    ev = study.enriched_events().select("opportunity_id", F.col("activity_date").alias("t"))
    dates = (s.select("account_id", F.col("psl_date").alias("t"))
             .unionByName(s.select("account_id", F.col("qo_date").alias("t")))
             .unionByName(ev.join(owners, "opportunity_id", "inner").select("account_id", "t")))
    bounds = dates.where(F.col("t").isNotNull()).groupBy("account_id").agg(
        F.min(F.to_date("t")).alias("lo"), F.max(F.to_date("t")).alias("hi"))
    return bounds.select("account_id", F.explode(F.sequence("lo", "hi")).alias("day"))


def welch_recency_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t test of seven-day-bucket event counts between converted and unconverted pairs."""
    feats = Study(spark, tables_dir).recency_features()
    vals = feats.select((F.col("pos_7days") + F.col("neg_7days")).alias("v"), "qo")
    return stats.welch_t_test(vals, "v", "qo", 1, 0)


def train_test_label_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t test and variance F test of the conversion label, training side against test side."""
    s = splits.grouped_split(Study(spark, tables_dir).spine(), "account_id")
    t = stats.welch_t_test(s, "qo", "side", "train", "test").select(
        F.lit("welch_t").alias("test"), F.col("t").alias("statistic"), F.col("df").alias("df1"),
        F.lit(None).cast("double").alias("df2"), "p_value", F.col("mean1").alias("train_mean"),
        F.col("mean0").alias("test_mean"), F.col("n1").alias("train_rows"), F.col("n0").alias("test_rows"))
    f = stats.variance_f_test(s, "qo", "side", "test", "train").select(
        F.lit("variance_f").alias("test"), F.col("f").alias("statistic"), "df1", "df2", "p_value",
        F.col("mean0").alias("train_mean"), F.col("mean1").alias("test_mean"), F.col("n0").alias("train_rows"),
        F.col("n1").alias("test_rows"))
    return t.unionByName(f)


def rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of conversion rate on log revenue, one point per distinct revenue."""
    prof = Study(spark, tables_dir).profile_unlumped()
    return stats.rate_trend(prof, log_scale(F.col("annual_revenue_usd")), "qo")


def approx_employee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of employee count over spine rows (rank error within 1%)."""
    prof = Study(spark, tables_dir).profile_unlumped()
    probs = [round(i / 10, 1) for i in range(1, 10)]
    q = prof.agg(F.percentile_approx("number_of_employees", probs, 10000).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        ((F.col("i") + 1) / F.lit(10.0)).alias("p"), F.col("value").cast("int").alias("value"))


def approx_distinct_leads_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct leads per marketing activity type, within 1% expected relative error."""
    ev = Study(spark, tables_dir).table("mkt_activities").where(F.col("lead_id").isNotNull())
    return ev.groupBy("activity_type_id").agg(F.approx_count_distinct("lead_id", 0.01).alias("leads"))


def account_contact_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of the snapshot against accounts referenced by contacts: only left, both, only right."""
    study = Study(spark, tables_dir)
    acc = study.accounts().select(F.upper("account_id").alias("account_id"))
    return key_overlap(acc, study.contacts().select("account_id"), "account_id")


CONTACT_FILTERS = ("none", "contact_not_deleted", "contact_active", "contact_not_deleted_and_active")


def opportunity_states_by_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohort opportunities per opportunity state, before and under each contact filter of the study.

    Shows how much of each state the contact filters (not deleted, status
    active, both) remove. An opportunity counts under a filter when its account
    has a contact passing it; under `contact_not_deleted` an opportunity whose
    account has no contact also counts, as a missing contact has no deletion
    date. Contacts are first reduced to one row of filter flags per account, so
    the opportunities join that small table instead of fanning out per contact.
    """
    study = Study(spark, tables_dir)
    not_deleted = F.col("deleted_on").isNull()
    active = F.coalesce(F.col("status_code") == 1, F.lit(False))
    flags = study.contacts().where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.bool_or(not_deleted).alias("_not_deleted"), F.bool_or(active).alias("_active"),
        F.bool_or(not_deleted & active).alias("_both"))
    opps = study.cohort_opportunities().select("opportunity_id", "account_id", "state").join(
        flags, "account_id", "left")
    no_contact = F.col("_not_deleted").isNull()
    rules = {
        "none": F.lit(True),
        "contact_not_deleted": no_contact | F.col("_not_deleted"),
        "contact_active": F.coalesce(F.col("_active"), F.lit(False)),
        "contact_not_deleted_and_active": F.coalesce(F.col("_both"), F.lit(False)),
    }
    wide = opps.groupBy("state").agg(*[F.count_distinct(F.when(rule, F.col("opportunity_id"))).alias(name)
                                       for name, rule in rules.items()])
    long = wide.unpivot(["state"], list(CONTACT_FILTERS), "filter", "opportunities")
    return long.select("state", "filter", F.col("opportunities").cast("bigint"))


def activity_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept marketing events per activity type and polarity, and how many leads and opportunities they reach.

    `events` counts distinct kept events; `pairs` counts the (event, opportunity)
    pairs up to conversion; `leads` and `opportunities` are distinct counts.
    """
    from ..functions.scalars import polarity
    study = Study(spark, tables_dir)
    ev = study.marketing_events().withColumn("polarity", polarity(F.col("activity_type_id")))
    events = ev.groupBy("activity_type_id", "type_name", "polarity").agg(F.count(F.lit(1)).alias("events"),
                                                                       F.count_distinct("lead_id").alias("leads"))
    pairs = study.enriched_events().groupBy("activity_type_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("opportunity_id").alias("opportunities"))
    out = events.join(pairs, "activity_type_id", "left")
    return out.select("activity_type_id", "type_name", "polarity", "events", "leads",
                      F.coalesce("pairs", F.lit(0)).alias("pairs"),
                      F.coalesce("opportunities", F.lit(0)).alias("opportunities"))
