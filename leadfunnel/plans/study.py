"""The study's tables, composed lazily from the source tables.

`Study` builds every intermediate table of the lead-scoring study as a
DataFrame plan: entity versions, the spine (opportunity x contact), profile
features, sales-touch counts, enriched marketing events and the modelling
tables. Each table is built once per `Study` and reused by the tables that
depend on it.

Jobs store some of these tables (`RECIPES`) with a signature of all they depend
on: source tables, settings, and the code of the rules. Later jobs start from a
stored table as long as its signature holds.

Two modes share the same code: the training snapshot (versions valid at the
end of the snapshot period, PSL-date cohort, activities up to the snapshot
day) and the current data for scoring (open versions, creation-date cohort,
no activity date limit).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import inspect
import sys
import threading
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import presets
from ..functions import rules, scalars, text, timing
from ..operators import aggregates, filters, joins, lumping, reshape, temporal
from ..operators.aggregates import strict_max, weighted_strict_mean
from ..sources import schemas
from ..sources.stages import StageStore
from ..sources.tables import input_signature, large_table, read_table

SALES_FEATURES = ("phonecall_completed", "email_completed", "hot", "warm", "cold")
RECENCY_CELLS = tuple(f"{p}_{r}" for _, p in presets.POLARITY_PREFIX for r in presets.RECENCY_LEVELS)
CHANNEL_CELLS = tuple(f"{p}_{c}" for _, p in presets.POLARITY_PREFIX for c in presets.CHANNEL_LEVELS)
# Levels of each characteristic by which events can be counted, as column suffixes.
CHARACTERISTIC_CELLS = {
    "recency": (*RECENCY_CELLS, "na"),
    "type": (*presets.ACTIVITY_TYPE_NAMES.values(), "other"),
    "topic": (*[text.suffix(rule[0]) for rule in presets.TOPIC_RULES], "other", "na"),
    "content": (*[text.suffix(rule[0]) for rule in presets.CONTENT_RULES], "other"),
}
LUMPED_COLUMNS = ("erp", "lead_source", "industry")
PROFILE_FEATURES = ("territory", "classification", "presence", "erp", "lead_source", "industry", "email_known",
                    "revenue_bn", "employees_bucket", "department", "seniority", "type_wholesale",
                    "type_distributor", "type_retail", "type_manufacturing", "type_services")
TYPE_FLAGS = ("type_wholesale", "type_distributor", "type_retail", "type_manufacturing", "type_services")
# Columns the study reads from each versioned table (the scans read only these).
ACCOUNT_INPUTS = ("account_id", "territory_name", "account_classification", "online_presence", "erp_system",
                  "email_address", "lead_source", "industry", "annual_revenue_usd", "number_of_employees",
                  "business_size", *TYPE_FLAGS)
CONTACT_INPUTS = ("contact_id", "account_id", "lead_id", "department", "seniority", "contact_erp_system",
                  "status_code", "deleted_on")
OPPORTUNITY_INPUTS = ("opportunity_id", "account_id", "state", "sales_process", "creation_source",
                      "validated_creation_source", "primary_bu", "process_stage", "created_on", "deleted_on")


@dataclasses.dataclass(frozen=True)
class StudyConfig:
    """Dates, rules and thresholds of one run of the study."""

    current: bool = False
    snapshot_end: dt.datetime = presets.SNAPSHOT_END
    cohort_psl_after: dt.datetime = presets.COHORT_PSL_AFTER
    cohort_created_after: dt.datetime = presets.NEW_COHORT_CREATED_AFTER
    deny_accounts: tuple[str, ...] = ()
    denied_types: tuple[int, ...] = presets.DENIED_ACTIVITY_TYPES
    rare_min_contacts: int = presets.RARE_MIN_CONTACTS
    allow_last_param: bool = False
    # Parts into which the feature tables are divided; a part should fit into a task's memory.
    buckets: int = 32

    @property
    def activity_limit(self):
        """Sales activities and visits count up to the snapshot day, unless scoring current data."""
        return None if self.current else self.snapshot_end


SCORING = StudyConfig(current=True)


@dataclasses.dataclass(frozen=True)
class Recipe:
    """What a stored table is made from: source tables, other stored tables and settings."""

    sources: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


FEATURE_KEYS = ("opportunity_id", "contact_id")
# In the order in which they can be built.
RECIPES = {
    "account_snapshot": Recipe(("crm_accounts",), settings=("current", "snapshot_end")),
    "contact_snapshot": Recipe(("crm_contacts",), settings=("current", "snapshot_end")),
    "opportunity_snapshot": Recipe(("crm_opportunities",), settings=("current", "snapshot_end")),
    "load_sales_activities": Recipe(("crm_activities",), settings=("current", "snapshot_end")),
    "load_event_visits": Recipe(("event_visits",), settings=("current", "snapshot_end")),
    "load_marketing_events": Recipe(("mkt_activities", "activity_types"), settings=("denied_types",)),
    "build_spine": Recipe(("stage_dates",), ("contact_snapshot", "opportunity_snapshot"),
                          ("deny_accounts", "cohort_psl_after", "cohort_created_after")),
    "profile_levels": Recipe((), ("build_spine", "account_snapshot"), ("rare_min_contacts",)),
    "spine_profile": Recipe((), ("build_spine", "account_snapshot", "profile_levels"), ("buckets",)),
    "sales_features": Recipe((), ("build_spine", "load_sales_activities", "load_event_visits"), ("buckets",)),
    "classified_events": Recipe(("mkt_attributes",), ("load_marketing_events",), ("allow_last_param",)),
    "enrich_events": Recipe((), ("build_spine", "classified_events")),
    "marketing_counts": Recipe((), ("enrich_events",), ("buckets",)),
    "modelling_table_counts": Recipe((), ("spine_profile", "sales_features", "marketing_counts")),
}
# These are joined with each other, so they are divided alike.
FEATURE_TABLES = ("spine_profile", "sales_features", "marketing_counts")
# Every job that builds these stores them, since several later tables start from them.
SHARED_TABLES = ("build_spine", "profile_levels", "classified_events", *FEATURE_TABLES)


@cache
def _code_signature() -> str:
    """Digest of the modules that decide what the stored tables hold."""
    modules = (presets, rules, scalars, text, timing, aggregates, filters, joins, lumping, reshape, temporal, schemas,
               sys.modules[__name__])
    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()


class Study:
    """The tables of one run of the study over one set of source tables.

    Tables are built once per object, from the inputs as they are then. The
    tables named in `keep` are stored for later jobs, each with the tables it
    is made from if these are in `keep` too.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, config: StudyConfig = StudyConfig(), keep: Sequence[str] = ()):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = config
        self.keep = {*SHARED_TABLES, *keep}
        self._memo, self._lock = {}, threading.RLock()
        self._store = StageStore.for_inputs(spark, tables_dir)

    def _once(self, name, build):
        with self._lock:
            if name not in self._memo:
                self._memo[name] = build()
            return self._memo[name]

    def table(self, name: str) -> DataFrame:
        return large_table(read_table(self.spark, self.tables_dir, name))

    # ---- stored tables -----------------------------------------------------

    def _settings(self, name: str) -> dict[str, str]:
        """The settings that a stored table depends on, also through other tables."""
        recipe = RECIPES[name]
        found = {s: repr(getattr(self.cfg, s)) for s in recipe.settings}
        for other in recipe.tables:
            found |= self._settings(other)
        return found

    def signature(self, name: str) -> str:
        """Changes whenever something changes that a stored table depends on."""
        def build():
            recipe = RECIPES[name]
            parts = [_code_signature(), repr(sorted(self._settings(name).items())), *map(self.signature, recipe.tables)]
            parts += [self._once(f"input {t}", lambda t=t: input_signature(self.spark, self.tables_dir, [t])) for t in recipe.sources]
            return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:20]
        return self._once(f"signature {name}", build)

    def _place(self, name: str) -> str:
        """Where a table is stored: runs with other settings have their own place."""
        settings = repr(sorted(self._settings(name).items()))
        return f"study/{name}-{hashlib.sha1(settings.encode()).hexdigest()[:8]}"

    def is_stored(self, name: str) -> bool:
        """Whether a stored table is there and still valid."""
        return self._once(f"stored {name}", lambda: self._store.is_current(self._place(name), self.signature(name)))

    def _stored(self, name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """Read a stored table if it is still valid; else build it, and store it if it is to be kept."""
        def get():
            layout = {"bucket_by": FEATURE_KEYS, "buckets": self.cfg.buckets} if name in FEATURE_TABLES else {}
            if self.is_stored(name):
                return large_table(self._store.load(self._place(name), **layout))
            if name not in self.keep:
                return build()
            return large_table(self._store.save(build(), self._place(name), partition_by, self.signature(name), **layout))
        return self._once(name, get)

    # ---- entity versions -------------------------------------------------

    def _versions(self, name: str, key: str, cols: Sequence[str] | None = None) -> DataFrame:
        history = self.table(name)
        if cols is not None:
            history = history.select(*dict.fromkeys([key, *cols, "valid_from", "valid_to"]))
        if self.cfg.current:
            picked = temporal.current_versions(history, key)
        else:
            picked = temporal.snapshot_as_of(history, key, self.cfg.snapshot_end)
        return picked.drop("valid_from", "valid_to")

    def _snapshot(self, name: str, table: str, key: str, cols: Sequence[str] | None) -> DataFrame:
        """All columns of the stored snapshot, or only `cols` if there is none."""
        def build(cols=cols):
            picked = self._versions(table, key, cols)
            # GUID case carries no meaning.
            return picked.withColumn("account_id", text.normalize_id(F.col("account_id"))) if name == "contact_snapshot" else picked

        if cols is None or self.is_stored(name) or name in self.keep:
            whole = self._stored(name, lambda: build(None))
            return whole if cols is None else whole.select(*dict.fromkeys([key, *cols]))
        return self._once(f"{name} columns", build)

    def accounts(self, cols: Sequence[str] | None = ACCOUNT_INPUTS) -> DataFrame:
        """One version per account, columns unchanged (only `cols` unless None)."""
        return self._snapshot("account_snapshot", "crm_accounts", "account_id", cols)

    def contacts(self, cols: Sequence[str] | None = CONTACT_INPUTS) -> DataFrame:
        """One version per contact; the account id is upper-cased."""
        return self._snapshot("contact_snapshot", "crm_contacts", "contact_id", cols)

    def opportunities(self, cols: Sequence[str] | None = OPPORTUNITY_INPUTS) -> DataFrame:
        return self._snapshot("opportunity_snapshot", "crm_opportunities", "opportunity_id", cols)

    def eligible_opportunities(self) -> DataFrame:
        return self._once("eligible", lambda: filters.eligible_opportunities(
            self.opportunities(), self.cfg.deny_accounts))

    # ---- spine -----------------------------------------------------------

    def cohort_opportunities(self) -> DataFrame:
        """Eligible opportunities of the cohort with their state and funnel dates, before contacts are attached."""
        def build():
            opps = self.eligible_opportunities().select(
                "opportunity_id", text.normalize_id(F.col("account_id")).alias("account_id"), "created_on", "state")
            stages = self.table("stage_dates").select("opportunity_id", "psl_date", "sal_date", "qo_date")
            opps = opps.join(stages, "opportunity_id", "left")
            if self.cfg.current:
                return filters.cohort_after(opps, "created_on", self.cfg.cohort_created_after)
            return filters.cohort_after(opps, "psl_date", self.cfg.cohort_psl_after)
        return self._once("cohort_opportunities", build)

    def _spine_wide(self) -> DataFrame:
        def build():
            opps = self.cohort_opportunities().drop("state")
            people = filters.active_contacts(self.contacts()).where(F.col("account_id").isNotNull()).select(
                "contact_id", "account_id", "lead_id", "department", "seniority", "contact_erp_system")
            spine = opps.join(people, "account_id", "inner")
            return spine.withColumn("qo", scalars.presence_flag(F.col("qo_date")))
        return self._stored("build_spine", build)

    def spine(self) -> DataFrame:
        """Every active contact of an account paired with every eligible, in-cohort opportunity of it."""
        return self._spine_wide().select("account_id", "opportunity_id", "contact_id", "lead_id", "psl_date",
                                         "qo_date", "qo")

    def spine_funnel_dates(self) -> DataFrame:
        """Spine rows with the PSL, SAL and QO dates of their opportunity."""
        return self._spine_wide().select("account_id", "opportunity_id", "contact_id", "lead_id", "psl_date",
                                         "sal_date", "qo_date", "qo")

    def lead_pairs(self) -> DataFrame:
        """Distinct (lead, opportunity) pairs of the spine with a lead, with the opportunity's cutoff."""
        return self._once("lead_pairs", lambda: self.spine().where(F.col("lead_id").isNotNull()).select(
            "lead_id", "opportunity_id", "qo_date", "qo").distinct())

    # ---- profile -----------------------------------------------------------

    def profile_unlumped(self) -> DataFrame:
        """Spine rows with cleaned account and contact profile columns, before lumping."""
        def build():
            acc = self.accounts().select(
                text.normalize_id(F.col("account_id")).alias("account_id"), "territory_name",
                "account_classification", "online_presence", "erp_system", "email_address", "lead_source",
                "industry", "annual_revenue_usd", "number_of_employees", *TYPE_FLAGS)
            rows = self._spine_wide().join(acc, "account_id", "left")
            presence = F.col("online_presence")
            return rows.select(
                "account_id", "opportunity_id", "contact_id", "lead_id", "qo",
                rules.recode(F.col("territory_name"), presets.TERRITORY_RECODE).alias("territory"),
                F.coalesce(F.col("account_classification"), F.lit(presets.UNKNOWN_CLASSIFICATION)).alias(
                    "classification"),
                F.when(presence.isNull() | (presence == F.lit(presets.PRESENCE_UNKNOWN)),
                       F.lit(presets.PRESENCE_MISSING)).otherwise(presence).alias("presence"),
                F.coalesce(F.col("erp_system"), F.col("contact_erp_system")).alias("erp"),
                "lead_source", "industry",
                scalars.presence_flag(F.col("email_address")).alias("email_known"),
                scalars.revenue_bucket(F.col("annual_revenue_usd")).alias("revenue_bn"),
                scalars.employee_bucket(F.col("number_of_employees")).alias("employees_bucket"),
                "department", "seniority", *TYPE_FLAGS, "annual_revenue_usd", "number_of_employees",
            )
        return self._once("profile_unlumped", build)

    def kept_levels(self, levels: DataFrame | None = None) -> DataFrame:
        """Levels of the lumped columns held by enough distinct spine contacts."""
        if levels is not None:
            return levels
        return self._stored("profile_levels", lambda: lumping.fit_rare_levels(
            self.profile_unlumped(), LUMPED_COLUMNS, "contact_id", self.cfg.rare_min_contacts))

    def profile(self, levels: DataFrame | None = None) -> DataFrame:
        """Spine rows with profile features; rare levels lumped to `Other`.

        `levels` replaces the levels fitted on this cohort, as when scoring with
        the levels stored at training time.
        """
        if levels is not None:
            return lumping.apply_rare_levels(self.profile_unlumped(), levels, LUMPED_COLUMNS)
        return self._stored("spine_profile", lambda: lumping.apply_rare_levels(
            self.profile_unlumped(), self.kept_levels(), LUMPED_COLUMNS))

    # ---- sales activities and visits ------------------------------------------

    def sales_activities(self) -> DataFrame:
        """Validated, de-duplicated sales activities with recoded call types."""
        def build():
            acts = self.table("crm_activities").select(
                "activity_id", "regarding_id", "id_type", "activity_type", "state_name", "status_name",
                "call_duration", "created_on")
            kept = filters.filter_sales_activities(acts, self.cfg.activity_limit)
            return kept.drop("status_name").distinct()
        return self._stored("load_sales_activities", build)

    def event_visits(self) -> DataFrame:
        """Event registrations that count as visits, de-duplicated."""
        def build():
            visits = self.table("event_visits").select(
                "activity_id", "contact_id", "priority", "subscription_status", "non_attendance_reason",
                "created_on", "deleted_on")
            return filters.filter_event_visits(visits, self.cfg.activity_limit).drop("deleted_on").distinct()
        return self._stored("load_event_visits", build)

    def _entity_cutoffs(self) -> DataFrame:
        """Spine rows keyed by each of their opportunity, contact and account ids, with the cutoff."""
        s = self.spine()
        return (s.select(F.col("opportunity_id").alias("key"), "qo_date")
                .unionByName(s.select(F.col("contact_id").alias("key"), "qo_date"))
                .unionByName(s.select(F.col("account_id").alias("key"), "qo_date")))

    def admitted_activities(self, activities: DataFrame | None = None) -> DataFrame:
        """Sales activities paired with the spine rows (of their target) that admit them.

        `admitting_rows` counts how many spine rows of the target admit the
        activity at that cutoff.
        """
        acts = self.sales_activities() if activities is None else activities
        return joins.admitting_pairs(acts, "regarding_id", "created_on", self._entity_cutoffs(), "key", "qo_date")

    def sales_activity_summary(self) -> DataFrame:
        pairs = self.admitted_activities()
        return pairs.groupBy("regarding_id", "id_type", "activity_type", "state_name").agg(
            F.count_distinct("activity_id").alias("n"),
            weighted_strict_mean(F.col("call_duration"), F.col("admitting_rows")).alias("mean_duration"))

    def sales_features(self) -> DataFrame:
        """Five sales-touch counts per spine row; NULL in all five when the row has none."""
        def build():
            completed = self.sales_activities().where(
                F.col("activity_type").isin("phonecall", "email") & (F.col("state_name") == "Completed"))
            # An activity counts once per target, so the target's latest cutoff decides.
            limits = joins.latest_cutoffs(self._entity_cutoffs(), "key", "qo_date").withColumnRenamed(
                "key", "regarding_id")
            admitted = joins.cutoff_join(completed, limits, "regarding_id", "created_on", "qo_date", "activity_id")
            per_target = admitted.groupBy("regarding_id").agg(
                F.count_if(F.col("activity_type") == "phonecall").alias("_call"),
                F.count_if(F.col("activity_type") == "email").alias("_mail"))
            visits = self.event_visits().where(F.col("priority").isin(*presets.VISIT_PRIORITIES))
            vpairs = joins.admitting_pairs(visits, "contact_id", "created_on",
                                           self.spine().select("contact_id", "qo_date"), "contact_id", "qo_date")
            per_contact = vpairs.groupBy("contact_id").agg(*[
                F.sum(F.when(F.col("priority") == p, F.col("admitting_rows")).otherwise(F.lit(0))).alias(
                    f"_{p.lower()}") for p in presets.VISIT_PRIORITIES])
            rows = self.spine().select("opportunity_id", "contact_id", "account_id")
            for level, key in (("o", "opportunity_id"), ("c", "contact_id"), ("a", "account_id")):
                t = per_target.select(F.col("regarding_id").alias(key), F.col("_call").alias(f"{level}_call"),
                                      F.col("_mail").alias(f"{level}_mail"))
                rows = rows.join(large_table(t), key, "left")
            rows = rows.join(large_table(per_contact), "contact_id", "left")
            def z(c):
                return F.coalesce(F.col(c), F.lit(0))

            totals = {
                "phonecall_completed": z("o_call") + z("c_call") + z("a_call"),
                "email_completed": z("o_mail") + z("c_mail") + z("a_mail"),
                "hot": z("_hot"), "warm": z("_warm"), "cold": z("_cold"),
            }
            any_touch = F.lit(False)
            for expr in totals.values():
                any_touch = any_touch | (expr > 0)
            return rows.select("opportunity_id", "contact_id", *[
                F.when(any_touch, expr).cast("bigint").alias(name) for name, expr in totals.items()])
        return self._stored("sales_features", build)

    # ---- marketing events ------------------------------------------------------

    def marketing_events(self) -> DataFrame:
        """De-duplicated marketing events of kept activity types, with the type name.

        They are stored by month, so that reads of a period skip the other files.
        """
        def build():
            ev = self.table("mkt_activities").select(
                "id", "lead_id", "activity_type_id", "primary_attribute_value", "activity_date")
            ev = filters.filter_activity_types(ev, self.cfg.denied_types).distinct()
            types = self.table("activity_types").select("activity_type_id", F.col("name").alias("type_name"))
            # The type lookup is a fixed, small table.
            return ev.join(F.broadcast(types), "activity_type_id", "left").select(
                "id", "lead_id", "activity_type_id", "type_name", "primary_attribute_value", "activity_date",
                F.date_format("activity_date", "yyyy-MM").alias("activity_month")).hint("rebalance", "activity_month")
        return self._stored("load_marketing_events", build, ["activity_month"]).drop("activity_month")

    def attributes(self) -> DataFrame:
        """One row per event with one column per declared attribute name."""
        return self._once("attributes", lambda: reshape.pivot_attributes(
            self.table("mkt_attributes"), presets.ATTRIBUTE_COLUMNS))

    def event_channels(self) -> DataFrame:
        """Source, medium, source_medium and channel per attribute-bearing event."""
        def build():
            a = self.attributes()
            q = text.blank_to_null(F.col("query_parameters"))
            r = text.blank_to_null(F.col("referrer_url"))
            allow = self.cfg.allow_last_param
            src = text.clean_campaign_part(text.campaign_param(q, r, "source", allow))
            med = text.clean_campaign_part(text.campaign_param(q, r, "medium", allow))
            out = a.select("activity_id", "webpage_url", src.alias("source"), med.alias("medium"))
            out = out.withColumn("source_medium", text.source_medium(F.col("source"), F.col("medium")))
            out = out.withColumn("channel", rules.classify_channel(F.col("source_medium")))
            return out.withColumn("topic", rules.classify_topic(F.col("webpage_url")))
        return self._once("event_channels", build)

    def event_content(self, events: DataFrame | None = None) -> DataFrame:
        """Content type per event from its webpage URL and primary attribute value."""
        ev = events if events is not None else self.table("mkt_activities").select(
            "id", "primary_attribute_value").distinct()
        urls = self.attributes().select(F.col("activity_id").alias("id"), "webpage_url")
        joined = ev.join(urls, "id", "left")
        return joined.withColumn("content_type", rules.classify_content(
            {"url": F.col("webpage_url"), "asset": F.col("primary_attribute_value")}))

    def classified_events(self) -> DataFrame:
        """Kept events with channel, topic and content type, classified before any fan-out."""
        def build():
            ev = self.marketing_events()
            ch = self.event_channels().select(F.col("activity_id").alias("id"), "webpage_url", "source_medium",
                                              "channel", "topic")
            joined = ev.join(ch, "id", "left")
            return joined.withColumn("content_type", rules.classify_content(
                {"url": F.col("webpage_url"), "asset": F.col("primary_attribute_value")})).drop(
                "webpage_url", "primary_attribute_value")
        return self._stored("classified_events", build)

    def enriched_events(self) -> DataFrame:
        """Each kept event paired with each opportunity of its lead, up to conversion.

        The lead's latest event of a type (NULL if any such event is undated)
        only anchors recency for unconverted pairs, and an unconverted pair keeps
        every event of its lead. So the latest dates are taken over the lead's
        events before the fan-out, and come with the pair as a map.
        """
        def build():
            ev = self.classified_events()
            pairs = self.lead_pairs().join(_last_dates(ev, ["lead_id"]), "lead_id", "left")
            pairs = joins.cutoff_join(ev, pairs, "lead_id", "activity_date", "qo_date", "id")
            last = F.col("_last_dates")[_type_key()]
            days = timing.recency_days(F.col("activity_date"), F.col("qo_date"), last)
            return pairs.withColumn("recency_days", days).drop("_last_dates").withColumn(
                "recency", timing.recency_bucket(F.col("recency_days"))).withColumn(
                "polarity", scalars.polarity(F.col("activity_type_id")))
        return self._stored("enrich_events", build)

    # ---- feature tables -------------------------------------------------------

    def recency_features(self) -> DataFrame:
        """Per (lead, opportunity): event counts by polarity and recency; NULL when the pair has none."""
        def build():
            cells = reshape.level_cells([
                ("polarity", list(presets.POLARITY_PREFIX)),
                ("recency", [(r, r) for r in presets.RECENCY_LEVELS])])
            counts = reshape.count_cells(self.enriched_events(), ["lead_id", "opportunity_id"], cells)
            pairs = self.lead_pairs().select("lead_id", "opportunity_id", "qo")
            out = pairs.join(counts, ["lead_id", "opportunity_id"], "left")
            return out.select("lead_id", "opportunity_id", *RECENCY_CELLS, "qo")
        return self._once("recency_features", build)

    def last_event_recency(self) -> DataFrame:
        """Per (lead, opportunity): recency counts measured back from the pair's own latest event of each type.

        `moved` counts the events that fall in another bucket than by `enriched_events`.
        """
        ev = self.enriched_events().select("id", "lead_id", "opportunity_id", "activity_type_id", "activity_date",
                                           "polarity", F.col("recency").alias("_before"))
        keys = ["lead_id", "opportunity_id"]
        dated = joins.spread_join(ev, _last_dates(ev, keys), keys, "id")
        days = timing.fractional_days(F.col("activity_date"), F.col("_last_dates")[_type_key()])
        cells = reshape.level_cells([("polarity", list(presets.POLARITY_PREFIX)),
                                     ("recency", [(r, r) for r in presets.RECENCY_LEVELS])])
        cells.append(("moved", ~F.col("recency").eqNullSafe(F.col("_before"))))
        counts = reshape.count_cells(dated.withColumn("recency", timing.recency_bucket(days)), keys, cells)
        pairs = self.lead_pairs().select(*keys, "qo")
        return pairs.join(counts, keys, "left").select(*keys, *RECENCY_CELLS, "moved", "qo")

    def characteristic_counts(self, characteristics: Sequence[str] = tuple(CHARACTERISTIC_CELLS)) -> DataFrame:
        """Spine rows with event counts per level of the chosen characteristics; NULL when the pair has no events."""
        ev = self.enriched_events()
        known = F.col("activity_type_id").isin(list(presets.ACTIVITY_TYPE_NAMES))
        ev = ev.withColumns({
            "_recency": F.when(F.col("recency").isNull(), "na").otherwise(F.concat_ws(
                "_", rules.recode(F.col("polarity"), dict(presets.POLARITY_PREFIX)), "recency")),
            "_type": F.when(known, rules.recode(F.col("activity_type_id").cast("string"), {
                str(k): v for k, v in presets.ACTIVITY_TYPE_NAMES.items()})).otherwise("other"),
            "_topic": F.coalesce(text.column_suffix(F.col("topic")), F.lit("na")),
            "_content": text.column_suffix(F.col("content_type"))})
        cells = [(f"{c}_{level}", F.col(f"_{c}") == level) for c in characteristics for level in CHARACTERISTIC_CELLS[c]]
        counts = reshape.count_cells(ev, ["lead_id", "opportunity_id"], cells)
        rows = self.spine().select("opportunity_id", "contact_id", "lead_id")
        return rows.join(counts, ["lead_id", "opportunity_id"], "left").drop("lead_id")

    def channel_counts(self) -> DataFrame:
        """Per (lead, opportunity): event counts by polarity and traffic channel."""
        def build():
            ev = self.enriched_events().withColumn("_level", text.level_suffix(F.col("channel")))
            cells = reshape.level_cells([
                ("polarity", list(presets.POLARITY_PREFIX)),
                ("_level", [(c, c) for c in presets.CHANNEL_LEVELS])])
            return reshape.count_cells(ev, ["lead_id", "opportunity_id"], cells)
        return self._once("channel_counts", build)

    def marketing_counts(self) -> DataFrame:
        """Spine rows with the 22 polarity-by-channel counts; NULL when the pair has no events."""
        def build():
            rows = self.spine().select("account_id", "opportunity_id", "contact_id", "lead_id", "qo")
            out = rows.join(self.channel_counts(), ["lead_id", "opportunity_id"], "left")
            return out.select("account_id", "opportunity_id", "contact_id", "qo", *CHANNEL_CELLS)
        return self._stored("marketing_counts", build)

    def marketing_flags(self) -> DataFrame:
        m = self.marketing_counts()
        return m.select("account_id", "opportunity_id", "contact_id", "qo",
                        *[scalars.flag_positive(F.col(c)).alias(c) for c in CHANNEL_CELLS])

    def any_activity(self) -> DataFrame:
        """Per spine row: any sales touch and any marketing event before conversion."""
        def build():
            sales = self.sales_features()
            _, total = reshape.sum_present(SALES_FEATURES)
            has_sales = sales.select("opportunity_id", "contact_id", (total >= 1).cast("int").alias("has_sales"))
            seen = self.enriched_events().select("lead_id", "opportunity_id").distinct().withColumn(
                "_seen", F.lit(1))
            rows = self.spine().select("opportunity_id", "contact_id", "lead_id", "qo")
            rows = rows.join(seen, ["lead_id", "opportunity_id"], "left").join(
                has_sales, ["opportunity_id", "contact_id"], "left")
            return rows.select("opportunity_id", "contact_id", F.coalesce("has_sales", F.lit(0)).alias("has_sales"),
                               F.coalesce("_seen", F.lit(0)).cast("int").alias("has_marketing"), "qo")
        return self._once("any_activity", build)

    def feature_table(self, marketing: str = "counts", levels: DataFrame | None = None) -> DataFrame:
        """Labelled modelling table: keys, label, profile and sales features, and marketing features.

        `marketing` is `counts`, `binary`, `any_activity`, `characteristics` or
        `none` (profile and sales features only).
        """
        if marketing == "counts" and levels is None:
            return self._stored("modelling_table_counts", lambda: self._features(marketing, levels))
        return self._features(marketing, levels)

    def _features(self, marketing: str, levels: DataFrame | None) -> DataFrame:
        prof = self.profile(levels).select("opportunity_id", "contact_id", "account_id", "qo",
                                           *[c for c in PROFILE_FEATURES])
        sales = self.sales_features()
        table = prof.join(large_table(sales), ["opportunity_id", "contact_id"], "left")
        if marketing == "counts":
            mk = self.marketing_counts().drop("account_id", "qo")
        elif marketing == "binary":
            mk = self.marketing_flags().drop("account_id", "qo")
        elif marketing == "any_activity":
            mk = self.any_activity().drop("qo")
        elif marketing == "characteristics":
            mk = self.characteristic_counts()
        elif marketing == "none":
            return table
        else:
            raise ValueError(f"unknown marketing features: {marketing}")
        return table.join(large_table(mk), ["opportunity_id", "contact_id"], "left")


def _type_key() -> Column:
    """The activity type as a map key; events without a type share one."""
    return F.coalesce("activity_type_id", F.lit(-1))


def _last_dates(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key a map from activity type to the date of its latest event, NULL if one of them is undated."""
    per_type = events.groupBy(*keys, _type_key().alias("_type")).agg(strict_max(F.col("activity_date")).alias("_last"))
    return per_type.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_type", "_last"))).alias("_last_dates"))
