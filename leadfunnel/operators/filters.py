"""Row filters of the study: eligibility, cohorts and source validation.

Each filter is one `where` of native predicates, so Catalyst pushes what it
can into the Parquet scan. Where a NULL must pass a negative test, the test
is written null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets
from ..functions.rules import recode


def _not_in(col: Column, values: Sequence) -> Column:
    """True unless the value is listed; NULL passes."""
    if not values:
        return F.lit(True)
    return ~F.coalesce(col.isin(list(values)), F.lit(False))


def eligible_opportunities(opps: DataFrame, deny_accounts: Sequence[str] = (),
                           business_unit: int = presets.TARGET_BUSINESS_UNIT,
                           excluded_stage: int = presets.EXCLUDED_PROCESS_STAGE,
                           excluded_process: str = presets.EXCLUDED_SALES_PROCESS,
                           excluded_source: str = presets.EXCLUDED_CREATION_SOURCE) -> DataFrame:
    """Opportunities the study may use.

    Not deleted; in the target business unit (NULL fails); not in the excluded
    process stage (NULL passes); not the excluded sales process (NULL fails);
    not created by the excluded source (NULL passes); account not denied.
    """
    cond = (
        F.col("deleted_on").isNull()
        & (F.col("primary_bu") == F.lit(business_unit))
        & ~F.col("process_stage").eqNullSafe(F.lit(excluded_stage))
        & (F.col("sales_process") != F.lit(excluded_process))
        & ~F.col("creation_source").eqNullSafe(F.lit(excluded_source))
        & _not_in(F.col("account_id"), deny_accounts)
    )
    return opps.where(cond)


def cohort_after(df: DataFrame, col: str, start) -> DataFrame:
    """Rows strictly later than `start`; NULL drops."""
    return df.where(F.col(col) > F.lit(start))


def active_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts that are not deleted and have status 1 (active)."""
    return contacts.where(F.col("deleted_on").isNull() & (F.col("status_code") == 1))


def sales_activity_rules(before=None) -> list[tuple[str, Column]]:
    """The validation rules of sales activities, as (name, condition) pairs."""
    rules = [
        ("regarding_id_present", F.col("regarding_id").isNotNull()),
        ("status_not_sent", F.col("status_name") != F.lit(presets.SALES_EXCLUDED_STATUS)),
        ("type_allowed", ~F.col("activity_type").isin(list(presets.SALES_EXCLUDED_TYPES))),
        ("target_known", F.col("id_type").isin(list(presets.SALES_TARGET_TYPES))),
    ]
    if before is not None:
        rules.append(("before_snapshot", F.col("created_on") < F.lit(before)))
    return rules


def filter_sales_activities(activities: DataFrame, before=None) -> DataFrame:
    """Valid sales activities: a target, not merely sent, a counted type.

    A NULL status or type fails its rule. Call types are recoded so that the
    two consultancy call types count as one `othercall`.
    """
    cond = None
    for _, rule in sales_activity_rules(before):
        cond = rule if cond is None else cond & rule
    kept = activities.where(cond)
    return kept.withColumn("activity_type", recode(F.col("activity_type"), presets.SALES_TYPE_RECODE))


def sales_activity_drop_counts(activities: DataFrame, before=None) -> DataFrame:
    """Rows failing each validation rule (a row may fail several), plus the input size."""
    aggs = [F.count(F.lit(1)).alias("input_rows")]
    aggs += [F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in sales_activity_rules(before)]
    wide = activities.agg(*aggs)
    return wide.unpivot([], [c for c in wide.columns], "rule", "rows")


def filter_event_visits(visits: DataFrame, before=None) -> DataFrame:
    """Registrations that count as visits: not soft-deleted and with an attendee."""
    cond = F.col("deleted_on").isNull() & F.col("contact_id").isNotNull()
    if before is not None:
        cond = cond & (F.col("created_on") < F.lit(before))
    return visits.where(cond)


def filter_activity_types(events: DataFrame, deny: Sequence[int] = presets.DENIED_ACTIVITY_TYPES,
                          allow: Sequence[int] | None = None, col: str = "activity_type_id") -> DataFrame:
    """Drop denied activity types (NULL is kept); optionally keep only allowed ones."""
    cond = _not_in(F.col(col), deny)
    if allow is not None:
        cond = cond & F.col(col).isin(list(allow))
    return events.where(cond)


def filter_attributes(eav: DataFrame, names: Sequence[str]) -> DataFrame:
    """Attribute rows with a listed name."""
    return eav.where(F.col("name").isin(list(names)))


def trim_outliers(df: DataFrame, col: str, limit: float, inclusive: bool = False, keep_null: bool = False) -> DataFrame:
    """Drop rows whose value is above the limit (or at it, unless inclusive)."""
    c = F.col(col)
    cond = (c <= limit) if inclusive else (c < limit)
    if keep_null:
        cond = c.isNull() | cond
    return df.where(cond)
