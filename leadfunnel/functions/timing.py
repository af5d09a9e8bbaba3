"""Time expressions: fractional day differences and recency buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def fractional_days(start: Column, end: Column) -> Column:
    """(end - start) in days with microsecond precision; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)


def recency_days(ts: Column, cutoff: Column, last_ts: Column) -> Column:
    """Days from the event to the conversion, or to the latest event when not converted."""
    return fractional_days(ts, F.coalesce(cutoff, last_ts))


def recency_bucket(days: Column) -> Column:
    """[0, 3] `3days`, (3, 7] `7days`, (7, 30] `30days`, any other number `30daysplus`."""
    return (
        F.when(days.isNull(), F.lit(None).cast("string"))
        .when((days >= 0) & (days <= 3), F.lit("3days"))
        .when((days > 3) & (days <= 7), F.lit("7days"))
        .when((days > 7) & (days <= 30), F.lit("30days"))
        .otherwise(F.lit("30daysplus"))
    )


def before(ts: Column, instant) -> Column:
    """`ts < instant`, a form Parquet scans can push down."""
    return ts < F.lit(instant)
