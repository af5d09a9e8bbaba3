"""Reading versioned (history) tables as of an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order_col: str = "valid_from") -> DataFrame:
    """One row per key: the row with the greatest `order_col`.

    Exact copies collapse; of two different versions the later one wins. This
    is one aggregation with partial (map-side) combining, so a key with many
    rows never lands whole in one task.
    """
    cols = df.columns
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_version"))
    return picked.select(*[F.col(f"_version.{c}").alias(c) for c in cols])


def valid_at_end(history: DataFrame, end, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions valid just before `end`: start before it and end at or after it (or never)."""
    end_lit = F.lit(end)
    return history.where((F.col(valid_from) < end_lit) & (F.col(valid_to).isNull() | (F.col(valid_to) >= end_lit)))


def snapshot_as_of(history: DataFrame, key: str, end, valid_from: str = "valid_from",
                   valid_to: str = "valid_to") -> DataFrame:
    """The version of each entity valid at the end of the snapshot period, one row per key."""
    return latest_version(valid_at_end(history, end, valid_from, valid_to), key, valid_from)


def current_versions(history: DataFrame, key: str, valid_from: str = "valid_from",
                     valid_to: str = "valid_to") -> DataFrame:
    """The current (open-ended) version of each entity, one row per key."""
    return latest_version(history.where(F.col(valid_to).isNull()), key, valid_from)
