"""Rare-level lumping as a fit step and an apply step.

Fitting counts distinct entities per level of each column in one
aggregation; the kept levels form a small table that is stored with the
model, so scoring maps levels exactly as training did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import presets


def level_entity_counts(df: DataFrame, cols: Sequence[str], entity: str) -> DataFrame:
    """(column_name, level, entities): distinct entities per level, NULL a level too."""
    stacked = df.select(F.col(entity), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])).alias("_kv"))
    return stacked.groupBy("_kv.column_name", "_kv.level").agg(F.count_distinct(entity).alias("entities"))


def fit_rare_levels(df: DataFrame, cols: Sequence[str], entity: str,
                    min_count: int = presets.RARE_MIN_CONTACTS) -> DataFrame:
    """The levels to keep: those held by at least `min_count` distinct entities."""
    return level_entity_counts(df, cols, entity).where(F.col("entities") >= F.lit(min_count))


def apply_rare_levels(df: DataFrame, kept: DataFrame, cols: Sequence[str], other: str = presets.RARE_LEVEL) -> DataFrame:
    """Replace levels that are not kept by `other`; a kept NULL stays NULL."""
    out = df
    for c in cols:
        lv = kept.where(F.col("column_name") == F.lit(c)).select(F.col("level").alias(f"_lvl_{c}"),
                                                                F.lit(True).alias(f"_keep_{c}"))
        # Few levels are kept, however many rows there are.
        out = out.join(F.broadcast(lv), out[c].cast("string").eqNullSafe(F.col(f"_lvl_{c}")), "left")
        out = out.withColumn(c, F.when(F.col(f"_keep_{c}"), F.col(c)).otherwise(F.lit(other))).drop(
            f"_lvl_{c}", f"_keep_{c}")
    return out
