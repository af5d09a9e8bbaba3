"""Aggregates that keep R-like NULL semantics where the study needs them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strict_mean(col: Column) -> Column:
    """Mean that is NULL when any input is NULL."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col))


def strict_max(col: Column) -> Column:
    """Maximum that is NULL when any input is NULL."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.max(col))


def weighted_strict_mean(value: Column, weight: Column) -> Column:
    """Weighted mean, NULL when any input value is NULL."""
    return F.when(F.count_if(value.isNull()) == 0, F.try_divide(F.sum(value * weight), F.sum(weight)))


def distinct_entities(df: DataFrame, entities: Sequence[str], by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Exact distinct counts of entity ids, overall or per group, optionally filtered."""
    aggs = []
    for e in entities:
        target = F.col(e) if where is None else F.when(where, F.col(e))
        aggs.append(F.count_distinct(target).alias(e))
    return df.groupBy(*by).agg(*aggs)


def frequency(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row counts per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def missing_rates(df: DataFrame, entity: str, cols: Sequence[str], entity_label: str) -> DataFrame:
    """Per column: entities with a NULL there, all entities, and the share.

    One row per entity first (an entity is missing when any of its rows is),
    then one aggregate over all columns at once.
    """
    per_entity = df.groupBy(entity).agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in cols])
    wide = per_entity.agg(F.count(F.lit(1)).alias("_total"), *[F.sum(c).alias(c) for c in cols])
    long = wide.unpivot(["_total"], list(cols), "column_name", "missing")
    return long.select(
        F.lit(entity_label).alias("entity"), "column_name",
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
        F.col("_total").cast("bigint").alias("total"),
        F.try_divide(F.col("missing").cast("double"), F.col("_total")).alias("rate"),
    )


def rate_by_levels(df: DataFrame, dims: Sequence[str], label: str) -> DataFrame:
    """Row count and mean label for every level of each dimension, NULL a level too."""
    stacked = df.select(F.col(label), F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dims])).alias("_d"))
    return stacked.groupBy("_d.dimension", "_d.level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(label).alias("rate"))


def distinct_by_levels(df: DataFrame, dims: Sequence[str], entity: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct entities per (dimension, level, by...), NULL a level too."""
    stacked = df.select(F.col(entity), *[F.col(b) for b in by], F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dims])).alias("_d"))
    return stacked.groupBy("_d.dimension", "_d.level", *by).agg(F.count_distinct(entity).alias(entity))
