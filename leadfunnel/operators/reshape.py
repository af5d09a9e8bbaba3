"""Pivots and unpivots with declared levels.

Pivot columns come from declared level lists, never from the data, so a
training table and a scoring table always have the same columns. Each pivot
is one aggregation with conditional aggregates, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_attributes(eav: DataFrame, columns: Sequence[tuple[str, str]], key: str = "activity_id") -> DataFrame:
    """One row per key with one column per declared attribute name.

    `columns` pairs an attribute name with its output column. Of several values
    for one (key, name) the greatest non-NULL one is taken.
    """
    names = [n for n, _ in columns]
    kept = eav.where(F.col("name").isin(names))
    aggs = [F.max(F.when(F.col("name") == F.lit(n), F.col("value"))).alias(c) for n, c in columns]
    return kept.groupBy(key).agg(*aggs)


def count_cells(df: DataFrame, keys: Sequence[str], cells: Sequence[tuple[str, Column]]) -> DataFrame:
    """Per key, the number of rows meeting each cell's condition (0 when none)."""
    return df.groupBy(*keys).agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in cells])


def level_cells(dims: Sequence[tuple[str, Sequence[tuple[str, str]]]], sep: str = "_") -> list[tuple[str, Column]]:
    """Cells for every combination of declared levels of several columns.

    `dims` is a list of (column, [(value, name part), ...]); the cell name joins
    the name parts. A value of None matches NULL.
    """
    cells: list[tuple[list[str], Column]] = [([], F.lit(True))]
    for col, levels in dims:
        nxt = []
        for parts, cond in cells:
            for value, part in levels:
                test = F.col(col).isNull() if value is None else (F.col(col) == F.lit(value))
                nxt.append((parts + [part], cond & test))
        cells = nxt
    return [(sep.join(parts), cond) for parts, cond in cells]


def pivot_values(df: DataFrame, keys: Sequence[str], name_col: Column, value: str, levels: Sequence[str]) -> DataFrame:
    """Spread pre-aggregated values into one column per declared level; absent cells are NULL."""
    named = df.withColumn("_cell", name_col)
    aggs = [F.max(F.when(F.col("_cell") == F.lit(level), F.col(value))).alias(level) for level in levels]
    return named.groupBy(*keys).agg(*aggs)


def unpivot_features(df: DataFrame, ids: Sequence[str], cols: Sequence[str], nulls: str = "keep",
                     variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and column. NULL values are kept, dropped or zeroed."""
    long = df.unpivot(list(ids), list(cols), variable, value)
    if nulls == "drop":
        return long.where(F.col(value).isNotNull())
    if nulls == "zero":
        return long.withColumn(value, F.coalesce(F.col(value), F.lit(0)))
    return long


def sum_present(cols: Sequence[str]) -> tuple[Column, Column]:
    """(any present, sum with NULL taken as 0) over several columns."""
    any_present = F.lit(False)
    total = F.lit(0)
    for c in cols:
        any_present = any_present | F.col(c).isNotNull()
        total = total + F.coalesce(F.col(c), F.lit(0))
    return any_present, total
