"""Scalar expressions for flags, buckets, scales and ordered levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import presets


def presence_flag(col: Column) -> Column:
    """1 when the value is present, else 0; never NULL."""
    return col.isNotNull().cast("int")


def polarity(type_id: Column, positive: Sequence[int] = presets.POSITIVE_ACTIVITY_TYPES) -> Column:
    """`Positive_Mkto` for the positive activity types, `Negative_Mkto` for any other (NULL too)."""
    return F.when(type_id.isin(list(positive)), F.lit(presets.POSITIVE_LABEL)).otherwise(
        F.lit(presets.NEGATIVE_LABEL))


def interval_label(col: Column, breaks: Sequence[float], labels: Sequence[str] | None = None) -> Column:
    """Label of the interval [lo, hi) between consecutive breaks that holds the value.

    Values below the first break, at or above the last, and NULL give NULL.
    Labels default to the lower bounds as integer text.
    """
    if labels is None:
        labels = [str(int(b)) for b in breaks[:-1]]
    expr = None
    for lo, hi, label in zip(breaks[:-1], breaks[1:], labels):
        cond = (col >= F.lit(lo)) & (col < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def step_label(col: Column, step: float, upper: Column | float, scale: float) -> Column:
    """Buckets of equal width `step` over [0, upper), labelled by lower bound / scale.

    `upper` may be a Column, such as a scalar subquery for a data-derived limit.
    """
    upper_col = upper if isinstance(upper, Column) else F.lit(upper)
    lower_bound = F.floor(col / F.lit(step)) * F.lit(step)
    label = (lower_bound / F.lit(scale)).cast("bigint").cast("string")
    return F.when((col >= 0) & (col < upper_col), label)


def revenue_bucket(revenue: Column, step: float = presets.REVENUE_STEP, limit: float = presets.REVENUE_LIMIT) -> Column:
    """Revenue bucket in billions: '0', '5', ... for 0 <= revenue < limit."""
    return step_label(revenue, step, limit, 1e9)


def employee_bucket(employees: Column, breaks: Sequence[int] = presets.EMPLOYEE_BREAKS) -> Column:
    """Employee bucket labelled by the interval's lower bound."""
    return interval_label(employees, breaks)


def level_order(col: Column, levels: Sequence[str]) -> Column:
    """1-based position of the value in the declared levels; unlisted values and NULL give NULL."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), col), F.lit(0)).cast("int")


def log_scale(col: Column) -> Column:
    """Natural log; zero, negative and NULL give NULL."""
    return F.when(col > 0, F.log(col))


def centered_sigmoid(col: Column) -> Column:
    """1 / (1 + exp(-x)) - 0.5, a display scale for contributions."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col)) - F.lit(0.5)


def round_score(col: Column, digits: int = 4) -> Column:
    """Round half to even."""
    return F.bround(col, digits)


def flag_positive(col: Column) -> Column:
    """1 when a count is above 0, 0 when it is 0 or below, NULL stays NULL."""
    return F.when(col.isNotNull(), (col > 0).cast("int"))
