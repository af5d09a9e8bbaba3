"""Tail probabilities of the t, F and normal distributions.

The test statistics are computed by Spark aggregates; only these closed-form
tail probabilities are evaluated in Python, on the aggregated rows, through
vectorized pandas UDFs. The regularized incomplete beta function uses the
continued fraction of its standard expansion, evaluated by the modified
Lentz method.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these functions with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 1000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with `df` degrees of freedom."""
    if t is None or df is None or not (df > 0) or math.isnan(t) or math.isnan(df):
        return None
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def f_upper(f: float, d1: float, d2: float) -> float | None:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or not (d1 > 0 and d2 > 0) or math.isnan(f) or f < 0:
        return None
    if math.isinf(f):
        return 0.0
    return incomplete_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def f_two_sided(f: float, d1: float, d2: float) -> float | None:
    """Two-sided p-value of a variance ratio: twice the smaller tail, capped at 1."""
    upper = f_upper(f, d1, d2)
    if upper is None:
        return None
    return min(1.0, 2.0 * min(upper, 1.0 - upper))


def normal_two_sided(z: float) -> float | None:
    """P(|Z| >= |z|) for the standard normal."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def _vectorize(fn, *series: pd.Series) -> pd.Series:
    out = [fn(*[_clean(v) for v in vals]) for vals in zip(*series)]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


@F.pandas_udf(T.DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorize(t_two_sided, t, df)


@F.pandas_udf(T.DoubleType())
def f_two_sided_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorize(f_two_sided, f, d1, d2)


@F.pandas_udf(T.DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _vectorize(normal_two_sided, z)
