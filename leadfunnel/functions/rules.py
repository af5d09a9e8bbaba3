"""Ordered rule lists turned into CASE expressions.

A rule list is data (see `presets`); the builders here turn it into one
`when` chain, so classification stays a native expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import presets


def _any_contains(col: Column, terms: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [col.contains(t) for t in terms])


def _chain(cases: Sequence[tuple[Column, str]], default: str | None) -> Column:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def classify_by_groups(col: Column, rules, default: str | None, null_stays_null: bool = True) -> Column:
    """First matching rule wins. A rule is (label, groups); all groups must match,
    a group matches when the value contains any of its terms."""
    cases = []
    for label, groups in rules:
        cond = reduce(lambda a, b: a & b, [_any_contains(col, g) for g in groups])
        cases.append((cond, label))
    expr = _chain(cases, default)
    return F.when(col.isNotNull(), expr) if null_stays_null else expr


def classify_channel(source_medium: Column, rules=presets.CHANNEL_RULES,
                     default: str = presets.CHANNEL_DEFAULT) -> Column:
    """Traffic channel of a `source medium` value; NULL stays NULL."""
    return classify_by_groups(source_medium, rules, default)


def classify_topic(url: Column, rules=presets.TOPIC_RULES, default: str = presets.TOPIC_DEFAULT) -> Column:
    """Page topic of a webpage URL (case-sensitive substrings); NULL stays NULL."""
    cases = []
    for label, how, terms in rules:
        cond = url.isin(list(terms)) if how == "equals" else _any_contains(url, terms)
        cases.append((cond, label))
    return F.when(url.isNotNull(), _chain(cases, default))


def classify_content(inputs: Mapping[str, Column], rules=presets.CONTENT_RULES,
                     default: str = presets.CONTENT_DEFAULT) -> Column:
    """Content type from several inputs, case-insensitive.

    `inputs` maps the input names used by the rules (`url`, `asset`) to
    columns. A NULL input matches nothing, so the result is never NULL.
    """
    lowered = {k: F.lower(v) for k, v in inputs.items()}
    cases = [(F.coalesce(_any_contains(lowered[src], terms), F.lit(False)), label) for label, src, terms in rules]
    return _chain(cases, default)


def recode(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed values; other values, and NULL, pass unchanged."""
    if not mapping:
        return col
    cases = [(col == k, v) for k, v in mapping.items()]
    return _chain(cases, None).otherwise(col)
