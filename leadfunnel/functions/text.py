"""Text expressions for campaign parameters and identifiers.

All are native Column expressions, so they run inside whole-stage code
generation rather than in Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import presets

# Runs of white space, Unicode-aware.
_WHITESPACE_RUN = r"(?U)\s+"


def blank_to_null(col: Column) -> Column:
    """An empty string becomes NULL; other values pass unchanged."""
    return F.nullif(col, F.lit(""))


def param_value(text: Column, key: str, allow_last_param: bool = False) -> Column:
    """Value after `key` (e.g. `utm_source=`), up to optional spaces and the next `&`.

    Leading and trailing spaces of the value are dropped. Without a following
    `&` the result is NULL, unless `allow_last_param` lets the value run to the
    end of the text. A text without a match gives NULL, never an empty string.
    """
    end = r"(?:&|$)" if allow_last_param else "&"
    pattern = re.escape(key) + r"\s*(.*?)\s*" + end
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def campaign_param(query: Column, referrer: Column, name: str, allow_last_param: bool = False) -> Column:
    """Campaign parameter `name` (source or medium) of a marketing event.

    Taken from `utm_<name>=` in the query string if the query string has it,
    else from `<name>=` in the referrer if that has it, else `Direct` when either
    input is present. A present key whose value cannot be read gives NULL and
    does not fall through to the next input.
    """
    q_key, r_key = f"utm_{name}=", f"{name}="
    return (
        F.when(query.contains(q_key), param_value(query, q_key, allow_last_param))
        .when(referrer.contains(r_key), param_value(referrer, r_key, allow_last_param))
        .when(query.isNotNull() | referrer.isNotNull(), F.lit("Direct"))
    )


def normalize_token(col: Column, stop_words: Sequence[str] = presets.SOURCE_STOP_WORDS) -> Column:
    """Unicode punctuation to spaces, lower case, whole stop words removed (not trimmed)."""
    spaced = F.regexp_replace(col, r"\p{P}", " ")
    lowered = F.lower(spaced)
    if not stop_words:
        return lowered
    words = "|".join(re.escape(w) for w in stop_words)
    return F.regexp_replace(lowered, rf"(?U)\b(?:{words})\b", "")


def canonical_source(col: Column, names: Sequence[str] = presets.CANONICAL_SOURCES) -> Column:
    """The first listed name contained in the value replaces the whole value."""
    expr = None
    for name in names:
        cond = col.contains(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return col if expr is None else expr.otherwise(col)


def squeeze_whitespace(col: Column) -> Column:
    """Runs of white space become one space; leading and trailing space removed."""
    return F.trim(F.regexp_replace(col, _WHITESPACE_RUN, " "))


def source_medium(source: Column, medium: Column) -> Column:
    """`source medium` when both are present and differ, else the first present.

    The comparison uses the values as they are; white space is squeezed after it.
    """
    both = source.isNotNull() & medium.isNotNull() & (source != medium)
    joined = F.when(both, F.concat_ws(" ", source, medium)).otherwise(F.coalesce(source, medium))
    return squeeze_whitespace(joined)


def clean_campaign_part(col: Column) -> Column:
    """Normalize a source or medium value and map it to a canonical name."""
    return canonical_source(normalize_token(col))


def base_name(col: Column) -> Column:
    """The text before the first dot (drops join suffixes such as `.x`)."""
    return F.substring_index(col, ".", 1)


def normalize_id(col: Column) -> Column:
    """Upper-case an id before comparing; GUID case carries no meaning."""
    return F.upper(col)


def level_suffix(col: Column) -> Column:
    """A label as a column-name suffix: lower case, spaces to underscores, NULL to `na`."""
    return F.coalesce(F.regexp_replace(F.lower(col), " ", "_"), F.lit("na"))


def suffix(label: str) -> str:
    """A label as a column-name suffix: lower case, an underscore for each run of other characters."""
    return re.sub("[^a-z0-9]+", "_", label.lower())


def column_suffix(col: Column) -> Column:
    """`suffix` of a column's values."""
    return F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_")
