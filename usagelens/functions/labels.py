"""Segment labels and optional filter predicates.

Four kinds of "nothing" stay distinct: '' is an unknown place or no theme,
NULL is no platform report, the label 'None' means all values and the
label 'null' means the NULL value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "None"
UNREPORTED = "null"

# Request platform spellings that name a stored platform key.
PLATFORM_ALIASES = {"Windows": "win", "Mac": "mac"}


def request_platform_label(platform: Column) -> Column:
    """Segment label for a requested platform: aliases mapped, empty or missing → 'None'."""
    expr = F.when(platform.isNull() | (platform == ""), F.lit(ALL))
    for raw, key in PLATFORM_ALIASES.items():
        expr = expr.when(platform == raw, F.lit(key))
    return expr.otherwise(platform)


def request_country_label(country: Column) -> Column:
    """Segment label for a requested country: empty or missing → 'None', else kept exactly."""
    return F.when(country.isNull() | (country == ""), F.lit(ALL)).otherwise(country)


def equals_or_all(column: Column, value: str | None) -> Column | None:
    """Predicate for an optional equality filter: None means no filter."""
    if value is None:
        return None
    return column == F.lit(value)


def platform_filter(column: Column, platform: str | None) -> Column | None:
    """None: no filter; 'null': rows with NULL platform; else equality."""
    if platform is None:
        return None
    if platform == UNREPORTED:
        return column.isNull()
    return column == F.lit(platform)


def segment_filter(column: Column, label: str) -> Column | None:
    """Label filter: 'None' selects everything, 'null' NULL values, else equality."""
    if label == ALL:
        return None
    if label == UNREPORTED:
        return column.isNull()
    return column == F.lit(label)


def apply_filters(df, *predicates):
    """Apply the predicates that are not None."""
    for p in predicates:
        if p is not None:
            df = df.where(p)
    return df
