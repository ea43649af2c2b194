"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
EPOCH = _dt.date(1970, 1, 1)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value, in any session time zone."""
    return F.date_add(F.lit(EPOCH), F.floor(ms / MS_PER_DAY).cast("int"))


def after_year(date: Column, year: int) -> Column:
    """True for dates in a year strictly after `year`."""
    return date >= F.lit(_dt.date(year + 1, 1, 1))


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    # dayofweek: Sunday=1 .. Saturday=7; days since Monday = (dow + 5) % 7
    return F.date_sub(date, ((F.dayofweek(date) + 5) % 7).cast("int"))


def parse_request_date(text: Column) -> Column:
    """Date of a filter value written as YYYY-MM-DD or MM/DD/YYYY; NULL when neither."""
    t = F.trim(text)
    return F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "MM/dd/yyyy")),
    )


def as_date(value) -> _dt.date | None:
    """A Python date from a date, an ISO text or None."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
