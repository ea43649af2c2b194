"""Dashboard queries over the rollups.

Every query takes an inclusive date range (default 2022-01-01 to
2023-01-01).  An optional country is matched exactly ('' is the unknown
country); an optional platform is matched exactly, or with 'null' selects the
rows that have no platform report.  Python None means "no filter".
Queries sum per-day distinct counts, so their totals are user-days.
Top-k lists break ties by label and keep the limit inside the plan, where
Spark runs it as a distributed top-k (TakeOrderedAndProject).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import dates
from usagelens.functions.labels import apply_filters, equals_or_all, platform_filter
from usagelens.operators.rollups import ROLLUPS_CTE

DEFAULT_START = dt.date(2022, 1, 1)
DEFAULT_END = dt.date(2023, 1, 1)


def in_range(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rows with start <= date <= end; a None bound leaves that side open."""
    start, end = dates.as_date(start), dates.as_date(end)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def _filtered(df, start, end, country=None, platform=None, use_platform=False):
    df = in_range(df, start, end)
    return apply_filters(
        df,
        equals_or_all(F.col("country"), country),
        platform_filter(F.col("platform"), platform) if use_platform else None,
    )


def _ranked(df: DataFrame, measure: str, label: str) -> DataFrame:
    return df.orderBy(F.desc(measure), F.asc_nulls_last(label))


def active_users_per_day(daily_users, start=DEFAULT_START, end=DEFAULT_END, country=None, platform=None):
    """(date, users): active users per day, ascending by date."""
    df = _filtered(daily_users, start, end, country, platform, use_platform=True)
    return df.groupBy("date").agg(F.sum("users").cast("bigint").alias("users")).orderBy("date")


def returning_users_per_day(daily_returned, start=DEFAULT_START, end=DEFAULT_END, country=None, platform=None):
    """(date, returned_users_count): returning users per day, ascending by date."""
    df = _filtered(daily_returned, start, end, country, platform, use_platform=True)
    return (
        df.groupBy("date")
        .agg(F.sum("returned_count").cast("bigint").alias("returned_users_count"))
        .orderBy("date")
    )


def users_by_platform(daily_users, start=DEFAULT_START, end=DEFAULT_END, country=None):
    """(platform, users): totals per reported platform, NULL (no report) included."""
    df = _filtered(daily_users, start, end, country)
    out = df.groupBy("platform").agg(F.sum("users").cast("bigint").alias("users"))
    return _ranked(out, "users", "platform")


def users_by_country(daily_users, start=DEFAULT_START, end=DEFAULT_END, country=None, platform=None):
    """(country, users) for every country among the kept rows, largest first."""
    df = _filtered(daily_users, start, end, country, platform, use_platform=True)
    out = df.groupBy("country").agg(F.sum("users").cast("bigint").alias("users"))
    return _ranked(out, "users", "country")


def top_countries(daily_users, start=DEFAULT_START, end=DEFAULT_END, country=None, platform=None, k=10):
    """The k countries with the most active users."""
    return users_by_country(daily_users, start, end, country, platform).limit(k)


def users_by_country_map(daily_users, country_codes, start=DEFAULT_START, end=DEFAULT_END,
                         country=None, platform=None):
    """(country, code, users): every country with its two-letter code, NULL when unmapped.

    Country codes are a fixed dimension keyed by name, broadcast to the join."""
    totals = users_by_country(daily_users, start, end, country, platform)
    codes = country_codes.select("country", "code")
    out = totals.join(F.broadcast(codes), "country", "left").select("country", "code", "users")
    return _ranked(out, "users", "country")


def action_totals(event_metrics, start=DEFAULT_START, end=DEFAULT_END, country=None):
    """(usage_type, usage_count): totals per action."""
    df = _filtered(event_metrics, start, end, country)
    out = df.groupBy("usage_type").agg(F.sum("usage_count").cast("bigint").alias("usage_count"))
    return _ranked(out, "usage_count", "usage_type")


def top_languages(event_metrics, start=DEFAULT_START, end=DEFAULT_END, country=None, k=5):
    """(language, usage_count): the k most opened languages."""
    df = _filtered(event_metrics.where(F.col("usage_type") == "fileOpen"), start, end, country)
    out = df.groupBy("language").agg(F.sum("usage_count").cast("bigint").alias("usage_count"))
    return _ranked(out, "usage_count", "language").limit(k)


def top_preview_countries(event_metrics, start=DEFAULT_START, end=DEFAULT_END, country=None, k=10):
    """(country, usage_count): the k countries with the most live-preview reports."""
    df = _filtered(event_metrics.where(F.col("usage_type") == "livePreview"), start, end, country)
    out = df.groupBy("country").agg(F.sum("usage_count").cast("bigint").alias("usage_count"))
    return _ranked(out, "usage_count", "country").limit(k)


def theme_totals(theme_counts, start=DEFAULT_START, end=DEFAULT_END, country=None, platform=None):
    """(platform, theme, theme_count): theme popularity per platform."""
    df = _filtered(theme_counts, start, end, country, platform, use_platform=True)
    out = df.groupBy("platform", "theme").agg(F.sum("theme_count").cast("bigint").alias("theme_count"))
    return out.orderBy(F.desc("theme_count"), F.asc_nulls_last("platform"), F.asc_nulls_last("theme"))


def distinct_active_clients_in_range(active, start=DEFAULT_START, end=DEFAULT_END, country=None, platform=None):
    """(clients, client_days): true distinct clients and client-days in range.

    `active` is operators.rollups.active_with_platform."""
    df = _filtered(active.where(F.col("client_id").isNotNull()), start, end, country, platform,
                   use_platform=True)
    pairs = df.select("client_id", "date").distinct()
    return pairs.agg(
        F.count_distinct("client_id").alias("clients"),
        F.count(F.lit(1)).alias("client_days"),
    )


def returning_rate_by_country(daily_users, daily_returned, start=DEFAULT_START, end=DEFAULT_END):
    """(country, users, returned, rate) over all platforms in range."""
    users = in_range(daily_users, start, end).groupBy("country").agg(
        F.sum("users").cast("bigint").alias("users"))
    returned = in_range(daily_returned, start, end).groupBy("country").agg(
        F.sum("returned_count").cast("bigint").alias("returned"))
    out = users.join(returned, "country", "left").select(
        "country", "users", F.coalesce("returned", F.lit(0).cast("bigint")).alias("returned"))
    return out.withColumn("rate", F.try_divide(F.col("returned"), F.col("users")).cast("double"))


# Reference SQL (DuckDB dialect) for the dashboard queries with their default
# parameters (2022-01-01 to 2023-01-01, no country or platform filter),
# continuing operators.rollups.ROLLUPS_CTE.
_RANGE = "date BETWEEN DATE '2022-01-01' AND DATE '2023-01-01'"

ACTIVE_USERS_PER_DAY_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT date, CAST(sum(users) AS BIGINT) AS users FROM daily_users
WHERE {_RANGE} GROUP BY date ORDER BY date
"""

RETURNING_USERS_PER_DAY_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT date, CAST(sum(returned_count) AS BIGINT) AS returned_users_count FROM daily_returned
WHERE {_RANGE} GROUP BY date ORDER BY date
"""

USERS_BY_PLATFORM_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT platform, CAST(sum(users) AS BIGINT) AS users FROM daily_users
WHERE {_RANGE} GROUP BY platform ORDER BY users DESC, platform ASC NULLS LAST
"""

TOP_COUNTRIES_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT country, CAST(sum(users) AS BIGINT) AS users FROM daily_users
WHERE {_RANGE} GROUP BY country ORDER BY users DESC, country ASC LIMIT 10
"""

USERS_BY_COUNTRY_MAP_SQL = "WITH " + ROLLUPS_CTE + f""",
t AS (SELECT country, CAST(sum(users) AS BIGINT) AS users FROM daily_users
      WHERE {_RANGE} GROUP BY country)
SELECT t.country, c.code, t.users FROM t LEFT JOIN country_codes c ON c.country = t.country
ORDER BY t.users DESC, t.country ASC
"""

ACTION_TOTALS_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT usage_type, CAST(sum(usage_count) AS BIGINT) AS usage_count FROM event_metrics
WHERE {_RANGE} GROUP BY usage_type ORDER BY usage_count DESC, usage_type ASC
"""

TOP_LANGUAGES_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT language, CAST(sum(usage_count) AS BIGINT) AS usage_count FROM event_metrics
WHERE {_RANGE} AND usage_type = 'fileOpen'
GROUP BY language ORDER BY usage_count DESC, language ASC LIMIT 5
"""

TOP_PREVIEW_COUNTRIES_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT country, CAST(sum(usage_count) AS BIGINT) AS usage_count FROM event_metrics
WHERE {_RANGE} AND usage_type = 'livePreview'
GROUP BY country ORDER BY usage_count DESC, country ASC LIMIT 10
"""

THEME_TOTALS_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT platform, theme, CAST(sum(theme_count) AS BIGINT) AS theme_count FROM theme_counts
WHERE {_RANGE} GROUP BY platform, theme
ORDER BY theme_count DESC, platform ASC NULLS LAST, theme ASC NULLS LAST
"""

DISTINCT_ACTIVE_CLIENTS_IN_RANGE_SQL = "WITH " + ROLLUPS_CTE + f"""
SELECT CAST(count(DISTINCT client_id) AS BIGINT) AS clients,
       CAST(count(DISTINCT (client_id, date)) AS BIGINT) AS client_days
FROM active WHERE client_id IS NOT NULL AND {_RANGE}
"""

RETURNING_RATE_BY_COUNTRY_SQL = "WITH " + ROLLUPS_CTE + f""",
cu AS (SELECT country, CAST(sum(users) AS BIGINT) AS users FROM daily_users
       WHERE {_RANGE} GROUP BY country),
cr AS (SELECT country, CAST(sum(returned_count) AS BIGINT) AS returned FROM daily_returned
       WHERE {_RANGE} GROUP BY country)
SELECT cu.country, cu.users, CAST(coalesce(cr.returned, 0) AS BIGINT) AS returned,
       CAST(coalesce(cr.returned, 0) AS DOUBLE) / cu.users AS rate
FROM cu LEFT JOIN cr USING (country)
"""
