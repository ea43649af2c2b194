"""Daily rollups over the fact tables.

Active means having a usage fact.  A usage fact takes the platforms its
client reported by summary facts on the same date in the same country, or
NULL when it reported none.  Because both fact tables share the key
(client_id, date, country), that match is computed without a join: keyed
rows of both tables are unioned and grouped once on the key, collecting the
(few) reported platforms per client-day.  The partial aggregate runs
map-side, so a hot client collapses to one row per date and country before
the shuffle, and every later count is an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.operators.facts import FACTS_CTE

KEYS = ["client_id", "date", "country"]


def keyed_activity(usage: DataFrame, summary: DataFrame) -> DataFrame:
    """(client_id, date, country, used, platform) rows of both fact tables."""
    u = usage.select(*KEYS, F.lit(True).alias("used"), F.lit(None).cast("string").alias("platform"))
    s = summary.select(*KEYS, F.lit(False).alias("used"), "platform")
    return u.unionByName(s)


def keyed_activity_from_records(records: DataFrame) -> DataFrame:
    """The same keyed rows straight from tolerant records, in one pass.

    A record is used when it yields at least one usage fact: an action other
    than fileOpen, or fileOpen with at least one language.  It reports the
    platform its summary fact would carry."""
    actions = F.coalesce(F.col("actions"), F.array().cast("array<string>"))
    n_languages = F.coalesce(F.size(F.col("languages")), F.lit(0))
    used = (F.size(F.array_remove(actions, "fileOpen")) > 0) | (
        F.array_contains(actions, "fileOpen") & (n_languages > 0)
    )
    return records.select(*KEYS, used.alias("used"), "platform")


def active_client_days(keyed: DataFrame) -> DataFrame:
    """(client_id, date, country, platforms) for every key with usage.

    A NULL key part never matches a summary fact, so such rows get no platform."""
    grouped = keyed.groupBy(*KEYS).agg(
        F.bool_or("used").alias("used"), F.collect_set("platform").alias("platforms")
    )
    any_null: Column = F.col("client_id").isNull() | F.col("date").isNull() | F.col("country").isNull()
    return grouped.where("used").select(
        *KEYS,
        F.when(any_null, F.array().cast("array<string>")).otherwise(F.col("platforms")).alias("platforms"),
    )


def active_with_platform(active_days: DataFrame) -> DataFrame:
    """Distinct active (client_id, date, country, platform) from active_client_days;
    NULL platform when unreported."""
    return active_days.select(*KEYS, F.explode_outer("platforms").alias("platform"))


def _count_users(active: DataFrame, keys: list[str], name: str) -> DataFrame:
    return active.groupBy(*keys).agg(F.count("client_id").alias(name))


def daily_users(active_days: DataFrame) -> DataFrame:
    """Distinct active clients per (date, platform, country), from active_client_days."""
    return _count_users(active_with_platform(active_days), ["date", "platform", "country"], "users")


def returning_days(active_days: DataFrame, first_dates: DataFrame | None = None) -> DataFrame:
    """Active client-days whose client had usage on a strictly earlier date.

    First-seen is taken over all history, in any country, before any filter.
    The window holds one client's active days (one row per date and
    country), however many records the client sent.  Where `first_dates`
    (client_id, first_date) is given, `active_days` need not hold all history."""
    known = active_days.where(F.col("client_id").isNotNull())
    if first_dates is None:
        dated = known.withColumn("first_date", F.min("date").over(Window.partitionBy("client_id")))
    else:
        dated = known.join(first_dates, "client_id")
    return (
        dated.where(F.col("date") > F.col("first_date"))
        .drop("first_date")
    )


def daily_returned_users(active_days: DataFrame, first_dates: DataFrame | None = None) -> DataFrame:
    """Returning clients per (date, country, platform), from active_client_days."""
    return _count_users(
        active_with_platform(returning_days(active_days, first_dates)), ["date", "country", "platform"], "returned_count"
    )


def daily_event_metrics(usage: DataFrame) -> DataFrame:
    """Usage facts per (date, country, usage_type, language)."""
    return usage.groupBy("date", "country", "usage_type", "language").agg(
        F.count(F.lit(1)).alias("usage_count")
    )


def daily_theme_counts(summary: DataFrame) -> DataFrame:
    """Summary facts per (date, platform, country, theme)."""
    return summary.groupBy("date", "platform", "country", "theme").agg(
        F.count(F.lit(1)).alias("theme_count")
    )


def client_first_seen(active_days: DataFrame) -> DataFrame:
    """First and last usage dates and number of active days per client.

    `active_days` is any table of (client_id, date) usage, such as the usage
    facts or active_client_days."""
    days = active_days.where(F.col("client_id").isNotNull()).select("client_id", "date").distinct()
    return days.groupBy("client_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
    )


# Reference SQL (DuckDB dialect) for the rollups, continuing the chain of
# operators.facts.FACTS_CTE.  Returning users are stated with EXISTS.
ROLLUPS_CTE = FACTS_CTE + """,
u AS (SELECT DISTINCT client_id, date, country FROM usage),
s AS (SELECT DISTINCT client_id, date, country, platform FROM summary),
active AS (
  SELECT u.client_id, u.date, u.country, s.platform
  FROM u LEFT JOIN s ON u.client_id = s.client_id AND u.date = s.date AND u.country = s.country),
daily_users AS (
  SELECT date, platform, country, CAST(count(DISTINCT client_id) AS BIGINT) AS users
  FROM active GROUP BY date, platform, country),
daily_returned AS (
  SELECT a.date, a.country, a.platform, CAST(count(DISTINCT a.client_id) AS BIGINT) AS returned_count
  FROM active a
  WHERE EXISTS (SELECT 1 FROM u p WHERE p.client_id = a.client_id AND p.date < a.date)
  GROUP BY a.date, a.country, a.platform),
event_metrics AS (
  SELECT date, country, usage_type, language, CAST(count(*) AS BIGINT) AS usage_count
  FROM usage GROUP BY date, country, usage_type, language),
theme_counts AS (
  SELECT date, platform, country, theme, CAST(count(*) AS BIGINT) AS theme_count
  FROM summary GROUP BY date, platform, country, theme)
"""

DAILY_USERS_SQL = "WITH " + ROLLUPS_CTE + "SELECT * FROM daily_users"
DAILY_RETURNED_USERS_SQL = "WITH " + ROLLUPS_CTE + "SELECT * FROM daily_returned"
DAILY_EVENT_METRICS_SQL = "WITH " + ROLLUPS_CTE + "SELECT * FROM event_metrics"
DAILY_THEME_COUNTS_SQL = "WITH " + ROLLUPS_CTE + "SELECT * FROM theme_counts"
CLIENT_FIRST_SEEN_SQL = "WITH " + ROLLUPS_CTE + """
SELECT client_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS active_days
FROM usage WHERE client_id IS NOT NULL GROUP BY client_id
"""
