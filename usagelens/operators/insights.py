"""Activity insights beyond the dashboard: weekly reach, feature adoption,
re-uploaded files and approximate counts.

Approximate queries use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, quantile summaries for percentiles), which aggregate
partially on every partition and merge after the shuffle, in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import dates
from usagelens.operators.rollups import ROLLUPS_CTE

# Base-two logarithm of a sketch's registers: a standard error below 1%, and
# exact counts for the small groups that a relative error would hurt most.
SKETCH_SIZE = 14


def weekly_active_clients(usage: DataFrame) -> DataFrame:
    """(week_start, country, clients): distinct clients per Monday-based week and country.

    Facts without a client id count no client but keep their group, so a group
    may show 0."""
    return (
        usage.select(dates.week_start(F.col("date")).alias("week_start"), "country", "client_id")
        .distinct()
        .groupBy("week_start", "country")
        .agg(F.count("client_id").alias("clients"))
    )


def client_retention_cohorts(usage: DataFrame) -> DataFrame:
    """(cohort_week, weeks_since, cohort_size, clients, retention): of the clients
    first active in a week, how many are active again in each later week.

    Facts shrink to one row per client and week before any window; the second
    window holds one row per week of a cohort."""
    weeks = usage.where(F.col("client_id").isNotNull()).select("client_id", dates.week_start(F.col("date")).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_id")))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    counted = cohorts.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("clients"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("clients"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_since", "cohort_size", "clients", (F.col("clients") / F.col("cohort_size")).alias("retention")
    )


def live_preview_adoption(usage: DataFrame) -> DataFrame:
    """(date, active, preview, share): share of active clients that used live preview.

    One row per (date, client) carries whether the client previewed that
    day, so both counts come from one aggregation."""
    per_client = usage.groupBy("date", "client_id").agg(
        F.bool_or(F.col("usage_type") == "livePreview").alias("previewed")
    )
    counted = per_client.groupBy("date").agg(
        F.count("client_id").alias("active"),
        F.count(F.when(F.col("previewed") & F.col("client_id").isNotNull(), F.lit(1))).alias("preview"),
    )
    return counted.withColumn("share", F.try_divide(F.col("preview"), F.col("active")).cast("double"))


def _estimate(size: int):
    """Distinct clients of a group, estimated from one mergeable sketch."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", size)), F.lit(0)).cast("double")


def approx_daily_users(usage: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(date, country, users_estimate): HyperLogLog estimate of distinct clients."""
    return usage.groupBy("date", "country").agg(_estimate(size).alias("users_estimate"))


def approx_distinct_clients_by_country(usage: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(country, clients_estimate): HyperLogLog estimate over all history."""
    return usage.groupBy("country").agg(_estimate(size).alias("clients_estimate"))


def approx_top_languages(usage: DataFrame, support: float = 0.01) -> DataFrame:
    """(language, usage_count_estimate): languages opened in at least `support`
    of all fileOpen facts.

    One aggregation counts per language (partial counts merge across
    partitions, so a hot language never gathers in one task); the total comes
    from a window over the small per-language result.  Counts are exact,
    which is within any error bound."""
    counts = usage.where(F.col("usage_type") == "fileOpen").groupBy("language").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("total", total)
        .where(F.col("n") >= F.lit(support) * F.col("total"))
        .select("language", F.col("n").cast("double").alias("usage_count_estimate"))
    )


def duplicate_uploads(elements: DataFrame) -> DataFrame:
    """(file_name, first_name, n_copies): files uploaded again under another name.

    Files are copies when they hold the same server time and the same record
    text at every position.  A file is reduced to one SHA-256 digest of its
    positions and record digests, so texts never travel and no two files are
    compared; a group's first name and size come from a partial aggregate, so
    a file uploaded thousands of times gathers in no task."""
    part = F.concat_ws(":", F.lpad(F.col("pos").cast("string"), 11, " "), F.sha2("record", 256))
    prints = elements.groupBy("file_name").agg(
        F.max("server_ms").alias("server_ms"), F.sha2(F.array_join(F.sort_array(F.collect_list(part)), ","), 256).alias("content")
    ).select("file_name", F.concat_ws("@", "content", F.col("server_ms").cast("string")).alias("content"))
    groups = prints.groupBy("content").agg(F.min("file_name").alias("first_name"), F.count(F.lit(1)).alias("n_copies"))
    return prints.join(groups.where(F.col("n_copies") > 1), "content").select("file_name", "first_name", "n_copies")


# Reference SQL (DuckDB dialect), continuing operators.rollups.ROLLUPS_CTE.
WEEKLY_ACTIVE_CLIENTS_SQL = "WITH " + ROLLUPS_CTE + """
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, country,
       CAST(count(DISTINCT client_id) AS BIGINT) AS clients
FROM usage GROUP BY 1, 2
"""

CLIENT_RETENTION_COHORTS_SQL = "WITH " + ROLLUPS_CTE + """,
active_weeks AS (SELECT DISTINCT client_id, CAST(date_trunc('week', date) AS DATE) AS week FROM usage WHERE client_id IS NOT NULL),
first_weeks AS (SELECT client_id, min(week) AS cohort_week FROM active_weeks GROUP BY client_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first_weeks GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
       CAST(any_value(cohort_size) AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS clients,
       count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM active_weeks JOIN first_weeks USING (client_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

LIVE_PREVIEW_ADOPTION_SQL = "WITH " + ROLLUPS_CTE + """
SELECT date, CAST(count(DISTINCT client_id) AS BIGINT) AS active,
       CAST(count(DISTINCT CASE WHEN usage_type = 'livePreview' THEN client_id END) AS BIGINT) AS preview,
       CASE WHEN count(DISTINCT client_id) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN usage_type = 'livePreview' THEN client_id END)::DOUBLE
                 / count(DISTINCT client_id) END AS share
FROM usage GROUP BY date
"""

DUPLICATE_UPLOAD_REPORT_SQL = """
WITH times AS (SELECT file_name, max(server_ms) AS server_ms FROM log_records GROUP BY file_name),
el AS (SELECT DISTINCT file_name, pos, record FROM log_records),
f AS (SELECT file_name, server_ms, list(pos ORDER BY pos) AS ps, list(record ORDER BY pos) AS rs
      FROM el JOIN times USING (file_name) GROUP BY file_name, server_ms),
g AS (SELECT *, min(file_name) OVER (PARTITION BY server_ms, ps, rs) AS first_name,
             count(*) OVER (PARTITION BY server_ms, ps, rs) AS n_copies FROM f)
SELECT file_name, first_name, CAST(n_copies AS BIGINT) AS n_copies FROM g WHERE n_copies > 1
"""
