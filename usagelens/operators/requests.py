"""Forecast request messages: clean-up, job status and missing segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.labels import request_country_label, request_platform_label

REQUEST_BODY_DDL = "struct<Country: string, Platform: string, JobId: string>"
RESPONSE_BODY_DDL = "struct<Country: string, Platform: string, JobId: string, status: string>"


def normalised_requests(requests: DataFrame) -> DataFrame:
    """(message_id, sent_at, job_id, platform, country): one row per message.

    Redelivered messages (equal message_id) count once.  Platform 'Windows'
    and 'Mac' become 'win' and 'mac'; empty or missing values become the
    all-values label 'None'; anything else is kept exactly."""
    body = F.from_json("body", REQUEST_BODY_DDL)
    return (
        requests.dropDuplicates(["message_id"])
        .select("message_id", "sent_at", body.alias("b"))
        .select(
            "message_id",
            "sent_at",
            F.col("b.JobId").alias("job_id"),
            request_platform_label(F.col("b.Platform")).alias("platform"),
            request_country_label(F.col("b.Country")).alias("country"),
        )
    )


def requested_segments(requests: DataFrame) -> DataFrame:
    """Distinct normalised (platform, country) pairs of the requests."""
    return normalised_requests(requests).select("platform", "country").distinct()


def request_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """(job_id, status): 'Success' once a response echoes the JobId with status Success."""
    jobs = (
        requests.select(F.from_json("body", REQUEST_BODY_DDL)["JobId"].alias("job_id"))
        .where(F.col("job_id").isNotNull())
        .distinct()
    )
    done = (
        responses.select(F.from_json("body", RESPONSE_BODY_DDL).alias("b"))
        .where(F.col("b.status") == "Success")
        .select(F.col("b.JobId").alias("job_id"), F.lit("Success").alias("status"))
        .distinct()
    )
    return jobs.join(done, "job_id", "left").select(
        "job_id", F.coalesce("status", F.lit("Pending")).alias("status")
    )


def missing_segments(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Requested (platform, country) pairs with no stored prediction rows."""
    stored = predictions.select("platform", "country").distinct()
    return requested_segments(requests).join(stored, ["platform", "country"], "left_anti")


# Reference SQL (DuckDB dialect) over the request and response tables.
_BODY = """
  SELECT message_id, any_value(sent_at) AS sent_at, any_value(body) AS body
  FROM forecast_requests GROUP BY message_id"""

NORMALISED_FORECAST_REQUESTS_SQL = f"""
WITH m AS ({_BODY}),
b AS (SELECT message_id, sent_at, json_extract_string(body, '$.JobId') AS job_id,
             json_extract_string(body, '$.Platform') AS p, json_extract_string(body, '$.Country') AS c
      FROM m)
SELECT message_id, sent_at, job_id,
       CASE WHEN p IS NULL OR p = '' THEN 'None' WHEN p = 'Windows' THEN 'win' WHEN p = 'Mac' THEN 'mac'
            ELSE p END AS platform,
       CASE WHEN c IS NULL OR c = '' THEN 'None' ELSE c END AS country
FROM b
"""

FORECAST_REQUEST_STATUS_SQL = """
WITH j AS (SELECT DISTINCT json_extract_string(body, '$.JobId') AS job_id FROM forecast_requests
           WHERE json_extract_string(body, '$.JobId') IS NOT NULL),
s AS (SELECT DISTINCT json_extract_string(body, '$.JobId') AS job_id FROM forecast_responses
      WHERE json_extract_string(body, '$.status') = 'Success')
SELECT j.job_id, CASE WHEN s.job_id IS NULL THEN 'Pending' ELSE 'Success' END AS status
FROM j LEFT JOIN s USING (job_id)
"""
