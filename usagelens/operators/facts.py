"""Fact tables built from client records.

usage:   one row per record and distinct key of events.usage; for fileOpen,
         one row per distinct language key instead (none when it has none).
summary: one row per record reporting a platform: the first key of
         events.PLATFORM.os and the first key of events.THEMES.editorTheme.

All key handling is JVM-side (json_object_keys and higher-order functions), so
the whole ingestion stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators.elements import TOLERANT_RECORDS_CTE

USAGE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("usage_type", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("theme", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

USAGE_COLUMNS = [f.name for f in USAGE_SCHEMA.fields]
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

FILE_OPEN = "fileOpen"


def _element_id(*parts) -> F.Column:
    """Deterministic, unambiguous row id: length-prefixed file name, position
    and the fact's own keys."""
    fmt = "%d:%s:%d" + ":%d:%s" * (len(parts) // 2)
    return F.format_string(fmt, F.length("file_name"), F.col("file_name"), F.col("pos"), *parts)


def usage_facts(records: DataFrame, *extra: str) -> DataFrame:
    """Usage facts of tolerant records (see operators.elements.tolerant_records).

    Two generators, no higher-order functions: one row per action, then for
    fileOpen one row per language and for other actions a single row with
    language ''.  Everything stays in generated code and each record's
    fields are computed once.  `extra` names record columns (file_name, pos) to
    keep in front."""
    per_action = records.select(
        "file_name", "pos", "client_id", "continent", "country", "date", "languages",
        F.explode("actions").alias("usage_type"),
    )
    language_list = F.when(
        F.col("usage_type") == F.lit(FILE_OPEN),
        F.coalesce(F.col("languages"), F.array().cast("array<string>")),
    ).otherwise(F.array(F.lit("")))
    per_fact = per_action.select(
        "file_name", "pos", "client_id", "continent", "country", "date", "usage_type",
        F.explode(language_list).alias("language"),
    )
    return per_fact.select(
        *extra,
        _element_id(F.length("usage_type"), F.col("usage_type"), F.length("language"), F.col("language")).alias(
            "row_id"
        ),
        "client_id",
        "usage_type",
        "language",
        "continent",
        "country",
        "date",
    )


def summary_facts(records: DataFrame, *extra: str) -> DataFrame:
    """Summary facts of tolerant records: records whose os object has a key."""
    return records.where(F.col("platform").isNotNull()).select(
        *extra,
        _element_id().alias("row_id"),
        "client_id",
        "platform",
        "theme",
        "continent",
        "country",
        "date",
    )


# Reference SQL (DuckDB dialect): fact tables from the tolerant records of
# operators.elements.TOLERANT_RECORDS_CTE.  Row ids use the same
# length-prefixed layout as _element_id.
FACTS_CTE = TOLERANT_RECORDS_CTE + """,
ua AS (
  SELECT r.*, unnest(list_distinct(json_keys(r.record, '$.events.usage'))) AS usage_type
  FROM recs r WHERE json_type(r.record, '$.events.usage') = 'OBJECT'),
usage AS (
  SELECT file_name, pos, client_id, usage_type, '' AS language, continent, country, date
  FROM ua WHERE usage_type <> 'fileOpen'
  UNION ALL
  SELECT file_name, pos, client_id, usage_type,
         unnest(list_distinct(json_keys(record, '$.events.usage.fileOpen'))) AS language,
         continent, country, date
  FROM ua WHERE usage_type = 'fileOpen'
    AND json_type(record, '$.events.usage.fileOpen') = 'OBJECT'),
summary AS (
  SELECT file_name, pos, client_id,
         json_keys(record, '$.events.PLATFORM.os')[1] AS platform,
         coalesce(CASE WHEN json_type(record, '$.events.THEMES.editorTheme') = 'OBJECT'
                       THEN json_keys(record, '$.events.THEMES.editorTheme')[1] END, '') AS theme,
         continent, country, date
  FROM recs
  WHERE json_type(record, '$.events.PLATFORM.os') = 'OBJECT'
    AND len(json_keys(record, '$.events.PLATFORM.os')) > 0)
"""

LOG_USAGE_FACTS_SQL = (
    "WITH " + FACTS_CTE + """
SELECT format('{}:{}:{}:{}:{}:{}:{}', length(file_name), file_name, pos,
              length(usage_type), usage_type, length(language), language) AS row_id,
       client_id, usage_type, language, continent, country, date
FROM usage
"""
)

LOG_SUMMARY_FACTS_SQL = (
    "WITH " + FACTS_CTE + """
SELECT format('{}:{}:{}', length(file_name), file_name, pos) AS row_id,
       client_id, platform, theme, continent, country, date
FROM summary
"""
)
