"""Log elements: de-duplication, validity, file status and parsing.

A log file is the set of rows sharing a file_name; rows repeating a
(file_name, pos) are copies of one element.  A file's server time is the
largest server_ms among its rows.  The raw log is read once and shuffled once,
by file: the same ordering drops the copies and carries what holds for the
whole file (server time, damaged, last position) to each of its elements.  A
file is one upload of one editor, so it is the natural bound of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import dates
from usagelens.functions import json as J

MIN_YEAR_EXCLUSIVE = 2014  # server dates in this year or earlier are clock faults

_EMPTY_OBJECT = r"^\s*\{\s*\}\s*$"

FIELDS_DDL = (
    "struct<client_id: string, client_ms: bigint, continent: string, country: string, city: string, "
    "actions: array<string>, languages: array<string>, platform: string, theme: string>"
)


def with_file_status(rows: DataFrame) -> DataFrame:
    """One row per (file_name, pos) with what its whole file says.

    `rows` has file_name, server_ms, pos, is_object and is_valid; other columns,
    such as record, stay as they are.  Added: damaged (an element of the file is
    not valid JSON) and last_pos; server_ms becomes the file's server time, NULL
    when no row has one."""
    file = Window.partitionBy("file_name")
    others = [c for c in rows.columns if c not in ("file_name", "server_ms", "pos", "is_object", "is_valid")]
    return (
        rows.select(
            "file_name", F.max("server_ms").over(file).alias("server_ms"), "pos", *others, "is_object", "is_valid",
            F.bool_or(~F.col("is_valid")).over(file).alias("damaged"),
            F.max("pos").over(file).alias("last_pos"),
            F.lag("pos").over(file.orderBy("pos")).alias("before"),
        )
        .where(F.col("before").isNull() | (F.col("pos") != F.col("before")))
        .drop("before")
    )


def distinct_elements(log_records: DataFrame) -> DataFrame:
    """One row per (file_name, pos) with validity flags and file status.

    The flags come from one strict parse before the shuffle, so they travel as
    plain columns and no later filter re-evaluates the parse.

    Columns: file_name, server_ms, pos, record, is_object, is_valid, damaged, last_pos."""
    valid = log_records.select("file_name", "server_ms", "pos", "record", J.is_json(J.in_array(F.col("record"))).alias("is_valid"))
    return with_file_status(valid.select(
        "file_name", "server_ms", "pos", "record",
        (F.col("is_valid") & J.looks_like_object(F.col("record"))).alias("is_object"), "is_valid",
    ))


def is_flawed() -> Column:
    """Whether reject reports and the quarantine draw on an element: on all of files
    that are skipped, and on others that give no facts.  Normally a small share."""
    dated = dates.after_year(dates.utc_date(F.col("server_ms")), MIN_YEAR_EXCLUSIVE)
    return F.col("damaged") | F.col("server_ms").isNull() | ~F.col("is_object") | ~dated


def rejected_files(elements: DataFrame) -> DataFrame:
    """Files tolerant ingestion skips: 'damaged' (an element is not valid JSON)
    before 'no_server_time' (no row has a server_ms).

    Columns: file_name, reason, n_elements."""
    reason = F.when(F.col("damaged"), F.lit("damaged")).otherwise(F.lit("no_server_time"))
    return (
        elements.where(F.col("damaged") | F.col("server_ms").isNull())
        .groupBy("file_name", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_elements"))
    )


def quarantine(elements: DataFrame) -> DataFrame:
    """Elements that cannot become facts, with the first reason that applies.

    Empty objects are terminators, not faults, and are left out.
    Columns: file_name, pos, reason, record."""
    date = dates.utc_date(F.col("server_ms"))
    reason = (
        F.when(~F.col("is_valid"), F.lit("invalid_json"))
        .when(F.col("damaged"), F.lit("damaged_file"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("server_ms").isNull(), F.lit("no_server_time"))
        .when(~dates.after_year(date, MIN_YEAR_EXCLUSIVE), F.lit("old_server_time"))
    )
    return (
        elements.where(~(F.col("is_object") & F.col("record").rlike(_EMPTY_OBJECT)))
        .select("file_name", "pos", reason.alias("reason"), "record")
        .where(F.col("reason").isNotNull())
    )


def parsed(df: DataFrame) -> DataFrame:
    """Add the parsed record struct `p` (string fields, see functions.json)."""
    return df.withColumn("p", J.parse_record(F.col("record")))


def _fact_fields() -> list[Column]:
    """The columns of FIELDS_DDL, from a record parsed into `p` for the facts."""
    geo = F.when(F.col("p.geo_lower").isNotNull(), F.col("p.geo_lower")).otherwise(F.col("p.geo_camel"))
    usage = F.col("p.events.usage")
    return [
        F.col("p.uuid").alias("client_id"),
        F.col("p.unixTimestampUTC").alias("client_ms"),
        J.geo_value(geo, "continent").alias("continent"),
        J.geo_value(geo, "country").alias("country"),
        J.geo_value(geo, "city").alias("city"),
        J.map_key_set(usage).alias("actions"),
        J.nested_keys(usage["fileOpen"]).alias("languages"),
        F.get(F.map_keys(F.col("p.events.PLATFORM.os")), 0).alias("platform"),
        F.coalesce(F.get(F.map_keys(F.col("p.events.THEMES.editorTheme")), 0), F.lit("")).alias("theme"),
    ]


def with_fields(rows: DataFrame, needed: Column) -> DataFrame:
    """`rows` with `fields` (FIELDS_DDL), what facts need of a record, parsed where `needed` holds, else NULL."""
    p = rows.withColumn("needed", needed).withColumn("p", F.when(F.col("needed"), J.parse_fact_record(F.col("record"))))
    return p.withColumn("fields", F.when(F.col("needed"), F.struct(*_fact_fields()))).drop("p", "needed")


def read_once(rows: DataFrame) -> DataFrame:
    """`rows` with all that facts need of each element's text: is_object, is_valid and `fields` (FIELDS_DDL).

    Rows that have these columns filled keep them; only the others are parsed."""
    unread = F.col("is_valid").isNull()
    text = F.col("record")
    others = [c for c in rows.columns if c not in ("is_object", "is_valid", "fields")]
    checked = rows.withColumns({"unread": unread, "checked": F.when(unread, J.in_array(text))})
    valid = checked.withColumn("is_valid", F.coalesce("is_valid", J.is_json(F.col("checked"))))
    kinds = valid.withColumn("is_object", F.coalesce("is_object", F.col("is_valid") & J.looks_like_object(text)))
    parsed_now = with_fields(kinds.withColumnRenamed("fields", "known"), F.col("unread") & F.col("is_object"))
    return parsed_now.select(*others, "is_object", "is_valid", F.coalesce("known", "fields").alias("fields"))


def known_records(elements: DataFrame, clock: str = "server") -> DataFrame:
    """As tolerant_records, from elements whose `fields` are parsed already."""
    if clock not in ("server", "client"):
        raise ValueError(f"clock must be 'server' or 'client', not {clock!r}")
    ms = F.col("server_ms") if clock == "server" else F.col("fields.client_ms")
    good = elements.where(~F.col("damaged") & F.col("is_object") & dates.after_year(dates.utc_date(ms), MIN_YEAR_EXCLUSIVE))
    return good.select("file_name", "pos", "fields.*", dates.utc_date(ms).alias("date"))


def tolerant_records(elements: DataFrame, clock: str = "server") -> DataFrame:
    """Client records that tolerant ingestion turns into facts.

    Whole files are skipped when damaged; with the server clock, also when
    they have no server time.  Only JSON objects are records.  `date` is the
    UTC date of the chosen clock and only years after 2014 are kept.  Each
    record is parsed once into the fields the facts need; only a fileOpen
    object is parsed again, for its language keys.

    Columns: file_name, pos, client_id, client_ms, continent, country, city,
    actions, languages, platform, theme, date."""
    e = elements.where(~F.col("damaged") & F.col("is_object"))
    if clock == "server":
        e = e.where(F.col("server_ms").isNotNull())
    elif clock != "client":
        raise ValueError(f"clock must be 'server' or 'client', not {clock!r}")
    p = e.select("file_name", "pos", "server_ms", J.parse_fact_record(F.col("record")).alias("p"))
    ms = F.col("server_ms") if clock == "server" else F.col("p.unixTimestampUTC")
    # The parsed fields leave through a one-row generator: consumers that
    # filter on them cannot have the filter pushed below it, which would
    # re-run the parse inside the filter.
    fields = F.struct(*_fact_fields(), dates.utc_date(ms).alias("date"), ms.isNotNull().alias("has_clock"))
    out = p.select("file_name", "pos", F.inline(F.array(fields)))
    return out.where(F.col("has_clock") & dates.after_year(F.col("date"), MIN_YEAR_EXCLUSIVE)).drop("has_clock")


def profile_elements(elements: DataFrame) -> DataFrame:
    """Elements the raw-log profile covers: files whose every element is valid
    JSON, without each file's last element (normally an empty terminator).

    Server time plays no part.  Columns: file_name, pos, record, is_object."""
    return elements.where(~F.col("damaged") & (F.col("pos") != F.col("last_pos"))).select(
        "file_name", "pos", "record", "is_object"
    )


def profile_records(elements: DataFrame) -> DataFrame:
    """Profile elements that are JSON objects, parsed into `p`."""
    return parsed(profile_elements(elements).where(F.col("is_object")))


# Reference SQL (DuckDB dialect) for the element rules, as a chain of common
# table expressions over the raw table `log_records`: distinct elements,
# their validity, per-file status and the tolerant client records.
TOLERANT_RECORDS_CTE = """
el AS (
  SELECT DISTINCT file_name, pos, record, max(server_ms) OVER (PARTITION BY file_name) AS server_ms
  FROM log_records),
cls AS (
  SELECT *, json_valid(record) AS is_valid,
         CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END AS is_object
  FROM el),
files AS (
  SELECT file_name, bool_or(NOT is_valid) AS damaged,
         max(server_ms) IS NULL AS no_server_time,
         max(pos) AS last_pos, count(*) AS n_elements
  FROM cls GROUP BY file_name),
recs AS (
  SELECT c.file_name, c.pos, c.record,
         json_extract_string(c.record, '$.uuid') AS client_id,
         CASE WHEN json_type(c.record, '$.geolocation') = 'OBJECT'
                THEN coalesce(json_extract_string(c.record, '$.geolocation.continent'), '')
              WHEN json_type(c.record, '$.geoLocation') = 'OBJECT'
                THEN coalesce(json_extract_string(c.record, '$.geoLocation.continent'), '')
              ELSE '' END AS continent,
         CASE WHEN json_type(c.record, '$.geolocation') = 'OBJECT'
                THEN coalesce(json_extract_string(c.record, '$.geolocation.country'), '')
              WHEN json_type(c.record, '$.geoLocation') = 'OBJECT'
                THEN coalesce(json_extract_string(c.record, '$.geoLocation.country'), '')
              ELSE '' END AS country,
         DATE '1970-01-01' + CAST(floor(c.server_ms / 86400000) AS INTEGER) AS date
  FROM cls c JOIN files f USING (file_name)
  WHERE c.is_object AND NOT f.damaged AND NOT f.no_server_time
    AND c.server_ms >= 1420070400000)
"""

LOG_FILE_REJECTS_SQL = (
    "WITH " + TOLERANT_RECORDS_CTE + """
SELECT file_name,
       CASE WHEN damaged THEN 'damaged' ELSE 'no_server_time' END AS reason,
       CAST(n_elements AS BIGINT) AS n_elements
FROM files WHERE damaged OR no_server_time
"""
)

BAD_RECORD_QUARANTINE_SQL = (
    "WITH " + TOLERANT_RECORDS_CTE + """,
q AS (
  SELECT c.file_name, c.pos, c.record,
         CASE WHEN NOT c.is_valid THEN 'invalid_json'
              WHEN f.damaged THEN 'damaged_file'
              WHEN NOT c.is_object THEN 'not_object'
              WHEN f.no_server_time THEN 'no_server_time'
              WHEN c.server_ms < 1420070400000 THEN 'old_server_time' END AS reason
  FROM cls c JOIN files f USING (file_name)
  WHERE NOT (c.is_object AND regexp_matches(c.record, '^\\s*\\{\\s*\\}\\s*$')))
SELECT file_name, pos, reason, record FROM q WHERE reason IS NOT NULL
"""
)
