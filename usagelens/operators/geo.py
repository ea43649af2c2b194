"""IP geolocation and record anonymisation.

IP ranges never overlap, so the range holding an address is the one with
the greatest start at or below it: an as-of lookup.  Each range is clipped
to the /16 blocks it covers (at most ranges + 65,536 rows in total), range
starts and addresses are unioned per block and ordered by address, and a
window carries the latest range start forward to every address.  No pair of
address and range is ever formed, and a block holds at most 65,536 distinct
addresses, so no window partition grows with log volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import ip as IP
from usagelens.functions import json as J

BLOCK_BITS = 16


def flatten_names(level: Column) -> Column:
    """names.en of a lookup level; '' when the level, names or en is NULL."""
    return F.coalesce(level["names"]["en"], F.lit(""))


def range_segments(ip_ranges: DataFrame) -> DataFrame:
    """Ranges clipped to the /16 blocks they cover.

    Columns: block, addr (segment start), range_id, ip_to, continent, country, city."""
    blocks = F.sequence(IP.prefix16(F.col("ip_from")), IP.prefix16(F.col("ip_to")))
    seg = ip_ranges.select(
        "range_id", "ip_from", "ip_to",
        flatten_names(F.col("continent")).alias("continent"),
        flatten_names(F.col("country")).alias("country"),
        flatten_names(F.col("city")).alias("city"),
        F.explode(blocks).alias("block"),
    )
    return seg.select(
        "block",
        F.greatest(F.col("ip_from"), F.shiftleft(F.col("block"), BLOCK_BITS)).alias("addr"),
        "range_id", "ip_to", "continent", "country", "city",
    )


def lookup_ranges(addresses: DataFrame, ip_ranges: DataFrame, addr_col: str = "ip_number") -> DataFrame:
    """Add range_id, continent, country and city of the range holding each address.

    `addresses` has a nullable bigint column `addr_col`; NULL addresses and
    addresses in no range get a NULL range_id and '' names."""
    points = addresses.withColumn("_block", IP.prefix16(F.col(addr_col)))
    keyed = points.where(F.col(addr_col).isNotNull()).select(
        F.col("_block").alias("block"), F.col(addr_col).alias("addr"), F.lit(1).alias("kind"),
    ).distinct()
    starts = range_segments(ip_ranges).select(
        "block", "addr", F.lit(0).alias("kind"),
        F.struct("range_id", "ip_to", "continent", "country", "city").alias("rng"),
    )
    merged = keyed.withColumn("rng", F.lit(None).cast(starts.schema["rng"].dataType)).unionByName(starts)
    w = Window.partitionBy("block").orderBy("addr", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        merged.withColumn("cand", F.last("rng", ignorenulls=True).over(w))
        .where(F.col("kind") == 1)
        .select(
            F.col("block").alias("_block"),
            F.col("addr").alias("_addr"),
            F.when(F.col("cand.ip_to") >= F.col("addr"), F.col("cand")).alias("hit"),
        )
    )
    joined = points.join(
        found,
        (points["_block"] == found["_block"]) & (points[addr_col] == found["_addr"]),
        "left",
    )
    return joined.select(
        *[points[c] for c in addresses.columns],
        F.col("hit.range_id").alias("range_id"),
        F.coalesce(F.col("hit.continent"), F.lit("")).alias("continent"),
        F.coalesce(F.col("hit.country"), F.lit("")).alias("country"),
        F.coalesce(F.col("hit.city"), F.lit("")).alias("city"),
    )


def client_ips(elements: DataFrame) -> DataFrame:
    """(file_name, pos, server_ms, record, client_ip) of object elements whose clientIP is a JSON string."""
    ipf = J.string_field(F.col("record"), "clientIP")
    return (
        elements.where(F.col("is_object"))
        .select("file_name", "pos", "server_ms", "record", ipf.alias("client_ip"))
        .where(F.col("client_ip").isNotNull())
    )


def geolocate_ips(elements: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """(client_ip, ip_number, range_id, country) for every distinct client IP text."""
    ips = client_ips(elements).select("client_ip").distinct()
    ips = ips.withColumn("ip_number", IP.ipv4_number(F.col("client_ip")))
    return lookup_ranges(ips, ip_ranges).select("client_ip", "ip_number", "range_id", "country")


def _record_rewriter():
    """A self-contained batch function (json and pandas only), shipped by value
    so executors need nothing else on their path."""

    def rewrite(records, continents, countries, cities):
        return _rewrite(records, continents, countries, cities)

    def _rewrite(records, continents, countries, cities):
        """Drop clientIP and any location from each JSON object and append the
        new geolocation, keeping every other key, its order and its value."""
        import json

        import pandas as pd

        class Obj(list):
            """A JSON object as its (key, value) pairs, in document order."""

        def dump(value):
            if isinstance(value, Obj):
                return "{" + ", ".join(json.dumps(k) + ": " + dump(v) for k, v in value) + "}"
            if isinstance(value, list):
                return "[" + ", ".join(dump(v) for v in value) + "]"
            return json.dumps(value)

        out = []
        for text, cont, ctry, city in zip(records, continents, countries, cities):
            pairs = json.loads(text, object_pairs_hook=Obj)
            if not isinstance(pairs, Obj):
                out.append(text)
                continue
            kept = Obj((k, v) for k, v in pairs if k not in ("clientIP", "geolocation", "geoLocation"))
            kept.append(("geolocation", Obj([("continent", cont), ("country", ctry), ("city", city)])))
            out.append(dump(kept))
        return pd.Series(out, dtype=object)

    return rewrite


def anonymise(elements: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Elements of parsable files with clientIP replaced by a coarse location.

    Returns every element of those files (file_name, server_ms, pos, record,
    continent, country, city, located): elements with a clientIP field, even a
    null one, are rewritten; the others pass unchanged with located = false
    and never meet the ranges."""
    good = elements.where(~F.col("damaged")).select(
        "file_name", "server_ms", "pos", "record", "is_object"
    )
    ipf = F.when(F.col("is_object"), F.from_json(F.col("record"), "struct<clientIP: string>")["clientIP"])
    has_ip = F.coalesce(F.col("is_object") & F.array_contains(F.json_object_keys("record"), "clientIP"), F.lit(False))
    with_ip = good.where(has_ip).withColumn("client_ip", ipf).withColumn("ip_number", IP.ipv4_number(F.col("client_ip")))
    located = lookup_ranges(with_ip, ip_ranges)
    rewrite = F.pandas_udf(_record_rewriter(), "string")
    cols = ["file_name", "server_ms", "pos", "record", "continent", "country", "city", "located"]
    rewritten = located.select(
        "file_name", "server_ms", "pos",
        rewrite("record", "continent", "country", "city").alias("record"),
        "continent", "country", "city", F.lit(True).alias("located"),
    )
    nowhere = [F.lit("").alias(c) for c in ("continent", "country", "city")]
    unchanged = good.where(~has_ip).select("file_name", "server_ms", "pos", "record", *nowhere, F.lit(False).alias("located"))
    return rewritten.select(*cols).unionByName(unchanged.select(*cols))


# Reference SQL (DuckDB dialect) for the IP lookup over the raw tables.
GEOLOCATE_IPS_SQL = """
WITH el AS (SELECT DISTINCT file_name, pos, record FROM log_records),
obj AS (SELECT record FROM el
        WHERE json_valid(record) AND json_type(record) = 'OBJECT'),
ips AS (SELECT DISTINCT json_extract_string(record, '$.clientIP') AS client_ip FROM obj
        WHERE json_type(record, '$.clientIP') = 'VARCHAR'),
num AS (
  SELECT client_ip,
         CASE WHEN regexp_matches(client_ip,
                '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$')
              THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216
                 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256
                 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_number
  FROM ips)
SELECT n.client_ip, n.ip_number, r.range_id, coalesce(r.country.names.en, '') AS country
FROM num n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_from AND r.ip_to
"""

ANONYMISE_RECORDS_SQL = """
WITH el AS (SELECT DISTINCT file_name, pos, record FROM log_records),
cls AS (SELECT *, json_valid(record) AS ok,
               CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END AS obj FROM el),
files AS (SELECT file_name FROM cls GROUP BY file_name HAVING bool_and(ok)),
ips AS (SELECT c.file_name, c.pos, json_extract_string(c.record, '$.clientIP') AS client_ip
        FROM cls c JOIN files USING (file_name)
        WHERE c.obj AND json_type(c.record, '$.clientIP') IS NOT NULL),
num AS (
  SELECT file_name, pos,
         CASE WHEN regexp_matches(client_ip,
                '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])$')
              THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216
                 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256
                 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_number
  FROM ips)
SELECT n.file_name, n.pos,
       coalesce(r.continent.names.en, '') AS continent,
       coalesce(r.country.names.en, '') AS country,
       coalesce(r.city.names.en, '') AS city
FROM num n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_from AND r.ip_to
"""
