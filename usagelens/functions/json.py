"""Column expressions for the telemetry JSON.

Log elements are parsed one level at a time: the top-level object into a
struct whose fields are all strings (nested objects arrive as their raw JSON
text, scalars as their text), and nested objects only when a query needs
their keys.  This keeps ragged records readable (a shallower branch never
nulls out its siblings) and keeps document key order, which decides the
"first" platform and theme key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_FIELD = "_corrupt_record"

# Top-level fields of a client record that any job reads.  The clock counts only
# as a JSON integer; the other fields are strings, so no value can fail type conversion.
RECORD_DDL = (
    "struct<uuid: string, unixTimestampUTC: bigint, numEventsTotal: string, "
    "clientIP: string, geolocation: string, geoLocation: string, events: string, "
    f"{CORRUPT_FIELD}: string>"
)

# The same fields under names that differ in more than case, so both spellings
# of the location can be addressed; a struct cast renames fields by position.
RECORD_FIELDS_DDL = (
    "struct<uuid: string, unixTimestampUTC: bigint, numEventsTotal: string, "
    "clientIP: string, geo_lower: string, geo_camel: string, events: string, "
    f"{CORRUPT_FIELD}: string>"
)

# Strict-ish JSON: single quotes are not JSON.
PARSE_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}

GEO_DDL = "struct<continent: string, country: string, city: string>"
GEO_PARSE_DDL = f"struct<continent: string, country: string, city: string, {CORRUPT_FIELD}: string>"

# Closes the array that a text is checked in; read back as the array's last value.
_END = "end of text"


def parse_record(text: Column) -> Column:
    """Parse an element's text into the record struct.

    The corrupt-record field is set when the text is not a JSON object (invalid
    JSON, or valid JSON of another kind) or its clock is no integer."""
    return F.from_json(text, RECORD_DDL, PARSE_OPTIONS).cast(RECORD_FIELDS_DDL)


def in_array(text: Column) -> Column:
    """`text` parsed as the first of two values of an array, for `is_json`.

    Spark's parser stops after the first complete value and ignores what
    follows.  Inside an array, anything after the value is an error."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )


def is_json(checked: Column) -> Column:
    """Whether the text behind `in_array` is exactly one JSON value."""
    return F.coalesce((F.size(checked) == 2) & (F.get(checked, F.lit(1)) == _END), F.lit(False))


def is_object_text(text: Column) -> Column:
    """Whether `text` is exactly one JSON object, as `is_json` and `looks_like_object` say.

    Its values are passed over, not copied, which is quicker for long texts."""
    checked = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}": true}}]')), f"array<struct<`{_END}`: boolean>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return looks_like_object(text) & F.coalesce((F.size(checked) == 2) & F.get(checked, F.lit(1))[_END], F.lit(False))


def looks_like_object(text: Column) -> Column:
    """Whether a JSON text is an object, by its first character."""
    return text.rlike(r"^\s*\{")


def object_keys(json_text: Column) -> Column:
    """Keys of a JSON object text in document order, each once (its first
    appearance), or NULL when the text is not an object."""
    return F.array_distinct(F.json_object_keys(json_text))


def path_text(json_text: Column, path: str) -> Column:
    """Raw JSON text at a fixed path such as '$.PLATFORM.os'."""
    return F.get_json_object(json_text, path)


# The fields the fact tables read, in one parse: locations as structs, the
# event categories down to the maps whose keys carry the data.  Map keys keep
# document order and repeats.  A branch of the wrong JSON type becomes NULL
# on its own (partial results) while its siblings still parse.
_GEO = "struct<continent: string, country: string, city: string>"
_EVENTS = (
    "struct<usage: map<string, string>, PLATFORM: struct<os: map<string, string>>, "
    "THEMES: struct<editorTheme: map<string, string>>>"
)
FACT_RECORD_DDL = (
    f"struct<uuid: string, unixTimestampUTC: bigint, geolocation: {_GEO}, geoLocation: {_GEO}, "
    f"events: {_EVENTS}>"
)
FACT_RECORD_FIELDS_DDL = (
    f"struct<uuid: string, unixTimestampUTC: bigint, geo_lower: {_GEO}, geo_camel: {_GEO}, "
    f"events: {_EVENTS}>"
)


def parse_fact_record(text: Column) -> Column:
    """Parse a record for the fact tables (see FACT_RECORD_DDL)."""
    return F.from_json(text, FACT_RECORD_DDL, {"allowSingleQuotes": "false"}).cast(FACT_RECORD_FIELDS_DDL)


def map_key_set(m: Column) -> Column:
    """Keys of a parsed JSON object in document order, each once."""
    return F.array_distinct(F.map_keys(m))


def nested_keys(json_text: Column) -> Column:
    """Distinct keys, in document order, of a JSON object held as text."""
    return map_key_set(F.from_json(json_text, "map<string, string>"))


def geo_value(geo: Column, field: str) -> Column:
    """continent, country or city of a location struct; '' when missing."""
    return F.coalesce(geo[field], F.lit(""))


def string_field(json_text: Column, name: str) -> Column:
    """A top-level field of a JSON object when it is a JSON string, else NULL."""
    value = F.from_json(json_text, f"struct<{name}: variant>", {"allowSingleQuotes": "false"})[name]
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
