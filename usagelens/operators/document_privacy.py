"""Anonymise whole log documents: every client address becomes a coarse location.

Documents are edited as text.  Only the elements that hold an address are
written anew, and only their location fields; every other character stays as
it was uploaded, so numbers, key order and repeated keys survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import ip as IP
from usagelens.operators.geo import lookup_ranges

DOCUMENTS_AT_ONCE = 100  # edited before they are passed on, so that a task holds few texts twice


def _document_editor():
    """A self-contained batch function (standard library and Arrow only), shipped by value."""
    at_once = DOCUMENTS_AT_ONCE

    def edit_all(batches):
        import json
        import re

        import pyarrow as pa

        replaced_fields = ("clientIP", "geolocation", "geoLocation")
        nowhere = {"continent": "", "country": "", "city": ""}
        value_at = json.JSONDecoder(strict=False).raw_decode
        spaces = re.compile(r"[ \t\r\n]*")

        def after_spaces(text, at):
            return spaces.match(text, at).end()

        def items(text, at):
            """(start, key, value, value's start, end) of each item of the object or array at `at`."""
            is_object = text[at] == "{"
            at = after_spaces(text, at + 1)
            while text[at] not in "]}":
                start, key = at, None
                if is_object:
                    key, at = value_at(text, at)
                    at = after_spaces(text, after_spaces(text, at) + 1)
                value, end = value_at(text, at)
                yield start, key, value, at, end
                at = after_spaces(text, end)
                if text[at] == ",":
                    at = after_spaces(text, at + 1)

        def edit(text, located):
            """The document without addresses, its number of elements, and how many changed."""
            out, copied, n_elements, n_replaced = [], 0, 0, 0
            for _, key, value, start, _ in items(text, after_spaces(text, 0)):
                if key != "clientAnalytics" or not isinstance(value, list):
                    continue
                n_elements = len(value)
                for element_at, _, element, _, element_end in items(text, start):
                    if not isinstance(element, dict) or "clientIP" not in element:
                        continue
                    address = element["clientIP"]
                    place = located.get(address, nowhere) if isinstance(address, str) else nowhere
                    fields = [text[a:b] for a, name, _, _, b in items(text, element_at) if name not in replaced_fields]
                    fields.append('"geolocation": ' + json.dumps(place))
                    out += [text[copied:element_at], "{", ", ".join(fields), "}"]
                    copied = element_end
                    n_replaced += 1
            return "".join(out) + text[copied:], n_elements, n_replaced

        for batch in batches:
            for begin in range(0, batch.num_rows, at_once):
                part = batch.slice(begin, at_once)
                texts, places = part.column("value").to_pylist(), part.column("places").to_pylist()
                rows = [edit(text, json.loads(known) if known else {}) for text, known in zip(texts, places)]
                document, n_elements, n_replaced = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("server_ms"), pa.array(n_elements, pa.int32()),
                     pa.array(n_replaced, pa.int32()), pa.array(document, pa.string())],
                    ["doc_id", "server_ms", "n_elements", "n_replaced", "document"],
                )

    return edit_all


def document_places(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """(doc_id, places): for each document a JSON object from client address to location.

    Addresses in no range are left out.  A document's own addresses are its largest group."""
    record = F.explode("doc.clientAnalytics").alias("record")
    address = F.from_json("record", "struct<clientIP: string>")["clientIP"]
    addresses = (
        parsed.where("is_document").select("doc_id", record).select("doc_id", address.alias("client_ip")).distinct()
        .withColumn("ip_number", IP.ipv4_number(F.col("client_ip"))).where("ip_number IS NOT NULL")
    )
    located = lookup_ranges(addresses, ip_ranges).where("range_id IS NOT NULL")
    pair = F.struct("client_ip", F.struct("continent", "country", "city"))
    return located.groupBy("doc_id").agg(F.to_json(F.map_from_entries(F.collect_list(pair))).alias("places"))


def anonymise_documents(parsed: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Parsed log documents (see sources.documents) with locations in place of client addresses.

    In every element that is an object with a clientIP field, whatever its value,
    a geolocation replaces clientIP and any earlier location; names are '' for an
    address in no range.  Texts that are no documents are left out (see
    `unreadable_documents`).

    Columns: doc_id, server_ms, n_elements, n_replaced, document."""
    good = parsed.where("is_document").select("doc_id", F.col("doc.unixTimestampUTCAtServer").alias("server_ms"), "value")
    located = good.join(document_places(parsed, ip_ranges), "doc_id", "left").select("doc_id", "server_ms", "value", "places")
    doc_id = good.schema["doc_id"].dataType.simpleString()
    return located.mapInArrow(
        _document_editor(), f"doc_id {doc_id}, server_ms bigint, n_elements int, n_replaced int, document string"
    )


def unreadable_documents(parsed: DataFrame) -> DataFrame:
    """(doc_id, problem) of the texts that are not written back because they are no JSON documents."""
    return parsed.where(~F.col("is_document")).select("doc_id", F.lit("not a log document").alias("problem"))
