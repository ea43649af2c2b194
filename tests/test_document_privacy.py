"""Anonymised log documents against the documents they came from."""

from __future__ import annotations

import json

import pytest

from usagelens.operators import document_privacy as DP

RANGE_DDL = (
    "range_id bigint, ip_from bigint, ip_to bigint, continent struct<names: struct<en: string>>, "
    "country struct<names: struct<en: string>>, city struct<names: struct<en: string>>"
)
# Made up for the test: addresses, places and documents.
RANGES = [(1, 16909056, 16909311, (("Europe",),), (("France",),), None)]  # 1.2.3.0 to 1.2.3.255
FRANCE = {"continent": "Europe", "country": "France", "city": ""}
NOWHERE = {"continent": "", "country": "", "city": ""}

ELEMENTS = [
    '{"uuid": "a", "clientIP": "1.2.3.4", "geoLocation": {"country": "Old"}, "n": 1.50, "big": 12345678901234567890123}',
    '{ "clientIP" : null , "events": {"PLATFORM": {"os": {"win": 1, "mac": 2}}} }',
    '{"cl\\u0069entIP": "1.2.3.9", "text": "clientIP, \\ud83d\\ude00 }]"}',
    '{"uuid": "b", "geolocation": {"country": "Kept"}, "inner": {"clientIP": "1.2.3.4"}}',
    '{"clientIP": "9.9.9.9"}', '{"clientIP": 7}',
    '"{\\"clientIP\\": \\"1.2.3.4\\"}"', "[1, 2]", "null", "3", "{}",
]
PLACES = {0: FRANCE, 1: NOWHERE, 2: FRANCE, 4: NOWHERE, 5: NOWHERE}


def _document(elements, between=", "):
    return '{"unixTimestampUTCAtServer": 1650000000000, "clientAnalytics": [' + between.join(elements) + '], "more": {}}'


def test_a_large_batch_leaves_in_small_ones():
    import pyarrow as pa

    n = 2 * DP.DOCUMENTS_AT_ONCE + 1
    columns = {"doc_id": range(n), "server_ms": [None] * n, "value": [_document(ELEMENTS)] * n, "places": [None] * n}
    arrays = [pa.array(columns["doc_id"]), pa.array(columns["server_ms"], pa.int64()), pa.array(columns["value"]), pa.array(columns["places"], pa.string())]
    parts = list(DP._document_editor()([pa.RecordBatch.from_arrays(arrays, list(columns))]))
    assert [p.num_rows for p in parts] == [DP.DOCUMENTS_AT_ONCE] * 2 + [1]
    assert [i for p in parts for i in p.column("doc_id").to_pylist()] == list(range(n))
