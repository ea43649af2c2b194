"""License notices in texts: winnowed fingerprints find candidates, alignment confirms them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read_corpus
from usagelens.llm.shingles import BYTE_VALUES, PLACES, hashed_chunks, mixed, word_hashes

GRAM = 3
BAND = 4
LEAST_COVERAGE = 0.8

# Wording of license notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                   "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    ("CC0-1.0", "This work is licensed under a CC0 1.0 Universal License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all-rights-reserved", "All rights reserved."),
]
# Licenses that notices name; an identifier without a version stands for a notice that gives none, or one not listed.
for license_id, name in [
    ("ISC", "ISC License"), ("BSD", "BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache", "Apache License"), ("MPL", "Mozilla Public License"), ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("EPL", "Eclipse Public License"), ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"), ("Unlicense", "Unlicense"),
]:
    TEMPLATES += [(license_id, f"{verb} under the {name}.") for verb in ("Licensed", "Released")]
for family, name, versions in [
    ("GPL", "General", ["1", "2", "3"]), ("LGPL", "Library General", ["2"]), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", ["3"]),
]:
    TEMPLATES += [(family, f"{verb} under the GNU {name} Public License.") for verb in ("Licensed", "Released")]
    for version in versions:
        license_id = f"{family}-{version if '.' in version else version + '.0'}"
        free = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        TEMPLATES += [
            (license_id, f"This work is licensed under the GNU {name} Public License, version {version}."),
            (license_id, f"Released under the GNU {name} Public License, version {version}."),
            (license_id, f"{free} as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
                         "any later version."),
            (license_id, f"{free} version {version} as published by the Free Software Foundation."),
        ]
for terms, name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    TEMPLATES += [(f"CC-{terms}", f"Licensed under CC {terms}."), (f"CC-{terms}", f"This work is licensed under a Creative Commons {name} License.")]
    for version, scope in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        TEMPLATES += [
            (f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}."),
            (f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."),
        ]

# Words that decide which license a notice means: a notice has those of its template and no others.
DECIDING = re.compile(
    r"""\b(?:(?P<lesser>(?:gnu\W+)?lesser)|(?P<library>gnu\W+library)|(?P<affero>(?:gnu\W+)?affero)|(?P<gnu>gnu)
    |(?P<mit>mit)|(?P<isc>isc)|(?P<bsd>bsd)|(?P<apache>apache)|(?P<mozilla>mozilla)|(?P<eclipse>eclipse)|(?P<unlicense>unlicense)
    |(?P<zero>cc0|cc\W+zero|creative\W+commons\W+(?:zero|cc0))|(?P<cc>cc|creative\W+commons)
    |(?P<nc>nc|non\W?commercial)|(?P<nd>nd|no\W?deriv\w*)|(?P<sa>sa|share\W?alike))\b""",
    re.I | re.X,
)
# A version number; a notice whose template has one must give the same.
VERSION = re.compile(r"(?<![\w.])v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*(?![\w]|\.[0-9])", re.I)

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
LETTERS = BYTE_VALUES.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0


class Match(NamedTuple):
    """A notice found in a text: its license, the share of the template's words matched, and the words it spans."""

    license: str
    coverage: float
    first: int
    last: int
    matched: int


def fingerprints(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed word trigrams: of every two neighbours the smaller; as places and values.

    Trigrams that reach into the next text never win, so texts that share a
    run of GRAM + 1 words share a fingerprint, as do texts of three words."""
    n = max(0, len(hashes) - GRAM + 1)
    grams = mixed(sum((hashes[i : i + n] * PLACES[i] for i in range(GRAM)), np.zeros(n, np.uint64)))
    largest = np.uint64(2**64 - 1)
    for back in range(1, GRAM):
        over = begin[1:] - back
        grams[over[(over >= 0) & (over < n)]] = largest
    beside = np.concatenate([[largest], grams, [largest]])
    places = np.flatnonzero((grams < largest) & ((grams <= beside[:-2]) | (grams <= beside[2:])))
    return places, grams[places]


def deciding_words(text: str) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """Places of the words that decide the license, and of version numbers."""
    return [(m.start(), m.lastgroup or "") for m in DECIDING.finditer(text)], [(m.start(), m[1]) for m in VERSION.finditer(text)]


class TemplateIndex:
    """Inverted index from fingerprints to their places in templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [[w.lower() for w in WORD.findall(text)] for _, text in templates]
        marks = [deciding_words(text) for _, text in templates]
        self.deciding = [sorted(word for _, word in words) for words, _ in marks]
        self.versions = [{version for _, version in versions} for _, versions in marks]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.likely = np.zeros(1 << 16, bool)
        for i, (_, text) in enumerate(templates):
            data = np.frombuffer(text.encode(), np.uint8)
            places, values = fingerprints(*word_hashes(data, np.array([0, len(data)]), LETTERS))
            for place, value in zip(places.tolist(), values.tolist()):
                self.places[value].append((i, place))
                self.likely[value & 0xFFFF] = True


@lru_cache(maxsize=1)
def template_index() -> TemplateIndex:
    """The index over all templates, built once in each Python process."""
    return TemplateIndex(TEMPLATES)


def align(words: list[str], template: list[str], start: int) -> tuple[int, int, int]:
    """Most template words matched in order near `start`, and the first and last matched word of the text.

    Only places at most BAND words off the diagonal through `start` are
    compared, fewer than the template has words: a repeated notice next to it
    stays apart."""
    band = min(BAND, len(template) - 1)
    best: dict[int, tuple[int, int, int]] = {}
    for j, wanted in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for i in range(max(0, start + j - band), min(len(words), start + j + band + 1)):
            options = [best.get(i, (0, 0, 0)), row.get(i - 1, (0, 0, 0))]
            if words[i] == wanted:
                matched, first, _ = best.get(i - 1, (0, 0, 0))
                options.append((matched + 1, first if matched else i, i))
            row[i] = max(options, key=lambda o: (o[0], o[1] - o[2]))
        best = row
    return max(best.values(), key=lambda o: (o[0], o[1] - o[2]), default=(0, 0, 0))


def find_notices(text: str, spans: list[tuple[int, int]], hits: list[tuple[int, int]], index: TemplateIndex) -> list[Match]:
    """Notices among the candidate (place, fingerprint) hits; of overlapping ones that with the most matched words.

    `spans` are the places of the text's words."""
    words = [text[a:b].lower() for a, b in spans]
    deciding, versions = deciding_words(text)
    names, numbers = {word for _, word in deciding}, {version for _, version in versions}
    possible = {
        t for place, value in hits for t, _ in index.places[value] if names.issuperset(index.deciding[t]) and numbers >= index.versions[t]
    }
    starts = sorted({(t, place - at) for place, value in hits for t, at in index.places[value] if t in possible})
    found, last = [], (-1, 0)
    for template, start in starts:
        if last[0] == template and start - last[1] <= BAND // 2:
            continue
        last = (template, start)
        matched, first, end = align(words, index.words[template], start)
        coverage = matched / len(index.words[template])
        if coverage < LEAST_COVERAGE:
            continue
        begin, stop = spans[first][0], spans[end][1]
        same_name = sorted(word for at, word in deciding if begin <= at < stop) == index.deciding[template]
        if same_name and index.versions[template] <= {version for at, version in versions if begin <= at < stop}:
            found.append(Match(index.names[template], coverage, first, end, matched))
    kept: list[Match] = []
    taken: set[int] = set()
    for match in sorted(found, key=lambda m: (-m.matched, m.last - m.first, m.first, -m.coverage, m.license)):
        span = range(match.first, match.last + 1)
        if taken.isdisjoint(span):
            taken.update(span)
            kept.append(match)
    return sorted(kept, key=lambda m: m.first)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every text, one output row per input row.

    `docs` has doc_id and text; other columns are ignored.  Case, white space
    and punctuation do not count, and a notice may have a few words changed,
    added or missing, but not those that decide which license it means: its
    name, version and terms such as NC or ND.  Returns doc_id and `licenses`, an array in text order of
    (license, coverage, start, end): the share of the template's words found
    and the code points they span; empty for null texts and texts without a
    notice.  Whole texts are read, in chunks of bounded size."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = template_index()
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for rows in batches:
            texts, found, done = rows.column(1), [], 0
            for hashes, begin in hashed_chunks(texts, LETTERS):
                places, values = fingerprints(hashes, begin)
                likely = index.likely[(values & np.uint64(0xFFFF)).astype(np.int64)]
                hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
                owners = np.searchsorted(begin, places[likely], "right") - 1
                for owner, place, value in zip(owners.tolist(), places[likely].tolist(), values[likely].tolist()):
                    if value in index.places:
                        hits[owner].append((place - int(begin[owner]), value))
                for i in range(len(begin) - 1):
                    notices = []
                    if i in hits:
                        text = texts[done + i].as_py()
                        spans = [m.span() for m in WORD.finditer(text)]
                        matches = find_notices(text, spans, hits[i], index)
                        notices = [(m.license, m.coverage, spans[m.first][0], spans[m.last][1]) for m in matches]
                    found.append([dict(zip(("license", "coverage", "start", "end"), n)) for n in notices])
                done += len(begin) - 1
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, kind)], ["doc_id", "licenses"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, licenses array<struct<license: string, coverage: double, start: int, end: int>>"
    )


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the license notices it holds."""
    return scan_licenses(read_corpus(spark, root, "documents"))
