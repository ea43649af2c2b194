"""Corpus operators on documents, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from usagelens.llm import exact_dedup, license_scan, mixture, pieces, sharding, surrogates, toxicity
from usagelens.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, score double, kept string, size int, key int, position int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n)]


def corpus() -> list[tuple[int, str | None, str | None]]:
    """Made-up documents: copies, near copies at many distances, shared passages, odd and empty texts."""
    rng = random.Random(3)
    passage = words(rng, 60)
    texts: list[str | None] = [None, "", " \t\n", "a", "A", "a b c d", "A  b c\nd", "a b c d e", "x" * 30_000, "b c", "▁ y"]
    for size in (6, 9, 20, 63, 70, 90, 140, 300):
        base = words(rng, size)
        for changes in range(0, 9):
            near = list(base)
            for _ in range(changes):
                near[rng.randrange(len(near))] = "new" + str(rng.random())[2:6]
            texts.append(" ".join(near))
    texts += [" ".join(words(rng, 30) + passage + words(rng, 30)) for _ in range(30)]
    texts += ["one very common text of some length"] * 60 + ["one very common text  of some length"]
    rng.shuffle(texts)
    return [(i, t, rng.choice(["x", "y", "z", None]) if i % 3 else "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    # the further columns clash with names the operators use
    return spark.createDataFrame([(i, t, None, s, 1.0, "k", 1, 2, 3) for i, t, s in corpus()], SCHEMA).repartition(5).cache()


@pytest.fixture
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_with_and_without_collisions(docs):
    groups: dict[str, list[tuple[int, int]]] = {}
    squeezed = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, _ in corpus()}
    for i, t, _ in corpus():
        groups.setdefault(squeezed[i], []).append((-len(t or ""), i))
    expected = {i: (min(groups[s])[1], len(groups[s]), hashlib.sha256(s.encode()).hexdigest()) for i, s in squeezed.items()}
    for key in (exact_dedup.content_key, lambda sha: F.substring(sha, 1, 1)):
        rows = exact_dedup.exact_duplicates(docs, key).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == expected
        assert len(rows) == len(expected) and all(r.kept == (r.keep_id == r.doc_id) for r in rows)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else ({tuple(found)} if found else set())


def tokens(text: str | None) -> np.ndarray:
    return next(shingle_sets(pa.array([text or ""]), 5))


def test_mixture_meets_targets_and_repeats(docs):
    rows = mixture.mix(docs).collect()
    assert sorted(rows) == sorted(mixture.mix(docs.repartition(3)).collect())
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    size = {s: sum(r.size for r in rows if r.source == s) for s in sources}
    target, left = {s: 0.0 for s in sources}, 1.5 * sum(size.values())
    while left > 1e-6:  # pour by weight until nothing is cut off
        free = [s for s in sources if target[s] < 2 * size[s] - 1e-9]
        share = left / sum(weight[s] for s in free)
        for s in free:
            target[s] = min(2.0 * size[s], target[s] + share * weight[s])
        left = 1.5 * sum(size.values()) - sum(target.values())
    for s in sources:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(target[s]) and max(r.copies for r in own) <= 2
        assert abs(sum(r.taken for r in own) - target[s]) <= 2 * max(r.size for r in own)


def test_cuts_have_the_smallest_largest_run():
    rng = random.Random(5)
    for _ in range(300):
        sizes, shards = [rng.choice([1, 2, 3, 9, 30]) for _ in range(rng.randint(0, 9))], rng.randint(1, 4)

        def largest(ends: tuple[int, ...]) -> int:
            return max(sum(sizes[a:b]) for a, b in zip((0, *ends), (*ends, len(sizes))))

        best = min(largest(tuple(sorted(c))) for c in combinations([*range(len(sizes) + 1)] * shards, shards - 1))
        ends = sharding.contiguous_cuts(sizes, shards)
        assert len(ends) == shards and ends[-1] == len(sizes) and largest(tuple(ends[:-1])) == best


def test_shards_keep_equal_texts_together(docs):
    rows = sharding.shard(docs, shards=4).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode()) + 16 for i, t, _ in corpus()}
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    text = {i: t or "" for i, t, _ in corpus()}
    assert len({(text[r.doc_id], r.shard) for r in rows}) == len(set(text.values()))


def test_pieces_match_the_library_and_decode_exactly(docs):
    import sentencepiece

    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = {i: t or "" for i, t, _ in corpus()}
    for row in pieces.encode_documents(docs, model).collect():
        assert row.lossless and row.n_tokens == len(row.token_ids)
        if "▁" not in text[row.doc_id]:  # the library reads the mark as a space
            assert row.token_ids == library.encode(text[row.doc_id])


def test_license_notices_with_small_changes(spark):
    rows = [
        (1, "Some text. Released under the MIT License. More"), (2, "licensed UNDER cc by-nc 4.0"), (3, None), (4, ""),
        (5, "This work is hereby licensed under the GNU General Public License version 3"), (6, "license the apache way"),
        (7, "All rights reserved. All rights reserved."),
    ]
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [n.license for n in v] for i, v in found.items()} == {
        1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: ["GPL-3.0"], 6: [], 7: ["all-rights-reserved"] * 2
    }
    assert rows[0][1][found[1][0].start : found[1][0].end] == "Released under the MIT License"


def test_license_names_versions_and_terms_decide(spark):
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; "
    later = "either version {} of the License, or (at your option) any later version."
    notices = {
        "Released under the MIT License.": "MIT", "Released under the BSD License.": "BSD", "Licensed under the ISC License.": "ISC",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License.": "GPL",
        "This library " + free.format("Lesser General") + later.format("2.1"): "LGPL-2.1",
        "This program " + free.format("Affero General") + later.format("3"): "AGPL-3.0",
        "This program " + free.format("General") + later.format("2"): "GPL-2.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0", "Licensed under CC0 1.0.": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "Licensed under the Eclipse Public License, Version 2.0.": "EPL-2.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "Released under the Foo License.": None,
    }
    docs = spark.createDataFrame([(text, f"Some text. {text} More text.") for text in notices], "doc_id string, text string")
    found = {r.doc_id: [n.license for n in r.licenses] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {text: [name] if name else [] for text, name in notices.items()}


def test_surrogates_keep_kind_format_and_identity(spark):
    # invented people, numbers and addresses
    rows = [
        (1, "Mail anna.b42@mail.example.com, call +1 (523) 555-1055; card 4111 1111 1111 1111."), (2, "Mrs Anna Berg met Herr Berg at 10.0.0.1."),
        (3, None), (4, ""), (5, "Plain text, version 1.2.3, 12345."), (6, "Again anna.b42@mail.example.com"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "test key").collect()}
    first = re.fullmatch(r"Mail (\w+\.\d\d@\w+\.example\.com), call \+1 \(\d{3}\) \d{3}-\d{4}; card (4\d{3} \d{4} \d{4} \d{4})\.", found[1].text)
    assert first and found[6].text == "Again " + first[1]
    digits = [int(c) for c in first[2] if c != " "]
    assert sum(sum(divmod(d * 2, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10 == 0
    people = re.fullmatch(r"Mrs (\w+) (\w+) met Herr (\w+) at [\d.]+\.", found[2].text)
    assert people[2] == people[3] != "Berg" and people[1] in surrogates.GIVEN_NAMES["female", "Latin"] and people[1] != "Anna"
    assert [found[i].text for i in (3, 4, 5)] == [None, "", rows[4][1]]
    numbers = spark.range(3000).select(F.format_string("10.%d.%d.7", F.col("id") % 250, (F.col("id") / 250).cast("int")).alias("x"))
    assert numbers.select(surrogates.Surrogates("k").address(F.col("x"), 0)).distinct().count() == 3000


def test_surrogates_of_national_numbers_accounts_and_long_addresses(spark):
    # invented numbers, accounts and addresses
    kinds = {
        "+33 1 23 45 67 89": r"\+33 \d \d\d \d\d \d\d \d\d", "202-555-0147": r"2\d\d-\d{3}-\d{4}", "0171 2345678": r"01\d\d \d{7}",
        "01 23 45 67 89": r"01 \d\d \d\d \d\d \d\d", "219-09-9999": r"\d{3}-\d\d-\d{4}", "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
        "DE89370400440532013000": r"DE\d{20}", "2001:db8::8a2e:370:7334": r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}",
        "2001:0db8:85a3:0000:0000:8a2e:0370:7334": r"(?:[0-9a-f]{4}:){7}[0-9a-f]{4}",
    }
    plain = ["On 2024-01-02 at 12:30:45, 01.02.2023 12:30", "std::map a[1::2] x[::2]", "IN 2024 THE 10 PEOPLE"]
    docs = spark.createDataFrame([(x, f"See {x}, please.") for x in kinds] + [(x, x) for x in plain], "doc_id string, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "test key").collect()}
    for x, kind in kinds.items():
        new = re.fullmatch(f"See ({kind}), please.", found[x])
        assert new and new[1] != x, (x, found[x])
        if x[:2] in ("GB", "DE"):
            account = new[1].replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert [found[x] for x in plain] == plain


def test_surrogates_that_collide_are_drawn_again(spark, monkeypatch):
    # invented people and mailboxes; so few syllables make surnames collide
    monkeypatch.setitem(surrogates.SYLLABLES, "Latin", "babe")
    names = [f"Mr {c}erg" for c in "ABCDEFGHIJKL"]
    rows = [(i, f"{name} came.") for i, name in enumerate(names * 2)] + [(98, "Info@Firm.com"), (99, "info@firm.com"), (100, None), (101, "Nobody.")]
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert len(found) == len(rows) and found[98] == found[99] != "info@firm.com" and (found[100], found[101]) == (None, "Nobody.")
    assert len({found[i] for i in range(12)}) == 12 and all(found[i] == found[i + 12] for i in range(12))


def test_surrogates_in_very_long_texts(spark):
    # made-up runs that look like the beginning of an address or a number
    runs = ["x@" + "a." * 40_000 + "com", "1 " * 40_000, "a." * 40_000 + "@b.com", "12:" * 30_000, "+1" + " 23" * 30_000, "Anna " * 20_000, "ab0" * 30_000]
    docs = spark.createDataFrame([(i, f"{t} Mail me@firm.com") for i, t in enumerate(runs)], "doc_id long, text string")
    found = surrogates.replace_personal_data(docs, "k").collect()
    assert len(found) == len(runs) and not any("me@firm.com" in r.text for r in found)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(words(rng, 40) + (["grumbler"] if i % 4 == 0 else [])), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 5], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.5) == y for i, _, y in rows if i % 5 == 0]
    assert sum(unseen) / len(unseen) > 0.97


def test_a_lexicon_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(toxicity, "KNOWN_WORDS", 10)
    lexicon = toxicity.Lexicon({"w3": (5, 1)}, 9, 9)
    for _ in range(2):
        assert [i for i in range(100) if lexicon.lookup(f"w{i}")] == [3]
        assert len(lexicon.found) <= 10
