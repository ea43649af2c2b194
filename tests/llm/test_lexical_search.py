"""Ranked search on small made-up rows, against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from usagelens.llm import lexical_search


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("leaf, chunk", [(16, 4_000_000), (1, 300)])
def test_best_documents_equal_scoring_all(spark, monkeypatch, leaf, chunk):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical_search, "CHUNK_TERMS", chunk)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["The", "ÉTÉ", "été", "日本", "a-b", "x_y", "ß."]

    def text(n: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))

    texts = [None, "", " ?! ", *[text(rng.choice([1, 3, 20, 200])) for _ in range(300)], *["w1 w2 the w9"] * 40, "the " * 30_000]
    items = {i: text(8) for i in range(20)} | {50: None, 51: "", 52: "nowhere found", 53: "the the THE w9"}
    n = [len(terms(t)) for t in texts]
    held, total = sum(x > 0 for x in n), sum(n)
    often = [Counter(terms(t)) for t in texts]
    df = Counter(w for c in often for w in c)
    expected = []
    for item, asked in items.items():
        scores = []
        for doc, counts in enumerate(often):
            norm = 10 + 90 * n[doc] * held // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * held + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * norm))
                for w in set(terms(asked)) if w in counts
            ), doc))
        expected += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10]) if score < 0]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 1)], "doc_id long, text string, n int").repartition(3)
    asked = spark.createDataFrame([*items.items()], "item_id long, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(docs, asked).collect())) == expected
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 10)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, asked).collect())) == expected
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == lexical_search.rank_documents(docs, asked.limit(0)).count() == 0
