"""Token alignment on small made-up rows, against one text at a time."""

from __future__ import annotations

import hashlib
import random
from bisect import bisect_left
from collections import Counter

from usagelens.llm import token_alignment
from usagelens.llm.pieces import read_model


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["the", "naïve", "日本語", "😀𓀀", "a b", " ", "\n\n", "  ", "\t", "don't", "<|endoftext|>", "<s>", "x" * 40, "рыба", "—", "12,345", "　", "é", "\u0000", "voilà"]
    mixed = [rng.choice(["", " ", " "]).join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(120)]
    return [None, "", " ", "  ", " a", "a ", "\n", "▁ mark", "words then ▁", *mixed, mixed[0], "y " * 40_000, "é" * 20_000]


def test_alignment_equals_one_text_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 3000)
    texts = made_up_texts()
    both = token_alignment.Aligner(token_alignment.read_byte_bpe(), read_model())

    def links_and_groups(text: str | None) -> tuple[list[tuple[int, int]], list[tuple[list[int], list[int]]]]:
        ids = [both.a.encode(f" {text}", add_special_tokens=False).ids, both.b.encode(text)] if text else [[], []]
        parts = [[table[i] for i in x] for x, table in zip(ids, (both.bytes_a, both.bytes_b))]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            return [], []
        spans = []
        for part in parts:
            ends = [0]
            for p in part:
                ends.append(ends[-1] + len(p))
            spans.append(list(zip(ends, ends[1:])))
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [([], []) for _ in common]
        for side in (0, 1):
            for i, (_, end) in zip(ids[side], spans[side]):
                groups[bisect_left(common, end)][side].append(i)
        links, first = [], 0
        for i, (s, e) in zip(ids[0], spans[0]):
            while spans[1][first][1] <= s:
                first += 1
            at = first
            while at < len(ids[1]) and spans[1][at][0] < e:
                links.append((i, ids[1][at]))
                at += 1
        return links, groups

    expected = [links_and_groups(t) for t in texts]
    held = Counter(link for links, _ in expected for link in set(links))
    most = {a: max(n for (x, _), n in held.items() if x == a) for a in {a for a, _ in held}}
    docs = spark.createDataFrame([(i, t, 5, 7) for i, t in enumerate(texts)], "doc_id long, text string, chunk int, links int").repartition(3)
    rows = token_alignment.align_documents(docs, token_alignment.read_byte_bpe(), read_model()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        links, groups = expected[row.doc_id]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert row.asDict() == {
            "doc_id": row.doc_id, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups), "n_links": len(links), "n_best": sum(held[x] == most[x[0]] for x in links),
            "count_sum": sum(held[x] for x in links), "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if groups else "",
        }, texts[row.doc_id]
    empty = token_alignment.align_documents(docs.limit(0), token_alignment.read_byte_bpe(), read_model())
    assert empty.count() == 0
