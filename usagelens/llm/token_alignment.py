"""Aligning the tokens of two tokenizers, and counting which tokens meet.

Texts are encoded by a byte-level BPE tokenizer (A) and by a SentencePiece
model with byte pieces (B).  Token spans cut both encodings at bytes; where both
end a token, a group of tokens ends.  A and B tokens whose bytes overlap are
linked, and links are counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.arrays import distinct, spread, sums
from usagelens.llm.common import read_corpus, stored
from usagelens.llm.pieces import read_model

BYTE_BPE_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 8_000_000
KEPT_SEGMENTS = 500_000
SLICE_SEGMENTS = 10_000
SEGMENT_FIELDS = pa.schema([
    ("segment", pa.string()), ("whole", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int64())),
])


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def segments_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Texts cut where both tokenizers start anew, and where each text's segments begin.

    That is before a single space between two characters that are not white
    space: neither tokenizer joins anything across such a place.  Characters
    that may be Unicode white space, by their first byte, also forbid a cut,
    which only makes segments longer."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    first = int(offsets[0])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first : int(offsets[-1])]
    bounds = offsets - first
    white = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 133, 160])
    wide = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
    at = np.flatnonzero(data[1:-1] == 32) + 1
    at = at[~((white | wide)[data[at + 1]] | (data[at - 1] < 128) & white[data[at - 1]])]
    at = at[~(wide[data[at - 2]] & (data[at - 1] >= 128) | wide[data[at - 3]] & (at > 2) & (data[at - 1] >= 128))]
    cuts = np.union1d(at, bounds)
    segments = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
    return segments, np.searchsorted(cuts, bounds)


class Aligner:
    """Aligns the tokens of byte-level BPE (A) and SentencePiece (B) segment by segment.

    Frequent segments are kept between calls; what is kept never changes a result."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(alphabet[c] for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.b.get_piece_size()
        self.byte_piece = np.array([self.b.is_byte(i) for i in range(size)])
        self.bytes_b = [
            bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode()
            for p, byte in zip(map(self.b.id_to_piece, range(size)), self.byte_piece)
        ]
        self.widths_a, self.widths_b = (np.array([len(x) for x in parts]) for parts in (self.bytes_a, self.bytes_b))
        # Ids as text with what may follow them: A ids end in , or |, B ids in , or ;
        self.written = pa.array([f"{i}{end}" for n, ends in ((len(self.bytes_a), ",|"), (size, ",;")) for end in ends for i in range(n)])
        self.known = SEGMENT_FIELDS.empty_table()

    def lookup(self, segments: pa.StringArray) -> pa.Table:
        """The alignment of each of the distinct `segments`, in their order."""
        if len(self.known) > KEPT_SEGMENTS:
            self.known = SEGMENT_FIELDS.empty_table()
        new = segments.filter(pc.is_null(pc.index_in(segments, value_set=self.known["segment"])))
        parts = [self.align(new.slice(at, SLICE_SEGMENTS)) for at in range(0, len(new), SLICE_SEGMENTS)]
        self.known = pa.concat_tables([self.known, *parts]).combine_chunks()
        return self.known.take(pc.index_in(segments, value_set=self.known["segment"])).combine_chunks()

    def align(self, segments: pa.StringArray) -> pa.Table:
        """Groups and links of each segment; a segment that either tokenizer does not give back has none."""
        texts = segments.to_pylist()
        found_a = self.a.encode_batch(texts, add_special_tokens=False)
        ids_a = [x.ids for x in found_a]
        # B puts a space in front by itself.
        spans_b = [[(p.id, p.end) for p in x.pieces] for x in self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)]
        sizes = np.array([len(t.encode()) for t in texts], np.int64)
        whole = np.array([
            b"".join([self.bytes_a[i] for i in a]) == t.encode() == b"".join([self.bytes_b[i] for i, _ in b])
            for t, a, b in zip(texts, ids_a, spans_b)
        ], bool)
        start = np.cumsum(sizes * whole) - sizes * whole
        kept = np.flatnonzero(whole)

        # A: offsets count characters.
        count_a, count_b = (np.array([len(x) if ok else 0 for x, ok in zip(ids, whole)], np.int64) for ids in (ids_a, spans_b))
        a = np.fromiter(chain.from_iterable(ids_a[i] for i in kept), np.int64)
        chars = np.fromiter(chain.from_iterable(chain.from_iterable(found_a[i].offsets for i in kept)), np.int64).reshape(-1, 2)
        data = np.frombuffer("".join([texts[i] for i in kept]).encode(), np.uint8)
        char_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        first_char = np.searchsorted(char_at, start)
        cut_a = char_at[np.repeat(first_char, count_a) + chars[:, 1]]
        same_text = np.repeat(np.arange(len(texts)), count_a)
        inside = np.zeros(len(a), bool)  # the next token has a part of the same character
        inside[:-1] = (chars[1:, 0] < chars[:-1, 1]) & (same_text[1:] == same_text[:-1])
        end_a = refined_ends(cut_a, inside, self.widths_a[a])

        # B: spans count bytes, without the space in front.
        b = np.fromiter((i for at in kept for i, _ in spans_b[at]), np.int64)
        cut_b = np.fromiter((end for at in kept for _, end in spans_b[at]), np.int64) + 1 + np.repeat(start, count_b)
        end_b = refined_ends(cut_b, self.byte_piece[b], self.widths_b[b])

        both = np.intersect1d(end_a, end_b, assume_unique=True)
        bounds = np.append(start, len(data))
        group_ends = np.searchsorted(both, bounds, "right")
        begin_a = end_a - self.widths_a[a]
        first = np.searchsorted(end_b, begin_a, "right")
        meets = np.searchsorted(end_b, end_a, "left") + 1 - first
        links = (np.repeat(a, meets) << 32) | b[spread(first, meets)]
        token_ends = np.concatenate([[0], np.cumsum(count_a)])
        link_ends = np.concatenate([[0], np.cumsum(meets)])[token_ends]

        # a1,a2|b1;a3|b2,b3;  tokens by group, A before B
        code = np.concatenate([
            a + len(self.bytes_a) * np.isin(end_a, both),
            b + 2 * len(self.bytes_a) + len(self.bytes_b) * np.isin(end_b, both),
        ])
        group = np.concatenate([np.searchsorted(both, end_a) * 2, np.searchsorted(both, end_b) * 2 + 1])
        text = self.written.take(pa.array(code[np.argsort(group, kind="stable")]))
        letters = np.frombuffer(text.buffers()[1], np.int32)[token_ends + np.concatenate([[0], np.cumsum(count_b)])]
        return pa.Table.from_arrays([
            segments, pa.array(whole), pa.array(count_a), pa.array(count_b), pa.array(np.diff(group_ends)),
            pa.StringArray.from_buffers(len(texts), pa.py_buffer(letters.copy()), text.buffers()[2] or pa.py_buffer(b"")),
            pa.ListArray.from_arrays(pa.array(link_ends.astype(np.int32)), pa.array(links)),
        ], schema=SEGMENT_FIELDS)


def refined_ends(cuts: np.ndarray, inside: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    Spans give it for tokens that end with a character; a token that ends
    `inside` one ends where its decoded bytes do."""
    return np.where(inside, np.cumsum(widths), cuts)


@lru_cache(maxsize=2)
def aligner(byte_bpe: str, pieces: bytes) -> Aligner:
    """One aligner for each pair of models in a Python process."""
    return Aligner(byte_bpe, pieces)


def read_byte_bpe(path: str | None = None) -> str:
    """A tokenizer file's text; by default the 50,000-token one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE), encoding="utf-8") as file:
        return file.read()


def align_documents(docs: DataFrame, byte_bpe: str, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers lie in every text, one output row per input row.

    `docs` has doc_id and text; other columns are ignored.  A encodes the text
    with a space in front, as B does by itself.  Texts that are null or empty,
    or that a tokenizer does not give back byte for byte, have no tokens.

    Returns doc_id, the numbers of tokens (n_a, n_b), groups and links, n_best
    (links that lie in as many documents as any link of the same A id),
    count_sum (over the links, how many documents hold each) and
    groups_sha256, the digest of the groups as `a1,a2|b1;a3|b2,b3`.

    Texts are read in chunks of bounded size.  A chunk's distinct links go
    through Spark's counts, not those of every document, and their counts come
    back to the chunk."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_bpe, pieces)
        task = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(chunks(batches)):
            yield aligned_chunk(both, rows, task + number, schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    schema = ["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "segments", "links", "places", "docs"]
    texts = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    aligned = stored(
        texts.mapInArrow(align, f"chunk long, {columns}, segments array<int>, links array<long>, places array<int>, docs array<int>"),
        "aligned-chunks",
    )

    # Each chunk's distinct links with their numbers of documents.
    linked = aligned.where("docs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("links", "docs")).alias("place", "link"))
    linked = linked.select("chunk", "place", "link.links", "link.docs")
    counts = linked.groupBy("links").agg(F.sum("docs").alias("n"))
    most = counts.groupBy(F.shiftright("links", 32).alias("a")).agg(F.max("n").alias("most"))
    rated = counts.join(most, F.shiftright("links", 32) == F.col("a")).select("links", "n", (F.col("n") == F.col("most")).alias("best"))
    back = linked.select("chunk", "place", "links").join(rated, "links").select("chunk", "place", "n", "best")

    def total(own: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["place"].to_numpy())
        per_link = [found[name].to_numpy()[order].astype(np.int64) for name in ("n", "best")]
        is_doc = pc.is_null(own["docs"])
        links_of = own.filter(pc.invert(is_doc)).combine_chunks()
        places, ends = (links_of[name].chunk(0).flatten().to_numpy() for name in ("places", "segments"))
        rows = own.filter(is_doc).combine_chunks()
        used = rows["segments"].chunk(0)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(used).to_numpy(zero_copy_only=False))])
        count_sum, n_best = (sums(sums(x[places], ends)[used.flatten().to_numpy()], bounds) for x in per_link)
        kept = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    own = aligned.select(F.col("chunk").alias("own"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "segments", "places", "docs")
    return own.groupBy("own").cogroup(back.groupBy("chunk")).applyInArrow(total, f"{columns}, n_best long, count_sum long")


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of `batches` in tables of about CHUNK_BYTES; a longer row is one by itself."""
    held, size = [], 0
    for rows in batches:
        lengths = np.cumsum(pc.binary_length(rows.column(1)).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(rows):
            done = int(lengths[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + CHUNK_BYTES - size, "right")))
            held.append(rows.slice(start, end - start))
            size += int(lengths[end - 1]) - done
            start = end
            if size >= CHUNK_BYTES or start < len(rows):
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def aligned_chunk(both: Aligner, rows: pa.Table, chunk: int, names: list[str]) -> pa.RecordBatch:
    """One row for each document of a chunk, and one with the chunk's distinct links.

    A document's `segments` are places in the chunk's list of distinct
    segments.  In the last row, `segments` holds where each segment's links
    begin in `places`, which point into `links`."""
    texts = rows.column(1).chunk(0) if len(rows) else pa.array([], pa.string())
    texts = pc.binary_join_element_wise(pa.scalar(" "), texts, pa.scalar(""))
    segments, begin = segments_of(texts)
    coded = segments.dictionary_encode()
    found, used = both.lookup(coded.dictionary), coded.indices.to_numpy()
    n = len(texts)
    broken = sums(~found["whole"].to_numpy()[used], begin) > 0
    has = ~broken & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 1)

    groups = found["groups"].chunk(0).take(pa.array(used))
    letters = np.frombuffer(groups.buffers()[1], np.int32)[begin]
    written = memoryview(groups.buffers()[2] or b"")
    digests = [hashlib.sha256(written[a : b - 1]).hexdigest() if ok else "" for a, b, ok in zip(letters[:-1].tolist(), letters[1:].tolist(), has)]

    links = found["links"].chunk(0)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False))]).astype(np.int64)
    pairs, places = np.unique(links.flatten().to_numpy(), return_inverse=True)
    doc = np.repeat(np.arange(n), np.diff(begin))
    kept = used[has[doc]]
    once = distinct(doc[has[doc]] * len(found) + kept)  # a segment counts once for a document, and then a link
    of_doc, segment = np.divmod(once, max(1, len(found)))
    size = ends[segment + 1] - ends[segment]
    pair = distinct(np.repeat(of_doc, size) * len(pairs) + places[spread(ends[segment], size)])
    docs = np.bincount(pair % max(1, len(pairs)), minlength=len(pairs))

    counts = [np.append(sums(x[used], begin) * has, 0) for x in (*(found[c].to_numpy() for c in ("n_a", "n_b", "n_groups")), np.diff(ends))]
    used_by = np.concatenate([[0], np.cumsum(np.diff(begin) * has), [len(kept) + len(ends)]]).astype(np.int32)

    def last(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
        return pa.concat_arrays([pa.nulls(n, pa.list_(kind)), pa.array([values], pa.list_(kind))])

    ids = pa.concat_arrays([rows.column(0).chunk(0), pa.nulls(1, rows.column(0).type)])
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, chunk)), ids, *[pa.array(c) for c in counts], pa.array([*digests, None]),
        pa.ListArray.from_arrays(pa.array(used_by), pa.array(np.concatenate([kept, ends]).astype(np.int32))),
        last(pairs, pa.int64()), last(places.astype(np.int32), pa.int32()), last(docs.astype(np.int32), pa.int32()),
    ], names)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the alignment of byte-level BPE tokens to SentencePiece tokens."""
    return align_documents(read_corpus(spark, root, "documents"), read_byte_bpe(), read_model())
