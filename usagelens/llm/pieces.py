"""Encoding texts as SentencePiece ids in one pass, and decoding them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from usagelens.llm.common import read_corpus

MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 500_000
LONGEST_KEPT = 64
BATCH_IDS = 2_000_000


class PieceCodec:
    """Encoder and decoder over the pieces of a SentencePiece model with byte pieces.

    An Aho-Corasick automaton over the pieces reads the text once.  At each
    position its output links list the pieces that end there, longest first,
    and each relaxes the best score of that position.  For a model of piece
    probabilities (`merges=False`) the result is the sequence with the greatest
    sum of scores.  For a model of merges the scores only order the merges:
    a piece may then follow another only if merging the two together leaves
    them apart, and exactly one sequence meets that at every position, the one
    that merging the whole text gives.

    Characters that no piece covers become their UTF-8 bytes.  Texts are taken
    as they are, with a space put in front, as the model's own rules ask.  A
    space stands for the piece mark U+2581; the mark itself, met in a text, is
    written in bytes, so that decoding returns every text exactly."""

    def __init__(self, model: bytes, merges: bool = True):
        import ahocorasick
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_at = [0] * 256
        self.parts: list[bytes] = []
        self.merges = merges
        self.scores: dict[str, float] = {}
        self.automaton = ahocorasick.Automaton()
        lowest, crossing = 0.0, False
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i).replace("▁", " ")
            if source.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes_at[value] = i
                self.parts.append(bytes([value]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.parts.append(b"")
            else:
                score = self.scores[piece] = source.get_score(i)
                self.automaton.add_word(piece, (len(piece), 0.0 if merges else score, i))
                self.parts.append(piece.encode())
                lowest = min(lowest, score)
                crossing |= bool(re.search("[^ ] ", piece))
        self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY
        # No piece goes on past the end of a word: words are then independent and their encodings can be kept.
        self.words = re.compile("(?s).+" if crossing else " *[^ ]+| +")
        self.kept: dict[str, list[int]] = {}
        self.follows: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """`text` after all merges, the best-scoring pair first, of equal ones the leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], at) for at, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces as they are."""
        if before < 0:
            return True
        found = self.follows.get((before, piece))
        if found is None:
            pair = [self.parts[before].decode(), self.parts[piece].decode()]
            found = self.follows[before, piece] = self.merged("".join(pair)) == pair
        return found

    def best_pieces(self, text: str) -> list[int]:
        """Ids of the best pieces that spell `text`."""
        best, last = [0.0], [(0, -1)]
        unknown, merges = self.unknown, self.merges
        for at, (length, score, piece) in self.automaton.iter(text):
            while len(best) < at + 2:
                best.append(best[-1] + unknown)
                last.append((1, -1))
            start = at + 1 - length
            total = best[start] + score
            if total > best[at + 1] and (not merges or self.may_follow(last[start][1], piece)):
                best[at + 1], last[at + 1] = total, (length, piece)
        last += [(1, -1)] * (len(text) + 1 - len(last))
        ids, end = [], len(text)
        while end:
            length, piece = last[end]
            if piece < 0:
                ids += [self.bytes_at[b] for b in reversed(text[end - 1].encode())]
            else:
                ids.append(piece)
            end -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of `text`; none for an empty text."""
        ids: list[int] = []
        kept = self.kept
        for word in self.words.findall(" " + text) if text else ():
            found = kept.get(word)
            if found is None:
                found = self.best_pieces(word)
                if len(word) <= LONGEST_KEPT:
                    if len(kept) >= KEPT_WORDS:
                        kept.clear()
                    kept[word] = found
            ids += found
        return np.array(ids, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` spell."""
        spelled = b"".join(map(self.parts.__getitem__, ids.tolist())).decode(errors="replace")
        return spelled[1:] if spelled[:1] == " " else spelled


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec for each model in a Python process."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32,000-piece model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every text, one output row per input row.

    `docs` has doc_id and text; other columns are ignored.  Null and empty
    texts have no ids.  Returns doc_id, token_ids, n_tokens and lossless
    (whether decoding the ids gives the text back).  Each task reads its texts
    as a stream and hands on ids in batches of bounded size; `model` travels
    with the task, so executors need no copy of the file."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)

        def batch(ids: pa.Array, encoded: list[np.ndarray], same: list[bool]) -> pa.RecordBatch:
            counts = np.array([len(x) for x in encoded], dtype=np.int32)
            offsets = pa.array(np.concatenate([[0], counts.cumsum()]).astype(np.int32))
            tokens = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(encoded)))
            return pa.RecordBatch.from_arrays([ids, tokens, pa.array(counts), pa.array(same)], names)

        names = ["doc_id", "token_ids", "n_tokens", "lossless"]
        for rows in batches:
            encoded, same, held, start = [], [], 0, 0
            for at, text in enumerate(rows.column(1)):
                text = text.as_py() or ""
                encoded.append(pieces.encode(text))
                same.append(pieces.decode(encoded[-1]) == text)
                held += len(encoded[-1])
                if held >= BATCH_IDS:
                    yield batch(rows.column(0).slice(start, at + 1 - start), encoded, same)
                    encoded, same, held, start = [], [], 0, at + 1
            if encoded:
                yield batch(rows.column(0).slice(start), encoded, same)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, n_tokens int, lossless boolean"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids of the 32,000-piece vocabulary."""
    return encode_documents(read_corpus(spark, root, "documents"), read_model())
