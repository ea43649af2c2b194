"""Ranked lexical search: the best documents for each query text, by term weights.

Documents are kept as vectors of the terms that some query holds, the rarest
term first.  Each task puts its documents into a tree in which equal beginnings
of vectors share a path.  A node knows the largest term frequency and the
smallest length norm below it, which bound the score of every document there, so
a query walks the tree depth first and leaves out what can't reach its best
documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.llm.arrays import distinct, spread, sums
from usagelens.llm.common import read_corpus, stored
from usagelens.llm.shingles import BYTE_VALUES, hashed_chunks

BEST = 10
ITEM_BLOCK = 5_000
LEAF_DOCUMENTS = 16
CHUNK_TERMS = 4_000_000
FILTER_BITS = 20
# Terms are runs of ASCII letters, digits and characters beyond ASCII.
TERM_BYTES = BYTE_VALUES.copy()
TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0


class DocumentTree:
    """Documents by their term vectors, with bounds for each subtree.

    `first`, `terms` and `often` hold each document's terms in rising order
    and their frequencies; `norms` its length norm.  `end` is a number above all terms.
    Groups of up to LEAF_DOCUMENTS documents are leaves, as are equal vectors."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, often: np.ndarray, norms: np.ndarray, end: int):
        self.order = np.arange(len(norms))
        at, parent, depth, size = self.order.copy(), np.zeros(len(norms), np.int64), 0, 1
        levels, children = [], [np.zeros((1, 2), np.int64)]
        while len(at):
            docs = self.order[at]
            place = first[docs] + depth
            more = place < first[docs + 1]
            term, tf = np.full(len(at), end), np.zeros(len(at), np.int64)
            term[more], tf[more] = terms[place[more]], often[place[more]]
            by_term = np.lexsort((term, parent))
            self.order[at] = docs = docs[by_term]
            term, tf = term[by_term], tf[by_term]
            begin = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (parent[1:] != parent[:-1])]))
            count = np.diff(np.append(begin, len(at)))
            levels.append((term[begin], np.maximum.reduceat(tf, begin), np.minimum.reduceat(norms[docs], begin), at[begin], count))
            above = np.concatenate(children) if len(children) > 1 else children[0]
            parents, lowest, nodes = np.unique(parent[begin], return_index=True, return_counts=True)
            above[parents] = np.stack([size + lowest, size + lowest + nodes], axis=1)
            children = [above, np.zeros((len(begin), 2), np.int64)]
            open_nodes = np.repeat((count > LEAF_DOCUMENTS) & (term[begin] != end), count)
            parent = np.repeat(size + np.arange(len(begin)), count)[open_nodes]
            at, depth, size = at[open_nodes], depth + 1, size + len(begin)
        self.children = np.concatenate(children)
        root = (np.array([end]), *[np.zeros(1, np.int64)] * 4)
        self.term, self.often, self.norm, self.begin, self.count = (np.concatenate(x) for x in zip(root, *levels))


def impact(often: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight; it grows with frequency and falls with the norm."""
    return 1_000_000_000 * often // (1000 * often + 8 * norms)


def search(
    items: list[tuple[np.ndarray, np.ndarray]], found: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray,
    first: np.ndarray, terms: np.ndarray, often: np.ndarray, norms: np.ndarray, end: int, best: int,
) -> None:
    """Put the best documents of one chunk into `found`, the (scores, ids) of each item."""
    tree = DocumentTree(first, terms, often, norms, end)
    added = impact(often, np.repeat(norms, np.diff(first)))
    most = np.zeros(end + 1, np.int64)
    np.maximum.at(most, terms, added)
    node_added = impact(tree.often, np.maximum(tree.norm, 1))

    for number, (own, weights) in enumerate(items):
        weight = np.zeros(end + 1, np.int64)
        weight[own] = weights
        # What terms after each one can still add.
        rest = np.append(np.cumsum((weight * most)[::-1])[::-1], 0)[1:]
        scores, docs = found[number]
        stack = [(int(rest[0] + weight[0] * most[0]), 0, 0)]
        while stack:
            bound, path, node = stack.pop()
            least = int(scores[-1]) if len(scores) == best else 1
            if bound < least:
                continue
            low, high = tree.children[node]
            term = tree.term[low:high]
            paths = path + weight[term] * node_added[low:high]
            bounds = paths + rest[term]
            near = np.flatnonzero(bounds >= least)
            near = near[np.argsort(bounds[near])]
            leaf = tree.children[low + near, 0] == 0
            stack += [(int(bounds[i]), int(paths[i]), int(low + i)) for i in near[~leaf]]
            leaves, size = near[leaf][::-1], 8
            while len(leaves):
                now = low + leaves[:size]
                rows = tree.order[spread(tree.begin[now], tree.count[now])]
                length = first[rows + 1] - first[rows]
                at = spread(first[rows], length)
                score = sums(weight[terms[at]] * added[at], np.concatenate([[0], np.cumsum(length)]))
                good = score >= least
                scores, docs = np.concatenate([scores, score[good]]), np.concatenate([docs, ids[rows[good]]])
                kept = np.lexsort((docs, -scores))[:best]
                scores, docs = scores[kept], docs[kept]
                least = int(scores[-1]) if len(scores) == best else 1
                leaves, size = leaves[size:], 2 * size
                leaves = leaves[bounds[leaves] >= least]
        found[number] = scores, docs


def term_rows(table: DataFrame, key: str) -> DataFrame:
    """(key, term) for every term of every text, terms as 64-bit hashes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            start = 0
            for terms, begin in hashed_chunks(rows.column(1), TERM_BYTES):
                owner = pa.array(np.repeat(np.arange(start, start + len(begin) - 1), np.diff(begin)))
                yield pa.RecordBatch.from_arrays([rows.column(0).take(owner), pa.array(terms.view(np.int64))], [key, "term"])
                start += len(begin) - 1

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, F.coalesce(table["text"].cast("string"), F.lit("")).alias("text")).mapInArrow(hashes, f"{key} {kind}, term long")


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, number of terms n, and the terms from the sorted `vocabulary`, as places in it with their frequencies."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << FILTER_BITS) - 1)
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[(vocabulary & mask).astype(np.int64)] = True
        for rows in batches:
            start = 0
            for terms, begin in hashed_chunks(rows.column(1), TERM_BYTES):
                texts = len(begin) - 1
                maybe = np.flatnonzero(likely[(terms & mask).astype(np.int64)])
                place = np.minimum(np.searchsorted(vocabulary, terms[maybe]), len(vocabulary) - 1)
                same = vocabulary[place] == terms[maybe]
                code = (np.searchsorted(begin, maybe[same], "right") - 1) * len(vocabulary) + place[same]
                own = distinct(code)
                ends = np.searchsorted(own, np.arange(texts + 1) * len(vocabulary)).astype(np.int32)
                often = np.diff(np.append(np.searchsorted(code, own), len(code)))
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (own % len(vocabulary), often)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(start, texts), pa.array(np.diff(begin)), *lists], ["doc_id", "n", "terms", "often"]
                )
                start += texts

    texts = docs.select(docs["doc_id"].cast("long"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(restrict, "doc_id long, n long, terms array<int>, often array<int>")


def rank_block(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """The best documents for a block of items, few enough for every task to hold."""
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, rank int, doc_id long, score long"
    asked = term_rows(items, "item_id").distinct().toPandas()
    vocabulary = distinct(asked["term"].to_numpy(np.int64).view(np.uint64).copy())
    if not len(vocabulary):
        return spark.createDataFrame([], schema)
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    total = vectors.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    df = np.zeros(len(vocabulary), np.int64)
    df[held["term"].to_numpy(np.int64)] = held["count"].to_numpy(np.int64)
    documents, length = total["documents"], total["terms"] or 1
    place = np.empty(len(df), np.int64)  # of each term, the rarest first
    place[np.argsort(df, kind="stable")] = np.arange(len(df))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df], np.int64)

    asked["at"] = np.searchsorted(vocabulary, asked["term"].to_numpy(np.int64).view(np.uint64))
    groups = [(name, own["at"].to_numpy()) for name, own in asked.groupby("item_id", dropna=False)]
    names = pa.array([None if name != name else name for name, _ in groups], pa.int64() if kind == "bigint" else None)
    queries = [(place[at], weight[at]) for _, at in groups]

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for rows in held_back(batches):
            ids, n = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
            lists, often = rows["terms"].chunk(0), rows["often"].chunk(0).flatten().to_numpy().astype(np.int64)
            first = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()), dtype=np.int64)])
            code = np.repeat(np.arange(len(ids)), np.diff(first)) * len(place) + place[lists.flatten().to_numpy()]
            by_place = np.argsort(code)
            norms = 10 + 90 * n * documents // length
            search(queries, found, ids, first, code[by_place] % len(place), often[by_place], norms, len(place), best)
        item = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
        scores, docs = (np.concatenate([x[i] for x in found]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    ranked = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(best_of_task, f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def held_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of `batches` in tables of about CHUNK_TERMS terms."""
    held, size = [], 0
    for rows in batches:
        held.append(rows)
        size += len(rows.column(2).flatten())
        if size >= CHUNK_TERMS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents for every item, by the weights of the terms that both hold.

    `docs` has doc_id (a whole number) and text, `items` has item_id and text;
    other columns are ignored.  A term is a run of letters, digits and
    characters beyond ASCII, A-Z as a-z.  Rare terms weigh more, repeated ones
    add less each time, and long documents are marked down.

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0;
    equal scores go by doc_id.  Null and empty texts hold no terms and are in no
    result.  Documents without an id count in the statistics only.  Rows that
    repeat an item's id are one item with the terms of all its texts.

    Items are taken in blocks of about ITEM_BLOCK, each against all documents."""
    blocks = items.select("item_id").distinct().count() // ITEM_BLOCK + 1
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else items
        ranked = rank_block(docs, own, best)
        found = found.unionByName(ranked) if found else ranked
    return found


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
