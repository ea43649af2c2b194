"""Exact top-k search by inner product, pruned with segment statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.llm.common import read_corpus

LEVELS = (4, 16)
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
QUERIES_AT_ONCE = 32


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of an array column as one matrix, zeros after the end of shorter ones."""
    flat = vectors.combine_chunks()
    counts = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(flat), width), dtype=np.int64)
    out[np.arange(width) < counts[:, None]] = flat.flatten().to_numpy()
    return out


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled by the root of their length.

    For two vectors the inner product of these rows bounds their inner
    product from above: in a segment of n components it is n * mean * mean
    plus the product of the centred parts, at most n * deviation * deviation.
    With equal norms this is the lower bound of their distance."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    scaled = [(np.sqrt(p.shape[1]), p) for p in parts if p.shape[1]]
    return np.stack([r * s for r, p in scaled for s in (p.mean(axis=1), p.std(axis=1))], axis=1) if scaled else np.zeros((len(vectors), 1))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """The k best (query id, vector id, score) of one block for each query.

    The coarsest bounds pick k likely vectors for each query, whose exact
    scores give the score to beat.  Level by level the vectors whose bound
    stays below it for all of a few queries leave; the survivors get exact
    scores.  Each step is one matrix product."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    exact = np.float64 if largest < 2**53 else np.int64  # both without rounding; the first is much faster
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in LEVELS]
    slack = 1e-9 * (1.0 + np.abs(levels[0][0]).sum(axis=1) * np.abs(levels[0][1]).sum(axis=1).max())
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    out = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        at = slice(start, start + QUERIES_AT_ONCE)
        left = np.arange(len(ids))
        if len(ids) > k + 1:
            bound = levels[0][0][at] @ levels[0][1].T
            # k + 1 of them: the query itself may be among them
            likely = np.argpartition(bound, -k - 1, axis=1)[:, -k - 1 :]
            scores = np.einsum("qd,qkd->qk", queries[at], vectors[likely]).astype(np.float64)
            scores[query_ids[at, None] == ids[likely]] = -np.inf
            to_beat = np.sort(scores, axis=1)[:, 1] - slack[at]
            left = left[(bound >= to_beat[:, None]).any(axis=0)]
            for of_queries, of_vectors in levels[1:]:
                left = left[(of_queries[at] @ of_vectors[left].T >= to_beat[:, None]).any(axis=0)]
        scores = queries[at] @ vectors[left].T
        own = query_ids[at, None] == ids[left]
        if len(left) > k + 1:  # of equal scores at the end all stay until ids decide
            least = np.partition(scores, -k - 1, axis=1)[:, -k - 1]
            q, v = np.nonzero((scores >= least[:, None]) & ~own)
        else:
            q, v = np.nonzero(~own)
        score, found = scores[q, v].astype(np.int64), ids[left[v]]
        order = np.lexsort((found, -score, q))
        q, found, score = q[order], found[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append(np.stack([query_ids[at][q[top]], found[top], score[top]]))
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k vectors with the greatest inner product for each query vector.

    `vectors` has vec_id (a whole number) and embedding; other columns are
    ignored; `is_query` picks the queries.  Components are first turned into
    floor(scale * x), so scores are whole numbers.  Vectors that are null or
    hold null, NaN or infinite components take no part; a shorter vector
    counts as ending in zeros; rows that repeat an id count once, with the
    smallest vector.  A query is never its own candidate.  Equal scores go to
    the smaller vec_id.  Returns query_id, rank (from 1), vec_id and score.

    Queries and candidates are dealt into blocks of bounded size, and each pair
    of blocks is one unit of work that returns k rows a query."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    clean = (
        vectors.where(usable & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    )
    counts = clean.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asks"), F.max(F.size("v")).alias("width")).first()
    width = counts["width"] or 0
    columns, lines = -(-counts["n"] // CANDIDATE_BLOCK) or 1, -(-counts["asks"] // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = clean.where("asks").select("vec_id", "v", block(lines).alias("line")).withColumn("column", every(columns))
    offered = clean.select("vec_id", "v", block(columns).alias("column")).withColumn("line", every(lines))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), dtype=np.int64)]
        if len(left) and len(right):
            found += best_of_block(
                matrix(left["v"], width), left["vec_id"].to_numpy(), matrix(right["v"], width), right["vec_id"].to_numpy(), k
            )
        return pa.table(list(np.concatenate(found, axis=1)), ["query_id", "vec_id", "score"])

    best = (
        asked.groupBy("line", "column").cogroup(offered.groupBy("line", "column"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best matches of every twentieth vector among all vectors."""
    return top_k(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
