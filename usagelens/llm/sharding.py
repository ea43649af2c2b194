"""Shards of near equal bytes that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import numbered, read_corpus

SHARDS = 40
ROW_OVERHEAD = 16
GROUP_BITS = 16


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of at most `shards` contiguous runs of `sizes` whose largest sum is smallest.

    A capacity is feasible when filling run after run greedily needs no more
    than `shards` runs; the smallest feasible one is found by bisection, each
    run's end by bisection in the running sums.  Within that capacity each cut
    lies as near to an even share of what is left as the later runs allow."""
    sums = [0, *accumulate(sizes)]
    total = sums[-1]

    def greedy(capacity: int) -> int:
        at = runs = 0
        while at < len(sizes) and runs <= shards:
            at, runs = bisect_right(sums, sums[at] + capacity) - 1, runs + 1
        return runs

    low, high = max(sizes, default=0), total
    while low < high:
        middle = (low + high) // 2
        if greedy(middle) <= shards:
            high = middle
        else:
            low = middle + 1

    # starts[k]: the earliest place from which k runs still hold all the rest
    starts = [len(sizes)]
    for _ in range(shards):
        starts.append(bisect_left(sums, sums[starts[-1]] - low))
    at, ends = 0, []
    for left in range(shards, 0, -1):
        even = sums[at] + (total - sums[at]) / left
        end = bisect_left(sums, even)
        if end and even - sums[end - 1] < sums[min(end, len(sizes))] - even:
            end -= 1
        at = max(at, starts[left - 1], min(end, bisect_right(sums, sums[at] + low) - 1))
        ends.append(at)
    return ends


def shard(docs: DataFrame, shards: int = SHARDS, group_bits: int = GROUP_BITS) -> DataFrame:
    """Deal documents into `shards` shards of near equal size, one output row per input row.

    `docs` has doc_id and text; other columns are ignored.  A document's size
    is its UTF-8 bytes plus a fixed overhead; a null text has no bytes and
    counts as equal to an empty one.  Documents are ordered by a hash of their
    text.  The atoms that are never cut are the 2^group_bits ranges of that
    hash, so equal texts share a shard, and the list of atom sizes that
    the bisection needs has a fixed greatest length at any corpus size.  With
    few documents some shards stay empty.

    Returns doc_id, size, text_crc32, shard and slot (0-based and gapless
    in each shard)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - group_bits).alias("atom"),
    )
    atoms = rows.groupBy("atom").agg(F.sum("size").alias("bytes")).orderBy("atom").collect()
    ends = contiguous_cuts([a["bytes"] for a in atoms], shards)
    # a shard's last atom; the array is at most `shards` long
    last = F.array(*[F.lit(atoms[e - 1]["atom"] if e else -1).cast("long") for e in ends])
    dealt = rows.withColumn("shard", F.size(F.filter(last, lambda x: x < F.col("atom"))))
    return numbered(dealt.drop("atom"), ["shard"], ["doc_id"], "shards").withColumnRenamed("position", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard and its place there; shards hold near equal bytes."""
    return shard(read_corpus(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
