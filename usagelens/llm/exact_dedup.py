"""Exact duplicates: documents whose texts are equal apart from white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import WHITE_SPACE, read_corpus, stored


def content_key(sha256_hex: Column) -> Column:
    """The first 128 bits of a SHA-256 digest."""
    return F.unhex(F.substring(sha256_hex, 1, 32))


def exact_duplicates(docs: DataFrame, key: Callable[[Column], Column] = content_key) -> DataFrame:
    """Classes of documents with equal texts, one output row per input row.

    `docs` has doc_id and text; other columns are ignored.  Texts are equal
    when they are identical without their white space; a null text counts as
    empty, and all empty texts are equal.  The document with the most code
    points stays, of several the one with the smallest id (a null id last);
    rows that repeat the same id and text share one decision.

    Returns doc_id, keep_id (the document that stays), group_size, kept and
    text_sha256 (of the text without white space).

    Documents meet by a 128-bit content key.  The bytes themselves are
    compared by grouping on (key, text): copies collapse before that shuffle,
    and a key under which more than one text remains is a collision, whose
    documents are then told apart by their whole text.  `key` maps the digest
    to the content key."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    squeezed = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(
        "doc_id", F.char_length(text).alias("points"), squeezed.alias("squeezed"), F.sha2(squeezed, 256).alias("sha")
    ).withColumn("key", key(F.col("sha")))
    best = F.struct((-F.col("points")).alias("less"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))

    texts = rows.groupBy("key", "squeezed").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("copies"))
    classes = stored(
        texts.groupBy("key").agg(
            F.min("best").alias("best"), F.sum("copies").alias("group_size"), F.count(F.lit(1)).alias("texts")
        ),
        "text-classes",
    )
    small = rows.select("doc_id", "sha", "key")
    alone = small.join(classes.where("texts = 1"), "key")

    # Two texts under one 128-bit key: expected in none of 10^15 documents, so the key list is tiny.
    collided = F.broadcast(classes.where("texts > 1").select("key"))
    clashing = rows.join(collided, "key", "left_semi")
    told_apart = clashing.groupBy("key", "squeezed").agg(
        F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    apart = clashing.join(told_apart, ["key", "squeezed"])

    out = ["doc_id", F.col("best.id").alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(F.col("best.id")).alias("kept"), F.col("sha").alias("text_sha256")]
    return alone.select(*out).unionByName(apart.select(*out))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_duplicates(read_corpus(spark, root, "documents"))
