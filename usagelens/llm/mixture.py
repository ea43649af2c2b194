"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.llm.common import NON_SPACE, numbered, read_corpus, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES
) -> DataFrame:
    """Words to take from each source.

    `sizes` has source and source_size, one row per source.  Sources in code
    point order (null last) get `weights` in turn and divide `share` times all
    words by them.  No target exceeds `most` times its source's size; what is
    cut off is shared by weight among the others.  Adds `target`.

    Sources fill up in the order of size over weight, so the level at which
    the rest share is found from running sums over the sorted sources."""
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(every) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    fills = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (
        F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        weighted.withColumn("cap", F.col("source_size") * float(most))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        # levels fall after the first source that does not fill up; its own level holds for all that follow
        .withColumn("level", F.max(F.when(F.col("fill") >= F.col("level"), F.col("level"))).over(whole))
        .select(
            "source", "source_size",
            F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap")).alias("target"),
        )
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How often the mixture takes each document, one output row per input row.

    `docs` has doc_id, source and text; other columns are ignored.  A
    document's size is its number of words (a null text has none).  Within a
    source every document is expected target / source_size times.  The running
    sum of these expectations, started at one random offset per source, makes
    a copy at each integer it passes, so a document is taken at most `most`
    times.  Documents stand in order of size, which keeps the taken words
    within about one document's size of the target.  The offset depends on
    `seed` and the source alone: a rerun takes the same copies.  Rows that
    repeat an id count as documents of their own.

    Returns doc_id, source, size, source_size, target, copies and taken
    (copies x size)."""
    words = F.coalesce(F.regexp_count("text", F.lit(NON_SPACE)), F.lit(0)).cast("long")
    sized = numbered(docs.select("doc_id", "source", words.alias("size")), ["source"], ["size", "doc_id"], "mixture")
    # Sizes per source first: one row per source meets in the windows.
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = stored(targets, "mixture-targets").withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0null"))), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def passed(documents: Column) -> Column:
        return F.floor(documents * rate + offset)

    copies = passed(F.col("position") + 1) - passed(F.col("position"))
    return (
        sized.join(targets, sized["source"].eqNullSafe(targets["of_source"]))
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The words that the training mixture takes from each document."""
    return mix(read_corpus(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
