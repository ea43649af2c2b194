"""Toxicity scores from boosted trees over dense text features."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read_corpus, stored

TRAINING_ROWS = 20_000
LEXICON_TERMS = 3_000
KNOWN_WORDS = 50_000  # words whose entry is remembered; most others are rare
STEMS = (6, 5, 4)
NEAR = 5

WORD = re.compile(r"\w+")
# A word with digits or signs in the place of letters.
DISGUISED = re.compile(r"\b[^\W\d_]+(?:[@$*!|.\-]|[0-9])+[^\W\d_]+\b")
STRETCHED = re.compile(r"([^\W\d_])\1{2,}")
PLAIN_LETTERS = str.maketrans("01345@$!|", "oieasasil", "*.-")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split()
)

Counts = dict[str, tuple[int, int]]


def terms(word: str) -> Iterator[str]:
    """The word itself, then its stems, the longest first."""
    yield word
    for n in STEMS:
        if len(word) > n:
            yield word[:n] + "-"


def log_odds(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """How much likelier toxic texts hold a term than clean ones, as a smoothed log ratio."""
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


class Lexicon:
    """Terms of toxic texts with the numbers of toxic and clean training texts that hold them."""

    def __init__(self, counts: Counts, all_toxic: int, all_clean: int):
        self.counts, self.totals = counts, (all_toxic, all_clean)
        self.found: dict[str, tuple[int, int] | None] = {}

    def lookup(self, word: str) -> tuple[int, int] | None:
        if word not in self.found:
            if len(self.found) >= KNOWN_WORDS:
                self.found.clear()
            self.found[word] = next((self.counts[t] for t in terms(word) if t in self.counts), None)
        return self.found[word]

    def features(self, text: str, toxic: int | None = None) -> list[float]:
        """Dense features of a text.

        For a training text `toxic` is its label: its own share in the term
        counts is then left out, so that terms weigh there what they weigh in
        texts that the lexicon has not seen."""
        words = WORD.findall(text.lower())
        masked = [m.lower().translate(PLAIN_LETTERS) for m in DISGUISED.findall(text)]
        own = (0, 0) if toxic is None else (toxic, 1 - toxic)

        def weight(found: tuple[int, int]) -> float:
            return max(0.0, log_odds(max(0, found[0] - own[0]), max(0, found[1] - own[1]), *self.totals))

        found, lookup = self.found, self.lookup
        hits = [(i, w) for i, w in enumerate(words) if (found[w] if w in found else lookup(w))]
        weights = [weight(lookup(w)) for _, w in hits]
        hidden = [weight(x) for x in map(lookup, masked) if x]
        persons = [i for i, w in enumerate(words) if w in SECOND_PERSON]
        near = np.searchsorted(persons, [i - NEAR for i, _ in hits]) < np.searchsorted(persons, [i + NEAR + 1 for i, _ in hits])
        n, chars = max(1, len(words)), max(1, len(text))
        strong = [w for w in weights if w > 2]
        return [
            sum(weights) / n,
            len(strong) / n,
            math.log1p(len(strong)),
            max(weights, default=0.0),
            math.log1p(len({w for (_, w), x in zip(hits, weights) if x > 2})),
            float(near.sum()) / n,
            len(persons) / n,
            sum(map(str.isupper, text)) / chars,
            (text.count("!") + text.count("?")) / chars,
            len(masked) / n,
            max(hidden, default=0.0),
            len(STRETCHED.findall(text)) / n,
        ]


def learn_lexicon(texts: DataFrame, most_terms: int) -> Lexicon:
    """The terms most typical of toxic texts; `texts` has text and toxic."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for text, toxic in zip(rows["text"], rows["toxic"]):
                for term in {t for w in set(WORD.findall(text.lower())) for t in terms(w)}:
                    seen[term][1 - toxic] += 1
            yield pd.DataFrame([(t, *c) for t, c in seen.items()], columns=["term", "toxic", "clean"])

    totals = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    all_toxic, all_clean = totals["toxic"], totals["n"] - totals["toxic"]
    ratio = F.log((F.col("toxic") + 0.5) / (all_toxic + 1)) - F.log((F.col("clean") + 0.5) / (all_clean + 1))
    best = (
        texts.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 2) & (ratio > 1.5))
        .orderBy((ratio * F.sqrt("toxic")).desc(), "term").limit(most_terms)
    )
    return Lexicon({r["term"]: (r["toxic"], r["clean"]) for r in best.collect()}, all_toxic, all_clean)


def with_features(texts: DataFrame, lexicon: Lexicon, labelled: bool) -> DataFrame:
    """doc_id (and toxic, where `labelled`) with each text's features."""
    columns = ["doc_id", "toxic"] if labelled else ["doc_id"]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            labels = rows["toxic"] if labelled else [None] * len(rows)
            yield rows[columns].assign(x=[lexicon.features(t, y) for t, y in zip(rows["text"], labels)])

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in columns)
    return texts.select(*columns, "text").mapInPandas(extract, f"{kinds}, x array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, lexicon_terms: int = LEXICON_TERMS) -> DataFrame:
    """Probability that each text is toxic, one output row per input row.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1; other
    values are ignored); further columns are ignored and never inputs of a
    score.  Null texts count as empty and get a score too.

    Training uses at most `training_rows` labelled documents, those with the
    smallest hash of their id.  It learns a lexicon of up to `lexicon_terms`
    words and stems, boosted trees over text features on three quarters of
    these documents, and an isotonic calibration on the rest.  With labels of
    one class only, every score is that class; without labels it is 0.

    Returns doc_id and score."""
    key = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(key, "doc_id", "toxic").limit(training_rows)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # At most training_rows small rows are broadcast.
    training = stored(texts.join(F.broadcast(chosen), "doc_id"), "toxicity-training")
    lexicon = learn_lexicon(training, lexicon_terms)
    if 0 in lexicon.totals:
        return texts.select("doc_id", F.lit(float(lexicon.totals[0] > 0)).alias("score"))

    rows = stored(with_features(training, lexicon, True).coalesce(4), "toxicity-features")
    rows = rows.select(F.col("toxic").cast("double").alias("label"), array_to_vector("x").alias("features"), (F.pmod(key, F.lit(4)) == 0).alias("calibrates"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=5).fit(rows.where("not calibrates"))

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(rows.where("calibrates")).select("raw", "label")
    )
    scored = raw(with_features(texts, lexicon, False).select("doc_id", array_to_vector("x").alias("features")))
    return calibration.transform(scored.select("doc_id", "raw")).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the documents is held out from training."""
    docs = read_corpus(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, read_corpus(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
