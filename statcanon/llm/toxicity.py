"""Toxicity scores from boosted trees over a few dense features of a text, calibrated by isotonic regression.

The lexicon is learned: word beginnings that occur far more often in documents labelled toxic. The features are its
density, how often second-person words stand near, and the rates of capitals, punctuation and disguised letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statcanon.llm.documents import held_out
from statcanon.llm.text_hashes import FOLDED, Words, blocks
from statcanon.session import saved
from statcanon.sources.tables import read_table

#: Labelled documents that are learned from, at most.
SAMPLE = 20_000
#: Lengths in bytes of the word beginnings that the lexicon may hold, and how many entries at most.
BEGINNINGS, ENTRIES = (4, 5, 6, 8), 5_000
#: Words between a lexicon word and a second-person word that count as near.
NEAR = 5
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros")
#: Signs that stand for a letter in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

LETTERS = np.where((np.arange(256) >= 128) | (FOLDED >= ord("a") + 1) & (FOLDED <= ord("z") + 1), FOLDED, np.uint64(0))
UNMASKED = LETTERS.copy()
for _sign, _letter in DISGUISES.items():
    UNMASKED[ord(_sign)] = ord(_letter) + 1


def begins(words: Words) -> np.ndarray:
    """Hashes of the words' beginnings, one row for each length; 0 where a word is shorter."""
    return np.stack([words.hashes(n) for n in BEGINNINGS])


def features(texts: list[str | None], lexicon: np.ndarray) -> Iterator[list[float]]:
    """Lexicon words (log), their density, second-person proximity, capitals, punctuation, disguises, length (log)."""
    second = np.sort(Words([SECOND_PERSON], LETTERS).hashes())
    for a, b in blocks(texts):
        words = Words(texts[a:b], UNMASKED)
        hit = np.isin(begins(words), lexicon).any(axis=0)
        person = np.concatenate([[0], np.cumsum(np.isin(words.hashes(), second))])
        at = np.arange(len(hit))
        text_of = np.searchsorted(words.first, at, "right") - 1
        low, high = np.maximum(at - NEAR, words.first[text_of]), np.minimum(at + NEAR + 1, words.first[text_of + 1])
        near = hit & (person[high] > person[low])
        raw = words.bytes
        letter, capital = LETTERS[raw] > 0, (raw >= ord("A")) & (raw <= ord("Z"))
        sign = ~letter & (raw > 32)
        inner = np.zeros(len(raw), bool)
        inner[1:-1] = (UNMASKED[raw[1:-1]] > 0) & ~letter[1:-1] & letter[:-2] & letter[2:]
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (letter, capital, sign, inner)]
        hits, nears = (np.concatenate([[0], np.cumsum(x)]) for x in (hit, near))
        start = 0
        for i, end in enumerate(words.ends.tolist()):
            letters, capitals, signs, disguised = (int(s[end] - s[start]) for s in sums)
            first, last = words.first[i], words.first[i + 1]
            n, found = last - first, int(hits[last] - hits[first])
            yield [np.log1p(found), found / max(n, 1), (nears[last] - nears[first]) / max(found, 1), capitals / max(letters, 1),
                   signs / (end - start), disguised / max(n, 1), np.log1p(n)]
            start = end


def feature_column(lexicon: np.ndarray, text: str) -> Column:
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def computed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array(x, float) for x in features(texts.tolist(), lexicon)], dtype=object)

    return array_to_vector(computed(F.col(text)))


def learn_lexicon(rows: DataFrame) -> np.ndarray:
    """Hashes of the word beginnings that toxic documents hold far more often; ``rows`` has ``text``, ``label``.

    The test is the likelihood ratio of two shares, at a level that chance alone reaches about once in 10^7 words.
    """
    totals = rows.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = float(totals[0] or 0), float(totals[1] - (totals[0] or 0))
    if not toxic or not clean:
        return np.zeros(0, np.uint64)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label in (0, 1):
                own = batch.loc[batch["label"] == label, "text"].tolist()
                for a, b in blocks(own):
                    words = Words(own[a:b], UNMASKED)
                    starts = begins(words)
                    each = [np.unique(starts[:, i:j]) for i, j in zip(words.first[:-1], words.first[1:], strict=True)]
                    found, n = np.unique(np.concatenate(each), return_counts=True)
                    yield pd.DataFrame({"start": found.view(np.int64), "t": n * label, "c": n * (1 - label)})

    counts = rows.mapInPandas(counted, "start long, t long, c long").where("start != 0").groupBy("start").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    both = F.col("t") + F.col("c")
    part = lambda n, share: F.when(n > 0, n * F.log(n / (both * share))).otherwise(0.0)
    ratio = 2 * (part(F.col("t"), toxic / (toxic + clean)) + part(F.col("c"), clean / (toxic + clean)))
    telling = counts.where((ratio >= 28) & (F.col("t") / toxic >= 8 * F.col("c") / clean))
    return np.sort(np.array([r[0] for r in telling.orderBy(ratio.desc(), "start").limit(ENTRIES).collect()], np.int64).view(np.uint64))


@dataclass
class Scorer:
    """A learned lexicon with the trees and the calibration over its features; without trees the score is constant."""

    lexicon: np.ndarray
    constant: float
    trees: object = None
    calibration: object = None

    def score(self, docs: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
        """Adds the probability that a text is toxic. Null and empty texts have features of zero and a score as well."""
        row = F.struct(*[c for c in docs.columns if c != into]).alias("row")
        if self.trees is None:
            return docs.select(row).select("row.*", F.lit(self.constant).alias(into))
        found = self.trees.transform(docs.select(row, feature_column(self.lexicon, text).alias("features")))
        found = self.calibration.transform(found.select("row", vector_to_array("probability")[1].alias("raw")))
        return found.select("row.*", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias(into))


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE) -> Scorer:
    """A scorer from at most ``sample`` labelled documents that aren't held out; equal texts count once.

    Half of them give the lexicon, a third the trees, and the rest the calibration.
    """
    chosen = (labels.where(~held_out(F.col(doc_id)) & F.col(label).isin(0, 1))
              .select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = saved(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
                 .dropDuplicates(["text"]).withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(6))))
    lexicon = learn_lexicon(rows.where("part < 3").select("text", "label"))
    learned = saved(rows.where("part >= 3").select("part", F.col("label").cast("double").alias("label"), feature_column(lexicon, "text").alias("features")))
    trees, rest = learned.where("part < 5"), learned.where("part = 5")
    seen = {r[0]: r[1] for r in learned.groupBy("part").agg(F.countDistinct("label")).collect()}
    if trees.select("label").distinct().count() < 2 or not seen.get(5):
        return Scorer(lexicon, float(rows.agg(F.avg("label")).first()[0] or 0.0))
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(trees)
    raw = model.transform(rest).select("label", vector_to_array("probability")[1].alias("raw"))
    return Scorer(lexicon, 0.0, model, IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(raw))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = learn(docs, read_table(spark, tables_dir, "labels")).score(docs, into="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
