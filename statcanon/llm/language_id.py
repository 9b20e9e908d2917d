"""Language identification with unigram models over pieces of words.

Each language gives every piece of a fixed public vocabulary a probability. A word's probability is the sum over all
ways to cut it into pieces, which a forward pass over its bytes adds up; a text's is the product over its words. The
piece probabilities are learned by expectation maximisation over the same cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from statcanon.llm.byte_pairs import vocabulary
from statcanon.llm.documents import held_out
from statcanon.llm.text_hashes import FOLDED, Words, blocks, inverse_powers, mixed
from statcanon.session import saved
from statcanon.sources.tables import read_table

UNDETERMINED = "und"
#: Documents of each language that the models are learned from, at most.
SAMPLE = 600
PASSES = 3
PIECE_BYTES = 12
#: A longer run of letters counts as several words, so that products of probabilities stay above zero.
WORD_BYTES = 48
REMEMBERED = 400_000
PREDICTION = T.StructType().add("lang_pred", "string").add("score", "double")

#: Letters are a-z and all bytes of other characters; everything else separates words.
LETTERS = np.where((np.arange(256) >= 128) | (FOLDED >= ord("a") + 1) & (FOLDED <= ord("z") + 1), FOLDED, np.uint64(0))


class Pieces:
    """The vocabulary as sorted hashes, with a probability for each piece and language."""

    def __init__(self, ranks: dict[bytes, int], languages: list[str]) -> None:
        texts = {token.strip(b" ").decode("utf-8", "ignore").encode() for token in ranks} | {b"a"}
        found = Words([t.decode() for t in sorted(texts) if 0 < len(t) <= PIECE_BYTES], LETTERS)
        single = mixed(LETTERS[LETTERS > 0])
        self.hashes = np.unique(np.concatenate([found.hashes(), single]))
        self.languages = languages
        self.chances = np.full((len(self.hashes), len(languages)), 1 / len(self.hashes))


def cut(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the words after cutting long ones, and the first of each text."""
    parts = -(-(words.stops - words.starts) // WORD_BYTES)
    first = np.concatenate([[0], np.cumsum(parts)])
    starts = np.repeat(words.starts, parts) + (np.arange(first[-1]) - np.repeat(first[:-1], parts)) * WORD_BYTES
    return starts, np.minimum(np.repeat(words.stops, parts) - starts, WORD_BYTES), first[words.first]


def span_hashes(words: Words, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return mixed((words.sums[stops] - words.sums[starts]) * inverse_powers(len(words.bytes))[starts])


def lattice(words: Words, starts: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All pieces in the words, by end and length: (end, length, indexes of the words, indexes of the pieces)."""
    for end in range(1, int(lengths.max(initial=0)) + 1):
        reach = np.flatnonzero(lengths >= end)
        for size in range(1, min(end, PIECE_BYTES) + 1):
            wanted = span_hashes(words, starts[reach] + end - size, starts[reach] + end)
            at = np.minimum(np.searchsorted(pieces.hashes, wanted), len(pieces.hashes) - 1)
            known = pieces.hashes[at] == wanted
            yield end, size, reach[known], at[known]


def forward(words: Words, starts: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Probabilities of all beginnings of the words, summed over their cuts: word, end, language."""
    sums = np.zeros((len(starts), int(lengths.max(initial=0)) + 1, len(pieces.languages)))
    sums[:, 0] = 1
    for end, size, word, piece in lattice(words, starts, lengths, pieces):
        sums[word, end] += sums[word, end - size] * pieces.chances[piece]
    return sums


def expected(words: Words, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in the words of each language; ``weights``: the words' counts by language."""
    before = forward(words, starts, lengths, pieces)
    total = before[np.arange(len(starts)), lengths]
    after = np.zeros_like(before)
    after[np.arange(len(starts)), lengths] = weights / np.maximum(total, 1e-300)
    counts = np.zeros_like(pieces.chances)
    for end, size, word, piece in reversed(list(lattice(words, starts, lengths, pieces))):
        share = after[word, end] * pieces.chances[piece]
        after[word, end - size] += share
        np.add.at(counts, piece, share * before[word, end - size])
    return counts


def learn(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = SAMPLE) -> Pieces:
    """Piece probabilities for each language, from at most ``sample`` documents of each that aren't held out."""
    rows = docs.where(~held_out(F.col(doc_id)) & F.col(lang).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang")).withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= sample).select("id", "lang").distinct())
    texts = rows.select(F.col(doc_id).alias("id"), F.lower(text).alias("text")).join(F.broadcast(chosen), "id")
    words = saved(texts.select("lang", F.explode(F.split("text", r"[^\p{L}]+")).alias("word")).where("word != ''")
                  .groupBy("lang", "word").count())
    pieces = Pieces(ranks, sorted(r[0] for r in words.select("lang").distinct().collect()))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros_like(pieces.chances)
        for batch in batches:
            for first in range(0, len(batch), 5_000):
                part = batch.iloc[first : first + 5_000]
                found = Words(part["word"].tolist(), LETTERS)
                starts, lengths, at = cut(found)
                weights = (part["lang"].to_numpy()[:, None] == np.array(pieces.languages, object)) * part["count"].to_numpy()[:, None]
                counts += expected(found, starts, lengths, np.repeat(weights, np.diff(at), axis=0), pieces)
        used = np.flatnonzero(counts.any(axis=1))
        yield pd.DataFrame({"piece": used, "counts": list(counts[used])})

    for _ in range(PASSES if pieces.languages else 0):
        sums = [F.sum(F.col("counts")[i]) for i in range(len(pieces.languages))]
        counts = np.full_like(pieces.chances, 0.01)
        for row in words.mapInPandas(counted, "piece long, counts array<double>").groupBy("piece").agg(*sums).collect():
            counts[row[0]] += row[1:]
        pieces.chances = counts / counts.sum(axis=0)
    return pieces


class Identifier:
    """Scores texts with learned pieces and remembers the words it has summed up."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.rows: dict[int, int] = {}
        self.logs = np.zeros((REMEMBERED, len(pieces.languages)))

    def word_logs(self, words: Words, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language."""
        distinct, first, place = np.unique(span_hashes(words, starts, starts + lengths), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = np.array([i for i, key in enumerate(keys) if key not in self.rows], np.int64)
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows.clear()
            new = np.arange(len(keys))
            self.logs = np.zeros((max(REMEMBERED, len(new)), self.logs.shape[1]))
        for part in np.array_split(new, len(new) // 4_000 + 1):
            at = first[part]
            sums = forward(words, starts[at], lengths[at], self.pieces)[np.arange(len(at)), lengths[at]]
            rows = len(self.rows) + np.arange(len(part))
            self.logs[rows] = np.log(np.maximum(sums, 1e-300))
            self.rows.update(zip(distinct[part].tolist(), rows.tolist(), strict=True))
        return self.logs[[self.rows[key] for key in keys]][place]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        for a, b in blocks(texts):
            own = [(t or "").lower() for t in texts[a:b]]
            words = Words(own, LETTERS)
            starts, lengths, at = cut(words)
            sums = np.concatenate([np.zeros((1, self.logs.shape[1])), np.cumsum(self.word_logs(words, starts, lengths), axis=0)])
            totals = sums[at[1:]] - sums[at[:-1]]
            for text, total in zip(own, totals, strict=True):
                if not len(total) or not any(map(str.isalpha, text)):
                    yield UNDETERMINED, 0.0
                else:
                    best = int(total.argmax())
                    yield self.pieces.languages[best], float(1 / np.exp(total - total[best]).sum())


_identifiers: dict[int, Identifier] = {}


def identifier_of(pieces: Pieces) -> Identifier:
    """This Python worker's identifier for learned pieces, so that later tasks find the words it remembers."""
    return _identifiers.setdefault(id(pieces), Identifier(pieces))


def identify(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the language's probability against the other learned ones.

    Texts that are null or have no letter, and all texts when no language was learned, are ``und`` with score 0. A tie
    goes to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf(PREDICTION)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(identifier_of(shared.value).predict(texts.tolist())), columns=PREDICTION.names)

    found = docs.select(F.struct(*[c for c in docs.columns if c not in PREDICTION.names]).alias("row"), predicted(text).alias("found"))
    return found.select("row.*", "found.*")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = learn(docs, vocabulary())
    return identify(docs.select("doc_id", "text"), pieces).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
