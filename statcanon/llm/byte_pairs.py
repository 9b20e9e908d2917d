"""Byte-level BPE encoding and decoding with a given public vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcanon.llm.text_hashes import blocks
from statcanon.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text is split before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a Python worker remembers.
REMEMBERED = 150_000
#: Bytes of a piece up to which it is merged together with others, and how many are at a time.
SHORT, TOGETHER = 256, 4096
#: The rank of pairs that don't merge.
NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece: its bytes, with the adjacent pair of lowest rank merged again and again, leftmost first.

    Parts form a linked list over the piece's positions. A queue holds the positions waiting by the rank of their
    pair: one bucket for each rank, a bitmap of the ranks in use in words of 64, and a bitmap of the words in use. So
    the next rank is two find-first-set steps away whatever the piece's length. An entry is stale, and skipped, when
    its part was merged into the one before or its pair has changed since.
    """
    n = len(piece)
    end = list(range(1, n + 1))  # where the part at each start ends; 0 when it was merged into the one before
    before = list(range(-1, n))
    rank_of = ranks.get
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    used_words = 0
    changed = range(n - 1)
    while True:
        for i in changed:
            if end[i] < n and (rank := rank_of(piece[i : end[end[i]]])) is not None:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    word = rank >> 6
                    words[word] = words.get(word, 0) | 1 << (rank & 63)
                    used_words |= 1 << word
        changed = ()
        while used_words and not changed:
            word = (used_words & -used_words).bit_length() - 1
            bits = words[word]
            rank = word << 6 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word] = bits = bits & bits - 1
                if not bits:
                    used_words &= used_words - 1
            middle = end[i]
            if middle and middle < n and rank_of(piece[i : end[middle]]) == rank:
                end[i] = stop = end[middle]
                end[middle] = 0
                before[stop] = i
                changed = (before[i], i) if i else (i,)
        if not changed:
            break
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Merges:
    """All pairs of tokens that merge, as arrays, to encode many short pieces at a time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        #: Stands after the last part of a piece; no token has this id.
        self.end = max(ranks.values()) + 1
        pairs = sorted((ranks[t[:i]] * (self.end + 1) + ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.keys = np.array([*(key for key, _ in pairs), np.iinfo(np.int64).max], np.int64)
        self.ranks = np.array([*(rank for _, rank in pairs), NO_RANK], np.int32)
        #: The ranks of all pairs of single bytes.
        self.first = self.rank(self.single[:, None], self.single[None, :])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of what pairs of tokens merge into."""
        keys = left.astype(np.int64) * (self.end + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids that ``merge`` gives for each piece. In each round every piece merges its next pair."""
        lengths = np.array([len(p) for p in pieces])
        column = np.arange(lengths.max() + 1)
        parts = np.full((len(pieces), len(column)), self.end, np.int32)
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        parts[column < lengths[:, None]] = self.single[raw]
        ranks = np.full((len(pieces), len(column) - 1), NO_RANK, np.int32)
        ranks[column[:-1] < lengths[:, None]] = np.append(self.first[raw[:-1], raw[1:]], NO_RANK)
        ranks[np.arange(len(pieces)), lengths - 1] = NO_RANK
        found, of = parts.copy(), np.arange(len(pieces))
        while len(of):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(of)), at]
            live = least < NO_RANK
            if not live.all():
                found[of[~live]] = parts[~live]
                of, parts, ranks, at, least = (x[live] for x in (of, parts, ranks, at, least))
            row = np.arange(len(of))
            behind = column[:-1] > at[:, None]
            np.copyto(parts[:, :-1], parts[:, 1:], where=behind)
            np.copyto(ranks[:, :-1], ranks[:, 1:], where=behind[:, :-1])
            parts[row, at] = least
            ranks[row, at] = self.rank(least, parts[row, at + 1])
            row, at, least = (x[at > 0] for x in (row, at, least))
            ranks[row, at - 1] = self.rank(parts[row, at - 1], least)
        kept = found != self.end
        packed, stops = found[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]


class Encoder:
    """Encodes texts with one vocabulary and remembers a bounded number of pieces."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.merges = Merges(ranks)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT).findall

    def learn(self, pieces: set[str]) -> None:
        """Adds the packed ids of new pieces to the known ones."""
        short = []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) <= SHORT:
                short.append(raw)
            else:
                self.known[piece] = np.array(merge(raw, self.ranks), "<u4").tobytes()
        short.sort(key=len)
        for i in range(0, len(short), TOGETHER):
            some = short[i : i + TOGETHER]
            self.known.update(zip(map(bytes.decode, some), self.merges.merged(some), strict=True))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text. Pieces that are new in any of them are encoded together."""
        cut = [self.split(text) if text else [] for text in texts]
        pieces = set().union(*cut)
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {piece: self.known[piece] for piece in pieces.difference(new)}
        self.learn(new)
        out = [b"".join(map(self.known.__getitem__, own)) for own in cut]
        for piece in new:
            if len(piece) > 100:
                del self.known[piece]
        return out

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        return self.encode_all([text])[0]


_encoders: dict[int, Encoder] = {}


def encoder_of(ranks: dict[bytes, int]) -> Encoder:
    """This Python worker's encoder for a vocabulary, so that later tasks find the pieces it remembers.

    Only one is held: every job sends its own copy of the vocabulary, and workers outlive jobs.
    """
    if id(ranks) not in _encoders:
        _encoders.clear()
        _encoders[id(ranks)] = Encoder(ranks)
    return _encoders[id(ranks)]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text as packed little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. The vocabulary, of fixed size, is sent once to each executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(shared.value)
        for texts in batches:
            texts = texts.tolist()
            yield pd.Series([x for a, b in blocks(texts) for x in encoder.encode_all(texts[a:b])], dtype=object)

    return docs.withColumn(into, ids(F.col(text)))


def token_bytes(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each token by its id."""
    tokens = np.full(max(ranks.values()) + 1, b"", object)
    for piece, rank in ranks.items():
        tokens[rank] = piece
    return tokens


def joined(ids: bytes | None, tokens: np.ndarray) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(tokens[np.frombuffer(ids or b"", "<u4")].tolist())


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the bytes that packed token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = token_bytes(shared.value)
        for packed in batches:
            yield pd.Series([joined(x, tokens) for x in packed], dtype=object)

    return docs.withColumn(into, decoded(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", into: str = "decoded") -> DataFrame:
    """What ``decode(encode(docs))`` gives, by one Python worker a task instead of two.

    Results leave the worker a block of texts at a time, so that it never holds those of a whole batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, tokens = encoder_of(shared.value), token_bytes(shared.value)
        for batch in batches:
            texts = batch.tolist()
            for first, last in blocks(texts):
                packed = encoder.encode_all(texts[first:last])
                yield pd.DataFrame({"ids": packed, "decoded": [joined(x, tokens) for x in packed]}, dtype=object)

    own = F.struct(*[c for c in docs.columns if c not in (ids, into)]).alias("row")
    found = docs.select(own, both(F.col(text)).alias("both"))
    return found.select("row.*", F.col("both.ids").alias(ids), F.col("both.decoded").alias(into))


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The ranks of the multilingual vocabulary in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its number of tokens and the digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = vocabulary()
    both = encode_and_decode(docs, ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
