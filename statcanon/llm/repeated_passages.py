"""Byte strings of a given length that occur more than once in a corpus, found by a sparse suffix array.

A repeated string can't be looked up at every position, so each window of the length chooses an anchor: the start of
its fifty-byte string with the smallest hash. Equal windows choose equal anchors, so only windows around anchors whose
string occurs elsewhere can repeat. Where two anchors also agree on all their windows, these are settled at once. What
is left, mostly the edges of repeated passages, goes to a suffix sort: the suffixes at the anchors, and the reversed
beginnings before them, are merge-sorted with comparisons that find the common extension by binary search over
prefix hashes. Lengths of common extensions are checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statcanon.llm.documents import document_key, sent_if_small, small_batches
from statcanon.llm.text_hashes import blocks, inverse_powers, mixed, powers
from statcanon.session import saved
from statcanon.sources.tables import read_table

LENGTH, ANCHOR = 200, 50
#: Anchors with one string up to which one task sorts them; beyond, their windows are counted by hash.
SORTED_TOGETHER = 50_000
#: Documents with marks up to which the marks are sent to the executors rather than the texts shuffled.
BROADCAST_ROWS = 500_000

RUNS = T.StructType().add("doc", "long").add("anchor", "integer").add("first", "integer").add("last", "integer").add("key", "long").add("whole", "long")
PLACE_BITS = np.uint64(28)


class Hashed:
    """Bytes with polynomial prefix sums: the hash of any stretch takes one subtraction."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(len(data)), out=self.sums[1:])

    def span(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * inverse_powers(len(self.data) + 1)[starts]

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Lengths of the common extensions from ``a`` and ``b``, up to ``limit``, by binary search."""
        found = np.zeros(len(a), np.int64)
        for bit in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
            fits = np.flatnonzero(found + (1 << bit) <= limit)
            x, y = a[fits] + found[fits], b[fits] + found[fits]
            found[fits[self.span(x, 1 << bit) == self.span(y, 1 << bit)]] += 1 << bit
        return found

    def checked(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """``length``, or less where the bytes differ in spite of equal hashes."""
        for i in range(int(length.max(initial=0))):
            at = np.flatnonzero(length > i)
            length[at[self.data[a[at] + i] != self.data[b[at] + i]]] = i
        return length


def suffix_order(text: Hashed, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many bytes each shares with the one before.

    A merge sort from the bottom up. All merges of a level run together: each suffix finds its rank in the sibling
    run by binary search, and each comparison finds the common extension by binary search over prefix hashes.
    """
    def below(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limit = np.minimum(lengths[a], lengths[b])
        shared = text.common(starts[a], starts[b], limit)
        inside = shared < limit
        last = len(text.data) - 1
        x, y = (text.data[np.minimum(starts[s] + shared, last)] for s in (a, b))
        return np.where(inside, x < y, (lengths[a] < lengths[b]) | (lengths[a] == lengths[b]) & (a < b))

    n, width = len(starts), 1
    order = np.arange(n)
    while width < n:
        place = np.arange(n)
        run = place // width
        sibling = (run ^ 1) * width
        low, high = np.minimum(sibling, n), np.minimum(sibling + width, n)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            after = below(order[middle], order[open_])
            low[open_[after]] = middle[after] + 1
            high[open_[~after]] = middle[~after]
        merged = np.empty(n, order.dtype)
        merged[(run & ~1) * width + place % width + low - np.minimum(sibling, n)] = order
        order, width = merged, 2 * width
    a, b = order[:-1], order[1:]
    limit = np.minimum(lengths[a], lengths[b])
    return order, np.concatenate([[0], text.checked(starts[a], starts[b], text.common(starts[a], starts[b], limit))])


def anchored(docs: np.ndarray, texts: list[str], length: int) -> Iterator[pd.DataFrame]:
    """The anchors of each text: place, first and last window that chose it, hashes of its string and of all of them.

    They come for a block of texts at a time, as columns, since a text has one for every few dozen bytes.
    """
    reach = length - ANCHOR + 1
    for a, b in blocks(texts):
        raw = [t.encode("utf-8", "surrogatepass") for t in texts[a:b]]
        text = Hashed(np.frombuffer(b"".join(raw), np.uint8))
        n = len(text.data)
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in raw])])
        if n < length:
            continue
        strings = mixed(text.span(np.arange(n - ANCHOR + 1), ANCHOR))
        ranked = (strings >> PLACE_BITS << PLACE_BITS) | np.arange(len(strings), dtype=np.uint64)
        padded = np.full(-(-len(ranked) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(ranked)] = ranked
        rows = padded.reshape(-1, reach)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = n - length + 1
        chosen = (np.minimum(behind[:windows], ahead[reach - 1 : reach - 1 + windows]) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        found = []
        for i in range(len(raw)):
            start, end = int(bounds[i]), int(bounds[i + 1]) - length + 1
            if end <= start:
                continue
            own = chosen[start:end]
            first = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
            last = np.concatenate([first[1:], [len(own)]]) - 1
            place = own[first] - start
            whole = mixed(text.span(first + start, last - first + length) + ((place - first) * length + last - first).astype(np.uint64))
            found.append((np.full(len(place), docs[a + i]), place, first, last, strings[own[first]].view(np.int64), whole.view(np.int64)))
        if found:
            yield pd.DataFrame(dict(zip(RUNS.names, map(np.concatenate, zip(*found, strict=True)), strict=True)))


def repeated_windows(contexts: pd.DataFrame, length: int) -> np.ndarray:
    """For each context (bytes around an anchor) and distance of a window's start before it, whether it repeats here."""
    n = len(contexts)
    data = b"".join(contexts["bytes"])
    text, back = Hashed(np.frombuffer(data, np.uint8)), Hashed(np.frombuffer(data[::-1], np.uint8))
    sizes = contexts["bytes"].map(len).to_numpy()
    before = contexts["before"].to_numpy().astype(np.int64)
    start = np.cumsum(sizes) - sizes + before
    right, right_common = suffix_order(text, start, sizes - before)
    left, left_common = suffix_order(back, len(data) - start, before)
    repeated = np.zeros((n, length - ANCHOR + 1), bool)
    group = np.empty((2, n), np.int64)
    for distance in range(repeated.shape[1]):
        group[0, right] = np.cumsum(right_common < length - distance)
        group[1, left] = np.cumsum(left_common < distance)
        fits = np.flatnonzero((before >= distance) & (sizes - before >= length - distance))
        both = group[0, fits] * (n + 1) + group[1, fits]
        order = np.argsort(both, kind="stable")
        same = both[order[1:]] == both[order[:-1]]
        repeated[fits[order[1:][same]], distance] = True
        repeated[fits[order[:-1][same]], distance] = True
    return repeated


def sorted_groups(length: int):
    """Repeated stretches of window starts in contexts that arrive grouped by their anchors' strings."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            whole = rows["key"].to_numpy() != rows["key"].iloc[-1]
            held = rows[~whole]
            if whole.any():
                yield from stretches(rows[whole])
        if held is not None:
            yield from stretches(held)

    def stretches(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        marked = repeated_windows(rows, length)[:, ::-1]  # now by growing place
        edges = np.diff(np.pad(marked, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        base = rows["anchor"].to_numpy()[row] - (length - ANCHOR)
        yield pd.DataFrame({"doc": rows["doc"].to_numpy()[row], "first": base + first, "last": base + last})

    return found


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``doc`` with the first and last start of windows that occur elsewhere too.

    ``docs`` has ``doc``, a number that only copies of a text share, and ``text``.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from anchored(batch["doc"].to_numpy(), batch["text"].tolist(), length)

    with small_batches(docs.sparkSession):
        runs = saved(docs.select("doc", "text").mapInPandas(anchors, RUNS))
    shared = saved(runs.groupBy("key").count().where("count > 1"))
    near = saved(runs.join(shared, "key"))
    same = saved(near.groupBy("key", "whole").agg(F.count("*").alias("equal"), F.min(F.struct("doc", "anchor")).alias("one")))
    marked = near.join(same, ["key", "whole"])
    settled = marked.where("equal > 1").select("doc", "first", "last").distinct()
    wanted = saved(marked.where("equal = 1 or (one.doc = doc and one.anchor = anchor)")
                   .join(same.groupBy("key").agg(F.count("*").alias("kinds")), "key").where("kinds > 1")
                   .groupBy("doc").agg(F.collect_set(F.struct("anchor", "first", "last", "key", "kinds")).alias("runs")))
    cut = F.transform("runs", lambda r: F.struct(
        r["key"].alias("key"), r["kinds"].alias("kinds"), r["anchor"].alias("anchor"), (r["anchor"] - r["first"]).alias("before"),
        F.substring(F.col("data"), r["first"] + 1, r["last"] - r["first"] + length).alias("bytes")))
    contexts = saved(docs.select("doc", F.col("text").cast("binary").alias("data")).join(sent_if_small(wanted, BROADCAST_ROWS), "doc")
                     .select("doc", F.explode_outer(cut).alias("of")).select("doc", "of.*").dropDuplicates(["doc", "anchor"]))
    few = (contexts.where(F.col("kinds") <= SORTED_TOGETHER).repartition("key").sortWithinPartitions("key")
           .mapInPandas(sorted_groups(length), "doc long, first int, last int"))
    starts = F.sequence(F.lit(0), F.octet_length("bytes") - length)
    windows = (contexts.where(F.col("kinds") > SORTED_TOGETHER)
               .select("doc", F.explode_outer(F.transform(starts, lambda i: F.struct(
                   (F.col("anchor") - F.col("before") + i).alias("first"), F.unhex(F.md5(F.substring("bytes", i + 1, F.lit(length)))).alias("hash")))).alias("at"))
               .select("doc", "at.*"))
    many = windows.join(windows.groupBy("hash").count().where("count > 1"), "hash").select("doc", "first", F.col("first").alias("last"))
    return settled.union(few).union(many)


def cut_out(data: bytes, spans: list) -> bytes:
    """The bytes outside the spans (first, end), which are sorted and apart."""
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at:first])
        at = end
    return b"".join([*kept, data[at:]])


def remove_repeated(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """The documents with the UTF-8 bytes of their text left after removing every repeated string of ``length`` bytes.

    A byte goes if any string over it also starts anywhere else, in the same document or another, overlaps included.
    All copies go, the first as well. Adds ``kept`` (binary) and ``spans``, the maximal removed runs as (first, end).
    Null and empty texts and those shorter than ``length`` lose nothing. Equal texts are handled as one: all their
    bytes go if they are long enough.
    """
    same = document_key(F.lit(0), F.col(text))["text"].alias("doc")
    numbered = docs.select(same, F.col(text).alias("text")).where(F.octet_length("text") >= length)
    spans = T.ArrayType(T.ArrayType(T.IntegerType()))

    @F.pandas_udf(spans)
    def joined(first: pd.Series, last: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(first, last, strict=True):
            order = np.argsort(a, kind="stable")
            a, end = np.asarray(a)[order], np.maximum.accumulate(np.asarray(b)[order] + length)
            new = np.concatenate([[True], a[1:] > end[:-1]])
            out.append(np.stack([a[new], end[np.append(new[1:], True)]], axis=1).tolist())
        return pd.Series(out, dtype=object)

    @F.pandas_udf(T.BinaryType())
    def left(data: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([cut_out(x or b"", r if r is not None else []) for x, r in zip(data, removed, strict=True)], dtype=object)

    found = saved(repeated_stretches(numbered, length).groupBy("doc").agg(F.collect_list("first").alias("a"), F.collect_list("last").alias("b"))
                  .select("doc", joined("a", "b").alias("spans")))
    held = docs.select(F.struct(*[c for c in docs.columns if c not in ("spans", "kept")]).alias("row"), same, F.col(text).cast("binary").alias("data"))
    out = held.join(sent_if_small(found, BROADCAST_ROWS), "doc", "left")
    return out.select("row.*", "spans", left("data", "spans").alias("kept"))


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its size, what it loses to repeated strings of 200 bytes, and the digest of what is left."""
    left = remove_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
