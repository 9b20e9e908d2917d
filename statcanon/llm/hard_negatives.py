"""Hard negatives for training an embedding model: rows of another label that score almost as high as a positive.

Scores are computed block by block, anchors against all rows. Each block returns only what can still count: first the
best positives of every anchor, and then, as these set the windows in which negatives are wanted, each window's first
negatives. The pairs left are shuffled once with a secondary sort: to partitions by anchor, and within a partition by
(anchor, descending score, identifier). One pass over the sorted rows then opens a window at each positive and emits
the negatives that fall into it, so no task ever holds an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcanon.session import saved

#: Steps into which one unit of a component is cut, so that scores are whole numbers and equal everywhere.
STEPS = 256
#: Components of this size or more would overflow a score.
LARGEST = float(1 << 16)
#: Anchors and rows of a block, and anchors scored at a time.
BLOCK, SLICE = 8192, 256


def quantised(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("double"))


def usable(vector: Column) -> Column:
    """True for a vector of numbers that are all finite and small enough."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False))), F.lit(False))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of so many components, shorter ones filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products of slices of the anchors with all rows, exact."""
    if not len(anchors) or not len(rows):
        return
    width = max(pc.max(pc.list_value_length(side["vector"])).as_py() for side in (anchors, rows))
    a, b = matrix(anchors["vector"], width), matrix(rows["vector"], width)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= 1 << 53:
        a, b = a.astype(np.int64), b.astype(np.int64)
    for first in range(0, len(a), SLICE):
        at = slice(first, first + SLICE)
        yield at, (a[at] @ b.T).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``n`` highest allowed scores, earlier columns first among equal ones."""
    width = scores.shape[1]
    n = min(n, width)
    if np.abs(scores).max(initial=0) < (1 << 62) // width:
        order = np.where(allowed, np.arange(width) - scores * width, np.iinfo(np.int64).max)
        columns = np.argpartition(order, n - 1, axis=1)[:, :n]
    else:
        columns = np.argsort(np.where(allowed, -scores, np.iinfo(np.int64).max), axis=1, kind="stable")[:, :n]
    at = np.repeat(np.arange(len(scores)), n), columns.ravel()
    chosen = allowed[at]
    return at[0][chosen], at[1][chosen]


def pairs(anchors: pa.Table, rows: pa.Table, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    """Found (anchor, row, score) triples as a table of identifiers."""
    a, b, score = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    return pa.table({"anchor_id": anchors["vec_id"].take(pa.array(a)), "vec_id": rows["vec_id"].take(pa.array(b)), "score": pa.array(score, pa.int64())})


def best_positives(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each anchor's ``n`` best other rows of its label in a block."""
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, out = rows.sort_by("vec_id"), []
        ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
        for at, scores in scored(anchors, rows):
            part = anchors[at]
            same = (part["label"].to_numpy()[:, None] == labels) & (part["vec_id"].to_numpy()[:, None] != ids)
            a, b = best(scores, same, n)
            out.append((a + at.start, b, scores[a, b]))
        return pairs(anchors, rows, out)

    return found


def in_window(negative: np.ndarray | int, positive: np.ndarray | int, low: int, high: int) -> np.ndarray | bool:
    """Whether the negative's score is from ``low`` to ``high`` per cent of the positive's."""
    return (low * positive <= 100 * negative) & (100 * negative <= high * positive)


def window_negatives(n: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor the first ``n`` rows of a block, of other labels, in the window of each of its ``bars``."""
    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows, out = rows.sort_by("vec_id"), []
        labels = rows["label"].to_numpy()
        for at, scores in scored(anchors, rows):
            part, chosen = anchors[at], np.zeros(scores.shape, bool)
            other = part["label"].to_numpy()[:, None] != labels
            for bars in matrix(part["bars"], pc.max(pc.list_value_length(part["bars"])).as_py()).astype(np.int64).T:
                # A missing bar is 0 and would admit scores of 0; the last pass finds no window for those.
                chosen[best(scores, other & in_window(scores, bars[:, None], low, high), n)] = True
            a, b = np.nonzero(chosen)
            out.append((a + at.start, b, scores[a, b]))
        return pairs(anchors, rows, out)

    return found


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its best positives, the first negatives that score a little lower.

    A score is the inner product with the anchor, both vectors cut to whole 256ths. Higher scores come first, then
    smaller identifiers. The ``positives`` of an anchor (rows of ``vectors`` where ``anchor`` holds) are its first
    other rows of the same label; the ``negatives`` of a positive are the first rows of other labels whose score is
    from ``low`` to ``high`` per cent of the positive's. Fewer come where fewer exist. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null identifier, label or vector take no part, nor do those with a component that is null, not finite
    or 65,536 or more in size. Empty vectors score 0; of vectors of different length, the common components count.
    Rows that repeat an identifier count once, with the smallest label and vector. Other columns are not read.
    """
    given = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector)))
    parts = F.struct(F.col(label).alias("label"), quantised(F.col(vector)).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = saved(given.select(F.col(vec_id).cast("bigint").alias("vec_id"), parts.alias("of"))
                 .groupBy("vec_id").agg(F.min("of").alias("of")).select("vec_id", "of.*"))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = -(-n_rows // block) or 1, -(-n_anchors // block) or 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        """The side's rows in blocks, with a copy for each block of the other side."""
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own)
        copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1).cast("bigint"))).alias(other)
        return side.select("*", own_block, copies).groupBy("anchor_block", "row_block")

    def over_blocks(anchors: DataFrame, job: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        return dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(
            dealt(rows.drop("anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks)).applyInArrow(job, "anchor_id bigint, vec_id bigint, score bigint")

    anchors = saved(rows.where("anchor").drop("anchor"))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = saved(over_blocks(anchors, best_positives(positives)).withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).drop("place"))
    bars = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.col("score").cast("double")).alias("bars"))
    rivals = over_blocks(anchors.join(bars, "vec_id"), window_negatives(negatives, low, high))

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_id, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, rival, row in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "rival", "vec_id")), strict=True):
                if anchor != anchor_id:
                    anchor_id, windows = anchor, []
                if not rival:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, top, n = window
                    if n < negatives and in_window(score, top, low, high):
                        window[2] += 1
                        out.append((anchor, positive, n + 1, row, top, score))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    # A positive comes before a negative of its score: both may be 0.
    keyed = chosen.withColumn("rival", F.lit(False)).union(rivals.withColumn("rival", F.lit(True)))
    return (keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "rival", "vec_id")
            .mapInArrow(mined, ", ".join(f"{n} {'int' if n == 'rank' else 'bigint'}" for n in names)))
