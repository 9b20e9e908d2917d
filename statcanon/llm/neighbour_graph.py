"""Approximate nearest neighbours through a neighbour graph built by NN-descent and searched greedily.

The graph starts from the best partners in random blocks. In each round every node brings together its neighbours and
those that point to it, and these learn of each other: neighbours of neighbours are likely neighbours. A search starts
at some nodes and keeps moving to the neighbours of the closest ones that it hasn't visited. Inside the graph vectors
are one byte a component; the distances that are returned are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from statcanon.session import saved
from statcanon.sources.tables import read_table

#: Neighbours of each node; nodes in a first block; rounds at most; share of new neighbours at which rounds end.
DEGREE, BLOCK, ROUNDS, SETTLED = 24, 256, 8, 0.02
#: Partners that a node learns of in one meeting, and those that it also learns of in its first block, however far they are.
TOLD, STRANGERS = 6, 2
#: Nodes that a search remembers, those it moves on from at once, and its moves at most.
BEAM, STEP, MOVES = 240, 40, 6


def finite(vector: Column) -> Column:
    """True for vectors that have a direction: some component other than 0, none null or infinite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(usable, F.lit(False)) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


@F.pandas_udf(T.BinaryType())
def coded(vectors: pd.Series) -> pd.Series:
    """A scale in four bytes and one byte for each component."""
    out = []
    for v in vectors:
        scale = np.abs(v).max() / 127
        out.append(np.float32(scale).tobytes() + np.rint(np.asarray(v, np.float64) / scale).astype(np.int8).tobytes())
    return pd.Series(out, dtype=object)


def decoded(codes: pd.Series) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8) * raw[:, :4].copy().view(np.float32)


@F.pandas_udf(T.FloatType())
def near(a: pd.Series, b: pd.Series) -> pd.Series:
    """Distances between coded vectors."""
    return pd.Series(np.linalg.norm(decoded(a) - decoded(b), axis=1).astype(np.float32))


def strangers(block: pd.DataFrame) -> pd.DataFrame:
    """Each node of a first block with the next ones in a ring, so that the graph connects even small groups far apart."""
    block = block.sort_values("node")
    vectors, node = decoded(block["code"]), block["node"].to_numpy()
    found = []
    for step in range(1, min(STRANGERS, len(node) - 1) + 1):
        distance = np.linalg.norm(vectors - np.roll(vectors, -step, axis=0), axis=1).astype(np.float32)
        found.append(pd.DataFrame({"node": node, "other": np.roll(node, -step), "distance": distance}))
    return pd.concat(found) if found else pd.DataFrame({"node": node[:0], "other": node[:0], "distance": np.zeros(0, np.float32)})


def grouped_meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partners that the members of each meeting learn of.

    Rows (meeting, node, code, fresh, worst) arrive grouped by meeting. Two members are compared if either is fresh, and
    a node is told of its closest partners if they are closer than the worst neighbour it has.
    """
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        whole = (rows["meeting"] != rows["meeting"].iloc[-1]).to_numpy()
        held = rows[~whole]
        if whole.any():
            yield told(rows[whole])
    if held is not None:
        yield told(held)


def told(rows: pd.DataFrame) -> pd.DataFrame:
    vectors, node = decoded(rows["code"]), rows["node"].to_numpy()
    fresh, worst = rows["fresh"].to_numpy(), rows["worst"].to_numpy()
    edges = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
    out = []
    for a, b in zip([0, *edges], [*edges, len(rows)], strict=True):
        own = vectors[a:b]
        squares = (own * own).sum(axis=1)
        distance = np.sqrt(np.maximum(squares[:, None] + squares - 2 * own @ own.T, 0))
        distance[~(fresh[a:b, None] | fresh[a:b])] = np.inf
        distance[node[a:b, None] == node[a:b]] = np.inf
        n = min(TOLD, b - a)
        best = np.argpartition(distance, n - 1, axis=1)[:, :n]
        found = np.take_along_axis(distance, best, axis=1)
        at, which = np.nonzero(found < worst[a:b, None])
        out.append((node[a:b][at], node[a:b][best[at, which]], found[at, which]))
    columns = [np.concatenate(x) for x in zip(*out, strict=True)]
    return pd.DataFrame({"node": columns[0], "other": columns[1], "distance": columns[2].astype(np.float32)}).drop_duplicates(["node", "other"])


def closest(edges: DataFrame, n: int, *first: str) -> DataFrame:
    """The ``n`` closest rows of each node."""
    order = Window.partitionBy(*first).orderBy("distance", "other")
    return edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def meet(rows: DataFrame) -> DataFrame:
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(grouped_meetings, "node long, other long, distance float")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``node``, ``other``, ``distance``: the approximate nearest neighbours of all ``nodes`` (node, code)."""
    blocks = nodes.count() // BLOCK + 1
    first = [nodes.select((F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(blocks)) * 2 + turn).alias("meeting"), "node", "code",
                          F.lit(True).alias("fresh"), F.lit(float("inf")).cast("float").alias("worst")) for turn in range(2)]
    ring = first[0].select("meeting", "node", "code").groupBy("meeting").applyInPandas(strangers, "node long, other long, distance float")
    known = meet(first[0].union(first[1])).union(ring).groupBy("node", "other").agg(F.min("distance").alias("distance"))
    edges = saved(closest(known, DEGREE, "node").withColumn("fresh", F.lit(True)))
    total = edges.count()
    for _ in range(ROUNDS):
        back = closest(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance", "fresh"), DEGREE, "node")
        members = (edges.union(back).groupBy(F.col("node").alias("meeting"), F.col("other").alias("node")).agg(F.max("fresh").alias("fresh")))
        worst = edges.groupBy("node").agg(F.when(F.count("*") == DEGREE, F.max("distance")).otherwise(float("inf")).cast("float").alias("worst"))
        rows = members.join(nodes.select("node", "code").join(worst, "node"), "node").select("meeting", "node", "code", "fresh", "worst")
        every = edges.withColumn("fresh", F.lit(False)).union(meet(rows).withColumn("fresh", F.lit(True)))
        edges = saved(closest(every.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh")), DEGREE, "node"))
        if edges.where("fresh").count() <= SETTLED * total:
            break
    return edges.drop("fresh")


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, starts: DataFrame) -> DataFrame:
    """``query``, ``other`` and ``distance`` of up to BEAM nodes near each query.

    ``queries`` has ``query`` and ``code``, ``starts`` has ``query`` and ``other``, the nodes where its search begins.
    """
    def measured(places: DataFrame) -> DataFrame:
        codes = places.join(nodes.select(F.col("node").alias("other"), F.col("code").alias("of_other")), "other").join(queries, "query")
        return codes.select("query", "other", near("code", "of_other").alias("distance"), F.lit(False).alias("left"))

    beam = saved(measured(starts))
    for _ in range(MOVES):
        front = closest(beam.where("not left"), STEP, "query").select("query", F.col("other").alias("node"))
        ahead = front.join(graph.select("node", "other"), "node").select("query", "other").distinct().join(beam, ["query", "other"], "left_anti")
        left = beam.join(front.select("query", F.col("node").alias("other"), F.lit(True).alias("now")), ["query", "other"], "left")
        left = left.select("query", "other", "distance", (F.col("left") | F.col("now").isNotNull()).alias("left"))
        beam = saved(closest(left.union(measured(ahead)), BEAM, "query"))
        if beam.where("not left").isEmpty():
            break
    return beam.drop("left")


def nearest(vectors: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``vectors`` that ``queries`` selects.

    ``query_id``, ``rank`` (from 1), the neighbour's ``vec_id`` and ``score``, the Euclidean distance in double precision;
    ties go to the smaller identifier. Rows without an identifier, and vectors that are null, zero or hold a null or
    non-finite component take no part, and neither do those of another length than most. Copies of a vector are one
    node of the graph, which keeps its k + 1 smallest identifiers. Every row is indexed; an empty table gives no rows.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & finite(F.col("vector")))
    size = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (size[0] if size else 0))
    ranked = usable.distinct().withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    nodes = saved(ranked.where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                  .select(F.col("ids")[0].alias("node"), "ids", "vector", coded("vector").alias("code")))
    graph = neighbour_graph(nodes)
    asked = vectors.where(queries).select(F.col(vec_id).cast("long").alias("query"), F.col(vector).alias("own")).distinct()
    asked = saved(asked.join(nodes.select(F.col("vector").alias("own"), "node", "code"), "own"))
    starts = asked.select("query", "node").join(graph, "node").select("query", "other").union(asked.select("query", F.col("node").alias("other")))
    found = search(graph, nodes, asked.select("query", "code"), starts)
    exact = (found.select("query", F.col("other").alias("node")).join(nodes.select("node", "ids", "vector"), "node")
             .join(asked.select("query", "own"), "query"))
    squares = F.zip_with("vector", "own", lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    rows = (exact.withColumn("score", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x)))
            .select(F.col("query").alias("query_id"), F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
