"""Near-duplicate documents, found by an LSH forest over their word shingles and confirmed on whole shingle sets.

Each document has several signatures of eight minimum hashes. Every signature is one sorted order of all documents,
in which near duplicates lie close together: the longer the common prefix of two signatures, the more alike the
documents. A document is compared with its next neighbours in every order as long as they share a short prefix. In
a sparse region that is everyone with the prefix; in a dense one the neighbours are those with the longest common
prefix, so the depth of a comparison follows the density and no group is ever paired with itself.

Where more documents share a prefix than are compared, such as pages with much common boilerplate, the orders alone
would miss pairs. There the search goes deeper, region by region: first to the most typical documents, which link most
of a family at once, and then, for what is still apart, to all that share one of its rarest shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statcanon.llm.components import components
from statcanon.llm.documents import document_key, sent_if_small, small_batches
from statcanon.llm.text_hashes import blocks, mixed, shingle_sets
from statcanon.session import saved
from statcanon.sources.tables import read_table

ORDERS, DEPTH = 24, 8
#: Bytes of a signature that neighbours must share: four values of two bytes.
SHARED = 8
#: Neighbours after each document in an order with which it is compared.
REACH = 2
#: How far the share of equal signature values may lie below the threshold: five standard deviations of it.
SLACK = 0.13
#: Slots in which shingles are counted to tell rare ones from common ones.
SLOTS = 1 << 18
#: Rows of a list of identifiers up to which it is sent to all executors.
BROADCAST_ROWS = 2_000_000

DESCRIPTION = T.StructType().add("n", "long").add("digest", "binary").add("signature", "binary")
_FACTORS = mixed(np.arange(1, ORDERS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """The minimum hashes of a set, two bytes each, one order after the other."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[None, i : i + 512] * _FACTORS[:, None]).min(axis=1), out=least)
    return (mixed(least) & np.uint64(0xFFFF)).astype(">u2").tobytes()


@F.pandas_udf(DESCRIPTION)
def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size, digest and signature of each text's shingle set."""
    for texts in batches:
        rows = [(len(s), hashlib.md5(s).digest() if len(s) else None, signature(s) if len(s) else None)
                for s in shingle_sets(texts.tolist())]
        yield pd.DataFrame(rows, columns=["n", "digest", "signature"])


@F.pandas_udf(T.BinaryType())
def packed_shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([s.tobytes() for s in shingle_sets(texts.tolist())], dtype=object)


@F.pandas_udf(T.DoubleType())
def equal_share(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal values in pairs of signatures."""
    values = [np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b)]
    return pd.Series((values[0] == values[1]).mean(axis=1))


@F.pandas_udf(T.LongType())
def common(a: pd.Series, b: pd.Series) -> pd.Series:
    """Sizes of the intersections of pairs of shingle sets."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b, strict=True)])


def neighbours(reach: int, rim: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pairs of sorted rows (place, node, group) within reach that share the order and the prefix but not the group.

    With ``rim``, a partition's first and last rows are returned as well, without a partner: they may have
    neighbours in the next partitions.
    """
    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if rim and held is None:
                yield batch.head(reach).assign(other=None)
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            new = len(rows) - len(batch)
            prefix = np.array([p[: SHARED + 1] for p in rows["place"]], dtype=f"S{SHARED + 1}")
            node, group = rows["node"].to_numpy(), rows["group"].to_numpy()
            for step in range(1, min(reach, len(rows) - 1) + 1):
                at = np.flatnonzero((prefix[step:] == prefix[:-step]) & (group[step:] != group[:-step]))
                at = at[at + step >= new]
                yield pd.DataFrame({"place": None, "node": node[at], "group": group[at], "other": node[at + step]})
            held = rows.tail(reach)
        if rim and held is not None:
            yield held.assign(other=None)

    return paired


def candidate_pairs(nodes: DataFrame, reach: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ``nodes`` (node, group, signature) of different groups that are near in any order."""
    kind = nodes.schema["node"].dataType.simpleString()
    layout = f"place binary, node {kind}, group {kind}, other {kind}"
    places = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: F.concat(
        F.unhex(F.lpad(F.hex(i), 2, "0")), F.substring("signature", i * 2 * DEPTH + 1, F.lit(2 * DEPTH))))
    ordered = (nodes.select(F.explode(places).alias("place"), "node", "group").repartitionByRange("place", "node")
               .sortWithinPartitions("place", "node"))
    found = saved(ordered.mapInPandas(neighbours(reach, rim=True), layout))
    rims = (found.where("other is null").select("place", "node", "group").distinct()
            .repartition(F.substring("place", 1, SHARED + 1)).sortWithinPartitions("place", "node"))
    pairs = found.where("other is not null").union(rims.mapInPandas(neighbours(reach, rim=False), layout))
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).where("a < b").distinct()


def crowded_nodes(nodes: DataFrame, reach: int) -> DataFrame:
    """The ``nodes`` (node, group, signature) that share a prefix with more others, not all of one group, than ``reach`` covers."""
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: F.concat(
        F.unhex(F.lpad(F.hex(i), 2, "0")), F.substring("signature", i * 2 * DEPTH + 1, F.lit(SHARED))))
    at = nodes.select(F.explode(prefixes).alias("prefix"), "node", "group")
    full = saved(at.groupBy("prefix").agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most"))
                 .where((F.col("n") > reach + 1) & (F.col("least") < F.col("most"))).select("prefix"))
    return saved(at.join(sent_if_small(full, BROADCAST_ROWS), "prefix", "left_semi").select("node", "group").distinct())


def slot_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``set`` fall into each slot."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for first, last in blocks(batch["set"].tolist(), 4 * SLOTS):
                shingles = np.frombuffer(b"".join(batch["set"].iloc[first:last]), np.uint64)
                total += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield pd.DataFrame({"slot": np.flatnonzero(total), "n": total[total > 0]})

    found = sets.select("set").mapInPandas(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(SLOTS, np.int64)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def packed_sets(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``set``, its packed shingles, for each of ``nodes``, which may repeat; ``docs`` has their texts.

    Sets are made before rows of one node are dropped, so few Python tasks are needed however many partitions a shuffle has.
    """
    with small_batches(docs.sparkSession):
        return saved(docs.join(sent_if_small(nodes, BROADCAST_ROWS), "node", "left_semi")
                     .select("node", packed_shingles("text").alias("set")).dropDuplicates(["node"]))


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """For each node of ``sets``: ``n``, the size of its set, and ``rare``, the shingles by which any similar set can be found.

    Two similar sets share at least ``percent`` of either one. With the shingles of both in one order, they then share
    one of the first that are left over from that part and one more. Rare shingles come first, so few others do.
    """
    with small_batches(sets.sparkSession):
        counts = slot_counts(sets)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def rarest(packed: pd.Series) -> pd.Series:
        out = []
        for x in packed:
            shingles = np.frombuffer(x, np.uint64)
            order = np.argsort(counts[(shingles % np.uint64(SLOTS)).astype(np.int64)], kind="stable")
            out.append(shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]].view(np.int64))
        return pd.Series(out, dtype=object)

    with small_batches(sets.sparkSession):
        return saved(sets.select("node", (F.octet_length("set") / 8).cast("long").alias("n"), rarest("set").alias("rare")))


def typical_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of each node with the most typical one of its region, by ``keys`` (shingle, node, group, n, pos).

    Documents made from one text differ from it by rare shingles of their own. So of all nodes with a shingle, the one
    with the fewest rarer shingles is closest to that text, and to most others. Each node is paired with that one and
    with the most typical of all other groups, whatever the size of the region.
    """
    place = F.struct("pos", "n", "node", "group")
    first = keys.groupBy("shingle").agg(F.min(place).alias("hub"))
    both = keys.join(first, "shingle")
    second = both.where(F.col("group") != F.col("hub.group")).groupBy("shingle").agg(F.min(place).alias("hub"))
    return (both.select("node", "group", "hub").union(keys.join(second, "shingle").select("node", "group", "hub"))
            .where(F.col("group") != F.col("hub.group"))
            .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())


def rare_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of nodes of different groups, with all that are similar enough, by the same ``keys``."""
    a, b = (keys.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "group", "n", "pos")]) for x in "ab")
    # What both have from their first common shingle on must be enough for the similarity.
    enough = (100 + percent) * F.least(F.expr("n_a - pos_a"), F.expr("n_b - pos_b")) >= percent * F.expr("n_a + n_b")
    return (a.join(b, "shingle").where("node_a < node_b and group_a != group_b").where(enough)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def linked_pairs(candidates: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int, sets: DataFrame | None = None) -> DataFrame:
    """The candidate pairs whose whole shingle sets are similar enough.

    The sets are those of ``sets`` (node, set), if given, and made from the nodes' texts in ``docs`` otherwise.
    """
    sides = [nodes.select(F.col("node").alias(x), F.col("signature").alias(f"of_{x}")) for x in "ab"]
    likely = saved(candidates.join(sides[0], "a").join(sides[1], "b")
                   .where(equal_share("of_a", "of_b") >= percent / 100 - SLACK).select("a", "b"))
    wanted = likely.select(F.col("a").alias("node")).union(likely.select("b"))
    if sets is None:
        sets = packed_sets(wanted, docs)
    else:
        sets = sets.join(sent_if_small(wanted, BROADCAST_ROWS), "node", "left_semi")
    both = likely.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
    sizes = (F.octet_length("set_a") + F.octet_length("set_b")) / 8
    with small_batches(docs.sparkSession):
        return saved(both.withColumn("common", common("set_a", "set_b"))
                     .where(100 * F.col("common") >= percent * (sizes - F.col("common"))).select("a", "b"))


def linked_groups(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all linked ``nodes`` (node, signature).

    A first pass compares only the closest neighbours, which joins most of each group. Regions too crowded for that are
    searched more deeply: every document there is compared with the most typical ones, until that joins no more
    groups, and what is apart even then with all that share a rare shingle.
    """
    def grouped(links: DataFrame) -> DataFrame:
        return saved(nodes.join(links, "node", "left").select("node", F.coalesce("component", "node").alias("group"), "signature"))

    links = linked_pairs(candidate_pairs(nodes.withColumn("group", F.col("node")), REACH), nodes, docs, percent)
    found = components(links)
    crowded = crowded_nodes(grouped(found), REACH).select("node")
    if crowded.isEmpty():
        return found
    sets = packed_sets(crowded, docs)
    rare = rare_shingles(sets, percent)

    def keys() -> DataFrame:
        """The crowded nodes' rare shingles, with the groups found so far."""
        groups = rare.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("group"), "n", "rare")
        return saved(groups.select("node", "group", "n", F.posexplode("rare").alias("pos", "shingle")))

    tried = None
    while True:
        pairs = typical_pairs(keys())
        pairs = saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        new = linked_pairs(pairs, nodes, docs, percent, sets)
        if new.isEmpty():
            break
        tried = pairs if tried is None else tried.union(pairs)
        links = links.union(new)
        found = components(links)
    new = linked_pairs(rare_pairs(keys(), percent), nodes, docs, percent, sets)
    return found if new.isEmpty() else components(links.union(new))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` between their five-word shingles.

    One row for each document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest identifier it is linked
    with, directly or through others), ``kept`` (true for that document) and ``key`` (see ``document_key``).
    Documents with equal sets are one node of the graph, so a group of copies costs no pairs. Null and empty texts,
    and those of white space, have no shingles and stand alone. Repeated rows get equal results. A row without an
    identifier belongs to its group but can't represent it; if nobody can, ``component_id`` is null and all are kept.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), document_key(F.col(doc_id), F.col(text)).alias("key"), described(text).alias("of"))
    with small_batches(docs.sparkSession):
        marked = saved(own.select("doc_id", "key", "of.*"))
    nodes = saved(marked.where("digest is not null").groupBy("digest")
                  .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")).where("node is not null"))
    found = linked_groups(nodes.select("node", "signature"), docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")), percent)
    groups = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (marked.join(groups, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"), "key"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that a near duplicate with a smaller identifier represents; columns as they are."""
    dropped = near_duplicate_groups(docs, percent, doc_id, text).where("not kept").select("key").distinct()
    held = docs.select(F.struct("*").alias("row"), document_key(F.col(doc_id), F.col(text)).alias("key"))
    return held.join(dropped, "key", "left_anti").select("row.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the group of near duplicates it belongs to, at a similarity of 85 per cent."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85).drop("key")
