"""A Merkle manifest of a dataset: one hash for all documents, and for each document a proof that it belongs to them.

Each document is a leaf. The documents of one source form a tree in which every three neighbours have one parent; the
roots of all sources form one more tree, whose root stands for the dataset. Trees are cut into blocks of neighbouring
leaves that end where subtrees end, so a task builds the whole subtree of a block and a source of any size is built by
many tasks. The blocks' roots are the leaves of the next, much smaller round.

To judge a document as it is now, the tree gets a new version for it: the version copies only the ancestors of the
changed leaf and shares all other nodes with the original. Within a block the copies are made in memory; above it, the
version goes on with the siblings that the upper rounds have found for the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcanon.operators.ranking import numbered
from statcanon.session import saved

FANOUT = 3
#: What a document's leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree string, at bigint, hash string"
PATH = "tree string, at bigint, before array<string>, after array<string>, subroot string"


def joined_hash(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it, so that no two rows read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """The subtree over the rows (at, hash) of one block, which has so many levels above its leaves if it is full."""

    def __init__(self, rows: pa.Table, height: int) -> None:
        self.rows = rows.sort_by("at")
        self.levels = [self.rows["hash"].to_pylist()]
        # A tree of one block ends where one node is left; any other block is raised to the level of its neighbours.
        whole = len(rows) < FANOUT**height and self.rows["at"][0].as_py() == 0
        while len(self.levels[-1]) > 1 if whole else len(self.levels) <= height:
            below = self.levels[-1]
            self.levels.append([joined_hash(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, at: int) -> Iterator[tuple[str, str]]:
        """For each level below the root, the hashes before and after the leaf's ancestor among its parent's children."""
        for level in self.levels[:-1]:
            first = at - at % FANOUT
            yield "".join(level[first:at]), "".join(level[at + 1 : first + FANOUT])
            at //= FANOUT


def copied_path(leaf: str, siblings: Iterable[tuple[str, str]]) -> str:
    """The root of the version in which a leaf has this hash: its ancestors are copied, all siblings shared."""
    for before, after in siblings:
        leaf = joined_hash((before, leaf, after))
    return leaf


def block_of(height: int) -> Column:
    return F.expr(f"at div {FANOUT**height}").alias("block")


def block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The next round: the root of each block of ``nodes`` (tree, at, hash)."""
    def built(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "at": [key[1].as_py()], "hash": [Block(rows, height).root]})

    return nodes.select("tree", "at", "hash").groupBy("tree", block_of(height)).applyInArrow(built, NODE)


def rounds_of(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the rounds above them, until each tree has one node left."""
    rounds = [nodes]
    while not rounds[-1].where("at > 0").isEmpty():
        rounds.append(saved(block_roots(rounds[-1], height)))
    return rounds


def sibling_paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """For each of ``nodes``, its siblings up to the root, given those of the blocks' roots (``above``)."""
    def extended(rows: pa.Table, upper: pa.Table) -> pa.Table:
        block, above = Block(rows, height), upper.to_pylist()[0]
        paths = [list(block.siblings(i)) for i in range(len(rows))]
        return pa.table({
            "tree": block.rows["tree"], "at": block.rows["at"],
            "before": pa.array([[b for b, _ in path] + above["before"] for path in paths], pa.list_(pa.string())),
            "after": pa.array([[a for _, a in path] + above["after"] for path in paths], pa.list_(pa.string())),
            "subroot": pa.array([above["subroot"]] * len(rows), pa.string())})

    blocks = above.withColumnRenamed("at", "block")
    return (nodes.select("tree", "at", "hash").groupBy("tree", block_of(height)).cogroup(blocks.groupBy("tree", "block"))
            .applyInArrow(extended, PATH))


def paths_below(rounds: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """The sibling paths of the second round's nodes, those of the last round's being ``paths``."""
    for nodes in reversed(rounds[1:-1]):
        paths = saved(sibling_paths(nodes, paths, height))
    return paths


def verified_documents(docs: DataFrame, fields: tuple[str, ...] = FIELDS, doc_id: str = "doc_id", source: str = "source",
                       found: str = "found", height: int = 7) -> DataFrame:
    """The manifest of ``docs``, and whether each document as it is found now still belongs to the dataset.

    ``found`` is a column of ``docs``: a struct of the ``fields`` as they are now, or null for a document that is
    known to be as it was. One row for each row of ``docs``:

    - ``leaf``, ``subroot`` and ``root``: the hashes of the document, its source and the dataset, all as they were;
    - ``proof_sha256``: the hash of all siblings on the way from the leaf to the root;
    - ``folded_root``: the root of the version that has the found document for a leaf;
    - ``verified``: whether that is the root.

    Documents are ordered by identifier, null first, then by leaf, so repeated rows are leaves of their own. Null
    values differ from empty ones. A null source is a source and comes first. Other columns are not read. A block has
    3^``height`` leaves; the result doesn't depend on it.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    now = F.when(F.col(found).isNotNull(), leaf_hash([F.col(found)[c] for c in fields]))
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    hashed = saved(docs.select(tree.alias("tree"), F.col(doc_id).alias("doc_id"), leaf_hash([F.col(c) for c in fields]).alias("hash"), now.alias("found")))
    leaves = saved(numbered(hashed, ["tree"], ["doc_id", "hash"], "place").withColumn("at", F.col("place") - 1))
    rounds = rounds_of(leaves, height)
    if len(rounds) == 1:
        rounds.append(leaves)  # no source has more than one document, so each leaf is its block's root

    subroots = saved(numbered(rounds[-1].select(F.col("tree").alias("source"), "hash"), [], ["source"], "place")
                     .select(F.lit("").alias("tree"), (F.col("place") - 1).alias("at"), "hash", "source"))
    top = rounds_of(subroots, height)
    last = top[-1].select("tree", "at", "hash").first()
    nothing = F.array().cast("array<string>")
    paths = top[-1].select("tree", "at", nothing.alias("before"), nothing.alias("after"), F.lit("").alias("subroot"))
    paths = paths_below([subroots, *top], paths, height)
    of_sources = subroots.join(paths.select("at", "before", "after"), "at").select(
        F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("at"), "before", "after", F.col("hash").alias("subroot"))

    def judged(rows: pa.Table, upper: pa.Table) -> pa.Table:
        block, above = Block(rows, height), upper.to_pylist()[0]
        upper_path = list(zip(above["before"], above["after"], strict=True))
        proofs, folded = [], []
        for i, (leaf, now) in enumerate(zip(block.levels[0], block.rows["found"].to_pylist(), strict=True)):
            path = [*block.siblings(i), *upper_path]
            proofs.append(joined_hash(x for both in path for x in both))
            folded.append(copied_path(now or leaf, path))
        return pa.table({"doc_id": block.rows["doc_id"], "leaf": block.rows["hash"], "subroot": pa.array([above["subroot"]] * len(rows), pa.string()),
                         "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    blocks = paths_below(rounds, of_sources, height).withColumnRenamed("at", "block")
    out = (leaves.select("tree", "at", "hash", "found", "doc_id").groupBy("tree", block_of(height))
           .cogroup(blocks.groupBy("tree", "block")).applyInArrow(judged, f"doc_id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string"))
    root = F.lit(last["hash"] if last else None).cast("string")
    return out.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
