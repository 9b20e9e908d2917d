from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from statcanon.llm.dataset_manifest import FIELDS, verified_documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    texts = [None if v is None else str(v) for v in row]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_tree(nodes):
    """The root over all nodes, and each node's siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append((nodes[first:i], nodes[i + 1 : first + 3]))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_manifest(rows, changed):
    """Rows of the result for documents with unique identifiers, the trees built without blocks."""
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf_of(r) for r in sources[s]]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    out = {}
    for top, s in zip(tops, names):
        for row, path in zip(sources[s], trees[s][1]):
            way = path + top
            folded = leaf_of(changed.get(row[0], row))
            for before, after in way:
                folded = digest(*before, folded, *after)
            proof = digest(*[x for before, after in way for x in before + after])
            out[row[0]] = (leaf_of(row), trees[s][0], root, proof, folded, folded == root)
    return out


def documents(sizes):
    rows = [(i * 7 % 1009 + 1000 * k, source, None if i % 5 == 0 else "de", i, f"line {i}\nübrig {k}" if i % 4 else None)
            for k, (source, n) in enumerate(sizes) for i in range(n)]
    return rows + [(None, "b", None, None, "")]


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_matches_trees_built_without_blocks(spark, height):
    """With small blocks, sources and the tree of sources need several rounds."""
    rows = documents([(None, 1), ("", 2), ("a", 3), ("b", 90), ("ä", 28), ("z", 9), ("zz", 10)])
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string").repartition(5)
    now = F.struct(*FIELDS[:-1], F.replace("text", F.lit("\n"), F.lit("")).alias("text"))
    given = frame.withColumn("found", F.when(F.col("doc_id") % 2 == 0, now)).withColumn("tree", F.lit(1)).withColumn("at", F.lit("x"))
    changed = {r[0]: (*r[:4], r[4] and r[4].replace("\n", "")) for r in rows if r[0] is not None and r[0] % 2 == 0}
    found = {r.doc_id: tuple(r)[1:] for r in verified_documents(given, height=height).collect()}
    assert found == plain_manifest(rows, changed)
    assert {v[5] for v in found.values()} == {True, False}


def test_repeated_rows_single_documents_and_empty_tables(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string, found struct<doc_id:bigint,source:string,lang:string,n_chars:bigint,text:string>"
    row = (1, "a", None, None, "x", None)
    assert verified_documents(spark.createDataFrame([], schema)).count() == 0
    one = verified_documents(spark.createDataFrame([row], schema)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified
    two = verified_documents(spark.createDataFrame([row, row, (None, None, None, None, None, None)], schema)).collect()
    assert len(two) == 3 and all(r.verified for r in two)
    assert len({r.proof_sha256 for r in two if r.doc_id}) == 1
