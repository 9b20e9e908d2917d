"""Learned operators on held-out rows, page texts and nearest neighbours; all texts, pages and vectors are made up."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from statcanon.llm import language_id, neighbour_graph, page_text, toxicity

PAGE = """<html><head><title>T</title><script>var x="<p>no</p>"</script></head><body><div class="cookie-notice">We use cookies</div>
<header><a href=x>Home</a></header><nav><ul><li><a href=a>A</a></li><li><a href=b>B</a></li></ul></nav>
<article><h1>Title &amp; more</h1><p>One <i>two</i>
 three.<p>Next&nbsp;line {}</p><form>Sign up</form><div class=comments><p>A reader</p></div></article><aside>Side</aside><footer>F</footer></body></html>"""


def test_page_text(spark):
    pages = [(1, "http://h.example/1", PAGE.format("1")), (2, "http://h.example/2", PAGE.format("2")), (3, None, None), (4, "x", ""),
             (5, "http://g.example", "<p>Only a paragraph<p>and another")]
    out = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert out == {1: "Title & more\nOne two three.\nNext line 1", 2: "Title & more\nOne two three.\nNext line 2", 3: "", 4: "", 5: "Only a paragraph\nand another"}


def test_held_out_accuracy(spark, small_tables):
    folder = os.path.join(os.path.dirname(small_tables), "sf0.01")
    found = language_id.language_report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = toxicity.toxicity_report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scores.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 8)).astype(np.float32)
    vectors[50:70] = vectors[0]  # copies: ties go to the smaller identifier
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = neighbour_graph.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 400, 50):
        far = np.linalg.norm(vectors.astype(float) - vectors[q].astype(float), axis=1)
        far[q] = np.inf
        best = np.lexsort((np.arange(400), far))[:10].tolist()
        got = [r.vec_id for r in out if r.query_id == q]
        assert len(got) == 10 and q not in got
        hits += len(set(got) & set(best))
    assert hits >= 72


def test_neighbours_in_small_groups_far_apart(spark):
    """Groups of fewer vectors than are asked for: the rest has to come from other groups, and small tables give all they have."""
    draw = np.random.default_rng(4)
    for groups, size in ((2, 8), (30, 9), (1, 5)):
        vectors = np.concatenate([draw.normal(size=(size, 6)) + 1000 * g for g in range(1, groups + 1)]).astype(np.float32)
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
        found = neighbour_graph.nearest(table, F.col("vec_id") % 5 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
        assert len(found) == -(-len(vectors) // 5)
        for r in found:
            own = set(range(r.query_id // size * size, r.query_id // size * size + size)) - {r.query_id}
            assert len(r.ids) == min(10, len(vectors) - 1) and own <= set(r.ids)
