"""The whole cleaning of a small corpus; its texts and labels are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from statcanon.llm import byte_pairs


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    draw = random.Random(21)
    words = ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(3, 8))) for _ in range(2000)]
    say = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = {i: f"{say(30)}\n\nSubscribe now!\n{say(30)}" for i in range(40)}
    passage = say(20)
    texts |= {100: say(60), 102: f"{say(20)} {passage} {say(20)}", 103: None, 104: ""}
    texts[101] = texts[100] + " end"
    toxic = {i: f"{say(15)} you grubbish oaf you {say(15)}" for i in range(200, 320)}
    rows = [(i, t, None if t is None else len(t), i, "own", [i], 0.5) for i, t in (texts | toxic).items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, n_chars int, n_lines long, drops string, items array<long>, toxicity double"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in (*range(40), *toxic)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, passage, {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}


def test_each_stage_takes_effect_and_leaves_the_rest(cleaned):
    texts, passage, found = cleaned
    assert set(found) - {103, 104} == {*range(40), 100, 102}  # no toxic text, one of the near copies; empty texts are checked below
    assert all(found[i].text == texts[i].replace("Subscribe now!\n", "") for i in range(40))
    assert found[100].text == texts[100]
    assert passage not in found[102].text and len(found[102].text) >= len(texts[102]) - len(passage) - 2
    assert (found[103].text or "") == found[104].text == ""


def test_own_columns_and_tokens(cleaned):
    tokens = byte_pairs.token_bytes(byte_pairs.vocabulary())
    for i, r in cleaned[2].items():
        assert (r.n_lines, r.drops, r["items"], r.toxicity) == (i, "own", [i], 0.5)
        assert r.n_chars == (None if r.text is None else len(r.text))
        assert byte_pairs.joined(r.ids, tokens).decode() == (r.text or "")
