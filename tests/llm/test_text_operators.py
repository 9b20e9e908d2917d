"""Text operators against plain versions of what they compute."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken

from statcanon.llm import byte_pairs, components, decontamination, line_dedup, near_duplicates, repeated_passages, toxicity
from statcanon.llm.text_hashes import shingle_sets
from statcanon.session import saved


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_tokens_equal_the_reference_library(spark, docs):
    ranks = byte_pairs.vocabulary()
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    once = byte_pairs.encode_and_decode(docs, ranks)
    assert once.columns == [*docs.columns, "ids", "decoded"]
    assert once.exceptAll(byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)).isEmpty() and once.count() == docs.count()
    encoder, draw = byte_pairs.Encoder(ranks), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "e", "the", " ", "  ", "\n", " ", "é", "1", "'s", ".", "日"]) for _ in range(draw.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.encode_ordinary(text)


def test_rare_pieces_are_merged_together(monkeypatch):
    """Made-up words that occur once, of several scripts and lengths: only the very long ones are merged on their own."""
    alone, merge = [], byte_pairs.merge
    monkeypatch.setattr(byte_pairs, "merge", lambda piece, ranks: alone.append(piece) or merge(piece, ranks))
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 500)
    ranks, draw = byte_pairs.vocabulary(), random.Random(2)
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    word = lambda n: "".join(draw.choice("aeinorsté日本語ж") for _ in range(n))
    texts = [" ".join(word(draw.randint(1, 60)) for _ in range(100)) for _ in range(20)] + [None, "", word(400)]
    encoder = byte_pairs.Encoder(ranks)
    for some in (texts[:5], texts[3:], texts):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(some)] == [known.encode_ordinary(t or "") for t in some]
    assert {*alone} == {texts[-1].encode()}


def test_shared_lines(docs, texts):
    key = lambda line: lower(line.strip(line_dedup.WHITE_SPACE))
    counts = collections.Counter(k for _, t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    want = sorted((str(i), "\n".join(x for x in (t or "").split("\n") if counts[key(x)] < 10)) for i, t in texts)
    out = line_dedup.drop_shared_lines(docs)
    assert set(docs.columns) < set(out.columns)
    assert sorted((str(r.doc_id), r.text or "") for r in out.collect()) == want
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_blank_lines_are_never_shared(spark):
    rows = [(i, f"first {i}\n\nthird {i}\n \t") for i in range(10)] + [(10 + i, "") for i in range(10)] + [(20 + i, None) for i in range(10)]
    out = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out) == [(i, t, 4 if t else 1, 0) for i, t in rows]


@pytest.mark.parametrize("short", [False, True])
def test_benchmark_passages(spark, docs, texts, short):
    words = lambda t: re.findall(decontamination.WORDS, lower(t))
    items = [(1, " ".join(words(texts[5][1])[20:45])), (2, texts[0][1].split("\n")[3]), (3, None), (4, "")] + ([(5, "Word word word")] if short else [])
    windows = {tuple(w[s : s + 10]) for _, t in items for w in [words(t)] if w for s in range(max(len(w) - 9, 1))}
    found = decontamination.remove_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = next(t for i, t in texts if i == row.doc_id)
        own = words(text)
        hit = {p for n in {len(w) for w in windows} for s in range(len(own) - n + 1) if tuple(own[s : s + n]) in windows for p in range(s, s + n)}
        assert words(row.text) == [w for p, w in enumerate(own) if p not in hit]
        assert hit or row.text == text


def test_repeated_strings(docs, texts):
    length = 120
    raw = [(t or "").encode() for _, t in texts]
    counts = collections.Counter(b[p : p + length] for b in raw for p in range(len(b) - length + 1))
    want = []
    for (i, _), b in zip(texts, raw, strict=True):
        gone = {q for p in range(len(b) - length + 1) if counts[b[p : p + length]] > 1 for q in range(p, p + length)}
        want.append((str(i), bytes(x for q, x in enumerate(b) if q not in gone)))
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in repeated_passages.remove_repeated(docs, length).collect()) == sorted(want)


def test_near_duplicate_groups(docs, texts):
    sets = dict(zip([i for i, _ in texts], [set(s.tolist()) for s in shingle_sets([t for _, t in texts])], strict=True))
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in ids):
            break
    for row in near_duplicates.near_duplicate_groups(docs).collect():
        assert row.component_id == (group[5] if row.doc_id is None else group[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id) and row.n_shingles == len(sets[row.doc_id])


@pytest.mark.parametrize("size", [300, 3000])
def test_near_duplicates_in_a_family_of_one_template(spark, size):
    """Made-up pages of one long template and a little text of their own, part of which each shares with one other page."""
    draw, half = random.Random(size), size // 2
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    template, rows = words(185), []
    for i in range(half):
        both = words(8)
        rows += [(i + k, " ".join(template + both + words(15))) for k in (0, half)]
    sets = [set(s.tolist()) for s in shingle_sets([t for _, t in rows[:3]])]
    assert [round(len(sets[0] & x) / len(sets[0] | x), 2) for x in sets[1:]] == [0.86, 0.8]
    out = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=85)
    assert {r.doc_id: r.component_id for r in out.collect()} == {i: i % half for i, _ in rows}


def test_compared_pairs_grow_with_a_family_not_its_square(spark, monkeypatch):
    """Made-up copies of one text with two changed words each: alike enough to the text, but not to each other."""
    compared, link = [], near_duplicates.linked_pairs
    monkeypatch.setattr(near_duplicates, "linked_pairs", lambda pairs, *rest: compared.append(pairs.count()) or link(pairs, *rest))
    sums = []
    for size in (250, 1000):
        draw = random.Random(size)
        text = [f"w{draw.randrange(10**9)}" for _ in range(150)]
        rows = [(0, " ".join(text))]
        for i in range(1, size):
            copy = list(text)
            for at in draw.sample(range(5, 145), 2):
                copy[at] = f"x{i}"
            rows.append((i, " ".join(copy)))
        compared.clear()
        groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=85)
        assert groups.where("component_id = 0").count() == size
        sums.append(sum(compared))
    assert sums[1] < 6 * sums[0]


@pytest.mark.parametrize("part", [50, 500_000])
def test_components_of_long_chains_and_stars(spark, monkeypatch, part):
    """One part of links needs no shuffle of stars; several parts give the same groups."""
    monkeypatch.setattr(components, "PART", part)
    draw, tables = random.Random(4), []
    monkeypatch.setattr(components, "saved", lambda df: tables.append(1) or saved(df))
    names = draw.sample(range(10**6), 400)
    chain, star = names[:200], names[200:]
    links = [*zip(chain, chain[1:]), *((star[0], x) for x in star[1:]), (star[1], star[2]), (star[3], star[3])]
    found = components.components(spark.createDataFrame(draw.sample(links, len(links)), "a long, b long").repartition(7)).collect()
    assert sorted(map(tuple, found)) == sorted((x, min(group)) for group in (chain, star) for x in group)
    assert part == 50 or len(tables) == 2


def peak_megabytes(job) -> float:
    tracemalloc.start()
    try:
        job()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("job", [
    lambda texts: sum(len(x) for x in repeated_passages.anchored(np.arange(len(texts)), texts, 200)),
    lambda texts: sum(1 for _ in toxicity.features(texts, np.arange(9, dtype=np.uint64))),
], ids=["repeated_passages", "toxicity"])
def test_workers_hold_little_besides_the_texts(job):
    """Several workers share a machine, so what one needs must not grow with the texts that it gets at once."""
    texts = [f"{i} " + "some words in a row " * 200 for i in range(1000)]
    assert peak_megabytes(lambda: job(texts)) < 80
