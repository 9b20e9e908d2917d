from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from statcanon.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    clean = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in clean.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in clean.items() if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(i, s) for s, i, other in scored if other != label and 50 * -top <= 100 * -s <= 95 * -top]
            out += [(anchor, positive, rank, i, -top, -s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def made_up(n, dims, seed, steps=64):
    """Coarse components give many equal scores."""
    draw = random.Random(seed)
    return [(i, [draw.randint(-steps, steps) / steps + (i % 3) / 4 for _ in range(dims)], draw.randint(0, 3), "s") for i in range(n)]


def test_negatives_match_a_plain_version(spark):
    rows = made_up(400, 6, 1, steps=3) + [(1000, [0.0] * 6, 0, "s"), (1001, None, 1, "s"), (1002, [1.0] * 6, None, "s"), (1003, [None] + [1.0] * 5, 1, "s"),
                                          (1004, [math.nan] * 6, 1, "s"), (1010, [math.inf] * 6, 2, "s"), (None, [1.0] * 6, 1, "s"), (1020, [0.0] * 6, 1, "s"), (1021, [0.0] * 6, 0, "s")]
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    rows += rows[:30]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for block in (64, 8192):
        assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 10 == 0, block=block).collect())) == want
    assert len(want) > 400


def test_large_components_few_rows_and_empty_tables(spark):
    anchor = F.col("vec_id") % 2 == 0
    huge = [(i, [60000.0 - i, float(i)] * 40, i % 2 if i < 5 else 0, "s") for i in range(9)]
    assert sorted(map(tuple, hard_negatives(spark.createDataFrame(huge, SCHEMA), anchor, high=100).collect())) == sorted(
        r for r in map(tuple, hard_negatives(spark.createDataFrame(huge, SCHEMA), anchor, high=100, block=2).collect()))
    assert hard_negatives(spark.createDataFrame([], SCHEMA), anchor).count() == 0
    assert hard_negatives(spark.createDataFrame(huge[:1], SCHEMA), anchor).count() == 0
    uneven = [(0, [1.0, 1.0], 0, "s"), (1, [1.0], 0, "s"), (3, [0.75, 0.0, 9.0], 1, "s"), (5, [], 1, "s")]
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(uneven, SCHEMA), anchor).collect()] == [(0, 1, 1, 3, 65536, 49152)]
