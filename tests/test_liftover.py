"""Positions moved through blocks that are made up here, against a search of all blocks for each row."""

from __future__ import annotations

import random

from statcanon.operators.liftover import coverage, lift

BLOCKS = ("block_key long, score long, from_chr string, from_start long, from_end long, to_chr string, to_start long, to_end long, strand string")
TURNED = str.maketrans("ACGT", "TGCA")


def expected(row, blocks):
    _, chrom, pos, ea, oa = row
    covering = [b for b in blocks if chrom and pos is not None and b[2] == f"chr{chrom}" and b[3] <= pos <= b[4]]
    if not covering:
        return None, None, None, ea, oa
    b = min(covering, key=lambda b: (-b[1], b[0]))
    if b[8] == "+":
        return b[5][3:].upper(), b[6] + pos - b[3], "+", ea, oa
    if any(a is None or a not in "ACGT" or len(a) != 1 for a in (ea, oa)):
        return None, None, None, ea, oa
    return b[5][3:].upper(), b[7] - (pos - b[3]), "-", ea.translate(TURNED), oa.translate(TURNED)


def test_lift_equals_a_search_of_all_blocks(spark):
    draw = random.Random(3)
    blocks = []
    for key in range(60):
        start, length = draw.randint(1, 900_000), draw.choice([1, 10, 5_000, 300_000])
        to = draw.randint(1, 10**6)
        blocks.append((key, draw.randint(1, 4), draw.choice(["chr1", "chrX"]), start, start + length - 1,
                       draw.choice(["chr1", "chrX", "chr7_part2_random"]), to, to + length - 1, draw.choice("+-")))
    edges = [p for b in blocks for p in (b[3] - 1, b[3], b[4], b[4] + 1)] + [131_071, 131_072, None]
    rows = [(i, draw.choice(["1", "X", "9", None]), p, draw.choice(["A", "G", "AT", None]), draw.choice(["C", "T", "I"]))
            for i, p in enumerate(edges + [draw.randint(1, 1_200_000) for _ in range(600)])]
    lifted = lift(spark.createDataFrame(rows, "line_no long, CHR string, POS19 long, EA string, OA string"), spark.createDataFrame(blocks, BLOCKS))
    found = {r.line_no: (r.CHR38, r.POS38, r.strand, r.EA, r.OA) for r in lifted.collect()}
    assert found == {r[0]: expected(r, blocks) for r in rows}
    assert lifted.count() == len(rows)
    counts = coverage(lifted.na.fill("none", ["CHR"]), "CHR").collect()
    assert sum(r.mapped for r in counts) == sum(v[1] is not None for v in found.values())
    assert sum(r.mapped + r.unmapped for r in counts) == len(rows)


def test_without_blocks_nothing_is_mapped(spark):
    rows = spark.createDataFrame([(1, "1", 5, "A", "C", 77)], "line_no long, CHR string, POS19 long, EA string, OA string, POS38 long")
    assert lift(rows, spark.createDataFrame([], BLOCKS)).select("POS38", "EA").collect() == [(None, "A")]
