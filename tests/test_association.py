"""Lead variants, causal effects and study statistics against plain Python, on studies made up for these tests."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from statcanon.operators import association as assoc

TABLE = ("row_hash string, dataset_id string, phenotype string, row_ord long, SNP string, CHR string, POS38 long, EA string, OA string,"
         " BETA double, SE double, P double, LP double, EAF double, N long")


@pytest.fixture(scope="module")
def rows():
    """Four studies of three traits over twelve distant variants, with swapped alleles, repeated lines, P of 0 and SE of 0."""
    draw = random.Random(11)
    out = []
    for study, trait in enumerate(["Height", " height", "Sleep", "Grip"]):
        for v in range(12):
            if draw.random() < 0.15:
                continue
            ea, oa = draw.choice([("A", "G"), ("G", "A")])
            beta, se = round(draw.uniform(-0.4, 0.4), 3), draw.choice([0.02, 0.03, 0.05, 0.0])
            p = 0.0 if v == 3 else math.erfc(abs(beta / se) / math.sqrt(2)) if se else 0.5
            row = (f"h{study}", f"d{study}", trait, v, f"rs{v}", "2", 1_000_000 * v, ea, oa, beta, se, p, None if p == 0 else -math.log10(p), 0.3, 100 + v)
            out += [row, (*row[:3], v + 100, *row[4:])] if v % 4 == 0 else [row]
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, TABLE).repartition(3)


@pytest.fixture(scope="module")
def leads(table):
    return assoc.lead_variants(table).collect()


def test_normal_tails_match_the_exact_function():
    z = np.concatenate([np.linspace(-9, 9, 4001), [0, 2 * math.sqrt(2), 20, 37, 45, 1e200]])
    exact = np.array([math.erfc(abs(x) / math.sqrt(2)) for x in z])
    assert np.allclose(assoc.normal_tails(z), exact, rtol=1e-11, atol=1e-300)


def test_lead_variants_follow_the_alphabetical_allele(rows, leads):
    """The variants lie further apart than a locus reaches, so each significant row leads its own."""
    significant = {(r[6], r[0]) for r in rows if r[11] < 5e-8}
    wanted = {}
    for r in rows:
        if r[6] in {pos for pos, _ in significant} and r[3] < 100:
            sign = 1 if r[7] == "A" else -1
            wanted[r[6], r[0]] = ((r[6], r[0]) in significant, sign * r[9], 0.3 if sign > 0 else 0.7, r[14])
    found = {(r.POS38, r.row_hash): (r.leads, r.BETA, round(r.EAF, 9), r.N) for r in leads}
    assert found == wanted and {(r.EA, r.OA) for r in leads} == {("A", "G")}


def test_causal_effects(spark, leads):
    pairs = defaultdict(list)
    for x in leads:
        for y in leads:
            if x.POS38 == y.POS38 and x.leads and x.BETA and y.SE > 0 and x.phenotype.strip().lower() != y.phenotype.strip().lower():
                pairs[x.row_hash, y.row_hash].append((x.BETA, y.BETA, 1 / y.SE**2))
    found = {(r.exposure, r.outcome): r for r in assoc.causal_effects(spark.createDataFrame(leads)).collect()}
    assert found.keys() == pairs.keys() and len(pairs) > 6
    for pair, each in pairs.items():
        effect = sum(w * x * y for x, y, w in each) / sum(w * x * x for x, _, w in each)
        se = 1 / math.sqrt(sum(w * x * x for x, _, w in each))
        q = sum(w * (y - effect * x) ** 2 for x, y, w in each) if len(each) > 1 else None
        r = found[pair]
        assert r.instruments == len(each)
        assert (r.effect, r.se, r.p) == pytest.approx((effect, se, math.erfc(abs(effect / se) / math.sqrt(2))))
        assert r.q == (q if q is None else pytest.approx(q))


def test_study_statistics(rows, table):
    for r in assoc.study_statistics(table).collect():
        own = [x for x in rows if x[0] == r.row_hash]
        usable = [(x[9] / x[10], x[11]) for x in own if x[10] > 0]
        assert (r.rows, r.variants, r.significant) == (len(own), len({x[6] for x in own}), sum(x[11] < 5e-8 for x in own))
        assert r.lambda_gc == pytest.approx(statistics.median(z * z for z, _ in usable) / 0.4549364231)
        assert r.p_gap == pytest.approx(statistics.median(abs(p - math.erfc(abs(z) / math.sqrt(2))) for z, p in usable), abs=1e-12)


def test_a_study_without_usable_rows_has_no_medians(spark, rows):
    r = assoc.study_statistics(spark.createDataFrame([(*rows[0][:10], 0.0, *rows[0][11:])], TABLE)).first()
    assert (r.rows, r.lambda_gc, r.p_gap) == (1, None, None)
