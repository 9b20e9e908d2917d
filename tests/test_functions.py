"""Column rules on small rows built here, odd spellings included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statcanon.functions.genome import chromosome_rank, clean_rsid, clean_snpid, normalise_chromosome, vcf_allele
from statcanon.functions.labels import build_label, inferred_source_type, requested_population, slug
from statcanon.functions.numbers import format_g8, lp_to_p, p_to_lp, parse_double, parse_whole, round_half_up
from statcanon.functions.text import read_na


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_chromosome_spellings(spark):
    raw = ["chr1", "Chr7", "01", "3.0", "23", "X", "M", "mito", " 5", ".", "NA", "chrXY", "25", "26", "27", "chrchr7",
           "24.0", "1e1", None, "", "chr"]
    want = ["1", "7", "1", "3", "X", "X", "MT", "MT", "5", None, None, "X", "MT", "MT", "27", "CHR7",
            "Y", "10", None, None, None]
    assert one_column(spark, raw, normalise_chromosome) == want


def test_chromosome_rank(spark):
    assert one_column(spark, ["1", "22", "X", "Y", "MT", "GL000", None], chromosome_rank) == [1, 22, 23, 24, 25, 999, 999]


def test_rsid_extraction(spark):
    df = spark.createDataFrame(
        [("RS12:A:G", None), ("rs12_A_G", None), ("rs1;rs2", None), (".", "1:1000"), (None, "rs55"),
         ("  rs9  ", None), ("1:2000", None), ("nan", "chr1:5"), ("x", "rs7:A:C")],
        "snp string, snpid string",
    )
    got = [tuple(r) for r in df.select(clean_rsid("snp", "snpid"), clean_snpid("snp", "snpid")).collect()]
    assert got == [
        ("rs12", "RS12:A:G"), ("rs12_A_G", "rs12_A_G"), ("rs1", "rs1;rs2"), (None, "1:1000"), ("rs55", "rs55"),
        ("rs9", "rs9"), (None, "1:2000"), (None, "chr1:5"), ("rs7", "rs7:A:C"),
    ]


def test_other_names_kept_for_plots(spark):
    got = one_column(spark, ["1:2000", "rs5:A:G", "."], lambda c: clean_rsid(c, F.lit(None).cast("string"), True))
    assert got == ["1:2000", "rs5", None]


def test_vcf_alleles(spark):
    assert one_column(spark, ["a", "I", "D", "AIT", None, ".", " t ", "nan"], vcf_allele) == [
        "A", "N", "N", "ANT", "N", "N", "T", "N"]


def test_numbers(spark):
    raw = ["1", " 2.5 ", "1e-3", "NaN", "inf", "abc", "1e400", "", None, "-0", ".5", "5."]
    assert one_column(spark, raw, parse_double) == [1.0, 2.5, 0.001, None, None, None, None, None, None, -0.0, 0.5, 5.0]
    assert one_column(spark, ["7", "7.0", "7.5", "1e3", "x"], parse_whole) == [7, 7, None, 1000, None]
    assert one_column(spark, [2.5, -2.5, 1000.0, 0.49999], round_half_up, "double") == [3, -2, 1000, 0]


def test_p_and_lp(spark):
    assert one_column(spark, [1.0, 0.0, 0.01, 2.0], p_to_lp, "double") == [0.0, None, 2.0, pytest.approx(-0.30103, 1e-4)]
    assert one_column(spark, [400.0], lp_to_p, "double") == [0.0]
    assert str(one_column(spark, [1.0], p_to_lp, "double")[0]) == "0.0"


@pytest.mark.parametrize("value", [0.2, -0.1, 0.30103, 1.5228787452803376, 123456789.0, 1e-5, 0.0001234, 1e20,
                                   -3.25e-9, 1.0, 100.0, 0.0, 99999999.5, 12345678.0])
def test_float_text_matches_printf(spark, value):
    got = one_column(spark, [value], format_g8, "double")[0]
    assert float(got) == pytest.approx(float(f"{value:.8g}"), rel=1e-7)
    assert "e" in got or "e" not in f"{value:.8g}"


def test_missing_tokens_read_as_null(spark):
    got = one_column(spark, ["NA", "nan", ".", "", "N/A", "x", "None", "#N/A", "null"], read_na)
    assert got == [None, None, ".", None, None, "x", None, None, None]


def test_labels(spark):
    assert one_column(spark, ["Build 37", "GRCh38", "hg_19", "b-38", "36", None], build_label) == [
        "hg19", "hg38", "hg19", "hg38", None, None]
    assert one_column(spark, ["  PMID 123 ", "Van der Berg!", "", None], slug) == ["123", "van_der_berg", "unknown", "unknown"]
    locs = ["GCST123", "https://www.ebi.ac.uk/gwas/studies/GCST9", "ieu-b-1", "synthetic.tsv", "s3://b/x", "gs://b/x",
            "ftp://h/x", "studies/a.tsv"]
    assert one_column(spark, locs, inferred_source_type) == [
        "gwas_catalog", "gwas_catalog", "opengwas", "synapse", "s3", "gs", "direct_url", "local"]


def test_requested_population(spark):
    df = spark.createDataFrame(
        [(None, "European"), (" sas ", "African"), ("", "east_asian"), (None, "African American"), (None, None),
         (None, "Trans-ancestry")],
        "population string, ancestry string",
    )
    assert [r[0] for r in df.select(requested_population("population", "ancestry")).collect()] == [
        "EUR", "SAS", "EAS", "AFR", "ALL", "ALL"]
