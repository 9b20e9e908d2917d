"""End to end on small studies built here, with results worked out by hand.

All studies, manifest rows and lookup rows are made up for these tests. The lookup holds variants rs71 to rs76 on
chromosome 4: rs(70+i) lies at 20000 + 700*i in hg19 and 150000 + 900*i in hg38, with alleles T and C.
"""

from __future__ import annotations

import glob
import gzip
import math
import os

import pytest

from statcanon.operators import association
from statcanon.operators.study_settings import StudySettings
from statcanon.plans import qc
from statcanon.plans import standardise as std
from statcanon.plans.vcf_output import render_vcf
from statcanon.streaming import incremental, ledger

MANIFEST = ("GWAS_location string, phenotype string, ancestry string, author string, year string, PMID string, sex string,"
            " source_type string, input_build string, population string, delimiter string, format string, study_yaml string,"
            " manifest_line bigint")


def hg19(i):
    return 20_000 + 700 * i


def hg38(i):
    return 150_000 + 900 * i


WITH_VOTE = ["CHR\tPOS\tSNP\tEA\tOA\tEAF\tBETA\tSE\tP\tN",
             f"4\t{hg38(1)}\trs71\tt\tc\t0.37\t0.012\t0.004\t0.0027\t8100",
             f"4\t{hg19(2)}\trs72\tT\tC\t0.29\t-0.031\t0.006\t0.00000001\t8100.5",
             f"4\t{hg19(3)}\trs73\tT\tC\t0.18\t0.022\t0.011\t0.0455\t8099"]
BY_SOURCE_ID = ["CHR\tPOS\tSNPID\tEA\tOA\tBETA\tSE\tP",
                f"4\t{hg19(4)}\t4:{hg19(4)}\tC\tT\t0.25\t0.05\t0.000001",
                f"4\t{hg19(5)}\t4:{hg19(5)}\tC\tT\t0.25\tNA\t0.000001"]
LOG_ONLY = ["#CHROM\tPOS\tID\tREF\tALT\tA1\tBETA\tSE\tLOG10P",
            f"4\t{hg38(6)}\trs76\tC\tT\tT\t0.4\t0.1\t3"]


def lines_of(spark, files):
    return spark.createDataFrame([(p, i, x) for p, rows in files.items() for i, x in enumerate(rows)],
                                 "path string, line_no bigint, line string")


def manifest_of(spark, rows):
    """Rows of (path, phenotype, PMID, declared build)."""
    return spark.createDataFrame([(p, trait, "all", "Quill", "2023", pmid, None, None, build, None, None, None, None, k)
                                  for k, (p, trait, pmid, build) in enumerate(rows, start=1)], MANIFEST)


def settings_of(spark, rows):
    """Rows of (study_id, section, name, value, how), in order."""
    return spark.createDataFrame([(s, i, *rest) for i, (s, *rest) in enumerate(rows, start=1)],
                                 "study_id string, ord bigint, section string, name string, value string, how string")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [("ALL", i, "4", f"rs{70 + i}", 0.0, hg19(i), "T", "C", f"4:{hg19(i)}", hg38(i), i / 10) for i in range(1, 7)],
        "population string, row_ord bigint, CHR string, SNP string, CM double, POS19 bigint, A1 string, A2 string,"
        " SNPID string, POS38 bigint, EAF double")


@pytest.fixture(scope="module")
def tables(spark):
    lines = lines_of(spark, {"in/vote.tsv": WITH_VOTE, "in/source.tsv": BY_SOURCE_ID, "in/log.tsv": LOG_ONLY})
    manifest = manifest_of(spark, [("in/vote.tsv", "Grip strength", "501", None), ("in/source.tsv", "Sleep", "502", "hg19"),
                                   ("in/log.tsv", "Sleep", "503", "GRCh38"), ("in/vote.tsv", "Grip (repeat)", "501", None)])
    return lines, manifest


@pytest.fixture(scope="module")
def result(tables, lookup):
    return std.standardise(*tables, lookup)


def test_one_file_named_by_two_rows_gives_two_datasets(result):
    reports = [r for r in result.report.collect() if r["path"] == "in/vote.tsv"]
    assert {r["phenotype"] for r in reports} == {"Grip strength", "Grip (repeat)"}
    assert all((r["input_rows"], r["output_rows"]) == (3, 3) for r in reports)
    assert result.table.filter("path = 'in/vote.tsv'").groupBy("dataset_id").count().count() == 2


def test_the_build_vote_uses_all_rows(result):
    """The first row speaks for hg38, the two after it for hg19."""
    found = result.report.filter("path = 'in/vote.tsv'").first()["build_detection"]
    assert (found["method"], found["build"], found["m19"], found["m38"], found["sampled_rows"]) == ("reference_match", "hg19", 2, 1, 3)
    row = result.table.filter("path = 'in/vote.tsv' and row_ord = 2").first()
    assert (row["POS19"], row["POS38"], row["pos38_source"], row["N"]) == (hg19(2), hg38(2), "reference", 8101)


def test_rows_without_rsid_or_p(result):
    rows = {(r["path"], r["row_ord"]): r for r in result.table.collect()}
    source = rows["in/source.tsv", 1]
    assert (source["SNP"], source["POS38"], source["EAF"], source["eaf_source"]) == ("rs74", hg38(4), 0.4, "reference")
    assert ("in/source.tsv", 2) not in rows  # no standard error
    log = rows["in/log.tsv", 1]
    assert (log["EA"], log["OA"], log["LP"], log["POS19"]) == ("T", "C", 3.0, hg19(6))
    assert math.isclose(log["P"], 0.001)


def test_vcf_record(result):
    ds = result.report.select("dataset_id", "study_id", "phenotype", "ancestry", "sex", "PMID")
    text = {r["text"] for r in render_vcf(result.table, ds).collect()}
    assert f"4\t{hg38(4)}\trs74\tT\tC\t.\tPASS\tPOS19={hg19(4)};SNPID=4:{hg19(4)};EAF_SOURCE=reference\tES:SE:LP:AF:SS\t0.25:0.05:6:0.4:." in text


def test_comparison_ranks_every_point(spark):
    points = spark.createDataFrame([("d", i, "4", 100 + i, i / 10, 1, 1) for i in range(40)],
                                   "dataset_id string, line_no bigint, CHR string, POS bigint, LP double, qq int, manhattan int")
    out = qc.compare(points, points)
    for stage in ("raw", "standardised"):
        ranks = sorted(r["rank"] for r in out.filter(f"stage = '{stage}' and panel = 'qq'").collect())
        assert ranks == list(range(1, 41))
        assert out.filter(f"stage = '{stage}' and panel = 'manhattan'").count() == 40


def test_side_table_columns_can_be_bound(spark, lookup):
    lines = lines_of(spark, {"in/named.tsv": ["MarkerName\tEA\tOA\tBETA\tSE\tP", "kx\tA\tG\t0.3\t0.03\t0.4", "ky\tC\tT\t0.5\t0.02\t0.6"]})
    side = spark.createDataFrame([("s", "kx", "7", 8800), ("s", "ky", "9", 9900)], "set_name string, key_value string, chr string, POS38 string")
    settings = settings_of(spark, [("quill_2023_504", "join", "MarkerName", "s", None)])
    out = std.standardise(lines, manifest_of(spark, [("in/named.tsv", "Sleep", "504", None)]), lookup,
                          StudySettings(settings, StudySettings.none(spark).exclusion_keys, side))
    assert {r["row_ord"]: (r["CHR"], r["POS38"]) for r in out.table.collect()} == {1: ("7", 8800), 2: ("9", 9900)}


def test_second_run_has_nothing_to_do(spark, tables, lookup, tmp_path):
    empty = spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == 'updated_at' else 'string'}" for c in ledger.LEDGER_COLUMNS))
    incremental.run(spark, *tables, lookup, None, empty, str(tmp_path / "out"), str(tmp_path / "ledger"))
    after = spark.read.parquet(str(tmp_path / "ledger"))
    rows = after.collect()
    assert len(rows) == 4
    assert all(os.path.isdir(r[c]) for r in rows for c in ledger.REQUIRED_OUTPUTS)
    assert {r.status for r in ledger.pending(tables[1], after).collect()} == {"skipped"}


def test_loci_combined_effects_and_reference_alleles(spark, lookup):
    columns = ("row_hash string, dataset_id string, study_id string, phenotype string, CHR string, POS38 bigint, row_ord bigint, SNP string,"
               " EA string, OA string, BETA double, SE double, P double, LP double, N bigint, EAF double, eaf_source string, population string, path string")
    rows = [("h1", "d1", "s1", "Sleep", "4", p, i, snp, ea, oa, b, 0.5, pv, lp, 10, 0.2, "input", "ALL", "f") for i, (p, snp, ea, oa, b, pv, lp) in enumerate([
        (1_000, "rs71", "T", "C", 1.0, 1e-9, 9.0), (400_000, "rs72", "C", "T", 2.0, 0.0, 400.0), (1_000_000, "rs73", "A", "G", 1.0, 1e-8, 8.0)])]
    rows.append(("h2", "d2", "s2", " sleep ", "4", 1_000, 0, None, "C", "T", 1.0, 0.5, 0.5, 0.3, None, 0.2, "input", "ALL", "g"))
    table = spark.createDataFrame(rows, columns)
    found = {r.start_pos: r for r in association.loci(table).collect()}
    assert sorted(found) == [1_000, 1_000_000]
    assert (found[1_000].end_pos, found[1_000].variants, found[1_000].lead_snp) == (400_000, 2, "rs72")
    both = association.meta_analysis(table).filter("POS38 = 1000").first()
    # Effects of -1 and 1 for allele C, with weight 4 each.
    assert (both.EA, both.studies, both.BETA, both.P, both.Q, both.N) == ("C", 2, 0.0, 1.0, 8.0, 10)
    assert math.isclose(both.SE, 8 ** -0.5)
    kinds = {r.row_hash: r for r in association.reference_alleles(table, lookup).collect()}
    assert (kinds["h1"].same, kinds["h1"].swapped, kinds["h1"].flipped, kinds["h2"].unmatched) == (1, 1, 1, 1)
    assert math.isclose(kinds["h1"].eaf_gap, (0.1 + 0.6) / 2)


VCF = ["##fileformat=VCFv4.2", "##PMID=0", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tA",
       f"4\t{hg38(1)}\trs71\tC\tT\t.\tPASS\tPOS19={hg19(1)};SNPID=x\tES:SE:LP:AF:SS\t0.5:0.1:2:0.2:99.5", "4\t.\trs72\tC\tT\t.\tPASS\t.\tES:SE:LP\t1:1:1"]


def test_rows_that_arrive_later_leave_other_datasets_alone(spark, lookup, tmp_path):
    """One file named by two rows in two runs, then one of them edited; a GWAS-VCF study comes along."""
    lines = lines_of(spark, {"in/log.tsv": LOG_ONLY, "in/done.vcf": VCF})
    first = [("in/log.tsv", "Sleep", "503", "GRCh38"), ("in/done.vcf", "Pain", "505", None)]
    second = [*first, ("in/log.tsv", "Naps", "503", "GRCh38")]
    edited = [("in/log.tsv", "Deep sleep", "503", "GRCh38"), *second[1:]]
    ledger_now = spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == 'updated_at' else 'string'}" for c in ledger.LEDGER_COLUMNS))
    seen = []
    for i, rows in enumerate([first, second, second, edited]):
        ran = incremental.run(spark, lines, manifest_of(spark, rows), lookup, None, ledger_now, str(tmp_path / "out"), str(tmp_path / f"ledger{i}"))
        ledger_now = spark.read.parquet(str(tmp_path / f"ledger{i}"))
        table = spark.read.parquet(str(tmp_path / "out/canonical"))
        seen.append((ran.statuses.filter("status = 'to_run'").count(), {(r.phenotype, r.n) for r in table.groupBy("phenotype").agg({"*": "count"}).toDF("phenotype", "n").collect()}))
        assert ledger_now.count() == len(rows)
    assert seen == [(2, {("Sleep", 1), ("Pain", 1)}), (1, {("Sleep", 1), ("Pain", 1), ("Naps", 1)}), (0, {("Sleep", 1), ("Pain", 1), ("Naps", 1)}),
                    (1, {("Deep sleep", 1), ("Pain", 1), ("Naps", 1)})]
    pain = table.filter("phenotype = 'Pain'").first()
    assert (pain.CHR, pain.POS38, pain.POS19, pain.EA, pain.OA, pain.BETA, pain.LP, pain.N) == ("4", hg38(1), hg19(1), "T", "C", 0.5, 2.0, 100)
    folder = ledger_now.filter("gwas_location = 'in/done.vcf'").first().standard_vcf
    text = [x for part in sorted(glob.glob(f"{folder}/part-*")) for x in gzip.open(part, "rt").read().splitlines()]
    assert text[1:6] == ["##study_id=quill_2023_505", "##phenotype=Pain", "##ancestry=all", "##sex=", "##PMID=505"] and text[7].endswith(":100")


def test_a_row_limit_takes_the_first_open_rows(spark):
    manifest = manifest_of(spark, [(f"f{i}", "Sleep", str(500 + i % 2), None) for i in range(9)])
    empty = spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == 'updated_at' else 'string'}" for c in ledger.LEDGER_COLUMNS))
    found = {r.manifest_line: r.status for r in ledger.pending(manifest, empty, only_study="quill_2023_501", row_limit=3).collect()}
    assert found == {**{i: "filtered" for i in (1, 3, 5, 7, 9)}, 2: "to_run", 4: "to_run", 6: "to_run", 8: "deferred"}


def test_flat_text_reads_back(spark, tmp_path):
    from statcanon.operators.vcf import flat_records, write_flat
    from statcanon.sources.raw_files import detect_layout, scan_gwas_vcf

    lines = lines_of(spark, {"in/done.vcf": VCF})
    flat = flat_records(scan_gwas_vcf(lines, detect_layout(lines)))
    write_flat(flat, str(tmp_path / "flat"))
    back = spark.read.options(sep="\t", header=True, nullValue="NA").schema(flat.drop("line_no").schema).csv(str(tmp_path / "flat"))
    rows = back.select(*flat.drop("line_no").columns).collect()
    assert sorted(rows, key=str) == sorted(flat.drop("line_no").collect(), key=str) and len(rows) == 2
    assert "NA" in [r.value for r in spark.read.text(str(tmp_path / "flat")).collect()][2].split("\t")
