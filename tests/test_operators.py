"""Operators on small raw files and tables built here (the study rows are made up for the tests)."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from statcanon.operators import reference as ref
from statcanon.operators import vcf as vcfops
from statcanon.operators.ranking import bucketed_row_number, numbered
from statcanon.operators.side_tables import exclude
from statcanon.plans.binding import bind_tables
from statcanon.plans.vcf_output import restamp
from statcanon.sources import raw_files as rf


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(path, i * 10, line) for path, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


TAB_FILE = ["#CHR\tPOS\tSNP\tEA\tOA\tBETA\tSE\tP\tN\r", "1\t100\trs1\ta\tG\t0.1\t0.01\t0.5\t1000.5\r",
            "1\t200\tRS2:A:G\tC\tT\t-0.2\t0.02\tNA\t900\r", "\r", ""]
SPACE_FILE = ["SNP A1 A2 b se p N", "rs3 A G 0.1 0.1 1 100", "rs4  C   T 0.2 0.1 0.5 100"]
COMMA_FILE = ["MarkerName,Allele1,Allele2,Effect,StdErr,P-value,TotalSampleSize", "rs5,a,g,0.1,0.1,0.2,10"]
VCF_FILE = ["##fileformat=VCFv4.2", "##study_id=old", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tA\tB",
            "1\t100\trs1\tA\tG\t.\tPASS\tPOS19=90;SNPID=1:90;SNPID=1:91;FLAG\tES:SE:LP:AF:SS\t0.1:0.2:3:0.4:1000.0\t1:2:3:4:7.5",
            "2\t200\trs2\tC\tT\t.\tPASS\t.\tES:SE:LP\t0.1:0.2",
            "3\t300\trs3\tC\tT\t."]


def test_layout_detection(spark):
    lines = lines_df(spark, {"a.tsv": TAB_FILE, "b.txt": SPACE_FILE, "c.csv": COMMA_FILE, "d.vcf.gz": VCF_FILE,
                             "e.dat": ["##fileformat=VCFv4.1"], "empty.tsv": ["", "  "]})
    got = {r["path"]: (r["format"], r["delimiter"]) for r in rf.detect_layout(lines).collect()}
    assert got == {"a.tsv": ("table", "tab"), "b.txt": ("table", "whitespace"), "c.csv": ("table", "comma"),
                   "d.vcf.gz": ("vcf", "tab"), "e.dat": ("vcf", "tab"), "empty.tsv": ("table", "tab")}


def test_scan_and_bind(spark):
    lines = lines_df(spark, {"a.tsv": TAB_FILE, "b.txt": SPACE_FILE, "c.csv": COMMA_FILE})
    b = bind_tables(lines)
    names = {r["path"]: r["names"] for r in b.headers.collect()}
    assert names["a.tsv"][0] == "CHR"
    rows = {(r["path"], r["line_no"]): r["cells"] for r in b.rows.collect()}
    assert rows[("a.tsv", 20)][7] is None and rows[("a.tsv", 10)][3] == "a"
    assert rows[("b.txt", 20)] == ["rs4", "C", "T", "0.2", "0.1", "0.5", "100"]
    assert len(rows) == 5
    bound = {(r["path"], r["role"]): r["source_column"] for r in b.bound.collect()}
    assert bound[("b.txt", "EA")] == "A1" and bound[("b.txt", "BETA")] == "b" and bound[("b.txt", "P")] == "p"
    assert bound[("c.csv", "SNP")] == "MarkerName" and bound[("c.csv", "P")] == "P-value"
    assert bound[("a.tsv", "POS19")] is None and bound[("a.tsv", "CHR")] == "CHR"


def test_empty_alias_column_is_passed_over(spark):
    lines = lines_df(spark, {"x.tsv": ["SNP\trsid\tP", ".\trs1\t0.1", "NA\trs2\t0.2"]})
    bound = {r["role"]: r["source_column"] for r in bind_tables(lines).bound.collect()}
    assert bound["SNP"] == "rsid" and bound["SNPID"] is None


def test_vcf_scan_round_and_audit(spark):
    lines = lines_df(spark, {"d.vcf.gz": VCF_FILE})
    layout = rf.detect_layout(lines)
    recs = {r["line_no"]: r for r in rf.scan_gwas_vcf(lines, layout).collect()}
    assert recs[30]["info"] == {"POS19": "90", "SNPID": "1:91"}
    assert recs[30]["values"]["SS"] == "1000.0" and recs[40]["values"] == {"ES": "0.1", "SE": "0.2", "LP": ""}
    rounded = {r["line_no"]: r for r in vcfops.round_sample_sizes(lines, layout).collect()}
    assert rounded[30]["line"].endswith("0.1:0.2:3:0.4:1000\t1:2:3:4:8") and rounded[30]["changed"]
    assert not rounded[40]["changed"] and not rounded[50]["changed"]
    a = vcfops.audit(lines, layout).collect()[0]
    assert (a["no_header"], a["records"], a["short_records"], a["missing_format_keys"], a["bad_ss"]) == (0, 3, 1, 2, 2)


def test_restamp_inserts_before_header(spark):
    lines = lines_df(spark, {"d.vcf.gz": VCF_FILE})
    meta = spark.createDataFrame([("d.vcf.gz", "s_1", "BMI", "EUR", "male", "1")],
                                 "path string, study_id string, phenotype string, ancestry string, sex string, PMID string")
    out = [r["text"] for r in restamp(lines, rf.detect_layout(lines), meta).orderBy("out_line").collect()]
    assert out[:7] == ["##fileformat=VCFv4.2", "##study_id=s_1", "##phenotype=BMI", "##ancestry=EUR", "##sex=male",
                       "##PMID=1", VCF_FILE[2]]
    assert len(out) == len(VCF_FILE) - 1 + 5


def test_bucketed_rank_equals_plain_window(spark):
    rnd = random.Random(7)
    rows = [("f" + str(rnd.randint(0, 2)), i, rnd.choice([0.0, 0.0, 0.5, rnd.random() * 5, 12.0])) for i in range(3000)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, LP double")
    ranked = vcfops._lp_rank(df)
    plain = df.withColumn("want", F.row_number().over(Window.partitionBy("path").orderBy(F.desc("LP"), "line_no")))
    joined = ranked.join(plain, ["path", "line_no"])
    assert joined.filter(F.col("rank") != F.col("want")).count() == 0
    chr_rows = spark.createDataFrame([("p", i, str(i % 5 + 1), 1000 - i) for i in range(50)],
                                     "population string, row_ord bigint, c string, pos bigint")
    b = bucketed_row_number(chr_rows, ["population"], [("c", True)], [F.col("pos")], name="r")
    w = chr_rows.withColumn("want", F.row_number().over(Window.partitionBy("population").orderBy("c", "pos")))
    assert b.join(w, ["population", "row_ord"]).filter(F.col("r") != F.col("want")).count() == 0


def test_thinning_keeps_top_and_cap(spark):
    rows = [("f", i, float(i % 100) / 10) for i in range(500)] + [("g", i, 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, LP double")
    out = vcfops.thin_points(df, cap=100, top_keep=30)
    counts = {r["path"]: r["count"] for r in out.groupBy("path").count().collect()}
    assert counts == {"f": 100, "g": 10}
    top = sorted((r["LP"] for r in df.filter("path = 'f'").collect()), reverse=True)[:30]
    kept = sorted((r["LP"] for r in out.filter("path = 'f'").collect()), reverse=True)[:30]
    assert kept == top
    assert sorted(r["line_no"] for r in out.collect()) == sorted(r["line_no"] for r in vcfops.thin_points(df, 100, 30).collect())


def test_fills_keep_input_and_never_multiply(spark):
    lookup = spark.createDataFrame(
        [("ALL", 0, "1", "rs1", 1.0, 900, "A", "G", "1:900", 1000, 0.1),
         ("ALL", 1, "1", "rs1", 1.0, 950, "A", "G", "1:950", 1050, 0.2),
         ("ALL", 2, "2", "rs3", 1.0, 2900, "A", "C", "2:2900", 3000, 0.3)],
        "population string, row_ord bigint, CHR string, SNP string, CM double, POS19 bigint, A1 string, A2 string,"
        " SNPID string, POS38 bigint, EAF double",
    )
    rows = spark.createDataFrame(
        [("f", 1, "ALL", "rs1", "x", None, None, 2000, 0.5), ("f", 2, "ALL", None, "2:2900", None, None, None, None),
         ("f", 3, "ALL", None, None, None, None, None, None), ("f", 4, "ALL", "rs9", "2:2900", "7", None, None, None)],
        "path string, line_no bigint, population string, SNP string, SNPID string, CHR string, POS19 bigint,"
        " POS38 bigint, EAF double",
    )
    dedup = ref.dedupe_lookup(lookup)
    filled = ref.recover_rsid(ref.fill_by_rsid(rows, dedup), dedup)
    got = {r["line_no"]: r for r in filled.collect()}
    assert len(got) == 4 and filled.count() == 4
    assert (got[1]["CHR"], got[1]["POS19"], got[1]["POS38"], got[1]["EAF"], got[1]["eaf_source"]) == ("1", 900, 2000, 0.5, "input")
    assert (got[2]["SNP"], got[2]["POS38"], got[2]["EAF"], got[2]["recovered"]) == ("rs3", 3000, 0.3, True)
    assert got[2]["CHR"] is None
    assert got[4]["SNP"] == "rs9" and got[4]["POS38"] is None and not got[4]["recovered"]


def test_exclusions_compare_raw_text(spark):
    lines = lines_df(spark, {"a.tsv": ["SNP\tP", "rs1\t0.1", "RS2\t0.2", " rs3\t0.3", "\t0.4"],
                             "b.tsv": ["ID\tP", "rs1\t0.1"]})
    b = bind_tables(lines)
    ex = spark.createDataFrame([("l1", "rs1"), ("l1", "rs2"), ("l1", None), ("l2", " rs3")],
                               "list_name string, key_value string")
    kept, report = exclude(b.rows, b.headers, ex, [("l1", "SNP"), ("l2", "SNP")])
    assert sorted((r["path"], r["line_no"]) for r in kept.collect()) == [("a.tsv", 20), ("a.tsv", 40), ("b.tsv", 10)]
    rep = {(r["path"], r["list_name"]): (r["removed"], r["key_present"]) for r in report.collect()}
    assert rep[("a.tsv", "l1")] == (1, True) and rep[("a.tsv", "l2")] == (1, True) and rep[("b.tsv", "l1")] == (0, False)


def test_field_lookups_equal_the_record_maps(spark):
    # Repeated INFO and FORMAT keys, flags, a short sample and a record without a sample (made up for the test).
    extra = ["4\t400\trs4\tA\tG\t.\tPASS\tSNPID=a=b;X;SNPIDX=9;SNPID=c\tLP:SS:LP\t1:2", "5\t500\t.\tA\tG\t.\tPASS\tSNPID\tLP"]
    lines = lines_df(spark, {"d.vcf": VCF_FILE + extra})
    recs = rf.scan_gwas_vcf(lines, rf.detect_layout(lines))
    checks = [(F.try_element_at("values", F.lit(k)), rf.format_field("fields", k)) for k in ("LP", "SS", "AF", "ES")]
    checks += [(F.try_element_at("info", F.lit(k)), rf.info_field("fields", k)) for k in ("SNPID", "POS19", "X")]
    rows = recs.select(*[F.struct(a.alias("a"), b.alias("b")).alias(f"c{i}") for i, (a, b) in enumerate(checks)]).collect()
    assert len(rows) == 4
    for r in rows:
        for pair in r:
            assert pair["a"] == pair["b"]
    got = {r["line_no"]: (r["LP"], r["SNPID"]) for r in vcfops.qc_points(recs).collect()}
    assert got[60] == (None, "c") and got[30] == (3.0, "1:91")


def test_head_rows_end_inside_a_block(spark):
    from statcanon.operators.ranking import head_rows

    rows = spark.createDataFrame([(p, 3 * i) for p, n in (("long", 50), ("short", 4)) for i in range(n)], "path string, line_no bigint")
    got = sorted((r.path, r.line_no) for r in head_rows(rows, "path", "line_no", 17, block=10).collect())
    assert got == [("long", 3 * i) for i in range(17)] + [("short", 3 * i) for i in range(4)]


def test_sample_sizes_beyond_a_long_keep_their_digits(spark):
    from statcanon.functions.numbers import format_int_half_up

    values = spark.createDataFrame([(1e19,), (2.5,), (None,)], "n double")
    assert [r[0] for r in values.select(format_int_half_up("n")).collect()] == ["10000000000000000000", "3", "."]


def test_file_choice_prefers_the_paper_then_the_harmonised_ending(spark):
    from statcanon.operators.catalog import pick_summary_file

    manifest = spark.createDataFrame(
        [("GCST77", "x", "all", "Roe", "2022", "42", None, 1)],
        "GWAS_location string, phenotype string, ancestry string, author string, year string, PMID string, source_type string,"
        " manifest_line bigint")
    names = ["42-GCST77-A-Build37.f.tsv.gz", "42-GCST77-A.h.tsv.gz", "0.h.tsv.gz"]
    archive = spark.createDataFrame([("GCST77", f"GCST77/{n}") for n in names], "accession string, path string")
    assert pick_summary_file(manifest, archive).first().path == "GCST77/42-GCST77-A.h.tsv.gz"


def test_a_listed_missing_key_still_excludes(spark):
    from statcanon.operators.side_tables import exclude

    rows = spark.createDataFrame([("f", i, [k]) for i, k in enumerate([".", "rs8", None, "."])], "path string, line_no bigint, cells array<string>")
    headers = spark.createDataFrame([("f", ["SNP"])], "path string, names array<string>")
    keys = spark.createDataFrame([("l", "."), ("l", None)], "list_name string, key_value string")
    kept, report = exclude(rows, headers, keys, [("l", "SNP")])
    assert sorted(r.line_no for r in kept.collect()) == [1, 2] and report.first().removed == 2


def test_group_numbers_leave_rows_where_they_are(spark):
    """The starts of the ranges are few, so the rows must not be shuffled again to meet them."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        rows = spark.range(100_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("v"))
        out = numbered(rows, ["g"], ["v"], "n")
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert out.groupBy("g").agg(F.min("n"), F.max("n"), F.countDistinct("n")).orderBy("g").collect() == [(0, 1, 50_000, 50_000), (1, 1, 50_000, 50_000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rows_meet_the_lookup_in_one_join(spark):
    lookup = spark.createDataFrame([
        ("EUR", 0, "rs1", "1:5", "1", 10, 20, 0.1), ("EUR", 1, "rs2", "1:6", "1", None, 21, 0.2), ("EUR", 2, "rs3", "1:7", "1", 12, 22, 0.3)],
        "population string, row_ord long, SNP string, SNPID string, CHR string, POS19 long, POS38 long, EAF double")
    rows = spark.createDataFrame([
        ("f", 1, "EUR", "rs1", "1:7", 10), ("f", 2, "EUR", None, "1:7", 12), ("f", 3, "EUR", "rs2", "1:7", 12), ("f", 4, "EUR", None, None, 1),
        ("f", 5, None, "rs1", "1:5", 10)], "path string, line_no long, population string, SNP string, SNPID string, POS long")
    dedup = ref.dedupe_lookup(lookup)
    matched = ref.match_lookup(rows, dedup)
    assert matched._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
    out = {r.line_no: (r.r1_POS38, r.r2_POS38, r.r2_SNP) for r in ref.by_kind(matched).collect()}
    assert out == {1: (20, None, None), 2: (None, 22, "rs3"), 3: (21, None, None), 4: (None, None, None), 5: (None, None, None)}
    # The third row's rsID has no POS19, so its source identifier votes.
    assert ref.build_vote(rows, dedup).collect() == [("f", 5, 3, 0, "hg19")]
