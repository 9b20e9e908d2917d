"""Settings of made-up studies on small files, and row numbers of large groups."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from statcanon import jobs
from statcanon.operators.ranking import numbered
from statcanon.operators.study_settings import StudySettings
from statcanon.plans.binding import bind_studies, cells_by_role

FILES = {
    "a.tsv": ["SNP\tgene\tP\tfreq_x", "rs1\tG1\t0.1\t0.5", "rs2\tG2\t0.2", "rs3\tG3\t0.3\t0.7\tsurplus", "NA\tG4\t0.4\t0.8", "rs2\tG2\t0.2"],
    "b.tsv": ["SNP;P", "rs1;0.1", "rs2;0.2", "rs4;0.4"],
}
SETTINGS = [
    ("s1", 1, "exclude", None, "listed", None), ("s1", 2, "exclude", "gene", "genes", None), ("s1", 3, "exclude", "absent", "listed", None),
    ("s1", 4, "exclude", None, "no_such_list", None), ("s1", 9, "columns", "EAF", "freq_x", None), ("s1", 8, "columns", "EAF", "P", None),
    ("s1", 10, "columns", "SE", "absent", None), ("s1", 5, "join", "SNP", "notes", None), ("s1", 7, "join", "gene_join", "by_gene", "inner"),
    ("s1", 11, "extra", "gene_join", None, None), ("s2", 12, "join", "SNP", "notes", "INNER"), ("s2", 13, "extra", "rsids", None, None),
    ("s2", 14, "join", "SNP", "no_such_set", "inner"), ("s3", 15, "exclude", None, "listed", None),
]


@pytest.fixture(scope="module")
def studies(spark):
    lines = spark.createDataFrame([(p, i, x) for p, rows in FILES.items() for i, x in enumerate(rows)], "path string, line_no bigint, line string")
    datasets = spark.createDataFrame([("a.tsv", "d1", "s1", None), ("b.tsv", "d2", "s2", ";"), ("a.tsv", "d3", "s4", " ")],
                                     "path string, dataset_id string, study_id string, declared_delimiter string")
    settings = [(s, o, sec, name, value if sec != "extra" else name, how) for s, o, sec, name, value, how in SETTINGS]
    lists = [("listed", "rs3"), ("listed", None), ("genes", "G3"), ("genes", "G4"), ("genes", "rs1")]
    notes = [("notes", "rs1", "rs1", "0.4", "H1"), ("notes", "rs2", "rs2", "0.3", "H2"), ("by_gene", "H2", "rs2", "0.9", "I2"), ("notes", None, "x", "x", "x")]
    given = StudySettings(
        spark.createDataFrame(settings + settings[:2], "study_id string, ord bigint, section string, name string, value string, how string"),
        spark.createDataFrame(lists, "list_name string, key_value string"),
        spark.createDataFrame(notes, "set_name string, key_value string, rsids string, effectAlleleFreq string, gene string"))
    return bind_studies(lines, datasets, given)


def test_each_dataset_follows_its_own_study(studies):
    found = {(r.path, r.line_no): (r.cells, r.extras) for r in cells_by_role(studies).collect()}
    # Line 3 is on the first list, line 4 on the second, and line 1 has no annotation for its added gene.
    assert sorted(found) == [("d1", 2), ("d1", 5), ("d2", 1), ("d2", 2)] + [("d3", i) for i in range(1, 6)]
    assert found["d1", 2] == ({"SNP": "rs2", "P": "0.2", "EAF": None}, {"gene_join": "H2"})
    assert found["d2", 1] == ({"SNP": "rs1", "P": "0.1", "EAF": "0.4"}, {"rsids": "rs1"})
    assert found["d3", 3] == ({"SNP": "rs3", "P": "0.3"}, {})


def test_every_setting_is_accounted_for(studies):
    log = {r.ord: r for r in studies.settled.log.collect()}
    assert sorted(log) == [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14]
    assert {o: r.removed for o, r in log.items() if r.removed} == {1: 1, 2: 1, 7: 1, 12: 1}
    assert log[5].added_columns == ["rsids", "effectAlleleFreq", "gene_join"]
    assert {o for o, r in log.items() if not r.applied} == {o for o, r in log.items() if r.warning} == {3, 4, 10, 14}


def test_numbers_of_ranges_equal_a_plain_window(spark):
    rows = spark.range(5000).select((F.pmod(F.xxhash64("id"), F.lit(7)) / 5).cast("int").alias("g"), F.pmod(F.xxhash64("id"), F.lit(900)).alias("x"), "id")
    rows = rows.withColumn("g", F.when(F.col("id") > 10, F.col("g"))).withColumn("x", F.when(F.col("id") % 50 > 0, F.col("x"))).repartition(9)
    plain = F.row_number().over(Window.partitionBy("g").orderBy("x", "id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = numbered(rows, ["g"], ["x", "id"], "n").select("id", "n")
        assert ranked.join(rows.withColumn("want", plain), "id").filter("n = want").count() == 5000
        assert numbered(rows, [], ["id"], "n").filter("n = id + 1").count() == 5000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_other_columns_are_carried(spark, tmp_path):
    from statcanon import jobs

    lines = [("x.tsv", i, row) for i, row in enumerate(["SNP\tP\tnote\tinfo", "rs1\t0.1\tfirst\t0.9", "rs2\tlow\tNA"])]
    spark.createDataFrame(lines, "path string, line_no bigint, line string").write.parquet(str(tmp_path / "sumstat_lines.parquet"))
    found = {r.line_no: r for r in jobs.project_canonical(spark, str(tmp_path)).collect()}
    assert (found[1].SNP, found[1].P, found[1].extras) == ("rs1", 0.1, {"note": "first", "info": "0.9"})
    assert (found[2].P, found[2].extras) == (None, {"note": None, "info": None})
    assert [r.extras for r in jobs.project_canonical(spark, str(tmp_path), ["info", "absent"]).filter("line_no = 1").collect()] == [{"info": "0.9"}]


def test_all_lists_apply_without_naming_them(spark):
    from statcanon.operators.side_tables import exclude

    rows = spark.createDataFrame([("f", i, [k]) for i, k in enumerate(["rs1", "rs2", "rs3", None])], "path string, line_no bigint, cells array<string>")
    headers = spark.createDataFrame([("f", ["SNP"])], "path string, names array<string>")
    keys = spark.createDataFrame([("b", "rs1"), ("a", "rs1"), ("b", "rs3")], "list_name string, key_value string")
    kept, report = exclude(rows, headers, keys)
    assert sorted(r.line_no for r in kept.collect()) == [1, 3]
    assert {r.list_name: r.removed for r in report.collect()} == {"a": 1, "b": 1}


def test_lines_stay_where_they_are_to_meet_their_datasets(spark, small_tables, monkeypatch):
    """The datasets are few, and Spark has to know that before it reads the lines."""
    plans = []

    def seen(lines, datasets, given):
        plans.append(lines.join(datasets, "path")._jdf.queryExecution().executedPlan().toString())
        return bind_studies(lines, datasets, given)

    monkeypatch.setattr(jobs, "bind_studies", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plans.append(jobs.apply_study_settings(spark, small_tables)._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2 and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
