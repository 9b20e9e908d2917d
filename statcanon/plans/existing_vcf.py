"""Studies that are GWAS-VCF already: they keep their records and get the outputs of every other dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcanon.functions.genome import clean_rsid, normalise_chromosome
from statcanon.functions.numbers import round_half_up
from statcanon.operators.vcf import flat_records, vcf_integer, vcf_number
from statcanon.plans.standardise import CANONICAL_COLUMNS, REQUIRED
from statcanon.plans.vcf_output import MANAGED_KEYS, restamp
from statcanon.session import saved
from statcanon.sources.raw_files import detect_layout, format_field, info_field, scan_gwas_vcf


@dataclass
class ExistingVcf:
    table: DataFrame    # canonical rows, for reading regions
    text: DataFrame     # dataset_id, out_line, text: the file with fresh managed header lines
    report: DataFrame   # one row per dataset


def pass_through(lines: DataFrame, datasets: DataFrame) -> ExistingVcf:
    """The GWAS-VCF files among ``datasets`` (see ``manifest.datasets``); other files are left out."""
    named = datasets.withColumnRenamed("path", "source_path").withColumn("path", F.col("dataset_id"))
    own = lines.join(named.select(F.col("source_path"), F.col("path").alias("_dataset")), lines["path"] == F.col("source_path"))
    # The layout is told from the file's own name.
    layout = detect_layout(lines.join(datasets.select("path"), "path", "left_semi")).filter("format = 'vcf'")
    vcf = saved(named.join(layout.select(F.col("path").alias("source_path"), "format"), "source_path"))
    own = own.select(F.col("_dataset").alias("path"), "line_no", "line").join(vcf.select("path"), "path", "left_semi")

    text = saved(restamp(own, vcf.select("path", "format"), vcf.select("path", *MANAGED_KEYS)))
    records = scan_gwas_vcf(own, vcf.select("path", "format"))
    extra = records.select("path", "line_no", vcf_integer(info_field("fields", "POS19")).alias("POS19"), info_field("fields", "SNPID").alias("SNPID"),
                           vcf_number(format_field("fields", "LP")).alias("LP"))
    labels = vcf.select("path", "source_path", "dataset_id", "study_id", "phenotype", "ancestry", "row_hash", F.col("used").alias("population"))
    flat = flat_records(records).join(extra.dropDuplicates(["path", "line_no"]), ["path", "line_no"]).join(labels, "path")
    table = flat.filter(F.col("POS").isNotNull()).select(
        "dataset_id", F.col("source_path").alias("path"), F.col("line_no").alias("row_ord"), normalise_chromosome("CHR").alias("CHR"),
        F.col("POS").alias("POS38"), "POS19", clean_rsid(F.col("SNP"), F.lit(None).cast("string")).alias("SNP"), "SNPID",
        F.upper("ALT").alias("EA"), F.upper("REF").alias("OA"), "EAF", "BETA", "SE", "P", "LP", round_half_up("N").alias("N"),
        F.when(F.col("EAF").isNotNull(), "input").alias("eaf_source"), F.lit("input").alias("pos38_source"), "study_id", "phenotype", "ancestry",
        F.create_map().cast("map<string,string>").alias("extras"), "row_hash", "population")
    table = saved(table.dropna(subset=REQUIRED).select(*CANONICAL_COLUMNS))

    counts = text.groupBy(F.col("path").alias("dataset_id")).agg(
        F.count_if(~F.col("text").startswith("#") & (F.trim("text") != "")).alias("input_rows"), F.count_if("changed").alias("sample_size_values_rounded"))
    kept = table.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("output_rows"))
    report = vcf.join(counts, "dataset_id", "left").join(kept, "dataset_id", "left").select(
        "dataset_id", "study_id", "output_id", "manifest_line", F.col("source_path").alias("path"), "phenotype", "ancestry", "sex", "PMID", "author", "year",
        "row_hash", F.lit("gwas_vcf").alias("input_format"), F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
        F.when(F.col("sample_size_values_rounded") > 0, F.col("sample_size_values_rounded")).alias("sample_size_values_rounded"),
        F.col("requested").alias("reference_population"), F.col("used").alias("population_used"),
        F.coalesce("output_rows", F.lit(0)).cast("long").alias("output_rows"), F.lit("GRCh38").alias("coordinate_build"))
    return ExistingVcf(table, text.select(F.col("path").alias("dataset_id"), "out_line", "text"), report)
