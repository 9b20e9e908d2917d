"""Runnable jobs: each reads the input tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``.  Table
folders hold one Parquet table per name (``sumstat_lines``, ``study_manifest``,
``pop_lookup``, ``run_ledger``, ``archive_files``, ``checksum_lines``,
``exclusion_keys`` and the ``panel_*`` tables).  Jobs with side outputs (counts,
warnings, written files) expose them through the functions they call; the
returned DataFrame is the main result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcanon.functions.genome import normalise_chromosome
from statcanon.functions.numbers import parse_double, parse_whole
from statcanon.operators import association, catalog
from statcanon.operators import columns as colops
from statcanon.operators import liftover, panel
from statcanon.operators import reference as ref
from statcanon.operators import side_tables as sides
from statcanon.operators import variants as var
from statcanon.operators import vcf as vcfops
from statcanon.plans import qc as qcplan
from statcanon.plans import standardise as std
from statcanon.plans import vcf_output as vcfout
from statcanon.operators.study_settings import StudySettings
from statcanon.plans.binding import bind_studies, bind_tables, cells_by_role
from statcanon.plans.existing_vcf import pass_through
from statcanon.session import saved, shared_folder
from statcanon.sources import manifest as mf
from statcanon.sources import raw_files as rf
from statcanon.sources.tables import Tables
from statcanon.streaming import incremental, ledger


# --- raw files -----------------------------------------------------------------------------------

def detect_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format (vcf or table) and delimiter of every raw file."""
    t = Tables(spark, tables_dir)
    return rf.detect_layout(t.sumstat_lines).select("path", "format", "delimiter")


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every data line of every table-format file."""
    t = Tables(spark, tables_dir)
    headers = rf.table_headers(rf.detect_layout(t.sumstat_lines))
    return rf.scan_delimited(t.sumstat_lines, headers).select("path", "line_no", "cells")


def header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of every table-format file (side table of ``scan_delimited``)."""
    t = Tables(spark, tables_dir)
    return rf.table_headers(rf.detect_layout(t.sumstat_lines)).select("path", "names")


def scan_gwas_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every GWAS-VCF file with INFO and first-sample FORMAT maps."""
    t = Tables(spark, tables_dir)
    recs = rf.scan_gwas_vcf(t.sumstat_lines, rf.detect_layout(t.sumstat_lines))
    return recs.select("path", "line_no", "CHROM", "POS", "ID", "OA", "EA", "info", "values")


def file_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: line, blank, data, ragged and repeated-line counts."""
    t = Tables(spark, tables_dir)
    return rf.file_line_profile(t.sumstat_lines, rf.detect_layout(t.sumstat_lines))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source column bound to each canonical role in each table file."""
    t = Tables(spark, tables_dir)
    return bind_tables(t.sumstat_lines).bound.select("path", "role", "source_column")


# --- manifest ------------------------------------------------------------------------------------

def dataset_study_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """study_id and source type of every manifest row."""
    return mf.study_ids(Tables(spark, tables_dir).study_manifest)


def dataset_output_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output identifier of every manifest row."""
    return mf.output_ids(Tables(spark, tables_dir).study_manifest)


def manifest_row_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every manifest row."""
    return mf.row_hashes(Tables(spark, tables_dir).study_manifest)


def dataset_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dataset keys of every manifest row with a location."""
    return mf.dataset_keys(Tables(spark, tables_dir).study_manifest)


def ancestry_to_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested and used lookup population of every manifest row."""
    t = Tables(spark, tables_dir)
    return mf.populations(t.study_manifest, t.pop_lookup)


def build_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared genome build of every manifest row as hg19, hg38 or null."""
    return mf.build_labels(Tables(spark, tables_dir).study_manifest)


# --- per-row cleaning of table files -------------------------------------------------------------

def normalise_chromosomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical name of every distinct raw chromosome spelling in the table files."""
    t = Tables(spark, tables_dir)
    return var.chromosome_spellings(bind_tables(t.sumstat_lines).cells)


def normalise_variant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rsID and source identifier of every table row."""
    t = Tables(spark, tables_dir)
    return var.with_clean_ids(bind_tables(t.sumstat_lines).cells).select("path", "line_no", "SNP", "SNPID")


def normalise_alleles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased alleles of every table row, and their VCF spelling."""
    t = Tables(spark, tables_dir)
    return var.with_alleles(bind_tables(t.sumstat_lines).cells).select("path", "line_no", "EA", "OA", "vcf_EA", "vcf_OA")


def round_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample size of every table row rounded half up."""
    t = Tables(spark, tables_dir)
    return var.with_sample_size(bind_tables(t.sumstat_lines).cells).select("path", "line_no", "N")


def convert_p_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P and LP of every table row, P derived from LOG10P only for files without any P."""
    t = Tables(spark, tables_dir)
    return var.with_p_values(bind_tables(t.sumstat_lines).cells).select("path", "line_no", "P", "LP", "derived")


def derive_other_allele(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other allele derived from REF, ALT and the tested allele in PLINK-style files."""
    t = Tables(spark, tables_dir)
    x = var.with_derived_other_allele(bind_tables(t.sumstat_lines).cells)
    return x.filter("derive_oa").select("path", "line_no", F.upper("EA_raw").alias("EA"), F.col("OA_derived").alias("OA"))


# --- population lookup ---------------------------------------------------------------------------

def dedupe_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First lookup row per population and rsID, and per population and SNPID."""
    d = ref.dedupe_lookup(Tables(spark, tables_dir).pop_lookup)
    return d.select("key_kind", "population", "key", "CHR", "POS19", "POS38", "EAF", "row_ord")


def scan_population_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows of the population each manifest dataset uses."""
    t = Tables(spark, tables_dir)
    used = mf.populations(mf.manifest_rows(t.study_manifest), t.pop_lookup).filter(F.col("used").isNotNull())
    lookup = t.pop_lookup
    snp = ref.lookup_rsid_column(lookup)
    rows = lookup.select(
        "population", "row_ord", F.col(snp).alias("SNP"), "SNPID", "CHR", "POS19", "POS38", F.col("EAF").alias("freq")
    )
    return used.select("manifest_line", F.col("used").alias("population")).join(rows, "population").select(
        "manifest_line", "population", "row_ord", "SNP", "SNPID", "CHR", "POS19", "POS38", "freq"
    )


def lookup_position_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup population, how often POS38 merely repeats POS19."""
    return ref.position_agreement(Tables(spark, tables_dir).pop_lookup)


def sort_genomic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomic order of the lookup rows of each population."""
    return ref.genomic_positions(Tables(spark, tables_dir).pop_lookup)


def _manifest_table_rows(spark: SparkSession, tables_dir: str):
    """Bound, cleaned table rows of files named by the manifest, with their lookup population."""
    t = Tables(spark, tables_dir)
    ds = mf.datasets(t.study_manifest, t.pop_lookup).select("path", F.col("used").alias("population"))
    bound = bind_tables(t.sumstat_lines)
    cells = var.with_clean_ids(bound.cells).join(ds, "path")
    return t, bound, cells


def _fill_input(cells: DataFrame) -> DataFrame:
    return cells.select(
        "path", "line_no", "population", "SNP", "SNPID",
        F.col("CHR_raw").alias("CHR"),
        parse_whole("POS19_raw").alias("POS19"),
        parse_whole("POS38_raw").alias("POS38"),
        parse_double("EAF_raw").alias("EAF"),
    )


def fill_by_rsid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing chromosome, positions and frequency of table rows filled from the lookup by rsID."""
    t, _, cells = _manifest_table_rows(spark, tables_dir)
    filled = ref.fill_by_rsid(_fill_input(cells), ref.dedupe_lookup(t.pop_lookup))
    return filled.select("path", "line_no", "CHR", "POS19", "POS38", "EAF", "eaf_source")


def recover_rsid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rsID, positions and frequency recovered by SNPID for table rows without an rsID."""
    t, _, cells = _manifest_table_rows(spark, tables_dir)
    dedup = ref.dedupe_lookup(t.pop_lookup)
    filled = ref.fill_by_rsid(_fill_input(cells), dedup)
    rec = ref.recover_rsid(filled, dedup)
    return rec.select("path", "line_no", "SNP", "POS19", "POS38", "EAF", "recovered")


def infer_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table file named in the manifest, the genome build voted by matching positions to the lookup."""
    t, bound, cells = _manifest_table_rows(spark, tables_dir)
    rows = cells.select("path", "line_no", "population", "SNP", "SNPID", parse_whole("POS_raw").alias("POS"))
    votes = ref.build_vote(rows, ref.dedupe_lookup(t.pop_lookup), ref.BUILD_SAMPLE_ROWS)
    files = bound.headers.select("path").join(
        mf.datasets(t.study_manifest, t.pop_lookup).select("path"), "path", "left_semi"
    )
    return files.join(votes, "path", "left").select(
        "path",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("m19", F.lit(0)).cast("long").alias("m19"),
        F.coalesce("m38", F.lit(0)).cast("long").alias("m38"),
        "build",
    )



# --- GWAS-VCF files ------------------------------------------------------------------------------

def _vcf_records(t: Tables) -> DataFrame:
    return rf.scan_gwas_vcf(t.sumstat_lines, rf.detect_layout(t.sumstat_lines))


def vcf_qc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QC points (CHR, POS, LP, SNP, SNPID) of every GWAS-VCF record."""
    return vcfops.qc_points(_vcf_records(Tables(spark, tables_dir)))


def filter_qc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GWAS-VCF QC points usable for QQ and Manhattan plots, with both flags."""
    pts = vcfops.filter_points(vcfops.qc_points(_vcf_records(Tables(spark, tables_dir))))
    return pts.select("path", "line_no", "LP", "qq", "manhattan")


def qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against expected -log10 P of every GWAS-VCF file."""
    return vcfops.qq_points(vcfops.filter_points(vcfops.qc_points(_vcf_records(Tables(spark, tables_dir)))))


def manhattan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manhattan plot coordinates of every GWAS-VCF file."""
    return vcfops.manhattan_points(vcfops.filter_points(vcfops.qc_points(_vcf_records(Tables(spark, tables_dir)))))


def thin_points(spark: SparkSession, tables_dir: str, cap: int = vcfops.QQ_CAP) -> DataFrame:
    """GWAS-VCF QC points capped per file: strongest signals plus a seeded sample."""
    pts = vcfops.qc_points(_vcf_records(Tables(spark, tables_dir))).select("path", "line_no", "LP")
    return vcfops.thin_points(pts, cap)


def round_vcf_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GWAS-VCF data lines with SS rounded half up in every sample column."""
    t = Tables(spark, tables_dir)
    return vcfops.round_sample_sizes(t.sumstat_lines, rf.detect_layout(t.sumstat_lines))


def restamp_existing_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest studies already in GWAS-VCF with fresh managed header lines and rounded sample sizes."""
    t = Tables(spark, tables_dir)
    out = vcfout.restamp(t.sumstat_lines, rf.detect_layout(t.sumstat_lines), mf.file_labels(t.study_manifest))
    return out.select("path", "out_line", "text")


def export_flat(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten flat columns of every GWAS-VCF record, first sample only.

    They are also written as tab-separated text, one folder for each file, below ``out_dir`` or else a new folder in
    the session's shared one.
    """
    flat = vcfops.flat_records(_vcf_records(Tables(spark, tables_dir)))
    vcfops.write_flat(flat, out_dir or f"{shared_folder(spark)}/flat-{uuid.uuid4().hex}")
    return flat


def audit_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GWAS-VCF conformance violation counts per file."""
    t = Tables(spark, tables_dir)
    return vcfops.audit(t.sumstat_lines, rf.detect_layout(t.sumstat_lines))


# --- genotype panel ------------------------------------------------------------------------------

def panel_select_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrelated panel samples with their super-population and ALL."""
    t = Tables(spark, tables_dir)
    return panel.select_samples(t.panel_samples, t.panel_relatives)


def panel_filter_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autosomal, single-base, biallelic panel variants."""
    return panel.filter_variants(Tables(spark, tables_dir).panel_variants)


def panel_drop_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered panel variants without any variant whose ID repeats."""
    return panel.drop_duplicate_ids(panel.filter_variants(Tables(spark, tables_dir).panel_variants))


def _panel_parts(t: Tables):
    chosen = panel.select_samples(t.panel_samples, t.panel_relatives)
    kept = panel.drop_duplicate_ids(panel.filter_variants(t.panel_variants))
    return chosen, kept


def panel_allele_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALT and minor allele frequency per population and kept variant, MAF at least 0.01."""
    t = Tables(spark, tables_dir)
    chosen, kept = _panel_parts(t)
    return panel.allele_frequency(t.panel_genotypes, chosen, kept)


def build_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows per population for every kept panel variant, EAF from that population's MAF."""
    t = Tables(spark, tables_dir)
    chosen, kept = _panel_parts(t)
    return panel.lookup_rows(kept, panel.allele_frequency(t.panel_genotypes, chosen, kept))


def build_reference_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population lookup built end to end from the genotype panel."""
    t = Tables(spark, tables_dir)
    return panel.reference_lookup(t.panel_samples, t.panel_relatives, t.panel_variants, t.panel_genotypes)


# --- catalogue mirror ----------------------------------------------------------------------------

def pick_summary_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary-statistics file chosen per catalogue accession of the manifest."""
    t = Tables(spark, tables_dir)
    return catalog.pick_summary_file(t.study_manifest, t.archive_files)


def verify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksum status of every mirrored file."""
    t = Tables(spark, tables_dir)
    return catalog.verify_files(t.archive_files, t.checksum_lines)


def catalog_mirror_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen file and checksum status per catalogue accession."""
    t = Tables(spark, tables_dir)
    return catalog.mirror_intake(t.study_manifest, t.archive_files, t.checksum_lines)


# --- ledger --------------------------------------------------------------------------------------

def upsert_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with each hash's latest complete result."""
    return ledger.upsert(Tables(spark, tables_dir).run_ledger)


def select_pending_datasets(spark: SparkSession, tables_dir: str, only_study: str | None = None,
                            force: bool = False, row_limit: int = 0) -> DataFrame:
    """Which manifest rows this run standardises, skips, filters or defers."""
    t = Tables(spark, tables_dir)
    out = ledger.pending(t.study_manifest, t.run_ledger, only_study=only_study, force=force, row_limit=row_limit)
    return out.select("manifest_line", "row_hash", "status")


# --- configured side tables ----------------------------------------------------------------------

def _study_settings(t: Tables) -> StudySettings:
    return StudySettings(t.study_settings, t.exclusion_keys, t.study_annotations)


def apply_study_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every study's raw lines after its own exclusions and joins: cells by canonical role, and carried extras by column."""
    t = Tables(spark, tables_dir)
    studies = bind_studies(t.sumstat_lines, saved(mf.study_files(t.study_manifest)), _study_settings(t))
    return cells_by_role(studies).withColumnRenamed("path", "row_hash")


def exclude_variants(spark: SparkSession, tables_dir: str, lists: list[tuple[str, str]] | None = None) -> DataFrame:
    """Table rows kept after removing keys listed in the exclusion lists (all lists on SNP by default)."""
    t = Tables(spark, tables_dir)
    headers = rf.table_headers(rf.detect_layout(t.sumstat_lines))
    rows = rf.scan_delimited(t.sumstat_lines, headers)
    kept, _ = sides.exclude(rows, headers, t.exclusion_keys, lists)
    return kept.select("path", "line_no")


def annotate_variants(spark: SparkSession, tables_dir: str, population: str = "EUR",
                      left_key: str = "SNP", right_key: str = "SNP") -> DataFrame:
    """Table rows left-joined to one population's lookup rows on a raw key column."""
    t = Tables(spark, tables_dir)
    headers = rf.table_headers(rf.detect_layout(t.sumstat_lines))
    rows = rf.scan_delimited(t.sumstat_lines, headers)
    side = t.pop_lookup.filter(F.col("population") == population).drop("population")
    joined, _ = sides.annotate(rows, headers, side, left_key, right_key)
    return joined.select(
        "path", "line_no", F.col("side_row_ord").alias("row_ord"), F.col("side_POS19").alias("POS19"),
        F.col("side_POS38").alias("POS38"), F.col("side_EAF").alias("EAF"),
    )


# --- QC points of raw tables ---------------------------------------------------------------------

def project_qc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table rows projected to QC points, binding columns by header only."""
    t = Tables(spark, tables_dir)
    return qcplan.raw_points(bind_tables(t.sumstat_lines, roles=qcplan.QC_ROLES, by_header_only=True).cells)


# --- standardisation -----------------------------------------------------------------------------

def _standardised(spark: SparkSession, tables_dir: str) -> std.Standardised:
    t = Tables(spark, tables_dir)
    return std.standardise(t.sumstat_lines, t.study_manifest, t.pop_lookup, _study_settings(t))


def standardise_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table-format study of the manifest as one canonical variant table (incomplete rows dropped)."""
    return _standardised(spark, tables_dir).table


def qc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One QC row per standardised dataset."""
    return _standardised(spark, tables_dir).report


def association_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genome-wide significant loci of every standardised study with their strongest variant."""
    return association.loci(_standardised(spark, tables_dir).table)


def meta_analyse_phenotypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One effect per phenotype and variant, combined over all standardised studies."""
    return association.meta_analysis(_standardised(spark, tables_dir).table)


def check_reference_alleles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each standardised study's alleles and frequencies agree with the population lookup."""
    return association.reference_alleles(_standardised(spark, tables_dir).table, Tables(spark, tables_dir).pop_lookup)


def check_study_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomic inflation of every standardised study, and how well its P-values agree with its effects."""
    return association.study_statistics(_standardised(spark, tables_dir).table)


def look_up_lead_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead variant of every significant locus in each standardised study that has it."""
    return association.lead_variants(_standardised(spark, tables_dir).table)


def estimate_causal_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of each studied trait on every other, with lead variants as instruments."""
    return association.causal_effects(saved(look_up_lead_variants(spark, tables_dir)))


def lift_to_hg38(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table row with an hg19 position moved to hg38 through aligned blocks, not by the lookup or a copy."""
    placed = _standardised(spark, tables_dir).placed.withColumn("CHR", normalise_chromosome("CHR")).filter("CHR is not null and POS19 is not null")
    lifted = liftover.lift(placed.select("row_hash", "line_no", "CHR", "POS19", "EA", "OA"), Tables(spark, tables_dir).chain_blocks)
    return lifted.select("row_hash", "line_no", "CHR", "POS19", "CHR38", "POS38", "strand", "EA", "OA")


def lift_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each dataset the aligned blocks move to hg38, and how many they don't cover."""
    return liftover.coverage(lift_to_hg38(spark, tables_dir), "row_hash")


def project_canonical(spark: SparkSession, tables_dir: str, extras: list[str] | None = None) -> DataFrame:
    """Bound columns of every table file projected onto the canonical schema, bad numbers as null.

    ``extras`` maps the other source columns to their cells: the named ones, or all that fill no role.
    """
    tables = bind_tables(Tables(spark, tables_dir).sumstat_lines)
    rows = tables.cells.join(colops.other_columns(tables.headers, tables.bound, extras), "path", "left")
    return colops.project_canonical(rows).select("path", "line_no", "CHR", "POS", "POS19", "POS38", "SNP", "SNPID", "EA", "OA", "EAF", "BETA",
                                                 "SE", "P", "LOG10P", "N", colops.carried("others").alias("extras"))


def assign_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows with their generic position placed in POS19 or POS38, and the build and method that decided."""
    rows = _standardised(spark, tables_dir).rows
    return rows.select("dataset_id", "path", "row_ord", "POS", F.col("placed_POS19").alias("POS19"),
                       F.col("placed_POS38").alias("POS38"), "build", F.col("build_method").alias("method"))


def backfill_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table rows after lookup fills and copies: the origin of POS38, and which position was copied from the other."""
    rows = _standardised(spark, tables_dir).rows
    return rows.select("dataset_id", "path", "row_ord", "POS19", "POS38", "pos38_source", "copied_pos19", "copied_pos38")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete canonical rows, each with the number of incomplete ones removed from its dataset.

    A dataset without any complete row has one row with that number only."""
    rows = _standardised(spark, tables_dir).rows
    counts = saved(rows.groupBy("dataset_id").agg(F.count_if(~F.col("complete")).alias("removed_rows"), F.count_if("complete").alias("_kept")))
    removed = counts.select("dataset_id", "removed_rows")
    kept = rows.filter("complete").join(removed, "dataset_id").select("dataset_id", "removed_rows", "path", "row_ord", *std.REQUIRED)
    return kept.unionByName(counts.filter("_kept = 0").drop("_kept"), allowMissingColumns=True)


def write_gwas_vcf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GWAS-VCF text of every standardised dataset, one row per output line."""
    s = _standardised(spark, tables_dir)
    ds = s.report.select("dataset_id", *vcfout.MANAGED_KEYS)
    return vcfout.render_vcf(s.table, ds)


def fill_qc_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw QC points of manifest table files with chromosome and position filled from the lookup."""
    t = Tables(spark, tables_dir)
    ds = saved(mf.datasets(t.study_manifest, t.pop_lookup))
    lines = t.sumstat_lines.join(ds.select("path"), "path", "left_semi")
    delimiters = ds.select("path", F.col("declared_delimiter").alias("delimiter"))
    pts = qcplan.raw_points(bind_tables(lines, delimiters, roles=qcplan.QC_ROLES, by_header_only=True).cells)
    pts = pts.join(ds.select("path", F.col("used").alias("population")), "path")
    return qcplan.fill_positions(pts, ref.dedupe_lookup(t.pop_lookup)).drop("population")


def raw_qc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-stage QC points of every manifest table file: projected, position-filled, filtered and thinned."""
    t = Tables(spark, tables_dir)
    return qcplan.raw_qc_points(t.sumstat_lines, mf.datasets(t.study_manifest, t.pop_lookup), t.pop_lookup, vcfops.READ_CAP)


def qc_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """QQ and Manhattan data of the raw and standardised form of every dataset, GWAS-VCF studies included."""
    t = Tables(spark, tables_dir)
    s = _standardised(spark, tables_dir)
    vcf = pass_through(t.sumstat_lines, s.datasets)
    raw = qcplan.raw_qc_points(t.sumstat_lines, mf.datasets(t.study_manifest, t.pop_lookup), t.pop_lookup)
    raw_vcf = vcfops.filter_points(vcfops.qc_points(_vcf_records(t)))
    points = raw.unionByName(raw_vcf).join(s.datasets.select("path", "dataset_id"), "path")
    return qcplan.compare(points, qcplan.standardised_points(s.table.unionByName(vcf.table)))


def incremental_standardise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after standardising only the manifest rows that are new or changed since it was written.

    The outputs it names are written below the session's shared folder, each run in a folder of its own.
    """
    t = Tables(spark, tables_dir)
    root = f"{shared_folder(spark)}/standardised-{uuid.uuid4().hex}"
    incremental.run(spark, t.sumstat_lines, t.study_manifest, t.pop_lookup, _study_settings(t), t.run_ledger, root, f"{root}/ledger")
    return spark.read.parquet(f"{root}/ledger")
