"""Per-row cleaning of bound table cells: identifiers, alleles, chromosomes, sample sizes, p-values.

Every function takes the bound-cell frame (one row per data line with
``<ROLE>_raw`` texts and ``col_<ROLE>`` bindings) and adds or selects columns;
side counters are per-file grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcanon.functions.genome import (
    clean_rsid,
    clean_snpid,
    extract_rsid,
    normalise_chromosome,
    upper_allele,
    vcf_allele,
)
from statcanon.functions.numbers import finite, lp_to_p, p_to_lp, parse_double, round_half_up
from statcanon.functions.text import is_empty_id, strip


def chromosome_spellings(cells: DataFrame) -> DataFrame:
    """``raw, chr``: every distinct non-null raw chromosome cell and its canonical name."""
    return cells.select(F.col("CHR_raw").alias("raw")).filter(F.col("raw").isNotNull()).distinct().select(
        "raw", normalise_chromosome("raw").alias("chr")
    )


def with_clean_ids(cells: DataFrame) -> DataFrame:
    """Adds ``SNP`` (rsID or null) and ``SNPID`` (source identifier) from the bound raw cells."""
    return cells.withColumn("SNP", clean_rsid("SNP_raw", "SNPID_raw")).withColumn(
        "SNPID", clean_snpid("SNP_raw", "SNPID_raw")
    )


def variant_id_counts(cells: DataFrame) -> DataFrame:
    """Per file: ``rsid_extracted, compound_snpid_preserved, compound_snp_values_changed``."""
    snp, snpid = F.col("SNP_raw"), F.col("SNPID_raw")
    extracted = F.coalesce(
        F.when(~is_empty_id(snp), extract_rsid(snp)), F.when(~is_empty_id(snpid), extract_rsid(snpid))
    )
    return cells.groupBy("path").agg(
        F.count_if(extracted.isNotNull()).alias("rsid_extracted"),
        F.count_if(is_empty_id(snpid) & ~is_empty_id(snp)).alias("compound_snpid_preserved"),
        F.count_if(extracted.isNotNull() & (F.lower(strip(snp)) != extracted)).alias("compound_snp_values_changed"),
    )


def with_alleles(cells: DataFrame) -> DataFrame:
    """Adds upper-cased ``EA``/``OA`` and their VCF spellings ``vcf_EA``/``vcf_OA``."""
    return (
        cells.withColumn("EA", upper_allele("EA_raw"))
        .withColumn("OA", upper_allele("OA_raw"))
        .withColumn("vcf_EA", vcf_allele("EA_raw"))
        .withColumn("vcf_OA", vcf_allele("OA_raw"))
    )


def with_sample_size(cells: DataFrame) -> DataFrame:
    """Adds ``N`` = floor(x + 0.5) of the bound sample size, and ``N_fractional`` for finite non-whole x."""
    x = parse_double("N_raw")
    return cells.withColumn("N", round_half_up(x)).withColumn("N_fractional", x != F.floor(x))


def sample_size_counts(cells: DataFrame) -> DataFrame:
    """Per file: ``sample_size_values_rounded`` (only files where it is non-zero)."""
    return (
        with_sample_size(cells).groupBy("path").agg(F.count_if("N_fractional").alias("sample_size_values_rounded"))
        .filter(F.col("sample_size_values_rounded") > 0)
    )


def p_value_flags(cells: DataFrame) -> DataFrame:
    """Per file: ``derive_p`` when the file has no P value and binds LOG10P."""
    return cells.groupBy("path").agg(
        ((F.count(parse_double("P_raw")) == 0) & F.max(F.col("col_LOG10P").isNotNull())).alias("derive_p")
    )


def with_p_values(cells: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Adds ``P``, ``LP`` and ``derived``.

    For files whose P column is wholly empty and that bind LOG10P, P = 10^-LOG10P
    and LP = LOG10P, so a LOG10P of 400 keeps LP 400 although P underflows to 0.
    Otherwise P is the input P and LP = -log10 P (null for P <= 0 or non-finite).
    There is no per-row fallback.
    """
    flags = flags if flags is not None else p_value_flags(cells)
    x = cells.join(flags, "path", "left")
    p_in = parse_double("P_raw")
    log10p = parse_double("LOG10P_raw")
    derived = F.coalesce(F.col("derive_p"), F.lit(False))
    return (
        x.withColumn("P", F.when(derived, lp_to_p(log10p)).otherwise(p_in))
        .withColumn("LP", F.when(derived, finite(log10p) + F.lit(0.0)).otherwise(p_to_lp(p_in)))
        .withColumn("derived", derived)
        .drop("derive_p")
    )


def other_allele_flags(cells: DataFrame) -> DataFrame:
    """Per file: ``derive_oa`` when REF, ALT and EA are bound and OA holds no value or is the REF column."""
    oa_values = F.count(F.when(~is_empty_id("OA_raw") & F.col("OA_raw").isNotNull(), F.lit(1)))
    bound = F.col("col_REF").isNotNull() & F.col("col_ALT").isNotNull() & F.col("col_EA").isNotNull()
    same_as_ref = F.col("col_OA") == F.col("col_REF")
    return cells.groupBy("path").agg(
        F.max(bound).alias("bound"),
        F.max(F.coalesce(same_as_ref, F.lit(False))).alias("oa_is_ref"),
        oa_values.alias("oa_values"),
    ).select("path", (F.col("bound") & ((F.col("oa_values") == 0) | F.col("oa_is_ref"))).alias("derive_oa"))


def with_derived_other_allele(cells: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """For flagged files: OA = ALT when EA = REF, REF when EA = ALT, else the bound OA (upper case, trimmed)."""
    flags = flags if flags is not None else other_allele_flags(cells)
    x = cells.join(flags, "path", "left").withColumn("derive_oa", F.coalesce("derive_oa", F.lit(False)))
    ea, ref, alt = (F.upper(strip(F.col(c))) for c in ("EA_raw", "REF_raw", "ALT_raw"))
    derived = F.when(ea == ref, alt).when(ea == alt, ref).otherwise(F.upper(F.col("OA_raw")))
    return x.withColumn("OA_derived", F.when(F.col("derive_oa"), derived))

