"""Chromosome, allele and variant-identifier rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcanon.functions.numbers import NUMBER_PATTERN
from statcanon.functions.text import EMPTY_CHROM_TOKENS, col_of, is_empty_id, let, lookup, strip

# Named chromosome spellings and the canonical name they stand for.
CHROM_ALIASES = {
    "XY": "X",
    "PAR": "X",
    "M": "MT",
    "MITO": "MT",
    "MITOCHONDRIAL": "MT",
}

# Whole numbers 1-26 and the canonical chromosome they name.
NUMBERED_CHROMS = {**{str(i): str(i) for i in range(1, 23)}, "23": "X", "24": "Y", "25": "MT", "26": "MT"}

# Rank of the non-numeric canonical chromosomes in genomic order; anything else ranks 999.
CHROM_RANKS = {"X": 23, "Y": 24, "MT": 25}
UNKNOWN_CHROM_RANK = 999


def normalise_chromosome(c: Column | str) -> Column:
    """Canonical chromosome name: 1-22, X, Y, MT, or the cleaned text of anything else.

    Trims, removes a leading ``chr`` in any case and upper-cases.  Any spelling of
    a whole number 1-26 (``01``, ``23.0``) maps to its number, with 23 as X, 24 as
    Y and 25 and 26 as MT.  Missing spellings give null.
    """
    def rule(raw: Column, text: Column) -> Column:
        as_num = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        whole = F.when((as_num == F.floor(as_num)) & (as_num >= 1) & (as_num <= 26), as_num.cast("int"))
        numbered = lookup(whole.cast("string"), NUMBERED_CHROMS)
        missing = raw.isNull() | F.lower(raw).isin(EMPTY_CHROM_TOKENS) | F.lower(text).isin(EMPTY_CHROM_TOKENS)
        return F.when(missing, F.lit(None).cast("string")).otherwise(
            F.coalesce(numbered, lookup(text, CHROM_ALIASES), text)
        )

    raw = strip(col_of(c))
    text = F.upper(strip(F.regexp_replace(raw, r"(?i)^chr", "")))
    return let(rule, raw, text)


def chromosome_rank(canonical: Column | str) -> Column:
    """Sort rank of a canonical chromosome: its number, X 23, Y 24, MT 25, else 999."""
    c = col_of(canonical)
    rank = F.when(c.rlike(r"^\d+$") & (F.length(c) < 9), c.cast("int"))
    for name, r in CHROM_RANKS.items():
        rank = F.when(c == name, F.lit(r)).otherwise(rank)
    return F.coalesce(rank, F.lit(UNKNOWN_CHROM_RANK))


def extract_rsid(c: Column | str) -> Column:
    """First word-bounded ``rs<digits>`` in the text, lower-cased, else null."""
    return F.lower(F.regexp_substr(col_of(c), F.lit(r"(?i)\brs\d+\b")))


def clean_snpid(snp: Column | str, snpid: Column | str) -> Column:
    """The source identifier: trimmed SNPID, or the trimmed SNP when SNPID carries no value."""
    snp, snpid = col_of(snp), col_of(snpid)
    return F.when(~is_empty_id(snpid), strip(snpid)).when(~is_empty_id(snp), strip(snp))


def clean_rsid(snp: Column | str, snpid: Column | str, keep_other_names: bool = False) -> Column:
    """The rsID of a row.

    The first word-bounded ``rs<digits>`` in SNP, else in SNPID, lower-cased.
    Failing that, the trimmed SNP when it starts with ``rs`` (so ``rs12_A_G``
    survives whole); with ``keep_other_names`` any other non-empty SNP text is
    kept too.  Otherwise null.
    """
    def rule(snp: Column, snpid: Column) -> Column:
        snp_present = ~is_empty_id(snp)
        from_snp = F.when(snp_present, extract_rsid(snp))
        from_snpid = F.when(~is_empty_id(snpid), extract_rsid(snpid))
        trimmed = strip(snp)
        if keep_other_names:
            fallback = F.when(snp_present, trimmed)
        else:
            fallback = F.when(snp_present & F.lower(trimmed).startswith("rs"), trimmed)
        return F.coalesce(from_snp, from_snpid, fallback)

    return let(rule, col_of(snp), col_of(snpid))


def upper_allele(c: Column | str) -> Column:
    return F.upper(col_of(c))


def vcf_allele(c: Column | str) -> Column:
    """VCF spelling of an allele: trimmed, upper-cased, every character outside ACGTN as N; missing as N."""
    t = F.upper(strip(col_of(c)))
    missing = t.isNull() | t.isin("", "NAN", "NONE", ".")
    return F.when(missing, F.lit("N")).otherwise(F.regexp_replace(t, r"[^ACGTN]", "N"))
