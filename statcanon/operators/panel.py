"""Building the population lookup from a genotype panel.

The panel is three tables: samples, variants and dense genotype calls (one
row per variant and sample with the ALT dosage 0, 1 or 2).  Steps, in order:
select unrelated samples and assign populations, keep clean biallelic
autosomal SNVs, drop every copy of a repeated variant ID, compute allele
frequencies per population, and shape lookup rows.  Frequencies are one
grouped aggregate over the genotype calls, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Super-populations that get their own lookup; every kept sample is also in ALL.
SUPER_POPULATIONS = ["AFR", "AMR", "EAS", "EUR", "SAS"]
ALL_POPULATION = "ALL"
LOOKUP_POPULATIONS = SUPER_POPULATIONS + [ALL_POPULATION]
AUTOSOMES = [str(i) for i in range(1, 23)]
BASES = ["A", "C", "G", "T"]
MIN_MAF = 0.01
MISSING_ID = "."


def select_samples(samples: DataFrame, relatives: DataFrame) -> DataFrame:
    """``sample_id, population``: samples not listed as relatives, in their super-population and in ALL."""
    kept = samples.join(relatives.select("sample_id").distinct(), "sample_id", "left_anti")
    pops = F.array(
        F.when(F.col("super_population").isin(SUPER_POPULATIONS), F.col("super_population")),
        F.lit(ALL_POPULATION),
    )
    return kept.select("sample_id", F.explode(pops).alias("population")).filter(F.col("population").isNotNull())


def filter_variants(variants: DataFrame) -> DataFrame:
    """Variants on chromosomes 1-22 whose REF and ALT are each a single A, C, G or T."""
    return variants.filter(
        F.col("CHROM").isin(AUTOSOMES) & F.col("REF").isin(BASES) & F.col("ALT").isin(BASES) & ~F.col("ALT").contains(",")
    )


def drop_duplicate_ids(variants: DataFrame) -> DataFrame:
    """Removes every variant whose ID occurs on two or more rows; the missing ID '.' is never a duplicate."""
    dups = (
        variants.filter(F.col("ID").isNotNull() & (F.col("ID") != MISSING_ID))
        .groupBy("ID").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1).select("ID")
    )
    return variants.join(dups, "ID", "left_anti").select(*variants.columns)


def frequencies(genotypes: DataFrame, samples: DataFrame, variants: DataFrame) -> DataFrame:
    """``population, variant_key, called, alt_freq, maf`` for every population and kept variant with a call.

    ``called`` counts non-missing dosages; alt_freq = sum(dosage) / (2 called);
    maf = min(alt_freq, 1 - alt_freq).  Missing calls leave the denominator.
    """
    # Samples of the same populations are summed first, and the sums then count for each population: no call is doubled.
    groups = samples.groupBy("sample_id").agg(F.sort_array(F.collect_set("population")).alias("populations"))
    g = genotypes.join(variants.select("variant_key"), "variant_key", "left_semi").join(groups, "sample_id")
    sums = g.groupBy("variant_key", "populations").agg(F.count("alt_dosage").alias("called"), F.sum("alt_dosage").alias("alt_sum"))
    agg = sums.select("variant_key", F.explode("populations").alias("population"), "called", "alt_sum").groupBy("population", "variant_key").agg(
        F.sum("called").alias("called"), F.sum("alt_sum").alias("alt_sum"))
    freq = F.try_divide(F.col("alt_sum").cast("double"), F.col("called") * 2.0)
    return agg.select(
        "population", "variant_key", F.col("called").cast("long").alias("called"),
        freq.alias("alt_freq"), F.least(freq, F.lit(1.0) - freq).alias("maf"),
    )


def allele_frequency(genotypes: DataFrame, samples: DataFrame, variants: DataFrame, min_maf: float = MIN_MAF) -> DataFrame:
    """Frequencies of variants with at least one call and MAF >= ``min_maf``."""
    f = frequencies(genotypes, samples, variants)
    return f.filter((F.col("called") > 0) & (F.col("maf") >= min_maf))


def lookup_rows(variants: DataFrame, freqs: DataFrame) -> DataFrame:
    """Every kept variant for every population that has any frequency row, with EAF = its MAF there or null.

    SNPID is ``CHROM:POS``; POS19 is the panel position and POS38 a copy of it
    (no liftover); A1 is ALT and A2 is REF.
    """
    with_freq = freqs.select("population").distinct()
    v = variants.select(
        F.explode(F.array(*[F.lit(p) for p in LOOKUP_POPULATIONS])).alias("population"), "*"
    ).join(with_freq, "population", "left_semi")
    f = freqs.select("population", "variant_key", F.col("maf").alias("EAF"))
    return v.join(f, ["population", "variant_key"], "left").select(
        "population", "variant_key",
        F.col("CHROM").alias("CHR"),
        F.when(F.col("ID") != MISSING_ID, F.col("ID")).alias("SNP"),
        F.concat_ws(":", F.col("CHROM"), F.col("POS").cast("string")).alias("SNPID"),
        F.col("POS").alias("POS19"),
        F.col("POS").alias("POS38"),
        F.col("ALT").alias("A1"),
        F.col("REF").alias("A2"),
        "EAF",
    )


def reference_lookup(samples: DataFrame, relatives: DataFrame, variants: DataFrame, genotypes: DataFrame,
                     min_maf: float = MIN_MAF) -> DataFrame:
    """The population lookup built from the panel: one row per population and variant with MAF >= ``min_maf``."""
    chosen = select_samples(samples, relatives)
    kept = drop_duplicate_ids(filter_variants(variants))
    freqs = allele_frequency(genotypes, chosen, kept, min_maf)
    return lookup_rows(kept, freqs).filter(F.col("EAF").isNotNull()).select(
        "population", "CHR", "SNP", "POS19", "POS38", "SNPID", "A1", "A2", "EAF"
    )


# DuckDB SQL over the panel tables stating what the panel jobs return; tests compare the jobs with it.
_SELECTED_SAMPLES_CTE = r"""
kept AS (
  SELECT * FROM panel_samples
  WHERE sample_id NOT IN (SELECT sample_id FROM panel_relatives WHERE sample_id IS NOT NULL)
), chosen AS (
  SELECT sample_id, super_population AS population FROM kept
  WHERE super_population IN ('AFR', 'AMR', 'EAS', 'EUR', 'SAS')
  UNION ALL
  SELECT sample_id, 'ALL' FROM kept
)"""

_KEPT_VARIANTS_CTE = r"""
filtered AS (
  SELECT * FROM panel_variants
  WHERE CHROM IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')
    AND REF IN ('A', 'C', 'G', 'T') AND ALT IN ('A', 'C', 'G', 'T')
), repeated AS (
  SELECT ID FROM filtered WHERE ID <> '.' GROUP BY ID HAVING count(*) > 1
), survivors AS (
  SELECT * FROM filtered WHERE ID NOT IN (SELECT ID FROM repeated)
)"""

_FREQUENCIES_CTE = r"""
calls AS (
  SELECT c.population, g.variant_key, g.alt_dosage
  FROM panel_genotypes g JOIN chosen c USING (sample_id)
  WHERE g.variant_key IN (SELECT variant_key FROM survivors)
), agg AS (
  SELECT population, variant_key, count(alt_dosage) AS called, sum(alt_dosage) AS alt_sum
  FROM calls GROUP BY population, variant_key
), freq AS (
  SELECT population, variant_key, called, alt_sum / (2.0 * called) AS alt_freq,
         least(alt_sum / (2.0 * called), 1 - alt_sum / (2.0 * called)) AS maf
  FROM agg WHERE called > 0
)"""

PANEL_SELECT_SAMPLES_SQL = f"WITH {_SELECTED_SAMPLES_CTE} SELECT sample_id, population FROM chosen"

PANEL_FILTER_VARIANTS_SQL = f"WITH {_KEPT_VARIANTS_CTE} SELECT * FROM filtered"

PANEL_DROP_DUPLICATE_IDS_SQL = f"WITH {_KEPT_VARIANTS_CTE} SELECT * FROM survivors"

PANEL_ALLELE_FREQUENCY_SQL = (
    f"WITH {_SELECTED_SAMPLES_CTE}, {_KEPT_VARIANTS_CTE}, {_FREQUENCIES_CTE} "
    "SELECT population, variant_key, called, alt_freq, maf FROM freq WHERE maf >= 0.01"
)

BUILD_REFERENCE_LOOKUP_SQL = (
    f"WITH {_SELECTED_SAMPLES_CTE}, {_KEPT_VARIANTS_CTE}, {_FREQUENCIES_CTE} "
    "SELECT f.population, v.CHROM AS CHR, nullif(v.ID, '.') AS SNP, v.POS AS POS19, v.POS AS POS38, "
    "v.CHROM || ':' || CAST(v.POS AS VARCHAR) AS SNPID, v.ALT AS A1, v.REF AS A2, f.maf AS EAF "
    "FROM survivors v JOIN freq f USING (variant_key) WHERE f.maf >= 0.01"
)
