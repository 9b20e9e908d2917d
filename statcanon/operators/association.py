"""What standardised studies show alone and together.

Loci and their lead variants, the same variants in all other studies, combined and causal effects, and how far a study's
numbers agree with each other and with the reference alleles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statcanon.operators.ranking import numbered
from statcanon.operators.reference import dedupe_lookup, lookup_rsid_column, unmatched_key
from statcanon.session import saved

SIGNIFICANT, LOCUS_GAP = 5e-8, 500_000
#: Median of the chi-squared distribution with one degree of freedom.
CHI_SQUARED_MEDIAN = 0.4549364231
#: A variant whatever its effect allele: the alleles are in alphabetical order.
VARIANT = ["CHR", "POS38", "EA", "OA"]


def in_order(ea: str = "EA", oa: str = "OA") -> list[Column]:
    """Two alleles as ``EA`` and ``OA`` in alphabetical order."""
    return [F.least(ea, oa).alias("EA"), F.greatest(ea, oa).alias("OA")]


def loci(table: DataFrame) -> DataFrame:
    """Genome-wide significant rows of each dataset and chromosome, joined while neighbours lie within the gap.

    The lead is the row with the smallest P, then the largest LP, the lowest position and the first line.
    """
    group = Window.partitionBy("row_hash", "CHR").orderBy("POS38", "row_ord")
    rows = table.filter(F.col("P") < SIGNIFICANT)
    starts = F.coalesce(F.col("POS38") - F.lag("POS38").over(group) > LOCUS_GAP, F.lit(True))
    rows = rows.withColumn("_start", starts.cast("int")).withColumn("_locus", F.sum("_start").over(group))
    lead = F.min(F.struct("P", (-F.coalesce("LP", F.lit(float("-inf")))).alias("_lp"), "POS38", "row_ord", "SNP", "EA", "OA", "BETA", "LP"))
    return rows.groupBy("row_hash", "CHR", "_locus").agg(
        F.min("POS38").alias("start_pos"), F.min("dataset_id").alias("dataset_id"), F.min("phenotype").alias("phenotype"),
        F.max("POS38").alias("end_pos"), F.countDistinct("POS38", "EA", "OA").alias("variants"), lead.alias("_lead"),
    ).select(
        "row_hash", "CHR", "start_pos", "dataset_id", "phenotype", "end_pos", "variants", F.col("_lead.row_ord").alias("lead_line_no"),
        F.col("_lead.POS38").alias("lead_pos"),
        *[F.col(f"_lead.{c}").alias(f"lead_{c.lower()}") for c in ("SNP", "EA", "OA", "BETA", "LP")])


def normal_tails(z: np.ndarray) -> np.ndarray:
    """The probability of a standard normal value at least as far from 0 as each of ``z``.

    Small values use the power series of the error function, large ones the continued fraction of its complement, both at
    a fixed length at which the relative error stays below 1e-12.
    """
    x = np.abs(z) / np.sqrt(2)
    small, large = np.minimum(x, 2.0), np.clip(x, 2.0, 40.0)
    series, fraction = np.ones_like(x), large.copy()
    for n in range(60, 0, -1):
        series = 1 + series * 2 * small * small / (2 * n + 1)
    for n in range(120, 0, -1):
        fraction = large + n / 2 / fraction
    with np.errstate(under="ignore"):
        near = 1 - 2 / np.sqrt(np.pi) * small * np.exp(-small * small) * series
        return np.where(x < 2, near, np.exp(-large * large) / np.sqrt(np.pi) / fraction)


@F.pandas_udf(T.DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """``normal_tails`` of a column; null stays null."""
    return pd.Series(normal_tails(z.to_numpy(np.float64, na_value=np.nan))).where(z.notna().to_numpy())


def meta_analysis(table: DataFrame) -> DataFrame:
    """Fixed-effect combination of all studies of a phenotype, one row per variant.

    Alleles are put in alphabetical order, with the sign of BETA following the effect allele. A study counts once per
    phenotype and variant, however many of its sources were standardised.
    """
    swap = F.col("EA") > F.col("OA")
    rows = table.filter((F.col("SE") > 0) & (F.col("EA") != F.col("OA")) & F.col("EA").rlike("^[ACGT]+$") & F.col("OA").rlike("^[ACGT]+$")).select(
        F.lower(F.trim("phenotype")).alias("phenotype"), "CHR", "POS38", F.least("EA", "OA").alias("EA"), F.greatest("EA", "OA").alias("OA"), "study_id",
        F.struct("dataset_id", "row_hash", "row_ord", F.when(swap, -F.col("BETA")).otherwise(F.col("BETA")).alias("b"),
                 (1 / (F.col("SE") * F.col("SE"))).alias("w"), "N").alias("row"))
    variant = ["phenotype", "CHR", "POS38", "EA", "OA"]
    studies = rows.groupBy(*variant, "study_id").agg(F.min("row").alias("row"))
    both = studies.groupBy(*variant).agg(
        F.count(F.lit(1)).alias("studies"), (F.sum(F.col("row.w") * F.col("row.b")) / F.sum("row.w")).alias("BETA"),
        (1 / F.sqrt(F.sum("row.w"))).alias("SE"), F.collect_list(F.struct("row.w", "row.b")).alias("_each"), F.sum("row.N").cast("long").alias("N"))
    spread = F.aggregate("_each", F.lit(0.0), lambda s, x: s + x["w"] * (x["b"] - F.col("BETA")) * (x["b"] - F.col("BETA")))
    return both.select(*variant, "studies", "BETA", "SE", two_sided(F.col("BETA") / F.col("SE")).alias("P"),
                       F.when(F.col("studies") > 1, spread).alias("Q"), "N")


def reference_alleles(table: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per dataset, how many rows have the lookup's alleles as they are, swapped, on the other strand, or otherwise.

    ``eaf_gap`` is the mean distance of the study's own frequencies from the lookup's over the first two kinds.
    """
    first = dedupe_lookup(lookup).filter("key_kind = 'snp'").select("population", "row_ord")
    side = lookup.join(first, ["population", "row_ord"]).select(
        "population", F.col(lookup_rsid_column(lookup)).alias("_key"), F.upper("A1").alias("a1"), F.upper("A2").alias("a2"), F.col("EAF").alias("_eaf"))
    rows = table.select("row_hash", "dataset_id", "population", "EA", "OA", "EAF", "eaf_source",
                        F.coalesce("SNP", unmatched_key(["path", "row_ord"])).alias("_key"))
    x = rows.join(side, ["population", "_key"], "left")
    pair, known = F.array_sort(F.array("EA", "OA")), F.array_sort(F.array("a1", "a2"))
    turned = F.array_sort(F.array(*[F.translate(c, "ACGT", "TGCA") for c in ("EA", "OA")]))
    single = F.col("EA").rlike("^[ACGT]$") & F.col("OA").rlike("^[ACGT]$")
    kind = (F.when(F.col("a1").isNull(), "unmatched").when(F.concat_ws("", pair).isin("AT", "CG"), "ambiguous")
            .when((F.col("EA") == F.col("a1")) & (F.col("OA") == F.col("a2")), "same")
            .when((F.col("EA") == F.col("a2")) & (F.col("OA") == F.col("a1")), "swapped")
            .when(single & (turned == known), "flipped").otherwise("other"))
    x = x.withColumn("_kind", kind)
    own = F.when(F.col("_kind") == "swapped", 1 - F.col("EAF")).when(F.col("_kind") == "same", F.col("EAF"))
    return x.groupBy("row_hash").agg(
        F.min("dataset_id").alias("dataset_id"), F.min("population").alias("population"), F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("_kind") == k).alias(k) for k in ("unmatched", "ambiguous", "same", "swapped", "flipped", "other")],
        F.avg(F.when(F.col("eaf_source") == "input", F.abs(own - F.col("_eaf")))).alias("eaf_gap"))


def lead_variants(table: DataFrame) -> DataFrame:
    """Every variant that leads a locus of some dataset, in each dataset that has it.

    Alleles are in alphabetical order, and BETA and EAF follow them. Of several rows of a dataset the one with the
    smallest P counts, then the largest LP, then the first line. ``leads`` tells whether the variant leads a locus of
    that dataset. The leads are few, so only rows of theirs are shuffled.
    """
    rows = saved(table.select("row_hash", "dataset_id", "phenotype", "row_ord", "SNP", *VARIANT, "BETA", "SE", "P", "LP", "EAF", "N"))
    leads = saved(loci(rows).select("row_hash", "CHR", F.col("lead_pos").alias("POS38"), *in_order("lead_ea", "lead_oa")).distinct())
    turned = F.col("EA") > F.col("OA")
    best = F.struct("P", (-F.coalesce("LP", F.lit(float("-inf")))).alias("_lp"), "row_ord", F.when(turned, -F.col("BETA")).otherwise(F.col("BETA")).alias("BETA"),
                    "SE", "LP", F.when(turned, 1 - F.col("EAF")).otherwise(F.col("EAF")).alias("EAF"), "N")
    found = (rows.select("row_hash", "dataset_id", "phenotype", "CHR", "POS38", *in_order(), best.alias("best"))
             .join(leads.select(*VARIANT).distinct(), VARIANT)
             .groupBy(*VARIANT, "row_hash").agg(F.min("dataset_id").alias("dataset_id"), F.min("phenotype").alias("phenotype"), F.min("best").alias("best")))
    return found.join(leads.withColumn("leads", F.lit(True)), [*VARIANT, "row_hash"], "left").select(
        *VARIANT, "row_hash", "dataset_id", "phenotype", F.coalesce("leads", F.lit(False)).alias("leads"),
        *[F.col(f"best.{c}") for c in ("BETA", "SE", "P", "LP", "EAF", "N")])


def causal_effects(leads: DataFrame) -> DataFrame:
    """The effect of each dataset's trait on every other one's, from the rows of ``lead_variants``.

    Mendelian randomisation weighted by inverse variance: the exposure's lead variants are the instruments, and the
    outcome's effects are regressed on the exposure's through the origin. ``q`` measures how far the instruments
    disagree. Pairs of one phenotype are left out. Loci keep a distance, so a pair has a few thousand instruments at most.
    """
    trait = F.lower(F.trim("phenotype"))
    exposures = leads.filter(F.col("leads") & (F.col("EA") != F.col("OA")) & (F.col("BETA") != 0)).select(
        *VARIANT, F.col("row_hash").alias("exposure"), F.col("phenotype").alias("exposure_phenotype"), trait.alias("_cause"), F.col("BETA").alias("x"))
    outcomes = leads.filter(F.col("SE") > 0).select(
        *VARIANT, F.col("row_hash").alias("outcome"), F.col("phenotype").alias("outcome_phenotype"), trait.alias("_effect"), F.col("BETA").alias("y"),
        (1 / (F.col("SE") * F.col("SE"))).alias("w"))
    pairs = exposures.join(outcomes, VARIANT).filter(~F.col("_cause").eqNullSafe(F.col("_effect")))
    x, y, w = F.col("x"), F.col("y"), F.col("w")
    sums = pairs.groupBy("exposure", "outcome").agg(
        F.min("exposure_phenotype").alias("exposure_phenotype"), F.min("outcome_phenotype").alias("outcome_phenotype"),
        F.count(F.lit(1)).alias("instruments"), F.sum(w * x * x).alias("_xx"), F.sum(w * x * y).alias("_xy"), F.collect_list(F.struct("x", "y", "w")).alias("_each"))
    found = sums.withColumns({"effect": F.col("_xy") / F.col("_xx"), "se": 1 / F.sqrt("_xx")})
    off = lambda v: v["y"] - F.col("effect") * v["x"]
    spread = F.aggregate("_each", F.lit(0.0), lambda s, v: s + v["w"] * off(v) * off(v))
    return found.select("exposure", "outcome", "exposure_phenotype", "outcome_phenotype", "instruments", "effect", "se",
                        two_sided(F.col("effect") / F.col("se")).alias("p"), F.when(F.col("instruments") > 1, spread).alias("q"))


def medians(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` in each group, of any size: rows are numbered by ranges, and the middle ones are read."""
    counts = saved(values.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")))
    middle = numbered(values, groups, [value], "_rank").join(counts, groups).filter(F.abs(2 * F.col("_rank") - F.col("_n") - 1) <= 1)
    return middle.groupBy(*groups).agg(F.avg(value).alias(value))


def study_statistics(table: DataFrame) -> DataFrame:
    """Per dataset, its size, the genomic inflation factor, and how far its P-values are from those of BETA / SE.

    ``lambda_gc`` is the median of squared z-scores over that of chance, ``p_gap`` the median distance of P from the
    two-sided normal probability of the z-score. Only rows with a positive SE and a P from 0 to 1 count for these two.
    """
    rows = saved(table.select("row_hash", "dataset_id", "phenotype", *VARIANT, "BETA", "SE", "P"))
    sizes = rows.select("row_hash", "dataset_id", "phenotype", "P", "CHR", "POS38", *in_order()).groupBy("row_hash").agg(
        F.min("dataset_id").alias("dataset_id"), F.min("phenotype").alias("phenotype"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct(*VARIANT).alias("variants"), F.count_if(F.col("P") < SIGNIFICANT).alias("significant"))
    usable = rows.filter((F.col("SE") > 0) & F.col("P").between(0, 1)).select("row_hash", "P", (F.col("BETA") / F.col("SE")).alias("z"))
    measures = usable.select("row_hash", F.explode(F.create_map(
        F.lit("chi"), F.col("z") * F.col("z"), F.lit("gap"), F.abs(F.col("P") - two_sided("z")))).alias("measure", "value"))
    middle = medians(measures, ["row_hash", "measure"], "value").groupBy("row_hash").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("chi", "gap")])
    return sizes.join(middle, "row_hash", "left").select(
        "row_hash", "dataset_id", "phenotype", "rows", "variants", "significant", (F.col("chi") / CHI_SQUARED_MEDIAN).alias("lambda_gc"), F.col("gap").alias("p_gap"))
