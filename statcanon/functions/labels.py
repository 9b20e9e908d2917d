"""Curator-typed labels in the manifest: slugs, source types, builds, ancestries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statcanon.functions.text import col_of, let, lookup, strip

# Ancestry slugs (with "_" read as "-") and the lookup population they select.
# Anything not listed selects ALL.
ANCESTRY_POPULATIONS = {
    "african": "AFR",
    "afr": "AFR",
    "african-american": "AFR",
    "aa": "AFR",
    "american": "AMR",
    "amr": "AMR",
    "east-asian": "EAS",
    "eas": "EAS",
    "asian": "EAS",
    "european": "EUR",
    "eur": "EUR",
    "white": "EUR",
    "central-south-asian": "SAS",
    "south-asian": "SAS",
    "sas": "SAS",
}
DEFAULT_POPULATION = "ALL"
POPULATION_FALLBACKS = ["ALL", "EUR"]

# Declared genome-build labels (lower-cased, without spaces, "_" and "-").
HG19_LABELS = ["19", "37", "hg19", "grch37", "b37", "build37"]
HG38_LABELS = ["38", "hg38", "grch38", "b38", "build38"]

# Declared source-type synonyms and the canonical type.
SOURCE_TYPE_SYNONYMS = {
    "gwascatalog": "gwas_catalog",
    "gwas_catalogue": "gwas_catalog",
    "catalog": "gwas_catalog",
    "catalogue": "gwas_catalog",
    "open_gwas": "opengwas",
    "direct": "direct_url",
    "directurl": "direct_url",
    "url": "direct_url",
    "http": "direct_url",
    "https": "direct_url",
    "local_manual": "local",
    "manual": "local",
}

# Prefix of the output identifier per source type; other types use the type itself.
OUTPUT_PREFIXES = {"gwas_catalog": "GWAScatalog", "opengwas": "openGWAS", "direct_url": "directURL"}

# File-name suffixes dropped from a basename to name its outputs, first match only.
KNOWN_SUFFIXES = [".tsv.gz", ".txt.gz", ".tsv", ".txt", ".csv.gz", ".csv", ".vcf.gz", ".vcf", ".gz"]


def _mapping(c: Column, table: dict[str, str], default: Column | None = None) -> Column:
    found = lookup(c, table)
    return found if default is None else F.coalesce(found, default)


def slug(c: Column | str, empty: str = "unknown") -> Column:
    """Trim, lower-case, drop a leading 'pmid', turn runs outside a-z0-9 into '_', trim '_'."""
    t = F.lower(strip(F.coalesce(col_of(c), F.lit(""))))
    t = F.regexp_replace(t, r"^pmid", "")
    t = F.regexp_replace(t, r"[^a-z0-9]+", "_")
    t = F.regexp_replace(t, r"^_+|_+$", "")
    return F.when(t == "", F.lit(empty)).otherwise(t)


def ancestry_population(ancestry: Column | str) -> Column:
    """Lookup population selected by a free-text ancestry."""
    key = F.regexp_replace(slug(ancestry, empty=""), "_", "-")
    return _mapping(key, ANCESTRY_POPULATIONS, F.lit(DEFAULT_POPULATION))


def requested_population(population: Column | str, ancestry: Column | str) -> Column:
    """The population override upper-cased when given, else the one the ancestry selects."""
    return let(
        lambda p: F.when(p.isNotNull() & (p != ""), p).otherwise(ancestry_population(ancestry)),
        F.upper(strip(col_of(population))),
    )


def build_label(c: Column | str) -> Column:
    """hg19, hg38 or null for a declared build label."""
    t = F.regexp_replace(F.lower(col_of(c)), r"[\s_-]", "")
    return F.when(t.isin(HG19_LABELS), F.lit("hg19")).when(t.isin(HG38_LABELS), F.lit("hg38"))


def declared_source_type(c: Column | str) -> Column:
    """Canonical source type from a declared label; null when nothing is declared."""
    return let(
        lambda t: F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(_mapping(t, SOURCE_TYPE_SYNONYMS, t)),
        F.lower(strip(col_of(c))),
    )


def inferred_source_type(location: Column | str) -> Column:
    """Source type read from a location, first match wins."""
    def rule(loc: Column) -> Column:
        low = F.lower(loc)
        return (
            F.when(low.contains("ebi.ac.uk/gwas/studies/") | loc.rlike(r"(?i)^GCST\d+$"), F.lit("gwas_catalog"))
            .when(low.contains("opengwas.io/datasets/") | low.rlike(r"^[a-z]+-[a-z]-\d+$"), F.lit("opengwas"))
            .when(low.startswith("syn"), F.lit("synapse"))
            .when(low.startswith("s3://"), F.lit("s3"))
            .when(low.startswith("gs://"), F.lit("gs"))
            .when(low.startswith("http://") | low.startswith("https://") | low.startswith("ftp://"), F.lit("direct_url"))
            .otherwise(F.lit("local"))
        )

    return let(rule, strip(col_of(location)))


def source_type(declared: Column | str, location: Column | str) -> Column:
    return F.coalesce(declared_source_type(declared), inferred_source_type(location))


def strip_known_suffix(name: Column) -> Column:
    """The name without the first of KNOWN_SUFFIXES it ends with (longer suffixes come first, so the
    leftmost match of the alternation is that suffix)."""
    pattern = "(" + "|".join(s.replace(".", r"\.") for s in KNOWN_SUFFIXES) + ")$"
    return F.regexp_replace(name, pattern, "")


def safe_component(c: Column) -> Column:
    """Runs outside A-Za-z0-9._- become '_', repeated '_' collapse, and leading or trailing . _ - are trimmed."""
    t = F.regexp_replace(c, r"[^A-Za-z0-9._-]+", "_")
    t = F.regexp_replace(t, r"_+", "_")
    return F.regexp_replace(t, r"^[._-]+|[._-]+$", "")
