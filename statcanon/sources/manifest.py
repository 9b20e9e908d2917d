"""The run manifest: one row per study file, as typed by curators.

Everything here is per manifest row and built from JVM-side expressions,
except the row fingerprint, whose exact JSON text needs Python's serialiser
and runs as an Arrow-batched pandas UDF over the (small) manifest.
"""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statcanon.functions.labels import (
    OUTPUT_PREFIXES,
    POPULATION_FALLBACKS,
    build_label,
    requested_population,
    safe_component,
    slug,
    source_type,
    strip_known_suffix,
)
from statcanon.functions.text import basename, strip

REQUIRED_COLUMNS = ["GWAS_location", "phenotype", "ancestry", "author", "year", "PMID"]
OPTIONAL_COLUMNS = ["sex", "source_type", "input_build", "population", "delimiter", "format", "study_yaml"]


class ManifestError(ValueError):
    """A manifest that cannot be run as typed."""


def check_columns(manifest: DataFrame) -> DataFrame:
    """The manifest with any absent optional column added as null; raises when a required column is absent."""
    missing = [c for c in REQUIRED_COLUMNS if c not in manifest.columns]
    if missing:
        raise ManifestError(f"manifest is missing required columns: {', '.join(missing)}")
    for c in OPTIONAL_COLUMNS:
        if c not in manifest.columns:
            manifest = manifest.withColumn(c, F.lit(None).cast("string"))
    return manifest


def _blank(c: str):
    return F.coalesce(strip(F.col(c)), F.lit("")) == ""


def manifest_rows(manifest: DataFrame) -> DataFrame:
    """Manifest rows that name a location, with ``location`` trimmed; blank rows are skipped."""
    m = check_columns(manifest)
    return m.filter(~_blank("GWAS_location")).withColumn("location", strip(F.col("GWAS_location")))


def manifest_issues(manifest: DataFrame) -> DataFrame:
    """``(manifest_line, issue)`` for rows that are not blank but have an empty location."""
    m = check_columns(manifest)
    any_required = F.lit(False)
    for c in REQUIRED_COLUMNS:
        any_required = any_required | ~_blank(c)
    return m.filter(any_required & _blank("GWAS_location")).select(
        "manifest_line", F.lit("empty GWAS_location").alias("issue")
    )


def require_no_issues(manifest: DataFrame) -> None:
    """Raise when any non-blank manifest row has an empty location."""
    bad = manifest_issues(manifest).limit(1).collect()
    if bad:
        raise ManifestError(f"manifest line {bad[0]['manifest_line']} has an empty GWAS_location")


def study_ids(manifest: DataFrame) -> DataFrame:
    """``manifest_line, study_id, source_type`` per row with a location."""
    m = manifest_rows(manifest)
    sid = F.concat_ws("_", slug("author"), slug("year"), slug("PMID"))
    return m.select("manifest_line", sid.alias("study_id"), source_type("source_type", "location").alias("source_type"))


def output_ids(manifest: DataFrame) -> DataFrame:
    """``manifest_line, output_id``: the name of a dataset's output files.

    Prefix by source type, then the accession, the dataset ID or the basename
    without a known suffix; types other than the two catalogues and Synapse
    add the first 8 hex digits of SHA-256 of the location as written.
    """
    m = manifest_rows(manifest).select(
        "manifest_line", "location", "GWAS_location", source_type("source_type", "location").alias("stype")
    )
    stype = F.col("stype")
    prefix = stype
    for t, p in OUTPUT_PREFIXES.items():
        prefix = F.when(stype == t, F.lit(p)).otherwise(prefix)
    url_path = F.regexp_replace(
        F.regexp_replace(F.col("location"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", ""), r"[?#].*$", ""
    )
    m = m.select(
        "manifest_line", "GWAS_location", "stype", prefix.alias("prefix"),
        F.upper(F.regexp_substr("location", F.lit(r"(?i)GCST\d+"))).alias("accession"),
        F.lower(F.regexp_substr("location", F.lit(r"(?i)[a-z]+-[a-z]-\d+"))).alias("open_id"),
        strip_known_suffix(basename(url_path)).alias("base"),
    )
    name = (
        F.when(stype == "gwas_catalog", F.coalesce("accession", F.lit("gwas_catalog")))
        .when(stype == "opengwas", F.coalesce("open_id", F.lit("opengwas")))
        .when(F.col("base") == "", stype)
        .otherwise(F.col("base"))
    )
    m = m.withColumn("name", safe_component(name))
    m = m.withColumn("name", F.when(F.col("name") == "", F.lit("unknown")).otherwise(F.col("name")))
    hashed = ~stype.isin("gwas_catalog", "opengwas", "synapse")
    suffix = F.when(hashed, F.concat(F.lit("_"), F.substring(F.sha2(F.col("GWAS_location"), 256), 1, 8))).otherwise(F.lit(""))
    out = safe_component(F.concat(F.col("prefix"), F.lit("_"), F.col("name"), suffix))
    return m.select("manifest_line", out.alias("output_id"))


@F.pandas_udf(StringType())
def _fingerprint(rows: pd.DataFrame) -> pd.Series:
    def one(rec: dict) -> str:
        payload = {c: (rec[c] or "").strip() for c in REQUIRED_COLUMNS}
        for c in OPTIONAL_COLUMNS:
            v = (rec[c] or "").strip()
            if v:
                payload[c] = v
        return hashlib.sha256(json.dumps(payload, sort_keys=True).encode("utf-8")).hexdigest()[:16]

    return pd.Series([one(r) for r in rows.to_dict("records")], dtype="string")


def row_hashes(manifest: DataFrame) -> DataFrame:
    """``manifest_line, row_hash``: 16 hex digits of SHA-256 over the row's sorted-key JSON.

    Required columns always take part, trimmed (null as empty); optional ones
    only when non-empty after trimming.  A changed row gets a new hash.
    """
    m = manifest_rows(manifest)
    cols = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    return m.select("manifest_line", _fingerprint(F.struct(*[F.col(c) for c in cols])).alias("row_hash"))


def dataset_keys(manifest: DataFrame, strict: bool = False) -> DataFrame:
    """``manifest_line, study_id, output_id, source_type, row_hash, dataset_id``.

    ``dataset_id`` is ``study_id/output_id`` and labels every variant of the
    dataset.  With ``strict``, a non-blank row with an empty location raises.
    """
    if strict:
        require_no_issues(manifest)
    s = study_ids(manifest)
    o = output_ids(manifest)
    h = row_hashes(manifest)
    return (
        s.join(o, "manifest_line").join(h, "manifest_line")
        .select("manifest_line", "study_id", "output_id", "source_type", "row_hash",
                F.concat_ws("/", "study_id", "output_id").alias("dataset_id"))
    )


def lookup_populations(lookup: DataFrame) -> DataFrame:
    """``population, has_eaf``: populations the lookup has rows for."""
    return lookup.groupBy("population").agg((F.count("EAF") > 0).alias("has_eaf"))


def populations(manifest: DataFrame, lookup: DataFrame) -> DataFrame:
    """``manifest_line, requested, used, eaf_available`` for every manifest row.

    ``requested`` is the population override, else the one the ancestry
    selects; ``used`` is the first of requested, ALL and EUR that the lookup
    has rows for (null when none).
    """
    m = check_columns(manifest).select(
        "manifest_line", requested_population("population", "ancestry").alias("requested")
    )
    options = F.array(
        F.struct(F.lit(0).alias("rank"), F.col("requested").alias("population")),
        *[F.struct(F.lit(i + 1).alias("rank"), F.lit(p).alias("population")) for i, p in enumerate(POPULATION_FALLBACKS)],
    )
    cand = m.select("manifest_line", "requested", F.explode(options).alias("o")).select(
        "manifest_line", "requested", "o.rank", "o.population"
    )
    avail = lookup_populations(lookup)
    hit = cand.join(avail, "population").groupBy("manifest_line").agg(
        F.min(F.struct("rank", "population", "has_eaf")).alias("u")
    )
    return m.join(hit, "manifest_line", "left").select(
        "manifest_line",
        "requested",
        F.col("u.population").alias("used"),
        F.coalesce((F.col("u.population") == F.col("requested")) & F.col("u.has_eaf"), F.lit(False)).alias("eaf_available"),
    )


def build_labels(manifest: DataFrame) -> DataFrame:
    """``manifest_line, build``: the declared build as hg19, hg38 or null."""
    return check_columns(manifest).select("manifest_line", build_label("input_build").alias("build"))


def datasets(manifest: DataFrame, lookup: DataFrame, with_row_hash: bool = True, every: bool = False,
             outputs: DataFrame | None = None) -> DataFrame:
    """Everything the standardiser needs per file named by the manifest.

    One row per path (the first manifest row naming it) or, with ``every``, one
    row per dataset, so that a file named by several different rows gives
    several datasets; where their identifiers agree, the later ones get the row
    hash added.  ``outputs`` (row_hash, output_id) may name them instead.  Columns: manifest fields trimmed, dataset keys, populations and
    the declared build.  The row hash needs Python's JSON writer, so callers
    that do not need it can skip it.
    """
    rows = manifest_rows(manifest)
    s = study_ids(manifest)
    o = output_ids(manifest)
    keys = s.join(o, "manifest_line").select(
        "manifest_line", "study_id", "output_id", "source_type",
        F.concat_ws("/", "study_id", "output_id").alias("dataset_id"),
    )
    if with_row_hash or every:
        keys = keys.join(row_hashes(manifest), "manifest_line")
    pops = populations(manifest, lookup)
    builds = build_labels(manifest)
    first = rows.select("manifest_line", F.col("location").alias("path"))
    if every:
        one = first.join(keys, "manifest_line").groupBy("row_hash", "study_id", "output_id").agg(F.min(F.struct("manifest_line", "path")).alias("f"))
        if outputs is None:
            later = F.row_number().over(Window.partitionBy("study_id", "output_id").orderBy("f.manifest_line")) > 1
            one = one.withColumn("output_id", F.when(later, F.concat_ws("_", "output_id", "row_hash")).otherwise(F.col("output_id")))
        else:
            one = one.drop("output_id").join(outputs.select("row_hash", "output_id"), "row_hash")
        first = one.select("f.*", "output_id", F.concat_ws("/", "study_id", "output_id").alias("dataset_id"))
        keys = keys.drop("output_id", "dataset_id")
    else:
        first = first.groupBy("path").agg(F.min("manifest_line").alias("manifest_line"))
    fields = rows.select(
        "manifest_line",
        *[strip(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ["phenotype", "ancestry", "sex", "PMID", "author", "year"]],
        F.col("delimiter").alias("declared_delimiter"),
        F.col("GWAS_location"),
    )
    return (
        first.join(fields, "manifest_line")
        .join(keys, "manifest_line")
        .join(pops, "manifest_line")
        .join(builds, "manifest_line")
        .withColumnRenamed("build", "declared_build")
    )


def file_labels(manifest: DataFrame) -> DataFrame:
    """``path, study_id, phenotype, ancestry, sex, PMID`` of every location, from the first manifest row that names it."""
    fields = ["phenotype", "ancestry", "sex", "PMID"]
    rows = manifest_rows(manifest).select("manifest_line", "location", *[strip(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in fields])
    named = rows.join(study_ids(manifest).select("manifest_line", "study_id"), "manifest_line")
    return named.groupBy(F.col("location").alias("path")).agg(F.min(F.struct("manifest_line", "study_id", *fields)).alias("m")).select(
        "path", "m.study_id", *[f"m.{c}" for c in fields])


def study_files(manifest: DataFrame) -> DataFrame:
    """``path, dataset_id, study_id, declared_delimiter``: one row for each different manifest row, named by its hash."""
    rows = manifest_rows(manifest).select("manifest_line", F.col("location").alias("path"), F.col("delimiter").alias("declared_delimiter"))
    named = rows.join(row_hashes(manifest), "manifest_line").join(study_ids(manifest), "manifest_line")
    return named.groupBy("row_hash").agg(F.min(F.struct("manifest_line", "path", "study_id", "declared_delimiter")).alias("m")).select(
        "m.path", F.col("row_hash").alias("dataset_id"), "m.study_id", "m.declared_delimiter")


# DuckDB SQL over the manifest table stating what the manifest jobs return; tests compare the jobs with it.
BUILD_LABELS_SQL = r"""
SELECT manifest_line,
       CASE WHEN regexp_replace(lower(input_build), '[\s_-]', '', 'g') IN ('19', '37', 'hg19', 'grch37', 'b37', 'build37')
            THEN 'hg19'
            WHEN regexp_replace(lower(input_build), '[\s_-]', '', 'g') IN ('38', 'hg38', 'grch38', 'b38', 'build38')
            THEN 'hg38' END AS build
FROM study_manifest
"""

STUDY_IDS_SQL = r"""
WITH m AS (
  SELECT *, regexp_replace(coalesce(GWAS_location, ''), '^\s+|\s+$', '', 'g') AS loc
  FROM study_manifest
), s AS (
  SELECT manifest_line, loc, lower(loc) AS low, source_type AS declared,
    [coalesce(author, ''), coalesce("year", ''), coalesce(PMID, '')] AS parts
  FROM m WHERE loc <> ''
), slugs AS (
  SELECT manifest_line, loc, low, declared,
    list_transform(parts, lambda p: coalesce(nullif(regexp_replace(regexp_replace(regexp_replace(
        lower(regexp_replace(p, '^\s+|\s+$', '', 'g')), '^pmid', ''), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''),
      'unknown')) AS sl
  FROM s
), d AS (
  SELECT *, lower(regexp_replace(coalesce(declared, ''), '^\s+|\s+$', '', 'g')) AS dt FROM slugs
)
SELECT manifest_line,
  sl[1] || '_' || sl[2] || '_' || sl[3] AS study_id,
  CASE
    WHEN dt IN ('gwascatalog', 'gwas_catalogue', 'catalog', 'catalogue') THEN 'gwas_catalog'
    WHEN dt = 'open_gwas' THEN 'opengwas'
    WHEN dt IN ('direct', 'directurl', 'url', 'http', 'https') THEN 'direct_url'
    WHEN dt IN ('local_manual', 'manual') THEN 'local'
    WHEN dt <> '' THEN dt
    WHEN contains(low, 'ebi.ac.uk/gwas/studies/') OR regexp_full_match(loc, '(?i)GCST\d+') THEN 'gwas_catalog'
    WHEN contains(low, 'opengwas.io/datasets/') OR regexp_full_match(low, '[a-z]+-[a-z]-\d+') THEN 'opengwas'
    WHEN starts_with(low, 'syn') THEN 'synapse'
    WHEN starts_with(low, 's3://') THEN 's3'
    WHEN starts_with(low, 'gs://') THEN 'gs'
    WHEN starts_with(low, 'http://') OR starts_with(low, 'https://') OR starts_with(low, 'ftp://') THEN 'direct_url'
    ELSE 'local' END AS source_type
FROM d
"""
