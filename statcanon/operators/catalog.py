"""A mirrored summary-statistics catalogue: choosing each accession's file and checking it.

The mirror is described by its file listing (path, size, MD5 of the bytes)
and the lines of its ``md5sum.txt`` checksum files.  Both checks are joins
on (folder, file name); nothing is fetched over the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statcanon.functions.labels import source_type
from statcanon.functions.text import basename, dirname
from statcanon.sources.manifest import manifest_rows

# Summary-statistics file endings taken from the mirror.
SUMMARY_SUFFIXES = [".tsv.gz", ".txt.gz", ".tbl.gz"]
HARMONISED_FOLDER = "harmonised"
CHECKSUM_FILE = "md5sum.txt"
DECOY_PREFIX = "._"


def catalogue_accessions(manifest: DataFrame) -> DataFrame:
    """``accession, pmid``: distinct catalogue accessions in the manifest with the PMID digits of their first row."""
    rows = manifest_rows(manifest).filter(source_type("source_type", "location") == "gwas_catalog")
    acc = rows.select(
        F.upper(F.regexp_substr("location", F.lit(r"(?i)GCST\d+"))).alias("accession"),
        "manifest_line",
        F.regexp_replace(F.coalesce("PMID", F.lit("")), r"\D", "").alias("pmid"),
    ).filter(F.col("accession").isNotNull())
    return acc.groupBy("accession").agg(F.min(F.struct("manifest_line", "pmid")).alias("f")).select(
        "accession", F.col("f.pmid").alias("pmid")
    )


def pick_summary_file(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """``accession, path, error``: the one summary-statistics file chosen per catalogue accession.

    Only the ``harmonised/`` folder is searched when the accession has one.
    Candidates end in .tsv.gz, .txt.gz or .tbl.gz and do not start with '._'.
    Preference: names starting ``<pmid>-<accession>``, then ``.h.tsv.gz`` names,
    then the lowest path.  No candidate gives a null path and ``error``.
    """
    acc = catalogue_accessions(manifest)
    files = archive.select("accession", "path").join(acc, "accession")
    harmonised_prefix = F.concat(F.col("accession"), F.lit(f"/{HARMONISED_FOLDER}/"))
    files = files.withColumn("in_harmonised", F.col("path").startswith(harmonised_prefix))
    has_harmonised = F.max("in_harmonised").over(Window.partitionBy("accession"))
    name = basename("path")
    suffix_ok = F.lit(False)
    for s in SUMMARY_SUFFIXES:
        suffix_ok = suffix_ok | name.endswith(s)
    cand = files.withColumn("has_h", has_harmonised).filter(
        (~F.col("has_h") | F.col("in_harmonised")) & suffix_ok & ~name.startswith(DECOY_PREFIX)
    )
    named_after_paper = name.startswith(F.concat(F.col("pmid"), F.lit("-"), F.col("accession")))
    order = F.struct((~named_after_paper).alias("other_name"), (~name.endswith(".h.tsv.gz")).alias("other_kind"), F.col("path"))
    best = cand.groupBy("accession").agg(F.min(order).alias("b"))
    return acc.join(best, "accession", "left").select(
        "accession", F.col("b.path").alias("path"), F.col("b.path").isNull().alias("error")
    )


def verify_files(archive: DataFrame, checksums: DataFrame) -> DataFrame:
    """``path, expected_md5, status`` for every mirrored file that is not itself a checksum file.

    A file matches the first line (by line_no) of a checksum file in its folder
    whose last whitespace-separated token is exactly its name; ``status`` is ok
    when the first token equals the file's MD5 ignoring case, mismatch when not,
    unchecked when no line names it.
    """
    files = archive.filter(basename("path") != CHECKSUM_FILE).select(
        "path", "content_md5", dirname("path").alias("folder"), basename("path").alias("name")
    )
    tokens = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", -1)
    lines = checksums.select(
        dirname("sidecar_path").alias("folder"),
        F.element_at(tokens, -1).alias("name"),
        F.get(tokens, 0).alias("expected"),
        "line_no", "sidecar_path",
    ).filter(F.size(tokens) >= 2)
    first = lines.groupBy("folder", "name").agg(F.min(F.struct("line_no", "sidecar_path", "expected")).alias("m"))
    x = files.join(first, ["folder", "name"], "left")
    status = (
        F.when(F.col("m").isNull(), F.lit("unchecked"))
        .when(F.lower(F.col("m.expected")) == F.lower(F.col("content_md5")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return x.select("path", F.col("m.expected").alias("expected_md5"), status.alias("status"))


def mirror_intake(manifest: DataFrame, archive: DataFrame, checksums: DataFrame) -> DataFrame:
    """``accession, path, status, ready``: the chosen file of each accession and whether its checksum is ok."""
    pick = pick_summary_file(manifest, archive)
    ver = verify_files(archive, checksums)
    return pick.join(ver, "path", "left").select(
        "accession", "path", F.when(F.col("path").isNotNull(), F.col("status")).alias("status"),
        F.coalesce(F.col("status") == "ok", F.lit(False)).alias("ready"),
    )


# DuckDB SQL over the mirror tables stating what ``verify_files`` returns; tests compare the job with it.
VERIFY_FILES_SQL = r"""
WITH f AS (
  SELECT path, content_md5, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM archive_files WHERE regexp_extract(path, '([^/]*)$', 1) <> 'md5sum.txt'
), l AS (
  SELECT regexp_extract(sidecar_path, '^(.*)/[^/]*$', 1) AS folder,
         string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok, line_no, sidecar_path
  FROM checksum_lines
), m AS (
  SELECT folder, tok[len(tok)] AS name, tok[1] AS expected, line_no, sidecar_path FROM l WHERE len(tok) >= 2
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY folder, name ORDER BY line_no, sidecar_path) AS rn FROM m)
  WHERE rn = 1
)
SELECT f.path, x.expected AS expected_md5,
       CASE WHEN x.expected IS NULL THEN 'unchecked'
            WHEN lower(x.expected) = lower(f.content_md5) THEN 'ok' ELSE 'mismatch' END AS status
FROM f LEFT JOIN firsts x ON f.folder = x.folder AND f.name = x.name
"""
