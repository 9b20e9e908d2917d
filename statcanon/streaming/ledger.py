"""The completion ledger: which manifest rows already have complete outputs, and merging new results.

Later runs standardise only rows that are new or changed: a row's hash covers
every field that affects its output, so an edited row gets a new hash and
runs again, while an unchanged, completed row is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcanon.functions.text import strip
from statcanon.operators.ranking import numbered
from statcanon.session import saved
from statcanon.sources.manifest import manifest_rows, output_ids, row_hashes, study_ids

LEDGER_COLUMNS = [
    "row_hash", "study_id", "output_id", "gwas_location", "standard_vcf", "standard_index",
    "metadata_json", "qc_json", "plot_tiff", "updated_at",
]
# Outputs a result must name for its dataset to count as done.
REQUIRED_OUTPUTS = ["standard_vcf", "standard_index", "metadata_json", "qc_json"]


def _filled(c: str) -> Column:
    return F.coalesce(strip(F.col(c)), F.lit("")) != ""


def complete(with_plot: bool = False) -> Column:
    """True for a ledger row whose hash and required outputs are all non-empty."""
    cond = _filled("row_hash")
    for c in REQUIRED_OUTPUTS + (["plot_tiff"] if with_plot else []):
        cond = cond & _filled(c)
    return cond


def upsert(ledger: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """The ledger after applying ``results`` (and the ledger's own rows) in ``updated_at`` order.

    Only complete results count.  Per ``row_hash`` the counted result with the
    latest ``updated_at`` wins, ties going to the greatest ``standard_vcf``;
    hashes compare exactly.  One row per hash, all ledger columns unchanged.
    """
    rows = ledger.select(*LEDGER_COLUMNS)
    if results is not None:
        rows = rows.unionByName(results.select(*LEDGER_COLUMNS))
    counted = rows.filter(complete())
    payload = F.struct(*[F.col(c) for c in ["updated_at", "standard_vcf"] + [c for c in LEDGER_COLUMNS if c not in ("updated_at", "standard_vcf")]])
    best = counted.groupBy("row_hash").agg(F.max(payload).alias("w"))
    return best.select(*[F.col(f"w.{c}").alias(c) for c in LEDGER_COLUMNS])


def upsert_counts(ledger: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """One row: ``updated`` (complete results applied) and ``ignored`` (incomplete ones)."""
    rows = ledger.select(*LEDGER_COLUMNS)
    if results is not None:
        rows = rows.unionByName(results.select(*LEDGER_COLUMNS))
    return rows.agg(F.count_if(complete()).alias("updated"), F.count_if(~complete()).alias("ignored"))


def write_snapshot(ledger: DataFrame, out_dir: str, again: bool = False) -> None:
    """Write the ledger as a new Parquet snapshot (never in place, so a failed run leaves the old one intact)."""
    ledger.write.mode("overwrite" if again else "errorifexists").parquet(out_dir)


def output_names(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """``row_hash, output_id`` for every different manifest row, so that no two datasets share an output.

    ``manifest`` is the whole manifest. A row with a complete result keeps its output. A new row first takes the
    output of a result of its study and file whose own row is gone: it is that row, edited, and replaces it. Any other new row
    is a further dataset of the file; it gets the file's plain output identifier if nobody has it, else one with its
    row hash.
    """
    keys = row_hashes(manifest).join(study_ids(manifest), "manifest_line").join(output_ids(manifest), "manifest_line")
    rows = saved(keys.groupBy("row_hash", "study_id", F.col("output_id").alias("base")).agg(F.min("manifest_line").alias("line")))
    latest = ledger.filter(complete()).groupBy("row_hash").agg(F.max(F.struct("updated_at", "study_id", "output_id")).alias("l")).select(
        F.col("row_hash").alias("held_by"), "l.study_id", "l.output_id")
    of_file = (F.col("output_id") == F.col("base")) | (
        F.col("output_id").startswith(F.concat("base", F.lit("_"))) & F.expr("substring(output_id, length(base) + 2)").rlike("^[0-9a-f]{16}$"))
    held = latest.join(rows.select("study_id", "base").distinct(), "study_id").filter(of_file)
    held = saved(held.join(rows.select(F.col("row_hash").alias("held_by"), F.lit(True).alias("wanted")), "held_by", "left"))
    own = held.filter("wanted").select(F.col("held_by").alias("row_hash"), "output_id")

    file = ["study_id", "base"]
    def placed(df: DataFrame, order: str) -> DataFrame:
        return df.withColumn("place", F.row_number().over(Window.partitionBy(*file).orderBy(order)))

    free = placed(held.filter("wanted is null").select(*file, "output_id").distinct(), "output_id")
    new = placed(rows.join(own, "row_hash", "left_anti"), "line").join(free, [*file, "place"], "left")
    plain_taken = held.filter("output_id = base").select(*file, F.lit(True).alias("taken")).distinct()
    further = F.row_number().over(Window.partitionBy(*file, F.col("output_id").isNull()).orderBy("line")) > 1
    plain = F.when(further | F.col("taken").isNotNull(), F.concat_ws("_", "base", "row_hash")).otherwise(F.col("base"))
    return own.union(new.join(plain_taken, file, "left").select("row_hash", F.coalesce("output_id", plain)))


def pending(manifest: DataFrame, ledger: DataFrame, only_study: str | None = None, force: bool = False,
            row_limit: int = 0, with_plot: bool = False) -> DataFrame:
    """``manifest_line, row_hash, study_id, status`` for every manifest row with a location.

    Status, in order of precedence: ``filtered`` (only_study is set and differs),
    ``skipped`` (a complete ledger row has the same hash, unless ``force``),
    then ``to_run`` for the first ``row_limit`` remaining rows in manifest order
    (all when 0) and ``deferred`` for the rest.
    """
    rows = manifest_rows(manifest).select("manifest_line")
    keys = rows.join(row_hashes(manifest), "manifest_line").join(study_ids(manifest), "manifest_line")
    done = ledger.filter(complete(with_plot)).select("row_hash").distinct().withColumn("done", F.lit(True))
    x = keys.join(done, "row_hash", "left").withColumn("done", F.coalesce("done", F.lit(False)))
    filtered = F.lit(False) if only_study is None else (F.col("study_id") != F.lit(only_study))
    skipped = F.lit(False) if force else F.col("done")
    x = x.withColumn("_state", F.when(filtered, F.lit("filtered")).when(skipped, F.lit("skipped")))
    within = F.lit(True)
    if row_limit > 0:
        x = numbered(x.withColumn("_open", F.col("_state").isNull()), ["_open"], ["manifest_line"], "_n")
        within = F.col("_n") <= row_limit
    status = F.coalesce(F.col("_state"), F.when(within, F.lit("to_run")).otherwise(F.lit("deferred")))
    return x.select("manifest_line", "row_hash", "study_id", status.alias("status"))


def pending_counts(statuses: DataFrame) -> DataFrame:
    """One row: counts of filtered, skipped, eligible, deferred and to-run rows."""
    s = F.col("status")
    return statuses.agg(
        F.count_if(s == "filtered").alias("filtered"),
        F.count_if(s == "skipped").alias("skipped"),
        F.count_if(s.isin("to_run", "deferred")).alias("eligible"),
        F.count_if(s == "deferred").alias("deferred"),
        F.count_if(s == "to_run").alias("to_run"),
    )


# DuckDB SQL over the ledger table stating what ``upsert`` returns for it; tests compare the job with it.
UPSERT_LEDGER_SQL = r"""
SELECT row_hash, study_id, output_id, gwas_location, standard_vcf, standard_index, metadata_json, qc_json,
       plot_tiff, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_hash ORDER BY updated_at DESC, standard_vcf DESC) AS rn
  FROM run_ledger
  WHERE coalesce(trim(row_hash), '') <> '' AND coalesce(trim(standard_vcf), '') <> ''
    AND coalesce(trim(standard_index), '') <> '' AND coalesce(trim(metadata_json), '') <> ''
    AND coalesce(trim(qc_json), '') <> ''
) WHERE rn = 1
"""
