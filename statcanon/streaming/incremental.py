"""Incremental standardisation: only manifest rows that are new or changed since the ledger.

Studies in tables are standardised; those in GWAS-VCF already are passed through with fresh headers.

``plan_run`` is pure: it decides what runs, standardises it and returns the
results and the merged ledger as DataFrames.  ``run`` also writes them: the
canonical table with dynamic partition overwrite (only the rerun datasets'
partitions are replaced), the GWAS-VCF text, the QC report and a new ledger
snapshot.  ``stream_manifests`` runs the same step for every manifest file
that lands in a folder, with Structured Streaming's file source keeping track
of which files were already processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcanon.operators.study_settings import StudySettings
from statcanon.operators.ranking import numbered
from statcanon.plans import standardise as std
from statcanon.session import saved
from statcanon.plans import vcf_output as vcfout
from statcanon.plans.existing_vcf import pass_through
from statcanon.streaming import ledger as led


@dataclass
class IncrementalRun:
    statuses: DataFrame   # manifest_line, row_hash, study_id, status
    table: DataFrame      # canonical rows of the datasets that ran
    text: DataFrame       # their GWAS-VCF text: dataset_id, out_line, text
    report: DataFrame     # QC rows of the datasets that ran
    results: DataFrame    # new ledger rows
    ledger: DataFrame     # ledger after the run


def output_paths(report: DataFrame, out_root: str) -> DataFrame:
    """The ledger columns naming each dataset's outputs under ``out_root``, as :func:`run` writes them.

    A dataset without complete rows has no canonical partition, so its index stays empty and it runs again.
    """
    def folder(kind: str):
        return F.concat(F.lit(f"{out_root.rstrip('/')}/{kind}/dataset_id="), F.replace("dataset_id", F.lit("/"), F.lit("%2F")))

    return report.select(
        "row_hash", "study_id", "output_id", "path",
        folder("vcf").alias("standard_vcf"),
        F.when(F.col("output_rows") > 0, folder("canonical")).otherwise("").alias("standard_index"),
        folder("metadata").alias("metadata_json"),
        folder("qc").alias("qc_json"),
        F.lit("").alias("plot_tiff"),
    )


def plan_run(lines: DataFrame, manifest: DataFrame, lookup: DataFrame, given: StudySettings | None,
             ledger: DataFrame, only_study: str | None = None,
             force: bool = False, row_limit: int = 0, out_root: str = "results") -> IncrementalRun:
    """Decide what runs, standardise it, and merge its results into the ledger (no output is written).

    ``manifest`` is the whole manifest, not only its new rows: it tells an edited row, which replaces its earlier
    outputs, from a further row for the same file, which gets outputs of its own.
    """
    statuses = led.pending(manifest, ledger, only_study=only_study, force=force, row_limit=row_limit)
    to_run = statuses.filter(F.col("status") == "to_run").select("manifest_line")
    chosen = saved(manifest.join(to_run, "manifest_line", "left_semi"))
    result = std.standardise(lines, chosen, lookup, given, outputs=saved(led.output_names(manifest, ledger)))
    table = saved(result.table)  # it is written both as a table and as text
    vcf = pass_through(lines, result.datasets)
    report = saved(result.report.unionByName(vcf.report, allowMissingColumns=True))
    text = vcfout.render_vcf(table, result.report.select("dataset_id", *vcfout.MANAGED_KEYS)).unionByName(vcf.text)
    paths = output_paths(report, out_root)
    results = paths.select(
        "row_hash", "study_id", "output_id", F.col("path").alias("gwas_location"), "standard_vcf", "standard_index",
        "metadata_json", "qc_json", "plot_tiff", F.current_timestamp().alias("updated_at"),
    )
    # A rerun dataset retires the ledger rows of its earlier versions.
    kept = ledger.join(results.select("study_id", "output_id"), ["study_id", "output_id"], "left_anti")
    merged = led.upsert(kept, results)
    return IncrementalRun(statuses, table.unionByName(vcf.table), text, report, results, merged)


def run(spark: SparkSession, lines: DataFrame, manifest: DataFrame, lookup: DataFrame,
        given: StudySettings | None, ledger: DataFrame, out_root: str, ledger_out: str,
        again: bool = False, **kwargs) -> IncrementalRun:
    """``plan_run`` and write its outputs under ``out_root`` and the new ledger to ``ledger_out``.

    ``again`` lets a repeated attempt replace the snapshot that an earlier one may have begun."""
    r = plan_run(lines, manifest, lookup, given, ledger, out_root=out_root, **kwargs)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (r.table.repartitionByRange("dataset_id", "CHR", "POS38").sortWithinPartitions("dataset_id", "CHR", "POS38")
     .write.mode("overwrite").partitionBy("dataset_id").parquet(f"{out_root.rstrip('/')}/canonical"))
    vcfout.write_text_files(r.text, f"{out_root.rstrip('/')}/vcf")
    r.report.write.mode("overwrite").partitionBy("dataset_id").json(f"{out_root.rstrip('/')}/qc")
    about = r.report.select("dataset_id", "study_id", "output_id", "path", "phenotype", "ancestry", "sex", "PMID", "author", "year",
                            "row_hash", "population_used", "coordinate_build")
    about.write.mode("overwrite").partitionBy("dataset_id").json(f"{out_root.rstrip('/')}/metadata")
    led.write_snapshot(r.ledger, ledger_out, again)
    return r


def stream_manifests(spark: SparkSession, manifest_dir: str, checkpoint_dir: str, lines: DataFrame,
                     lookup: DataFrame, given: StudySettings | None, ledger_dir: str, out_root: str,
                     schema: str | None = None):
    """Standardise the rows of every new manifest file in ``manifest_dir`` as it arrives.

    The files together are the manifest: a new file adds rows and leaves earlier ones as they are. Each micro-batch runs ``run`` against the newest ledger snapshot under
    ``ledger_dir`` (snapshots are named by batch id) and writes the next one.
    Returns the started streaming query.
    """
    reader = spark.readStream.format("parquet")
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.schema(spark.read.parquet(manifest_dir).schema)
    stream = reader.load(manifest_dir)

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        name = f"batch={batch_id:012d}"
        # Lines are numbered within each file; together they need an order of their own.
        rows = spark.read.schema(batch.schema).parquet(manifest_dir).select("*", F.col("_metadata.file_path").alias("_file"))
        whole = numbered(rows.withColumnRenamed("manifest_line", "_line"), [], ["_file", "_line"], "manifest_line").drop("_file", "_line")
        current = _latest_snapshot(spark, ledger_dir, before=name)
        run(spark, lines, whole, lookup, given, current, out_root, f"{ledger_dir.rstrip('/')}/{name}", again=True)

    return stream.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint_dir).start()


def _latest_snapshot(spark: SparkSession, ledger_dir: str, before: str) -> DataFrame:
    """The newest snapshot of an earlier batch; a repeated batch must not read what it began to write itself."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(ledger_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if "batch=" <= s.getPath().getName() < before) \
        if fs.exists(path) else []
    if not names:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'timestamp' if c == 'updated_at' else 'string'}" for c in led.LEDGER_COLUMNS))
    return spark.read.parquet(f"{ledger_dir.rstrip('/')}/{names[-1]}")
