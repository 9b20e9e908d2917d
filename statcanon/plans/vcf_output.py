"""GWAS-VCF output: restamping files that are already GWAS-VCF, rendering the canonical table, writing text.

Output files are rendered as ``(path, out_line, text)`` rows: one row per
output line with its 1-based position.  Positions are computed with bucketed
offsets, so a huge file is numbered by many tasks, and the writer sorts within
partitions by position before writing one gzip text file per dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcanon.functions.genome import chromosome_rank, normalise_chromosome, vcf_allele
from statcanon.functions.numbers import format_g8, format_int_half_up, p_to_lp
from statcanon.operators.ranking import bucketed_row_number, numbered
from statcanon.operators.vcf import _rounded_line
from statcanon.session import saved
from statcanon.sources.raw_files import raw_text

# Header lines managed per dataset, in the order they are written.
MANAGED_KEYS = ["study_id", "phenotype", "ancestry", "sex", "PMID"]

# Fixed header lines of a rendered GWAS-VCF file, in order, after fileformat/source/GWASVCF/fileDate
# and the managed lines.
INFO_FORMAT_LINES = [
    '##INFO=<ID=POS19,Number=1,Type=Integer,Description="Position on GRCh37 (hg19)">',
    '##INFO=<ID=SNPID,Number=1,Type=String,Description="Variant identifier as written in the source file">',
    '##INFO=<ID=EAF_SOURCE,Number=1,Type=String,Description="Where AF came from: input, reference or unknown">',
    '##FORMAT=<ID=ES,Number=1,Type=Float,Description="Effect size estimate">',
    '##FORMAT=<ID=SE,Number=1,Type=Float,Description="Standard error of the effect size">',
    '##FORMAT=<ID=LP,Number=1,Type=Float,Description="-log10 of the p-value">',
    '##FORMAT=<ID=AF,Number=1,Type=Float,Description="Frequency of the effect (ALT) allele">',
    '##FORMAT=<ID=SS,Number=1,Type=Float,Description="Sample size">',
]
SOURCE_NAME = "statcanon"
LINE_BLOCK_BITS = 16
#: What a record line is made of.
RECORD_COLUMNS = ["dataset_id", "row_ord", "CHR", "POS38", "POS19", "SNP", "SNPID", "EA", "OA", "EAF", "eaf_source", "BETA", "SE", "P", "LP", "N"]


def managed_lines(meta: DataFrame) -> DataFrame:
    """``path, k, text``: the five managed header lines per file (k = 0..4), from ``meta`` columns of MANAGED_KEYS."""
    entries = F.array(*[
        F.struct(F.lit(i).alias("k"), F.concat(F.lit(f"##{key}="), F.coalesce(F.col(key), F.lit(""))).alias("text"))
        for i, key in enumerate(MANAGED_KEYS)
    ])
    return meta.select("path", F.explode(entries).alias("e")).select("path", "e.k", "e.text")


def restamp(lines: DataFrame, layout: DataFrame, meta: DataFrame) -> DataFrame:
    """``path, out_line, text, changed`` for GWAS-VCF files named in ``meta`` (path plus MANAGED_KEYS).

    Managed header lines are dropped and five fresh ones inserted just before
    the first ``#CHROM`` line (at the end when there is none); data lines get
    their sample sizes rounded; other lines pass unchanged, without line endings.
    """
    vcf = layout.filter(F.col("format") == "vcf").select("path").join(meta.select("path"), "path", "left_semi")
    t = raw_text(lines).join(vcf, "path", "left_semi")
    managed = F.lit(False)
    for key in MANAGED_KEYS:
        managed = managed | F.col("text").startswith(f"##{key}=")
    kept = t.filter(~managed)
    is_data = ~F.col("text").startswith("#") & ~F.col("text").rlike(r"^\s*$")
    kept = kept.select("path", "line_no", *_rounded_line("text"), is_data.alias("is_data")).select(
        "path", "line_no",
        F.when(F.col("is_data"), F.col("out")).otherwise(F.col("text")).alias("text"),
        (F.col("is_data") & (F.col("out") != F.col("text"))).alias("changed"),
    )
    kept = kept.withColumn("_blk", F.shiftright(F.col("line_no"), LINE_BLOCK_BITS))
    ranked = bucketed_row_number(kept, ["path"], [("_blk", True)], [F.col("line_no")], name="_pos").drop("_blk")
    marks = saved(ranked.groupBy("path").agg(
        F.min(F.when(F.col("text").startswith("#CHROM"), F.col("_pos"))).alias("chrom_pos"),
        F.count(F.lit(1)).alias("n_kept"),
    ))
    insert_at = F.coalesce(F.col("chrom_pos"), F.col("n_kept") + 1)
    body = ranked.join(marks, "path").select(
        "path",
        F.when(F.col("_pos") >= insert_at, F.col("_pos") + len(MANAGED_KEYS)).otherwise(F.col("_pos")).alias("out_line"),
        "text",
        "changed",
    )
    fresh = managed_lines(meta).join(marks, "path").select(
        "path", (insert_at + F.col("k")).cast("long").alias("out_line"), "text", F.lit(False).alias("changed")
    )
    # Files with no lines at all still get their managed lines.
    empty = meta.select("path").join(marks, "path", "left_anti").join(vcf, "path", "left_semi")
    fresh_empty = managed_lines(meta).join(empty, "path").select(
        "path", (F.col("k") + 1).cast("long").alias("out_line"), "text", F.lit(False).alias("changed")
    )
    return body.unionByName(fresh).unionByName(fresh_empty)


def record_lines(table: DataFrame, *others: str) -> DataFrame:
    """``dataset_id, chr_rank, chr_text, POS38, row_ord, text`` and ``others``: one GWAS-VCF record line per canonical row.

    REF is the other allele and ALT the effect allele; INFO carries POS19,
    SNPID and EAF_SOURCE; FORMAT is ES:SE:LP:AF:SS with floats to 8
    significant digits, SS rounded half up, and '.' for anything missing.
    """
    chrom = F.coalesce(normalise_chromosome("CHR"), F.lit("."))
    snp = F.coalesce(F.col("SNP"), F.lit("."))
    info = F.concat_ws(
        ";",
        F.concat(F.lit("POS19="), F.coalesce(F.col("POS19").cast("string"), F.lit("."))),
        F.concat(F.lit("SNPID="), F.coalesce(F.col("SNPID"), F.lit("."))),
        F.concat(F.lit("EAF_SOURCE="), F.coalesce(F.col("eaf_source"), F.lit("."))),
    )
    lp = F.coalesce(F.col("LP"), p_to_lp("P")) if "LP" in table.columns else p_to_lp("P")
    sample = F.concat_ws(
        ":", format_g8("BETA"), format_g8("SE"), format_g8(lp), format_g8("EAF"), format_int_half_up("N")
    )
    text = F.concat_ws(
        "\t", chrom, F.col("POS38").cast("string"), snp, vcf_allele("OA"), vcf_allele("EA"),
        F.lit("."), F.lit("PASS"), info, F.lit("ES:SE:LP:AF:SS"), sample,
    )
    return table.select(
        "dataset_id", chromosome_rank(chrom).alias("chr_rank"), chrom.alias("chr_text"), "POS38", "row_ord",
        text.alias("text"), *others,
    )


def header_lines(datasets: DataFrame, file_date: Column | None = None) -> DataFrame:
    """``dataset_id, k, text``: the header lines of each dataset's GWAS-VCF file, k from 0."""
    file_date = file_date if file_date is not None else F.date_format(F.current_timestamp(), "yyyyMMdd")
    sample = F.when(F.coalesce(F.col("phenotype"), F.lit("")) == "", F.lit("GWAS")).otherwise(F.col("phenotype"))
    fixed_head = [F.lit("##fileformat=VCFv4.2"), F.lit(f"##source={SOURCE_NAME}"), F.lit("##GWASVCF=1.0"),
                  F.concat(F.lit("##fileDate="), file_date)]
    managed = [F.concat(F.lit(f"##{key}="), F.coalesce(F.col(key), F.lit(""))) for key in MANAGED_KEYS]
    tail = [F.lit(x) for x in INFO_FORMAT_LINES] + [
        F.concat(F.lit("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"), sample)
    ]
    all_lines = fixed_head + managed + tail
    arr = F.array(*[F.struct(F.lit(i).alias("k"), c.alias("text")) for i, c in enumerate(all_lines)])
    return datasets.select("dataset_id", F.explode(arr).alias("e")).select("dataset_id", "e.k", "e.text")


def render_vcf(table: DataFrame, datasets: DataFrame) -> DataFrame:
    """``dataset_id, out_line, text``: full GWAS-VCF text per dataset, records in genomic order.

    Records are ordered by chromosome rank, chromosome, POS38 and source row.
    """
    chrom = F.coalesce(normalise_chromosome("CHR"), F.lit("."))
    placed = table.filter(F.col("POS38").isNotNull()).select(*[c for c in RECORD_COLUMNS if c in table.columns], chromosome_rank(chrom).alias("chr_rank"), chrom.alias("chr_text"))
    # Text is made once the rows are in order, as ordering them reads them twice.
    ranked = record_lines(numbered(placed, ["dataset_id"], ["chr_rank", "chr_text", "POS38", "row_ord"], "_pos"), "_pos")
    head = header_lines(datasets)
    n_head = len(MANAGED_KEYS) + len(INFO_FORMAT_LINES) + 5
    body = ranked.select("dataset_id", (F.col("_pos") + n_head).alias("out_line"), "text")
    return head.select("dataset_id", (F.col("k") + 1).cast("long").alias("out_line"), "text").unionByName(body)


def write_text_files(rendered: DataFrame, out_dir: str, key: str = "dataset_id", compression: str = "gzip") -> None:
    """Write each ``key`` value's lines under ``out_dir/key=<value>/`` in ``out_line`` order.

    Rows are range-partitioned on (key, out_line), so a very large dataset is
    written by several tasks; its part files, taken in name order, are the file
    in line order (gzip members concatenate into one valid stream).
    """
    n = max(1, rendered.sparkSession.sparkContext.defaultParallelism)
    (
        rendered.repartitionByRange(n, key, "out_line")
        .sortWithinPartitions(key, "out_line")
        .select(key, "text")
        .write.mode("overwrite")
        .partitionBy(key)
        .option("compression", compression)
        .text(out_dir)
    )
