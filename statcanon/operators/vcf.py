"""Operators over GWAS-VCF records: QC points, plot coordinates, thinning, sample-size rounding, audit, flat export.

Records come from :func:`statcanon.sources.raw_files.scan_gwas_vcf`.  Every
per-file decision is a small grouped aggregate joined back; per-file ranks use
bucket offsets (:mod:`statcanon.operators.ranking`) so a file holding a third
of all records is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcanon.functions.genome import chromosome_rank, clean_rsid, normalise_chromosome
from statcanon.functions.numbers import finite, format_int_half_up, lp_to_p, parse_double
from statcanon.functions.text import col_of, is_blank, let
from statcanon.operators.ranking import bucketed_row_number
from statcanon.session import saved
from statcanon.sources.raw_files import format_field, info_field, raw_text

# FORMAT keys a GWAS-VCF record must carry.
REQUIRED_FORMAT_KEYS = ["ES", "SE", "LP", "SS"]
# Texts that mean "missing" in a GWAS-VCF field.
VCF_MISSING = ["", ".", "NA", "NaN", "nan"]
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

# Caps on plotted points per file: on read, for QQ panels, for Manhattan panels; strongest hits always kept.
READ_CAP = 1_000_000
QQ_CAP = 200_000
MANHATTAN_CAP = 300_000
TOP_KEEP = 50_000
THIN_SEED = 1


def vcf_number(c: Column | str) -> Column:
    """Finite number from a VCF field; the missing spellings, unparseable and non-finite text give null."""
    # Every missing spelling fails the number pattern, so parsing alone gives null for them.
    return parse_double(c)


def vcf_integer(c: Column | str) -> Column:
    """Integer from a VCF POS field written as plain digits, else null."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("long"))


def qc_points(records: DataFrame) -> DataFrame:
    """``path, line_no, CHR, POS, LP, SNP, SNPID`` for plotting each record.

    CHR is the canonical chromosome, POS an integer or null, LP the first
    sample's finite LP, SNP the rsID extracted from ID (other names kept) and
    SNPID the INFO SNPID.
    """
    texts = records.select(
        "path", "line_no", "CHROM", "POS", "ID",
        format_field("fields", "LP").alias("_lp"), info_field("fields", "SNPID").alias("SNPID"),
    )
    return texts.select(
        "path",
        "line_no",
        normalise_chromosome("CHROM").alias("CHR"),
        vcf_integer("POS").alias("POS"),
        vcf_number("_lp").alias("LP"),
        clean_rsid(F.col("ID"), F.lit(None).cast("string"), keep_other_names=True).alias("SNP"),
        "SNPID",
    )


def filter_points(points: DataFrame) -> DataFrame:
    """Points usable for plots: ``qq`` for finite LP >= 0, ``manhattan`` when they also have CHR and POS."""
    # One binding of LP: the filter is pushed towards the scan and would otherwise copy LP's expression.
    qq = F.coalesce(let(lambda lp: (lp >= 0) & (lp < F.lit(float("inf"))), F.col("LP")), F.lit(False))
    man = qq & F.col("POS").isNotNull() & F.col("CHR").isNotNull()
    return points.filter(qq).withColumn("qq", F.lit(1)).withColumn("manhattan", man.cast("int"))


def _lp_rank(points: DataFrame, name: str = "rank", keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Rank points per key by LP descending, ties by line_no, in parallel LP buckets.

    Buckets are 0.01 wide in LP; the LP = 0 spike (P = 1) is split further by
    line_no blocks, which keeps its order because ties are ordered by line_no.
    """
    x = points.withColumn("_lpb", F.floor(F.least(F.col("LP"), F.lit(1e6)) * 100).cast("long")).withColumn(
        "_tie", F.when(F.col("LP") == 0, F.lit(1) + F.shiftright(F.col("line_no"), 16)).otherwise(F.lit(0))
    )
    ranked = bucketed_row_number(
        x, list(keys), [("_lpb", False), ("_tie", True)], [F.col("LP").desc(), F.col("line_no").asc()], name=name
    )
    return ranked.drop("_lpb", "_tie")


def qq_points(filtered: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Observed against expected -log10 P per key, ranked by LP descending, with plot extents."""
    k = list(keys)
    pts = filtered.filter(F.col("qq") == 1).select(*k, "line_no", "LP")
    stats = saved(pts.groupBy(*k).agg(F.count(F.lit(1)).alias("n"), F.max("LP").alias("max_lp")))
    ranked = _lp_rank(pts, keys=keys).join(stats, k)
    expected = F.lit(0.0) - F.log10((F.col("rank") - F.lit(0.5)) / F.col("n"))
    x_max = F.greatest(F.lit(0.0) - F.log10(F.lit(0.5) / F.col("n")), F.lit(1.0))
    return ranked.select(
        *k, "rank", "line_no", F.col("LP").alias("observed"), expected.alias("expected"),
        x_max.alias("x_max"), F.greatest(F.col("max_lp"), x_max).alias("y_max"),
    )


def manhattan_points(filtered: DataFrame, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Genome-wide x, chromosome tick and colour band of every Manhattan point.

    Chromosomes present per key are ordered genomically; each is offset by
    the sum of (max POS + 1,000,000) over earlier ones.
    """
    k = list(keys)
    pts = filtered.filter(F.col("manhattan") == 1).select(*k, "line_no", "CHR", "POS", "LP")
    per_chr = pts.groupBy(*k, "CHR").agg(F.max("POS").alias("max_pos"))
    order = Window.partitionBy(*k).orderBy(chromosome_rank("CHR"), F.col("CHR"))
    running = order.rowsBetween(Window.unboundedPreceding, -1)
    per_chr = saved(per_chr.select(
        *k, "CHR", "max_pos",
        F.coalesce(F.sum(F.col("max_pos") + F.lit(1_000_000)).over(running), F.lit(0)).alias("offset"),
        ((F.row_number().over(order) - 1) % 2).cast("int").alias("band"),
    ))
    return pts.join(per_chr, [*k, "CHR"]).select(
        *k, "line_no", "CHR",
        (F.col("POS") + F.col("offset")).cast("long").alias("x"),
        "LP",
        (F.col("offset") + F.col("max_pos") / 2).alias("tick"),
        "band",
    )


def thin_points(points: DataFrame, cap: int, top_keep: int = TOP_KEEP, seed: int = THIN_SEED,
                keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """At most ``cap`` points per key: the strongest signals plus a seeded, repeatable sample of the rest.

    Groups within the cap are returned whole.  Otherwise the ``min(top_keep,
    cap // 2, rows with LP)`` rows with the largest LP (ties by line_no) are
    kept, and the remaining places go to the rows with the smallest seeded
    hash of (keys, line_no).  Both selections rank in parallel buckets.
    """
    k = list(keys)
    stats = points.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"), F.count("LP").alias("_n_lp"))
    x = points.join(stats, k)
    small = x.filter(F.col("_n") <= cap).drop("_n", "_n_lp")
    big = x.filter(F.col("_n") > cap).withColumn("_top", F.least(F.lit(top_keep), F.lit(cap // 2), F.col("_n_lp")))
    with_lp = _lp_rank(big.filter(F.col("LP").isNotNull()), name="_lp_rank", keys=keys)
    top = with_lp.filter(F.col("_lp_rank") <= F.col("_top")).select(*points.columns)
    rest = with_lp.filter(F.col("_lp_rank") > F.col("_top")).drop("_lp_rank").unionByName(
        big.filter(F.col("LP").isNull())
    )
    rest = rest.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in k], F.col("line_no"))).withColumn(
        "_hb", F.shiftright(F.col("_h"), 48)
    )
    sampled = bucketed_row_number(
        rest, k, [("_hb", True)], [F.col("_h").asc(), F.col("line_no").asc()], name="_h_rank"
    ).filter(F.col("_h_rank") <= F.lit(cap) - F.col("_top")).select(*points.columns)
    return small.unionByName(top).unionByName(sampled)


def round_sample_sizes(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """``path, line_no, line, changed`` for every data line of GWAS-VCF files with SS rounded half up.

    Lines with fewer than 10 tab fields or without SS in FORMAT are unchanged;
    otherwise every sample's SS that parses as a finite number becomes
    floor(x + 0.5) in plain digits.
    """
    t = raw_text(lines).join(layout.filter(F.col("format") == "vcf").select("path"), "path", "left_semi")
    data = t.filter(~F.col("text").startswith("#") & ~is_blank("text"))
    return data.select("path", "line_no", *_rounded_line("text")).select(
        "path", "line_no", F.col("out").alias("line"), (F.col("out") != F.col("text")).alias("changed")
    )


def _rounded_line(text: str) -> list[Column]:
    fields = F.split(F.col(text), "\t", -1)
    ss = F.array_position(F.split(F.get(fields, 8), ":", -1), "SS") - 1

    def fix_sample(field: Column, i: Column) -> Column:
        parts = F.split(field, ":", -1)
        fixed = F.transform(
            parts,
            lambda v, j: F.when((j == ss) & parse_double(v).isNotNull(), format_int_half_up(parse_double(v))).otherwise(v),
        )
        return F.when(i >= 9, F.array_join(fixed, ":")).otherwise(field)

    eligible = (F.size(fields) >= 10) & (ss >= 0)
    out = F.when(eligible, F.array_join(F.transform(fields, fix_sample), "\t")).otherwise(F.col(text))
    return [F.col(text), out.alias("out")]


def audit(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Per GWAS-VCF file, counts of conformance violations (each record counted at most once per counter)."""
    t = raw_text(lines).join(layout.filter(F.col("format") == "vcf").select("path"), "path", "left_semi")
    t = t.filter(~is_blank("text") & ~F.col("text").startswith("##"))
    fields = F.split(F.col("text"), "\t", -1)
    is_header = F.col("text").startswith("#CHROM")
    x = t.select("path", "line_no", is_header.alias("is_header"), fields.alias("f"))
    keys = F.split(F.get(F.col("f"), 8), ":", -1)
    vals = F.split(F.get(F.col("f"), 9), ":", -1)

    def fval(k: str) -> Column:
        return F.get(vals, F.array_position(keys, k) - 1)

    missing_keys = F.lit(False)
    for k in REQUIRED_FORMAT_KEYS:
        missing_keys = missing_keys | ~F.coalesce(F.array_contains(keys, k), F.lit(False))
    ss = vcf_number(fval("SS"))
    bad_ss = ss.isNull() | (F.abs(ss - F.floor(ss + 0.5)) > 1e-8)
    text_missing = [F.coalesce(F.get(F.col("f"), i).isin(VCF_MISSING), F.lit(True)) for i in (0, 1, 3, 4)]
    num_missing = [vcf_number(fval(k)).isNull() for k in ("ES", "SE", "LP")]
    missing_required = F.lit(False)
    for m in text_missing + num_missing:
        missing_required = missing_required | m
    rec = ~F.col("is_header")
    per_file = x.groupBy("path").agg(
        F.min(F.when(F.col("is_header") & (F.size("f") >= 10), F.col("line_no"))).alias("header_at"),
        F.min(F.when(rec, F.col("line_no"))).alias("first_record"),
        F.count_if(rec).alias("records"),
        F.count_if(rec & (F.size("f") < 10)).alias("short_records"),
        F.count_if(rec & missing_keys).alias("missing_format_keys"),
        F.count_if(rec & ~F.coalesce(F.get(F.col("f"), 1).rlike(INTEGER_PATTERN), F.lit(False))).alias("bad_pos"),
        F.count_if(rec & bad_ss).alias("bad_ss"),
        F.count_if(rec & missing_required).alias("missing_required"),
    )
    all_vcf = layout.filter(F.col("format") == "vcf").select("path")
    out = all_vcf.join(per_file, "path", "left")
    no_header = F.col("header_at").isNull() | (F.col("first_record").isNotNull() & (F.col("header_at") > F.col("first_record")))
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return out.select(
        "path",
        no_header.cast("int").alias("no_header"),
        records.alias("records"),
        (records == 0).cast("int").alias("no_records"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("short_records", "missing_format_keys", "bad_pos", "bad_ss", "missing_required")],
    )


def write_flat(flat: DataFrame, out_dir: str) -> None:
    """Write flat records as tab-separated text with a header line and ``NA`` for null, in a folder for each ``path``.

    A large file is written by several tasks; its parts in name order are its records in line order.
    """
    (flat.repartitionByRange("path", "line_no").sortWithinPartitions("path", "line_no").drop("line_no")
     .write.partitionBy("path").options(sep="\t", header=True, nullValue="NA", emptyValue="").csv(out_dir))


def flat_records(records: DataFrame) -> DataFrame:
    """The ten flat columns of each record with at least 10 fields, numbers from the first sample."""
    r = records.filter(F.col("n_fields") >= 10).select(
        "path", "line_no", "CHROM", "POS", "ID", "OA", "EA",
        *[format_field("fields", k).alias(f"_{k}") for k in ("AF", "ES", "SE", "LP", "SS")],
    )
    return r.select(
        "path",
        "line_no",
        F.col("CHROM").alias("CHR"),
        vcf_integer("POS").alias("POS"),
        F.when(F.col("ID") != ".", F.col("ID")).alias("SNP"),
        F.col("OA").alias("REF"),
        F.col("EA").alias("ALT"),
        vcf_number("_AF").alias("EAF"),
        vcf_number("_ES").alias("BETA"),
        vcf_number("_SE").alias("SE"),
        lp_to_p(vcf_number("_LP")).alias("P"),
        vcf_number("_SS").alias("N"),
    )
