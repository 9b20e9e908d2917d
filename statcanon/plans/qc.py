"""QC plot data: raw and standardised points, QQ and Manhattan coordinates, side by side.

The reference plots are pictures; here they are their data.  Raw points bind
columns by header alone (no value profiling), take positions from the lookup
where missing, and are thinned like the plots are; standardised points come
from the canonical table.  Coordinates are computed per (dataset, stage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcanon.functions.genome import clean_rsid, normalise_chromosome
from statcanon.functions.numbers import finite, lp_to_p, p_to_lp, parse_double, parse_whole
from statcanon.operators import reference as ref
from statcanon.operators import vcf as vcfops
from statcanon.operators.columns import ROLE_ALIASES
from statcanon.plans.binding import bind_tables
from statcanon.session import saved

# Roles bound for raw QC points; POS takes hg38 position names before generic ones.
QC_ROLES = {
    "CHR": ROLE_ALIASES["CHR"],
    "POS": ROLE_ALIASES["POS38"] + ROLE_ALIASES["POS"],
    "P": ROLE_ALIASES["P"],
    "LOG10P": ROLE_ALIASES["LOG10P"],
    "SNP": ROLE_ALIASES["SNP"],
    "SNPID": ROLE_ALIASES["SNPID"],
}


def raw_points(cells: DataFrame) -> DataFrame:
    """``path, line_no, CHR, POS, P, LP, SNP, SNPID`` from rows bound with QC_ROLES by header only.

    P is the bound P cell when the file binds P, else 10^-LOG10P; LP is
    -log10 P, or LOG10P where that was the source.  SNP keeps non-rs names.
    """
    has_p = F.col("col_P").isNotNull()
    log10p = parse_double("LOG10P_raw")
    p = F.when(has_p, parse_double("P_raw")).otherwise(lp_to_p(log10p))
    return cells.select(
        "path", "line_no",
        F.col("CHR_raw").alias("CHR"),
        parse_whole("POS_raw").alias("POS"),
        p.alias("P"),
        F.when(has_p, p_to_lp(parse_double("P_raw"))).otherwise(finite(log10p) + F.lit(0.0)).alias("LP"),
        clean_rsid("SNP_raw", "SNPID_raw", keep_other_names=True).alias("SNP"),
        F.col("SNPID_raw").alias("SNPID"),
    )


def fill_positions(points: DataFrame, dedup: DataFrame) -> DataFrame:
    """Fills missing CHR and POS of points (with ``population``) from the lookup: by rsID, then by SNPID where
    no position was found.  The lookup position is POS38, else POS19.  Only points that lack one of them meet the lookup."""
    points = saved(points)
    lacking = F.col("CHR").isNull() | F.col("POS").isNull()
    by_snp = ref.lookup_for(dedup, "snp", "q1_")
    x = ref._keyed_left_join(points.filter(lacking), by_snp, "population", "SNP", "q1_")
    x = x.withColumn("_pos1", F.coalesce("q1_POS38", "q1_POS19"))
    by_snpid = ref.lookup_for(dedup, "snpid", "q2_")
    need = F.col("POS").isNull() & F.col("_pos1").isNull()
    x = ref._keyed_left_join(x, by_snpid, "population", "SNPID", "q2_", guard=need)
    pos_ref = F.coalesce(F.col("_pos1"), F.col("q2_POS38"), F.col("q2_POS19"))
    chr_ref = F.coalesce(F.col("q1_CHR"), F.col("q2_CHR"))
    out = x.withColumn("CHR", F.coalesce(F.col("CHR"), chr_ref)).withColumn("POS", F.coalesce(F.col("POS"), pos_ref))
    return out.select(*points.columns).unionByName(points.filter(~lacking))


def raw_qc_points(lines: DataFrame, datasets: DataFrame, lookup: DataFrame, cap: int | None = None) -> DataFrame:
    """``path, line_no, CHR, POS, LP, SNP, SNPID, qq, manhattan``: raw-stage points of every manifest table file,
    position-filled from the dataset's lookup population, filtered for plotting and, with ``cap``, thinned to as many
    per file."""
    datasets = saved(datasets.select("path", "declared_delimiter", "used"))
    lines = lines.join(datasets.select("path"), "path", "left_semi")
    bound = bind_tables(lines, delimiters=datasets.select("path", F.col("declared_delimiter").alias("delimiter")),
                        roles=QC_ROLES, by_header_only=True)
    pts = raw_points(bound.cells).join(datasets.select("path", F.col("used").alias("population")), "path")
    filled = fill_positions(pts, ref.dedupe_lookup(lookup)).withColumn("CHR", normalise_chromosome("CHR"))
    usable = vcfops.filter_points(filled).select("path", "line_no", "CHR", "POS", "LP", "SNP", "SNPID", "qq", "manhattan")
    if cap is None:
        return usable
    usable = saved(usable)  # the thinning ranks read it several times
    thinned = vcfops.thin_points(usable.select("path", "line_no", "LP"), cap)
    return usable.join(thinned.select("path", "line_no"), ["path", "line_no"], "left_semi")


def compare(raw: DataFrame, standardised: DataFrame) -> DataFrame:
    """QQ and Manhattan data of the raw and standardised stage of every dataset, in one long table.

    ``raw`` and ``standardised`` carry ``dataset_id, line_no, CHR, POS, LP, qq,
    manhattan``.  Every point is ranked, placed and returned.  Columns: ``dataset_id, stage, panel, line_no,
    CHR, x, y, rank, tick, band, x_max, y_max``.
    """
    cols = ["dataset_id", "line_no", "CHR", "POS", "LP", "qq", "manhattan"]
    pts = raw.select(*cols).withColumn("stage", F.lit("raw")).unionByName(
        standardised.select(*cols).withColumn("stage", F.lit("standardised"))
    )
    pts = saved(pts)
    keys = ("dataset_id", "stage")
    qq = vcfops.qq_points(pts, keys=keys)
    man = vcfops.manhattan_points(pts.filter(F.col("manhattan") == 1), keys=keys)
    qq_rows = qq.select(
        *keys, F.lit("qq").alias("panel"), "line_no", F.lit(None).cast("string").alias("CHR"),
        F.col("expected").alias("x"), F.col("observed").alias("y"), "rank",
        F.lit(None).cast("double").alias("tick"), F.lit(None).cast("int").alias("band"), "x_max", "y_max",
    )
    man_rows = man.select(
        *keys, F.lit("manhattan").alias("panel"), "line_no", "CHR", F.col("x").cast("double").alias("x"),
        F.col("LP").alias("y"), F.lit(None).cast("long").alias("rank"), "tick", "band",
        F.lit(None).cast("double").alias("x_max"), F.lit(None).cast("double").alias("y_max"),
    )
    return qq_rows.unionByName(man_rows)


def standardised_points(table: DataFrame) -> DataFrame:
    """QC points of the canonical table: POS38 as position, LP as computed, with plot flags."""
    pts = table.select(
        "dataset_id", F.col("row_ord").alias("line_no"), "CHR", F.col("POS38").alias("POS"),
        F.coalesce(F.col("LP"), p_to_lp("P")).alias("LP"),
    )
    return vcfops.filter_points(pts)
