"""Standardising many studies at once: raw table files to one canonical variant table and a QC report.

The steps run in a fixed order, because each one sees the result of the one
before:

1. scan and strip '#' from headers (by the delimiter that the manifest declares, else the detected one);
2. the study's own settings: exclusion lists, then joins, on raw columns;
3. bind columns to canonical roles and cast them (bad numbers become null);
4. round sample sizes, clean rsIDs and source identifiers;
5. place generic positions: when a file has no POS38 value, its generic POS
   becomes POS19 for hg19 and POS38 otherwise, the build being the declared
   one, else the lookup vote, else hg38;
6. derive P from LOG10P for files without any P, derive the other allele from
   REF/ALT where needed, upper-case alleles;
7. fill chromosome, positions and frequency from the lookup by rsID, then
   recover rsIDs by source identifier;
8. copy one build's positions into the other where a file has none at all;
9. clean chromosomes, label rows with their dataset, drop incomplete rows.

The lookup is genome-wide, so rows meet it once, by the one key that counts for them. The matches are written with the
rows, and the build vote, the fills and the report are all read from there. What is the same for a whole dataset stays in
small tables, which are written before they are joined: Spark then knows their size and leaves the rows where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcanon.functions.genome import clean_rsid, clean_snpid, extract_rsid, normalise_chromosome
from statcanon.functions.numbers import finite, lp_to_p, p_to_lp, parse_double, parse_whole, round_half_up
from statcanon.functions.text import EMPTY_ID_TOKENS, is_empty_id, strip
from statcanon.operators import reference as ref
from statcanon.operators.columns import binding_wide, bound_cells, carried
from statcanon.operators.study_settings import StudySettings
from statcanon.plans.binding import BoundStudies, bind_studies
from statcanon.session import saved
from statcanon.sources import manifest as mf

REQUIRED = ["CHR", "POS38", "EA", "OA", "BETA", "SE", "P"]
CANONICAL_COLUMNS = [
    "dataset_id", "path", "row_ord", "CHR", "POS38", "POS19", "SNP", "SNPID", "EA", "OA", "EAF", "BETA", "SE",
    "P", "LP", "N", "eaf_source", "pos38_source", "study_id", "phenotype", "ancestry", "extras", "row_hash", "population",
]
#: Roles of which the plan needs to know whether their column holds values or numbers at all.
FACTS = ("POS38", "P", "OA")
#: What every row of a dataset shares: joined after the rows have met the lookup.
SHARED = ("source_path", "dataset_id", "study_id", "row_hash", "phenotype", "ancestry", "declared_build", "pos38_empty", "has_pos", "derive_p")


@dataclass
class Standardised:
    table: DataFrame      # canonical rows, incomplete ones dropped
    placed: DataFrame     # all rows with their generic positions placed, before the lookup fills anything
    rows: DataFrame       # all rows after the last step, with how each was placed and whether it is complete
    report: DataFrame     # one row per dataset
    settings_log: DataFrame   # one row per dataset and setting
    datasets: DataFrame   # what the manifest says of each dataset, whatever its format


def _role_facts(studies: BoundStudies) -> DataFrame:
    """Per file: which of the rules that depend on whole columns apply."""
    x = studies.bound.join(studies.values, ["path", "pos"], "left")

    def of(role: str, value: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(value)))

    bound = {r: of(r, "source_column").isNotNull() for r in ("POS", "LOG10P", "REF", "ALT", "EA")}
    alleles = bound["REF"] & bound["ALT"] & bound["EA"]
    return x.groupBy("path").agg(
        (F.coalesce(of("POS38", "n_whole"), F.lit(0)) == 0).alias("pos38_empty"),
        bound["POS"].alias("has_pos"),
        ((F.coalesce(of("P", "n_numbers"), F.lit(0)) == 0) & bound["LOG10P"]).alias("derive_p"),
        alleles.alias("can_derive_oa"),
        (alleles & (~F.coalesce(of("OA", "has_values"), F.lit(False)) | F.coalesce(of("OA", "source_column") == of("REF", "source_column"), F.lit(False)))).alias("oa_rule"),
    )


def _typed(cells: DataFrame, derive_oa: bool) -> DataFrame:
    """Steps 3, 4 and 6: every value that depends on its row and the facts of its file only."""
    n_in, p_in, log10p = parse_double("N_raw"), parse_double("P_raw"), parse_double("LOG10P_raw")
    ea, ref_allele, alt = (F.upper(strip(F.col(x))) for x in ("EA_raw", "REF_raw", "ALT_raw"))
    derived = (F.col("oa_rule") | F.lit(derive_oa)) & F.col("can_derive_oa")
    other = F.when(ea == ref_allele, alt).when(ea == alt, ref_allele).otherwise(F.upper("OA_raw"))
    extracted = F.coalesce(F.when(~is_empty_id("SNP_raw"), extract_rsid("SNP_raw")), F.when(~is_empty_id("SNPID_raw"), extract_rsid("SNPID_raw")))
    return cells.select(
        "path", "line_no", "population", derived.alias("derived_oa"),
        # The empty spellings of an identifier mean no chromosome either.
        F.when(~F.lower(strip("CHR_raw")).isin([t for t in EMPTY_ID_TOKENS if t != "."]), F.col("CHR_raw")).alias("CHR"),
        parse_whole("POS_raw").alias("POS"), parse_whole("POS19_raw").alias("POS19"), parse_whole("POS38_raw").alias("POS38"),
        parse_double("EAF_raw").alias("EAF"), parse_double("BETA_raw").alias("BETA"), parse_double("SE_raw").alias("SE"),
        round_half_up(n_in).alias("N"), (n_in != F.floor(n_in)).alias("n_fractional"),
        clean_rsid("SNP_raw", "SNPID_raw").alias("SNP"), clean_snpid("SNP_raw", "SNPID_raw").alias("SNPID"),
        extracted.isNotNull().alias("rsid_extracted"),
        (is_empty_id("SNPID_raw") & ~is_empty_id("SNP_raw")).alias("snpid_from_snp"),
        (F.lower(strip("SNP_raw")) != extracted).alias("snp_changed"),
        F.when(F.col("derive_p"), lp_to_p(log10p)).otherwise(p_in).alias("P"),
        F.when(F.col("derive_p"), finite(log10p) + F.lit(0.0)).otherwise(p_to_lp(p_in)).alias("LP"),
        F.upper("EA_raw").alias("EA"), F.when(derived, other).otherwise(F.upper("OA_raw")).alias("OA"),
        carried("extras").alias("extras"),
    )


def _placed(matched: DataFrame, dedup: DataFrame) -> DataFrame:
    """Step 5: generic positions placed by the declared build, else the vote of all rows, else hg38."""
    routed = F.col("pos38_empty") & F.col("has_pos")
    voters = matched.filter(routed & F.col("declared_build").isNull() & F.col("POS").isNotNull())
    votes = saved(ref.votes_of(voters, dedup).select(
        "path", F.col("n").alias("vote_rows"), F.col("m19").alias("vote_m19"), F.col("m38").alias("vote_m38"), F.col("build").alias("voted_build")))
    method = (F.when(~routed, F.lit(None).cast("string")).when(F.col("declared_build").isNotNull(), F.lit("configured"))
              .when(F.col("voted_build").isNotNull(), F.lit("reference_match")).otherwise(F.lit("default")))
    x = matched.join(votes, "path", "left").withColumns({
        "build_method": method, "build": F.when(routed, F.coalesce("declared_build", "voted_build", F.lit("hg38")))})
    to19, to38 = routed & (F.col("build") == "hg19"), routed & (F.col("build") != "hg19")
    assumed = to38 & (F.col("build_method") == "default") & F.col("POS").isNotNull()
    x = x.withColumns({
        "POS19": F.when(to19, F.col("POS")).otherwise(F.col("POS19")), "POS38": F.when(to38, F.col("POS")).otherwise(F.col("POS38")),
        "pos38_source": F.when(assumed, F.lit("assumed")).when(F.col("POS38").isNotNull() | (to38 & F.col("POS").isNotNull()), F.lit("input"))})
    return x.withColumns({"placed_POS19": F.col("POS19"), "placed_POS38": F.col("POS38")})


def _copied(filled: DataFrame) -> DataFrame:
    """Step 8: positions of one build taken for the other where a file has none at all after the fills."""
    per_file = saved(filled.groupBy("path").agg(F.count("POS38").alias("n38"), F.count("POS19").alias("n19")).select(
        "path", ((F.col("n38") == 0) & (F.col("n19") > 0)).alias("copied_pos38"), ((F.col("n19") == 0) & (F.col("n38") > 0)).alias("copied_pos19")))
    source = F.when(F.col("placed_POS38").isNull() & F.col("POS38").isNotNull(), F.lit("reference")).otherwise(F.col("pos38_source"))
    return filled.join(per_file, "path").withColumns({
        "pos38_source": F.when(F.col("copied_pos38") & F.col("POS19").isNotNull(), F.lit("copied")).otherwise(source),
        "POS38": F.when(F.col("copied_pos38"), F.col("POS19")).otherwise(F.col("POS38")),
        "POS19": F.when(F.col("copied_pos19"), F.col("POS38")).otherwise(F.col("POS19"))})


def standardise(lines: DataFrame, manifest: DataFrame, lookup: DataFrame, given: StudySettings | None = None,
                derive_oa: bool = False, outputs: DataFrame | None = None) -> Standardised:
    """Standardise every table-format file named in the manifest (see the module docstring for the steps).

    ``given`` holds the settings of the studies; ``derive_oa`` derives OA from REF and ALT for every file that has
    them, not only where OA is empty. ``outputs`` (row_hash, output_id) names the datasets, if they have names already.
    """
    ds = saved(mf.datasets(manifest, lookup, every=True, outputs=outputs))
    studies = bind_studies(lines, ds, given, facts=FACTS)
    # A file may be named by several manifest rows; from here on ``path`` tells datasets apart, not files.
    labels = ds.select(
        F.col("dataset_id").alias("path"), F.col("path").alias("source_path"), "dataset_id", "study_id", "row_hash", "phenotype", "ancestry",
        F.col("used").alias("population"), "declared_build")
    per_file = saved(binding_wide(studies.bound).join(labels, "path").join(_role_facts(studies), "path").join(studies.settled.extras, "path", "left"))
    kept = studies.settled.rows.filter("removed_by is null").drop("removed_by")
    typed = _typed(bound_cells(kept, per_file, own=True), derive_oa)

    dedup = ref.dedupe_lookup(lookup)
    matched = saved(ref.match_lookup(typed, dedup)).join(per_file.select("path", *SHARED), "path").withColumn("row_ord", F.col("line_no"))
    placed = _placed(ref.by_kind(matched), dedup)
    filled = ref.without_matches(ref.recovered_from_source_id(ref.filled_from_rsid(placed)))
    c = _copied(filled).withColumn("CHR", normalise_chromosome("CHR"))
    complete = F.lit(True)
    for col in REQUIRED:
        complete = complete & F.col(col).isNotNull()
    c = c.withColumn("complete", complete)

    rows = c.withColumn("path", F.col("source_path"))
    table = rows.filter("complete").select(*CANONICAL_COLUMNS)
    return Standardised(table=table, placed=placed, rows=rows, report=_report(c, ds, studies), settings_log=studies.settled.log, datasets=ds)


def _report(c: DataFrame, ds: DataFrame, studies: BoundStudies) -> DataFrame:
    """One row per dataset: counters, settings, bindings, build detection, fills, warnings and provenance."""
    counts = c.groupBy("path").agg(
        F.count_if("n_fractional").alias("sample_size_values_rounded"),
        F.count_if("rsid_extracted").alias("rsid_extracted"),
        F.count_if("snpid_from_snp").alias("compound_snpid_preserved"),
        F.count_if("snp_changed").alias("compound_snp_values_changed"),
        F.count_if("recovered").alias("rsid_from_snpid"),
        *[F.count_if(f"{x}_missing").alias(f"missing_{x}") for x in ("CHR", "POS19", "POS38", "EAF")],
        *[F.count_if(f"{x}_filled").alias(f"filled_{x}") for x in ("CHR", "POS19", "POS38", "EAF")],
        F.count_if(~F.col("complete")).alias("rows_removed_missing_required"),
        F.count_if("complete").alias("output_rows"),
        F.max("derive_p").alias("derived_p_from_log10p"),
        F.max("derived_oa").alias("derived_oa_from_ref_alt"),
        F.max("copied_pos38").alias("copied_pos38"),
        F.max("copied_pos19").alias("copied_pos19"),
        F.first("build_method", ignorenulls=True).alias("build_method"),
        F.first("build", ignorenulls=True).alias("build"),
        F.max("vote_m19").alias("m19"),
        F.max("vote_m38").alias("m38"),
        F.max("vote_rows").alias("sampled_rows"),
    )
    bindings = studies.bound.filter(F.col("source_column").isNotNull()).groupBy("path").agg(
        F.map_from_entries(F.collect_list(F.struct("role", "source_column"))).alias("source_columns")
    )
    input_rows = studies.settled.rows.groupBy("path").agg(F.count(F.lit(1)).alias("input_rows"))
    log = studies.settled.log
    of = lambda section, *columns: F.sort_array(F.collect_list(F.when((F.col("section") == section) & F.col("applied"), F.struct("ord", *columns))))
    settings = log.groupBy("path").agg(
        of("exclude", F.col("value").alias("list_name"), F.coalesce("name", F.lit("SNP")).alias("key"), "removed").alias("exclusions"),
        of("join", F.col("value").alias("set_name"), F.col("name").alias("key"), "added_columns", "removed").alias("joins"),
        F.sort_array(F.collect_list("warning")).alias("skipped"))
    files = ds.withColumnRenamed("path", "source_path").withColumn("path", F.col("dataset_id")).join(studies.headers.select("path", F.size("names").alias("width")), "path")
    r = files.join(input_rows, "path", "left").join(counts, "path", "left").join(bindings, "path", "left").join(settings, "path", "left")
    warnings = F.filter(
        F.array(
            F.when(F.col("used").isNull(), F.concat(F.lit("reference lookup not found for population "), F.col("requested"))),
            F.when(F.col("used") != F.col("requested"),
                   F.concat(F.lit("population "), F.col("requested"), F.lit(" not in lookup; used "), F.col("used"))),
            F.when((F.col("width") == 1) & (F.coalesce(F.trim("declared_delimiter"), F.lit("")) != ""), F.lit("the declared delimiter does not split the header")),
            F.when(F.col("copied_pos38"), F.lit("liftover unavailable; POS38 copied from POS19")),
            F.when(F.col("copied_pos19"), F.lit("POS19 unavailable; copied from POS38 for traceability")),
            F.when(F.coalesce(F.col("output_rows"), F.lit(0)) == 0, F.lit("no rows left after standardisation")),
        ),
        lambda w: w.isNotNull(),
    )
    return r.select(
        "dataset_id", "study_id", "output_id", "manifest_line", F.col("source_path").alias("path"), "phenotype", "ancestry", "sex", "PMID",
        "author", "year", "row_hash",
        F.lit("table").alias("input_format"),
        F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
        "exclusions", "joins",
        "source_columns",
        F.col("requested").alias("reference_population"),
        F.col("used").alias("population_used"),
        F.when(F.col("sample_size_values_rounded") > 0, F.col("sample_size_values_rounded")).alias("sample_size_values_rounded"),
        F.struct("rsid_extracted", "compound_snpid_preserved", "compound_snp_values_changed").alias("variant_id_normalisation"),
        F.struct(F.col("build_method").alias("method"), F.col("build"), "m19", "m38", "sampled_rows").alias("build_detection"),
        F.coalesce("derived_p_from_log10p", F.lit(False)).alias("derived_p_from_log10p"),
        F.coalesce("derived_oa_from_ref_alt", F.lit(False)).alias("derived_oa_from_ref_alt"),
        F.struct(
            "rsid_from_snpid",
            *[F.col(f"missing_{x}") for x in ("CHR", "POS19", "POS38", "EAF")],
            *[F.col(f"filled_{x}") for x in ("CHR", "POS19", "POS38", "EAF")],
        ).alias("reference_fills"),
        F.coalesce("rows_removed_missing_required", F.lit(0)).cast("long").alias("rows_removed_missing_required"),
        F.coalesce("output_rows", F.lit(0)).cast("long").alias("output_rows"),
        F.concat(warnings, F.coalesce("skipped", F.array())).alias("warnings"),
        F.lit("GRCh38").alias("coordinate_build"),
    )
