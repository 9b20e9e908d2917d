"""Binding source columns to canonical roles, and projecting onto the canonical schema.

Files name their columns however their authors liked.  Each canonical role
has an ordered list of accepted source names; a role binds, per file, to the
first alias that is a header name whose column holds any value, else to the
first alias present at all in any case.  Whether a column
"holds any value" is a whole-column fact, computed once per (file, column)
with a grouped aggregate that Spark combines map-side, for the columns on
which a choice depends.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcanon.functions.numbers import parse_double, parse_whole, round_half_up
from statcanon.functions.text import has_value

# Canonical roles and their accepted source column names, in priority order.
ROLE_ALIASES = {
    "CHR": ["CHR", "CHROM", "#CHROM", "chrom", "chr", "chromosome", "hm_chrom", "Chrom", "Chrom_x"],
    "POS": ["POS", "BP", "base_pair_location", "hm_pos", "position", "pos", "Pos", "Pos_x", "chrom_start"],
    "POS19": ["POS19", "pos19", "POS_hg19", "START_hg19"],
    "POS38": ["POS38", "pos38", "POS_hg38", "START_hg38"],
    "SNP": ["SNP", "rsid", "rsids", "hm_rsid", "rsids_y", "ID", "MarkerName", "variant", "variant_id"],
    "SNPID": ["SNPID", "source_snp_id", "Name", "ID", "MarkerName", "variant_id"],
    "EA": ["EA", "effect_allele", "hm_effect_allele", "effectAllele", "effectAllele_y", "ALLELE1", "A1",
           "Tested_Allele", "Allele1", "ALT"],
    "OA": ["OA", "other_allele", "hm_other_allele", "otherAllele", "otherAllele_y", "ALLELE0", "A2",
           "Other_Allele", "Allele2", "REF"],
    "EAF": ["EAF", "effectAlleleFreq", "effect_allele_frequency", "hm_effect_allele_frequency", "eaf_ref",
            "Freq_Tested_Allele", "A1FREQ", "A1_FREQ", "Freq1", "Freq1.Hapmap", "freq", "AF"],
    "BETA": ["BETA", "Beta", "Effect", "ES", "beta", "hm_beta", "b", "effect"],
    "SE": ["SE", "StdErr", "standard_error", "se"],
    "P": ["P", "Pvalue", "Pval", "pval", "p_value", "P-value", "P.value", "p-value", "p.value", "p"],
    "N": ["N", "TotalSampleSize", "OBS_CT", "n", "samplesize", "SS"],
    "LOG10P": ["LOG10P", "minus_log10_pval", "Plog10", "LP"],
    "REF": ["REF", "ref"],
    "ALT": ["ALT", "alt"],
}
ROLES = list(ROLE_ALIASES)


#: Aliases without values come after all that have some, and a configured column before every alias.
WITHOUT_VALUES, CONFIGURED = 100, -200


def alias_matches(headers: DataFrame, roles: dict[str, list[str]] | None = None, configured: DataFrame | None = None) -> DataFrame:
    """``(path, role, pos, name, rank, exact)`` for every header name that is an alias of a role.

    ``rank`` is the alias's place in the role's list. The lists are literals in the plan, so nothing is joined.
    ``configured`` may name the column of some roles (path, role, column).
    """
    exact, folded = {}, {}
    for role, aliases in (roles or ROLE_ALIASES).items():
        for rank, alias in enumerate(aliases):
            exact.setdefault(alias, []).append({"role": role, "rank": rank, "exact": True})
            uses = folded.setdefault(alias.lower(), [])
            if all(use["role"] != role for use in uses):
                uses.append({"role": role, "rank": rank, "exact": False})

    def found(name: Column, table: dict[str, list[dict]]) -> Column:
        literal = F.from_json(F.lit(json.dumps(table)), "map<string, array<struct<role: string, rank: int, exact: boolean>>>")
        return F.coalesce(F.try_element_at(literal, name), F.array())

    names = headers.select("path", F.posexplode("names").alias("pos", "name"))
    uses = names.select("path", "pos", "name", F.explode(F.concat(found(F.col("name"), exact), found(F.lower("name"), folded))).alias("use"))
    matches = uses.select("path", "use.role", "pos", "name", "use.rank", "use.exact")
    if configured is None:
        return matches
    at = (F.array_position("names", F.col("column")) - 1).cast("int").alias("pos")
    placed = configured.join(headers.select("path", "names"), "path").select("path", "role", at, F.col("column").alias("name"), F.lit(CONFIGURED), F.lit(True))
    return matches.union(placed.filter("pos >= 0"))


def column_values(rows: DataFrame, matches: DataFrame, facts: tuple[str, ...] = ()) -> DataFrame:
    """``(path, pos, has_values, n_numbers, n_whole)`` of the columns whose values matter.

    ``has_values``: some cell is non-missing; ``n_numbers`` / ``n_whole``: cells that read as finite numbers / whole
    numbers. Values decide a binding only where several header names are aliases of one role, so only those columns
    are looked at, and the ones that may fill a role of ``facts``. ``matches`` comes from :func:`alias_matches`.
    """
    choices = matches.groupBy("path", "role").agg(F.collect_set(F.when(F.col("exact"), F.col("pos"))).alias("at"), F.size(F.collect_set("pos")).alias("n"))
    wanted = choices.filter((F.col("n") > 1) | F.col("role").isin(*facts)).select("path", F.explode("at").alias("pos")).groupBy("path").agg(
        F.collect_set("pos").alias("at"))
    chosen = F.explode(F.transform("at", lambda i: F.struct(i.alias("pos"), F.get(F.col("cells"), i).alias("cell"))))
    cells = rows.join(wanted, "path").select("path", chosen.alias("c")).select("path", "c.*")
    # Each cell is parsed once; the whole-number test reads the parsed value.
    parsed = cells.select("path", "pos", has_value("cell").alias("_has"), parse_double("cell").alias("_d"))
    d = F.col("_d")
    return parsed.groupBy("path", "pos").agg(
        F.max("_has").alias("has_values"),
        F.count(d).alias("n_numbers"),
        F.count(F.when(d == F.floor(d), d.try_cast("long"))).alias("n_whole"),
    )


def resolve_columns(headers: DataFrame, matches: DataFrame, values: DataFrame | None = None,
                    roles: dict[str, list[str]] | None = None) -> DataFrame:
    """``(path, role, source_column, pos)`` for every table file and role; unbound roles have nulls.

    Order: a configured column present in the file; the first alias, in list order, that is an exact-case header name
    with values (``values`` from :func:`column_values`; skipped without them); the first alias that equals a header
    name in any case, bound to the exact-case name if there is one, else to the last name of that spelling. One column
    may fill several roles.
    """
    found = matches.withColumn("has_values", F.lit(False)) if values is None else matches.join(
        values.select("path", "pos", "has_values"), ["path", "pos"], "left")
    tier = F.when(F.col("exact") & F.col("has_values"), F.col("rank")).otherwise(
        WITHOUT_VALUES + 2 * F.col("rank") + F.when(F.col("exact"), 0).otherwise(1))
    candidates = found.select("path", "role", "name", "pos", tier.alias("tier"), F.when(F.col("exact"), F.col("pos")).otherwise(-F.col("pos")).alias("tie"))
    best = candidates.groupBy("path", "role").agg(F.min(F.struct("tier", "tie", "name", "pos")).alias("b"))
    all_roles = headers.select("path", F.explode(F.array(*[F.lit(r) for r in roles or ROLE_ALIASES])).alias("role"))
    return all_roles.join(best, ["path", "role"], "left").select(
        "path", "role", F.col("b.name").alias("source_column"), F.col("b.pos").alias("pos")
    )


def binding_wide(bound: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """One row per file: ``path`` and ``pos_<ROLE>`` / ``col_<ROLE>`` for every role."""
    aggs = []
    for role in roles or ROLES:
        aggs.append(F.max(F.when(F.col("role") == role, F.col("pos"))).alias(f"pos_{role}"))
        aggs.append(F.max(F.when(F.col("role") == role, F.col("source_column"))).alias(f"col_{role}"))
    return bound.groupBy("path").agg(*aggs)


def bound_cells(rows: DataFrame, wide: DataFrame, roles: list[str] | None = None, own: bool = False) -> DataFrame:
    """Data rows with one raw text column per role (``<ROLE>_raw``) and its binding (``col_<ROLE>``).

    With ``own``, the other columns of ``wide`` come along as well."""
    roles = roles or ROLES
    x = rows.join(wide, "path")
    raw = [F.get(F.col("cells"), F.col(f"pos_{role}")).alias(f"{role}_raw") for role in roles]
    flags = [F.col(f"col_{role}") for role in roles]
    others = [c for c in wide.columns if own and c != "path" and not c.startswith(("pos_", "col_"))]
    return x.select(*rows.columns, *raw, *flags, *others)


def other_columns(headers: DataFrame, bound: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``path, others``: an array of (name, pos) of the named columns that a file has, or of all that fill no role."""
    used = bound.filter("pos is not null").select("path", "pos").distinct()
    columns = headers.select("path", F.posexplode("names").alias("pos", "name"))
    columns = columns.join(used, ["path", "pos"], "left_anti") if names is None else columns.filter(F.col("name").isin(names))
    # A name that a file repeats stands for its first column.
    return columns.groupBy("path", "name").agg(F.min("pos").alias("pos")).groupBy("path").agg(F.collect_list(F.struct("name", "pos")).alias("others"))


def carried(places: str, name: str = "name", cells: str = "cells") -> Column:
    """The cells at an array of (name, pos) as a map by name."""
    found = F.map_from_entries(F.transform(places, lambda p: F.struct(p[name], F.get(cells, p["pos"]))))
    return F.coalesce(found, F.create_map().cast("map<string,string>"))


def project_canonical(cells: DataFrame) -> DataFrame:
    """Typed canonical columns from bound raw cells; bad numbers become null.

    Strings: CHR, SNP, SNPID, EA, OA as bound.  Numbers: POS (generic position),
    POS19, POS38 and N as whole numbers (N rounded half up), EAF, BETA, SE, P,
    LOG10P as finite doubles.
    """
    return cells.select(
        "*",
        F.col("CHR_raw").alias("CHR"),
        parse_whole("POS_raw").alias("POS"),
        parse_whole("POS19_raw").alias("POS19"),
        parse_whole("POS38_raw").alias("POS38"),
        F.col("SNP_raw").alias("SNP"),
        F.col("SNPID_raw").alias("SNPID"),
        F.col("EA_raw").alias("EA"),
        F.col("OA_raw").alias("OA"),
        parse_double("EAF_raw").alias("EAF"),
        parse_double("BETA_raw").alias("BETA"),
        parse_double("SE_raw").alias("SE"),
        parse_double("P_raw").alias("P"),
        parse_double("LOG10P_raw").alias("LOG10P"),
        round_half_up(parse_double("N_raw")).alias("N"),
    )
