"""Population lookup operators: deduplication, per-dataset lookup, fills by rsID and SNPID, build vote.

The lookup is genome-wide, so it is never broadcast by force: joins against
it are equi-joins on ``(population, key)`` that AQE may broadcast if the
measured side is small and otherwise runs as shuffle joins.  Rows that have
no join key (no rsID, no SNPID) are split off before the join, since a null
key would otherwise send all of them to one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcanon.functions.genome import chromosome_rank, normalise_chromosome
from statcanon.operators.ranking import head_rows, numbered

BUILD_SAMPLE_ROWS = 20_000


def lookup_rsid_column(lookup: DataFrame) -> str:
    """The lookup's rsID column: SNP, else rsid or rsID."""
    for name in ("SNP", "rsid", "rsID"):
        if name in lookup.columns:
            return name
    raise ValueError("population lookup has no SNP, rsid or rsID column")


def dedupe_lookup(lookup: DataFrame) -> DataFrame:
    """The lookup reduced to the first row in file order per (population, rsID) and per (population, SNPID).

    ``key_kind`` is ``snp`` or ``snpid``; ``key`` the rsID or SNPID.  Each row
    carries the kept row's SNP, CHR, POS19, POS38, EAF and row_ord.  Keys compare
    exactly; null keys are dropped.  The first row is chosen with ``min`` of a
    struct led by ``row_ord``, which Spark combines map-side.
    """
    snp = lookup_rsid_column(lookup)
    row = F.struct("row_ord", F.col(snp).alias("SNP"), "CHR", "POS19", "POS38", "EAF").alias("row")
    # Both kinds are grouped together, so that the result is already dealt as match_lookup joins it.
    by_snp, by_snpid = (lookup.filter(F.col(key).isNotNull()).select(F.lit(kind).alias("key_kind"), "population", F.col(key).alias("key"), row)
                        for kind, key in (("snp", snp), ("snpid", "SNPID")))
    return by_snp.unionByName(by_snpid).groupBy("key_kind", "population", "key").agg(F.min("row").alias("r")).select(
        "key_kind", "population", "key", "r.SNP", "r.CHR", "r.POS19", "r.POS38", "r.EAF", "r.row_ord"
    )


def lookup_for(dedup: DataFrame, kind: str, prefix: str) -> DataFrame:
    """One kind of the deduplicated lookup, with columns prefixed for joining."""
    return dedup.filter(F.col("key_kind") == kind).select(
        F.col("population").alias(f"{prefix}population"),
        F.col("key").alias(f"{prefix}key"),
        *[F.col(c).alias(f"{prefix}{c}") for c in ("SNP", "CHR", "POS19", "POS38", "EAF", "row_ord")],
    )


def unmatched_key(salt: list[str]) -> Column:
    """A key that matches no lookup key (it starts with a NUL character) and differs per row.

    Rows that must not join get it instead of a null key: a single left join
    then handles every row, and those rows spread over the shuffle partitions
    rather than all hashing to the partition of null.
    """
    return F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in salt]).cast("string"))


#: Keys that stand for a missing value yet may be listed in a side table, and the parts each is dealt over.
MISSING_KEYS, PARTS = [".", ""], 64


def dealt_key(key: Column, salt: list[str]) -> Column:
    """A join key that spreads rows with a common missing-value key over several partitions; see :func:`dealt_copies`."""
    part = F.pmod(F.xxhash64(*[F.col(c) for c in salt]), F.lit(PARTS)).cast("string")
    return F.when(key.isNull(), unmatched_key(salt)).when(key.isin(MISSING_KEYS), F.concat(key, F.lit("\u0001"), part)).otherwise(key)


def dealt_copies(side: DataFrame, key: str) -> DataFrame:
    """The side table with its few missing-value keys repeated for every part that :func:`dealt_key` deals them to."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.concat(F.col(key), F.lit("\u0001"), i.cast("string")))
    return side.withColumn(key, F.explode(F.when(F.col(key).isin(MISSING_KEYS), parts).otherwise(F.array(key))))


def _keyed_left_join(rows: DataFrame, side: DataFrame, row_pop: str, row_key: str, prefix: str,
                     guard=None, salt: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Left join on (population, key); rows without a key (or failing ``guard``) join nothing."""
    joinable = F.col(row_key).isNotNull() & F.col(row_pop).isNotNull()
    if guard is not None:
        joinable = joinable & F.coalesce(guard, F.lit(False))
    salt_cols = [c for c in salt if c in rows.columns] or [row_key]
    x = rows.withColumn("_jkey", F.when(joinable, F.col(row_key)).otherwise(unmatched_key(salt_cols)))
    joined = x.join(
        side, (x[row_pop] == side[f"{prefix}population"]) & (x["_jkey"] == side[f"{prefix}key"]), "left"
    )
    return joined.drop("_jkey")


LOOKUP_COLUMNS = ("CHR", "POS19", "POS38", "EAF")


def match_lookup(rows: DataFrame, dedup: DataFrame) -> DataFrame:
    """``rows`` with the lookup row (``match_*``) of their rsID or, where they have none, of their source identifier.

    ``rows`` need ``path, line_no, population, SNP, SNPID``. A row has one key only, so all meet the lookup in one join.
    """
    side = dedup.select(*[F.col(c).alias(f"match_{c}") for c in ("key_kind", "population", "key", "SNP", *LOOKUP_COLUMNS)])
    key = F.when(F.col("population").isNotNull(), F.coalesce("SNP", "SNPID"))
    x = rows.withColumns({"_kind": F.when(F.col("SNP").isNotNull(), F.lit("snp")).otherwise(F.lit("snpid")),
                          "_jkey": F.coalesce(key, unmatched_key(["path", "line_no"]))})
    same = (x["_kind"] == side["match_key_kind"]) & (x["population"] == side["match_population"]) & (x["_jkey"] == side["match_key"])
    return x.join(side, same, "left").withColumn("matched", F.col("match_key").isNotNull()).drop(
        "_kind", "_jkey", "match_key_kind", "match_population", "match_key")


def by_kind(matched: DataFrame) -> DataFrame:
    """The matches of :func:`match_lookup` by what found them: ``r1_*`` the rsID, ``r2_*`` the source identifier."""
    named = F.col("SNP").isNotNull()
    new = {f"r1_{c}": F.when(named, F.col(f"match_{c}")) for c in LOOKUP_COLUMNS}
    new |= {f"r2_{c}": F.when(~named, F.col(f"match_{c}")) for c in ("SNP", *LOOKUP_COLUMNS)}
    return matched.withColumns(new | {"r2_key": F.when(~named & F.col("matched"), F.col("SNPID"))}).drop(
        "matched", *[f"match_{c}" for c in ("SNP", *LOOKUP_COLUMNS)])


def without_matches(rows: DataFrame) -> DataFrame:
    return rows.drop(*[c for c in rows.columns if c.startswith(("r1_", "r2_"))])


def filled_from_rsid(matched: DataFrame) -> DataFrame:
    """Missing CHR, POS19, POS38 and EAF taken from the ``r1_*`` match, with ``eaf_source``, ``*_missing`` and ``*_filled``."""
    new = {}
    for c in LOOKUP_COLUMNS:
        new |= {f"{c}_missing": F.col(c).isNull(), f"{c}_filled": F.col(c).isNull() & F.col(f"r1_{c}").isNotNull(), c: F.coalesce(c, f"r1_{c}")}
    source = F.when(F.col("EAF").isNotNull(), F.lit("input")).when(F.col("r1_EAF").isNotNull(), F.lit("reference"))
    return matched.withColumns(new | {"eaf_source": source})


def recovered_from_source_id(matched: DataFrame) -> DataFrame:
    """rsID, POS19, POS38 and EAF of rows without an rsID taken from the ``r2_*`` match; adds ``recovered``."""
    found = F.col("SNP").isNull() & F.col("r2_key").isNotNull()
    new = {"recovered": found, "SNP": F.when(found, F.col("r2_SNP")).otherwise(F.col("SNP"))}
    new |= {c: F.coalesce(F.col(c), F.when(found, F.col(f"r2_{c}"))) for c in ("POS19", "POS38", "EAF")}
    if "eaf_source" in matched.columns:
        new["eaf_source"] = F.coalesce("eaf_source", F.when(found & F.col("r2_EAF").isNotNull(), F.lit("reference")))
    return matched.withColumns(new)


def fill_by_rsid(rows: DataFrame, dedup: DataFrame) -> DataFrame:
    """Fills missing CHR, POS19, POS38 and EAF from the lookup row of the dataset's population with the row's rsID.

    ``rows`` need ``population, SNP, CHR, POS19, POS38, EAF``.  Input values
    always win; alleles are not compared; rows never multiply.  Adds
    ``eaf_source`` (input, reference or null) and ``*_filled`` flags.
    """
    return without_matches(filled_from_rsid(_keyed_left_join(rows, lookup_for(dedup, "snp", "r1_"), "population", "SNP", "r1_")))


def fill_counts(filled: DataFrame) -> DataFrame:
    """Per file: rows missing and rows filled for CHR, POS19, POS38 and EAF."""
    aggs = []
    for c in ("CHR", "POS19", "POS38", "EAF"):
        aggs += [F.count_if(f"{c}_missing").alias(f"missing_{c}"), F.count_if(f"{c}_filled").alias(f"filled_{c}")]
    return filled.groupBy("path").agg(*aggs)


def recover_rsid(rows: DataFrame, dedup: DataFrame) -> DataFrame:
    """For rows with no rsID, takes rsID, POS19, POS38 and EAF from the lookup row with the row's SNPID.

    CHR is not filled here, and a row whose rsID merely is absent from the
    lookup gets no second try.  Adds ``recovered``.
    """
    side = lookup_for(dedup, "snpid", "r2_")
    return without_matches(recovered_from_source_id(_keyed_left_join(rows, side, "population", "SNPID", "r2_", guard=F.col("SNP").isNull())))


def build_vote(rows: DataFrame, dedup: DataFrame, sample_rows: int | None = None) -> DataFrame:
    """Per file: ``n, m19, m38, build`` from matching positions to the lookup.

    ``rows`` need ``path, line_no, population, SNP, SNPID, POS`` (POS a whole
    number or null).  All rows with a POS, or the first ``sample_rows`` of them in line order, are
    matched by rsID, then by SNPID where no POS19 was found.
    """
    cand = rows.filter(F.col("POS").isNotNull())
    if sample_rows is not None:
        cand = head_rows(cand, "path", "line_no", sample_rows)
    return votes_of(by_kind(match_lookup(cand, dedup)), dedup)


def votes_of(matched: DataFrame, dedup: DataFrame) -> DataFrame:
    """Per file: ``n, m19, m38, build`` of rows with a POS and their lookup matches.

    Rows whose rsID leads to no POS19 are looked up again by source identifier; only they, and only what a vote needs.
    The winner needs strictly more matches and at least min(10, max(1, floor(n / 100))).
    """
    again = F.col("SNP").isNotNull() & F.col("r1_POS19").isNull()
    positions = [F.coalesce(f"r1_{c}", f"r2_{c}").alias(c) for c in ("POS19", "POS38")]
    second = matched.filter(again).select("path", "line_no", "population", "SNPID", "POS")
    second = _keyed_left_join(second, lookup_for(dedup, "snpid", "r2_"), "population", "SNPID", "r2_")
    matched = matched.filter(~again).select("path", "POS", *positions).union(second.select("path", "POS", "r2_POS19", "r2_POS38"))
    counts = matched.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("POS") == F.col("POS19")).alias("m19"),
        F.count_if(F.col("POS") == F.col("POS38")).alias("m38"),
    )
    t = F.least(F.lit(10), F.greatest(F.lit(1), F.floor(F.col("n") / 100)))
    build = F.when((F.col("m19") > F.col("m38")) & (F.col("m19") >= t), F.lit("hg19")).when(
        (F.col("m38") > F.col("m19")) & (F.col("m38") >= t), F.lit("hg38")
    )
    return counts.select("path", F.col("n").cast("long"), F.col("m19").cast("long"), F.col("m38").cast("long"),
                         build.alias("build"))


def position_agreement(lookup: DataFrame) -> DataFrame:
    """Per population: rows, rows with POS38 = POS19 and their share, rows with EAF, rows whose rsID repeats."""
    snp = lookup_rsid_column(lookup)
    per_snp = lookup.filter(F.col(snp).isNotNull()).groupBy("population", snp).agg(F.count(F.lit(1)).alias("k"))
    dups = per_snp.groupBy("population").agg(F.sum(F.when(F.col("k") > 1, F.col("k")).otherwise(0)).alias("dup_snp"))
    main = lookup.groupBy("population").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("POS38") == F.col("POS19")).alias("equal"),
        F.count("EAF").alias("eaf_rows"),
    )
    return main.join(dups, "population", "left").select(
        "population",
        F.col("rows").cast("long"),
        F.col("equal").cast("long"),
        (F.col("equal") / F.col("rows")).alias("share"),
        F.col("eaf_rows").cast("long"),
        F.coalesce(F.col("dup_snp"), F.lit(0)).cast("long").alias("dup_snp"),
    )


def genomic_positions(lookup: DataFrame) -> DataFrame:
    """Per population, the 1-based place of each row in genomic order.

    Order: chromosome rank (numbers by value, X 23, Y 24, MT 25, other 999),
    chromosome text, POS19, row_ord.
    """
    chrom = normalise_chromosome("CHR")
    x = lookup.select(
        "population", "row_ord", "POS19",
        chromosome_rank(chrom).alias("chr_rank"), F.coalesce(chrom, F.lit("")).alias("chr_text"),
    )
    return numbered(x, ["population"], ["chr_rank", "chr_text", "POS19", "row_ord"], "position").select("population", "row_ord", "position")


# DuckDB SQL over the lookup table stating what the lookup jobs return; tests compare the jobs with it.
DEDUPE_LOOKUP_SQL = r"""
SELECT 'snp' AS key_kind, population, SNP AS key, CHR, POS19, POS38, EAF, row_ord
FROM (SELECT *, row_number() OVER (PARTITION BY population, SNP ORDER BY row_ord) AS rn
      FROM pop_lookup WHERE SNP IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT 'snpid' AS key_kind, population, SNPID AS key, CHR, POS19, POS38, EAF, row_ord
FROM (SELECT *, row_number() OVER (PARTITION BY population, SNPID ORDER BY row_ord) AS rn
      FROM pop_lookup WHERE SNPID IS NOT NULL) WHERE rn = 1
"""

LOOKUP_POSITION_AGREEMENT_SQL = r"""
WITH d AS (
  SELECT population, sum(k) AS dup_snp FROM (
    SELECT population, SNP, count(*) AS k FROM pop_lookup WHERE SNP IS NOT NULL GROUP BY population, SNP
  ) WHERE k > 1 GROUP BY population
)
SELECT l.population, count(*) AS "rows", count(*) FILTER (WHERE POS38 = POS19) AS equal,
       (count(*) FILTER (WHERE POS38 = POS19)) / count(*) AS share, count(EAF) AS eaf_rows,
       coalesce(any_value(d.dup_snp), 0) AS dup_snp
FROM pop_lookup l LEFT JOIN d USING (population)
GROUP BY l.population
"""
