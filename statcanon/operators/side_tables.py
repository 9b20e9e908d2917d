"""Configured side tables: exclusion lists and annotation joins on raw table columns.

Both act on raw rows before columns are bound, keyed by a raw header name,
so each file finds its key column through its own header.  Null keys never
match (SQL semantics); they and the usual spellings of a missing key are
dealt over many shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcanon.operators.reference import dealt_copies, dealt_key
from statcanon.operators.study_settings import mark_excluded


def with_key(rows: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Rows of files whose header has ``key``, with the raw cell in ``_key``; ``_has_key`` marks such files."""
    h = headers.select("path", (F.array_position("names", F.lit(key)) - 1).alias("_kpos"))
    x = rows.join(h, "path")
    return x.withColumn("_has_key", F.col("_kpos") >= 0).withColumn(
        "_key", F.when(F.col("_has_key"), F.get(F.col("cells"), F.col("_kpos").cast("int")))
    ).drop("_kpos")


def exclude(rows: DataFrame, headers: DataFrame, exclusions: DataFrame, lists: list[tuple[str, str]] | None = None,
            key: str = "SNP") -> tuple[DataFrame, DataFrame]:
    """Remove rows whose raw key cell equals a key of an exclusion list, lists applied in order.

    ``lists`` holds ``(list_name, key_column)`` pairs; without them, all lists apply in name order to the column
    ``key``.  Keys compare exactly (no trimming or case folding).  Files without the key column are kept whole and
    reported.  Returns the kept rows and ``path, list_order, list_name, key, removed, key_present`` per file and list.
    """
    if lists is None:
        every = exclusions.select(F.sort_array(F.collect_set("list_name"))).scalar()
        rules = headers.select("path", F.posexplode(every).alias("ord", "value")).withColumn("name", F.lit(key))
    else:
        named = F.array(*[F.struct(F.lit(n).alias("value"), F.lit(k).alias("name")) for n, k in lists])
        rules = headers.select("path", F.posexplode(named).alias("ord", "rule")).select("path", "ord", "rule.*")
    marked, _ = mark_excluded(rows, headers, rules, exclusions)
    removed = marked.groupBy("path", F.col("removed_by").alias("ord")).agg(F.count(F.lit(1)).alias("removed"))
    report = rules.join(headers.select("path", "names"), "path").join(removed, ["path", "ord"], "left").select(
        "path", F.col("ord").alias("list_order"), F.col("value").alias("list_name"), F.col("name").alias("key"),
        F.coalesce("removed", F.lit(0)).alias("removed"), F.coalesce(F.array_contains("names", F.col("name")), F.lit(False)).alias("key_present"))
    return marked.filter(F.col("removed_by").isNull()).select(*rows.columns), report


def annotate(rows: DataFrame, headers: DataFrame, side: DataFrame, left_key: str, right_key: str,
             how: str = "left") -> tuple[DataFrame, DataFrame]:
    """Join a side table to raw rows on one key, as configured joins do.

    Rows come from files whose header has ``left_key``; the join compares the
    raw cell with the side key exactly, and a key with several side rows
    multiplies the row.  Side columns are prefixed ``side_``; per file, the
    added column names are recorded, with ``_join`` appended where a side
    column clashes with a header name.  Returns the joined rows and
    ``path, added_columns``.
    """
    x = with_key(rows, headers, left_key).filter("_has_key")
    side_cols = [c for c in side.columns if c != right_key]
    s = side.select(F.col(right_key).alias("_jkey"), *[F.col(c).alias(f"side_{c}") for c in side_cols])
    x = x.withColumn("_jkey", dealt_key(F.col("_key"), ["path", "line_no"]))
    joined = x.join(dealt_copies(s, "_jkey"), "_jkey", how).drop("_jkey")
    added = headers.filter(F.array_contains("names", left_key)).select(
        "path",
        F.transform(
            F.array(*[F.lit(c) for c in side_cols]),
            lambda c: F.when(F.array_contains(F.col("names"), c), F.concat(c, F.lit("_join"))).otherwise(c),
        ).alias("added_columns"),
    )
    return joined.drop("_key"), added
