"""Exact per-group row numbers that stay parallel when one group is huge.

A plain ``row_number().over(Window.partitionBy(g).orderBy(...))`` sorts each
group in one task.  When the ordering starts with a coarse key (a chromosome,
an LP bucket, a hash bucket) the group can be split on that key: count rows
per (group, bucket) with a map-side-combined aggregate, turn the counts into
offsets with a window over that small table, and number rows within each
(group, bucket) partition.  The result is identical to the plain window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcanon.session import saved

#: Bits that ``monotonically_increasing_id`` leaves for the rows of a partition.
PARTITION_BITS = 33


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Adds ``name``: 1-based row number within ``groups`` (none: in all of ``df``), ascending by ``order`` with nulls first.

    Rows are dealt by ranges of groups and order, so a group of any size is sorted by many tasks. A row's number is
    its place in its range plus the group's rows in earlier ranges: prefix sums over one count per group and range.
    Rows equal in ``order`` are numbered in no fixed order and share a range. ``df`` is computed twice: once to find the ranges.
    """
    keys = [*groups, *order]
    placed = saved(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    in_range = F.shiftright("_at", PARTITION_BITS)
    counts = placed.groupBy(*groups, in_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark sees how small they are and leaves the rows in their ranges.
    starts = saved(counts.select(*[F.col(g).alias(f"_k_{g}") for g in groups], "_range",
                                 (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start")))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in groups], in_range == F.col("_range"))
    return placed.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_start") + 1).alias(name))


def _order(name: str, ascending: bool) -> Column:
    c = F.col(name)
    return c.asc_nulls_first() if ascending else c.desc_nulls_last()


def bucketed_row_number(
    df: DataFrame,
    partition_cols: list[str],
    bucket_cols: list[tuple[str, bool]],
    order_cols: list[Column],
    name: str = "rank",
) -> DataFrame:
    """Adds ``name``: 1-based row number within ``partition_cols`` ordered by the buckets, then ``order_cols``.

    ``bucket_cols`` are ``(column, ascending)`` pairs that must be a prefix of the
    intended ordering (rows in an earlier bucket always come first).
    """
    bucket_names = [b for b, _ in bucket_cols]
    counts = df.groupBy(*partition_cols, *bucket_names).agg(F.count(F.lit(1)).alias("_n"))
    running = (
        Window.partitionBy(*partition_cols)
        .orderBy(*[_order(b, asc) for b, asc in bucket_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    keys = partition_cols + bucket_names
    renamed = saved(offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_offset"))
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    x = df.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])
    inner = Window.partitionBy(*keys).orderBy(*order_cols)
    return x.withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast("long")).drop("_offset")


def head_rows(df: DataFrame, group: str, order: str, n: int, block: int = 10_000) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, a whole number that grows along the group.

    Rows are counted by block of ``order``; only blocks that start before row ``n`` are kept, and only the one that
    holds row ``n`` has to be ranked, so no task sorts a group.
    """
    blocks = df.withColumn("_block", F.floor(F.col(order) / block))
    running = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0))).filter(F.col("_before") < n))
    x = blocks.join(offsets, [group, "_block"])
    whole = x.filter(F.col("_before") + F.col("_n") <= n).select(*df.columns)
    last = x.filter(F.col("_before") + F.col("_n") > n).withColumn(
        "_place", F.row_number().over(Window.partitionBy(group, "_block").orderBy(order)))
    return whole.unionByName(last.filter(F.col("_before") + F.col("_place") <= n).select(*df.columns))
