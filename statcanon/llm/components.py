"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcanon.session import saved

#: Links that one task reduces to stars at a time.
PART = 500_000


def least_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest one it can reach by the links between ``a`` and ``b``."""
    least = np.arange(n)
    while True:
        of_a, of_b = least[a], least[b]
        if (of_a == of_b).all():
            return least
        low = np.minimum(of_a, of_b)
        np.minimum.at(least, of_a, low)
        np.minimum.at(least, of_b, low)
        while (least != (further := least[least])).any():
            least = further


def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's links as stars around the smallest nodes that they reach on their own."""
    def stars(links: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(pd.concat([links["a"], links["b"]], ignore_index=True), sort=True)
        least = least_reachable(*codes.reshape(2, -1), len(nodes))
        outer = np.flatnonzero(least != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[outer], "b": nodes[least[outer]]})

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= 2 * PART:
            yield stars(pd.concat(held, ignore_index=True))
            held, n = [], 0
    if n:
        yield stars(pd.concat(held, ignore_index=True))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of ``links``, which has ``a``, ``b``.

    Links are first reduced where they are, without a shuffle: each part of them becomes stars around its smallest
    nodes. Where there is more than one part, rounds of two steps join the stars of all parts: they replace links by
    links to smaller neighbours until each component is a star. Every node only ever takes the minimum over its
    neighbours, which is summed before the shuffle.
    """
    links = saved(links.where(F.col("a") != F.col("b")).select("a", "b"))
    parts = -(-links.count() // PART) or 1
    stars = saved(links.coalesce(parts).mapInPandas(reduced, links.schema))
    before = None
    while parts > 1:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = saved(moved.union(least.select("a", F.col("least").alias("b"))).distinct())
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
