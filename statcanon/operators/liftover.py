"""Moving positions from one genome build to another through aligned blocks.

Blocks may overlap; the one of the best alignment wins. That is settled once on the few blocks rather than for every
row: blocks are cut at each other's ends into segments with one winner each. Rows then meet at most one segment, in an
equi-join on chromosome and a window of positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statcanon.functions.genome import normalise_chromosome
from statcanon.session import saved

#: Positions fall into windows of 2 ** WINDOW_BITS bases.
WINDOW_BITS = 17


def window_of(position: Column | str) -> Column:
    return F.shiftright(position, WINDOW_BITS)


def segments(blocks: DataFrame) -> DataFrame:
    """Stretches of the source build with the block that counts there: highest score, then lowest key.

    No two overlap, and none crosses a window (``CHR``, ``window``, ``first``, ``last`` and the block's columns).
    """
    size = 1 << WINDOW_BITS
    pieces = (blocks.withColumns({"CHR": normalise_chromosome("from_chr"), "CHR38": normalise_chromosome("to_chr")})
              .withColumn("window", F.explode(F.sequence(window_of("from_start"), window_of("from_end"))))
              .withColumns({"first": F.greatest("from_start", F.col("window") * size), "last": F.least("from_end", (F.col("window") + 1) * size - 1)}))
    cuts = pieces.select("CHR", "window", F.explode(F.array("first", F.col("last") + 1)).alias("cut")).distinct()
    following = F.lead("cut").over(Window.partitionBy("CHR", "window").orderBy("cut"))
    stretches = cuts.withColumn("until", following - 1).filter("until is not null")
    rank = F.struct("score", -F.col("block_key"))
    return (stretches.join(pieces, ["CHR", "window"]).filter("cut between first and last").groupBy("CHR", "window", F.col("cut").alias("first"), F.col("until").alias("last"))
            .agg(F.max_by(F.struct("CHR38", "from_start", "to_start", "to_end", "strand"), rank).alias("block")))


def lift(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` (CHR, POS19, EA, OA and others) with ``CHR38``, ``POS38`` and ``strand``, which are null where unmapped.

    On the reverse strand positions count from the block's other end and the alleles become their complements. Only
    single bases have one here, so other rows in such blocks stay unmapped, as do rows that no block covers; they keep
    their alleles. Rows without chromosome or position are unmapped too. A ``POS38`` that ``rows`` has is replaced.
    """
    found = (rows.drop("CHR38", "POS38", "strand").withColumn("window", window_of("POS19"))
             .join(saved(segments(blocks)).withColumnsRenamed({"CHR": "_chr", "window": "_window"}),
                   (F.col("CHR") == F.col("_chr")) & (F.col("window") == F.col("_window")) & F.col("POS19").between(F.col("first"), F.col("last")), "left"))
    single = F.col("EA").rlike("^[ACGT]$") & F.col("OA").rlike("^[ACGT]$")
    reverse = F.col("block.strand") == "-"
    mapped = F.coalesce(~reverse | single, F.lit(False))
    offset = F.col("POS19") - F.col("block.from_start")
    position = F.when(reverse, F.col("block.to_end") - offset).otherwise(F.col("block.to_start") + offset)
    allele = lambda c: F.when(mapped & reverse, F.translate(c, "ACGT", "TGCA")).otherwise(F.col(c))
    return found.withColumns({
        "CHR38": F.when(mapped, F.col("block.CHR38")), "POS38": F.when(mapped, position), "strand": F.when(mapped, F.col("block.strand")),
        "EA": allele("EA"), "OA": allele("OA")}).drop("window", "_chr", "_window", "first", "last", "block")


def coverage(lifted: DataFrame, group: str) -> DataFrame:
    """How many rows of each group were mapped, how many of them to another chromosome or strand, and how many not."""
    return lifted.groupBy(group).agg(
        F.count("POS38").alias("mapped"), F.count_if(F.col("CHR38") != F.col("CHR")).alias("other_chromosome"),
        F.count_if(F.col("strand") == "-").alias("reversed"), F.count_if(F.col("POS38").isNull()).alias("unmapped"))
