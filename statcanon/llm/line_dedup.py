"""Removal of lines that many documents share, such as menus, notices and licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcanon.llm.documents import ascii_lower, document_key
from statcanon.session import saved
from statcanon.sources.tables import read_table

#: What is added to the documents; it replaces columns of these names.
COUNTS = ["n_lines", "n_dropped"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_hashes(text: Column, min_length: int) -> Column:
    """One hash for each line's key: the line without outer white space, A-Z in lower case.

    An empty key and one too short to count have no hash: such lines are never shared.
    """
    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE_SPACE))
        return F.md5(F.when(F.length(key) >= max(min_length, 1), key))

    return F.transform(F.split(ascii_lower(text), "\n", -1), hashed)


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The documents without the lines whose key occurs in at least ``min_documents`` of them.

    Lines are hashed and counted once for each document, and each document gets back one flag for each of its lines
    in order; line texts are not shuffled. A frequent line is summed before the shuffle, and the join that marks it
    is one that Spark can split when skewed.

    All columns are kept; ``text`` has the remaining lines joined by a newline, and ``n_lines`` (before) and
    ``n_dropped`` are added. A null text is one empty line and stays null, as does an empty text. Every row counts
    as a document; rows equal in identifier and text count once each and lose the same lines. An empty table gives
    an empty table.
    """
    key = document_key(F.col(doc_id), F.col(text))
    # No document lacks lines; the outer forms below keep Spark from hashing again in a filter of its own.
    hashes = line_hashes(F.coalesce(F.col(text), F.lit("")), min_length)
    shared = saved(
        docs.select(F.explode_outer(F.array_distinct(hashes)).alias("hash")).where("hash is not null").groupBy(F.unhex("hash").alias("hash"))
        .agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("hash", F.lit(True).alias("shared")))
    lines = docs.select(key.alias("key"), F.posexplode_outer(hashes).alias("pos", "hash"))
    # Lines without a hash keep their place: eight bytes of their own equal no hash of sixteen and spread over partitions.
    unmatched = F.unhex(F.hex(F.xxhash64("key", "pos")))
    flags = (lines.select("key", "pos", F.coalesce(F.unhex("hash"), unmatched).alias("hash")).join(shared, "hash", "left")
             .groupBy("key").agg(F.sort_array(F.collect_set(F.struct("pos", F.col("shared").isNotNull().alias("drop"))))
                                 .alias("lines")))
    results = (flags.select("key", F.size("lines").cast("long").alias("n_lines"), F.col("lines.drop").alias("drops"))
               .withColumn("n_dropped", F.size(F.filter("drops", lambda x: x)).cast("long"))
               .withColumn("drops", F.when(F.col("n_dropped") > 0, F.col("drops"))))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: ~F.get(F.col("drops"), i)), "\n")
    held = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"), key.alias("key")).join(results, "key", "left")
    own = [F.when(F.col("drops").isNull(), F.col("text")).otherwise(kept).alias(c) if c == text else F.col("row")[c].alias(c)
           for c in docs.columns if c not in COUNTS]
    return held.select(*own, *COUNTS)


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many lines it has and loses, and the digest of the text that is left."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
