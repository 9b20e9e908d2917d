"""Exact copies of texts, found with an index of digests that outlives a run.

The index is a Parquet table of one row for each different text seen so far, bucketed and sorted by the text's digest.
New documents are reduced to one candidate for each digest, and an anti-join by sort and merge leaves those whose
digest the index lacks; only they are appended. The index side of that join is read bucket by bucket and never
shuffled, so adding a batch costs about as much as the batch, plus one pass over narrow rows.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcanon.llm.documents import document_key
from statcanon.session import saved, shared_folder
from statcanon.sources.tables import read_table

#: Characters in which equal texts may differ.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Parts over which the rows of one text are dealt, so that no task holds all copies of a text.
PARTS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return F.unhex(F.sha2(bare, 256))


@dataclass
class DigestIndex:
    """The digests in a folder: ``digest``, and the identifier and text hash (``keep_id``, ``keep_text``) of the document that stays."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int | None = None) -> DigestIndex:
        """The index in ``folder``, begun there if there is none; the folder must be one that all machines share.

        ``buckets`` counts for a new index only, and defaults to the session's shuffle partitions. An index keeps the
        number it was begun with: another one would look for digests in the wrong files.
        """
        begun = spark.range(1).select(F.lit(buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))).alias("buckets"))
        begun.write.mode("ignore").parquet(f"{folder}/settings")
        buckets = spark.read.parquet(f"{folder}/settings").first()["buckets"]
        table = f"digests_{hashlib.md5(folder.encode()).hexdigest()}"
        location = f"{folder}/digests".replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}, keep_text BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
        return cls(spark, table, buckets)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, texts: DataFrame) -> None:
        """Appends the ``texts`` (digest, keep_id, keep_text; one row for each digest) that the index lacks."""
        new = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id", "keep_text").repartition(self.buckets, "digest").write.insertInto(self.table)


def find_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``docs`` to the index and tells for each row which document of its text stays.

    One row for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text),
    ``kept``, ``digest`` and ``key`` (see ``document_key``). Texts are equal if they differ in white space only. A
    text that the index holds already keeps the document it has there; of new equal texts, the one with the most
    characters stays, then the smallest identifier (null last), then the smallest text hash. Adding the same documents
    once more changes nothing and gives the same result, so a failed run can be repeated.

    Null and empty texts and those of white space are equal to each other. Rows that repeat an identifier and its
    text get equal results. No column of ``docs`` other than the two named is read.
    """
    original = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = saved(docs.select(
        F.col(doc_id).alias("doc_id"), original.alias("original"), F.coalesce(F.length(text), F.lit(0)).alias("n"),
        text_digest(F.col(text)).alias("digest"), document_key(F.col(doc_id), F.col(text)).alias("key"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(PARTS)).alias("part")))
    first = F.min(F.struct((-F.col("n")).alias("n"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "original"))
    parts = saved(rows.groupBy("digest", "part").agg(first.alias("first"), F.count(F.lit(1)).alias("n")))
    texts = saved(parts.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("group_size")))
    index.append_new(texts.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.original").alias("keep_text")))
    stays = texts.select("digest", "group_size").join(index.rows().hint("merge"), "digest")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("original") == F.col("keep_text"))
    return (rows.join(parts.select("digest", "part").join(stays, "digest"), ["digest", "part"])
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest", "key"))


def drop_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay by ``find_copies``, one for each new text, with all their columns."""
    kept = find_copies(docs, index, doc_id, text).where("kept").select("key").distinct()
    held = docs.select(F.struct("*").alias("row"), document_key(F.col(doc_id), F.col(text)).alias("key"))
    return held.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one of its exact copies that stays, judged against an index begun for this run."""
    docs = read_table(spark, tables_dir, "documents")
    index = DigestIndex.open(spark, f"{shared_folder(spark)}/digest-index-{uuid.uuid4().hex}", docs.schema["doc_id"].dataType.simpleString())
    return find_copies(docs, index).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: What ``copies_report`` returns, for texts without characters outside the pattern's reach of either engine.
EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS n, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER same AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER same AS kept, text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
