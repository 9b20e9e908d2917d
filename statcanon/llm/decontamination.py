"""Benchmark decontamination: passages of test items found in training documents and cut out.

A window is ten consecutive words of an item (or all its words, if fewer). Any window contains a whole block of
about half its length that starts at a multiple of that length in the document, so only those blocks are looked up
in the hash set of the benchmark's word sequences. Around a block that is found, the words themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcanon.functions.text import let
from statcanon.llm.documents import ascii_lower, document_key, with_results
from statcanon.session import saved
from statcanon.sources.tables import read_table

#: Runs of other characters than letters, digits and non-ASCII ones; and the words between them.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Hashes that fit in the set sent with the scan; a larger benchmark is joined by shuffling instead.
SET_LIMIT = 500_000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS, -1), "")


def gram(words: Column, start: Column, length: int) -> Column:
    """``length`` words from ``start`` (from 0) as one text; reading them singly never copies a long document."""
    return F.concat_ws(" ", *[F.get(words, start + i) for i in range(length)])


def gram_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, start + i) for i in range(length)])


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Each distinct window of the test items with its length and the identifiers of its items."""
    words = items.select(F.col(item_id).alias("item"), words_of(ascii_lower(F.col(text))).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(0), F.size("words") - length)
    return (words.where(F.size("words") > 0)
            .select("item", length.alias("length"), F.explode(F.transform(starts, lambda s: gram(F.col("words"), s, window))).alias("gram"))
            .groupBy("gram", "length").agg(F.collect_set("item").alias("items")))


def windows_around(words: Column, blocks: Column, block: int, length: int) -> Column:
    """All windows of a length that hold one of the blocks, which are numbered in the document's order."""
    def around(i: Column) -> Column:
        starts = F.sequence(i * block - (length - block), i * block)
        inside = F.filter(starts, lambda s: (s >= 0) & (s + length <= F.size(words)))
        return F.transform(inside, lambda s: F.struct(s.alias("start"), F.lit(length).alias("length"), gram(words, s, length).alias("gram")))

    return F.flatten(F.transform(blocks, around))


def passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
             item_text: str = "text", window: int = 10) -> DataFrame:
    """Where test items occur: one row for each document that has any, with ``key`` (see ``document_key``).

    ``spans`` holds the maximal runs of words covered by windows as (first, last), counted from 0; ``items`` the
    distinct items whose windows occur.
    """
    windows = saved(item_windows(items, item_id, item_text, window))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    document = docs.select(document_key(F.col(doc_id), F.col(text)).alias("key"), ascii_lower(F.col(text)).alias("text"))
    if not lengths:
        return document.where("false").select("key", F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("last"))).alias("spans"), F.array().alias("items"))
    block = (lengths[0] + 1) // 2
    hashes = (windows.select(F.split("gram", " ").alias("words"), "length")
              .select(F.explode(F.transform(F.sequence(F.lit(0), F.col("length") - block),
                                            lambda s: gram_hash(F.col("words"), s, block))).alias("hash")).distinct())
    known = [r[0] for r in hashes.limit(SET_LIMIT + 1).collect()]

    def candidates(words: Column) -> Column:
        """The windows to compare, as an array for each document."""
        blocks = F.sequence(F.lit(0), F.greatest(F.floor(F.size(words) / block).cast("int"), F.lit(1)) - 1)
        if len(known) <= SET_LIMIT:
            blocks = F.filter(blocks, lambda i: gram_hash(words, i * block, block).isin(known))
        return F.concat(*[windows_around(words, blocks, block, length) for length in lengths])

    # The outer form keeps Spark from evaluating the array again in a filter of its own.
    found = (document.select("key", F.explode_outer(let(candidates, words_of(F.col("text")))).alias("at"))
             .where(F.col("at").isNotNull()).select("key", "at.start", "at.length", "at.gram").join(windows, ["gram", "length"]))
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))))
    return (found.groupBy("key").agg(covered.alias("words"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("key", let(runs, F.col("words")).alias("spans"), "items"))


def runs(words: Column) -> Column:
    """The maximal runs of consecutive numbers in a sorted array."""
    firsts = F.filter(words, lambda x, i: (i == 0) | (x - F.get(words, i - 1) > 1))
    lasts = F.filter(words, lambda x, i: (i == F.size(words) - 1) | (F.get(words, i + 1) - x > 1))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def without(text: Column, spans: Column) -> Column:
    """The text without the words in ``spans`` and the gap after each of them."""
    def cut(words: Column, gaps: Column) -> Column:
        left = F.transform(words, lambda w, i: F.when(F.exists(spans, lambda s: i.between(s["first"], s["last"])), "")
                           .otherwise(F.concat(w, F.get(gaps, i + 1))))
        return F.concat(F.get(gaps, F.lit(0)), F.array_join(left, ""))

    return let(cut, words_of(text), F.split(text, WORDS, -1))


def remove_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """The documents without the words that any window of the test items covers.

    All rows and columns are kept; ``spans`` (runs of removed words) and ``items`` (the items found) are added, null
    for clean documents, whose text is unchanged. Null and empty texts have no words and match nothing; empty items
    have no windows; an empty benchmark leaves everything as it is. Repeated rows have equal results.
    """
    found = passages(docs, items, doc_id, text, item_id, item_text, window)
    out = with_results(docs, document_key(F.col(doc_id), F.col(text)), found)
    return out.withColumn(text, F.when(F.col("spans").isNull(), F.col(text)).otherwise(without(F.col(text), F.col("spans"))))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its words, those that benchmark windows cover, and the items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = passages(docs, read_table(spark, tables_dir, "benchmark"))
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
                          document_key(F.col("doc_id"), F.col("text")).alias("key"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    items = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<bigint>")), lambda x: x.cast("string")))
    return (counted.join(found, "key", "left")
            .select("doc_id", "n_words", F.coalesce(hit, F.lit(0)).alias("n_hit"), items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
