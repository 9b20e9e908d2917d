"""Cleaning of a text corpus for training: each stage works on the documents that the one before has kept.

``run`` applies the stages to the ``documents`` table of a folder and returns the tokenised corpus. Between stages
the documents are written to the session's shared folder.

Documents need ``doc_id`` and ``text``; both may be null or repeated. All their other columns come out as they went in,
whatever their names, but for ``n_chars``, which follows the text. The last stage adds ``ids``, the packed token ids,
which replaces a column of that name. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcanon.llm import byte_pairs, decontamination, line_dedup, near_duplicates, toxicity
from statcanon.session import saved
from statcanon.sources.tables import read_table


def bare(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, out of reach of the names that operators use for results."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("carried"))


def as_documents(changed: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs``, and ``added`` ones, from a changed form of ``bare(docs)``, with the length that the text has now."""
    def column(name: str) -> Column:
        if name in ("doc_id", "text"):
            return F.col(name)
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col("carried")[name].alias(name)

    return changed.select(*[column(c) for c in docs.columns if c not in added], *added)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones finds toxic go."""
    scored = toxicity.learn(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels")).score(bare(docs))
    return as_documents(scored.where("toxicity < 0.5"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that at least ten documents share go."""
    return as_documents(line_dedup.drop_shared_lines(bare(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out."""
    return as_documents(decontamination.remove_passages(bare(docs), read_table(spark, sf_dir, "benchmark")), docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids are added, and each text is what its ids decode to."""
    ranks = byte_pairs.vocabulary()
    both = byte_pairs.encode_and_decode(bare(docs), ranks)
    return as_documents(both.withColumn("text", F.col("decoded").cast("string")), docs, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
