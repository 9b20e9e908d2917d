"""What the text operators share: keys of documents, folds of labelled rows, and results put beside all columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart even where identifiers are null or repeated: the identifier with a hash of the text.

    As a struct it can be joined and grouped on when the identifier is null. Rows equal in both have equal results.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))


def with_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``results``, whose ``key`` is unique; rows without a result get nulls.

    The documents' own columns travel in one struct, so none of their names can clash with the working columns; a
    result replaces a document column of its name.
    """
    names = [c for c in results.columns if c != "key"]
    own = [c for c in docs.columns if c not in names]
    held = docs.select(F.struct(*own).alias("row"), key.alias("key"))
    return held.join(results, "key", "left").select("row.*", *names)


def sent_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, a saved table of narrow rows, marked for sending to all executors if it has at most ``rows`` rows.

    Joining it then leaves the other side where it is; a larger table is joined by shuffling both.
    """
    return F.broadcast(df) if df.count() <= rows else df


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """While this lasts, jobs hand Python workers so many rows at a time: for rows that hold whole texts or their shingles."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents that no model may learn from: one fold by the identifier's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
