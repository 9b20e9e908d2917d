"""The settings of each study, applied to its split lines before columns are bound.

A setting is a row: ``exclude`` drops the lines whose key is on a list, ``join`` adds the columns of an annotation set,
``columns`` names the source column of a role, and ``extra`` carries a column along. Thousands of studies have settings
of their own, so settings are data, never steps of the plan: every study's first key column is looked up in one join
with all lists, its first annotation set in one join with all sets, and so on. The plan has as many joins as the study
with the most of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcanon.operators.reference import dealt_copies, dealt_key
from statcanon.session import saved

#: Raw column in which an exclusion looks for its keys if it names none.
DEFAULT_KEY = "SNP"


@dataclass
class StudySettings:
    """``settings`` (study_id, ord, section, name, value, how), and the lists and sets that they name."""

    settings: DataFrame
    exclusion_keys: DataFrame
    annotations: DataFrame

    @classmethod
    def none(cls, spark: SparkSession) -> StudySettings:
        """No study has any settings."""
        return cls(*[spark.createDataFrame([], columns) for columns in (
            "study_id string, ord bigint, section string, name string, value string, how string", "list_name string, key_value string",
            "set_name string, key_value string, note string")])


@dataclass
class SettledTables:
    """Tables with their studies' settings applied. Removed lines stay in ``rows``, with ``removed_by`` telling the setting's ``ord``."""

    rows: DataFrame       # path, line_no, cells, removed_by
    headers: DataFrame    # path, names: with those of joined columns
    columns: DataFrame    # path, role, column
    extras: DataFrame     # path, extras: array of (name, pos)
    log: DataFrame        # per file and setting: applied, removed, added_columns, warning


def most_in_a_file(rules: DataFrame, column: str) -> int:
    """The most different values of a column that the rules of one file have."""
    return rules.groupBy("path").agg(F.countDistinct(column).alias("n")).agg(F.max("n")).first()[0] or 0


def mark_excluded(rows: DataFrame, headers: DataFrame, rules: DataFrame, exclusion_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``removed_by``: the first of the ``rules`` (path, ord, name, value) whose list ``value`` has the key in column ``name``.

    Keys compare exactly and null never matches. Rules that name an absent column or list do nothing. Also returns
    ``path, ord, applied``.
    """
    lists = exclusion_keys.select(F.col("list_name").alias("value")).distinct().withColumn("listed", F.lit(True))
    placed = rules.join(headers.select("path", "names"), "path").join(lists, "value", "left").select(
        "path", "ord", "value", "listed", (F.array_position("names", F.col("name")) - 1).cast("int").alias("at"))
    applied = (F.col("at") >= 0) & F.col("listed").isNotNull()
    slot = F.row_number().over(Window.partitionBy("path").orderBy("at"))
    by_column = placed.filter(applied).groupBy("path", "at").agg(F.collect_list(F.struct("ord", "value")).alias("rules")).withColumn("slot", slot)
    by_column = saved(by_column)
    holders = exclusion_keys.filter(F.col("key_value").isNotNull()).groupBy(F.col("key_value").alias("_key")).agg(F.collect_set("list_name").alias("_lists"))
    holders = dealt_copies(holders, "_key")
    out = rows.withColumn("removed_by", F.lit(None).cast("bigint"))
    for k in range(1, most_in_a_file(rules, "name") + 1):
        x = out.join(by_column.filter(F.col("slot") == k).select("path", "at", "rules"), "path", "left")
        x = x.withColumn("_key", dealt_key(F.get("cells", "at"), ["path", "line_no"])).join(holders, "_key", "left")
        hits = F.filter("rules", lambda r: F.array_contains("_lists", r["value"]))
        first = F.array_min(F.transform(hits, lambda r: r["ord"]))
        out = x.withColumn("removed_by", F.least("removed_by", first)).select(*out.columns)
    return out, placed.select("path", "ord", F.coalesce(applied, F.lit(False)).alias("applied"))


def join_annotations(rows: DataFrame, headers: DataFrame, rules: DataFrame, annotations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``rows`` and ``headers`` with the columns of the annotation sets that the ``rules`` (path, ord, name, value, how) name.

    A file's joins are applied in order, so a later one may use columns that an earlier one added. An added column
    whose name the file has already gets the suffix ``_join``. ``how`` inner removes lines without a match. Of rows
    that repeat a set's key, the first in order counts. Also returns ``path, ord, applied, added_columns``.
    """
    added = [c for c in annotations.columns if c not in ("set_name", "key_value")]
    side = annotations.filter(F.col("key_value").isNotNull()).groupBy("set_name", F.col("key_value").alias("_key")).agg(
        F.min(F.struct(*[F.col(c).cast("string").alias(c) for c in added])).alias("_side"))
    side = dealt_copies(side, "_key")
    sets = annotations.select("set_name").distinct()
    turns = rules.withColumn("turn", F.row_number().over(Window.partitionBy("path").orderBy("ord")))
    log = turns.select("path", "ord", F.lit(False).alias("applied"), F.array().cast("array<string>").alias("added_columns")).limit(0)
    for k in range(1, most_in_a_file(rules, "ord") + 1):
        now = turns.filter(F.col("turn") == k).join(headers.select("path", "names"), "path").join(
            sets, F.col("value") == F.col("set_name"), "left")
        names = F.transform(F.array(*[F.lit(c) for c in added]), lambda c: F.when(F.array_contains("names", c), F.concat(c, F.lit("_join"))).otherwise(c))
        applied = F.coalesce((F.array_position("names", F.col("name")) > 0) & F.col("set_name").isNotNull(), F.lit(False))
        now = now.select("path", "ord", "how", "set_name", applied.alias("applied"), F.when(applied, names).otherwise(F.array()).alias("added_columns"),
                               (F.array_position("names", F.col("name")) - 1).cast("int").alias("at"), F.size("names").alias("width"))
        log = log.union(now.select(*log.columns))
        own = saved(now.filter("applied").select("path", "ord", "how", "set_name", "at", "width"))
        x = rows.join(own, "path", "left").withColumn("_key", dealt_key(
            F.when(F.col("removed_by").isNull(), F.get("cells", "at")), ["path", "line_no"])).join(side, ["set_name", "_key"], "left")
        # Lines may be shorter or longer than their header; what is added starts where the header ends.
        whole = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get("cells", i))
        wider = F.concat(whole, F.array(*[F.col("_side")[c] for c in added]))
        lost = (F.col("how") == "inner") & F.col("_side").isNull() & F.col("removed_by").isNull()
        rows = x.withColumn("cells", F.when(F.col("at").isNull(), F.col("cells")).otherwise(wider)).withColumn(
            "removed_by", F.when(lost, F.col("ord")).otherwise(F.col("removed_by"))).select(*rows.columns)
        headers = saved(headers.join(now.select("path", "added_columns"), "path", "left").withColumn(
            "names", F.concat("names", F.coalesce("added_columns", F.array()))).drop("added_columns"))
    return rows, headers, log


def settle(rows: DataFrame, headers: DataFrame, studies: DataFrame, given: StudySettings) -> SettledTables:
    """The ``rows`` (path, line_no, cells) after the settings of their studies: exclusions, then joins, then columns and extras.

    ``studies`` (path, study_id) tells whose settings apply. Settings apply by ``ord``; those that name absent
    columns, lists or sets are skipped with a warning. Of several columns for a role the last one counts. The rows are
    written once, as binding their columns reads them twice.
    """
    rules = saved(given.settings.distinct().join(studies.select("path", "study_id"), "study_id").select(
        "path", "ord", "section", "name", "value", F.lower("how").alias("how")))
    of = lambda section: rules.filter(F.col("section") == section).drop("section")
    excludes = of("exclude").withColumn("name", F.coalesce("name", F.lit(DEFAULT_KEY)))
    # The lists and sets are large. Only lines whose file has such a setting are sent to meet them.
    concerned = saved(rules.filter(F.col("section").isin("exclude", "join")).select("path").distinct())
    rows = rows.select("path", "line_no", "cells")
    marked, excluded = mark_excluded(rows.join(concerned, "path", "left_semi"), headers, excludes, given.exclusion_keys)
    joined, wide, joins = join_annotations(marked, headers, of("join"), given.annotations)
    others = rows.join(concerned, "path", "left_anti").withColumn("removed_by", F.lit(None).cast("bigint"))
    joined = saved(joined.unionByName(others))

    names = wide.select("path", "names")
    columns = of("columns").join(names, "path").withColumn("applied", F.coalesce(F.array_contains("names", F.col("value")), F.lit(False)))
    last = columns.filter("applied").groupBy("path", F.col("name").alias("role")).agg(F.max(F.struct("ord", "value")).alias("last"))
    extras = of("extra").join(names, "path").withColumn("at", F.coalesce(F.array_position("names", F.col("value")) - 1, F.lit(-1)).cast("int"))
    carried = extras.filter("at >= 0").groupBy("path").agg(F.collect_set(F.struct(F.col("value").alias("name"), F.col("at").alias("pos"))).alias("extras"))

    nothing = F.array().cast("array<string>").alias("added_columns")
    outcomes = excluded.select("path", "ord", "applied", nothing).union(joins).union(columns.select("path", "ord", "applied", nothing)).union(
        extras.select("path", "ord", (F.col("at") >= 0).alias("applied"), nothing))
    removed = joined.filter("removed_by is not null").groupBy("path", F.col("removed_by").alias("ord")).agg(F.count(F.lit(1)).alias("removed"))
    warning = F.when(~F.col("applied"), F.concat_ws(" ", F.lit("setting skipped:"), "section", "name", "value"))
    log = rules.join(outcomes, ["path", "ord"], "left").join(removed, ["path", "ord"], "left").withColumn("applied", F.coalesce("applied", F.lit(False))).select(
        "path", "ord", "section", "name", "value", "applied", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"), "added_columns", warning.alias("warning"))
    return SettledTables(joined, wide, last.select("path", "role", F.col("last.value").alias("column")), carried, log)
