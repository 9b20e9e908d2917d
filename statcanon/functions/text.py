"""String predicates and cleaners shared by every operator.

Summary-statistics files spell "missing" in many ways, and which spellings
count depends on the context (reading a cell, judging an identifier, judging a
chromosome).  Each context gets one named predicate here so the rules live in
one place and stay JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that read as null when a delimited table is scanned.  A lone "."
# is deliberately absent: it survives the scan and is judged later.
READ_NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan",
    "NULL", "null", "None", "<NA>", "#N/A", "#NA",
]

# Lower-cased, trimmed texts that mean "no value" for identifiers and for
# deciding whether a column holds any values.
EMPTY_ID_TOKENS = ["", "nan", "none", "na", "."]

# Lower-cased, trimmed texts that mean "no chromosome".
EMPTY_CHROM_TOKENS = ["", "nan", "none", "na", "null", "."]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(fn, *values: Column) -> Column:
    """``fn`` applied to ``values`` computed once.

    A Column expression that uses a computed value several times would copy
    that computation into every branch of the generated code; binding it as a
    lambda variable evaluates it once and keeps the generated code small.
    """
    packed = F.array(F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)]))
    return F.get(F.transform(packed, lambda s: fn(*[s[f"v{i}"] for i in range(len(values))])), 0)


def lookup(c: Column, table: dict[str, str]) -> Column:
    """The value ``table`` maps ``c`` to, or null; one literal-map lookup instead of a chain of comparisons."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of every kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def chomp(c: Column | str) -> Column:
    """Remove trailing carriage returns and newlines from a raw line."""
    return F.rtrim(col_of(c), F.lit("\r\n"))


def is_blank(c: Column | str) -> Column:
    """True for null or whitespace-only text."""
    c = col_of(c)
    return c.isNull() | c.rlike(r"^\s*$")


def read_na(c: Column | str) -> Column:
    """Null for the missing-value spellings a table reader recognises, else the text unchanged."""
    c = col_of(c)
    return F.when(c.isin(READ_NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_empty_id(c: Column | str) -> Column:
    """True when an identifier cell carries no value (null, empty, nan, none, na or '.')."""
    c = col_of(c)
    return c.isNull() | F.lower(strip(c)).isin(EMPTY_ID_TOKENS)


def has_value(c: Column | str) -> Column:
    return ~is_empty_id(c)


def basename(c: Column | str) -> Column:
    """Last path component of a slash-separated path."""
    return F.regexp_extract(col_of(c), r"([^/]*)$", 1)


def dirname(c: Column | str) -> Column:
    """Everything before the last slash, or the empty string for a bare name."""
    return F.regexp_extract(col_of(c), r"^(.*)/[^/]*$", 1)


def null_if_empty(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
