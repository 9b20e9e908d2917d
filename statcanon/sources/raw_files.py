"""Scans over raw summary-statistics files held as one row per physical line.

The raw corpus is a table ``(path, line_no, line)``: every file of every study
in one long table.  Everything a file-at-a-time reader decides from the top of
a file (format, delimiter, header) is decided here with one grouped aggregate
per file, which Spark computes with map-side partial aggregation, so a file
holding a third of all lines never lands in one task.  The per-file result is
tiny and is joined back (AQE broadcasts it when its measured size allows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statcanon.functions.text import chomp, col_of, is_blank, let, lookup, read_na

TAB, COMMA, WHITESPACE = "tab", "comma", "whitespace"

# Declared delimiter names and the delimiter they stand for; anything else is kept as written.
DELIMITER_NAMES = {
    "tab": TAB, "t": TAB, "\\t": TAB, "\t": TAB,
    "space": WHITESPACE, "spaces": WHITESPACE, "whitespace": WHITESPACE, "white_space": WHITESPACE,
    "s+": WHITESPACE, "\\s+": WHITESPACE,
    "comma": COMMA, "csv": COMMA, ",": COMMA,
}


def raw_text(lines: DataFrame) -> DataFrame:
    """``(path, line_no, text)`` with line endings removed."""
    return lines.select("path", "line_no", chomp("line").alias("text"))


def declared_delimiter(c: Column | str) -> Column:
    """Canonical delimiter name for a declared one (a literal tab is honoured); null when none is declared."""
    def rule(raw: Column, t: Column) -> Column:
        return F.when(raw.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(
            F.coalesce(lookup(t, DELIMITER_NAMES), raw)
        )

    raw = col_of(c)
    return let(rule, raw, F.lower(F.regexp_replace(raw, r"^ +| +$", "")))


def split_fields(text: Column | str, delimiter: Column | str) -> Column:
    """Split a line by a delimiter name; whitespace splits on runs and ignores leading and trailing ones."""
    text, delimiter = col_of(text), col_of(delimiter)
    ws = F.split(F.regexp_replace(text, r"^[ \t]+|[ \t]+$", ""), r"[ \t]+", -1)
    return (
        F.when(delimiter == TAB, F.split(text, "\t", -1))
        .when(delimiter == COMMA, F.split(text, ",", -1))
        .when(delimiter == WHITESPACE, ws)
        # Any other declared delimiter is a literal string.
        .otherwise(F.split(text, F.concat(F.lit(r"\Q"), delimiter, F.lit(r"\E")), -1))
    )


def detect_layout(lines: DataFrame) -> DataFrame:
    """One row per file: ``path, format, delimiter, header_line_no, header_text, first_text``.

    A file is ``vcf`` when its path ends in ``.vcf`` or ``.vcf.gz`` or its first
    line starts ``##fileformat=VCF``; otherwise ``table``.  A table's delimiter
    is whichever is most frequent in its first non-blank line: tab characters,
    commas, or runs of spaces and tabs, ties going in that order; a file with no
    non-blank line gets tab.  ``header_*`` describe that first non-blank line.
    """
    t = raw_text(lines)
    per_file = t.groupBy("path").agg(
        F.min(F.struct("line_no", "text")).alias("first"),
        F.min(F.when(~is_blank("text"), F.struct("line_no", "text"))).alias("head"),
    )
    head = F.col("head.text")
    tabs = F.length(head) - F.length(F.regexp_replace(head, "\t", ""))
    commas = F.length(head) - F.length(F.regexp_replace(head, ",", ""))
    runs = F.regexp_count(head, F.lit(r"[ \t]+"))
    is_vcf = (
        F.col("path").endswith(".vcf")
        | F.col("path").endswith(".vcf.gz")
        | F.col("first.text").startswith("##fileformat=VCF")
    )
    delimiter = (
        F.when(head.isNull(), F.lit(TAB))
        .when((tabs >= commas) & (tabs >= runs), F.lit(TAB))
        .when(commas >= runs, F.lit(COMMA))
        .otherwise(F.lit(WHITESPACE))
    )
    return per_file.select(
        "path",
        F.when(is_vcf, F.lit("vcf")).otherwise(F.lit("table")).alias("format"),
        F.when(is_vcf, F.lit(TAB)).otherwise(delimiter).alias("delimiter"),
        F.col("head.line_no").alias("header_line_no"),
        head.alias("header_text"),
        F.col("first.text").alias("first_text"),
    )


def table_headers(layout: DataFrame, delimiters: DataFrame | None = None) -> DataFrame:
    """One row per table file: ``path, delimiter, header_line_no, names`` (header names without leading '#').

    ``delimiters`` may give ``(path, delimiter)`` overrides, which win over the detected delimiter even if they
    don't split the header.
    """
    tables = layout.filter(F.col("format") == "table").select("path", "delimiter", "header_line_no", "header_text")
    if delimiters is not None:
        overrides = delimiters.select("path", declared_delimiter("delimiter").alias("declared")).filter(
            F.col("declared").isNotNull()
        ).groupBy("path").agg(F.first("declared").alias("declared"))
        tables = tables.join(overrides, "path", "left")
        tables = tables.withColumn("delimiter", F.coalesce("declared", "delimiter")).drop("declared")
    names = F.transform(split_fields("header_text", "delimiter"), lambda c: F.regexp_replace(c, r"^#+", ""))
    return tables.select("path", "delimiter", "header_line_no", F.when(F.col("header_text").isNotNull(), names).alias("names"))


def scan_delimited(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows of table files: ``path, line_no, cells, n_names``.

    Blank lines are skipped, the first non-blank line is the header, the first
    cell loses leading '#', and missing-value spellings read as null ('.' stays).
    ``n_names`` is the header's field count, kept for ragged-line checks.
    """
    t = raw_text(lines)
    h = headers.select("path", "delimiter", "header_line_no", F.size("names").alias("n_names"))
    rows = t.join(h, "path").filter((F.col("line_no") > F.col("header_line_no")) & ~is_blank("text"))
    # One pass over the fields: the first loses leading '#', every missing spelling reads as null.
    cells = F.transform(
        split_fields("text", "delimiter"),
        lambda c, i: read_na(F.when(i == 0, F.regexp_replace(c, r"^#+", "")).otherwise(c)),
    )
    return rows.select("path", "line_no", cells.alias("cells"), "n_names")


def ragged_counts(rows: DataFrame) -> DataFrame:
    """Per table file, data lines whose field count differs from the header's."""
    return rows.groupBy("path").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.size("cells") != F.col("n_names")).alias("ragged_lines"),
    )


def _dedupe_last(entries: Column) -> Column:
    """Keep the last entry of each key in an array of (key, value) structs, as a map."""
    rev = F.reverse(entries)
    keys = F.transform(rev, lambda e: e["key"])
    kept = F.filter(rev, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.map_from_entries(F.reverse(kept))


def format_field(fields: Column | str, key: str) -> Column:
    """The first sample's text for FORMAT ``key`` of a split record, as ``values[key]`` of :func:`scan_gwas_vcf`.

    The last repeat of the key wins and a short sample pads with ''; null when
    the key is absent or the record has no sample.  Plain array functions, so
    reading one key never builds the whole map and stays in generated code.
    """
    f = col_of(fields)
    keys = F.split(F.get(f, 8), ":", -1)
    from_end = F.array_position(F.reverse(keys), F.lit(key))
    index = (F.size(keys) - from_end).cast("int")
    sample = F.split(F.get(f, 9), ":", -1)
    return F.when((F.size(f) >= 10) & (from_end > 0), F.coalesce(F.get(sample, index), F.lit("")))


def info_field(fields: Column | str, key: str) -> Column:
    """The value of INFO ``key`` of a split record, as ``info[key]`` of :func:`scan_gwas_vcf` (last repeat wins,
    flags without '=' ignored); null when absent.  The greedy prefix makes the pattern match the last repeat."""
    info = F.get(col_of(fields), 7)
    pattern = r"^(?:.*;)?\Q" + key + r"\E=([^;]*)"
    return F.when(info.rlike(pattern), F.regexp_extract(info, pattern, 1))


def scan_gwas_vcf(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Records of GWAS-VCF files: ``path, line_no, CHROM, POS, ID, OA, EA, info, values, n_fields, fields``.

    Header ('#') and blank lines and lines with fewer than 8 tab fields are
    skipped.  REF is the other allele and ALT the effect allele.  ``info`` maps
    INFO keys to values (flags dropped, last repeat wins); ``values`` maps FORMAT
    keys to the first sample's values, padded with empty strings, and is empty
    when there is no sample.
    """
    t = raw_text(lines)
    vcf_paths = layout.filter(F.col("format") == "vcf").select("path")
    recs = t.join(vcf_paths, "path", "left_semi").filter(~F.col("text").startswith("#") & ~is_blank("text"))
    recs = recs.withColumn("fields", F.split("text", "\t", -1)).filter(F.size("fields") >= 8)
    f = F.col("fields")
    items = F.filter(F.split(F.get(f, 7), ";", -1), lambda x: F.instr(x, "=") > 0)
    info_entries = F.transform(
        items,
        lambda x: F.struct(F.substring_index(x, "=", 1).alias("key"), F.regexp_extract(x, r"^[^=]*=(.*)$", 1).alias("value")),
    )
    fmt_keys = F.split(F.get(f, 8), ":", -1)
    sample = F.split(F.get(f, 9), ":", -1)
    fmt_entries = F.transform(
        fmt_keys, lambda k, i: F.struct(k.alias("key"), F.coalesce(F.get(sample, i), F.lit("")).alias("value"))
    )
    empty = F.create_map().cast("map<string,string>")
    return recs.select(
        "path",
        "line_no",
        F.get(f, 0).alias("CHROM"),
        F.get(f, 1).alias("POS"),
        F.get(f, 2).alias("ID"),
        F.get(f, 3).alias("OA"),
        F.get(f, 4).alias("EA"),
        _dedupe_last(info_entries).alias("info"),
        F.when(F.size(f) >= 10, _dedupe_last(fmt_entries)).otherwise(empty).alias("values"),
        F.size(f).alias("n_fields"),
        f.alias("fields"),
    )


def file_line_profile(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Per file: ``lines, blank, data, ragged, repeated, header_only``.

    Tables count data as non-blank lines after the header and ragged as those
    whose field count under the detected delimiter differs from the header's;
    GWAS-VCF files count data as non-blank lines not starting '#' and ragged as
    those with under 8 tab fields.  ``repeated`` is data lines minus distinct
    data texts.
    """
    t = raw_text(lines)
    lay = layout.select(
        "path", "format", "delimiter", "header_line_no",
        F.size(split_fields("header_text", "delimiter")).alias("n_header"),
    )
    x = t.join(lay, "path")
    blank = is_blank("text")
    is_table = F.col("format") == "table"
    data = F.when(is_table, ~blank & (F.col("line_no") > F.col("header_line_no"))).otherwise(
        ~blank & ~F.col("text").startswith("#")
    )
    ragged = F.when(
        is_table, F.size(split_fields("text", "delimiter")) != F.col("n_header")
    ).otherwise(F.size(F.split("text", "\t", -1)) < 8)
    x = x.select("path", "text", blank.alias("blank"), F.coalesce(data, F.lit(False)).alias("data"),
                 (F.coalesce(data, F.lit(False)) & ragged).alias("ragged"))
    per_text = x.groupBy("path", "text").agg(
        F.count("*").alias("n"),
        F.count_if("blank").alias("blank"),
        F.count_if("data").alias("data"),
        F.count_if("ragged").alias("ragged"),
    )
    out = per_text.groupBy("path").agg(
        F.sum("n").alias("lines"),
        F.sum("blank").alias("blank"),
        F.sum("data").alias("data"),
        F.sum("ragged").alias("ragged"),
        F.sum(F.when(F.col("data") > 0, F.col("data") - 1).otherwise(0)).alias("repeated"),
    )
    return out.select(
        "path",
        F.col("lines").cast("long"),
        F.col("blank").cast("long"),
        F.col("data").cast("long"),
        F.col("ragged").cast("long"),
        F.col("repeated").cast("long"),
        (F.col("data") == 0).alias("header_only"),
    )
