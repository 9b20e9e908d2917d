"""From raw lines to bound table rows: layout, scan, column binding.

Used by every job that reads table-format files, so the same plan (and, within
one query, the same shuffles) is shared by all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcanon.operators.columns import ROLE_ALIASES, alias_matches, binding_wide, bound_cells, carried, column_values, resolve_columns
from statcanon.operators.study_settings import SettledTables, StudySettings, settle
from statcanon.session import saved
from statcanon.sources.raw_files import detect_layout, scan_delimited, table_headers


@dataclass
class BoundTables:
    headers: DataFrame    # per table file: names
    rows: DataFrame       # per data line: cells
    bound: DataFrame      # per file and role: source column
    cells: DataFrame      # per data line: <ROLE>_raw and col_<ROLE>


def bind_tables(lines: DataFrame, delimiters: DataFrame | None = None, roles: dict[str, list[str]] | None = None,
                by_header_only: bool = False) -> BoundTables:
    """Scan every table-format file in ``lines`` and bind its columns to canonical roles."""
    roles = roles or ROLE_ALIASES
    headers = saved(table_headers(detect_layout(lines), delimiters))
    rows = scan_delimited(lines, headers)
    matches = alias_matches(headers, roles)
    values = None if by_header_only else column_values(rows, matches)
    bound = saved(resolve_columns(headers, matches, values, roles=roles))
    return BoundTables(headers, rows, bound, bound_cells(rows, saved(binding_wide(bound, list(roles))), list(roles)))


@dataclass
class BoundStudies:
    """Tables of datasets, with their studies' settings applied; ``path`` is the dataset's identifier."""

    headers: DataFrame       # per dataset: names in the file
    settled: SettledTables   # rows, names, extras and log after the settings
    bound: DataFrame         # per dataset and role: source column
    values: DataFrame        # per dataset and column that matters: has_values, n_numbers, n_whole


def bind_studies(lines: DataFrame, datasets: DataFrame, given: StudySettings | None = None, facts: tuple[str, ...] = ()) -> BoundStudies:
    """Scan the table files of ``datasets`` (path, dataset_id, study_id, declared_delimiter), apply settings and bind columns.

    A file that several datasets name is read for each, as their settings may differ. Columns are bound on the rows
    that the settings leave.
    """
    given = given or StudySettings.none(lines.sparkSession)
    named = datasets.select("path", F.col("dataset_id").alias("_dataset"))
    own_lines = lines.join(named, "path").withColumn("path", F.col("_dataset")).drop("_dataset")
    keyed = datasets.select(F.col("dataset_id").alias("path"), "study_id", F.col("declared_delimiter").alias("delimiter"))
    headers = saved(table_headers(detect_layout(own_lines), keyed))
    settled = settle(scan_delimited(own_lines, headers), headers, keyed, given)
    matches = saved(alias_matches(settled.headers, configured=settled.columns))
    values = saved(column_values(settled.rows.filter("removed_by is null"), matches, facts))
    return BoundStudies(headers, settled, saved(resolve_columns(settled.headers, matches, values)), values)


def cells_by_role(studies: BoundStudies) -> DataFrame:
    """``path, line_no, cells, extras`` of the lines that the settings leave: cells by bound role, and extras by column."""
    roles = studies.bound.filter("pos is not null").groupBy("path").agg(F.collect_list(F.struct("role", "pos")).alias("roles"))
    rows = studies.settled.rows.filter("removed_by is null").withColumnRenamed("cells", "fields")
    rows = rows.join(saved(roles.join(studies.settled.extras.withColumnRenamed("extras", "carried"), "path", "full")), "path", "left")
    return rows.select("path", "line_no", carried("roles", "role", "fields").alias("cells"), carried("carried", "name", "fields").alias("extras"))
