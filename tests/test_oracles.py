"""Jobs against DuckDB SQL that states their result, over the small table folder."""

from __future__ import annotations

import os

import duckdb
import pytest

from statcanon import jobs
from statcanon.operators import catalog, panel, reference
from statcanon.sources import manifest
from statcanon.streaming import ledger
from tests.conftest import assert_same_rows

TABLES = ["study_manifest", "pop_lookup", "run_ledger", "archive_files", "checksum_lines", "panel_samples",
          "panel_relatives", "panel_variants", "panel_genotypes"]

CASES = [
    ("build_labels", manifest.BUILD_LABELS_SQL),
    ("dataset_study_ids", manifest.STUDY_IDS_SQL),
    ("panel_select_samples", panel.PANEL_SELECT_SAMPLES_SQL),
    ("panel_filter_variants", panel.PANEL_FILTER_VARIANTS_SQL),
    ("panel_drop_duplicate_ids", panel.PANEL_DROP_DUPLICATE_IDS_SQL),
    ("panel_allele_frequency", panel.PANEL_ALLELE_FREQUENCY_SQL),
    ("build_reference_lookup", panel.BUILD_REFERENCE_LOOKUP_SQL),
    ("dedupe_lookup", reference.DEDUPE_LOOKUP_SQL),
    ("lookup_position_agreement", reference.LOOKUP_POSITION_AGREEMENT_SQL),
    ("upsert_ledger", ledger.UPSERT_LEDGER_SQL),
    ("verify_files", catalog.VERIFY_FILES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(tables_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.sql(sql)
    cols = res.columns
    want = [dict(zip(cols, row)) for row in res.fetchall()]
    got = getattr(jobs, name)(spark, folder)
    if "updated_at" in cols:
        for w in want:
            w["updated_at"] = w["updated_at"].replace(tzinfo=None)
    assert_same_rows(got.select(*cols), want, cols)
