"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os

import pytest

from statcanon.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, driver_memory="4g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(records, columns):
    """Order-insensitive, float-tolerant form of a list of row mappings."""
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_rows, columns):
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    want = rows_of(duck_rows, columns)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
