"""Small made-up documents with the odd rows that every text operator has to handle."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

COLUMNS = "doc_id bigint, text string, key string, hash string, spans string, row string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented words in lines; copies, near copies, a shared line and passage, and empty, null and repeated rows."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abdeilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(900)]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."
    shared, passage = line(6), line(60)
    rows = [(i, "\n".join([line(12), shared if i % 4 == 0 else line(3), line(40), passage if i % 5 == 0 else line(9)])) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(4)] + [(110 + i, rows[i + 8][1].rstrip(".") + " " + line(2)) for i in range(4)]
    rows += [(120, None), (121, ""), (122, " \n\t "), (123, "Ünï  ÇØDÉ 日本 ²½ 'll\r\n\n  x"), (124, "word " * 3000), (3, rows[3][1]), (None, rows[5][1])]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "k", "h", "s", "r") for i, t in texts], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def sql_rows(small_tables):
    """Runs SQL over the named small tables and returns column names and sorted rows."""
    def run(sql: str, *tables: str) -> tuple[list[str], list[tuple]]:
        con = duckdb.connect()
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(small_tables, name)}.parquet')")
        found = con.execute(sql)
        return [c[0] for c in found.description], sorted(found.fetchall())

    return run
