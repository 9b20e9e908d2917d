from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from statcanon.llm.exact_copies import EXACT_COPIES_SQL, DigestIndex, copies_report, drop_copies, find_copies


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def plain_keepers(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    return {text: (min(found)[2] if not min(found)[1] else None, len(found)) for text, found in groups.items()}


def test_copies_match_a_plain_version(spark, docs, texts, tmp_path):
    rows = texts + [(200, "a b"), (201, "a  b"), (202, "ab"), (203, "A b"), (204, "a b "), (205, " "), (None, "lone")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = find_copies(frame, DigestIndex.open(spark, str(tmp_path))).collect()
    want = plain_keepers(rows)
    by_digest = {hashlib.sha256(t.encode()).digest(): v for t, v in want.items()}
    assert len(found) == len(rows)
    for r in found:
        keep, size = by_digest[bytes(r.digest)]
        assert (r.keep_id, r.group_size) == (keep, size)
        assert r.kept == (r.doc_id == keep)
    assert {r.keep_id for r in found if r.doc_id in (200, 201, 202, 204)} == {201}


def test_later_batches_lose_to_the_index_and_repeats_change_nothing(spark, tmp_path):
    first = spark.createDataFrame([(5, "one text"), (6, "one  text"), (7, "other")], "doc_id bigint, text string")
    later = spark.createDataFrame([(1, "one   text"), (2, "new"), (3, "ne w")], "doc_id bigint, text string")
    keepers = lambda batch, index: {r.doc_id: (r.keep_id, r.kept) for r in find_copies(batch, index).collect()}
    index = DigestIndex.open(spark, str(tmp_path), buckets=3)
    want = {5: (6, False), 6: (6, True), 7: (7, True)}
    assert keepers(first, index) == want
    again = DigestIndex.open(spark, str(tmp_path), buckets=7)
    assert again.buckets == 3
    assert keepers(later, again) == {1: (6, False), 2: (3, False), 3: (3, True)}
    assert keepers(first, again) == want
    assert again.rows().count() == 3


def test_the_index_is_joined_without_shuffling_it(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), buckets=4)
    index.append_new(spark.createDataFrame([(bytes([i]), i, i) for i in range(50)], "digest binary, keep_id bigint, keep_text bigint"))
    new = spark.createDataFrame([(bytes([7]),), (bytes([99]),)], "digest binary")
    joined = new.join(index.rows().hint("merge"), "digest", "left_anti")
    assert [bytes(r.digest) for r in joined.collect()] == [bytes([99])]
    plan = joined._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan


def test_kept_rows_have_all_columns_and_one_row_for_each_text(spark, docs, texts, tmp_path):
    kept = drop_copies(docs, DigestIndex.open(spark, str(tmp_path)))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(bare(r.text) for r in rows) == sorted({bare(t) for _, t in texts})
    assert {(r.key, r.hash, r.spans, r.row) for r in rows} == {("k", "h", "s", "r")}
    assert drop_copies(docs.limit(0), DigestIndex.open(spark, str(tmp_path))).count() == 0


def test_report_equals_its_sql(spark, small_tables, sql_rows):
    names, rows = sql_rows(EXACT_COPIES_SQL, "documents")
    assert sorted(map(tuple, copies_report(spark, small_tables).select(*names).collect())) == rows
