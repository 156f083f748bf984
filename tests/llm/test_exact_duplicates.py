"""Documents with equal text, against brute force. All rows are made up here."""

from __future__ import annotations

import hashlib
import re

import pytest

from staylens.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, digest string, part int"  # clashing names beside the needed ones


def expected(rows):
    texts = [(k, re.sub("[\x20\x09-\x0d]+", " ", text or "")) for k, text in rows]
    result = set()
    for k, text in texts:
        same = [other for other, its in texts if its == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        result.add((k, min(same), len(same), k == min(same), digest))
    return result


def found(spark, table, state, **options):
    return {tuple(r) for r in exact_duplicates(spark, table, state, **options).collect()}


@pytest.mark.parametrize("digest_bytes", [32, 1])  # with one byte, different texts share digests
def test_equal_texts_are_grouped_and_later_files_join_them(spark, scratch_dir, digest_bytes):
    table, state = f"{scratch_dir}/documents", f"{scratch_dir}/state"
    texts = [None, "", " ", "a b", "a \n b", "a b", "a b ", "long " * 20_000, *(f"text {k % 150}" for k in range(400))]
    rows = [(k + 50, text) for k, text in enumerate(texts)]
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).write.parquet(table)
    assert found(spark, table, state, digest_bytes=digest_bytes) == expected(rows)
    later = [(1, "a\tb"), (2, "new"), (3, "text 7")]
    spark.createDataFrame([(*r, None, None) for r in later], SCHEMA).write.mode("append").parquet(table)
    assert found(spark, table, state, digest_bytes=digest_bytes) == expected(rows + later)


def test_a_single_file_without_rows_and_rows_without_ids(spark, scratch_dir):
    empty, table = f"{scratch_dir}/empty", f"{scratch_dir}/documents"
    spark.createDataFrame([], SCHEMA).write.parquet(empty)
    assert found(spark, empty, f"{scratch_dir}/state-1") == set()
    rows = [(None, "same", None, None), (7, "same", None, None), (7, "same", None, None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(table)
    result = exact_duplicates(spark, table, f"{scratch_dir}/state-2").collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in result) == [
        (0, 7, 3, False), (7, 7, 3, False), (7, 7, 3, True)
    ]
