"""Exact copies against a plain grouping of the texts, over several runs and with a digest that collides."""

import pytest
from pyspark.sql import functions as F

from loanbook.llm import copies

SCHEMA = "doc_id long, text string, keeper string"


def short_digest(text):
    """One of five values, so that different texts often share one."""
    return (F.crc32(F.encode(text, "utf-8")) % 5).cast("string")


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""), []).append(doc_id)
    return sorted((i, max(ids), len(ids)) for ids in groups.values() for i in ids)


@pytest.mark.parametrize("digest", [copies.sha256, short_digest])
def test_groups_equal_a_plain_grouping_over_two_runs(spark, scratch, digest):
    texts = ["A b", "a B", "é", "É", "", None, "x" * 50_000, "K", "K", "İ", "i̇", "a b "]
    first = [(i, texts[i % len(texts)], "z") for i in range(40)]
    second = [(i, texts[i % 5], None) for i in range(100, 160)]
    source, store = f"{scratch}/documents.parquet", f"{scratch}/store"
    seen = []
    for rows in (first, second):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").parquet(source)
        seen += rows
        found = copies.exact_copies(spark, source, store, digest, files_per_batch=2).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == expected(seen)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_repeated_rows_keep_one_and_a_missing_number_is_smallest(spark, scratch):
    rows = [(1, "same", ""), (1, "same", ""), (None, "same", ""), (None, "alone", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents")
    found = copies.exact_copies(spark, f"{scratch}/documents", f"{scratch}/store").collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == [("1", "1", 3)] * 2 + [("None", "1", 3), ("None", "None", 1)]
    assert sum(r.kept for r in found) == 2


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents")
    assert copies.exact_copies(spark, f"{scratch}/documents", f"{scratch}/store").count() == 0
