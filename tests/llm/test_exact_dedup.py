"""Tests for the extendible hash index, checked against a simple group-by reference."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from shelfwise.llm.dedup import exact
from shelfwise.llm.dedup.exact import HashIndex, find_exact_duplicates
from shelfwise.llm.queries import exact_dedup
from shelfwise.specs import build_spec_sql
from tests.llm.samples import (
    collect_multiset,
    make_edge_case_rows,
    make_random_text,
    table,
)
from tests.support.tables import assert_tables_equal

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected(batch, previous_rows=()):
    groups = defaultdict(list)
    for position, (doc_id, text) in enumerate(
        [*previous_rows, *batch], -len(previous_rows)
    ):
        groups[text or ""].append((doc_id is not None, doc_id, -position))
    rows = Counter()
    for position, (doc_id, text) in enumerate(batch):
        group = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        rows[doc_id, max(group)[1], len(group), max(group)[2] == -position, digest] += 1
    return rows


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (1, "a"), (3, "a"), (2, "A"), (4, "a ")]
    assert collect_multiset(
        find_exact_duplicates(table(spark, rows)), *COLUMNS
    ) == expected(rows)
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_report_matches_sql_spec(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected_table = connection.sql(build_spec_sql("exact_dedup")).to_arrow_table()
    assert_tables_equal(exact_dedup(spark, medium_dir), expected_table)


def test_compares_bytes_under_hash_collisions_and_skew(spark, tmp_path):
    rows = [(i, make_random_text(i % 40, 5)) for i in range(100)]
    rows += [(i % 50 or None, "hot") for i in range(150)]

    def two_bit_hash(text):
        return shiftleft(xxhash64(text), 62)

    index = HashIndex(spark, str(tmp_path), bucket_bytes=1000, key_of=two_bit_hash)
    assert collect_multiset(index.add(table(spark, rows)), *COLUMNS) == expected(rows)
    hot_key_df = spark.read.parquet(f"{tmp_path}/buckets").filter("text = 'hot'")
    assert hot_key_df.select("owner").distinct().count() == 3


def test_add_splits_buckets_rewrites_only_affected_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=3000)
    batch1 = [(i, make_random_text(i, 5)) for i in range(20)]
    batch2 = [(i - 10, make_random_text(i, 5)) for i in range(15, 120)] + [
        batch1[3],
        (99, batch1[4][1]),
    ]
    batch3 = [(500, batch1[0][1])]
    assert collect_multiset(index.add(table(spark, batch1)), *COLUMNS) == expected(
        batch1
    )
    assert index.directory().depth == 0

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exact.files, "touch", lambda *_: 1 / 0)
        index.add(table(spark, batch3))
    assert collect_multiset(index.add(table(spark, batch2)), *COLUMNS) == expected(
        batch2, batch1
    )
    directory = index.directory()
    assert directory.depth >= 2 and directory.slots.count() == 2**directory.depth
    entries_df = spark.read.parquet(f"{tmp_path}/buckets/generation=2").filter("kept")
    assert (
        max(size for _, size in entries_df.groupBy("bucket").sum("bytes").collect())
        <= 3000
    )

    assert collect_multiset(index.add(table(spark, batch3)), *COLUMNS) == expected(
        batch3, batch1 + batch2
    )
    assert len(list(tmp_path.glob("buckets/generation=3/bucket=*"))) == 1
