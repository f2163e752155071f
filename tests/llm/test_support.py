"""Tests for the array kernels and Spark helpers shared by the operators."""

import os
import re
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from shelfwise.llm.support import arrays
from shelfwise.llm.support.batches import pool_batches, split_batches, rebatch_by_group
from shelfwise.llm.support.scale import (
    salted_join,
    add_row_index,
    sieve,
    sum_partition_arrays,
)
from shelfwise.llm.support.scratch import Scratch, published
from shelfwise.llm.support.words import tokenize_normalized, tokenize_whitespace
from tests.llm.samples import split_words


@given(st.lists(st.text("aB é\n\t\x00 ", max_size=30), min_size=1, max_size=6))
def test_whitespace_tokenizer_matches_regex_reference(texts):
    tokens = tokenize_whitespace(pa.array(texts)[1:])
    expected = [split_words(text) for text in texts[1:]]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert tokens.spellings().to_pylist() == sum(expected, [])
    pairs = set(zip(sum(expected, []), tokens.hashes().tolist()))
    assert (
        len(pairs) == len(dict(pairs)) == len({token_hash for _, token_hash in pairs})
    )


def test_normalized_tokenizer_lowercases_and_strips_punctuation():
    tokens = tokenize_normalized(pa.array(["“ÉTÉ”—it's 5€, OK?"]))
    assert [
        token.decode() for token in tokens.spellings().to_pylist()
    ] == "été it s 5€ ok".split()


@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 9))
def test_minimizers_select_leftmost_minimum(values, width):
    actual = arrays.minimizers(np.array(values, np.uint64) << np.uint64(32), width)
    starts = range(len(values) - width + 1)
    assert actual.tolist() == [
        min(range(s, s + width), key=values.__getitem__) for s in starts
    ]


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merge_intervals_returns_maximal_runs(intervals):
    mask = np.zeros((3, 30), np.uint8)
    for group, start, length in intervals:
        mask[group, start : start + length] = 1
    runs = [
        (g, *m.span()) for g in range(3) for m in re.finditer(b"\1+", mask[g].tobytes())
    ]
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    assert list(zip(*arrays.merge_intervals(groups, starts, starts + lengths))) == runs


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = [0, 1, 1, 1, 1, 1, 1, 1, 2, 3, 3, 4]
    batch = pa.record_batch({"key": keys, "text": ["x" * 100] * len(keys)})
    chunks = list(split_batches([batch], max_bytes=300))
    assert max(map(len, chunks)) == 2
    assert sum(
        len(chunk) for pool in pool_batches([batch], "text", 500) for chunk in pool
    ) == len(keys)
    groups = [chunk["key"].to_pylist() for chunk in rebatch_by_group(chunks, ["key"])]
    assert sum(groups, []) == keys and len(groups) > 1
    assert all(left[-1] != right[0] for left, right in zip(groups, groups[1:]))


def test_salted_join_spreads_hot_key_across_salt_buckets(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 1000, 0).otherwise(col("id"))
    )
    joined = salted_join(
        df, df.groupBy("key").count(), ["key"], "count", ["id"]
    ).collect()
    assert sorted(row.id for row in joined) == list(range(3000))
    assert {row.lane for row in joined if row.key == 0} == {0, 1, 2}


def test_row_index_is_contiguous_and_scratch_tables_are_deleted(spark):
    with Scratch(spark) as scratch:
        indexed_df = add_row_index(spark.range(500), [desc("id")], scratch)
        assert dict(indexed_df.collect()) == {
            value: 499 - value for value in range(500)
        }
        paths = [urlparse(path).path for path in indexed_df.inputFiles()]
    assert paths and not any(map(os.path.exists, paths))


def test_interrupted_write_leaves_no_partial_output(tmp_path):
    with pytest.raises(InterruptedError), published(f"file:{tmp_path}/result") as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "result").exists()
    for content in (b"first attempt", b"second attempt"):
        with published(f"file:{tmp_path}/result") as file:
            file.write(content)
    assert (tmp_path / "result").read_bytes() == b"second attempt"


def test_sums_arrays_across_partitions(spark):
    def count_ids(batches):
        return (
            np.bincount(batch["id"].to_numpy() % 20_000, minlength=40_000)
            for batch in batches
        )

    assert sum_partition_arrays(
        spark.range(60_000), count_ids, (2, 20_000)
    ).tolist() == [[3] * 20_000, [0] * 20_000]


@pytest.mark.parametrize("words, most", [(1, 2002), (20, 200), (100_000, 102)])
def test_prefilter_preserves_rows_and_has_no_false_negatives(spark, words, most):
    ids = [*range(2000), 0, None]
    key_ids = [*range(0, 2000, 20), None]
    df, keys_df = (
        spark.createDataFrame(zip(values), "id long") for values in (ids, key_ids)
    )
    candidates, unmatched = (
        [row.id for row in split_df.collect()] for split_df in sieve(df, keys_df, words)
    )
    assert sorted(candidates + unmatched, key=str) == sorted(ids, key=str)
    assert not set(key_ids) & set(unmatched) and len(candidates) <= most
