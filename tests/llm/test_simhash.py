"""Test SimHash near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfwise.llm.dedup.simhash import find_similar_pairs, find_near_duplicates
from shelfwise.llm.support.scratch import Scratch
from tests.llm.samples import (
    collect_multiset,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)


def reference_simhash(text):
    words = split_words(text)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_components_match_brute_force_clustering(spark):
    base_words = make_random_text("base", 400).split()
    rows = [
        (i, " ".join([*base_words[: i * 9], "x", *base_words[i * 9 :]]))
        for i in range(40)
    ]
    rows += [
        *make_edge_case_rows(),
        (50, "Two words"),
        (51, "two\tWORDS"),
        (52, "a b a b a b c"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(set(fingerprints), 2):
        if distance(left, right) <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    assert 3 < max(map(len, components.values())) < 40

    def get_min_doc_id(component):
        doc_ids = [
            row[0] for row, value in zip(rows, fingerprints) if value in component
        ]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    expected = Counter(
        (row[0], value, get_min_doc_id(components[value]))
        for row, value in zip(rows, fingerprints)
    )
    result_df = find_near_duplicates(table(spark, rows))
    assert (
        collect_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, max_distance):
    rng = random.Random(1)
    bits = [0, 1, 2, 3, 4, 17, 31, 32, 48, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4))) for _ in range(200)
    )
    values = sorted({to_signed_int64(0x0123456789ABCDEF ^ mask) for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with Scratch(spark) as scratch:
        actual = collect_multiset(
            find_similar_pairs(fingerprints_df, max_distance, scratch, max_bucket=20),
            "parent",
            "node",
        )
    expected = {
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    }
    assert set(actual) == expected


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
