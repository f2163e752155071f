"""Tests for frequent pair mining: counts against a brute-force reference, and shuffle volume."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfwise.plans.demand.baskets import find_frequent_pairs
from shelfwise.session import materialize
from tests.support.plans import rows_shuffled


@pytest.fixture
def steps(monkeypatch):
    """Capture the intermediate DataFrames materialized while computing the pairs."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("shelfwise.plans.demand.baskets.materialize", materialize_spy)
    return materialized_dfs


def make_random_baskets(spark, num_items, sizes):
    rng = random.Random(0)
    baskets = [sorted(map(str, rng.sample(range(num_items), size))) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    frequent_pairs = sorted(
        (*pair, count) for pair, count in counts.items() if count >= 5
    )
    return (
        spark.createDataFrame(rows, "basket long, item string"),
        frequent_pairs,
        len(counts),
    )


def test_infrequent_pairs_are_not_shuffled(spark, steps):
    baskets_df, expected, num_pairs = make_random_baskets(spark, 1000, [80] * 120)
    pairs_df = find_frequent_pairs(baskets_df)
    assert expected and sorted(row[:3] for row in pairs_df.collect()) == expected
    assert sum(map(rows_shuffled, [*steps, pairs_df])) < num_pairs / 4


def test_pair_counts_are_summed_across_salt_buckets_and_tiles(spark):
    baskets_df, expected, _ = make_random_baskets(spark, 40, [1, 2, 5, 12] * 20)
    pairs_df = find_frequent_pairs(baskets_df, tile_items=5, lane_baskets=9)
    assert expected and sorted(row[:3] for row in pairs_df.collect()) == expected


def test_lines_are_shuffled_once_into_baskets_and_once_as_lists(spark, steps):
    session, num_lines = spark.newSession(), 30_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines_df = session.range(num_lines).selectExpr(
        "id div 3 AS basket", "string(id % 30) AS item"
    )
    pairs_df = find_frequent_pairs(lines_df)
    assert len(pairs_df.collect()) == 30
    assert sum(map(rows_shuffled, [*steps, pairs_df])) < 2.5 * num_lines


@pytest.mark.parametrize(("min_baskets", "broadcast_items"), [(1, 100), (3, 6), (5, 0)])
def test_counts_are_correct_with_duplicate_lines_and_nulls(
    spark, min_baskets, broadcast_items
):
    rng = random.Random(1)
    items = ["", " ", "a", "A", "é", *map(str, range(12))]
    sizes = [1, 2, 4, 4, 9, 30] * 8
    rows = [
        (basket_id, item)
        for basket_id, size in enumerate(sizes)
        for item in rng.choices(items, k=size)
    ]
    rows += [(0, None), *[(1, "one basket")] * 200, *[(None, "a"), (None, "")] * 5]
    baskets_by_item = {
        item: {basket_id for basket_id, row_item in rows if row_item == item}
        for item in [*items, "one basket"]
    }
    num_baskets = len({basket_id for basket_id, _ in rows})
    expected = []
    for a, b in combinations(sorted(baskets_by_item), 2):
        count_ab = len(baskets_by_item[a] & baskets_by_item[b])
        count_a = len(baskets_by_item[a])
        count_b = len(baskets_by_item[b])
        if count_ab >= min_baskets:
            lift = count_ab * num_baskets / (count_a * count_b)
            expected.append(
                (
                    a,
                    b,
                    count_ab,
                    count_a,
                    count_b,
                    count_ab / count_a,
                    count_ab / count_b,
                    lift,
                )
            )
    lines_df = spark.createDataFrame(rows, "basket long, item string")
    pairs_df = find_frequent_pairs(lines_df, min_baskets, 4, 9, broadcast_items)
    assert expected and sorted(map(tuple, pairs_df.collect())) == expected


def test_empty_input_returns_no_pairs(spark):
    assert find_frequent_pairs(
        spark.createDataFrame([], "basket long, item string")
    ).isEmpty()
