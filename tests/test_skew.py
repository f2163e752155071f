"""Test skew-handling operators against plain Python references, with group splitting forced on."""

from decimal import Decimal
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    spark_partition_id,
)

from shelfwise.operators import ordered
from shelfwise.operators.components import connected_components, build_edges_by_key
from shelfwise.operators.neighbours import find_nearest_neighbours
from shelfwise.operators.skew import SemiJoinFilter, salted_join
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def sequences():
    """Return sorted ``(key, position, value)`` rows with gaps, long runs and many nulls."""
    rng, rows, value = Random(3), [], None
    for key, length in {"hot": 300, "lone": 1, "warm": 40}.items():
        for position in sorted(rng.sample(range(-50, 600), length)):
            value = value if rng.random() < 0.7 else rng.choice([None, None, 1, 2])
            rows.append((key, position, value))
    return rows


@pytest.fixture
def shuffled(spark, sequences):
    rows = Random(4).sample(sequences, len(sequences))
    return spark.createDataFrame(rows, "key string, position long, value long")


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_forward_fill_crosses_blocks_but_not_groups(sequences, shuffled, block_rows):
    expected, last_value_by_key = [], {}
    for key, position, value in sequences:
        last_value_by_key[key] = value or last_value_by_key.get(key)
        expected.append((key, position, last_value_by_key[key]))
    filled_df = ordered.forward_fill(shuffled, "value", ["key"], "position", block_rows)
    assert collect_sorted_rows(filled_df) == expected


def test_running_sum_over_range_blocks(sequences, shuffled):
    expected, totals = [], {}
    for key, position, value in sequences:
        totals[key] = totals.get(key, 0) + (value or 0)
        expected.append((key, position, totals[key]))
    blocks_df = ordered.assign_range_blocks(shuffled, ["key", "position"])
    sums_df = ordered.running_sum(
        blocks_df, ["key"], "position", col("block"), sum=col("value")
    )
    assert blocks_df.filter("key = 'hot'").select("block").distinct().count() > 1
    assert collect_sorted_rows(sums_df.select("key", "position", "sum")) == expected


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_collapse_value_runs_merges_runs_across_blocks(sequences, shuffled, block_rows):
    expected = []
    for key, rows in groupby(sequences, lambda row: row[0]):
        runs = [(value, list(run)) for value, run in groupby(rows, lambda row: row[2])]
        for i, (value, run) in enumerate(runs):
            previous_value = runs[i - 1][0] if i else None
            next_start = runs[i + 1][1][0][1] if i + 1 < len(runs) else None
            expected.append(
                (key, i + 1, value, previous_value, run[0][1], next_start, len(run))
            )
    block = floor(col("position") / block_rows)
    runs = ordered.collapse_value_runs(
        shuffled, ["key"], "position", "value", block, [count("*")]
    )
    assert collect_sorted_rows(runs) == expected


def test_cumulative_ranking_is_exact_beyond_default_decimal_precision(spark):
    unscaled_values = [10**30 + 1] * 20 + [7] * 40
    rows = [(i, Decimal(f"{value}E-11")) for i, value in enumerate(unscaled_values)]
    df = spark.createDataFrame(rows, "id int, value decimal(33,11)")
    ranked = collect_sorted_rows(
        ordered.add_cumulative_ranking(df, "value", [desc("value"), "id"])
    )
    totals = [Decimal(f"{total}E-11") for total in accumulate(unscaled_values)]
    assert [row[2:] for row in ranked] == [
        (rank, t, totals[-1]) for rank, t in enumerate(totals, 1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_plain_join_with_duplicate_rows(spark, how):
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("key")
    skewed_df = spark.range(0, 3000, numPartitions=8).select(key)
    lookup_df = spark.range(1000).select(expr("nullif(id % 500, 7)").alias("key"), "id")
    joined_df = salted_join(
        skewed_df, lookup_df.hint("merge"), "key", how, rows_per_task=100
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(0, 3000, numPartitions=8).select(
        least("id", lit(5)).alias("key")
    )
    joined_df = salted_join(
        skewed_df, session.range(9).toDF("key"), "key", rows_per_task=100
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 5}) > 1


@pytest.mark.parametrize("max_broadcast_keys", [0, 10])
def test_semi_join_returns_matching_rows_once_with_and_without_broadcast(
    spark, sequences, shuffled, max_broadcast_keys
):
    join_keys = [("hot", 1), ("hot", 1), ("warm", 2), ("unknown", 1)]
    keys_df = spark.createDataFrame(join_keys, "key string, value long")
    matched_df = (
        SemiJoinFilter(keys_df, max_broadcast_keys)
        .matching(shuffled)
        .select(*shuffled.columns)
    )
    assert collect_sorted_rows(matched_df) == [
        row for row in sequences if (row[0], row[2]) in join_keys
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    chain = rng.sample(range(300), 300)
    memberships = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(node, "hub") for node in range(1000, 1300)] * 2
    memberships += [
        (rng.randrange(2000, 2200), f"{rng.randrange(150)}") for _ in range(220)
    ]

    components = {}
    for node, key in memberships:
        merged = components.get(node, {node}) | components.get(key, {key})
        components.update(dict.fromkeys(merged, merged))
    reachable = {
        node: [n for n in components[node] if isinstance(n, int)]
        for node, _ in memberships
    }
    expected = sorted(
        (node, min(members)) for node, members in reachable.items() if len(members) > 1
    )

    edges_df = build_edges_by_key(
        spark.createDataFrame(memberships, "node long, key string")
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize(("distinct", "copies"), [(400, 200), (4, 0), (1, 0)])
def test_nearest_neighbours_recall_against_brute_force(spark, distinct, copies):
    points = np.random.default_rng(6).normal(size=(distinct, 24))
    points = np.vstack([points, points[:1].repeat(copies, axis=0)])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    vectors_df = spark.createDataFrame(rows, "id string, vector array<double>")

    neighbours = find_nearest_neighbours(vectors_df, 5, tile_rows=15).collect()

    similarities = points @ points.T
    k = min(5, len(points) - 1)
    np.fill_diagonal(similarities, -2)
    cutoffs = np.sort(similarities, axis=1)[:, -k]
    assert (
        len({(row.id, row.neighbour) for row in neighbours})
        == len(neighbours)
        == k * len(points)
    )
    expected_similarities = [
        similarities[int(row.id), int(row.neighbour)] for row in neighbours
    ]
    assert [row.similarity for row in neighbours] == pytest.approx(
        expected_similarities
    )
    hits = sum(row.similarity >= cutoffs[int(row.id)] - 1e-9 for row in neighbours)
    assert hits >= 0.9 * len(neighbours)
