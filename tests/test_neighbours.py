"""Tests for the block-partitioned nearest-neighbour search."""

import numpy as np
import pytest

from shelfwise.operators.neighbours import find_nearest_neighbours
from tests.support.plans import rows_shuffled


@pytest.fixture(scope="module")
def vectors(spark):
    points = np.random.default_rng(3).normal(size=(600, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, "id string, vector array<double>")


def test_shuffle_is_bounded_and_results_are_independent_of_block_size(vectors):
    neighbours_df = find_nearest_neighbours(vectors, 5)
    neighbours = sorted(row[:3] for row in neighbours_df.collect())
    assert len(neighbours) == 5 * 600 and rows_shuffled(neighbours_df) < 10 * 600
    small_blocks_df = find_nearest_neighbours(vectors, 5, block_rows=130)
    assert sorted(row[:3] for row in small_blocks_df.collect()) == neighbours
