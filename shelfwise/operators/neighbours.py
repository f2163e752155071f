"""Approximate nearest neighbour search over unit vectors, calibrated to a target recall.

Vectors are clustered by k-means into cells of a fixed mean size, and each query probes only a fixed
number of the nearest cells, so the candidate count per query doesn't grow with the data. Recall is
first measured with an exact search on a few pilot queries, and the probe count is raised if needed.
Nearby cells are grouped into blocks, so a query is shuffled once per block it probes.
"""

import logging
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shelfwise.session import materialize

log = logging.getLogger(__name__)

# Pickle the NumPy helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These two limits bound the size of every collect and broadcast in this module.
_MAX_CELLS = 65_536
_NUM_PILOT_QUERIES = 200

_TARGET_CELL_SIZE = 16
_MIN_PROBES = 12
_KMEANS_ITERATIONS = 3
_MAX_DOT_PRODUCTS_PER_BATCH = 4_000_000
_MATCH_SCHEMA = "id string, neighbour string, cell int, similarity double"


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float = 0.95,
    tile_rows: int = 20_000,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find the approximate top ``k`` other rows by dot product for each ``(id, vector)`` row.

    Args:
        vectors: Unit vectors of equal dimension, with unique string IDs.
        k: Neighbours per row. Every row gets exactly ``k`` if there are enough other rows.
        recall: The target fraction of true neighbours to find.
        tile_rows: Approximate limit on the queries, and on the candidates, per cell in one task.
        block_rows: The same limit across all the cells that a task holds at once.

    Returns:
        Rows of ``(id, place, neighbour, similarity)``, where ``place`` is the 1-based rank.
    """
    vectors = materialize(vectors)
    num_vectors = vectors.count()
    if num_vectors == 0:
        schema = "id string, place int, neighbour string, similarity double"
        return vectors.sparkSession.createDataFrame([], schema)

    # Duplicate vectors are interchangeable as neighbours, so k + 1 copies of each are enough.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = (
        vectors.withColumn("needed", duplicate_rank <= k + 1)
        .where("needed")
        .drop("needed")
    )
    candidates = materialize(candidates)
    centroids = _sample_vectors(
        candidates, min(math.ceil(num_vectors / _TARGET_CELL_SIZE), _MAX_CELLS), "seeds"
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_centroids(
            _assign_cells(candidates, centroids, 1), len(centroids.vector[0])
        )
    candidates = materialize(
        _assign_cells(candidates, centroids, 1).withColumn("cell", col("cells")[0])
    )
    cell_sizes = candidates.groupBy("cell").count().toArrow().sort_by("cell")
    centroids = centroids.loc[cell_sizes["cell"].to_numpy()].assign(
        members=cell_sizes["count"].to_numpy()
    )

    pilot_queries = _sample_vectors(candidates, _NUM_PILOT_QUERIES, "pilots")
    # Empty cells were dropped above, so probing k + 1 cells always yields enough neighbours.
    num_probes = max(
        k + 1,
        _MIN_PROBES,
        _estimate_num_probes(candidates, centroids, pilot_queries, k, recall),
    )
    log.info(
        "Searching %d of %d cells for each of %d vectors",
        num_probes,
        len(centroids),
        num_vectors,
    )
    queries = materialize(_assign_cells(vectors, centroids, num_probes))
    matches = _search_blocks(queries, candidates, centroids, k, tile_rows, block_rows)
    return _select_top_k_matches(matches, k).select(
        "id", "place", "neighbour", "similarity"
    )


def _sample_vectors(vectors: DataFrame, size: int, salt: str) -> pd.DataFrame:
    return vectors.orderBy(xxhash64("id", lit(salt))).limit(size).toArrow().to_pandas()


def _compute_centroids(vectors: DataFrame, dimensions: int) -> pd.DataFrame:
    """Compute the L2-normalized centroid of each non-empty cell."""
    sum_expr = expr(
        f"array({', '.join(f'sum(vector[{axis}])' for axis in range(dimensions))})"
    )
    cell_sums = vectors.groupBy(col("cells")[0].alias("cell")).agg(
        sum_expr.alias("vector")
    )
    totals = _stack_vectors(cell_sums.toArrow().sort_by("cell").to_pandas().vector)
    norms = np.linalg.norm(totals, axis=1, keepdims=True)
    return pd.DataFrame({"vector": list(totals / np.where(norms > 0, norms, 1))})


def _assign_cells(
    vectors: DataFrame, centroids: pd.DataFrame, num_cells: int
) -> DataFrame:
    """Add a ``cells`` column with the IDs of each vector's ``num_cells`` nearest centroids."""
    sc = vectors.sparkSession.sparkContext
    broadcast_centroids = sc.broadcast(
        (centroids.index.values, _stack_vectors(centroids.vector))
    )

    @pandas_udf("array<int>")
    def find_nearest_cells(batch: pd.Series) -> pd.Series:
        cell_ids, centroid_matrix = broadcast_centroids.value
        indices, _ = _top_k_dot_products(
            _stack_vectors(batch), centroid_matrix, num_cells
        )
        return pd.Series(list(cell_ids[indices]))

    return vectors.withColumn("cells", find_nearest_cells("vector"))


def _estimate_num_probes(
    candidates: DataFrame,
    centroids: pd.DataFrame,
    pilot_queries: pd.DataFrame,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe for the pilot queries to reach the target ``recall``."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_find_exact_matches(pilot_queries, batch, k) for batch in batches)

    exact_matches = (
        _select_top_k_matches(
            candidates.mapInPandas(search_partition, _MATCH_SCHEMA), k
        )
        .toArrow()
        .to_pandas()
    )
    if exact_matches.empty:
        return 1
    similarities = (
        _stack_vectors(pilot_queries.vector) @ _stack_vectors(centroids.vector).T
    )
    cell_ranks = (-similarities).argsort(axis=1).argsort(axis=1) + 1
    required_probes = cell_ranks[
        pd.Index(pilot_queries.id).get_indexer(exact_matches.id),
        centroids.index.get_indexer(exact_matches.cell),
    ]
    return int(np.quantile(required_probes, recall, method="higher"))


def _partition_cells(centroids: pd.DataFrame, block_rows: int) -> list[pd.Index]:
    """Recursively split cells on their principal axis into blocks of about ``block_rows`` rows."""
    num_blocks = math.ceil(centroids.members.sum() / block_rows)
    if num_blocks == 1 or len(centroids) == 1:
        return [centroids.index]
    centred = _stack_vectors(centroids.vector) - _stack_vectors(centroids.vector).mean(
        axis=0
    )
    centroids = centroids.iloc[
        np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
    ]
    cumulative_sizes = centroids.members.values.cumsum()
    split_index = max(
        cumulative_sizes.searchsorted(
            cumulative_sizes[-1] * (num_blocks // 2) / num_blocks
        ),
        1,
    )
    return _partition_cells(
        centroids.iloc[:split_index], block_rows
    ) + _partition_cells(centroids.iloc[split_index:], block_rows)


def _explode_by_block(vectors: DataFrame, cell_to_block: np.ndarray) -> DataFrame:
    """Explode to one row per vector and ``block``, keeping only the ``cells`` in that block."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = batch["cells"].flatten().to_numpy().reshape(len(batch), -1)
            cells = np.take_along_axis(
                cells, cell_to_block[cells].argsort(axis=1), axis=1
            )
            block_starts = np.flatnonzero(
                np.diff(cell_to_block[cells], axis=1, prepend=-1)
            )
            offsets = np.append(block_starts, cells.size).astype(np.int32)
            exploded = batch.select(["id", "vector"]).take(
                block_starts // cells.shape[1]
            )
            new_columns = [
                pa.ListArray.from_arrays(offsets, cells.ravel()),
                cell_to_block[cells.take(block_starts)],
            ]
            yield pa.record_batch(
                [*exploded.columns, *new_columns], ["id", "vector", "cells", "block"]
            )

    schema = "id string, vector array<double>, cells array<int>, block int"
    return vectors.select("id", "vector", "cells").mapInArrow(explode_batches, schema)


def _search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    centroids: pd.DataFrame,
    k: int,
    tile_rows: int,
    block_rows: int,
) -> DataFrame:
    """Find each query's top matches among the cells it probes in each block.

    A skewed block is split into a grid of tiles, so no task loads all of it and no match is missed.
    """
    cell_to_block = np.zeros(centroids.index.max() + 1, np.int32)
    for block, cells in enumerate(_partition_cells(centroids, block_rows)):
        cell_to_block[cells] = block
    queries = _explode_by_block(queries, cell_to_block)
    candidates = _explode_by_block(candidates, cell_to_block)

    def count_buckets(df: DataFrame, output_column: str) -> DataFrame:
        cells = df.select("block", explode("cells").alias("cell")).groupBy(
            "block", "cell"
        )
        num_buckets = greatest(F.max("count") / tile_rows, F.sum("count") / block_rows)
        return (
            cells.count().groupBy("block").agg(ceil(num_buckets).alias(output_column))
        )

    def hash_to_bucket(num_buckets_column: str) -> Column:
        return pmod(xxhash64("id"), col(num_buckets_column))

    def explode_buckets(num_buckets_column: str) -> Column:
        return explode(sequence(lit(0), col(num_buckets_column) - 1))

    def group_by_tile(df: DataFrame, tile_x: Column, tile_y: Column):
        tiles = df.join(grid, "block").select(
            "id", "vector", "cells", "block", tile_x, tile_y
        )
        return tiles.toDF("id", "vector", "cells", "block", "x", "y").groupBy(
            "block", "x", "y"
        )

    grid = broadcast(
        count_buckets(queries, "width").join(
            count_buckets(candidates, "height"), "block"
        )
    )
    return (
        group_by_tile(queries, hash_to_bucket("width"), explode_buckets("height"))
        .cogroup(
            group_by_tile(
                candidates, explode_buckets("width"), hash_to_bucket("height")
            )
        )
        .applyInPandas(
            lambda query_pdf, candidate_pdf: _search_tile(query_pdf, candidate_pdf, k),
            _MATCH_SCHEMA,
        )
    )


def _search_tile(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each query's top k + 1 candidates in its ``cells``, breaking ties by smallest ID."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("id")
    query_matrix = _stack_vectors(queries.vector)
    candidate_matrix = _stack_vectors(candidates.vector)
    probed_cells = np.concatenate(queries.cells.values)
    candidate_cells = np.concatenate(candidates.cells.values)
    queries_by_cell = np.arange(len(queries)).repeat(queries.cells.map(len))[
        probed_cells.argsort()
    ]
    cell_offsets = np.bincount(
        probed_cells + 1, minlength=candidate_cells.max() + 2
    ).cumsum()
    top_scores = np.full((len(queries), k + 1), -np.inf)
    top_indices = np.zeros(top_scores.shape, np.int64)
    for cell, candidate_rows in candidates.groupby(candidate_cells).indices.items():
        if (
            query_rows := queries_by_cell[cell_offsets[cell] : cell_offsets[cell + 1]]
        ).size:
            indices, scores = _top_k_dot_products(
                query_matrix[query_rows], candidate_matrix[candidate_rows], k + 1
            )
            indices = np.hstack([top_indices[query_rows], candidate_rows[indices]])
            scores = np.hstack([top_scores[query_rows], scores.clip(-1.0, 1.0)])
            order = np.lexsort((indices, -scores))[:, : k + 1]
            top_indices[query_rows] = np.take_along_axis(indices, order, axis=1)
            top_scores[query_rows] = np.take_along_axis(scores, order, axis=1)
    valid_mask = top_scores != -np.inf
    return pd.DataFrame(
        {
            "id": queries.id.values.repeat(valid_mask.sum(axis=1)),
            "neighbour": candidates.id.values[top_indices[valid_mask]],
            "cell": candidate_cells[top_indices[valid_mask]],
            "similarity": top_scores[valid_mask],
        }
    )


def _select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
    )
    non_self_matches = matches.where(col("id") != col("neighbour"))
    return non_self_matches.withColumn("place", rank).where(col("place") <= k)


def _find_exact_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each query's top k + 1 candidates by brute force; the extra allows for a self-match."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    indices, scores = _top_k_dot_products(
        _stack_vectors(queries.vector), _stack_vectors(candidates.vector), k + 1
    )
    return pd.DataFrame(
        {
            "id": queries.id.values.repeat(indices.shape[1]),
            "neighbour": candidates.id.values[indices.ravel()],
            "cell": candidates.cell.values[indices.ravel()],
            "similarity": scores.ravel().clip(-1.0, 1.0),
        }
    )


def _top_k_dot_products(
    rows: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest dot products, unsorted."""
    k = min(k, len(candidates))
    batch_size = max(1, _MAX_DOT_PRODUCTS_PER_BATCH // len(candidates))
    indices, values = [], []
    for start in range(0, len(rows), batch_size):
        scores = rows[start : start + batch_size] @ candidates.T
        indices.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
        values.append(np.take_along_axis(scores, indices[-1], axis=1))
    return np.vstack(indices), np.vstack(values)


def _stack_vectors(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.values)
