"""The Gram matrix A^T A of a tall sparse matrix A, aggregated in one pass into a DataFrame.

Its size depends only on the number of columns, so the cost of multiplying by it is independent of
the row count. The DataFrame stores a lower triangular matrix L with A^T A = L + L^T, split into
sparse strips of consecutive rows.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.support.arrays import lengths_to_offsets
from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    slices_by_size,
    unpack_binary_array,
)
from shelfwise.llm.support.scale import sum_partition_arrays

BAND_BYTES = 128 << 20

_STRIP_SCHEMA = "strip int, cells binary, sums binary"
_STRIP_ROWS = 64
_MATRIX_BATCH_BYTES = 128 << 10
_PARTITIONS_PER_TASK = 8


def compute_gram_strips(
    matrix: DataFrame, entries: int, num_cols: int, band_bytes: int = BAND_BYTES
) -> DataFrame:
    """Compute the strips of A^T A over all rows of ``matrix``.

    Args:
        matrix: Sparse matrix with 32-bit ``columns`` and ``weights`` serialized as binary. One
            value may contain several matrix rows.
        entries: Number of (column, weight) entries per matrix row.
        num_cols: Number of matrix columns.
        band_bytes: Approximate memory budget per task for the triangle. A larger triangle is
            aggregated in bands, each of which scans the matrix. Does not affect the result.
    """
    # Each task emits at most one band regardless of input size, so coalescing reduces the shuffle.
    parallelism = matrix.sparkSession.sparkContext.defaultParallelism
    matrix = matrix.coalesce(
        max(parallelism, matrix.rdd.getNumPartitions() // _PARTITIONS_PER_TASK)
    )
    row_lengths = _row_length(np.arange(-(-num_cols // _STRIP_ROWS)))
    row_offsets = lengths_to_offsets(np.repeat(row_lengths, _STRIP_ROWS))
    band_dfs = (
        map_batches(
            matrix,
            partial(_sum_band, entries=entries, starts=row_offsets, band=band),
            _STRIP_SCHEMA,
        )
        for band in slices_by_size(8 * _STRIP_ROWS * row_lengths, band_bytes)
    )
    partial_strips = (
        reduce(DataFrame.union, band_dfs)
        .repartition("strip")
        .sortWithinPartitions("strip")
    )
    return map_batches(partial_strips, _merge_strips, _STRIP_SCHEMA)


def multiply_gram(strips: DataFrame, dense_matrix: np.ndarray) -> np.ndarray:
    """Multiply A^T A, as returned by ``compute_gram_strips``, by a thin dense matrix."""
    padded = np.pad(dense_matrix, ((0, -len(dense_matrix) % _STRIP_ROWS), (0, 0)))
    matrix_broadcast = strips.sparkSession.sparkContext.broadcast(padded)

    def multiply_partition(batches: Batches) -> Iterator[np.ndarray]:
        operand = matrix_broadcast.value.astype(np.float64)
        product = np.zeros_like(operand)
        for _, strip in _iter_dense_strips(batches):
            end = strip.shape[1]
            product[end - _STRIP_ROWS : end] += strip @ operand[:end]
            product[:end] += strip.T @ operand[end - _STRIP_ROWS : end]
        yield product

    product = sum_partition_arrays(strips, multiply_partition, padded.shape)
    matrix_broadcast.unpersist()
    return product[: len(dense_matrix)]


def _row_length(strip_idx: np.ndarray | int) -> np.ndarray | int:
    return (strip_idx + 1) * _STRIP_ROWS


def _sum_band(
    batches: Batches, entries: int, starts: np.ndarray, band: slice
) -> Iterator[Columns]:
    """Yield partial sums of the strips in ``band``. ``starts`` has the triangle's row offsets."""
    starts = starts - starts[band.start * _STRIP_ROWS]
    strip_offsets = starts[::_STRIP_ROWS]
    band_size = strip_offsets[band.stop]
    discard_size = len(starts)
    # Map all rows outside the band to one extra row at the end of the buffer, which is discarded.
    starts = np.where(starts < 0, -discard_size, np.minimum(starts, band_size)).astype(
        np.int32
    )
    sums = np.zeros(band_size + discard_size)
    for batch in split_batches(batches, "columns", _MATRIX_BATCH_BYTES):
        columns = (
            unpack_binary_array(batch["columns"])[0].view(np.int32).reshape(-1, entries)
        )
        weights = (
            unpack_binary_array(batch["weights"])[0]
            .view(np.float32)
            .reshape(-1, entries)
        )
        _accumulate_outer_products(sums, starts, columns, weights)
    for strip_idx in range(band.start, band.stop):
        yield _to_sparse_strip(
            strip_idx, sums[strip_offsets[strip_idx] : strip_offsets[strip_idx + 1]]
        )


def _accumulate_outer_products(
    sums: np.ndarray, starts: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> None:
    """Add the lower triangle of each row's outer product to ``sums``, halving the diagonal."""
    pad_lengths = (weights != 0)[:, ::-1].argmax(axis=1)
    order = np.argsort(pad_lengths, kind="stable")
    columns = np.ascontiguousarray(columns[order].T)
    weights = np.ascontiguousarray(weights[order].T, np.float64)
    row_offsets = starts.take(columns)
    for entry_idx in range(len(columns) - pad_lengths.min(initial=len(columns))):
        active_rows = slice(np.count_nonzero(pad_lengths < len(columns) - entry_idx))
        prefix = (slice(entry_idx + 1), active_rows)
        current = (entry_idx, active_rows)
        cell_indices = np.maximum(row_offsets[prefix], row_offsets[current])
        cell_indices += np.minimum(columns[prefix], columns[current])
        products = weights[prefix] * weights[current]
        products[entry_idx] /= 2
        np.add.at(sums, cell_indices.ravel().astype(np.intp), products.ravel())


def _merge_strips(batches: Batches) -> Iterator[Columns]:
    for strip_idx, strip in _iter_dense_strips(batches):
        yield _to_sparse_strip(strip_idx, strip.ravel())


def _to_sparse_strip(strip_idx: int, sums: np.ndarray) -> Columns:
    cell_indices = np.flatnonzero(sums != 0)
    return (
        [strip_idx],
        [cell_indices.astype(np.int32).tobytes()],
        [sums[cell_indices].astype(np.float32).tobytes()],
    )


def _iter_dense_strips(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(strip_idx, dense_strip)``, summing consecutive records of the same strip."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["strip"].to_pylist(), batch["cells"], batch["sums"])
    )
    for strip_idx, partials in groupby(rows, itemgetter(0)):
        strip = np.zeros(_STRIP_ROWS * _row_length(strip_idx))
        for _, cell_indices, sums in partials:
            values = np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
            np.add.at(strip, np.frombuffer(cell_indices.as_buffer(), np.int32), values)
        yield strip_idx, strip.reshape(_STRIP_ROWS, -1)
