"""Latent semantic retrieval of short query passages in a corpus.

Texts are split into overlapping passages and weighted by TF-IDF over hashed terms. A randomised SVD
(Halko, Martinsson and Tropp, 2011), with its matrix products computed in Spark, gives a latent
space in which every corpus passage is compared with the queries. Only query terms need latent
coordinates; other terms only contribute to a passage's norm.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.leaks.gram import multiply_gram, compute_gram_strips
from shelfwise.llm.support.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mark_run_starts,
    run_offsets,
)
from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    split_batches,
    unpack_binary_array,
)
from shelfwise.llm.support.scale import sum_partition_arrays
from shelfwise.llm.support.scratch import Scratch
from shelfwise.llm.support.words import tokenize_normalized

# A passage is two strides long, so any span of STRIDE words is fully contained in some passage.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
TERM_BITS = 20

_PADDING_TERM = 1 << TERM_BITS
# Gives a term that occurs in every passage a small positive weight instead of zero.
_MIN_IDF = 1.1
# Passages that share this many consecutive words are treated as duplicates.
_SHINGLE_WORDS = 5
_SHINGLE_HASH_BITS = 20
# Passage weights are quantized to this step so that their sum is independent of summation order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-20
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PASSAGE_BATCH_SIZE = 512
_PASSAGES_PER_VALUE = 16
# Safety margin for the upper bound on cosines, well above their rounding error.
_TOLERANCE_FACTOR = 1.001
_SEED = 7


@dataclass(frozen=True)
class Passages:
    """Passages extracted from a batch of texts.

    Attributes:
        rows: Index of each passage's source text.
        starts: Word offset of each passage within its text.
        terms: Hashed words of each passage, sorted and padded to ``PASSAGE_WORDS``.
    """

    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of_corpus(cls, hashes: np.ndarray, word_counts: np.ndarray) -> "Passages":
        """Split texts of ``word_counts`` words each into passages with 50% overlap."""
        num_passages = np.maximum(-(-word_counts // STRIDE) - 1, word_counts > 0)
        return cls._cut(
            hashes,
            word_counts,
            segment_ids(num_passages),
            concat_ranges(0, num_passages) * STRIDE,
            PASSAGE_WORDS,
        )

    @classmethod
    def of_queries(cls, hashes: np.ndarray, word_counts: np.ndarray) -> "Passages":
        """Split texts into passages of one stride, aligning the last with the end of its text."""
        num_passages = -(-word_counts // STRIDE)
        rows = segment_ids(num_passages)
        starts = np.minimum(
            concat_ranges(0, num_passages) * STRIDE,
            np.maximum(word_counts[rows] - STRIDE, 0),
        )
        return cls._cut(hashes, word_counts, rows, starts, STRIDE)

    @classmethod
    def _cut(
        cls,
        hashes: np.ndarray,
        word_counts: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        size: int,
    ) -> "Passages":
        flat_terms = np.pad(
            (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32), (0, PASSAGE_WORDS)
        )
        windows = np.lib.stride_tricks.sliding_window_view(flat_terms, PASSAGE_WORDS)
        terms = windows[lengths_to_offsets(word_counts)[rows] + starts]
        lengths = np.minimum(word_counts[rows] - starts, size)
        terms[np.arange(PASSAGE_WORDS) >= lengths[:, None]] = _PADDING_TERM
        terms.sort(axis=1)
        return cls(rows, starts, terms)

    def repeats(self) -> np.ndarray:
        """Return a mask of the ``terms`` that duplicate the previous term in their passage."""
        is_duplicate = ~mark_run_starts(self.terms.ravel()).reshape(self.terms.shape)
        is_duplicate[:, 0] = False
        return is_duplicate


@dataclass(frozen=True)
class TermSpace:
    """A space of L2-normalized TF-IDF vectors, restricted to the query vocabulary.

    Attributes:
        idf: Inverse passage frequency of each term.
        columns: Column index of each term. Out-of-vocabulary terms map to column 0, which always
            has zero weight.
    """

    idf: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, queries: Passages, idf: np.ndarray) -> "TermSpace":
        """Build a term space with one column per distinct query term."""
        terms = np.setdiff1d(queries.terms, _PADDING_TERM)
        columns = np.zeros(len(idf), np.int32)
        columns[terms] = np.arange(1, len(terms) + 1)
        return cls(idf, columns)

    def word_weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each word hash."""
        return self.idf[hashes >> np.uint64(64 - TERM_BITS)]

    def vectors(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse matrix with ``PASSAGE_WORDS`` column indices and weights per passage."""
        terms = passages.terms.astype(np.intp)
        duplicate_indices = np.flatnonzero(passages.repeats())
        weights = self.idf.take(terms)
        run_bounds = run_offsets(
            mark_run_starts(duplicate_indices - np.arange(len(duplicate_indices)))
        )
        weights.ravel()[duplicate_indices[run_bounds[:-1]] - 1] *= 1 + np.log(
            np.diff(run_bounds) + 1, dtype=np.float32
        )
        weights.ravel()[duplicate_indices] = 0
        weights /= _row_norms(weights)[:, None]
        columns = self.columns.take(terms)
        weights *= columns > 0
        return columns, weights


@dataclass(frozen=True)
class LatentIndex:
    """An index of query passages projected into a latent space.

    Attributes:
        space: TF-IDF term space.
        basis: Projection matrix into the latent space, with one row per column of ``space``.
        probes: Latent query vectors, scaled so that a query's own text has cosine 1.
    """

    space: TermSpace
    basis: np.ndarray
    probes: np.ndarray

    @classmethod
    def of(
        cls,
        queries: Passages,
        space: TermSpace,
        singular_vectors: np.ndarray,
        values: np.ndarray,
    ) -> "LatentIndex":
        """Project the queries, given the right singular vectors and the singular values.

        ``values`` must be scaled so that 1 corresponds to a single query. Components with larger
        values come from words common to many passages, and are scaled down to that level so that
        they don't dominate the cosine.
        """
        basis = np.ascontiguousarray(
            singular_vectors / np.maximum(values, 1), np.float32
        )
        query_vectors = _project(*space.vectors(queries), basis)
        squared_norms = np.maximum(
            np.einsum("ij,ij->i", query_vectors, query_vectors), np.float32(1e-30)
        )
        return cls(space, basis, query_vectors / squared_norms[:, None])

    def search(self, passages: Passages, min_cosines: np.ndarray) -> list[np.ndarray]:
        """Return passage indices, query indices and cosines of pairs that reach ``min_cosines``."""
        rows, columns, weights = _compact_rows(*self.space.vectors(passages))
        latent = _project(columns, weights, self.basis)
        passage_norms = _row_norms(latent)
        query_norm_bounds = _row_norms(self.probes) * _TOLERANCE_FACTOR
        order = np.argsort(passage_norms)
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for start in range(0, len(order), _PASSAGE_BATCH_SIZE):
            chunk = order[start : start + _PASSAGE_BATCH_SIZE]
            # Prune queries by Cauchy-Schwarz: a dot product is at most the product of the norms.
            candidate_queries = np.flatnonzero(
                passage_norms[chunk[-1]] * query_norm_bounds >= min_cosines
            )
            cosines = latent[chunk] @ self.probes[candidate_queries].T
            hit_indices = np.flatnonzero(cosines >= min_cosines[candidate_queries])
            passage_indices, query_indices = np.divmod(
                hit_indices, len(candidate_queries)
            )
            hits.append(
                (
                    rows[chunk[passage_indices]],
                    candidate_queries[query_indices],
                    cosines.take(hit_indices),
                )
            )
        return list(map(np.concatenate, zip(*hits)))


def compute_corpus_stats(corpus: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the smoothed passage-level IDF and the hashed shingle counts of ``text``."""

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        term_counts = np.zeros(_PADDING_TERM + 2, np.int64)
        shingle_counts = np.zeros(1 << _SHINGLE_HASH_BITS, np.int64)
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            hashes = words.hashes()
            passages = Passages.of_corpus(hashes, words.counts)
            np.add.at(
                term_counts, passages.terms.take(np.flatnonzero(~passages.repeats())), 1
            )
            term_counts[-1] += len(passages.rows)
            np.add.at(shingle_counts, _hash_shingles(hashes, words.counts)[0], 1)
        yield np.append(term_counts, shingle_counts)

    counts = sum_partition_arrays(
        corpus, count_partition, (_PADDING_TERM + 2 + (1 << _SHINGLE_HASH_BITS),)
    )
    return _compute_idf(counts[: _PADDING_TERM + 2]), counts[
        _PADDING_TERM + 2 :
    ].astype(np.float32)


def compute_passage_weights(corpus: DataFrame, shingle_counts: np.ndarray) -> DataFrame:
    """Return the ``terms`` and weights (``shares``) of all passages of ``text``, several per row.

    A heavily duplicated text would become a dominant component and be down-weighted like a stop
    word, along with any query it contains. Each passage is therefore weighted by the inverse count
    of its most frequent shingle, so duplicates count as one in total, even if edited or shifted.
    """
    # Unrelated shingles collide in the same bucket, so only counts above the baseline are duplicates.
    baseline_count = 1 + np.median(shingle_counts)

    def weight_passages(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            hashes = words.hashes()
            passages = Passages.of_corpus(hashes, words.counts)
            shingles, offsets = _hash_shingles(hashes, words.counts)
            starts = offsets[passages.rows] + passages.starts
            ends = np.minimum(
                starts + PASSAGE_WORDS - _SHINGLE_WORDS + 1, offsets[passages.rows + 1]
            )
            bounds = np.column_stack([starts, ends]).ravel()
            max_counts = np.maximum.reduceat(
                np.pad(shingle_counts[shingles], (0, 1)), bounds
            )[::2]
            passage_weights = (
                np.ceil(
                    baseline_count
                    / np.maximum(max_counts, baseline_count)
                    / _WEIGHT_QUANTIZATION_STEP
                )
                * _WEIGHT_QUANTIZATION_STEP
            )
            yield _serialize_rows(passages.terms), _serialize_rows(
                passage_weights.astype(np.float32)
            )

    return map_batches(corpus, weight_passages, "terms binary, shares binary")


def adjust_idf_for_duplicates(
    idf: np.ndarray, weighted: DataFrame
) -> tuple[np.ndarray, float]:
    """Raise the IDF of terms that are frequent only because of duplicates.

    Such terms get their IDF over ``weighted``, the output of ``compute_passage_weights``.
    Returns the adjusted IDF and the total passage weight.
    """

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        counts = np.zeros(_PADDING_TERM + 2)
        for passages, passage_weights in _deserialize_passages(batches):
            positions = np.flatnonzero(~passages.repeats())
            passage_weights = passage_weights.astype(np.float64)
            np.add.at(
                counts,
                passages.terms.ravel()[positions],
                passage_weights[positions // PASSAGE_WORDS],
            )
            counts[-1] += passage_weights.sum()
        yield counts

    counts = sum_partition_arrays(weighted, count_partition, (_PADDING_TERM + 2,))
    return np.maximum(idf, _compute_idf(counts)), float(counts[-1])


def _compute_idf(counts: np.ndarray) -> np.ndarray:
    """Compute IDF from per-term passage counts. The last element is the total passage count."""
    idf = np.log(_MIN_IDF * (1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32)
    idf[_PADDING_TERM] = 0
    return idf


def fit_index(
    weighted: DataFrame, total: float, queries: Passages, idf: np.ndarray, rank: int
) -> LatentIndex:
    """Fit the latent space to the corpus passages and the queries, weighting both sets equally.

    ``weighted`` is the output of ``compute_passage_weights`` and ``total`` is its total weight.
    """
    spark = weighted.sparkSession
    space = TermSpace.of(queries, idf)

    def serialize_matrix(columns: np.ndarray, weights: np.ndarray) -> Columns:
        _, columns, weights = _compact_rows(columns, weights)
        num_empty = np.count_nonzero(weights[:, 0] == 0)
        return [_serialize_rows(array[num_empty:]) for array in (columns, weights)]

    def vectorize_passages(batches: Batches) -> Iterator[Columns]:
        for passages, passage_weights in _deserialize_passages(batches):
            columns, weights = space.vectors(passages)
            yield serialize_matrix(columns, weights * np.sqrt(passage_weights)[:, None])

    columns, weights = space.vectors(queries)
    with Scratch(spark) as scratch:
        matrix = scratch.store(
            map_batches(weighted, vectorize_passages, "columns binary, weights binary")
        )
        query_scale = np.float32(np.sqrt(max(total / len(columns), 1)))
        query_table = pa.table(
            serialize_matrix(columns, weights * query_scale), names=matrix.columns
        )
        matrix = matrix.union(
            spark.createDataFrame(query_table, matrix.schema).coalesce(1)
        )
        singular_vectors, singular_values = randomised_svd(
            matrix, int(space.columns.max()) + 1, rank
        )
    return LatentIndex.of(
        queries, space, singular_vectors, singular_values / query_scale
    )


def randomised_svd(
    matrix: DataFrame, width: int, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading right singular vectors and singular values of a tall sparse matrix.

    The Gram matrix A^T A is aggregated once over all rows, and each iteration multiplies it by a
    thin sketch across the cluster. Only the sketch, of ``width`` rows, is broadcast and collected.

    Args:
        matrix: Sparse matrix with ``PASSAGE_WORDS`` 32-bit ``columns`` and ``weights`` per row,
            serialized as binary. One value may contain several matrix rows.
        width: Number of matrix columns.
        rank: Maximum number of singular vectors to return.
    """
    sketch = np.random.default_rng(_SEED).standard_normal((width, rank + _OVERSAMPLING))
    with Scratch(matrix.sparkSession) as scratch:
        strips = scratch.store(compute_gram_strips(matrix, PASSAGE_WORDS, width))
        for _ in range(_POWER_ITERATIONS + 2):
            orthonormal_basis = np.linalg.qr(sketch).Q
            sketch = multiply_gram(strips, orthonormal_basis.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(orthonormal_basis.T @ sketch)
    singular_vectors = orthonormal_basis @ eigenvectors[:, ::-1][:, :rank]
    return singular_vectors.astype(np.float32), np.sqrt(
        np.maximum(eigenvalues[::-1][:rank], 0)
    )


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _project(columns: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply a sparse matrix by a dense one, in chunks that fit in the CPU cache."""
    latent = np.empty((len(columns), 1, basis.shape[1]), np.float32)
    chunk_starts = np.arange(0, len(columns), 32)
    row_lengths = PASSAGE_WORDS - (weights != 0)[:, ::-1].argmax(axis=1)
    for start, max_length in zip(
        chunk_starts.tolist(), np.maximum.reduceat(row_lengths, chunk_starts).tolist()
    ):
        chunk = slice(start, start + 32)
        term_vectors = basis.take(columns[chunk, :max_length], axis=0)
        np.matmul(weights[chunk, None, :max_length], term_vectors, out=latent[chunk])
    return latent[:, 0]


def _compact_rows(columns: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Sort sparse rows by ascending nonzero count and move each row's padding to the end.

    Returns the original row indices, followed by the reordered columns and weights.
    """
    is_nonzero = weights != 0
    source_indices = np.flatnonzero(is_nonzero)
    row_lengths = np.einsum("ij->i", is_nonzero.view(np.int8))
    order = np.argsort(row_lengths, kind="stable")
    row_offsets = np.empty_like(order)
    row_offsets[order] = np.arange(len(order)) * PASSAGE_WORDS
    target_indices = concat_ranges(row_offsets, row_lengths.astype(np.int64))
    compacted = [np.zeros_like(columns), np.zeros_like(weights)]
    for target, source in zip(compacted, (columns, weights)):
        target.ravel()[target_indices] = source.take(source_indices)
    return [order, *compacted]


def _serialize_rows(rows: np.ndarray) -> pa.Array:
    offsets = np.append(np.arange(0, len(rows), _PASSAGES_PER_VALUE), len(rows))
    return to_binary_array(rows.ravel(), offsets * rows[:1].nbytes)


def _deserialize_passages(batches: Batches) -> Iterator[tuple[Passages, np.ndarray]]:
    for batch in split_batches(batches, "terms"):
        terms = (
            unpack_binary_array(batch["terms"])[0]
            .view(np.int32)
            .reshape(-1, PASSAGE_WORDS)
        )
        passage_weights = unpack_binary_array(batch["shares"])[0].view(np.float32)
        yield Passages(
            np.arange(len(terms)), np.zeros(len(terms), np.int64), terms
        ), passage_weights


def _hash_shingles(
    hashes: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every shingle and each text's offset into that array.

    A non-empty text shorter than ``_SHINGLE_WORDS`` produces a single shingle.
    """
    padded_offsets = lengths_to_offsets(word_counts + _SHINGLE_WORDS)
    shingles = padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    for shift in range(1, _SHINGLE_WORDS):
        shingles = shingles[:-1] * GOLDEN_RATIO + padded_hashes[shift:]
    num_shingles = np.maximum(word_counts - _SHINGLE_WORDS + 1, word_counts > 0)
    shingles = shingles[concat_ranges(padded_offsets[:-1], num_shingles)] >> np.uint64(
        64 - _SHINGLE_HASH_BITS
    )
    return shingles.view(np.int64), lengths_to_offsets(num_shingles)
