"""Skew-resistant joins, row indexing and aggregation."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from shelfwise.llm.support.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    unpack_binary_array,
)
from shelfwise.llm.support.scratch import Scratch

ROWS_PER_SALT_BUCKET = 256

# Any key outside the 100,000 most frequent accounts for less than 1/100,000 of the rows.
MAX_HEAVY_KEYS = 100_000
MAX_BROADCAST_ROWS = 500_000

_SLICE_VALUES = 1 << 14
_ROW_BITS = 33
_BITS_PER_KEY = 3


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of narrow rows, and add a broadcast hint if it is small."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def sieve(
    rows: DataFrame, keys: DataFrame, words: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and non-matches, without shuffling them.

    The keys are broadcast as a Bloom filter of at most ``words`` 64-bit words. The more keys
    share a word, the more false positives the first DataFrame contains.
    """
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), words)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = mask.bitwiseAND(col("_bits")).eqNullSafe(mask)
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    size_column: str,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Inner-join rows to per-key attributes, spreading heavy keys across salt buckets.

    Args:
        rows: The potentially skewed side. It is scanned once.
        groups: A materialized table with one row per key.
        on: The join key columns.
        size_column: The column of ``groups`` that holds each key's row count.
        salt_columns: The columns of ``rows`` hashed to assign a row's salt bucket.

    Returns:
        The columns of both sides and ``lane``, the salt bucket.
    """
    keys = list(on)
    required_buckets = least(
        ceil(col(size_column) / ROWS_PER_SALT_BUCKET), lit(get_shuffle_partitions(rows))
    )
    heavy_keys = broadcast(
        groups.filter(col(size_column) > ROWS_PER_SALT_BUCKET)
        .select(*keys, size_column)
        .orderBy(desc(size_column), *keys)
        .limit(MAX_HEAVY_KEYS)
        .select(*keys, required_buckets.alias("lanes"))
    )
    num_buckets = coalesce("lanes", lit(1))
    # Hashing the partition id spreads out rows that are identical in every column.
    salt = pmod(xxhash64(*salt_columns, spark_partition_id()), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_rows = (
        rows.join(heavy_keys, keys, "left").withColumn("lane", salt).drop("lanes")
    )
    replicated_groups = (
        groups.join(heavy_keys, keys, "left")
        .withColumn("lane", all_salts)
        .drop("lanes")
    )
    return salted_rows.join(replicated_groups, [*keys, "lane"])


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Add ``number``, a zero-based row index in a total order, avoiding a single-task window."""
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = scratch.store(
        sorted_rows.withColumn("number", monotonically_increasing_id())
    )
    with_partition = with_ids.withColumn("part", shiftright("number", _ROW_BITS))
    offsets, preceding_rows = [], 0
    for partition_id, count in sorted(with_partition.groupBy("part").count().collect()):
        offsets.append((partition_id, preceding_rows - (partition_id << _ROW_BITS)))
        preceding_rows += count
    lookup = broadcast(
        df.sparkSession.createDataFrame(offsets, "part long, shift long")
    )
    indexed = with_partition.join(lookup, "part").withColumn(
        "number", col("number") + col("shift")
    )
    return indexed.drop("part", "shift")


def sum_partition_arrays(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute the element-wise sum of the arrays that ``kernel`` yields for each partition.

    Partial sums are shuffled in slices, so the driver collects only one array of ``shape``.
    """
    size = int(np.prod(shape))
    num_slices = -(-size // _SLICE_VALUES)

    def serialize_slices(slice_ids: np.ndarray, values: np.ndarray) -> Columns:
        return slice_ids, to_binary_array(
            values, np.arange(len(slice_ids) + 1) * _SLICE_VALUES * 8
        )

    def sum_slices(batches: Batches) -> np.ndarray:
        total = np.zeros((num_slices, _SLICE_VALUES))
        for batch in batches:
            values = (
                unpack_binary_array(batch["values"])[0]
                .view(np.float64)
                .reshape(-1, _SLICE_VALUES)
            )
            for slice_id, row in zip(batch["place"].to_pylist(), values):
                total[slice_id] += row
        return total

    def emit_nonzero_slices(total: np.ndarray) -> Iterator[Columns]:
        slice_ids = np.flatnonzero(total.any(axis=1))
        if slice_ids.size:
            yield serialize_slices(slice_ids, total[slice_ids].ravel())

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(num_slices * _SLICE_VALUES)
        for array in kernel(batches):
            total[:size] += array.ravel()
        return emit_nonzero_slices(total.reshape(num_slices, _SLICE_VALUES))

    schema = "place int, values binary"
    partial_sums = map_batches(df, sum_partition, schema).repartition("place")
    merged = map_batches(
        partial_sums, lambda batches: emit_nonzero_slices(sum_slices(batches)), schema
    )
    return sum_slices(merged.toArrow().to_batches()).ravel()[:size].reshape(shape)
