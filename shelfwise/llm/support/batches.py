"""Helpers for passing Arrow data between Spark and NumPy kernels in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shelfwise.llm.support.arrays import lengths_to_offsets

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

MAX_BATCH_BYTES = 1 << 20

# Added to each row's text size, so that batches of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``kernel`` over each partition. The kernel must yield columns in ``schema`` order."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            arrays = [
                _typed(*pair) for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # The worker is reused by other tasks, which may need the memory outside Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, spark_schema)


def make_text_udf(
    kernel: Callable[[pa.Array], np.ndarray | pa.Array | list],
    return_type: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a kernel that returns one value per text in a batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = [
            _typed(kernel(texts[rows]), arrow_type)
            for rows in _slice_by_bytes(texts, max_bytes)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # Prevents the optimizer from re-evaluating the kernel for each reference to its result.
    return arrow_udf(apply_kernel, spark_type).asNondeterministic()


def split_batches(
    batches: Batches, column: str = "text", max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of a string or binary column. Values are not split."""
    for batch in batches:
        for rows in _slice_by_bytes(batch[column], max_bytes):
            yield batch[rows]


def pool_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer consecutive batch slices into lists that hold about ``max_bytes`` of ``column``."""
    buffered, buffered_bytes = [], 0
    for batch in split_batches(batches, column, min(max_bytes, MAX_BATCH_BYTES)):
        buffered.append(batch)
        buffered_bytes += len(
            unpack_binary_array(batch[column])[0]
        ) + _ROW_OVERHEAD_BYTES * len(batch)
        if buffered_bytes >= max_bytes:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans a batch boundary."""
    buffered = []
    for batch in filter(len, batches):
        if buffered:
            key_matches = [
                batch[key].to_numpy() == buffered[-1][key][-1].as_py() for key in keys
            ]
            boundary = int(np.logical_and.reduce(key_matches).sum())
            if boundary < len(batch):
                yield pa.concat_batches([*buffered, batch[:boundary]])
                buffered, batch = [], batch[boundary:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data_buffer = values.buffers()
    if data_buffer is None or not len(values):
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and byte offsets. Inverse of ``unpack_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_byte_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    counts: np.ndarray | None = None,
) -> pa.Array:
    """Gather each ``data[start:end]`` as bytes, joining ``counts`` ranges per row if given."""
    view = memoryview(data)
    joined = b"".join(
        [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    offsets = lengths_to_offsets(ends - starts) * data.itemsize
    row_boundaries = slice(None) if counts is None else lengths_to_offsets(counts)
    return to_binary_array(np.frombuffer(joined, np.uint8), offsets[row_boundaries])


def to_struct_lists(lengths: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build one list of structs per row from the list lengths and each field's flat values."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), structs
    )


def flatten_struct_lists(lists: pa.Array, *fields: str) -> list[np.ndarray]:
    """Return each struct's row index, then the named fields. Inverse of ``to_struct_lists``."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    structs = lists.flatten()
    row_indices = np.repeat(np.arange(len(lists)), lengths)
    return [
        row_indices,
        *(structs.field(name).to_numpy().astype(np.int64) for name in fields),
    ]


def slices_by_size(
    sizes: np.ndarray, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices whose ``sizes`` sum to about ``max_bytes`` each."""
    byte_offsets = lengths_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def _slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slices_by_size(np.diff(unpack_binary_array(values)[1]), max_bytes)


def _typed(column: np.ndarray | pa.Array | list, arrow_type: pa.DataType) -> pa.Array:
    return (
        column.cast(arrow_type)
        if isinstance(column, pa.Array)
        else pa.array(column, arrow_type)
    )
