"""NumPy and Arrow helpers for Spark tasks. A ragged array is stored as flat values plus offsets starting at 0."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Bytes of text that a task processes at a time, which limits its arrays to tens of megabytes.
SLICE_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a ragged array of bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each row of a ragged array as binary, which is much cheaper for Spark to transfer than a list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def iter_chunk_ranges(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of a ragged array with at most ``max_values`` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for start, stop in iter_chunk_ranges(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), max_bytes
        ):
            yield batch.slice(start, stop - start)
    release_freed_memory()


def release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and Arrow and libc would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples. Numeric lists become NumPy arrays, and null lists become empty arrays."""

    def column_to_list(column: pa.Array) -> list:
        if pa.types.is_list(column.type):
            return np.split(column.values.to_numpy(), column.offsets.to_numpy())[1:-1]
        if (
            pa.types.is_integer(column.type) or pa.types.is_boolean(column.type)
        ) and not column.null_count:
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    for batch in batches:
        yield from zip(*map(column_to_list, batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches. This is the inverse of `batches_to_rows`."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition, passing it an iterator of tuples from `batches_to_rows`."""
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to equal-width buckets by their upper 32 bits, so that sorted hashes are also sorted by bucket."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - positions
    values = (
        sliding_uint64(data)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values ^ (remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


def winnow(hashes: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the leftmost minimum hash in each sliding window of ``window_size`` (Schleimer et al., SIGMOD 2003).

    Identical windows select the same relative position wherever they occur. Returns the selected positions in
    ascending order, and for each the start of the first window that selects it.
    """
    window_mins = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        current_size += step
    window_starts = run_offsets(window_mins)[:-1]
    return (window_mins[window_starts] & 0xFFFFFFFF).view(np.int64), window_starts
