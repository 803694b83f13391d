"""NumPy helpers for ragged arrays, stored as flat values split into segments by an offsets array starting at 0."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively to well-distributed 64-bit values, using the SplitMix64 constants."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For large integer arrays, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_start_mask(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative integer array, and each element's index into them.

    Positions are packed into the low bits when they fit, because a direct sort is several times faster than argsort.
    """
    index_bits = len(values).bit_length()
    if index_bits > 31 or index_bits + int(values.max(initial=0)).bit_length() > 63:
        return np.unique(values, return_inverse=True)
    packed = values << index_bits
    packed |= np.arange(len(values), dtype=np.int32)
    packed.sort()
    order = packed & (1 << index_bits) - 1
    packed >>= index_bits
    is_run_start = run_start_mask(packed)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return packed.compress(is_run_start), inverse


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start <= i < start + length``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def portions(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield batches of consecutive segments with at most ``max_size`` values. A larger segment gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and offsets. Nulls are treated as empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0)
    return np.asarray(pc.list_flatten(column)), lengths_to_offsets(np.asarray(lengths))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each segment as raw bytes, which Spark shuffles and stores much more cheaply than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_blobs(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string column into values and offsets. Nulls are treated as empty."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    if not len(combined):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    filled = pc.fill_null(combined.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, filled.offset + len(filled) + 1)[
        filled.offset :
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``to_blobs``, but encode mostly small non-negative integers as big-endian varints of seven bits per byte.

    The high bit is a continuation flag, set on every byte of a value except the last.
    """
    lengths = np.ones(len(values), np.uint8)
    overflow_indices = [np.flatnonzero(values > 127)]
    while len(indices := overflow_indices[-1]):
        lengths[indices] += 1
        overflow_indices.append(
            indices[values[indices] >> 7 * len(overflow_indices) > 127]
        )
    starts = lengths_to_offsets(lengths)
    data = np.empty(starts[-1], np.uint8)
    data[starts[1:] - 1] = values.astype(np.uint8) & 127
    for byte_rank, indices in enumerate(overflow_indices, start=1):
        data[starts[indices + 1] - 1 - byte_rank] = (
            values[indices] >> 7 * byte_rank & 127 | 128
        )
    return to_blobs(data, starts[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by ``to_varints`` into values and offsets. Nulls are treated as empty."""
    data, byte_offsets = from_blobs(column, np.uint8)
    values = data[data < 128].astype(np.int64)
    continuations = np.flatnonzero(data > 127)
    value_indices = continuations - np.arange(len(continuations))
    runs = run_offsets(value_indices)
    byte_ranks = np.repeat(runs[1:], np.diff(runs)) - np.arange(len(continuations))
    np.add.at(
        values,
        value_indices,
        (data[continuations] & 127).astype(np.int64) << 7 * byte_ranks,
    )
    return values, byte_offsets - np.searchsorted(continuations, byte_offsets)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress a large integer array with zstd, after byte-shuffling it to group bytes of equal significance."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(8) + pa.compress(
        np.concatenate(byte_planes), "zstd", asbytes=True
    )


def decompress_ints(data: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decompress an array written by ``compress_ints``."""
    length = int.from_bytes(data[:8])
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(memoryview(data)[8:], length * itemsize, "zstd"), np.uint8
    )
    return np.stack(byte_planes.reshape(itemsize, length), axis=1).view(dtype).ravel()
