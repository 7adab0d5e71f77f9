"""NumPy helpers for ragged arrays: many short sequences stored in one flat array and delimited by ``offsets``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty = np.diff(offsets) > 0
    totals[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=dtype
    )
    return totals


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative integer array and the inverse indices.

    Each value is sorted with its index packed into the low bits, which is several times faster than an argsort.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 63, 0)
    sort_keys = (values >> truncated_bits).astype(np.int64, copy=False)
    sort_keys <<= index_bits
    sort_keys |= np.arange(len(values), dtype=np.int32)
    sort_keys.sort()
    order = sort_keys & (1 << index_bits) - 1
    sort_keys >>= index_bits
    if truncated_bits:
        order = order[np.argsort(values[order], kind="stable")]
        sort_keys = values[order]
    is_start = run_start_mask(sort_keys)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return sort_keys[is_start].astype(values.dtype, copy=False), inverse


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each ``width``-element window within a sequence, and offsets grouping them by sequence."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def stretches(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices, each with a total weight below ``budget`` excluding its last item."""
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // budget).tolist()
    return map(slice, boundaries, boundaries[1:])


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash values with one SplitMix64 step, a bijection on 64-bit integers with full avalanche."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_to_range(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(size)``, preserving order. ``size`` must be at most 2**32."""
    return (
        (hashes >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)
    ).view(np.int64)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list column. Null lists are treated as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def compress_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compress each integer sequence to a byte string. Splitting into byte planes makes small values compress best."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    codec = pa.Codec("zstd")
    chunks = (
        byte_planes[:, start:end].tobytes() for start, end in pairwise(offsets.tolist())
    )
    return np.array(
        [
            len(chunk).to_bytes(4) + codec.compress(chunk, asbytes=True)
            for chunk in chunks
        ],
        object,
    )


def decompress_sequence(data: bytes, dtype: type) -> np.ndarray:
    """Decompress one sequence of ``dtype`` integers produced by :func:`compress_sequences`."""
    byte_planes = np.frombuffer(
        pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd"), np.uint8
    )
    itemsize = np.dtype(dtype).itemsize
    values = np.empty_like(byte_planes)
    for byte_index, plane in enumerate(byte_planes.reshape(itemsize, -1)):
        values[byte_index::itemsize] = plane
    return values.view(dtype)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column. Nulls are treated as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
