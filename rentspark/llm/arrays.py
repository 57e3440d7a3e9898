"""Array helpers for the work inside tasks.

Lists of unequal length are held flat: all their values in a row, and `bounds`, where list `i` runs from `bounds[i]`
to `bounds[i + 1]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# So many bytes, and the arrays derived from them, fit the processor's cache.
_CHUNK_BYTES = 1 << 15

# An odd number without a pattern in its bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binaries without nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each list's values as raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of Arrow lists; a null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Flat lists as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all these ranges in a row."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, as sorted intervals that do not touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` values in a row, by doubling the width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def overlapping_chunks(data: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Short overlapping pieces of `data` that hold each of its windows of `width` exactly once."""
    for start in range(0, len(data) - width + 1, _CHUNK_BYTES):
        yield data[start : start + _CHUNK_BYTES + width - 1]


def slices_by_size(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Cut a row of lists into slices that hold at most `size` values, not counting their last list."""
    cuts = [*run_starts(bounds[:-1] // size).tolist(), len(bounds) - 1]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def window_hashes(
    data: np.ndarray, width: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """64-bit hashes of the windows of `width` bytes, 8 at least, that begin at `starts`; by default of all."""
    count = max(len(data) - width + 1, 0)
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    hashes = np.uint64(width)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = (words[offset : offset + count][starts] ^ hashes) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    hashes *= _HASH_MULTIPLIER
    return hashes ^ (hashes >> 32)
