"""NumPy helpers for hashing and ragged arrays.

A ragged array is a flat array plus offsets, called *bounds*: item ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to bounds with a prefix sum."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent item index for each position in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each item."""
    return np.diff(lengths_to_bounds(values)[bounds])


def counts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each item."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def equal_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def true_runs(
    mask: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values, starting a new run at each break."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    if breaks is not None:
        continues_run[:-1] &= ~breaks
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def chunk_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive ranges whose sizes exceed ``limit`` by at most one item."""
    chunk_bounds = equal_run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist()
    return list(zip(chunk_bounds, chunk_bounds[1:]))


def sliding_integers(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Read a zero-padded ``width``-byte integer at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def leading_bytes(
    integers: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight leading bytes of each span from the output of ``sliding_integers``."""
    return integers[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    integers = sliding_integers(data)
    lengths = ends - starts
    hashes = mix64(
        leading_bytes(integers, starts, lengths)
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        num_extra_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, num_extra_chunks)
        offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = leading_bytes(
            integers, starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        chunks = mix64(chunks ^ mix64(hashes[span_ids] + offsets.astype(np.uint64)))
        hashes[long_spans] = np.add.reduceat(
            chunks, lengths_to_bounds(num_extra_chunks)[:-1]
        )
    return hashes


def digests(strings: Iterable[bytes]) -> pa.Array:
    """Return each string's SHA-256 digest, truncated to 128 bits, for use as a join key."""
    return pa.array(
        [hashlib.sha256(string).digest()[:16] for string in strings], pa.binary()
    )


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return the bytes of each span."""
    raw_bytes = data.tobytes()
    return [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode a ragged numeric array as an Arrow binary column with one item's raw bytes per row."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary column into flat values and bounds. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
