"""NumPy and Arrow helpers for hashes and ragged arrays.

A ragged array is stored as flat ``values`` plus offsets (``bounds``): list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class DistinctValues(NamedTuple):
    """Sorted distinct ``values``, their ``first`` input indices, and inverse indices, ``codes``."""

    values: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine each pair of values into one order-sensitive hash."""
    return mix64(earlier * GOLDEN_GAMMA + later)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of ``hashes``; see ``sort_hashes``."""
    return sort_hashes(hashes)[0]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable ``argsort`` and the sorted hashes. Fast when their high bits differ.

    Indices are packed into the low bits so that a plain sort can be used. A second, stable sort
    fixes any hashes left out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    presorted = hashes[order]
    if (presorted[1:] < presorted[:-1]).any():
        correction = np.argsort(presorted, kind="stable")
        return order[correction], presorted[correction]
    return order, presorted


def distinct(hashes: np.ndarray) -> DistinctValues:
    """Dictionary-encode ``hashes``, assigning codes in ascending hash order."""
    order, sorted_hashes = sort_hashes(hashes)
    is_run_start = mark_run_starts(sorted_hashes)
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    starts = np.flatnonzero(is_run_start)
    return DistinctValues(sorted_hashes[starts], order[starts], codes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_keys`` and whether it is present."""
    indices = np.searchsorted(sorted_keys, values)
    if not len(sorted_keys):
        return indices, np.zeros(len(values), bool)
    return indices, sorted_keys.take(indices, mode="clip") == values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack each list into an Arrow binary value, which Spark transfers as opaque bytes."""
    item_offsets = np.array([0, len(values)]) if bounds is None else bounds
    byte_offsets = pa.array(item_offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(item_offsets) - 1, [None, byte_offsets, data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and list offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def make_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from fields in ``dtype`` order; all but the first may be scalars."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records
