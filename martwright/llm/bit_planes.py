"""Exact integer inner products using the Method of Four Russians.

Vectors are stored as two's complement bit planes, sign bit first. Each plane has one byte per
group of eight dimensions. That byte is a bitmask selecting a subset of the group, and each
anchor's sums over all 256 subsets are precomputed. An inner product then takes one table lookup
per byte and a shift between planes, with no multiplication.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 8


def to_planes(vectors: np.ndarray, num_planes: int) -> np.ndarray:
    """Pack integer vectors into a byte array indexed by vector, plane and group."""
    planes = (
        ((vectors >> bit) & 1).astype(bool) for bit in reversed(range(num_planes))
    )
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in planes], axis=1
    )


def from_planes(packed: np.ndarray) -> np.ndarray:
    """Invert ``to_planes``, returning vectors zero-padded to a multiple of ``GROUP_SIZE``."""
    sign, *planes = np.unpackbits(packed, axis=2, bitorder="little").transpose(1, 0, 2)
    vectors = -sign.astype(np.int64)
    for plane in planes:
        vectors = 2 * vectors + plane
    return vectors


class SubsetSums:
    """Lookup tables of each anchor's component sums over every subset of every group.

    Anchors are stored along the last axis, in the smallest dtype that fits their sums, so a single
    lookup covers all of them.
    """

    def __init__(self, anchors: np.ndarray) -> None:
        self.largest = int(np.abs(anchors).sum(axis=1).max())
        by_group = anchors.T.reshape(-1, GROUP_SIZE, 1, len(anchors)).astype(
            _smallest_int_dtype(self.largest)
        )
        self.tables = np.zeros(
            (len(by_group), 1 << GROUP_SIZE, len(anchors)), by_group.dtype
        )
        for bit in range(GROUP_SIZE):
            self.tables[:, 1 << bit : 2 << bit] = (
                self.tables[:, : 1 << bit] + by_group[:, bit]
            )

    def scores(self, packed: np.ndarray) -> np.ndarray:
        """Compute inner products, with one row per packed vector and one column per anchor."""
        sign, *planes = packed.transpose(1, 2, 0)
        total = -self._plane_sums(sign).astype(
            _smallest_int_dtype(self.largest << len(planes))
        )
        for plane in planes:
            total <<= 1
            total += self._plane_sums(plane)
        return total

    def _plane_sums(self, plane: np.ndarray) -> np.ndarray:
        sums = self.tables[0].take(plane[0], axis=0)
        for table, subsets in zip(self.tables[1:], plane[1:]):
            sums += table.take(subsets, axis=0)
        return sums


def _smallest_int_dtype(magnitude: int) -> type:
    return next(
        (t for t in (np.int16, np.int32) if magnitude <= np.iinfo(t).max), np.int64
    )
