"""Hamming-distance search using the general pigeonhole principle (Qin et al., 2018).

Split the 64 bits into partitions and assign each a search radius, where -1 skips the partition. If
the sum of (radius + 1) over all partitions equals distance + 1, any fingerprint within that
distance of a query is within the radius in at least one partition. Radii are chosen per query, so
each query can avoid the partitions where its bit pattern is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np

from martwright.llm import arrays

FINGERPRINT_BITS = 64

# Partitions are split into sections of at most this many bits, each with an exact histogram.
SECTION_BITS = 11

# Approximate cost of sending one probe, relative to verifying one candidate.
PROBE_COST = 4


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    as_bytes = np.ascontiguousarray(fingerprints, "<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


@dataclass(frozen=True)
class PartitionLayout:
    """Assignment of fingerprint bit positions to partitions."""

    partitions: tuple[tuple[int, ...], ...]

    @classmethod
    def by_correlation(
        cls, cooccurrence: np.ndarray, num_rows: int, num_partitions: int
    ) -> PartitionLayout:
        """Build a layout that groups correlated bits, given their pairwise co-occurrence counts.

        This keeps the partitions as independent as possible, so a query with a frequent value in
        one partition is still selective in another.
        """
        mean = np.diag(cooccurrence) / max(num_rows, 1)
        std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
        covariance = cooccurrence / max(num_rows, 1) - np.outer(mean, mean)
        abs_corr = (
            np.abs(covariance) / np.outer(std, std) * (1 - np.eye(FINGERPRINT_BITS))
        )
        unassigned = list(range(FINGERPRINT_BITS))
        partitions = []
        for size in map(len, np.array_split(unassigned, num_partitions)):
            group = [
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
                )
            ]
            while len(group) < size:
                group.append(
                    unassigned.pop(
                        abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax()
                    )
                )
            partitions.append(tuple(group))
        return cls(tuple(partitions))

    @property
    def sections(self) -> list[tuple[int, tuple[int, ...]]]:
        """The partition index and bit positions of each section."""
        return [
            (partition, bits[start : start + SECTION_BITS])
            for partition, bits in enumerate(self.partitions)
            for start in range(0, len(bits), SECTION_BITS)
        ]

    def section_values(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Extract each section's bits from every fingerprint, packed into an integer."""
        matrix = to_bit_matrix(fingerprints)
        return [
            matrix[:, bits] @ (1 << np.arange(len(bits))) for _, bits in self.sections
        ]

    def slots(
        self, fingerprints: np.ndarray, partition: int, radius: int = 0
    ) -> np.ndarray:
        """Return bucket keys for partition values within ``radius``, one row per fingerprint."""
        bits = self.partitions[partition]
        masked = fingerprints & np.uint64(sum(1 << bit for bit in bits))
        return arrays.chain(
            masked[:, None] ^ _flip_masks(bits, radius), np.uint64(partition)
        )


class ProbePlanner:
    """Chooses search radii for each query from per-section value histograms."""

    def __init__(
        self, layout: PartitionLayout, histograms: np.ndarray, distance: int
    ) -> None:
        self.layout = layout
        self.distance = distance
        self.rows = max(histograms[0].sum(), 1)
        values = np.arange(1 << SECTION_BITS, dtype=np.uint16)
        distances = np.bitwise_count(values[:, None] ^ values)
        # shares[section, value, d] is the fraction of fingerprints at distance d from that value.
        self.shares = np.stack(
            [(histograms / self.rows) @ (distances == d) for d in range(distance + 1)],
            axis=2,
        )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe cost by partition, query and radius (starting at -1)."""
        num_distances = self.distance + 1
        probs = np.zeros(
            (len(self.layout.partitions), len(fingerprints), num_distances)
        )
        probs[:, :, 0] = 1
        sections = zip(
            self.layout.sections, self.shares, self.layout.section_values(fingerprints)
        )
        for (partition, _), table, values in sections:
            # Section distances add up and are assumed independent, so convolve their distributions.
            prev_probs = probs[partition].copy()
            section_probs = table[values]
            for d in range(num_distances):
                probs[partition, :, d] = (
                    prev_probs[:, : d + 1] * section_probs[:, d::-1]
                ).sum(axis=1)
        probe_counts = [
            [comb(len(bits), d) for d in range(num_distances)]
            for bits in self.layout.partitions
        ]
        cost_by_distance = (
            self.rows * probs + PROBE_COST * np.array(probe_counts, float)[:, None, :]
        )
        return np.pad(cost_by_distance.cumsum(axis=2), ((0, 0), (0, 0), (1, 0)))

    def radii(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost radii that guarantee full recall, by partition and query."""
        return allocate_budget(self.costs(fingerprints)) - 1

    def expected_probes(self) -> int:
        """Estimate the total probe count by extrapolating from pseudorandom fingerprints."""
        radii = self.radii(arrays.mix64(np.arange(1, 65, dtype=np.uint64)))
        sample_probe_count = sum(
            comb(len(bits), d)
            for bits, partition_radii in zip(self.layout.partitions, radii.tolist())
            for radius in partition_radii
            for d in range(radius + 1)
        )
        return int(self.rows) * sample_probe_count // radii.shape[1]

    def probes(
        self, fingerprints: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield probe keys and their query indices in batches of about ``batch_size``."""
        for partition, radii in enumerate(self.radii(fingerprints)):
            for radius in np.unique(radii[radii >= 0]).tolist():
                queries = np.flatnonzero(radii == radius)
                probes_per_query = len(
                    _flip_masks(self.layout.partitions[partition], radius)
                )
                for batch in np.array_split(
                    queries, -(-len(queries) * probes_per_query // batch_size)
                ):
                    bucket_keys = self.layout.slots(
                        fingerprints[batch], partition, radius
                    )
                    yield bucket_keys.ravel(), np.repeat(batch, probes_per_query)


def allocate_budget(costs: np.ndarray) -> np.ndarray:
    """Allocate a budget across partitions at minimum total cost using dynamic programming.

    ``costs[p, q, n]`` is the cost of allocating ``n`` units to partition ``p`` for query ``q``. The
    largest ``n`` is the budget. Returns the allocated units by partition and query.
    """
    _, num_queries, num_options = costs.shape
    prev_units = np.arange(num_options)[:, None] - np.arange(num_options)
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = np.where(
            prev_units >= 0, min_costs[:, prev_units] + cost[:, None, :], np.inf
        )
        choices.append(totals.argmin(axis=2))
        min_costs = totals.min(axis=2)
    remaining = np.full(num_queries, num_options - 1)
    units = []
    for choice in reversed(choices):
        units.append(choice[np.arange(num_queries), remaining])
        remaining = remaining - units[-1]
    return np.stack([remaining, *reversed(units)])


def choose_partition_count(num_rows: int, distance: int) -> int:
    """Return the lowest-cost partition count for ``num_rows`` uniformly distributed fingerprints.

    Fewer, wider partitions need more probes, but each probe returns fewer false positives. The
    count is capped so that each partition has a radius of about 1, which still lets a query skip
    a partition where it would hit a hot bucket.
    """

    def estimate_cost(num_partitions: int) -> float:
        widths = np.array(
            [
                len(bits)
                for bits in np.array_split(range(FINGERPRINT_BITS), num_partitions)
            ]
        )
        probe_counts = [
            [0, *(comb(width, d) for d in range(distance + 1))] for width in widths
        ]
        cost_per_probe = PROBE_COST + num_rows / 2.0**widths
        costs = np.cumsum(probe_counts, axis=1, dtype=float) * cost_per_probe[:, None]
        return costs[
            np.arange(num_partitions), allocate_budget(costs[:, None, :])[:, 0]
        ].sum()

    return min(
        range(1, min(max(distance // 2 + 1, 2), FINGERPRINT_BITS) + 1),
        key=estimate_cost,
    )


@cache
def _flip_masks(bits: tuple[int, ...], radius: int) -> np.ndarray:
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)
