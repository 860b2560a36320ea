"""Task-local candidate filters for an exact Jaccard self-join on token sets.

With tokens in a global order, rarest first, two similar sets must share a token in their
*prefixes*, have a similar *length*, and have enough tokens left after the shared *position* (Xiao
et al., 2008). Their bitmaps must also nearly match (Sandes et al., 2017). None of these filters
produces false negatives.

When even prefix tokens are frequent, as in logs and tables, posting lists grow too long. Short sets
are then joined on three-token signatures from a prefix two tokens longer (Wang, Li and Feng, 2012).
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np

from martwright.llm import arrays

# A posting's key is its signature with the set size in the low bits, so sets that pass the length
# filter form a contiguous range of the sorted postings. ``rest`` counts the tokens not skipped.
POSTING_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("line", "i4"), ("size", "i4"), ("rest", "i4")]
    + [("bits_a", "u8"), ("bits_b", "u8")]
)
SIZE_MASK = np.uint64(0xFFFF)

# A joint signature combines JOINT_TOKENS tokens. A set is short enough to use them if a similar set
# can be missing at most FEW_LACKING of its tokens, which bounds the number of signatures.
JOINT_TOKENS, FEW_LACKING = 3, 4

PAIR_BATCH_SIZE = 1 << 16
PROBE_BATCH_SIZE = 1 << 11


class CandidatePairs(NamedTuple):
    """Array indices of each ``probe`` and earlier ``partner`` that passed the filters.

    ``unfinished`` flags probes with more candidates than the quota, and ``needed`` flags the index
    postings those probes may still match.
    """

    probe: np.ndarray
    partner: np.ndarray
    unfinished: np.ndarray
    needed: np.ndarray


def build_ordered_sets(
    tokens: np.ndarray, sizes: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each token list and sort it by ascending frequency (one byte per token).

    Returns the flattened values and their offsets.
    """
    shift = 64 - len(sizes).bit_length()
    sort_keys = np.repeat(np.arange(len(sizes), dtype=np.uint64) << shift, sizes)
    sort_keys |= frequencies.astype(np.uint64) << (shift - 8)
    sort_keys |= tokens >> (72 - shift)
    sorted_tokens = tokens[arrays.argsort_hashes(sort_keys)]
    offsets = arrays.sizes_to_offsets(sizes)
    is_first = arrays.mark_run_starts(sorted_tokens)
    is_first[offsets[:-1][sizes > 0]] = True
    return sorted_tokens[is_first], arrays.sizes_to_offsets(is_first)[offsets]


def build_bitmaps(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a 128-bit bitmap for each non-empty set by toggling one bit per token."""
    bit_masks = np.uint64(1) << (tokens & 63)
    upper = np.bitwise_xor.reduceat(bit_masks * ((tokens >> 6) & 1), offsets[:-1])
    return upper, upper ^ np.bitwise_xor.reduceat(bit_masks, offsets[:-1])


def prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length of each set that guarantees a shared token with any similar set."""
    return sizes - _ceil_multiply(sizes, threshold) + 1


def build_signatures(
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_frequent: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the signatures of each ordered set, returning flattened values and offsets.

    Any two similar sets share a signature: their first common token or, if that token is frequent
    and either set is short, a joint hash of their first few common tokens. The low bits of a
    signature store the number of tokens skipped to produce it.
    """
    sizes = np.diff(offsets)
    prefix_lengths = prefix_sizes(sizes, threshold)
    set_idx = arrays.owners(prefix_lengths)
    position = arrays.concat_ranges(0, prefix_lengths)
    is_single = np.ones(len(set_idx), bool)
    batches = []
    max_short_size = int(FEW_LACKING / max(1 - threshold, Fraction(1, 100)))
    if _ceil_multiply(max_short_size, threshold) >= JOINT_TOKENS:
        is_short = (sizes <= max_short_size) & (
            _ceil_multiply(sizes, threshold) >= JOINT_TOKENS
        )
        is_single = ~(is_short[set_idx] & is_frequent[offsets[set_idx] + position])
        needs_joint = (
            _ceil_multiply(sizes, threshold) <= max_short_size
        ) & is_frequent[offsets[:-1] + prefix_lengths - 1]
        for length in np.unique(prefix_lengths[needs_joint]).tolist():
            sets = np.flatnonzero(needs_joint & (prefix_lengths == length))
            combos = np.array(
                [*combinations(range(length + JOINT_TOKENS - 1), JOINT_TOKENS)]
            )
            is_valid = is_frequent[offsets[sets, None] + combos[:, 0]] & (
                combos[:, -1] < sizes[sets, None]
            )
            row, combo_idx = np.nonzero(is_valid)
            joint_hashes = reduce(
                arrays.chain, tokens[offsets[sets[row]] + combos[combo_idx].T]
            )
            batches.append(
                (sets[row], joint_hashes, combos[combo_idx, -1] - (JOINT_TOKENS - 1))
            )
    batches.append(
        (
            set_idx[is_single],
            tokens[offsets[set_idx] + position][is_single],
            position[is_single],
        )
    )
    set_idx, keys, skip_counts = map(np.concatenate, zip(*batches))
    signatures = posting_keys(keys, skip_counts)[np.argsort(set_idx, kind="stable")]
    return signatures, arrays.sizes_to_offsets(
        np.bincount(set_idx, minlength=len(sizes))
    )


def count_skipped_tokens(signatures: np.ndarray) -> np.ndarray:
    """Return how many tokens each signature skipped, which cannot count towards the overlap."""
    return (signatures & SIZE_MASK).astype(np.int32)


def posting_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build ``POSTING_DTYPE`` keys by packing capped sizes into the low bits of token hashes."""
    return (tokens & ~SIZE_MASK) | np.minimum(sizes.astype(np.uint64), SIZE_MASK)


def sort_postings(postings: np.ndarray) -> np.ndarray:
    """Sort postings by key, as required by ``find_candidates``."""
    return postings.take(np.argsort(np.ascontiguousarray(postings["key"])))


def find_candidates(
    probes: np.ndarray, index: np.ndarray, threshold: Fraction, quota: int
) -> CandidatePairs:
    """Return the first ``quota`` earlier sets that pass the similarity filters for each probe.

    The limit avoids quadratic cost on large clusters of near-duplicates.
    """
    probe_cols, index_cols = (
        {name: side[name].copy() for name in POSTING_DTYPE.names}
        for side in (probes, index)
    )
    size = probe_cols["size"].astype(np.int64)
    remaining = probe_cols["rest"].astype(np.int64)
    overlap = threshold / (1 + threshold)
    max_size = np.maximum(
        remaining * overlap.denominator // overlap.numerator - size, 0
    )
    range_start = np.searchsorted(
        index_cols["key"],
        posting_keys(probe_cols["key"], _ceil_multiply(size, threshold)),
    )
    range_end = np.searchsorted(
        index_cols["key"], posting_keys(probe_cols["key"], max_size), "right"
    )

    def filter_pairs(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total_size = size[i] + index_cols["size"][j]
        bitmap_distance = np.bitwise_count(
            probe_cols["bits_a"][i] ^ index_cols["bits_a"][j]
        )
        bitmap_distance += np.bitwise_count(
            probe_cols["bits_b"][i] ^ index_cols["bits_b"][j]
        )
        passes_bitmap = (
            total_size - bitmap_distance
        ) * overlap.denominator >= total_size * (2 * overlap.numerator)
        i, j = i[passes_bitmap], j[passes_bitmap]
        passes_position = np.minimum(
            remaining[i], index_cols["rest"][j]
        ) >= _ceil_multiply(total_size[passes_bitmap], overlap)
        probe_ids = probe_cols["doc_id"][i]
        index_ids = index_cols["doc_id"][j]
        is_earlier = (index_ids < probe_ids) | (
            (index_ids == probe_ids) & (index_cols["line"][j] < probe_cols["line"][i])
        )
        return i[passes_position & is_earlier], j[passes_position & is_earlier]

    cursor = range_start.copy()
    match_counts = np.zeros(len(probes), np.int64)
    pairs = [np.empty((2, 0), np.int64)]
    pending = np.flatnonzero(range_start < range_end)
    for start in range(0, len(pending), PROBE_BATCH_SIZE):
        active = pending[start : start + PROBE_BATCH_SIZE]
        while len(active):
            step = np.minimum(
                range_end[active] - cursor[active], PAIR_BATCH_SIZE // len(active)
            )
            i, j = filter_pairs(
                np.repeat(active, step), arrays.concat_ranges(cursor[active], step)
            )
            rank = match_counts[i] + np.arange(len(i)) - np.searchsorted(i, i)
            pairs.append(np.stack([i, j])[:, rank < quota])
            np.add.at(match_counts, i, 1)
            cursor[active] += step
            active = active[
                (cursor[active] < range_end[active]) & (match_counts[active] <= quota)
            ]

    unfinished = match_counts > quota
    start_counts = np.bincount(range_start[unfinished], minlength=len(index) + 1)
    end_counts = np.bincount(range_end[unfinished], minlength=len(index) + 1)
    return CandidatePairs(
        *np.hstack(pairs), unfinished, np.cumsum(start_counts - end_counts)[:-1] > 0
    )


def _ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)
