"""A BM25 inverted index that uses block-max WAND to find all items reaching a score threshold.

Items are numbered and split into blocks, and every posting list stores its maximum weight in each
block (Ding and Suel, 2011). Because all lists share the same block boundaries, a query first sums
those maxima and prunes the blocks that cannot reach the threshold (Dimopoulos et al., 2013). In the
remaining blocks, WAND advances one cursor per term from pivot to pivot and scores only those items.

Queries are processed in batches, with each step vectorised across the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from martwright.llm import arrays
from martwright.llm.tasks import split_by_budget

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Tolerance for comparing score bounds, so that rounding errors never prune a valid result.
SCORE_TOLERANCE = 1e-7

CURSOR_BATCH_SIZE = 1 << 16


class CollectionStats(NamedTuple):
    """Item count, mean item length, sorted terms and their document frequencies (``spread``)."""

    items: int
    mean_size: float
    terms: np.ndarray
    spread: np.ndarray


class Bm25Index:
    """Posting lists over items given as lists of word hashes.

    Each item's weights are normalised by its score against its own text. A query containing all of
    an item's words therefore scores 1, and one threshold works for both long and short items. If
    the items are part of a larger ``collection``, its statistics are used so that their weights
    match those of an index over the full collection.
    """

    def __init__(
        self,
        word_hashes: np.ndarray,
        item_lengths: np.ndarray,
        block_size: int = 4,
        collection: CollectionStats | None = None,
    ) -> None:
        self.items = len(item_lengths)
        self.blocks = -(-len(item_lengths) // block_size)
        self.terms, _, term_ids = arrays.distinct(word_hashes)
        posting_keys = term_ids.astype(np.int64) * self.items + arrays.owners(
            item_lengths
        )
        self.postings, term_freqs = np.unique(posting_keys, return_counts=True)
        term_ids, self.item = np.divmod(self.postings, self.items)

        stats = collection or CollectionStats(
            self.items, item_lengths.mean(), self.terms, np.bincount(term_ids)
        )
        doc_freqs = stats.spread[np.searchsorted(stats.terms, self.terms)]
        idf = np.log1p((stats.items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * item_lengths[self.item] / stats.mean_size)
        weights = idf[term_ids] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        self.weight = weights / np.bincount(self.item, weights)[self.item]

        # A segment is the part of one term's posting list that falls within one block.
        starts = np.flatnonzero(
            arrays.mark_run_starts(term_ids * self.blocks + self.item // block_size)
        )
        self.segment_bounds = np.append(starts, len(term_ids))
        self.segment_block = self.item[starts] // block_size
        self.segment_max = np.maximum.reduceat(self.weight, starts)
        self.term_segments = np.bincount(term_ids[starts])
        self.first_segment = arrays.sizes_to_offsets(self.term_segments)[:-1]

    def search(
        self, term_ids: np.ndarray, query_offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, item, score)`` for every pair whose score reaches ``threshold``.

        Each query is a list of distinct indices into ``self.terms``. The lists are concatenated in
        ``term_ids`` and delimited by ``query_offsets``.
        """
        segment_counts = self.term_segments[term_ids]
        segments_per_query = np.diff(
            arrays.sizes_to_offsets(segment_counts)[query_offsets]
        )
        pending, num_pending = [], 0
        for start, end in split_by_budget(
            segments_per_query + self.blocks, CURSOR_BATCH_SIZE
        ):
            term_slice = slice(query_offsets[start], query_offsets[end])
            segment_ids = arrays.concat_ranges(
                self.first_segment[term_ids[term_slice]], segment_counts[term_slice]
            )
            query_blocks = np.repeat(
                np.arange(end - start) * self.blocks, segments_per_query[start:end]
            )
            query_blocks += self.segment_block[segment_ids]
            is_candidate = (
                np.bincount(query_blocks, self.segment_max[segment_ids])
                >= threshold - SCORE_TOLERANCE
            )
            candidate_idx = np.flatnonzero(is_candidate[query_blocks])
            pending.append(
                np.stack(
                    [
                        query_blocks[candidate_idx] + start * self.blocks,
                        segment_ids[candidate_idx],
                    ]
                )
            )
            num_pending += len(candidate_idx)
            if num_pending >= CURSOR_BATCH_SIZE or end == len(segments_per_query):
                yield from self._wand(*np.hstack(pending), threshold - SCORE_TOLERANCE)
                pending, num_pending = [], 0

    def _wand(
        self, query_blocks: np.ndarray, segment_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND for each (query, block) pair, with one cursor per segment."""
        cursors = self.segment_bounds[segment_ids]
        while len(cursors):
            order = np.argsort(
                query_blocks * self.items + self.item[cursors], kind="stable"
            )
            query_blocks = query_blocks[order]
            segment_ids = segment_ids[order]
            cursors = cursors[order]
            item_ids = self.item[cursors]
            max_weights = self.segment_max[segment_ids]
            is_group_start = arrays.mark_run_starts(query_blocks)
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1

            # The pivot is the first item whose cumulative score upper bound reaches the threshold.
            upper_bounds = np.cumsum(max_weights)
            upper_bounds -= (upper_bounds - max_weights)[group_starts][group_ids]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, item_ids, self.items), group_starts
            )
            is_aligned = item_ids[group_starts] == pivots
            scores = np.add.reduceat(
                self.weight[cursors] * (item_ids == pivots[group_ids]), group_starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield from zip(
                query_blocks[group_starts[is_hit]] // self.blocks,
                pivots[is_hit],
                scores[is_hit],
            )

            skips = (pivots + is_aligned)[group_ids] - item_ids
            to_advance = np.flatnonzero((skips > 0) & (pivots < self.items)[group_ids])
            target_keys = self.postings[cursors[to_advance]] + skips[to_advance]
            cursors[to_advance] = np.searchsorted(self.postings, target_keys)
            is_active = (pivots < self.items)[group_ids] & (
                cursors < self.segment_bounds[segment_ids + 1]
            )
            query_blocks = query_blocks[is_active]
            segment_ids = segment_ids[is_active]
            cursors = cursors[is_active]
