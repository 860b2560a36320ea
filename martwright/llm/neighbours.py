"""Nearest neighbour search by inner product, using a block matrix join on quantised vectors.

Vectors are quantised to int8, and a tiled matrix multiplication estimates many inner products at
once. The quantisation error is known, so each estimate has a guaranteed error bound. Only pairs
whose upper bound reaches the query's current k-th best score are rescored from the original vectors
and pushed to its top-k heap. The bound never prunes a true neighbour, so recall is 1.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.block_join import JoinGrid, TopKHeaps, prune_duplicate_candidates
from martwright.llm.tasks import Columns
from martwright.llm.vectors import to_padded_matrix, select_valid_vectors

MAX_QUANTISED_VALUE = 127

TILE_QUERIES, TILE_CANDIDATES = 128, 4096

# Number of element-wise products held in memory at once while rescoring pairs.
RESCORE_BATCH_VALUES = 1 << 17


class QuantisedVectors(NamedTuple):
    """Vectors quantised to int8 ``codes``, with scale factors ``steps``.

    ``lengths`` and ``errors`` are the L2 norms of each code and of its quantisation residual.
    """

    codes: np.ndarray
    steps: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, neighbours: int = 20
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's nearest candidates.

    ``score`` is the inner product of the original vectors, summed sequentially in double precision.
    Higher scores rank first, ties go to the smaller id, and a query never matches its own id. If
    there are fewer candidates than ``neighbours``, all are returned. Zero vectors are excluded, and
    rows that share an id are treated as duplicates. See ``vectors`` for other input edge cases.
    """
    if neighbours < 1:
        raise ValueError("ask for at least one neighbour")
    valid_queries, valid_candidates = (
        select_valid_vectors(side).filter(
            "array_max(embedding) > 0 OR array_min(embedding) < 0"
        )
        for side in (queries, candidates)
    )
    combined_df = valid_queries.selectExpr("*", "true AS asks").union(
        valid_candidates.selectExpr("*", "false")
    )
    *counts, width = combined_df.selectExpr(
        "count_if(asks)", "count_if(NOT asks)", "coalesce(max(size(embedding)), 0)"
    ).first()
    # A heap entry uses as much memory as three vector components.
    grid = JoinGrid.plan(queries.sparkSession, *counts, max(width, 3 * neighbours))
    search_fn = partial(search_block, width=width, neighbours=neighbours)

    def search_batch(query_batch: DataFrame) -> DataFrame:
        return grid.best_matches(
            query_batch, valid_candidates, search_fn, ["query_id"], neighbours, "double"
        )

    return grid.in_waves(valid_queries, search_batch)


def search_block(
    queries: pa.Table, block: pa.Table, width: int, neighbours: int
) -> Columns:
    """Search one block of candidates tile by tile and return each query's top-k matches."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_padded_matrix(queries["embedding"], width)
    block_ids = block["vec_id"].to_numpy()
    block_vectors = to_padded_matrix(block["embedding"], width)
    # Keep one extra candidate, since a query may match itself.
    top_k = neighbours + 1
    # Sort by magnitude, since a tile shares one scale. Largest first raises pruning thresholds early.
    rows = prune_duplicate_candidates(block_vectors, top_k)
    rows = rows[np.argsort(-np.abs(block_vectors).max(axis=1)[rows])]
    heaps = TopKHeaps(np.full(len(query_vectors), -np.inf), neighbours)
    query_tiles = [
        (span, quantise(query_vectors[span]))
        for span in _tile_slices(len(query_vectors), TILE_QUERIES)
    ]
    for block_slice in _tile_slices(len(rows), TILE_CANDIDATES):
        block_tile = quantise(block_vectors[rows[block_slice]], one_step=True)
        for query_slice, query_tile in query_tiles:
            query_idx, block_idx = prune_candidates(
                query_tile, block_tile, heaps.floors[query_slice], top_k
            )
            query_idx = query_idx + query_slice.start
            block_idx = rows[block_slice][block_idx]
            not_self = query_ids[query_idx] != block_ids[block_idx]
            query_idx = query_idx[not_self]
            block_idx = block_idx[not_self]
            heaps.offer(
                query_idx,
                block_ids[block_idx],
                _inner_products(query_vectors, query_idx, block_vectors, block_idx),
            )
    return heaps.rows(query_ids)


def quantise(vectors: np.ndarray, one_step: bool = False) -> QuantisedVectors:
    """Quantise non-zero vectors to int8 with a scale per vector, or a shared scale if ``one_step``."""
    max_abs = (
        np.abs(vectors).max(axis=None if one_step else 1, keepdims=True).astype(float)
    )
    scaled = vectors / max_abs * MAX_QUANTISED_VALUE
    codes = np.rint(scaled)
    norms = (np.linalg.norm(part, axis=1) for part in (codes, scaled - codes))
    return QuantisedVectors(
        codes.astype(np.int8), max_abs.ravel() / MAX_QUANTISED_VALUE, *norms
    )


def quantised_inner_products(
    queries: QuantisedVectors, tile: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise inner products of the codes and an error bound for each query.

    Both are in units of the product of the two scales. The bound applies the Cauchy-Schwarz
    inequality to both quantisation errors and adds one unit for floating-point error.
    """
    # NumPy's fast matrix multiplication needs floats. Pick a dtype wide enough for exact sums.
    exact_dtype = (
        np.float32
        if MAX_QUANTISED_VALUE**2 * tile.codes.shape[1] <= 2**24
        else np.float64
    )
    products = queries.codes.astype(exact_dtype) @ tile.codes.astype(exact_dtype).T
    max_norm = tile.lengths.max()
    max_error = tile.errors.max()
    return (
        products,
        (queries.lengths + queries.errors) * max_error + queries.errors * max_norm + 1,
    )


def prune_candidates(
    queries: QuantisedVectors,
    tile: QuantisedVectors,
    min_scores: np.ndarray,
    places: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that could both reach ``min_scores`` and rank in the tile's top ``places``."""
    products, error_bounds = quantised_inner_products(queries, tile)
    with np.errstate(over="ignore"):
        thresholds = (min_scores / queries.steps / tile.steps - error_bounds).astype(
            products.dtype
        )
    keep_mask = products >= thresholds[:, None]
    rows_to_prune = np.flatnonzero(keep_mask.sum(axis=1, dtype=np.int32) > 4 * places)
    if len(rows_to_prune):
        kth_scores = np.partition(products[rows_to_prune], -places, axis=1)[:, -places]
        thresholds = (kth_scores - 2 * error_bounds[rows_to_prune]).astype(
            products.dtype
        )
        keep_mask[rows_to_prune] &= products[rows_to_prune] >= thresholds[:, None]
    return np.divmod(np.flatnonzero(keep_mask), keep_mask.shape[1])


def _tile_slices(rows: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, rows, size)]


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so identical vectors always tie."""
    scores = np.empty(len(left_rows))
    for batch in _tile_slices(len(scores), RESCORE_BATCH_VALUES // left.shape[1] + 1):
        terms = np.multiply(
            left[left_rows[batch]], right[right_rows[batch]], dtype=float
        )
        scores[batch] = terms.cumsum(axis=1, out=terms)[:, -1] + 0.0
    return scores
