"""Mine hard negatives for contrastive training: rows of another label that score near a positive.

A negative that scores as high as the positive is often mislabelled, and one far below it gives no
training signal, so negatives come from a band below each positive's score (Moreira et al., 2024).
Vectors are quantized to integers and packed into bit planes once. Anchors are then compared with
all rows in two passes, one for their positives and one for the negatives in those bands. Both
passes use exact scores from ``bit_planes``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.llm import arrays
from martwright.llm.bit_planes import GROUP_SIZE, SubsetSums, from_planes, to_planes
from martwright.llm.block_join import JoinGrid, TopKHeaps, prune_duplicate_candidates
from martwright.llm.storage import store
from martwright.llm.tasks import Columns, map_chunks
from martwright.llm.vectors import to_padded_matrix, select_valid_vectors
from martwright.sources.scratch import delete_materialized

TILE_ANCHORS, TILE_CANDIDATES = 128, 1024

MIN_SCORE = np.iinfo(np.int64).min

PACKED_SCHEMA = "vec_id bigint, label bigint, is_anchor boolean, planes binary"
PAIR_COLUMNS = ("anchor_id", "positive_id", "positive_score")


def mine_triplets(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """Return training triplets for the rows where ``is_anchor`` is true.

    ``embeddings`` must also have an integer ``label``. Each component is quantized to
    ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows are ranked
    by descending score, then ascending id. An anchor's positives are the top ``num_positives``
    other rows with the same label. For each positive, the result has the top ``num_negatives``
    rows with a different label whose score is within ``band``, an inclusive range in percent of
    the positive's score. The columns are ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    If fewer rows qualify, all are returned, and a positive that scores below 0 has an empty band.
    Rows with a null label are ignored, and rows that share an id are treated as duplicates. Other
    irregular input is handled as described in ``vectors``. Components large enough to overflow a
    64-bit score are rejected before mining starts.
    """
    if (
        min(num_positives, num_negatives) < 1
        or scale <= 0
        or not 0 <= band[0] <= band[1] <= 100
    ):
        raise ValueError(
            "counts and scale must be positive, and the band within 0 to 100"
        )
    label = F.col("label").cast("bigint")
    valid_df = select_valid_vectors(
        embeddings, label=label, is_anchor=is_anchor
    ).filter("label IS NOT NULL")
    max_abs_expr = "double(greatest(array_max(embedding), -array_min(embedding)))"
    aggregations = alias_expressions(
        anchors="count_if(is_anchor)",
        rows="count(*)",
        width="greatest(max(size(embedding)), 1)",
        peak=f"coalesce(max({max_abs_expr}), 0)",
        anchor_peak=f"coalesce(max({max_abs_expr}) FILTER (WHERE is_anchor), 0)",
    )
    stats = valid_df.agg(*aggregations).first()
    max_quantized = math.ceil(scale * stats.peak)
    if (
        stats.width * max_quantized * max(math.ceil(scale * stats.anchor_peak), 1)
        >= 2**63
    ):
        raise OverflowError(
            f"components of {stats.peak} at scale {scale} overflow 64-bit scores"
        )

    shape = max_quantized.bit_length() + 1, -(-stats.width // GROUP_SIZE)
    miner = _Miner(scale, shape, num_positives, num_negatives, band)
    grid = JoinGrid.plan(
        embeddings.sparkSession, stats.anchors, stats.rows, stats.width
    )
    packed = store(map_chunks(valid_df, miner.pack, PACKED_SCHEMA))
    candidates_df = packed.frame.drop("is_anchor")

    def mine_wave(anchors_df: DataFrame) -> DataFrame:
        positives_df = grid.best_matches(
            anchors_df,
            candidates_df,
            miner.same_label,
            ["anchor_id"],
            num_positives,
            "bigint",
        )
        positive_lists_df = positives_df.groupBy(
            F.col("anchor_id").alias("vec_id")
        ).agg(F.expr("collect_list(struct(vec_id AS id, score)) AS best"))
        paired_df = anchors_df.join(positive_lists_df, "vec_id").selectExpr(
            *anchors_df.columns,
            "best.id AS positive_ids",
            "best.score AS positive_scores",
        )
        return grid.best_matches(
            paired_df,
            candidates_df,
            miner.within_bands,
            PAIR_COLUMNS,
            num_negatives,
            "bigint",
        )

    triplets_df = grid.in_waves(
        packed.frame.filter("is_anchor").drop("is_anchor"), mine_wave
    )
    delete_materialized(packed)
    return triplets_df.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _PackedRows:
    """Packed rows stored as parallel arrays that can be indexed together."""

    ids: np.ndarray
    labels: np.ndarray
    planes: np.ndarray

    def __getitem__(self, index: slice | np.ndarray) -> _PackedRows:
        return _PackedRows(self.ids[index], self.labels[index], self.planes[index])

    def by_label(self) -> _PackedRows:
        return self[np.argsort(self.labels, kind="stable")]

    def contending(self, top_k: int) -> _PackedRows:
        key_columns = self.labels[:, None].view(np.uint8), self.planes.reshape(
            len(self.ids), -1
        )
        return self[np.sort(prune_duplicate_candidates(np.hstack(key_columns), top_k))]

    def tiles(self, size: int) -> Iterator[tuple[slice, _PackedRows]]:
        for start in range(0, len(self.ids), size):
            yield slice(start, start + size), self[start : start + size]


@dataclass(frozen=True)
class _Miner:
    """Executor-side mining steps. ``shape`` is the number of bit planes and groups per vector."""

    scale: float
    shape: tuple[int, int]
    positives: int
    negatives: int
    band: tuple[int, int]

    def pack(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        num_planes, num_groups = self.shape
        vectors = to_padded_matrix(chunk["embedding"], num_groups * GROUP_SIZE).astype(
            float
        )
        packed = to_planes(np.floor(self.scale * vectors).astype(np.int64), num_planes)
        planes_column = arrays.pack(
            packed.ravel(), num_planes * num_groups * np.arange(len(chunk) + 1)
        )
        yield chunk["vec_id"], chunk["label"], chunk["is_anchor"], planes_column

    def same_label(self, wave: pa.Table, block: pa.Table) -> Columns:
        """Return each anchor's top-scoring other rows with the same label.

        Candidates outside an anchor tile's label range are not scored.
        """
        anchors = self._rows(wave).by_label()
        candidates = self._rows(block).contending(self.positives + 1).by_label()
        heaps = TopKHeaps(np.full(len(wave), MIN_SCORE), self.positives)
        for anchor_slice, anchor_tile in anchors.tiles(TILE_ANCHORS):
            sums = SubsetSums(from_planes(anchor_tile.planes))
            start = np.searchsorted(candidates.labels, anchor_tile.labels[0])
            end = np.searchsorted(candidates.labels, anchor_tile.labels[-1], "right")
            for _, tile in candidates[start:end].tiles(TILE_CANDIDATES):
                scores = sums.scores(tile.planes)
                is_positive = (tile.labels[:, None] == anchor_tile.labels) & (
                    tile.ids[:, None] != anchor_tile.ids
                )
                _push_candidates(
                    heaps,
                    np.arange(len(wave))[anchor_slice],
                    tile.ids,
                    scores,
                    is_positive,
                )
        return heaps.rows(anchors.ids)

    def within_bands(self, wave: pa.Table, block: pa.Table) -> Columns:
        """Return the top negatives within the score band of each (anchor, positive) pair."""
        anchors = self._rows(wave)
        candidates = self._rows(block).contending(self.negatives)
        positive_ids = to_padded_matrix(wave["positive_ids"])
        positive_scores = to_padded_matrix(wave["positive_scores"])
        min_percent, max_percent = self.band
        min_scores = -_floor_percent(-positive_scores, min_percent)
        max_scores = _floor_percent(positive_scores, max_percent)
        positive_counts = pc.list_value_length(wave["positive_ids"]).to_numpy()
        max_scores[np.arange(max_scores.shape[1]) >= positive_counts[:, None]] = (
            MIN_SCORE
        )
        heaps = TopKHeaps(min_scores.ravel(), self.negatives)
        heap_matrix = np.arange(min_scores.size).reshape(min_scores.shape)
        for anchor_slice, anchor_tile in anchors.tiles(TILE_ANCHORS):
            sums = SubsetSums(from_planes(anchor_tile.planes))
            for _, tile in candidates.tiles(TILE_CANDIDATES):
                scores = sums.scores(tile.planes)
                is_negative = tile.labels[:, None] != anchor_tile.labels
                for heap_indices, upper_bounds in zip(
                    heap_matrix[anchor_slice].T, max_scores[anchor_slice].T
                ):
                    _push_candidates(
                        heaps,
                        heap_indices,
                        tile.ids,
                        scores,
                        is_negative & (scores <= upper_bounds),
                    )
        anchor_ids = np.repeat(anchors.ids, min_scores.shape[1])
        return heaps.rows(anchor_ids, positive_ids.ravel(), positive_scores.ravel())

    def _rows(self, table: pa.Table) -> _PackedRows:
        planes = arrays.unpack(table["planes"], np.uint8)[0].reshape(-1, *self.shape)
        return _PackedRows(
            table["vec_id"].to_numpy(), table["label"].to_numpy(), planes
        )


def _push_candidates(
    heaps: TopKHeaps,
    heap_indices: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    mask: np.ndarray,
) -> None:
    """Push the scores selected by ``mask``; rows map to ``ids`` and columns to ``heap_indices``."""
    flat_indices = np.flatnonzero(mask & (scores >= heaps.floors[heap_indices]))
    row, column = np.divmod(flat_indices, len(heap_indices))
    heaps.offer(
        heap_indices[column], ids[row], scores.ravel()[flat_indices].astype(np.int64)
    )


def _floor_percent(values: np.ndarray, percent: int) -> np.ndarray:
    """Return the given percentage of each value, rounded down, without 64-bit overflow."""
    quotient, remainder = np.divmod(values, 100)
    return quotient * percent + remainder * percent // 100
