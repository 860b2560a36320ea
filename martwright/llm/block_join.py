"""Top-k search for many queries over a whole table, using a block nested-loop join.

Both sides are hash-partitioned on ``vec_id`` into blocks of bounded size, so frequent vectors or
labels cause no skew. One block of queries at a time, called a *wave*, is scored against every
candidate block. Each block pair keeps a small heap per search, and only those heaps are shuffled
and merged. Nothing is broadcast or collected. A wave shuffles about twice the size of the
candidates, and its shuffle files are deleted once its result is written to the shared folder.

Matches are ranked by descending score, with ties broken by ascending id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappush, heappushpop
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.storage import store
from martwright.llm.tasks import Columns, map_cogroups, map_partitions

# Target number of vector components per candidate block and per query wave.
BLOCK_VALUES, WAVE_VALUES = 1 << 22, 1 << 21

# Approximate minimum memory footprint of a row, measured in vector components.
ROW_VALUES = 64


class TopKHeaps:
    """One min-heap of the top ``size`` matches per search index.

    ``floors`` holds the minimum score needed to enter each heap, and rises as the heaps fill.
    """

    def __init__(self, min_scores: np.ndarray, size: int) -> None:
        self.floors, self.size = min_scores, size
        self._heaps: list[list[tuple]] = [[] for _ in min_scores]

    def offer(self, searches: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Push qualifying matches onto the heaps. An id must be offered at most once per search."""
        eligible = np.flatnonzero(scores >= self.floors[searches])
        eligible = eligible[
            np.lexsort((ids[eligible], -scores[eligible], searches[eligible]))
        ]
        eligible = eligible[_mark_first_n_per_run(searches[eligible], self.size)]
        entries = zip(scores[eligible].tolist(), (~ids[eligible]).tolist())
        for search, entry in zip(searches[eligible].tolist(), entries):
            _push_bounded(self._heaps[search], entry, self.size)
        for search in np.unique(searches[eligible]).tolist():
            if len(self._heaps[search]) == self.size:
                self.floors[search] = self._heaps[search][0][0]

    def rows(self, *keys: np.ndarray) -> Columns:
        """Return the ``keys``, id list and score list of each search that has matches."""
        sizes, ids, scores = _flatten_sorted_heaps(self._heaps)
        offsets = arrays.sizes_to_offsets(sizes[sizes > 0])
        values = (np.array(ids, np.int64), np.array(scores, self.floors.dtype))
        return [
            *(key[sizes > 0] for key in keys),
            *(arrays.to_list_array(v, offsets) for v in values),
        ]


@dataclass(frozen=True)
class JoinGrid:
    """Join partitioning: the number of query ``waves`` and candidate ``blocks``."""

    waves: int
    blocks: int

    @classmethod
    def plan(
        cls, spark: SparkSession, queries: int, candidates: int, width: int
    ) -> JoinGrid:
        """Size a grid from the row counts and vector ``width``, with at least a block per core."""
        row_size = max(width, ROW_VALUES)
        blocks = max(
            -(-candidates * row_size // BLOCK_VALUES),
            spark.sparkContext.defaultParallelism,
        )
        return cls(max(-(-queries * row_size // WAVE_VALUES), 1), blocks)

    def in_waves(
        self, queries: DataFrame, search: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run ``search`` on each query wave, materialize each result and return their union."""
        if self.waves == 1:
            return store(search(queries)).frame
        stored_df = store(queries).frame
        results = [
            store(search(stored_df.filter(_hash_bucket(self.waves) == n)))
            for n in range(self.waves)
        ]
        reader = queries.sparkSession.read.schema(results[0].frame.schema)
        return reader.parquet(*(wave.folder for wave in results))

    def best_matches(
        self,
        wave: DataFrame,
        candidates: DataFrame,
        score_block: Callable[[pa.Table, pa.Table], Columns],
        keys: Sequence[str],
        size: int,
        score_type: str,
    ) -> DataFrame:
        """Return each search's top ``size`` matches as ``keys``, ``rank``, ``vec_id``, ``score``.

        ``score_block(queries, block)`` must return ``TopKHeaps.rows`` for one block pair. Both of
        its inputs are deduplicated by ``vec_id``.
        """
        key_schema = ", ".join(f"{key} bigint" for key in keys)

        def score_cogroup(queries: pa.Table, block: pa.Table) -> Iterator[Columns]:
            if len(queries) and len(block):
                yield score_block(
                    _deduplicate_by_id(queries), _deduplicate_by_id(block)
                )

        sides = (
            wave.withColumn(
                "block", F.expr(f"explode(sequence(0, {self.blocks - 1}))")
            ),
            candidates.withColumn("block", _hash_bucket(self.blocks)),
        )
        heaps_df = map_cogroups(
            *(side.repartitionById(self.blocks, "block") for side in sides),
            "block",
            score_cogroup,
            f"{key_schema}, ids array<bigint>, scores array<{score_type}>",
        )
        return map_partitions(
            heaps_df.repartition(*keys),
            lambda batches: _merge_heaps(batches, keys, size),
            f"{key_schema}, rank int, vec_id bigint, score {score_type}",
        )


def prune_duplicate_candidates(matrix: np.ndarray, places: int) -> np.ndarray:
    """Return the indices of the first ``places`` occurrences of each distinct row.

    ``matrix`` must be sorted by id. Duplicates score equally and ties go to the smaller id, so
    later occurrences cannot rank in the top ``places``. Pruning them keeps a very frequent vector
    from flooding every heap with ties.
    """
    row_dtype = f"V{matrix.itemsize * matrix.shape[1]}"
    row_bytes = np.ascontiguousarray(matrix).view(row_dtype).ravel()
    order = np.argsort(row_bytes, kind="stable")
    return order[_mark_first_n_per_run(row_bytes[order], places)]


def _hash_bucket(num_buckets: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(vec_id), {num_buckets}))")


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    return rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])


def _mark_first_n_per_run(values: np.ndarray, most: int) -> np.ndarray:
    """Return a mask selecting the first ``most`` elements of each run in sorted ``values``."""
    mask = np.ones(len(values), bool)
    mask[most:] = values[most:] != values[:-most]
    return mask


def _push_bounded(heap: list[tuple], entry: tuple, size: int) -> None:
    """Push onto a bounded min-heap. Entries are ``(score, ~id)``, so the worst is at the root."""
    (heappush if len(heap) < size else heappushpop)(heap, entry)


def _flatten_sorted_heaps(
    heaps: Iterable[list[tuple]],
) -> tuple[np.ndarray, list, list]:
    """Return the heap sizes and the flattened ids and scores, best match first within each heap."""
    ranked = [sorted(heap, reverse=True) for heap in heaps]
    ids = [~inverted_id for heap in ranked for _, inverted_id in heap]
    scores = [score for heap in ranked for score, _ in heap]
    return np.array([len(heap) for heap in ranked], np.int64), ids, scores


def _merge_heaps(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[Columns]:
    """Merge per-block heaps into one per search. The wave size bounds the number of searches."""
    heaps: dict[tuple, list[tuple]] = defaultdict(list)
    for batch in batches:
        ids, scores = (batch[name].flatten().to_numpy() for name in ("ids", "scores"))
        entries = zip(scores.tolist(), (~ids).tolist())
        searches = zip(*(batch[key].to_numpy().tolist() for key in keys))
        for search, count in zip(
            searches, batch["ids"].value_lengths().to_numpy().tolist()
        ):
            heap = heaps[search]
            for entry in islice(entries, count):
                _push_bounded(heap, entry, size)
    if heaps:
        sizes, ids, scores = _flatten_sorted_heaps(heaps.values())
        repeated_keys = np.repeat(np.array(list(heaps), np.int64), sizes, axis=0)
        yield [*repeated_keys.T, arrays.concat_ranges(1, sizes), ids, scores]
