"""Near-duplicate document clustering using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first. Each distinct fingerprint is then indexed under every bit
partition and probes the index according to the ``pigeonhole`` plan. Each task reduces its verified
edges to a spanning forest, so it never emits every pair in a dense cluster of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays, parcels
from martwright.llm.corpus import select_texts
from martwright.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SECTION_BITS,
    PartitionLayout,
    ProbePlanner,
    to_bit_matrix,
    choose_partition_count,
)
from martwright.llm.storage import store
from martwright.llm.tasks import Columns, map_chunks, split_by_budget
from martwright.operators.graphs import connected_components
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import MaterializedFrame

HASH_SEED = 42

INDEX_ENTRY_DTYPE = np.dtype([("key", "u8"), ("fingerprint", "u8"), ("doc_id", "i8")])

# Approximate probes per indexed fingerprint in one round, which bounds the round's shuffle size.
PROBES_PER_ROUND = 128

SHINGLE_BATCH_SIZE = 60_000
PAIR_BATCH_SIZE = 1 << 20


def fingerprint_text(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"), "little"
    )


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and its ``fingerprint`` as a signed 64-bit integer."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        fingerprints = [
            fingerprint_text(text.as_py(), shingle_words)
            for text in chunk["text"].cast("binary")
        ]
        yield chunk["doc_id"], np.array(fingerprints, np.uint64).view(np.int64)

    return map_chunks(
        select_texts(documents), fingerprint_chunk, "doc_id bigint, fingerprint bigint"
    )


def components(
    fingerprints: DataFrame, max_distance: int = 4, num_partitions: int | None = None
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each document's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Duplicate rows
    are dropped. ``num_partitions``, the number of bit partitions, affects only performance. Its
    default depends on the number of distinct fingerprints: at distance 4, it is three for up to
    about 100 million and two above that.
    """
    if max_distance < 0 or not (
        num_partitions is None or 1 <= num_partitions <= FINGERPRINT_BITS
    ):
        raise ValueError("need 1 to 64 partitions and a distance of at least 0")
    doc_fingerprints = store(
        fingerprints.select("doc_id", "fingerprint").distinct()
    ).frame
    distinct = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    num_partitions = num_partitions or choose_partition_count(
        distinct.rows, max_distance
    )
    edges = _find_edges(
        distinct, _build_planner(distinct, max_distance, num_partitions)
    )
    doc_components = connected_components(edges).selectExpr(
        "node AS doc_id", "component"
    )
    component_lookup = distinct.frame.join(doc_components, "doc_id", "left").selectExpr(
        "fingerprint", "coalesce(component, doc_id) AS component_id"
    )
    return lookup_join(
        doc_fingerprints, component_lookup, "fingerprint", dimension_rows=distinct.rows
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    num_partitions: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    All texts with no words belong to the same component.
    """
    return components(
        fingerprint_documents(documents, shingle_words), max_distance, num_partitions
    )


def _build_planner(
    distinct: MaterializedFrame, distance: int, num_partitions: int
) -> ProbePlanner:
    """Build a planner, deriving its layout and histograms from all distinct fingerprints."""

    def update_cooccurrence(chunk: pa.RecordBatch, counters: np.ndarray) -> None:
        bits = to_bit_matrix(_unsigned_fingerprints(chunk)).astype(float)
        counters += (bits.T @ bits).astype(np.int64).ravel()

    def update_histograms(chunk: pa.RecordBatch, counters: np.ndarray) -> None:
        for section, values in enumerate(
            layout.section_values(_unsigned_fingerprints(chunk))
        ):
            np.add.at(counters, (section << SECTION_BITS) + values, 1)

    fingerprints = distinct.frame.select("fingerprint")
    cooccurrence = parcels.aggregate_counters(
        fingerprints, update_cooccurrence, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    layout = PartitionLayout.by_correlation(cooccurrence, distinct.rows, num_partitions)
    histograms = parcels.aggregate_counters(
        fingerprints, update_histograms, len(layout.sections) << SECTION_BITS
    )
    return ProbePlanner(layout, histograms.reshape(len(layout.sections), -1), distance)


def _find_edges(distinct: MaterializedFrame, planner: ProbePlanner) -> DataFrame:
    """Probe the index in rounds and return enough edges to connect each near-duplicate cluster."""
    num_partitions = len(planner.layout.partitions)
    num_probes = planner.expected_probes()
    num_rounds = num_probes // (PROBES_PER_ROUND * max(distinct.rows, 1)) + 1
    num_shards = parcels.shard_count(
        distinct.frame.sparkSession, num_probes // num_rounds
    )

    def shard_entries(
        chunk: pa.RecordBatch, bucket_keys: np.ndarray, rows: np.ndarray | slice
    ) -> Columns:
        fingerprints = _unsigned_fingerprints(chunk)[rows]
        doc_ids = chunk["doc_id"].to_numpy()[rows]
        return parcels.scatter(
            arrays.make_records(INDEX_ENTRY_DTYPE, bucket_keys, fingerprints, doc_ids),
            num_shards,
        )

    def emit_index_entries(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for partition in range(num_partitions):
            bucket_keys = planner.layout.slots(
                _unsigned_fingerprints(chunk), partition
            ).ravel()
            yield shard_entries(chunk, bucket_keys, slice(None))

    def emit_probes(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for bucket_keys, rows in planner.probes(
            _unsigned_fingerprints(chunk), parcels.SHARD_RECORDS
        ):
            yield shard_entries(chunk, bucket_keys, rows)

    def run_round(round_idx: int) -> DataFrame:
        queries = distinct.frame.filter(
            f"pmod(xxhash64(doc_id), {num_rounds}) = {round_idx}"
        )
        probe_blocks = map_chunks(queries, emit_probes, parcels.SHARD_BLOCK_SCHEMA)
        index_blocks = map_chunks(
            distinct.frame, emit_index_entries, parcels.SHARD_BLOCK_SCHEMA
        )
        verify = partial(_spanning_edges, distance=planner.distance)
        schema = "a bigint, b bigint"
        return store(
            parcels.probe_shards(
                probe_blocks, index_blocks, INDEX_ENTRY_DTYPE, verify, schema
            )
        ).frame

    return reduce(DataFrame.union, map(run_round, range(num_rounds)))


def _spanning_edges(
    probes: np.ndarray, index: np.ndarray, distance: int
) -> Iterator[Columns]:
    index, probes = (
        side.take(arrays.argsort_hashes(side["key"])) for side in (index, probes)
    )
    index_keys = index["key"].copy()
    probe_keys = probes["key"].copy()
    bucket_starts = np.searchsorted(index_keys, probe_keys)
    bucket_sizes = np.searchsorted(index_keys, probe_keys, "right") - bucket_starts
    doc_ids = np.union1d(index["doc_id"], probes["doc_id"][bucket_sizes > 0])
    parent = np.arange(len(doc_ids))
    for start, end in split_by_budget(bucket_sizes, PAIR_BATCH_SIZE):
        i = start + arrays.owners(bucket_sizes[start:end])
        j = arrays.concat_ranges(bucket_starts[start:end], bucket_sizes[start:end])
        is_match = (
            np.bitwise_count(probes["fingerprint"][i] ^ index["fingerprint"][j])
            <= distance
        )
        probe_ids, index_ids = (
            probes["doc_id"][i[is_match]],
            index["doc_id"][j[is_match]],
        )
        # Each query finds all its neighbours, so only one direction of each edge is needed.
        _union_pairs(
            parent,
            *(
                np.searchsorted(doc_ids, side[probe_ids > index_ids])
                for side in (probe_ids, index_ids)
            ),
        )
    is_non_root = doc_ids != doc_ids[parent]
    yield doc_ids[is_non_root], doc_ids[parent][is_non_root]


def _union_pairs(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge all pairs into the union-find forest in place, with full path compression."""
    while (is_disjoint := parent[a] != parent[b]).any():
        a = parent[a[is_disjoint]]
        b = parent[b[is_disjoint]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent


def _unsigned_fingerprints(chunk: pa.RecordBatch) -> np.ndarray:
    return chunk["fingerprint"].to_numpy().view(np.uint64)
