"""Batched shuffling of small fixed-width records.

A corpus has about as many n-grams or postings as words, and the overhead of one Spark row for each
would far exceed the cost of processing it. Records are therefore partitioned into *shards* by their
hashed ``key``, and each input chunk's records for a shard are packed into a single row, a *block*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.llm import arrays
from martwright.llm.tasks import Columns, iter_chunks, map_groups, map_partitions
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import checkpoint

SHARD_LOAD_SCHEMA = "shard int, records int"
SHARD_BLOCK_SCHEMA = f"{SHARD_LOAD_SCHEMA}, payload binary"

# Target records per shard. A shard that a hot key skews past twice this size is split into slices.
SHARD_RECORDS = 300_000

COUNTER_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])


def shard_count(spark: SparkSession, records: int = 0) -> int:
    """Return the number of shards for ``records``, at least the session's shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-records // SHARD_RECORDS),
    )


def scatter(records: np.ndarray, shards: int) -> Columns:
    """Partition records into ``SHARD_BLOCK_SCHEMA`` rows. Records sorted by key stay sorted."""
    shard_ids = _shard_of(records["key"], shards)
    if (shard_ids[1:] < shard_ids[:-1]).any():
        order = arrays.argsort_hashes(shard_ids << 32)
        records = records.take(order)
        shard_ids = shard_ids[order]
    starts = np.flatnonzero(arrays.mark_run_starts(shard_ids))
    offsets = np.append(starts, len(shard_ids))
    return [
        shard_ids[starts].astype(np.int32),
        np.diff(offsets),
        arrays.pack(records, offsets),
    ]


def scatter_sorted(records: np.ndarray, shards: int) -> Columns:
    """Partition key-sorted records like ``scatter``, by splitting them at the shard boundaries."""
    min_keys = (
        (np.arange(shards, dtype=np.uint64) << 32) + (shards - 1)
    ) // shards << 32
    starts = np.searchsorted(records["key"], min_keys)
    nonempty_shards = np.flatnonzero(np.diff(starts, append=len(records)))
    offsets = np.append(starts[nonempty_shards], len(records))
    return [
        nonempty_shards.astype(np.int32),
        np.diff(offsets),
        arrays.pack(records, offsets),
    ]


def count_shard_records(keys: np.ndarray, shards: int) -> Columns:
    """Count records per shard as ``SHARD_LOAD_SCHEMA`` rows, which are blocks without a payload."""
    counts = np.bincount(_shard_of(keys, shards).view(np.int64))
    return [np.flatnonzero(counts), counts[counts > 0]]


def unpack_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack the block payloads into a single array of records."""
    return arrays.unpack(blocks["payload"], dtype)[0]


def combine(records: np.ndarray, *summed: str) -> np.ndarray:
    """Aggregate and sort by key, summing the ``summed`` fields and keeping the first value of the rest."""
    order, keys = arrays.sort_hashes(np.ascontiguousarray(records["key"]))
    starts = np.flatnonzero(arrays.mark_run_starts(keys))
    combined = records.take(order[starts])
    for field in summed:
        prefix_sums = arrays.sizes_to_offsets(records[field][order])
        combined[field] = np.diff(prefix_sums[starts], append=prefix_sums[-1])
    return combined


def aggregate_blocks(
    blocks: Iterable[pa.RecordBatch], dtype: np.dtype, *summed: str
) -> np.ndarray:
    """Apply ``combine`` to a stream of blocks, using memory proportional to the distinct key count.

    Records are buffered until their count exceeds both twice the target shard size and the size of
    the running aggregate, which keeps the total work linear.
    """
    buffers, num_pending = [np.empty(0, dtype)], 0
    for batch in blocks:
        if num_pending > max(2 * SHARD_RECORDS, len(buffers[0])):
            buffers = [combine(_concat_records(buffers), *summed)]
            num_pending = 0
        buffers.append(unpack_records(batch, dtype))
        num_pending += len(buffers[-1])
    return combine(_concat_records(buffers), *summed)


def aggregate_counters(
    df: DataFrame, update_fn: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """Return ``size`` counters, accumulated by calling ``update_fn(chunk, counters)`` on every chunk.

    Per-task counters are summed by shard, so only the totals are collected to the driver.
    """
    shards = shard_count(df.sparkSession)
    shift = 64 - size.bit_length()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(size, np.int64)
        for chunk in iter_chunks(batches):
            update_fn(chunk, counters)
        nonzero_indices = np.flatnonzero(counters)
        keys = nonzero_indices.astype(np.uint64) << shift
        yield scatter(
            arrays.make_records(COUNTER_DTYPE, keys, counters[nonzero_indices]), shards
        )

    def accumulate_counts(
        blocks: pa.RecordBatch | pa.Table, counters: np.ndarray
    ) -> None:
        records = unpack_records(blocks, COUNTER_DTYPE)
        np.add.at(counters, (records["key"] >> shift).view(np.int64), records["count"])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield scatter(aggregate_blocks(batches, COUNTER_DTYPE, "count"), shards)

    partial_counts = map_partitions(
        df, count_partition, SHARD_BLOCK_SCHEMA
    ).repartition("shard")
    totals = np.zeros(size, np.int64)
    accumulate_counts(
        map_partitions(partial_counts, merge_counts, SHARD_BLOCK_SCHEMA).toArrow(),
        totals,
    )
    return totals


def map_shards(
    blocks: DataFrame,
    shard_loads: DataFrame,
    dtype: np.dtype,
    map_fn: Callable[[np.ndarray, bool], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``map_fn(records, is_whole_shard)`` on each shard, or on each slice of a skewed shard.

    ``shard_loads`` holds the record counts used to detect skew; see ``count_shard_records``.
    """
    sized_df = _with_slice_counts(blocks, shard_loads, slices="records")
    salted_df = sized_df.withColumn("slice", F.expr("pmod(xxhash64(payload), slices)"))

    def process_group(group: pa.Table) -> Iterable[Columns]:
        return map_fn(unpack_records(group, dtype), group["slices"][0].as_py() == 1)

    return map_groups(salted_df, ["shard", "slice"], process_group, schema)


def probe_shards(
    probes: DataFrame,
    index: DataFrame,
    dtype: np.dtype,
    join_fn: Callable[[np.ndarray, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup probe and index records by shard and call ``join_fn(probes, index)`` on each group.

    Either side of a skewed shard may be split into slices, with one call for each pair of slices.
    """
    combined_df = probes.withColumn("asks", F.lit(True)).union(
        index.withColumn("asks", F.lit(False))
    )
    count_exprs = {"across": "if(asks, records, 0)", "down": "if(asks, 0, records)"}
    sized_df = _with_slice_counts(combined_df, combined_df, **count_exprs)
    salted_df = sized_df.selectExpr(
        "shard",
        "asks",
        "payload",
        "pmod(xxhash64(payload), if(asks, across, down)) AS own",
        "explode(sequence(0, if(asks, down, across) - 1)) AS other",
    ).selectExpr(
        "shard",
        "asks",
        "payload",
        "if(asks, own, other) AS probe_slice",
        "if(asks, other, own) AS index_slice",
    )

    def process_group(group: pa.Table) -> Iterable[Columns]:
        is_probe = group["asks"].to_numpy()
        return join_fn(
            unpack_records(group.filter(is_probe), dtype),
            unpack_records(group.filter(~is_probe), dtype),
        )

    return map_groups(
        salted_df, ["shard", "probe_slice", "index_slice"], process_group, schema
    )


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes to avoid a field-by-field copy."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shards)) >> 32


def _with_slice_counts(
    blocks: DataFrame, shard_loads: DataFrame, **count_exprs: str
) -> DataFrame:
    """Add a column per ``name=count_expr`` with the number of slices the block's shard needs.

    Each expression gives a record count and is summed per shard over ``shard_loads``. Derive the
    blocks from a materialized table so that a retried task emits identical ones.
    """
    slice_exprs = {
        name: f"greatest(ceil(sum({count_expr}) / {2 * SHARD_RECORDS}), 1)"
        for name, count_expr in count_exprs.items()
    }
    slice_counts = shard_loads.groupBy("shard").agg(*alias_expressions(**slice_exprs))
    skewed_shards = checkpoint(
        slice_counts.filter(" OR ".join(f"{name} > 1" for name in count_exprs))
    )
    sized_df = lookup_join(
        blocks, skewed_shards.frame, "shard", "left", dimension_rows=skewed_shards.rows
    )
    return sized_df.fillna(1, list(count_exprs))
