"""Hash-partition tables by key so that small updates rewrite only the affected partitions.

This uses extendible hashing (Fagin et al., 1979). A partition holds the keys that share a hash
prefix, and its ID is a 1 bit followed by that prefix. A partition that exceeds
``ROWS_PER_PARTITION`` is split on additional bits at its next rewrite, leaving the others
unchanged. The partition count therefore scales with the table and needs no tuning. An
unpartitioned table is treated as partition 1.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.sql_text import quoted
from martwright.sources import filesystem
from martwright.sources.frames import create_empty_df
from martwright.sources.warehouse import Namespace, Release

log = logging.getLogger(__name__)

ROWS_PER_PARTITION = 2_000_000

# Minimum hash prefix length, even for small tables.
MIN_HASH_BITS = 3

PARTITION = "key_hash"


@dataclass(frozen=True)
class HashPartitionedTable:
    """A table in a namespace, defined by its name, hash partition key and schema."""

    name: str
    key: tuple[str, ...]
    schema: str

    def near(self, namespace: Namespace, keys: DataFrame) -> DataFrame:
        """Read only the partitions that ``keys`` hash to."""
        return self._read(namespace, self._arrivals(namespace, keys))

    def rewrite(
        self,
        release: Release,
        incoming_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the partitions that ``incoming_df`` hashes to by applying ``transform``.

        Other partitions are neither read nor written, so ``transform`` may only add keys from
        ``incoming_df``, which should be materialized. Return the rows of the rewritten partitions.
        """
        estimated_counts = self._arrivals(release, incoming_df)
        existing_df = self._read(release, estimated_counts)
        untouched_folders = {}
        for folder, (part_id, rows) in self._folders(release).items():
            if part_id in estimated_counts:
                estimated_counts[part_id] += rows
            else:
                untouched_folders[folder] = rows
        if self.name in release and not estimated_counts:
            release.alias(self.name, self.name)
            return existing_df
        new_ids = [
            new_id
            for part_id, rows in estimated_counts.items()
            for new_id in _split_partition(part_id, rows)
        ]
        untouched_ids = [
            part_id
            for part_id in self._numbers(release)
            if part_id not in estimated_counts
        ]
        new_folders = self._write(release, transform(existing_df), new_ids)
        layout = {
            "hashed_by": list(self.key),
            "partitions": sorted(untouched_ids + new_ids),
        }
        release.register(
            self.name,
            StructType.fromDDL(self.schema),
            untouched_folders | new_folders,
            layout,
        )
        log.info(
            "%s: %d partitions written, %d untouched",
            self.name,
            len(new_ids),
            len(untouched_ids),
        )
        return self._read(release, set(new_ids))

    def _is_partitioned(self, namespace: Namespace) -> bool:
        return namespace.layout(self.name).get("hashed_by") == list(self.key)

    def _numbers(self, namespace: Namespace) -> list[int]:
        return (
            namespace.layout(self.name)["partitions"]
            if self._is_partitioned(namespace)
            else [1]
        )

    def _folders(self, namespace: Namespace) -> dict[str, tuple[int, int]]:
        """Map each folder to its partition ID and row count. Empty partitions have no folder."""
        folders = (
            namespace.manifest.tables[self.name].folders
            if self.name in namespace
            else {}
        )
        is_partitioned = self._is_partitioned(namespace)
        return {
            folder: (int(folder.rpartition("=")[2]) if is_partitioned else 1, rows)
            for folder, rows in folders.items()
        }

    def _arrivals(self, namespace: Namespace, rows: DataFrame) -> Counter[int]:
        partition = self._partition_among(self._numbers(namespace))
        return Counter(dict(rows.groupBy(partition.alias(PARTITION)).count().collect()))

    def _partition_among(self, part_ids: Iterable[int]) -> Column:
        """Return a column assigning each row to one of ``part_ids``; the job fails if none match."""
        fields = [StructType.fromDDL(self.schema)[name] for name in self.key]
        key_sql = ", ".join(
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()})" for f in fields
        )
        candidates = []
        for bit_length, ids in groupby(sorted(part_ids), int.bit_length):
            id_sql = f"shiftrightunsigned(xxhash64({key_sql}) | shiftleft(1L, 63), {64 - bit_length})"
            candidates.append(
                F.expr(f"if({id_sql} IN ({', '.join(map(str, ids))}), {id_sql}, NULL)")
            )
        unmatched_error = F.raise_error(
            f"a row of {self.name} belongs in no rewritten partition"
        )
        return F.coalesce(*candidates, unmatched_error.cast("bigint"))

    def _read(self, namespace: Namespace, part_ids: Collection[int]) -> DataFrame:
        folders = [
            name
            for name, (part_id, _) in self._folders(namespace).items()
            if part_id in part_ids
        ]
        if not folders:
            return create_empty_df(namespace.spark, self.schema)
        return namespace.read_folders(self.name, folders).to(
            StructType.fromDDL(self.schema)
        )

    def _write(
        self, release: Release, rows: DataFrame, part_ids: list[int]
    ) -> dict[str, int]:
        """Write one sorted file per partition and return the row count of each new folder."""
        if not part_ids:
            return {}
        folder = release.new_folder(self.name)
        path = f"{release.location}/{folder}"
        df = rows.to(StructType.fromDDL(self.schema))
        df = df.withColumn(PARTITION, self._partition_among(part_ids)).repartition(
            PARTITION
        )
        df.sortWithinPartitions(PARTITION, *self.key).write.partitionBy(
            PARTITION
        ).parquet(path)
        # No data columns are selected, so the count reads only the Parquet footers.
        reader = release.spark.read.schema(f"{self.schema}, {PARTITION} bigint")
        counts = (
            reader.parquet(filesystem.escape_glob(path))
            .groupBy(PARTITION)
            .count()
            .collect()
        )
        return {
            f"{folder}/{PARTITION}={part_id}": count
            for part_id, count in sorted(counts)
        }


def _split_partition(part_id: int, rows: int) -> range:
    """Return the partition IDs that replace a partition expected to hold up to ``rows`` rows."""
    bits_for_size = ((rows - 1) // ROWS_PER_PARTITION).bit_length()
    extra_bits = max(bits_for_size, MIN_HASH_BITS + 1 - part_id.bit_length())
    return range(part_id << extra_bits, part_id + 1 << extra_bits)
