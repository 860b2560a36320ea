"""Publish a group of tables atomically.

Spark's ``overwrite`` deletes a table before it writes the new one, so a failed run would lose the
data and a merge could not read the table it replaces. A job therefore writes to new folders,
validates its output and finally commits one small manifest that lists those folders::

    <location>/<table>/<release>-<random>/part-*
    <location>/_releases/<release>.json

Readers use the latest manifest. A namespace supports only one writer at a time. This module never
deletes data; ``Namespace.superseded_folders`` lists what a retention policy can remove. Manifests
are tiny and must be retained.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.parallel import run_concurrently
from martwright.session import settings
from martwright.sources import filesystem
from martwright.sources.frames import RowCounter, create_empty_df

log = logging.getLogger(__name__)

# An appended table is compacted when it has more folders than this.
MOST_FOLDERS = 32

# Keeping one writer open per output partition lets a task skip the sort when partitions are few.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry, with the row count of each folder, oldest first.

    ``layout`` describes partitioning or bucketing; ``release`` is the last to write the table.
    """

    schema: dict
    folders: dict[str, int]
    layout: dict = field(default_factory=dict)
    release: int = 0


@dataclass
class Manifest:
    """The tables of one release, and the last streaming micro-batch committed to them."""

    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    stream_id: str | None = None
    batch_id: int | None = None


class Namespace:
    """A snapshot of the tables at one location, taken when it is opened."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.manifest = self._newest_manifest()

    def __contains__(self, table: str) -> bool:
        return table in self.manifest.tables

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self.manifest.tables)

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's data folders."""
        if table not in self:
            raise FileNotFoundError(f"no table {table} is published at {self.location}")
        return [
            f"{self.location}/{folder}"
            for folder in self.manifest.tables[table].folders
        ]

    def row_count(self, table: str) -> int:
        """Return a table's row count, as recorded at write time."""
        return sum(self.manifest.tables[table].folders.values())

    def layout(self, table: str) -> dict:
        """Return a table's partitioning or bucketing spec; empty if it has none or is missing."""
        return self.manifest.tables[table].layout if table in self else {}

    def written_in(self, table: str) -> int:
        """Return the number of the last release that wrote a table, or 0 if unknown."""
        return self.manifest.tables[table].release if table in self else 0

    def read(self, table: str, if_absent: str | None = None) -> DataFrame:
        """Read a Parquet table. Given a schema in ``if_absent``, a missing table reads as empty."""
        if if_absent is not None and table not in self:
            return create_empty_df(self.spark, if_absent)
        folders = self.folders(table)
        partition_col = self.layout(table).get("partitioned_by")
        if partition_col is None:
            return self.read_folders(table, self.manifest.tables[table].folders)
        schema = self._schema(table).add(f"{partition_col}_hex", "string")
        df = self.spark.read.schema(schema).parquet(
            *map(filesystem.escape_glob, folders)
        )
        # Deriving the column from the folder name enables partition pruning for any filter on it.
        partition_value = F.unhex(F.substr(f"{partition_col}_hex", F.lit(2))).cast(
            "string"
        )
        return df.withColumn(partition_col, partition_value).drop(
            f"{partition_col}_hex"
        )

    def read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        """Read a subset of a table's folders, given by their relative paths in the manifest."""
        paths = (
            filesystem.escape_glob(f"{self.location}/{folder}") for folder in folders
        )
        return self.spark.read.schema(self._schema(table)).parquet(*paths)

    def superseded_folders(self) -> list[str]:
        """List folders of earlier releases and earlier failed runs that no current table uses."""
        in_use = {
            folder
            for files in self.manifest.tables.values()
            for folder in files.folders
        }
        in_use_parents = {folder.rpartition("/")[0] for folder in in_use}

        def list_children(folder: str) -> list[str]:
            names = filesystem.list_names(self.spark, f"{self.location}/{folder}")
            return [f"{folder}/{name}" for name in names]

        return [
            f"{self.location}/{candidate}"
            for table in self.manifest.tables
            for folder in list_children(table)
            if folder < f"{table}/{self.manifest.number + 1:010d}"
            for candidate in (
                list_children(folder) if folder in in_use_parents else [folder]
            )
            if candidate not in in_use
        ]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self.manifest.tables[table].schema)

    def _manifest_path(self, release_number: int) -> str:
        return f"{self.location}/_releases/{release_number:010d}.json"

    def _newest_manifest(self) -> Manifest:
        """Load the latest manifest by exponential search, relying on gapless release numbers."""

        def is_missing(release_number: int) -> bool:
            return not filesystem.exists(
                self.spark, self._manifest_path(release_number)
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest:
            return Manifest()
        payload = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(latest))
        )
        tables = {
            name: TableFiles(**files) for name, files in payload["tables"].items()
        }
        return Manifest(**{**payload, "tables": tables})


class Release(Namespace):
    """The next version of a namespace. Its writes are visible only to itself until published."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.manifest.number += 1
        self.written: dict[str, int] = {}

    def replace(self, table: str, df: DataFrame) -> int:
        """Create or overwrite a table with ``df`` and return its row count."""
        return self._write(table, df, kept={})

    def replace_partitioned(self, table: str, df: DataFrame, partition_col: str) -> int:
        """Like ``replace``, but partition the table by a low-cardinality string column.

        Partition values are hex-encoded because some file systems restrict characters in paths.
        """
        folder = self.new_folder(table)
        hex_col = f"{partition_col}_hex"
        counter = RowCounter(df)
        encoded_df = counter.frame.withColumn(
            hex_col, F.concat(F.lit("x"), F.hex(partition_col))
        )
        with settings(df.sparkSession, CONCURRENT_WRITER_CONF):
            encoded_df.write.partitionBy(hex_col).parquet(f"{self.location}/{folder}")
        folders = {folder: counter.total(df)}
        return self.register(
            table, df.schema, folders, {"partitioned_by": partition_col}
        )

    def alias(self, name: str, table: str) -> int:
        """Register the current files of ``table`` under ``name`` and return the row count."""
        files = self.manifest.tables[table]
        return self.register(name, self._schema(table), files.folders, files.layout)

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables concurrently and return their row counts."""
        return run_concurrently(
            self.spark, dfs, lambda table: self.replace(table, dfs[table])
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Append to a table, creating it if missing, and return the number of rows added."""
        if table not in self:
            return self.replace(table, df)
        files = self.manifest.tables[table]
        if files.layout:
            raise ValueError(
                f"rows cannot be appended to the partitions or buckets of {table}"
            )
        expected_schema = self._schema(table).simpleString()
        if df.schema.simpleString() != expected_schema:
            raise ValueError(
                f"rows for {table} at {self.location} must have the type {expected_schema}"
            )
        return self._write(table, df, kept=files.folders)

    def split(
        self, table: str, df: DataFrame, condition: Column, schema: StructType
    ) -> DataFrame:
        """Split ``df`` in a single pass, replacing a table with the rows matching ``condition``.

        The table exposes the columns in ``schema``. Return the remaining rows, with all columns.
        """
        folder = self.new_folder(table)
        flagged_df = df.withColumn("belongs", condition.eqNullSafe(True))
        counter = RowCounter(flagged_df, "count_if(belongs)")
        with settings(df.sparkSession, CONCURRENT_WRITER_CONF):
            counter.frame.write.partitionBy("belongs").parquet(
                f"{self.location}/{folder}"
            )
        matched_folder = f"{folder}/belongs=true"
        unmatched_folder = f"{folder}/belongs=false"
        for partition in (matched_folder, unmatched_folder):
            file_system, path = filesystem.locate(
                self.spark, f"{self.location}/{partition}"
            )
            file_system.mkdirs(path)
        self.register(table, schema, {matched_folder: counter.total(flagged_df)})
        unmatched_path = filesystem.escape_glob(f"{self.location}/{unmatched_folder}")
        return self.spark.read.schema(df.schema).parquet(unmatched_path)

    def compact(self, table: str) -> None:
        """Merge an appended table's newest folders once it has more than ``MOST_FOLDERS``.

        Older folders are skipped while each has more rows than all later ones combined, so a row
        is rewritten only a logarithmic number of times.
        """
        folders = list(self.manifest.tables[table].folders.items())
        if len(folders) <= MOST_FOLDERS:
            return
        row_counts = [row_count for _, row_count in folders]
        start = 0
        while start < len(row_counts) - 2 and row_counts[start] > sum(
            row_counts[start + 1 :]
        ):
            start += 1
        recent_df = self.read_folders(table, dict(folders[start:]))
        self._write(table, recent_df, kept=dict(folders[:start]))

    def new_folder(self, table: str) -> str:
        """Generate a unique data folder path for a table, relative to the namespace location."""
        return f"{table}/{self.manifest.number:010d}-{uuid.uuid4().hex[:12]}"

    def register(
        self,
        table: str,
        schema: StructType,
        folders: dict[str, int],
        layout: dict | None = None,
    ) -> int:
        """Point a table at ``folders`` (row counts by path) and return its total row count."""
        files = TableFiles(
            schema.jsonValue(), folders, layout or {}, self.manifest.number
        )
        self.manifest.tables[table], self.written[table] = files, sum(folders.values())
        return self.written[table]

    def _write(self, table: str, df: DataFrame, kept: dict[str, int]) -> int:
        folder = self.new_folder(table)
        counter = RowCounter(df)
        counter.frame.write.parquet(f"{self.location}/{folder}")
        row_count = counter.total(df)
        self.register(
            table,
            df.schema,
            kept if kept and not row_count else {**kept, folder: row_count},
        )
        self.written[table] = row_count
        return row_count


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[Release]:
    """Stage writes to a namespace, created if missing, and publish them if the block succeeds."""
    release = Release(spark, location)
    yield release
    path = release._manifest_path(release.manifest.number)
    filesystem.create_text(spark, path, json.dumps(asdict(release.manifest)))
    log.info("published %s, rows written: %s", release.location, release.written)
