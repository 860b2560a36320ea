"""Upsert streaming changes into a table without rewriting it for every micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.warehouse import MOST_FOLDERS, Namespace, Release

# Compaction drops old versions once the table has too many folders or has grown by this factor.
MAX_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: writes append row versions, and reads return the latest per key."""

    name: str
    key: tuple[str, ...]

    def upsert(self, release: Release, changes_df: DataFrame) -> None:
        """Insert or replace the rows in ``changes_df``, which must have one row per key."""
        version = F.lit(release.manifest.number)
        release.append(self.name, changes_df.withColumn("_version", version))
        row_counts = list(release.manifest.tables[self.name].folders.values())
        if (
            len(row_counts) > MOST_FOLDERS
            or sum(row_counts) > MAX_GROWTH_FACTOR * row_counts[0]
        ):
            release.replace(
                self.name, self.read(release).withColumn("_version", version)
            )

    def read(self, namespace: Namespace) -> DataFrame:
        """Return the latest row for each key."""
        versions_df = namespace.read(self.name)
        if len(namespace.folders(self.name)) == 1:
            return versions_df.drop("_version")
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC)"
        return (
            versions_df.withColumn("_version", F.expr(rank_sql))
            .filter("_version = 1")
            .drop("_version")
        )
