"""Tables bucketed identically on a join key, so they can be joined without a shuffle.

Each bucket is joined by a single task, which adaptive query execution cannot split. To avoid skew,
rows for any key that would fill a bucket on its own are stored separately in unbucketed files.
There are never more of these *hot* keys than buckets, and their rows are joined only to the few
matching dimension rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.sql_text import literal, quoted
from martwright.operators.joins import lookup_join
from martwright.sources import filesystem
from martwright.sources.frames import RowCounter
from martwright.sources.scratch import checkpoint
from martwright.sources.warehouse import Namespace, Release

ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8


@dataclass(frozen=True)
class Bucketed:
    """A stored table split into bucketed rows (``even``) and unbucketed hot-key rows (``hot``)."""

    key: str
    even: DataFrame
    hot: DataFrame
    hot_keys: list[int]

    def join(self, dimension: DataFrame) -> DataFrame:
        """Inner join to an identically bucketed table, with the same result as ``lookup_join``.

        ``dimension`` may be filtered or projected.
        """
        dimension_cols = [name for name in dimension.columns if name != self.key]
        bucketed_join = self.even.join(dimension, self.key).select(
            *self.even.columns, *dimension_cols
        )
        if not self.hot_keys:
            return bucketed_join
        hot_dimension = checkpoint(
            dimension.filter(F.col(self.key).isin(self.hot_keys))
        )
        return bucketed_join.union(lookup_join(self.hot, hot_dimension, self.key))


def compute_bucket_count(row_count: int) -> int:
    """Return a table's bucket count, using a power of two so it rarely changes as the table grows."""
    return max(1 << (row_count // ROWS_PER_BUCKET).bit_length(), MIN_BUCKETS)


def get_stored_bucket_count(stored: Namespace, table: str, key: str) -> int | None:
    """Return a stored table's bucket count, or None if it is not bucketed by ``key``."""
    layout = stored.layout(table)
    return layout["buckets"] if layout.get("bucketed_by") == key else None


def write_bucketed(
    release: Release, table: str, df: DataFrame, key: str, num_buckets: int
) -> int:
    """Overwrite a table with ``df``, bucketed by an integer key, and return the row count.

    ``df`` should already be materialized. Rows with a null key are stored with the hot-key rows.
    A key that occurs only once is never hot.
    """
    skew_threshold = max(df.count() // num_buckets, 1)
    hot_key_counts = (
        df.dropna(subset=[key])
        .groupBy(key)
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    hot_keys = sorted(row[key] for row in hot_key_counts.collect())
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    layout = {"bucketed_by": key, "buckets": num_buckets, "hot_keys": hot_keys}
    # Align partitions with buckets so that each bucket is written as a single file.
    bucketed_df = df.filter(~is_hot).repartition(num_buckets, key)
    hot_df = df.filter(is_hot)
    folder = release.new_folder(table)
    bucketed_counter = RowCounter(bucketed_df)
    hot_counter = RowCounter(hot_df)
    file_system, path = filesystem.locate(
        release.spark, f"{release.location}/{folder}/even"
    )
    file_system.mkdirs(path)
    with _temp_catalog_table(
        release, f"{folder}/even", df.schema, layout
    ) as temp_table:
        bucketed_counter.frame.write.insertInto(temp_table)
    hot_counter.frame.write.parquet(f"{release.location}/{folder}/hot")
    row_counts = {
        f"{folder}/even": bucketed_counter.total(bucketed_df),
        f"{folder}/hot": hot_counter.total(hot_df),
    }
    return release.register(table, df.schema, row_counts, layout)


def read_bucketed(stored: Namespace, table: str) -> Bucketed:
    """Read a table written by ``write_bucketed``, exposing its bucketing metadata to Spark."""
    layout, (bucketed_folder, hot_folder) = (
        stored.layout(table),
        stored.manifest.tables[table].folders,
    )
    hot_df = stored.read_folders(table, [hot_folder])
    with _temp_catalog_table(
        stored, bucketed_folder, hot_df.schema, layout
    ) as temp_table:
        return Bucketed(
            layout["bucketed_by"],
            stored.spark.table(temp_table),
            hot_df,
            layout["hot_keys"],
        )


@contextmanager
def _temp_catalog_table(
    stored: Namespace, folder: str, schema: StructType, layout: dict
) -> Iterator[str]:
    """Temporarily register a folder of bucketed files as a catalog table and yield its name.

    Spark only tracks bucketing metadata for catalog tables.
    """
    temp_table = f"bucketed_{uuid.uuid4().hex}"
    key = quoted(layout["bucketed_by"])
    file_system, path = filesystem.locate(stored.spark, f"{stored.location}/{folder}")
    stored.spark.sql(
        f"""CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet
        CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout["buckets"]} BUCKETS
        LOCATION {literal(filesystem.escape_glob(file_system.makeQualified(path).toString()))}"""
    )
    try:
        yield temp_table
    finally:
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        stored.spark.sql(f"DROP TABLE {temp_table}")
