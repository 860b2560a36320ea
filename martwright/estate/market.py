"""Bucketing and joins for deals and properties, the two large tables most market reports use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.estate.tables import PROPERTIES, TRANSACTIONS
from martwright.operators.checks import IntegrityError
from martwright.operators.joins import lookup_join
from martwright.parallel import run_concurrently
from martwright.sources.buckets import (
    Bucketed,
    compute_bucket_count,
    get_stored_bucket_count,
    read_bucketed,
    write_bucketed,
)
from martwright.sources.tables import read_tables
from martwright.sources.warehouse import Namespace, publishing

JOIN_KEY = "property_id"
JOINED_TABLES = (TRANSACTIONS, PROPERTIES)

Deals = DataFrame | Bucketed


def bucket_by_property(
    spark: SparkSession, source: str, target: str, buckets: int | None = None
) -> dict[str, int]:
    """Bucket deals and properties by their join key so reports can join them without a shuffle.

    By default, the bucket count is derived from the larger table. The target may be the raw layer
    itself, in which case tables that already have the requested bucketing are not rewritten.
    """
    tables = dict(zip(JOINED_TABLES, read_tables(spark, source, *JOINED_TABLES)))
    buckets = buckets or compute_bucket_count(
        max(table.count() for table in tables.values())
    )
    with publishing(spark, target) as release:
        in_place = release.location == source.rstrip("/")

        def bucket_table(name: str) -> int:
            if in_place and get_stored_bucket_count(release, name, JOIN_KEY) == buckets:
                return release.row_count(name)
            return write_bucketed(release, name, tables[name], JOIN_KEY, buckets)

        row_counts = run_concurrently(spark, tables, bucket_table)
        if duplicate_keys := release.layout(PROPERTIES)["hot_keys"]:
            raise IntegrityError(
                f"{PROPERTIES} repeats its key, for example {duplicate_keys[0]}"
            )
    return row_counts


def read_market(spark: SparkSession, source: str) -> tuple[Deals, DataFrame]:
    """Read deals and properties, using bucketed reads if both have the same bucketing."""
    namespace = Namespace(spark, source)
    deal_buckets, property_buckets = (
        get_stored_bucket_count(namespace, name, JOIN_KEY) for name in JOINED_TABLES
    )
    if deal_buckets and deal_buckets == property_buckets:
        return (
            read_bucketed(namespace, TRANSACTIONS),
            read_bucketed(namespace, PROPERTIES).even,
        )
    transactions, properties = read_tables(spark, source, *JOINED_TABLES)
    return transactions, properties


def join_properties(transactions: Deals, properties: DataFrame) -> DataFrame:
    """Inner join deals to the given properties, using a bucketed join when available."""
    if isinstance(transactions, Bucketed):
        return transactions.join(properties)
    return lookup_join(transactions, properties, JOIN_KEY)
