"""Tests for upserts that rewrite only affected partitions, using a dict as the reference model."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from martwright.operators.merge import upsert
from martwright.sources import hash_partitions
from martwright.sources.frames import create_small_df
from martwright.sources.hash_partitions import HashPartitionedTable
from martwright.sources.warehouse import Namespace, publishing
from tests.support import rows, table

STOCK = HashPartitionedTable("stock", ("id",), "id bigint, amount int")


def upsert_stock(spark, target, records, schema=STOCK.schema):
    updates_df = create_small_df(spark, records, schema)
    with publishing(spark, target) as release:
        STOCK.rewrite(
            release,
            updates_df,
            lambda existing_df: upsert(existing_df, updates_df, STOCK.key),
        )
    return Namespace(spark, target)


def test_growing_partitions_split_without_data_loss(spark, target, monkeypatch):
    monkeypatch.setattr(hash_partitions, "ROWS_PER_PARTITION", 20)
    rng, expected = random.Random(0), {}
    for batch_size in (0, 2, 150, 3, 40, 1, 200):
        keys = rng.sample(range(-300, 300), batch_size)
        updates = {key: rng.choice([None, batch_size]) for key in keys}
        expected |= updates
        namespace = upsert_stock(spark, target, updates.items())
        assert rows(namespace.read(STOCK.name)) == sorted(expected.items())
        assert namespace.row_count(STOCK.name) == len(expected)
    partition_ids = namespace.layout(STOCK.name)["partitions"]
    assert (
        sum(2 ** (1 - partition_id.bit_length()) for partition_id in partition_ids) == 1
    )
    assert (
        len(partition_ids) > 16
        and max(namespace.manifest.tables[STOCK.name].folders.values()) < 30
    )


def test_unpartitioned_table_is_split_on_first_upsert_regardless_of_key_type(
    spark, target
):
    with publishing(spark, target) as release:
        release.replace(STOCK.name, spark.range(50).selectExpr("id", "0 AS amount"))
    upsert_stock(spark, target, [(1, 1)])
    namespace = upsert_stock(spark, target, [(2, 2), (3, 3)], "id int, amount int")
    assert len(namespace.folders(STOCK.name)) == 8
    assert rows(namespace.read(STOCK.name)) == [
        (i, i if i < 4 else 0) for i in range(50)
    ]
    assert 1 <= STOCK.near(namespace, spark.range(2, 3)).count() < 20


def test_rejects_writes_outside_rewritten_partitions(spark, target):
    upsert_stock(spark, target, [(i, 0) for i in range(50)])
    out_of_scope_df = spark.range(50).selectExpr("id", "1 AS amount")
    with pytest.raises(SparkRuntimeException), publishing(spark, target) as release:
        STOCK.rewrite(release, spark.range(1), lambda existing_df: out_of_scope_df)
    with pytest.raises(ValueError, match="appended"), publishing(
        spark, target
    ) as release:
        release.append(STOCK.name, out_of_scope_df)
    assert rows(Namespace(spark, target).read(STOCK.name)) == [
        (i, 0) for i in range(50)
    ]
