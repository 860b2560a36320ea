"""Tests that co-bucketed deals and properties give the same join results without a shuffle."""

import re

import pytest

from martwright.estate import market, queries, sql
from martwright.estate.tables import PROPERTIES, TRANSACTIONS
from martwright.operators.checks import IntegrityError
from martwright.session import settings
from martwright.sources.buckets import compute_bucket_count, read_bucketed
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Namespace, publishing
from tests.support import assert_matches_sql, executed_plan, rows, write_table


@pytest.fixture(scope="module")
def bucketed(spark, awkward_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("market") / "by property [1]")
    market.bucket_by_property(spark, awkward_dir, location)
    return location


@pytest.fixture
def only_tiny_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        yield


def test_bucketing_preserves_rows_and_leaves_no_catalog_tables(
    spark, awkward_dir, bucketed
):
    for name in market.JOINED_TABLES:
        assert rows(read_table(spark, bucketed, name)) == rows(
            read_table(spark, awkward_dir, name)
        )
    market.read_market(spark, bucketed)
    assert not spark.catalog.listTables(pattern="bucketed_*")
    assert Namespace(spark, bucketed).superseded_folders() == []


@pytest.mark.usefixtures("only_tiny_broadcasts")
def test_bucketed_join_avoids_shuffle(spark, awkward_dir, bucketed):
    unbucketed_plan, bucketed_plan = (
        executed_plan(queries.deal_facts(spark, s)) for s in (awkward_dir, bucketed)
    )
    assert "Exchange hashpartitioning" in unbucketed_plan
    assert (
        not re.search(r"\bExchange", bucketed_plan)
        and bucketed_plan.count("Bucketed: true") == 2
    )


def test_hot_key_is_excluded_from_buckets_and_joined_across_partitions(
    spark, tmp_path, target
):
    write_table(
        tmp_path,
        PROPERTIES,
        [{"property_id": i, "address": "г. Ан"} for i in range(300)],
    )
    for part in range(6):
        property_ids = [7 if i % 3 == 0 else i for i in range(300)]
        deals = [
            {"transaction_id": 300 * part + n, "property_id": i}
            for n, i in enumerate(property_ids)
        ]
        write_table(
            tmp_path / f"{TRANSACTIONS}.parquet", TRANSACTIONS, deals, f"part{part}"
        )
    assert market.bucket_by_property(spark, str(tmp_path), target)[TRANSACTIONS] == 1800
    bucketed_deals = read_bucketed(Namespace(spark, target), TRANSACTIONS)
    assert (
        bucketed_deals.hot_keys == [7]
        and bucketed_deals.even.filter("property_id = 7").isEmpty()
    )
    partitions_df = queries.deal_facts(spark, target).selectExpr(
        "property_id", "spark_partition_id()"
    )
    hot_key_partitions = [
        partition_id
        for property_id, partition_id in partitions_df.collect()
        if property_id == 7
    ]
    assert len(hot_key_partitions) == 606 and len(set(hot_key_partitions)) > 1


def test_replaced_table_falls_back_to_regular_join_and_is_rebucketed_alone(
    spark, awkward_dir, target
):
    market.bucket_by_property(spark, awkward_dir, target, buckets=3)
    property_folders = Namespace(spark, target).folders(PROPERTIES)
    with publishing(spark, target) as release:
        release.replace(TRANSACTIONS, read_table(spark, awkward_dir, TRANSACTIONS))
    assert_matches_sql(queries.deal_facts(spark, target), sql.DEAL_FACTS, awkward_dir)
    market.bucket_by_property(spark, target, target, buckets=3)
    assert Namespace(spark, target).folders(PROPERTIES) == property_folders
    assert market.read_market(spark, target)[0].key == "property_id"


def test_bucketing_rejects_hot_key_in_properties(spark, tmp_path, target):
    write_table(tmp_path, PROPERTIES, [{"property_id": 1}] * 9)
    write_table(tmp_path, TRANSACTIONS, [])
    with pytest.raises(IntegrityError):
        market.bucket_by_property(spark, str(tmp_path), target)


def test_bucket_count_scales_with_row_count():
    assert [
        compute_bucket_count(row_count) for row_count in (0, 10**7, 10**8, 10**11)
    ] == [8, 8, 64, 65_536]
