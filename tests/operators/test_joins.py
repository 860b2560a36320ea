"""Tests for lookup and as-of joins, focusing on skew where one key holds a third of the rows."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.operators.joins import (
    asof_join,
    fits_broadcast,
    lookup_join,
    with_exists_flag,
    filter_valid_links,
)
from martwright.session import settings
from martwright.sources.frames import create_small_df
from martwright.sources.scratch import checkpoint
from tests.support import assert_same_rows, executed_plan, rows

FACT_ROWS = 30_000

# Spark's defaults, with the size thresholds scaled down for the test data.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7; some keys are null or unmatched."""
    return spark.range(FACT_ROWS, numPartitions=8).selectExpr(
        "xxhash64(id) AS value",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 != 1 THEN id % 1100 END AS key",
    )


@pytest.fixture
def dimension(spark):
    return spark.range(1000).selectExpr(
        "int(nullif(id, 999)) AS key", "id * 2 AS label"
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_shuffled_lookup_join_matches_plain_join(facts, dimension, how, nulls_match):
    condition = (
        facts.key.eqNullSafe(dimension.key)
        if nulls_match
        else facts.key == dimension.key
    )
    actual = lookup_join(facts, dimension, "key", how, nulls_match=nulls_match)
    assert rows(actual) == rows(
        facts.join(dimension, condition, how).drop(dimension.key)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize("aggregated", [False, True])
def test_hot_key_is_split_across_partitions(spark, facts, dimension, how, aggregated):
    if aggregated:
        dimension = facts.groupBy("key").count()
    with settings(spark, SCALED_DOWN_CONF):
        joined = lookup_join(facts, dimension, "key", how)
        joined = lookup_join(joined, dimension.select("key"), "key", "semi")
        joined_rows = joined.select("value", "key", F.spark_partition_id()).collect()
    key_partition_counts = Counter(row[1:] for row in joined_rows)
    assert (
        sum(count for (key, _), count in key_partition_counts.items() if key == 7)
        >= FACT_ROWS / 3
    )
    assert max(key_partition_counts.values()) < FACT_ROWS / 3 / 4


def test_broadcasts_only_when_size_is_known_to_fit(facts, dimension):
    assert "Broadcast" in executed_plan(
        lookup_join(facts, dimension, "key", dimension_rows=1000)
    )
    assert not fits_broadcast(dimension, rows=10**9)
    assert not fits_broadcast(
        dimension.withColumn("name", F.lit("of any length")), rows=1
    )
    for length, should_fit in ((10, True), (20_000, False)):
        names_df = dimension.selectExpr("key", f"repeat('x', {length}) AS name")
        assert fits_broadcast(checkpoint(names_df)) == should_fit
    assert not fits_broadcast(checkpoint(dimension.selectExpr("array(key) AS keys")))


def test_lookup_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, dimension, "key", "full")


def test_valid_links_require_both_endpoints_to_exist(spark):
    nodes = create_small_df(spark, [(1, "a"), (2, "b")], "id bigint, name string")
    links = create_small_df(
        spark, [(1, 2), (1, 9), (None, 2)], "source bigint, target bigint"
    )
    assert rows(filter_valid_links(links, source=nodes, target=nodes)) == [(1, 2)]
    flagged_df = with_exists_flag(links, "source", nodes, "known")
    assert rows(flagged_df) == [(None, 2, False), (1, 2, True), (1, 9, True)]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(1)
    keys = [None, 1, 2, 3]
    days = [None, *(date(2024, 1, day) for day in range(1, 12))]
    events = [(rng.choice([*keys, 1, 4]), rng.choice(days)) for _ in range(200)]
    states = [
        (key, day, rng.choice([None, 5, 6]))
        for key in keys
        for day in rng.sample(days, 5)
    ]

    def get_latest_state(key, day):
        candidates = [
            s[1:]
            for s in states
            if key and day and s[1] and s[0] == key and s[1] <= day
        ]
        return max(candidates, default=(None, None))

    joined = asof_join(
        create_small_df(spark, events, "key bigint, day date"),
        create_small_df(spark, states, "key bigint, since date, price bigint"),
        "key",
        "day",
        "since",
    )
    assert_same_rows(
        joined.collect(), [(*event, *get_latest_state(*event)) for event in events]
    )
