"""Tests for global ranking against Python sorting and Spark's single-partition windows."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.operators import ranking
from martwright.operators.quantiles import with_percent_rank
from martwright.sources.frames import create_small_df
from martwright.sources.scratch import MaterializedFrame
from tests.support import executed_plan, rows

LONGS = st.one_of(
    st.integers(-2, 2),
    st.integers(ranking.LONG_MIN, ranking.LONG_MIN + 2),
    st.integers(ranking.LONG_MAX - 2, ranking.LONG_MAX),
    st.integers(ranking.LONG_MIN, ranking.LONG_MAX),
)


def make_totals(spark, values):
    return MaterializedFrame(
        create_small_df(spark, enumerate(values), "id int, total bigint"), len(values)
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(keys=st.lists(st.tuples(LONGS, LONGS), min_size=12, max_size=40))
def test_keys_at_ranks_matches_sorted_list(spark, keys):
    ranks = [0, len(keys) // 3, len(keys) // 3 + 1, len(keys) - 1]
    actual = ranking.keys_at_ranks(
        create_small_df(spark, keys, "a bigint, b bigint"), ["a", "b"], ranks
    )
    assert actual == [sorted(keys)[rank] for rank in ranks]


def test_out_of_range_rank_raises_index_error(spark):
    with pytest.raises(IndexError):
        ranking.keys_at_ranks(spark.range(3), ["id"], [3])


@pytest.mark.parametrize("size", [1, 2, 3, 5, 6, 203])
def test_ntile_matches_window_function_on_ties(spark, size):
    rng = random.Random(size)
    totals = make_totals(
        spark, [rng.choice([0, 0, 0, -1, 7, 10**12]) for _ in range(size)]
    )
    comparison_df = totals.frame.select(
        ranking.ntile(totals, ["total", "id"], 4),
        F.expr("ntile(4) OVER (ORDER BY total, id)"),
    )
    assert all(actual == expected for actual, expected in comparison_df.collect())


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [1, 2, 3, 4, 5],
        [1, 1, 1, 2, 3, 4],
        [None, None, None, -9, 10**15, 10**15 + 1],
        [0] * 9,
    ],
)
def test_percent_rank_gives_ties_equal_rank_and_sorts_nulls_last(spark, values):
    totals = make_totals(spark, values)
    comparison_df = with_percent_rank(totals, "total", "share").select(
        "share",
        ranking.percent_rank_band(totals, "total", [0.25, 0.75]),
        F.expr("percent_rank() OVER (ORDER BY total NULLS LAST)"),
    )
    results = comparison_df.collect()
    assert len(results) == len(values)
    for percent_rank, band, expected in results:
        assert (percent_rank, band) == (expected, (expected > 0.25) + (expected > 0.75))


def test_with_row_number_avoids_window_on_large_table(spark):
    size = 200_000
    df = spark.range(size, numPartitions=5).selectExpr(
        "id", "sha(string(id)) AS ballast"
    )
    numbered_df = ranking.with_row_number(df, [F.desc("id")], "place").frame
    assert numbered_df.rdd.getNumPartitions() > 1
    mismatched_df = numbered_df.filter(f"place != {size} - id")
    assert "Window" not in executed_plan(mismatched_df)
    assert (numbered_df.count(), mismatched_df.count()) == (size, 0)


def test_keep_largest_groups_breaks_ties_by_smallest_key(spark):
    df = create_small_df(
        spark, [(key,) for key in [*"cccbbaa", None, None, None]], "key string"
    )
    assert (
        rows(ranking.keep_largest_groups(df, "key", 2)) == [("a",)] * 2 + [("c",)] * 3
    )
