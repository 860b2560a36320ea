"""Tests for approximate aggregations against exact results."""

import math

import pytest

from martwright.portal import estimates, queries, sql
from tests.support import assert_same_rows, rows, run_sql


def test_approx_active_students_is_within_tolerance_for_every_scope(spark, data_dir):
    exact = {
        row[:3]: row[3] for row in run_sql(sql.ACTIVE_STUDENTS, data_dir).fetchall()
    }
    estimated = {
        row[:3]: row[3] for row in rows(queries.approx_active_students(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=2)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    logs = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS userid", "bigint(log10(id + 1)) AS depart", "6 AS num_week", "1 AS s_all"
    )
    estimated = rows(estimates.estimate_active_students(logs))
    assert estimated[0] == ("all", None, None, pytest.approx(200_000, rel=0.03))
    assert (
        rows(estimates.estimate_active_students(logs.union(logs).repartition(5)))
        == estimated
    )


def test_activity_categories_use_approximate_quartile_thresholds(spark, data_dir):
    actual = queries.approx_activity_category(spark, data_dir).collect()
    exact = run_sql(sql.ACTIVITY_PERCENT_RANKS, data_dir).fetchall()
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in exact])

    totals = sorted(row.total_events for row in actual)
    thresholds = {(row.low_cut, row.high_cut) for row in actual}
    assert len(thresholds) == min(len(totals), 1)
    for threshold, quantile in (
        pair for bounds in thresholds for pair in zip(bounds, (0.25, 0.75))
    ):
        min_rank = max(math.floor((quantile - 0.005) * len(totals)), 1)
        assert (
            threshold
            in totals[min_rank - 1 : math.ceil((quantile + 0.005) * len(totals))]
        )
    for row in actual:
        category_index = (row.total_events > row.low_cut) + (
            row.total_events > row.high_cut
        )
        assert row.activity_category == ["низкая", "средняя", "высокая"][category_index]
