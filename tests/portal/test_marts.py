"""Tests for the three student marts on synthetic logs: variant differences, reruns and failures."""

from datetime import datetime

import pytest

from martwright.operators.checks import IntegrityError
from martwright.portal import performance_mart
from martwright.sources.frames import create_empty_df
from martwright.sources.warehouse import Namespace
from tests.support import rows, table

SPRING = datetime(2026, 4, 6, 2)
SUMMER = datetime(2026, 7, 1, 2)


def make_logs(spark, *entries):
    """Build logs for one course from (student, week, events, grade, department) tuples."""
    columns = ("userid", "num_week", "s_all", "namer_level", "depart")
    return table(
        spark, "user_logs", [dict(zip(columns, entry), courseid=1) for entry in entries]
    )


def make_departments(spark, names):
    records = [
        {"department_id": i, "department_name": name} for i, name in names.items()
    ]
    return table(spark, "departments", records)


@pytest.fixture
def departments(spark):
    return make_departments(spark, {1: "first", 2: "second", 3: "third"})


@pytest.mark.parametrize(
    ("variant", "expected"),
    [
        (
            "quartile",
            [
                (1, 5, "first", 8, 8, "средняя", SUMMER),
                (2, 3, "second", 1, 1, "низкая", SUMMER),
                (3, 5, "second", 30, 15, "средняя", SUMMER),
                (4, 2, "second", 50, 50, "высокая", SUMMER),
            ],
        ),
        (
            "percent-rank",
            [
                (1, 5, "first", 8, 8, "средняя", SPRING),
                (2, 5, "first", 1, 1, "низкая", SPRING),
                (3, 5, "first", None, None, "высокая", SPRING),
                (4, 2, "second", 50, 50, "средняя", SUMMER),
            ],
        ),
    ],
)
def test_incremental_batch_is_merged_and_ranked_with_existing_rows(
    spark, departments, target, variant, expected
):
    # Batch 2 omits student 1, regrades 2, has only ungraded rows for 3, adds 4 and never grades 5.
    first_batch = make_logs(
        spark, (1, 1, 8, "5", 1), (2, 1, 20, "5", 1), (3, 1, 30, "5", 1)
    )
    ungraded = [(3, 20, None, None, 2), (3, 21, None, None, 2), (5, 20, 9, None, 2)]
    second_batch = make_logs(spark, (2, 20, 1, "3", 2), (4, 20, 50, "2", 2), *ungraded)
    columns = [
        "student_id",
        "final_grade",
        "department_name",
        "total_events",
        "avg_weekly_events",
    ]
    performance_mart.publish(first_batch, departments, target, SPRING, variant)
    for _ in range(2):
        performance_mart.publish(second_batch, departments, target, SUMMER, variant)
        mart = Namespace(spark, target).read(performance_mart.TABLE)
        assert rows(mart, *columns, "activity_category", "last_update") == expected


def test_percent_rank_mart_updates_renamed_departments(spark, departments):
    logs = make_logs(spark, (1, 1, 0, "5", 1), (2, 1, 0, "5", 2))
    empty_df = create_empty_df(spark, performance_mart.SCHEMA)
    existing_df = performance_mart.percent_rank_mart(
        empty_df, logs, departments, SPRING
    )
    renamed_df = make_departments(spark, {1: "renamed"})
    mart = performance_mart.percent_rank_mart(
        existing_df, make_logs(spark), renamed_df, SUMMER
    )
    assert rows(mart, "student_id", "department_name") == [
        (1, "renamed"),
        (2, "second"),
    ]


@pytest.mark.parametrize("variant", performance_mart.VARIANTS)
def test_mean_overflow_is_counted_or_raises_in_strict_mode(
    spark, departments, target, variant
):
    logs = make_logs(
        spark, (1, 6, 2_000_000_000, "5", 1), (2, None, 3, "5", 1), (3, 6, None, "5", 1)
    )
    with pytest.raises(IntegrityError, match="too large"):
        performance_mart.publish(
            logs, departments, target, SUMMER, variant, strict=True
        )
    assert Namespace(spark, target).tables == []
    counts = performance_mart.publish(logs, departments, target, SUMMER, variant)
    assert counts == {performance_mart.TABLE: 3, "values_too_large": 1}
