"""Streaming jobs for portal logs. Results do not depend on batching, arrival order or restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.numbers import exact_ratio
from martwright.functions.sql_text import alias_expressions
from martwright.operators.checks import report_overflow
from martwright.portal import grade_mart
from martwright.portal.logs import (
    CLEAN_LOGS,
    ENROLMENT_KEY,
    REJECTED_LOGS,
    clean_logs,
    select_enrolment_rows,
    rejected_logs,
    with_department,
)
from martwright.portal.performance_mart import MEAN_OVERFLOW_COUNT
from martwright.sources.frames import RowCounter
from martwright.sources.scratch import checkpoint
from martwright.sources.warehouse import Namespace, Release
from martwright.streaming.first_copies import (
    locate_first_occurrences,
    read_rows_at_locations,
)
from martwright.streaming.keyed_table import KeyedTable
from martwright.streaming.runner import StreamConfig

GRADES = KeyedTable(grade_mart.TABLE, ENROLMENT_KEY)
STUDENT_ACTIVITY = KeyedTable("student_activity", ENROLMENT_KEY)
DEPARTMENT_ACTIVITY = KeyedTable("department_activity", ("department_id", "num_week"))


def ingest_logs(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Deduplicate incoming logs, append valid rows to the clean log and quarantine the rest.

    The state holds one 128-bit fingerprint and one location per distinct row. Full rows are
    written directly from the input files to their target table, without a shuffle.
    """
    logs_df = feed.read(spark, "user_logs")

    def append_batch(release: Release, locations_df: DataFrame) -> None:
        new_logs_df, expected_count = read_rows_at_locations(
            locations_df, logs_df.schema
        )
        written_count = 0
        for table, transform in (
            (CLEAN_LOGS, clean_logs),
            (REJECTED_LOGS, rejected_logs),
        ):
            written_count += release.append(table, transform(new_logs_df))
            release.compact(table)
        if written_count != expected_count:
            raise RuntimeError(
                f"files in {feed.inbox} changed while they were being read"
            )

    return feed.start(locate_first_occurrences(logs_df), append_batch)


def maintain_grade_mart(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Incrementally update the final grades; read them with ``read_grade_mart``."""
    return feed.start(
        grade_mart.greatest_grades(feed.read(spark, "user_logs")), GRADES.upsert
    )


def read_grade_mart(namespace: Namespace) -> DataFrame:
    """Read the streaming grade mart, excluding enrolments whose latest version has no grade."""
    return GRADES.read(namespace).filter("final_grade IS NOT NULL")


def maintain_student_activity(
    spark: SparkSession, feed: StreamConfig
) -> StreamingQuery:
    """Upsert each enrolment's event total, consistency and peak week into ``STUDENT_ACTIVITY``."""
    activity_df = (
        select_enrolment_rows(feed.read(spark, "user_logs"))
        .selectExpr(*ENROLMENT_KEY, "num_week", "coalesce(s_all, 0L) AS events")
        .groupBy(*ENROLMENT_KEY)
        .agg(
            *alias_expressions(
                total_events="sum(events)",
                week_count="size(collect_set(num_week))",
                active_weeks="size(collect_set(if(events > 0, num_week, NULL)))",
                peak="min(struct(-events, isnull(num_week), num_week))",
            )
        )
    )
    derived_cols = {
        "avg_weekly_events": exact_ratio("total_events", "week_count", "decimal(10,2)"),
        "consistency_score": exact_ratio("active_weeks", "week_count", "decimal(5,2)"),
        "peak_activity_week": activity_df.peak.num_week,
    }

    def upsert_batch(release: Release, batch_df: DataFrame) -> None:
        overflow_counter = RowCounter(batch_df, MEAN_OVERFLOW_COUNT)
        STUDENT_ACTIVITY.upsert(release, overflow_counter.frame)
        report_overflow(
            overflow_counter.total(batch_df), STUDENT_ACTIVITY.name, strict=False
        )

    return feed.start(activity_df.withColumns(derived_cols).drop("peak"), upsert_batch)


def maintain_department_activity(
    spark: SparkSession, feed: StreamConfig
) -> StreamingQuery:
    """Upsert weekly row and event counts per known department into ``DEPARTMENT_ACTIVITY``."""
    departments_df = feed.static_table(spark, "departments")
    measures = {
        "log_rows": "count(*)",
        "active_rows": "count_if(s_all > 0)",
        "total_events": "sum(s_all)",
        "avg_events": "avg(s_all)",
    }
    weekly_df = (
        feed.read(spark, "user_logs")
        .filter("depart IS NOT NULL AND num_week IS NOT NULL")
        .groupBy("depart", "num_week")
        .agg(*alias_expressions(**measures))
    )

    def upsert_batch(release: Release, batch_df: DataFrame) -> None:
        matched_df = with_department(
            checkpoint(batch_df).frame, departments_df
        ).selectExpr(
            "depart AS department_id", "department_name", "num_week", *measures
        )
        DEPARTMENT_ACTIVITY.upsert(release, matched_df)

    return feed.start(weekly_df, upsert_batch)
