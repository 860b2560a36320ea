"""Portal jobs. Each takes data locations, publishes atomically and returns row counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.checks import require_no_violations, require_primary_key
from martwright.parallel import run_concurrently
from martwright.portal import audits, grade_mart, performance_mart, reports
from martwright.portal.logs import (
    CLEAN_LOGS,
    ENROLMENT_KEY,
    REJECTED_LOGS,
    publish_clean_logs,
)
from martwright.sources.csv_files import read_csv, require_csv
from martwright.sources.jdbc import Database, append_once
from martwright.sources.scratch import materialize
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Namespace, publishing

RAW_TABLES = ("user_logs", "departments")
HEADLINES_TABLE = "headlines"


def load_csv(
    spark: SparkSession, source: str, target: str, multiline: bool = True
) -> dict[str, int]:
    """Load logs and departments from CSV, failing on a malformed record or bad department key."""
    tables = {
        name: read_csv(
            spark, require_csv(spark, source, name), SCHEMAS[name], multiline
        )
        for name in RAW_TABLES
    }
    with publishing(spark, target) as release:
        release.replace_all(tables)
        require_primary_key(
            release.read("departments"), "departments", ["department_id"]
        )
    return release.written


def clean(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> dict[str, int]:
    """Publish the cleaned log and quarantine rejected rows. If ``strict``, fail on any reject."""
    with publishing(spark, target) as release:
        publish_clean_logs(release, read_table(spark, source, "user_logs"))
        if strict:
            rejected_df = release.read(REJECTED_LOGS).select("s_all_avg")
            require_no_violations(rejected_df, "s_all_avg is not always a number")
    return release.written


def write_audits(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Publish the log's key and rule violations, and grade mismatches between marts."""
    logs = read_table(spark, source, "user_logs")
    audit_tables = {
        "key_problems": audits.log_key_violations(logs),
        "rule_violations": audits.log_rule_violations(logs),
        "grade_disagreements": audits.grade_disagreements(logs),
    }
    with publishing(spark, target) as release:
        return release.replace_all(audit_tables)


def update_grade_mart(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    cleaned: str | None = None,
) -> dict[str, int]:
    """Upsert final grades from the incoming log batch into the grade mart."""
    return grade_mart.publish(_read_logs(spark, source, cleaned), target, run_time)


def update_performance_mart(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    variant: str = "quartile",
    cleaned: str | None = None,
    strict: bool = False,
) -> dict[str, int]:
    """Merge the delivered log into the performance mart, by quartile or percent-rank rules.

    A mean too large for its column is stored as null and counted or, if strict, fails the run.
    """
    logs = _read_logs(spark, source, cleaned)
    departments = read_table(spark, source, "departments")
    return performance_mart.publish(
        logs, departments, target, run_time, variant, strict
    )


def sync_grades(
    spark: SparkSession,
    source: str,
    run_time: datetime,
    database: Database | None = None,
) -> dict[str, int]:
    """Upsert final grades into a database table, configured from the environment by default."""
    logs = read_table(spark, source, "user_logs")
    return grade_mart.synchronise(
        logs, database or Database.from_environment(), run_time
    )


def write_grade_script(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    table: str = f"marts.{grade_mart.DATABASE_TABLE}",
) -> dict[str, int]:
    """Write final grades as SQL files of batched upserts, for PostgreSQL 9.5 or later."""
    return grade_mart.export_script(
        read_table(spark, source, "user_logs"), target, table, run_time
    )


def send_grades(
    spark: SparkSession, source: str, database: Database | None = None
) -> dict[str, int]:
    """Append final grades to a database table, configured from the environment by default."""
    grades = grade_mart.final_grades(read_table(spark, source, "user_logs"))
    database = database or Database.from_environment()
    return {
        grade_mart.TABLE: append_once(grades, database, grade_mart.TABLE, ENROLMENT_KEY)
    }


def write_semester_report(
    spark: SparkSession, source: str, target: str, cleaned: str | None = None
) -> dict[str, int]:
    """Publish the six semester report tables and a one-row summary, using two log scans."""
    logs = _read_logs(spark, source, cleaned)
    departments = read_table(spark, source, "departments")
    summaries = {
        "attended": reports.count_enrolment_logs(logs),
        "weeks": reports.weekly_sums(logs),
    }
    materialized = run_concurrently(
        spark, summaries, lambda name: materialize(summaries[name]).frame
    )
    enrolments, weekly_totals = materialized.values()
    report_builders = {
        "courses_per_department": lambda: reports.courses_per_department(
            enrolments, departments
        ),
        "shared_courses": lambda: reports.shared_courses(enrolments, departments),
        "grade_distribution": lambda: reports.grade_distribution(enrolments),
        "top_and_failing_students": lambda: reports.top_and_failing_students(
            enrolments, departments
        ),
        "weekly_average_events": lambda: reports.weekly_average_events(weekly_totals),
        "activity_by_funding_week": lambda: reports.activity_by_funding_week(
            weekly_totals
        ),
    }
    with publishing(spark, target) as release:
        run_concurrently(
            spark,
            report_builders,
            lambda name: release.replace(name, report_builders[name]()),
        )
        headlines = reports.semester_headlines(
            enrolments,
            course_counts=release.read("courses_per_department"),
            shared=release.read("shared_courses"),
            weekly=release.read("weekly_average_events"),
            graded=release.read("top_and_failing_students"),
        )
        release.replace(HEADLINES_TABLE, headlines)
    return release.written


def _read_logs(spark: SparkSession, source: str, cleaned: str | None) -> DataFrame:
    """Read the clean log from the ``cleaned`` path if given, or the raw log from ``source``."""
    if cleaned is None:
        return read_table(spark, source, "user_logs")
    return Namespace(spark, cleaned).read(CLEAN_LOGS)
