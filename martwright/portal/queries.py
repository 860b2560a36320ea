"""Predefined portal queries over the raw tables in ``data_dir``.

Queries that run a job publish to a scratch directory and return the job's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martwright.defaults import RUN_TIME, SEED
from martwright.operators.sampling import sample_rows
from martwright.portal import audits, estimates, jobs, performance_mart, reports
from martwright.portal.failure_risk import score_failure_risk
from martwright.portal.study_patterns import study_patterns
from martwright.sources.scratch import materialize, create_scratch_folder
from martwright.sources.sql_scripts import read_upserts
from martwright.sources.tables import read_table, read_tables
from martwright.sources.warehouse import Namespace

SAMPLE_ROWS = 5
PREVIEW_ROWS = 10


def portal_logs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid log rows with normalized decimal separators and a numeric mean activity."""
    target = create_scratch_folder(spark, "clean-logs")
    jobs.clean(spark, data_dir, target)
    return Namespace(spark, target).read(jobs.CLEAN_LOGS)


def performance_mart_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performance mart after an initial load using the quartile rules."""
    return _build_initial_performance_mart(spark, data_dir, "quartile")


def performance_mart_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The performance mart after a first run under the percent-rank rules."""
    return _build_initial_performance_mart(spark, data_dir, "percent-rank")


def portal_semester_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary row of the semester report."""
    target = create_scratch_folder(spark, "semester-report")
    jobs.write_semester_report(spark, data_dir, target)
    return Namespace(spark, target).read(jobs.HEADLINES_TABLE)


def portal_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's size, department count and mean activity."""
    return reports.overview(_read_logs(spark, data_dir))


def courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per department."""
    return reports.courses_per_department(*_read_logs_and_departments(spark, data_dir))


def shared_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses taught by more than one department."""
    return reports.shared_courses(*_read_logs_and_departments(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per grade."""
    return reports.grade_distribution(_read_logs(spark, data_dir))


def most_active_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student with the most log rows."""
    return reports.most_active_student(_read_logs(spark, data_dir))


def weekly_average_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean events per log row for each week."""
    return reports.weekly_average_events(
        reports.weekly_sums(_read_logs(spark, data_dir))
    )


def activity_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrolment's exact percent rank by total events."""
    return reports.activity_percent_ranks(_read_logs(spark, data_dir))


def top_department_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments with the most top-graded and the most failing students."""
    return reports.top_department_by_grade(*_read_logs_and_departments(spark, data_dir))


def activity_by_funding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly activity for state-funded and fee-paying students."""
    return reports.activity_by_funding_week(
        reports.weekly_sums(_read_logs(spark, data_dir))
    )


def course_peak_week_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's peak activity week, split by funding type."""
    return reports.course_peak_week_by_funding(_read_logs(spark, data_dir))


def portal_log_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of log rows."""
    return sample_rows(_read_logs(spark, data_dir), SAMPLE_ROWS, SEED)


def log_department_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of log rows joined to their department names."""
    return reports.department_preview(
        *_read_logs_and_departments(spark, data_dir), PREVIEW_ROWS
    )


def audit_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (student, course, week) keys that are duplicated or contain a null."""
    return audits.log_key_violations(_read_logs(spark, data_dir))


def audit_log_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows that violate a column validation rule."""
    return audits.log_rule_violations(_read_logs(spark, data_dir))


def mart_grade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments whose grade differs across the three student marts."""
    return audits.grade_disagreements(_read_logs(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active students per department and week."""
    return estimates.estimate_active_students(_read_logs(spark, data_dir))


def approx_activity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each enrolment's activity as low, medium or high using approximate quartiles."""
    return estimates.estimate_activity_categories(_read_logs(spark, data_dir))


def predict_failing_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each graded enrolment's failure probability from activity up to midterm."""
    return score_failure_risk(_read_logs(spark, data_dir)).scores


def cluster_study_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster enrolments into four study patterns by their activity distribution over the term."""
    return study_patterns(_read_logs(spark, data_dir), seed=SEED)


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_logs")


def _read_logs_and_departments(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, *jobs.RAW_TABLES)


def _build_initial_performance_mart(
    spark: SparkSession, data_dir: str, variant: str
) -> DataFrame:
    target = create_scratch_folder(spark, "performance-mart")
    jobs.update_performance_mart(spark, data_dir, target, RUN_TIME, variant)
    return Namespace(spark, target).read(performance_mart.TABLE)
