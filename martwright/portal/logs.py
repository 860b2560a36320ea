"""Code mappings and decimal separator cleanup for the portal's weekly activity log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import decimal_comma_to_point, is_float
from martwright.operators.joins import lookup_join
from martwright.sources.warehouse import Release

CLEAN_LOGS = "clean_logs"
REJECTED_LOGS = "rejected_logs"

# Weekly counts of all events, course views, quiz views, module views and submissions.
COUNTER_COLUMNS = (
    "s_all",
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
)

# Labels for funding codes (state, fee-paying), level codes (bachelor, master) and any other code.
FUNDING_LABELS = {"1": "бюджет", "2": "контракт"}
EDUCATION_LEVELS = {"1": "бакалавриат", "2": "магистратура"}
OTHER_LABEL = "иное"

# Activity categories: low, medium, high.
LOW = "низкая"
MEDIUM = "средняя"
HIGH = "высокая"

FAILING_GRADE, TOP_GRADE = "2", "5"
HAS_VALID_GRADE = "namer_level IN ('2', '3', '4', '5')"

# An enrolment is a student-course pair, the primary key of all student marts.
ENROLMENT_KEY = ("student_id", "course_id")


def select_enrolment_rows(logs: DataFrame) -> DataFrame:
    """Drop rows with a null student or course ID and rename both columns to match the marts."""
    valid_df = logs.filter("userid IS NOT NULL AND courseid IS NOT NULL")
    return valid_df.withColumnsRenamed(
        {"userid": "student_id", "courseid": "course_id"}
    )


def event_totals(logs: DataFrame) -> DataFrame:
    """Compute ``total_events`` for each enrolment, graded or not, treating nulls as 0."""
    total = F.expr("sum(coalesce(s_all, 0)) AS total_events")
    return select_enrolment_rows(logs).groupBy(*ENROLMENT_KEY).agg(total)


def with_department(
    df: DataFrame, departments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``department_name`` by joining on ``depart``; an inner join drops unknown codes."""
    department_names = departments.selectExpr(
        "department_id AS depart", "department_name"
    )
    return lookup_join(df, department_names, "depart", how)


def mean_activity() -> Column:
    """Parse ``s_all_avg`` as a double, accepting a decimal comma or point; null if non-numeric."""
    normalized = decimal_comma_to_point("s_all_avg")
    return F.when(is_float(normalized), normalized.cast("double"))


def clean_logs(logs: DataFrame) -> DataFrame:
    """Return valid rows, with decimal points in all five means and ``s_all_avg`` cast to float."""
    return logs.filter(~_is_rejected()).withColumns(_cleaned_mean_columns())


def publish_clean_logs(release: Release, logs: DataFrame) -> None:
    """Overwrite the clean log and quarantine tables in a single scan of ``logs``."""
    mean_cols = _cleaned_mean_columns()
    # Rejected rows keep their raw strings; a temporary column preserves the unparseable s_all_avg.
    flagged_df = logs.withColumn(
        "unreadable", F.when(_is_rejected(), F.col("s_all_avg"))
    )
    is_clean = F.isnull("unreadable")
    parsed_mean = mean_cols.pop("s_all_avg")
    string_cols = {
        name: F.when(is_clean, col).otherwise(F.col(name))
        for name, col in mean_cols.items()
    }
    parsed_df = flagged_df.withColumns(string_cols | {"s_all_avg": parsed_mean})
    rejected_df = release.split(
        CLEAN_LOGS, parsed_df, is_clean, parsed_df.drop("unreadable").schema
    )
    release.replace(
        REJECTED_LOGS,
        rejected_df.withColumn("s_all_avg", rejected_df.unreadable).drop("unreadable"),
    )


def rejected_logs(logs: DataFrame) -> DataFrame:
    """Return the unmodified rows whose ``s_all_avg`` is neither null nor numeric."""
    return logs.filter(_is_rejected())


def _is_rejected() -> Column:
    return F.isnotnull("s_all_avg") & ~is_float(decimal_comma_to_point("s_all_avg"))


def _cleaned_mean_columns() -> dict[str, Column]:
    normalized = {
        f"{name}_avg": decimal_comma_to_point(f"{name}_avg") for name in COUNTER_COLUMNS
    }
    return normalized | {"s_all_avg": normalized["s_all_avg"].try_cast("float")}
