"""Data quality checks for the activity log and grade reconciliation across marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    build_fingerprint_exprs,
)
from martwright.functions.sql_text import alias_expressions
from martwright.operators.checks import (
    Rule,
    key_violation_condition,
    max_length,
    not_null,
    rule_violations,
)
from martwright.portal.grade_mart import FINAL_GRADE
from martwright.portal.logs import ENROLMENT_KEY, HAS_VALID_GRADE
from martwright.portal.spells import LATEST_NUMERIC_GRADE_ROW, preaggregate_logs

LOG_KEY = ("userid", "courseid", "num_week")
MAX_TEXT_LENGTH = 255


def log_key_violations(logs: DataFrame) -> DataFrame:
    """Return log keys that contain a null or have conflicting or exact duplicate rows."""
    fingerprint_exprs = build_fingerprint_exprs(
        [name for name in logs.columns if name not in LOG_KEY]
    )
    violation_type = """CASE
        WHEN userid IS NULL OR courseid IS NULL OR num_week IS NULL THEN 'null_key'
        WHEN distinct_rows > 1 THEN 'conflict'
        ELSE 'repeat' END"""
    return (
        logs.selectExpr(*LOG_KEY, *fingerprint_exprs)
        .groupBy(*LOG_KEY, *FINGERPRINT_COLUMNS)
        .count()
        .groupBy(*LOG_KEY)
        .agg(*alias_expressions(row_count="sum(count)", distinct_rows="count(*)"))
        .filter(key_violation_condition(LOG_KEY))
        .selectExpr("*", f"{violation_type} AS problem")
    )


def log_rule_violations(logs: DataFrame) -> DataFrame:
    """Find rows with a null student or course, a grade outside 2 to 5 or an overlong string."""
    rules = [
        not_null("userid"),
        not_null("courseid"),
        Rule("grade_allowed", HAS_VALID_GRADE, "namer_level"),
        *(
            max_length(name, MAX_TEXT_LENGTH)
            for name, dtype in logs.dtypes
            if dtype == "string"
        ),
    ]
    return rule_violations(logs, rules, LOG_KEY)


def grade_disagreements(logs: DataFrame) -> DataFrame:
    """Return enrolments whose grade differs across the three student marts (null if missing)."""
    return (
        preaggregate_logs(logs, ["depart", "num_sem", "kurs"])
        .groupBy(*ENROLMENT_KEY)
        .agg(
            *alias_expressions(
                grade_mart_grade=FINAL_GRADE,
                quartile_mart_grade=f"max(if({HAS_VALID_GRADE}, numeric_grade, NULL))",
                percent_rank_mart_grade=f"{LATEST_NUMERIC_GRADE_ROW}.numeric_grade",
            )
        )
        .filter(
            "grade_mart_grade IS DISTINCT FROM quartile_mart_grade"
            " OR grade_mart_grade IS DISTINCT FROM percent_rank_mart_grade"
        )
    )
