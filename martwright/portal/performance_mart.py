"""The student performance mart: grade, activity totals, consistency and an activity category.

Its two variants share the same 19-column schema but apply different business rules.

===================  ==================================  ====================================
aspect               quartile                            percent rank
===================  ==================================  ====================================
graded rows          grade 2 to 5                        any grade of up to nine digits
attributes           per-column max over graded rows     latest graded row, set on insert
totals               graded rows, null as 0              all rows, null if all are null
labels               the latest row                      the row with the smallest codes
peak week            null counts are treated as 0        null counts rank highest
category             four equal-sized buckets            tied totals share a category
``last_update``      set on every row in every run       set on insert
===================  ==================================  ====================================
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import to_timestamp_ntz
from martwright.functions.numbers import exact_ratio
from martwright.functions.sql_text import alias_expressions, build_nulls_last_key
from martwright.functions.text import decode
from martwright.operators.checks import report_overflow, require_primary_key
from martwright.operators.joins import lookup_join
from martwright.operators.merge import ALWAYS, merge, update_from, update_where
from martwright.operators.ranking import ntile, percent_rank_band
from martwright.portal import spells
from martwright.portal.logs import (
    EDUCATION_LEVELS,
    ENROLMENT_KEY,
    FUNDING_LABELS,
    HAS_VALID_GRADE,
    HIGH,
    LOW,
    MEDIUM,
    OTHER_LABEL,
)
from martwright.sources.frames import RowCounter
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import publishing

TABLE = "student_performance"
COLUMN_TYPES = {
    "student_id": "bigint",
    "course_id": "bigint",
    "department_id": "bigint",
    "department_name": "string",
    "education_level": "string",
    "education_base": "string",
    "semester": "int",
    "course_year": "int",
    "final_grade": "int",
    "total_events": "bigint",
    "avg_weekly_events": "decimal(10,2)",
    "total_course_views": "bigint",
    "total_quiz_views": "bigint",
    "total_module_views": "bigint",
    "total_submissions": "bigint",
    "peak_activity_week": "int",
    "consistency_score": "decimal(5,2)",
    "activity_category": "string",
    "last_update": "timestamp_ntz",
}
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items())

ENROLMENT_ATTRIBUTES = ("department_id", "semester", "course_year", "final_grade")
TOTAL_SOURCE_COLUMNS = {
    "total_events": "s_all",
    "total_course_views": "s_course_viewed",
    "total_quiz_views": "s_q_attempt_viewed",
    "total_module_views": "s_a_course_module_viewed",
    "total_submissions": "s_a_submission_status_viewed",
}
ALWAYS_UPDATED_COLUMNS = (
    "education_level",
    "education_base",
    "peak_activity_week",
    "consistency_score",
)
HAS_NEW_GRADE = "source.final_grade IS NOT NULL"

# A consistency score implies a nonzero week count, so a null mean with a total indicates overflow.
MEAN_OVERFLOW_COUNT = """count_if(
    avg_weekly_events IS NULL AND total_events IS NOT NULL AND consistency_score IS NOT NULL)"""


def quartile_mart(
    stored: DataFrame, logs: DataFrame, departments: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the quartile mart after merging a log batch into ``stored``, which may be empty.

    An existing enrolment whose new rows are all ungraded keeps its attributes and totals. Its
    weekly mean is recomputed from the existing total and the new batch's week count.
    """
    is_graded = HAS_VALID_GRADE
    summary = _aggregate_enrolments(
        logs,
        missing_events=0,
        department_id=f"max(if({is_graded}, depart, NULL))",
        semester=f"max(if({is_graded}, num_sem, NULL))",
        course_year=f"max(if({is_graded}, kurs, NULL))",
        final_grade=f"max(if({is_graded}, numeric_grade, NULL))",
        **{
            total: f"sum(if({is_graded}, coalesce({c}, 0), 0))"
            for total, c in TOTAL_SOURCE_COLUMNS.items()
        },
        codes=f"max({build_nulls_last_key('last_week', 'leveled', 'name_osno', 'depart')})",
    )
    # Carry two temporary columns through the merge; they stay null for rows not in the batch.
    merged = materialize(
        merge(
            stored.selectExpr("*", "int(NULL) AS week_count", "bigint(NULL) AS depart"),
            summary.selectExpr("*", "codes.depart"),
            ENROLMENT_KEY,
            overwrite={
                **dict.fromkeys(
                    [*ENROLMENT_ATTRIBUTES, *TOTAL_SOURCE_COLUMNS], HAS_NEW_GRADE
                ),
                **dict.fromkeys(
                    [*ALWAYS_UPDATED_COLUMNS, "week_count", "depart"], ALWAYS
                ),
            },
            insert=HAS_NEW_GRADE,
        )
    )
    department_names = departments.toDF("depart", "latest_department")
    updated_df = update_where(
        lookup_join(merged.frame, department_names, "depart", "left"),
        "week_count IS NOT NULL",
        department_name=F.col("latest_department"),
        avg_weekly_events=_weekly_mean(),
    )
    quartile = ntile(merged, ["coalesce(total_events, 0)", *ENROLMENT_KEY], 4)
    category = F.element_at(F.lit([LOW, MEDIUM, MEDIUM, HIGH]), quartile)
    derived_cols = {
        "activity_category": category,
        "last_update": to_timestamp_ntz(run_time),
    }
    return updated_df.withColumns(derived_cols).selectExpr(*COLUMN_TYPES)


def percent_rank_mart(
    stored: DataFrame, logs: DataFrame, departments: DataFrame, run_time: datetime
) -> DataFrame:
    """The percent-rank mart after merging a log delivery into ``stored``, which may be empty.

    Every row takes the current name of its stored department, or keeps the old if that is gone.
    """
    latest_row = spells.LATEST_NUMERIC_GRADE_ROW
    summary = _aggregate_enrolments(
        logs,
        missing_events=spells.COUNT_UPPER_BOUND,
        department_id=f"{latest_row}.depart",
        semester=f"{latest_row}.num_sem",
        course_year=f"{latest_row}.kurs",
        final_grade=f"{latest_row}.numeric_grade",
        **{total: f"sum({counter})" for total, counter in TOTAL_SOURCE_COLUMNS.items()},
        codes=f"min({build_nulls_last_key('leveled', 'name_osno')})",
    ).withColumns(
        {"avg_weekly_events": _weekly_mean(), "last_update": to_timestamp_ntz(run_time)}
    )
    update_conditions = dict.fromkeys(
        [*TOTAL_SOURCE_COLUMNS, *ALWAYS_UPDATED_COLUMNS, "avg_weekly_events"], ALWAYS
    )
    merged = materialize(
        merge(
            stored,
            summary,
            ENROLMENT_KEY,
            overwrite=update_conditions,
            insert=HAS_NEW_GRADE,
        )
    )
    band = percent_rank_band(merged, "total_events", [0.25, 0.75])
    updated_df = update_from(merged.frame, departments, ["department_id"])
    return updated_df.withColumn("activity_category", F.lit([LOW, MEDIUM, HIGH])[band])


VARIANTS = {"quartile": quartile_mart, "percent-rank": percent_rank_mart}


def publish(
    logs: DataFrame,
    departments: DataFrame,
    target: str,
    run_time: datetime,
    variant: str,
    strict: bool = False,
) -> dict[str, int]:
    """Merge a log batch into the mart at ``target`` using one of the ``VARIANTS``."""
    with publishing(logs.sparkSession, target) as release:
        mart = VARIANTS[variant](
            release.read(TABLE, if_absent=SCHEMA), logs, departments, run_time
        )
        overflow_counter = RowCounter(mart, MEAN_OVERFLOW_COUNT)
        release.replace(TABLE, overflow_counter.frame)
        require_primary_key(release.read(TABLE), TABLE, ENROLMENT_KEY)
        return release.written | report_overflow(
            overflow_counter.total(mart), TABLE, strict
        )


def _aggregate_enrolments(
    logs: DataFrame, missing_events: int, **aggregates: str
) -> DataFrame:
    """Compute a variant's ``aggregates`` and the shared metrics for each enrolment.

    The aggregates run over pre-aggregated log rows. The ``codes`` aggregate selects the row that
    supplies the enrolment's education level and funding labels.
    """
    attribute_cols = ["depart", "num_sem", "kurs", "leveled", "name_osno"]
    shared_aggregates = {
        "week_count": spells.WEEK_COUNT,
        "active_week_count": spells.ACTIVE_WEEK_COUNT,
        "peak_activity_week": spells.PEAK_WEEK,
    }
    consistency = exact_ratio(
        "active_week_count", "week_count", COLUMN_TYPES["consistency_score"]
    )
    return (
        spells.preaggregate_logs(logs, attribute_cols, missing_events)
        .groupBy(*ENROLMENT_KEY)
        .agg(*alias_expressions(**aggregates, **shared_aggregates))
        .withColumns(
            {
                "education_level": decode(
                    "codes.leveled", EDUCATION_LEVELS, F.lit(OTHER_LABEL)
                ),
                "education_base": decode(
                    "codes.name_osno", FUNDING_LABELS, F.lit(OTHER_LABEL)
                ),
                "consistency_score": consistency,
            }
        )
    )


def _weekly_mean() -> Column:
    return exact_ratio("total_events", "week_count", COLUMN_TYPES["avg_weekly_events"])
