"""Standard semester reports on the portal logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.functions.text import decode
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import with_percent_rank
from martwright.operators.ranking import with_sort_order
from martwright.portal.logs import (
    FAILING_GRADE,
    FUNDING_LABELS,
    OTHER_LABEL,
    TOP_GRADE,
    event_totals,
    mean_activity,
    with_department,
)
from martwright.sources.scratch import checkpoint

# Maps each output column to the counter it averages.
ACTIVITY_MEANS = {
    "avg_s_all": "s_all",
    "avg_course_viewed": "s_course_viewed",
    "avg_q_attempt": "s_q_attempt_viewed",
}


def overview(logs: DataFrame) -> DataFrame:
    """Summarise the row count, department count and valid mean-activity values in one row."""
    return logs.select("depart", mean_activity().alias("activity")).agg(
        *alias_expressions(
            log_rows="count(*)",
            department_count="count(DISTINCT depart)",
            activity_values="count(activity)",
            average_activity="avg(activity)",
            max_activity="max(activity)",
        )
    )


def department_preview(
    logs: DataFrame, departments: DataFrame, num_rows: int
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary log rows with department names, to spot-check a load."""
    matched = with_department(logs, departments)
    return matched.select("userid", "courseid", "department_name").limit(num_rows)


def courses_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count distinct courses per department name; ``is_top`` flags the one with the most."""
    counts = (
        with_department(logs, departments)
        .groupBy("department_name")
        .agg(F.expr("count(DISTINCT courseid) AS course_count"))
    )
    ranked = with_sort_order(
        counts, F.desc("course_count"), F.asc_nulls_last("department_name")
    )
    return ranked.selectExpr(*counts.columns, "sort_order = 1 AS is_top")


def shared_courses(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Find courses logged under multiple department codes, at least one in ``departments``."""
    course_departments = logs.selectExpr("courseid", "depart").dropna().distinct()
    lookup = departments.selectExpr(
        "department_id AS depart", "department_name", "true AS listed"
    )
    names = "sort_array(collect_set(department_name))"
    shared = checkpoint(
        lookup_join(course_departments, lookup, "depart", "left")
        .groupBy("courseid")
        .agg(
            *alias_expressions(
                code_count="count(*)",
                department_names=f"if(size({names}) > 0, array_join({names}, ', '), NULL)",
                listed="bool_or(listed)",
            )
        )
        .filter("code_count > 1 AND listed")
        .drop("listed")
    )
    return shared.frame.selectExpr("*", f"{shared.rows}L AS shared_course_count")


def grade_distribution(logs: DataFrame) -> DataFrame:
    """Count distinct students per raw grade string."""
    counts = logs.groupBy("namer_level").agg(
        F.expr("count(DISTINCT userid) AS student_count")
    )
    return with_sort_order(counts, F.asc_nulls_last("namer_level"))


def count_enrolment_logs(logs: DataFrame) -> DataFrame:
    """Count ``log_rows`` per student, course, department and grade.

    Reports that count distinct students or courses can use this instead of the raw logs.
    """
    keys = ("userid", "courseid", "depart", "namer_level")
    return logs.groupBy(*keys).agg(*alias_expressions(log_rows="count(*)"))


def weekly_sums(logs: DataFrame) -> DataFrame:
    """Compute the sum and non-null count of each reported counter by funding code and week."""
    measures = {
        f"{counter}_{agg_func}": f"{agg_func}({counter})"
        for counter in ACTIVITY_MEANS.values()
        for agg_func in ("sum", "count")
    }
    return logs.groupBy("name_osno", "num_week").agg(*alias_expressions(**measures))


def most_active_student(df: DataFrame, row_count_expr: str = "1") -> DataFrame:
    """Return the student with the most log rows, breaking ties by lowest id.

    ``row_count_expr`` gives the number of log rows that each input row represents.
    """
    return (
        df.filter("userid IS NOT NULL")
        .groupBy("userid")
        .agg(F.expr(f"sum({row_count_expr}) AS total_logs"))
        .orderBy(F.desc("total_logs"), "userid")
        .limit(1)
    )


def weekly_average_events(sums: DataFrame) -> DataFrame:
    """Compute mean events per log row for each week from the output of ``weekly_sums``."""
    mean = alias_expressions(avg_events="try_divide(sum(s_all_sum), sum(s_all_count))")
    return with_sort_order(
        sums.groupBy("num_week").agg(*mean), F.asc_nulls_last("num_week")
    )


def activity_percent_ranks(logs: DataFrame) -> DataFrame:
    """Compute each enrolment's event total and its exact percent rank."""
    return with_percent_rank(
        checkpoint(event_totals(logs)), "total_events", "percent_rank"
    )


def top_and_failing_students(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count distinct top-graded and failing students per department name."""
    filtered_logs = logs.filter(F.col("namer_level").isin(TOP_GRADE, FAILING_GRADE))
    return (
        with_department(filtered_logs, departments)
        .groupBy(F.expr("namer_level AS grade"), "department_name")
        .agg(F.expr("count(DISTINCT userid) AS student_count"))
    )


def top_department_by_grade(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the department with the most students for each of the top and failing grades."""
    window_spec = (
        "PARTITION BY grade ORDER BY student_count DESC, department_name NULLS LAST"
    )
    return (
        top_and_failing_students(logs, departments)
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter("place = 1")
        .drop("place")
    )


def activity_by_funding_week(sums: DataFrame) -> DataFrame:
    """Compute means from ``weekly_sums``, ranked by descending activity.

    Unknown funding codes use the raw code as their label.
    """
    label = decode("name_osno", FUNDING_LABELS, F.col("name_osno")).alias("funding")
    means = {
        name: f"try_divide({c}_sum, {c}_count)" for name, c in ACTIVITY_MEANS.items()
    }
    return with_sort_order(
        sums.select(
            F.expr("name_osno AS funding_code"),
            label,
            "num_week",
            *alias_expressions(**means),
        ),
        F.desc_nulls_first("avg_s_all"),
        F.asc_nulls_last("funding_code"),
        F.asc_nulls_last("num_week"),
    )


def course_peak_week_by_funding(logs: DataFrame) -> DataFrame:
    """Break down each course's peak week by funding type, taking the earliest week on a tie."""
    funding = decode("name_osno", FUNDING_LABELS, F.lit(OTHER_LABEL)).alias("funding")
    weekly = (
        logs.filter("courseid IS NOT NULL AND num_week IS NOT NULL")
        .groupBy("courseid", "num_week", funding)
        .agg(
            *alias_expressions(events="coalesce(sum(s_all), 0)", log_rows="count(*)"),
            *_activity_means(),
        )
        .repartition("courseid")
    )
    week_total_expr = "sum(events) OVER (PARTITION BY courseid, num_week)"
    rank_expr = (
        "rank() OVER (PARTITION BY courseid ORDER BY peak_events DESC, num_week)"
    )
    return (
        weekly.selectExpr("*", f"{week_total_expr} AS peak_events")
        .selectExpr("*", f"{rank_expr} AS place")
        .filter("place = 1")
        .withColumnRenamed("num_week", "peak_week")
        .selectExpr(
            "courseid",
            "funding",
            "peak_week",
            "peak_events",
            "log_rows",
            *ACTIVITY_MEANS,
        )
    )


def semester_headlines(
    log_counts: DataFrame,
    course_counts: DataFrame,
    shared: DataFrame,
    weekly: DataFrame,
    graded: DataFrame,
) -> DataFrame:
    """Build one row of headline metrics from ``count_enrolment_logs`` and four reports.

    A ranking metric is null when no row qualifies.
    """

    def get_top_value(df: DataFrame, value_col: str, score_col: str) -> Column:
        ranked = df.dropna(subset=[value_col, score_col]).orderBy(
            F.desc(score_col), value_col
        )
        return ranked.limit(1).select(value_col).scalar()

    def get_top_department(counts: DataFrame, score_col: str) -> Column:
        return get_top_value(
            counts.filter(f"{score_col} > 0"), "department_name", score_col
        )

    excellent, failing = (
        graded.filter(graded.grade == g) for g in (TOP_GRADE, FAILING_GRADE)
    )
    metrics = {
        "department_count": log_counts.agg(F.count_distinct("depart")).scalar(),
        "shared_course_count": shared.agg(F.count("*")).scalar(),
        "busiest_student": most_active_student(log_counts, "log_rows")
        .select("userid")
        .scalar(),
        "peak_week": get_top_value(weekly, "num_week", "avg_events"),
        "most_courses_department": get_top_department(course_counts, "course_count"),
        "most_excellent_department": get_top_department(excellent, "student_count"),
        "most_failing_department": get_top_department(failing, "student_count"),
    }
    return (
        log_counts.sparkSession.range(1, numPartitions=1)
        .withColumns(metrics)
        .drop("id")
    )


def _activity_means() -> list[Column]:
    return alias_expressions(
        **{name: f"avg({counter})" for name, counter in ACTIVITY_MEANS.items()}
    )
