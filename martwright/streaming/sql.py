"""DuckDB reference SQL for testing the final output of streams that have no batch equivalent."""

from martwright.portal import sql

INGESTED_LOGS = (
    f"WITH user_logs AS (SELECT DISTINCT * FROM user_logs) FROM ({sql.CLEAN_LOGS})"
)

STUDENT_ACTIVITY = f"""
SELECT student_id, course_id, total_events, week_count::INT AS week_count,
    active_weeks::INT AS active_weeks,
    {sql.rounded_ratio_sql("total_events", "week_count", 10)} AS avg_weekly_events,
    {sql.rounded_ratio_sql("active_weeks", "week_count", 5)} AS consistency_score, peak_activity_week
FROM ({sql.WEEK_COUNTS}) NATURAL JOIN (
    SELECT userid AS student_id, courseid AS course_id,
        coalesce(sum(s_all), 0)::BIGINT AS total_events,
        first(num_week ORDER BY coalesce(s_all, 0) DESC, num_week NULLS LAST) AS peak_activity_week
    FROM user_logs GROUP BY ALL)
"""

DEPARTMENT_ACTIVITY = """
SELECT department_id, department_name, num_week, count(*) AS log_rows,
    count(*) FILTER (s_all > 0) AS active_rows, sum(s_all)::BIGINT AS total_events,
    avg(s_all) AS avg_events
FROM user_logs JOIN departments ON depart = department_id
WHERE num_week IS NOT NULL GROUP BY ALL
"""
