"""Independent DuckDB SQL reference implementations of the portal queries, used in tests."""

_NORMALISED_ACTIVITY_TEXT = "trim(replace(s_all_avg, ',', '.'), ' ')"
_ACTIVITY = rf"""CASE
    WHEN regexp_full_match({_NORMALISED_ACTIVITY_TEXT}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({_NORMALISED_ACTIVITY_TEXT} AS FLOAT))
    THEN {_NORMALISED_ACTIVITY_TEXT} END"""

_ENROLMENT_ROWS = """
    SELECT userid AS student_id, courseid AS course_id, * EXCLUDE (userid, courseid)
    FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL"""

_LEVEL = "CASE leveled WHEN '1' THEN 'бакалавриат' WHEN '2' THEN 'магистратура' ELSE 'иное' END"
_FUNDING = (
    "CASE name_osno WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE 'иное' END"
)

_MEANS = """avg(s_all) AS avg_s_all, avg(s_course_viewed) AS avg_course_viewed,
    avg(s_q_attempt_viewed) AS avg_q_attempt"""


def rounded_ratio_sql(numerator: str, denominator: str, precision: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero without floating point."""
    hundredths = (
        f"(200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)"
    )
    return f"try_cast(sign({numerator}) * ({hundredths})::BIGINT * 0.01 AS DECIMAL({precision}, 2))"


CLEAN_LOGS = f"""
SELECT * REPLACE (
    ({_ACTIVITY})::FLOAT AS s_all_avg,
    replace(s_course_viewed_avg, ',', '.') AS s_course_viewed_avg,
    replace(s_q_attempt_viewed_avg, ',', '.') AS s_q_attempt_viewed_avg,
    replace(s_a_course_module_viewed_avg, ',', '.') AS s_a_course_module_viewed_avg,
    replace(s_a_submission_status_viewed_avg, ',', '.') AS s_a_submission_status_viewed_avg)
FROM user_logs
WHERE s_all_avg IS NULL OR {_ACTIVITY} IS NOT NULL
"""

OVERVIEW = f"""
SELECT count(*) AS log_rows, count(DISTINCT depart) AS department_count,
    count(activity) AS activity_values, avg(activity) AS average_activity,
    max(activity) AS max_activity
FROM (SELECT depart, ({_ACTIVITY})::DOUBLE AS activity FROM user_logs)
"""

COURSES_PER_DEPARTMENT = """
SELECT department_name, count(DISTINCT courseid) AS course_count,
    row_number() OVER (ORDER BY course_count DESC, department_name NULLS LAST) = 1 AS is_top
FROM user_logs JOIN departments ON depart = department_id
GROUP BY department_name
"""

SHARED_COURSES = """
SELECT courseid, count(DISTINCT depart) AS code_count,
    string_agg(DISTINCT department_name, ', ' ORDER BY department_name) AS department_names,
    count(*) OVER () AS shared_course_count
FROM user_logs LEFT JOIN departments ON depart = department_id
WHERE courseid IS NOT NULL
GROUP BY courseid
HAVING code_count > 1 AND count(department_id) > 0
"""

GRADE_DISTRIBUTION = """
SELECT namer_level, count(DISTINCT userid) AS student_count,
    (row_number() OVER (ORDER BY namer_level NULLS LAST))::INT AS sort_order
FROM user_logs GROUP BY namer_level
"""

MOST_ACTIVE_STUDENT = """
SELECT userid, count(*) AS total_logs FROM user_logs WHERE userid IS NOT NULL
GROUP BY userid ORDER BY total_logs DESC, userid LIMIT 1
"""

WEEKLY_AVERAGE_EVENTS = """
SELECT num_week, avg(s_all) AS avg_events,
    (row_number() OVER (ORDER BY num_week NULLS LAST))::INT AS sort_order
FROM user_logs GROUP BY num_week
"""

ACTIVITY_PERCENT_RANKS = f"""
SELECT student_id, course_id, coalesce(sum(s_all), 0)::BIGINT AS total_events,
    percent_rank() OVER (ORDER BY total_events) AS percent_rank
FROM ({_ENROLMENT_ROWS}) GROUP BY student_id, course_id
"""

_GRADED_STUDENTS = """
SELECT namer_level AS grade, department_name, count(DISTINCT userid) AS student_count
FROM user_logs JOIN departments ON depart = department_id
WHERE namer_level IN ('2', '5')
GROUP BY namer_level, department_name
"""

TOP_DEPARTMENT_BY_GRADE = f"""
SELECT DISTINCT ON (grade) * FROM ({_GRADED_STUDENTS})
ORDER BY grade, student_count DESC, department_name NULLS LAST
"""

ACTIVITY_BY_FUNDING_WEEK = f"""
SELECT name_osno AS funding_code,
    CASE name_osno WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE name_osno END AS funding,
    num_week, {_MEANS},
    (row_number() OVER (
        ORDER BY avg(s_all) DESC NULLS FIRST, name_osno NULLS LAST, num_week NULLS LAST
    ))::INT AS sort_order
FROM user_logs GROUP BY name_osno, num_week
"""

COURSE_PEAK_WEEK_BY_FUNDING = f"""
WITH peaks AS (
    SELECT DISTINCT ON (courseid) courseid, num_week, sum(coalesce(s_all, 0))::BIGINT AS peak_events
    FROM user_logs WHERE num_week IS NOT NULL
    GROUP BY courseid, num_week ORDER BY courseid, peak_events DESC, num_week)
SELECT courseid, {_FUNDING} AS funding, num_week AS peak_week, peak_events,
    count(*) AS log_rows, {_MEANS}
FROM user_logs JOIN peaks USING (courseid, num_week)
GROUP BY ALL
"""

SEMESTER_HEADLINES = f"""
WITH graded AS (
    SELECT * FROM ({_GRADED_STUDENTS}) WHERE department_name IS NOT NULL AND student_count > 0)
SELECT
    (SELECT count(DISTINCT depart) FROM user_logs) AS department_count,
    (SELECT count(*) FROM ({SHARED_COURSES})) AS shared_course_count,
    (SELECT userid FROM ({MOST_ACTIVE_STUDENT})) AS busiest_student,
    (SELECT num_week FROM ({WEEKLY_AVERAGE_EVENTS})
        WHERE num_week IS NOT NULL AND avg_events IS NOT NULL
        ORDER BY avg_events DESC, num_week LIMIT 1) AS peak_week,
    (SELECT department_name FROM ({COURSES_PER_DEPARTMENT})
        WHERE department_name IS NOT NULL AND course_count > 0
        ORDER BY course_count DESC, department_name LIMIT 1) AS most_courses_department,
    (SELECT department_name FROM graded WHERE grade = '5'
        ORDER BY student_count DESC, department_name LIMIT 1) AS most_excellent_department,
    (SELECT department_name FROM graded WHERE grade = '2'
        ORDER BY student_count DESC, department_name LIMIT 1) AS most_failing_department
"""

FINAL_GRADES = f"""
SELECT student_id, course_id, max(depart) AS department_id, max(num_sem) AS semester,
    max(kurs) AS course_year, try_cast(max(namer_level) AS INT) AS final_grade
FROM ({_ENROLMENT_ROWS}) WHERE namer_level IS NOT NULL
GROUP BY student_id, course_id
HAVING max(namer_level) IN ('2', '3', '4', '5')
"""

GRADE_MART = (
    f"SELECT *, TIMESTAMP '2026-07-01 02:00:00' AS last_update FROM ({FINAL_GRADES})"
)

GRADE_MART_TUPLES = f"""
SELECT student_id, course_id,
    '(' || concat_ws(',', student_id, course_id, coalesce(department_id::VARCHAR, 'NULL'),
        coalesce(semester::VARCHAR, 'NULL'), coalesce(course_year::VARCHAR, 'NULL'), final_grade,
        chr(39) || last_update || chr(39)) || ')' AS row_values
FROM ({GRADE_MART})
"""

GRADE_TOTALS_WITH_DEFAULTS = f"""
SELECT student_id, course_id, max(namer_level)::INT AS final_grade,
    sum(s_all)::BIGINT AS total_events, 0::BIGINT AS total_course_views,
    0::BIGINT AS total_quiz_views, 0::BIGINT AS total_module_views, 0::BIGINT AS total_submissions,
    NULL::VARCHAR AS activity_category, TIMESTAMP '2026-07-01 02:00:00' AS last_update
FROM ({_ENROLMENT_ROWS}) WHERE namer_level IN ('2', '3', '4', '5')
GROUP BY student_id, course_id
"""

WEEK_COUNTS = f"""
SELECT student_id, course_id, count(DISTINCT num_week) AS week_count,
    count(DISTINCT num_week) FILTER (s_all > 0) AS active_weeks
FROM ({_ENROLMENT_ROWS}) GROUP BY student_id, course_id
"""

QUARTILE_GRADED_MEASURES = f"""
SELECT student_id, course_id, max(depart) AS department_id, max(num_sem) AS semester,
    max(kurs) AS course_year, max(namer_level)::INT AS final_grade,
    coalesce(sum(s_all), 0)::BIGINT AS total_events,
    coalesce(sum(s_course_viewed), 0)::BIGINT AS total_course_views,
    coalesce(sum(s_q_attempt_viewed), 0)::BIGINT AS total_quiz_views,
    coalesce(sum(s_a_course_module_viewed), 0)::BIGINT AS total_module_views,
    coalesce(sum(s_a_submission_status_viewed), 0)::BIGINT AS total_submissions
FROM ({_ENROLMENT_ROWS}) WHERE namer_level IN ('2', '3', '4', '5')
GROUP BY student_id, course_id
"""

QUARTILE_OVERALL_MEASURES = f"""
WITH latest AS (
    SELECT DISTINCT ON (student_id, course_id) student_id, course_id, department_name,
        {_LEVEL} AS education_level, {_FUNDING} AS education_base
    FROM ({_ENROLMENT_ROWS}) LEFT JOIN departments ON depart = department_id
    ORDER BY num_week DESC NULLS FIRST, leveled DESC NULLS FIRST, name_osno DESC NULLS FIRST,
        depart DESC NULLS FIRST),
busiest AS (
    SELECT student_id, course_id,
        first(num_week ORDER BY coalesce(s_all, 0) DESC, num_week NULLS LAST) AS peak_activity_week
    FROM ({_ENROLMENT_ROWS}) GROUP BY ALL)
SELECT * FROM latest NATURAL JOIN busiest NATURAL JOIN ({WEEK_COUNTS})
"""

PERCENT_RANK_ATTRIBUTES = f"""
SELECT DISTINCT ON (student_id, course_id) student_id, course_id, depart AS department_id,
    department_name, num_sem AS semester, kurs AS course_year,
    try_cast(namer_level AS INT) AS final_grade
FROM ({_ENROLMENT_ROWS}) LEFT JOIN departments ON depart = departments.department_id
WHERE regexp_full_match(namer_level, '[0-9]{{1,9}}')
ORDER BY num_week DESC NULLS FIRST, depart DESC NULLS FIRST, num_sem DESC NULLS FIRST,
    kurs DESC NULLS FIRST, final_grade DESC
"""

PERCENT_RANK_MEASURES = f"""
SELECT * FROM (
    SELECT student_id, course_id,
        first({_LEVEL} ORDER BY leveled NULLS LAST, name_osno NULLS LAST) AS education_level,
        first({_FUNDING} ORDER BY leveled NULLS LAST, name_osno NULLS LAST) AS education_base,
        sum(s_all)::BIGINT AS total_events,
        sum(s_course_viewed)::BIGINT AS total_course_views,
        sum(s_q_attempt_viewed)::BIGINT AS total_quiz_views,
        sum(s_a_course_module_viewed)::BIGINT AS total_module_views,
        sum(s_a_submission_status_viewed)::BIGINT AS total_submissions,
        first(num_week ORDER BY s_all DESC NULLS FIRST, num_week NULLS LAST) AS peak_activity_week
    FROM ({_ENROLMENT_ROWS}) GROUP BY ALL
) NATURAL JOIN ({WEEK_COUNTS})
"""

_SHARED_MART_COLUMNS = f"""
    student_id, course_id, department_id, department_name, education_level, education_base,
    semester, course_year, final_grade, total_events,
    {rounded_ratio_sql("total_events", "week_count", 10)} AS avg_weekly_events,
    total_course_views, total_quiz_views, total_module_views, total_submissions,
    peak_activity_week, {rounded_ratio_sql("active_weeks", "week_count", 5)} AS consistency_score"""

QUARTILE_MART_COLUMNS = f"""{_SHARED_MART_COLUMNS},
    ['низкая', 'средняя', 'средняя', 'высокая'][
        ntile(4) OVER (ORDER BY total_events, student_id, course_id)] AS activity_category,
    TIMESTAMP '2026-07-01 02:00:00' AS last_update"""

PERCENT_RANK_MART_COLUMNS = f"""{_SHARED_MART_COLUMNS},
    CASE WHEN percent_rank() OVER (ORDER BY total_events NULLS LAST) <= 0.25 THEN 'низкая'
        WHEN percent_rank() OVER (ORDER BY total_events NULLS LAST) <= 0.75 THEN 'средняя'
        ELSE 'высокая' END AS activity_category"""

QUARTILE_MART = f"""
SELECT {QUARTILE_MART_COLUMNS}
FROM ({QUARTILE_GRADED_MEASURES}) NATURAL JOIN ({QUARTILE_OVERALL_MEASURES})
"""

PERCENT_RANK_MART = f"""
SELECT {PERCENT_RANK_MART_COLUMNS}, TIMESTAMP '2026-07-01 02:00:00' AS last_update
FROM ({PERCENT_RANK_ATTRIBUTES}) NATURAL JOIN ({PERCENT_RANK_MEASURES})
"""

GRADE_MISMATCHES = f"""
SELECT student_id, course_id, a.final_grade AS grade_mart_grade,
    b.final_grade AS quartile_mart_grade, c.final_grade AS percent_rank_mart_grade
FROM ({FINAL_GRADES}) a
FULL JOIN ({QUARTILE_GRADED_MEASURES}) b USING (student_id, course_id)
FULL JOIN ({PERCENT_RANK_ATTRIBUTES}) c USING (student_id, course_id)
WHERE a.final_grade IS DISTINCT FROM b.final_grade OR b.final_grade IS DISTINCT FROM c.final_grade
"""

LOG_KEY_VIOLATIONS = """
SELECT userid, courseid, num_week, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    CASE WHEN userid IS NULL OR courseid IS NULL OR num_week IS NULL THEN 'null_key'
        WHEN count(*) > 1 THEN 'conflict' ELSE 'repeat' END AS problem
FROM (SELECT *, count(*) AS copies FROM user_logs GROUP BY ALL)
GROUP BY userid, courseid, num_week
HAVING row_count > 1 OR problem = 'null_key'
"""

LOG_RULE_VIOLATIONS = """
SELECT userid, courseid, num_week, 'userid_not_null' AS rule_name, NULL::VARCHAR AS bad_value
FROM user_logs WHERE userid IS NULL
UNION ALL
SELECT userid, courseid, num_week, 'courseid_not_null', NULL FROM user_logs WHERE courseid IS NULL
UNION ALL
SELECT userid, courseid, num_week, 'grade_allowed', namer_level
FROM user_logs WHERE namer_level NOT IN ('2', '3', '4', '5')
UNION ALL
SELECT userid, courseid, num_week, column_name || '_length', content
FROM (
    UNPIVOT user_logs ON COLUMNS('_avg$|^name|^leveled$|^date_vatt$')
    INTO NAME column_name VALUE content)
WHERE length(content) > 255
"""

LOGS_WITH_DEPARTMENT = """
SELECT userid, courseid, department_name FROM user_logs JOIN departments ON depart = department_id
"""

ACTIVE_STUDENTS = """
SELECT ['department_week', 'department', 'week', 'all'][grouping(depart, num_week) + 1] AS scope,
    depart, num_week, count(DISTINCT userid) AS active_students
FROM user_logs
WHERE s_all > 0 AND userid IS NOT NULL AND depart IS NOT NULL AND num_week IS NOT NULL
GROUP BY CUBE (depart, num_week) HAVING count(*) > 0
"""

MIDTERM_OUTCOMES = f"""
SELECT student_id, course_id, student_id % 5 = 0 AS is_test, bool_or(namer_level = '2') AS failed,
    avg(coalesce(s_all, 0)) FILTER (num_week <= 14) AS mean_events
FROM ({_ENROLMENT_ROWS}) GROUP BY student_id, course_id
HAVING bool_or(num_week <= 14) AND bool_or(namer_level IN ('2', '3', '4', '5'))
"""

TERM_PHASE_SHARES = f"""
SELECT student_id, course_id,
    sum(s_all * (num_week < 11)::INT) / sum(s_all) AS share_1,
    sum(s_all * (num_week IN (11, 12, 13, 14))::INT) / sum(s_all) AS share_2,
    sum(s_all * (num_week IN (15, 16, 17, 18, 19))::INT) / sum(s_all) AS share_3,
    sum(s_all * (num_week > 19)::INT) / sum(s_all) AS share_4
FROM ({_ENROLMENT_ROWS}) WHERE s_all > 0 AND num_week IS NOT NULL GROUP BY student_id, course_id
"""
