"""Brute-force DuckDB SQL reference implementations of the skill queries, used by the tests."""

# Shared CTEs for the queries below: employees, holds, needs, asks, has and may_hold.
INFERENCE_CTES = """
WITH named_rows AS (
    FROM employee_knowledge WHERE employee_id IS NOT NULL AND full_name IS NOT NULL),
employees AS (SELECT employee_id, max(full_name) AS full_name FROM named_rows GROUP BY ALL),
holds AS (
    SELECT DISTINCT employee_id, knowledge_id FROM named_rows JOIN knowledge USING (knowledge_id)),
needs AS (
    SELECT DISTINCT competency_id, knowledge_id FROM competency_knowledge
    JOIN competencies USING (competency_id) JOIN knowledge USING (knowledge_id)),
asks AS (
    SELECT DISTINCT position_id, competency_id FROM position_competency
    JOIN job_positions USING (position_id) JOIN competencies USING (competency_id)),
lacks_knowledge AS (
    FROM (FROM employees, needs) ANTI JOIN holds USING (employee_id, knowledge_id)),
has AS (
    SELECT employee_id, competency_id, competency_name FROM (FROM employees, competencies)
    ANTI JOIN lacks_knowledge USING (employee_id, competency_id)),
lacks_competency AS (
    FROM (FROM employees, asks) ANTI JOIN has USING (employee_id, competency_id)),
may_hold AS (
    SELECT employee_id, position_id, position_name FROM (FROM employees, job_positions)
    ANTI JOIN lacks_competency USING (employee_id, position_id))
"""

EMPLOYEE_COMPETENCIES = f"{INFERENCE_CTES} FROM has"

ELIGIBLE_POSITIONS = f"{INFERENCE_CTES} FROM may_hold"

INFERRED_FACTS = f"""{INFERENCE_CTES}
SELECT employee_id, 'competency' AS fact_type, competency_id AS target_id FROM has
UNION ALL SELECT employee_id, 'position', position_id FROM may_hold
"""

KNOWLEDGE_GAPS = f"""{INFERENCE_CTES}
SELECT employee_id, competency_id, count(knowledge_id) = 0 AS is_met,
    coalesce(list_sort(list(knowledge_id) FILTER (knowledge_id IS NOT NULL)), [])
        AS missing_knowledge_ids
FROM (FROM employees, competencies) LEFT JOIN lacks_knowledge USING (employee_id, competency_id)
GROUP BY employee_id, competency_id
"""

COMPETENCY_GAPS = f"""{INFERENCE_CTES}
SELECT employee_id, position_id, count(competency_id) = 0 AS is_eligible,
    coalesce(list_sort(list(competency_id) FILTER (competency_id IS NOT NULL)), [])
        AS missing_competency_ids
FROM (FROM employees, job_positions) LEFT JOIN lacks_competency USING (employee_id, position_id)
GROUP BY employee_id, position_id
"""

PROFILES = f"""{INFERENCE_CTES}
SELECT employee_id, full_name,
    list_sort(ARRAY(SELECT knowledge_name FROM holds JOIN knowledge USING (knowledge_id)
        WHERE employee_id = e.employee_id AND knowledge_name IS NOT NULL)) AS knowledge_names,
    list_sort(ARRAY(SELECT competency_name FROM has
        WHERE employee_id = e.employee_id AND competency_name IS NOT NULL)) AS competency_names,
    list_sort(ARRAY(SELECT position_name FROM may_hold
        WHERE employee_id = e.employee_id AND position_name IS NOT NULL)) AS position_names
FROM employees e
"""

REQUIREMENT_SUMMARY = f"""{INFERENCE_CTES}
SELECT target_type, target_id, target_name, count(item)::INT AS required_count,
    coalesce(list_sort(list(name) FILTER (name IS NOT NULL)), []) AS required_names
FROM (
    SELECT 'competency', competency_id, competency_name, knowledge_id, knowledge_name
    FROM competencies LEFT JOIN needs USING (competency_id) LEFT JOIN knowledge USING (knowledge_id)
    UNION ALL
    SELECT 'position', position_id, position_name, competency_id, competency_name
    FROM job_positions LEFT JOIN asks USING (position_id)
    LEFT JOIN competencies USING (competency_id)
) AS listed (target_type, target_id, target_name, item, name)
GROUP BY target_type, target_id, target_name
"""

STAFFING_SUMMARY = f"""{INFERENCE_CTES},
targets (target_type, target_id, target_name) AS (
    SELECT 'competency', * FROM competencies UNION ALL SELECT 'position', * FROM job_positions),
lacks (target_type, target_id, employee_id, item) AS (
    SELECT 'competency', competency_id, employee_id, knowledge_id FROM lacks_knowledge
    UNION ALL SELECT 'position', position_id, employee_id, competency_id FROM lacks_competency),
short AS (
    SELECT target_type, target_id, count(*) AS people, count(*) FILTER (items = 1) AS by_one
    FROM (SELECT * EXCLUDE (item), count(*) AS items FROM lacks GROUP BY ALL) GROUP BY ALL),
most_lacked AS (
    SELECT DISTINCT ON (target_type, target_id) * EXCLUDE (employee_id), count(*) AS lackers
    FROM lacks GROUP BY ALL ORDER BY lackers DESC, item)
SELECT targets.*, (SELECT count(*) FROM employees) - coalesce(people, 0) AS qualified_count,
    coalesce(by_one, 0) AS one_short_count, item AS top_missing_id,
    coalesce(lackers, 0) AS top_missing_count
FROM targets LEFT JOIN short USING (target_type, target_id)
LEFT JOIN most_lacked USING (target_type, target_id)
"""

NEAREST_POSITIONS = f"""{INFERENCE_CTES}
SELECT DISTINCT ON (employee_id) employee_id, position_id,
    count(DISTINCT knowledge_id)::INT AS missing_count,
    list_sort(list(DISTINCT knowledge_id)) AS missing_knowledge_ids
FROM lacks_knowledge JOIN asks USING (competency_id)
GROUP BY employee_id, position_id ORDER BY missing_count, position_id
"""

BROKEN_LINKS = """
SELECT table_name, source_id, target_id,
    if(source_ok, 'target', if(target_ok, 'source', 'both')) AS bad_end, count(*) AS row_count,
    if(table_name = 'employee_knowledge', 'skipped', 'fatal') AS severity
FROM (
    SELECT 'competency_knowledge', competency_id, knowledge_id,
        competency_id IN (SELECT competency_id FROM competencies),
        knowledge_id IN (SELECT knowledge_id FROM knowledge)
    FROM competency_knowledge
    UNION ALL
    SELECT 'position_competency', position_id, competency_id,
        position_id IN (SELECT position_id FROM job_positions),
        competency_id IN (SELECT competency_id FROM competencies)
    FROM position_competency
    UNION ALL
    SELECT 'employee_knowledge', employee_id, knowledge_id, employee_id IS NOT NULL,
        knowledge_id IN (SELECT knowledge_id FROM knowledge)
    FROM employee_knowledge
) AS links (table_name, source_id, target_id, source_ok, target_ok)
WHERE (source_ok AND target_ok) IS NOT TRUE GROUP BY ALL
"""

INDIVIDUALS = f"""{INFERENCE_CTES}
SELECT 'Знание' AS class_name, 'знание_' || knowledge_id AS individual,
    knowledge_name AS display_name
FROM knowledge
UNION SELECT 'Компетенция', 'компетенция_' || competency_id, competency_name FROM competencies
UNION SELECT 'Специалист', 'сотрудник_' || employee_id, full_name FROM employees
UNION SELECT 'Должность', coalesce(position_name, 'должность_' || position_id), NULL
FROM job_positions
"""

_TRIPLES = f"""{INFERENCE_CTES}
SELECT individual AS subject, 'rdf:type' AS predicate, class_name AS object,
    NULL::VARCHAR AS datatype, false AS inferred
FROM ({INDIVIDUALS})
UNION SELECT individual, if(class_name = 'Специалист', 'имя_сотрудника', 'название'),
    display_name, 'string', false
FROM ({INDIVIDUALS}) WHERE display_name IS NOT NULL
UNION SELECT 'компетенция_' || competency_id, 'требует_знание', 'знание_' || knowledge_id,
    NULL, false
FROM needs
UNION SELECT coalesce(position_name, 'должность_' || position_id), 'требует_компетенцию',
    'компетенция_' || competency_id, NULL, false
FROM asks JOIN job_positions USING (position_id)
UNION SELECT 'сотрудник_' || employee_id, 'обладает_знанием', 'знание_' || knowledge_id, NULL, false
FROM holds
UNION SELECT 'сотрудник_' || employee_id, 'обладает_компетенцией', 'компетенция_' || competency_id,
    NULL, true
FROM has
UNION SELECT 'сотрудник_' || employee_id, 'может_занимать_должность',
    coalesce(position_name, 'должность_' || position_id), NULL, true
FROM may_hold
"""

TRIPLES_WITHOUT_EMPTY_NAMES = f"""
WITH knowledge AS (
    SELECT * REPLACE (nullif(knowledge_name, '') AS knowledge_name) FROM knowledge),
competencies AS (
    SELECT * REPLACE (nullif(competency_name, '') AS competency_name) FROM competencies),
job_positions AS (
    SELECT * REPLACE (nullif(position_name, '') AS position_name) FROM job_positions),
employee_knowledge AS (
    SELECT * REPLACE (nullif(full_name, '') AS full_name) FROM employee_knowledge)
FROM ({_TRIPLES})
"""

EXPORTED_TRIPLES = f"SELECT * EXCLUDE (inferred) FROM ({TRIPLES_WITHOUT_EMPTY_NAMES})"

EMPLOYEE_KNOWLEDGE_SETS = f"""{INFERENCE_CTES}
SELECT employee_id, ARRAY(SELECT knowledge_id FROM holds WHERE employee_id = e.employee_id)
FROM employees e
"""

REQUIRED_KNOWLEDGE_SETS = f"""{INFERENCE_CTES}
SELECT competency_id, ARRAY(SELECT knowledge_id FROM needs WHERE competency_id = c.competency_id)
FROM competencies c
"""
