"""The two skill inference rules, and reports that explain their results.

1. An employee has a competency if they have all the knowledge it requires.
2. An employee is eligible for a position if they have all the competencies it requires.

Every employee satisfies an empty requirement set. The ``employees`` and ``competency_reqs``
arguments expect the results of ``SkillBase.employees`` and ``SkillBase.competency_needs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, alias_expressions
from martwright.operators.division import (
    match_targets,
    find_missing_items,
    with_matched_targets,
)
from martwright.operators.joins import lookup_join
from martwright.skills.base import SkillBase

COMPETENCY, POSITION = "competency", "position"
FACT_KEY = ("employee_id", "fact_type", "target_id")
FACT_SCHEMA = "employee_id bigint, fact_type string, target_id bigint"

# Target type -> (target dimension table, requirement link table, required item dimension table).
REQUIREMENT_TABLES = {
    COMPETENCY: ("competencies", "competency_knowledge", "knowledge"),
    POSITION: ("job_positions", "position_competency", "competencies"),
}


def infer_employee_competencies(
    employees: DataFrame, competency_reqs: DataFrame
) -> DataFrame:
    """Apply rule 1, returning one row per employee and competency they have."""
    matches = match_targets(employees, "knowledge_ids", competency_reqs)
    return matches.selectExpr("employee_id", "competency_id", "competency_name")


def with_competencies(employees: DataFrame, competency_reqs: DataFrame) -> DataFrame:
    """Apply rule 1, adding ``competencies`` and ``competency_ids`` arrays to every employee."""
    enriched = with_matched_targets(
        employees, "employee_id", "knowledge_ids", competency_reqs, "competencies"
    )
    return enriched.withColumn("competency_ids", F.col("competencies.competency_id"))


def infer_eligible_positions(
    employees: DataFrame, competency_reqs: DataFrame, position_reqs: DataFrame
) -> DataFrame:
    """Apply rule 2, returning one row per employee and position they are eligible for.

    ``position_reqs`` is the result of ``SkillBase.position_needs``.
    """
    matches = match_targets(
        with_competencies(employees, competency_reqs), "competency_ids", position_reqs
    )
    return matches.selectExpr("employee_id", "position_id", "position_name")


def run_inference(base: SkillBase) -> DataFrame:
    """Return each employee with ``knowledge_ids``, ``competencies`` and ``positions`` arrays."""
    competency_reqs, position_reqs = base.anchored_needs()
    employee_competencies = with_competencies(base.employees(), competency_reqs)
    return with_matched_targets(
        employee_competencies,
        "employee_id",
        "competency_ids",
        position_reqs,
        "positions",
    )


def to_fact_rows(inferred: DataFrame) -> DataFrame:
    """Explode the result of ``run_inference`` into the storage format of one row per fact."""
    fact_exprs = (
        f"transform({ids_col}, id -> struct({literal(fact_type)} AS fact_type, id AS target_id))"
        for fact_type, ids_col in (
            (COMPETENCY, "competency_ids"),
            (POSITION, "positions.position_id"),
        )
    )
    return inferred.selectExpr(
        "employee_id", f"inline(concat({', '.join(fact_exprs)}))"
    )


def stale_positions(facts: DataFrame, position_reqs: DataFrame) -> DataFrame:
    """Return eligibility facts where the stored competencies do not meet current requirements."""
    facts_by_employee = facts.groupBy("employee_id").agg(
        *alias_expressions(
            competency_ids=f"collect_set(if(fact_type = {literal(COMPETENCY)}, target_id, NULL))",
            position_ids=f"collect_set(if(fact_type = {literal(POSITION)}, target_id, NULL))",
        )
    )
    eligibility = facts_by_employee.selectExpr(
        "*", "explode(position_ids) AS position_id"
    )
    missing_expr = "array_except(required, competency_ids) AS missing_competency_ids"
    return (
        lookup_join(eligibility, position_reqs, "position_id")
        .selectExpr("employee_id", "position_id", missing_expr)
        .filter("size(missing_competency_ids) > 0")
    )


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every fact in either snapshot with its ``outcome``: kept, gained or lost."""
    old = before.selectExpr("*", "true AS was")
    new = after.selectExpr("*", "true AS stays")
    outcome_expr = (
        "CASE WHEN was AND stays THEN 'kept' WHEN stays THEN 'gained' ELSE 'lost' END"
    )
    return old.join(new, list(FACT_KEY), "full").selectExpr(
        *FACT_KEY, f"{outcome_expr} AS outcome"
    )


def knowledge_gaps(employees: DataFrame, competency_reqs: DataFrame) -> DataFrame:
    """Return whether each employee has each competency, and any missing knowledge IDs."""
    return find_missing_items(employees, "knowledge_ids", competency_reqs).selectExpr(
        "employee_id",
        "competency_id",
        "size(missing) = 0 AS is_met",
        "missing AS missing_knowledge_ids",
    )


def competency_gaps(
    employee_competencies: DataFrame, position_reqs: DataFrame
) -> DataFrame:
    """Return each employee's eligibility for each position, and any missing competency IDs.

    ``employee_competencies`` is the result of ``with_competencies``.
    """
    return find_missing_items(
        employee_competencies, "competency_ids", position_reqs
    ).selectExpr(
        "employee_id",
        "position_id",
        "size(missing) = 0 AS is_eligible",
        "missing AS missing_competency_ids",
    )


def build_employee_profiles(inferred: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Convert ``run_inference`` output to sorted knowledge, competency and position names."""
    # Resolve knowledge names by treating each item as a target that requires only itself.
    knowledge_targets = knowledge.selectExpr(
        "knowledge_name", "array(knowledge_id) AS required"
    )
    enriched = with_matched_targets(
        inferred, "employee_id", "knowledge_ids", knowledge_targets, "knowledge"
    )
    return enriched.selectExpr(
        "employee_id",
        "full_name",
        "sort_array(array_compact(knowledge.knowledge_name)) AS knowledge_names",
        "sort_array(array_compact(competencies.competency_name)) AS competency_names",
        "sort_array(array_compact(positions.position_name)) AS position_names",
    )


def requirement_listing(base: SkillBase) -> DataFrame:
    """Return the count and sorted names of required items for each competency and position."""
    competencies, positions = (
        _summarize_target_requirements(
            target_type, *(getattr(base, name) for name in tables)
        )
        for target_type, tables in REQUIREMENT_TABLES.items()
    )
    return competencies.union(positions)


def _summarize_target_requirements(
    target_type: str, targets: DataFrame, links: DataFrame, items: DataFrame
) -> DataFrame:
    (target_id, target_name), (item_id, item_name) = targets.columns, items.columns
    required_items = lookup_join(links.distinct(), items, item_id)
    return (
        targets.join(required_items, target_id, "left")
        .groupBy(
            *alias_expressions(
                target_type=literal(target_type),
                target_id=target_id,
                target_name=target_name,
            )
        )
        .agg(
            *alias_expressions(
                required_count=f"int(count({item_id}))",
                required_names=f"sort_array(collect_list({item_name}))",
            )
        )
    )
