"""Per-employee and company-wide training recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.operators.division import find_missing_items
from martwright.operators.joins import lookup_join, filter_valid_links
from martwright.skills.base import SkillBase, build_requirement_sets
from martwright.sources.frames import create_small_df
from martwright.sources.scratch import checkpoint, materialize

PLAN_SCHEMA = """
    round_no int, knowledge_id bigint, employees_taught bigint, new_facts bigint,
    total_facts bigint"""


def find_nearest_positions(base: SkillBase) -> DataFrame:
    """Return each employee's position with the smallest non-empty knowledge gap, and that gap."""
    valid_links = filter_valid_links(
        base.position_competency, competency_id=base.competencies
    ).distinct()
    position_knowledge = lookup_join(
        valid_links, base.competency_knowledge.distinct(), "competency_id"
    )
    requirements = materialize(
        build_requirement_sets(base.job_positions, position_knowledge, base.knowledge)
    ).frame
    return (
        find_missing_items(base.employees(), "knowledge_ids", requirements)
        .filter("size(missing) > 0")
        .groupBy("employee_id")
        .agg(
            F.expr(
                "min(struct(size(missing) AS missing_count, position_id, missing)) AS best"
            )
        )
        .selectExpr(
            "employee_id",
            "best.position_id",
            "best.missing_count",
            "best.missing AS missing_knowledge_ids",
        )
    )


def build_greedy_plan(
    employees: DataFrame,
    competency_reqs: DataFrame,
    knowledge: DataFrame,
    max_rounds: int = 10,
) -> DataFrame:
    """Plan company-wide training by repeatedly picking the item that completes most competencies.

    Employees with the same gap are equivalent, and a gap with more than ``max_rounds`` items can
    never be closed. Selection therefore runs on the distinct closable gaps and their counts rather
    than on individual employees.
    """
    # Comparing every employee with every competency costs far more than the input size suggests.
    num_partitions = int(
        employees.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    knowledge_sets = checkpoint(
        employees.repartition(num_partitions, "employee_id").select("knowledge_ids")
    )
    closable_gaps = (
        find_missing_items(knowledge_sets.frame, "knowledge_ids", competency_reqs)
        .filter(f"size(missing) <= {max_rounds}")
        .selectExpr("missing", "1L AS facts")
    )
    # Add a zero-count gap per item so that items with no gain remain candidates.
    placeholder_gaps = knowledge.selectExpr("array(knowledge_id)", "0L")
    grouped_gaps = closable_gaps.union(placeholder_gaps).groupBy("missing")
    gap_counts = checkpoint(grouped_gaps.agg(*alias_expressions(facts="sum(facts)")))

    gains: dict[int, int] = {}
    while len(gains) < max_rounds and (
        best := _select_best_item(gap_counts.frame, taught=list(gains))
    ):
        gains[best.item] = best.gain

    known_items = knowledge_sets.frame.selectExpr("explode(knowledge_ids) AS item")
    employee_counts = dict(
        known_items.filter(known_items.item.isin(*gains))
        .groupBy("item")
        .count()
        .collect()
    )
    total_facts = (
        gap_counts.frame.filter("size(missing) = 0")
        .selectExpr("coalesce(sum(facts), 0)")
        .first()[0]
    )
    plan = []
    for round_no, (item, gain) in enumerate(gains.items(), start=1):
        total_facts += gain
        plan.append(
            (
                round_no,
                item,
                knowledge_sets.rows - employee_counts.get(item, 0),
                gain,
                total_facts,
            )
        )
    return create_small_df(employees.sparkSession, plan, PLAN_SCHEMA)


def _select_best_item(gap_counts: DataFrame, taught: list[int]) -> Row | None:
    """Return the next ``item`` that closes the most gaps and its ``gain``, or None if none remain."""
    taught_expr = f"array({', '.join(f'{item}L' for item in taught)})"
    return (
        gap_counts.selectExpr(
            f"array_except(missing, {taught_expr}) AS missing", "facts"
        )
        .filter("size(missing) = 1")
        .groupBy(F.expr("missing[0] AS item"))
        .agg(F.expr("sum(facts) AS gain"))
        .orderBy(F.desc("gain"), "item")
        .first()
    )
