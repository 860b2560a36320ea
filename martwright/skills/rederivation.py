"""Incremental maintenance of inferred facts using delete and rederive (Gupta et al., 1993).

An employee's facts depend only on their own knowledge and the requirements. An edit can therefore
affect only employees who gain or lose knowledge, are eligible for a position with added
requirements, or meet all remaining requirements of a relaxed position. All facts for those
employees are deleted and recomputed. Employee knowledge and facts are hash-partitioned by employee,
and only partitions containing an affected employee are rewritten.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from martwright.operators.joins import lookup_join
from martwright.skills import inference
from martwright.skills.base import TABLES, SkillBase, filter_valid_employees
from martwright.skills.edits import Edits
from martwright.sources.frames import create_empty_df
from martwright.sources.hash_partitions import HashPartitionedTable
from martwright.sources.scratch import MaterializedFrame, checkpoint, materialize
from martwright.sources.tables import SCHEMAS, conform_to_schema
from martwright.sources.warehouse import Namespace, Release

HOLDINGS = HashPartitionedTable(
    "employee_knowledge", ("employee_id",), SCHEMAS["employee_knowledge"]
)
FACTS = HashPartitionedTable("inferred_facts", ("employee_id",), inference.FACT_SCHEMA)
REQUIREMENTS_TABLE = "position_competency"


def facts_are_current(namespace: Namespace) -> bool:
    """Return whether stored facts exist and no input table was written after them."""
    latest_input_version = max(namespace.written_in(table) for table in TABLES)
    return namespace.written_in(FACTS.name) >= max(latest_input_version, 1)


def merge_edits(release: Release, base: SkillBase, edits: Edits) -> MaterializedFrame:
    """Merge edits into the link tables and return each potentially affected ``employee_id``."""
    affected_ids = create_empty_df(release.spark, "employee_id bigint")
    if edits.of_requirements:
        release.replace(REQUIREMENTS_TABLE, edits.edit_requirements(base))
        new_links = release.read(REQUIREMENTS_TABLE)
        facts = release.read(FACTS.name)
        if edits.requirements is not None:
            affected_ids = affected_ids.union(
                _find_eligibility_loss_candidates(base, new_links, facts)
            )
        if edits.waivers is not None:
            affected_ids = affected_ids.union(
                _find_eligibility_gain_candidates(base, new_links, facts)
            )
    if edits.of_holdings:
        affected_ids = affected_ids.union(
            _rewrite_holdings_partitions(release, base, edits)
        )
    return checkpoint(affected_ids.distinct())


def infer_affected_employees(
    namespace: Namespace, base: SkillBase, affected_ids: MaterializedFrame
) -> DataFrame:
    """Return the materialized ``inference.run_inference`` result for affected employees only."""
    employee_knowledge = base.employee_knowledge
    if HOLDINGS.name in namespace:
        employee_knowledge = HOLDINGS.near(namespace, affected_ids.frame)
    affected_knowledge = materialize(
        lookup_join(employee_knowledge, affected_ids, "employee_id", "semi")
    ).frame
    return materialize(
        inference.run_inference(replace(base, employee_knowledge=affected_knowledge))
    ).frame


def replace_facts(
    release: Release, affected_ids: MaterializedFrame, inferred: DataFrame
) -> DataFrame:
    """Replace the affected employees' stored facts and return their ``diff_facts`` result."""
    old_facts = lookup_join(
        FACTS.near(release, affected_ids.frame), affected_ids, "employee_id", "semi"
    )
    new_facts = inference.to_fact_rows(inferred)

    def replace_affected_rows(facts: DataFrame) -> DataFrame:
        return lookup_join(facts, affected_ids, "employee_id", "anti").union(new_facts)

    FACTS.rewrite(
        release,
        affected_ids.frame.union(new_facts.select("employee_id")),
        replace_affected_rows,
    )
    return inference.diff_facts(old_facts, new_facts)


def _find_eligibility_loss_candidates(
    base: SkillBase, new_links: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return employees eligible for a position that gains requirements in ``new_links``."""
    added_links = new_links.subtract(base.position_competency)
    stricter_positions = checkpoint(
        added_links.selectExpr("position_id AS target_id").distinct()
    )
    eligibility = facts.filter(facts.fact_type == inference.POSITION)
    return lookup_join(eligibility, stricter_positions, "target_id").select(
        "employee_id"
    )


def _find_eligibility_gain_candidates(
    base: SkillBase, new_links: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return employees who meet all requirements of a position relaxed by ``new_links``."""
    relaxed_position_ids = base.position_competency.subtract(new_links).select(
        "position_id"
    )
    position_reqs = replace(base, position_competency=new_links).position_needs()
    relaxed_reqs = checkpoint(
        position_reqs.join(relaxed_position_ids, "position_id", "semi")
    ).frame
    if not relaxed_reqs.filter("size(required) = 0").isEmpty():
        return filter_valid_employees(base.employee_knowledge).select("employee_id")
    required_items = relaxed_reqs.selectExpr(
        "position_id", "size(required) needed", "explode(required) target_id"
    )
    matches = lookup_join(
        facts.filter(facts.fact_type == inference.COMPETENCY),
        required_items,
        "target_id",
    )
    match_counts = matches.groupBy("employee_id", "position_id", "needed").count()
    return match_counts.filter("count = needed").select("employee_id")


def _rewrite_holdings_partitions(
    release: Release, base: SkillBase, edits: Edits
) -> DataFrame:
    """Rewrite the partitions of employees with grants or revocations and return their IDs."""
    if edits.grants is not None:
        grants = filter_valid_employees(conform_to_schema(edits.grants, HOLDINGS.name))
        edits = replace(edits, grants=checkpoint(grants).frame)
    if edits.revocations is not None:
        edits = replace(edits, revocations=checkpoint(edits.revocations).frame)
    id_dfs = (links.select("employee_id") for links in edits.of_holdings)
    edited_ids = reduce(DataFrame.union, id_dfs).dropna()
    initial_load = base.employee_knowledge
    if HOLDINGS.name in release:
        initial_load = create_empty_df(release.spark, HOLDINGS.schema)

    def apply_knowledge_edits(existing: DataFrame) -> DataFrame:
        return edits.edit_holdings(existing.union(initial_load), base.knowledge)

    HOLDINGS.rewrite(
        release,
        edited_ids.union(initial_load.select("employee_id")),
        apply_knowledge_edits,
    )
    return edited_ids
