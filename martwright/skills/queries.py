"""Predefined skill queries over the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.division import rank_items_by_frequency, sort_required_items
from martwright.skills import graph, inference, jobs, training
from martwright.skills.base import (
    SkillBase,
    aggregate_employee_knowledge,
    build_requirement_sets,
)
from martwright.skills.inference import REQUIREMENT_TABLES
from martwright.sources.rdf_xml import read_rdf_xml
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.tables import read_table, read_tables
from martwright.sources.warehouse import Namespace


def requirement_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the items required by each competency and position."""
    return inference.requirement_listing(SkillBase.read(spark, data_dir))


def infer_competencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competencies each employee has."""
    return inference.infer_employee_competencies(
        *_load_employees_and_ranked_requirements(spark, data_dir)
    )


def infer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions each employee is eligible for."""
    base = SkillBase.read(spark, data_dir)
    return inference.infer_eligible_positions(base.employees(), *base.anchored_needs())


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the knowledge each employee is missing for each competency."""
    return inference.knowledge_gaps(*_load_employees_and_requirements(spark, data_dir))


def competency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competencies each employee is missing for each position."""
    employee_competencies = inference.with_competencies(
        *_load_employees_and_ranked_requirements(spark, data_dir)
    )
    position_reqs = build_requirement_sets(
        *read_tables(spark, data_dir, *REQUIREMENT_TABLES[inference.POSITION])
    )
    return inference.competency_gaps(employee_competencies, position_reqs)


def employee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of each employee's knowledge, competencies and eligible positions."""
    base = SkillBase.read(spark, data_dir)
    return inference.build_employee_profiles(
        inference.run_inference(base), base.knowledge
    )


def competency_staffing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staffing report to a scratch folder and return its coverage summary."""
    target = create_scratch_folder(spark, "staffing-report")
    jobs.write_staffing_report(spark, data_dir, target)
    return Namespace(spark, target).read(jobs.STAFFING_SUMMARY)


def nearest_position_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position each employee can become eligible for with the least training."""
    return training.find_nearest_positions(SkillBase.read(spark, data_dir))


def training_plan_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten company-wide trainings, chosen greedily by competencies gained."""
    knowledge = read_table(spark, data_dir, "knowledge")
    return training.build_greedy_plan(
        *_load_employees_and_requirements(spark, data_dir), knowledge
    )


def audit_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that reference a null or unknown ID."""
    return SkillBase.read(spark, data_dir).broken_links()


def competency_rdf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the skill graph to RDF/XML and read its triples back."""
    target = create_scratch_folder(spark, "rdf")
    jobs.export_rdf(spark, data_dir, target)
    export_dir = f"{target}/{jobs.RDF_EXPORT}"
    return read_rdf_xml(spark, export_dir, graph.VOCABULARY)


def _load_employees_and_requirements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        aggregate_employee_knowledge(
            *read_tables(spark, data_dir, "employee_knowledge", "knowledge")
        ),
        build_requirement_sets(
            *read_tables(spark, data_dir, *REQUIREMENT_TABLES[inference.COMPETENCY])
        ),
    )


def _load_employees_and_ranked_requirements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    employees, competency_reqs = _load_employees_and_requirements(spark, data_dir)
    ranked_items = rank_items_by_frequency(
        read_table(spark, data_dir, "employee_knowledge"), "knowledge_id"
    )
    return employees, sort_required_items(competency_reqs, ranked_items)
