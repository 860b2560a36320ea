"""Asserted and inferred facts about skills as knowledge-graph triples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import entity_id
from martwright.operators.joins import lookup_join
from martwright.operators.triples import (
    RDF_TYPE,
    Predicate,
    Vocabulary,
    build_entity_triples,
    build_link_triples,
)
from martwright.skills.base import SkillBase

# Ontology classes (knowledge, competency, employee, position) and their individuals' id prefixes.
KNOWLEDGE = "Знание"
COMPETENCY = "Компетенция"
EMPLOYEE = "Специалист"
POSITION = "Должность"
ID_PREFIXES = {
    KNOWLEDGE: "знание",
    COMPETENCY: "компетенция",
    EMPLOYEE: "сотрудник",
    POSITION: "должность",
}

REQUIRES_KNOWLEDGE = Predicate("требует_знание", COMPETENCY, KNOWLEDGE)
REQUIRES_COMPETENCY = Predicate("требует_компетенцию", POSITION, COMPETENCY)
HAS_KNOWLEDGE = Predicate("обладает_знанием", EMPLOYEE, KNOWLEDGE)
HAS_COMPETENCY = Predicate("обладает_компетенцией", EMPLOYEE, COMPETENCY)
ELIGIBLE_FOR_POSITION = Predicate("может_занимать_должность", EMPLOYEE, POSITION)
TITLE = Predicate("название", None, "string")
EMPLOYEE_NAME = Predicate("имя_сотрудника", EMPLOYEE, "string")

VOCABULARY = Vocabulary(
    iri="urn:martwright:skills",
    classes=tuple(ID_PREFIXES),
    links=(
        REQUIRES_KNOWLEDGE,
        REQUIRES_COMPETENCY,
        HAS_KNOWLEDGE,
        HAS_COMPETENCY,
        ELIGIBLE_FOR_POSITION,
    ),
    attributes=(TITLE, EMPLOYEE_NAME),
)


def build_individual_triples(
    knowledge: DataFrame,
    competencies: DataFrame,
    positions: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Build type and name triples from three catalogues and a table with one row per employee."""
    return reduce(
        DataFrame.union,
        [
            build_entity_triples(
                knowledge, _knowledge_entity_id(), KNOWLEDGE, {TITLE: "knowledge_name"}
            ),
            build_entity_triples(
                competencies,
                _competency_entity_id(),
                COMPETENCY,
                {TITLE: "competency_name"},
            ),
            build_entity_triples(
                positions, _position_entity_id(F.struct("*")), POSITION, {}
            ).distinct(),
            build_entity_triples(
                employees, _employee_entity_id(), EMPLOYEE, {EMPLOYEE_NAME: "full_name"}
            ),
        ],
    )


def triples(base: SkillBase, inference_results: DataFrame) -> DataFrame:
    """Build the full graph of distinct triples; ``inferred`` flags those derived by rules.

    ``inference_results`` is the output of ``inference.run_inference``; it is scanned four times.
    """

    def explode_array(
        df: DataFrame, array_col: Column | str, output_col: str
    ) -> DataFrame:
        return df.withColumn(output_col, F.explode(array_col))

    required_knowledge = explode_array(
        base.competency_needs(), "required", "knowledge_id"
    )
    required_competencies = explode_array(
        base.position_needs(), "required", "competency_id"
    )
    employee_knowledge = explode_array(
        inference_results, "knowledge_ids", "knowledge_id"
    )
    employee_competencies = explode_array(
        inference_results, "competency_ids", "competency_id"
    )
    eligible_positions = explode_array(
        inference_results,
        F.array_distinct(F.transform("positions", _position_entity_id)),
        "position",
    )
    triple_dfs = [
        build_individual_triples(
            base.knowledge, base.competencies, base.job_positions, inference_results
        ),
        build_link_triples(
            required_knowledge,
            _competency_entity_id(),
            REQUIRES_KNOWLEDGE,
            _knowledge_entity_id(),
        ),
        build_link_triples(
            required_competencies,
            _position_entity_id(F.struct("*")),
            REQUIRES_COMPETENCY,
            _competency_entity_id(),
        ).distinct(),
        build_link_triples(
            employee_knowledge,
            _employee_entity_id(),
            HAS_KNOWLEDGE,
            _knowledge_entity_id(),
        ),
        build_link_triples(
            employee_competencies,
            _employee_entity_id(),
            HAS_COMPETENCY,
            _competency_entity_id(),
        ),
        build_link_triples(
            eligible_positions,
            _employee_entity_id(),
            ELIGIBLE_FOR_POSITION,
            F.col("position"),
        ),
    ]
    is_inferred = F.col("predicate").isin(
        HAS_COMPETENCY.name, ELIGIBLE_FOR_POSITION.name
    )
    return reduce(DataFrame.union, triple_dfs).withColumn("inferred", is_inferred)


def get_other_employee_triples(graph: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the triples whose subject is an employee not in ``employees``."""
    employee_predicates = [
        p.name
        for p in (*VOCABULARY.links, *VOCABULARY.attributes)
        if p.domain == EMPLOYEE
    ]
    is_employee_type = (F.col("predicate") == RDF_TYPE) & (F.col("object") == EMPLOYEE)
    employee_triples = graph.filter(
        is_employee_type | F.col("predicate").isin(employee_predicates)
    )
    return lookup_join(
        employee_triples,
        employees.select(_employee_entity_id().alias("subject")),
        "subject",
        "anti",
    )


def _knowledge_entity_id() -> Column:
    return entity_id(ID_PREFIXES[KNOWLEDGE], "knowledge_id")


def _competency_entity_id() -> Column:
    return entity_id(ID_PREFIXES[COMPETENCY], "competency_id")


def _employee_entity_id() -> Column:
    return entity_id(ID_PREFIXES[EMPLOYEE], "employee_id")


def _position_entity_id(record: Column) -> Column:
    """Identify a position by name, or by id if unnamed, so same-named positions are one entity."""
    return F.coalesce(
        record.position_name, entity_id(ID_PREFIXES[POSITION], record.position_id)
    )
