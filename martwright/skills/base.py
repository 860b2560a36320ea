"""Source tables: three catalogues, two requirement tables and employee knowledge."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, alias_expressions
from martwright.operators.division import (
    rank_items_by_frequency,
    rank_targets_by_frequency,
    sort_required_items,
)
from martwright.operators.joins import with_exists_flag, filter_valid_links
from martwright.sources.tables import read_tables


@dataclass(frozen=True)
class SkillBase:
    """The six raw source tables. Links with a null or uncatalogued id are ignored downstream."""

    knowledge: DataFrame
    competencies: DataFrame
    job_positions: DataFrame
    competency_knowledge: DataFrame
    position_competency: DataFrame
    employee_knowledge: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> SkillBase:
        """Read the six raw tables from ``location``."""
        return cls(*read_tables(spark, location, *TABLES))

    def employees(self) -> DataFrame:
        """Return one row per employee; see ``aggregate_employee_knowledge``."""
        return aggregate_employee_knowledge(self.employee_knowledge, self.knowledge)

    def competency_needs(self) -> DataFrame:
        """Return each competency with its ``required`` knowledge ids."""
        return build_requirement_sets(
            self.competencies, self.competency_knowledge, self.knowledge
        )

    def position_needs(self) -> DataFrame:
        """Return each position with its ``required`` competency ids."""
        return build_requirement_sets(
            self.job_positions, self.position_competency, self.competencies
        )

    def anchored_needs(self) -> tuple[DataFrame, DataFrame]:
        """Return competency and position requirements, each with the item rarest among staff last.

        This costs a count over one column of ``employee_knowledge`` and lets inference prune
        most candidates.
        """
        knowledge_ranks = rank_items_by_frequency(
            self.employee_knowledge, "knowledge_id"
        )
        requirements = self.competency_needs()
        competency_ranks = rank_targets_by_frequency(
            requirements, "competency_id", knowledge_ranks
        )
        return sort_required_items(requirements, knowledge_ranks), sort_required_items(
            self.position_needs(), competency_ranks
        )

    def broken_requirements(self) -> DataFrame:
        """Find requirement links with an invalid foreign key.

        Ignoring such a link would understate what a competency or position requires.
        """
        competency_violations = self._broken(
            "competency_knowledge", self.competencies, self.knowledge, "fatal"
        )
        position_violations = self._broken(
            "position_competency", self.job_positions, self.competencies, "fatal"
        )
        return competency_violations.union(position_violations)

    def broken_links(self) -> DataFrame:
        """Find all links with an invalid foreign key, with their row count and severity."""
        employee_violations = self._broken(
            "employee_knowledge", None, self.knowledge, "skipped"
        )
        return self.broken_requirements().union(employee_violations)

    def _broken(
        self, table: str, sources: DataFrame | None, targets: DataFrame, severity: str
    ) -> DataFrame:
        """Check the referential integrity of a link table.

        If ``sources`` is None, any non-null source id is valid.
        """
        links = getattr(self, table)
        edges = links.select(links.columns[0], links.columns[-1]).toDF(
            "source_id", "target_id"
        )
        edges = with_exists_flag(edges, "target_id", targets, "has_target")
        if sources is None:
            edges = edges.withColumn("has_source", F.isnotnull("source_id"))
        else:
            edges = with_exists_flag(edges, "source_id", sources, "has_source")
        invalid_side_expr = "CASE WHEN has_source THEN 'target' WHEN has_target THEN 'source' ELSE 'both' END"
        return (
            edges.filter("NOT (has_source AND has_target)")
            .groupBy(
                "source_id", "target_id", *alias_expressions(bad_end=invalid_side_expr)
            )
            .agg(*alias_expressions(row_count="count(*)"))
            .selectExpr(
                f"{literal(table)} AS table_name",
                "*",
                f"{literal(severity)} AS severity",
            )
        )


TABLES = tuple(field.name for field in fields(SkillBase))


def filter_valid_employees(employee_knowledge: DataFrame) -> DataFrame:
    """Keep rows where both the employee id and name are non-null."""
    return employee_knowledge.filter(
        "employee_id IS NOT NULL AND full_name IS NOT NULL"
    )


def aggregate_employee_knowledge(
    employee_knowledge: DataFrame, knowledge: DataFrame
) -> DataFrame:
    """Return the maximum ``full_name`` and distinct ``knowledge_ids`` per ``employee_id``.

    Only catalogued ids are collected, so the catalogue size bounds each array regardless of the
    employee's row count. This is the only shuffle of employee data that inference needs.
    """
    return (
        with_exists_flag(
            filter_valid_employees(employee_knowledge),
            "knowledge_id",
            knowledge,
            "catalogued",
        )
        .groupBy("employee_id")
        .agg(
            *alias_expressions(
                full_name="max(full_name)",
                knowledge_ids="collect_set(if(catalogued, knowledge_id, NULL))",
            )
        )
    )


def build_requirement_sets(
    targets: DataFrame, links: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the ``targets`` catalogue with a sorted array of ``required`` item ids for each."""
    (target_id, target_name), item_id = targets.columns, items.columns[0]
    valid_links = filter_valid_links(links, **{item_id: items})
    # Unlike a join, a union keeps Spark's size estimate no larger than the combined inputs.
    return (
        targets.selectExpr("*", "true AS catalogued")
        .unionByName(valid_links, allowMissingColumns=True)
        .groupBy(target_id)
        .agg(
            F.max(target_name).alias(target_name),
            *alias_expressions(
                required=f"sort_array(collect_set({item_id}))",
                catalogued="max(catalogued)",
            ),
        )
        .filter("catalogued")
        .drop("catalogued")
    )
