"""Idempotent edits to the skills source tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from martwright.functions.sql_text import alias_expressions
from martwright.operators.division import find_missing_items
from martwright.operators.joins import lookup_join, with_exists_flag, filter_valid_links
from martwright.operators.merge import insert_if_absent
from martwright.skills.base import SkillBase, filter_valid_employees

REVOCATION_SCHEMA = "employee_id bigint, knowledge_id bigint"


@dataclass(frozen=True)
class Edits:
    """Links to insert and delete. If a link is listed for both, the insert takes precedence.

    ``requirements`` and ``grants`` are inserts, with the schemas of ``position_competency`` and
    ``employee_knowledge``. ``waivers`` and ``revocations`` are deletes from those tables, keyed by
    both ids. A delete that matches no link or has a null id is a no-op.
    """

    requirements: DataFrame | None = None
    grants: DataFrame | None = None
    waivers: DataFrame | None = None
    revocations: DataFrame | None = None

    @property
    def of_requirements(self) -> list[DataFrame]:
        """The supplied edits to position requirements."""
        return [
            links for links in (self.requirements, self.waivers) if links is not None
        ]

    @property
    def of_holdings(self) -> list[DataFrame]:
        """The supplied edits to employee knowledge."""
        return [links for links in (self.grants, self.revocations) if links is not None]

    def changed_tables(self, base: SkillBase) -> dict[str, DataFrame]:
        """Return the updated contents of each affected table, keyed by table name."""
        updated_tables = {}
        if self.of_requirements:
            updated_tables["position_competency"] = self.edit_requirements(base)
        if self.of_holdings:
            merged = self.edit_holdings(base.employee_knowledge, base.knowledge)
            updated_tables["employee_knowledge"] = merged.drop("is_new")
        return updated_tables

    def edit_requirements(self, base: SkillBase) -> DataFrame:
        """Apply the edits to the position requirements and deduplicate the links."""
        links = base.position_competency
        if self.waivers is not None:
            links = lookup_join(
                links, self.waivers.select(links.columns), links.columns, "anti"
            )
        if self.requirements is None:
            return links.distinct()
        return add_requirements(
            replace(base, position_competency=links), self.requirements
        )

    def edit_holdings(
        self, employee_knowledge: DataFrame, knowledge: DataFrame
    ) -> DataFrame:
        """Apply revocations, then grants, to the given rows; see ``merge_grants`` for the output."""
        grants = (
            employee_knowledge.filter("false") if self.grants is None else self.grants
        )
        if self.revocations is not None:
            employee_knowledge = revoke_knowledge(employee_knowledge, self.revocations)
        return merge_grants(employee_knowledge, grants, knowledge)


def add_requirements(base: SkillBase, additions: DataFrame) -> DataFrame:
    """Insert ``additions`` with valid foreign keys into the position requirements, deduplicated."""
    foreign_keys = {
        "position_id": base.job_positions,
        "competency_id": base.competencies,
    }
    valid_links = filter_valid_links(additions, **foreign_keys).distinct()
    return insert_if_absent(
        base.position_competency.distinct(), valid_links, list(foreign_keys)
    )


def grant_all_knowledge(employees: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Build grants of every catalogue item for ``employees`` (``employee_id``, ``full_name``)."""
    empty_knowledge_sets = employees.selectExpr(
        "*", "CAST(array() AS array<bigint>) AS held"
    )
    items = knowledge.selectExpr("knowledge_id", "array(knowledge_id) AS required")
    return find_missing_items(empty_knowledge_sets, "held", items).drop(
        "held", "missing"
    )


def revoke_knowledge(
    employee_knowledge: DataFrame, revocations: DataFrame
) -> DataFrame:
    """Set revoked knowledge ids to null, keeping the rows so that no employee is dropped."""
    join_keys = ["employee_id", "knowledge_id"]
    revoked_links = revocations.selectExpr(*join_keys, "true AS revoked").distinct()
    knowledge_id_expr = "if(revoked, NULL, knowledge_id) AS knowledge_id"
    return lookup_join(employee_knowledge, revoked_links, join_keys, "left").selectExpr(
        "employee_id", "full_name", knowledge_id_expr
    )


def merge_grants(
    employee_knowledge: DataFrame, grants: DataFrame, knowledge: DataFrame
) -> DataFrame:
    """Merge and deduplicate existing and granted links; ``is_new`` flags those only in ``grants``.

    A grant may add a new employee. An employee with no catalogued knowledge is retained as a
    single row with a null ``knowledge_id``.
    """
    combined = employee_knowledge.selectExpr("*", "false AS granted").unionByName(
        grants.selectExpr("*", "true AS granted")
    )
    return (
        with_exists_flag(
            filter_valid_employees(combined), "knowledge_id", knowledge, "catalogued"
        )
        .groupBy("employee_id")
        .agg(
            *alias_expressions(
                full_name="max(full_name)",
                earlier="collect_set(if(catalogued AND NOT granted, knowledge_id, NULL))",
                added="collect_set(if(catalogued AND granted, knowledge_id, NULL))",
            )
        )
        .selectExpr(
            "*",
            "posexplode_outer(array_union(earlier, added)) AS (place, knowledge_id)",
        )
        .selectExpr(
            "employee_id",
            "full_name",
            "knowledge_id",
            "place >= size(earlier) AS is_new",
        )
    )
