"""Skill graph jobs. Each takes storage locations, publishes atomically and returns row counts.

Edits never modify the source. Edited tables are written to the target and override the source
tables on later reads. A graph published by ``build_graph`` serves as its own source.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.checks import require_no_violations
from martwright.skills import graph, inference, rederivation, staffing
from martwright.skills.base import TABLES, SkillBase
from martwright.skills.edits import REVOCATION_SCHEMA, Edits, merge_grants
from martwright.sources.csv_files import read_csv, require_csv
from martwright.sources.exports import export
from martwright.sources.rdf_xml import to_xml_elements, write_elements
from martwright.sources.scratch import materialize
from martwright.sources.tables import (
    SCHEMAS,
    conform_to_schema,
    read_table,
    read_tables,
)
from martwright.sources.warehouse import Namespace, Release, publishing

log = logging.getLogger(__name__)

TRIPLES = "triples"
BROKEN_LINKS = "broken_links"
FACTS = rederivation.FACTS.name
FACT_CHANGES = "fact_changes"
HOLDINGS = rederivation.HOLDINGS.name
RDF_EXPORT = "rdf"
STALE_POSITIONS = "stale_positions"
STAFFING_SUMMARY = "staffing_summary"


def build_graph(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> dict[str, int]:
    """Load the six CSV tables and publish them with inferred facts, triples and broken links.

    If ``strict``, a requirement with a null or unknown ID fails the job before anything is written.
    """
    raw_tables = {
        name: read_csv(spark, require_csv(spark, source, name), SCHEMAS[name])
        for name in TABLES
    }
    if strict:
        broken_requirements = SkillBase(**raw_tables).broken_requirements()
        require_no_violations(
            broken_requirements, "requirements name null or unknown ids"
        )
    with publishing(spark, target) as release:
        release.replace_all(raw_tables)
        base = _load_skill_base(release, source)
        if broken_count := release.replace(BROKEN_LINKS, base.broken_links()):
            log.warning(
                "%d links name null or unknown ids; see %s", broken_count, BROKEN_LINKS
            )
        _replace_inferred(release, base, with_triples=True)
        stale_positions = inference.stale_positions(
            release.read(FACTS), base.position_needs()
        )
        require_no_violations(
            stale_positions, "positions were inferred without their competencies"
        )
    return release.written


def export_rdf(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Overwrite ``<target>/rdf`` with the graph and inferred facts. Empty names become null."""
    base = SkillBase(
        *(table.replace("", None) for table in read_tables(spark, source, *TABLES))
    )
    triples = graph.triples(base, materialize(inference.run_inference(base)).frame)
    writer = partial(write_elements, vocabulary=graph.VOCABULARY)
    return export(
        spark, target, {RDF_EXPORT: to_xml_elements(triples, graph.VOCABULARY)}, writer
    )


def infer(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Recompute all inferred facts and overwrite the stored ones."""
    with publishing(spark, target) as release:
        _replace_inferred(
            release, _load_skill_base(release, source), with_triples=TRIPLES in release
        )
    return release.written


def apply_edits(
    spark: SparkSession,
    source: str,
    target: str,
    edits: Edits,
    infer_again: bool = True,
) -> dict[str, int]:
    """Merge edits into the stored link tables, then recompute the facts and record the changes.

    If ``infer_again`` is false, the stored facts are left unchanged, and the skills audit reports
    which of them are stale.
    """
    with publishing(spark, target) as release:
        release.replace_all(edits.changed_tables(_load_skill_base(release, source)))
        if infer_again:
            old_facts = release.read(FACTS, if_absent=inference.FACT_SCHEMA)
            _replace_inferred(
                release,
                _load_skill_base(release, source),
                with_triples=TRIPLES in release,
            )
            release.replace(
                FACT_CHANGES, inference.diff_facts(old_facts, release.read(FACTS))
            )
    return release.written


def rederive(
    spark: SparkSession, source: str, target: str, edits: Edits
) -> dict[str, int]:
    """Apply edits incrementally, recomputing facts only for employees they may affect.

    The result matches ``apply_edits``, except that ``fact_changes`` covers only those employees.
    This assumes the source has not changed since the facts were inferred. Falls back to a full
    recompute if there are no facts yet, or if earlier edits were applied without inference.
    """
    if not rederivation.facts_are_current(Namespace(spark, target)):
        log.info("%s has no current facts, so all are inferred", target)
        return apply_edits(spark, source, target, edits)
    with publishing(spark, target) as release:
        affected_ids = rederivation.merge_edits(
            release, _load_skill_base(release, source), edits
        )
        base = _load_skill_base(release, source)
        inferred = rederivation.infer_affected_employees(release, base, affected_ids)
        release.replace(
            FACT_CHANGES, rederivation.replace_facts(release, affected_ids, inferred)
        )
        if TRIPLES in release:
            unchanged_triples = graph.get_other_employee_triples(
                release.read(TRIPLES), affected_ids.frame
            )
            _replace_triples(
                release, unchanged_triples.union(graph.triples(base, inferred))
            )
    return release.written | {"employees_touched": affected_ids.rows}


def apply_edit_files(
    spark: SparkSession,
    source: str,
    target: str,
    requirements: str | None = None,
    grants: str | None = None,
    infer_again: bool = True,
    incremental: bool = False,
    waivers: str | None = None,
    revocations: str | None = None,
) -> dict[str, int]:
    """Apply requirement and knowledge edits from CSV files, then optionally rerun inference."""
    edits = Edits(
        (
            read_csv(spark, requirements, SCHEMAS["position_competency"])
            if requirements
            else None
        ),
        read_csv(spark, grants, SCHEMAS[HOLDINGS]) if grants else None,
        read_csv(spark, waivers, SCHEMAS["position_competency"]) if waivers else None,
        read_csv(spark, revocations, REVOCATION_SCHEMA) if revocations else None,
    )
    if infer_again and incremental:
        return rederive(spark, source, target, edits)
    return apply_edits(spark, source, target, edits, infer_again)


def apply_grants(
    spark: SparkSession, source: str, target: str, grants: DataFrame
) -> dict[str, int]:
    """Merge grants into the stored ``employee_knowledge`` table, flagging newly added links."""
    with publishing(spark, target) as release:
        employee_knowledge, knowledge = (
            _load_table(release, source, name) for name in (HOLDINGS, "knowledge")
        )
        release.replace(HOLDINGS, merge_grants(employee_knowledge, grants, knowledge))
    return release.written


def audit_eligibility(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Return stored eligibility facts that no longer satisfy the current requirements."""
    namespace = Namespace(spark, target)
    return inference.stale_positions(
        namespace.read(FACTS), _load_skill_base(namespace, source).position_needs()
    )


def write_audit(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Publish a table of stale eligibility facts alongside the stored facts."""
    with publishing(spark, target) as release:
        release.replace(STALE_POSITIONS, audit_eligibility(spark, source, target))
    return release.written


def write_staffing_report(
    spark: SparkSession, source: str, target: str
) -> dict[str, int]:
    """Publish requirements, profiles, both gap tables and a staffing coverage summary.

    All tables share one inference run. The summary is computed from the written gap tables.
    """
    base = SkillBase.read(spark, source)
    inferred = materialize(inference.run_inference(base)).frame
    position_reqs = base.position_needs()
    stale_positions = inference.stale_positions(
        inference.to_fact_rows(inferred), position_reqs
    )
    require_no_violations(
        stale_positions, "positions were inferred without their competencies"
    )
    tables = {
        "requirement_listing": inference.requirement_listing(base),
        "employee_profiles": inference.build_employee_profiles(
            inferred, base.knowledge
        ),
        "knowledge_gaps": inference.knowledge_gaps(inferred, base.competency_needs()),
        "competency_gaps": inference.competency_gaps(inferred, position_reqs),
    }
    with publishing(spark, target) as release:
        release.replace_all(tables)
        competency_coverage, position_coverage = (
            staffing.compute_coverage(target_type, dimension, release.read(gap_table))
            for target_type, dimension, gap_table in (
                (inference.COMPETENCY, base.competencies, "knowledge_gaps"),
                (inference.POSITION, base.job_positions, "competency_gaps"),
            )
        )
        release.replace(STAFFING_SUMMARY, competency_coverage.union(position_coverage))
    return release.written


def _replace_triples(release: Release, triples: DataFrame) -> None:
    release.replace_partitioned(TRIPLES, triples, "predicate")


def _replace_inferred(release: Release, base: SkillBase, with_triples: bool) -> None:
    inferred = inference.run_inference(base)
    if with_triples:
        inferred = materialize(inferred).frame
        _replace_triples(release, graph.triples(base, inferred))
    release.replace(FACTS, inference.to_fact_rows(inferred))


def _load_table(namespace: Namespace, source: str, name: str) -> DataFrame:
    if name in namespace:
        return conform_to_schema(namespace.read(name), name)
    return read_table(namespace.spark, source, name)


def _load_skill_base(namespace: Namespace, source: str) -> SkillBase:
    return SkillBase(*(_load_table(namespace, source, name) for name in TABLES))
