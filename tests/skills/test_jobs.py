"""Tests for building, editing and auditing the example company's skills graph."""

from collections import defaultdict

import pytest

from martwright.operators.checks import IntegrityError
from martwright.skills import jobs, queries, sql
from martwright.skills.edits import Edits, grant_all_knowledge
from martwright.sources.frames import create_small_df
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Namespace
from tests.skills import example
from tests.support import assert_matches_sql, rows


@pytest.fixture
def source(tmp_path):
    return example.save_as_parquet(tmp_path / "source")


def read_stored_facts(spark, target, fact_type):
    facts_by_employee = defaultdict(list)
    for employee_id, row_type, target_id in rows(
        Namespace(spark, target).read(jobs.FACTS)
    ):
        if row_type == fact_type:
            facts_by_employee[employee_id].append(target_id)
    return facts_by_employee


def make_requirement_edits(spark, *links):
    return Edits(
        requirements=create_small_df(spark, links, SCHEMAS["position_competency"])
    )


def make_grant_edits(spark, employee_id, knowledge_ids):
    grants = [(employee_id, f"employee {employee_id}", item) for item in knowledge_ids]
    return Edits(grants=create_small_df(spark, grants, SCHEMAS["employee_knowledge"]))


def test_eligibility_reflects_successive_edits(spark, source, target):
    jobs.infer(spark, source, target)
    competencies = {
        1: [2, 3, 8],
        2: [2, 3, 8],
        3: [5],
        4: [4],
        5: [4],
        6: [2, 7, 8],
        7: [1],
    }
    assert read_stored_facts(spark, target, "competency") == competencies
    positions = {1: [1, 2, 4, 5], 2: [1, 2, 4, 5], 3: [3], 6: [4]}
    assert read_stored_facts(spark, target, "position") == positions

    jobs.apply_edits(
        spark,
        source,
        target,
        make_requirement_edits(spark, (4, 4), (4, 4), (4, 99), (None, 1)),
    )
    assert read_stored_facts(spark, target, "position") == {
        1: [1, 2, 5],
        2: [1, 2, 5],
        3: [3],
    }
    changes_df = (
        Namespace(spark, target).read(jobs.FACT_CHANGES).filter("outcome != 'kept'")
    )
    assert rows(changes_df) == [
        (employee_id, "position", 4, "lost") for employee_id in (1, 2, 6)
    ]
    assert rows(jobs.audit_eligibility(spark, source, target)) == []

    counts = jobs.apply_edits(
        spark, source, target, make_requirement_edits(spark, (2, 1), (4, 4)), False
    )
    assert counts == {"position_competency": 9}
    assert rows(jobs.audit_eligibility(spark, source, target)) == [
        (1, 2, [1]),
        (2, 2, [1]),
    ]

    jobs.apply_edits(spark, source, target, make_grant_edits(spark, 5, [1, 4]))
    positions = {1: [1, 5], 2: [1, 5], 3: [3], 5: [1, 4, 5]}
    assert read_stored_facts(spark, target, "position") == positions

    jobs.apply_edits(
        spark, source, target, make_grant_edits(spark, 8, [1, 2, 3, 4, 5, 6, 7, 9])
    )
    assert read_stored_facts(spark, target, "position") == {
        **positions,
        8: [1, 2, 3, 4, 5],
    }


def test_gap_queries_list_all_missing_items(spark, source):
    assert sum(len(gap[3]) for gap in rows(queries.knowledge_gaps(spark, source))) == 79
    assert (
        sum(len(gap[3]) for gap in rows(queries.competency_gaps(spark, source))) == 33
    )


def test_apply_grants_skips_unknown_and_already_held_knowledge(spark, source, target):
    employees_df = create_small_df(
        spark, [(9, "prodigy")], "employee_id bigint, full_name string"
    )
    grants_df = (
        grant_all_knowledge(employees_df, read_table(spark, source, "knowledge"))
        .union(make_grant_edits(spark, 1, [1, 2, 2]).grants)
        .union(make_grant_edits(spark, 8, [99]).grants)
    )
    assert jobs.apply_grants(spark, source, target, grants_df) == {
        jobs.HOLDINGS: 21 + 12
    }
    added_df = (
        Namespace(spark, target).read(jobs.HOLDINGS).filter("is_new IS NOT FALSE")
    )
    expected = [(1, 2), (8, None), *((9, item) for item in range(1, 11))]
    assert rows(added_df, "employee_id", "knowledge_id") == expected

    assert jobs.apply_grants(spark, source, target, grants_df) == {
        jobs.HOLDINGS: 21 + 12
    }
    assert rows(Namespace(spark, target).read(jobs.HOLDINGS).filter("is_new")) == []


def test_build_graph_tolerates_broken_links_unless_strict(spark, tmp_path, target):
    source = example.save_as_csv(
        tmp_path,
        position_competency=["4,4", "4,99"],
        employee_knowledge=["1,employee 1,99"],
    )
    with pytest.raises(IntegrityError, match="unknown ids"):
        jobs.build_graph(spark, source, target, strict=True)
    assert not (tmp_path / "target").exists()

    counts = jobs.build_graph(spark, source, target)
    input_counts = {name: len(records) for name, records in example.TABLES.items()}
    input_counts |= {"position_competency": 9, "employee_knowledge": 22}
    assert counts == {
        **input_counts,
        jobs.TRIPLES: 123,
        jobs.FACTS: 20,
        jobs.BROKEN_LINKS: 2,
    }
    triples = rows(Namespace(spark, target).read(jobs.TRIPLES))
    assert (
        "сотрудник_3",
        "может_занимать_должность",
        "position 3",
        None,
        True,
    ) in triples
    assert sum(inferred for *_, inferred in triples) == 20


def test_apply_edits_updates_triples_of_existing_graph(spark, tmp_path, target):
    assert (
        jobs.build_graph(spark, example.save_as_csv(tmp_path), target)[jobs.TRIPLES]
        == 125
    )
    assert (
        jobs.apply_edits(spark, target, target, make_requirement_edits(spark, (4, 4)))[
            jobs.TRIPLES
        ]
        == 123
    )


def test_staffing_report_overwrites_tables_with_query_results(
    spark, source, awkward_dir, target
):
    assert (
        jobs.write_staffing_report(spark, source, target)[jobs.STAFFING_SUMMARY]
        == 8 + 5
    )
    jobs.write_staffing_report(spark, awkward_dir, target)
    reference_queries = {
        "requirement_listing": sql.REQUIREMENT_SUMMARY,
        "employee_profiles": sql.PROFILES,
        "knowledge_gaps": sql.KNOWLEDGE_GAPS,
        "competency_gaps": sql.COMPETENCY_GAPS,
    }
    for name, query in reference_queries.items():
        assert_matches_sql(Namespace(spark, target).read(name), query, awkward_dir)
