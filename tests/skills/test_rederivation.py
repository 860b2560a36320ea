"""Tests comparing incremental delete-and-rederive of affected employees with a full recompute."""

import random
import shutil

import pytest

from martwright import cli
from martwright.skills import jobs
from martwright.skills.edits import REVOCATION_SCHEMA, Edits
from martwright.sources.csv_files import write_csv
from martwright.sources.frames import create_small_df
from martwright.sources.tables import SCHEMAS, read_table
from martwright.sources.warehouse import Namespace
from tests.awkward_tables import LARGE_ID
from tests.skills import example
from tests.skills.test_jobs import (
    make_requirement_edits,
    read_stored_facts,
    make_grant_edits,
)
from tests.support import rows


def random_edits(spark, rng, edited_tables):
    def make_random_df(table, count, *choices):
        records = [[rng.choice(values) for values in choices] for _ in range(count)]
        return (
            create_small_df(spark, records, SCHEMAS[table])
            if table in edited_tables
            else None
        )

    ids = [None, 99, LARGE_ID, *range(12)]
    return Edits(
        make_random_df("position_competency", 4, ids, ids),
        make_random_df(
            "employee_knowledge",
            12,
            [None, LARGE_ID, *range(35, 56)],
            [None, "Аа", "Яя"],
            ids,
        ),
    )


def assert_same_state(spark, left_path, right_path, tables):
    namespaces = [Namespace(spark, location) for location in (left_path, right_path)]
    for name in tables:
        assert rows(namespaces[0].read(name)) == rows(namespaces[1].read(name)), name
    changes = [
        rows(ns.read(jobs.FACT_CHANGES).filter("outcome != 'kept'"))
        for ns in namespaces
    ]
    assert changes[0] == changes[1]
    return {outcome for *_, outcome in changes[0]}


def test_rederive_matches_full_recompute_for_random_edits(spark, awkward_dir, tmp_path):
    rng = random.Random(4)
    link_tables = ("position_competency", "employee_knowledge")
    full = str(tmp_path / "full")
    incremental = str(tmp_path / "partial")
    outcomes = set()
    for location in (full, incremental):
        jobs.infer(spark, awkward_dir, location)
    for edited_tables in (link_tables, link_tables[:1], link_tables[1:], link_tables):
        edits = random_edits(spark, rng, edited_tables)
        jobs.apply_edits(spark, awkward_dir, full, edits)
        assert "employees_touched" in jobs.rederive(
            spark, awkward_dir, incremental, edits
        )
        outcomes |= assert_same_state(
            spark, full, incremental, [*link_tables, jobs.FACTS]
        )
    assert outcomes == {"gained", "lost"}


def test_rederive_matches_full_recompute_for_random_removals(
    spark, awkward_dir, tmp_path
):
    rng = random.Random(7)
    link_tables = ("position_competency", "employee_knowledge")
    full = str(tmp_path / "full")
    incremental = str(tmp_path / "partial")
    outcomes = set()
    jobs.infer(spark, awkward_dir, full)
    shutil.copytree(full, incremental)

    def sample_links(table, count, schema):
        existing_links = [
            (row[0], row[-1]) for row in rows(read_table(spark, awkward_dir, table))
        ]
        sampled_links = [
            *rng.choices(existing_links, k=count),
            (None, 1),
            (1, None),
            (12345, 1),
        ]
        return create_small_df(spark, sampled_links, schema)

    waivers = sample_links(link_tables[0], 4, SCHEMAS[link_tables[0]])
    revocations = sample_links(link_tables[1], 25, REVOCATION_SCHEMA)
    added = random_edits(spark, rng, link_tables)
    for edits in (
        Edits(waivers=waivers, revocations=revocations),
        Edits(
            added.requirements,
            added.grants,
            waivers,
            sample_links(link_tables[1], 25, REVOCATION_SCHEMA),
        ),
    ):
        jobs.apply_edits(spark, awkward_dir, full, edits)
        assert "employees_touched" in jobs.rederive(
            spark, awkward_dir, incremental, edits
        )
        outcomes |= assert_same_state(
            spark, full, incremental, [*link_tables, jobs.FACTS]
        )
    assert outcomes == {"gained", "lost"}


def test_waiving_last_requirement_makes_all_employees_eligible(spark, tmp_path, target):
    source = example.save_as_parquet(tmp_path / "source")
    jobs.infer(spark, source, target)
    holdings_df = read_table(spark, source, jobs.HOLDINGS)
    waivers = read_table(spark, source, "position_competency").filter("position_id = 4")
    revocations = holdings_df.filter("employee_id = 1").drop("full_name")
    command = ["skills-edit", "--incremental", "--source", source, "--target", target]
    for name, links_df in {"waivers": waivers, "revocations": revocations}.items():
        write_csv(links_df, str(tmp_path / name))
        command += [f"--{name}", str(tmp_path / name)]
    assert cli.main(command) == 0
    positions = read_stored_facts(spark, target, "position")
    assert all(
        4 in positions[employee_id]
        for (employee_id,) in rows(holdings_df, "employee_id")
    )
    assert positions[1] == [4]


@pytest.mark.usefixtures("no_broadcast")
def test_rederive_updates_triples_of_existing_graph(spark, tmp_path):
    full = str(tmp_path / "full")
    incremental = str(tmp_path / "partial")
    jobs.build_graph(spark, example.save_as_csv(tmp_path / "files"), full)
    shutil.copytree(full, incremental)
    edits = Edits(
        make_requirement_edits(spark, (4, 4)).requirements,
        make_grant_edits(spark, 8, [1, 9]).grants,
    )
    jobs.apply_edits(spark, full, full, edits)
    assert (
        jobs.rederive(spark, incremental, incremental, edits)["employees_touched"] == 4
    )
    assert_same_state(spark, full, incremental, [jobs.FACTS, jobs.TRIPLES])


def test_one_grant_rewrites_one_partition_of_holdings_and_facts(
    spark, awkward_dir, target
):
    jobs.infer(spark, awkward_dir, target)
    jobs.rederive(spark, awkward_dir, target, make_grant_edits(spark, 1, [1]))
    before = Namespace(spark, target)
    counts = jobs.rederive(
        spark, awkward_dir, target, make_grant_edits(spark, 2, range(12))
    )
    assert counts["employees_touched"] == 1
    for name in (jobs.HOLDINGS, jobs.FACTS):
        folders = Namespace(spark, target).folders(name)
        assert len(folders) > 4 and len(set(folders) - set(before.folders(name))) == 1


def test_rederive_falls_back_to_full_recompute_when_facts_are_stale(
    spark, tmp_path, target
):
    source = example.save_as_parquet(tmp_path / "source")
    assert "employees_touched" not in jobs.rederive(spark, source, target, Edits())
    jobs.apply_edits(
        spark, source, target, make_requirement_edits(spark, (4, 4)), infer_again=False
    )
    jobs.rederive(spark, source, target, make_grant_edits(spark, 7, [9]))
    assert read_stored_facts(spark, target, "position") == {
        1: [1, 2, 5],
        2: [1, 2, 5],
        3: [3],
        7: [3],
    }
    assert jobs.rederive(spark, source, target, Edits())["employees_touched"] == 0
