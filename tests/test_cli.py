"""End-to-end tests for the command-line interface."""

import inspect
import json

import pytest

from martwright import cli
from martwright.estate import price_mart
from martwright.sources.warehouse import Namespace
from tests.skills import example
from tests.support import rows, write_csv_files


@pytest.fixture
def run(spark, capsys):
    def run_command(name, *flags, **options):
        for option, value in options.items():
            flags += (f"--{option.replace('_', '-')}", str(value))
        assert cli.main([name, *flags]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_every_job_parameter_has_cli_option():
    signatures = map(inspect.signature, cli.COMMANDS.values())
    parameters = {name for signature in signatures for name in signature.parameters}
    assert parameters - {"spark", "database"} == set(cli.OPTIONS)
    assert "estate-daily" in cli.build_parser().format_help()


def test_estate_daily_processes_generated_market(spark, run, tmp_path, target):
    source = tmp_path / "files"
    run("generate-market", target=source, owners=30, properties=200, deals=300)
    partial_run = run(
        "estate-daily", source=source, target=target, run_id="monday", stop_after="load"
    )
    assert list(partial_run) == ["load"]
    assert (
        partial_run["load"]["estate_transactions"],
        partial_run["load"]["quarantine"],
    ) == (300, 0)

    resumed_run = run("estate-daily", source=source, target=target, run_id="monday")
    assert resumed_run["charts"]["top_priced_districts"] == 15
    assert Namespace(spark, f"{target}/raw").manifest.number == 1
    findings = run("estate-audit", source=f"{target}/raw", target=tmp_path / "audit")
    assert set(findings.values()) == {0}

    run("generate-market", target=source, owners=30, properties=200, deals=4, seed=1)
    next_run_options = {
        "source": source,
        "target": target,
        "run_id": "tuesday",
        "stop_after": "mart",
    }
    run("estate-daily", "--bucketed", **next_run_options)
    assert (
        Namespace(spark, f"{target}/raw").layout("estate_transactions")["buckets"] == 8
    )
    mart_df = Namespace(spark, f"{target}/mart").read(price_mart.TABLE)
    assert 0 < sum(deals for (deals,) in rows(mart_df, "total_deals")) <= 4


def test_portal_daily_builds_both_marts_and_report(spark, run, tmp_path, target):
    record = '1,2,6,3,"1,5",,,,,,,,,5,,1,1,,1,2,1,'
    source = write_csv_files(tmp_path, user_logs=[record, record], departments=["1,Аа"])
    counts = run(
        "portal-daily", source=source, target=target, run_id="1", run_time="2026-07-01"
    )
    assert list(counts) == ["clean", "grades", "load", "performance", "report"]
    marts = Namespace(spark, f"{target}/marts")
    assert rows(marts.read("student_grades"), "student_id", "final_grade") == [(2, 5)]
    assert rows(
        marts.read("student_performance"), "department_name", "total_events"
    ) == [("Аа", 6)]
    findings = run("portal-audit", source=f"{target}/raw", target=tmp_path / "audit")
    assert findings == {
        "key_problems": 1,
        "rule_violations": 0,
        "grade_disagreements": 0,
    }


def test_skills_edit_reads_edits_from_csv_files(run, tmp_path, target):
    write_csv_files(
        tmp_path, position_competency=["4,4"], employee_knowledge=["8,employee 8,1"]
    )
    counts = run(
        "skills-edit",
        "--no-infer-again",
        source=example.save_as_parquet(tmp_path),
        target=target,
        requirements=tmp_path / "position_competency.csv",
        grants=tmp_path / "employee_knowledge.csv",
    )
    assert counts == {"position_competency": 8, "employee_knowledge": 22}


def test_skills_audit_detects_stale_eligibility_after_edit(run, tmp_path, target):
    paths = {"source": example.save_as_parquet(tmp_path), "target": target}
    write_csv_files(
        tmp_path, position_competency=[f"{p},{c}" for p in "12345" for c in "12345678"]
    )
    run("skills-infer", **paths)
    assert run("skills-audit", **paths) == {"stale_positions": 0}
    assert run("skills-edit", "--incremental", **paths)["employees_touched"] == 0
    requirements = tmp_path / "position_competency.csv"
    run("skills-edit", "--no-infer-again", requirements=requirements, **paths)
    assert run("skills-audit", **paths)["stale_positions"] > 0


def test_predefined_query_is_published_under_its_name(run, tmp_path, target):
    source = example.save_as_parquet(tmp_path)
    counts = run("publish", query="employee_profiles", source=source, target=target)
    assert counts == {"employee_profiles": 7}


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path, target, caplog):
    flags = ["--source", str(tmp_path), "--target", target, "--variant", "percent-rank"]
    assert cli.main(["performance-mart", *flags]) == 1
    assert "performance-mart failed" in caplog.text
    assert Namespace(spark, target).manifest.tables == {}
