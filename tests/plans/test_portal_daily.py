"""Tests for resuming, retrying and rerunning the daily portal run. The bad record is synthetic."""

from datetime import datetime
from unittest.mock import DEFAULT, Mock

from martwright.plans import portal_daily
from martwright.portal import jobs
from martwright.sources.warehouse import Namespace
from tests.support import rows, write_csv_files

RUN_TIME = datetime(2026, 7, 1, 2)
VALID_RECORD = '1,2,6,3,"1,5",,,,,,,,,4,,1,1,,1,2,1,'
REJECTED_RECORD = "1,2,7,900,no number,,,,,,,,,5,,1,1,,1,2,1,"


def read_published_tables(spark, target):
    namespaces = [Namespace(spark, f"{target}/{name}") for name in ("marts", "report")]
    return {
        table: rows(namespace.read(table))
        for namespace in namespaces
        for table in namespace.tables
    }


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path, target, monkeypatch):
    source = write_csv_files(
        tmp_path,
        user_logs=[VALID_RECORD, VALID_RECORD, REJECTED_RECORD],
        departments=["1,Аа"],
    )
    partial_counts = portal_daily.run(
        spark, source, target, "monday", RUN_TIME, stop_after="clean"
    )
    assert partial_counts["clean"] == {"clean_logs": 2, "rejected_logs": 1}
    assert read_published_tables(spark, target) == {}

    side_effects = [OSError("made to fail once"), DEFAULT, DEFAULT]
    flaky_update = Mock(wraps=jobs.update_grade_mart, side_effect=side_effects)
    monkeypatch.setattr(jobs, "update_grade_mart", flaky_update)
    counts = portal_daily.run(spark, source, target, "monday", RUN_TIME)
    resumed_tables = read_published_tables(spark, target)
    assert Namespace(spark, f"{target}/clean").manifest.number == 1
    mart = Namespace(spark, f"{target}/marts").read("student_performance")
    assert rows(mart, "final_grade", "total_events") == [(4, 6)]

    assert portal_daily.run(spark, source, target, "again", RUN_TIME) == counts
    assert read_published_tables(spark, target) == resumed_tables
