"""Tests for export replacement and recovery, as seen by external tools that read by path."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import Event
from unittest.mock import patch
from xml.etree import ElementTree

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

from martwright.skills import jobs
from martwright.sources import exports, filesystem
from martwright.sources.csv_files import export_csv, find_csv, write_csv
from martwright.sources.rdf_xml import NAMESPACES
from tests.skills import example


def sizes(target):
    count_queries = (
        f"SELECT count(*) FROM read_csv('{target}/{name}.csv/**/*.csv')"
        for name in "ab"
    )
    return [duckdb.sql(query).fetchall()[0][0] for query in count_queries]


def export_rows(spark, target, num_rows):
    return export_csv(
        spark, target, dict.fromkeys("ab", spark.range(num_rows, numPartitions=1))
    )


@contextmanager
def stopped(at, for_good, after_renaming=False):
    """Interrupt the rename at index `at`. `for_good` simulates a crash by failing later ones too."""
    original_move = filesystem.move
    call_counter = count()

    def interrupt_move(*args):
        call_index = next(call_counter)
        should_interrupt = call_index == at or (for_good and call_index > at)
        if not should_interrupt or after_renaming:
            original_move(*args)
        if should_interrupt:
            raise KeyboardInterrupt

    with patch.object(filesystem, "move", interrupt_move), pytest.raises(
        KeyboardInterrupt
    ):
        yield


@pytest.fixture(autouse=True)
def no_patience(monkeypatch):
    monkeypatch.setattr(exports, "PATIENCE_SECONDS", 0)


def test_new_export_replaces_previous_export(spark, target):
    for num_rows in (300, 2):
        counts = export_csv(
            spark, target, {"a": spark.range(num_rows), "b": spark.range(5)}
        )
        assert sizes(target) == list(counts.values()) == [num_rows, 5]


def test_write_or_move_failure_preserves_previous_export(spark, target, monkeypatch):
    export_csv(spark, target, {"a": spark.range(3), "b": spark.range(4)})
    with pytest.raises(SparkRuntimeException):
        failing_df = spark.range(9).selectExpr(
            "string(raise_error('made to fail')) AS id"
        )
        export_csv(spark, target, {"a": spark.range(9), "b": failing_df})
    assert sizes(target) == [3, 4]

    original_move = filesystem.move

    def failing_move(spark, source, destination):
        if source.endswith("new/b.csv"):
            raise OSError("made to fail")
        original_move(spark, source, destination)

    monkeypatch.setattr(filesystem, "move", failing_move)
    with pytest.raises(OSError):
        export_csv(spark, target, {"a": spark.range(9), "b": spark.range(9)})
    assert sizes(target) == [3, 4]


@pytest.mark.parametrize("after_renaming", [False, True])
def test_interrupt_at_any_rename_leaves_consistent_export(
    spark, target, after_renaming
):
    export_rows(spark, target, 3)
    for rename_index in range(5):
        with stopped(rename_index, for_good=False, after_renaming=after_renaming):
            export_rows(spark, target, 9)
        is_committed = after_renaming and rename_index == 4
        assert sizes(target) == [9 if is_committed else 3] * 2
        assert exports.recover_pending_swap(spark, target) is None


def test_next_read_recovers_from_crash_at_any_rename(spark, target):
    export_rows(spark, target, 3)
    for rename_index in range(5):
        with stopped(rename_index, for_good=True):
            export_rows(spark, target, 9)
        assert find_csv(spark, target, "b") is not None
        assert sizes(target) == [9 if rename_index == 4 else 3] * 2
        assert exports.ExportSwap.pending(spark, target) is None


def test_recovery_resumes_after_repeated_crashes(spark, target):
    export_rows(spark, target, 3)
    with stopped(3, for_good=True):
        export_rows(spark, target, 9)
    for _ in range(3):
        with stopped(1, for_good=True):
            exports.recover_pending_swap(spark, target)
    assert (exports.recover_pending_swap(spark, target), sizes(target)) == (
        exports.UNDONE,
        [3, 3],
    )


def test_crashed_first_export_leaves_no_output_and_retry_succeeds(spark, target):
    with stopped(1, for_good=True):
        export_rows(spark, target, 3)
    assert find_csv(spark, target, "a") is None
    with stopped(1, for_good=True):
        export_rows(spark, target, 3)
    assert list(export_rows(spark, target, 9).values()) == sizes(target) == [9, 9]


def test_recovery_does_not_roll_back_active_swap(spark, target, monkeypatch):
    export_rows(spark, target, 3)
    dfs = dict.fromkeys(["a.csv", "b.csv"], spark.range(9))
    swap, _ = exports.stage(spark, target, dfs, write_csv)
    swap.begin()

    def advance_swap(_):
        if moves := swap.remaining_moves():
            filesystem.move(spark, *moves[0])
        else:
            swap.finish()

    monkeypatch.setattr(exports, "sleep", advance_swap)
    assert (exports.recover_pending_swap(spark, target), sizes(target)) == (
        None,
        [9, 9],
    )


@contextmanager
def stalled_export(spark, target):
    """Simulate a concurrent 9-row export that blocks after its first rename until released."""
    dfs = dict.fromkeys(["a.csv", "b.csv"], spark.range(9))
    swap, _ = exports.stage(spark, target, dfs, write_csv)
    original_move = filesystem.move
    stalled = Event()
    released = Event()

    def blocking_move(*args):
        original_move(*args)
        if not stalled.is_set():
            stalled.set()
            released.wait(60)

    def release():
        released.set()
        future.result(60)

    with patch.object(filesystem, "move", blocking_move), ThreadPoolExecutor(1) as pool:
        future = pool.submit(swap.carry_out)
        assert stalled.wait(60)
        yield swap, release


def test_reader_waits_past_timeout_while_writer_sends_heartbeats(
    spark, target, monkeypatch
):
    export_rows(spark, target, 3)
    monkeypatch.setattr(exports, "PULSE_SECONDS", 0.01)
    wait_counter = count()

    def wait_for_heartbeat(_):
        last_seen = swap.signs_of_life()
        deadline = time.monotonic() + 20
        while swap.signs_of_life() == last_seen and time.monotonic() < deadline:
            time.sleep(0.01)
        if next(wait_counter) == 3:
            release()

    monkeypatch.setattr(exports, "sleep", wait_for_heartbeat)
    with stalled_export(spark, target) as (swap, release):
        assert exports.recover_pending_swap(spark, target) is None
    assert sizes(target) == [9, 9]


def test_stalled_writer_cannot_move_files_after_rollback(spark, target, monkeypatch):
    export_rows(spark, target, 3)
    monkeypatch.setattr(exports, "PULSE_SECONDS", 600)
    with stalled_export(spark, target) as (_, release):
        assert (exports.recover_pending_swap(spark, target), sizes(target)) == (
            exports.UNDONE,
            [3, 3],
        )
        export_rows(spark, target, 5)
        with pytest.raises(OSError, match="another run has settled"):
            release()
    assert sizes(target) == [5, 5]


def test_repeated_rdf_export_does_not_duplicate_subjects(spark, tmp_path, target):
    source = example.save_as_parquet(tmp_path / "source")
    for _ in range(2):
        counts = jobs.export_rdf(spark, source, target)
    subjects = Counter(
        element.get(f"{{{NAMESPACES['rdf']}}}about")
        for file in Path(target, jobs.RDF_EXPORT).rglob("*.xml")
        for element in ElementTree.parse(file).iterfind(
            "owl:NamedIndividual", NAMESPACES
        )
    )
    assert len(subjects) == subjects.total() == counts[jobs.RDF_EXPORT] > 0
