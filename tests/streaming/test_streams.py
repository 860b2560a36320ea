"""Tests that streaming results match batch results after late data, a crash and a restart."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.estate import sql as estate_sql
from martwright.portal import sql as portal_sql
from martwright.skills import sql as skills_sql
from martwright.sources import filesystem, warehouse
from martwright.sources.warehouse import Namespace
from martwright.streaming import estate, first_copies, portal, skills, sql
from martwright.streaming.jobs import run_stream
from martwright.streaming.runner import STATE_STORE_CONF, StreamConfig
from tests.skills import example
from tests.support import assert_matches_sql, rows, write_table

# Stream name -> (input table, result reader, SQL for the expected result).
CASES = {
    "log-ingest": (
        "user_logs",
        lambda namespace: namespace.read(portal.CLEAN_LOGS),
        sql.INGESTED_LOGS,
    ),
    "grade-mart": ("user_logs", portal.read_grade_mart, portal_sql.FINAL_GRADES),
    "student-activity": (
        "user_logs",
        portal.STUDENT_ACTIVITY.read,
        sql.STUDENT_ACTIVITY,
    ),
    "department-activity": (
        "user_logs",
        portal.DEPARTMENT_ACTIVITY.read,
        sql.DEPARTMENT_ACTIVITY,
    ),
    "current-prices": (
        "price_history",
        estate.CURRENT_PRICES.read,
        estate_sql.CURRENT_PRICES,
    ),
    "price-trend": (
        "estate_transactions",
        estate.read_price_trend,
        estate_sql.PRICE_TREND_WITH_COUNTS,
    ),
    "eligibility": (
        "employee_knowledge",
        lambda namespace: namespace.read(skills.ELIGIBILITY_TABLE),
        skills_sql.ELIGIBLE_POSITIONS,
    ),
}


def crash_in_second_batch(patch, after_publish):
    """Fail the second batch just before or just after its release is committed."""
    original_create_text = filesystem.create_text

    def failing_create_text(spark, path, text):
        is_second_batch = path.endswith("2.json")
        if after_publish or not is_second_batch:
            original_create_text(spark, path, text)
        if is_second_batch:
            raise RuntimeError("simulated crash")

    patch.setattr(filesystem, "create_text", failing_create_text)


@pytest.mark.parametrize(
    ("stream", "published"),
    [*((stream, True) for stream in CASES), ("student-activity", False)],
)
def test_processes_exactly_once_after_crash(
    spark, awkward_dir, tmp_path, target, stream, published
):
    table_name, read_result, expected_sql = CASES[stream]
    inbox = tmp_path / "inbox"
    records = pq.read_table(Path(awkward_dir) / f"{table_name}.parquet").to_pylist()
    for part in range(3):
        write_table(inbox, table_name, records[part::3], f"part{part}")

    def run():
        run_stream(spark, stream, str(inbox), target, awkward_dir, files_per_batch=1)

    with pytest.MonkeyPatch.context() as patch:
        crash_in_second_batch(patch, published)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            run()
    run()
    result = Namespace(spark, target)
    assert (result.manifest.number, result.manifest.batch_id) == (3, 2)
    assert_matches_sql(read_result(result), expected_sql, awkward_dir)


def test_duplicate_rows_are_stored_or_quarantined_once(spark, tmp_path, target):
    inbox = tmp_path / "inbox"
    for part, means in enumerate([["1,5", "1,5", "нет"], ["нет", "1,5", "1.5"]]):
        write_table(
            inbox, "user_logs", [{"s_all_avg": mean} for mean in means], f"part{part}"
        )
        run_stream(spark, "log-ingest", str(inbox), target)
    result = Namespace(spark, target)
    assert rows(result.read(portal.CLEAN_LOGS), "s_all_avg") == [(1.5,), (1.5,)]
    assert rows(result.read(portal.REJECTED_LOGS), "s_all_avg") == [("нет",)]


def shuffled_bytes(spark):
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_ingestion_shuffle_size_is_much_smaller_than_input(spark, tmp_path, target):
    inbox, rng = tmp_path / "inbox", random.Random(0)
    records = [{"name_vatt": rng.randbytes(500).hex()} for _ in range(5000)]
    write_table(inbox, "user_logs", records)
    baseline_bytes = shuffled_bytes(spark)
    assert run_stream(spark, "log-ingest", str(inbox), target)[
        portal.CLEAN_LOGS
    ] == len(records)
    assert 0 < shuffled_bytes(spark) - baseline_bytes < 100 * len(records)


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("blocks", [0, 1000], ids=["shuffled", "broadcast"])
def test_deduplication_handles_split_resent_empty_and_oddly_named_files(
    spark, tmp_path, target, monkeypatch, blocks
):
    monkeypatch.setattr(first_copies, "MOST_BROADCAST_BLOCKS", blocks)
    inbox = tmp_path / "in box"
    inbox.mkdir()
    batches = [
        {
            "a+b %20 [1]": [*range(2500), *range(0, 2500, 7)],
            "c{d}*#?": range(2000, 3500),
        },
        {"empty": []},
        {"resent": range(2500), "late": range(3400, 3600)},
    ]
    for batch in batches:
        for file_name, ids in batch.items():
            records = [
                {"userid": i, "s_all_avg": "1,5" if i % 100 else "x"} for i in ids
            ]
            write_table(tmp_path, "user_logs", records)
            table = pq.read_table(tmp_path / "user_logs.parquet")
            pq.write_table(table, inbox / f"{file_name}.parquet", row_group_size=700)
        run_stream(spark, "log-ingest", str(inbox), target)
    result = Namespace(spark, target)
    assert rows(result.read(portal.CLEAN_LOGS), "userid") == [
        (i,) for i in range(3600) if i % 100
    ]
    assert rows(result.read(portal.REJECTED_LOGS), "userid") == [
        (i,) for i in range(0, 3600, 100)
    ]


def test_batch_is_not_published_if_input_file_shrinks(
    spark, tmp_path, target, monkeypatch
):
    inbox = tmp_path / "inbox"
    write_table(inbox, "user_logs", [{"userid": 1}, {"userid": 2}])

    def checkpoint_then_shrink_input(df, checkpoint=first_copies.checkpoint):
        checkpointed_df = checkpoint(df)
        write_table(inbox, "user_logs", [{"userid": 1}])
        return checkpointed_df

    monkeypatch.setattr(first_copies, "checkpoint", checkpoint_then_shrink_input)
    with pytest.raises(StreamingQueryException, match="changed while"):
        run_stream(spark, "log-ingest", str(inbox), target)
    assert Namespace(spark, target).tables == []


def test_running_stream_processes_new_files(spark, tmp_path, target):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    config = StreamConfig(
        str(inbox), target, interval="100 milliseconds", state_partitions=2
    )
    query = estate.maintain_current_prices(spark, config)
    try:
        for part, (day, expected_price) in enumerate([(2, 2), (1, 2), (3, 3)]):
            change = {"price_history_id": part, "property_id": 1, "new_price": day}
            write_table(
                tmp_path,
                "price_history",
                [{**change, "change_date": date(2024, 1, day)}],
            )
            (tmp_path / "price_history.parquet").rename(inbox / f"part{part}.parquet")
            query.processAllAvailable()
            prices_df = estate.CURRENT_PRICES.read(Namespace(spark, target))
            assert rows(prices_df, "new_price") == [(expected_price,)]
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    finally:
        query.stop()


def test_enrolment_is_removed_from_mart_when_max_grade_is_non_numeric(
    spark, tmp_path, target
):
    config = StreamConfig(str(tmp_path / "inbox"), target)
    for part, (grade, expected) in enumerate(
        [("3", [(3,)]), ("неявка", []), ("5", [])]
    ):
        record = {"userid": 1, "courseid": 1, "namer_level": grade}
        write_table(Path(config.inbox), "user_logs", [record], f"part{part}")
        query = portal.maintain_grade_mart(spark, config)
        query.awaitTermination()
        assert (
            rows(portal.read_grade_mart(Namespace(spark, target)), "final_grade")
            == expected
        )
    assert "rocksdb" in query.lastProgress.json
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_eligibility_is_emitted_by_batch_that_completes_requirements(
    spark, tmp_path, target
):
    inbox = tmp_path / "inbox"
    source = example.save_as_parquet(tmp_path / "source")
    for part, (knowledge_id, expected_count) in enumerate([(1, 0), (9, 1), (9, 1)]):
        record = {
            "employee_id": 1,
            "full_name": "employee 1",
            "knowledge_id": knowledge_id,
        }
        write_table(inbox, "employee_knowledge", [record], f"part{part}")
        counts = run_stream(spark, "eligibility", str(inbox), target, source)
        assert counts == {skills.ELIGIBILITY_TABLE: expected_count}


def test_eligibility_stream_compacts_without_rereading_output_table(
    spark, tmp_path, target, monkeypatch
):
    inbox = tmp_path / "inbox"
    source = example.save_as_parquet(tmp_path / "source")
    for part in range(6):
        grants = [(part, 1), (part - 1, 9), (0, 1)]
        records = [
            {"employee_id": i, "full_name": "x", "knowledge_id": k} for i, k in grants
        ]
        write_table(inbox, "employee_knowledge", records, f"part{part}")
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "MOST_FOLDERS", 2)
        patch.delattr(Namespace, "read")
        config = StreamConfig(
            str(inbox), target, source, files_per_batch=1, state_partitions=2
        )
        skills.announce_eligibility(spark, config).awaitTermination()
    result = Namespace(spark, target)
    assert len(result.folders(skills.ELIGIBILITY_TABLE)) <= 2
    assert rows(result.read(skills.ELIGIBILITY_TABLE), "employee_id") == [
        (i,) for i in range(5)
    ]


def test_stream_fails_if_output_exists_without_checkpoint(
    spark, awkward_dir, tmp_path, target
):
    inbox = tmp_path / "inbox"
    restored = tmp_path / "restored"
    write_table(inbox, "estate_transactions", [{"transaction_id": 1}])
    run_stream(spark, "price-trend", str(inbox), target, awkward_dir)
    shutil.copytree(target, restored, ignore=shutil.ignore_patterns("_progress"))
    with pytest.raises(StreamingQueryException, match="progress is lost"):
        run_stream(spark, "price-trend", str(inbox), str(restored), awkward_dir)


def test_stream_reports_missing_static_table(spark, tmp_path, target):
    with pytest.raises(ValueError, match="estate_properties"):
        run_stream(spark, "price-trend", str(tmp_path), target)
