"""Tests for atomic table publishing."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from martwright.sources import filesystem, warehouse
from martwright.sources.catalog import register_views
from martwright.sources.frames import create_small_df
from martwright.sources.warehouse import Namespace, publishing
from tests.support import count_partitions_read, rows


def publish(spark, location, **row_counts):
    with publishing(spark, location) as release:
        for table, row_count in row_counts.items():
            release.replace(table, spark.range(row_count))
    return release.written


def test_release_replaces_written_tables_and_preserves_others(spark, target):
    assert publish(spark, target, a=3, b=2) == {"a": 3, "b": 2}
    previous = Namespace(spark, target)
    assert publish(spark, target, a=0) == {"a": 0}
    current = Namespace(spark, target)
    assert (rows(current.read("a")), rows(current.read("b"))) == ([], [(0,), (1,)])
    assert previous.read("a").count() == 3
    assert current.superseded_folders() == previous.folders("a")


def test_failed_release_publishes_no_tables(spark, target):
    publish(spark, target, a=3)
    with pytest.raises(RuntimeError), publishing(spark, target) as release:
        release.replace("a", spark.range(9))
        release.replace("b", spark.range(9))
        assert Namespace(spark, target).superseded_folders() == []
        raise RuntimeError("a check failed")
    current = Namespace(spark, target)
    assert current.read("a").count() == current.row_count("a") == 3
    assert "b" not in current


def test_table_can_be_overwritten_from_itself_and_appended_to(spark, target):
    publish(spark, target, a=2)
    with publishing(spark, target) as release:
        release.replace("a", release.read("a").selectExpr("id + 10 AS id"))
        release.append("a", spark.range(1))
        release.append("a", spark.range(0))
        with pytest.raises(ValueError, match="id:bigint"):
            release.append("a", spark.range(1).toDF("other"))
    current = Namespace(spark, target)
    assert rows(current.read("a")) == [(0,), (10,), (11,)]
    assert len(current.folders("a")) == 2


def test_later_commit_fails_for_concurrent_releases(spark, target):
    with pytest.raises(FileExistsError), publishing(spark, target) as stale_release:
        stale_release.replace("a", spark.range(1))
        publish(spark, target, a=2)
    assert Namespace(spark, target).row_count("a") == 2


def test_reading_missing_table_raises_without_fallback_schema(spark, target):
    namespace = Namespace(spark, target)
    with pytest.raises(FileNotFoundError):
        namespace.read("a")
    assert namespace.read("a", if_absent="id int").dtypes == [("id", "int")]
    assert not Path(target).exists()


def test_location_can_contain_spaces_and_brackets(spark, tmp_path):
    location = str(tmp_path / "term [1] {new}")
    publish(spark, location, a=1)
    publish(spark, location, a=2)
    assert Namespace(spark, location).row_count("a") == 2


@pytest.mark.parametrize("limit", [0, 2, 9])
def test_split_writes_matching_rows_and_returns_unmatched_rows(spark, target, limit):
    numbers_df = spark.range(4).selectExpr("id", "-id AS extra")
    with publishing(spark, target) as release:
        unmatched_df = release.split(
            "a", numbers_df, numbers_df.id < limit, numbers_df.select("id").schema
        )
    assert rows(Namespace(spark, target).read("a")) == [
        (i,) for i in range(4) if i < limit
    ]
    assert rows(unmatched_df) == [(i, -i) for i in range(limit, 4)]
    assert release.written == {"a": min(limit, 4)}


def test_compaction_limits_folder_count_without_rewriting_large_folder(
    spark, target, monkeypatch
):
    monkeypatch.setattr(warehouse, "MOST_FOLDERS", 3)
    publish(spark, target, a=100)
    [large_folder] = Namespace(spark, target).folders("a")
    for row_id in range(100, 108):
        with publishing(spark, target) as release:
            release.append("a", spark.range(row_id, row_id + 1, numPartitions=1))
            release.compact("a")
        assert large_folder in release.folders("a") and len(release.folders("a")) <= 3
    assert rows(Namespace(spark, target).read("a")) == [(i,) for i in range(108)]


def test_latest_release_is_found_with_few_existence_checks(spark, target, monkeypatch):
    for release_number in range(1, 71):
        assert publish(spark, target) == {}
        assert Namespace(spark, target).manifest.number == release_number
    exists_spy = Mock(wraps=filesystem.exists)
    monkeypatch.setattr(filesystem, "exists", exists_spy)
    Namespace(spark, target)
    assert exists_spy.call_count <= 14


def test_published_tables_can_be_queried_in_sql(spark, target):
    publish(spark, target, published_numbers=4)
    assert register_views(Namespace(spark, target)) == ["published_numbers"]
    assert spark.sql("SELECT sum(id) FROM published_numbers").first()[0] == 6


def test_arbitrary_partition_values_round_trip_and_support_pruning(spark, target):
    values = [None, "", "007", "a/b=c%", "относится_к_объекту"]
    records = [(value, number) for value in values for number in range(2)]
    with publishing(spark, target) as release:
        input_df = create_small_df(spark, records, "kind string, number int")
        assert release.replace_partitioned("a", input_df, "kind") == 10
        assert release.replace_partitioned("none", input_df.limit(0), "kind") == 0
    namespace = Namespace(spark, target)
    assert (rows(namespace.read("a")), rows(namespace.read("none"))) == (records, [])
    assert all(str(path).isascii() for path in Path(target).rglob("*"))
    assert (
        count_partitions_read(
            namespace.read("a").filter("kind LIKE 'о%' OR kind = '007'")
        )
        == 2
    )


def test_split_table_folder_is_not_marked_superseded(spark, target):
    numbers_df = spark.range(4)
    with publishing(spark, target) as release:
        release.split("a", numbers_df, numbers_df.id < 2, numbers_df.schema)
    [superseded_folder] = Namespace(spark, target).superseded_folders()
    assert superseded_folder.endswith("/belongs=false")
