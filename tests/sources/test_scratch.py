"""Tests for scratch storage and checkpointing of intermediate results."""

from unittest.mock import Mock

import pytest

from martwright.sources import frames
from martwright.sources.scratch import (
    checkpoint,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)
from tests.support import executed_plan, rows


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(master, None))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "work")
    second = create_scratch_folder(spark, "work")
    assert first != second
    assert first.startswith(f"{get_shared_folder(spark)}/work-")


@pytest.mark.parametrize("store", [checkpoint, materialize])
@pytest.mark.parametrize("size", [0, 5])
def test_materialization_counts_rows_and_truncates_lineage(spark, store, size):
    result = store(spark.range(100).filter(f"id < {size}").distinct())
    assert result.rows == size
    assert rows(result.frame) == [(i,) for i in range(size)]
    assert "Aggregate" not in executed_plan(result.frame)


def test_row_counter_recounts_when_metrics_time_out(spark, monkeypatch):
    monkeypatch.setattr(frames, "REPORT_TIMEOUT_SECONDS", 0.01)
    assert frames.RowCounter(spark.range(3)).total(written=spark.range(3)) == 3
