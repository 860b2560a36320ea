"""Tests for stage ordering, retries and restarts."""

from unittest.mock import Mock

import pytest

from martwright.parallel import run_concurrently
from martwright.plans.stages import run_stages


def test_failed_stage_is_retried_once(spark, target):
    flaky_stage = Mock(side_effect=[OSError("lost"), {"rows": 1}])
    assert run_stages(spark, {"only": flaky_stage}, target) == {"only": {"rows": 1}}


def test_failure_blocks_downstream_stages_and_restart_resumes_at_failed_stage(
    spark, target
):
    stages = {
        "first": Mock(return_value={"rows": 1}),
        "second": Mock(
            side_effect=[OSError("lost"), OSError("lost again"), {"rows": 2}]
        ),
        "third": Mock(return_value={"rows": 3}),
    }
    with pytest.raises(OSError, match="lost again"):
        run_stages(spark, stages, target)
    assert [stage.call_count for stage in stages.values()] == [1, 2, 0]
    counts = run_stages(spark, stages, target)
    assert counts == {"first": {"rows": 1}, "second": {"rows": 2}, "third": {"rows": 3}}
    assert [stage.call_count for stage in stages.values()] == [1, 3, 1]


def test_stop_after_skips_later_stages_and_rejects_unknown_stage(spark, target):
    stages = {"first": dict, "second": Mock()}
    assert run_stages(spark, stages, target, stop_after="first") == {"first": {}}
    stages["second"].assert_not_called()
    with pytest.raises(ValueError, match="first, second"):
        run_stages(spark, stages, target, stop_after="third")


def test_run_concurrently_raises_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ValueError):
        run_concurrently(
            spark, ["x", "1", "2"], lambda name: completed.append(int(name))
        )
    assert sorted(completed) == [1, 2]
