"""Run pipeline stages in order, recording progress so an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from martwright.sources import filesystem

log = logging.getLogger(__name__)

RowCounts = Mapping[str, int]
Stage = Callable[[], RowCounts]


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Stage],
    state_dir: str,
    stop_after: str | None = None,
) -> dict[str, RowCounts]:
    """Run stages with no completion marker in ``state_dir`` and return row counts per stage.

    A failed stage is retried once, and later stages run only if it succeeds. Stages must be
    idempotent, since a run can stop after a stage finishes but before its marker is written.
    """
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"{stop_after} is not one of the stages {', '.join(stages)}")
    row_counts = {}
    for name, stage in stages.items():
        marker_path = f"{state_dir}/{name}.json"
        if filesystem.exists(spark, marker_path):
            row_counts[name] = json.loads(filesystem.read_text(spark, marker_path))
            log.info("stage %s was already finished: %s", name, row_counts[name])
        else:
            row_counts[name] = _run_with_retry(name, stage)
            filesystem.create_text(spark, marker_path, json.dumps(row_counts[name]))
            log.info("stage %s finished: %s", name, row_counts[name])
        if name == stop_after:
            break
    return row_counts


def _run_with_retry(name: str, stage: Stage) -> RowCounts:
    try:
        return stage()
    except Exception:
        log.exception("stage %s failed and is tried once more", name)
        return stage()
