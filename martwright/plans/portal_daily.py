"""Daily portal pipeline: a CSV batch to typed tables, two student marts and the semester report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from martwright.plans.stages import RowCounts, run_stages
from martwright.portal import jobs

# Output namespaces under the target location.
RAW = "raw"
CLEAN = "clean"
MARTS = "marts"
REPORT = "report"


def run(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str,
    run_time: datetime,
    stop_after: str | None = None,
    multiline: bool = True,
) -> dict[str, RowCounts]:
    """Load and clean the logs, update both marts and write the report.

    Rejected rows are excluded from the marts and the report. Reuse a ``run_id`` to resume a run.
    """
    raw_path, clean_path, marts_path, report_path = (
        f"{target}/{name}" for name in (RAW, CLEAN, MARTS, REPORT)
    )
    stages = {
        "load": lambda: jobs.load_csv(spark, source, raw_path, multiline),
        "clean": lambda: jobs.clean(spark, raw_path, clean_path),
        "grades": lambda: jobs.update_grade_mart(
            spark, raw_path, marts_path, run_time, cleaned=clean_path
        ),
        "performance": lambda: jobs.update_performance_mart(
            spark, raw_path, marts_path, run_time, cleaned=clean_path
        ),
        "report": lambda: jobs.write_semester_report(
            spark, raw_path, report_path, cleaned=clean_path
        ),
    }
    return run_stages(spark, stages, f"{target}/_runs/{run_id}", stop_after)
