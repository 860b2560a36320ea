"""Run a streaming job by name, given its input and output locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martwright.sources.warehouse import Namespace
from martwright.streaming import estate, portal, skills
from martwright.streaming.runner import StreamConfig

STREAMS = {
    "log-ingest": portal.ingest_logs,
    "grade-mart": portal.maintain_grade_mart,
    "student-activity": portal.maintain_student_activity,
    "department-activity": portal.maintain_department_activity,
    "current-prices": estate.maintain_current_prices,
    "price-trend": estate.maintain_price_trend,
    "eligibility": skills.announce_eligibility,
}


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    target: str,
    source: str | None = None,
    interval: str | None = None,
    files_per_batch: int = StreamConfig.files_per_batch,
) -> dict[str, int]:
    """Start or resume a stream, reading any static tables it needs from ``source``."""
    config = StreamConfig(inbox, target, source, files_per_batch, interval)
    STREAMS[stream](spark, config).awaitTermination()
    namespace = Namespace(spark, target)
    return {table: namespace.row_count(table) for table in namespace.tables}
