"""Daily real-estate pipeline: CSV files to validated raw tables, price mart and chart data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martwright.estate import jobs, market, raw_layer
from martwright.estate.tables import TABLES
from martwright.plans.stages import RowCounts, run_stages
from martwright.sources.csv_files import require_csv

# Output namespaces under the target location.
RAW, MART, CHARTS = "raw", "mart", "charts"


def run(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str,
    stop_after: str | None = None,
    multiline: bool = True,
    bucketed: bool = False,
) -> dict[str, RowCounts]:
    """Run the load, mart and charts stages. Reuse a ``run_id`` to resume; a new one starts over.

    If ``bucketed``, the load stage also buckets deals and properties by the same key, so later
    stages and other reports can avoid shuffling them.
    """
    raw_path, mart_path, charts_path = (
        f"{target}/{namespace}" for namespace in (RAW, MART, CHARTS)
    )

    def load_raw_tables() -> RowCounts:
        # Require every input: joining new deals to stale properties would silently corrupt the mart.
        for table in TABLES:
            require_csv(spark, source, table)
        row_counts = raw_layer.load(spark, source, raw_path, multiline=multiline)
        if bucketed:
            market.bucket_by_property(spark, raw_path, raw_path)
        return row_counts

    def write_charts() -> RowCounts:
        return jobs.require_all_charts(
            jobs.write_chart_datasets(spark, raw_path, mart_path, charts_path)
        )

    stages = {
        "load": load_raw_tables,
        "mart": lambda: jobs.build_price_mart(spark, raw_path, mart_path),
        "charts": write_charts,
    }
    return run_stages(spark, stages, f"{target}/_runs/{run_id}", stop_after)
