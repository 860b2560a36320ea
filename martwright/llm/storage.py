"""Materialize corpus-sized intermediate tables while limiting disk usage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.session import settings
from martwright.sources.scratch import MaterializedFrame, materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# A single row may hold megabytes of packed numbers, so check page sizes from the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def store(df: DataFrame) -> MaterializedFrame:
    """Materialize ``df`` in the shared scratch folder with shuffle file cleanup enabled.

    Stored tables are so highly compressed that file size is a poor basis for choosing a broadcast
    join. Automatic broadcasts are therefore left to AQE, which uses runtime statistics.
    """
    spark = df.sparkSession
    aqe_threshold = spark.conf.get(
        AQE_BROADCAST_THRESHOLD_CONF, spark.conf.get(BROADCAST_THRESHOLD_CONF)
    )
    overrides = {
        SHUFFLE_CLEANUP_CONF: "true",
        BROADCAST_THRESHOLD_CONF: "-1",
        AQE_BROADCAST_THRESHOLD_CONF: aqe_threshold,
    }
    with settings(spark, overrides):
        return materialize(df, **PARQUET_OPTIONS)
