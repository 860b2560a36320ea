"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import filesystem
from martwright.sources.frames import RowCounter, row_size_sql


class MaterializedFrame(NamedTuple):
    """An intermediate result with its row count and estimated bytes (None for nested schemas).

    ``folder`` is the scratch folder created by ``materialize``.
    """

    frame: DataFrame
    rows: int
    size: int | None = None
    folder: str | None = None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="martwright-")
        file_system, hadoop_path = filesystem.locate(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = filesystem.locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def checkpoint(frame: DataFrame) -> MaterializedFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage.

    The result inherits Spark's size estimate, which every join multiplies. A loop that joins its
    own results must ``materialize`` once per iteration, or the growing estimates stall planning.
    """
    get_shared_folder(frame.sparkSession)
    counter = _with_size_metrics(frame)
    checkpointed_df = counter.frame.checkpoint()
    return MaterializedFrame(checkpointed_df, *counter.total(checkpointed_df))


def materialize(frame: DataFrame, **options: str) -> MaterializedFrame:
    """Write ``frame`` to Parquet and read it back, for accurate size stats and column pruning."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "table")
    counter = _with_size_metrics(frame)
    counter.frame.write.options(**options).mode("append").parquet(folder)
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    return MaterializedFrame(materialized_df, *counter.total(materialized_df), folder)


def delete_materialized(*tables: MaterializedFrame) -> None:
    """Delete the scratch folders of materialized results that will not be read again."""
    for table in tables:
        file_system, hadoop_path = filesystem.locate(
            table.frame.sparkSession, table.folder
        )
        file_system.delete(hadoop_path, True)


def _with_size_metrics(frame: DataFrame) -> RowCounter:
    size_sql = f"if(count(*) = 0, 0, sum({row_size_sql(frame.schema)}))"
    return RowCounter(frame, f"array(count(*), {size_sql})")
