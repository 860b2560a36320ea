"""Helpers for creating small DataFrames and measuring row counts and sizes."""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
    StructType,
)

from martwright.functions.sql_text import quoted

REPORT_TIMEOUT_SECONDS = 30

FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that needs no Python workers on the executors."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any join or union."""
    return spark.read.schema(schema).parquet().limit(0)


def row_size_sql(schema: StructType) -> str:
    """Return SQL for a row's approximate in-memory size in bytes; null if it has nested columns."""
    terms = [f"{8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"nvl(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, FIXED_WIDTH_TYPES):
            return "bigint(NULL)"
    return " + ".join(terms)


class RowCounter:
    """Count rows during a write to avoid an extra pass: write ``frame``, then call ``total``.

    ``metric_sql`` is the SQL aggregate to observe.
    """

    def __init__(self, rows: DataFrame, metric_sql: str = "count(*)") -> None:
        self._observation = Observation()
        self._measure = F.expr(f"{metric_sql} AS rows")
        self.frame = rows.observe(self._observation, self._measure)

    def total(self, written: DataFrame) -> Any:
        """Return the observed metric for the written rows.

        Spark reports it through an event queue that drops events on overflow. To avoid blocking
        forever, the metric is recomputed from ``written`` after a timeout.
        """
        future = self._observation._jo.future()
        deadline = time.monotonic() + REPORT_TIMEOUT_SECONDS
        while not future.isCompleted():
            if time.monotonic() > deadline:
                return written.agg(self._measure).first().rows
            time.sleep(0.002)
        return self._observation.get["rows"]
