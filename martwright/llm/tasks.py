"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of a DataFrame."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from martwright.sources import filesystem
from martwright.sources.scratch import create_scratch_folder

# A batch of output rows: one array or list per column, in schema order.
Columns = Sequence[np.ndarray | pa.Array | list]

# Small enough that the arrays derived from a chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows; see ``iter_chunks``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield from func(chunk)

    return map_partitions(df, process_chunks, schema)


def map_chunks_to_column(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], np.ndarray | pa.Array],
    kind: str,
    **input_cols: Column,
) -> Column:
    """Build a column of DDL type ``kind`` by applying ``func`` to each chunk of ``input_cols``.

    ``func`` must return one value per row. The other columns stay in the JVM, so the result does
    not need to be joined back to them.
    """
    _ship_package(spark)
    names = list(input_cols)
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = map(
            func, iter_chunks([pa.RecordBatch.from_arrays(list(columns), names)])
        )
        return pa.chunked_array(
            [pa.array(v, arrow_type) for v in values], arrow_type
        ).combine_chunks()

    return F.arrow_udf(process_batch, kind)(*input_cols.values())


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(columns, arrow_schema) for columns in func(group)],
            arrow_schema,
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def stream_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_groups``, but for groups of any size: ``func`` receives an iterator of batches.

    Rows within a group are sorted by the columns in ``order``, nulls first.
    """
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    sorted_df = df.repartition(key).sortWithinPartitions(key, *order)
    return sorted_df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    _ship_package(left_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(columns, arrow_schema) for columns in func(left, right)],
            arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from one DataFrame.
    aliased_df = right_df.toDF(*right_df.columns)
    return (
        left_df.groupBy(key)
        .cogroup(aliased_df.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes``, exceeding that by at most one row."""
    for batch in batches:
        row_bytes = np.full(batch.num_rows, 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in split_by_budget(row_bytes, chunk_bytes):
            yield batch.slice(start, end - start)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that each cost at most ``budget``, excluding the last item."""
    group_ids = (np.cumsum(costs) - costs) // budget
    return pairwise(
        [*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(costs)]
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = (
            f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-modules.zip"
        )
        file_system, path = filesystem.locate(spark, zip_location)
        stream = file_system.create(path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_package.add(spark.sparkContext)
