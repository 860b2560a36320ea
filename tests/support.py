"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.frames import create_small_df
from martwright.sources.tables import SCHEMAS, column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create a raw table DataFrame from dictionaries, filling missing columns with null."""
    data = [[record.get(column) for column in column_types(name)] for record in records]
    return create_small_df(spark, data, SCHEMAS[name])


def write_table(
    folder: Path, name: str, records: Iterable[Mapping], file_name: str = ""
) -> None:
    """Write a raw table from dictionaries, by default to ``<name>.parquet``."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in column_types(name).items()]
    )
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{file_name or name}.parquet"
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_csv_files(folder: Path, **tables: Iterable[str]) -> str:
    """Write each raw table's header and lines to ``<table>.csv`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in tables.items():
        content = "\n".join([",".join(column_types(name)), *lines])
        (folder / f"{name}.csv").write_text(content, encoding="utf-8")
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run ``sql`` in DuckDB against the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(f"{data_dir}/{name}.parquet").exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
    return connection.execute(sql)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the DuckDB result."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _to_spark_type(str(dtype))) for name, dtype, *_ in expected.description
    ]
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_partitions_read(df: DataFrame) -> int:
    """Count the partitions selected after pruning. Assumes ``df`` has a single file scan."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().partitionCount()


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return DUCKDB_TYPES.get(duckdb_type.lower(), duckdb_type.lower())
