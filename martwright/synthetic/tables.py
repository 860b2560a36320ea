"""Shared helpers for generating ids, columns and child records of synthetic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql_text import alias_expressions
from martwright.operators.ranking import with_row_number

# Bounds on the number of rows per partition, which also bound the size of each exported file.
FEWEST_TASK_ROWS = 20_000
MOST_TASK_ROWS = 1_000_000


def id_range(spark: SparkSession, name: str, size: int) -> DataFrame:
    """Return a DataFrame with the ids 1 to ``size`` in column ``name``."""
    parallelism = min(spark.sparkContext.defaultParallelism, size // FEWEST_TASK_ROWS)
    num_partitions = max(parallelism, size // MOST_TASK_ROWS + 1)
    return spark.range(1, size + 1, numPartitions=num_partitions).toDF(name)


def with_generated_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add one column per SQL expression; each may reference the columns defined before it."""
    return rows.select("*", *alias_expressions(**expressions))


def explode_child_records(
    parents: DataFrame,
    key: str,
    records: str,
    max_records: int,
    id_column: str,
    numbered: bool,
) -> DataFrame:
    """Explode the SQL struct array ``records`` into rows with ``record_no`` and a unique id.

    The n-th parent in key order is assigned the n-th block of ``max_records`` ids. Set ``numbered``
    to skip the sort when the parent keys are consecutive from 1, as they are in generated tables.
    """
    if numbered:
        numbered_df = parents.selectExpr("*", f"{key} AS _block")
    else:
        numbered_df = with_row_number(parents, [key], "_block").frame
    return numbered_df.selectExpr("*", f"posexplode({records})").selectExpr(
        f"(_block - 1) * {max_records} + pos + 1 AS {id_column}",
        key,
        "pos + 1 AS record_no",
        *(column for column in parents.columns if column != key),
        "col.*",
    )
