"""Helpers for building small embedding DataFrames in tests."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.frames import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "block",
    "score",
    "rank",
    "ids",
    "query_id",
    "is_anchor",
    "planes",
    "part",
    "best",
]

INVALID_RECORDS = [
    (None, [1.0, 2.0], 0),
    (9000, None, 0),
    (9100, [1.0, None], 1),
    (9200, [math.nan, 1.0], 0),
    (9300, [1.0, math.inf], 1),
    (9400, [-math.inf, 1.0], 0),
]


def make_embeddings(
    spark: SparkSession, records: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    """Build a multi-partition embeddings DataFrame with extra columns to expose name collisions."""
    df = create_small_df(
        spark, records, f"vec_id bigint, embedding array<{element_type}>, label int"
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def matrix_to_records(vectors: np.ndarray, labels: int = 3) -> list[tuple]:
    """Convert matrix rows to records with zero-based IDs and round-robin labels."""
    return [(i, vector, i % labels) for i, vector in enumerate(vectors.tolist())]


def filter_valid_records(records: Iterable[tuple]) -> list[tuple]:
    """Return the records with a non-null ID and a vector of finite values."""
    return [
        (vec_id, vector, label)
        for vec_id, vector, label in records
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def run_reference_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on the embeddings in ``data_dir`` and return the sorted rows."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    return sorted(connection.execute(query).fetchall())
