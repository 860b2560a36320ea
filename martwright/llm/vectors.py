"""Shared input handling for the operators that work on embedding tables.

An embedding table has an integer ``vec_id`` and a numeric array column ``embedding``. All vector
operators handle edge cases the same way:

* Other columns are ignored, regardless of their names.
* A row is dropped if its id or vector is null, or if any component is null or non-finite.
* Vectors shorter than the others, including empty ones, are zero-padded.
* An empty table produces an empty result with the usual schema.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# array_contains returns null if there is no match and the array has a null element, so this
# predicate also filters out vectors with null components.
IS_VALID_VECTOR = "vec_id IS NOT NULL AND " + " AND ".join(
    f"NOT array_contains(embedding, float('{value}'))"
    for value in ("nan", "inf", "-inf")
)


def select_valid_vectors(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and any ``extra_cols`` from the valid rows.

    Single precision is preserved, which halves the shuffle size; other types are cast to double.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    return df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<float>" if is_float32 else "array<double>"),
        *(column.alias(name) for name, column in extra_cols.items()),
    ).filter(IS_VALID_VECTOR)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list column to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    shape = len(lengths), int(lengths.max(initial=min_width))
    if len(values) == shape[0] * shape[1]:
        return values.reshape(shape)
    padded = np.zeros(shape, values.dtype)
    padded[np.arange(shape[1]) < lengths[:, None]] = values
    return padded
