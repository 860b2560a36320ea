"""PCA whitening: project embeddings onto principal components scaled to unit variance.

A single scan computes the mean and centred scatter matrix of all vectors. ``spectrum`` decomposes
only that matrix, whose size depends solely on the dimension. Applying the model needs no shuffle.

Every valid row is counted, including duplicates. See ``vectors`` for other edge cases.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.spectrum import compute_eigenpairs
from martwright.llm.tasks import (
    Columns,
    map_chunks_to_column,
    map_groups,
    map_partitions,
)
from martwright.llm.vectors import (
    IS_VALID_VECTOR,
    to_padded_matrix,
    select_valid_vectors,
)
from martwright.sources import filesystem
from martwright.sources.scratch import checkpoint

# Partial moments are merged on the executors until one remains or they total at most this size.
MERGED_BYTES = 32 << 20

PARTIAL_MOMENTS_SCHEMA = "part int, count bigint, mean binary, scatter binary"


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sum of centred outer products) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments, centring rows first to avoid cancellation when the mean is large."""
        # Shift by the first row so that a constant dimension becomes exactly zero.
        shifted = vectors - vectors[0].astype(float)
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(vectors), vectors[0] + offset, shifted.T @ shifted)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets (Chan, Golub and LeVeque, 1979)."""
        if not self.count:
            return other
        width = max(len(self.mean), len(other.mean))
        a, b = self._widened(width), other._widened(width)
        delta = b.mean - a.mean
        weight = b.count / (a.count + b.count)
        between_scatter = a.count * weight * np.outer(delta, delta)
        return Moments(
            a.count + b.count,
            a.mean + weight * delta,
            a.scatter + b.scatter + between_scatter,
        )

    def _widened(self, width: int) -> Moments:
        padding = (0, width - len(self.mean))
        return Moments(
            self.count, np.pad(self.mean, padding), np.pad(self.scatter, padding)
        )


EMPTY_MOMENTS = Moments(0, np.zeros(0), np.zeros((0, 0)))


@dataclass(frozen=True)
class WhiteningModel:
    """The principal ``components`` of ``count`` vectors, as unit rows by descending variance.

    All variances are population variances (divided by ``count``).
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row of ``vectors``."""
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.variances)


def fit(embeddings_df: DataFrame, num_components: int | None = None) -> WhiteningModel:
    """Fit the top ``num_components`` principal components (default: all) on the valid vectors.

    Zero-variance directions cannot be scaled to unit variance and are dropped, so identical vectors
    yield no components. Components with equal variance form an arbitrary orthogonal basis of their
    subspace.
    """
    moments = compute_moments(embeddings_df)
    if not np.isfinite(moments.scatter).all():
        raise OverflowError("the vectors' variance is too large for double precision")
    eigenvalues, eigenvectors = (
        values[:num_components] for values in compute_eigenpairs(moments.scatter)
    )
    divisor = max(moments.count, 1)
    total_variance = float(np.trace(moments.scatter)) / divisor
    return WhiteningModel(
        moments.count, moments.mean, eigenvectors, eigenvalues / divisor, total_variance
    )


def whiten(
    model: WhiteningModel, embeddings_df: DataFrame, output_col: str = "embedding"
) -> DataFrame:
    """Return the valid rows with all their columns and the whitened vector in ``output_col``.

    Vectors longer than the model's input dimension are truncated.
    """
    spark = embeddings_df.sparkSession
    width = len(model.mean)
    model_bc = spark.sparkContext.broadcast(model)

    def whiten_chunk(chunk: pa.RecordBatch) -> pa.Array:
        whitened = model_bc.value.apply(
            to_padded_matrix(chunk["embedding"], width)[:, :width]
        )
        return arrays.to_list_array(
            whitened.ravel(), whitened.shape[1] * np.arange(len(chunk) + 1)
        )

    embedding_col = F.col("embedding").cast("array<double>")
    whitened = map_chunks_to_column(
        spark, whiten_chunk, "array<double>", embedding=embedding_col
    )
    # explode(array(...)) stops Spark from re-evaluating the UDF for every filter on this column.
    return embeddings_df.filter(IS_VALID_VECTOR).withColumn(
        output_col, F.explode(F.array(whitened))
    )


def save(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a new JSON file, so that later vectors can be whitened in the same way."""
    payload = {name: np.asarray(value).tolist() for name, value in vars(model).items()}
    filesystem.create_text(spark, path, json.dumps(payload))


def load(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save``. The round trip is bit-exact."""
    payload = json.loads(filesystem.read_text(spark, path))
    mean = np.array(payload["mean"])
    variances = np.array(payload["variances"])
    components = np.reshape(payload["components"], (len(variances), len(mean)))
    return WhiteningModel(
        payload["count"], mean, components, variances, payload["total_variance"]
    )


def max_covariance_error(whitened_df: DataFrame) -> float:
    """Return the largest absolute entry of the covariance minus the identity, or 0 if empty."""
    moments = compute_moments(whitened_df)
    covariance = moments.scatter / max(moments.count, 1)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(embeddings_df: DataFrame) -> Moments:
    """Tree-aggregate the moments of all valid vectors, choosing the fan-in from measured sizes."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moments, partition_id = EMPTY_MOMENTS, None
        for batch in filter(len, batches):
            moments = moments.merge(Moments.of(to_padded_matrix(batch["embedding"])))
            partition_id = batch["part"][:1]
        if moments.count:
            yield _moments_to_row(partition_id, moments)

    def merge_group(group: pa.Table) -> Iterator[Columns]:
        yield _moments_to_row(
            group["parent"][:1].combine_chunks(), _merge_partial_moments(group)
        )

    vectors_df = select_valid_vectors(embeddings_df).selectExpr(
        "spark_partition_id() AS part", "embedding"
    )
    partials = checkpoint(
        map_partitions(vectors_df, aggregate_partition, PARTIAL_MOMENTS_SCHEMA)
    )
    while partials.rows > 1 and partials.size > MERGED_BYTES:
        fan_in = max(MERGED_BYTES * partials.rows // partials.size, 2)
        children_df = partials.frame.selectExpr(
            "*", f"int(part DIV {fan_in}) AS parent"
        )
        partials = checkpoint(
            map_groups(children_df, ["parent"], merge_group, PARTIAL_MOMENTS_SCHEMA)
        )
    return _merge_partial_moments(partials.frame.toArrow())


def _moments_to_row(partition_id: pa.Array, found: Moments) -> Columns:
    return [
        partition_id,
        [found.count],
        [found.mean.tobytes()],
        [found.scatter.tobytes()],
    ]


def _merge_partial_moments(partials: pa.Table) -> Moments:
    """Merge in ``part`` order, so the result is bitwise identical regardless of task timing."""

    def deserialize(row: dict) -> Moments:
        mean = np.frombuffer(row["mean"])
        return Moments(
            row["count"], mean, np.frombuffer(row["scatter"]).reshape(2 * mean.shape)
        )

    return reduce(
        Moments.merge,
        map(deserialize, partials.sort_by("part").to_pylist()),
        EMPTY_MOMENTS,
    )
