"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    build_fingerprint_exprs,
)
from martwright.operators.joins import lookup_join


def sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``sample_size`` rows, or all rows if there are fewer.

    Each row gets an exponential arrival time from a hash of its content, and the earliest rows are
    selected, so the result is independent of row order and partitioning. Duplicate rows share a
    hash, so the first order statistics of n copies are generated directly, as exponential
    interarrival times with rates n, n - 1, ... (Renyi, 1953).
    """
    if sample_size <= 0:
        return df.limit(0)
    fingerprinted = df.selectExpr("*", *build_fingerprint_exprs(df.columns))
    random_bits = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(FINGERPRINT_COLUMNS)}, copy), 12)"
    interarrival_time = f"-ln(({random_bits} + 0.5D) / {2**52}) / (count - copy)"
    # Only the `sample_size` fingerprints with the earliest first arrival can appear in the sample.
    candidates = (
        fingerprinted.groupBy(*FINGERPRINT_COLUMNS)
        .count()
        .withColumn("copy", F.lit(0).cast("bigint"))
        .orderBy(F.expr(interarrival_time), *FINGERPRINT_COLUMNS)
        .limit(sample_size)
    )
    arrival_time = f"sum({interarrival_time}) OVER (PARTITION BY {', '.join(FINGERPRINT_COLUMNS)} ORDER BY copy)"
    sampled_counts = (
        candidates.withColumn(
            "copy", F.expr(f"explode(sequence(0L, least(count, {sample_size}) - 1))")
        )
        .withColumn("arrival", F.expr(arrival_time))
        .orderBy("arrival", *FINGERPRINT_COLUMNS)
        .limit(sample_size)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.expr("count(*) AS _copies"))
    )
    return (
        lookup_join(
            fingerprinted,
            sampled_counts,
            FINGERPRINT_COLUMNS,
            dimension_rows=sample_size,
        )
        .distinct()
        .withColumn("_copies", F.expr("explode(sequence(1, _copies))"))
        .drop("_copies", *FINGERPRINT_COLUMNS)
    )
