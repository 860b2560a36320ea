"""Tests for exact-size sampling."""

from collections import Counter

from pyspark.sql import functions as F

from martwright.functions.fingerprints import build_fingerprint_exprs
from martwright.operators.sampling import sample_rows
from martwright.sources.frames import create_small_df
from tests.support import rows


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000).selectExpr("id % 400 AS a", "nullif(id % 2, 0) AS b")
    sample = rows(sample_rows(df, 5, seed=42))
    assert len(sample) == 5
    repartitioned_df = df.repartition(3).sortWithinPartitions(F.desc("a"))
    assert rows(sample_rows(repartitioned_df, 5, seed=42)) == sample
    assert rows(sample_rows(df, 5, seed=43)) != sample


def test_oversized_sample_returns_all_rows_including_duplicates_and_nulls(spark):
    df = create_small_df(
        spark, [(1, None), (1, None), (None, 1), (None, None)], "a int, b int"
    )
    assert rows(sample_rows(df, 5, seed=0)) == rows(df)
    assert rows(sample_rows(df, 0, seed=0)) == []


def test_sampling_is_uniform_with_duplicate_rows(spark):
    # A third of the rows are identical, a third are duplicate pairs and a third are unique.
    df = spark.range(30_000).selectExpr(
        "id % 3 AS kind",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 6 ELSE id END AS value",
    )
    sample = rows(sample_rows(df, 900, seed=1))
    standard_error = (900 * 1 / 3 * 2 / 3) ** 0.5
    kind_counts = Counter(kind for kind, _ in sample)
    assert all(abs(kind_counts[kind] - 300) < 4 * standard_error for kind in range(3))
    assert all(
        count <= {0: 10_000, 1: 2, 2: 1}[row[0]]
        for row, count in Counter(sample).items()
    )


def test_fingerprints_differ_when_values_shift_between_columns(spark):
    records = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    fingerprints = create_small_df(spark, records, "x string, y string").selectExpr(
        *build_fingerprint_exprs(["x", "y"])
    )
    assert len(
        {hash_value for row in fingerprints.collect() for hash_value in row}
    ) == 2 * len(records)
