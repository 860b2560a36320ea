"""Tests for the size-limited sampling used to fit models."""

import pytest
from pyspark.sql import functions as F

from martwright.llm.corpus import sample_by_id
from tests.support import rows


@pytest.mark.parametrize(
    "size, most", [(0, 5), (40, 100), (100, 100), (5000, 1), (5000, 300)]
)
def test_sample_by_id_selects_ids_with_lowest_hashes(spark, size, most):
    ids_df = spark.range(0, size, numPartitions=7).toDF("doc_id")
    sorted_by_hash = sorted(ids_df.select(F.xxhash64("doc_id"), "doc_id").collect())
    assert rows(sample_by_id(ids_df, most)) == sorted(
        (doc_id,) for _, doc_id in sorted_by_hash[:most]
    )


def test_final_limit_input_is_bounded_regardless_of_partition_count(spark, monkeypatch):
    ids_df = spark.range(0, 20_000, numPartitions=40).toDF("doc_id")
    monkeypatch.setattr(type(ids_df), "limit", lambda df, num: df)
    assert 500 <= sample_by_id(ids_df, 500).count() < 1200
