"""Test lookup-table scoring against matrix products, and triplet mining against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import block_join, hard_negatives, sql
from martwright.llm.bit_planes import SubsetSums, from_planes, to_planes
from martwright.llm.corpus import read_corpus
from tests.llm.vector_support import (
    INVALID_RECORDS,
    run_reference_sql,
    make_embeddings,
    matrix_to_records,
    filter_valid_records,
)
from tests.support import rows


def brute_force_triplets(records, anchor_stride):
    labelled = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in filter_valid_records(records)
        if label is not None
    }
    triplets = []
    for anchor in (vec_id for vec_id in labelled if vec_id % anchor_stride == 0):
        anchor_vector, label = labelled[anchor]
        scores = {
            i: sum(a * b for a, b in zip(anchor_vector, vector))
            for i, (vector, _) in labelled.items()
        }
        ranked = sorted(labelled.keys() - {anchor}, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked if labelled[i][1] != label]
        for positive in [i for i in ranked if labelled[i][1] == label][:5]:
            pos_score = scores[positive]
            hard_neg_ids = [
                i
                for i in negatives
                if 50 * pos_score <= 100 * scores[i] <= 95 * pos_score
            ][:3]
            triplets += [
                (anchor, positive, n, i, pos_score, scores[i])
                for n, i in enumerate(hard_neg_ids, 1)
            ]
    return sorted(triplets)


def mined(spark, records, anchor_stride):
    embeddings_df = make_embeddings(spark, records, "double")
    return rows(
        hard_negatives.mine_triplets(
            embeddings_df, F.expr(f"vec_id % {anchor_stride} = 0")
        )
    )


@pytest.mark.parametrize("planes", [1, 2, 9, 17, 29])
def test_lookups_give_exact_inner_products(planes):
    limit = 1 << planes - 1
    vectors = np.random.default_rng(planes).integers(-limit, limit, (60, 24))
    vectors[:2] = [[-limit], [limit - 1]]
    packed = to_planes(vectors, planes)
    assert (packed.dtype, packed.shape) == (np.uint8, (60, planes, 3))
    assert (from_planes(packed) == vectors).all()
    assert (SubsetSums(vectors[:7]).scores(packed) == vectors @ vectors[:7].T).all()


@pytest.mark.parametrize(("block", "wave"), [(1 << 22, 1 << 21), (4000, 2500)])
def test_handles_ties_duplicates_and_edge_cases_at_any_batch_size(
    spark, monkeypatch, block, wave
):
    monkeypatch.setattr(block_join, "BLOCK_VALUES", block)
    monkeypatch.setattr(block_join, "WAVE_VALUES", wave)
    vectors = np.random.default_rng(0).integers(-9, 9, (700, 11)) / 512
    vectors[::3] = vectors[0]
    records = matrix_to_records(vectors, labels=4)
    edge_cases = [
        (1000, [], 0),
        (1010, [0.02], None),
        (1020, [0.01] * 17, 77),
        (2**63 - 1, [0.03], 1),
    ]
    records += [*records[:40], *edge_cases, (-(2**63), [-0.03], 2), *INVALID_RECORDS]
    assert mined(spark, records, 10) == brute_force_triplets(records, 10) != []


def test_handles_anchors_and_rows_exceeding_tile_size(spark):
    records = matrix_to_records(
        np.random.default_rng(1).normal(size=(9000, 3)), labels=7
    )
    assert mined(spark, records, 60) == brute_force_triplets(records, 60)


def test_score_bounds_are_inclusive_and_negative_scores_yield_no_triplets(spark):
    quantised = {
        0: (1, 0),
        1: (100, 0),
        2: (-100, 0),
        3: (96, 1),
        4: (95, 1),
        5: (50, 1),
        6: (49, 1),
    }
    records = [
        (i, [x / 256], label) for i, (x, label) in {**quantised, 7: (-70, 1)}.items()
    ]
    assert mined(spark, records, 100) == [(0, 1, 1, 4, 100, 95), (0, 1, 2, 5, 100, 50)]


def test_scores_are_exact_up_to_64_bits_and_raise_on_overflow(spark):
    records = matrix_to_records(np.random.default_rng(2).uniform(1e6, 8e6, (40, 2)))
    actual = mined(spark, records, 10)
    assert (
        actual == brute_force_triplets(records, 10)
        and max(row[4] for row in actual) > 2**61
    )
    with pytest.raises(OverflowError):
        mined(spark, [(0, [1e30], 0)], 10)


@pytest.mark.parametrize(
    "records", [[], INVALID_RECORDS, [(0, [], 1)], [(1, [1.0], 1), (2, [1.0], 1)]]
)
def test_returns_no_rows_when_no_triplets_exist(spark, records):
    assert mined(spark, records, 10) == []


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    embeddings_df = read_corpus(spark, sample_dir, "embeddings")
    triplets_df = hard_negatives.mine_triplets(embeddings_df, F.expr("vec_id % 50 = 0"))
    assert rows(triplets_df) == run_reference_sql(sql.HARD_NEGATIVES, sample_dir) != []
