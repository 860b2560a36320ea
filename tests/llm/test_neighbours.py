"""Test quantised nearest-neighbour search against brute-force scoring."""

import numpy as np
import pytest

from martwright.llm import block_join, neighbours, queries, sql
from tests.llm.vector_support import (
    INVALID_RECORDS,
    run_reference_sql,
    make_embeddings,
    matrix_to_records,
    filter_valid_records,
)
from tests.support import assert_same_rows, rows


def inner_product(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def brute_force_neighbours(records, query_stride, k):
    vectors = {
        vec_id: vector
        for vec_id, vector, _ in filter_valid_records(records)
        if any(vector)
    }
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scored = [
            (-inner_product(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, records, query_stride, k, element_type="float"):
    embeddings_df = make_embeddings(spark, records, element_type)
    return neighbours.find_nearest_neighbours(
        embeddings_df.filter(f"vec_id % {query_stride} = 0"), embeddings_df, k
    )


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 12))
    vectors[::3] = 3 * vectors[0]
    vectors[1:200:3] = vectors[1] + 1e-6 * rng.normal(size=(67, 12))
    vectors[[500, 502, 520]] *= [[1e30], [1e-30], [1e-38]]
    records = matrix_to_records(vectors.astype(np.float32))
    short_records = [
        (1000, [], 0),
        (1020, [0.0, -0.0], None),
        (1040, [2.0], None),
        (-(2**63), [-1.0], 0),
    ]
    return [
        *records,
        *records[:50],
        *short_records,
        (2**63 - 1, [9.0] * 14, 0),
        *INVALID_RECORDS,
    ]


@pytest.mark.parametrize(("block", "wave"), [(1 << 22, 1 << 21), (5000, 1500)])
def test_handles_ties_duplicates_and_edge_cases_at_any_batch_size(
    spark, monkeypatch, block, wave
):
    monkeypatch.setattr(block_join, "BLOCK_VALUES", block)
    monkeypatch.setattr(block_join, "WAVE_VALUES", wave)
    records = make_edge_case_vectors()
    assert rows(search(spark, records, 20, 7)) == list(
        brute_force_neighbours(records, 20, 7)
    )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    records = matrix_to_records(np.random.default_rng(1).normal(size=(size, 1100)))
    result_df = search(spark, records, 2, 20, "double")
    assert result_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert rows(result_df) == list(brute_force_neighbours(records, 2, 20))


def test_search_block_matches_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 5)
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 64)
    records = make_edge_case_vectors()[:900]
    block = make_embeddings(spark, records).toArrow().sort_by("vec_id")
    query_ids, neighbour_ids, scores = neighbours.search_block(
        block.take(np.arange(0, 900, 20)), block, 12, 7
    )
    assert [
        (query_id, rank, *match)
        for query_id, *ids_and_scores in zip(
            query_ids, neighbour_ids.to_pylist(), scores.to_pylist()
        )
        for rank, match in enumerate(zip(*ids_and_scores), start=1)
    ] == list(brute_force_neighbours(records, 20, 7))


@pytest.mark.parametrize("width", [1, 3, 64, 2000])
def test_quantisation_error_bound_holds_for_every_pair(width):
    rng = np.random.default_rng(width)
    query_vectors, candidate_vectors = (
        rng.standard_cauchy((count, width)) for count in (40, 300)
    )
    query_tile = neighbours.quantise(query_vectors)
    candidate_tile = neighbours.quantise(candidate_vectors, one_step=True)
    products, error_bounds = neighbours.quantised_inner_products(
        query_tile, candidate_tile
    )
    assert query_tile.codes.dtype == candidate_tile.codes.dtype == np.int8
    assert (
        products == query_tile.codes.astype(int) @ candidate_tile.codes.astype(int).T
    ).all()
    exact_products = (
        query_vectors
        @ candidate_vectors.T
        / query_tile.steps[:, None]
        / candidate_tile.steps
    )
    assert (np.abs(exact_products - products) <= error_bounds[:, None]).all()


def test_pruning_leaves_few_pairs_to_rescore():
    rng = np.random.default_rng(2)
    query_tile = neighbours.quantise(rng.normal(size=(50, 64)))
    candidate_tile = neighbours.quantise(rng.normal(size=(4000, 64)), one_step=True)
    query_indices, _ = neighbours.prune_candidates(
        query_tile, candidate_tile, np.full(50, -np.inf), places=20
    )
    assert 50 * 20 <= len(query_indices) < 50 * 60


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    assert actual
    assert_same_rows(actual, run_reference_sql(sql.NEAREST_NEIGHBOURS, sample_dir))
