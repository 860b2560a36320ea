"""Tests for matrix factorization and whitening against NumPy's decompositions."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from martwright.llm import spectrum, whitening
from tests.llm.vector_support import INVALID_RECORDS, make_embeddings, matrix_to_records
from tests.support import executed_plan, rows


def make_correlated_vectors(count, width, rank, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, rank)) @ rng.normal(size=(rank, width))


@pytest.mark.parametrize(
    ("width", "rank"), [(1, 1), (2, 2), (9, 9), (9, 4), (64, 64), (65, 30)]
)
def test_eigenpairs_match_dense_solver(width, rank):
    vectors = make_correlated_vectors(300, width, rank)
    scatter = vectors.T @ vectors
    factor = spectrum.pivoted_cholesky(scatter)
    assert (factor == 0).sum(axis=0).tolist() == list(range(rank))
    assert_allclose(factor @ factor.T, scatter, atol=1e-12 * scatter.max())

    eigenvalues, components = spectrum.compute_eigenpairs(scatter)
    assert_allclose(eigenvalues, np.linalg.svd(vectors)[1][:rank] ** 2, rtol=1e-9)
    assert_allclose(components @ components.T, np.eye(rank), atol=1e-14)
    assert_allclose(
        components @ scatter,
        eigenvalues[:, None] * components,
        atol=1e-13 * eigenvalues[0],
    )


def test_recovers_tiny_and_repeated_eigenvalues():
    scales = 10.0 ** np.array([-12, 6, 0, -6])
    eigenvalues, _ = spectrum.compute_eigenpairs(
        (np.eye(4) + 1) * np.outer(scales, scales)
    )
    assert_allclose(eigenvalues, [2e12, 3 / 2, 4e-12 / 3, 5e-24 / 4], rtol=1e-10)
    assert_allclose(spectrum.compute_eigenpairs(np.eye(4) + 1)[0], [5, 1, 1, 1])


@pytest.mark.parametrize("merged_bytes", [1 << 20, 1])
def test_whitening_handles_large_mean_and_invalid_rows(
    spark, monkeypatch, merged_bytes
):
    monkeypatch.setattr(whitening, "MERGED_BYTES", merged_bytes)
    vectors = np.rint(100 * make_correlated_vectors(400, 10, 10)) + 1e9
    vectors[::3] = vectors[0]
    records = matrix_to_records(vectors)
    df = make_embeddings(spark, [*records, records[-1], *INVALID_RECORDS], "double")
    centered = np.vstack([vectors, vectors[-1]]) - 1e9
    centered -= centered.mean(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(centered, full_matrices=False)

    model = whitening.fit(df, 4)
    whitened = whitening.whiten(model, df)
    actual = np.array([vector for _, vector in rows(whitened, "vec_id", "embedding")])
    expected = left_vectors[:, :4] * np.sqrt(401)
    assert (model.count, whitened.columns) == (401, df.columns)
    assert_allclose(actual, expected * np.sign(actual[0] * expected[0]), atol=1e-7)
    assert_allclose(
        model.explained, (singular_values**2 / (singular_values**2).sum())[:4]
    )
    assert (
        whitening.max_covariance_error(whitened)
        < 1e-9
        < whitening.max_covariance_error(df)
    )


def test_pads_short_vectors_and_drops_zero_variance_components(spark):
    vectors = [
        [0.1, 1.0],
        [0.1, 2.0, 4.0, 8.0],
        [0.1],
        [0.1, 5.0, 1.0, 2.0],
        [0.1, 7.0],
    ]
    df = make_embeddings(
        spark, [(i, vector, None) for i, vector in enumerate(vectors)], "double"
    )
    model = whitening.fit(df)
    assert_allclose(model.mean, [0.1, 3, 1, 2])
    assert len(model.components) == 2
    assert whitening.max_covariance_error(whitening.whiten(model, df)) < 1e-12
    extra_dim_df = make_embeddings(spark, [(1, [*model.mean, 99.0], None)], "double")
    assert rows(whitening.whiten(model, extra_dim_df, "white"), "white") == [([0, 0],)]


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 7.0]], [[0.1, 7.0]] * 9])
def test_zero_variance_input_has_no_components(spark, vectors):
    df = make_embeddings(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)], "double"
    )
    whitened = whitening.whiten(whitening.fit(df, 8), df)
    assert rows(whitened, "vec_id", "embedding") == [
        (i, []) for i in range(len(vectors))
    ]
    assert whitening.max_covariance_error(whitened) == 0


@pytest.mark.parametrize("count", [1, 30])
def test_model_save_load_round_trip(spark, target, count):
    df = make_embeddings(spark, matrix_to_records(make_correlated_vectors(count, 5, 5)))
    model = whitening.fit(df, 3)
    whitening.save(spark, model, f"{target}/model.json")
    restored = whitening.load(spark, f"{target}/model.json")
    assert rows(whitening.whiten(restored, df)) == rows(whitening.whiten(model, df))


def test_whiten_evaluates_udf_once_without_shuffle(spark):
    df = spark.range(50).selectExpr(
        "id AS vec_id", "array(id, id * id % 7) AS embedding"
    )
    plan = executed_plan(
        whitening.whiten(whitening.fit(df), df).filter("embedding[0] > 0")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
