"""Eigendecomposition of a positive semidefinite matrix via its Cholesky factor.

If ``A = L L'`` and the columns of ``L`` are orthogonalised by Jacobi rotations, their squared norms
are the eigenvalues of ``A`` and their directions are its eigenvectors. With pivoting, this
converges in a few sweeps and computes even tiny eigenvalues to nearly full relative accuracy
(Veselić and Hari, 1989), which matters when they are used as divisors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A dimension is treated as linearly dependent on the previous pivots once its residual is at most
# this fraction of its original diagonal entry.
RANK_TOLERANCE = 1e-11

MAX_SWEEPS = 60


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Signs are normalised so that the largest-magnitude entry of each eigenvector is positive.
    """
    columns = orthogonalise(pivoted_cholesky(matrix)).T
    norms = np.linalg.norm(columns, axis=1)
    order = np.argsort(-norms, kind="stable")
    eigenvectors = columns[order] / norms[order, None]
    for vector in eigenvectors:
        vector *= np.sign(vector[np.abs(vector).argmax()])
    return norms[order] ** 2, eigenvectors


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return ``L`` of shape ``(n, rank)`` with ``L L' = matrix``, triangular in pivot order.

    Each step pivots on the dimension with the largest residual diagonal entry.
    """
    diagonal = np.diag(matrix)
    factor = np.zeros(matrix.shape)
    residuals = diagonal.astype(float)
    for rank in range(len(matrix)):
        is_independent = residuals > RANK_TOLERANCE * diagonal
        if not is_independent.any():
            return factor[:, :rank]
        pivot = np.where(is_independent, residuals, 0).argmax()
        pivot_col = matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(
            np.isneginf(residuals), 0, pivot_col / np.sqrt(residuals[pivot])
        )
        residuals -= factor[:, rank] ** 2
        residuals[pivot] = -np.inf
    return factor


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns to working precision using one-sided Jacobi rotations."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * np.finfo(float).eps
    for _ in range(MAX_SWEEPS):
        rotated = [
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ]
        if not any(rotated):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair once, in rounds of disjoint pairs that can be rotated together."""
    indices = np.arange(num_columns)
    for round_idx in range(num_columns):
        partners = (round_idx - indices) % num_columns
        yield indices[indices < partners], partners[indices < partners]


def _apply_jacobi_rotations(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> bool:
    """Orthogonalise each pair in place using the smaller angle; return whether any was rotated."""
    a, b = columns[left_idx], columns[right_idx]
    aa = np.vecdot(a, a)
    bb = np.vecdot(b, b)
    ab = np.vecdot(a, b)
    to_rotate = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    a = a[to_rotate]
    b = b[to_rotate]
    cotangent = (bb - aa)[to_rotate, None] / (2 * ab[to_rotate, None])
    tangent = np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    cosine = 1 / np.hypot(1, tangent)
    columns[left_idx[to_rotate]] = cosine * (a - tangent * b)
    columns[right_idx[to_rotate]] = cosine * (b + tangent * a)
    return bool(to_rotate.any())
