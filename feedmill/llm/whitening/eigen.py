"""Mixed-precision eigendecomposition: solve in single precision, then refine to double using only matrix products.

Follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018). The iteration cannot
separate eigenvalues that are closer than its current error, so, as in part II (2019), each such cluster is solved
separately after a shift that makes its gaps large relative to its norm.
"""

from itertools import pairwise

import numpy as np

_MACHINE_EPSILON = np.finfo(np.float64).eps
# Eigenvalues separated by at most this multiple of the current error are treated as one cluster.
_CLUSTER_WIDTH = 16
# Convergence is quadratic, so three iterations are usually enough.
_MAX_ITERATIONS = 12


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues (descending) and unit eigenvectors (as columns) in double precision.

    Signs are normalized so that the largest-magnitude entry of each eigenvector is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    scaled = matrix / scale
    vectors = _diagonalize(
        scaled, noise=len(matrix) * _MACHINE_EPSILON * np.linalg.norm(scaled)
    )
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors) * scale
    vectors = vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))]
    )
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the eigenvectors after one refinement step and each cluster's columns, which are only orthonormalized."""
    gram_residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = _project_onto_basis(matrix, vectors)
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    error = 2 * (
        _spectral_norm_bound(projected - np.diag(values))
        + np.abs(values).max() * _spectral_norm_bound(gram_residual)
    )

    order = np.argsort(values)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(values[order]) > _CLUSTER_WIDTH * error) + 1),
        len(values),
    ]
    cluster_ids = np.empty(len(values), int)
    cluster_ids[order] = np.repeat(boundaries[:-1], np.diff(boundaries))
    is_separated = cluster_ids[:, None] != cluster_ids
    correction = np.divide(
        projected + values * gram_residual,
        values - values[:, None],
        out=gram_residual / 2,
        where=is_separated,
    )
    return vectors + vectors @ correction, [
        order[start:end] for start, end in pairwise(boundaries) if end - start > 1
    ]


def _diagonalize(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Return an orthonormal basis that diagonalizes the matrix to within a tolerance set by ``noise``."""
    identity = np.eye(len(matrix))
    shifted = matrix - np.trace(matrix) / len(matrix) * identity
    if (scale := np.abs(shifted).max()) <= noise:
        return identity
    vectors = np.linalg.eigh((shifted / scale).astype(np.float32)).eigenvectors.astype(
        np.float64
    )
    for _ in range(_MAX_ITERATIONS):
        vectors, clusters = refine_eigenvectors(shifted, vectors)
        for columns in clusters:
            basis = vectors[:, columns]
            vectors[:, columns] = basis @ _diagonalize(
                _project_onto_basis(shifted, basis, centred=True), noise
            )
        is_diagonal = (
            np.abs(np.triu(_project_onto_basis(shifted, vectors), 1)).max() <= 4 * noise
        )
        if (
            is_diagonal
            and np.abs(vectors.T @ vectors - identity).max()
            <= 4 * len(matrix) * _MACHINE_EPSILON
        ):
            return vectors
    raise np.linalg.LinAlgError("the refinement of the eigenvectors did not converge")


def _project_onto_basis(
    matrix: np.ndarray, basis: np.ndarray, centred: bool = False
) -> np.ndarray:
    """Project onto a basis. ``centred`` subtracts the projection's mean eigenvalue to reduce sensitivity to basis error."""
    transformed = matrix @ basis
    if centred:
        transformed -= np.vdot(basis, transformed) / np.vdot(basis, basis) * basis
    projected = basis.T @ transformed
    return (projected + projected.T) / 2


def _spectral_norm_bound(matrix: np.ndarray) -> float:
    """Return an upper bound on the spectral norm of a symmetric matrix."""
    return min(np.linalg.norm(matrix), np.linalg.norm(matrix, 1))
