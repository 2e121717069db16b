"""Estimate eigenvectors, singular values and traces of a dense matrix using matrix-vector products."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fourfold.operators.matrix.tiles import TiledMatrix
from fourfold.operators.matrix.vectors import (
    constant_vector,
    linear_map,
    random_sign_vectors,
)
from fourfold.plans.actions import summary_frame

SKETCH_VECTORS = 32
MAX_KRYLOV_STEPS = 20
SEED = 1024

# Eigenvalues of a normalized Gram matrix below this threshold are treated as rounding error.
_RANK_CUTOFF = 1e-9


def dominant_eigenvector(matrix: TiledMatrix, iterations: int) -> DataFrame:
    """Run power iteration from an all-ones vector and return (i, x, eigenvalue) for rows covered by a block."""
    vector, norm = constant_vector(matrix, 1.0), 0.0
    with linear_map(matrix, vector) as multiply:
        for _ in range(iterations):
            vector, norm = multiply(vector).normalized()
    components = vector.frame.selectExpr("segment", "posexplode(cells) AS (place, x)")
    indexed_components = components.selectExpr(
        f"segment * {matrix.side} + place AS i", "x"
    )
    eigenvector = (
        matrix.row_numbers().join(indexed_components, "i", "left").fillna(0.0, "x")
    )
    return eigenvector.withColumn("eigenvalue", lit(norm))


def estimate_trace_of_cube(matrix: TiledMatrix) -> DataFrame:
    """Return one row with the matrix's Frobenius `norm` and `approx_trace`, the estimated trace of A @ A @ A.

    The trace is computed exactly on a sketch of the dominant subspace and estimated with random
    probes on its complement, where the variance is low (Meyer et al., "Hutch++", 2021). This takes
    five products with tall-skinny blocks of vectors instead of a full matrix product.
    """
    k = SKETCH_VECTORS
    probes, sketch_vectors = (
        random_sign_vectors(matrix, k, seed) for seed in (SEED, SEED + 1)
    )
    with linear_map(matrix, like=probes.followed_by(sketch_vectors)) as multiply:
        inputs = multiply(multiply(sketch_vectors)).followed_by(probes).saved()
        # The estimate only needs inner products of the inputs with each other and with their images under A^3.
        gram = inputs.followed_by(multiply(multiply(multiply(inputs)))).inner_products()
    input_gram = gram[: 2 * k, : 2 * k]
    projected_cube = gram[: 2 * k, 2 * k :]
    basis = _orthonormalizer(input_gram[:k, :k]) @ np.eye(k, 2 * k)
    residuals = np.eye(k, 2 * k, k) - input_gram[k:] @ basis.T @ basis
    estimate = (
        np.trace(basis @ projected_cube @ basis.T)
        + np.trace(residuals @ projected_cube @ residuals.T) / k
    )
    row = math.sqrt(matrix.sum_of_squares), float(estimate)
    return summary_frame(
        matrix.tiles.sparkSession, [row], "norm double, approx_trace double"
    )


def largest_singular_values(
    matrix: TiledMatrix, count: int, rtol: float = 0.02, tol_floor: float = 0.001
) -> DataFrame:
    """Return (place, singular_value, sum_of_squares) for the `count` largest singular values.

    Expands a block Krylov subspace of A.T @ A until each estimate's latest increase and residual
    error bound are both within max(`rtol` * estimate, `tol_floor` * largest estimate). Unlike plain
    subspace iteration, this converges in few steps even when the singular values are clustered.
    """
    values = (
        _krylov_values(matrix, count, rtol, tol_floor).tolist()
        if matrix.n_tiles
        else []
    )
    rows = [
        (position, value, matrix.sum_of_squares)
        for position, value in enumerate(values, start=1)
    ]
    schema = "place int, singular_value double, sum_of_squares double"
    return summary_frame(matrix.tiles.sparkSession, rows, schema)


def _krylov_values(
    matrix: TiledMatrix, count: int, rtol: float, tol_floor: float
) -> np.ndarray:
    block_size = max(SKETCH_VECTORS, 2 * count)
    block = random_sign_vectors(matrix, block_size, SEED)
    subspace = None
    is_image = np.zeros(0, dtype=bool)
    previous_values = np.zeros(count)
    with linear_map(matrix, block) as multiply, linear_map(
        matrix, block, transposed=True
    ) as multiply_transposed:
        for _ in range(MAX_KRYLOV_STEPS):
            new_vectors = block.followed_by(multiply_transposed(multiply(block)))
            subspace = (
                subspace.followed_by(new_vectors) if subspace else new_vectors
            ).saved()
            is_image = np.append(is_image, np.repeat([False, True], block.count))
            eigvals, residuals, residual_norms = _ritz_pairs(
                subspace.inner_products(), is_image, block_size
            )
            values, upper_bounds = (
                np.pad(np.sqrt(x), (0, count))[:count]
                for x in (eigvals, eigvals + residual_norms)
            )
            tolerances = np.maximum(rtol * values, tol_floor * values[0])
            if np.all(
                np.maximum(upper_bounds - values, values - previous_values)
                <= tolerances
            ):
                return values
            block, previous_values = subspace.mixed(residuals / eigvals[0]), values
    raise RuntimeError(
        f"the singular values did not settle in {MAX_KRYLOV_STEPS} steps"
    )


def _ritz_pairs(
    gram: np.ndarray, is_image: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a subspace's largest Ritz values, their residual coefficients and their residual norms.

    `gram` is the Gram matrix of the spanning vectors and their images under A.T @ A.
    """
    basis = _orthonormalizer(gram[np.ix_(~is_image, ~is_image)])
    projected = basis @ gram[np.ix_(~is_image, is_image)] @ basis.T
    eigvals, eigvecs = np.linalg.eigh((projected + projected.T) / 2)
    eigvals = np.maximum(eigvals[::-1][:count], 0.0)
    ritz_vectors = eigvecs.T[::-1][:count] @ basis
    residuals = np.zeros((len(eigvals), len(is_image)))
    residuals[:, is_image], residuals[:, ~is_image] = (
        ritz_vectors,
        -eigvals[:, None] * ritz_vectors,
    )
    squared_norms = np.einsum("ij,jk,ik->i", residuals, gram, residuals, optimize=True)
    return eigvals, residuals, np.sqrt(np.maximum(squared_norms, 0.0))


def _orthonormalizer(gram: np.ndarray) -> np.ndarray:
    """Return coefficient rows that combine vectors with Gram matrix `gram` into an orthonormal basis."""
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1.0
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    above_cutoff = eigvals > _RANK_CUTOFF
    return (eigvecs[:, above_cutoff] / np.sqrt(eigvals[above_cutoff])).T / norms
