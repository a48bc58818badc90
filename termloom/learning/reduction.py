"""Dimensionality reduction for sparse vectors: random projection and truncated SVD."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from termloom.functions.batches import matrix_to_lists
from termloom.learning.sparse import random_rows
from termloom.learning.term_matrix import TermMatrix
from termloom.learning.vectors import Batch, SparseVectors, Sums

DENSE_SCHEMA = "vec array<double>"
# Oversampling the basis makes the requested components converge in fewer passes.
N_OVERSAMPLES = 30
# A squared singular value below this fraction of the largest is floating-point noise.
NOISE_FLOOR = 1e-14

GramOperator = Callable[[TermMatrix | None, int], TermMatrix]


@dataclass(frozen=True)
class LatentSpace:
    """Orthonormal right singular vectors of a matrix, as columns, by descending singular value."""

    loadings: TermMatrix
    singular_values: np.ndarray

    def term_loadings(self) -> DataFrame:
        """Return ``(component, term_id, loading, singular_value)`` rows; components are 1-based."""
        singular_values = lit(self.singular_values.tolist()).cast("array<double>")
        return self.loadings.cells().select(
            (col("column") + 1).alias("component"),
            "term_id",
            col("value").alias("loading"),
            get(singular_values, "column").alias("singular_value"),
        )

    def coordinates(self, vectors: SparseVectors) -> DataFrame:
        """Replace each sparse vector with ``vec``, its projection onto the components."""
        return vectors.describe(
            self.loadings, lambda batch: _to_dense_columns(batch.scores()), DENSE_SCHEMA
        )


def random_projection(
    vectors: SparseVectors, dimensions: int = 128, seed: int = 0
) -> DataFrame:
    """Replace each sparse vector with ``vec``, a projection that roughly preserves distances.

    The projection matrix is generated by hashing term ids, so it is never stored or broadcast,
    and it handles unseen terms.
    """

    def project_batch(batch: Batch) -> dict:
        projection = random_rows(batch.rows.terms, dimensions, seed)
        return _to_dense_columns(batch.rows.times(projection) / np.sqrt(dimensions))

    return vectors.describe(None, project_batch, DENSE_SCHEMA)


def fit_latent_space(
    vectors: SparseVectors,
    components: int = 10,
    tolerance: float = 0.002,
    seed: int = 0,
) -> LatentSpace:
    """Compute a truncated SVD, with the number of components capped at the matrix's rank.

    Each iteration of ``iterate_subspace`` is one pass over the vectors.
    """

    def multiply_gram(basis: TermMatrix | None, width: int) -> TermMatrix:
        def multiply_batch(batch: Batch) -> Sums:
            return batch.weighted_sums(positions(batch, width, seed))

        return vectors.sum_by_term(basis, multiply_batch, width)[0]

    return iterate_subspace(multiply_gram, components, tolerance)


def positions(batch: Batch, width: int, seed: int) -> np.ndarray:
    """Project a batch onto its model, or onto ``width`` random directions if it has no model."""
    if batch.model is None:
        return batch.rows.times(random_rows(batch.rows.terms, width, seed))
    return batch.scores()


def iterate_subspace(
    gram_operator: GramOperator, components: int, tolerance: float
) -> LatentSpace:
    """Run randomized subspace iteration (Halko, Martinsson and Tropp, 2011).

    ``gram_operator`` multiplies a basis (a random one of the given width if ``None``) by a matrix
    and then by its transpose. Iteration stops when no singular value's relative increase exceeds
    ``tolerance``, which is guaranteed because each estimate is bounded by its true value.
    """
    product = gram_operator(None, components + N_OVERSAMPLES)
    previous = np.empty(0)
    while True:
        basis = _orthonormalize(_orthonormalize(product))
        if not basis.width:
            return LatentSpace(basis, np.empty(0))
        product = gram_operator(basis, basis.width)
        eigvals, eigvecs = _top_eigenpairs(basis.inner_products(product))
        sigma = np.sqrt(eigvals[:components])
        if (
            len(sigma) == len(previous)
            and (sigma - previous <= tolerance * sigma).all()
        ):
            break
        previous = sigma
    return LatentSpace(
        basis.map_rows(lambda values: values @ eigvecs[:, :components]), sigma
    )


def _to_dense_columns(projections: np.ndarray) -> dict:
    return {"vec": matrix_to_lists(projections)}


def _top_eigenpairs(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the noise floor, descending, with their eigenvectors."""
    eigvals, eigvecs = np.linalg.eigh(symmetric)
    top_indices = np.flatnonzero(eigvals > NOISE_FLOOR * eigvals.max(initial=0))[::-1]
    return eigvals[top_indices], eigvecs[:, top_indices]


def _orthonormalize(matrix: TermMatrix) -> TermMatrix:
    """Orthonormalize columns using the R factor of a QR; apply twice to remove rounding error."""
    _, sigma, vt = np.linalg.svd(matrix.triangular_factor(), full_matrices=False)
    above_noise = sigma > NOISE_FLOOR * sigma.max(initial=0)
    return matrix.map_rows(
        lambda values: values @ (vt[above_noise].T / sigma[above_noise])
    )
