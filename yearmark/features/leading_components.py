"""Truncated PCA for any number of features, using randomized subspace iteration (Halko et al., 2011).

An oversampled random basis is repeatedly multiplied by the covariance matrix. Each iteration takes
one pass over the sparse rows, and the covariance matrix itself is never materialized.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from yearmark.functions.hashing import hashed_normal_matrix
from yearmark.operators.wide import Matrix, RowBlocks, SparseBlock
from yearmark.stages import Stage

MIN_OVERSAMPLES = 10
MAX_SCORES_PER_BATCH = 1 << 22
# Gram matrix eigenvalues below this fraction of the largest are treated as rounding noise.
NOISE_TOLERANCE = 1e-13


@dataclass(eq=False)
class TruncatedPCA(Stage, Estimator):
    """Fits up to `count` leading principal components of `features` with variance above `least_variance`.

    Fitting converges when every component's variance changes by at most the relative `tolerance` between passes.
    Raises `ArithmeticError` if it does not converge within `max_passes`.
    """

    count: int = 100
    least_variance: float = 1e-9
    tolerance: float = 2e-4
    max_passes: int = 200
    seed: int = 0

    def _fit(self, dataset: DataFrame) -> "LeadingComponentModel":
        with RowBlocks.of(dataset) as rows:
            basis_size = min(rows.width, self.count + max(self.count, MIN_OVERSAMPLES))
            seed = self.seed
            basis = rows.matrix(
                lambda slots: hashed_normal_matrix(slots, range(basis_size), seed),
                basis_size,
            )
            moments, _ = rows.sweep(
                basis.map(lambda shard: shard[:, :0]),
                lambda block, _: (block.moments(), []),
                2,
            )
            n, dof = max(rows.n, 1), max(rows.n - 1, 1)
            total_var = (
                float(
                    moments.total(lambda sums: (sums[:, 1] - sums[:, 0] ** 2 / n).sum())
                )
                / dof
            )
            if total_var <= self.least_variance:
                return LeadingComponentModel(
                    basis.map(lambda shard: shard[:, :0]), np.zeros(0), np.zeros(0), 0.0
                )

            prev_variances = np.zeros(0)
            for _ in range(self.max_passes):
                origin = (
                    basis.total(lambda shard, sums: sums[:, 0] @ shard, moments) / n
                )
                product, _ = rows.sweep(
                    basis, partial(_compute_scatter_product, origin), basis.columns
                )
                gram, projected_scatter, product_gram = basis.total(
                    lambda b, p: [b.T @ b, b.T @ p, p.T @ p], product
                )
                variances, axes = self._best_within(gram, projected_scatter / dof)
                if len(prev_variances) == len(variances) and np.allclose(
                    prev_variances, variances, rtol=self.tolerance, atol=0
                ):
                    return LeadingComponentModel(
                        basis.map(partial(_rotate_basis, axes)),
                        origin @ axes,
                        variances,
                        total_var,
                    )
                basis, prev_variances = (
                    product.map(
                        partial(_rotate_basis, _whitening_matrix(product_gram))
                    ),
                    variances,
                )
        raise ArithmeticError(
            f"the components did not settle in {self.max_passes} passes"
        )

    def _best_within(
        self, gram: np.ndarray, covariance: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the variances and basis coordinates of the subspace's leading components (Rayleigh-Ritz)."""
        whitening = _whitening_matrix(gram)
        variances, axes = np.linalg.eigh(whitening.T @ covariance @ whitening)
        top_indices = np.flatnonzero(variances > self.least_variance)[::-1][
            : self.count
        ]
        return variances[top_indices], whitening @ _normalize_signs(
            axes[:, top_indices]
        )


@dataclass(eq=False, repr=False)
class LeadingComponentModel(Stage, Model):
    """Adds `scores`: each row's projection onto `axes`, minus the projected training mean `origin`."""

    axes: Matrix
    origin: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> float | None:
        """The total explained variance ratio, or None if there are no components."""
        return (
            float(self.variances.sum()) / self.total_variance
            if len(self.variances)
            else None
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the component loadings for each feature slot."""
        return self.axes.table(spark).withColumnRenamed("weights", "loadings")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        origin = self.origin
        return self.axes.apply_to(
            dataset, lambda block, axes: block.times(axes) - origin, "scores"
        )


def _compute_scatter_product(
    origin: np.ndarray, block: SparseBlock, basis: np.ndarray
) -> tuple[np.ndarray, list]:
    """Compute one block's contribution to the product of the scatter matrix and `basis`.

    Centered scores sum to zero over all rows, so the rows themselves can stay uncentered and sparse.
    """
    product = np.empty_like(basis)
    transposed = block.transposed()
    batch_size = MAX_SCORES_PER_BATCH // len(block.marks) + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(origin), batch_size)
    ):
        product[:, batch] = transposed.times(
            block.times(basis[:, batch]) - origin[batch]
        )
    return product, []


def _rotate_basis(coordinates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return basis @ coordinates


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes a set of vectors, given their Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_tolerance = eigenvalues > NOISE_TOLERANCE * eigenvalues.max()
    return _normalize_signs(eigenvectors[:, above_tolerance]) / np.sqrt(
        eigenvalues[above_tolerance]
    )


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip signs so that the largest-magnitude entry of each column is positive."""
    return vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )
