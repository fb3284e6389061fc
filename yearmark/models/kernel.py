"""Scalable robust regression with a Gaussian (RBF) kernel.

An exact support vector machine evaluates the kernel on all pairs of rows. This module uses the
Nystroem approximation with a fixed number of landmark rows (Williams and Seeger, 2001), and fits
a linear model to all rows in the resulting feature space.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.functions.hashing import row_hash
from yearmark.functions.sparse import explode_features, feature_parts, vector_width
from yearmark.models.baselines import ConstantModel
from yearmark.operators.linalg import accumulate, to_coordinates, dot_products
from yearmark.runtime import Limit, cached, compute_task_count
from yearmark.stages import Stage

log = logging.getLogger(__name__)

ROWS_PER_TASK = (2000, 100_000)
# Eigenvalues of the landmark kernel matrix below this fraction of the largest are treated as noise.
MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class Landmarks:
    """Nystroem landmark rows, stored as a dense matrix over only the feature `slots` they use."""

    slots: np.ndarray
    points: np.ndarray
    gamma: float

    @classmethod
    def draw(
        cls, dataset: DataFrame, count: int, gamma: float, seed: int
    ) -> "Landmarks":
        """Sample `count` rows by hash, so the result is independent of partitioning."""
        sample = (
            dataset.orderBy(row_hash(dataset, seed))
            .limit(count)
            .select(*feature_parts(dataset))
            .toArrow()
        )
        row, slot, value = to_coordinates(
            sample["slots"].combine_chunks(), sample["values"].combine_chunks()
        )
        slots, column = np.unique(slot, return_inverse=True)
        if sample.num_rows * len(slots) > Limit.MODEL_VALUES.of(dataset.sparkSession):
            raise ValueError(
                f"{sample.num_rows} landmarks on {len(slots)} features exceed {Limit.MODEL_VALUES.setting}"
            )
        points = np.zeros((sample.num_rows, len(slots)))
        points[row, column] = value
        return cls(slots, points, gamma)

    def similarities(self, slots: pa.Array, values: pa.Array) -> np.ndarray:
        """Compute the kernel between each row of a batch and each landmark."""
        row, slot, value = to_coordinates(slots, values)
        is_shared = np.isin(slot, self.slots)
        entries = (
            row[is_shared],
            np.searchsorted(self.slots, slot[is_shared]),
            value[is_shared],
        )
        return self._kernel(
            np.bincount(row, value * value, len(slots)),
            dot_products(entries, len(slots), self.points),
        )

    def basis(self) -> np.ndarray:
        """Return the matrix that projects similarities to embeddings whose dot products approximate the kernel."""
        gram = self.points @ self.points.T
        eigenvalues, eigenvectors = np.linalg.eigh(self._kernel(gram.diagonal(), gram))
        is_significant = eigenvalues > MIN_SPREAD * eigenvalues.max()
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])

    def _kernel(
        self, squared_norms: np.ndarray, inner_products: np.ndarray
    ) -> np.ndarray:
        squared_distances = (
            squared_norms[:, None] + (self.points**2).sum(axis=1) - 2 * inner_products
        )
        return np.exp(-self.gamma * np.maximum(squared_distances, 0))


@dataclass(eq=False, kw_only=True)
class RobustKernelFit(Stage, Estimator):
    """Minimises `cost` times the epsilon-insensitive loss plus half the squared norm of the fitted function.

    The loss is smoothed for residuals within twice `epsilon`. The kernel is exp(-gamma * squared distance),
    where `gamma` defaults to 1 / (number of features * variance of all feature values).
    Fitting stops once a pass improves the objective by less than the relative `tolerance`. If `max_passes`
    is reached first, a warning is logged and the model's `converged` flag is False.
    """

    cost: float = 1.0
    epsilon: float = 0.2
    gamma: float | None = None
    tolerance: float = 1e-4
    max_passes: int = 100
    seed: int = 0

    def solve(
        self,
        dataset: DataFrame,
        embed: Callable[[pa.Array, pa.Array], np.ndarray],
        dim: int,
        n: int,
        mean: float,
    ) -> tuple[np.ndarray, float, bool]:
        """Fit the `dim`-dimensional output of `embed` and return (weights, intercept, converged).

        Uses iteratively reweighted least squares (IRLS), weighting each row inversely to its previous residual.
        """

        @F.arrow_udf("binary")
        def encode_embedding(slots: pa.Array, values: pa.Array) -> pa.Array:
            design_matrix = np.column_stack([embed(slots, values), np.ones(len(slots))])
            return pa.array(
                map(np.ndarray.tobytes, design_matrix.astype(np.float32)), pa.binary()
            )

        num_tasks = compute_task_count(dataset.sparkSession, n, *ROWS_PER_TASK)
        previous_objective = np.inf
        solution = np.append(np.zeros(dim), mean)
        penalties = np.append(np.full(dim, 1 / self.cost), 0.0)
        with cached(
            dataset.select(
                "label", encode_embedding(*feature_parts(dataset)).alias("place")
            )
        ) as df:
            for _ in range(self.max_passes):
                state = solution, 2 * self.epsilon
                sums = accumulate(
                    df.coalesce(num_tasks),
                    num_tasks,
                    (dim + 3, dim + 1),
                    _accumulate_normal_equations,
                    state,
                )
                objective = sums[-1, 0] + penalties @ solution**2 / 2
                solution = np.linalg.solve(sums[:-2] + np.diag(penalties), sums[-2])
                if previous_objective - objective <= self.tolerance * objective:
                    return solution[:-1], float(solution[-1]), True
                previous_objective = objective
        log.warning(
            "the kernel regression was still improving after %d passes", self.max_passes
        )
        return solution[:-1], float(solution[-1]), False


@dataclass(eq=False, kw_only=True)
class KernelRegression(RobustKernelFit):
    """Robust Nystroem regression with `landmarks` sampled rows. For uncapped vocabularies, use `FourierRegression`."""

    landmarks: int = 400

    def _fit(self, dataset: DataFrame) -> Model:
        n, mean, stddev = dataset.agg(
            F.count("*"), F.avg("label"), F.stddev_pop("label")
        ).first()
        gamma = stddev and (self.gamma or scaled_gamma(dataset, n))
        if not gamma:
            return ConstantModel(mean)
        landmarks = Landmarks.draw(dataset, self.landmarks, gamma, self.seed)
        basis = landmarks.basis()
        weights, *rest = self.solve(
            dataset,
            lambda *parts: landmarks.similarities(*parts) @ basis,
            basis.shape[1],
            n,
            mean,
        )
        return KernelModel(landmarks, basis @ weights, *rest)


@dataclass(eq=False, repr=False)
class KernelModel(Stage, Model):
    """Predicts an intercept plus a weighted sum of a row's similarities to the landmarks."""

    landmarks: Landmarks
    weights: np.ndarray
    intercept: float
    converged: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        landmarks, weights = self.landmarks, self.weights

        @F.arrow_udf("double")
        def weighted_similarity(slots: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array(
                (landmarks.similarities(slots, values) * weights).sum(axis=1)
            )

        return dataset.withColumn(
            "prediction", weighted_similarity(*feature_parts(dataset)) + self.intercept
        )


def scaled_gamma(dataset: DataFrame, n: int) -> float | None:
    """Return 1 / (number of features * variance of all feature values) over `n` rows, or None for zero variance."""
    sum_sq_dev = F.sum(F.pow("value", 2)) - F.try_divide(
        F.pow(F.sum("value"), 2), F.lit(n * vector_width(dataset))
    )
    return (
        dataset.select(explode_features(dataset))
        .agg(F.when(sum_sq_dev > 0, n / sum_sq_dev))
        .first()[0]
    )


def _accumulate_normal_equations(
    total: np.ndarray, batch: pa.RecordBatch, state: tuple[np.ndarray, float]
) -> None:
    """Add a batch to `total`, whose rows hold X'WX, then X'Wy, and finally the loss of the current solution."""
    solution, huber_delta = state
    design_matrix = np.frombuffer(
        b"".join(batch["place"].to_pylist()), np.float32
    ).reshape(-1, len(solution))
    labels = batch["label"].to_numpy()
    abs_errors = np.abs(labels - design_matrix @ solution)
    sqrt_weights = np.maximum(abs_errors, huber_delta) ** -0.5
    weighted = design_matrix * sqrt_weights[:, None]
    total[:-2] += weighted.T @ weighted
    total[-2] += weighted.T @ (labels * sqrt_weights)
    total[-1] += np.where(
        abs_errors < huber_delta,
        abs_errors**2 / (2 * huber_delta),
        abs_errors - huber_delta / 2,
    ).sum()
