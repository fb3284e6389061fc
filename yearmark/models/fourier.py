"""Gaussian-kernel regression on any number of features, using random Fourier features (Rahimi and Recht, 2007).

Each row is projected onto random directions, and the cosines and sines of the projections form a compact vector
whose dot products approximate the kernel. The projection matrix is never stored: each feature's entries are
derived from a hash of its index, so the model size is independent of the input dimension.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.functions.hashing import hashed_normal_matrix
from yearmark.functions.numeric import double
from yearmark.functions.sparse import feature_parts
from yearmark.models.kernel import RobustKernelFit, scaled_gamma
from yearmark.operators.linalg import as_lists
from yearmark.operators.wide import SparseBlock
from yearmark.stages import Stage

DIRECTIONS_PER_BATCH = 64


@dataclass(eq=False, repr=False)
class FourierMap(Stage, Model):
    """Adds `mapped`, with 2 * `directions` random Fourier features for the kernel exp(-`gamma` * squared distance).

    The standard deviation of the kernel approximation error is at most 1 / sqrt(2 * `directions`).
    """

    gamma: float
    directions: int = 512
    seed: int = 0

    def places(self, indices: pa.Array, values: pa.Array) -> np.ndarray:
        block = SparseBlock.of(np.arange(len(indices)), indices, values)
        direction_ids = range(self.directions)
        batches = (
            direction_ids[i : i + DIRECTIONS_PER_BATCH]
            for i in direction_ids[::DIRECTIONS_PER_BATCH]
        )
        angles = np.hstack(
            [
                block.times(hashed_normal_matrix(block.slots, batch, self.seed))
                for batch in batches
            ]
        )
        angles *= np.sqrt(2 * self.gamma)
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(self.directions)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        @F.arrow_udf("array<double>")
        def map_features(indices: pa.Array, values: pa.Array) -> pa.Array:
            return as_lists(self.places(indices, values))

        return dataset.withColumn("mapped", map_features(*feature_parts(dataset)))


@dataclass(eq=False, kw_only=True)
class FourierRegression(RobustKernelFit):
    """Robust regression on a `FourierMap` with `directions` projections. `gamma` defaults to 1 if no feature varies."""

    directions: int = 512

    def _fit(self, dataset: DataFrame) -> "FourierModel":
        n_rows, label_mean = dataset.agg(F.count("*"), F.avg("label")).first()
        mapping = FourierMap(
            self.gamma or scaled_gamma(dataset, n_rows) or 1.0,
            self.directions,
            self.seed,
        )
        if not n_rows:
            return FourierModel(mapping, np.zeros(2 * self.directions), None, True)
        return FourierModel(
            mapping,
            *self.solve(
                dataset, mapping.places, 2 * self.directions, n_rows, label_mean
            )
        )


@dataclass(eq=False, repr=False)
class FourierModel(Stage, Model):
    """Adds the Fourier features as `mapped`, and their weighted sum plus the intercept as `prediction`."""

    mapping: FourierMap
    weights: np.ndarray
    intercept: float | None
    converged: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.weights

        @F.arrow_udf("double")
        def weighted_sum(mapped: pa.Array) -> pa.Array:
            return pa.array(
                (mapped.flatten().to_numpy().reshape(-1, len(weights)) * weights).sum(
                    axis=1
                )
            )

        return self.mapping.transform(dataset).withColumn(
            "prediction", weighted_sum("mapped") + double(self.intercept)
        )
