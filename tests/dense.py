"""Helpers that build feature DataFrames from small NumPy matrices for model tests."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from yearmark.runtime import create_local_dataframe


def table(spark, features: np.ndarray, labels):
    rows = [
        (i, i % 3, float(label), vector)
        for i, (label, vector) in enumerate(zip(labels, features))
    ]
    df = create_local_dataframe(
        spark, rows, "id int, group int, label double, features array<double>"
    )
    return df.withColumn("features", array_to_vector("features")).coalesce(2)


def predictions(model, df) -> np.ndarray:
    return np.array(
        [
            row.prediction
            for row in model.transform(df)
            .select("id", "prediction")
            .orderBy("id")
            .collect()
        ]
    )


def make_sparse_count_data(
    num_rows: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate sparse count features and labels. Only the first two features are informative."""
    rng = np.random.default_rng(0)
    features = rng.poisson(0.6, (num_rows, num_features)).astype(float)
    return features, 2000 + 6 * features[:, 0] - 4 * features[:, 1] + rng.integers(
        0, 2, num_rows
    )


def make_nonlinear_data(num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate sparse signed features and labels that are nonlinear in the first feature."""
    rng = np.random.default_rng(1)
    features = rng.normal(size=(num_rows, 5)).round(2) * (
        rng.random((num_rows, 5)) < 0.6
    )
    return features, 2000 + 5 * np.abs(features[:, 0]) - 3 * features[
        :, 1
    ] + rng.normal(size=num_rows)
