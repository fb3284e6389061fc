import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from tests.dense import make_sparse_count_data, predictions, table
from yearmark.evaluation.folds import cross_validate
from yearmark.models.kernel import KernelRegression, scaled_gamma
from yearmark.models.linear import Lasso
from yearmark.models.trees import Forest


def test_lasso_selects_conditionally_relevant_feature(either_spark, monkeypatch):
    strong_feature = np.array([2.0, -2.0] * 15 + [1.0] * 10)
    correction = (np.arange(40) >= 30).astype(float)
    features = np.column_stack([strong_feature, correction, np.zeros((40, 15))])
    labels = 2000 + 10 * (strong_feature - correction)
    df = table(either_spark, features, labels)
    mllib_models = []
    original_fit = LinearRegression._fit
    monkeypatch.setattr(
        LinearRegression,
        "_fit",
        lambda self, dataset: mllib_models.append(original_fit(self, dataset))
        or mllib_models[-1],
    )
    model = Lasso().fit(df)
    assert predictions(model, df) == approx(
        brute_force.predict_lasso(features, labels, features, 0.1), abs=1e-3
    )
    assert len(mllib_models) == 2 and model.passes == sum(
        max(1, mllib_model.summary.totalIterations) for mllib_model in mllib_models
    )


def test_any_mllib_regressor_can_be_cross_validated(spark):
    validation = cross_validate(
        LinearRegression(),
        table(spark, *make_sparse_count_data(60, 3)),
        {3: F.col("group")},
    )
    assert max(validation.errors(3)) < 1


def test_kernel_regression_fits_nonlinear_curve_despite_outliers(spark):
    x = np.linspace(-3, 3, 200)
    curve = 5 * np.sin(x)
    df = table(spark, x[:, None], np.where(np.arange(200) % 25 == 0, 500, curve))
    assert scaled_gamma(df, 200) == approx(1 / x.var())
    assert (
        np.abs(predictions(KernelRegression(landmarks=30).fit(df), df) - curve).mean()
        < 0.5
    )


def test_kernel_landmarks_are_partition_independent_and_never_downsampled(
    spark, tight_spark
):
    df = table(spark, *make_sparse_count_data(80, 4))
    kernel = KernelRegression(landmarks=10, max_passes=3)
    assert predictions(kernel.fit(df.repartition(5)), df) == approx(
        predictions(kernel.fit(df), df), abs=1e-6
    )
    with pytest.raises(ValueError, match="10 landmarks"):
        kernel.fit(table(tight_spark, *make_sparse_count_data(80, 4)))


def test_fit_reports_non_convergence_at_max_passes(spark, caplog):
    df = table(spark, *make_sparse_count_data(80, 4))
    for estimator in KernelRegression(landmarks=10, max_passes=1), Lasso(max_passes=1):
        caplog.clear()
        assert not estimator.fit(df).converged and "still improving" in caplog.text
    assert (
        KernelRegression(landmarks=10).fit(df).converged and Lasso().fit(df).converged
    )


def test_forests_are_deterministic_and_respect_sample_weights(spark):
    df = table(spark, *make_sparse_count_data(90, 3))
    first, second = (
        predictions(Forest(trees=5, max_depth=3).fit(df), df) for _ in range(2)
    )
    assert np.array_equal(first, second)
    weighted = df.withColumn("w", F.when(F.col("label") > 2003, 1000.0).otherwise(1.0))
    assert (
        predictions(Forest(trees=5, max_depth=1, weight="w").fit(weighted), df).mean()
        > first.mean()
    )
