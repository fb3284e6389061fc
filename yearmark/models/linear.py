"""Fitted linear models, and the L1-penalised estimators that produce them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.features.subsets import slice_features, find_slots_having
from yearmark.functions.lists import constant_array
from yearmark.functions.numeric import double
from yearmark.functions.sparse import vector_width
from yearmark.models.weights import InlineWeights, FeatureWeights, store_weights
from yearmark.runtime import Limit, create_local_dataframe, compute_task_count
from yearmark.stages import Stage

log = logging.getLogger(__name__)

ROWS_PER_TASK = (10_000, 20_000_000)
# MLlib's solver checks convergence over this many iterations, relative to the initial loss.
CONVERGENCE_WINDOW = 20


@dataclass(eq=False, repr=False)
class LinearModel(Stage, Model):
    """Predicts an intercept plus a weighted sum of the features. `passes` is the number of training passes."""

    weights: FeatureWeights
    intercept: float | None
    passes: int
    converged: bool = True

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the non-zero coefficients as (slot, weight) rows."""
        return (
            self.weights.table(spark)
            .select("slot", F.col("weights")[0].alias("weight"))
            .filter("weight != 0")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = F.col("_scores")[0] + double(self.intercept)
        return (
            self.weights.with_scores(dataset)
            .withColumn("prediction", prediction)
            .drop("_scores")
        )


def predict_together(models: Sequence[Model], df: DataFrame) -> DataFrame | None:
    """Add `predictions`, one per model, in a single pass. Return None unless all are small linear models."""
    if not all(
        isinstance(m, LinearModel) and isinstance(m.weights, InlineWeights)
        for m in models
    ):
        return None
    if sum(model.weights.matrix.size for model in models) > Limit.MODEL_VALUES.of(
        df.sparkSession
    ):
        return None
    scored_df = InlineWeights(
        np.vstack([model.weights.matrix for model in models])
    ).with_scores(df)
    intercepts = constant_array([model.intercept for model in models], "double")
    return scored_df.withColumn(
        "predictions", F.zip_with("_scores", intercepts, lambda a, b: a + b)
    ).drop("_scores")


@dataclass(eq=False)
class Lasso(Stage, Estimator):
    """Minimises half the mean squared error plus `penalty` times the L1 norm of the weights.

    The intercept is not penalised and features are not standardised. Fitting stops once recent passes improve the
    loss by less than `min_improvement` each. If `max_passes` is reached first, a warning is logged and the model's
    `converged` flag is False. Unless `over_rows` is set, fits with up to a few thousand features use the Gram matrix.
    """

    penalty: float = 0.1
    max_passes: int = 2000
    min_improvement: float = 1e-8
    over_rows: bool = False

    def loss(self, model: LinearModel, df: DataFrame) -> float | None:
        """Evaluate the lasso objective for `model` on `df`."""
        l1_norm = (
            model.coefficients(df.sparkSession).agg(F.sum(F.abs("weight"))).first()[0]
            or 0.0
        )
        squared_error = F.pow(F.col("label") - F.col("prediction"), 2)
        return (
            model.transform(df)
            .agg(F.avg(squared_error) / 2 + self.penalty * l1_norm)
            .first()[0]
        )

    def _fit(self, dataset: DataFrame) -> LinearModel:
        """Fit on an active set of features, expanding it until no other feature would lower the loss.

        A weight becomes non-zero only if its gradient magnitude exceeds the penalty (the KKT condition). The result
        therefore matches a fit on all features, and the active set is bounded by the penalty rather than the data.
        """
        n, mean, variance = dataset.agg(
            F.count("*"), F.avg("label"), F.var_pop("label")
        ).first()
        df = dataset.select("label", "features")
        neg_gradient = F.col("value") * (F.col("label") - F.col("prediction"))
        slots = find_slots_having(
            df.withColumn("prediction", double(mean)),
            F.sum(F.abs(neg_gradient)) > n * self.penalty,
        )
        if len(slots) == 0:
            return _sparse_model(df, {}, mean, passes=1)
        passes = 0
        while True:
            model = self._solve(df, slots, n, variance, passes)
            new_slots = np.setdiff1d(
                find_slots_having(
                    model.transform(df), F.abs(F.sum(neg_gradient)) > n * self.penalty
                ),
                slots,
            )
            if model.passes >= self.max_passes:
                log.warning(
                    "the lasso was still improving after %d passes", model.passes
                )
                return replace(model, converged=False)
            if len(new_slots) == 0:
                return model
            slots = np.union1d(slots, new_slots)
            passes = model.passes

    def _solve(
        self,
        df: DataFrame,
        slots: np.ndarray,
        n: int,
        variance: float,
        passes_used: int,
    ) -> LinearModel:
        solver = LinearRegression(
            regParam=self.penalty,
            elasticNetParam=1.0,
            standardization=False,
            solver="l-bfgs" if self.over_rows else "auto",
            maxIter=self.max_passes - passes_used,
            tol=CONVERGENCE_WINDOW * self.min_improvement / (variance / 2),
        )
        fitted = solver.fit(
            slice_features(df, slots).coalesce(
                compute_task_count(df.sparkSession, n, *ROWS_PER_TASK)
            )
        )
        weights = dict(zip(slots, fitted.coefficients.toArray()))
        return _sparse_model(
            df,
            weights,
            fitted.intercept,
            passes_used + max(1, fitted.summary.totalIterations),
        )


def _sparse_model(
    df: DataFrame, weights: dict[int, float], intercept: float | None, passes: int
) -> LinearModel:
    entries = [(slot, 1, [weight]) for slot, weight in weights.items() if weight]
    weights_df = create_local_dataframe(
        df.sparkSession, entries, "slot int, uses int, weights array<double>"
    )
    return LinearModel(
        store_weights(weights_df, 1, vector_width(df)), intercept, passes
    )
