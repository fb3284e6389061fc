"""Blending and stacking ensembles that combine predictions from multiple models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.operators.relational import union_all
from yearmark.operators.splits import fold_number, random_order
from yearmark.runtime import map_concurrently, materialize
from yearmark.stages import Stage

NamedEstimators = Sequence[tuple[str, Estimator]]


@dataclass(eq=False)
class Blend(Stage, Estimator):
    """Averages the predictions of the named `members` with equal weights."""

    members: NamedEstimators

    def _fit(self, dataset: DataFrame) -> "CombinedModel":
        names, estimators = zip(*self.members)
        models = map_concurrently(
            dataset.sparkSession, lambda estimator: estimator.fit(dataset), estimators
        )
        return CombinedModel(names, tuple(models), (1 / len(names),) * len(names), 0.0)


@dataclass(eq=False)
class Stack(Stage, Estimator):
    """Stacks the named `members` with a least-squares meta-model fitted on out-of-fold predictions.

    Folds are assigned randomly by the integer column `key`. The members are then refitted on all rows.
    """

    members: NamedEstimators
    key: str
    folds: int = 5
    seed: int = 1

    def fit_with_folds(self, dataset: DataFrame) -> tuple["CombinedModel", DataFrame]:
        """Return the fitted model and the rows with their `fold`, out-of-fold predictions and combined prediction."""
        names, estimators = zip(*self.members)
        df = dataset.withColumn(
            "fold", fold_number(dataset, random_order(self.key, self.seed), self.folds)
        )
        training_sets = [
            df.filter(F.col("fold") != fold) for fold in range(self.folds)
        ] + [df]
        fit_tasks = [
            (estimator, train_df)
            for train_df in training_sets
            for estimator in estimators
        ]
        fitted = map_concurrently(
            dataset.sparkSession, lambda task: task[0].fit(task[1]), fit_tasks
        )
        *fold_models, final_models = [
            tuple(fitted[i : i + len(names)]) for i in range(0, len(fitted), len(names))
        ]

        holdout_dfs = [
            _with_member_predictions(df.filter(F.col("fold") == k), names, models)
            for k, models in enumerate(fold_models)
        ]
        oof_df = materialize(union_all(holdout_dfs).drop("features"))
        features = array_to_vector(F.array(*[f"by_{name}" for name in names]))
        meta_model = LinearRegression(solver="normal", tol=1e-12).fit(
            oof_df.select("label", features.alias("features"))
        )
        model = CombinedModel(
            names,
            final_models,
            tuple(meta_model.coefficients.toArray().tolist()),
            meta_model.intercept,
        )
        return model, model.combine(oof_df)

    def _fit(self, dataset: DataFrame) -> "CombinedModel":
        return self.fit_with_folds(dataset)[0]


@dataclass(eq=False, repr=False)
class CombinedModel(Stage, Model):
    """Adds each member's prediction as `by_<name>`, and their weighted sum plus the intercept as `prediction`."""

    names: tuple[str, ...]
    models: tuple[Model, ...]
    weights: tuple[float, ...]
    intercept: float

    def combine(self, df: DataFrame) -> DataFrame:
        weighted_sum = sum(
            F.col(f"by_{name}") * weight
            for name, weight in zip(self.names, self.weights)
        )
        return df.withColumn("prediction", weighted_sum + self.intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.combine(_with_member_predictions(dataset, self.names, self.models))


def _with_member_predictions(
    df: DataFrame, names: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    for name, model in zip(names, models):
        df = model.transform(df).withColumnRenamed("prediction", f"by_{name}")
    return df
