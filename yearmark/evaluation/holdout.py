"""Holdout validation of models."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.evaluation.metrics import mean_absolute_error
from yearmark.models.baselines import ConstantModel
from yearmark.runtime import map_concurrently, materialize_with_aggregates


@dataclass(frozen=True)
class Holdout:
    """A materialized train/holdout split with `label`, `features` and `held_out` columns, reusable across models."""

    rows: DataFrame
    n_fitted: int
    n_held_out: int
    fitted_mean: float | None

    @classmethod
    def of(cls, df: DataFrame) -> "Holdout":
        is_train = ~F.col("held_out")
        materialized_df, stats = materialize_with_aggregates(
            df,
            n_fitted=F.count(F.when(is_train, 1)),
            n_held_out=F.count(F.when(~is_train, 1)),
            fitted_mean=F.avg(F.when(is_train, F.col("label"))),
        )
        return cls(materialized_df, **stats)

    @property
    def fitted(self) -> DataFrame:
        return self.rows.filter(~F.col("held_out"))

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter(F.col("held_out"))

    @cached_property
    def baseline_mae(self) -> float | None:
        """The holdout MAE of a baseline that predicts the mean training label."""
        return self.mae(ConstantModel(self.fitted_mean))

    def mae(self, model: Model) -> float | None:
        """Return the model's mean absolute error on the holdout set."""
        return model.transform(self.held_out).agg(mean_absolute_error()).first()[0]

    def validate(self, estimator: Estimator) -> float | None:
        """Fit on the training set and return the holdout MAE."""
        return self.mae(estimator.fit(self.fitted))

    def compare(self, estimators: Mapping[str, Estimator]) -> dict[str, float | None]:
        """Validate the estimators concurrently and return their holdout MAEs by name."""
        return dict(
            zip(
                estimators,
                map_concurrently(
                    self.rows.sparkSession, self.validate, estimators.values()
                ),
            )
        )

    def score(self, model: Model) -> tuple[DataFrame, float | None]:
        """Return all rows with predictions added and `features` dropped, along with the holdout MAE."""
        scored_df = model.transform(self.rows).drop("features")
        materialized_df, metrics = materialize_with_aggregates(
            scored_df, mae=mean_absolute_error(where=F.col("held_out"))
        )
        return materialized_df, metrics["mae"]
