"""Baseline models that ignore `features` and serve as benchmarks for other models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.numeric import double
from yearmark.operators.lookup import Lookup
from yearmark.operators.profile import value_counts
from yearmark.stages import Stage


@dataclass(eq=False)
class Mean(Stage, Estimator):
    """Predicts the mean label, or null if there are no labels."""

    def fit_subsets(
        self, df: DataFrame, subsets: Sequence[Column]
    ) -> list["ConstantModel"]:
        """Fit one model per subset of `df` in a single pass."""
        means = df.agg(
            *[F.avg(F.when(subset, F.col("label"))) for subset in subsets]
        ).first()
        return [ConstantModel(mean) for mean in means]

    def _fit(self, dataset: DataFrame) -> "ConstantModel":
        return self.fit_subsets(dataset, [F.lit(True)])[0]


@dataclass(eq=False)
class ConstantModel(Stage, Model):
    value: float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", double(self.value))


@dataclass(eq=False)
class GroupMean(Stage, Estimator):
    """Predicts the mean label grouped by `column`, or null for unseen values."""

    column: str

    def _fit(self, dataset: DataFrame) -> "GroupMeanModel":
        means = value_counts(dataset, self.column, prediction=F.avg("label"))
        return GroupMeanModel(Lookup.of(means, self.column, uses="n"))


@dataclass(eq=False, repr=False)
class GroupMeanModel(Stage, Model):
    means: Lookup

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.means.attach(dataset, "prediction", how="left")
