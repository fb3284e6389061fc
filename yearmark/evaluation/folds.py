"""Cross-validation that retains all out-of-fold predictions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from statistics import fmean, pstdev

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from yearmark.evaluation.metrics import mean_absolute_error
from yearmark.functions.lists import constant_array
from yearmark.models.linear import predict_together
from yearmark.operators.relational import union_all
from yearmark.runtime import map_concurrently, materialize


@dataclass(frozen=True)
class CrossValidationResult:
    """Materialized out-of-fold `predictions`: one row per input row and fold count (`folds`), with its `fold` index.

    `refitted` is the model trained on the full dataset, if a refit was requested.
    """

    predictions: DataFrame
    refitted: Model | None

    def per_fold(self, **aggregates: Column) -> dict[int, list[Row]]:
        """Map each fold count to its metric rows (folds, fold, n, mae, `aggregates`...), sorted by fold."""
        metrics = {"n": F.count("*"), "mae": mean_absolute_error(), **aggregates}
        scores = self.predictions.groupBy("folds", "fold").agg(
            *[m.alias(name) for name, m in metrics.items()]
        )
        return {
            n_folds: list(rows)
            for n_folds, rows in groupby(
                sorted(scores.collect()), lambda row: row.folds
            )
        }

    def errors(self, n_folds: int) -> list[float]:
        """Return the mean absolute error of each fold in the split with `n_folds` folds."""
        return [row.mae for row in self.per_fold()[n_folds]]


def cross_validate(
    estimator: Estimator,
    df: DataFrame,
    fold_assignments: Mapping[int, Column],
    refit: bool = False,
) -> CrossValidationResult:
    """Compute out-of-fold predictions. `fold_assignments` maps each fold count to a fold index expression."""
    splits = [
        (n_folds, fold) for n_folds in fold_assignments for fold in range(n_folds)
    ]
    folds_df = df.withColumns(
        {f"_fold_of_{n_folds}": fold for n_folds, fold in fold_assignments.items()}
    )
    fold_filters = [F.col(f"_fold_of_{n_folds}") == fold for n_folds, fold in splits]
    models = fit_subsets(
        estimator,
        folds_df,
        [~in_fold for in_fold in fold_filters] + [F.lit(True)] * refit,
    )
    predictions = predict_subsets(models[: len(splits)], folds_df, fold_filters).select(
        *df.drop("features").columns,
        constant_array([n_folds for n_folds, _ in splits], "int")[
            F.col("subset")
        ].alias("folds"),
        constant_array([fold for _, fold in splits], "int")[F.col("subset")].alias(
            "fold"
        ),
        "prediction",
    )
    return CrossValidationResult(
        materialize(predictions), models[-1] if refit else None
    )


def fit_subsets(
    estimator: Estimator, df: DataFrame, subsets: Sequence[Column]
) -> list[Model]:
    """Fit one model per subset, using shared passes if the estimator supports them and concurrent fits otherwise."""
    if hasattr(estimator, "fit_subsets"):
        return estimator.fit_subsets(df, subsets)
    return map_concurrently(
        df.sparkSession, lambda subset: estimator.copy().fit(df.filter(subset)), subsets
    )


def predict_subsets(
    models: Sequence[Model], df: DataFrame, subsets: Sequence[Column]
) -> DataFrame:
    """Return each subset's rows with its model's `prediction` and a `subset` index column."""
    predictions_df = predict_together(models, df)
    if predictions_df is None:
        return union_all(
            model.transform(df.filter(subset)).withColumn("subset", F.lit(index))
            for index, (model, subset) in enumerate(zip(models, subsets))
        )
    subset_indices = F.array_compact(
        F.array(*[F.when(subset, index) for index, subset in enumerate(subsets)])
    )
    exploded_df = predictions_df.withColumn("subset", F.explode(subset_indices))
    return exploded_df.withColumn(
        "prediction", F.col("predictions")[F.col("subset")]
    ).drop("predictions")


def summarize_folds(errors: Sequence[float]) -> dict[str, float]:
    """Return the unweighted mean and population standard deviation of the per-fold errors."""
    return {"cv_mae": fmean(errors), "cv_std": pstdev(errors)}
