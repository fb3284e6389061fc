"""Jobs that cross-validate models and measure how sensitive the error estimate is to the split."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.evaluation.folds import (
    cross_validate,
    fit_subsets,
    predict_subsets,
    summarize_folds,
)
from yearmark.evaluation.metrics import mean_absolute_error
from yearmark.features.featurizer import Encoder, Featurizer
from yearmark.functions.lists import constant_array
from yearmark.jobs import job
from yearmark.models.baselines import Mean
from yearmark.models.ridge import Ridge
from yearmark.models.trees import Forest
from yearmark.operators.splits import consecutive_folds, fold_number
from yearmark.plans.baselines import SMALL_FOREST, blanked_inputs
from yearmark.plans.experiments import (
    Split,
    encode_labelled,
    select_labelled,
    predict,
    with_metrics,
    with_test_rows,
    write_records,
)
from yearmark.plans.feature_sets import (
    KEY,
    PUBLISHER_TITLE_COUNTS,
    fit_standard_encoder,
    read_train_papers,
)
from yearmark.runtime import (
    map_concurrently,
    create_local_dataframe,
    materialize,
    run_concurrently,
)
from yearmark.sources.outputs import publish
from yearmark.sources.tables import read_train


@job
def cross_validate_mean(
    spark: SparkSession, input_dir: str, *, folds: int = 5
) -> DataFrame:
    """Cross-validate the mean predictor over consecutive folds as the baseline for all models."""
    schema = (
        "fold int, n bigint, predicted double, mae double, cv_mae double, cv_std double"
    )
    labels_df = _read_year_labels(spark, input_dir)
    fold_columns = consecutive_folds(labels_df, F.col("paper_id"), [folds])
    if not fold_columns:
        return create_local_dataframe(spark, [], schema)
    fold_metrics = cross_validate(Mean(), labels_df, fold_columns).per_fold(
        predicted=F.first("prediction")
    )[folds]
    summary = summarize_folds([row.mae for row in fold_metrics]).values()
    return create_local_dataframe(
        spark,
        [(row.fold, row.n, row.predicted, row.mae, *summary) for row in fold_metrics],
        schema,
    )


@job
def cross_validate_forest(
    spark: SparkSession,
    input_dir: str,
    *,
    forest: Forest = Forest(max_depth=3),
    folds: int = 5,
) -> DataFrame:
    """Check a shallow forest on the standard features for overfitting and return all out-of-fold predictions."""
    encoder, fold_column = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        lambda: fold_number(
            _read_year_labels(spark, input_dir), F.col("paper_id"), folds
        ),
    )
    encoded_df = materialize(
        encode_labelled(encoder, select_labelled(read_train_papers(spark, input_dir)))
    )
    cv_result = cross_validate(forest, encoded_df, {folds: fold_column})
    errors = cv_result.errors(folds)
    fold_mae = constant_array(errors, "double")[F.col("fold")]
    result_df = _select_out_of_fold_predictions(cv_result.predictions).withColumn(
        "fold_mae", fold_mae
    )
    return with_metrics(result_df, **summarize_folds(errors))


@job
def cross_validated_ridge_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mean_folds: int = 5,
    ridge_folds: int = 20,
) -> DataFrame:
    """Cross-validate the mean and ridge models, refit both on all labelled papers, and score the test set with each."""
    encoder, encoded_df = _encode_term_counts(spark, input_dir)
    fold_columns = consecutive_folds(
        encoded_df, F.col("paper_id"), [mean_folds, ridge_folds]
    )
    with publish(spark, output_dir) as output:

        def validate_and_refit(name: str, estimator: Estimator, folds: int) -> Model:
            if folds not in fold_columns:
                return estimator.fit(encoded_df)
            cv_result = cross_validate(
                estimator, encoded_df, {folds: fold_columns[folds]}, refit=True
            )
            output.report(**{name: summarize_folds(cv_result.errors(folds))})
            return cv_result.refitted

        mean_model, ridge_model = run_concurrently(
            spark,
            lambda: validate_and_refit("mean", Mean(), mean_folds),
            lambda: validate_and_refit("ridge", Ridge(), ridge_folds),
        )
        ridge_predictions_df = predict(
            PipelineModel([encoder, ridge_model]), blanked_inputs(spark, input_dir)[1]
        )
        scored_df = mean_model.transform(ridge_predictions_df).withColumnsRenamed(
            {"prediction": "year_dummy", "year": "year_ridge"}
        )
        write_records(output, scored_df)
    return scored_df.select("paper_id", "year_dummy", "year_ridge")


@job
def cross_validated_forest_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forest: Forest = SMALL_FOREST,
    folds: int = 15,
) -> DataFrame:
    """Cross-validate a small forest on publisher and title terms, refit it on all labelled papers, and score."""
    encoder, encoded_df = _encode_term_counts(spark, input_dir)
    cv_result = cross_validate(
        forest,
        encoded_df,
        {folds: fold_number(encoded_df, F.col("paper_id"), folds)},
        refit=True,
    )
    summary = summarize_folds(cv_result.errors(folds))
    predictions_df = predict(
        PipelineModel([encoder, cv_result.refitted]),
        blanked_inputs(spark, input_dir)[1],
    )
    with publish(spark, output_dir) as output:
        output.report(**summary)
        write_records(output, predictions_df)
    return with_test_rows(
        _select_out_of_fold_predictions(cv_result.predictions),
        predictions_df,
        **summary,
    )


@job
def fold_count_sweep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    fold_counts: Sequence[int] = (5, 10, 15, 20),
) -> DataFrame:
    """Compare ridge's cross-validation error across fold counts. All fits share the same passes over the data."""
    (_, encoded_df), fold_columns = run_concurrently(
        spark,
        lambda: _encode_term_counts(spark, input_dir),
        lambda: consecutive_folds(
            _read_year_labels(spark, input_dir), F.col("paper_id"), fold_counts
        ),
    )
    results = (
        cross_validate(Ridge(), encoded_df, fold_columns).per_fold()
        if fold_columns
        else {}
    )
    with publish(spark, output_dir) as output:
        output.report(
            **{
                f"{k}_folds": summarize_folds([row.mae for row in rows])
                for k, rows in results.items()
            }
        )
    fold_metrics = [row for rows in results.values() for row in rows]
    return create_local_dataframe(
        spark, fold_metrics, "folds int, fold int, n bigint, mae double"
    )


@job
def holdout_size_sweep(
    spark: SparkSession,
    input_dir: str,
    *,
    percents: Sequence[int] = (5, 10, 20, 25),
    seed: int = 123,
) -> DataFrame:
    """Compare the errors of the mean, ridge and small forest models across stratified holdout sizes."""
    labels_df = _read_year_labels(spark, input_dir)
    splits = [Split(percent / 100, seed, stratified=True) for percent in percents]
    (_, encoded_df), holdouts, total_count = run_concurrently(
        spark,
        lambda: _encode_term_counts(spark, input_dir),
        lambda: map_concurrently(spark, lambda split: split.draw(labels_df), splits),
        labels_df.count,
    )
    for percent, holdout in zip(percents, holdouts):
        encoded_df = holdout.mark(encoded_df, f"held_out_{percent}")
    holdout_flags = [F.col(f"held_out_{percent}") for percent in percents]
    estimators = {"mean": Mean(), "ridge": Ridge(), "forest": SMALL_FOREST}

    def evaluate_model(name: str) -> list[tuple]:
        models = fit_subsets(
            estimators[name],
            encoded_df,
            [~is_held_out for is_held_out in holdout_flags],
        )
        errors_df = (
            predict_subsets(models, encoded_df, holdout_flags)
            .groupBy("subset")
            .agg(F.count("*"), mean_absolute_error())
        )
        return [
            (percents[subset], name, total_count - n, n, mae)
            for subset, n, mae in errors_df.collect()
        ]

    results = sorted(
        row
        for rows in map_concurrently(spark, evaluate_model, estimators)
        for row in rows
    )
    return create_local_dataframe(
        spark,
        results,
        "percent int, model string, n_fitted bigint, n_held_out bigint, mae double",
    )


def _read_year_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return select_labelled(read_train(spark, input_dir)).select(
        "paper_id", "year", "label"
    )


def _encode_term_counts(
    spark: SparkSession, input_dir: str
) -> tuple[Encoder, DataFrame]:
    """Encode publisher and title term counts for all labelled papers once, for reuse across splits.

    This causes no data leakage: a term missing from a split's training set gets no weight and no tree branch,
    exactly as if the vocabulary had been fitted on that training set alone.
    """
    papers_df = select_labelled(read_train_papers(spark, input_dir))
    encoder = Featurizer(PUBLISHER_TITLE_COUNTS, KEY).fit(papers_df)
    return encoder, materialize(encode_labelled(encoder, papers_df))


def _select_out_of_fold_predictions(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.select(
        "paper_id", "year", "fold", F.col("prediction").alias("predicted")
    )
