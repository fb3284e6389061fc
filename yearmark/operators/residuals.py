"""Model-agnostic residual analysis on a DataFrame of predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.numeric import double
from yearmark.operators.distributions import Distribution, outlier_fences, quantile
from yearmark.operators.relational import union_all

SUMMARY_COLUMNS = (
    *("n", "mae", "mean", "std", "min_error", "q1", "median", "q3", "max_error"),
    *("whisker_low", "whisker_high", "n_outliers"),
)


def with_error(
    predictions: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Add `error` = actual - predicted, dropping rows where either value is null."""
    valid_df = predictions.filter(
        F.col(actual_col).isNotNull() & F.col(predicted_col).isNotNull()
    )
    return valid_df.withColumn(
        "error", F.col(actual_col).cast("double") - F.col(predicted_col)
    )


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Summarize the errors in one row with MAE, descriptive statistics and box plot statistics."""
    distribution = Distribution.of(errors, "error")
    mae = F.sum(F.abs("value") * F.col("rows")) / F.sum("rows")
    summaries = [
        distribution.describe().withColumnsRenamed(
            {"min_value": "min_error", "max_value": "max_error"}
        ),
        distribution.box_stats(),
        distribution.table.agg(mae.alias("mae")),
    ]
    return union_all(summaries).agg(
        *[F.max(name).alias(name) for name in SUMMARY_COLUMNS]
    )


def outlier_side(errors: DataFrame) -> Column:
    """Label an error 'low' or 'high' if it is strictly outside the IQR fences of `errors`, otherwise null."""
    low, high = outlier_fences(errors, "error")
    return F.when(F.col("error") < double(low), "low").when(
        F.col("error") > double(high), "high"
    )


def error_cohort(errors: DataFrame, level: float = 0.75) -> Column:
    """Label an error 'high' if its magnitude exceeds the `level` quantile of absolute errors, otherwise 'low'."""
    threshold = quantile(errors.select(F.abs("error").alias("size")), "size", level)
    return F.when(F.abs("error") > double(threshold), "high").otherwise("low")
