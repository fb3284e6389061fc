"""Approximate aggregations using fixed-size sketches, for inputs where exact results shuffle too much data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.operators.ordering import top_k
from yearmark.operators.profile import value_counts
from yearmark.runtime import materialize_with_aggregates

# The error of a frequent-items sketch with m counters is at most this factor times (rows / m).
FREQUENT_ITEMS_ERROR = 3.5
MERGE_GROUPS = 256


def approx_distinct(
    df: DataFrame, column: str, by: Sequence[str], across: str, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct non-null values per group and value of `across`.

    Each group also gets a rollup row with `across` set to null. The rollup merges the sketches,
    so the input is scanned once. The default precision gives a relative error of about 0.8%.
    """
    # Hash the values first because HLL sketches ignore empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    sketches = df.groupBy(*by, across).agg(
        F.hll_sketch_agg(hashed, precision).alias("sketch")
    )
    grouped = sketches.groupingSets([[*by, across], list(by)], *by, across)
    return grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    )


def approx_percentiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles per group. Each is an observed value with a rank error of at most n / `accuracy`."""
    levels = [percentile / 100 for percentile in percentiles]
    summaries = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(column, levels, accuracy).alias("estimate"),
        )
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "estimate")
    return summaries.select(*by, "n", F.inline(pairs)).select(
        *by, "percent", "n", "estimate"
    )


def approx_most_frequent(
    df: DataFrame, column: str, k: int, error: float = 1e-5
) -> DataFrame:
    """Rank the `k` most frequent values, with a count `estimate` accurate to within `error` times the row count.

    Each task builds one sketch, and sketches are merged in two stages so that no task receives them
    all. A sketch reports only values whose frequency exceeds its error bound. If there are fewer
    than `k` such values, this falls back to exact counts.
    """
    num_counters = F.lit(max(k, math.ceil(FREQUENT_ITEMS_ERROR / error)))
    values = df.filter(F.col(column).isNotNull()).withColumn(
        "_merge", F.spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches = values.groupBy("_merge").agg(
        F.call_function("approx_top_k_accumulate", F.col(column), num_counters).alias(
            "sketch"
        )
    )
    # Group by a constant to handle empty input, since combining zero sketches raises an error.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        )
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    estimates, stats = materialize_with_aggregates(
        merged_sketch.select(F.inline(top_items).alias(column, "estimate")),
        n=F.count("*"),
    )
    if stats["n"] < k:
        estimates = value_counts(df, column).withColumnRenamed("n", "estimate")
    return top_k(estimates, [F.col("estimate").desc(), column], k)
