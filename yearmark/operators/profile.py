"""Data profiling: null counts, distinct counts, and category and array item frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from yearmark.functions.lists import tally
from yearmark.operators.ordering import top_k
from yearmark.operators.relational import melt

DIGEST_LENGTH = 64


def null_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute n_rows, n_null and null_share per group and column in one aggregation. Supports streaming."""
    totals = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in columns],
    )
    profile = totals.unpivot([*by, "n_rows"], list(columns), "column_name", "n_null")
    return profile.withColumn("null_share", F.try_divide("n_null", "n_rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute n_rows, n_filled, n_null, null_share and the exact n_distinct per column in one scan."""
    values = melt(
        df, {name: _fingerprint(df, name) for name in df.columns}, "column_name"
    )
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("n")
    )
    n_rows = F.sum("n")
    n_null = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - n_null).alias("n_filled"),
            n_null.alias("n_null"),
            F.try_divide(n_null, n_rows).alias("null_share"),
            F.count("value").alias("n_distinct"),
        )
    )


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the row count `n` and any additional aggregates per non-null value of `column`."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n"), *agg_exprs)
    )


def most_frequent(counts: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top `k` rows of `counts` ranked by `n`, breaking ties by ascending value."""
    return top_k(counts, [F.col("n").desc(), column], k)


def keep_top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """Filter to rows whose value is among the `k` most frequent in `column`."""
    top_categories = most_frequent(value_counts(df, column), column, k).select(column)
    return df.join(F.broadcast(top_categories), column, "left_semi")


def listings(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each array into one row per distinct non-null `item`, with its occurrence count in `times`."""
    return df.select(*keep, F.inline(tally(F.col(column))).alias("item", "times"))


def item_counts(
    listings_df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Aggregate `listings` output per item into total occurrences `n` and row count `n_records`."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return listings_df.groupBy(*by, "item").agg(
        F.sum("times").alias("n"), F.count("*").alias("n_records"), *agg_exprs
    )


def frequency_buckets(counts: DataFrame, upper_bounds: Sequence[int]) -> DataFrame:
    """Return a histogram of `n` in `counts`, with buckets starting at 1 and empty buckets included."""
    lower_bounds = [1, *(bound + 1 for bound in upper_bounds)]
    buckets = {
        f"{low}-{high}": F.col("n").between(low, high)
        for low, high in zip(lower_bounds, upper_bounds)
    }
    buckets[f"{lower_bounds[-1]}+"] = F.col("n") >= lower_bounds[-1]
    totals = counts.agg(
        *[F.count_if(condition).alias(label) for label, condition in buckets.items()]
    )
    return totals.unpivot([], list(buckets), "bucket", "n")


def correlation(left: str, right: str) -> Column:
    """Return an aggregate expression for the Pearson correlation over non-null pairs.

    Evaluates to null for a constant column, where `corr` would raise an error in ANSI mode.
    """
    denominator = F.sqrt(F.regr_sxx(left, right) * F.regr_syy(left, right))
    return F.try_divide(F.regr_sxy(left, right), denominator)


def _fingerprint(df: DataFrame, name: str) -> Column:
    """Return a short string identifying a value, hashing long values with SHA-256 to reduce shuffle size."""
    is_atomic = isinstance(df.schema[name].dataType, AtomicType)
    text = F.col(name).cast("string") if is_atomic else F.to_json(name)
    return F.when(F.octet_length(text) >= DIGEST_LENGTH, F.sha2(text, 256)).otherwise(
        text
    )
