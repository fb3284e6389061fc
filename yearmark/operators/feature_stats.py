"""Per-feature statistics computed from non-zero entries only.

The input has one row (slot, value, ...) per non-zero feature of a record. Implicit zeros are derived
from the record count, so the cost scales with the number of entries rather than records times features.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.numeric import clip, double
from yearmark.operators.distributions import QUARTILES, Distribution
from yearmark.runtime import materialize, materialize_with_aggregates

# A squared correlation this close to 1 is a perfect fit, up to rounding.
PERFECT_FIT = 1 - 1e-12


@dataclass(frozen=True)
class Target:
    """A target column with its count, sum and sum of squared deviations."""

    column: str
    n: int
    total: float | None
    scatter: float | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Target":
        value = F.col(column).cast("double")
        return cls(
            column,
            *df.agg(
                F.count(value), F.sum(value), F.var_pop(value) * F.count(value)
            ).first(),
        )


def line_fits(entries: DataFrame, feature_keys: list[str], target: Target) -> DataFrame:
    """Fit a univariate least-squares regression of the target on each non-constant feature.

    Returns n_nonzero, slope, intercept, correlation, r2 and f_score. The last three are null if
    the target is constant. `entries` must cover exactly the target's records.
    """
    x = F.col("value")
    y = F.col(target.column).cast("double")
    n = F.lit(float(target.n))
    n_nonzero = F.count("*")
    y_total = double(target.total)
    # Shift the target by its rounded mean. This keeps integer sums exact,
    # so features that explain the target equally well tie exactly.
    shift = F.round(F.try_divide(y_total, n))
    moments = entries.groupBy(*feature_keys).agg(
        n_nonzero.alias("n_nonzero"),
        (F.sum(x) / n).alias("mean"),
        _sum_squared_deviations(x, n).alias("sxx"),
        ((F.sum(x * (y - shift)) * n - F.sum(x) * (y_total - shift * n)) / n).alias(
            "sxy"
        ),
        ((n_nonzero < n) | (F.min(x) < F.max(x))).alias("varies"),
    )
    slope = F.try_divide("sxy", "sxx")
    r = clip(
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * double(target.scatter))),
        -1.0,
        1.0,
    )
    return moments.filter("varies").select(
        *feature_keys,
        "n_nonzero",
        slope.alias("slope"),
        (F.try_divide(y_total, n) - slope * F.col("mean")).alias("intercept"),
        r.alias("correlation"),
        (r * r).alias("r2"),
        F.when(r * r < PERFECT_FIT, r * r * (n - 2) / (1 - r * r)).alias("f_score"),
    )


def find_non_binary_features(entries: DataFrame, n_records: int) -> DataFrame:
    """Return the slots with more than two distinct values across `n_records` rows, with n_nonzero and max_value.

    Values are compared to nine decimal places, and a missing feature counts as 0. The minimum and
    maximum are therefore usually sufficient, which avoids shuffling distinct values. Only features
    present in every record need a scan for an intermediate value, and their number is bounded by
    the entries in a single record.
    """
    quantized = F.rint(F.col("value") * 1e9)
    summaries = entries.groupBy("slot").agg(
        F.count("*").alias("n_nonzero"),
        F.max("value").alias("max_value"),
        F.min(F.when(quantized != 0, quantized)).alias("low"),
        F.max(F.when(quantized != 0, quantized)).alias("high"),
        (F.count_if(quantized != 0) < n_records).alias("has_zero"),
    )
    candidates_df, stats = materialize_with_aggregates(
        summaries.filter("low < high"), all_have_zero=F.min("has_zero")
    )
    non_binary_df = candidates_df.filter("has_zero")
    if stats["all_have_zero"] is False:
        dense_entries = entries.join(
            F.broadcast(candidates_df.filter(~F.col("has_zero"))), "slot"
        )
        intermediate_entries = dense_entries.filter(
            (quantized > F.col("low")) & (quantized < F.col("high"))
        )
        non_binary_df = non_binary_df.unionByName(
            intermediate_entries.select(*candidates_df.columns).distinct()
        )
    return non_binary_df.select("slot", "n_nonzero", "max_value")


def describe_features(
    entries: DataFrame,
    catalog: DataFrame,
    group_col: str,
    group_sizes: Mapping[str, int],
) -> DataFrame:
    """Return n, mean, std, min, max and exact quartiles for each group and each feature in `catalog`.

    `group_sizes` gives the number of records in each group. A feature present in fewer than a quarter
    of them is 0 at every quartile, so only the remaining features are sorted. Their number is at most
    four times the average number of entries per record.
    """
    keys = [group_col, "slot"]
    x = F.col("value")
    n = F.col("n")
    n_nonzero = F.count("*")
    size_map = F.create_map(
        *[F.lit(item) for pair in group_sizes.items() for item in pair]
    ).cast("map<string,bigint>")
    implicit_zero = F.when(n_nonzero < n, 0.0)
    moments = entries.withColumn("n", size_map[F.col(group_col)]).groupBy(*keys, "n")
    moments = materialize(
        moments.agg(
            (n - n_nonzero).alias("zeros"),
            (F.sum(x) / n).alias("mean"),
            _sum_squared_deviations(x, n).alias("scatter"),
            F.least(F.min(x), implicit_zero).alias("min_value"),
            F.greatest(F.max(x), implicit_zero).alias("max_value"),
        )
    )
    frequent_df = moments.filter(F.col("zeros") * 4 <= n * 3)
    nonzero_df = entries.join(F.broadcast(frequent_df), keys, "left_semi").select(
        *keys, x, F.lit(1).alias("rows")
    )
    zeros_df = frequent_df.select(
        *keys, F.lit(0.0).alias("value"), F.col("zeros").alias("rows")
    )
    quartiles = Distribution.of(
        nonzero_df.unionByName(zeros_df), "value", keys, "rows"
    ).quantiles(**QUARTILES)

    features_df = catalog.select("*", F.explode(size_map).alias(group_col, "n"))
    summary_df = (
        features_df.join(moments.drop("n", "zeros"), keys, "left")
        .join(quartiles, keys, "left")
        .fillna(0.0)
    )
    return summary_df.withColumn(
        "std", F.sqrt(F.try_divide(F.col("scatter"), n - 1))
    ).drop("scatter")


def _sum_squared_deviations(value: Column, n_records: Column) -> Column:
    """Build an aggregate for the sum of squared deviations over `n_records` records, including implicit zeros."""
    n_nonzero = F.count("*").cast("double")
    return (
        F.var_pop(value) * n_nonzero
        + F.pow(F.avg(value), 2) * (n_nonzero * (n_records - n_nonzero)) / n_records
    )
