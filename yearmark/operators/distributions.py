"""Exact summaries of a numeric column: quantiles, box plot statistics, histograms and densities.

Each starts by counting rows per distinct value, which shrinks skewed groups before the shuffle.
Nulls are ignored. `weight` names an optional column of frequency weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from yearmark.functions.numeric import double, equal_width_bin, iqr_bounds
from yearmark.operators.ordering import GROUP, running_totals
from yearmark.runtime import create_local_dataframe, materialize_with_aggregates

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """The sorted frequency table of a column, per group.

    Spark's `percentile` collects a group's distinct values in one task. This table stores a
    cumulative count with each value instead, so a quantile is an ordinary aggregate.
    """

    table: DataFrame
    by: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> "Distribution":
        counts = _value_counts(df, column, by, weight)
        return cls(running_totals(counts, ["value"], F.col("rows"), by), tuple(by))

    def quantiles(self, **levels: float) -> DataFrame:
        """Return a linearly interpolated quantile for each named level, per group."""
        return self.table.groupBy(*self.by).agg(
            *[_quantile(p).alias(name) for name, p in levels.items()]
        )

    def describe(self) -> DataFrame:
        """Return n, mean, sample std, min_value, q1, median, q3 and max_value per group."""
        value = F.col("value").cast("double")
        frequency = F.col("rows")
        n = F.sum("rows")
        means = self.table.groupBy(GROUP).agg(
            (F.sum(value * frequency) / n).alias("mean")
        )
        sum_of_squares = F.sum(F.pow(value - F.col("mean"), 2) * frequency)
        return (
            self.table.join(means, GROUP)
            .groupBy(*self.by)
            .agg(
                F.coalesce(n, F.lit(0)).alias("n"),
                F.first("mean").alias("mean"),
                F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std"),
                F.min(value).alias("min_value"),
                *[_quantile(p).alias(name) for name, p in QUARTILES.items()],
                F.max(value).alias("max_value"),
            )
        )

    def box_stats(self) -> DataFrame:
        """Return n, quartiles, whiskers (the extremes within the IQR fences) and the outlier count per group."""
        value = F.col("value")
        quartiles = self.table.groupBy(GROUP).agg(
            *[_quantile(p).alias(name) for name, p in QUARTILES.items()]
        )
        is_inlier = value.between(*iqr_bounds(F.col("q1"), F.col("q3")))
        return (
            self.table.join(quartiles, GROUP)
            .groupBy(*self.by)
            .agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("n"),
                *[F.first(name).alias(name) for name in QUARTILES],
                F.min(F.when(is_inlier, value)).alias("whisker_low"),
                F.max(F.when(is_inlier, value)).alias("whisker_high"),
                F.coalesce(F.sum(F.when(~is_inlier, F.col("rows"))), F.lit(0)).alias(
                    "n_outliers"
                ),
            )
        )


def quantile(df: DataFrame, column: str, level: float) -> float | None:
    """Return an exact quantile of a column, or None if it has no non-null values."""
    return Distribution.of(df, column).quantiles(value=level).first().value


def outlier_fences(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Return a column's outlier bounds, Q1 - 1.5 * IQR and Q3 + 1.5 * IQR."""
    q1, q3 = Distribution.of(df, column).quantiles(q1=0.25, q3=0.75).first()
    return (None, None) if q1 is None else iqr_bounds(q1, q3)


def trim_below(df: DataFrame, column: str, level: float) -> DataFrame:
    """Keep the rows at or above a quantile of `column`, and add that quantile as `cutoff`."""
    cutoff = quantile(df, column, level)
    # Predicate pushdown only applies if the bound has the same type as the column.
    is_integral = cutoff is not None and isinstance(
        df.schema[column].dataType, IntegralType
    )
    return df.filter(
        F.col(column) >= (math.ceil(cutoff) if is_integral else cutoff)
    ).withColumn("cutoff", double(cutoff))


def histogram(
    df: DataFrame, column: str, bins: int, weight: str | None = None
) -> DataFrame:
    """Return counts and densities for equal-width bins over the column's range, including empty bins.

    The maximum value belongs to the last bin. A constant column gets a range of width 1.
    """
    spark = df.sparkSession
    counts, stats = materialize_with_aggregates(
        _value_counts(df, column, (), weight),
        low=F.min("value"),
        high=F.max("value"),
        n=F.sum("rows"),
    )
    if stats["n"] is None:
        return create_local_dataframe(
            spark,
            [],
            "bin int, bin_start double, bin_end double, n bigint, density double",
        )
    margin = 0.5 if stats["low"] == stats["high"] else 0.0
    low = stats["low"] - margin
    high = stats["high"] + margin
    bin_width = (high - low) / bins

    binned_counts = counts.select(
        equal_width_bin(F.col("value"), low, high, bins).alias("bin"), "rows"
    )
    zero_counts = create_local_dataframe(
        spark, [(index, 0) for index in range(bins)], "bin int, rows bigint"
    )
    totals = (
        binned_counts.unionByName(zero_counts)
        .groupBy("bin")
        .agg(F.sum("rows").alias("n"))
    )
    return totals.select(
        "bin",
        (F.col("bin") * bin_width + low).alias("bin_start"),
        ((F.col("bin") + 1) * bin_width + low).alias("bin_end"),
        "n",
        (F.col("n") / (bin_width * stats["n"])).alias("density"),
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    points: int = 200,
    weight: str | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group at `points` evenly spaced positions.

    The grid extends three bandwidths beyond the data, and the bandwidth follows Scott's rule.
    Groups with a single distinct value are omitted.
    """
    value = F.col("value").cast("double")
    frequency = F.col("rows")
    grouped_counts = _value_counts(df, column, by, weight).withColumn(
        GROUP, F.struct(*by) if by else F.lit(0)
    )
    counts, global_stats = materialize_with_aggregates(
        grouped_counts, centre=F.avg(value)
    )
    deviation = value - double(global_stats["centre"])
    n = F.sum(frequency)
    variance = F.try_divide(
        F.sum(deviation * deviation * frequency)
        - F.pow(F.sum(deviation * frequency), 2) / n,
        n - 1,
    )
    group_stats = counts.groupBy(GROUP).agg(
        n.alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.sqrt(variance) * F.pow(n, -0.2)).alias("bandwidth"),
    )

    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    x = (
        low
        - 3 * bandwidth
        + (high - low + 6 * bandwidth) * F.col("point") / (points - 1)
    )
    kernel = F.exp(-F.pow((F.col("x") - value) / bandwidth, 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        counts.join(group_stats.filter(high > low), GROUP)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", x)
        .groupBy(*by, "point")
        .agg(
            F.first("x").alias("x"),
            F.sum(kernel * frequency / F.col("n")).alias("density"),
        )
    )


def _quantile(level: float) -> Column:
    """Build an aggregate that interpolates between the two values around position level * (n - 1)."""
    # Scale positions to integers, so a quantile that falls on a value returns it without rounding error.
    numerator, denominator = Fraction(level).limit_denominator().as_integer_ratio()
    position = (F.col("_total") - 1) * numerator

    def get_value_at(scaled_position: Column) -> Column:
        return F.max(
            F.when(
                F.col("_before") * denominator <= scaled_position,
                F.col("value").cast("double"),
            )
        )

    lower = get_value_at(position)
    upper = get_value_at(position + (denominator - 1))
    return lower + (upper - lower) * F.max(position % denominator) / denominator


def _value_counts(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    non_null_df = df.filter(F.col(column).isNotNull())
    frequency = F.sum(weight) if weight else F.count("*")
    return (
        non_null_df.groupBy(*by, F.col(column).alias("value"))
        .agg(frequency.alias("rows"))
        .filter("rows > 0")
    )
