"""Equal-width binning for numeric columns and sparse matrix features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.numeric import equal_width_bin
from yearmark.operators.lookup import Lookup
from yearmark.stages import Stage


@dataclass(eq=False)
class UniformBins(Stage, Estimator):
    """Learns each column's range for binning. Use a `CategoryBlock` to one-hot encode the resulting bin columns."""

    columns: Sequence[str]
    bins: int = 20

    def _fit(self, dataset: DataFrame) -> "UniformBinsModel":
        ranges = dataset.agg(
            *[F.array(F.min(name), F.max(name)) for name in self.columns]
        ).first()
        return UniformBinsModel(
            tuple((name, *bounds) for name, bounds in zip(self.columns, ranges)),
            self.bins,
        )


@dataclass(eq=False)
class UniformBinsModel(Stage, Model):
    """Adds `<column>_bin` for each (column, low, high). Out-of-range values are clipped to the first or last bin."""

    ranges: tuple[tuple, ...]
    bins: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                f"{name}_bin": equal_width_bin(F.col(name), low, high, self.bins)
                for name, low, high in self.ranges
            }
        )


def bin_entries(entries: DataFrame, n_rows: int, n_bins: int = 20) -> DataFrame:
    """Bin every feature of a sparse matrix with `n_rows` rows, given as one (slot, value) row per non-zero entry.

    A feature's range includes its implicit zeros, but no entries are added for them. Instead, each
    entry gets its own `bin` and its feature's `zero_bin`, which is null if the feature is non-zero in every row.
    """
    implicit_zero = F.when(F.count("*") < n_rows, 0.0)
    ranges = entries.groupBy("slot").agg(
        F.count("*").alias("uses"),
        implicit_zero.alias("_zero"),
        F.least(F.min("value"), implicit_zero).alias("_low"),
        F.greatest(F.max("value"), implicit_zero).alias("_high"),
    )

    def assign_bin(column: str) -> Column:
        position = F.try_divide(
            n_bins * (F.col(column) - F.col("_low")), F.col("_high") - F.col("_low")
        )
        # Round first so that floating-point error does not put a boundary value in the lower bin.
        bin_index = F.floor(F.rint(F.coalesce(position, F.lit(0.0)) * 1e9) / 1e9)
        return F.when(
            F.col(column).isNotNull(), F.least(bin_index, F.lit(n_bins - 1))
        ).cast("int")

    joined_df = Lookup.of(ranges, "slot", "uses").attach(
        entries, "_zero", "_low", "_high"
    )
    return joined_df.select(
        *entries.columns,
        assign_bin("value").alias("bin"),
        assign_bin("_zero").alias("zero_bin"),
    )
