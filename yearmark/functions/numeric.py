"""Numeric column expressions. All of them propagate nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Column | float | None

IQR_MULTIPLIER = 1.5


def double(value: float | None) -> Column:
    """Return a literal of type double, even when `value` is None."""
    return F.lit(value).cast("double")


def clip(value: Column, low: Bound, high: Bound) -> Column:
    """Clamp a value to a range. Avoids `greatest` and `least`, which would replace a null with a bound."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_up(value: Column) -> Column:
    return F.floor(value + 0.5).cast("double")


def equal_width_bin(
    value: Column, low: float | None, high: float | None, n_bins: int
) -> Column:
    """Return a value's zero-based bin index among `n_bins` equal-width bins.

    Values on an inner edge go to the higher bin, and out-of-range values go to the first or last bin.
    Multiplying before dividing keeps the edges exact for integers.
    """
    if low == high:
        return F.when(value.isNotNull(), 0)
    position = (value.cast("double") - float(low)) * n_bins / float(high - low)
    return F.floor(clip(position, 0, n_bins - 1)).cast("int")


def iqr_bounds(q1: Column | float, q3: Column | float) -> tuple:
    """Return the lower and upper outlier bounds based on the interquartile range."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def parse_year(text: Column) -> Column:
    """Parse exactly four ASCII digits as an integer; return null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def log_target(value: Column) -> Column:
    """Return ln(1 + value), or null for negative values. The inverse is `expm1`."""
    return F.when(value >= 0, F.log1p(value))


def shifted_log(value: Column, min_value: float | None) -> Column:
    """Return ln(value - min_value + 1), which spreads out the low end of a range."""
    return F.log1p(value - double(min_value))


def invert_shifted_log(value: Column, min_value: float | None) -> Column:
    return F.expm1(value) + double(min_value)


def rescale(value: Column, centre: float, low: float, high: float) -> Column:
    """Subtract `centre` and divide by the width of the range."""
    return (value - double(centre)) / (high - low)
