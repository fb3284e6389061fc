"""Regression metrics as aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_absolute_error(
    prediction_col: str = "prediction", where: Column | None = None
) -> Column:
    abs_error = F.abs(F.col("label") - F.col(prediction_col))
    return F.avg(abs_error if where is None else F.when(where, abs_error))


def r_squared(prediction_col: str = "prediction") -> Column:
    """Return the coefficient of determination. For a constant label, this is 1 if predictions are exact, else 0."""
    mse = F.avg(F.pow(F.col("label") - F.col(prediction_col), 2))
    return F.coalesce(
        1 - F.try_divide(mse, F.var_pop("label")), (mse == 0).cast("double")
    )
