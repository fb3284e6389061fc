"""Feature selection by slot on the `features` vector."""

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.sparse import (
    explode_features,
    width_metadata,
    with_mllib_vector,
)
from yearmark.runtime import Limit


def find_slots_having(df: DataFrame, condition: Column) -> np.ndarray:
    """Return the slots whose non-zero entries satisfy an aggregate condition, in ascending order.

    `condition` can reference `value` and the columns of `df`.
    """
    limit = Limit.MODEL_VALUES.of(df.sparkSession)
    entries = df.select("*", explode_features(df)).filter(F.col("value") != 0)
    selected_df = (
        entries.groupBy("slot")
        .agg(condition.alias("passes"))
        .filter("passes")
        .select("slot")
    )
    slots = selected_df.limit(limit + 1).toArrow()["slot"].to_numpy()
    if len(slots) > limit:
        raise ValueError(
            f"more features qualify than {Limit.MODEL_VALUES.setting} allows"
        )
    return np.sort(slots)


def slice_features(
    df: DataFrame, slots: np.ndarray, output_col: str = "features"
) -> DataFrame:
    """Slice the given slots from `features` into the vector column `output_col`, reindexed from 0."""
    slicer = VectorSlicer(
        indices=slots.tolist(), inputCol="features", outputCol="_sliced"
    )
    sliced_df = slicer.transform(with_mllib_vector(df))
    # Replace VectorSlicer's per-slot column metadata, which every downstream step would otherwise parse again.
    sliced_vector = F.col("_sliced").alias(
        output_col, metadata=width_metadata(len(slots))
    )
    return sliced_df.select(*df.drop(output_col).columns, sliced_vector)
