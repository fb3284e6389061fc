"""Weights of one or more linear functions, stored in memory up to the model size limit and as a table above it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.functions.sparse import explode_features, feature_parts
from yearmark.operators.linalg import as_lists, to_coordinates, dot_products
from yearmark.operators.lookup import Lookup
from yearmark.operators.relational import join_blocks
from yearmark.runtime import Limit, with_row_ids


@dataclass(frozen=True)
class InlineWeights:
    """An in-memory weight matrix with one row per function and one column per slot."""

    matrix: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a (slot, weights) DataFrame with one weight per function."""
        slots = np.arange(self.matrix.shape[1], dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"slot": slots, "weights": as_lists(self.matrix.T)})
        )

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add `_scores`, each function's weighted sum of the row's features."""
        matrix = self.matrix

        @F.arrow_udf("array<double>")
        def compute_scores(slots: pa.Array, values: pa.Array) -> pa.Array:
            return as_lists(
                dot_products(to_coordinates(slots, values), len(slots), matrix)
            )

        return df.withColumn("_scores", compute_scores(*feature_parts(df)))


@dataclass(frozen=True)
class TableWeights:
    """A lookup table of `weights` by slot for `functions` linear functions. Missing slots have zero weight."""

    lookup: Lookup
    functions: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a (slot, weights) DataFrame with one weight per function."""
        return self.lookup.table.select("slot", "weights")

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add `_scores`, each function's weighted sum of the row's features."""
        indexed_df = with_row_ids(df)
        weighted_df = self.lookup.attach(
            indexed_df.select("_row", explode_features(df)), "weights"
        )
        weighted_sums = [
            F.sum(F.col("value") * F.col("weights")[i]) for i in range(self.functions)
        ]
        scores_df = weighted_df.groupBy("_row").agg(
            F.array(*weighted_sums).alias("_scores")
        )
        zeros = F.array_repeat(F.lit(0.0), self.functions)
        joined_df = join_blocks([indexed_df, scores_df], ["_row"], "left").drop("_row")
        return joined_df.withColumn("_scores", F.coalesce("_scores", zeros))


FeatureWeights = InlineWeights | TableWeights


def store_weights(
    weights_df: DataFrame, n_functions: int, n_features: int
) -> FeatureWeights:
    """Collect (slot, uses, weights) rows into memory, or build a lookup table if they exceed the model size limit."""
    if n_functions * n_features > Limit.MODEL_VALUES.of(weights_df.sparkSession):
        return TableWeights(Lookup.of(weights_df, "slot", "uses"), n_functions)
    arrow_table = weights_df.toArrow()
    matrix = np.zeros((n_functions, n_features))
    weights = arrow_table["weights"].combine_chunks().flatten().to_numpy()
    matrix[:, arrow_table["slot"].to_numpy()] = weights.reshape(-1, n_functions).T
    return InlineWeights(matrix)
