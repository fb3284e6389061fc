"""AdaBoost.R2 with linear loss (Drucker, 1997)."""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.lists import constant_array
from yearmark.functions.numeric import double
from yearmark.functions.sparse import feature_parts
from yearmark.models.tree_growth import Goal, grow_trees
from yearmark.models.tree_nodes import Rows, SparseRows, Trees
from yearmark.models.tree_rows import Block, InvertedIndex, TrainingRows
from yearmark.models.tree_splits import SplitRules
from yearmark.models.trees import TreeSettings
from yearmark.operators.linalg import as_lists
from yearmark.operators.parcels import collect_messages
from yearmark.stages import Stage


@dataclass(eq=False, kw_only=True)
class AdaBoost(TreeSettings):
    """Fits up to `trees` trees, each giving more weight to the rows where the previous tree had larger errors.

    Training stops early when a tree's weighted loss is zero or reaches 0.5.
    """

    trees: int = 50
    max_depth: int = 3

    def fit_rows(self, data: TrainingRows, rules: SplitRules) -> "AdaBoostModel":
        trees = []
        tree_weights = []
        max_weight = data.heaviest
        while data.n and len(trees) < self.trees:
            objective = replace(Goal.of(data), heaviest=max_weight)
            tree = Trees.of(
                grow_trees(data, objective, rules, range(len(trees), len(trees) + 1))
            )
            max_error, mean_error, max_weight = _compute_error_stats(tree, data)
            loss = mean_error / max_error if max_error else 0.0
            if loss == 0 or (loss >= 0.5 and not trees):
                return AdaBoostModel((*trees, tree), (*tree_weights, 1.0))
            if loss >= 0.5:
                break
            beta = loss / (1 - loss)
            trees.append(tree)
            tree_weights.append(-math.log(beta))
            data = data.changed(partial(_update_sample_weights, tree, max_error, beta))
        return AdaBoostModel(tuple(trees), tuple(tree_weights))


def _compute_error_stats(tree: Trees, data: TrainingRows) -> tuple[float, float, float]:
    """Return a tree's maximum absolute error, its weighted mean absolute error, and the maximum sample weight."""

    def compute_block_stats(
        block: Block, rows: InvertedIndex
    ) -> list[tuple[int, tuple]]:
        errors = np.abs(block.labels - next(tree.outputs(rows)))[rows.of_rank]
        weights = block.weights[rows.of_rank]
        return [(0, (errors.max(), errors @ weights, weights.sum(), weights.max()))]

    max_errors, weighted_errors, weight_sums, max_weights = zip(
        *collect_messages(data.send(compute_block_stats))
    )
    return (
        float(max(max_errors)),
        math.fsum(weighted_errors) / math.fsum(weight_sums),
        float(max(max_weights)),
    )


def _update_sample_weights(
    tree: Trees,
    worst: float,
    shrink: float,
    rows: Rows,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    return labels, weights * shrink ** (
        1 - np.abs(labels - next(tree.outputs(rows))) / worst
    )


@dataclass(eq=False, repr=False)
class AdaBoostModel(Stage, Model):
    """Adds `tree_predictions` and predicts their weighted median, using `votes` as the tree weights."""

    trees: tuple[Trees, ...]
    votes: tuple[float, ...]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @F.arrow_udf("array<double>")
        def predict_per_tree(indices: pa.Array, values: pa.Array) -> pa.Array:
            rows = SparseRows.of(indices, values)
            return as_lists(
                np.array([next(tree.outputs(rows)) for tree in trees])
                .reshape(len(trees), rows.n)
                .T
            )

        predictions_df = dataset.withColumn(
            "tree_predictions", predict_per_tree(*feature_parts(dataset))
        )
        return predictions_df.withColumn(
            "prediction", weighted_median(F.col("tree_predictions"), self.votes)
        )


def weighted_median(values: Column, weights: tuple[float, ...]) -> Column:
    """Return the first of a row's sorted `values` whose cumulative weight reaches half the total weight."""
    pairs = F.arrays_zip(
        values.alias("value"), constant_array(weights, "double").alias("weight")
    )

    def accumulate_weight(acc: Column, pair: Column) -> Column:
        updated = F.struct(
            pair["value"].alias("value"),
            (acc["weight"] + pair["weight"]).alias("weight"),
        )
        return F.when(acc["weight"] < sum(weights) / 2, updated).otherwise(acc)

    initial = F.struct(double(None).alias("value"), F.lit(0.0).alias("weight"))
    return F.aggregate(F.sort_array(pairs), initial, accumulate_weight)["value"]
