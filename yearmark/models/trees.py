"""Regression trees, random forests and gradient boosting over all sparse features, however rare.

MLlib's trees store rows densely, which is infeasible with an uncapped vocabulary. These estimators
use only the non-zero entries. Random sampling is based on hashes of rows and nodes, so training
is deterministic regardless of partitioning or task retries.
"""

import math
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.lists import constant_array
from yearmark.functions.numeric import clip, double
from yearmark.functions.sparse import vector_width
from yearmark.models.tree_growth import Goal, grow_trees, next_power_of_two
from yearmark.models.tree_nodes import PruningLimits, Rows, Trees, prune_trees
from yearmark.models.tree_rows import TrainingRows
from yearmark.models.tree_splits import FeatureQuantizer, SplitRules
from yearmark.models.tree_table import TreeTable
from yearmark.runtime import Limit, map_concurrently
from yearmark.stages import Stage

# Tree outputs are summed as fixed-point integers with this many bits, so the sum is order-independent.
VALUE_DIGITS = 44


@dataclass(eq=False, kw_only=True)
class TreeSettings(Stage, Estimator):
    """Base class with the hyperparameters and fitting logic shared by all tree estimators.

    A `max_depth` of -1 means no limit. A node needs `min_split` rows to be split, a leaf holds at least
    `min_leaf` rows, and a split must reduce the squared error by `min_gain` per training row. Feature values
    are quantized to `value_bits` mantissa bits: 4 gives 16 bins per power of two, and the maximum is 20.
    `weight` names an optional row weight column. `only` restricts the trees to (start, stop) slot ranges.
    """

    max_depth: int = 16
    min_split: int = 2
    min_leaf: int = 1
    min_gain: float = 0.0
    value_bits: int = 4
    weight: str | None = None
    only: Sequence[tuple[int, int]] | None = None
    seed: int = 0

    def within(self, ranges: Iterable[range]) -> Self:
        """Return a copy restricted to the given non-overlapping slot ranges, without rewriting any rows."""
        return replace(
            self, only=sorted((span.start, span.stop) for span in ranges if span)
        )

    def among(self, slots: Iterable[int]) -> Self:
        """Return a copy restricted to the given slots."""
        return self.within(range(slot, slot + 1) for slot in slots)

    def without(self, slots: Iterable[int], n_features: int) -> Self:
        """Return a copy that uses all `n_features` slots except the given ones."""
        excluded = sorted(slots)
        return self.within(
            range(lower + 1, upper)
            for lower, upper in zip([-1, *excluded], [*excluded, n_features])
        )

    @property
    def depth_limit(self) -> float:
        return _resolve_limit(self.max_depth)

    def features_per_split(self, n_features: int) -> int:
        return n_features

    @abstractmethod
    def fit_rows(self, data: TrainingRows, rules: SplitRules) -> Model:
        """Fit a model to the quantized training rows."""

    @contextmanager
    def fitter(self, dataset: DataFrame) -> Iterator[Callable[["TreeSettings"], Model]]:
        """Yield a function equivalent to `estimator.fit(dataset)` that reuses the quantized rows across calls.

        Estimators may be restricted to any slots, but must have the same `value_bits` and `weight` as this one.
        """

        def fit(estimator: TreeSettings) -> Model:
            if (estimator.value_bits, estimator.weight) != (
                self.value_bits,
                self.weight,
            ):
                raise ValueError(
                    "learners that share their rows need the same value_bits and weight"
                )
            with shared_rows.confined(estimator._coding(dataset)) as data:
                return estimator._fit_coded(data)

        with replace(self, only=None)._shared_rows(dataset) as shared_rows:
            yield fit

    def fit_subsets(self, dataset: DataFrame, subsets: Sequence[Column]) -> list[Model]:
        """Fit one model per row subset. Equivalent to separate fits, but quantizes the rows only once."""

        def fit_subset(index: int) -> Model:
            with shared_rows.subset(index) as data:
                return self._fit_coded(data)

        with self._shared_rows(dataset, subsets) as shared_rows:
            return map_concurrently(
                dataset.sparkSession, fit_subset, range(len(subsets))
            )

    @contextmanager
    def _shared_rows(
        self, dataset: DataFrame, subsets: Sequence[Column] = ()
    ) -> Iterator[TrainingRows]:
        with TrainingRows.of(
            dataset, self._coding(dataset), self.weight, subsets
        ) as shared_rows:
            # Populate the cache first, or concurrent fits would each quantize the uncached blocks.
            shared_rows.blocks.count()
            yield shared_rows

    def _fit(self, dataset: DataFrame) -> Model:
        with TrainingRows.of(dataset, self._coding(dataset), self.weight) as data:
            return self._fit_coded(data)

    def _fit_coded(self, data: TrainingRows) -> Model:
        quantizer = data.coding
        limits = (self.depth_limit, self.min_split, self.min_leaf, self.min_gain)
        return self.fit_rows(
            data,
            SplitRules(
                quantizer, self.features_per_split(quantizer.width), *limits, self.seed
            ),
        )

    def _coding(self, dataset: DataFrame) -> FeatureQuantizer:
        ranges = [(0, vector_width(dataset))] if self.only is None else self.only
        return FeatureQuantizer(
            np.array(ranges, np.int64).reshape(-1, 2), self.value_bits
        )


@dataclass(eq=False, kw_only=True)
class Forest(TreeSettings):
    """A random forest. With `bootstrap`, each tree samples as many rows as the dataset has, with replacement.

    `split_features` is 'all', 'sqrt', 'log2', 'onethird' or a fraction such as '0.1'. Unless `max_leaves`
    is -1, splits are chosen best-first until a tree has that many leaves. Nodes are stored in a
    `TreeTable` if they exceed the node limit or `as_table` is set.
    """

    trees: int = 100
    split_features: str = "onethird"
    max_leaves: int = -1
    bootstrap: bool = True
    as_table: bool = False

    @classmethod
    def around(cls, forests: Sequence["Forest"]) -> "Forest":
        """Return a forest that can be pruned to each of `forests` by its `cut`. All must share one `family`."""
        max_depth = max(forest.depth_limit for forest in forests)
        limits = {
            name: min(getattr(forest, name) for forest in forests)
            for name in ("min_split", "min_gain")
        }
        max_trees = max(forest.trees for forest in forests)
        return replace(
            forests[0],
            trees=max_trees,
            max_depth=max_depth if max_depth < math.inf else -1,
            max_leaves=-1,
            **limits
        )

    @property
    def family(self) -> str:
        """A key for the hyperparameters that determine the best split. The others only control pruning."""
        return repr(replace(self, **dict.fromkeys(PruningLimits._fields)))

    @property
    def cut(self) -> PruningLimits:
        return PruningLimits(
            self.trees,
            _resolve_limit(self.max_depth),
            self.min_split,
            self.min_gain,
            _resolve_limit(self.max_leaves),
        )

    @property
    def depth_limit(self) -> float:
        return min(_resolve_limit(self.max_depth), _resolve_limit(self.max_leaves) - 1)

    def features_per_split(self, n_features: int) -> int:
        strategies = {
            "all": n_features,
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features or 1),
            "onethird": n_features / 3,
        }
        count = (
            strategies[self.split_features]
            if self.split_features in strategies
            else float(self.split_features) * n_features
        )
        return max(1, math.ceil(count))

    def fit_rows(self, data: TrainingRows, rules: SplitRules) -> "TreeModel":
        if not data.n:
            return TreeModel(None)
        spark = data.blocks.sparkSession
        max_in_memory_nodes = 0 if self.as_table else Limit.TREE_NODES.of(spark)
        nodes = grow_trees(
            data,
            Goal.of(data),
            rules,
            range(self.trees),
            self.bootstrap,
            max_in_memory_nodes,
        )
        if self.max_leaves >= 0:
            nodes = prune_trees(
                nodes.leading(self.cut) if isinstance(nodes, TreeTable) else nodes,
                self.cut,
            )
            nodes = (
                TreeTable(spark.createDataFrame(nodes), self.trees, self.trees)
                if self.as_table
                else nodes
            )
        trees = nodes if isinstance(nodes, TreeTable) else Trees.of(nodes)
        return TreeModel(
            trees, _value_step(data), 1 / self.trees, 0.0, (data.low, data.high)
        )


@dataclass(eq=False, kw_only=True)
class Tree(Forest):
    """A single regression tree."""

    trees: int = 1
    split_features: str = "all"
    bootstrap: bool = False
    min_leaf: int = 5


@dataclass(eq=False, kw_only=True)
class Boosting(TreeSettings):
    """Gradient-boosted trees with squared loss, initialized with the mean label."""

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1

    def fit_rows(self, data: TrainingRows, rules: SplitRules) -> "TreeModel":
        if not data.n:
            return TreeModel(None)
        baseline = data.mean
        rate = self.learning_rate
        node_tables = []
        goal = Goal(baseline, data.high - data.low, data.heaviest)
        for iteration in range(self.trees):
            node_tables.append(
                grow_trees(data, goal, rules, range(iteration, iteration + 1))
            )
            tree = Trees.of(node_tables[-1])

            # Each tree is fitted to the baseline plus the residuals of the previous trees.
            def update_residuals(
                rows: Rows, labels: np.ndarray, weights: np.ndarray, tree: Trees = tree
            ) -> tuple:
                return labels - rate * (next(tree.outputs(rows)) - baseline), weights

            goal = replace(
                goal, reach=goal.reach + rate * np.abs(tree.value - baseline).max()
            )
            data = (
                data.changed(update_residuals) if iteration + 1 < self.trees else data
            )
        return TreeModel(
            Trees.of(pa.concat_tables(node_tables)),
            _value_step(data),
            rate,
            baseline * (1 - rate * self.trees),
        )


@dataclass(eq=False, repr=False)
class TreeModel(Stage, Model):
    """A model that predicts `offset` plus `factor` times the summed tree outputs, clipped to `bounds`.

    Predictions are null if the training set was empty.
    """

    trees: Trees | TreeTable | None
    step: float = 1.0
    factor: float = 1.0
    offset: float = 0.0
    bounds: tuple = (None, None)

    @cached_property
    def importances(self) -> dict[int, float]:
        """Feature importances: each used slot's fraction of the squared error reduction, averaged over the trees."""
        if self.trees is None:
            return {}
        slots, shares = self.trees.gain_shares()
        return dict(zip(slots.tolist(), (shares / max(1.0, shares.sum())).tolist()))

    def predict_cuts(
        self, dataset: DataFrame, pruning_limits: Sequence[PruningLimits]
    ) -> DataFrame:
        """Add `predictions`, with one prediction per pruned forest, traversing each tree only once."""
        if self.trees is None:
            return dataset.withColumn(
                "predictions", F.array_repeat(double(None), len(pruning_limits))
            )
        scales = constant_array(
            [self.step * (1 / limits.trees) for limits in pruning_limits], "double"
        )
        means = F.zip_with(
            "_totals", scales, lambda total, scale: clip(total * scale, *self.bounds)
        )
        return (
            self.trees.with_totals(dataset, pruning_limits, self.step)
            .withColumn("predictions", means)
            .drop("_totals")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.trees is None:
            return dataset.withColumn("prediction", double(None))
        prediction = clip(
            F.col("_totals")[0] * (self.step * self.factor) + self.offset, *self.bounds
        )
        return (
            self.trees.with_totals(dataset, [PruningLimits()], self.step)
            .withColumn("prediction", prediction)
            .drop("_totals")
        )


def _resolve_limit(limit: int) -> float:
    return math.inf if limit < 0 else limit


def _value_step(data: TrainingRows) -> float:
    return next_power_of_two(max(abs(data.low), abs(data.high))) / 2**VALUE_DIGITS
