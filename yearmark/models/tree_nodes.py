"""Regression trees stored as a node table: linking nodes, routing rows to leaves, and pruning.

A node sends a row left if its value at feature index `slot` (0 if absent) is at most `threshold`.
`n` is the number of samples that reach the node, `value` is their mean label, and `gain` is the split's
reduction in squared error per training row. `part` identifies the task that built the node, and `crown`
marks the top-level nodes that lead to the per-task subtrees.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.functions.sparse import feature_parts
from yearmark.operators.linalg import Coordinates, as_lists, to_coordinates

NONE = -1
NODE_ID_BITS = 40
VALUES_PER_BATCH = 1 << 24
# Sentinel in the hash table of one-byte offsets: on overflow or hash collision, fall back to binary search.
UNLISTED = 255
# Rows that reach a leaf stay on it, and are dropped from the active set only after this many traversal steps.
STEPS_PER_BATCH = 4

SPLIT_COLUMNS = ("slot", "threshold", "left_node", "right_node", "gain")
NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "depth": pa.int32(),
        "n": pa.int64(),
        "value": pa.float64(),
    }
    | dict(
        zip(
            SPLIT_COLUMNS,
            (pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.float64()),
        )
    )
    | {"part": pa.int32(), "crown": pa.bool_()}
)


class PruningLimits(NamedTuple):
    """Limits that define a sub-forest: the first `trees` trees, each pruned to the remaining limits."""

    trees: float = math.inf
    max_depth: float = math.inf
    min_split: int = 2
    min_gain: float = 0.0
    max_leaves: float = math.inf


class Rows(Protocol):
    """A batch of `n` rows that can be routed to the leaves of a single tree."""

    n: int

    def leaves(self, tree: "Trees") -> np.ndarray: ...


class SparseRows:
    """`n` sparse rows with point lookups. A small hash table maps each slot to its offset within the row.

    Offsets are 1-based and 0 means absent, so most lookups of missing values end at the hash table.
    """

    def __init__(self, n: int, entries: Coordinates):
        row, slot, value = entries
        self.n = n
        self._mask = (1 << (8 * len(row) // max(n, 1)).bit_length()) - 1
        self._keys = np.append(row << 32 | slot, n << 32)
        self._values = np.append(np.nan_to_num(value), 0.0)
        self._starts, self._places = np.searchsorted(row, np.arange(n)) - 1, np.zeros(
            n * (self._mask + 1), np.uint8
        )
        buckets = (slot & self._mask) * n + row
        self._places[buckets] = offsets = np.minimum(
            np.arange(len(row)) - self._starts[row], UNLISTED
        ).astype(np.uint8)
        self._places[buckets[self._places[buckets] != offsets]] = UNLISTED

    @classmethod
    def of(cls, slots: pa.Array, values: pa.Array) -> "SparseRows":
        return cls(len(slots), to_coordinates(slots, values))

    def leaves(self, tree: "Trees") -> np.ndarray:
        """Return the leaf index of each row in a single tree."""
        leaf_idx = np.zeros(self.n, np.intp)
        active = np.arange(self.n)
        current = np.zeros(self.n, np.intp)
        is_split = tree.children[:, 0] != NONE
        slots = tree.slot.astype(np.int64)
        next_node = np.where(
            is_split[:, None], tree.children, np.arange(len(slots))[:, None]
        ).ravel()
        bucket_starts = (slots & self._mask) * self.n
        num_steps = min(STEPS_PER_BATCH, tree.depth.max())
        default_child = next_node.take(2 * np.arange(len(slots)) + (tree.threshold < 0))
        while len(unfinished := np.flatnonzero(is_split.take(current))):
            active = active.take(unfinished)
            current = current.take(unfinished)
            for _ in range(num_steps):
                offsets = self._places.take(bucket_starts.take(current) + active)
                hits = np.flatnonzero(offsets != 0)
                nodes = current.take(hits)
                current = default_child.take(current)
                values = self._find(
                    active.take(hits), slots.take(nodes), offsets.take(hits)
                )
                current[hits] = next_node.take(
                    2 * nodes + (values > tree.threshold.take(nodes))
                )
            leaf_idx[active] = current
        return leaf_idx

    def _find(
        self, row: np.ndarray, slot: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Look up the value of each (row, slot) pair, given the `offsets` from the hash table."""
        keys = row << 32 | slot
        idx = self._starts.take(row) + offsets
        fallback = np.flatnonzero(offsets == UNLISTED)
        idx[fallback] = np.searchsorted(self._keys, keys[fallback])
        return self._values.take(idx) * (self._keys.take(idx) == keys)


@dataclass(frozen=True)
class Trees:
    """In-memory node arrays, ordered by tree with each root first. Traversal stops where children are absent."""

    tree: np.ndarray
    depth: np.ndarray
    n: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    part: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "Trees":
        """Build linked trees from `NODE_SCHEMA` rows, deduplicating the nodes."""
        nodes = sort_nodes(nodes)
        keys = _keys(nodes, "node")
        child_keys = np.column_stack(
            [_keys(nodes, "left_node"), _keys(nodes, "right_node")]
        )
        idx = np.searchsorted(keys, child_keys).clip(max=len(keys) - 1)
        children = np.where(
            (keys[idx] == child_keys).all(axis=1, keepdims=True), idx, NONE
        ).astype(np.int32)
        return cls(
            *(
                nodes[field.name].fill_null(NONE).to_numpy()
                for field in fields(cls)[:-1]
            ),
            children,
        )

    def __iter__(self) -> Iterator["Trees"]:
        """Yield each tree as a separate `Trees` instance."""
        for start, stop in pairwise(
            [*np.flatnonzero(self.depth == 0).tolist(), len(self.tree)]
        ):
            tree = Trees(*(column[start:stop] for column in vars(self).values()))
            yield replace(tree, children=np.maximum(tree.children - start, NONE))

    def outputs(self, rows: Rows) -> Iterator[np.ndarray]:
        """Yield each tree's predictions for the rows."""
        return (tree.value[tree.leaves(rows)] for tree in self)

    def leaves(self, rows: Rows) -> np.ndarray:
        """Return the leaf index of each row in a single tree."""
        return rows.leaves(self)

    def totals(
        self,
        rows: SparseRows,
        prunings: Sequence[PruningLimits],
        step: float,
        part: int | None = None,
    ) -> np.ndarray:
        """Sum the predictions per row and pruning in integer units of `step`, using only leaves in `part` if given."""
        tree_counts, count_idx = np.unique(
            [pruning.trees for pruning in prunings], return_inverse=True
        )
        limits, limit_idx = np.unique(
            [pruning[1:] for pruning in prunings], axis=0, return_inverse=True
        )
        sums = np.zeros((len(tree_counts) + 1, rows.n, len(limits)), np.int64)
        for tree in (
            tree for tree in self if part is None or (tree.part == part).any()
        ):
            leaves = tree.leaves(rows)
            scaled = np.rint(tree.value / step).astype(np.int64)
            idx = (
                slice(None)
                if part is None
                else np.flatnonzero(tree.part[leaves] == part)
            )
            sums[
                np.searchsorted(tree_counts, tree.tree[0], side="right"), idx
            ] += scaled[tree.stops(leaves[idx], limits)]
        return np.cumsum(sums, axis=0)[count_idx, :, limit_idx].T

    def with_totals(
        self, df: DataFrame, prunings: Sequence[PruningLimits], step: float
    ) -> DataFrame:
        """Add each row's `totals` as the array column `_totals`, without a shuffle."""

        @F.arrow_udf("array<bigint>")
        def sum_predictions(slots: pa.Array, values: pa.Array) -> pa.Array:
            return as_lists(self.totals(SparseRows.of(slots, values), prunings, step))

        return df.withColumn("_totals", sum_predictions(*feature_parts(df)))

    def gain_shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots with positive gain and their importances: gain normalized per tree, summed over trees."""
        tree, slot, gain = (
            column[self.gain > 0] for column in (self.tree, self.slot, self.gain)
        )
        slots, slot_idx = np.unique(slot, return_inverse=True)
        return slots, np.bincount(slot_idx, gain / np.bincount(tree, gain)[tree])

    def stops(self, nodes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return where the paths to `nodes` of a single tree end under each of `limits` (prunings without `trees`).

        In depth-first order, a path ends at the last retained node at or before its target.
        """
        if (limits == PruningLimits()[1:]).all():
            return nodes[:, None]
        levels = list(self._levels())
        min_path_gain = self.gain.copy()
        subtree_sizes = np.ones(len(self.n), np.int64)
        rank = np.zeros(len(self.n), np.int64)
        for parents, children in reversed(levels):
            np.add.at(subtree_sizes, parents, subtree_sizes[children])
        node_by_rank = np.zeros(len(self.n), np.int32)
        for parents, children in levels:
            min_path_gain[children], rank[children] = (
                np.minimum(min_path_gain[children], min_path_gain[parents]),
                rank[parents] + 1,
            )
            rank[children[1::2]] += subtree_sizes[children[::2]]
            node_by_rank[rank[children]] = children
        target_ranks, target_idx = np.unique(rank[nodes], return_inverse=True)
        stop_nodes = np.empty((len(limits), len(target_ranks)), np.int32)
        for ends, (max_depth, min_split, min_gain, max_leaves) in zip(
            stop_nodes, limits
        ):
            can_split = (
                (self.depth < max_depth)
                & (self.n >= min_split)
                & (min_path_gain >= max(min_gain, 0))
            )
            splits = (
                np.flatnonzero(can_split)
                if max_leaves == math.inf
                else self._best_first(can_split, max_leaves)
            )
            children = self.children.take(splits, axis=0)
            retained = np.sort(np.append(0, rank[children[children != NONE]]))
            ends[:] = node_by_rank[retained].repeat(
                np.diff(target_ranks.searchsorted(retained), append=len(target_ranks))
            )
        return np.ascontiguousarray(stop_nodes.T).take(target_idx, axis=0)

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned (parents, children) arrays for each level, from the root down."""
        children = np.zeros(1, np.int32)
        while len(parents := children[self.children[children, 0] != NONE]):
            children = self.children[parents].ravel()
            yield np.repeat(parents, 2), children

    def _best_first(self, can_split: np.ndarray, max_leaves: float) -> np.ndarray:
        """Return the eligible nodes split by best-first growth until the tree has `max_leaves` leaves."""
        heap = [(0.0, 0)] if can_split[0] else []
        splits = []
        while heap and len(splits) + 1 < max_leaves:
            splits.append(heapq.heappop(heap)[1])
            for child in self.children[splits[-1]].tolist():
                if child != NONE and can_split[child]:
                    heapq.heappush(heap, (-self.gain.item(child), child))
        return np.array(splits, np.intp)


def sort_nodes(nodes: pa.Table) -> pa.Table:
    """Deduplicate nodes and sort them by tree and node ID, which puts parents before their children."""
    return nodes.take(np.unique(_keys(nodes, "node"), return_index=True)[1])


def filter_reachable_nodes(
    nodes: pa.Table, prunings: Sequence[PruningLimits]
) -> pa.Table:
    """Return the nodes that remain reachable under at least one of the prunings."""
    limits = np.unique([pruning[1:] for pruning in prunings], axis=0)
    reachable_masks = []
    for tree in Trees.of(nodes):
        node_idx = np.arange(len(tree.n))
        reachable_masks.append(
            (tree.stops(node_idx, limits) == node_idx[:, None]).any(axis=1)
        )
    return sort_nodes(nodes).filter(np.concatenate(reachable_masks))


def prune_trees(nodes: pa.Table, pruning: PruningLimits) -> pa.Table:
    """Prune each tree to the given limits, setting the split columns of its leaves to null."""
    pruned = filter_reachable_nodes(nodes, [pruning])
    is_leaf = Trees.of(pruned).children[:, 0] == NONE
    return pa.table(
        {
            c: pc.if_else(is_leaf, None, pruned[c]) if c in SPLIT_COLUMNS else pruned[c]
            for c in NODE_SCHEMA.names
        }
    )


def _keys(nodes: pa.Table, column: str) -> np.ndarray:
    return (
        nodes["tree"].to_numpy().astype(np.int64) << NODE_ID_BITS
        | nodes[column].fill_null(NONE).to_numpy()
    )
