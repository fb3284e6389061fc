"""Split finding for regression trees over sparse rows.

Only non-zero values are processed. Each is encoded as one integer code that sorts by feature,
sign and magnitude. A split test is also a code: a row passes if it has an equal or higher code
with the same feature and sign. All other rows fail, including those whose value is zero.

A set of rows is aggregated into three integers: count, weight and weighted label. Integer sums
are independent of summation order, so the same rows always produce the same trees.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from yearmark.models.tree_nodes import NODE_ID_BITS, NODE_SCHEMA, NONE, SPLIT_COLUMNS

COUNT, WEIGHT, LABEL = range(3)
SIZE_BITS = 31
MANTISSA_BITS = 52
FINEST_VALUE_BITS = 20
FEATURE_SHIFT = SIZE_BITS + 1
# Rounding offset as a fraction of a quantization step. It is irrational so that no round value lands on a threshold.
ROUNDING_POINT = 2**0.5 - 1
STRIDES = 1024


@dataclass(frozen=True)
class FeatureQuantizer:
    """Maps slots in the sorted `ranges` to 0-based feature indices and quantizes values to `value_bits` bits."""

    ranges: np.ndarray
    value_bits: int

    @property
    def width(self) -> int:
        return int(np.diff(self.ranges).sum())

    def code(
        self, slot: np.ndarray, value: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the non-zero entries within `ranges`, and the codes of those entries."""
        bound_idx = np.searchsorted(self.ranges.ravel(), slot, side="right")
        magnitude = self._sizes(np.nan_to_num(value))
        mask = (bound_idx & 1 == 1) & (magnitude > 0)
        feature = slot[mask] - self._skipped[bound_idx[mask] >> 1]
        return mask, (2 * feature + (value[mask] < 0)) << SIZE_BITS | magnitude[mask]

    def slots(self, codes: np.ndarray) -> np.ndarray:
        feature = codes >> FEATURE_SHIFT
        return (
            feature
            + self._skipped[
                np.searchsorted(
                    self.ranges[:, 1] - self._skipped, feature, side="right"
                )
            ]
        )

    def values(self, codes: np.ndarray, ulps: np.ndarray | int = 0) -> np.ndarray:
        """Decode codes to their quantized values, optionally moved `ulps` representable doubles toward zero."""
        magnitudes = ((codes & (1 << SIZE_BITS) - 1) << self._shift) - ulps
        return magnitudes.view(np.float64) * (1 - 2 * is_negative(codes))

    def thresholds(self, tests: np.ndarray) -> np.ndarray:
        """Convert test codes to thresholds. Values above a threshold pass a positive test and fail a negative one."""
        return self.values(tests, self._offset + ~is_negative(tests))

    def tests(self, slots: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Convert slots and thresholds to test codes."""
        return self.code(
            slots,
            np.where(thresholds < 0, thresholds, np.nextafter(thresholds, np.inf)),
        )[1]

    def halfway(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return tests midway between two codes of the same feature and sign, which only `upper` passes."""
        midpoint = self._sizes(self.values(lower) / 2 + self.values(upper) / 2)
        return np.clip(upper >> SIZE_BITS << SIZE_BITS | midpoint, lower + 1, upper)

    def _sizes(self, values: np.ndarray) -> np.ndarray:
        return np.abs(values).view(np.int64) + self._offset >> self._shift

    @property
    def _shift(self) -> int:
        return MANTISSA_BITS - min(self.value_bits, FINEST_VALUE_BITS)

    @property
    def _offset(self) -> int:
        return int(ROUNDING_POINT * 2**self._shift)

    @cached_property
    def _skipped(self) -> np.ndarray:
        return self.ranges[:, 1] - np.cumsum(np.diff(self.ranges))


class Packing(NamedTuple):
    """Packs the three sums into fewer integers that remain additive. The first is 0 only when there are no rows.

    If all rows have the same `weight`, the weight sum is omitted. Labels are then stored in integer units
    of `step`, and bit-packed above the count's `count_bits` bits if both fit.
    """

    weight: int | None = None
    step: int = 1
    count_bits: int = 0

    @classmethod
    def of(cls, sums: np.ndarray, max_samples: int) -> "Packing":
        """Return the most compact packing for totals of up to `max_samples` samples from rows with these `sums`."""
        if (sums[WEIGHT] != sums[WEIGHT, 0]).any():
            return cls()
        magnitudes = np.abs(sums[LABEL])
        bits = max_samples.bit_length()
        step = int(np.gcd.reduce(magnitudes)) or 1
        fits_int64 = (int(magnitudes.max()) // step).bit_length() + 2 * bits < 63
        return cls(int(sums[WEIGHT, 0]), step, bits * fits_int64)

    def packed(self, sums: np.ndarray) -> np.ndarray:
        if self.weight is None:
            return sums
        count = sums[COUNT]
        label = sums[LABEL] // self.step
        return np.array(
            [(label << self.count_bits) + count] if self.count_bits else [count, label]
        )

    def unpacked(self, packed: np.ndarray) -> tuple[np.ndarray, ...]:
        if self.weight is None:
            return tuple(packed)
        bits = self.count_bits
        count, label = (
            (packed[0] & (1 << bits) - 1, packed[0] >> bits) if bits else packed
        )
        return count, count * self.weight, label * self.step


class Splits(NamedTuple):
    """The best test for each of the sorted `nodes`, with the `sums` of passing rows. `luck` breaks ties in gain."""

    nodes: np.ndarray
    gains: np.ndarray
    luck: np.ndarray
    tests: np.ndarray
    sums: np.ndarray

    @classmethod
    def best_of(cls, candidates: Iterable[tuple]) -> "Splits":
        """Return each node's best split among candidates found on different feature subsets."""
        merged = cls(*map(np.hstack, zip(*candidates)))
        order = np.lexsort((-merged.luck, -merged.gains, merged.nodes))
        return cls(
            *(column[..., order[changes(merged.nodes[order])]] for column in merged)
        )


@dataclass(frozen=True)
class Frontier:
    """Nodes that have not been split yet, with the `sums` of their rows.

    Each node reserves a range of IDs, starting at `free`, large enough for any subtree over its rows. Tasks
    can therefore assign IDs without coordination, and a node's ID depends only on its ancestors.
    """

    tree: np.ndarray
    node: np.ndarray
    free: np.ndarray
    depth: np.ndarray
    part: np.ndarray
    sums: np.ndarray

    @classmethod
    def roots(cls, trees: range, num_rows: int) -> "Frontier":
        zeros = np.zeros(len(trees), np.int64)
        return cls(
            np.array(trees),
            zeros,
            zeros + 1,
            zeros,
            zeros,
            np.array([zeros + num_rows, zeros, zeros]),
        )

    def __len__(self) -> int:
        return len(self.tree)

    def __getitem__(self, index: np.ndarray | slice) -> "Frontier":
        return Frontier(*(column[..., index] for column in vars(self).values()))

    def __add__(self, other: "Frontier") -> "Frontier":
        return Frontier(*map(np.hstack, zip(vars(self).values(), vars(other).values())))

    def children(self, splits: Splits) -> "Frontier":
        """Return the child nodes: first all those for failing rows, then all those for passing rows."""
        parents = self[splits.nodes]
        fail_sums = parents.sums - splits.sums
        depth = parents.depth + 1
        failing = Frontier(
            parents.tree, parents.free, parents.free + 2, depth, parents.part, fail_sums
        )
        passing = Frontier(
            parents.tree,
            parents.free + 1,
            parents.free + 2 * fail_sums[COUNT],
            depth,
            parents.part,
            splits.sums,
        )
        return failing + passing


@dataclass(frozen=True)
class SplitRules:
    """Split constraints and selection. Each node samples `offered` of the encoded features.

    Label sums are relative to `centre` in multiples of `unit`, and gains are normalized by `total_weight`.
    """

    coding: FeatureQuantizer
    offered: int
    max_depth: float
    min_split: int
    min_leaf: int
    min_gain: float
    seed: int
    centre: float = 0.0
    unit: float = 1.0
    total_weight: float = 1.0

    @cached_property
    def width(self) -> int:
        return self.coding.width

    def may_split(self, frontier: Frontier) -> np.ndarray:
        return (frontier.depth < self.max_depth) & (
            frontier.sums[COUNT] >= max(self.min_split, 2 * self.min_leaf)
        )

    def features(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's feature index, in the narrowest dtype that `on_offer` can multiply without overflow."""
        return (codes >> FEATURE_SHIFT).astype(
            np.uint32 if self.width < 1 << 16 else np.uint64
        )

    def on_offer(
        self, frontier: Frontier, sizes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Mask the sampled `features` (`sizes` per node). Each node takes a prefix of its own strided permutation."""
        if self.offered >= self.width:
            return np.ones(len(features), bool)
        keys = self._keys(frontier)
        position = np.repeat(
            self._strides[(keys >> 40) % len(self._strides)].astype(features.dtype),
            sizes,
        )
        position *= features
        position += np.repeat((keys % self.width).astype(features.dtype), sizes)
        position -= position // self.width * self.width
        return position < self.offered

    def best_splits(
        self,
        frontier: Frontier,
        node: np.ndarray,
        code: np.ndarray,
        sums: np.ndarray,
        packing: Packing = Packing(),
    ) -> Splits:
        """Find each node's best split from histogram bins: sorted, distinct (node, code) pairs with packed `sums`."""
        is_run_start = changes(node) | changes(code >> SIZE_BITS)
        # Runs of the same feature and sign have 1-based IDs, so a run's ID indexes the start of the next run.
        starts = np.append(np.flatnonzero(is_run_start), len(code))
        run_id = np.cumsum(is_run_start.astype(np.intp))
        prefix_sums = np.zeros((len(sums), len(code) + 1), np.int64)
        np.cumsum(sums, axis=1, out=prefix_sums[:, 1:])
        passing = prefix_sums.take(starts, axis=1).take(run_id, axis=1)
        passing -= prefix_sums[:, :-1]
        del starts, run_id, prefix_sums

        bounds = node.searchsorted(np.arange(len(frontier) + 1))
        sizes = np.diff(bounds)
        max_gain = np.full(len(frontier), max(self.min_gain, 0), float)
        gains = self._gains(frontier, sizes, *packing.unpacked(passing))
        nonempty = np.flatnonzero(sizes)
        max_gain[nonempty] = np.maximum(
            max_gain[nonempty], np.maximum.reduceat(gains, bounds[nonempty])
        )
        tied = np.flatnonzero(gains == max_gain.repeat(sizes))
        tiebreak = scramble(self._keys(frontier)[node[tied]] + code[tied])
        max_tiebreak = np.zeros(len(frontier), np.int64)
        np.maximum.at(max_tiebreak, node[tied], tiebreak)
        best = tied[tiebreak == max_tiebreak[node[tied]]]
        lower = np.where(
            is_run_start[best], code[best] >> SIZE_BITS << SIZE_BITS, code[best - 1]
        )
        tests = self.coding.halfway(lower, code[best])
        totals = np.array(packing.unpacked(passing[:, best]))
        return Splits(node[best], gains[best], max_tiebreak[node[best]], tests, totals)

    def describe(
        self,
        levels: Iterable[tuple[Frontier, Splits | None]],
        roots: Frontier | None = None,
    ) -> pa.Table:
        """Convert frontiers to `NODE_SCHEMA` rows; unsplit nodes are leaves. In subtrees, only `roots` get `crown`."""
        columns = []
        for frontier, splits in levels:
            tests = np.full(len(frontier), NONE)
            gains = np.zeros(len(frontier))
            if splits:
                tests[splits.nodes], gains[splits.nodes] = splits.tests, splits.gains
            columns.append((*vars(frontier).values(), tests, gains))
        tree, node, next_id, depth, part, sums, tests, gains = map(
            np.hstack, zip(*columns)
        )
        is_top_level = np.ones(len(tree), bool)
        if roots is not None:
            is_top_level = np.isin(
                tree << NODE_ID_BITS | node,
                roots.tree << NODE_ID_BITS | roots.node,
                assume_unique=True,
            )
        is_leaf = tests == NONE
        tests = np.maximum(tests, 1)
        slots = self.coding.slots(tests) if self.width else tests
        split_cols = (
            slots,
            self.coding.thresholds(tests),
            next_id + is_negative(tests),
            next_id + ~is_negative(tests),
            gains,
        )
        values = self.centre + self.unit * sums[LABEL] / np.maximum(sums[WEIGHT], 1)
        node_cols = dict(
            tree=tree,
            node=node,
            depth=depth,
            n=sums[COUNT],
            value=values,
            part=part,
            crown=is_top_level,
        )
        return pa.table(
            node_cols
            | {
                name: pa.array(col, mask=is_leaf)
                for name, col in zip(SPLIT_COLUMNS, split_cols)
            },
            NODE_SCHEMA,
        )

    def _gains(
        self,
        frontier: Frontier,
        sizes: np.ndarray,
        count: np.ndarray,
        weight: np.ndarray,
        label: np.ndarray,
    ) -> np.ndarray:
        """Compute the gain of each test (`sizes` per node) from its passing rows' sums, or -1 if it is invalid."""
        node_weight = frontier.sums[WEIGHT].astype(float)
        weight = weight.astype(float)
        residual = (frontier.sums[LABEL] / np.maximum(node_weight, 1)).repeat(sizes)
        denom = node_weight.repeat(sizes)
        residual *= weight
        residual -= label
        denom -= weight
        denom *= weight
        if self.min_leaf > 1:
            denom *= (count >= self.min_leaf) & (
                count <= (frontier.sums[COUNT] - self.min_leaf).repeat(sizes)
            )
        gains = (node_weight * self.unit**2 / self.total_weight).repeat(sizes)
        gains *= residual
        gains *= residual
        invalid = np.flatnonzero(denom <= 0)
        gains[invalid], denom[invalid] = -1, 1
        gains /= denom
        return gains

    def _keys(self, frontier: Frontier) -> np.ndarray:
        return scramble(frontier.node + scramble(frontier.tree + (self.seed << 20)))

    @cached_property
    def _strides(self) -> np.ndarray:
        """Strides that are coprime with the width, so each visits every feature exactly once."""
        candidates = np.append(scramble(np.arange(STRIDES)) % self.width, 1)
        return candidates[np.gcd(candidates, self.width) == 1]


def passing_code_ranges(codes: np.ndarray, tests: np.ndarray) -> np.ndarray:
    """Return the start and stop indices of the sorted `codes` that pass each test."""
    return np.searchsorted(codes, [tests, (tests >> SIZE_BITS) + 1 << SIZE_BITS])


def is_negative(codes: np.ndarray) -> np.ndarray:
    return codes >> SIZE_BITS & 1 == 1


def scramble(values: np.ndarray) -> np.ndarray:
    """Return well-mixed, non-negative hashes of 64-bit integers."""
    mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 32
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> 1).view(np.int64)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
