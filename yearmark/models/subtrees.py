"""In-memory growth of subtrees whose rows are in a single task, in node groups that fit the CPU cache.

Splits on sparse features are usually very unbalanced, so the larger child reuses its parent's histogram
in place, minus the smaller child's rows (histogram subtraction). Each entry stores its bin index, so the
smaller child's histogram can be built for a later group without sorting or searching.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from yearmark.models.tree_nodes import NONE, Trees
from yearmark.models.tree_rows import (
    Block,
    RowLists,
    InvertedIndex,
    add_rows,
    bootstrap_counts,
    downcast_unsigned,
    factorize,
    iter_row_chunks,
    sum_by_index,
)
from yearmark.models.tree_splits import (
    COUNT,
    FEATURE_SHIFT,
    Frontier,
    Packing,
    SplitRules,
    Splits,
    passing_code_ranges,
)
from yearmark.operators.parcels import group_by_address

# Nodes are grouped until their bins and samples total this many, to amortise the fixed cost per level.
GROUP_SIZE = 150_000

Level = tuple[Frontier, Splits | None]


@dataclass(frozen=True)
class Sampler:
    """Samples from `n` rows for each tree and computes per-row statistics, with weights multiplied by `scale`."""

    rules: SplitRules
    n: int
    bootstrap: bool
    scale: float

    def drawn(
        self, block: Block, rows: InvertedIndex, router: Trees
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (rows, parts, sample counts) per tree, for sampled rows that reach a `router` leaf with a `part`."""
        ranks = range(block.first, block.first + len(rows.of_rank))
        for tree in (tree for tree in router if (tree.part != NONE).any()):
            seed = self.rules.seed % 2**64, int(tree.tree[0])
            rank_counts = (
                bootstrap_counts(self.n, ranks, seed)
                if self.bootstrap
                else np.ones(len(ranks), np.int64)
            )
            counts = rows.times_drawn(rank_counts)
            frontier_idx = tree.part.take(tree.leaves(rows))
            row = np.flatnonzero((counts > 0) & (frontier_idx != NONE))
            yield row, frontier_idx[row], counts[row]

    def sums(self, block: Block) -> np.ndarray:
        """Return each row's count, weight and weighted label as fixed-point integers."""
        weights = np.rint(block.weights * self.scale)
        weighted_labels = np.rint(
            weights * (block.labels - self.rules.centre) / self.rules.unit
        )
        return np.array([np.ones(len(weights)), weights, weighted_labels], np.int64)


class Draws(NamedTuple):
    """Sampled rows of a block, each with its assigned `node` and the `sums` it contributes to that node."""

    row: np.ndarray
    node: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, samples: Iterable[tuple], sizes: Sequence[int], sums: np.ndarray
    ) -> tuple[np.ndarray, "Draws"]:
        """Return the frontier indices of the nodes with samples, and the samples with nodes renumbered from 0.

        `samples` holds (rows, frontier indices, counts) for each concatenated block; `sizes` holds the block lengths.
        """
        rows, frontier_idx, counts = zip(*samples)
        row = np.concatenate(
            [
                block_rows + offset
                for block_rows, offset in zip(rows, np.cumsum([0, *sizes]))
            ]
        )
        frontier_idx, node = factorize(np.concatenate(frontier_idx))
        return frontier_idx, cls(
            row, node.astype(np.int64), sums.take(row, axis=1) * np.concatenate(counts)
        )

    def take(self, indices: np.ndarray) -> "Draws":
        return Draws(*(column.take(indices, axis=-1) for column in self))

    def totals(self, nodes: int, packing: Packing) -> np.ndarray:
        return np.array(packing.unpacked(sum_by_index(self.node, self.sums, nodes)))


def two_labels(labels: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """Return two labels from each node, which are equal only if the node is pure."""
    pairs = np.zeros((2, nodes))
    pairs[0][node] = labels
    pairs[1], mismatches = pairs[0], np.flatnonzero(labels != pairs[0][node])
    pairs[1][node[mismatches]] = labels[mismatches]
    return pairs


class _Group(NamedTuple):
    """Splittable nodes, each with `sizes` bins sorted by `codes`. `entries` holds the bin indices of the samples."""

    frontier: Frontier
    draws: Draws
    entries: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    sums: np.ndarray

    @classmethod
    def joined(cls, groups: Sequence["_Group"]) -> "_Group":
        if len(groups) == 1:
            return groups[0]
        frontiers, samples, entries, *bins = zip(*groups)
        node_offsets, bin_offsets = (
            np.cumsum([0, *map(len, chunks)]).tolist()
            for chunks in (frontiers, bins[1])
        )
        samples = [
            chunk._replace(node=chunk.node + offset)
            for chunk, offset in zip(samples, node_offsets)
        ]
        return cls(
            Frontier(
                *map(
                    _concat_columns,
                    zip(*(vars(frontier).values() for frontier in frontiers)),
                )
            ),
            Draws(*map(_concat_columns, zip(*samples))),
            np.concatenate(
                [chunk + offset for chunk, offset in zip(entries, bin_offsets)]
            ),
            *map(_concat_columns, bins),
        )


class SplitEvaluator:
    """Evaluates split conditions on a block, using a small hash table of each feature's position within its row.

    Positions are 1-based and 0 means absent. Hash collisions and position overflows fall back to binary search.
    """

    def __init__(self, block: Block):
        n, lengths = len(block.lengths), block.lengths
        self.block = block
        self._starts = np.cumsum(lengths) - lengths
        self._hashes = 4 * len(block.entries) // n + 1
        self._places, bucket_offsets = np.zeros(
            self._hashes * n, np.uint8
        ), self._lines(block.codes)
        self._unlisted = np.iinfo(self._places.dtype).max
        for rows, entry_slice in iter_row_chunks(lengths):
            cells = bucket_offsets.take(block.entries[entry_slice]) + np.repeat(
                np.arange(rows.start, rows.stop), lengths[rows]
            )
            positions = np.arange(
                entry_slice.start + 1, entry_slice.stop + 1
            ) - np.repeat(self._starts[rows], lengths[rows])
            self._places[cells] = positions = np.minimum(
                positions, self._unlisted
            ).astype(self._places.dtype)
            self._places[cells.compress(self._places.take(cells) != positions)] = (
                self._unlisted
            )

    def passing(
        self, row: np.ndarray, node: np.ndarray, conditions: np.ndarray
    ) -> np.ndarray:
        """Return the indices into `row` of the rows that satisfy their node's split condition."""
        entries = self.block.entries
        positions = self._places.take(self._lines(conditions).take(node) + row)
        candidates = np.flatnonzero(positions != 0)
        row = row.take(candidates)
        positions = positions.take(candidates)
        start, stop = (
            passing_code_ranges(self.block.codes, conditions)
            .astype(entries.dtype)
            .take(node.take(candidates), axis=1)
        )
        entry_idx = self._starts.take(row) + positions - 1
        unresolved = np.flatnonzero(positions == self._unlisted)
        entry_idx[unresolved] = self._search(
            row.take(unresolved), stop.take(unresolved)
        )
        found = entries.take(entry_idx)
        return candidates.compress((found >= start) & (found < stop))

    def _search(self, row: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Binary-search each row's sorted entries for the index of the last below `stop`, defaulting to the first."""
        entry_idx = self._starts.take(row)
        max_offset = self.block.lengths.take(row) - 1
        last_idx = entry_idx + max_offset
        for bit in reversed(range(int(max_offset.max(initial=0)).bit_length())):
            step = np.minimum(last_idx - entry_idx, 1 << bit)
            entry_idx += step * (self.block.entries.take(entry_idx + step) < stop)
        return entry_idx

    def _lines(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> FEATURE_SHIFT) % self._hashes * len(self.block.lengths)


class SubtreeGrower:
    """Grows subtrees on samples from one block."""

    def __init__(self, block: Block, rules: SplitRules, packing: Packing):
        self.block = block
        self.rules = rules
        self.packing = packing
        self._tester = SplitEvaluator(block)

    def levels(self, roots: Frontier, samples: Draws) -> Iterator[Level]:
        """Yield every node from `roots` down to the leaves. `samples` must contain all rows of those roots."""
        roots = replace(roots, sums=samples.totals(len(roots), self.packing))
        can_split = self._is_open(roots, samples.row, samples.node)
        yield roots[~can_split], None
        pending = []
        root_groups = self._root_groups(roots, can_split, samples)
        while group := self._next_group(pending, root_groups):
            yield from self._follow(group, pending)

    def _root_groups(
        self, roots: Frontier, can_split: np.ndarray, samples: Draws
    ) -> Iterator[_Group]:
        row_lists = self.block.lists
        for root, sample_idx in group_by_address(downcast_unsigned(samples.node)):
            if can_split[root]:
                root_samples = samples.take(sample_idx)._replace(
                    node=np.zeros(len(sample_idx), np.int64)
                )
                used_bins, entries, sums = _build_histogram(
                    row_lists, root_samples.row, root_samples.sums
                )
                yield _Group(
                    roots[root : root + 1],
                    root_samples,
                    entries,
                    np.array([len(used_bins)]),
                    self.block.codes[used_bins],
                    sums,
                )

    @staticmethod
    def _next_group(
        pending: list[_Group], root_groups: Iterator[_Group]
    ) -> _Group | None:
        """Build the next group, taking pending nodes (LIFO) before new roots to keep few bins in memory."""
        groups, size = [], 0
        while size < GROUP_SIZE and (
            group := pending.pop() if pending else next(root_groups, None)
        ):
            groups.append(group)
            size += len(group.codes) + len(group.draws.row)
        return _Group.joined(groups) if groups else None

    def _follow(self, group: _Group, pending: list[_Group]) -> Iterator[Level]:
        """Split the nodes and their larger children until half the bins are unused. Defer other nodes to `pending`."""
        frontier, samples, entries, sizes, codes, sums = group
        row_lists = RowLists(entries, self.block.lengths[samples.row])
        features = self.rules.features(codes)
        bounds = np.append(0, np.cumsum(sizes))
        is_active = np.ones(len(codes), bool)
        # `hist_idx` maps each node to the original group node whose histogram it reuses.
        hist_idx = np.arange(len(frontier))
        sample_idx = np.arange(len(samples.row))
        node = samples.node

        def defer_nodes(
            nodes: Frontier,
            node_hist_idx: np.ndarray,
            indices: np.ndarray,
            sample_nodes: np.ndarray,
        ) -> None:
            deferred = Draws(
                samples.row[indices], sample_nodes, samples.sums.take(indices, axis=1)
            )
            used_bins, bin_idx, bin_sums = _build_histogram(
                row_lists, indices, deferred.sums
            )
            for stat, delta in zip(sums, bin_sums):
                np.subtract.at(stat, used_bins, delta)
            pending.append(
                _Group(
                    nodes,
                    deferred,
                    bin_idx,
                    np.diff(np.searchsorted(used_bins, bounds))[node_hist_idx],
                    codes[used_bins],
                    bin_sums,
                )
            )

        while True:
            spans = np.diff(np.concatenate([[0], bounds[hist_idx[1:]], bounds[-1:]]))
            candidates = np.flatnonzero(
                is_active & self.rules.on_offer(frontier, spans, features)
            )
            bin_nodes = np.repeat(
                np.arange(len(frontier)),
                np.diff(np.searchsorted(candidates, bounds))[hist_idx],
            )
            splits = self.rules.best_splits(
                frontier,
                bin_nodes,
                codes[candidates],
                sums.take(candidates, axis=1),
                self.packing,
            )
            yield frontier, splits

            children, sample_idx, child = self._descend(
                frontier, splits, samples.row, sample_idx, node
            )
            can_split = self._is_open(children, samples.row[sample_idx], child)
            child_hist_idx = np.tile(hist_idx[splits.nodes], 2)
            is_larger = np.arange(len(children)) < len(splits.nodes)
            is_retained = can_split & is_larger
            is_deferred = can_split & ~is_larger
            yield children[np.flatnonzero(~can_split)], None
            if is_deferred.any():
                defer_nodes(
                    children[np.flatnonzero(is_deferred)],
                    child_hist_idx[is_deferred],
                    *_select_node_samples(is_deferred, sample_idx, child),
                )
            if not is_retained.any():
                return
            if (
                is_leaf_sibling := ~can_split & np.roll(is_retained, len(splits.nodes))
            ).any():
                leaf_sample_idx = sample_idx[is_leaf_sibling[child]]
                row_lists.add(
                    sums, leaf_sample_idx, -samples.sums.take(leaf_sample_idx, axis=1)
                )

            frontier, hist_idx, (sample_idx, node) = (
                children[np.flatnonzero(is_retained)],
                child_hist_idx[is_retained],
                _select_node_samples(is_retained, sample_idx, child),
            )
            is_active = (sums[0] != 0) & np.repeat(
                np.bincount(hist_idx, minlength=len(sizes)) > 0, sizes
            )
            if 2 * np.count_nonzero(is_active) < len(is_active):
                defer_nodes(frontier, hist_idx, sample_idx, node)
                return

    def _descend(
        self,
        frontier: Frontier,
        splits: Splits,
        rows: np.ndarray,
        sample_idx: np.ndarray,
        node: np.ndarray,
    ) -> tuple[Frontier, np.ndarray, np.ndarray]:
        """Return the children (all larger ones first), the split nodes' sample indices, and each sample's child."""
        num_splits = len(splits.nodes)
        majority_passes = 2 * splits.sums[COUNT] > frontier.sums[COUNT, splits.nodes]
        order = np.tile(np.arange(num_splits), 2) + num_splits * np.append(
            majority_passes, ~majority_passes
        )
        if num_splits < len(frontier):
            sample_idx, node = _select_node_samples(
                np.bincount(splits.nodes, minlength=len(frontier)) > 0, sample_idx, node
            )
        passing_idx = self._tester.passing(rows.take(sample_idx), node, splits.tests)
        child = (np.arange(num_splits) + num_splits * majority_passes).take(node)
        child[passing_idx] = (
            np.arange(num_splits) + num_splits * ~majority_passes
        ).take(node.take(passing_idx))
        return frontier.children(splits)[order], sample_idx, child

    def _is_open(
        self, frontier: Frontier, row: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        return self.rules.may_split(frontier) & np.not_equal(
            *two_labels(self.block.labels[row], node, len(frontier))
        )


def _build_histogram(
    row_lists: RowLists, rows: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bins used by `rows`, their entries as indices into those bins, and `sums` aggregated per bin."""
    used_bins, entries = factorize(row_lists.take(rows))
    totals = np.zeros((len(sums), len(used_bins)), np.int64)
    add_rows(totals, entries, row_lists.lengths[rows], sums)
    return used_bins, entries, totals


def _select_node_samples(
    node_mask: np.ndarray, sample_idx: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample indices of the nodes in `node_mask`, and each sample's node renumbered within that subset."""
    selected = np.flatnonzero(node_mask.take(node))
    return sample_idx.take(selected), (np.cumsum(node_mask) - 1).take(
        node.take(selected)
    )


def _concat_columns(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays, axis=-1)
