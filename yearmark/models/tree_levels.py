"""Distributed split finding for one level of large nodes, without shuffling their rows.

Each task aggregates its rows into histogram bins per node and candidate code. The bins are partitioned
by feature: each partition (lane) handles a subset of the features for all nodes, one tree at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from math import ceil, inf
from operator import itemgetter

import numpy as np
import pyarrow as pa

from yearmark.models.subtrees import Draws, Sampler, two_labels
from yearmark.models.tree_nodes import Trees
from yearmark.models.tree_rows import (
    ENTRIES_PER_TASK,
    Block,
    RowLists,
    InvertedIndex,
    TrainingRows,
    union_codes,
    downcast_unsigned,
    factorize,
    sum_by_index,
)
from yearmark.models.tree_splits import (
    COUNT,
    FEATURE_SHIFT,
    Frontier,
    Packing,
    SplitRules,
    Splits,
)
from yearmark.operators.parcels import (
    MESSAGE_SCHEMA,
    group_by_address,
    collect_messages,
    deserialize_messages,
    serialize_message,
)
from yearmark.runtime import Limit

# Adding one row entry to its bin costs about as much as summing this many inverted index postings.
HOLDERS_PER_ENTRY = 2


def split_level(
    data: TrainingRows, sampler: Sampler, frontier: Frontier, router: Trees
) -> tuple[Frontier, Splits]:
    """Return the frontier with updated sums and its best splits, computed in a single pass.

    If the bins are guaranteed to fit within the model size limit, one partition suffices and the shuffle is skipped.
    """
    spark = data.blocks.sparkSession
    rules = sampler.rules
    bins_per_tree = data.entries * min(1, rules.offered / max(rules.width, 1))
    if max(
        data.entries, int(frontier.sums[COUNT].sum()) / data.n * bins_per_tree
    ) <= Limit.MODEL_VALUES.of(spark):
        level = _Level(sampler, frontier, router, lanes=1)
        results = list(
            deserialize_messages(
                level.choose(
                    data.send_per_task(level.tally)
                    .toArrow()
                    .sort_by("address")
                    .to_batches()
                )
            )
        )
    else:
        parallelism = min(data.tasks, spark.sparkContext.defaultParallelism)
        level = _Level(
            sampler,
            frontier,
            router,
            lanes=max(parallelism, ceil(bins_per_tree / ENTRIES_PER_TASK[1])),
        )
        bins_df = (
            data.send_per_task(level.tally)
            .repartitionById(level.lanes, "address")
            .sortWithinPartitions("address")
        )
        results = collect_messages(bins_df.mapInArrow(level.choose, MESSAGE_SCHEMA))
    totals = np.zeros_like(frontier.sums)
    for frontier_idx, sums, _ in results:
        totals[:, frontier_idx] = sums
    return replace(frontier, sums=totals), Splits.best_of(
        splits for _, _, splits in results
    )


class _HistogramAggregator:
    """Builds node histograms over one task's blocks. `places` maps each block's codes to indices into `codes`.

    Nodes with few rows are aggregated by scanning their entries. Nodes with many rows or few candidate
    features scan the inverted index postings of only those features.
    """

    def __init__(
        self,
        indexed_blocks: Sequence[tuple[Block, InvertedIndex]],
        codes: np.ndarray,
        places: list[np.ndarray],
        rules: SplitRules,
    ):
        self.blocks = [block for block, _ in indexed_blocks]
        self.codes = codes
        self.places = places
        self.rules = rules
        self._holders = [
            RowLists(index.holders, np.diff(index.bounds))
            for _, index in indexed_blocks
        ]
        self._features, self._lengths = rules.features(codes), np.concatenate(
            [block.lengths for block in self.blocks]
        )
        self._seams = np.cumsum([len(block.lengths) for block in self.blocks])[:-1]
        expected_postings = self._lengths.sum() * min(
            1, rules.offered / max(rules.width, 1)
        )
        self._cost_by_code = (
            expected_postings + sum(map(len, places)) + len(self._lengths)
        )

    def bins(
        self, node: Frontier, rows: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the candidate codes in a node's `rows`, and bin totals valid at those indices."""
        totals = np.zeros((len(sums), len(self.codes)), np.int64)
        if HOLDERS_PER_ENTRY * self._lengths.take(rows).sum() > self._cost_by_code:
            self._add_by_code(
                totals,
                self.rules.on_offer(node, len(self.codes), self._features),
                rows,
                sums,
            )
            return np.flatnonzero(totals[0] != 0), totals
        self._lists.add(totals, rows, sums)
        used_bins = np.flatnonzero(totals[0] != 0)
        return (
            used_bins.compress(
                self.rules.on_offer(node, len(used_bins), self._features[used_bins])
            ),
            totals,
        )

    def _add_by_code(
        self,
        totals: np.ndarray,
        is_candidate: np.ndarray,
        rows: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        row_sums = np.zeros((len(sums), len(self._lengths)), np.int64)
        for dense_stat, stat in zip(row_sums, sums):
            dense_stat[rows] = stat
        for postings, code_idx, block_sums in zip(
            self._holders, self.places, np.split(row_sums, self._seams, axis=1)
        ):
            candidates = np.flatnonzero(is_candidate.take(code_idx))
            for total, stat in zip(totals, postings.summed(candidates, block_sums)):
                np.add.at(total, code_idx.take(candidates), stat)

    @cached_property
    def _lists(self) -> RowLists:
        return Block.recoded(self.blocks, self.codes, self.places).lists


@dataclass(frozen=True)
class _Level:
    """Map-reduce over `lanes` partitions. Each receives every sender's codes at step 0, then one tree per step."""

    sampler: Sampler
    frontier: Frontier
    router: Trees
    lanes: int

    def tally(
        self, indexed_blocks: Iterable[tuple[Block, InvertedIndex]]
    ) -> Iterator[tuple[int, tuple]]:
        """Emit each partition's codes, then the node indices, sums, label pairs and bins per tree and partition."""
        if not (indexed_blocks := list(indexed_blocks)):
            return
        blocks = [block for block, _ in indexed_blocks]
        sampler = self.sampler
        sender = blocks[0].first
        sizes = [len(block.labels) for block in blocks]
        sorted_codes = union_codes(block.codes for block in blocks)
        partition_ids = downcast_unsigned((sorted_codes >> FEATURE_SHIFT) % self.lanes)
        order = np.argsort(partition_ids, kind="stable")
        inverse_order = np.empty(
            len(partition_ids), np.min_scalar_type(len(partition_ids))
        )
        inverse_order[order] = np.arange(len(order))
        codes = sorted_codes[order]
        bounds = np.searchsorted(partition_ids[order], np.arange(self.lanes + 1))
        for partition, partition_codes in enumerate(np.split(codes, bounds[1:-1])):
            yield partition, (0, sender, partition_codes)

        aggregator = _HistogramAggregator(
            indexed_blocks,
            codes,
            [inverse_order[sorted_codes.searchsorted(block.codes)] for block in blocks],
            sampler.rules,
        )
        packing = Packing.of(
            sums := np.hstack(list(map(sampler.sums, blocks))), sampler.n
        )
        sums = packing.packed(sums)
        row_labels = np.concatenate([block.labels for block in blocks])
        for step, block_samples in enumerate(
            zip(*(sampler.drawn(*pair, self.router) for pair in indexed_blocks)), 1
        ):
            frontier_idx, samples = Draws.of(block_samples, sizes, sums)
            labels = two_labels(
                row_labels[samples.row], samples.node, len(frontier_idx)
            )
            node_stats = (
                frontier_idx,
                samples.totals(len(frontier_idx), packing),
                labels,
            )
            histograms = []
            for node, sample_idx in group_by_address(downcast_unsigned(samples.node)):
                used_bins, totals = aggregator.bins(
                    self.frontier[frontier_idx[[node]]],
                    samples.row[sample_idx],
                    samples.sums.take(sample_idx, axis=1),
                )
                histograms.append(
                    [
                        (bin_idx, totals.take(bin_idx, 1))
                        for bin_idx in np.split(
                            used_bins, used_bins.searchsorted(bounds[1:-1])
                        )
                    ]
                )
            for partition, bins in enumerate(zip(*histograms)):
                used_bins, bin_sums = zip(*bins)
                bins = (
                    list(map(len, used_bins)),
                    downcast_unsigned(np.concatenate(used_bins) - bounds[partition]),
                    np.hstack(bin_sums),
                )
                yield step * self.lanes + partition, (
                    step,
                    sender,
                    *node_stats,
                    tuple(packing),
                    *bins,
                )

    def choose(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each tree's nodes, sums and best splits for one partition. Only one tree's bins are held in memory."""
        for step, messages in groupby(deserialize_messages(batches), itemgetter(0)):
            if step == 0:
                codes_by_sender = {
                    sender: sender_codes for _, sender, sender_codes in messages
                }
                codes = union_codes(codes_by_sender.values())
                code_mappings = {
                    sender: np.searchsorted(codes, sender_codes)
                    for sender, sender_codes in codes_by_sender.items()
                }
            else:
                yield serialize_message(
                    0, self._best(list(messages), codes, code_mappings)
                )

    def _best(
        self,
        messages: list[tuple],
        codes: np.ndarray,
        code_mappings: dict[int, np.ndarray],
    ) -> tuple:
        nodes = np.unique(
            np.concatenate([frontier_idx for _, _, frontier_idx, *_ in messages])
        )
        totals = np.zeros((3, len(nodes)), np.int64)
        min_label = np.full(len(nodes), inf)
        max_label = np.full(len(nodes), -inf)
        keys = []
        bin_sums = []
        stride = max(len(codes), 1)
        for (
            _,
            sender,
            frontier_idx,
            sums,
            labels,
            packing,
            sizes,
            used_bins,
            packed,
        ) in messages:
            node_idx = np.searchsorted(nodes, frontier_idx)
            totals[:, node_idx] += sums
            min_label[node_idx], max_label[node_idx] = np.min(
                [min_label[node_idx], *labels], 0
            ), np.max([max_label[node_idx], *labels], 0)
            keys.append(
                np.repeat(node_idx * stride, sizes)
                + code_mappings[sender].take(used_bins)
            )
            bin_sums.append(Packing(*packing).unpacked(packed))

        keys, key_idx = factorize(np.concatenate(keys))
        sums = sum_by_index(key_idx, np.concatenate(bin_sums, axis=1), len(keys))
        rules = self.sampler.rules
        frontier = replace(self.frontier[nodes], sums=totals)
        candidates = np.flatnonzero(
            (rules.may_split(frontier) & (min_label < max_label))[keys // stride]
        )
        splits = rules.best_splits(
            frontier,
            keys[candidates] // stride,
            codes[keys[candidates] % stride],
            sums.take(candidates, axis=1),
        )
        return nodes, totals, tuple(splits._replace(nodes=nodes[splits.nodes]))
