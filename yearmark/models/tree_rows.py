"""Training rows for tree models, encoded once and stored in blocks of bounded size.

Rows are sorted by hash, and each block is a contiguous range of that order. Every row therefore has a rank
that is independent of the input partitioning, so bootstrapping can sample ranks. Rows that are identical after
encoding (most rows, when there are few features) are deduplicated per block and pool their ranks' sample counts.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.hashing import row_hash
from yearmark.functions.sparse import feature_parts
from yearmark.models.tree_nodes import NONE, Rows, Trees
from yearmark.models.tree_splits import (
    FeatureQuantizer,
    changes,
    passing_code_ranges,
    scramble,
)
from yearmark.operators.linalg import to_coordinates
from yearmark.operators.parcels import (
    MESSAGE_SCHEMA,
    SLICE_SCHEMA,
    collect_messages,
    sliced,
    deserialize_slices,
    serialize_message,
)
from yearmark.runtime import cached, materialize, compute_task_count

ENTRIES_PER_TASK = (200_000, 10_000_000)
ENTRIES_PER_BLOCK = 2_000_000
ENTRIES_IN_CACHE = 1 << 16
ENTRIES_PER_COPY = 1 << 19
RANKS_PER_BATCH = 8192
# Materialize the blocks once this many label or weight updates are pending.
PENDING_CHANGES = 10

RowUpdate = Callable[[Rows, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class RowLists:
    """Flat `entries` split into rows of the given `lengths`. Arrow copies selected rows whole, not per element."""

    def __init__(self, entries: np.ndarray, lengths: np.ndarray):
        self.lengths, self._kind = lengths, entries.dtype
        buffers = map(
            pa.py_buffer, (np.append(0, np.cumsum(lengths)) * entries.itemsize, entries)
        )
        self._rows = pa.Array.from_buffers(
            pa.large_binary(), len(lengths), [None, *buffers]
        )

    def take(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated entries of the given rows."""
        return np.frombuffer(
            self._rows.take(rows).buffers()[2] or b"",
            self._kind,
            self.lengths[rows].sum(),
        )

    def add(self, totals: np.ndarray, rows: np.ndarray, sums: np.ndarray) -> None:
        """Scatter-add each given row's column of `sums` into `totals`, indexed by the row's entries."""
        lengths = self.lengths[rows]
        for row_slice, _ in iter_row_chunks(lengths, ENTRIES_PER_COPY):
            add_rows(
                totals,
                self.take(rows[row_slice]),
                lengths[row_slice],
                sums[:, row_slice],
            )

    def summed(self, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """For each given row, sum the columns of `sums` indexed by its entries. Rows must be non-empty."""
        lengths = self.lengths[rows]
        entries = self.take(rows)
        totals = np.empty((len(sums), len(rows)), np.int64)
        starts = np.cumsum(lengths) - lengths
        for row_slice, entry_slice in iter_row_chunks(lengths):
            indices = entries[entry_slice].astype(np.intp)
            for total, stat in zip(totals, sums):
                np.add.reduceat(
                    stat.take(indices),
                    starts[row_slice] - entry_slice.start,
                    out=total[row_slice],
                )
        return totals


class Block(NamedTuple):
    """Sparse rows starting at rank `first`. `lengths` splits `entries` by row; entries index the sorted `codes`."""

    first: int
    labels: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    entries: np.ndarray
    codes: np.ndarray

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        codes = union_codes(block.codes for block in blocks)
        return cls.recoded(
            blocks, codes, (np.searchsorted(codes, block.codes) for block in blocks)
        )

    @classmethod
    def recoded(
        cls, blocks: Sequence["Block"], codes: np.ndarray, places: Iterable[np.ndarray]
    ) -> "Block":
        """Concatenate blocks, copying entries only once. `places` maps each block's codes to indices in `codes`."""
        end_offsets = np.cumsum([len(block.entries) for block in blocks])
        entries = np.empty(end_offsets[-1], np.min_scalar_type(len(codes)))
        for block, index_map, out in zip(
            blocks, places, np.split(entries, end_offsets[:-1])
        ):
            index_map = index_map.astype(entries.dtype)
            for _, entry_slice in iter_row_chunks(block.lengths):
                out[entry_slice] = index_map.take(block.entries[entry_slice])
        return cls(
            0,
            *map(np.concatenate, zip(*(block[1:-2] for block in blocks))),
            entries,
            codes,
        )

    @property
    def lists(self) -> RowLists:
        return RowLists(self.entries, self.lengths)

    def take(self, rows: np.ndarray, lists: RowLists) -> "Block":
        """Return the selected rows as a new block, given this block's `lists`."""
        used, entries = factorize(lists.take(rows))
        return Block(
            0,
            self.labels[rows],
            self.weights[rows],
            self.lengths[rows],
            downcast_unsigned(entries),
            self.codes[used],
        )

    def confined(self, code_mask: np.ndarray, codes: np.ndarray) -> "Block":
        """Filter each row's entries to the codes in `code_mask`, and replace those codes with `codes`."""
        index_map = downcast_unsigned(np.cumsum(code_mask) - code_mask)
        lengths = np.zeros_like(self.lengths)
        entries = []
        for row_slice, entry_slice in iter_row_chunks(self.lengths):
            selected = np.flatnonzero(code_mask.take(self.entries[entry_slice]))
            lengths[row_slice] = np.diff(
                selected.searchsorted(np.cumsum(self.lengths[row_slice])), prepend=0
            )
            entries.append(index_map.take(self.entries[entry_slice].take(selected)))
        return self._replace(
            lengths=lengths,
            entries=np.concatenate([index_map[:0], *entries]),
            codes=codes,
        )

    def distinct(self) -> tuple["Block", np.ndarray]:
        """Deduplicate rows by label, weight and entries. Return the new block and each original row's index in it."""
        lists = self.lists
        row_idx = np.arange(len(self.lengths))
        fields = (self.labels, self.weights, self.lengths)
        code_hashes = scramble(self.codes)
        hashes = np.zeros(len(row_idx), np.int64)
        for row_slice, entry_slice in iter_row_chunks(self.lengths):
            prefix_sums = np.append(
                0, np.cumsum(code_hashes.take(self.entries[entry_slice]))
            )
            hashes[row_slice] = np.diff(
                prefix_sums[np.cumsum(self.lengths[row_slice])], prepend=0
            )
        for field in fields:
            hashes = scramble(hashes + field.view(np.int64))
        _, first_idx, hash_group = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        earliest = first_idx[hash_group]
        # Hashes can collide, so candidate duplicates are also compared in full.
        candidates = np.flatnonzero(
            (earliest != row_idx)
            & np.all([field == field[earliest] for field in fields], axis=0)
        )
        differs = lists.take(candidates) != lists.take(earliest[candidates])
        keep_mask = np.ones(len(row_idx), bool)
        keep_mask[candidates] = False
        keep_mask[np.repeat(candidates, self.lengths[candidates])[differs]] = True
        keep_idx = np.flatnonzero(keep_mask)
        inverse = (np.cumsum(keep_mask) - 1)[np.where(keep_mask, row_idx, earliest)]
        return Block(
            self.first,
            *(field[keep_idx] for field in fields),
            lists.take(keep_idx),
            self.codes,
        ), downcast_unsigned(inverse)


class InvertedIndex(NamedTuple):
    """Inverted index of a block's `n` rows. `holders` stores a posting list per code, delimited by `bounds`.

    `of_rank` maps each of the block's ranks to its deduplicated row, and rows are ordered by their first rank.
    `members` holds a membership mask over the ranks for each subset, if there are any.
    """

    coding: FeatureQuantizer
    n: int
    codes: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    of_rank: np.ndarray
    members: np.ndarray | None = None

    def times_drawn(self, rank_counts: np.ndarray) -> np.ndarray:
        """Aggregate per-rank sample counts into per-row counts."""
        return (
            rank_counts
            if len(rank_counts) == self.n
            else sum_by_index(self.of_rank, rank_counts[None], self.n)[0]
        )

    def leaves(self, tree: Trees) -> np.ndarray:
        """Return each row's leaf index in a small tree. Only rows that pass a test are updated, to a new path ID."""
        splits = np.flatnonzero(tree.children[:, 0] != NONE)
        thresholds = tree.threshold[splits]
        starts, stops = self.bounds[
            passing_code_ranges(
                self.codes, self.coding.tests(tree.slot[splits], thresholds)
            )
        ]
        failing, passing = np.where(
            thresholds < 0, tree.children[splits].T[::-1], tree.children[splits].T
        )
        row_path = np.zeros(self.n, np.min_scalar_type(len(tree.n)))
        node_path = {0: 0}
        path_leaf = np.arange(len(tree.n))
        for node, start, stop, fail_child, pass_child in np.column_stack(
            [splits, starts, stops, failing, passing]
        ).tolist():
            path = node_path[node]
            rows = self.holders[start:stop].astype(np.intp)
            row_path[rows.compress(row_path[rows] == path)] = pass_child
            node_path[fail_child], node_path[pass_child], path_leaf[path] = (
                path,
                pass_child,
                fail_child,
            )
        return path_leaf.take(row_path)


@dataclass(frozen=True)
class TrainingRows:
    """Blocks of `n` training rows. `changes` holds the label and weight updates not yet materialized.

    The summary statistics describe the original labels and weights.
    """

    blocks: DataFrame
    coding: FeatureQuantizer
    tasks: int
    n: int
    entries: int
    low: float | None
    high: float | None
    mean: float | None
    heaviest: float | None
    changes: tuple[RowUpdate, ...] = ()

    @classmethod
    @contextmanager
    def of(
        cls,
        dataset: DataFrame,
        coding: FeatureQuantizer,
        weight: str | None,
        subsets: Sequence[Column] = (),
    ) -> Iterator["TrainingRows"]:
        numeric_cols = F.col("label"), F.col(weight) if weight else F.lit(1)
        columns = [
            col.cast("double").alias(name)
            for col, name in zip(numeric_cols, ("label", "weight"))
        ]
        if subsets:
            columns.append(
                F.array(
                    *[F.coalesce(subset, F.lit(False)) for subset in subsets]
                ).alias("member")
            )
        sort_key = F.shiftrightunsigned(row_hash(dataset), 2).alias("draw")
        with cached(
            dataset.select(sort_key, *columns, *feature_parts(dataset))
        ) as rows:
            mean = F.try_divide(
                F.sum(F.col("label") * F.col("weight")), F.sum("weight")
            )
            sizes = F.count("*"), F.coalesce(F.sum(F.size("slots") + 1), F.lit(0))
            n, entries, *stats = rows.agg(
                *sizes, F.min("label"), F.max("label"), mean, F.max("weight")
            ).first()
            tasks = compute_task_count(dataset.sparkSession, entries, *ENTRIES_PER_TASK)
            num_blocks = tasks * (entries // (tasks * ENTRIES_PER_BLOCK) + 1)
            with cached(
                _coded_blocks(rows, coding, num_blocks, tasks), packed=False
            ) as blocks:
                yield cls(blocks, coding, tasks, n, entries, *stats)

    @contextmanager
    def confined(self, coding: FeatureQuantizer) -> Iterator["TrainingRows"]:
        """Project the rows onto `coding` without a shuffle. It must have the same precision and a subset of slots."""
        source = self.coding
        if np.array_equal(coding.ranges, source.ranges):
            yield self
            return

        def project_block(block: Block, rows: InvertedIndex) -> list[tuple]:
            projected, inverse = block.confined(
                *coding.code(source.slots(block.codes), source.values(block.codes))
            ).distinct()
            return [_with_inverted_index(projected, inverse[rows.of_rank])]

        with cached(self._rewritten(project_block), packed=False) as blocks:
            data = replace(self, blocks=blocks, coding=coding, changes=())
            sizes = collect_messages(
                data.send(
                    lambda block, rows: [(0, int(block.lengths[rows.of_rank].sum()))]
                )
            )
            yield replace(data, entries=sum(sizes) + self.n)

    @contextmanager
    def subset(self, number: int) -> Iterator["TrainingRows"]:
        """Select a subset defined at encoding time and re-rank it as a standalone dataset, without a shuffle."""

        def compute_stats(
            block: Block, rows: InvertedIndex
        ) -> Iterator[tuple[int, tuple]]:
            if len(row_idx := rows.of_rank[rows.members[number]]):
                labels = block.labels[row_idx]
                weights = block.weights[row_idx]
                sums = (
                    len(row_idx),
                    int(block.lengths[row_idx].sum()),
                    float(labels @ weights),
                    float(weights.sum()),
                )
                yield 0, (
                    block.first,
                    sums,
                    float(labels.min()),
                    float(labels.max()),
                    float(weights.max()),
                )

        def filter_block(block: Block, rows: InvertedIndex) -> Iterator[tuple]:
            if len(row_idx := rows.of_rank[rows.members[number]]):
                encoded = pa.array(row_idx).dictionary_encode()
                filtered = block.take(
                    encoded.dictionary.to_numpy(), block.lists
                )._replace(first=first_ranks[block.first])
                yield _with_inverted_index(
                    filtered, downcast_unsigned(encoded.indices.to_numpy())
                )

        if not (block_stats := sorted(collect_messages(self.send(compute_stats)))):
            yield TrainingRows(
                self.blocks.limit(0), self.coding, 1, 0, 0, None, None, None, None
            )
            return
        starts, block_sums, min_labels, max_labels, max_weights = zip(*block_stats)
        first_ranks = dict(
            zip(starts, accumulate((size for size, *_ in block_sums), initial=0))
        )
        n, entries, weighted_sum, total_weight = map(sum, zip(*block_sums))
        stats = (
            min(min_labels),
            max(max_labels),
            weighted_sum / total_weight if total_weight else None,
            max(max_weights),
        )
        with cached(self._rewritten(filter_block), packed=False) as blocks:
            yield TrainingRows(blocks, self.coding, self.tasks, n, entries + n, *stats)

    def changed(self, update: RowUpdate) -> "TrainingRows":
        """Lazily update labels and weights. Periodic materialization keeps the cost of a long update chain linear."""
        pending = replace(self, changes=(*self.changes, update))
        if len(pending.changes) < PENDING_CHANGES:
            return pending
        blocks = pending._rewritten(
            lambda block, rows: [(*block, rows.bounds, rows.holders, rows.of_rank)]
        )
        return replace(self, blocks=materialize(blocks), changes=())

    def send(
        self, func: Callable[[Block, Rows], Iterable[tuple[int, Any]]]
    ) -> DataFrame:
        """Apply `func` to each block and its index. Return its (address, payload) pairs as `MESSAGE_SCHEMA` rows."""
        return self.send_per_task(
            lambda blocks: (msg for block, rows in blocks for msg in func(block, rows))
        )

    def send_per_task(
        self, func: Callable[[Iterator[tuple[Block, Rows]]], Iterable[tuple[int, Any]]]
    ) -> DataFrame:
        """Like `send`, but call `func` once per partition with all of its blocks."""
        reader = self._reader()
        return self.blocks.mapInArrow(
            lambda batches: (serialize_message(*msg) for msg in func(reader(batches))),
            MESSAGE_SCHEMA,
        )

    def _rewritten(
        self, func: Callable[[Block, InvertedIndex], Iterable[tuple]]
    ) -> DataFrame:
        """Apply `func` to each block and return the resulting blocks in serialized form."""
        reader = self._reader()

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                sliced(record)
                for block, rows in reader(batches)
                for record in func(block, rows)
            )

        return self.blocks.mapInArrow(rewrite, SLICE_SCHEMA)

    def _reader(
        self,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[Block, Rows]]]:
        """Return an executor-side function that deserializes a partition's blocks and applies pending updates."""
        coding, pending = self.coding, self.changes

        def read_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[Block, Rows]]:
            for record in deserialize_slices(batches):
                block = Block(*record[: len(Block._fields)])
                rows = InvertedIndex(
                    coding, len(block.labels), block.codes, *record[len(block) :]
                )
                for update in pending:
                    labels, weights = update(rows, block.labels, block.weights)
                    block = block._replace(labels=labels, weights=weights)
                yield block, rows

        return read_blocks


def bootstrap_counts(n: int, ranks: range, seed: Sequence[int]) -> np.ndarray:
    """Return the count of each of `ranks` in a bootstrap sample of exactly `n` draws from `n` rows.

    Draws are split recursively between the two halves of the rank range. Each split has its own seed,
    so all blocks agree on it, and each block recurses only into the halves that it overlaps.
    """

    def sample_range(low: int, high: int, draws: int) -> list[np.ndarray]:
        if high <= ranks.start or low >= ranks.stop:
            return []
        rng = np.random.default_rng([*seed, low, high])
        middle = (low + high) // 2
        if high - low <= RANKS_PER_BATCH:
            counts = np.bincount(
                rng.integers(high - low, size=draws), minlength=high - low
            )
            return [counts[max(ranks.start - low, 0) : ranks.stop - low]]
        lower_draws = rng.binomial(draws, (middle - low) / (high - low))
        return sample_range(low, middle, lower_draws) + sample_range(
            middle, high, draws - lower_draws
        )

    return np.concatenate(sample_range(0, n, n))


def iter_row_chunks(
    lengths: np.ndarray, chunk_size: int | None = None
) -> Iterator[tuple[slice, slice]]:
    """Yield consecutive (row slice, entry slice) chunks, small enough to stay in the CPU cache."""
    starts = np.append(0, np.cumsum(lengths))
    boundaries = np.searchsorted(
        starts, np.arange(0, starts[-1], chunk_size or ENTRIES_IN_CACHE)
    ).tolist()
    return (
        (slice(a, b), slice(starts[a], starts[b]))
        for a, b in pairwise([*boundaries, len(lengths)])
    )


def add_rows(
    totals: np.ndarray, entries: np.ndarray, lengths: np.ndarray, sums: np.ndarray
) -> None:
    """Scatter-add each row's column of `sums` into `totals` at its `entries`, which `lengths` splits by row."""
    for row_slice, entry_slice in iter_row_chunks(lengths):
        indices = entries[entry_slice].astype(np.intp)
        for total, stat in zip(totals, sums):
            np.add.at(total, indices, np.repeat(stat[row_slice], lengths[row_slice]))


def sum_by_index(places: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Sum the columns of `sums` into `count` groups, using `places` as the group indices."""
    totals = np.zeros((len(sums), count), np.int64)
    # Arrays deserialized after a shuffle carry a copy of their dtype, which sends `add.at` down a much slower path.
    for total, stat in zip(
        totals, sums.astype(np.int64, copy=False).view(totals.dtype)
    ):
        np.add.at(total, places, stat)
    return totals


def union_codes(code_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Return the sorted, distinct codes of several arrays."""
    codes = np.sort(np.concatenate(list(code_arrays)))
    return codes[changes(codes)]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of an array of small non-negative integers, and each element's index among them."""
    span = int(values.max(initial=0)) + 1
    if span > 128 * len(values):
        distinct, inverse = np.unique(values, return_inverse=True)
        return distinct.astype(np.int64), inverse.astype(np.int32)
    chunks = [
        slice(start, start + ENTRIES_IN_CACHE)
        for start in range(0, len(values), ENTRIES_IN_CACHE)
    ]
    used = np.zeros(span, bool)
    index_map = np.empty(span, np.int32)
    inverse = np.empty(len(values), np.int32)
    for chunk in chunks:
        used[values[chunk].astype(np.intp)] = True
    distinct = np.flatnonzero(used)
    index_map[distinct] = np.arange(len(distinct), dtype=np.int32)
    for chunk in chunks:
        inverse[chunk] = index_map.take(values[chunk])
    return distinct, inverse


def encode_block(table: pa.Table, coding: FeatureQuantizer, first: int) -> tuple:
    """Sort rows by `draw` and encode them for storage: the block's fields, then `bounds`, `holders` and `of_rank`."""
    order = pc.sort_indices(table["draw"]).to_numpy()
    numeric_cols = (table[name].to_numpy()[order] for name in ("label", "weight"))
    return _with_inverted_index(
        *Block(first, *numeric_cols, *_encode_rows(table, coding, order)).distinct()
    )


def _with_inverted_index(block: Block, row_by_rank: np.ndarray) -> tuple:
    postings = block.entries.astype(np.int64)
    bounds = np.append(0, np.cumsum(np.bincount(postings)))
    for rows, entry_slice in iter_row_chunks(block.lengths):
        postings[entry_slice] = postings[entry_slice] << 32 | np.repeat(
            np.arange(rows.start, rows.stop), block.lengths[rows]
        )
    postings.sort()
    postings &= (1 << 32) - 1
    return *block, bounds, downcast_unsigned(postings), row_by_rank


def _encode_rows(
    table: pa.Table, coding: FeatureQuantizer, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's lengths, entries and codes. Rows are encoded in chunks and put in `order` once compact."""
    lengths, code_chunks = [], []
    for batch in table.to_batches():
        batch_lengths = np.zeros(len(batch), np.int64)
        for rows, _ in iter_row_chunks(pc.list_value_length(batch["slots"]).to_numpy()):
            row, slot, value = to_coordinates(
                batch["slots"][rows], batch["values"][rows]
            )
            mask, chunk_codes = coding.code(slot, value)
            batch_lengths[rows] = np.bincount(
                row[mask], minlength=rows.stop - rows.start
            )
            code_chunks.append(chunk_codes)
        lengths.append(batch_lengths)
    encoded = (
        pa.chunked_array(code_chunks, pa.int64()).dictionary_encode().combine_chunks()
    )
    codes, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    lists = RowLists(
        downcast_unsigned(inverse)[encoded.indices.to_numpy()], np.concatenate(lengths)
    )
    return lists.lengths[order], lists.take(order), codes


def _coded_blocks(
    rows: DataFrame, coding: FeatureQuantizer, count: int, tasks: int
) -> DataFrame:
    bucketed_df = rows.withColumn(
        "block", F.expr(f"int(draw div {2**62 // count + 1})")
    )
    sizes = [0]
    if count > 1:
        block_counts = bucketed_df.groupBy("block").count().toArrow()
        sizes = np.bincount(block_counts["block"], block_counts["count"], count).astype(
            np.int64
        )
    first_ranks = np.cumsum(sizes) - sizes

    def encode_group(table: pa.Table) -> pa.Table:
        record = encode_block(
            table, coding, int(first_ranks[table["block"][0].as_py()])
        )
        if "member" in table.column_names:
            flags = pc.list_flatten(
                table["member"].take(pc.sort_indices(table["draw"]))
            ).to_numpy()
            record += (flags.reshape(len(table), -1).T,)
        return pa.table(sliced(record))

    return (
        bucketed_df.repartitionById(tasks, "block")
        .groupBy("block")
        .applyInArrow(encode_group, SLICE_SCHEMA)
    )
