"""Distributed tree training on sparse data with any number of rows and features (Panda et al., "PLANET", 2009).

Large nodes at the top of each tree (its crown) are split level by level: rows stay in their partitions
and only the sums per node and candidate code are shuffled. Once a node fits in a single task, its rows
are shuffled to that task and its subtree is grown in memory. Both phases apply the same split rules
to the same sums, so the size threshold never affects the resulting trees.

Trees are trained in batches (waves), with at most two running concurrently, so peak shuffle size
does not grow with the number of trees. The crowns of several waves share each pass over the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched
from math import ceil, frexp, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from yearmark.models.subtrees import Draws, Sampler, SubtreeGrower
from yearmark.models.tree_levels import split_level
from yearmark.models.tree_nodes import NODE_SCHEMA, NONE, Rows, Trees
from yearmark.models.tree_rows import (
    ENTRIES_PER_TASK,
    Block,
    TrainingRows,
    downcast_unsigned,
    factorize,
)
from yearmark.models.tree_splits import COUNT, Frontier, Packing, SplitRules
from yearmark.models.tree_table import TreeTable
from yearmark.operators.parcels import group_by_address, deserialize_messages
from yearmark.runtime import Limit, map_pipelined, release_unused, new_scratch_dir

# Sums over all rows use about this many bits, so doubles still represent them exactly.
SUM_BITS = 48
DRAWS_PER_PART = 1_000_000
LEVELS_PER_BATCH = 256
MIN_TREE_TOPS_PER_BATCH = 128
MIN_TREES_PER_WAVE = 4
# Up to this tree depth, a few extra aggregation passes are cheaper than shuffling rows.
SHALLOW_DEPTH = 4

Wave = tuple[pa.Table, DataFrame | None]


@dataclass(frozen=True)
class Goal:
    """Bounds on the training target: labels are within `reach` of `centre` and weights are at most `heaviest`."""

    centre: float
    reach: float
    heaviest: float

    @classmethod
    def of(cls, data: TrainingRows) -> "Goal":
        """Return the bounds of the original labels and weights."""
        return cls(data.low, data.high - data.low, data.heaviest)


def grow_trees(
    data: TrainingRows,
    target: Goal,
    rules: SplitRules,
    trees: range,
    bootstrap: bool = False,
    max_local_nodes: float = inf,
) -> pa.Table | TreeTable:
    """Train the given tree IDs. Return a `NODE_SCHEMA` Arrow table, or a stored table above `max_local_nodes` nodes."""
    spark = data.blocks.sparkSession
    scale = 2.0 ** (SUM_BITS - data.n.bit_length()) / next_power_of_two(target.heaviest)
    total_weight = scale * target.heaviest * data.n or 1.0
    rules = replace(
        rules,
        centre=target.centre,
        unit=next_power_of_two(target.reach),
        total_weight=total_weight,
    )
    sampler = Sampler(rules, data.n, bootstrap, scale)
    wave_size = max(
        MIN_TREES_PER_WAVE,
        2 * spark.sparkContext.defaultParallelism * _samples_per_task(data) // data.n,
    )
    batch_size = wave_size * ceil(MIN_TREE_TOPS_PER_BATCH / wave_size)
    waves = (
        wave
        for batch in _batch_trees(trees, batch_size)
        for wave in _waves(data, sampler, batch, wave_size)
    )

    max_leaves = min(data.n / rules.min_leaf, 2 ** min(rules.max_depth, 62))
    if len(trees) * 2 * max_leaves <= max_local_nodes:
        return pa.concat_tables(
            nodes for wave in map_pipelined(spark, _fetch, waves) for nodes in wave
        )
    scratch_dir = new_scratch_dir(spark)
    schema = from_arrow_schema(NODE_SCHEMA)

    def write_wave(indexed_wave: tuple[int, Wave]) -> None:
        wave_idx, (crown, subtrees_df) = indexed_wave
        if subtrees_df:
            subtrees_df.write.parquet(f"{scratch_dir}/subtrees-{wave_idx}")
        if len(crown):
            spark.createDataFrame(crown, schema).coalesce(1).write.parquet(
                f"{scratch_dir}/crowns-{wave_idx}"
            )

    map_pipelined(spark, write_wave, enumerate(waves))
    nodes = spark.read.schema(schema).parquet(scratch_dir, recursiveFileLookup=True)
    return (
        nodes.toArrow()
        if nodes.count() <= max_local_nodes
        else TreeTable(nodes, len(trees), wave_size)
    )


def next_power_of_two(value: float) -> float:
    """Return the next power of two above `value`. Scaling by it is lossless, so integer labels stay exact."""
    return 2.0 ** frexp(value)[1]


def _batch_trees(trees: range, size: int) -> Iterator[range]:
    return (trees[start : start + size] for start in range(0, len(trees), size))


def _fetch(wave: Wave) -> list[pa.Table]:
    crown, subtrees_df = wave
    return [crown, subtrees_df.toArrow()] if subtrees_df else [crown]


def _waves(
    data: TrainingRows, sampler: Sampler, trees: range, wave_size: int
) -> Iterator[Wave]:
    """Yield the crown nodes and their subtrees for each wave of `wave_size` trees."""
    crowns, small = _crowns(data, sampler, trees)
    for wave in _batch_trees(trees, wave_size):
        release_unused(data.blocks.sparkSession)
        crown = crowns.filter(np.isin(crowns["tree"].to_numpy(), wave))
        subtree_roots = small[np.isin(small.tree, wave)]
        yield crown, (
            _grow_subtrees(data, sampler, crown, _with_parts(subtree_roots, data))
            if len(subtree_roots)
            else None
        )


def _crowns(
    data: TrainingRows, sampler: Sampler, trees: range
) -> tuple[pa.Table, Frontier]:
    """Grow the crowns and return them with the nodes that fit in one task. Even a single tree is parallelised."""
    balanced_rows = data.n * len(trees) // min(data.tasks, MIN_TREES_PER_WAVE)
    max_rows = min(
        Limit.SINGLE_TASK_ROWS.of(data.blocks.sparkSession),
        _max_rows_per_task(data),
        balanced_rows,
    )
    rules = sampler.rules
    frontier = Frontier.roots(trees, data.n)
    if data.n > max_rows and rules.max_depth <= SHALLOW_DEPTH:
        max_rows = 0
    small, crown = frontier[:0], []
    while len(frontier):
        # A root's sums have not been computed yet, so it cannot be turned into a leaf here.
        can_split = rules.may_split(frontier) | (frontier.depth == 0)
        fits_in_task = frontier.sums[COUNT] <= max_rows
        crown.append((frontier[~can_split], None))
        small = small + frontier[can_split & fits_in_task]
        frontier = frontier[can_split & ~fits_in_task]
        if len(frontier):
            release_unused(data.blocks.sparkSession)
            router = _build_router(
                rules, rules.describe([*crown, (small, None)]), frontier
            )
            frontier, splits = split_level(data, sampler, frontier, router)
            crown.append((frontier, splits))
            frontier = frontier.children(splits)
    return rules.describe(crown), small


def _grow_subtrees(
    data: TrainingRows, sampler: Sampler, crown: pa.Table, small: Frontier
) -> DataFrame:
    """Grow the subtrees rooted at the `small` nodes. Each row is sent once to every partition that needs it."""
    rules = sampler.rules
    router = _build_router(sampler.rules, crown, small)

    def partition_block(block: Block, rows: Rows) -> Iterator[tuple[int, tuple]]:
        row, node, counts = map(
            np.concatenate, zip(*sampler.drawn(block, rows, router))
        )
        row_lists = block.lists
        node = downcast_unsigned(node)
        counts = downcast_unsigned(counts)
        for partition, sample_idx in group_by_address(
            downcast_unsigned(small.part).take(node)
        ):
            unique_rows, row_idx = factorize(row[sample_idx])
            yield partition, (
                tuple(block.take(unique_rows, row_lists)),
                (downcast_unsigned(row_idx), node[sample_idx], counts[sample_idx]),
            )

    def grow_partition_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (messages := list(deserialize_messages(batches))):
            return
        chunks, chunk_samples = zip(*messages)
        chunks = list(map(Block._make, chunks))
        block = Block.joined(chunks)
        packing = Packing.of(sums := sampler.sums(block), sampler.n)
        root_idx, samples = Draws.of(
            chunk_samples, [len(chunk.labels) for chunk in chunks], packing.packed(sums)
        )
        for levels in batched(
            SubtreeGrower(block, rules, packing).levels(small[root_idx], samples),
            LEVELS_PER_BATCH,
        ):
            yield from rules.describe(levels, roots=small[root_idx]).to_batches()

    partitioned_df = data.send(partition_block).repartitionById(
        int(small.part.max()) + 1, "address"
    )
    return partitioned_df.mapInArrow(
        grow_partition_subtrees, from_arrow_schema(NODE_SCHEMA)
    )


def _build_router(
    rules: SplitRules, other_nodes: pa.Table, frontier: Frontier
) -> Trees:
    """Build the partial trees, setting each node's `part` to its frontier index, or `NONE` outside the frontier."""
    unassigned_nodes = other_nodes.set_column(
        NODE_SCHEMA.get_field_index("part"),
        "part",
        [np.full(len(other_nodes), NONE, np.int32)],
    )
    frontier_nodes = rules.describe(
        [(replace(frontier, part=np.arange(len(frontier))), None)]
    )
    return Trees.of(pa.concat_tables([unassigned_nodes, frontier_nodes]))


def _with_parts(small: Frontier, data: TrainingRows) -> Frontier:
    """Assign nodes to partitions, balancing the load and co-locating nodes of the same tree."""
    small = small[np.argsort(small.tree, kind="stable")]
    counts = small.sums[COUNT]
    cores = data.blocks.sparkSession.sparkContext.defaultParallelism
    parallelism = min(
        cores, ceil(int(counts.sum()) * data.entries / data.n / ENTRIES_PER_TASK[0])
    )
    partition_size = ceil(
        counts.sum()
        / (parallelism * ceil(counts.sum() / _samples_per_task(data) / parallelism))
    )
    return replace(
        small,
        part=np.unique(
            (np.cumsum(counts) - counts) // partition_size, return_inverse=True
        )[1],
    )


def _max_rows_per_task(data: TrainingRows) -> int:
    return max(1, ENTRIES_PER_TASK[1] * data.n // data.entries)


def _samples_per_task(data: TrainingRows) -> int:
    """Return the number of samples per task, which may exceed the row limit if the whole table fits in one task."""
    return (
        DRAWS_PER_PART
        if data.n <= _max_rows_per_task(data)
        else min(DRAWS_PER_PART, _max_rows_per_task(data))
    )
