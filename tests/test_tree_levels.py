"""Tests for a task's memory use and reads while it builds histograms for a level of large nodes."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from yearmark.models import tree_growth, tree_levels
from yearmark.models.subtrees import Sampler
from yearmark.models.tree_nodes import NODE_SCHEMA
from yearmark.models.tree_rows import Block, RowLists, InvertedIndex, encode_block
from yearmark.models.tree_splits import (
    COUNT,
    FeatureQuantizer,
    Frontier,
    SplitRules,
    Splits,
)
from yearmark.operators.linalg import as_lists
from yearmark.operators.parcels import deserialize_messages, serialize_message


def test_level_aggregation_has_bounded_memory_overhead_per_entry():
    n = 10_000
    row_length = 100
    quantizer = FeatureQuantizer(np.array([[0, 200]]), 4)
    codes = quantizer.code(np.arange(2 * row_length), np.ones(2 * row_length))[1]
    group_ids = np.arange(n) % 2
    entries = (
        (row_length * group_ids[:, None] + np.arange(row_length))
        .astype(np.uint8)
        .ravel()
    )
    row_indices = np.argsort(entries, kind="stable") // row_length
    index = InvertedIndex(
        quantizer,
        n,
        codes,
        np.arange(2 * row_length + 1) * n // 2,
        row_indices,
        np.arange(n),
    )
    blocks = [
        Block(
            k * n,
            group_ids.astype(float),
            np.ones(n),
            np.full(n, row_length),
            entries,
            codes,
        )
        for k in range(4)
    ]
    rules = SplitRules(quantizer, 2 * row_length, 3, 2, 1, 0.0, 0)
    roots = Frontier.roots(range(1), 4 * n)
    router = tree_growth._build_router(rules, NODE_SCHEMA.empty_table(), roots)
    level = tree_levels._Level(
        Sampler(rules, 4 * n, False, 1.0), roots, router, lanes=1
    )

    tracemalloc.start()
    bins = [
        serialize_message(*message)
        for message in level.tally((block, index) for block in blocks)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    ((_, totals, splits),) = deserialize_messages(level.choose(bins))
    assert totals[:, 0].tolist() == [4 * n, 4 * n, 2 * n] and Splits(*splits).sums[
        COUNT
    ].tolist() == [2 * n]
    assert peak_bytes < 4 * len(blocks) * len(entries)


@pytest.mark.parametrize("heaviest", [1, 3])
def test_large_nodes_read_only_candidate_features_and_match_row_scan(
    monkeypatch, heaviest
):
    rng = np.random.default_rng(0)
    n = 2000
    n_features = 100
    quantizer = FeatureQuantizer(np.array([[0, 100]]), 4)
    indexed_blocks = []
    for first_row in 0, n:
        scalar_columns = {
            "label": rng.random(n),
            "weight": rng.integers(heaviest, size=n) + 1.0,
            "draw": np.arange(n),
        }
        slots = np.tile(np.arange(n_features), (n, 1))
        values = rng.integers(-2, 3 + first_row // n, (n, n_features)) / 2
        table = pa.table(
            scalar_columns | {"slots": as_lists(slots), "values": as_lists(values)}
        )
        *fields, offsets, row_indices, row_by_rank = encode_block(
            table, quantizer, first_row
        )
        indexed_blocks.append(
            (
                Block(*fields),
                InvertedIndex(
                    quantizer, n, fields[-1], offsets, row_indices, row_by_rank
                ),
            )
        )
    rules = SplitRules(quantizer, 10, 3, 2, 1, 0.0, 0)
    roots = Frontier.roots(range(3), 2 * n)
    router = tree_growth._build_router(rules, NODE_SCHEMA.empty_table(), roots)
    level = tree_levels._Level(Sampler(rules, 2 * n, True, 1024.0), roots, router, 3)
    read_counts = []
    take = RowLists.take
    monkeypatch.setattr(
        RowLists,
        "take",
        lambda self, rows: read_counts.append(self.lengths[rows].sum())
        or take(self, rows),
    )

    index_messages = [
        serialize_message(*message) for message in level.tally(indexed_blocks)
    ]
    assert sum(read_counts) <= len(roots) * 2 * n * rules.offered
    monkeypatch.setattr(tree_levels, "HOLDERS_PER_ENTRY", 0)
    np.testing.assert_equal(
        list(deserialize_messages(index_messages)),
        [payload for _, payload in level.tally(indexed_blocks)],
    )
