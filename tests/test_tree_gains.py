"""Tests for selecting the best split of nodes with many histogram bins."""

import tracemalloc

import numpy as np

from yearmark.models.tree_splits import FeatureQuantizer, Frontier, Packing, SplitRules


def test_best_splits_uses_bounded_memory_per_bin_and_skips_nodes_without_bins():
    n_features, packing = 500_000, Packing(1, 1, 8)
    quantizer = FeatureQuantizer(np.array([[0, n_features]]), 4)
    zeros = np.zeros(3, np.int64)
    frontier = Frontier(
        np.arange(3),
        zeros,
        zeros + 1,
        zeros,
        zeros,
        np.array([zeros + 100, zeros + 100, zeros + 50]),
    )
    labels = np.where(np.arange(n_features) == 77, 10, 5)
    counts = np.full(n_features, 10)
    codes = quantizer.code(np.arange(n_features), np.ones(n_features))[1]
    sums = packing.packed(np.array([counts, counts, labels]))
    rules = SplitRules(quantizer, n_features, 3, 2, 1, 0.0, 0)
    node_ids = np.ones(n_features, np.int64)

    tracemalloc.start()
    splits = rules.best_splits(frontier, node_ids, codes, sums, packing)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert splits.nodes.tolist() == [1] and quantizer.slots(splits.tests).tolist() == [
        77
    ]
    assert (
        splits.gains.tolist() == [5**2 * 100 / (10 * 90)]
        and peak_bytes < 80 * n_features
    )
