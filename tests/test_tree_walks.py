"""Tests for tree traversal with sparse rows."""

import numpy as np
import pytest

from yearmark.models.tree_nodes import NONE, SparseRows, Trees

DEPTH = 9


def random_tree(n_features: int) -> Trees:
    """Build a random tree in which about 10% of nodes become leaves before the maximum depth."""
    rng = np.random.default_rng(0)
    nodes = np.arange(2 ** (DEPTH + 1) - 1)
    depth = np.log2(nodes + 1).astype(np.int32)
    zeros = np.zeros(len(nodes))
    is_split = (depth < DEPTH) & ((depth < 2) | (rng.random(len(nodes)) < 0.9))
    slot = np.where(is_split, rng.integers(n_features, size=len(nodes)), NONE).astype(
        np.int32
    )
    children = np.where(is_split[:, None], 2 * nodes[:, None] + [1, 2], NONE).astype(
        np.int32
    )
    return Trees(
        zeros,
        depth,
        zeros,
        zeros,
        slot,
        rng.normal(size=len(nodes)) / 2,
        zeros,
        zeros,
        children,
    )


def sparse_rows(features: np.ndarray) -> SparseRows:
    row, slot = np.nonzero(features)
    return SparseRows(len(features), (row, slot, features[row, slot]))


@pytest.mark.parametrize("densities", [[0], [0, 0.02, 0], [0.1, 1], [0] * 40 + [0.5]])
def test_leaves_match_naive_traversal_for_empty_short_and_long_rows(densities):
    rng = np.random.default_rng(1)
    tree = random_tree(700)
    features = rng.normal(size=(400, 700)) * (
        rng.random((400, 700)) < np.resize(densities, 400)[:, None]
    )

    def find_leaf(values: np.ndarray) -> int:
        node = 0
        while tree.children[node, 0] != NONE:
            node = tree.children[
                node, int(values[tree.slot[node]] > tree.threshold[node])
            ]
        return node

    assert sparse_rows(features).leaves(tree).tolist() == list(map(find_leaf, features))


def test_short_row_lookups_avoid_binary_search_of_batch(monkeypatch):
    rows = sparse_rows(np.random.default_rng(1).normal(size=(400, 30)))
    searched = []
    searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda keys, queries: searched.extend(queries) or searchsorted(keys, queries),
    )
    assert len(set(rows.leaves(random_tree(30)))) > 50 and not searched


def test_traversal_skips_most_lookups_of_absent_features(monkeypatch):
    rng = np.random.default_rng(1)
    tree = random_tree(700)
    lookups = []
    find = SparseRows._find
    rows = sparse_rows(rng.normal(size=(400, 700)) * (rng.random((400, 700)) < 0.03))
    monkeypatch.setattr(
        SparseRows, "_find", lambda *args: lookups.extend(args[1]) or find(*args)
    )
    steps = tree.depth[rows.leaves(tree)].sum()
    assert 0 < len(lookups) < steps / 3
