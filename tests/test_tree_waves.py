"""Tests for pipelining the tree batches of a large forest."""

import threading

import numpy as np

from tests.dense import make_nonlinear_data, table
from yearmark.models import tree_growth
from yearmark.models.trees import Forest
from yearmark.runtime import map_pipelined


def test_tree_batch_starts_before_previous_batch_finishes(spark, monkeypatch):
    df = table(spark, *make_nonlinear_data(60))
    forest = Forest(trees=8, max_depth=5)
    expected = forest.fit(df).trees
    barrier = threading.Barrier(2, timeout=120)
    fetch = tree_growth._fetch

    def fetch_after_barrier(tree_batch):
        barrier.wait()
        return fetch(tree_batch)

    monkeypatch.setattr(tree_growth, "DRAWS_PER_PART", 1)
    monkeypatch.setattr(tree_growth, "_fetch", fetch_after_barrier)
    actual = forest.fit(df).trees
    for name in "tree", "slot", "threshold", "children", "n", "value":
        assert np.array_equal(getattr(actual, name), getattr(expected, name))


def test_map_pipelined_preserves_order_with_at_most_two_items_in_flight(spark):
    finished = []

    def generate_items():
        for number in range(20):
            assert number - len(finished) < 2
            yield number

    assert map_pipelined(
        spark, lambda number: finished.append(number) or number, generate_items()
    ) == list(range(20))
