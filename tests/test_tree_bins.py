"""Tests for aggregating the histogram bins exchanged between tasks."""

import timeit

import numpy as np

from yearmark.models.tree_rows import sum_by_index
from yearmark.operators.parcels import deserialize_messages, serialize_message


def test_deserialized_bins_aggregate_about_as_fast_as_local_bins():
    indices = np.arange(500_000) % 1000
    local = np.arange(1_000_000).reshape(2, -1) << 30
    (deserialized,) = deserialize_messages([serialize_message(0, local)])

    def time_aggregation(sums: np.ndarray) -> float:
        return min(
            timeit.repeat(
                lambda: sum_by_index(indices, sums, 1000), number=1, repeat=15
            )
        )

    assert np.array_equal(
        sum_by_index(indices, deserialized, 1000),
        local.reshape(2, -1, 1000).sum(axis=1),
    )
    assert time_aggregation(deserialized) < 5 * time_aggregation(local)
