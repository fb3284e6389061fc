"""Tests for encoding row blocks for tree training."""

import tracemalloc

import numpy as np
import pyarrow as pa

from yearmark.models.tree_rows import Block, encode_block
from yearmark.models.tree_splits import FeatureQuantizer
from yearmark.operators.linalg import as_lists


def test_encode_block_sorts_by_draw_with_bounded_memory_per_entry():
    rng = np.random.default_rng(0)
    n = 20_000
    quantizer = FeatureQuantizer(np.array([[0, 50]]), 4)
    slots = np.tile(np.arange(50), (n, 1))
    values = rng.normal(size=(n, 50)).round(1)
    sort_keys = rng.permutation(n)
    scalar_columns = {"draw": sort_keys, "label": sort_keys / 2, "weight": np.ones(n)}
    batches = pa.table(
        scalar_columns | {"slots": as_lists(slots), "values": as_lists(values)}
    ).to_batches(3000)
    tracemalloc.start()
    *fields, offsets, row_indices, _ = encode_block(
        pa.Table.from_batches(batches), quantizer, 7
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    block, (used, codes) = Block(*fields), quantizer.code(
        slots.ravel(), values[np.argsort(sort_keys)].ravel()
    )
    assert block.first == 7 and np.array_equal(block.labels, np.arange(n) / 2)
    assert np.array_equal(block.codes[block.entries], codes)
    assert np.array_equal(np.repeat(block.codes, np.diff(offsets)), np.sort(codes))
    assert np.array_equal(
        row_indices, np.repeat(np.arange(n), 50)[used][np.argsort(codes, kind="stable")]
    )
    assert peak_bytes < 30 * values.size
