"""Tests for how a tree training pass reads its encoded rows."""

import numpy as np
import pyarrow as pa
import pytest

from tests.dense import make_sparse_count_data, table
from yearmark.models.tree_rows import TrainingRows
from yearmark.models.tree_splits import FeatureQuantizer
from yearmark.operators import parcels


def test_training_pass_reads_uncompressed_blocks_in_small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    features, labels = make_sparse_count_data(2000, 6)
    with TrainingRows.of(
        table(session, features, labels), FeatureQuantizer(np.array([[0, 6]]), 4), None
    ) as data:
        sizes_df = data.blocks.mapInArrow(
            lambda batches: (
                parcels.serialize_message(0, batch.nbytes) for batch in batches
            ),
            parcels.MESSAGE_SCHEMA,
        )
        sizes = parcels.collect_messages(sizes_df)
        assert (
            max(sizes) < 6000 < sum(sizes) / 5 and data.blocks.storageLevel.deserialized
        )
        (actual_labels,) = parcels.collect_messages(
            data.send(lambda block, index: [(0, block.labels[index.of_rank])])
        )
    assert sorted(actual_labels) == sorted(labels)


@pytest.mark.parametrize("rows_per_batch", [1, 7, 10_000])
def test_slices_round_trip_for_any_batch_size(rows_per_batch):
    payloads = [(size, np.arange(size), None) for size in (0, 1, 40_000, 3, 500)]
    serialized = pa.Table.from_batches(map(parcels.sliced, payloads)).combine_chunks()
    batches = [
        chunk
        for batch in serialized.to_batches(rows_per_batch)
        for chunk in (batch[:0], batch)
    ]
    np.testing.assert_equal(list(parcels.deserialize_slices(batches)), payloads)
    assert list(parcels.deserialize_slices([])) == []
