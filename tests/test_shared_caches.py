"""Check that concurrent operations on equivalent DataFrames share one cache entry."""

import pytest

from tests.dense import make_sparse_count_data, table
from yearmark.models.trees import Forest, Tree
from yearmark.runtime import cached


def test_dataframe_stays_cached_until_last_reference_is_released_even_on_error(spark):
    with cached(spark.range(4711)) as shared_df:
        with pytest.raises(KeyError), cached(spark.range(4711)), cached(
            spark.range(4712)
        ) as other_df:
            raise KeyError
        assert shared_df.storageLevel.useMemory and not other_df.storageLevel.useMemory
    assert not shared_df.storageLevel.useMemory


def test_completed_fit_does_not_unpersist_encoded_rows_still_in_use(spark):
    df = table(spark, *make_sparse_count_data(50, 3))
    with Tree()._shared_rows(df) as encoded_rows:
        Forest(trees=2, max_depth=2).fit(df)
        assert encoded_rows.blocks.storageLevel.useMemory
    assert not encoded_rows.blocks.storageLevel.useMemory
