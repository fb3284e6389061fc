"""Stream deduplication. Rows with the same ID are assumed to be identical."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per ID. Duplicates can be arbitrarily late, so there is no watermark or state eviction."""
    return deduplicate_within_batches(df, id_column).dropDuplicates([id_column])


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID in each Arrow batch.

    Streaming deduplication has no map-side combine, so without this step a heavily duplicated
    message would skew the shuffle by sending every copy to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)
