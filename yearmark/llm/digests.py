"""Digests of ordered groups, for comparing output across runs or implementations."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from yearmark.llm.workers import utf8

EMPTY_SHA256 = hashlib.sha256().hexdigest()
GROUPS_PER_BATCH = 4096
SPAN_BITS = 12


def joined_digests(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text: Column,
    separator: str,
    output_col: str,
) -> DataFrame:
    """Group by `keys` and return the SHA-256 of `text`, concatenated in `order_col` order, as `output_col`.

    Rows are hashed incrementally, so no group is ever held in memory. Null text is treated as empty.
    """
    schema = df.select(*keys, F.lit("").alias(output_col)).schema
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def hash_group(group: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(group)[-1])
        for row in group:
            hasher.update(separator_bytes + row[-1])
        return hasher.hexdigest()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        digests = (
            (*key, hash_group(group))
            for key, group in groupby(rows, lambda row: row[:-1])
        )
        for output_rows in batched(digests, GROUPS_PER_BATCH):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    encoded_df = df.select(*keys, order_col, utf8(text).alias("_piece"))
    return (
        encoded_df.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .drop(order_col)
        .mapInArrow(hash_batches, schema)
    )


def id_digests(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Group by `keys` and return the SHA-256 of the unique IDs in `id_col`, sorted and comma-separated, as `output_col`.

    ID ranges are sorted and serialized in parallel, so the task that hashes a hot key only reads the resulting strings.
    """
    id_ranges = df.groupBy(*keys, F.shiftright(id_col, SPAN_BITS).alias("_span"))
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list(id_col)).cast("array<string>"), ","
    )
    return joined_digests(
        id_ranges.agg(serialized_ids.alias("_text")),
        keys,
        "_span",
        F.col("_text"),
        ",",
        output_col,
    )
