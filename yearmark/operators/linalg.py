"""Distributed vector and matrix sums over a DataFrame of sparse features.

Tasks process Arrow batches with NumPy. Partial sums are combined by tree aggregation, which bounds
each task's fan-in regardless of cluster size. Large arrays are summed in chunks on the executors,
so the driver receives only the final result.
"""

import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from yearmark.operators.parcels import (
    MESSAGE_SCHEMA,
    exchange_messages,
    collect_messages,
    serialize_messages,
)

FAN_IN = 16
# Value counts across all tasks: the maximum sent directly to the driver, and the size of one chunk of a larger sum.
UNMERGED_VALUES = 1 << 19
VALUES_PER_PIECE = 1 << 21
FEW_VECTORS = 16
CACHED_VALUES = 1 << 17

Coordinates = tuple[np.ndarray, np.ndarray, np.ndarray]
AddBatch = Callable[[np.ndarray, pa.RecordBatch, Any], None]
PartitionAggregator = Callable[[Iterator[pa.RecordBatch], Any], np.ndarray]


def to_coordinates(slots: pa.Array, values: pa.Array) -> Coordinates:
    """Convert a batch of sparse rows to coordinate (COO) format: row, slot and value arrays in row order."""
    rows = np.repeat(np.arange(len(slots)), pc.list_value_length(slots).to_numpy())
    return rows, slots.flatten().to_numpy().astype(np.intp), values.flatten().to_numpy()


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def dot_products(entries: Coordinates, n_rows: int, vectors: np.ndarray) -> np.ndarray:
    """Compute the dot product of each sparse row with each dense vector.

    Identical rows give bitwise-identical results regardless of their position in the batch.
    """
    row, slot, value = entries
    if len(vectors) <= FEW_VECTORS:
        return (
            np.array(
                [np.bincount(row, value * v[slot], n_rows) for v in vectors], float
            )
            .reshape(-1, n_rows)
            .T
        )
    # With many vectors, it is faster to read each slot's weights contiguously and batch rows of equal length.
    weights_by_slot = np.ascontiguousarray(vectors.T)
    products = np.empty((n_rows, len(vectors)))
    starts = np.searchsorted(row, np.arange(n_rows))
    lengths = np.bincount(row, minlength=n_rows)
    for length in np.unique(lengths):
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows,
            len(same_length_rows) * length * len(vectors) // CACHED_VALUES + 1,
        ):
            entry_indices = starts[rows, None] + np.arange(length)
            products[rows] = np.einsum(
                "re,rev->rv", value[entry_indices], weights_by_slot[slot[entry_indices]]
            )
    return products


def accumulate(
    df: DataFrame,
    n_tasks: int,
    shape: tuple[int, ...],
    add_batch: AddBatch,
    shared: Any = None,
) -> np.ndarray:
    """Sum an array over `df`, which has at most `n_tasks` partitions.

    `add_batch(total, batch, shared)` adds a batch's contribution in place; `shared` is broadcast to the executors.
    Callers must keep the sizes of `shape` and `shared` within the model size limit.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch], shared: Any
    ) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch, shared)
        return total

    return sum_partitions(df, n_tasks, shape, aggregate_partition, shared)


def sum_partitions(
    df: DataFrame,
    n_tasks: int,
    shape: tuple[int, ...],
    aggregate: PartitionAggregator,
    shared: Any,
) -> np.ndarray:
    """Sum `aggregate(batches, shared)` over all partitions.

    Use this instead of `accumulate` when the aggregation needs to iterate over a partition's batches in order.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(shared)

    def serialize_total(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    def compute_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_total(aggregate(batches, broadcast.value))

    def sum_partials(partials) -> np.ndarray:
        return sum(
            (np.frombuffer(partial.as_buffer()) for partial in partials),
            np.zeros(math.prod(shape)),
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_total(
            sum_partials(partial for batch in batches for partial in batch["total"])
        )

    try:
        if n_tasks > 1 and n_tasks * math.prod(shape) > UNMERGED_VALUES:
            return _sum_in_chunks(
                df,
                n_tasks,
                math.prod(shape),
                lambda batches: aggregate(batches, broadcast.value),
            ).reshape(shape)
        partials_df = df.mapInArrow(compute_partial, "total binary")
        while n_tasks > FAN_IN:
            n_tasks = math.ceil(n_tasks / FAN_IN)
            partials_df = partials_df.repartition(n_tasks).mapInArrow(
                merge_partials, "total binary"
            )
        return sum_partials(partials_df.toArrow()["total"]).reshape(shape)
    finally:
        broadcast.destroy()


def _sum_in_chunks(
    df: DataFrame, n_tasks: int, size: int, aggregate: Callable[[Iterator], np.ndarray]
) -> np.ndarray:
    """Sum each chunk in partition order, so floating-point rounding does not depend on task timing."""
    chunk_size = math.ceil(VALUES_PER_PIECE / n_tasks)
    total = np.zeros(size)

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = aggregate(batches).ravel()
        partition_id = TaskContext.get().partitionId()
        for chunk_id, start in enumerate(range(0, size, chunk_size)):
            payload = partial[start : start + chunk_size].tobytes()
            yield pa.record_batch(
                {
                    "address": pa.array([chunk_id], pa.int32()),
                    "parcel": [payload],
                    "sender": [partition_id],
                }
            )

    def sum_chunk(chunk_id: int, payloads: Iterator[pa.Buffer]) -> list[pa.Table]:
        return [
            serialize_messages(
                [(chunk_id, (chunk_id * chunk_size, sum(map(np.frombuffer, payloads))))]
            )
        ]

    chunks_df = df.mapInArrow(emit_chunks, f"{MESSAGE_SCHEMA}, sender bigint")
    for start, chunk_total in collect_messages(
        exchange_messages(
            chunks_df, min(n_tasks, math.ceil(size / chunk_size)), sum_chunk, "sender"
        )
    ):
        total[start : start + chunk_size] = chunk_total
    return total


def gram_matrix(
    rows: DataFrame, n_tasks: int, selected_slots: np.ndarray
) -> np.ndarray:
    """Compute X'X from (slots, values) rows, where X holds `selected_slots` (ascending) and a final column of ones."""

    def add_batch(
        total: np.ndarray, batch: pa.RecordBatch, selected_slots: np.ndarray
    ) -> None:
        row, slot, value = to_coordinates(batch["slots"], batch["values"])
        is_selected = np.isin(slot, selected_slots)
        row = row[is_selected]
        column = np.searchsorted(selected_slots, slot[is_selected])
        value = value[is_selected]
        total[:, -1] += np.append(
            np.bincount(column, value, len(selected_slots)), batch.num_rows
        )
        left = np.arange(len(row))
        offset = 0
        row_end = np.searchsorted(row, row, side="right")
        while left.size:
            right = left + offset
            np.add.at(
                total.ravel(),
                column[left] * len(total) + column[right],
                value[left] * value[right],
            )
            left = left[right + 1 < row_end[left]]
            offset = offset + 1

    upper_triangle = accumulate(
        rows.select("slots", "values"),
        n_tasks,
        (len(selected_slots) + 1,) * 2,
        add_batch,
        selected_slots,
    )
    return upper_triangle + np.triu(upper_triangle, 1).T
