"""Distributed operations between sparse rows and a matrix with one row per feature, for any number of features.

A matrix within the model size limit is broadcast as an array. A larger one is sharded in a DataFrame,
and each row block receives only the matrix rows for the features it uses. In both cases the blocks
are not reshuffled between passes, and the same algorithm code works with either representation.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.functions.hashing import row_hash
from yearmark.functions.sparse import feature_parts, vector_width
from yearmark.operators.linalg import (
    FEW_VECTORS,
    accumulate,
    as_lists,
    to_coordinates,
    dot_products,
)
from yearmark.operators.parcels import (
    MESSAGE_SCHEMA,
    group_by_address,
    exchange_messages,
    deserialize_messages,
    serialize_message,
    serialize_messages,
)
from yearmark.operators.relational import join_blocks, union_all
from yearmark.runtime import (
    Limit,
    cached,
    materialize,
    release_unused,
    compute_task_count,
    with_row_ids,
)

ENTRIES_PER_BLOCK = (10_000, 1_000_000)
# Reserved address for a pass's metrics, which are shuffled along with its per-feature sums.
METRICS_ADDRESS = -1
# Prebuilt blocks are hash-partitioned with this many partitions per block to reduce collisions.
PARTITIONS_PER_BLOCK = 4


class SparseBlock(NamedTuple):
    """Sparse rows in COO format (`row`, `column`, `value`), tagged with integer `marks`. `column` indexes `slots`."""

    marks: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, marks: np.ndarray, slots: pa.Array, values: pa.Array) -> "SparseBlock":
        row, slot, value = to_coordinates(slots, values)
        active_slots, column = np.unique(slot[value != 0], return_inverse=True)
        return cls(
            marks,
            row[value != 0].astype(np.int32),
            column.astype(np.int32),
            value[value != 0],
            active_slots,
        )

    def times(self, per_slot: np.ndarray) -> np.ndarray:
        return dot_products(
            (self.row, self.column, self.value), len(self.marks), per_slot.T
        )

    def transposed(self) -> "SparseBlock":
        order = np.argsort(self.column, kind="stable")
        return SparseBlock(
            self.slots,
            self.column[order],
            self.row[order],
            self.value[order],
            self.marks,
        )

    def transposed_times(self, per_row: np.ndarray) -> np.ndarray:
        if per_row.shape[1] > FEW_VECTORS:
            return self.transposed().times(per_row)
        # With few vectors, each is summed separately, so the entries do not need to be sorted.
        entries = self.column.astype(np.intp), self.row.astype(np.intp), self.value
        return dot_products(entries, len(self.slots), per_row.T)

    def moments(self) -> np.ndarray:
        """Return the sum and sum of squares of the values in each slot."""
        return np.column_stack(
            [
                np.bincount(self.column, self.value**power, len(self.slots))
                for power in (1, 2)
            ]
        )


# Both take a block and the matrix rows for its slots. PerRow returns values per row; PerSlot, per slot plus metrics.
PerRow = Callable[[SparseBlock, np.ndarray], np.ndarray]
PerSlot = Callable[[SparseBlock, np.ndarray], tuple[np.ndarray, list[float]]]


@dataclass(frozen=True)
class InlineMatrix:
    values: np.ndarray

    @property
    def columns(self) -> int:
        return self.values.shape[1]

    def map(
        self, func: Callable[..., np.ndarray], *others: "InlineMatrix"
    ) -> "InlineMatrix":
        """Apply the row-wise function `func` to this matrix and `others`, returning a new matrix."""
        return InlineMatrix(func(self.values, *(other.values for other in others)))

    def total(
        self, func: Callable[..., np.ndarray], *others: "InlineMatrix"
    ) -> np.ndarray:
        """Reduce this matrix and `others` to a small array with `func`, which must sum over rows."""
        return np.asarray(func(self.values, *(other.values for other in others)))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one (slot, weights) row per feature."""
        slots = np.arange(len(self.values), dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"slot": slots, "weights": as_lists(self.values)})
        )

    def apply_to(self, df: DataFrame, func: PerRow, output_col: str) -> DataFrame:
        """Apply `func` to each row's features and add the result as the array column `output_col`."""
        matrix = self.values

        @F.arrow_udf("array<double>")
        def transform_batch(slots: pa.Array, values: pa.Array) -> pa.Array:
            block = SparseBlock.of(np.arange(len(slots)), slots, values)
            return as_lists(func(block, matrix[block.slots]))

        return df.withColumn(output_col, transform_batch(*feature_parts(df)))


@dataclass(frozen=True)
class ShardedMatrix:
    """A matrix stored as a DataFrame of `count` shards of raw doubles. Slot s is row s // `count` of shard s % `count`."""

    shards: DataFrame
    width: int
    columns: int
    count: int

    def map(
        self, func: Callable[..., np.ndarray], *others: "ShardedMatrix"
    ) -> "ShardedMatrix":
        results, shape = self._per_shard(func, others)
        return replace(self, shards=materialize(results), columns=shape[1])

    def total(
        self, func: Callable[..., np.ndarray], *others: "ShardedMatrix"
    ) -> np.ndarray:
        def add_batch(acc: np.ndarray, batch: pa.RecordBatch, _: None) -> None:
            for payload in batch["parcel"]:
                acc += np.frombuffer(payload.as_buffer()).reshape(acc.shape)

        results, shape = self._per_shard(func, others)
        return accumulate(results, self.count, shape, add_batch)

    def table(self, spark: SparkSession) -> DataFrame:
        width = self.width
        num_cols = self.columns
        num_shards = self.count

        def unpack_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                slots = np.arange(shard["address"], width, num_shards, dtype=np.int32)
                weights = np.frombuffer(shard["parcel"]).reshape(len(slots), num_cols)
                yield pa.record_batch({"slot": slots, "weights": as_lists(weights)})

        return self.shards.mapInArrow(unpack_shards, "slot int, weights array<double>")

    def apply_to(self, df: DataFrame, func: PerRow, output_col: str) -> DataFrame:
        def transform_block(block: SparseBlock, weights: np.ndarray) -> pa.Table:
            return pa.table(
                {"_row": block.marks, output_col: as_lists(func(block, weights))}
            )

        numbered_df = with_row_ids(df.drop(output_col))
        with RowBlocks.of(numbered_df, marks=F.col("_row")) as rows:
            results = materialize(
                self.meet(
                    rows.blocks,
                    transform_block,
                    f"_row bigint, {output_col} array<double>",
                )
            )
        return join_blocks([numbered_df, results], ["_row"], "inner").drop("_row")

    def meet(
        self,
        blocks: DataFrame,
        func: Callable[[SparseBlock, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and the matrix rows for its slots. Only the slots and those rows are shuffled."""
        width = self.width
        num_cols = self.columns
        num_shards = self.count

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for sender, (*_, slots) in zip(
                    batch["address"].to_pylist(), deserialize_messages([batch])
                ):
                    yield from serialize_messages(
                        (shard_id, (sender, slots[indices]))
                        for shard_id, indices in group_by_address(slots % num_shards)
                    ).to_batches()

        def handle_requests(
            address: int, payloads: Iterator[pa.Buffer]
        ) -> Iterator[pa.Table]:
            values = np.frombuffer(next(payloads)).reshape(
                len(range(address, width, num_shards)), num_cols
            )
            return (
                serialize_messages([(sender, (slots, values[slots // num_shards]))])
                for sender, slots in map(pickle.loads, payloads)
            )

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = SparseBlock(*next(deserialize_messages([block_table])))
            weights = np.empty((len(block.slots), num_cols))
            for slots, values in deserialize_messages([responses]):
                weights[np.searchsorted(block.slots, slots)] = values
            return func(block, weights)

        requests = blocks.mapInArrow(build_requests, MESSAGE_SCHEMA).withColumn(
            "after_shard", F.lit(True)
        )
        responses = exchange_messages(
            union_all([self.shards, requests]),
            num_shards,
            handle_requests,
            "after_shard",
        )
        return (
            blocks.groupBy("address")
            .cogroup(responses.groupBy("address"))
            .applyInArrow(process_block, schema)
        )

    def _per_shard(
        self, func: Callable[..., np.ndarray], others: tuple
    ) -> tuple[DataFrame, tuple]:
        """Apply `func` to the matrices' corresponding shards. Return the results and its output shape for zero rows."""
        matrices = (self, *others)
        width = self.width
        num_shards = self.count
        column_counts = [matrix.columns for matrix in matrices]

        def process_shards(shards: pa.Table) -> pa.Table:
            address = shards["address"][0].as_py()
            payloads = shards.sort_by("place")["parcel"]
            num_rows = len(range(address, width, num_shards))
            arrays = [
                np.frombuffer(payload.as_buffer()).reshape(num_rows, n)
                for payload, n in zip(payloads, column_counts)
            ]
            return _shard(address, func(*arrays))

        tagged_df = union_all(
            matrix.shards.withColumn("place", F.lit(i))
            for i, matrix in enumerate(matrices)
        )
        results = (
            tagged_df.repartitionById(num_shards, "address")
            .groupBy("address")
            .applyInArrow(process_shards, MESSAGE_SCHEMA)
        )
        return results, np.shape(func(*(np.zeros((0, n)) for n in column_counts)))


Matrix = InlineMatrix | ShardedMatrix


@dataclass(frozen=True)
class RowBlocks:
    """`n` rows of `width` features, hash-partitioned into one cached block per task and mini-batch."""

    blocks: DataFrame
    n: int
    width: int
    tasks: int
    batches: int

    @classmethod
    @contextmanager
    def of(
        cls,
        df: DataFrame,
        intercept: bool = False,
        marks: Column | int = 0,
        batches: Callable[[int], int] = lambda n: 1,
        entries_per_block: tuple[int, int] = ENTRIES_PER_BLOCK,
    ) -> Iterator["RowBlocks"]:
        """Build cached blocks. `intercept` appends a constant feature of 1; `batches` maps row count to batch count."""
        (slots, values), width = feature_parts(df), vector_width(df)
        if intercept:
            slots = F.array_append(slots, width)
            values = F.array_append(values, 1.0)
        input_df = df.select(F.hash(row_hash(df)), F.lit(marks), slots, values).toDF(
            "address", "mark", "slots", "values"
        )

        with cached(input_df) as rows:
            n, num_entries = rows.agg(F.count("*"), F.sum(F.size("slots") + 1)).first()
            num_batches = batches(n)
            num_tasks = compute_task_count(
                df.sparkSession, (num_entries or 0) // num_batches, *entries_per_block
            )
            packed_df = rows.repartition(num_tasks, "address").mapInArrow(
                partial(_pack, num_batches), MESSAGE_SCHEMA
            )
            # A block reuses the address of one of its rows, so this moves none but tells Spark their partitioning.
            with cached(packed_df.repartition(num_tasks, "address")) as blocks:
                yield cls(blocks, n, width + intercept, num_tasks, num_batches)

    @classmethod
    @contextmanager
    def of_partitions(
        cls, df: DataFrame, num_tasks: int, width: int
    ) -> Iterator["RowBlocks"]:
        """Build one block per partition from `slots` and `values`, preserving row order. Other columns go in `marks`."""
        mark_cols = df.drop("slots", "values").columns

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if input_batches := list(batches):
                rows = pa.concat_batches(input_batches)
                marks = np.rec.fromarrays(
                    [rows[name].to_numpy(zero_copy_only=False) for name in mark_cols],
                    names=mark_cols,
                )
                yield serialize_message(
                    TaskContext.get().partitionId(),
                    tuple(SparseBlock.of(marks, rows["slots"], rows["values"])),
                )

        with cached(
            df.mapInArrow(pack_partition, MESSAGE_SCHEMA).repartition(
                PARTITIONS_PER_BLOCK * num_tasks, "address"
            )
        ) as blocks:
            yield cls(blocks, df.count(), width, num_tasks, 1)

    def batch(self, *batch_ids: int) -> "RowBlocks":
        """Select the blocks of one or more mini-batches as a single batch."""
        is_selected = F.pmod("address", F.lit(self.batches)).isin(*batch_ids)
        return replace(self, blocks=self.blocks.filter(is_selected), batches=1)

    def matrix(
        self, initializer: Callable[[np.ndarray], np.ndarray], max_cols: int
    ) -> Matrix:
        """Build a matrix from `initializer(slots)`, sharded if it would exceed the size limit with `max_cols` columns."""
        spark = self.blocks.sparkSession
        width = self.width
        min_shards = math.ceil(width * max_cols / Limit.MODEL_VALUES.of(spark))
        if min_shards <= 1:
            return InlineMatrix(initializer(np.arange(width)))
        num_shards = min(width, max(min_shards, self._busy))

        def init_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for address in (
                address for batch in batches for address in batch["id"].to_pylist()
            ):
                yield from _shard(
                    address, initializer(np.arange(address, width, num_shards))
                ).to_batches()

        shards = materialize(
            spark.range(num_shards).mapInArrow(init_shards, MESSAGE_SCHEMA)
        )
        return ShardedMatrix(
            shards, width, initializer(np.arange(0)).shape[1], num_shards
        )

    def sweep(
        self, matrix: Matrix, func: PerSlot, num_cols: int, num_metrics: int = 0
    ) -> tuple[Matrix, np.ndarray]:
        """Run `func` on every block in one pass, summing its `num_cols` values per slot and its metrics."""
        if isinstance(matrix, ShardedMatrix):
            return self._sweep_shards(matrix, func, num_cols, num_metrics)
        size = self.width * num_cols

        def add_batch(
            acc: np.ndarray, batch: pa.RecordBatch, values: np.ndarray
        ) -> None:
            for block in map(SparseBlock._make, deserialize_messages([batch])):
                per_slot, metrics = func(block, values[block.slots])
                acc[:size].reshape(len(values), num_cols)[block.slots] += per_slot
                acc[size:] += metrics

        total = accumulate(
            self.blocks.coalesce(self._busy),
            self._busy,
            (size + num_metrics,),
            add_batch,
            matrix.values,
        )
        return InlineMatrix(total[:size].reshape(self.width, num_cols)), total[size:]

    @property
    def _busy(self) -> int:
        """The number of concurrent tasks. More tasks would only increase the data sent per feature."""
        return min(self.tasks, self.blocks.sparkSession.sparkContext.defaultParallelism)

    def _sweep_shards(
        self, matrix: ShardedMatrix, func: PerSlot, num_cols: int, num_metrics: int
    ) -> tuple:
        release_unused(self.blocks.sparkSession)
        width, num_shards = matrix.width, matrix.count

        def scatter(block: SparseBlock, weights: np.ndarray) -> pa.Table:
            per_slot, metrics = func(block, weights)
            messages = [
                (shard_id, (block.slots[indices] // num_shards, per_slot[indices]))
                for shard_id, indices in group_by_address(block.slots % num_shards)
            ]
            return serialize_messages(
                [*messages, (METRICS_ADDRESS, (np.arange(num_metrics), metrics))]
            )

        def gather(address: int, payloads: Iterator[pa.Buffer]) -> list[pa.Table]:
            total = np.zeros(
                num_metrics
                if address == METRICS_ADDRESS
                else (len(range(address, width, num_shards)), num_cols)
            )
            for rows, values in map(pickle.loads, payloads):
                total[rows] += values
            return [_shard(address, total)]

        all_addresses = self.blocks.sparkSession.range(
            METRICS_ADDRESS, num_shards, numPartitions=1
        ).selectExpr("int(id) as address")
        partial_sums = union_all(
            [matrix.meet(self.blocks, scatter, MESSAGE_SCHEMA), all_addresses]
        )
        sums = materialize(exchange_messages(partial_sums, num_shards, gather))
        metrics = (
            np.frombuffer(
                sums.filter(F.col("address") == METRICS_ADDRESS).first().parcel
            )
            if num_metrics
            else np.zeros(0)
        )
        return (
            replace(
                matrix,
                shards=sums.filter(F.col("address") != METRICS_ADDRESS),
                columns=num_cols,
            ),
            metrics,
        )


def _pack(sets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        rows = pa.concat_batches(input_batches).sort_by("address")
        for group in (
            rows.take(indices)
            for _, indices in group_by_address(rows["address"].to_numpy() % sets)
        ):
            block = SparseBlock.of(
                group["mark"].to_numpy(), group["slots"], group["values"]
            )
            yield serialize_message(group["address"][0].as_py(), tuple(block))


def _shard(address: int, values: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "address": pa.array([address], pa.int32()),
            "parcel": [np.asarray(values, float).tobytes()],
        }
    )
