"""Tree ensembles stored as a DataFrame because their nodes do not fit on a single machine.

Scoring uses the same partitioning as training. The small set of top-level nodes (the crown) routes
each row to the node partitions it needs, each task scores a block of rows against one partition,
and the partial sums are aggregated per row. When the training data fits in one task, a partition
is simply a few complete trees. Small trees that were split across partitions during training are
regrouped the same way, to avoid replicating a row for every tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearmark.functions.lists import constant_array
from yearmark.functions.sparse import feature_parts
from yearmark.models.tree_nodes import (
    NODE_SCHEMA,
    VALUES_PER_BATCH,
    PruningLimits,
    SparseRows,
    Trees,
    filter_reachable_nodes,
)
from yearmark.models.tree_splits import scramble
from yearmark.operators.linalg import accumulate, as_lists
from yearmark.operators.relational import join_blocks, union_all
from yearmark.runtime import Limit, materialize, materialize_with_aggregates

MIN_ROWS_PER_JOIN_GROUP = 64
WHOLE_PARTS_PER_WAVE = 4


@dataclass(frozen=True)
class TreeTable:
    """A table of `NODE_SCHEMA` rows holding `count` trees, trained in waves of `per_wave` trees.

    Partition IDs (`part`) are local to each wave.
    """

    nodes: DataFrame
    count: int
    per_wave: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "TreeTable":
        return cls(spark.createDataFrame(NODE_SCHEMA.empty_table()), 0, 1)

    def with_totals(
        self, df: DataFrame, cuts: Sequence[PruningLimits], step: float
    ) -> DataFrame:
        """Add `_totals`, the summed tree outputs for each set of pruning limits, in integer units of `step`.

        Waves are shuffled one at a time.
        """
        rows, stats = materialize_with_aggregates(
            df.withColumn("_row", F.monotonically_increasing_id()), n=F.count("*")
        )
        features_df = rows.select("_row", *feature_parts(df))
        totals = []
        partial_totals = F.collect_list("_totals")
        zeros = F.array_repeat(F.lit(0).cast("bigint"), len(cuts))
        elementwise_sum = F.aggregate(
            partial_totals, zeros, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)
        )
        for wave in self._regrouped()._waves():
            partials_df = union_all(
                [
                    *totals,
                    _wave_totals(
                        wave,
                        _collect_top_nodes(wave, cuts),
                        features_df,
                        stats["n"],
                        cuts,
                        step,
                    ),
                ]
            )
            totals = [
                materialize(
                    partials_df.groupBy("_row").agg(elementwise_sum.alias("_totals"))
                )
            ]
        return join_blocks([rows, *totals], ["_row"], "inner").drop("_row")

    def gain_shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots with positive gain and their fractions of each tree's gain, summed over all trees."""
        gains = (
            self.nodes.where("gain > 0")
            .groupBy("tree", "slot")
            .agg(F.sum("gain").alias("gain"))
        )
        share = F.col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        shares = (
            gains.withColumn("share", share)
            .groupBy("slot")
            .sum("share")
            .toArrow()
            .sort_by("slot")
        )
        return shares[0].to_numpy(), shares[1].to_numpy()

    def leading(self, limits: PruningLimits) -> pa.Table:
        """Collect the small set of nodes that may remain after pruning with a `max_leaves` limit."""
        return pa.concat_tables(
            filter_reachable_nodes(_collect_top_nodes(wave, [limits]), [limits])
            for wave in self._waves()
        )

    def _regrouped(self) -> "TreeTable":
        """Regroup split trees into partitions of complete trees, if at least two fit in half the node limit."""
        tree_sizes = self.nodes.groupBy("tree").agg(
            F.count("*").alias("nodes"), F.count_if("crown").alias("crown")
        )
        max_nodes, max_crown_nodes = tree_sizes.agg(
            F.max("nodes"), F.max("crown")
        ).first()
        trees_per_part = (
            Limit.TREE_NODES.of(self.nodes.sparkSession) // (2 * max_nodes)
            if max_nodes and max_crown_nodes > 1
            else 0
        )
        if trees_per_part < 2:
            return self
        updated_columns = {
            "part": F.expr(f"int(tree div {trees_per_part} % {WHOLE_PARTS_PER_WAVE})"),
            "crown": F.col("depth") == 0,
        }
        return TreeTable(
            self.nodes.withColumns(updated_columns),
            self.count,
            trees_per_part * WHOLE_PARTS_PER_WAVE,
        )

    def _waves(self) -> Iterator[DataFrame]:
        for start in range(0, self.count, self.per_wave):
            yield self.nodes.select(*NODE_SCHEMA.names).where(
                F.col("tree").between(start, start + self.per_wave - 1)
            )


def _collect_top_nodes(wave: DataFrame, cuts: Sequence[PruningLimits]) -> pa.Table:
    """Collect the nodes every partition needs: the crown, plus splits that compete for a tree's leaf budget."""
    crown = wave.where("crown").toArrow()
    leaf_limits = [limits for limits in cuts if limits.max_leaves < math.inf]
    if not leaf_limits or not crown["depth"].to_numpy().any():
        return crown

    def select_candidate_nodes(part_nodes: pa.Table) -> pa.Table:
        reachable = filter_reachable_nodes(
            pa.concat_tables([crown, part_nodes.cast(crown.schema)]), leaf_limits
        )
        return reachable.filter(~reachable["crown"].to_numpy()).combine_chunks()

    return pa.concat_tables(
        [
            crown,
            wave.groupBy("part")
            .applyInArrow(select_candidate_nodes, from_arrow_schema(NODE_SCHEMA))
            .toArrow(),
        ]
    )


def _wave_totals(
    wave: DataFrame,
    crown: pa.Table,
    rows: DataFrame,
    n: int,
    cuts: Sequence[PruningLimits],
    step: float,
) -> DataFrame:
    """Return (_row, _totals) for each of the `n` rows and each node partition in which it reaches a leaf.

    To handle skew, a partition that receives too many rows is replicated, and its rows are salted across the replicas.
    """
    spark = rows.sparkSession
    n_parts = int(crown["part"].to_numpy().max()) + 1
    max_group_rows = max(
        MIN_ROWS_PER_JOIN_GROUP,
        min(Limit.SINGLE_TASK_ROWS.of(spark), VALUES_PER_BATCH // len(cuts)),
    )
    router = Trees.of(crown)
    rows_per_part = np.zeros(n_parts)

    def count_routed_rows(total: np.ndarray, batch: pa.RecordBatch, _: None) -> None:
        total += np.bincount(_route_rows(router, batch)[0], minlength=n_parts)

    if n > max_group_rows:
        parallelism = spark.sparkContext.defaultParallelism
        rows_per_part = accumulate(
            rows.coalesce(parallelism), parallelism, (n_parts,), count_routed_rows
        )
    replica_counts = rows_per_part.astype(np.int64) // max_group_rows + 1
    group_offsets = np.append(0, np.cumsum(replica_counts))

    def assign_join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (part_ids, row_indices), salts = (
                _route_rows(router, batch),
                scramble(batch["_row"].to_numpy()) >> 24,
            )
            join_keys = pa.array(
                group_offsets[part_ids] + salts[row_indices] % replica_counts[part_ids],
                pa.int32(),
            )
            for chunk in (
                slice(start, start + len(batch))
                for start in range(0, len(row_indices), len(batch))
            ):
                yield batch.take(row_indices[chunk]).append_column(
                    "meeting", join_keys[chunk]
                )

    def score_group(group_rows: pa.Table, nodes: pa.Table) -> pa.Table:
        trees = Trees.of(
            pa.concat_tables(
                [crown, nodes.select(NODE_SCHEMA.names).cast(crown.schema)]
            )
        )
        sparse_rows = SparseRows.of(
            group_rows["slots"].combine_chunks(), group_rows["values"].combine_chunks()
        )
        totals = trees.totals(sparse_rows, cuts, step, nodes["part"][0].as_py())
        return pa.table(
            {"_row": group_rows["_row"].combine_chunks(), "_totals": as_lists(totals)}
        )

    key_start, key_stop = (
        constant_array(group_offsets.tolist(), "int")[F.col("part") + offset]
        for offset in (0, 1)
    )
    salted_df = rows.mapInArrow(assign_join_keys, f"{rows.schema.toDDL()}, meeting int")
    join_sides = salted_df, wave.withColumn(
        "meeting", F.explode(F.sequence(key_start, key_stop - 1))
    )
    grouped_rows, grouped_nodes = (
        side.repartitionById(int(group_offsets[-1]), "meeting").groupBy("meeting")
        for side in join_sides
    )
    return grouped_rows.cogroup(grouped_nodes).applyInArrow(
        score_group, "_row bigint, _totals array<bigint>"
    )


def _route_rows(router: Trees, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Route a batch through the top-level nodes and return the distinct (partition ID, row index) pairs."""
    rows = SparseRows.of(batch["slots"], batch["values"])
    part_ids = np.sort([tree.part[tree.leaves(rows)] for tree in router], axis=0)
    positions, row_indices = np.nonzero(np.diff(part_ids, axis=0, prepend=-1))
    return part_ids[positions, row_indices], row_indices
