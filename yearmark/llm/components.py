"""Connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.operators.lookup import Lookup
from yearmark.runtime import Limit, materialize, materialize_with_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the endpoints of (left, right) edges; a component's id is its smallest node.

    Each round of contraction merges every node into the neighbour that comes first in a random order,
    which shrinks the graph by a steady factor, whether it is a star or a long path. Once the remaining
    edges fit the single-task limit, they are resolved in one task.
    """
    max_local_edges = Limit.SINGLE_TASK_ROWS.of(edges.sparkSession)
    mappings: list[DataFrame] = []
    while True:
        pairs = edges.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges, stats = materialize_with_aggregates(
            pairs.filter("left < right").distinct(), edges=F.count("*")
        )
        if stats["edges"] <= max_local_edges:
            break
        contraction = _contract_edges(edges, len(mappings))
        mappings.append(contraction.table)
        for endpoint in ("left", "right"):
            remapped = contraction.attach(
                edges.withColumnRenamed(endpoint, "node"), "merged"
            )
            edges = remapped.withColumnRenamed("merged", endpoint).drop("node")

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_local_components, "node bigint, component bigint"
        )
    )
    for mapping in reversed(mappings):
        merged_labels = (
            mapping.groupBy("merged")
            .count()
            .join(labels.withColumnRenamed("node", "merged"), "merged")
        )
        joined = Lookup.of(merged_labels, "merged", uses="count").attach(
            mapping, "component", how="left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "merged").alias("component"))
        )
    if not mappings:
        return labels
    min_nodes = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("nodes")
    )
    with_min_node = Lookup.of(min_nodes, "component", uses="nodes").attach(
        labels, "smallest"
    )
    return with_min_node.select("node", F.col("smallest").alias("component"))


def min_reachable_nodes(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of the nodes 0 to n - 1."""
    labels = np.arange(n)
    while not np.array_equal(a := labels[left], b := labels[right]):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _contract_edges(edges: DataFrame, seed: int) -> Lookup:
    min_by_hash = F.least(
        *[
            F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("node"))
            for name in edges.columns
        ]
    )
    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_by_hash.alias("first")
    )
    mapping = endpoints.groupBy("node").agg(
        F.min("first")["node"].alias("merged"), F.count("*").alias("degree")
    )
    return Lookup.of(mapping, "node", uses="degree")


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.array([batch["left"], batch["right"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[min_reachable_nodes(len(nodes), *endpoints)],
            }
        )
