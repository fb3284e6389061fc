"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

The index is split into shards of bounded size. Within a shard, each dimension's postings are
grouped into segments by quantized value. A query scans segments in descending order of impact
and terminates early once the score bounds leave only a few top-k candidates. Those candidates
are rescored exactly, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTIZATION_LEVELS = 63
# Fractions of postings scanned at which a query checks for early termination.
BOUND_CHECK_FRACTIONS = np.array([0.0, 0.15, 0.3, 0.45, 0.55, 0.65, 0.8, 1.0])
RESCORE_FRACTION = 0.05
INT64_INFO = np.iinfo(np.int64)
# Wide enough for any sum of products of 64-bit integers.
WIDE_SCORE_BYTES = 24

SHARD_SCHEMA = (
    "shard bigint, ids array<bigint>, vectors array<array<bigint>>, step double, "
    "postings array<int>, dimensions array<int>, levels array<int>, lengths array<int>"
)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Compute floor(scale * x) for each component, clamped to the int64 range.

    The result is null only if the vector is null or contains a null or non-finite component.
    """
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """Impact-ordered index. `shards` is a regular DataFrame with one row per shard, and can be saved and reused."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, df: DataFrame, key: str, vector: str, shard_values: int = 1 << 19
    ) -> "ImpactIndex":
        """Index each row's integer vector, with about `shard_values` components per shard.

        Rows with a null key or vector are dropped, and duplicate rows are indexed once.
        Shorter vectors are zero-padded. Other columns are ignored, and empty input produces no shards.
        """
        grouped_df, n_shards = _partition_vectors(
            df, key, vector, shard_values, "shard"
        )
        return cls(grouped_df.mapInArrow(_build_shards, SHARD_SCHEMA), n_shards)

    def search(
        self,
        queries: DataFrame,
        key: str,
        vector: str,
        k: int,
        skip_own: bool = False,
        block_values: int = 1 << 18,
    ) -> DataFrame:
        """Return up to `k` top matches per query as (query_id, rank, id, score, saturated).

        Ranks are exact for scores of any magnitude. Scores that overflow int64 are clamped and flagged `saturated`.
        Ties go to the smaller id. `skip_own` excludes the row with the same key as the query.
        Queries are batched into blocks of about `block_values` components, and each task processes one
        (block, shard) pair at a time. Null and duplicate queries are handled as in `build`.
        """
        blocks, n_blocks = _partition_vectors(
            queries, key, vector, block_values, "block"
        )
        shards = self.shards.withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
        )
        blocks = blocks.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.n_shards - 1))),
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                shard, (ids, vectors) = _Shard(row), _unpack_members(row["members"])
                results = [
                    shard.best(v, k, query_id if skip_own else None)
                    for query_id, v in zip(ids, vectors)
                ]
                query_ids = np.repeat(ids, [len(match_ids) for match_ids, _ in results])
                match_ids, scores = map(np.concatenate, zip(*results))
                yield pa.record_batch(
                    [query_ids, match_ids, *_encode_scores(scores)],
                    ["query_id", "id", "score", "wide"],
                )

        shard_block_pairs = shards.join(blocks.hint("merge"), ["shard", "block"])
        matches = shard_block_pairs.mapInArrow(
            search_shards, "query_id bigint, id bigint, score bigint, wide binary"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(
                F.desc("score"), F.desc("wide"), "id"
            )
        )
        saturated = F.col("wide").isNotNull() & ~F.col("wide").isin(
            _to_sortable_bytes(INT64_INFO.min), _to_sortable_bytes(INT64_INFO.max)
        )
        ranked_df = matches.select(
            "query_id", rank.alias("rank"), "id", "score", saturated.alias("saturated")
        )
        return ranked_df.filter(F.col("rank") <= k)


def _encode_scores(scores: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return scores clamped to int64, plus exact values as sortable bytes for those at or beyond the int64 limits."""
    clamped = scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
    wide = [
        None if INT64_INFO.min < score < INT64_INFO.max else _to_sortable_bytes(score)
        for score in scores.tolist()
    ]
    return clamped, pa.array(wide, pa.binary())


def _to_sortable_bytes(score: int) -> bytes:
    return (score + (1 << 8 * WIDE_SCORE_BYTES - 1)).to_bytes(WIDE_SCORE_BYTES)


def _partition_vectors(
    df: DataFrame, key: str, vector: str, bucket_values: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Hash-partition non-null rows into numbered buckets of `members` with about `bucket_values` components each."""
    members = (
        df.select(F.col(key).cast("long"), F.col(vector).cast("array<long>"))
        .toDF("id", "vector")
        .dropna()
    )
    n_rows, n_dims = members.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_buckets = max(1, math.ceil(n_rows * (n_dims or 1) / bucket_values))
    bucket_id = F.pmod(F.xxhash64("id", "vector"), F.lit(n_buckets)).alias(bucket_col)
    return (
        members.groupBy(bucket_id).agg(
            F.collect_set(F.struct("id", "vector")).alias("members")
        ),
        n_buckets,
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        lists.flatten().fill_null(0).to_numpy()
    )
    return matrix


def _unpack_members(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.values.flatten()
    return ids.to_numpy(), _to_matrix(vectors)


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_list_array(values) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids, vectors = _unpack_members(row["members"])
        step = max(
            1.0, np.abs(vectors, dtype=float).max(initial=0) / QUANTIZATION_LEVELS
        )
        quantized = np.rint(vectors / step).astype(np.int32)
        row_indices, dimensions = np.nonzero(quantized)
        segment_ids = (
            dimensions * (2 * QUANTIZATION_LEVELS + 1)
            + quantized[row_indices, dimensions]
            + QUANTIZATION_LEVELS
        )
        segments, lengths = np.unique(segment_ids, return_counts=True)
        index_cols = {
            "postings": row_indices[np.argsort(segment_ids, kind="stable")],
            "dimensions": segments // (2 * QUANTIZATION_LEVELS + 1),
            "levels": segments % (2 * QUANTIZATION_LEVELS + 1) - QUANTIZATION_LEVELS,
            "lengths": lengths,
        }
        data_cols = {
            "shard": [row["shard"]],
            "ids": to_list_array(ids),
            "vectors": to_list_array(row["members"].values.field(1)),
        }
        yield pa.record_batch(
            data_cols
            | {"step": [step]}
            | {n: to_list_array(v.astype(np.int32)) for n, v in index_cols.items()}
        )


class _Shard:
    def __init__(self, row: pa.StructScalar):
        names = "ids", "postings", "dimensions", "levels", "lengths"
        self.ids, self.postings, self.dimensions, self.levels, self.lengths = (
            row[name].values.to_numpy().astype(np.int64) for name in names
        )
        self.vectors = _to_matrix(row["vectors"].values)
        self.step = row["step"].as_py()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.postings_held = np.bincount(self.postings, minlength=len(self.ids))

    def best(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top `k` vectors in this shard."""
        n_dims = self.vectors.shape[1]
        query = np.pad(query[:n_dims], (0, max(0, n_dims - len(query))))
        candidates = self.possible_members(
            query, k, np.flatnonzero(self.ids != excluded_id)
        )
        scores = self._exact_scores(candidates, query)
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune `candidates` by scanning segments in descending order of impact until few enough remain to rescore.

        An unread posting raises a score by at most the next segment's impact, and quantization
        lowers it by at most half a step per dimension. A candidate is pruned when its score's
        upper bound is below the exact scores of the current top `k`.
        """
        rescore_limit = max(k, int(RESCORE_FRACTION * len(candidates)))
        impacts = query[self.dimensions] * (self.levels * self.step)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        next_impact = np.append(np.abs(impacts[order]), 0.0)
        # The factor is slightly above 0.5 to also cover floating-point error.
        error_bound = 0.501 * self.step * np.abs(query, dtype=float).sum()
        cumulative_postings = np.cumsum(self.lengths[order])
        stops = np.searchsorted(
            cumulative_postings,
            BOUND_CHECK_FRACTIONS * cumulative_postings.max(initial=0),
            side="right",
        )

        scores = np.zeros(len(self.ids))
        n_unread = self.postings_held.copy()
        for start, stop in zip(stops, stops[1:]):
            if len(candidates) <= rescore_limit:
                break
            segments = order[start:stop]
            lengths = self.lengths[segments]
            offsets = np.repeat(
                self.starts[segments] - np.cumsum(lengths) + lengths, lengths
            )
            row_indices = self.postings[offsets + np.arange(len(offsets))]
            np.add.at(scores, row_indices, np.repeat(impacts[segments], lengths))
            np.subtract.at(n_unread, row_indices, 1)
            partial_scores = scores[candidates]
            threshold = self._exact_scores(
                candidates[np.argpartition(partial_scores, -k)[-k:]], query
            ).min()
            candidates = candidates[
                partial_scores + n_unread[candidates] * next_impact[stop]
                >= threshold - error_bound
            ]
        return candidates

    def _exact_scores(self, candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products in int64, falling back to Python's arbitrary-precision integers if they could overflow."""
        fits_int64 = (
            self.step * QUANTIZATION_LEVELS * np.abs(query, dtype=float).sum()
            < INT64_INFO.max / 2
        )
        return self.vectors[candidates] @ (
            query if fits_int64 else query.astype(object)
        )
