"""Deterministic holdout sets and folds of exact size.

Rows are ordered by a seeded hash of their key, or by the key itself, and only the cutoffs
in that order are computed. Assigning a row is then a comparison: the records are not shuffled,
and the result does not depend on how they are partitioned. Keys must be unique integers, for
which the 64-bit hash has no collisions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearmark.functions.lists import constant_array
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import running_totals, with_rank
from yearmark.runtime import materialize_with_aggregates

# Number of leading hash bits used to split every stratum, however large, into equal buckets.
BUCKET_BITS = 16


def random_order(key: str, seed: int) -> Column:
    """Return a seeded hash of `key` for use as a reproducible random sort key."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))


def holdout_size(num_rows: int, share: float) -> int:
    """Return ceil(`share` * `num_rows`), avoiding floating-point rounding errors."""
    if not 0 <= share <= 1:
        raise ValueError(f"the held-out share must lie between 0 and 1, not {share}")
    return math.ceil(Fraction(str(share)) * num_rows)


@dataclass(frozen=True)
class HoldoutCutoff:
    """A holdout's inclusive upper bound `last` on the sort key `draw`, either global or per value of `stratify`."""

    draw: Column
    last: int | Lookup | None
    stratify: str | None = None

    def mark(self, df: DataFrame, output_col: str = "held_out") -> DataFrame:
        """Add a boolean column indicating whether each row is in the holdout set."""
        if isinstance(self.last, Lookup):
            with_cutoff = self.last.attach(
                df.withColumn("_stratum", F.struct(self.stratify)), "_last", how="left"
            )
        else:
            with_cutoff = df.withColumn("_last", F.lit(self.last).cast("bigint"))
        return with_cutoff.select(
            *df.columns,
            F.coalesce(self.draw <= F.col("_last"), F.lit(False)).alias(output_col),
        )


def draw_holdout(
    df: DataFrame, key: str, share: float, seed: int, stratify: str | None = None
) -> HoldoutCutoff:
    """Compute the cutoff that selects a random `share` of the rows, rounded up.

    With `stratify`, each stratum gets a proportional quota, rounded down,
    and the remaining rows are allocated to the strata with the largest remainders.
    """
    sort_key = random_order(key, seed)
    stratum = F.struct(stratify) if stratify else F.lit(0)
    bucket = F.struct(
        stratum.alias("_stratum"),
        F.shiftright(sort_key, 64 - BUCKET_BITS).alias("number"),
    )
    hashed_df = df.select(bucket.alias("bucket"), sort_key.alias("draw"))
    counts = (
        hashed_df.groupBy("bucket").count().select("bucket._stratum", "bucket", "count")
    )
    buckets, stats = materialize_with_aggregates(counts, rows=F.sum("count"))
    sample_size = holdout_size(stats["rows"] or 0, share)
    if sample_size == 0:
        return HoldoutCutoff(sort_key, None)
    if not stratify:
        (cutoff_row,) = _find_stratum_cutoffs(
            hashed_df, buckets.withColumn("quota", F.lit(sample_size))
        ).collect()
        return HoldoutCutoff(sort_key, cutoff_row["_last"])
    with_quotas = buckets.join(
        _allocate_quotas(buckets, stats["rows"], sample_size, seed), "_stratum"
    )
    return HoldoutCutoff(
        sort_key,
        Lookup.of(
            _find_stratum_cutoffs(hashed_df, with_quotas), "_stratum", uses="quota"
        ),
        stratify,
    )


def consecutive_folds(
    df: DataFrame, order: Column, fold_counts: Sequence[int]
) -> dict[int, Column]:
    """Map each fold count to an expression that assigns rows to contiguous folds by `order`.

    Folds are numbered from 0, and leftover rows go one each to the first folds. Fold counts above
    the row count are omitted. The `order` values are sorted only once for all fold counts.
    """
    num_rows = df.count()
    fold_starts = {
        k: [fold * (num_rows // k) + min(fold, num_rows % k) for fold in range(1, k)]
        for k in fold_counts
        if k <= num_rows
    }
    numbered_df = running_totals(df.select(order.alias("value")), ["value"], F.lit(1))
    start_indices = sorted(
        {start for starts in fold_starts.values() for start in starts}
    )
    value_by_index = dict(
        numbered_df.filter(F.col("_before").isin(start_indices))
        .select("_before", "value")
        .collect()
    )

    def assign_fold(boundaries: list[int]) -> Column:
        return F.array_size(
            F.filter(
                constant_array(boundaries, "bigint"), lambda boundary: boundary <= order
            )
        )

    return {
        k: assign_fold([value_by_index[start] for start in starts])
        for k, starts in fold_starts.items()
    }


def fold_number(df: DataFrame, order: Column, num_folds: int) -> Column:
    """Return an expression that assigns each row to one of `num_folds` contiguous folds."""
    expressions = consecutive_folds(df, order, [num_folds])
    if num_folds < 2 or num_folds not in expressions:
        raise ValueError(
            f"cannot cut {num_folds} folds: it takes at least two, and a row for each"
        )
    return expressions[num_folds]


def _allocate_quotas(
    buckets: DataFrame, num_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Allocate `sample_size` across strata by the largest remainder method, using exact arithmetic."""
    scaled_sizes = buckets.groupBy("_stratum").agg(
        (F.sum("count").cast("decimal(18,0)") * sample_size).alias("claim")
    )
    remainder = F.col("claim") % num_rows
    base_quota = F.call_function("div", F.col("claim"), F.lit(num_rows))
    by_remainder = [remainder.desc(), F.xxhash64(F.lit(seed), "_stratum"), "_stratum"]
    ranked_df, allocated = materialize_with_aggregates(
        with_rank(scaled_sizes, by_remainder), places=F.sum(base_quota)
    )
    extra = (F.col("rank") <= sample_size - allocated["places"]).cast("int")
    return ranked_df.select("_stratum", (base_quota + extra).alias("quota"))


def _find_stratum_cutoffs(hashed_df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Find the hash at which each stratum reaches its `quota`. Only the bucket containing that hash is sorted."""
    running_count = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("bucket.number")
    )
    remaining_quotas = buckets.select(
        "bucket",
        "quota",
        "count",
        (F.col("quota") - running_count + F.col("count")).alias("needed"),
    )
    cutoff_buckets = Lookup.of(
        remaining_quotas.filter("needed between 1 and count"), "bucket", uses="count"
    )
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("draw"))
    cutoffs = (
        cutoff_buckets.attach(hashed_df, "quota", "needed")
        .withColumn("place", rank)
        .filter("place = needed")
    )
    return cutoffs.select("bucket._stratum", "quota", F.col("draw").alias("_last"))
