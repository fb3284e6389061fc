"""Ranks and running totals that avoid sorting a large table or a skewed group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearmark.operators.lookup import Lookup
from yearmark.runtime import Limit, materialize, materialize_with_aggregates

Order = Sequence[Column | str]

GROUP = "_group"


def running_totals(
    df: DataFrame, order: Order, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add `_before`, the sum of `weight` over the group's preceding rows, and the group's `_total`.

    `_group` combines the `by` columns into a single non-null join key.
    Tables above the single-task threshold are range-partitioned by the sort order. Each partition
    computes its own running sum, and only one subtotal per partition and group is exchanged.
    """
    keyed_df = df.withColumn(GROUP, F.struct(*by) if by else F.lit(0))
    materialized_df, stats = materialize_with_aggregates(keyed_df, rows=F.count("*"))
    group_window = Window.partitionBy(GROUP)
    if stats["rows"] <= Limit.SINGLE_TASK_ROWS.of(df.sparkSession):
        return materialized_df.withColumns(
            {
                "_before": _sum_before(weight, [GROUP], order),
                "_total": F.sum(weight).over(group_window),
            }
        )

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialized_df.repartitionByRange(num_partitions, *by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to ensure both uses below see the same partitions.
    local_sums = materialize(
        ranges.repartitionById(num_partitions, "_range")
        .withColumn("_before", _sum_before(weight, ["_range", GROUP], order))
        .withColumn("_range", F.struct(F.col("_range").alias("number"), GROUP))
    )
    subtotals = local_sums.groupBy("_range", GROUP).agg(
        F.sum(weight).alias("subtotal"), F.count("*").alias("rows")
    )
    offsets = subtotals.select(
        "_range",
        "rows",
        _sum_before(F.col("subtotal"), [GROUP], ["_range.number"]).alias("_carried"),
        F.sum("subtotal").over(group_window).alias("_total"),
    )
    joined_df = Lookup.of(offsets, "_range", uses="rows").attach(
        local_sums, "_carried", "_total"
    )
    return joined_df.withColumn("_before", F.col("_carried") + F.col("_before")).drop(
        "_range", "_carried"
    )


def with_rank(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    name: str = "rank",
    start: int = 1,
) -> DataFrame:
    """Add a 32-bit row number within each group, beginning at `start`. `order` should have no ties.

    If the row number could overflow 32 bits, use `_before` from `running_totals` instead.
    """
    numbered_df = running_totals(df, order, F.lit(1), by)
    return numbered_df.select(
        *df.columns, (F.col("_before") + start).cast("int").alias(name)
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows with their `rank`. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_by_magnitude(
    df: DataFrame, column: str, k: int, tiebreakers: Order
) -> DataFrame:
    """Return the top `k` rows by absolute value of `column`, preserving its sign."""
    return top_k(
        df.filter(F.col(column).isNotNull()),
        [magnitude(column).desc(), *tiebreakers],
        k,
    )


def magnitude(column: str) -> Column:
    """Return the absolute value, rounded so that floating-point noise cannot break ties."""
    return F.round(F.abs(column), 9)


def _sum_before(weight: Column, partition_cols: Sequence[str], order: Order) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(running_window) - weight
