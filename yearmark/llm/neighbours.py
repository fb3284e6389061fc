"""Pair each document with the next one without a single-partition sort of the corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearmark.functions.lists import constant_array

RANGES_PER_TASK = 16
ROWS_PER_RANGE = 20_000
MAX_RANGES = 1_000_000


def with_next_text(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return (`key`, text, next_text) for each row, by ascending integer key. The last row wraps to the first.

    Rows are range-partitioned by key. The first document of each range is replicated to the end of the previous
    range, so one shuffle co-locates every full text with its successor. Null texts are treated as empty, null keys
    sort first, and ties are broken by text. Other columns are ignored, and empty input produces empty output.
    """
    sort_key = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    rows = docs.select(key, sort_key, F.coalesce(text, F.lit(""))).toDF(
        "id", "place", "text"
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        MAX_RANGES,
        max(num_partitions * RANGES_PER_TASK, math.ceil(rows.count() / ROWS_PER_RANGE)),
    )
    quantiles = constant_array([i / num_ranges for i in range(num_ranges)], "double")
    min_key, splits = rows.agg(
        F.min("place"), F.percentile_approx("place", quantiles, max(10_000, num_ranges))
    ).first()
    bounds = sorted({min_key, *splits}) if splits else [0]

    index = F.col("home")
    is_boundary = F.col("place") == constant_array(bounds, "bigint")[index]
    range_ids = F.when(
        is_boundary, F.array(index, F.pmod(index - 1, F.lit(len(bounds))))
    ).otherwise(F.array(index))
    assigned = rows.withColumn("home", _find_range_index(F.col("place"), bounds))
    assigned = assigned.select(
        *rows.columns, F.posexplode(range_ids).alias("guest", "range")
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("guest", "place", "text")
    )
    paired = assigned.withColumn("next_text", next_text).filter("guest = 0")
    return paired.select(F.col("id").alias(key), "text", "next_text")


def _find_range_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the ascending `lower_bounds` for the index of the last bound <= `value`."""
    bounds = constant_array(lower_bounds, "bigint")
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(F.get(bounds, i + step) <= value, i + step).otherwise(i),
    )
