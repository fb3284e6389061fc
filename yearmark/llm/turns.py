"""Shared helpers for conversation operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import GROUP, running_totals

ID_BYTES = 16


def turn_id(role: Column, text: Column) -> Column:
    """Hash a turn to a 128-bit id in big-endian hex. Turns with the same role and text get the same id."""
    return F.substring(
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * ID_BYTES
    )


def concat_ids(ids: Column) -> Column:
    """Concatenate an array of turn ids into one binary value, with `ID_BYTES` bytes per id."""
    return F.unhex(F.array_join(ids, ""))


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    order_cols: Sequence[str],
    weight: Column,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows from groups of at most `max_rows` and rows from larger groups (None if there are none).

    Skewed rows include `running_totals` ordered by `order_cols`, computed in parallel even if all rows are identical.
    """
    keyed_df = df.withColumn(GROUP, F.struct(*keys))
    skewed_keys = Lookup.of(
        keyed_df.groupBy(GROUP).count().filter(F.col("count") > max_rows),
        GROUP,
        "count",
    )
    if not skewed_keys.n_keys:
        return df, None
    joined_df = skewed_keys.attach(keyed_df, "count", how="left")
    skewed_df = joined_df.filter("count is not null").select(
        *df.columns, F.monotonically_increasing_id().alias("_row")
    )
    return joined_df.filter("count is null").select(df.columns), running_totals(
        skewed_df, [*order_cols, "_row"], weight, keys
    )


def with_blocks(
    df: DataFrame, key: str, turn_col: str, order_cols: Sequence[str], bits: int
) -> DataFrame:
    """Add a `block` column that sorts in turn order, with null turn numbers first.

    A block spans 2^bits turn numbers. If duplicate or null turn numbers give a span more than twice
    that many rows, it is split by rank over `order_cols`, so no block exceeds 2^(bits + 1) rows.
    """
    spans_df = df.withColumn(
        "span", F.coalesce(F.shiftright(turn_col, bits), F.lit(-(2**63)))
    )
    blocks_df, skewed_df = split_skewed_groups(
        spans_df, [key, "span"], 2 << bits, order_cols, F.lit(1)
    )
    blocks_df = blocks_df.withColumn("part", F.lit(0).cast("long"))
    if skewed_df:
        blocks_df = blocks_df.union(
            skewed_df.withColumn("part", F.shiftright("_before", bits)).select(
                blocks_df.columns
            )
        )
    return blocks_df.select(*df.columns, F.struct("span", "part").alias("block"))
