"""DataFrame reshaping: null handling, schema alignment, unions and joins on a row key."""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

log = logging.getLogger(__name__)


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with a constant per column. Unlike `fillna`, this also supports array columns."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(default).cast(df.schema[name].dataType))
            for name, default in defaults.items()
        }
    )


def blank_missing(df: DataFrame) -> DataFrame:
    """Replace null strings with '' and null arrays with empty arrays."""
    defaults = {StringType: "", ArrayType: []}
    return fill_missing(
        df,
        {
            f.name: defaults[type(f.dataType)]
            for f in df.schema
            if type(f.dataType) in defaults
        },
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all column names except those in `keep` to avoid collisions between column blocks."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def align_schema(df: DataFrame, schema: StructType, fill_value: Any = 0) -> DataFrame:
    """Conform `df` to `schema`, dropping extra columns and using `fill_value` for missing columns and nulls."""

    def align_column(name: str, data_type) -> Column:
        default = F.lit(fill_value).cast(data_type)
        return (
            F.coalesce(_quoted_col(name).cast(data_type), default)
            if name in df.columns
            else default
        )

    return df.select(
        *[
            align_column(field.name, field.dataType).alias(field.name)
            for field in schema
        ]
    )


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first column with each name and log a warning listing any duplicates."""
    names = df.columns
    if duplicates := [name for name, n in Counter(names).items() if n > 1]:
        log.warning("dropping repeats of the columns %s", duplicates)
    renamed_df = df.toDF(*[f"c{i}" for i in range(len(names))])
    return renamed_df.select(
        *[F.col(f"c{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(tag_col: str = "origin", /, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, adding a leading `tag_col` column that names each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def select_tagged(df: DataFrame, name: str, tag_col: str = "origin") -> DataFrame:
    """Select one source's rows from a `union_tagged` result and drop the tag column."""
    return df.filter(F.col(tag_col) == name).drop(tag_col)


def melt(
    df: DataFrame,
    columns: Mapping[str, Column],
    var_name: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` into (`keep`..., `var_name`, value) rows in a single scan."""
    values = df.select(
        *keep, *[column.alias(f"_{i}") for i, column in enumerate(columns.values())]
    )
    value_cols = [F.col(f"_{i}").alias(label) for i, label in enumerate(columns)]
    return values.unpivot(list(keep), value_cols, var_name, "value")


def join_blocks(
    blocks: Sequence[DataFrame], keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join DataFrames with one row per key, using sort-merge joins since each may be as large as the input."""
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(keys), how), blocks
    )


def exclude_rows(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `excluded_df`, which may contain duplicate keys."""
    return df.join(excluded_df.select(*keys).distinct(), list(keys), "left_anti")


def _quoted_col(name: str) -> Column:
    """Return a quoted column reference, since names derived from data may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
