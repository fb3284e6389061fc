"""Skew-aware joins of a per-key lookup table back to the rows it was computed from."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from yearmark.operators.relational import union_all
from yearmark.runtime import Limit, materialize_with_aggregates

FIELD_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, and its size statistics.

    `uses` names the column that holds the number of input rows per key.
    """

    table: DataFrame
    key: str
    uses: str
    n_keys: int
    n_bytes: int
    n_uses: int
    most_uses: int

    @classmethod
    def of(cls, df: DataFrame, key: str, uses: str) -> "Lookup":
        materialized_df, stats = materialize_with_aggregates(
            df,
            n_keys=F.count("*"),
            n_bytes=F.sum(_estimate_row_bytes(df)),
            n_uses=F.sum(uses),
            most_uses=F.max(uses),
        )
        return cls(
            materialized_df,
            key,
            uses,
            **{name: value or 0 for name, value in stats.items()}
        )

    def attach(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Add `columns` to `df` with an 'inner' or 'left' join that keeps hot keys out of the shuffle.

        A table within the broadcast limit is broadcast in full. Otherwise, a key is broadcast only if
        its fraction of the input rows exceeds the fraction of the limit its row takes up, which keeps
        the total within the limit. The remaining keys each cover a tiny fraction of the counted rows
        and use a sort-merge join. Keys that are hot only in other data are left to adaptive query execution.
        """
        broadcast_limit = Limit.BROADCAST_BYTES.of(df.sparkSession)
        if self.n_bytes <= broadcast_limit:
            return df.join(
                F.broadcast(self.table.select(self.key, *columns)), self.key, how
            )

        is_hot = F.col(self.uses) / self.n_uses * broadcast_limit > _estimate_row_bytes(
            self.table
        )
        hot_keys_df = F.broadcast(self.table.filter(is_hot).select(self.key, *columns))
        has_key = F.col(self.key).isNotNull()
        joined_dfs, remaining_df = [], df.filter(has_key)
        # Skip the second scan when there are no hot keys, as in a table keyed by row ID.
        if self.most_uses * broadcast_limit > self.n_uses * FIELD_BYTES * len(
            self.table.columns
        ):
            joined_dfs = [df.join(hot_keys_df, self.key)]
            remaining_df = remaining_df.join(hot_keys_df, self.key, "left_anti")
        joined_dfs.append(
            remaining_df.join(
                self.table.select(self.key, *columns).hint("merge"), self.key, how
            )
        )
        return union_all(
            [*joined_dfs, df.filter(~has_key)] if how == "left" else joined_dfs
        )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in bytes, erring high. Non-numeric columns are measured by their length as strings."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    lengths = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in non_numeric_cols
    ]
    return sum(lengths, F.lit(FIELD_BYTES * len(df.columns)))
