"""Distributed reader for JSON Lines exports (one record per line) of any size.

Line numbers are derived from the byte offset of each file split and the line's position within
that split. This shuffles only one row count per split, never the lines themselves.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import running_totals
from yearmark.operators.relational import union_tagged
from yearmark.runtime import materialize
from yearmark.sources.exports import (
    BAD_YEAR,
    is_invalid_year,
    parse_lone_record,
    to_typed_columns,
)
from yearmark.sources.tables import LABELLED_COLUMNS

OK, INVALID = "ok", "invalid"
# Number of low bits that monotonically_increasing_id() uses for the row offset within a partition.
ROW_OFFSET_BITS = 33


def read_json_lines(
    spark: SparkSession, paths: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected lines from each `origin`'s file, or from its directory's files in path order.

    Both DataFrames have a zero-based `line_no`; only line feeds end a line. `status` is 'invalid' if the line is not
    exactly one JSON object, 'bad_year' if its year is invalid, and 'ok' otherwise. Accepted lines have the typed
    record columns and a consecutive, zero-based `paper_id`. Rejected lines keep their raw `text`.
    """
    lines_df, assign_line_numbers = _add_line_positions(
        _parse_lines(spark, paths), "line_no"
    )
    accepted_df, assign_paper_ids = _add_line_positions(
        lines_df.filter(F.col("status") == OK), "paper_id"
    )
    rejected_df = lines_df.filter(F.col("status") != OK)
    common_columns = ("origin", "line_no", "status")
    return (
        assign_paper_ids(assign_line_numbers(accepted_df)).select(
            *common_columns, "paper_id", *LABELLED_COLUMNS
        ),
        assign_line_numbers(rejected_df).select(*common_columns, "text"),
    )


def _parse_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Parse all lines once and checkpoint them in read order."""

    def read_lines(path: str) -> DataFrame:
        file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
        return spark.read.text(path, lineSep="\n").select(
            file_split.alias("_stretch"), F.col("value").alias("text")
        )

    parsed_record = parse_lone_record(F.concat(F.lit("["), "text", F.lit("]")))
    lines_df = union_tagged(
        **{origin: read_lines(path) for origin, path in paths.items()}
    ).withColumn("record", parsed_record)
    record = F.col("record")
    status = (
        F.when(record.isNull(), INVALID)
        .when(is_invalid_year(record["year"]), BAD_YEAR)
        .otherwise(OK)
    )
    return materialize(
        lines_df.select(
            F.col("_stretch").withField("origin", F.col("origin")).alias("_stretch"),
            "origin",
            status.alias("status"),
            *to_typed_columns(F.when(status == OK, record)),
            F.when(status != OK, F.col("text")).alias("text"),
        )
    )


def _add_line_positions(
    lines_df: DataFrame, index_col: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Add each checkpointed line's position within its partition as `index_col`.

    Also return a function that converts those positions to consecutive indices per origin.
    """
    indexed_df = lines_df.withColumn(
        index_col,
        F.monotonically_increasing_id().bitwiseAND((1 << ROW_OFFSET_BITS) - 1),
    )
    split_stats_df = indexed_df.groupBy("origin", "_stretch").agg(
        F.count("*").alias("n"), F.min(index_col).alias("first")
    )
    cumulative_df = running_totals(
        split_stats_df, ["_stretch"], F.col("n"), by=["origin"]
    )
    offsets = Lookup.of(
        cumulative_df.selectExpr("_stretch", "n", "_before - first as _shift"),
        "_stretch",
        "n",
    )
    return indexed_df, lambda df: offsets.attach(df, "_shift").withColumn(
        index_col, F.col(index_col) + F.col("_shift")
    ).drop("_shift")
