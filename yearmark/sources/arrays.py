"""Distributed reader for JSON array files of any size.

Spark's text reader breaks a file into fragments at its closing braces. The first pass computes how each file split
changes the nesting state, which gives every split its start state and the number of preceding records.
The second pass reassembles the fragments into records. Only records at batch boundaries are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.functions.lists import let
from yearmark.operators.lookup import Lookup
from yearmark.operators.relational import union_all
from yearmark.runtime import create_local_dataframe, materialize
from yearmark.sources.exports import parse_lone_record, scan_folder, classify_records
from yearmark.sources.nesting import Course, FileSplit, group_by_split, count_delimiters

WHITESPACE_PATTERN = r"[ \t\r\n]*"
NESTING_STATES_SCHEMA = "file_name string, start bigint, file_size bigint, status string, courses array<array<bigint>>"
RECORD_CHUNKS_SCHEMA = (
    "file_name string, offset bigint, record_no bigint, whole boolean, text binary"
)


def classify_large_files(
    spark: SparkSession, directory: str, file_filter: Column
) -> DataFrame:
    """Return the equivalent of `classify_exports` for the uncompressed files in `directory` that match `file_filter`.

    The filter is a predicate on `file_name` and `file_size`. A file is valid only if it is exactly one array of
    objects. Each task holds at most one batch of records. The driver holds five numbers per file split,
    comparable to the list of splits already in Spark's query plan.
    """
    fragments_df = _materialize_fragments(
        scan_folder(spark, directory, lineSep="}").filter(file_filter)
    )
    start_states, rejected_statuses = _resolve_split_states(fragments_df)
    parsed_df = _parse_record_chunks(
        fragments_df.mapInArrow(
            partial(_build_record_chunks, start_states), RECORD_CHUNKS_SCHEMA
        )
    )

    malformed_df = parsed_df.filter("not sound").select(
        "file_name", F.lit("invalid").alias("status")
    )
    rejected_files = union_all(
        [
            malformed_df,
            create_local_dataframe(
                spark, rejected_statuses.items(), "file_name string, status string"
            ),
        ]
    )
    rejected_files = Lookup.of(
        rejected_files.groupBy("file_name", "status").count(), "file_name", "count"
    )
    records_df = rejected_files.attach(
        parsed_df.filter("record is not null"), "status", how="left"
    ).filter("status is null")
    combined_df = union_all(
        [
            records_df.withColumn("status", F.lit("ok")),
            rejected_files.table.drop("count"),
        ]
    )
    return classify_records(combined_df.withColumn("file_id", F.xxhash64("file_name")))


def _materialize_fragments(raw_df: DataFrame) -> DataFrame:
    """Add delimiter counts to the fragments and checkpoint them so that both passes see the same file splits.

    A closing brace is also appended to the text after a file's last brace. `status` is the status
    a file would have if it started with that fragment.
    """
    text = F.concat("value", F.lit("}"))
    is_blank = F.col("value").rlike(rf"\A{WHITESPACE_PATTERN}\z") & (
        F.octet_length("value") == F.col("file_size")
    )
    status = (
        F.when(F.col("value").rlike(rf"\A{WHITESPACE_PATTERN}\["), "ok")
        .when(is_blank, "empty")
        .otherwise("invalid")
    )
    fragments_df = raw_df.withColumns({"status": status, "text": text.cast("binary")})
    return materialize(
        fragments_df.select("*", F.inline(F.array(count_delimiters(text)))).drop(
            "value"
        )
    )


def _resolve_split_states(
    fragments_df: DataFrame,
) -> tuple[dict[FileSplit, Course], dict[str, str]]:
    """Return each split's start state for files with valid array nesting, and the status of every other file."""
    start_states = {}
    file_states = defaultdict(Course)
    expected = {}
    for name, start, size, status, transitions in sorted(
        fragments_df.drop("text").mapInArrow(_follow, NESTING_STATES_SCHEMA).collect()
    ):
        # Only the closing brace appended at the end of the file may be unmatched.
        expected.setdefault(
            name, (status, Course(depth=-1, lowest=-1, closings=1, size=size + 1))
        )
        start_states[name, start] = file_states[name]
        file_states[name] = file_states[name].then(
            Course(*transitions[file_states[name].in_string])
        )
    rejected_statuses = {
        name: "invalid" if status == "ok" else status
        for name, (status, end_state) in expected.items()
        if status != "ok" or file_states[name] != end_state
    }
    return {
        split: state
        for split, state in start_states.items()
        if split[0] not in rejected_statuses
    }, rejected_statuses


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield two state transitions per file split: one starting outside a string and one starting inside."""
    for _, split_batches in group_by_split(batches):
        metadata, states = None, [Course(in_string=0), Course(in_string=1)]
        for batch in split_batches:
            metadata = (
                metadata
                or batch.select(["file_name", "start", "file_size", "status"])[
                    :1
                ].to_pydict()
            )
            states = [state.through(batch)[0] for state in states]
        yield pa.record_batch(
            metadata | {"courses": [[list(state) for state in states]]}
        )


def _build_record_chunks(
    begins: Mapping[FileSplit, Course], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's fragments into one chunk per record, using the split start states in `begins`.

    The first and last chunks of a batch may be partial records, so they are not flagged as `whole`.
    """
    for split, split_batches in group_by_split(batches):
        state = begins.get(split)
        for batch in split_batches if state else ():
            previous_state, (state, is_record_end) = state, state.through(batch)
            offsets = pa.array(
                [0, *np.flatnonzero(is_record_end[:-1]) + 1, len(batch)], pa.int32()
            )
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]),
                pa.scalar(b"", batch["text"].type),
            )
            indices = np.arange(len(chunks))
            yield pa.record_batch(
                {
                    "file_name": batch["file_name"][: len(chunks)],
                    "offset": np.full(len(chunks), previous_state.size),
                    "record_no": previous_state.closings + indices,
                    "whole": (indices > 0) & (indices < len(chunks) - 1),
                    "text": chunks,
                }
            )


def _parse_record_chunks(chunks_df: DataFrame) -> DataFrame:
    """Parse chunks into one row per record and per array terminator, with a `sound` validity flag."""
    is_complete = F.col("whole")
    key_columns = ["file_name", "record_no"]
    partial_chunk = F.when(~is_complete, F.struct("offset", "text")).alias("loose")
    materialized_df = materialize(
        chunks_df.select(
            *key_columns,
            partial_chunk,
            F.when(is_complete, _parse_record(F.col("text"))).alias("record"),
        )
    )
    sorted_chunks = F.sort_array(F.collect_list("loose"))["text"].cast("array<string>")
    reassembled_df = (
        materialized_df.filter("loose is not null")
        .groupBy(*key_columns)
        .agg(F.array_join(sorted_chunks, "").alias("text"))
    )
    prefix_pattern = F.when(
        F.col("record_no") == 0, rf"\A{WHITESPACE_PATTERN}\["
    ).otherwise(r"\A")
    is_array_end = F.regexp_like(
        "text",
        F.concat(
            prefix_pattern, F.lit(rf"{WHITESPACE_PATTERN}\]{WHITESPACE_PATTERN}\}}\z")
        ),
    )
    boundary_df = materialize(
        reassembled_df.select(
            *key_columns,
            _parse_record(F.col("text")).alias("record"),
            is_array_end.alias("is_end"),
        )
    )
    parsed_df = union_all(
        [
            materialized_df.filter("loose is null").withColumn("is_end", F.lit(False)),
            boundary_df,
        ]
    )
    return parsed_df.select(
        *key_columns,
        "record",
        (F.col("record").isNotNull() | F.col("is_end")).alias("sound"),
    )


def _parse_record(chunk: Column) -> Column:
    """Parse a single object preceded by the array's opening bracket (first record) or a comma (later records)."""
    text = chunk.cast("string")
    comma_pattern = rf"\A{WHITESPACE_PATTERN},"
    unclosed_array = F.when(F.col("record_no") == 0, text).when(
        text.rlike(comma_pattern), F.regexp_replace(text, comma_pattern, "[")
    )
    return let(F.concat(unclosed_array, F.lit("]")), parse_lone_record)
