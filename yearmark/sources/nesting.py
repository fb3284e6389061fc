"""Track string and object nesting state in JSON text that is split across many tasks.

A fragment is the text up to and including a closing brace. Whether that brace closes an object or
is part of a string depends on all preceding text, so each file split is scanned from both possible start states:
outside a string and inside one. The resulting state transitions are then composed like a prefix sum.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from yearmark.functions.lists import let

# The file name and the byte offset at which a task started reading.
FileSplit = tuple[str, int]


class Course(NamedTuple):
    """Nesting state after scanning `size` bytes of text.

    `lowest` is the minimum depth reached, and `closings` is the number of objects closed at that depth.
    """

    in_string: int = 0
    depth: int = 0
    lowest: int = 0
    closings: int = 0
    size: int = 0

    def then(self, other: "Course") -> "Course":
        """Compose this state with `other`, whose depths are relative to this state's final depth."""
        min_depth = min(self.lowest, self.depth + other.lowest)
        close_count = self.closings * (self.lowest == min_depth) + other.closings * (
            self.depth + other.lowest == min_depth
        )
        return Course(
            other.in_string,
            self.depth + other.depth,
            min_depth,
            close_count,
            self.size + other.size,
        )

    def through(self, fragments: pa.RecordBatch) -> tuple["Course", np.ndarray]:
        """Return the state after scanning `fragments`, and a mask of those that close an object at depth 0."""
        quotes, braces, unquoted_braces, sizes = (
            fragments[name].to_numpy() for name in ("quotes", "braces", "bare", "size")
        )
        in_string = (self.in_string + np.cumsum(quotes)) % 2
        closes_object = in_string == 0
        starts_in_string = (in_string + quotes) % 2
        depths = self.depth + np.cumsum(
            np.where(starts_in_string, braces - unquoted_braces, unquoted_braces)
            - closes_object
        )
        min_depth = min(self.lowest, depths.min())
        close_count = self.closings * (self.lowest == min_depth) + np.count_nonzero(
            closes_object & (depths == min_depth)
        )
        end_state = (
            in_string[-1],
            depths[-1],
            min_depth,
            close_count,
            self.size + sizes.sum(),
        )
        return Course(*map(int, end_state)), closes_object & (depths == 0)


def count_delimiters(fragment: Column) -> Column:
    """Count a fragment's unescaped `quotes`, opening `braces`, unquoted opening braces (`bare`) and bytes (`size`)."""

    def build_counts(delimiters: Column) -> Column:
        return F.struct(
            F.length(F.translate(delimiters, "{", "")).alias("quotes"),
            F.length(F.translate(delimiters, '"', "")).alias("braces"),
            F.length(F.regexp_replace(delimiters, '"[^"]*"?', "")).alias("bare"),
            F.octet_length(fragment).alias("size"),
        )

    return let(F.regexp_replace(fragment, r'(?s)[^"{\\]+|\\.', ""), build_counts)


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.RecordBatch]]]:
    """Group a partition's fragments by file split, yielding each group as batches of bounded size."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        file_indices = batch["file_name"].dictionary_encode().indices.to_numpy()
        split_offsets = batch["start"].to_numpy()
        boundaries = np.flatnonzero(
            np.diff(file_indices, prepend=-1) | np.diff(split_offsets, prepend=-1)
        )
        return (
            batch[start:stop] for start, stop in pairwise([*boundaries, len(batch)])
        )

    batch_slices = (
        batch_slice for batch in batches for batch_slice in slice_by_split(batch)
    )
    return groupby(
        batch_slices,
        lambda batch: (batch["file_name"][0].as_py(), batch["start"][0].as_py()),
    )
