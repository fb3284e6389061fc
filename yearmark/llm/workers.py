"""Helpers for running text UDFs in Python workers, on Arrow batches and in bounded memory."""

import gc
import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_ROWS = 256
CHUNK_BYTES = 1 << 18
MEMO_ENTRIES = 690_000
MEMO_KEY_LENGTH = 48

_SPACE = re.compile(rb"\s")


def utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes. Null becomes empty, and invalid sequences become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")


def batch_udf(
    spark: SparkSession, build: Callable[[], Callable[[list], Iterable]], returns: str
) -> Callable:
    """Create an Arrow UDF that passes batches of values to the function returned by `build()`.

    Each worker builds the function once and caches it, along with its memoized state, across tasks.
    `build` is broadcast, so it must only capture data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = broadcast_state.value
        if "routine" not in cache:
            # An earlier job's function has a reference cycle through its memo, so only garbage collection frees it.
            gc.collect()
            cache["routine"] = pickle.loads(cache["build"])()
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield pa.array(
                    list(cache["routine"](batch.slice(start, SLICE_ROWS).to_pylist())),
                    arrow_type,
                )

    return F.arrow_udf(apply, returns)


def value_udf(
    spark: SparkSession, build: Callable[[], Callable[[Any], Any]], returns: str
) -> Callable:
    """Create a `batch_udf` for a function that takes one value at a time."""
    return batch_udf(spark, lambda: partial(map, build()), returns)


def expand_rows(
    df: DataFrame, expand: Callable[[pa.StructScalar], Iterable[dict]], returns: str
) -> DataFrame:
    """Flat-map each row, typically a bounded group stored as arrays, to zero or more rows."""
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            result
            for batch in batches
            for row in batch.to_struct_array()
            for result in expand(row)
        )
        for output_batch in batched(output_rows, SLICE_ROWS):
            yield pa.RecordBatch.from_pylist(output_batch, schema)

    return df.mapInArrow(apply, returns)


def split_words(data: bytes) -> Iterator[bytes]:
    """Split lazily on ASCII whitespace, without materializing all the words of a long text."""

    def iter_chunks() -> Iterator[bytes]:
        start = 0
        while delimiter := _SPACE.search(data, start + CHUNK_BYTES):
            yield data[start : delimiter.start()]
            start = delimiter.end()
        yield data[start:]

    return chain.from_iterable(map(bytes.split, iter_chunks()))


class Memo(dict):
    """A bounded cache where `memo[word]` returns `compute(word)`. Only short words are cached.

    When full, it evicts the newest half of its entries, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[word] = value
        return value


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. On hashes, this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
