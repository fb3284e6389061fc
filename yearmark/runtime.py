"""Runtime utilities shared by all jobs: size thresholds, checkpointing, caching and concurrency."""

import gc
import math
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from enum import Enum
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SECONDS_BETWEEN_RELEASES = 20
_last_release = time.monotonic()
_active_caches: list[DataFrame] = []
_cache_lock = threading.RLock()


class Limit(Enum):
    """Size thresholds at which operators switch strategy. Each can be overridden in the session config."""

    BROADCAST_BYTES = ("spark.yearmark.maxBroadcastBytes", 64 << 20)
    SINGLE_TASK_ROWS = ("spark.yearmark.maxSingleTaskRows", 200_000)
    INLINE_ITEMS = ("spark.yearmark.maxInlineItems", 65_536)
    MODEL_VALUES = ("spark.yearmark.maxModelValues", 4_000_000)
    TREE_NODES = ("spark.yearmark.maxTreeNodes", 2_000_000)
    CONCURRENT_JOBS = ("spark.yearmark.maxConcurrentJobs", 6)

    def __init__(self, setting: str, default: int):
        self.setting = setting
        self.default = default

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="yearmark-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *agg_exprs))
    return materialized_df, observation.get


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `_row` ID and checkpoint the result, since the IDs could change if a task were recomputed."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()))


@contextmanager
def cached(df: DataFrame, packed: bool = True) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a block that reads it repeatedly.

    With `packed=False`, the cache uses more memory but needs no decompression on each pass. Spark shares one cache
    entry between equivalent plans, such as those of concurrently fitted models, so only the last user unpersists it.
    """
    with _cache_lock:
        df.persist(
            StorageLevel.MEMORY_AND_DISK
            if packed
            else StorageLevel.MEMORY_AND_DISK_DESER
        )
        _active_caches.append(df)
    try:
        yield df
    finally:
        with _cache_lock:
            _active_caches.remove(df)
            if not any(df.sameSemantics(cached_df) for cached_df in _active_caches):
                df.unpersist()


def release_unused(spark: SparkSession) -> None:
    """Trigger driver GC so that Spark cleans up unreferenced shuffle files and, if enabled, checkpoints.

    Spark only detects them after a garbage collection, which rarely happens on a mostly idle driver.
    Collections are throttled, so loops can call this on every iteration.
    """
    global _last_release
    if time.monotonic() - _last_release >= SECONDS_BETWEEN_RELEASES:
        _last_release = time.monotonic()
        gc.collect()
        spark._jvm.System.gc()


def compute_task_count(
    spark: SparkSession, rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Return a task count that uses as many cores as possible with about `fewest_rows` to `most_rows` per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / fewest_rows)
    )
    return max(1, parallelism, math.ceil(rows / most_rows))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with exact size statistics from local rows, such as metrics or model state."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to independent items as concurrent Spark jobs and return the results in input order."""
    with ThreadPoolExecutor(Limit.CONCURRENT_JOBS.of(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def map_pipelined(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to `items` in order, overlapping consecutive items so that straggler tasks don't leave cores idle.

    Items are consumed lazily, with at most two in flight at a time.
    """
    with ThreadPoolExecutor(min(2, Limit.CONCURRENT_JOBS.of(spark))) as pool:
        futures = []
        for item in items:
            futures.append(pool.submit(inheritable_thread_target(spark)(work), item))
            if len(futures) > 1:
                futures[-2].result()
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps of a job concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
