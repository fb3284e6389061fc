"""A persistent upsert table that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.runtime import cached
from yearmark.sources.outputs import RunHistory

BUCKET_COLUMN = "key_bucket"


def get_latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `version_columns` (nulls lowest). Map-side aggregation limits hot-key skew."""
    value_columns = [name for name in df.columns if name != key]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias(
        "newest"
    )
    return df.groupBy(key).agg(latest_row).select(key, "newest.*").select(*df.columns)


class UpsertTable:
    """A merge-on-read table that stores upserts as layers, so write cost is roughly proportional to batch size.

    Keys are hashed into `num_buckets` buckets, each with its own layers. Each batch compacts one bucket
    in round-robin order, so it rewrites at most that fraction of the table. Compaction starts at the
    oldest layer smaller than `size_ratio` times all newer layers combined, so the layer count and
    write amplification grow logarithmically with table size.

    Upserts are idempotent because reads select the latest version across all layers.
    An existing table keeps the bucket count it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        version_columns: Sequence[str],
        size_ratio: float = 2.0,
        num_buckets: int = 8,
    ):
        self.spark = spark
        self.key = key
        self.version = version_columns
        self.ratio = size_ratio
        self.buckets = num_buckets
        self._runs = RunHistory(spark, location)

    @property
    def layers(self) -> dict[str, int]:
        """Row counts keyed by current layer path, ordered by bucket and then oldest first."""
        return {
            path: count
            for bucket in self._by_bucket()
            for path, count in bucket.items()
        }

    def read(self) -> DataFrame:
        schema = self._runs.current.read("layer").drop(BUCKET_COLUMN).schema
        return get_latest_per_key(
            self.spark.read.schema(schema).parquet(*self.layers), self.key, self.version
        )

    def upsert(self, df: DataFrame) -> None:
        buckets = self._by_bucket()
        compaction_bucket = (
            (self._runs.current.figures["turn"] + 1) % len(buckets)
            if self._runs.current
            else 0
        )
        bucket_expr = F.pmod(F.xxhash64(self.key), F.lit(len(buckets))).cast("int")
        with cached(df), self._runs.publish() as output:
            paths_to_compact = self._outgrown(
                buckets[compaction_bucket],
                df.filter(bucket_expr == compaction_bucket).count(),
            )
            if paths_to_compact:
                df = get_latest_per_key(
                    self.spark.read.parquet(*paths_to_compact).unionByName(df),
                    self.key,
                    self.version,
                )
            output.write(
                "layer",
                df.withColumn(BUCKET_COLUMN, bucket_expr).hint(
                    "rebalance", BUCKET_COLUMN
                ),
                partition_by=[BUCKET_COLUMN],
            )
            buckets[compaction_bucket] = {
                path: count
                for path, count in buckets[compaction_bucket].items()
                if path not in paths_to_compact
            }
            for bucket_id, count in (
                output.read("layer").groupBy(BUCKET_COLUMN).count().collect()
            ):
                buckets[bucket_id][
                    f"{output.path('layer')}/{BUCKET_COLUMN}={bucket_id}"
                ] = count
            output.report(layers=buckets, turn=compaction_bucket)

    def _by_bucket(self) -> list[dict[str, int]]:
        layers_by_bucket = (
            self._runs.current.figures["layers"]
            if self._runs.current
            else [{}] * self.buckets
        )
        return [dict(layers) for layers in layers_by_bucket]

    def _outgrown(self, layers: dict[str, int], incoming_count: int) -> list[str]:
        """Return the layer paths to compact, starting at the oldest with under `ratio` times the newer row count."""
        newer_count = sum(layers.values()) + incoming_count
        for index, count in enumerate(layers.values()):
            newer_count -= count
            if count < self.ratio * newer_count:
                return list(layers)[index:]
        return []
