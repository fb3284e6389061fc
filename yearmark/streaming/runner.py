"""Helpers for running streaming queries with checkpoints stored alongside their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_stream(writer: DataStreamWriter, output_dir: str, interval: str | None) -> None:
    """Process all available data and return, or keep running on a processing-time trigger if `interval` is set."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", f"{output_dir}/progress"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return that table."""
    path = f"{output_dir}/{table_name}.parquet"
    run_stream(
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        output_dir,
        interval,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
