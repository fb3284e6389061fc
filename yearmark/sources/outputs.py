"""Atomic publishing of a job's tables and metrics.

Each run writes to a new directory under the output location and commits by creating a
manifest there. The current output is the latest run with a manifest, so a rerun replaces all
tables atomically, incomplete runs are never visible, and nothing has to be deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearmark.runtime import map_concurrently, new_scratch_dir
from yearmark.sources import files

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
RUN_NAME_PATTERN = re.compile(r"run-(\d{8})-[0-9a-f]{8}")


@dataclass
class Output:
    """The output tables and reported metrics of a single run."""

    spark: SparkSession
    folder: str
    tables: dict[str, dict] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a table as Parquet."""
        df.write.parquet(
            self._declare(name, df, "parquet"), partitionBy=list(partition_by)
        )

    def write_all(self, **tables: DataFrame) -> None:
        """Write several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_json(self, name: str, df: DataFrame, order_by: Sequence[str]) -> None:
        """Write a table as JSON Lines with explicit nulls, globally sorted across its numbered part files."""
        df.orderBy(*order_by).write.json(
            self._declare(name, df, "json"), ignoreNullFields=False
        )

    def save_pipeline(self, name: str, pipeline: PipelineModel) -> None:
        pipeline.save(f"{self.folder}/{name}")

    def load_pipeline(self, name: str) -> PipelineModel:
        return PipelineModel.load(f"{self.folder}/{name}")

    def report(self, **figures: Any) -> None:
        """Log metrics and record them in the manifest."""
        for name, value in figures.items():
            log.info("%s: %s", name, value)
        self.figures.update(figures)

    def report_rows(self, name: str, sorted_df: DataFrame, first: int) -> None:
        """Report up to `first` rows from the top of `sorted_df`."""
        self.report(**{name: [row.asDict() for row in sorted_df.take(first)]})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.tables[name]['format']}"

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema and column order that it was written with."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.load(
            self.path(name), self.tables[name]["format"], schema
        ).select(*schema.names)

    def _declare(self, name: str, df: DataFrame, file_format: str) -> str:
        self.tables[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        return self.path(name)


class RunHistory:
    """Run history for a single writer at one output location. The location is listed once rather than per run."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        run_names = _list_run_names(spark, location)
        self._number = (
            int(RUN_NAME_PATTERN.fullmatch(run_names[-1])[1]) if run_names else 0
        )
        self.current = _find_latest_complete_run(spark, location, run_names)

    @contextmanager
    def publish(self) -> Iterator[Output]:
        """Start a run and commit it as `current` if the block succeeds."""
        self._number += 1
        output = Output(
            self.spark, f"{self.location}/run-{self._number:08d}-{uuid.uuid4().hex[:8]}"
        )
        yield output
        manifest = {"figures": output.figures, "tables": output.tables}
        files.create_text(
            self.spark,
            f"{output.folder}/{MANIFEST_FILE}",
            json.dumps(manifest, indent=1),
        )
        log.info("published %s", output.folder)
        self.current = output


def publish(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[Output]:
    """Start a run and commit it as the current output of `output_dir` if the block succeeds.

    If `output_dir` is not set, the run is written to a new directory under `spark.checkpoint.dir`.
    """
    return RunHistory(spark, output_dir or new_scratch_dir(spark)).publish()


def published(spark: SparkSession, output_dir: str) -> Output | None:
    """Return the latest committed run in `output_dir`, or None if there is none."""
    return RunHistory(spark, output_dir).current


def _find_latest_complete_run(
    spark: SparkSession, output_dir: str, run_names: Sequence[str]
) -> Output | None:
    for name in reversed(run_names):
        manifest_path = f"{output_dir}/{name}/{MANIFEST_FILE}"
        if files.exists(spark, manifest_path):
            return Output(
                spark,
                f"{output_dir}/{name}",
                **json.loads(files.read_text(spark, manifest_path)),
            )
    return None


def _list_run_names(spark: SparkSession, output_dir: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, output_dir)
        if RUN_NAME_PATTERN.fullmatch(name)
    ]
