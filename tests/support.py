"""Test helpers for running jobs and comparing their results."""

import inspect
import math
import re
from dataclasses import dataclass, field, replace
from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from yearmark.cli import get_default_options
from yearmark.jobs import Job
from yearmark.runtime import Limit
from yearmark.sources.outputs import Output, published

TIGHT_LIMITS = {
    Limit.BROADCAST_BYTES.setting: "600",
    Limit.SINGLE_TASK_ROWS.setting: "2",
    Limit.INLINE_ITEMS.setting: "4",
    Limit.MODEL_VALUES.setting: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@dataclass
class Outcome:
    table: pa.Table
    input_dir: str
    output: Output | None

    @cached_property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def stored(self, name: str) -> pd.DataFrame:
        return self.output.read(name).toPandas()


@dataclass(eq=False)
class Run:
    """A test run configuration: a job, its input dataset and its options."""

    job: Job
    tables: str = "sf0.01"
    options: dict = field(default_factory=dict)
    tight: bool = False
    all_trees: bool = False

    @property
    def name(self) -> str:
        return f"{self.job.__name__}-{self.tables}" + "-tight" * self.tight

    def with_fewer_trees(self) -> "Run":
        """Return this run with each ensemble capped at ten trees, unless `all_trees` is set."""
        return (
            self
            if self.all_trees
            else replace(
                self,
                options=_cap_tree_count(get_default_options(self.job) | self.options),
            )
        )

    def execute(self, spark, input_dir: str, output_dir: str) -> Outcome:
        output_kwargs = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(self.job).parameters
            else {}
        )
        table = self.job(spark, input_dir, **output_kwargs, **self.options).toArrow()
        return Outcome(table, input_dir, published(spark, output_dir))


def session_with_limits(spark, **overrides: int):
    """Create a session with the given threshold overrides, keyed by `Threshold` member name."""
    session = spark.newSession()
    for name, value in overrides.items():
        session.conf.set(Limit[name].setting, str(value))
    return session


def list_shuffle_files(spark) -> set[str]:
    """Return the paths of a local session's on-disk shuffle files."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    return {
        path
        for path in disk_block_manager.getAllFiles().mkString("\n").splitlines()
        if "/shuffle_" in path
    }


def parametrize_runs(*runs: Run):
    """Parametrize a test's `outcome` fixture with the given runs."""
    return pytest.mark.parametrize(
        "outcome", runs, indirect=True, ids=[run.name for run in runs]
    )


def query_duckdb(input_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `input_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        relation = connection.sql(sql)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and columns match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> str:
        return repr([value for name, value in row.items() if name not in float_columns])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_same, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def count_in_plan(pattern: str, df) -> int:
    return len(re.findall(pattern, df._jdf.queryExecution().executedPlan().toString()))


def count_size_estimate_digits(df) -> int:
    """Count the digits in Catalyst's size estimate.

    Checkpoints preserve the estimate, so its digit count must not double with each iteration of a loop.
    """
    return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _cap_tree_count(option):
    if isinstance(option, dict) and "trees" in option:
        return option | {"trees": [10]}
    if isinstance(option, dict):
        return {name: _cap_tree_count(value) for name, value in option.items()}
    return (
        replace(option, trees=min(option.trees, 10))
        if hasattr(option, "trees")
        else option
    )


def _same(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
