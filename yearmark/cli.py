"""Command-line interface: `python -m yearmark JOB --input DIR --output DIR [--set NAME=VALUE ...]`."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from yearmark.jobs import Job, get_all_jobs
from yearmark.session import build_session
from yearmark.sources.outputs import Output, publish


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line. `jobs` defaults to all registered jobs."""
    jobs = jobs or get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="yearmark", description="Run a job by name. Without one, list them all."
    )
    parser.add_argument(
        "job", nargs="?", help="on its own, describes the job and its options"
    )
    parser.add_argument("--input", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", help="the folder for the job's tables and its result"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as forest.trees=50",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    if args.job is None:
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; run without arguments for a list")
    job = jobs[args.job]
    if not args.input and not args.output:
        options = [
            f"  {name} = {default}"
            for name, default in get_default_options(job).items()
        ]
        print(inspect.getdoc(job), "", "Options:", *options or ["  none"], sep="\n")
        return
    if not (args.input and args.output):
        parser.error("a job needs both --input and --output")
    try:
        options, spark_conf = parse_options(job, args.set), dict(
            map(_split_assignment, args.conf)
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("yearmark").setLevel(logging.INFO)
    spark = build_session(args.master, spark_conf)
    run_job(spark, job, args.input, args.output, options).read("result").show(
        truncate=40
    )


def run_job(
    spark: SparkSession,
    job: Job,
    input_dir: str,
    output_dir: str,
    options: Mapping[str, Any],
) -> Output:
    """Run a job and publish its returned DataFrame under `result`. Any tables it writes go under `tables`."""
    if "output_dir" in inspect.signature(job).parameters:
        options = {**options, "output_dir": f"{output_dir}/tables"}
    with publish(spark, f"{output_dir}/result") as output:
        output.write("result", job(spark, input_dir, **options))
    return output


def get_default_options(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Apply NAME=VALUE overrides to a job's defaults. Values are JSON or plain text; dotted names set nested fields."""
    options = get_default_options(job)
    for name, raw_value in map(_split_assignment, assignments):
        options = _apply_override(options, name.split("."), raw_value)
    return options


def _split_assignment(assignment: str) -> tuple[str, str]:
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise ValueError(f"expected NAME=VALUE, not {assignment!r}")
    return name, raw_value


def _apply_override(current: Any, path: list[str], raw_value: str) -> Any:
    if not path:
        return raw_value if isinstance(current, str) else _parse_value(raw_value)
    name, *rest = path
    if dataclasses.is_dataclass(current):
        options = {
            field.name: getattr(current, field.name)
            for field in dataclasses.fields(current)
        }
    else:
        options = current if isinstance(current, Mapping) else {}
    if name not in options:
        raise ValueError(
            f"there is no option {name!r}; known here: {', '.join(options) or 'none'}"
        )
    updated = {**options, name: _apply_override(options[name], rest, raw_value)}
    return updated if isinstance(current, Mapping) else type(current)(**updated)


def _parse_value(raw_value: str) -> Any:
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value
