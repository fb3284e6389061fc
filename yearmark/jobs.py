"""Job registry used by the CLI to look up jobs by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("yearmark.plans", "yearmark.streaming")

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a job: a function that takes (spark, input_dir, ...) and returns a DataFrame."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name and sorted by module."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_job_registry.items(), key=lambda entry: entry[1].__module__))
