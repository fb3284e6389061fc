import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import samples
from tests.support import TIGHT_LIMITS, Outcome, Run
from yearmark.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--full-size",
        action="store_true",
        help="use all trees and all tables, which is slow",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--full-size"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("full_size")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("full_size")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with thresholds low enough that tiny tables exercise the large-table code paths."""
    session = spark.newSession()
    for setting, value in TIGHT_LIMITS.items():
        session.conf.set(setting, value)
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to input directories, for both the supplied datasets and those generated by `samples`."""
    supplied_dirs = {
        name: os.path.join(os.environ["TEST_DATA_DIR"], name)
        for name in ("sf0.001", "sf0.01")
    }
    generated_dirs = {
        name: samples.write(tmp_path_factory.mktemp(name), tables)
        for name, tables in samples.DATASETS.items()
    }
    return supplied_dirs | generated_dirs


@pytest.fixture(scope="module")
def started(request, spark, tight_spark, folders, tmp_path_factory):
    """Submit the job runs for the module's selected tests and yield their futures.

    The runs mostly wait on Spark, so they execute concurrently in a thread pool.
    """
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    requested_runs = [
        item.callspec.params["outcome"]
        for item in items
        if "outcome" in item.callspec.params
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for run in dict.fromkeys(requested_runs):
        scaled_run = (
            run if request.config.getoption("--full-size") else run.with_fewer_trees()
        )
        session = tight_spark if run.tight else spark
        output_dir = str(tmp_path_factory.mktemp("out"))
        futures[run] = pool.submit(
            scaled_run.execute, session, folders[run.tables], output_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started) -> Outcome:
    run: Run = request.param
    return started[run].result()
