from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from yearmark.runtime import (
    map_concurrently,
    materialize_with_aggregates,
    get_shared_dir,
    compute_task_count,
)
from yearmark.sources import files


def session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = session_without_checkpoints("yarn", "hdfs:///scratch")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_checkpoints("yarn", None))


def test_rows_are_materialized_and_aggregated_in_single_pass(spark):
    files_before = set(files.list_names(spark, get_shared_dir(spark)))
    nondeterministic_df = spark.range(100).selectExpr(
        "java_method('java.util.UUID', 'randomUUID') as x"
    )
    materialized_df, aggregates = materialize_with_aggregates(
        nondeterministic_df, rows=F.count("*"), largest=F.max("x")
    )
    assert aggregates == {
        "rows": 100,
        "largest": materialized_df.agg(F.max("x")).first()[0],
    }
    assert set(files.list_names(spark, get_shared_dir(spark))) - files_before


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        compute_task_count(spark, n_rows, 10, 1000)
        for n_rows in (0, 10, 100 * cores, 5000 * cores)
    ] == [1, 1, cores, 5 * cores]


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: n * n, range(20)) == [
        n * n for n in range(20)
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, range(3))
