"""Compare high-dimensional estimators with dense references, using both in-memory and sharded matrices."""

import time
import tracemalloc

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pytest import approx
from tests.dense import make_sparse_count_data, predictions, table
from tests.support import session_with_limits, list_shuffle_files
from yearmark import runtime
from yearmark.features import leading_components
from yearmark.features.leading_components import TruncatedPCA
from yearmark.functions.hashing import hashed_normal_matrix
from yearmark.models.fourier import FourierMap, FourierRegression
from yearmark.operators.parcels import MESSAGE_SCHEMA
from yearmark.operators.wide import InlineMatrix, RowBlocks, ShardedMatrix, SparseBlock
from yearmark.runtime import map_concurrently


def lists(df, column: str) -> np.ndarray:
    return np.array(
        [row[column] for row in df.select("id", column).orderBy("id").collect()]
    )


def test_sweep_matches_dense_matrix_multiplication(either_spark):
    features, labels = make_sparse_count_data(50, 9)
    features[:, 4] = features[7] = 0
    df = table(either_spark, features, labels)
    weights = hashed_normal_matrix(np.arange(9), range(3), seed=0)
    with RowBlocks.of(df, batches=lambda n: 2) as rows:
        matrix = rows.matrix(
            lambda slots: hashed_normal_matrix(slots, range(3), seed=0), 3
        )
        product, stats = rows.sweep(
            matrix,
            lambda block, shard: (
                block.transposed_times(block.times(shard)),
                [len(block.marks)],
            ),
            3,
            1,
        )
    assert stats == [50]
    summed_df = (
        product.map(np.add, matrix).table(either_spark).withColumnRenamed("slot", "id")
    )
    assert lists(summed_df, "weights") == approx(
        features.T @ features @ weights + weights
    )
    assert matrix.total(lambda shard: shard.T @ shard) == approx(weights.T @ weights)
    scored_df = matrix.apply_to(df, lambda block, shard: block.times(shard), "scores")
    assert lists(scored_df, "scores") == approx(features @ weights)


def test_join_with_sharded_matrix_does_not_shuffle_row_blocks(tight_spark):
    with RowBlocks.of(table(tight_spark, *make_sparse_count_data(4000, 9))) as rows:
        matrix = rows.matrix(lambda slots: np.ones((len(slots), 3)), 3)
        assert isinstance(matrix, ShardedMatrix) and rows.blocks.count() > 1
        plan = (
            matrix.meet(rows.blocks, lambda *_: None, MESSAGE_SCHEMA)
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )
        assert plan.left().children().head().nodeName() == "InMemoryTableScan"


def test_truncated_pca_matches_dense_svd(spark, tmp_path):
    rng = np.random.default_rng(0)
    features = rng.poisson(3 / np.arange(1, 41) ** 1.5, (300, 40)).astype(float)
    left_vectors, singular_values, _ = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )

    def compute_scores(session) -> np.ndarray:
        df = table(session, features, np.zeros(300))
        path = f"{tmp_path}/{id(session)}"
        model = TruncatedPCA(3, tolerance=1e-6).fit(df)
        assert isinstance(model.axes, InlineMatrix) == (session is spark)
        assert model.explained == approx(
            (singular_values[:3] ** 2).sum() / (singular_values**2).sum()
        )
        PipelineModel([model]).save(path)
        return lists(PipelineModel.load(path).transform(df), "scores")

    inline, sharded = map_concurrently(
        spark, compute_scores, [spark, session_with_limits(spark, MODEL_VALUES=300)]
    )
    assert np.abs(inline) == approx(
        np.abs(left_vectors * singular_values)[:, :3], abs=1e-3
    ) and sharded == approx(inline, abs=1e-6)


@pytest.mark.parametrize(("rows", "rank"), [(0, 0), (1, 0), (3, 2)])
def test_component_count_is_capped_at_rank_of_centered_data(spark, rows, rank):
    df = table(spark, np.tile(np.eye(rows, 30), (2, 1)), np.zeros(2 * rows))
    model = TruncatedPCA(5).fit(df)
    assert len(model.variances) == rank and model.explained == (
        approx(1) if rank else None
    )


def test_fourier_features_approximate_rbf_kernel(spark):
    features, labels = make_sparse_count_data(120, 30)
    exact_kernel = np.exp(-0.03 * ((features[:, None] - features) ** 2).sum(axis=2))
    for n_directions in 100, 1600:
        mapped = lists(
            FourierMap(0.03, n_directions).transform(table(spark, features, labels)),
            "mapped",
        )
        assert np.sqrt(
            ((mapped @ mapped.T - exact_kernel) ** 2).mean()
        ) < 1.1 / np.sqrt(2 * n_directions)


def test_fourier_regression_fits_sine_curve_despite_outliers(spark):
    x = np.linspace(-3, 3, 200)
    df = table(
        spark, x[:, None], np.where(np.arange(200) % 25 == 0, 500, 5 * np.sin(x))
    )
    model = FourierRegression(directions=100).fit(df)
    assert (
        model.converged and np.abs(predictions(model, df) - 5 * np.sin(x)).mean() < 0.5
    )


@pytest.fixture(scope="module")
def worded_rows() -> list[tuple]:
    texts = [f"aa t{n % 5} t{n % 5} u{n % 2}" if n != 4 else "" for n in range(20)]
    return [
        (n, f"k{n % 3}" if n else None, text, 1.0 * (n % 5))
        for n, text in enumerate(texts)
    ]


def test_sharded_matrix_passes_release_shuffle_files_from_earlier_passes(
    tight_spark, monkeypatch
):
    monkeypatch.setattr(runtime, "SECONDS_BETWEEN_RELEASES", 0)
    with RowBlocks.of(table(tight_spark, *make_sparse_count_data(50, 9))) as rows:
        matrix = rows.matrix(lambda slots: np.ones((len(slots), 2)), 2)
        assert rows.blocks.count() and isinstance(matrix, ShardedMatrix)
        initial_files = list_shuffle_files(tight_spark)
        matrix, _ = rows.sweep(matrix, lambda _, shard: (shard, []), 2)
        remaining_files, deadline = (
            list_shuffle_files(tight_spark) - initial_files,
            time.monotonic() + 60,
        )
        while remaining_files and time.monotonic() < deadline:
            matrix, _ = rows.sweep(matrix, lambda _, shard: (shard, []), 2)
            remaining_files &= list_shuffle_files(tight_spark)
    assert not remaining_files


def test_pca_pass_does_not_materialize_all_block_scores():
    n = 100_000
    basis = hashed_normal_matrix(np.arange(1000), range(200), seed=0)
    block = SparseBlock(
        np.arange(n), np.arange(n), np.arange(n) % 1000, np.ones(n), np.arange(1000)
    )
    tracemalloc.start()
    product, _ = leading_components._compute_scatter_product(
        basis.mean(axis=0), block, basis
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.allclose(product, 100 * (basis - basis.mean(axis=0)))
        and peak_bytes < n * 200 * 8 / 2
    )
