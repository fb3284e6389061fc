import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pytest import approx
from tests.dense import make_sparse_count_data, predictions, make_nonlinear_data, table
from tests.support import session_with_limits, list_shuffle_files
from yearmark import runtime
from yearmark.models import subtrees, tree_growth, tree_rows, tree_table
from yearmark.models.adaboost import AdaBoost
from yearmark.models.tree_nodes import Trees
from yearmark.models.tree_splits import Packing
from yearmark.models.tree_table import TreeTable
from yearmark.models.trees import Boosting, Forest, Tree
from yearmark.operators.parcels import collect_messages
from yearmark.runtime import Limit


def predict_exhaustive_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int = 1
) -> np.ndarray:
    """Return the fitted values of a reference tree that evaluates every threshold of every feature."""
    masks = (
        [column > value for column in features.T for value in np.unique(column)]
        if depth
        else []
    )
    masks = [mask for mask in masks if min_leaf <= mask.sum() <= len(mask) - min_leaf]
    fitted = np.full(len(labels), labels.mean())
    if masks:
        best_mask = min(
            masks,
            key=lambda mask: sum(
                labels[child].var() * child.sum() for child in (mask, ~mask)
            ),
        )
        for child in best_mask, ~best_mask:
            fitted[child] = predict_exhaustive_tree(
                features[child], labels[child], depth - 1, min_leaf
            )
    return fitted


def test_tree_matches_exhaustive_search(spark):
    features, labels = make_nonlinear_data(150)
    df = table(spark, features, labels)
    tree = Tree(max_depth=5, min_leaf=3, value_bits=20).fit(df)
    assert predictions(tree, df) == approx(
        predict_exhaustive_tree(features, labels, 5, 3), abs=1e-8
    )


def test_boosting_fits_each_tree_to_residuals(spark):
    features, labels = make_nonlinear_data(80)
    expected = np.full(80, labels.mean())
    for _ in range(4):
        expected += 0.3 * predict_exhaustive_tree(features, labels - expected, 2)
    df = table(spark, features, labels)
    model = Boosting(trees=4, max_depth=2, learning_rate=0.3, value_bits=20).fit(df)
    assert predictions(model, df) == approx(expected, abs=1e-8)


def test_forest_is_independent_of_partitioning_and_single_task_limit(spark):
    features, labels = make_nonlinear_data(200)
    forest = Forest(trees=4, max_depth=4, split_features="0.6", min_leaf=2)
    models = []
    for partitions, limit in (1, 1000), (5, 60), (3, 1):
        session = spark.newSession()
        session.conf.set(Limit.SINGLE_TASK_ROWS.setting, str(limit))
        models.append(
            forest.fit(table(session, features, labels.round()).repartition(partitions))
        )
    for model in models[1:]:
        for name in "slot", "threshold", "children", "value":
            assert np.array_equal(
                getattr(model.trees, name), getattr(models[0].trees, name)
            )
        assert model.importances == approx(models[0].importances)


def test_splits_respect_min_gain_and_min_split(spark):
    df = table(spark, np.array([[0.0], [1.0]] * 10), [2000, 2002] * 10)
    assert set(predictions(Tree(min_gain=0.9).fit(df), df)) == {2000, 2002}
    assert set(predictions(Tree(min_gain=1.1).fit(df), df)) == {2001}
    assert set(predictions(Tree(min_split=21).fit(df), df)) == {2001}


def test_unlimited_depth_tree_fits_training_data_exactly(spark):
    one_hot_df = table(spark, np.eye(150), np.arange(150) ** 2)
    xor_features = np.array([[0, 0], [0, 1], [1, 0], [1, 1.0]])
    tree = Tree(max_depth=-1, min_leaf=1)
    model = tree.fit(one_hot_df)
    assert model.trees.depth.max() == 149 and list(
        predictions(model, one_hot_df)
    ) == list(np.arange(150) ** 2)
    # With XOR labels, any single split has zero gain, but two consecutive splits separate them.
    df = table(spark, xor_features, [1, 2, 2, 1])
    assert list(predictions(tree.fit(df), df)) == [1, 2, 2, 1]


def test_max_leaves_selects_splits_best_first(spark):
    features, labels = make_nonlinear_data(150)
    leaves, expected = [np.arange(150)], np.empty(150)
    while len(leaves) < 7:
        stumps = [
            predict_exhaustive_tree(features[rows], labels[rows], 1) for rows in leaves
        ]
        best = int(np.argmax([stump.var() * len(stump) for stump in stumps]))
        rows = leaves.pop(best)
        leaves += [rows[stumps[best] == value] for value in set(stumps[best])]
    for rows in leaves:
        expected[rows] = labels[rows].mean()
    df = table(spark, features, labels)
    assert predictions(
        Tree(min_leaf=1, max_leaves=7, value_bits=20).fit(df), df
    ) == approx(expected, abs=1e-8)


def test_bootstrap_samples_exactly_n_rows_regardless_of_block_boundaries():
    n = 100_000
    counts = tree_rows.bootstrap_counts(n, range(n), (0, 5))
    block_counts = [
        tree_rows.bootstrap_counts(n, range(n)[start : start + 7001], (0, 5))
        for start in range(0, n, 7001)
    ]
    assert counts.sum() == n and np.array_equal(counts, np.concatenate(block_counts))
    assert (counts == 0).mean() == approx(
        np.exp(-1), abs=0.01
    ) and counts.var() == approx(1, abs=0.03)


@pytest.mark.parametrize("task_rows", [1000, 70], ids=["whole trees", "parts of trees"])
def test_forest_over_node_limit_is_table_backed_and_matches_in_memory_forest(
    spark, tmp_path, monkeypatch, task_rows
):
    features, labels = make_nonlinear_data(200)
    forest = Forest(trees=6, max_depth=-1, split_features="0.6")
    df = table(spark, features, labels)
    in_memory = forest.fit(df)

    monkeypatch.setattr(
        tree_growth, "DRAWS_PER_PART", 400 // spark.sparkContext.defaultParallelism
    )
    low_limits_df = table(
        session_with_limits(
            spark, TREE_NODES=100, SINGLE_TASK_ROWS=task_rows, MODEL_VALUES=16
        ),
        features,
        labels,
    )
    table_backed = forest.fit(low_limits_df)
    assert (
        isinstance(table_backed.trees, TreeTable) and table_backed.trees.per_wave == 4
    )
    collected_trees = Trees.of(table_backed.trees.nodes.toArrow())
    for name in "tree", "slot", "threshold", "children", "n", "value":
        assert np.array_equal(
            getattr(collected_trees, name), getattr(in_memory.trees, name)
        )
    PipelineModel([table_backed]).save(str(tmp_path / "forest"))
    reloaded = PipelineModel.load(str(tmp_path / "forest"))
    assert np.array_equal(
        predictions(reloaded, low_limits_df), predictions(in_memory, df)
    )
    assert table_backed.importances == approx(in_memory.importances)


@pytest.mark.parametrize(
    "learner", [Tree(max_depth=6), Boosting(trees=3), AdaBoost(trees=3)]
)
def test_single_tree_training_never_sends_all_rows_to_one_task(
    spark, monkeypatch, learner
):
    df = table(spark, *make_sparse_count_data(400, 6))
    expected = predictions(learner.fit(df), df)
    max_partition_sizes = [0]
    with_parts = tree_growth._with_parts

    def with_parts_spy(*args):
        partitioned = with_parts(*args)
        max_partition_sizes.append(
            np.bincount(partitioned.part, partitioned.sums[0]).max()
        )
        return partitioned

    for module in tree_rows, tree_growth:
        monkeypatch.setattr(module, "ENTRIES_PER_TASK", (100, 10**6))
    monkeypatch.setattr(tree_rows, "PENDING_CHANGES", 2)
    monkeypatch.setattr(tree_growth, "_with_parts", with_parts_spy)
    assert (
        predictions(learner.fit(df), df) == approx(expected, abs=1e-8)
        and max(max_partition_sizes) <= 200
    )


def test_tree_restricted_to_feature_subset_matches_tree_fit_on_those_columns(spark):
    features, labels = make_nonlinear_data(100)
    df = table(spark, features, labels)
    subset_df = table(spark, features[:, [1, 3, 4]], labels)
    tree = Tree(max_depth=4)
    expected = predictions(tree.fit(subset_df), subset_df)
    for restricted_tree in (
        tree.among([4, 1, 3]),
        tree.within([range(3, 5), range(1, 2), range(0)]),
        tree.without([0, 2], 5),
    ):
        model = restricted_tree.fit(df)
        assert np.array_equal(predictions(model, df), expected) and set(
            model.importances
        ) == {1, 3, 4}
    assert predictions(tree.among([]).fit(df), df) == approx(labels.mean())


def test_tree_batches_share_passes_for_top_levels(spark, monkeypatch):
    features, labels = make_nonlinear_data(200)
    forest = Forest(trees=12, max_depth=2)
    passes = []
    split_level = tree_growth.split_level
    monkeypatch.setattr(subtrees, "GROUP_SIZE", 500)
    expected = forest.fit(table(spark, features, labels)).trees

    monkeypatch.setattr(tree_growth, "DRAWS_PER_PART", 1)
    monkeypatch.setattr(
        tree_growth, "split_level", lambda *args: passes.append(1) or split_level(*args)
    )
    actual = forest.fit(
        table(session_with_limits(spark, SINGLE_TASK_ROWS=50), features, labels)
    ).trees
    assert len(passes) == 2
    for name in "tree", "slot", "threshold", "children", "n", "value":
        assert np.array_equal(getattr(actual, name), getattr(expected, name))


@pytest.mark.parametrize(
    ("weights", "labels", "integers"),
    [
        ([8, 8, 8], [-64, 0, 32], 1),
        ([8, 8, 8], [-(2**40), 1, 5], 2),
        ([8, 4, 8], [-64, 0, 32], 3),
    ],
)
def test_packed_sums_aggregate_exactly(weights, labels, integers):
    sums = np.array([[1, 1, 1], weights, labels])
    counts = np.array([4000, 95, 1])
    packing = Packing.of(sums, int(counts.sum()))
    packed = packing.packed(sums)
    assert len(packed) == integers and np.array_equal(
        packing.unpacked(packed @ counts), sums @ counts
    )


def test_small_table_backed_trees_are_scored_whole_even_if_trained_as_subtrees(
    spark, monkeypatch
):
    df = table(
        session_with_limits(spark, SINGLE_TASK_ROWS=190), *make_nonlinear_data(200)
    )
    forest = Forest(trees=5, max_depth=5, as_table=True)
    model = forest.fit(df)
    top_node_tables = []
    wave_totals = tree_table._wave_totals
    monkeypatch.setattr(
        tree_table,
        "_wave_totals",
        lambda *args: top_node_tables.append(args[1]) or wave_totals(*args),
    )
    table_predictions = predictions(model, df)
    assert [top_nodes["part"].to_pylist() for top_nodes in top_node_tables] == [[0] * 5]
    model.trees = Trees.of(model.trees.nodes.toArrow())
    assert np.array_equal(table_predictions, predictions(model, df))


def test_tree_training_releases_shuffle_files_from_earlier_fits(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SECONDS_BETWEEN_RELEASES", 0)
    df = table(spark, *make_sparse_count_data(40, 3))
    initial_files = list_shuffle_files(spark)
    Tree().fit(df)
    remaining_files = list_shuffle_files(spark) - initial_files
    deadline = time.monotonic() + 60
    while remaining_files and time.monotonic() < deadline:
        Tree().fit(df)
        remaining_files &= list_shuffle_files(spark)
    assert not remaining_files


@pytest.mark.parametrize(
    "learner",
    [Forest(trees=3, max_depth=5, min_leaf=2), Boosting(trees=2), AdaBoost(trees=2)],
)
def test_rows_are_deduplicated_on_selected_features_without_changing_predictions(
    spark, monkeypatch, learner
):
    features, labels = make_sparse_count_data(600, 8)
    df = table(session_with_limits(spark, SINGLE_TASK_ROWS=400), features, labels)
    row_counts = []
    grow_top_levels = tree_growth._crowns

    def grow_top_levels_spy(data, *args):
        row_counts.append(
            sum(collect_messages(data.send(lambda block, _: [(0, len(block.labels))])))
        )
        return grow_top_levels(data, *args)

    monkeypatch.setattr(tree_rows, "row_hash", lambda _: F.xxhash64("id"))
    # Unique weights prevent deduplication, and are too close to 1 to change any sum.
    weighted_df = df.withColumn("weight", 1 + F.col("id") * 2.0**-52)
    expected = predictions(
        replace(learner, weight="weight").among([0, 1]).fit(weighted_df), df
    )
    monkeypatch.setattr(tree_growth, "_crowns", grow_top_levels_spy)
    assert predictions(learner.among([0, 1]).fit(df), df) == approx(expected, abs=1e-8)
    assert set(row_counts) == {
        len(np.unique(np.column_stack([features[:, :2], labels]), axis=0))
    }


def test_hash_collisions_do_not_merge_distinct_rows(monkeypatch):
    monkeypatch.setattr(tree_rows, "scramble", np.zeros_like)
    labels = np.array([1.0, 1, 2, 1, 1, 1])
    weights = np.array([1.0, 1, 1, 3, 1, 1])
    lengths = np.array([2] * 5 + [0])
    block = tree_rows.Block(
        0,
        labels,
        weights,
        lengths,
        np.array([0, 1, 0, 2, 0, 1, 0, 1, 0, 1]),
        np.arange(3),
    )
    distinct, inverse_indices = block.distinct()
    assert inverse_indices.tolist() == [
        0,
        1,
        2,
        3,
        0,
        4,
    ] and distinct.entries.tolist() == [0, 1, 0, 2, 0, 1, 0, 1]
