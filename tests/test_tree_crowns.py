"""Tests for the number of data passes needed to split a forest's large nodes."""

import numpy as np

from tests.dense import make_nonlinear_data, table
from tests.support import session_with_limits
from yearmark.models import tree_growth
from yearmark.models.trees import Forest


def test_large_forest_uses_one_pass_per_level_and_releases_shuffles_between_passes(
    spark, monkeypatch
):
    features, labels = make_nonlinear_data(200)
    forest = Forest(trees=100, max_depth=2)
    calls = []
    split_level = tree_growth.split_level
    expected = forest.fit(table(spark, features, labels)).trees

    monkeypatch.setattr(tree_growth, "DRAWS_PER_PART", 1)
    monkeypatch.setattr(
        tree_growth, "release_unused", lambda _: calls.append("release")
    )
    monkeypatch.setattr(
        tree_growth,
        "split_level",
        lambda *args: calls.append("pass") or split_level(*args),
    )
    actual = forest.fit(
        table(session_with_limits(spark, SINGLE_TASK_ROWS=50), features, labels)
    ).trees
    assert calls.count("pass") == 2 and calls[:4] == ["release", "pass"] * 2
    for name in "tree", "slot", "threshold", "children", "n", "value":
        assert np.array_equal(getattr(actual, name), getattr(expected, name))
