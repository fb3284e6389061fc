"""Check that multiple tree models can be fitted on rows that are encoded only once."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.dense import make_nonlinear_data, table
from tests.support import session_with_limits
from yearmark.evaluation.folds import fit_subsets
from yearmark.models import tree_rows
from yearmark.models.trees import Boosting, Forest
from yearmark.runtime import map_concurrently

FOREST = Forest(trees=3, max_depth=5, split_features="0.6")


@pytest.fixture
def codings(monkeypatch) -> list:
    calls, encode_blocks = [], tree_rows._coded_blocks
    monkeypatch.setattr(
        tree_rows,
        "_coded_blocks",
        lambda *args: calls.append(args) or encode_blocks(*args),
    )
    return calls


@pytest.fixture
def repeating_rows(spark, monkeypatch):
    """Return a DataFrame with many duplicate feature rows, spanning several blocks."""
    monkeypatch.setattr(tree_rows, "ENTRIES_PER_BLOCK", 300)
    features, labels = make_nonlinear_data(80)
    return table(
        session_with_limits(spark, SINGLE_TASK_ROWS=150),
        np.tile(features, (3, 1)),
        np.tile(labels, 3),
    )


def nodes(models: list) -> list:
    return [model.trees and vars(replace(model.trees, part=None)) for model in models]


def test_feature_subset_forests_on_shared_rows_match_separate_fits(
    spark, repeating_rows
):
    forests = [FOREST, FOREST.among([4, 1]), FOREST.without([0], 5), FOREST.among([])]
    expected = map_concurrently(
        spark, lambda forest: forest.fit(repeating_rows), forests
    )
    with forests[1].fitter(repeating_rows) as fit:
        np.testing.assert_equal(
            nodes(map_concurrently(spark, fit, forests)), nodes(expected)
        )
        with pytest.raises(ValueError, match="value_bits"):
            fit(replace(FOREST, value_bits=8))


@pytest.mark.parametrize(
    "learner", [replace(FOREST, weight="group"), Boosting(trees=2, max_depth=2)]
)
def test_fit_subsets_encodes_once_and_matches_separate_fits(
    spark, repeating_rows, codings, learner
):
    df = repeating_rows.withColumn("label", F.round("label"))
    subsets = [
        F.col("group") != 0,
        F.col("id") >= 160,
        F.when(F.col("id") == 7, True),
        F.lit(False),
    ]
    models = fit_subsets(learner, df, subsets)
    assert len(codings) == 1
    expected = map_concurrently(
        spark, lambda subset: learner.fit(df.filter(subset)), subsets
    )
    np.testing.assert_equal(nodes(models), nodes(expected))
    assert [(model.offset, model.bounds) for model in models] == [
        (model.offset, model.bounds) for model in expected
    ]
