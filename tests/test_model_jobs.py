"""Check the modelling jobs against brute-force references and verify their holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests import brute_force
from tests.support import Run, parametrize_runs, query_duckdb
from yearmark.plans import (
    errors,
    ingest,
    validation,
)
from yearmark.plans.ingest_sql import ACCEPTED_RECORDS_SQL
from yearmark.plans.matrices_sql import FEATURE_CATALOG_SQL, FINAL_FEATURES_SQL

ERROR_ANALYSIS_RUN = Run(errors.forest_error_analysis)


def only(column: pd.Series):
    assert column.nunique(dropna=False) == 1
    return column.iloc[0]


def held_out_mae(rows: pd.DataFrame, column: str = "predicted") -> float:
    return (rows.year - rows[column])[rows.held_out].abs().mean()


def baseline_mae(rows: pd.DataFrame) -> float:
    return (rows.year[rows.held_out] - rows.year[~rows.held_out].mean()).abs().mean()


def ids(papers: list[dict]) -> list[int]:
    return [paper["paper_id"] for paper in papers]


def get_reference_features(outcome, rows: pd.DataFrame) -> np.ndarray:
    return (
        brute_force.standard_features(outcome.input_dir).loc[rows.paper_id].to_numpy()
    )


def read_stored_weights(outcome) -> tuple[np.ndarray, float]:
    weights = outcome.stored("weights").set_index(["block", "item"]).weight
    return (
        weights[brute_force.standard_features(outcome.input_dir).columns].to_numpy(),
        weights["intercept", ""],
    )


def contiguous_fold_ids(n_rows: int, n_folds: int) -> np.ndarray:
    return np.repeat(
        range(n_folds), [len(fold) for fold in np.array_split(range(n_rows), n_folds)]
    )


@parametrize_runs(
    *[
        Run(validation.cross_validated_ridge_scoring, dataset)
        for dataset in ("sf0.01", "awkward")
    ]
)
def test_refitted_mean_and_ridge_match_reference(outcome):
    rows = outcome.rows.sort_values("paper_id")
    papers = brute_force.dated_papers(outcome.input_dir)
    expected = brute_force.predict_text_ridge(
        papers, brute_force.unlabelled_papers(outcome.input_dir), ["publisher", "title"]
    )
    assert rows.year_ridge.to_numpy() == approx(expected, abs=1e-4)
    assert only(rows.year_dummy) == approx(np.mean([paper["year"] for paper in papers]))
    assert set(outcome.output.figures["mean"]) == {"cv_mae", "cv_std"}
    assert not outcome.stored("scored_records").isna().any(axis=None)


@parametrize_runs(
    Run(ingest.predict_from_json_files), Run(ingest.predict_from_json_files, "awkward")
)
def test_predictions_for_unlabelled_exported_records_match_reference(outcome):
    records = query_duckdb(
        outcome.input_dir, f"{ACCEPTED_RECORDS_SQL} ORDER BY file_id, record_no"
    )
    labelled, unlabelled = (
        [record for record in records if (record["year"] is None) == missing_year]
        for missing_year in (False, True)
    )
    rows = outcome.rows.sort_values(["file_id", "record_no"])
    assert list(zip(rows.file_id, rows.record_no)) == [
        (record["file_id"], record["record_no"]) for record in unlabelled
    ]
    assert rows.year.to_numpy() == approx(
        brute_force.predict_text_ridge(labelled, unlabelled, ["title"]), abs=1e-4
    )
    assert outcome.stored("quarantine").reason.notna().all()


@parametrize_runs(
    Run(validation.fold_count_sweep, "sf0.001"),
    Run(validation.fold_count_sweep, "awkward"),
)
def test_per_fold_mae_matches_reference(outcome):
    papers = brute_force.dated_papers(outcome.input_dir)
    assert len(outcome.rows) == sum(
        folds for folds in (5, 10, 15, 20) if folds <= len(papers)
    )
    for row in outcome.rows.itertuples():
        fold_mask = contiguous_fold_ids(len(papers), row.folds) == row.fold
        holdout, train = (
            [
                paper
                for paper, in_fold in zip(papers, fold_mask)
                if in_fold == is_holdout
            ]
            for is_holdout in (True, False)
        )
        residuals = brute_force.predict_text_ridge(
            train, holdout, ["publisher", "title"]
        ) - [paper["year"] for paper in holdout]
        assert (row.n, row.mae) == (
            len(holdout),
            approx(np.abs(residuals).mean(), abs=1e-4),
        )


@parametrize_runs(ERROR_ANALYSIS_RUN)
def test_error_analysis_evaluates_held_out_papers_only(outcome):
    rows = outcome.rows[outcome.rows.held_out]
    assert (
        outcome.rows[~outcome.rows.held_out][["cohort", "outlier"]]
        .isna()
        .all(axis=None)
    )
    assert list(rows.cohort == "high") == list(
        rows.error.abs() > rows.error.abs().quantile(0.75)
    )
    assert list(rows.outlier) == list(
        ~rows.error.between(*brute_force.iqr_bounds(rows.error))
    )
    assert (
        outcome.stored("error_histogram").n.sum()
        == outcome.stored("error_summary").n[0]
        == len(rows)
    )

    high_error_rows = rows[rows.cohort == "high"]
    features = brute_force.standard_features(outcome.input_dir)
    train_rows = outcome.rows[~outcome.rows.held_out]
    correlations = (
        outcome.stored("error_correlations").set_index(["block", "item"]).correlation
    )
    trends = outcome.stored("year_trends").sort_values("rank")
    ranked_features = sorted(
        correlations.index, key=lambda name: (-round(abs(correlations[name]), 9), name)
    )
    assert list(zip(trends.block, trends["item"])) == ranked_features[:5]
    for trend in trends.itertuples():
        values = features[trend.block, trend.item]
        assert correlations[trend.block, trend.item] == approx(
            np.corrcoef(values[high_error_rows.paper_id], high_error_rows.error)[0, 1]
        )
        assert [trend.slope, trend.intercept] == approx(
            np.polyfit(values[train_rows.paper_id], train_rows.year, 1)
        )
    densities = outcome.stored("cohort_densities")
    assert set(densities["rank"]) == {1, 2, 3, 4, 5} and set(densities.cohort) == {
        "high",
        "low",
    }


@pytest.mark.parametrize(
    ("outcome", "folds"),
    [
        (Run(validation.cross_validate_forest), 5),
        (Run(validation.cross_validated_forest_scoring), 15),
    ],
    indirect=["outcome"],
    ids=["cross_validate_forest", "cross_validated_forest_scoring"],
)
def test_forests_are_cross_validated_over_consecutive_folds(outcome, folds):
    rows = outcome.rows[outcome.rows.year.notna()].sort_values("paper_id")
    assert list(rows.fold) == list(
        contiguous_fold_ids(len(brute_force.dated_papers(outcome.input_dir)), folds)
    )
    fold_maes = (rows.year - rows.predicted).abs().groupby(rows.fold).mean()
    assert (only(outcome.rows.cv_mae), only(outcome.rows.cv_std)) == approx(
        (fold_maes.mean(), fold_maes.std(ddof=0))
    )
    assert fold_maes.mean() < 0.8 * (rows.year - rows.year.mean()).abs().mean()


@parametrize_runs(Run(validation.holdout_size_sweep))
def test_models_outperform_mean_baseline_at_every_holdout_size(outcome):
    rows = outcome.rows
    n = len(brute_force.dated_papers(outcome.input_dir))
    assert list(rows.n_held_out) == [
        math.ceil(n * percent / 100) for percent in rows.percent
    ]
    assert only(rows.n_fitted + rows.n_held_out) == n
    mae_by_size = rows.pivot(index="percent", columns="model", values="mae")
    assert list(mae_by_size.index) == [5, 10, 20, 25]
    assert (mae_by_size[["ridge", "forest"]].max(axis=1) < mae_by_size["mean"]).all()


SMALL_GRID = {
    "trees": [10],
    "max_depth": [5, -1],
    "split_features": ["all", "log2"],
    "min_gain": [0.1],
}
