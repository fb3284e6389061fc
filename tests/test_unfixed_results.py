"""Tests for jobs with no exact SQL equivalent: approximations, hashing, topics, components and holdouts."""

import math
from collections import Counter

import numpy as np
import pandas as pd
from pytest import approx

from tests import brute_force
from tests.support import Run, assert_same_rows, parametrize_runs, query_duckdb
from yearmark.plans import errors, estimates, matrices
from yearmark.plans.errors_sql import COHORT_PROFILES_SQL, HIGH_ERROR_CORRELATIONS_SQL


def parametrize_datasets(job):
    return parametrize_runs(
        *[Run(job, dataset) for dataset in ("sf0.01", "awkward", "empty")]
    )


def papers(outcome, table: str = "papers_train") -> list[dict]:
    return query_duckdb(outcome.input_dir, f"FROM {table} ORDER BY paper_id")


@parametrize_datasets(estimates.approx_distinct_counts)
def test_distinct_counts_are_within_five_percent(outcome):
    train = papers(outcome)
    test = papers(outcome, "papers_test")
    extractors = {
        "publishers": lambda paper: [paper["publisher"]],
        "authors": lambda paper: paper["author"] or [],
        "editors": lambda paper: paper["editor"] or [],
        "title_terms": lambda paper: brute_force.tokenize(paper["title"]),
        "abstract_terms": lambda paper: brute_force.tokenize(paper["abstract"]),
    }
    assert (
        len(outcome.rows.drop_duplicates(["origin", "measure"]))
        == len(outcome.rows)
        == 15
    )
    for row in outcome.rows.itertuples():
        source_papers = {"train": train, "test": test, "both": train + test}[row.origin]
        exact_count = len(
            {
                value
                for paper in source_papers
                for value in extractors[row.measure](paper)
            }
            - {None}
        )
        assert row.estimate == approx(exact_count, rel=0.05)


@parametrize_datasets(estimates.approx_publisher_quartiles)
def test_approx_quartiles_are_within_rank_error_bound(outcome):
    values_by_group = {}
    for paper in papers(outcome):
        abstract = "no_abstract" if paper["abstract"] is None else paper["abstract"]
        for measure, value in {
            "year": paper["year"],
            "abstract_length": len(abstract.lower()),
        }.items():
            if paper["publisher"] is not None and value is not None:
                values_by_group.setdefault((paper["publisher"], measure), []).append(
                    value
                )
    assert len(outcome.rows) == 3 * len(values_by_group)
    for row in outcome.rows.itertuples():
        values = np.array(values_by_group[row.publisher, row.measure])
        quantile = row.percent / 100
        assert row.n == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (quantile + 0.01) * row.n + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.01) * row.n - 1


@parametrize_datasets(estimates.approx_top_terms)
def test_top_terms_are_within_error_bound(outcome):
    stop_words = {
        row["word"] for row in query_duckdb(outcome.input_dir, "FROM stop_words")
    }
    abstracts = [
        "no_abstract" if paper["abstract"] is None else paper["abstract"]
        for paper in papers(outcome)
    ]
    exact_counts = Counter(
        term
        for text in abstracts
        for term in brute_force.tokenize(text)
        if term not in stop_words
    )
    max_error = math.ceil(exact_counts.total() / 100_000)
    rows = outcome.rows.sort_values("rank")
    assert (
        len(rows) == min(1000, len(exact_counts))
        and rows.estimate.is_monotonic_decreasing
    )
    assert all(
        abs(row.estimate - exact_counts[row.term]) <= max_error
        for row in rows.itertuples()
    )
    min_top_count = min((exact_counts[term] for term in rows.term), default=0)
    assert all(
        exact_counts[term] <= min_top_count + 2 * max_error
        for term in exact_counts.keys() - set(rows.term)
    )


@parametrize_runs(
    Run(matrices.binned_feature_matrix, "sf0.001"),
    Run(matrices.binned_feature_matrix, "single"),
)
def test_feature_binning_includes_implicit_zeros(outcome):
    rows = outcome.rows
    dense = rows.pivot(
        index="paper_id", columns=["block", "item"], values="value"
    ).fillna(0)
    buckets = brute_force.hashed([paper["abstract"] for paper in papers(outcome)], 750)
    assert np.allclose(
        dense["abstract"].rename(columns=int).reindex(columns=range(750), fill_value=0),
        buckets,
    )
    assert list(dense["title"].sum(axis=1)) == [
        len(brute_force.tokenize(paper["title"])) for paper in papers(outcome)
    ]

    feature_keys = pd.MultiIndex.from_frame(rows[["block", "item"]])
    low, high, has_zeros = (
        stat.reindex(feature_keys).to_numpy()
        for stat in (dense.min(), dense.max(), (dense == 0).any())
    )

    def assign_bins(values) -> np.ndarray:
        return np.minimum(
            np.floor(
                np.round(20 * (values - low) / np.where(high > low, high - low, 1), 9)
            ),
            19,
        )

    assert np.array_equal(rows.bin, assign_bins(rows.value))
    assert np.array_equal(
        rows.zero_bin.astype(float),
        np.where(has_zeros, assign_bins(0), np.nan),
        equal_nan=True,
    )


@parametrize_runs(Run(errors.error_feature_densities, "sf0.001"))
def test_feature_densities_include_implicit_zeros(outcome):
    profiles = pd.DataFrame(
        query_duckdb(outcome.input_dir, COHORT_PROFILES_SQL)
    ).set_index(["cohort", "block", "item"])
    ranking_sql = f"SELECT rank, block, item FROM ({HIGH_ERROR_CORRELATIONS_SQL})"
    top_features = query_duckdb(outcome.input_dir, f"{ranking_sql} WHERE rank <= 5")
    assert_same_rows(
        outcome.rows[["rank", "block", "item"]].drop_duplicates().to_dict("records"),
        top_features,
    )
    for group_key, curve in outcome.rows.sort_values("point").groupby(
        ["cohort", "block", "item"]
    ):
        profile = profiles.loc[group_key]
        assert curve.x.min() == approx(
            profile.min_value - 3 * profile["std"] * profile.n**-0.2
        )
        assert np.trapezoid(curve.density, curve.x) == approx(1, abs=0.005)
        assert np.trapezoid(curve.density * curve.x, curve.x) == approx(
            profile["mean"], abs=0.02 * profile["std"]
        )
