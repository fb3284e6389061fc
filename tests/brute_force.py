"""Brute-force reference implementations used to verify job results."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import regex

from tests.support import query_duckdb
from yearmark.plans.matrices_sql import STANDARD_FEATURES_SQL


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower())


def murmur3(text: str) -> int:
    def rotate_left(word: int, bits: int) -> int:
        return (word << bits | word >> (32 - bits)) % 2**32

    data, state = text.encode(), 0
    for start in range(0, len(data), 4):
        word = int.from_bytes(data[start : start + 4], "little")
        state ^= rotate_left(word * 0xCC9E2D51 % 2**32, 15) * 0x1B873593 % 2**32
        if start + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 if state >= 2**31 else state


def hashed(texts: list[str | None], num_buckets: int) -> np.ndarray:
    """Return dense, L2-normalised vectors for `texts` using signed feature hashing."""
    vectors = np.zeros((len(texts), num_buckets))
    hash_token = cache(murmur3)
    for row, text in zip(vectors, texts):
        for token_hash in map(hash_token, tokenize(text)):
            row[abs(token_hash) % num_buckets] += -1 if token_hash < 0 else 1
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def compute_pca_scores(features: np.ndarray) -> np.ndarray:
    """Project onto the fewest principal components that explain over 95% of the variance, using a dense SVD."""
    u, singular_values, _ = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    return (u * singular_values)[
        :,
        : np.argmax(np.cumsum(singular_values**2) > 0.95 * (singular_values**2).sum())
        + 1,
    ]


@cache
def dated_papers(input_dir: str) -> list[dict]:
    return query_duckdb(
        input_dir, "FROM papers_train WHERE year IS NOT NULL ORDER BY paper_id"
    )


@cache
def unlabelled_papers(input_dir: str) -> list[dict]:
    return query_duckdb(input_dir, "FROM papers_test ORDER BY paper_id")


@cache
def standard_features(input_dir: str) -> pd.DataFrame:
    """Return the dense standard features, indexed by paper_id with (block, item) columns."""
    entries = pd.DataFrame(query_duckdb(input_dir, STANDARD_FEATURES_SQL))
    return entries.pivot(
        index="paper_id", columns=["block", "item"], values="value"
    ).fillna(0.0)


def build_term_matrix(
    train_papers: list[dict],
    papers: list[dict],
    columns: list[str],
    tfidf: bool = False,
    stop_words: set[str] = frozenset(),
) -> np.ndarray:
    """Return a dense term count or TF-IDF matrix for `papers`, using the vocabulary of `train_papers`."""
    blocks = []
    for column in columns:
        doc_freq = Counter(
            term
            for paper in train_papers
            for term in set(tokenize(paper[column])) - stop_words
        )
        vocabulary = {term: index for index, term in enumerate(sorted(doc_freq))}
        block = np.zeros((len(papers), len(vocabulary)))
        for row, paper in enumerate(papers):
            for term in filter(vocabulary.__contains__, tokenize(paper[column])):
                block[row, vocabulary[term]] += (
                    math.log((1 + len(train_papers)) / (1 + doc_freq[term])) + 1
                    if tfidf
                    else 1
                )
        blocks.append(
            block / np.maximum(np.linalg.norm(block, axis=1, keepdims=True), 1e-12)
            if tfidf
            else block
        )
    return np.hstack(blocks)


def ridge(
    features: np.ndarray, labels, test_features: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Return closed-form ridge predictions for `test_features`, using least squares when `penalty` is 0."""
    labels = np.asarray(labels, float)
    feature_means = features.mean(axis=0)
    centred = features - feature_means
    centred_labels = labels - labels.mean()
    if penalty == 0:
        weights = np.linalg.lstsq(centred, centred_labels)[0]
    else:
        weights = centred.T @ np.linalg.solve(
            centred @ centred.T + penalty * np.eye(len(labels)), centred_labels
        )
    return (test_features - feature_means) @ weights + labels.mean()


def predict_lasso(
    features: np.ndarray, labels, test_features: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a lasso model by coordinate descent and return predictions for `test_features`."""
    labels = np.asarray(labels, float)
    feature_means = features.mean(axis=0)
    centred = features - feature_means
    gram = centred.T @ centred / len(labels)
    residual_cov = centred.T @ labels / len(labels)
    weights = np.zeros(len(gram))
    for _ in range(500):
        for j in np.flatnonzero((weights != 0) | (np.abs(residual_cov) > penalty)):
            rho = residual_cov[j] + gram[j, j] * weights[j]
            delta = np.sign(rho) * max(abs(rho) - penalty, 0) / gram[j, j] - weights[j]
            weights[j] += delta
            residual_cov -= gram[j] * delta
    return (test_features - feature_means) @ weights + labels.mean()


def predict_softmax(
    features: np.ndarray, labels, test_features: np.ndarray
) -> np.ndarray:
    """Return class probabilities for `test_features` from softmax regression with an L2 penalty of 1.

    The model is fitted by accelerated gradient descent, preconditioned with an upper bound on the Hessian.
    """

    def predict_proba(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(rows @ weights[:-1] + weights[-1])
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            inputs.T @ (predict_proba(features, weights) - targets)
            + penalties[:, None] * weights
        )

    targets = np.asarray(labels)[:, None] == np.unique(labels)
    inputs = np.column_stack([features, np.ones(len(labels))])
    penalties = np.append(np.ones(features.shape[1]), 0)
    preconditioner = np.linalg.inv(inputs.T @ inputs / 2 + np.diag(penalties))
    weights = lookahead = np.zeros((len(penalties), targets.shape[1]))
    while np.abs(gradient := compute_gradient(lookahead)).max() > 1e-7:
        weights, prev_weights = lookahead - preconditioner @ gradient, weights
        lookahead = weights + 0.85 * (weights - prev_weights)
    return predict_proba(test_features, lookahead)


def predict_text_ridge(
    train_papers: list[dict],
    papers: list[dict],
    columns: list[str],
    tfidf: bool = False,
) -> np.ndarray:
    features, test_features = (
        build_term_matrix(train_papers, rows, columns, tfidf)
        for rows in (train_papers, papers)
    )
    return ridge(features, [paper["year"] for paper in train_papers], test_features)


def iqr_bounds(values) -> tuple[float, float]:
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
