"""Tests for language identification, using synthetic languages built from a few syllables each."""

import random

import numpy as np
import pytest
from pytest import approx

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, corpus
from yearmark.llm import jobs
from yearmark.llm.language import LanguageModel, fit_languages, hash_ngrams
from yearmark.llm.tables import read_documents

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "one": ["ba", "ke", "mi", "an", "to"],
    "three": ["ра", "ко", "ми", "an"],
    "two": ["sch", "ung", "ei", "an", "to"],
}


def random_sentence(language: str, seed: int, num_words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def grams(text: str) -> set[str]:
    padded = f" {text} "
    return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) + 1 - n)}


TRAIN_ROWS = [
    (n, random_sentence(language, n), language)
    for n, language in enumerate(list(SYLLABLES) * 30)
]
TEST_ROWS = [
    (n, random_sentence(language, -n, 5), language)
    for n, language in enumerate(list(SYLLABLES) * 20, 1000)
]


@pytest.fixture(scope="module")
def model(spark):
    uninformative_rows = [
        (1, None, "one"),
        (2, "", "two"),
        (None, "unlabelled", None),
        *[TRAIN_ROWS[0]] * 50,
    ]
    return fit_languages(
        corpus(spark, TRAIN_ROWS + uninformative_rows, SCHEMA),
        landmarks=15,
        max_examples=60,
    )


def test_hash_ngrams_returns_distinct_ngrams_of_full_text():
    for text in "", "a", "abab abab", "語🙂é", LONG_TEXT + " xyz":
        assert len(hash_ngrams(text.encode(), 4)) == approx(len(grams(text)), rel=0.002)
    assert np.array_equal(
        hash_ngrams("ÉA, b".encode(), 4), hash_ngrams("éa  b".encode(), 4)
    )


def test_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    def compute_kernel(left_rows, right_rows):
        left_sets, right_sets = (
            [set(hash_ngrams(row[1].encode(), 4)) for row in rows]
            for rows in (left_rows, right_rows)
        )
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in right_sets]
                for a in left_sets
            ]
        )

    targets = np.array(
        [[row[2] == language for language in SYLLABLES] for row in TRAIN_ROWS], float
    )
    raw_scores = compute_kernel(TEST_ROWS, TRAIN_ROWS) @ np.linalg.solve(
        compute_kernel(TRAIN_ROWS, TRAIN_ROWS) + 0.5 * np.eye(90), targets
    )
    fitted_model = fit_languages(
        corpus(spark, TRAIN_ROWS, SCHEMA), landmarks=90, ridge=0.5
    )
    scores = [
        row.score
        for row in fitted_model.transform(corpus(spark, TEST_ROWS, SCHEMA)).collect()
    ]
    assert scores == approx(
        raw_scores.max(axis=1) / np.maximum(raw_scores.clip(0).sum(axis=1), 1), abs=1e-6
    )


def test_reloaded_model_with_few_landmarks_classifies_unseen_texts(
    spark, model, tmp_path
):
    model.save(str(tmp_path / "model"))
    rows = (
        LanguageModel.load(str(tmp_path / "model"))
        .transform(corpus(spark, TEST_ROWS, SCHEMA))
        .collect()
    )
    assert all(row.lang_pred == row.lang for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    for row in model.transform(
        corpus(spark, [*EDGE_CASE_ROWS, (7, "12 + 3 🙂")])
    ).collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letters else ["und"])
            and 0 <= row.score <= has_letters
        )
    assert model.transform(corpus(spark, [])).collect() == []


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_rows = [
        (n, random_sentence("one", n), language)
        for n in range(5)
        for language in ("zz", "aa", "mm")
    ]
    rows = (
        fit_languages(corpus(spark, tied_rows, SCHEMA))
        .transform(corpus(spark, tied_rows, SCHEMA))
        .collect()
    )
    assert {row.lang_pred for row in rows} == {"aa"}


def test_predicts_undetermined_when_training_set_is_empty(spark):
    rows = (
        fit_languages(corpus(spark, [], SCHEMA))
        .transform(corpus(spark, TEST_ROWS, SCHEMA))
        .collect()
    )
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0.0)}


def test_classifies_held_out_documents_accurately(spark, folders):
    docs = read_documents(spark, folders["sf0.01"]).select("doc_id", "lang")
    rows = (
        jobs.document_languages(spark, folders["sf0.01"])
        .join(docs, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert len(rows) > 100 and (rows.lang == rows.lang_pred).mean() > 0.98
