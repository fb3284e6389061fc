"""Tests for toxicity scoring. All insults and example sentences are synthetic."""

import math
import random
import string
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, corpus, random_words
from yearmark.llm import jobs, lexicon
from yearmark.llm.lexicon import Lexicon
from yearmark.llm.tables import read_corpus_table
from yearmark.llm.toxicity import Context, ToxicityModel, fit_toxicity
from yearmark.runtime import create_local_dataframe

INSULTS = ["dunderhead", "nitwit", "clodpole", "lummox"]
MODEL = ToxicityModel(
    [("nitwit", 0.9), ("nitwit~", 0.8), ("lummo*", 0.5)], base_rate=0.01
)


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    return min(
        costs + [distance(a[2:], b[2:]) + 1] * (len(b) > 1 and a[:2] == b[1::-1])
    )


@settings(deadline=None, max_examples=300)
@given(
    terms=st.sets(st.text("abc", min_size=1, max_size=10), max_size=6),
    words=st.lists(st.text("abcd", max_size=11)),
    max_edits=st.integers(0, 2),
)
def test_automaton_matches_reference_edit_distance(terms, words, max_edits):
    automaton = Lexicon(terms, max_edits)
    for word in [*words, *terms, *(term[1:] + "a" for term in terms)]:
        candidates = sorted(
            (distance(word, t), t)
            for t in terms
            if distance(word, t) <= min(max_edits, len(t) // 4)
        )
        assert automaton.match(word) == tuple(
            (term, edits) for edits, term in candidates[:1]
        )


def test_stems_match_any_suffix_but_not_misspellings():
    automaton = Lexicon(["lummo*", "lummox"])
    assert automaton.match("lummox") == (("lummo*", 0), ("lummox", 0))
    assert automaton.match("lummoxish") == (("lummo*", 0),)
    assert automaton.match("lumoxish") == ()


@pytest.mark.parametrize(
    ("text", "use"),
    [
        ("What a nitwit he is", "plain"),
        ("You are a nitwit", "addressed"),
        ('He shouted "you nitwit" and left', "quoted"),
        ("The sign read “don't be a nitwit”.", "quoted"),
        ("Earlier:\n> you nitwit\nThat was rude", "quoted"),
        ("She called him a nitwit", "reported"),
        ('a = "one" nitwit b = "two"', "plain"),
        ("It's a nitwit's idea", "plain"),
    ],
)
def test_context_window_classifies_term_usage(text, use):
    start = text.index("nitwit")
    assert Context().use_of(text, start, start + len("nitwit")) == use


def test_scores_combine_cues_weighted_by_usage(spark):
    expected = {
        "🙂 a NITWIT.": 0.9,
        "nitwit nitwit nitwit": 0.9,
        "n1twit": 0.8,
        "nitiwt###": 0.8,
        "nitw*t and lummoxes": 1 - 0.2 * 0.5,
        "you lummox": 0.75,
        "lummox and lummoxes": 0.75,
        'the "nitwit" remark': 0.9 * 0.15,
        "knitwear": 0.0,
        f"{LONG_TEXT} nitwit": 0.9,
    }
    rows = (
        MODEL.transform(corpus(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [row.score for row in rows] == approx(
        [1 - 0.99 * (1 - weight) for weight in expected.values()]
    )
    assert [tuple(match) for match in rows[0].matches] == [
        (4, 10, "nitwit", "nitwit", 0, "plain", 0.9)
    ]


def test_edge_case_rows_score_base_rate_and_pass_filter_unchanged(spark):
    docs_df = corpus(spark, [*EDGE_CASE_ROWS, (7, "nitwit")])
    assert [row.score for row in MODEL.transform(docs_df).collect()][:-1] == approx(
        [0.01] * len(EDGE_CASE_ROWS)
    )
    assert MODEL.drop_toxic(docs_df, 0.7).collect() == docs_df.collect()[:-1]
    assert MODEL.transform(corpus(spark, [])).collect() == []
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("FF206E6974776974")).cast("string").alias("text")
    )
    assert MODEL.transform(invalid_utf8_df).first().score > 0.9


def test_fit_learns_insults_and_ignores_cooccurring_words(spark, tmp_path):
    def make_text(n: int) -> str:
        insults = random.Random(n).sample(INSULTS, 2) if n % 4 == 0 else []
        return " ".join(
            random_words(n, 30) + insults + ["politics"] * (n % 8 == 0 or n % 14 == 1)
        )

    docs_df = corpus(
        spark, [(100 + n, make_text(n)) for n in range(400)] + EDGE_CASE_ROWS
    )
    labels = [(100 + n, int(n % 4 == 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (4, 0),
        (4, 0),
    ]
    model = fit_toxicity(
        docs_df,
        create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
        max_examples=350,
    )
    assert {cue.rstrip("~") for cue, _ in model.strengths} == set(INSULTS)

    model.save(str(tmp_path / "model"))
    unseen_df = corpus(
        spark,
        enumerate(
            ["dunderhaed and lumox", "politics", "they wrote 'nitwit' and 'lummox'"]
        ),
    )
    scores = [
        row.score
        for row in ToxicityModel.load(str(tmp_path / "model"))
        .transform(unseen_df)
        .collect()
    ]
    assert scores[0] > 0.7 and scores[1] < 0.1 and scores[2] < 0.4


def test_fit_learns_large_lexicon_without_truncation(spark):
    rng = random.Random(0)
    terms = sorted(
        {"".join(rng.choices(string.ascii_lowercase, k=4)) for _ in range(3020)}
    )
    toxic_texts = [
        " ".join([term, *random_words(0, n_words)])
        for term in terms
        for n_words in (1, 2, 3, 4)
    ]
    texts = toxic_texts + [
        " ".join(random_words(0, 4) + random_words(n, 60)) for n in range(3000)
    ]
    labels_df = create_local_dataframe(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity(corpus(spark, enumerate(texts)), labels_df)
    assert len(terms) > 3000 and {cue.rstrip("~") for cue, _ in model.strengths} == set(
        terms
    )


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    words = ["nitwit", "nitwt", "lumomx", "other", "clodpoles"] * 2
    expected = list(map(Lexicon(INSULTS).match, words))
    monkeypatch.setattr(lexicon, "REMEMBERED_POSITIONS", 0)
    assert list(map(Lexicon(INSULTS).match, words)) == expected


def test_document_scores_match_brute_force(spark):
    rng = random.Random(1)
    strengths = {cue: rng.random() for term in INSULTS for cue in (term, f"{term}~")}

    def apply_random_edit(word: str) -> str:
        index = rng.randrange(len(word))
        return (
            word[:index]
            + rng.choice(["", "x", word[index], word[index] * 2])
            + word[index + 1 :]
        )

    def get_strength(word: str) -> float:
        edits, term = min((distance(word, term), term) for term in INSULTS)
        return strengths.get(term + "~" * edits, 0.0)

    texts = [
        random_words(n, 5)
        + [
            apply_random_edit(apply_random_edit(term))
            for term in rng.choices(INSULTS, k=n % 5)
        ]
        for n in range(100)
    ]
    model = ToxicityModel(list(strengths.items()), base_rate=0.02)
    rows = (
        model.transform(corpus(spark, enumerate(map(", ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == approx(
        [1 - 0.98 * math.prod(1 - get_strength(w) for w in set(t)) for t in texts]
    )


def test_fit_without_labels_uses_only_known_terms(spark):
    model = fit_toxicity(
        corpus(spark, []),
        create_local_dataframe(spark, [], "doc_id bigint, toxic int"),
        known_terms=["Nitwit"],
    )
    assert [cue for cue, _ in model.strengths] == [
        "nitwit",
        "nitwit~",
    ] and model.base_rate < 0.1


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, folders
):
    labels_df = read_corpus_table(spark, folders["sf0.01"], "labels")
    rows = (
        jobs.toxicity_scores(spark, folders["sf0.01"])
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert rows.predicted.eq(rows.score >= 0.7).all() and rows.score.between(0, 1).all()
    assert (
        rows.predicted[rows.toxic == 1].mean() > 0.8
        and rows.predicted[rows.toxic == 0].mean() < 0.02
    )
