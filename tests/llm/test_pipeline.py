"""Tests for the corpus pipeline. All data is synthetic, including the insults, duplicates and password."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, corpus, random_words
from yearmark.runtime import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOCS = {n: " ".join(random_words(n, 60)) for n in range(100, 160)}
TOXIC_DOCS = {
    n: " ".join([*random_words(n, 60), "nitwit", "lummox"]) for n in range(200, 230)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: f"{CLEAN_DOCS[101]} and more"}
CREDENTIAL_DOCS = {400: "the password=made-up-value is here"}


def documents(spark, rows):
    return corpus(
        spark,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(
        spark,
        [
            *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CREDENTIAL_DOCS).items(),
            *EDGE_CASE_ROWS,
        ],
    ).write.parquet(f"{input_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return input_dir


def test_pipeline_applies_every_stage(spark, folder):
    rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    nonblank_ids = [
        doc_id for doc_id, text in set(EDGE_CASE_ROWS) if (text or "").strip()
    ]
    assert Counter(row.doc_id for row in rows) == Counter(
        [*CLEAN_DOCS, *CREDENTIAL_DOCS, *nonblank_ids]
    )
    (redacted_row,) = (row for row in rows if row.doc_id in CREDENTIAL_DOCS)
    assert "made" not in redacted_row.decoded and redacted_row.n_chars == len(
        "the password=<redacted> is here"
    )
    assert all(
        4 * row.n_tokens == len(row.token_ids) > 0 and row.score == "extra"
        for row in rows
    )


def test_stages_handle_empty_input_and_preserve_schema(spark, folder):
    empty_df = documents(spark, [])
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert [result.dtypes for result in results[:-1]] == [empty_df.dtypes] * 4
    assert all(result.collect() == [] for result in results)
