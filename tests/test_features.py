import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pytest import approx

from tests.support import collect_sorted_tuples
from yearmark.features.bins import UniformBins
from yearmark.features.blocks import (
    CategoryBlock,
    HashedTermsBlock,
    MultiHotBlock,
    NumericBlock,
    NumericArrayBlock,
    TermsBlock,
    create_block,
)
from yearmark.features.featurizer import Featurizer
from yearmark.functions.sparse import with_mllib_vector
from yearmark.models.trees import Tree
from yearmark.runtime import create_local_dataframe

SCHEMA = "id int, kind string, names array<string>, text string, size int, shares array<double>"
ROWS = [
    (1, "b", ["A", "B"], "aa bb", 2, [0.5, 0.5]),
    (2, "a", ["A", "A"], "aa", 3, [0.0, 1.0]),
    (3, None, None, "aa cc cc cc cc", 0, None),
    (4, "", [], "", None, [1.0, 0.0]),
]
UNSEEN_ROWS = [(9, "z", ["Z", "A", None], "zz AA", 1, None)]


def matrix(encoded_df) -> np.ndarray:
    return np.array(
        [
            row.features.toArray()
            for row in with_mllib_vector(encoded_df).orderBy("id").collect()
        ]
    )


def encode(spark, block, rows=ROWS) -> np.ndarray:
    encoder = Featurizer([block], ["id"]).fit(
        create_local_dataframe(spark, ROWS, SCHEMA)
    )
    return matrix(encoder.transform(create_local_dataframe(spark, rows, SCHEMA)))


def test_one_hot_sorts_categories_and_encodes_null_or_unseen_as_zeros(spark):
    expected = [[0, 0, 1], [0, 1, 0], [0, 0, 0], [1, 0, 0], [0, 0, 0]]
    assert encode(spark, CategoryBlock("kind"), ROWS + UNSEEN_ROWS).tolist() == expected


def test_interactions_multiply_indicators(spark):
    assert encode(spark, CategoryBlock("kind", times="size")).tolist() == [
        [0, 0, 2],
        [0, 3, 0],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_multi_hot_counts_duplicates_toward_min_count_but_stays_binary(spark):
    assert encode(
        spark, MultiHotBlock("names", min_count=3), ROWS + UNSEEN_ROWS
    ).tolist() == [[1], [1], [0], [0], [1]]
    assert encode(spark, MultiHotBlock("names", min_count=4)).shape == (4, 0)


def test_multi_hot_fill_adds_indicator_for_null_arrays(spark):
    assert encode(spark, MultiHotBlock("names", fill="Unknown"))[:, -1].tolist() == [
        0,
        0,
        1,
        0,
    ]


def test_tfidf_is_smoothed_and_l2_normalized(spark):
    expected = [
        [0.538029, 0.842926, 0],
        [1, 0, 0],
        [0.157578, 0, 0.987507],
        [0, 0, 0],
        [1, 0, 0],
    ]
    assert encode(spark, TermsBlock("text", "tfidf"), ROWS + UNSEEN_ROWS) == approx(
        np.array(expected), abs=1e-6
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"max_terms": 2}, ["aa", "cc"]),
        ({"stop_words": ["cc"], "max_terms": 2}, ["aa", "bb"]),
        ({"min_df": 2}, ["aa"]),
        ({"max_df_share": 0.7}, ["bb", "cc"]),
        ({"max_df_share": 0.75}, ["aa", "bb", "cc"]),
        ({"learn_where": "id = 1", "max_terms": 1}, ["aa"]),
    ],
)
def test_vocabulary_respects_filter_settings(spark, settings, expected):
    encoder = Featurizer([TermsBlock("text", **settings)], ["id"]).fit(
        create_local_dataframe(spark, ROWS, SCHEMA)
    )
    assert collect_sorted_tuples(encoder.catalog(spark).select("slot", "item")) == list(
        enumerate(expected)
    )


def test_bins_are_one_hot_encoded_in_pipeline(spark):
    df = create_local_dataframe(spark, ROWS, SCHEMA)
    pipeline = Pipeline(
        stages=[
            UniformBins(["size"], 2),
            Featurizer([CategoryBlock("size_bin")], ["id"]),
        ]
    ).fit(df)
    assert matrix(pipeline.transform(df)).tolist() == [[0, 1], [0, 1], [1, 0], [0, 0]]


def test_joined_and_inline_vocabularies_encode_identically_after_reload(
    spark, tight_spark, tmp_path
):
    rows = ROWS + [
        (n, f"k{n}", [f"n{n}", "A"], f"aa t{n} t{n} t{n + 1}", n, None)
        for n in range(10, 18)
    ]
    blocks = [
        CategoryBlock("kind"),
        MultiHotBlock("names"),
        TermsBlock("text", "tfidf", max_terms=9),
        HashedTermsBlock("text", 8, alias="hashed"),
        NumericBlock("size"),
        NumericArrayBlock("shares", 2),
    ]
    expected = None
    for name, session in {"inline": spark, "joined": tight_spark}.items():
        Pipeline(stages=[Featurizer(blocks, ["id"])]).fit(
            create_local_dataframe(session, rows, SCHEMA)
        ).save(f"{tmp_path}/{name}")
        actual = matrix(
            PipelineModel.load(f"{tmp_path}/{name}").transform(
                create_local_dataframe(session, rows + UNSEEN_ROWS, SCHEMA)
            )
        )
        expected = actual if expected is None else expected
        assert actual.shape == (13, 11 + 10 + 9 + 8 + 1 + 2) and actual == approx(
            expected
        )


def test_model_trains_directly_on_hashed_features(either_spark):
    df = (
        create_local_dataframe(either_spark, ROWS, SCHEMA)
        .selectExpr("*", "double(id) as label")
        .repartition(2)
    )
    pipeline = Pipeline(
        stages=[Featurizer([HashedTermsBlock("text", 64)], ["id"]), Tree(min_leaf=1)]
    ).fit(df)
    assert collect_sorted_tuples(pipeline.transform(df).select("id", "prediction")) == [
        (n, n) for n in range(1, 5)
    ]


def test_rejects_invalid_block_config(spark):
    with pytest.raises(ValueError, match="distinct names"):
        Featurizer([TermsBlock("text"), HashedTermsBlock("text")], ["id"]).fit(
            create_local_dataframe(spark, ROWS, SCHEMA)
        )
    with pytest.raises(ValueError, match="weighting"):
        TermsBlock("text", "binary")
    with pytest.raises(ValueError, match="encoder of text"):
        create_block("text", "embedding")
