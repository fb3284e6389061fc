import math

import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pytest import approx

from tests import brute_force
from yearmark.functions import lists, numeric, sparse, text
from yearmark.functions.hashing import murmur3
from yearmark.runtime import create_local_dataframe

X = "x"


def evaluate_expression(
    spark, expression, values: list, data_type: str = "string"
) -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_terms_tokenizes_on_letters_numbers_and_underscores(spark):
    texts = [
        "Été 2020: a x_y",
        "don't re-use {TeX}",
        "ΟΔΟΣ İstanbul",
        "𝒦 𝒦𝒱 m² 🙂🙂",
        "été",
        "",
        None,
    ]
    tokens = evaluate_expression(spark, text.terms(X), texts)
    assert tokens[0] == ["été", "2020", "x_y"]
    assert tokens == [brute_force.tokenize(value) for value in texts]


def test_text_length_counts_code_points_after_null_fill_and_lowercasing(spark):
    assert evaluate_expression(
        spark, text.text_length(X, "no_abstract"), ["Trees", None, "", "🙂İ"]
    ) == [5, 11, 0, 3]


def test_mentions_year_matches_whole_words_only(spark):
    matching = ["(2009)", "2011-2014", "1950", "in 2022.", "2020\n", "🙂2021"]
    non_matching = [
        "12022",
        "1990s",
        "run_2018",
        "2023",
        "1949",
        "é2001",
        "𝒦1999",
        "1999𝒦",
        "２０１４",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, text.mentions_year(X), matching + non_matching
    ) == [1] * len(matching) + [0] * len(non_matching)
    assert evaluate_expression(
        spark, text.mentions_year(X, "202[34]"), ["2023", "2022"]
    ) == [1, 0]


def test_strip_accents_handles_composed_and_decomposed_forms(spark):
    assert evaluate_expression(
        spark, text.strip_accents(X), ["Été", "été", "語", None]
    ) == ["Ete", "ete", "語", None]


def test_list_expressions_handle_nulls_and_duplicates(spark):
    values = [["b", None, "a", "b", ""], [], None]
    assert evaluate_expression(spark, lists.list_size(X), values, "array<string>") == [
        5,
        0,
        0,
    ]
    assert evaluate_expression(spark, lists.joined(X), values, "array<string>") == [
        "b,a,b,",
        "",
        "",
    ]
    assert evaluate_expression(
        spark, lists.tally(F.col(X)), values, "array<string>"
    ) == [[("", 1), ("a", 1), ("b", 2)], [], None]
    assert evaluate_expression(
        spark, lists.without(X, ["a"]), [["b", "a", "b"]], "array<string>"
    ) == [["b", "b"]]


def test_clip_preserves_nulls(spark):
    clipped = evaluate_expression(
        spark, numeric.clip(F.col(X), 1980, 2023), [1950, 2000, 2100, None], "int"
    )
    assert clipped == [1980, 2000, 2023, None]


def test_equal_width_bin_is_left_inclusive_and_clamps_out_of_range_values(spark):
    bins = evaluate_expression(
        spark,
        numeric.equal_width_bin(F.col(X), 1, 10, 3),
        [-5, 1, 3, 4, 7, 10, 99, None],
        "int",
    )
    assert bins == [0, 0, 0, 1, 2, 2, 2, None]
    assert evaluate_expression(
        spark, numeric.equal_width_bin(F.col(X), 0, 49, 49), list(range(49)), "int"
    ) == list(range(49))


def test_parse_year_requires_exactly_four_ascii_digits(spark):
    texts = ["2014", "0099", " 2007", "2014\n", "2019a", "２０１４", "2011.5", "", None]
    assert (
        evaluate_expression(spark, numeric.parse_year(F.col(X)), texts)
        == [2014, 99] + [None] * 7
    )


def test_log_transforms_are_invertible(spark):
    assert evaluate_expression(
        spark, numeric.log_target(F.col(X)), [0, 9, -1], "int"
    ) == [0, approx(math.log(10)), None]
    round_trip = numeric.invert_shifted_log(numeric.shifted_log(F.col(X), 1952), 1952)
    assert evaluate_expression(spark, round_trip, [1952, 2023], "int") == approx(
        [1952, 2023]
    )


def test_sparse_vector_preserves_full_precision(spark):
    values = [0.1 + 0.2, 1e-300, -1 / 3]
    vectors = evaluate_expression(
        spark,
        sparse.sparse_vector(F.lit([0, 4, 8]), F.col(X), 9),
        [values],
        "array<double>",
    )
    assert vectors == [Vectors.sparse(9, [0, 4, 8], values)]


def test_vector_parts_returns_slots_for_dense_vectors(spark):
    slots, _ = sparse.vector_parts(array_to_vector(X))
    assert evaluate_expression(spark, slots, [[5.0, 0.0, 7.0]], "array<double>") == [
        [0, 1, 2]
    ]


def test_hash_matches_published_values():
    assert list(murmur3(pa.array(["foo", "", "hello"]))) == [-156908512, 0, 613153351]


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.text()))
def test_vectorized_hash_matches_scalar_reference(texts):
    assert list(murmur3(pa.array(texts, pa.string()))) == [
        brute_force.murmur3(value) for value in texts
    ]
