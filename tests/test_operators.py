import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pytest import approx

from tests.support import collect_sorted_tuples
from yearmark.operators import linalg, profile, relational, sketches
from yearmark.operators.distributions import Distribution, histogram, kernel_density
from yearmark.operators.feature_stats import describe_features, find_non_binary_features
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import top_by_magnitude, with_rank
from yearmark.operators.splits import (
    consecutive_folds,
    draw_holdout,
    fold_number,
    holdout_size,
)
from yearmark.runtime import create_local_dataframe


def make_skewed_df(spark, n_rows: int = 3000):
    """Build a DataFrame with sparse 64-bit keys, a third of the rows in one year, and some single-row years."""
    year = (
        F.when(F.col("id") % 3 == 0, 2020)
        .when(F.col("id") < 9, F.col("id"))
        .otherwise(1990 + F.col("id") % 23)
    )
    return spark.range(n_rows).select(
        (F.col("id") * 2**33).alias("key"), year.cast("int").alias("year")
    )


def with_holdout(df, *args, **kwargs):
    return draw_holdout(df, *args, **kwargs).mark(df)


def test_null_arrays_are_filled_and_empty_arrays_are_preserved(spark):
    df = create_local_dataframe(
        spark,
        [(1, None, None), (2, [], ""), (None, [None], "x")],
        "n int, l array<string>, t string",
    )
    assert collect_sorted_tuples(relational.fill_missing(df, {"l": ["?"]})) == [
        (None, [None], "x"),
        (1, ["?"], None),
        (2, [], ""),
    ]
    assert collect_sorted_tuples(relational.blank_missing(df)) == [
        (None, [None], "x"),
        (1, [], ""),
        (2, [], ""),
    ]


def test_align_schema_adds_drops_and_fills_columns(spark):
    df = create_local_dataframe(
        spark, [(None, 7, "extra")], "b int, `a.x` int, c string"
    )
    aligned = relational.align_schema(
        df, StructType.fromDDL("`a.x` double, b int, absent int")
    )
    assert aligned.columns == ["a.x", "b", "absent"] and collect_sorted_tuples(
        aligned
    ) == [(7.0, 0, 0)]


def test_dedupe_columns_keeps_first_occurrence(spark, caplog):
    deduped = relational.dedupe_columns(spark.sql("select 1 a, 2 b, 3 a"))
    assert deduped.columns == ["a", "b"] and collect_sorted_tuples(deduped) == [(1, 2)]
    assert "['a']" in caplog.text


def test_tagged_union_can_be_filtered_by_tag(spark):
    unioned = relational.union_tagged(
        train=spark.sql("select 1 id, 1999 year"), test=spark.sql("select 1 id")
    )
    assert collect_sorted_tuples(relational.select_tagged(unioned, "test")) == [
        (1, None)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join(either_spark, how):
    source_df = make_skewed_df(either_spark, 300)
    probe_df = source_df.unionByName(
        create_local_dataframe(
            either_spark, [(-1, None), (-2, 1234)], "key bigint, year int"
        )
    )
    counts = profile.value_counts(source_df, "year")
    joined_df = Lookup.of(counts, "year", "n").attach(probe_df, "n", how=how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        probe_df.join(counts, "year", how)
    )


def test_ranks_restart_in_every_group(either_spark):
    df = make_skewed_df(either_spark, 300).withColumn(
        "year", F.nullif("year", F.lit(1991))
    )
    rows = with_rank(df, [F.desc("key")], by=["year"]).toPandas()
    assert list(rows["rank"]) == list(
        rows.groupby("year", dropna=False).key.rank(ascending=False)
    )


def test_top_by_magnitude_keeps_signs(spark):
    df = create_local_dataframe(
        spark,
        [("a", 0.1), ("c", -0.9), ("b", 0.9), ("d", None)],
        "name string, r double",
    )
    assert collect_sorted_tuples(top_by_magnitude(df, "r", 2, ["name"])) == [
        ("b", 0.9, 1),
        ("c", -0.9, 2),
    ]


def test_summary_statistics_match_known_values(spark):
    df = create_local_dataframe(spark, zip([1, 2, 3, 10, None]), "x int")
    distribution = Distribution.of(df, "x")
    assert distribution.describe().first() == approx(
        (4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10)
    )
    assert distribution.box_stats().first() == (4, 1.75, 2.5, 4.75, 1, 3, 1)
    assert [row[:4] for row in collect_sorted_tuples(histogram(df, "x", 3))] == [
        (0, 1, 4, 3),
        (1, 4, 7, 0),
        (2, 7, 10, 1),
    ]


def test_quantiles_of_continuous_values_are_exact(either_spark):
    df = make_skewed_df(either_spark).withColumn("x", F.round(F.sin("key") * 50, 1))
    actual = (
        Distribution.of(df, "x", ["year"])
        .describe()
        .toPandas()
        .set_index("year")
        .sort_index()
    )
    assert actual.to_numpy() == approx(
        df.toPandas().groupby("year").x.describe().to_numpy(), nan_ok=True
    )


def test_density_integrates_to_one(spark):
    curve = (
        kernel_density(make_skewed_df(spark).where("year > 1000"), "year")
        .toPandas()
        .sort_values("point")
    )
    assert np.trapezoid(curve.density, curve.x) == approx(1, abs=1e-3)


def test_correlation_with_a_constant_is_null(spark):
    df = create_local_dataframe(
        spark,
        [(1, 5, 2), (2, 5, 4), (None, 5, 0), (4, 5, 8)],
        "a int, constant int, b int",
    )
    assert df.agg(
        profile.correlation("a", "constant"), profile.correlation("a", "b")
    ).first() == (None, approx(1))


def test_sparse_feature_statistics_include_implicit_zeros(spark):
    rng = np.random.default_rng(0)
    sparse = np.where(
        np.arange(12)[:, None] < np.arange(1, 13), rng.integers(-3, 4, (12, 12)), 0
    )
    dense = pd.DataFrame(
        np.column_stack([sparse, [1, 2] * 6, [1, 2, 3] * 4, [5] * 12, [0] * 12]).astype(
            float
        )
    )
    nonzero_entries = [
        ("all", slot, value) for slot in dense for value in dense[slot] if value
    ]
    entries = create_local_dataframe(
        spark, nonzero_entries, "cohort string, slot int, value double"
    )
    assert {row.slot for row in find_non_binary_features(entries, 12).collect()} == set(
        dense.columns[dense.nunique() > 2]
    )

    stats = describe_features(
        entries,
        create_local_dataframe(spark, zip(dense), "slot int"),
        "cohort",
        {"all": 12},
    )
    actual = stats.orderBy("slot").select(
        "n", "mean", "std", "min_value", "q1", "median", "q3", "max_value"
    )
    assert np.array(actual.collect()) == approx(dense.describe().T.to_numpy())


def test_frequent_items_are_found_when_sketch_capacity_is_exceeded(spark):
    value = F.when(F.col("id") % 2 == 0, F.floor(F.log2(F.col("id") + 1))).otherwise(
        F.col("id") + 100
    )
    df = spark.range(40_000).select(value.cast("string").alias("x"))
    exact_counts = Counter(row.x for row in df.collect())
    top_items = sketches.approx_most_frequent(df, "x", 3, error=0.01).collect()
    assert {row.x for row in top_items} == {
        value for value, _ in exact_counts.most_common(3)
    }
    assert all(abs(row.estimate - exact_counts[row.x]) <= 400 for row in top_items)
    assert sketches.approx_most_frequent(df, "x", 50, error=0.01).count() == 50


def test_partial_sums_are_merged_by_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(linalg, "FAN_IN", 2)
    df = spark.range(0, 50, numPartitions=5).selectExpr(
        "array(0, 3) as slots", "array(double(id), 2d) as values"
    )
    dense = np.column_stack([np.arange(50), np.full(50, 2), np.ones(50)])
    assert linalg.gram_matrix(df, 5, np.array([0, 3])) == approx(dense.T @ dense)


@pytest.mark.parametrize("n_vectors", [0, 1, 300])
def test_sparse_dot_products_match_dense_and_are_identical_for_duplicate_rows(
    n_vectors,
):
    rng = np.random.default_rng(0)
    distinct_rows = rng.random((50, 40)) * (
        rng.random((50, 40)) < np.linspace(0, 1, 50)[:, None]
    )
    dense = np.tile(distinct_rows, (20, 1))
    vectors = rng.random((n_vectors, 40))
    products = linalg.dot_products(
        (*dense.nonzero(), dense[dense != 0]), len(dense), vectors
    )
    assert np.allclose(products, dense @ vectors.T)
    assert np.array_equal(products, np.tile(products[:50], (20, 1)))


def test_holdout_sizes_round_up_without_float_errors():
    assert [
        holdout_size(*case) for case in [(100, 0.07), (101, 0.2), (1, 0.2), (0, 0.2)]
    ] == [7, 21, 1, 0]
    with pytest.raises(ValueError):
        holdout_size(10, 20)


def test_holdout_has_exact_size_and_is_uniform_and_partition_independent(spark):
    df = make_skewed_df(spark, 3001)
    flagged_rows = collect_sorted_tuples(with_holdout(df, "key", 0.2, seed=42))
    held_out = np.array([row[-1] for row in flagged_rows])
    assert held_out.sum() == 601
    assert all(0.15 < quarter.mean() < 0.25 for quarter in np.array_split(held_out, 4))
    assert (
        collect_sorted_tuples(
            with_holdout(df.orderBy(F.desc("key")).repartition(3), "key", 0.2, seed=42)
        )
        == flagged_rows
    )
    assert collect_sorted_tuples(with_holdout(df, "key", 0.2, seed=43)) != flagged_rows


def test_stratified_holdout_allocates_by_largest_remainder(either_spark):
    rows = with_holdout(
        make_skewed_df(either_spark), "key", 0.25, seed=0, stratify="year"
    ).toPandas()
    strata = rows.groupby("year").held_out.agg(["size", "sum"])
    base_quota, remainder = divmod(strata["size"] * math.ceil(len(rows) / 4), len(rows))
    extra: pd.Series = strata["sum"] - base_quota
    assert len(rows) == 3000 and rows.held_out.sum() == 750
    assert (
        set(extra) == {0, 1}
        and remainder[extra == 1].min() >= remainder[extra == 0].max()
    )


def test_folds_follow_key_order_with_extra_rows_in_first_folds(either_spark):
    df = either_spark.range(13).select((F.col("id") ** 3).cast("bigint").alias("key"))
    fold_columns = consecutive_folds(df, F.col("key"), [5, 13, 14])
    assert list(fold_columns) == [5, 13]
    assert [
        row[1] for row in collect_sorted_tuples(df.select("key", fold_columns[5]))
    ] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    with pytest.raises(ValueError):
        fold_number(df, F.col("key"), 14)


def test_accumulate_sends_large_sum_to_driver_once_regardless_of_task_count(
    spark, monkeypatch
):
    input_df = spark.range(0, 50, numPartitions=5)
    size = 500_000
    collected_tables = []
    to_arrow = type(input_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    def add_batch(total, batch, _):
        total += batch["id"].to_numpy().sum() * np.arange(len(total))

    monkeypatch.setattr(type(input_df), "toArrow", spy_to_arrow)
    assert np.array_equal(
        linalg.accumulate(input_df, 5, (size,), add_batch),
        sum(range(50)) * np.arange(size),
    )
    assert sum(table.nbytes for table in collected_tables) < 1.01 * 8 * size
    assert not linalg.accumulate(input_df.where("id < 0"), 5, (size,), add_batch).any()
