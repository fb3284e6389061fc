"""Check the physical plan properties that the jobs rely on at scale."""

from pyspark.sql import functions as F

from tests.support import count_in_plan, count_size_estimate_digits
from yearmark.features.blocks import CategoryBlock, MultiHotBlock, TermsBlock
from yearmark.features.featurizer import Featurizer
from yearmark.operators.distributions import Distribution
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import running_totals
from yearmark.operators.profile import value_counts
from yearmark.operators.splits import draw_holdout
from yearmark.plans import encoding, errors, matrices
from yearmark.sources.exports import get_accepted_records, classify_exports
from yearmark.sources.tables import read_table, read_train

SHUFFLE_PATTERN = r"(?<!Broadcast)Exchange"
CROSS_JOIN_PATTERN = "CartesianProduct|NestedLoopJoin"


def rows_per_task(df) -> list[int]:
    return df.rdd.glom().map(len).collect()


def test_inline_encoding_tokenizes_once_without_shuffle_or_python_udf(spark, folders):
    papers = read_train(spark, folders["awkward"])
    blocks = [
        CategoryBlock("publisher"),
        MultiHotBlock("author"),
        TermsBlock("title", "tfidf"),
    ]
    encoder = Featurizer(blocks, ["paper_id"]).fit(papers)
    for encoded in encoder.transform(papers).select("features"), encoder.entries(
        papers, "paper_id"
    ):
        assert count_in_plan(f"{SHUFFLE_PATTERN}|Python|abstract", encoded) == 0
        assert count_in_plan("regexp_extract_all", encoded) == 1


def test_export_is_parsed_once_without_shuffle(spark, folders):
    accepted = get_accepted_records(
        classify_exports(read_table(spark, folders["awkward"], "record_files"))
    )
    assert (
        count_in_plan(r"from_json\(StructField\(arrays", accepted) == 1
        and count_in_plan(SHUFFLE_PATTERN, accepted) == 0
    )


def test_marking_stratified_holdout_does_not_shuffle_records(spark, folders):
    papers = read_train(spark, folders["awkward"])
    assert (
        count_in_plan(
            f"{SHUFFLE_PATTERN}|{CROSS_JOIN_PATTERN}",
            draw_holdout(papers, "paper_id", 0.5, 0, "year").mark(papers),
        )
        == 0
    )


def test_global_statistics_avoid_cross_join(spark, folders):
    assert (
        count_in_plan(
            CROSS_JOIN_PATTERN,
            Distribution.of(read_train(spark, folders["awkward"]), "year").box_stats(),
        )
        == 0
    )
    assert (
        count_in_plan(
            CROSS_JOIN_PATTERN, errors.residual_summary(spark, folders["awkward"])
        )
        == 0
    )


def test_one_hot_encoding_joins_on_digest_and_uses_bigint_slots(spark, folders):
    encoded = encoding.one_hot_columns(spark, folders["awkward"])
    assert (
        count_in_plan("Join", encoded) == count_in_plan(r"Join \[digest", encoded) == 1
    )
    assert dict(encoded.dtypes)["slot"] == "bigint"


def test_k_best_categories_fetch_text_with_single_broadcast_join(spark, folders):
    top_categories = matrices.select_k_best_categories(spark, folders["awkward"])
    assert (
        count_in_plan("Join", top_categories)
        == count_in_plan(r"BroadcastHashJoin \[digest", top_categories)
        == 1
    )
    assert count_in_plan(r"sum\(", top_categories) == 0


def test_running_totals_distribute_large_group_across_tasks(tight_spark):
    df = tight_spark.range(3000).withColumn("group", F.lit("hot"))
    assert max(rows_per_task(running_totals(df, ["id"], F.lit(1), by=["group"]))) < 1500


def test_large_lookup_distributes_hot_key_across_tasks(tight_spark):
    df = tight_spark.range(0, 3000, numPartitions=6).select(
        F.greatest(F.col("id") % 200, F.lit(150)).alias("key")
    )
    partition_sizes = rows_per_task(
        Lookup.of(value_counts(df, "key"), "key", "n").attach(df, "n")
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1000


def test_large_lookup_without_hot_keys_scans_input_once(tight_spark):
    df = tight_spark.range(3000)
    joined_df = Lookup.of(value_counts(df, "id"), "id", "n").attach(df, "n")
    assert count_in_plan("Range", joined_df) == 1 and joined_df.count() == 3000


def test_chained_lookups_do_not_square_size_estimate(tight_spark):
    df = tight_spark.range(300).select((F.col("id") % 100).alias("key"))
    counts = value_counts(df, "key")
    estimate_digits = []
    for _ in range(6):
        counts = value_counts(Lookup.of(counts, "key", "n").attach(df), "key")
        estimate_digits.append(count_size_estimate_digits(counts))
    assert estimate_digits[-1] <= 6 * estimate_digits[0]
