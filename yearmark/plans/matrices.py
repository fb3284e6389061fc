"""Jobs that build feature matrices and compute per-feature statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.features.bins import bin_entries
from yearmark.features.blocks import create_block
from yearmark.features.featurizer import Featurizer
from yearmark.functions.numeric import double
from yearmark.functions.sparse import explode_sparse_rows
from yearmark.jobs import job
from yearmark.operators.feature_stats import Target, line_fits, find_non_binary_features
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import top_k
from yearmark.plans.encoding import value_digest, melt_record_values
from yearmark.plans.experiments import RANDOM_HOLDOUT_20, Split, select_labelled
from yearmark.plans.feature_sets import (
    BROAD_BLOCKS,
    KEY,
    KEY_WITH_ORIGIN,
    read_all_papers,
    fit_final_encoder,
    fit_standard_encoder,
    read_train_papers,
    read_unlabelled_papers,
)
from yearmark.runtime import materialize, materialize_with_aggregates, run_concurrently
from yearmark.sources.outputs import publish
from yearmark.sources.tables import read_train

FEATURE_KEY = ["block", "item"]
ENCODERS = {
    "title": "count",
    "author": "count",
    "abstract": "tfidf",
    "author_count": "number",
}


@job
def prepare_standard_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split: Split = RANDOM_HOLDOUT_20,
) -> DataFrame:
    """Encode the training set with the standard features and write it split for fitting and validation.

    Writes `features` (one sparse row per paper, partitioned into fit, validate and undated) and
    `feature_names`. Returns one row per paper and non-zero feature.
    """
    papers = read_train_papers(spark, input_dir)
    encoder, fitted_split = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        lambda: split.draw(select_labelled(papers)),
    )
    partition = (
        F.when(F.col("year").isNull(), "undated")
        .when(F.col("held_out"), "validate")
        .otherwise("fit")
    )
    features = encoder.sparse_rows(
        fitted_split.mark(papers).withColumn("part", partition), *KEY, "year", "part"
    )
    with publish(spark, output_dir) as output:
        run_concurrently(
            spark,
            lambda: output.write("features", features, partition_by=["part"]),
            lambda: output.write("feature_names", encoder.catalog(spark)),
        )
    return encoder.decode(output.read("features"), *KEY)


@job
def final_feature_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode train and test into a shared feature space using the main job's nine feature blocks.

    Writes `features` (one sparse row per paper) and `feature_names`. Returns one row per paper and
    non-zero feature.
    """
    encoder = fit_final_encoder(spark, input_dir, KEY_WITH_ORIGIN)
    features = encoder.sparse_rows(
        read_all_papers(spark, input_dir), *KEY_WITH_ORIGIN, "year"
    )
    with publish(spark, output_dir) as output:
        run_concurrently(
            spark,
            lambda: output.write("features", features, partition_by=["origin"]),
            lambda: output.write("feature_names", encoder.catalog(spark)),
        )
    return encoder.decode(output.read("features"), *KEY_WITH_ORIGIN)


@job
def feature_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the main job's features with slots and train/test counts, flagging abstract terms shared with titles."""
    encoder = fit_final_encoder(spark, input_dir, KEY_WITH_ORIGIN)
    catalog = encoder.catalog(spark)
    usage_counts = (
        encoder.entries(read_all_papers(spark, input_dir), "origin")
        .groupBy("slot")
        .agg(
            *[
                F.count_if(F.col("origin") == origin).alias(f"n_{origin}")
                for origin in ("train", "test")
            ]
        )
    )
    title_terms = catalog.filter(F.col("block") == "title").select(
        F.lit("abstract").alias("block"), "item", F.lit(True).alias("repeated_name")
    )
    enriched_catalog = catalog.join(usage_counts, "slot", "left").join(
        title_terms, FEATURE_KEY, "left"
    )
    return enriched_catalog.fillna({"n_train": 0, "n_test": 0, "repeated_name": False})


@job
def encode_test_by_column(
    spark: SparkSession, input_dir: str, *, encoders: Mapping[str, str] = ENCODERS
) -> DataFrame:
    """Fit one encoder per column on the training set, with no vocabulary size limit, and encode the test set.

    Supported encoder types are 'count', 'unit', 'tfidf', 'hashed', 'category', 'names' and 'number'.
    Columns without an encoder are dropped.
    """
    blocks = [
        create_block(column, encoder_type) for column, encoder_type in encoders.items()
    ]
    encoder = Featurizer(blocks, KEY).fit(read_train_papers(spark, input_dir))
    return encoder.entries(read_unlabelled_papers(spark, input_dir), *KEY).drop("slot")


@job
def binned_feature_matrix(
    spark: SparkSession, input_dir: str, *, bins: int = 20
) -> DataFrame:
    """Discretize every feature, including indicator and text features, into equal-width bins."""
    papers = read_train_papers(spark, input_dir)
    encoder = Featurizer(BROAD_BLOCKS, KEY).fit(papers)
    features, counts = materialize_with_aggregates(
        encoder.sparse_rows(papers, *KEY), records=F.count("*")
    )
    binned = bin_entries(explode_sparse_rows(features, *KEY), counts["records"], bins)
    return encoder.with_names(binned).select(
        *KEY, *FEATURE_KEY, "value", "bin", "zero_bin"
    )


@job
def non_binary_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the standard features with more than two distinct values."""
    encoder, record_count = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        read_train(spark, input_dir).count,
    )
    non_binary = find_non_binary_features(
        encoder.entries(read_train_papers(spark, input_dir)), record_count
    )
    return encoder.named(non_binary).select(*FEATURE_KEY, "n_nonzero", "max_value")


@job
def year_trend_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a univariate linear regression of year on each standard feature to see which signal older or newer papers."""
    return _standard_line_fits(spark, input_dir).select(
        *FEATURE_KEY, "slope", "intercept", "r2"
    )


@job
def select_k_best_features(
    spark: SparkSession, input_dir: str, *, k: int = 20
) -> DataFrame:
    """Select the top `k` standard features by univariate F-score against the year."""
    return _best_fits(_standard_line_fits(spark, input_dir), k).select(
        "rank", *FEATURE_KEY, "n_nonzero", "f_score"
    )


@job
def select_k_best_categories(
    spark: SparkSession, input_dir: str, *, k: int = 3
) -> DataFrame:
    """Treat each distinct value of each column as a category and select the `k` that best predict the year.

    Values are grouped by digest for scoring. The original text is looked up only for the top `k`, including ties.
    """
    values = melt_record_values(
        select_labelled(read_train_papers(spark, input_dir)), "year"
    ).select("*", value_digest())
    indicators = values.select("digest", "year", F.lit(1.0).alias("value"))
    fits = line_fits(
        indicators, ["digest"], Target.of(read_train(spark, input_dir), "year")
    )
    scores = materialize(fits.select("digest", "n_nonzero", "r2", "f_score"))
    (r2_cutoff,) = (
        scores.orderBy(_rounded_r2().desc()).limit(k).agg(F.min(_rounded_r2())).first()
    )
    top_scores = Lookup.of(
        scores.filter(_rounded_r2() >= double(r2_cutoff)), "digest", uses="n_nonzero"
    )
    categories = values.select("digest", "block", F.col("value").alias("item"))
    return _best_fits(
        top_scores.attach(categories, "n_nonzero", "r2", "f_score").distinct(), k
    ).select(
        "rank",
        F.col("block").alias("column_name"),
        F.col("item").alias("value"),
        F.col("n_nonzero").alias("n_records"),
        "f_score",
    )


def _standard_line_fits(spark: SparkSession, input_dir: str) -> DataFrame:
    encoder, target_stats = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        lambda: Target.of(read_train(spark, input_dir), "year"),
    )
    entries = encoder.entries(
        select_labelled(read_train_papers(spark, input_dir)), "year"
    )
    return encoder.named(line_fits(entries, ["slot"], target_stats))


def _best_fits(fits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` fits by r2, breaking ties by feature name."""
    return top_k(
        fits.filter(F.col("r2").isNotNull()), [_rounded_r2().desc(), *FEATURE_KEY], k
    )


def _rounded_r2() -> Column:
    """Scale and round r2 so that floating-point error does not affect tie-breaking."""
    return F.rint(F.col("r2") * 1e12)
