"""Jobs that analyse a model's prediction errors.

Most take `predictions`, the path of a Parquet table of (paper_id, predicted) from any model.
If it is omitted, they analyse a baseline that predicts each publisher's rounded mean year.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.features.featurizer import Encoder
from yearmark.functions.numeric import round_half_up
from yearmark.functions.sparse import explode_features, explode_sparse_rows
from yearmark.jobs import job
from yearmark.models.baselines import GroupMean
from yearmark.models.trees import Forest
from yearmark.operators.distributions import histogram, kernel_density
from yearmark.operators.feature_stats import (
    Target,
    describe_features,
    line_fits,
    find_non_binary_features,
)
from yearmark.operators.ordering import magnitude, top_by_magnitude, with_rank
from yearmark.operators.relational import union_all
from yearmark.operators.residuals import (
    error_cohort,
    outlier_side,
    summarize_errors,
    with_error,
)
from yearmark.plans.experiments import Experiment, select_labelled, with_metrics
from yearmark.plans.feature_sets import (
    NUMERIC_FEATURES,
    UNKNOWN,
    fit_standard_encoder,
    with_numeric_features,
)
from yearmark.runtime import materialize, materialize_with_aggregates, run_concurrently
from yearmark.sources.outputs import Output, publish
from yearmark.sources.tables import read_train

PROFILE_COLUMNS = (
    "cohort",
    "block",
    "item",
    "n",
    "mean",
    "std",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
)
HISTOGRAM_BINS = 50
TOP_FEATURE_COUNT = 5
RANKED_FEATURE_COLUMNS = ["rank", "block", "item"]


@job
def residual_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    predictions: str | None = None
) -> DataFrame:
    """Compute the MAE, dispersion and box plot statistics of a model's errors, and write their histogram."""
    errors = _load_errors(spark, input_dir, predictions)
    with publish(spark, output_dir) as output:
        summary, _ = run_concurrently(
            spark,
            lambda: summarize_errors(errors),
            lambda: output.write(
                "error_histogram", histogram(errors, "error", HISTOGRAM_BINS)
            ),
        )
    return summary


@job
def residual_outliers(
    spark: SparkSession, input_dir: str, *, predictions: str | None = None
) -> DataFrame:
    """List the papers whose error lies outside the IQR fences, with their feature values."""
    errors = _load_errors(spark, input_dir, predictions)
    outliers = errors.withColumn("side", outlier_side(errors)).filter(
        F.col("side").isNotNull()
    )
    return outliers.select(
        "paper_id",
        "year",
        "predicted",
        "error",
        "side",
        "entrytype",
        "publisher",
        "title",
        "author_count",
    )


@job
def large_errors(
    spark: SparkSession,
    input_dir: str,
    *,
    years: float = 10,
    predictions: str | None = None
) -> DataFrame:
    """List the papers whose absolute error exceeds `years`, with their numeric features."""
    above_threshold = _load_errors(spark, input_dir, predictions).filter(
        F.abs("error") > years
    )
    return above_threshold.select(
        "paper_id", "year", "predicted", "error", *NUMERIC_FEATURES
    )


@job
def papers_without_outliers(
    spark: SparkSession, input_dir: str, *, predictions: str | None = None
) -> DataFrame:
    """Clean the training set by dropping the papers whose error is an outlier."""
    papers = read_train(spark, input_dir)
    scored = _with_errors(papers, predictions)
    return scored.filter(outlier_side(scored).isNull()).select(*papers.columns)


@job
def error_cohort_profiles(
    spark: SparkSession, input_dir: str, *, predictions: str | None = None
) -> DataFrame:
    """Compute summary statistics for every standard feature in the high-error and low-error cohorts."""
    encoder, errors = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        lambda: _load_error_cohorts(spark, input_dir, predictions),
    )
    encoded = materialize(encoder.sparse_rows(errors, "cohort"))
    return _cohort_profiles(encoder, encoded, explode_sparse_rows(encoded, "cohort"))


@job
def error_cohort_densities(
    spark: SparkSession, input_dir: str, *, predictions: str | None = None
) -> DataFrame:
    """Compute kernel density estimates of the year for the high-error and low-error cohorts."""
    return kernel_density(
        _load_error_cohorts(spark, input_dir, predictions), "year", by=["cohort"]
    )


@job
def error_feature_densities(
    spark: SparkSession, input_dir: str, *, predictions: str | None = None
) -> DataFrame:
    """Compute per-cohort kernel density estimates of the five features most correlated with high errors."""
    encoder, errors = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        lambda: _load_error_cohorts(spark, input_dir, predictions),
    )
    encoded = materialize(encoder.sparse_rows(errors, "cohort", "error"))
    entries = explode_sparse_rows(encoded, "cohort", "error")
    return _cohort_densities(
        encoded,
        entries,
        _select_top_features(_high_error_fits(encoder, encoded, entries)),
    )


@job
def high_error_correlations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    predictions: str | None = None
) -> DataFrame:
    """Rank the standard features by their correlation with the signed error in the high-error cohort."""
    encoder, errors = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        lambda: _load_error_cohorts(spark, input_dir, predictions),
    )
    high_errors = errors.filter(F.col("cohort") == "high")
    fits = line_fits(
        encoder.entries(high_errors, "error"), ["slot"], Target.of(high_errors, "error")
    )
    ranking = _rank_correlations(encoder, fits)
    with publish(spark, output_dir) as output:
        output.report_rows(
            "strongest", ranking.orderBy("rank"), first=TOP_FEATURE_COUNT
        )
    return ranking


@job
def training_error_correlations(
    spark: SparkSession, input_dir: str, *, predictions: str | None = None
) -> DataFrame:
    """Rank the non-binary standard features by their correlation with the training errors."""
    encoder, errors = run_concurrently(
        spark,
        lambda: fit_standard_encoder(spark, input_dir),
        lambda: _load_errors(spark, input_dir, predictions, spread=True),
    )
    encoded = materialize(encoder.sparse_rows(errors, "error"))
    entries = explode_sparse_rows(encoded, "error")
    target = Target.of(encoded, "error")
    fits = line_fits(entries, ["slot"], target).join(
        find_non_binary_features(entries, target.n), "slot", "left_semi"
    )
    return _rank_correlations(encoder, fits)


@job
def forest_error_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forest: Forest = Forest()
) -> DataFrame:
    """Fit the standard forest, and find its largest holdout errors and the features correlated with them.

    Writes the residuals with their features, the error summary and histogram, per-cohort feature
    profiles, and feature correlations with high errors. For the five most correlated features, also
    writes a linear fit of the year on the training split and a kernel density estimate per cohort.
    """
    experiment = Experiment.standard(spark, input_dir)
    scored = (
        experiment.fit(forest)
        .transform(experiment.holdout.rows)
        .withColumnRenamed("prediction", "predicted")
    )
    errors, metrics = materialize_with_aggregates(
        with_error(scored, "year", "predicted"), mae=F.avg(_if_held_out(F.abs("error")))
    )
    held_out = errors.filter("held_out")
    cohort, side = run_concurrently(
        spark, lambda: error_cohort(held_out), lambda: outlier_side(held_out)
    )
    flagged = errors.drop("label").withColumns(
        {"cohort": _if_held_out(cohort), "outlier": _if_held_out(side.isNotNull())}
    )
    with publish(spark, output_dir) as output:
        output.report(**metrics)
        _write_error_study(
            output,
            experiment.encoder,
            flagged.filter("held_out"),
            experiment.holdout.fitted,
        )
    return with_metrics(flagged.drop("features"), **metrics)


def _write_error_study(
    output: Output, encoder: Encoder, residuals: DataFrame, train_df: DataFrame
) -> None:
    entries = residuals.select("cohort", "year", "error", explode_features(residuals))

    def write_correlations() -> None:
        fits = materialize(_high_error_fits(encoder, residuals, entries))
        top_features = _select_top_features(fits)
        top_entries = train_df.select("year", explode_features(train_df)).join(
            F.broadcast(top_features), "slot"
        )
        trends = line_fits(
            top_entries, RANKED_FEATURE_COLUMNS, Target.of(train_df, "year")
        )
        output.write_all(
            error_correlations=fits.select("block", "item", "correlation"),
            year_trends=trends.select(
                *RANKED_FEATURE_COLUMNS, "slope", "intercept", "r2"
            ),
            cohort_densities=_cohort_densities(residuals, entries, top_features),
        )

    run_concurrently(
        output.spark,
        write_correlations,
        lambda: output.write_all(
            residuals=residuals, feature_names=encoder.catalog(output.spark)
        ),
        lambda: output.write("error_summary", summarize_errors(residuals)),
        lambda: output.write(
            "error_histogram", histogram(residuals, "error", HISTOGRAM_BINS)
        ),
        lambda: output.write(
            "cohort_profiles", _cohort_profiles(encoder, residuals, entries)
        ),
    )


def _high_error_fits(
    encoder: Encoder, records: DataFrame, entries: DataFrame
) -> DataFrame:
    is_high = F.col("cohort") == "high"
    return encoder.named(
        line_fits(
            entries.filter(is_high),
            ["slot"],
            Target.of(records.filter(is_high), "error"),
        )
    )


def _select_top_features(fits: DataFrame) -> DataFrame:
    top_features = top_by_magnitude(
        fits, "correlation", TOP_FEATURE_COUNT, ["block", "item"]
    )
    return materialize(top_features.select("slot", *RANKED_FEATURE_COLUMNS))


def _cohort_densities(
    records: DataFrame, entries: DataFrame, top_features: DataFrame
) -> DataFrame:
    """Compute per-cohort kernel density estimates of `top_features`, including implicit zeros.

    Zero is weighted by the cohort size, and each sparse entry cancels one zero with a weight of -1.
    """
    cohort_sizes = dict(records.groupBy("cohort").count().collect())
    size_map = F.create_map(
        *[F.lit(x) for pair in cohort_sizes.items() for x in pair]
    ).cast("map<string,bigint>")
    zeros = top_features.select(
        "*", F.explode(size_map).alias("cohort", "n"), F.lit(0.0).alias("value")
    )
    top_entries = entries.select("cohort", "slot", "value", F.lit(1).alias("n")).join(
        F.broadcast(top_features), "slot"
    )
    zero_offsets = top_entries.withColumns({"value": F.lit(0.0), "n": F.lit(-1)})
    return kernel_density(
        union_all([zeros, top_entries, zero_offsets]),
        "value",
        ["cohort", *RANKED_FEATURE_COLUMNS],
        weight="n",
    )


def _load_errors(
    spark: SparkSession, input_dir: str, predictions: str | None, spread: bool = False
) -> DataFrame:
    papers = with_numeric_features(read_train(spark, input_dir, spread))
    return _with_errors(papers, predictions).filter(F.col("error").isNotNull())


def _with_errors(papers: DataFrame, predictions: str | None) -> DataFrame:
    """Add the `predicted` year and its `error`, which is null if the actual or predicted year is missing."""
    if predictions:
        predictions_df = papers.sparkSession.read.parquet(predictions).select(
            "paper_id", "predicted"
        )
        scored = papers.join(predictions_df, "paper_id", "left")
    else:
        grouped = papers.withColumn("group", F.coalesce("publisher", F.lit(UNKNOWN)))
        baseline_df = (
            GroupMean("group").fit(select_labelled(grouped)).transform(grouped)
        )
        scored = baseline_df.withColumn("predicted", round_half_up(F.col("prediction")))
    return scored.withColumn("error", F.col("year").cast("double") - F.col("predicted"))


def _load_error_cohorts(
    spark: SparkSession, input_dir: str, predictions: str | None
) -> DataFrame:
    errors = _load_errors(spark, input_dir, predictions, spread=True)
    return errors.withColumn("cohort", error_cohort(errors))


def _cohort_profiles(
    encoder: Encoder, records: DataFrame, entries: DataFrame
) -> DataFrame:
    cohort_sizes = dict(records.groupBy("cohort").count().collect())
    return describe_features(
        entries, encoder.catalog(records.sparkSession), "cohort", cohort_sizes
    ).select(*PROFILE_COLUMNS)


def _rank_correlations(encoder: Encoder, fits: DataFrame) -> DataFrame:
    correlations = (
        encoder.named(fits)
        .filter(F.col("correlation").isNotNull())
        .select("block", "item", "correlation")
    )
    return with_rank(correlations, [magnitude("correlation").desc(), "block", "item"])


def _if_held_out(value: Column) -> Column:
    return F.when(F.col("held_out"), value)
