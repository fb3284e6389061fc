"""Jobs that profile the papers with exact statistics, without deduplicating records or normalizing text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.jobs import job
from yearmark.operators.distributions import Distribution, histogram, kernel_density
from yearmark.operators.ordering import with_rank
from yearmark.operators.profile import (
    correlation,
    item_counts,
    keep_top_categories,
    listings,
    most_frequent,
    profile_columns,
    value_counts,
)
from yearmark.operators.relational import fill_missing, melt, union_tagged
from yearmark.plans.experiments import select_labelled
from yearmark.plans.feature_sets import (
    MIN_NAME_COUNTS,
    NUMERIC_FEATURES,
    UNKNOWN,
    read_train_papers,
    with_numeric_features,
)
from yearmark.runtime import create_local_dataframe, materialize
from yearmark.sources.tables import read_train_and_test, read_test, read_train


@job
def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows, nulls and distinct values of every column in the training and test sets."""
    return union_tagged(
        train=profile_columns(read_train(spark, input_dir, spread=True)),
        test=profile_columns(read_test(spark, input_dir, spread=True)),
    )


@job
def describe_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the year and numeric features."""
    measures = ("year", *NUMERIC_FEATURES)
    values = melt(
        with_numeric_features(read_train(spark, input_dir)),
        {name: F.col(name) for name in measures},
        "measure",
    )
    summaries = Distribution.of(values, "value", by=["measure"]).describe()
    return (
        create_local_dataframe(spark, zip(measures), "measure string")
        .join(summaries, "measure", "left")
        .fillna({"n": 0})
    )


@job
def category_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records per entry type, publisher and year, ranked by descending frequency."""
    columns = {
        name: F.col(name).cast("string") for name in ("entrytype", "publisher", "year")
    }
    counts = value_counts(
        melt(read_train(spark, input_dir), columns, "column_name"),
        "value",
        by=["column_name"],
    )
    return with_rank(counts, [F.col("n").desc(), "value"], by=["column_name"])


@job
def distinct_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct entry types and publishers in the training set, including null."""
    columns = {name: F.col(name) for name in ("entrytype", "publisher")}
    return melt(read_train(spark, input_dir), columns, "column_name").distinct()


@job
def year_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of the year."""
    probabilities = {f"p{percent}": percent / 100 for percent in percents}
    return Distribution.of(read_train(spark, input_dir), "year").quantiles(
        **probabilities
    )


@job
def year_histogram(spark: SparkSession, input_dir: str, *, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram of the year, with a count and density per bin."""
    return histogram(read_train(spark, input_dir), "year", bins)


@job
def year_density(
    spark: SparkSession, input_dir: str, *, points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the year on an evenly spaced grid."""
    return kernel_density(read_train(spark, input_dir), "year", points=points)


@job
def publisher_mean_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank publishers by mean publication year, oldest first."""
    mean_years = value_counts(
        select_labelled(read_train(spark, input_dir)),
        "publisher",
        mean_year=F.avg("year"),
    )
    return with_rank(mean_years, ["mean_year", "publisher"])


@job
def top_publisher_year_boxes(
    spark: SparkSession, input_dir: str, *, publishers: int = 30
) -> DataFrame:
    """Compute box plot statistics of the year for the most frequent publishers."""
    papers = keep_top_categories(
        select_labelled(read_train(spark, input_dir)), "publisher", publishers
    )
    return Distribution.of(papers, "year", by=["publisher"]).box_stats()


@job
def author_count_boxes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of the author count by year to show trends in team size."""
    papers = select_labelled(with_numeric_features(read_train(spark, input_dir)))
    return Distribution.of(papers, "author_count", by=["year"]).box_stats()


@job
def year_mention_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate the presence of a year in the title or abstract with the publication year."""
    agg_exprs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("n"),
            F.count_if(F.col(f"year_in_{column}") == 1).alias("n_mentions"),
            correlation(f"year_in_{column}", "year").alias("correlation"),
        )
        for column in ("title", "abstract")
    ]
    return (
        select_labelled(read_train_papers(spark, input_dir))
        .agg(F.array(*agg_exprs).alias("both"))
        .select(F.inline("both"))
    )


@job
def name_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count author and editor occurrences across train and test, flagging names frequent enough to be features."""
    papers = fill_missing(
        read_train_and_test(spark, input_dir, spread=True), {"editor": [UNKNOWN]}
    )
    names_by_role = melt(
        papers, {role: F.col(role) for role in MIN_NAME_COUNTS}, "role"
    )
    counts = item_counts(
        listings(names_by_role, "value", keep=["role"]), by=["role"]
    ).withColumnRenamed("item", "name")
    min_count = F.when(F.col("role") == "author", MIN_NAME_COUNTS["author"]).otherwise(
        MIN_NAME_COUNTS["editor"]
    )
    return counts.withColumn("frequent", F.col("n") >= min_count)


@job
def top_author_year_stats(
    spark: SparkSession, input_dir: str, *, authors: int = 100
) -> DataFrame:
    """Compute publication year statistics for the most frequent authors."""
    return describe_top_authors(
        author_years(read_train(spark, input_dir, spread=True)), authors
    )


def author_years(papers: DataFrame) -> DataFrame:
    """Count occurrences and records per year and author (`item`), materialized for reuse by all author statistics."""
    return materialize(
        item_counts(listings(papers, "author", keep=["year"]), by=["year"])
    )


def describe_top_authors(yearly_counts: DataFrame, authors: int) -> DataFrame:
    """Compute year statistics for the most frequent authors from `author_years`. A paper counts once per author."""
    top_authors = most_frequent(
        yearly_counts.groupBy("item").agg(F.sum("n").alias("n")), "item", authors
    )
    top_authors = materialize(
        top_authors.select("item", "rank", F.col("n").alias("listings"))
    )
    top_author_counts = yearly_counts.join(
        F.broadcast(top_authors), "item", "left_semi"
    )
    year_stats = Distribution.of(
        top_author_counts, "year", by=["item"], weight="n_records"
    ).describe()
    return top_authors.join(year_stats, "item", "left").select(
        F.col("item").alias("name"),
        "rank",
        "listings",
        F.coalesce("n", F.lit(0)).alias("n"),
        "mean",
        "std",
        F.col("min_value").cast("int").alias("min_year"),
        "q1",
        "median",
        "q3",
        F.col("max_value").cast("int").alias("max_year"),
    )
