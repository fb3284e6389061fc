"""Approximate aggregation jobs that accept a stated error bound in exchange for a fixed-size shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.functions.text import terms
from yearmark.jobs import job
from yearmark.operators.relational import melt
from yearmark.operators.sketches import (
    approx_distinct,
    approx_most_frequent,
    approx_percentiles,
)
from yearmark.plans.feature_sets import NO_ABSTRACT, read_all_papers, read_train_papers
from yearmark.runtime import create_local_dataframe
from yearmark.sources.tables import read_stop_words


@job
def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of publishers, authors, editors and terms, to size the feature space before encoding."""
    measures = {
        "publishers": F.array("publisher"),
        "authors": F.col("author"),
        "editors": F.col("editor"),
        "title_terms": terms("title"),
        "abstract_terms": terms("abstract"),
    }
    melted = melt(
        read_all_papers(spark, input_dir), measures, "measure", keep=["origin"]
    )
    # Add one null row per origin and measure so that empty groups are reported as 0.
    placeholder_rows = [
        (origin, measure, None) for origin in ("train", "test") for measure in measures
    ]
    values = melted.withColumn("value", F.explode("value")).unionByName(
        create_local_dataframe(
            spark, placeholder_rows, "origin string, measure string, value string"
        )
    )
    estimates = approx_distinct(values, "value", by=["measure"], across="origin")
    return estimates.fillna({"origin": "both"}).select("origin", "measure", "estimate")


@job
def approx_publisher_quartiles(
    spark: SparkSession, input_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the quartiles of year and abstract length for every publisher."""
    papers = read_train_papers(spark, input_dir).filter(F.col("publisher").isNotNull())
    values = melt(
        papers,
        {name: F.col(name) for name in ("year", "abstract_length")},
        "measure",
        keep=["publisher"],
    )
    return approx_percentiles(
        values, "value", ["publisher", "measure"], [25, 50, 75], accuracy
    )


@job
def approx_top_terms(
    spark: SparkSession, input_dir: str, *, size: int = 1000, error: float = 1e-5
) -> DataFrame:
    """Estimate the most frequent abstract terms when the vocabulary is too large to count exactly."""
    text = F.coalesce("abstract", F.lit(NO_ABSTRACT))
    occurrences = read_train_papers(spark, input_dir).select(
        F.explode(terms(text)).alias("term")
    )
    filtered_terms = occurrences.filter(
        ~F.col("term").isin(*read_stop_words(spark, input_dir))
    )
    return approx_most_frequent(filtered_terms, "term", size, error)
