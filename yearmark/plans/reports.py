"""Jobs that combine multiple data profiles into a single report keyed by (section, item)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.jobs import job
from yearmark.operators.distributions import Distribution, histogram, kernel_density
from yearmark.operators.ordering import with_rank
from yearmark.operators.profile import (
    frequency_buckets,
    most_frequent,
    null_profile,
    value_counts,
)
from yearmark.operators.relational import melt, union_tagged, select_tagged
from yearmark.plans.profiling import author_years, describe_top_authors
from yearmark.runtime import materialize, run_concurrently
from yearmark.sources.outputs import publish
from yearmark.sources.tables import (
    LABELLED_COLUMNS,
    RECORD_COLUMNS,
    read_test,
    read_train,
)

TOP_PUBLISHERS = 20
TOP_AUTHORS = 100
# Inclusive upper bounds of the author frequency buckets. A final, unbounded bucket holds higher counts.
AUTHOR_BUCKETS = (5, 20, 50, 100)


@job
def publication_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report null counts and year, publisher and author statistics for the training set.

    Writes each section, plus the source tables for the year, publisher and author charts.
    Everything except the null counts is derived from two count tables to avoid rescanning the input.
    """
    papers = read_train(spark, input_dir)
    publisher_counts, author_counts = run_concurrently(
        spark,
        lambda: materialize(
            papers.groupBy("publisher", "year").agg(F.count("*").alias("n"))
        ),
        lambda: author_years(read_train(spark, input_dir, spread=True)),
    )
    grouped_by_year = publisher_counts.filter(F.col("year").isNotNull()).groupBy(
        F.col("year").cast("string").alias("item")
    )
    non_null_publishers = publisher_counts.filter(
        F.col("publisher").isNotNull()
    ).withColumn("item", F.col("publisher"))
    author_stats = _aggregate_counts_and_mean_year(author_counts, records="n_records")
    sections = {
        "missing": _count_nulls(papers, LABELLED_COLUMNS),
        "year": grouped_by_year.agg(F.sum("n").alias("n")),
        "publisher": most_frequent(
            _aggregate_counts_and_mean_year(non_null_publishers, records="n"),
            "item",
            TOP_PUBLISHERS,
        ),
        "author": most_frequent(author_stats, "item", TOP_AUTHORS),
        "author_bucket": frequency_buckets(
            author_stats, AUTHOR_BUCKETS
        ).withColumnRenamed("bucket", "item"),
    }
    top_publisher_counts = non_null_publishers.join(
        F.broadcast(sections["publisher"]), "item", "left_semi"
    )

    with publish(spark, output_dir) as output:
        run_concurrently(
            spark,
            lambda: output.write_all(**sections),
            lambda: output.write(
                "year_summary",
                Distribution.of(publisher_counts, "year", weight="n").describe(),
            ),
            lambda: output.write(
                "year_histogram", histogram(publisher_counts, "year", 30, weight="n")
            ),
            lambda: output.write(
                "year_density", kernel_density(publisher_counts, "year", weight="n")
            ),
            lambda: output.write(
                "publisher_boxes",
                Distribution.of(
                    top_publisher_counts, "year", ["publisher"], "n"
                ).box_stats(),
            ),
            lambda: output.write(
                "author_years", describe_top_authors(author_counts, TOP_AUTHORS)
            ),
        )
    report = union_tagged("section", **{name: output.read(name) for name in sections})
    return report.select("section", "item", "n", "mean_year")


@job
def profile_test_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the test set before scoring: row count, null counts, entry types, publishers and authors."""
    papers = read_test(spark, input_dir)
    columns = {
        "entrytype": F.array("entrytype"),
        "publisher": F.array("publisher"),
        "author": F.col("author"),
    }
    values = melt(papers, columns, "column").select(
        "column", F.explode("value").alias("item")
    )
    counts = materialize(value_counts(values, "item", by=["column"]))
    distinct_counts = counts.agg(
        *[
            F.count_if(F.col("column") == name).alias(name)
            for name in ("publisher", "author")
        ]
    )
    with publish(spark, output_dir) as output:
        output.report(columns=dict(papers.dtypes))
        output.report_rows("first_records", papers.orderBy("paper_id"), first=5)
    return union_tagged(
        "section",
        size=papers.agg(F.lit("records").alias("item"), F.count("*").alias("n")),
        missing=_count_nulls(papers, RECORD_COLUMNS),
        entrytype=with_rank(
            select_tagged(counts, "entrytype", "column"), [F.col("n").desc(), "item"]
        ),
        distinct=distinct_counts.unpivot([], distinct_counts.columns, "item", "n"),
        publisher=most_frequent(
            select_tagged(counts, "publisher", "column"), "item", TOP_PUBLISHERS
        ),
        author=most_frequent(
            select_tagged(counts, "author", "column"), "item", TOP_AUTHORS
        ),
    )


def _count_nulls(papers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return null_profile(papers, columns).select(
        F.col("column_name").alias("item"), F.col("n_null").alias("n")
    )


def _aggregate_counts_and_mean_year(
    yearly_counts: DataFrame, records: str
) -> DataFrame:
    labelled_count = F.sum(F.when(F.col("year").isNotNull(), F.col(records)))
    mean_year = F.sum(F.col("year").cast("double") * F.col(records)) / labelled_count
    return yearly_counts.groupBy("item").agg(
        F.sum("n").alias("n"), mean_year.alias("mean_year")
    )
