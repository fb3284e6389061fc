"""Jobs that ingest JSON exports and convert records between formats."""

import posixpath

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearmark.features.blocks import TermsBlock
from yearmark.jobs import job
from yearmark.models.baselines import Mean
from yearmark.models.ridge import Ridge
from yearmark.operators.ordering import running_totals
from yearmark.operators.relational import (
    blank_missing,
    fill_missing,
    union_tagged,
    union_all,
    select_tagged,
)
from yearmark.plans.experiments import (
    fit_pipeline,
    select_labelled,
    write_records,
    write_years,
)
from yearmark.plans.feature_sets import KEY_WITH_ORIGIN, NO_ABSTRACT, UNKNOWN
from yearmark.runtime import (
    create_local_dataframe,
    materialize,
    materialize_with_aggregates,
    run_concurrently,
)
from yearmark.sources.arrays import classify_large_files
from yearmark.sources.exports import (
    HIDDEN_FILE,
    UNKNOWN_ORIGIN,
    get_accepted_records,
    get_quarantined_records,
    read_export_files,
    classify_exports,
    get_unvalidated_records,
    validate_files,
)
from yearmark.sources.lines import read_json_lines
from yearmark.sources.outputs import Output, publish
from yearmark.sources.tables import (
    LABELLED_COLUMNS,
    TABLES,
    read_train_and_test,
    read_table,
    read_test,
    read_train,
)

RECORD_KEY = ("file_id", "record_no")
RECORDS_PER_SEGMENT = 4096


@job
def validate_json_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each export file can be parsed, and count its valid, missing and invalid years."""
    return validate_files(_read_record_files(spark, input_dir))


@job
def read_json_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed table, quarantining unreadable files and records with invalid years.

    Writes `records` in one pass. The accepted=false partition holds quarantined rows and their rejection reasons.
    """
    with publish(spark, output_dir) as output:
        output.write(
            "records",
            classify_exports(_read_record_files(spark, input_dir)),
            partition_by=["accepted"],
        )
    return get_accepted_records(output.read("records"))


@job
def rejected_json_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """List quarantined files and records with their rejection reasons so they can be fixed."""
    rejected = get_quarantined_records(
        classify_exports(_read_record_files(spark, input_dir))
    )
    return rejected.select("file_id", "file_name", "record_no", "reason", "year_text")


@job
def read_json_blank_filled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the exports, replacing nulls with empty values and keeping the year as a string."""
    return blank_missing(
        get_unvalidated_records(classify_exports(_read_record_files(spark, input_dir)))
    )


@job
def predict_from_json_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Fit a ridge model on title terms from the raw exports and score the records without a year."""
    with publish(spark, output_dir) as output:
        classified = materialize(classify_exports(_read_record_files(spark, input_dir)))
        records = get_accepted_records(classified).select(*RECORD_KEY, "title", "year")
        pipeline, _ = run_concurrently(
            spark,
            lambda: fit_pipeline(records, [TermsBlock("title")], ridge, RECORD_KEY),
            lambda: output.write("quarantine", get_quarantined_records(classified)),
        )
        scored = pipeline.transform(records.filter(F.col("year").isNull()))
        predictions = materialize(
            scored.select(*RECORD_KEY, F.col("prediction").alias("year"))
        )
        output.write_json("predictions", predictions, order_by=RECORD_KEY)
    return output.read("predictions")


@job
def import_json_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    whole_file_bytes: int = 16 << 20,
) -> DataFrame:
    """Import a directory of JSON array files, of any number and size, into the tables used by downstream jobs.

    Each file name must start with its origin, 'train' or 'test'. Within each origin, accepted records get
    consecutive IDs from 0, ordered by path and then by position in the file. A `.json` file larger than
    `whole_file_bytes` is split across tasks, which does not affect the result. Writes `papers_train`,
    `papers_test`, Spark's English `stop_words`, and a `quarantine` table of rejected files and records.
    Returns the union of the written train and test tables.
    """
    origin = F.regexp_extract("file_name", r"/(train|test)[^/]*\z", 1)
    is_large = F.col("file_name").endswith(".json") & (
        F.col("file_size") > whole_file_bytes
    )
    exports, file_counts = materialize_with_aggregates(
        read_export_files(spark, input_dir, is_large), large=F.count_if(is_large)
    )
    skip_reason = F.when(F.col("hidden"), HIDDEN_FILE).when(
        origin == "", UNKNOWN_ORIGIN
    )
    classified = materialize(
        classify_exports(exports.filter(skip_reason.isNull() & ~is_large))
    )
    if file_counts["large"]:
        classified = classified.unionByName(
            classify_large_files(spark, input_dir, is_large & (origin != ""))
        )
    classified = classified.withColumns(
        {"record_no": F.col("record_no").cast("bigint"), "origin": origin}
    )
    skipped_files = exports.filter(skip_reason.isNotNull()).select(
        "file_id", "file_name", skip_reason.alias("reason")
    )

    accepted = classified.filter("accepted").withColumn(
        "segment", F.expr(f"record_no div {RECORDS_PER_SEGMENT}")
    )
    segment_key = ["origin", "file_name", "segment"]
    offsets = running_totals(
        accepted.groupBy(*segment_key).count(),
        segment_key[1:],
        F.col("count"),
        by=["origin"],
    )
    row_index = (
        F.row_number().over(Window.partitionBy(*segment_key).orderBy("record_no")) - 1
    )
    papers = accepted.join(offsets, segment_key).withColumn(
        "paper_id", F.col("_before") + row_index
    )
    output = _publish_inputs(
        papers,
        union_all([get_quarantined_records(classified), skipped_files]),
        output_dir,
    )
    return union_tagged(
        train=output.read("papers_train"), test=output.read("papers_test")
    )


@job
def import_json_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train: str = "train.jsonl",
    test: str = "test.jsonl",
) -> DataFrame:
    """Import two JSON Lines files of any size, each split across tasks, into the tables used by downstream jobs.

    `train` and `test` are relative to `input_dir` unless they are absolute paths or URIs. Writes `papers_train`,
    `papers_test`, Spark's English `stop_words`, and a `quarantine` table with each rejected line's text, number and
    reason. Returns every line with its number and status; accepted lines also include their `paper_id` and record.
    """
    file_names = {"train": train, "test": test}
    paths = {
        origin: name if ":/" in name else posixpath.join(input_dir, name)
        for origin, name in file_names.items()
    }
    accepted, rejected = read_json_lines(spark, paths)
    papers = accepted.withColumn(
        "year", F.when(F.col("origin") == "train", F.col("year"))
    )
    _publish_inputs(papers, rejected.withColumnRenamed("status", "reason"), output_dir)
    return union_all([papers, rejected.drop("text")])


@job
def union_train_test(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union train and test with the main job's fill values, partitioned by origin so each can be read separately."""
    fill_values = {"publisher": UNKNOWN, "abstract": NO_ABSTRACT, "editor": [UNKNOWN]}
    papers = fill_missing(read_train_and_test(spark, input_dir), fill_values).select(
        *KEY_WITH_ORIGIN, *LABELLED_COLUMNS
    )
    with publish(spark, output_dir) as output:
        output.write("papers", papers, partition_by=["origin"])
    return output.read("papers")


@job
def write_scored_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with the mean-year baseline, write the records as JSON and read them back."""
    model = Mean().fit(select_labelled(read_train(spark, input_dir)))
    scored = model.transform(read_test(spark, input_dir)).withColumnRenamed(
        "prediction", "year"
    )
    with publish(spark, output_dir) as output:
        run_concurrently(
            spark,
            lambda: write_records(output, scored),
            lambda: write_years(output, scored),
        )
    return output.read("scored_records")


def _publish_inputs(
    papers: DataFrame, quarantine: DataFrame, output_dir: str | None
) -> Output:
    spark = papers.sparkSession
    stop_words = sorted(set(StopWordsRemover.loadDefaultStopWords("english")))
    with publish(spark, output_dir) as output:
        output.write_all(
            papers_train=select_tagged(papers, "train").select(*TABLES["papers_train"]),
            papers_test=select_tagged(papers, "test").select(*TABLES["papers_test"]),
            stop_words=create_local_dataframe(spark, zip(stop_words), "word string"),
            quarantine=quarantine,
        )
        output.report(
            rows={name: output.read(name).count() for name in sorted(output.tables)}
        )
    return output


def _read_record_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "record_files", spread=True)
