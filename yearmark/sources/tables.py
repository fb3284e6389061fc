"""Readers for the input tables. Each is a file or directory at `<input_dir>/<name>.parquet` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.operators.relational import union_tagged
from yearmark.sources import files

RECORD_COLUMNS = ("entrytype", "title", "editor", "publisher", "author", "abstract")
LABELLED_COLUMNS = (
    "entrytype",
    "title",
    "editor",
    "year",
    "publisher",
    "author",
    "abstract",
)

COLUMN_TYPES = {
    "paper_id": "bigint",
    "arrival_id": "bigint",
    "file_id": "bigint",
    "sent_at": "timestamp",
    "entrytype": "string",
    "title": "string",
    "editor": "array<string>",
    "year": "int",
    "publisher": "string",
    "author": "array<string>",
    "abstract": "string",
    "file_name": "string",
    "body": "string",
    "word": "string",
}

TABLES = {
    "papers_train": ("paper_id", *LABELLED_COLUMNS),
    "papers_test": ("paper_id", *RECORD_COLUMNS),
    "paper_arrivals": ("arrival_id", "paper_id", "sent_at", *RECORD_COLUMNS),
    "record_files": ("file_id", "file_name", "body"),
    "stop_words": ("word",),
}

ROW_GROUP_BYTES = 128 << 20
MAX_STOP_WORDS = 100_000


def get_table_schema(name: str) -> str:
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in TABLES[name])


def read_table(
    spark: SparkSession, input_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set `spread` for jobs with expensive per-row work: a table too small to have one row group
    per core is then repartitioned by its key. Larger tables are not repartitioned.
    """
    path = f"{input_dir}/{name}.parquet"
    df = spark.read.schema(get_table_schema(name)).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if spread and files.size_in_bytes(spark, path) < parallelism * ROW_GROUP_BYTES:
        return df.repartition(parallelism, TABLES[name][0])
    return df


def read_train(spark: SparkSession, input_dir: str, spread: bool = False) -> DataFrame:
    """Read the labelled training records. A few may have a null year."""
    return read_table(spark, input_dir, "papers_train", spread)


def read_test(spark: SparkSession, input_dir: str, spread: bool = False) -> DataFrame:
    """Read the unlabelled records to score."""
    return read_table(spark, input_dir, "papers_test", spread)


def read_train_and_test(
    spark: SparkSession, input_dir: str, spread: bool = False
) -> DataFrame:
    """Union the train and test records. Their IDs can overlap, so the key is (origin, paper_id)."""
    return union_tagged(
        train=read_train(spark, input_dir, spread),
        test=read_test(spark, input_dir, spread),
    )


def read_stop_words(spark: SparkSession, input_dir: str) -> tuple[str, ...]:
    """Return the sorted stop words to exclude from vocabularies."""
    rows = (
        read_table(spark, input_dir, "stop_words").limit(MAX_STOP_WORDS + 1).collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop_words has more than {MAX_STOP_WORDS} rows")
    return tuple(sorted(row.word for row in rows))


def stream_table(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(get_table_schema(name)).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{input_dir}/{{{name}.parquet}}")
