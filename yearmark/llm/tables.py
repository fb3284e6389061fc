"""Readers for the corpus tables. Each table is a file or directory at `<input_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.sources import files
from yearmark.sources.tables import ROW_GROUP_BYTES

KEYS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "conversations": "conv_id",
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table. A single file that is too small to split is repartitioned to use all cores."""
    path = f"{input_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and files.size_in_bytes(spark, path) < ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, KEYS[name])
    return df


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return read_corpus_table(spark, input_dir, "documents")
