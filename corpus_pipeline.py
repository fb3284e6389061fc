"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
including any extra ones. Every stage processes texts without truncation and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.llm.bpe import BytePairCodec
from yearmark.llm.credentials import redact_credentials
from yearmark.llm.jaccard import drop_near_duplicates
from yearmark.llm.jobs import (
    BPE_TOKENIZER,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    resolve_tokenizer_path,
)
from yearmark.llm.mixing import round_robin_weights, mix_sources
from yearmark.llm.tables import read_documents
from yearmark.runtime import new_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest doc_id. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped; a null text keeps its original `n_chars`."""
    return redact_credentials(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its ID, to match the source weights.

    Texts with no words are dropped. Duplicate rows are all sampled the same number of times.
    """
    return mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with the `token_ids`, `n_tokens` and `decoded` columns. A null text yields no tokens."""
    return (
        BytePairCodec.from_file(resolve_tokenizer_path(BPE_TOKENIZER))
        .round_trip(docs)
        .drop("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate Parquet to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_dir(spark)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
