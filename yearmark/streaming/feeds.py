"""Streaming jobs for incoming exports and the feed of papers to score, which may have duplicate or late messages."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.features.blocks import TermsBlock
from yearmark.features.featurizer import Featurizer
from yearmark.jobs import job
from yearmark.models.ridge import Ridge
from yearmark.operators.profile import null_profile
from yearmark.plans.experiments import fit_pipeline
from yearmark.plans.feature_sets import PUBLISHER_TITLE_COUNTS, read_train_papers
from yearmark.runtime import create_local_dataframe, new_scratch_dir
from yearmark.sources.exports import get_accepted_records, classify_exports
from yearmark.sources.outputs import RunHistory, publish, published
from yearmark.sources.tables import (
    RECORD_COLUMNS,
    read_stop_words,
    read_test,
    stream_table,
)
from yearmark.streaming.repeats import deduplicate_by_id
from yearmark.streaming.runner import append_stream, run_stream
from yearmark.streaming.upserts import UpsertTable, get_latest_per_key

SECONDS_PER_DAY = 86_400
MESSAGE_ORDER = ("sent_at", "arrival_id")


@job
def stream_json_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming exports into the typed record table exactly once.

    Rejected records are quarantined in the accepted=false partition, so they are committed with the accepted ones.
    """
    classified_df = classify_exports(stream_table(spark, input_dir, "record_files"))
    return get_accepted_records(
        append_stream(
            classified_df,
            output_dir or new_scratch_dir(spark),
            "records",
            every,
            ["accepted"],
        )
    )


@job
def stream_encode_titles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Encode incoming message titles as TF-IDF using the vocabulary fitted on the labelled papers."""
    output_dir = output_dir or new_scratch_dir(spark)

    def fit_encoder() -> PipelineModel:
        block = TermsBlock("title", "tfidf", 1000, read_stop_words(spark, input_dir))
        return PipelineModel(
            [
                Featurizer([block], ["arrival_id"]).fit(
                    read_train_papers(spark, input_dir)
                )
            ]
        )

    (encoder,) = _load_or_fit_pipeline(spark, output_dir, fit_encoder).stages
    messages_df = stream_table(spark, input_dir, "paper_arrivals").select(
        "arrival_id", "paper_id", "title"
    )
    entries_df = encoder.entries(
        deduplicate_by_id(messages_df, "arrival_id"), "arrival_id", "paper_id"
    )
    terms_df = entries_df.select(
        "arrival_id", "paper_id", F.col("item").alias("term"), "value"
    )
    return append_stream(terms_df, output_dir, "title_terms", every)


@job
def stream_score_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest prediction per paper: bootstrap from the unlabelled input, then upsert from the feed."""
    output_dir = output_dir or new_scratch_dir(spark)
    pipeline = _load_or_fit_pipeline(
        spark,
        output_dir,
        lambda: fit_pipeline(
            read_train_papers(spark, input_dir), PUBLISHER_TITLE_COUNTS, Ridge()
        ),
    )
    table = UpsertTable(spark, f"{output_dir}/predictions", "paper_id", MESSAGE_ORDER)

    def score_papers(df: DataFrame) -> DataFrame:
        return pipeline.transform(df).select(
            "paper_id", *MESSAGE_ORDER, F.col("prediction").alias("predicted")
        )

    if not table.layers:
        null_version_columns = {
            "sent_at": F.lit(None).cast("timestamp"),
            "arrival_id": F.lit(None).cast("bigint"),
        }
        table.upsert(
            score_papers(
                read_test(spark, input_dir, spread=True).withColumns(
                    null_version_columns
                )
            )
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            score_papers(get_latest_per_key(batch_df, "paper_id", MESSAGE_ORDER))
        )

    messages_df = stream_table(spark, input_dir, "paper_arrivals").select(
        "paper_id", *MESSAGE_ORDER, "publisher", "title"
    )
    run_stream(messages_df.writeStream.foreachBatch(upsert_batch), output_dir, every)
    return table.read().select("paper_id", "arrival_id", "predicted")


@job
def stream_missing_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Monitor the feed's null rate per column and UTC date of `sent_at`."""
    output_dir = output_dir or new_scratch_dir(spark)
    sent_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("sent_at") / SECONDS_PER_DAY).cast("int")
    )
    # The profile only counts nulls, so shuffle presence flags instead of the full values.
    presence_flags = [
        F.when(F.col(name).isNotNull(), True).alias(name) for name in RECORD_COLUMNS
    ]
    messages_df = stream_table(spark, input_dir, "paper_arrivals").select(
        "arrival_id", sent_day.alias("sent_day"), *presence_flags
    )
    profile_df = null_profile(
        deduplicate_by_id(messages_df, "arrival_id"), RECORD_COLUMNS, by=["sent_day"]
    ).select(
        "sent_day",
        "column_name",
        F.col("n_rows").alias("n_messages"),
        "n_null",
        "null_share",
    )
    history = RunHistory(spark, f"{output_dir}/profile")

    def publish_profile(batch_df: DataFrame, _: int) -> None:
        with history.publish() as output:
            output.write("profile", batch_df)

    run_stream(
        profile_df.writeStream.outputMode("complete").foreachBatch(publish_profile),
        output_dir,
        every,
    )
    return (
        history.current.read("profile")
        if history.current
        else create_local_dataframe(spark, [], profile_df.schema.toDDL())
    )


def _load_or_fit_pipeline(
    spark: SparkSession, output_dir: str, fit_fn: Callable[[], PipelineModel]
) -> PipelineModel:
    """Fit and save a pipeline on the first run. Load it on restart, even if the training data has changed."""
    published_run = published(spark, f"{output_dir}/model")
    if published_run:
        return published_run.load_pipeline("pipeline")
    pipeline = fit_fn()
    with publish(spark, f"{output_dir}/model") as output:
        output.save_pipeline("pipeline", pipeline)
    return pipeline
