"""Steps shared by all modelling jobs: split, encode, fit, validate and score."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.evaluation.holdout import Holdout
from yearmark.features.blocks import Block
from yearmark.features.featurizer import Encoder, Featurizer
from yearmark.functions.numeric import double
from yearmark.operators.relational import union_tagged
from yearmark.operators.splits import HoldoutCutoff, draw_holdout
from yearmark.plans.feature_sets import (
    KEY,
    fit_final_encoder,
    fit_standard_encoder,
    read_train_papers,
)
from yearmark.runtime import materialize, run_concurrently
from yearmark.sources.outputs import Output
from yearmark.sources.tables import RECORD_COLUMNS

Writer = Callable[[Output, DataFrame], None]


@dataclass(frozen=True)
class Split:
    """A reproducible split that holds out a fraction (`share`) of the papers, optionally stratified by year."""

    share: float
    seed: int
    stratified: bool = False

    def draw(self, papers: DataFrame) -> HoldoutCutoff:
        return draw_holdout(
            papers,
            "paper_id",
            self.share,
            self.seed,
            "year" if self.stratified else None,
        )

    def mark(self, papers: DataFrame) -> DataFrame:
        return self.draw(papers).mark(papers)


RANDOM_HOLDOUT_20 = Split(0.2, seed=42)
STRATIFIED_HOLDOUT_20 = Split(0.2, seed=0, stratified=True)
STRATIFIED_HOLDOUT_25 = Split(0.25, seed=123, stratified=True)


def select_labelled(papers: DataFrame) -> DataFrame:
    """Filter to papers with a non-null year and add the year as the `label` column."""
    return papers.filter(F.col("year").isNotNull()).withColumn(
        "label", F.col("year").cast("double")
    )


def encode_labelled(encoder: Model, papers: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode labelled papers as feature vectors, sorted within partitions so that seeded fits are reproducible."""
    encoded = encoder.transform(papers).select(
        "paper_id", "year", "label", *extra_cols, "features"
    )
    return encoded.sortWithinPartitions("paper_id")


@dataclass(frozen=True)
class Experiment:
    """A fitted encoder and the train/holdout split of the labelled papers it encoded."""

    encoder: Encoder
    holdout: Holdout

    @classmethod
    def standard(
        cls, spark: SparkSession, input_dir: str, split: Split = RANDOM_HOLDOUT_20
    ) -> "Experiment":
        return cls.of(
            read_train_papers(spark, input_dir),
            lambda: fit_standard_encoder(spark, input_dir),
            split,
        )

    @classmethod
    def final(
        cls, spark: SparkSession, input_dir: str, split: Split = STRATIFIED_HOLDOUT_20
    ) -> "Experiment":
        return cls.of(
            read_train_papers(spark, input_dir),
            lambda: fit_final_encoder(spark, input_dir),
            split,
        )

    @classmethod
    def of(
        cls,
        papers: DataFrame,
        fit_encoder: Callable[[], Encoder],
        split: Split,
        *extra_cols: str
    ) -> "Experiment":
        """Fit the encoder and compute the split concurrently. The encoder must not depend on the split."""
        encoder, split_papers = run_concurrently(
            papers.sparkSession,
            fit_encoder,
            lambda: split.mark(select_labelled(papers)),
        )
        return cls(
            encoder,
            Holdout.of(encode_labelled(encoder, split_papers, *extra_cols, "held_out")),
        )

    @classmethod
    def without_leakage(
        cls, papers: DataFrame, blocks: Sequence[Block], split: Split
    ) -> "Experiment":
        """Build an experiment with vocabularies and weights fitted on the training split only."""
        split_papers = split.mark(select_labelled(papers))
        encoder = Featurizer(blocks, KEY).fit(split_papers.filter(~F.col("held_out")))
        return cls(
            encoder, Holdout.of(encode_labelled(encoder, split_papers, "held_out"))
        )

    @property
    def spark(self) -> SparkSession:
        return self.holdout.rows.sparkSession

    @property
    def catalog(self) -> DataFrame:
        return self.encoder.catalog(self.spark)

    def fit(self, estimator: Estimator) -> Model:
        return estimator.fit(self.holdout.fitted)

    def validate(self, model: Model) -> tuple[DataFrame, float | None]:
        """Return all labelled papers with `predicted` and holdout `mae` columns, plus the MAE as a scalar."""
        scored, mae = self.holdout.score(model)
        return (
            with_metrics(
                scored.drop("label").withColumnRenamed("prediction", "predicted"),
                mae=mae,
            ),
            mae,
        )

    def predict(self, model: Model, papers: DataFrame) -> DataFrame:
        return predict(PipelineModel([self.encoder, model]), papers)

    def deliver(
        self,
        model: Model,
        papers: DataFrame,
        output: Output,
        writer: Writer,
        refitted_model: Model | None = None,
    ) -> DataFrame:
        """Report the holdout MAE, write predictions for `papers`, and return the combined train and test rows.

        Predictions for `papers` come from `refitted_model` if it is provided.
        """
        (validated, mae), predicted, baseline_mae = run_concurrently(
            self.spark,
            lambda: self.validate(model),
            lambda: self.predict(refitted_model or model, papers),
            lambda: self.holdout.baseline_mae,
        )
        output.report(mae=mae, baseline_mae=baseline_mae)
        writer(output, predicted)
        return with_test_rows(validated, predicted, mae=mae)


def fit_pipeline(
    papers: DataFrame,
    blocks: Sequence[Block],
    estimator: Estimator,
    key_cols: Sequence[str] = KEY,
) -> PipelineModel:
    """Fit the featurizer and estimator as a single pipeline on all labelled papers."""
    return Pipeline(stages=[Featurizer(blocks, key_cols), estimator]).fit(
        select_labelled(papers)
    )


def predict(pipeline: PipelineModel, papers: DataFrame) -> DataFrame:
    """Return full records with the predicted `year`, materialized so that sorting does not recompute predictions."""
    scored = pipeline.transform(papers)
    return materialize(
        scored.select("paper_id", *RECORD_COLUMNS, F.col("prediction").alias("year"))
    )


def write_years(output: Output, predicted: DataFrame) -> None:
    """Write only the paper IDs and unrounded predicted years as JSON, sorted by ID."""
    output.write_json("predictions", predicted.select("paper_id", "year"), order_by=KEY)


def write_records(
    output: Output, predicted: DataFrame, name: str = "scored_records"
) -> None:
    """Write the full scored records as JSON, sorted by ID."""
    output.write_json(name, predicted, order_by=KEY)


def with_test_rows(
    validated: DataFrame, predicted: DataFrame, **figures: float | None
) -> DataFrame:
    """Union the scored train and test rows, tagged by `origin`, and add each metric as a constant column."""
    test_df = predicted.select("paper_id", F.col("year").alias("predicted"))
    if "held_out" in validated.columns:
        test_df = test_df.withColumn("held_out", F.lit(False))
    return with_metrics(union_tagged(train=validated, test=test_df), **figures)


def with_metrics(df: DataFrame, **figures: float | None) -> DataFrame:
    """Add each dataset-level metric as a constant column."""
    return df.withColumns({name: double(value) for name, value in figures.items()})


def rank_by_error(
    errors: dict[str, float | None],
) -> list[tuple[str, float | None, int]]:
    """Return (name, error, rank) tuples by ascending error, with missing errors last and ties broken by name."""
    sorted_names = sorted(
        errors, key=lambda name: (errors[name] is None, errors[name], name)
    )
    return [(name, errors[name], rank) for rank, name in enumerate(sorted_names, 1)]
