"""Derived columns and feature sets shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearmark.features.blocks import (
    Block,
    CategoryBlock,
    HashedTermsBlock,
    MultiHotBlock,
    NumericBlock,
    TermsBlock,
)
from yearmark.features.featurizer import Encoder, Featurizer
from yearmark.functions.lists import list_size
from yearmark.functions.text import mentions_year, text_length
from yearmark.sources.tables import (
    read_train_and_test,
    read_stop_words,
    read_test,
    read_train,
)

KEY = ("paper_id",)
KEY_WITH_ORIGIN = ("origin", "paper_id")
IN_TRAIN = "origin = 'train'"

# Fill values for a null publisher or editor list, and for a null abstract.
UNKNOWN = "Unknown"
NO_ABSTRACT = "no_abstract"

# Minimum number of occurrences for a name to become a feature in the main job.
MIN_NAME_COUNTS = {"author": 25, "editor": 5}

NUMERIC_FEATURES = ("author_count", "editor_count", "abstract_length")

ENTRYTYPE = CategoryBlock("entrytype")
PUBLISHER = CategoryBlock("publisher", fill=UNKNOWN)
AUTHOR_COUNT = NumericBlock("author_count")
PROLIFIC_AUTHORS = MultiHotBlock("author", min_count=50)
FREQUENT_AUTHORS = MultiHotBlock("author", min_count=MIN_NAME_COUNTS["author"])
FREQUENT_EDITORS = MultiHotBlock(
    "editor", min_count=MIN_NAME_COUNTS["editor"], fill=UNKNOWN
)

PUBLISHER_TITLE_COUNTS = (TermsBlock("publisher"), TermsBlock("title"))
PUBLISHER_TITLE_TFIDF = (TermsBlock("publisher", "tfidf"), TermsBlock("title", "tfidf"))
FULL_TEXT = (TermsBlock("title"), TermsBlock("abstract", "tfidf"))
HASHED_ABSTRACT = HashedTermsBlock("abstract", 1000)
# Uses the full title vocabulary, more authors than the standard set, and feature hashing for abstracts.
BROAD_BLOCKS = (
    ENTRYTYPE,
    PUBLISHER,
    MultiHotBlock("author", 20),
    AUTHOR_COUNT,
    TermsBlock("title"),
    HashedTermsBlock("abstract", 750),
)


def with_numeric_features(papers: DataFrame) -> DataFrame:
    """Add the numeric feature columns. Spark prunes any that a job does not use."""
    return papers.withColumns(
        {
            "author_count": list_size("author"),
            "editor_count": list_size("editor"),
            "abstract_length": text_length("abstract", fill=NO_ABSTRACT),
            "year_in_title": mentions_year("title"),
            "year_in_abstract": mentions_year("abstract"),
        }
    )


def read_train_papers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the training set and prepare it for encoding."""
    return with_numeric_features(read_train(spark, input_dir, spread=True))


def read_unlabelled_papers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the test set and prepare it for encoding."""
    return with_numeric_features(read_test(spark, input_dir, spread=True))


def read_all_papers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the train and test sets, tagged by `origin`, and prepare them for encoding."""
    return with_numeric_features(read_train_and_test(spark, input_dir, spread=True))


def title_terms(stop_words: Sequence[str]) -> TermsBlock:
    return TermsBlock("title", "tfidf", 500, stop_words)


def standard_blocks(stop_words: Sequence[str]) -> list[Block]:
    """Return the feature blocks used by most experiments."""
    return [
        ENTRYTYPE,
        PUBLISHER,
        PROLIFIC_AUTHORS,
        AUTHOR_COUNT,
        title_terms(stop_words),
        TermsBlock("abstract", "tfidf", 500, stop_words),
    ]


def final_title(stop_words: Sequence[str]) -> TermsBlock:
    return TermsBlock("title", "tfidf", 1000, stop_words, learn_where=IN_TRAIN)


def final_abstract(stop_words: Sequence[str]) -> TermsBlock:
    return TermsBlock(
        "abstract", "count", 1000, stop_words, fill=NO_ABSTRACT, learn_where=IN_TRAIN
    )


def final_blocks(stop_words: Sequence[str]) -> list[Block]:
    """Return the main job's nine blocks. Categories and names are fitted on train and test, terms on train only."""
    return [
        ENTRYTYPE,
        PUBLISHER,
        FREQUENT_AUTHORS,
        AUTHOR_COUNT,
        final_title(stop_words),
        final_abstract(stop_words),
        NumericBlock("abstract_length"),
        FREQUENT_EDITORS,
        NumericBlock("editor_count"),
    ]


def topic_terms(stop_words: Sequence[str]) -> TermsBlock:
    """Return a block of abstract terms filtered by minimum and maximum document frequency."""
    return TermsBlock("abstract", stop_words=stop_words, min_df=2, max_df_share=0.95)


def fit_standard_encoder(spark: SparkSession, input_dir: str) -> Encoder:
    """Fit the standard feature encoder on the full training set."""
    blocks = standard_blocks(read_stop_words(spark, input_dir))
    return Featurizer(blocks, KEY).fit(read_train_papers(spark, input_dir))


def fit_final_encoder(
    spark: SparkSession, input_dir: str, key_cols: Sequence[str] = KEY
) -> Encoder:
    """Fit the main job's feature encoder for rows identified by `key_cols`."""
    blocks = final_blocks(read_stop_words(spark, input_dir))
    return Featurizer(blocks, key_cols).fit(read_all_papers(spark, input_dir))
