"""Jobs that encode a paper's categorical, name list and numeric columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.features.bins import UniformBins
from yearmark.features.blocks import MultiHotBlock
from yearmark.features.featurizer import Featurizer
from yearmark.functions.lists import joined
from yearmark.jobs import job
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import running_totals
from yearmark.operators.relational import melt, select_tagged
from yearmark.plans.feature_sets import (
    ENTRYTYPE,
    FREQUENT_AUTHORS,
    FREQUENT_EDITORS,
    KEY,
    KEY_WITH_ORIGIN,
    NUMERIC_FEATURES,
    PUBLISHER,
    read_all_papers,
    read_train_papers,
    with_numeric_features,
)
from yearmark.sources.tables import RECORD_COLUMNS, read_train_and_test

ENTRY_TYPES = ("article", "inproceedings", "proceedings")


@job
def record_scalar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive list sizes, abstract length, year mentions, author count by entry type and concatenated author names."""
    interactions = [
        F.when(F.col("entrytype") == entry_type, F.col("author_count"))
        .otherwise(0)
        .alias(f"authors_{entry_type}")
        for entry_type in ENTRY_TYPES
    ]
    return read_all_papers(spark, input_dir).select(
        *KEY_WITH_ORIGIN,
        *NUMERIC_FEATURES,
        "year_in_title",
        "year_in_abstract",
        *interactions,
        joined("author").alias("author_text"),
    )


@job
def one_hot_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode entry type and publisher, with vocabularies fitted on the combined train and test sets."""
    papers = read_all_papers(spark, input_dir)
    encoder = Featurizer([ENTRYTYPE, PUBLISHER], KEY_WITH_ORIGIN).fit(papers)
    block_structs = {
        part.block.name: F.struct(
            F.col(part.cells).alias("cells"), F.lit(part.vocabulary.size).alias("width")
        )
        for part in encoder.parts
    }
    per_block = melt(
        encoder.with_cells(papers), block_structs, "block", KEY_WITH_ORIGIN
    )
    return per_block.select(
        *KEY_WITH_ORIGIN, "block", "value.width", F.inline("value.cells")
    ).select(
        *KEY_WITH_ORIGIN,
        "block",
        F.concat_ws("_", "block", "item").alias("feature"),
        "slot",
        "width",
    )


@job
def one_hot_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode the untokenized values of all six training columns into a single 64-bit index space.

    Only distinct values are sorted. The slot lookup uses a digest as the join key to avoid shuffling the full text.
    """
    values = melt_record_values(read_train_papers(spark, input_dir), *KEY)
    digest = value_digest()
    sort_keys = [F.array_position(F.lit(list(RECORD_COLUMNS)), F.col("block")), "value"]
    indexed_values = running_totals(
        values.groupBy("block", "value").count(), sort_keys, F.lit(1)
    )
    slot_lookup = Lookup.of(
        indexed_values.select(digest, "count", F.col("_before").alias("slot")),
        "digest",
        uses="count",
    )
    return slot_lookup.attach(values.select(*KEY, "block", digest), "slot").drop(
        "digest"
    )


@job
def entrytype_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum each entry type's indicator by origin, to check that train and test contain the same entry types."""
    papers = read_train_and_test(spark, input_dir)
    indicators = (
        Featurizer([ENTRYTYPE], KEY_WITH_ORIGIN).fit(papers).entries(papers, "origin")
    )
    return indicators.groupBy("origin", "item", "slot").agg(
        F.sum("value").cast("bigint").alias("total")
    )


@job
def author_indicators(
    spark: SparkSession, input_dir: str, *, authors: MultiHotBlock = FREQUENT_AUTHORS
) -> DataFrame:
    """Multi-hot encode each author list over the frequent authors."""
    return _name_indicators(read_all_papers(spark, input_dir), authors)


@job
def editor_indicators(
    spark: SparkSession, input_dir: str, *, editors: MultiHotBlock = FREQUENT_EDITORS
) -> DataFrame:
    """Multi-hot encode each editor list over the frequent editors; a null list gets its own indicator."""
    return _name_indicators(read_all_papers(spark, input_dir), editors)


@job
def uniform_bins(spark: SparkSession, input_dir: str, *, bins: int = 20) -> DataFrame:
    """Discretize every paper's numeric features into equal-width bins over the training range."""
    papers = with_numeric_features(read_train_and_test(spark, input_dir))
    binned = (
        UniformBins(NUMERIC_FEATURES, bins)
        .fit(select_tagged(papers, "train"))
        .transform(papers)
    )
    bin_structs = {
        name: F.struct(F.col(name).alias("value"), F.col(f"{name}_bin").alias("bin"))
        for name in NUMERIC_FEATURES
    }
    return melt(binned, bin_structs, "feature", KEY_WITH_ORIGIN).select(
        *KEY_WITH_ORIGIN, "feature", "value.*"
    )


def melt_record_values(papers: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the record columns to (`id_cols`..., block, value), concatenating lists and replacing nulls with ''."""
    return melt(
        papers, {column: joined(column) for column in RECORD_COLUMNS}, "block", id_cols
    )


def value_digest() -> Column:
    """Hash a `melt_record_values` row's block and value into a fixed-size `digest` to shuffle instead of the text."""
    return F.unhex(F.sha2(F.concat_ws(":", "block", "value"), 256)).alias("digest")


def _name_indicators(papers: DataFrame, block: MultiHotBlock) -> DataFrame:
    encoder = Featurizer([block], KEY_WITH_ORIGIN).fit(papers)
    cells = F.col(encoder.part(block.name).cells)
    return encoder.with_cells(papers).select(
        *KEY_WITH_ORIGIN,
        cells["item"].alias("names"),
        cells["slot"].alias("slots"),
        F.lit(encoder.width).alias("width"),
    )
