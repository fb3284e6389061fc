"""Exact near-duplicate detection and similarity joins using the Jaccard similarity of word shingles.

Documents with identical shingle sets are represented by their smallest key, and `group_matrix`
finds the similar pairs among those representatives. Shingles are compared by their 64-bit hashes.
The texts are scanned three times, so the input should be a materialized table.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearmark.llm.components import connected_components
from yearmark.llm.group_matrix import GroupJoin
from yearmark.llm.shingles import ShingledTexts
from yearmark.operators.lookup import Lookup


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their `words`-word shingle sets is at least `threshold`.

    Groups are limited to about `group_members` sets or `group_shingles` shingles, whichever is reached first.
    """

    words: int = 5
    threshold: float = 0.75
    group_members: int = 256
    group_shingles: int = 262_144

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def shingle(self, docs: DataFrame, key: str, text: str) -> ShingledTexts:
        return ShingledTexts(
            docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")),
            self.words,
        )

    def links(self, corpus: ShingledTexts, every_link: bool) -> DataFrame:
        rational_threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return GroupJoin(
            rational_threshold, self.group_members, self.group_shingles, every_link
        ).links(corpus)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer `key`, `n_shingles` and `component_id`, the smallest key in its connected component.

    Null, empty and blank texts have no shingles and form singleton components. A row with a null key
    joins the component of an identical text, if any, and adds no edges. Duplicate rows get the same
    component; different texts that share a key may merge their components. Other columns are ignored.
    Texts are never truncated, and empty input produces empty output.

    Groups already known to be in the same component are not compared, which skips most pairs in a large
    near-duplicate cluster. Texts that consist of the same few phrases but do not match, such as filled-in
    templates, have no rare shingle to distinguish them, so nearly all their groups are compared pairwise.
    """
    corpus = similarity.shingle(docs, key, text)
    components = connected_components(
        similarity.links(corpus, every_link=False)
    ).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    set_components = corpus.sets.join(components, "id", "left").withColumn(
        "component", component
    )
    duplicate_sets = set_components.filter("copies > 1 or component <> id").select(
        "set", "component", "copies"
    )
    return (
        Lookup.of(duplicate_sets, "set", uses="copies")
        .attach(corpus.rows, "component", how="left")
        .select(
            F.col("id").alias(key),
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
        )
    )


def similarity_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar representative pairs as (left, right, similarity), and each row's (`key`, representative).

    A representative is the smallest key with a given shingle set; rows without shingles have none.
    Prefer `near_duplicate_classes` unless the pairs are needed, as their number is quadratic in cluster size.
    """
    corpus = similarity.shingle(docs, key, text)
    similar_pairs = similarity.links(corpus, every_link=True).distinct()
    members = corpus.rows.join(
        corpus.sets.select("set", F.col("id").alias("representative")), "set", "left"
    )
    return similar_pairs, members.select(F.col("id").alias(key), "representative")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per component, the one with the smallest key, with all its columns. Rows with a null key are kept."""
    rows = docs.select(
        F.col(key).cast("long").alias("id"),
        F.col(text).alias("text"),
        F.struct("*").alias("row"),
    )
    components = near_duplicate_classes(rows, similarity, key="id").filter(
        "id is not null"
    )
    key_stats = components.groupBy("id").agg(
        F.expr("bool_or(id = component_id) as stays"), F.count("*").alias("n")
    )
    duplicate_lookup = Lookup.of(key_stats.filter("not stays or n > 1"), "id", uses="n")
    unique_df = (
        duplicate_lookup.attach(rows.drop("text"), "stays", how="left")
        .filter("stays is null")
        .select("row.*")
    )
    repeated_keys = Lookup.of(duplicate_lookup.table.filter("stays"), "id", uses="n")
    return (
        unique_df.union(
            repeated_keys.attach(rows).dropDuplicates(["id", "text"]).select("row.*")
        )
        if repeated_keys.n_keys
        else unique_df
    )
