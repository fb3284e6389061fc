"""Learn vocabularies of categories, names or terms, and use them to encode rows.

Items are indexed from 0 in code point order. Small vocabularies are inlined in the query plan
and applied without a shuffle. Those that exceed the inline limits stay distributed and are joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.features.mllib import build_count_vectorizer
from yearmark.functions.lists import constant_array, let, tally
from yearmark.functions.sparse import cell, empty_cells, width_metadata
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import with_rank
from yearmark.operators.relational import union_all
from yearmark.runtime import Limit, create_local_dataframe, materialize_with_aggregates

TABLE_SCHEMA = "slot int, item string, occurrences bigint, df bigint, weight double"


@dataclass(frozen=True)
class VocabularyRule:
    """Criteria for building a vocabulary from the `items` of the rows matching `where`.

    `min_count` and `max_size` use total occurrences, with ties broken by ascending item. `min_df` and
    `max_df_share` use document frequency. `idf` enables inverse document frequency weighting.
    With `binary`, each item is counted at most once per row during encoding.
    """

    items: Column
    where: str = "true"
    exclude: Sequence[str] = ()
    min_count: int = 1
    max_size: int | None = None
    min_df: int = 1
    max_df_share: float = 1.0
    idf: bool = False
    binary: bool = False

    @property
    def counts_rows(self) -> bool:
        return self.idf or self.min_df > 1 or self.max_df_share < 1


@dataclass(frozen=True)
class InlineVocabulary:
    """A vocabulary within the inline limit, stored as (item, occurrences, df, weight) tuples in slot order."""

    entries: tuple[tuple, ...]

    @classmethod
    def of(cls, items: Sequence[str]) -> "InlineVocabulary":
        """Create an unweighted vocabulary from `items`, preserving their order."""
        return cls(tuple((item, None, None, 1.0) for item in items))

    @property
    def size(self) -> int:
        return len(self.entries)

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark,
            [(slot, *entry) for slot, entry in enumerate(self.entries)],
            TABLE_SCHEMA,
        )

    def with_cells(
        self, df: DataFrame, rule: VocabularyRule, output_col: str, named: bool
    ) -> DataFrame:
        """Add the weighted counts of each row's in-vocabulary items as cells in slot order."""
        if not self.entries:
            return df.withColumn(output_col, empty_cells())
        names, _, _, weights = zip(*self.entries)

        def to_cell(slot: Column, count: Column) -> Column:
            name = constant_array(names, "string")[slot] if named else F.lit("")
            return cell(
                slot,
                name,
                count * constant_array(weights, "double")[slot] if rule.idf else count,
            )

        cells = let(
            F.unwrap_udt("_counts"),
            lambda counts: F.zip_with(counts["indices"], counts["values"], to_cell),
        )
        return self._with_counts(df, rule).select(*df.columns, cells.alias(output_col))

    def with_vector(
        self, df: DataFrame, rule: VocabularyRule, output_col: str, normalize: bool
    ) -> DataFrame:
        """Add the weighted item counts as an MLlib vector, optionally L2-normalized."""
        encoded_df = self._with_counts(df, rule)
        vector_col = "_counts"
        if rule.idf:
            weights = Vectors.dense([weight for *_, weight in self.entries])
            idf_scaler = ElementwiseProduct(
                scalingVec=weights, inputCol=vector_col, outputCol="_weighted"
            )
            encoded_df = idf_scaler.transform(encoded_df)
            vector_col = "_weighted"
        if normalize:
            encoded_df = Normalizer(inputCol=vector_col, outputCol="_scaled").transform(
                encoded_df
            )
            vector_col = "_scaled"
        return encoded_df.select(
            *df.columns,
            F.col(vector_col).alias(output_col, metadata=width_metadata(self.size)),
        )

    def _with_counts(self, df: DataFrame, rule: VocabularyRule) -> DataFrame:
        vectorizer = build_count_vectorizer(
            df.sparkSession,
            [item for item, *_ in self.entries],
            "_items",
            "_counts",
            rule.binary,
        )
        return vectorizer.transform(df.withColumn("_items", rule.items))


@dataclass(frozen=True)
class DistributedVocabulary:
    """A vocabulary of any size, backed by a lookup table. Items are counted per row before the shuffle."""

    lookup: Lookup

    @property
    def size(self) -> int:
        return self.lookup.n_keys

    def table(self, spark: SparkSession) -> DataFrame:
        return self.lookup.table.select("slot", "item", "occurrences", "df", "weight")

    def cells_by_key(
        self,
        df: DataFrame,
        rule: VocabularyRule,
        keys: Sequence[str],
        output_col: str,
        named: bool,
    ) -> DataFrame:
        """Return the keys and cells (weighted counts in slot order) of each row with in-vocabulary items."""
        matched_df = self.lookup.attach(
            df.select(*keys, F.inline(tally(rule.items))), "slot", "weight"
        )
        value = F.col("weight") if rule.binary else F.col("n") * F.col("weight")
        cells = cell(F.col("slot"), F.col("item") if named else F.lit(""), value)
        return matched_df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(cells)).alias(output_col)
        )


Vocabulary = InlineVocabulary | DistributedVocabulary


@dataclass(frozen=True)
class _CandidateStats:
    """Statistics for the items meeting a rule's minimum thresholds: count, maximum byte length and input row count."""

    number: int
    rule: VocabularyRule
    n_items: int
    longest: int
    n_rows: int

    @property
    def size(self) -> int:
        return (
            self.n_items
            if self.rule.max_size is None
            else min(self.n_items, self.rule.max_size)
        )

    @property
    def is_cut(self) -> bool:
        return self.size < self.n_items

    @property
    def max_df(self) -> int:
        return int(Fraction(str(self.rule.max_df_share)) * self.n_rows)

    def chosen(self, weighted_items: DataFrame) -> DataFrame:
        """Return the `size` most frequent candidates. Assumes `size` is within the inline limit."""
        return (
            _filter_by_rule(weighted_items, self)
            .orderBy(*_frequency_order())
            .limit(self.size)
        )

    def fits_inline(self, weighted_items: DataFrame) -> bool:
        """Return whether the vocabulary is within the inline item and broadcast size limits.

        The longest candidate may be an outlier or not be selected at all, so if the estimate
        based on it exceeds the limit, the actual size of the selected items is measured.
        """
        if self.size > Limit.INLINE_ITEMS.of(weighted_items.sparkSession):
            return False
        max_bytes = Limit.BROADCAST_BYTES.of(weighted_items.sparkSession)
        if self.size * self.longest <= max_bytes:
            return True
        return (
            self.chosen(weighted_items).agg(F.sum(F.octet_length("item"))).first()[0]
            or 0
        ) <= max_bytes


def learn_vocabularies(
    df: DataFrame, rules: Sequence[VocabularyRule]
) -> list[Vocabulary]:
    """Learn one vocabulary per rule, sharing a single scan and pre-aggregated shuffle across all rules."""
    if not rules:
        return []
    counts, candidate_stats = _compute_candidate_stats(_count_items(df, rules), rules)
    weighted_items = _filter_and_weight_items(counts, candidate_stats)
    inline_vocabs = _fetch(
        weighted_items,
        [stats for stats in candidate_stats if stats.fits_inline(weighted_items)],
    )
    return [
        inline_vocabs.get(stats.number)
        or _build_distributed_vocabulary(weighted_items, stats)
        for stats in candidate_stats
    ]


def _count_items(df: DataFrame, rules: Sequence[VocabularyRule]) -> DataFrame:
    """Return candidate counts as (rule, item, occurrences, df). The null item's df holds the rule's input row count."""
    item_arrays = df.select(
        *[
            F.when(F.expr(r.where), r.items).alias(f"items_{i}")
            for i, r in enumerate(rules)
        ]
    )
    struct_template = "struct({} as rule, {} as once_per_row, {} as items)"
    struct_exprs = []
    keep_condition = F.expr("item is null")
    for index, rule in enumerate(rules):
        struct_exprs.append(struct_template.format(index, "false", f"items_{index}"))
        if rule.counts_rows:
            struct_exprs.append(
                struct_template.format(
                    index, "true", f"array_union(items_{index}, array(null))"
                )
            )
        is_frequent = F.expr(
            f"rule = {index} and occurrences >= {rule.min_count} and coalesce(df, 1) >= {rule.min_df}"
        )
        keep_condition |= is_frequent & ~F.array_contains(
            constant_array(rule.exclude, "string"), F.col("item")
        )
    return (
        item_arrays.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .selectExpr("rule", "once_per_row", "explode(items) as item")
        .groupBy("rule", "item")
        .agg(
            F.expr("count_if(not once_per_row) as occurrences"),
            F.expr("nullif(count_if(once_per_row), 0) as df"),
        )
        .filter(keep_condition)
    )


def _compute_candidate_stats(
    counts: DataFrame, rules: Sequence[VocabularyRule]
) -> tuple[DataFrame, list[_CandidateStats]]:
    templates = {
        "n_items": "count(if(rule = {}, item, null))",
        "longest": "max(if(rule = {}, octet_length(item), 0))",
        "n_rows": "max(if(rule = {} and item is null, df, 0))",
    }
    aggregates = {
        f"{name}_{i}": F.expr(sql.format(i))
        for name, sql in templates.items()
        for i in range(len(rules))
    }
    materialized_df, stats = materialize_with_aggregates(counts, **aggregates)
    return materialized_df, [
        _CandidateStats(
            i, rule, **{name: stats[f"{name}_{i}"] or 0 for name in templates}
        )
        for i, rule in enumerate(rules)
    ]


def _filter_and_weight_items(
    counts: DataFrame, candidate_stats: Sequence[_CandidateStats]
) -> DataFrame:
    """Drop items above the maximum document frequency and add a `weight` column (smoothed IDF if enabled, else 1)."""
    max_df = constant_array([stats.max_df for stats in candidate_stats], "bigint")[
        F.col("rule")
    ]
    n_docs = constant_array(
        [stats.n_rows if stats.rule.idf else None for stats in candidate_stats],
        "bigint",
    )[F.col("rule")]
    weight = F.coalesce(F.log((1 + n_docs) / (1 + F.col("df"))), F.lit(0.0)) + 1
    return counts.filter(
        F.expr("item is not null") & (F.expr("coalesce(df, 0)") <= max_df)
    ).withColumn("weight", weight)


def _fetch(
    weighted_items: DataFrame, inline_stats: Sequence[_CandidateStats]
) -> dict[int, InlineVocabulary]:
    """Collect the vocabularies known to fit inline to the driver, keyed by rule index."""
    untruncated_df = weighted_items.filter(
        F.col("rule").isin([stats.number for stats in inline_stats if not stats.is_cut])
    )
    truncated_dfs = [
        stats.chosen(weighted_items) for stats in inline_stats if stats.is_cut
    ]
    entries_by_rule = {stats.number: [] for stats in inline_stats}
    for rule_index, *entry in union_all([untruncated_df, *truncated_dfs]).collect():
        entries_by_rule[rule_index].append(tuple(entry))
    return {
        rule_index: InlineVocabulary(tuple(sorted(entries)))
        for rule_index, entries in entries_by_rule.items()
    }


def _build_distributed_vocabulary(
    weighted_items: DataFrame, stats: _CandidateStats
) -> DistributedVocabulary:
    vocab_df = _filter_by_rule(weighted_items, stats).drop("rule")
    if stats.is_cut:
        vocab_df = (
            with_rank(vocab_df, _frequency_order())
            .filter(F.col("rank") <= stats.size)
            .drop("rank")
        )
    return DistributedVocabulary(
        Lookup.of(
            with_rank(vocab_df, ["item"], name="slot", start=0), "item", "occurrences"
        )
    )


def _filter_by_rule(weighted_items: DataFrame, stats: _CandidateStats) -> DataFrame:
    return weighted_items.filter(F.col("rule") == stats.number)


def _frequency_order() -> list:
    return [F.desc("occurrences"), "item"]
