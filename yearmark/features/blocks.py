"""Feature blocks, each specifying how to encode one column. A `Featurizer` takes a list of blocks."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearmark.features.vocabulary import VocabularyRule
from yearmark.functions.hashing import hashed_cells
from yearmark.functions.lists import joined
from yearmark.functions.sparse import cell, drop_zeros, map_values, l2_normalize
from yearmark.functions.text import strip_accents, terms

WEIGHTINGS = ("count", "unit", "tfidf")


@dataclass(frozen=True)
class Block(ABC):
    """Base class for feature blocks. A block is named after its column unless it has an `alias`."""

    column: str
    _: KW_ONLY
    alias: str | None = None

    @property
    def name(self) -> str:
        return self.alias or self.column

    @property
    def has_unit_length(self) -> bool:
        """Whether each row's values are L2-normalized."""
        return False

    @property
    def factor(self) -> str | None:
        """The numeric column, if any, that a row's values are multiplied by."""
        return None

    def finish(self, cells: Column) -> Column:
        scaled = l2_normalize(cells) if self.has_unit_length else cells
        return (
            drop_zeros(map_values(scaled, lambda value: value * F.col(self.factor)))
            if self.factor
            else scaled
        )


@dataclass(frozen=True)
class LearnedBlock(Block):
    """A block whose vocabulary is learned from the rows matching the SQL predicate `learn_where`."""

    _: KW_ONLY
    learn_where: str = "true"

    @abstractmethod
    def rule(self) -> VocabularyRule:
        """Return the rule for extracting items from a row and selecting the vocabulary."""


@dataclass(frozen=True)
class FixedBlock(Block):
    """A block with a fixed set of features that requires no fitting."""

    @abstractmethod
    def item_names(self) -> list[str]:
        """Return the feature names in slot order."""

    @abstractmethod
    def cells(self) -> Column:
        """Return an expression for each row's non-zero features in slot order."""


@dataclass(frozen=True)
class CategoryBlock(LearnedBlock):
    """One-hot encodes a column, treating an array as a single category.

    Nulls are replaced with `fill`, or encoded as all zeros if it is unset. If `times` is set,
    the indicators are multiplied by that numeric column to produce interaction terms.
    """

    fill: str | None = None
    times: str | None = None

    def rule(self) -> VocabularyRule:
        value = F.when(F.col(self.column).isNotNull(), joined(self.column)).otherwise(
            self.fill
        )
        return VocabularyRule(F.array(value), self.learn_where)

    @property
    def factor(self) -> str | None:
        return self.times


@dataclass(frozen=True)
class MultiHotBlock(LearnedBlock):
    """Multi-hot encodes names that occur at least `min_count` times. A null array becomes [`fill`], if set."""

    min_count: int = 1
    fill: str | None = None

    def rule(self) -> VocabularyRule:
        names = F.coalesce(self.column, F.array(F.lit(self.fill).cast("string")))
        return VocabularyRule(
            names, self.learn_where, min_count=self.min_count, binary=True
        )


@dataclass(frozen=True)
class TermsBlock(LearnedBlock):
    """Encodes a text or array column as a bag of words. Nulls are replaced with `fill`.

    `weighting` is 'count', 'unit' (L2-normalized counts) or 'tfidf' (L2-normalized TF-IDF
    with smoothed inverse document frequency).
    """

    weighting: str = "count"
    max_terms: int | None = None
    stop_words: Sequence[str] = ()
    fill: str = ""
    min_df: int = 1
    max_df_share: float = 1.0
    keep_accents: bool = True

    def __post_init__(self) -> None:
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"weighting must be one of {WEIGHTINGS}, not {self.weighting!r}"
            )

    def rule(self) -> VocabularyRule:
        text = F.when(F.col(self.column).isNotNull(), joined(self.column)).otherwise(
            self.fill
        )
        return VocabularyRule(
            terms(text if self.keep_accents else strip_accents(text)),
            self.learn_where,
            exclude=self.stop_words,
            max_size=self.max_terms,
            min_df=self.min_df,
            max_df_share=self.max_df_share,
            idf=self.weighting == "tfidf",
        )

    @property
    def has_unit_length(self) -> bool:
        return self.weighting != "count"


@dataclass(frozen=True)
class HashedTermsBlock(FixedBlock):
    """Encodes text with signed feature hashing and L2 normalization. Requires no vocabulary."""

    buckets: int = 1000

    def item_names(self) -> list[str]:
        return [str(bucket) for bucket in range(self.buckets)]

    def cells(self) -> Column:
        return hashed_cells(terms(joined(self.column)), self.buckets)

    @property
    def has_unit_length(self) -> bool:
        return True


@dataclass(frozen=True)
class NumericBlock(FixedBlock):
    """Passes a numeric column through as one feature with an empty item name. Nulls are treated as 0."""

    def item_names(self) -> list[str]:
        return [""]

    def cells(self) -> Column:
        return drop_zeros(F.array(cell(F.lit(0), F.lit(""), F.col(self.column))))


@dataclass(frozen=True)
class NumericArrayBlock(FixedBlock):
    """Passes a numeric array of size `length`, such as topic proportions, through as one feature per element."""

    length: int

    def item_names(self) -> list[str]:
        return [str(index) for index in range(self.length)]

    def cells(self) -> Column:
        values = F.coalesce(self.column, F.array())
        return drop_zeros(
            F.transform(
                values, lambda value, index: cell(index, index.cast("string"), value)
            )
        )


def create_block(column: str, encoder: str) -> Block:
    """Create a block with default settings for the given encoder name."""
    if encoder in WEIGHTINGS:
        return TermsBlock(column, encoder)
    block_types = {
        "hashed": HashedTermsBlock,
        "category": CategoryBlock,
        "names": MultiHotBlock,
        "number": NumericBlock,
    }
    if encoder not in block_types:
        raise ValueError(
            f"the encoder of {column} must be one of {[*WEIGHTINGS, *block_types]}, not {encoder!r}"
        )
    return block_types[encoder](column)
