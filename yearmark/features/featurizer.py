"""Fit a list of feature blocks as a single stage and use it to encode DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.features.blocks import Block, FixedBlock, LearnedBlock, NumericBlock
from yearmark.features.vocabulary import (
    InlineVocabulary,
    Vocabulary,
    learn_vocabularies,
)
from yearmark.functions.sparse import (
    empty_cells,
    vector_struct,
    explode_sparse_rows,
    sparse_vector,
    width_metadata,
)
from yearmark.operators.lookup import Lookup
from yearmark.operators.relational import join_blocks, union_all
from yearmark.runtime import Limit, create_local_dataframe
from yearmark.stages import Stage


@dataclass(frozen=True)
class FittedBlock:
    """A block with its vocabulary and its offset in the assembled feature vector."""

    block: Block
    vocabulary: Vocabulary
    offset: int

    @property
    def slots(self) -> range:
        return range(self.offset, self.offset + self.vocabulary.size)

    @property
    def cells(self) -> str:
        """The name of the column that `Encoder.with_cells` adds for this block."""
        return f"{self.block.name}_cells"


@dataclass(eq=False)
class Featurizer(Stage, Estimator):
    """Learns the vocabularies of all `blocks` in one scan. `keys` are the columns that uniquely identify a row."""

    blocks: Sequence[Block]
    keys: Sequence[str]

    def _fit(self, dataset: DataFrame) -> "Encoder":
        names = [block.name for block in self.blocks]
        if len(set(names)) < len(names):
            raise ValueError(f"blocks need distinct names, but they are {names}")
        rules = [
            block.rule() for block in self.blocks if isinstance(block, LearnedBlock)
        ]
        vocabularies = iter(learn_vocabularies(dataset, rules))
        parts, offset = [], 0
        for block in self.blocks:
            is_fixed = isinstance(block, FixedBlock)
            vocabulary = (
                InlineVocabulary.of(block.item_names())
                if is_fixed
                else next(vocabularies)
            )
            parts.append(FittedBlock(block, vocabulary, offset))
            offset += vocabulary.size
        return Encoder(tuple(parts), tuple(self.keys))


@dataclass(eq=False, repr=False)
class Encoder(Stage, Model):
    """Encodes rows into the fitted feature space, ignoring unseen values.

    Features are identified by (block, item), so the same term in two columns yields two features.
    If all vocabularies are inline, encoding needs no shuffle and supports streaming DataFrames.
    """

    parts: tuple[FittedBlock, ...]
    keys: tuple[str, ...]

    @property
    def width(self) -> int:
        return sum(part.vocabulary.size for part in self.parts)

    def part(self, name: str) -> FittedBlock:
        return {part.block.name: part for part in self.parts}[name]

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row (block, item, slot) per feature."""
        return self._features(spark).drop("uses")

    def named(self, per_slot_df: DataFrame) -> DataFrame:
        """Add `block` and `item` to a DataFrame with only a few rows per slot."""
        return self.catalog(per_slot_df.sparkSession).join(per_slot_df, "slot")

    def with_names(self, entries: DataFrame, how: str = "inner") -> DataFrame:
        """Add `block` and `item` to a DataFrame with one row per occurrence of a slot."""
        name_lookup = Lookup.of(self._features(entries.sparkSession), "slot", "uses")
        return name_lookup.attach(entries, "block", "item", how=how)

    def decode(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode `sparse_rows` output into one row (`keep_cols`..., block, item, value) per non-zero feature."""
        return self.with_names(explode_sparse_rows(df, *keep_cols)).select(
            *keep_cols, "block", "item", "value"
        )

    def with_cells(self, df: DataFrame, named: bool = True) -> DataFrame:
        """Add a cells column per block, with block-relative slots. Item names may be empty if `named` is False."""
        encoded_df, block_dfs = df, []
        for part in self.parts:
            if isinstance(part.block, FixedBlock):
                encoded_df = encoded_df.withColumn(part.cells, part.block.cells())
            elif isinstance(part.vocabulary, InlineVocabulary):
                encoded_df = part.vocabulary.with_cells(
                    encoded_df, part.block.rule(), part.cells, named
                )
            else:
                block_dfs.append(
                    part.vocabulary.cells_by_key(
                        df, part.block.rule(), self.keys, part.cells, named
                    )
                )
        scaled_cells = {
            part.cells: part.block.finish(F.coalesce(part.cells, empty_cells()))
            for part in self.parts
        }
        return join_blocks([encoded_df, *block_dfs], self.keys, "left").withColumns(
            scaled_cells
        )

    def entries(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Encode in long format: one row (`keep_cols`..., block, item, slot, value) per non-zero entry."""
        blocks = [
            F.struct(
                F.lit(part.block.name).alias("block"),
                F.lit(part.offset).alias("offset"),
                F.col(part.cells).alias("cells"),
            )
            for part in self.parts
        ]
        return (
            self.with_cells(df)
            .select(*keep_cols, F.inline(F.array(*blocks)))
            .select(*keep_cols, "block", "offset", F.inline("cells"))
            .select(
                *keep_cols,
                "block",
                "item",
                (F.col("offset") + F.col("slot")).alias("slot"),
                "value",
            )
        )

    def sparse_rows(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Encode each row as (`keep_cols`..., slots, values), a portable storage format."""
        return self.with_cells(df, named=False).select(*keep_cols, *self.joined_cells())

    def joined_cells(self) -> tuple[Column, Column]:
        """Concatenate the per-block columns added by `with_cells` into `slots` and `values` arrays."""
        slots = F.concat(
            *[
                _offset_slots(F.col(part.cells)["slot"], part.offset)
                for part in self.parts
            ]
        )
        return slots.alias("slots"), F.concat(
            *[F.col(part.cells)["value"] for part in self.parts]
        ).alias("values")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add all blocks as a sparse `features` column: an MLlib vector within the inline limit, else a struct."""
        # MLlib transformers are faster, but they add metadata for every slot to the query plan.
        if 0 < self.width <= Limit.INLINE_ITEMS.of(dataset.sparkSession):
            encoded_df, vector = self._assemble(dataset)
        else:
            encoded_df = self.with_cells(dataset, named=False)
            vector = vector_struct(*self.joined_cells(), self.width)
        keep_cols = dataset.drop("features", "slots", "values").columns
        return encoded_df.select(
            *keep_cols, vector.alias("features", metadata=width_metadata(self.width))
        )

    def _assemble(self, df: DataFrame) -> tuple[DataFrame, Column]:
        parts = {
            f"_block_{index}": part
            for index, part in enumerate(self.parts)
            if part.vocabulary.size
        }
        for name, part in parts.items():
            df = self._with_block(df, part, name)
        (name, first_part), *other_parts = parts.items()
        if not other_parts and not isinstance(first_part.block, NumericBlock):
            return df, F.col(name)
        return VectorAssembler(inputCols=list(parts), outputCol="_assembled").transform(
            df
        ), F.col("_assembled")

    def _with_block(
        self, df: DataFrame, part: FittedBlock, output_col: str
    ) -> DataFrame:
        """Add one block as a numeric or vector column for `VectorAssembler`."""
        block, vocabulary = part.block, part.vocabulary
        if isinstance(block, NumericBlock):
            return df.withColumn(
                output_col, F.coalesce(F.col(block.column).cast("double"), F.lit(0.0))
            )
        if (
            isinstance(block, LearnedBlock)
            and isinstance(vocabulary, InlineVocabulary)
            and not block.factor
        ):
            return vocabulary.with_vector(
                df, block.rule(), output_col, block.has_unit_length
            )
        vector = sparse_vector(
            F.col(part.cells)["slot"], F.col(part.cells)["value"], vocabulary.size
        )
        cells_df = Encoder((part,), self.keys).with_cells(df, named=False)
        return cells_df.select(
            *df.columns,
            vector.alias(output_col, metadata=width_metadata(vocabulary.size)),
        )

    def _features(self, spark: SparkSession) -> DataFrame:
        """Return the feature catalog with occurrence counts in `uses`, defaulting to 1 where no count exists."""
        rows, tables = [], []
        for part in self.parts:
            if isinstance(part.vocabulary, InlineVocabulary):
                entries = zip(part.slots, part.vocabulary.entries)
                rows += [
                    (part.block.name, item, slot, count or 1)
                    for slot, (item, count, *_) in entries
                ]
            else:
                columns = (
                    F.lit(part.block.name),
                    "item",
                    F.col("slot") + part.offset,
                    "occurrences",
                )
                tables.append(
                    part.vocabulary.table(spark)
                    .select(*columns)
                    .toDF("block", "item", "slot", "uses")
                )
        return union_all(
            [
                create_local_dataframe(
                    spark, rows, "block string, item string, slot int, uses bigint"
                ),
                *tables,
            ]
        )


def _offset_slots(slots: Column, offset: int) -> Column:
    return F.transform(slots, lambda slot: slot + offset)
