"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or tree training.

Each conversation is encoded as a key of fixed-width turn ids. The sorted keys are partitioned into bounded
ranges regardless of prefix boundaries, so a very common prefix is spread across many tasks.
Each range builds an adaptive radix tree and emits a node at every turn boundary.

Very long conversations are split into bands of turns. Each band has its own key, prefixed with a hash of
all earlier turns. The tries of later bands are aggregated first, and their totals are propagated upward.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearmark.llm.trie_ranges import COUNTS, PARTIAL_NODE_SCHEMA, range_nodes
from yearmark.llm.turns import ID_BYTES, concat_ids, turn_id
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import running_totals
from yearmark.operators.relational import union_all
from yearmark.runtime import materialize, materialize_with_aggregates


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of distinct turn prefixes, each identified by its `depth` and the smallest `conv_id` with that prefix.

    `nodes` holds each node's `parent_conv_id` (null for the root, at depth 0), conversation count `n_convs` and
    `n_children`. Over the node's subtree, including itself, `n_leaves` counts the leaves and `saved_tokens`
    counts the tokens saved by storing each node once. `ends` has one row (member, conv_id, depth)
    per conversation, mapping it to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: str | None = None,
    turns_per_tree: int = 16_384,
) -> PrefixTrie:
    """Build the trie of all conversations in `turns`, plus any empty ones whose `key` is in `conversations`.

    `tokens` optionally names a column of token counts per text; otherwise code points are counted. Null roles
    and texts are treated as empty. Null turn numbers sort first, ties are broken by turn id, and duplicate rows
    count as separate turns. Rows with a null key are dropped. Other columns are ignored, and empty input
    produces no nodes, not even a root. Texts of any length are hashed map-side, so only their ids and
    sizes are shuffled. No task holds more than 2 * `turns_per_tree` of those.
    """
    conv_id = F.col(key).cast("long").alias("conv_id")
    content = F.coalesce(text, F.lit(""))
    size = F.coalesce(F.col(tokens) if tokens else F.length(content), F.lit(0)).cast(
        "long"
    )
    id_col = turn_id(F.coalesce(role, F.lit("")), content)
    steps = (
        turns.select(conv_id, turn, id_col, size)
        .toDF("conv_id", "turn", "id", "size")
        .where("conv_id is not null")
    )
    indexed = running_totals(steps, ["turn", "id"], F.lit(1), by=["conv_id"])
    # A turn that fills a band also starts the next one, so that band's root counts every conversation with the prefix.
    bands = F.expr(
        f"array_distinct(array(_before div {turns_per_tree}, (_before + 1) div {turns_per_tree}))"
    )
    exploded = indexed.select("*", F.posexplode(bands).alias("is_next", "band"))
    banded = exploded.selectExpr(
        "conv_id", "band", "if(is_next = 0, struct(_before, id, size), null) as step"
    )
    placeholders = (
        []
        if conversations is None
        else [conversations.select(conv_id, F.lit(0).alias("band")).dropna()]
    )
    keyed, maxima = materialize_with_aggregates(
        _band_keys(union_all([banded, *placeholders])), band=F.max("band")
    )
    if maxima["band"]:
        keyed = _with_descendant_totals(
            keyed, _build_band_tries(keyed.where("band > 0"), turns_per_tree)[0]
        )

    nodes, ends = _build_band_tries(keyed, turns_per_tree)
    depth = (F.col("band") * turns_per_tree + F.col("level")).alias("depth")
    return PrefixTrie(
        nodes.where("band = 0 or level > 0").select(
            "conv_id", depth, "parent_conv_id", *COUNTS
        ),
        ends.select(F.explode("ends").alias("member"), "conv_id", depth),
    )


def _band_keys(steps: DataFrame) -> DataFrame:
    """Return turn `sizes` and a `key` (hash of earlier bands, then turn ids) for each conversation and band."""
    bands = steps.groupBy("conv_id", "band").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    ids = concat_ids(F.col("steps.id"))
    band_window = Window.partitionBy("conv_id").orderBy("band")
    preceding = band_window.rowsBetween(Window.unboundedPreceding, -1)
    halves = [
        F.coalesce(
            F.bit_xor(F.xxhash64(F.lit(salt), "band", ids)).over(preceding), F.lit(0)
        )
        for salt in (0, 1)
    ]
    prefix_hash = concat_ids(
        F.array(*[F.lpad(F.hex(half), ID_BYTES, "0") for half in halves])
    )
    return bands.select(
        "conv_id",
        "band",
        F.concat(prefix_hash, ids).alias("key"),
        F.col("steps.size").alias("sizes"),
        F.lead("band").over(band_window).isNull().alias("is_last"),
        F.lit([0, 0, 0]).alias("beyond"),
    )


def _with_descendant_totals(keyed: DataFrame, descendant_nodes: DataFrame) -> DataFrame:
    """Propagate the totals of each later band's trie to the earlier bands of its smallest `conv_id`."""
    roots = descendant_nodes.where("level = 0").select("conv_id", "band", *COUNTS)
    band_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    later_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    counts = [
        F.lag("n_children").over(band_window),
        F.sum(F.col("n_leaves") - 1).over(later_bands),
    ]
    totals = F.array(
        *[
            F.coalesce(total, F.lit(0))
            for total in (*counts, F.sum("saved_tokens").over(later_bands))
        ]
    )
    return (
        keyed.join(roots, ["conv_id", "band"], "left")
        .withColumn("beyond", totals)
        .select(keyed.columns)
    )


def _assign_key_ranges(keyed: DataFrame, turns_per_tree: int) -> DataFrame:
    """Assign each key a `range` in sort order. A key that `closes` a range is replicated to the next as `guest`."""
    weight = F.size("sizes") + 1
    with_offsets = running_totals(keyed, ["key", "conv_id"], weight)
    start, end = (
        F.call_function("div", F.col("_before") + offset, F.lit(turns_per_tree))
        for offset in (0, weight)
    )
    ranges = F.posexplode(F.array_distinct(F.array(start, end))).alias("guest", "range")
    return with_offsets.select(*keyed.columns, (start != end).alias("closes"), ranges)


def _build_band_tries(
    keyed: DataFrame, turns_per_tree: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trie nodes for all keys and the lists of conversations that end at each node.

    The few nodes that span ranges are merged, and their minimum `conv_id` is propagated to their children and ends.
    """
    ranges = _assign_key_ranges(keyed, turns_per_tree).groupBy("range")
    partial_nodes = materialize(
        ranges.applyInArrow(range_nodes, from_arrow_schema(PARTIAL_NODE_SCHEMA))
    )
    shared = partial_nodes.where("seam is not null").groupBy(
        "seam", "parent_seam", "band", "level"
    )
    ref_count = F.sum(F.size("ends") + F.col("n_children")).alias("uses")
    merged = shared.agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in COUNTS],
        ref_count,
    )
    boundary_lookup = Lookup.of(
        merged.withColumn("smallest", F.col("conv_id")), "seam", "uses"
    )

    def resolve_conv_id(df: DataFrame, column: str) -> DataFrame:
        return boundary_lookup.attach(df, "smallest", how="left").withColumn(
            column, F.coalesce("smallest", column)
        )

    all_nodes = union_all(
        [partial_nodes.where("seam is null"), boundary_lookup.table.drop("smallest")]
    )
    nodes = resolve_conv_id(
        all_nodes.withColumn("seam", F.col("parent_seam")), "parent_conv_id"
    )
    return nodes, resolve_conv_id(partial_nodes.where(F.size("ends") > 0), "conv_id")
