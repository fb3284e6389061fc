"""Mix sources to target weights using pivotal sampling (dependent rounding), in pure Spark SQL.

All documents in a source have the same expected number of copies, which is rarely an integer. Rounding
them independently would add random error to the source's total. Pivotal sampling (Deville and Tillé,
1998) shifts probability between two documents at a time until one reaches 0 or 1, preserving both
their inclusion probabilities and their combined word count. Each group leaves one undecided
document; these are regrouped in a tree reduction until one remains per source.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.lists import let
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import running_totals, with_rank
from yearmark.operators.relational import union_all
from yearmark.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including the null source, get `default`."""
    weight_map = F.create_map(
        *[
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")).cast("double"), F.lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [F.asc_nulls_last("source")], start=0)
        index = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(w) for w in weights])[index]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan: `key`, size, source_size, target and copies for each input row.

    A budget of `share` times the total word count is allocated to the sources by weight. Each source is capped
    at `max_copies` times its word count, and the excess is redistributed to the others. A source's sampled size
    is within half a document of its target. The result depends on the rows and `seed`, but not on
    row order or partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled. Rows
    with the same key, source and text are rounded as one document. Texts are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    plan = _build_sampling_plan(
        docs, weights, key, text, source, share, max_copies, fan_in, seed
    )
    return plan.select(
        F.col("unit.id").alias(key), "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs` the number of times given by `plan_mix`, preserving all columns."""
    plan = _build_sampling_plan(
        docs, weights, key, text, source, share, max_copies, fan_in, seed
    )
    copies_lookup = Lookup.of(
        plan.filter("copies > 0").groupBy("unit", "copies").count(),
        "unit",
        uses="count",
    )
    rows = docs.select(
        _sampling_unit_key(key, text, source), F.struct("*").alias("row")
    )
    return copies_lookup.attach(rows, "copies").select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def _sampling_unit_key(key: str, text: str, source: str) -> Column:
    return F.struct(
        F.col(key).alias("id"), F.xxhash64(source, F.lit(0), text).alias("content")
    ).alias("unit")


def _build_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    key: str,
    text: str,
    source: str,
    share: float,
    max_copies: int,
    fan_in: int,
    seed: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    source_key = F.struct(F.col(source).alias("source")).alias("origin")
    doc_sizes = materialize(
        docs.select(
            _sampling_unit_key(key, text, source), source_key, word_count.alias("size")
        )
    )
    totals = F.sum("size").alias("source_size"), F.count("*").alias("rows")
    sources = doc_sizes.groupBy("origin", "origin.source").agg(*totals)
    targets, max_rows = _compute_source_targets(weights(sources), share, max_copies)

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    rows = Lookup.of(targets, "origin", uses="rows").attach(
        doc_sizes, "source_size", "target", "rows"
    )
    rows = rows.withColumns(
        {
            "whole": F.floor(expected_copies),
            "fraction": expected_copies - F.floor(expected_copies),
        }
    )
    selected = _sample_extra_copies(
        rows.filter("fraction > 0"), max_rows, fan_in, seed
    ).withColumn("extra", F.lit(1))
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int")
    return rows.join(materialize(selected), "unit", "left").withColumn("copies", copies)


def _compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> tuple[DataFrame, int]:
    """Return each source's `target` word count and the maximum row count of any source.

    Uses water-filling: sources reach their limits in order of limit / weight. Capping each prefix of that
    order gives a candidate level (words per unit weight) for the rest; the true level is the maximum.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = (
        F.when(weight > 0, F.col("source_size") * max_copies)
        .otherwise(0)
        .cast("double")
    )
    order = [F.try_divide("limit", "weight"), "origin"]
    with_limits = running_totals(
        sources.withColumns({"weight": weight, "limit": limit}), order, F.col("limit")
    )
    with_limits = with_limits.withColumnRenamed("_before", "limits_before").drop(
        "_total", "_group"
    )
    ranked = materialize(running_totals(with_limits, order, F.col("weight")))

    total_words, max_rows = ranked.agg(F.sum("source_size"), F.max("rows")).first()
    candidate = F.try_divide(
        share * (total_words or 0) - F.col("limits_before"),
        F.col("_total") - F.col("_before"),
    )
    (level,) = ranked.filter("weight > 0").agg(F.max(candidate)).first()
    target = F.least("limit", F.col("weight") * (level or 0.0))
    return (
        ranked.select("origin", "source_size", "rows", target.alias("target")),
        max_rows or 0,
    )


def _sample_extra_copies(
    rows: DataFrame, max_rows: int, fan_in: int, seed: int
) -> DataFrame:
    """Select the units that get one extra copy. Each unit's initial mass (`held`) is `words` * `fraction`."""
    num_leaves = F.ceil(F.col("rows") / fan_in)
    node = F.pmod(F.xxhash64(F.lit(seed), "unit"), num_leaves).alias("node")
    units = rows.groupBy("origin", node, "unit", "fraction").agg(
        F.sum("size").cast("double").alias("words")
    )
    mass = (F.col("words") * F.col("fraction")).alias("held")
    undecided = units.select(
        "origin", "node", F.struct("words", "unit", mass).alias("holder")
    )

    selected, subtree_size = [], 1
    while subtree_size < max_rows:
        # Sort long documents first so that they have more pairings in which to be resolved.
        groups = undecided.groupBy("origin", "node").agg(
            F.sort_array(F.collect_list("holder"), False).alias("holders")
        )
        outcome = _pivotal_sample(
            F.col("holders"), F.xxhash64(F.lit(seed), F.lit(len(selected)))
        ).alias("outcome")
        level = materialize(groups.select("origin", "node", outcome))
        selected.append(level.select(F.explode("outcome.winners").alias("unit")))
        undecided = level.select(
            "origin", F.expr(f"node div {fan_in}").alias("node"), "outcome.holder"
        )
        subtree_size *= fan_in
    rounded_up = undecided.filter(
        2 * F.col("holder.held") >= F.col("holder.words")
    ).select("holder.unit")
    return union_all([*selected, rounded_up])


def _pivotal_sample(candidates: Column, salt: Column) -> Column:
    """Reduce a group to its selected units (`winners`) and the one unit with the residual mass (`holder`)."""

    def pivot_step(acc: Column, candidate: Column) -> Column:
        pivot = acc["holder"]
        mass = pivot["held"] + candidate["held"]
        lower = F.greatest(mass - candidate["words"], F.lit(0.0))
        upper = F.least(mass, pivot["words"])
        uniform = F.shiftrightunsigned(F.xxhash64(salt, candidate["unit"]), 11) / float(
            2**53
        )
        # Move the pivot's mass to its upper or lower bound, with probabilities that preserve its expected value.
        pivot_gains = uniform * (upper - lower) < pivot["held"] - lower

        def transfer_mass(pair: Column) -> Column:
            dst, src = pair[0], pair[1]
            is_full = mass >= dst["words"]
            carry = F.when(
                is_full, src.withField("held", mass - dst["words"])
            ).otherwise(dst.withField("held", mass))
            selected = F.when(
                is_full, F.concat(acc["winners"], F.array(dst["unit"]))
            ).otherwise(acc["winners"])
            return F.struct(carry.alias("holder"), selected.alias("winners"))

        return let(
            F.when(pivot_gains, F.array(pivot, candidate)).otherwise(
                F.array(candidate, pivot)
            ),
            transfer_mass,
        )

    initial = F.struct(
        candidates[0].alias("holder"),
        F.slice(candidates["unit"], 1, 0).alias("winners"),
    )
    return F.aggregate(F.slice(candidates, 2, F.size(candidates)), initial, pivot_step)
