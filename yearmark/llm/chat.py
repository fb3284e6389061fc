"""Format conversations as training windows within a token budget, using only Spark SQL.

Windows are packed greedily using prefix sums of the turns' token counts. A long conversation is split
into blocks that are packed in parallel. A separate pass over just the token counts determines which
window is open at the start of each block, so the block size never affects the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearmark.functions.lists import let
from yearmark.llm.chat_template import CLOSE, turn_header, format_turn
from yearmark.llm.turns import split_skewed_groups
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import GROUP

MARKER_TOKENS = 4
TURNS_PER_SEGMENT = 4096
# Columns that determine window boundaries; the text itself is not needed.
COUNT_COLUMNS = ("start", "tokens", "room", "own")

_APPROX_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"


@dataclass(frozen=True)
class TokenBudget:
    """Per-window token limits: at most `tokens` in total, of which at most `history` repeat earlier turns.

    A long conversation is packed in blocks of about `windows_per_block` windows.
    """

    tokens: int = 1024
    history: int = 256
    windows_per_block: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens or self.windows_per_block < 1:
            raise ValueError(
                "a budget needs 0 <= history < tokens, and at least one window per block"
            )


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: str | None = None,
    targets: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Split each conversation into windows of whole turns and format them with their loss masks.

    Every window begins with the conversation's opening system turn, if any, and repeats as many
    earlier turns as `budget.history` allows. A turn whose role is in `targets` contributes to the
    loss only in the first window that contains it. A turn that exceeds the budget is never truncated:
    it gets its own window, whose `n_tokens` shows the excess. The capacity for other turns is always
    at least the length of the system turn, so a system turn over half the budget raises the window
    limit to twice its length. With the default budget, the output is at most seven times the input size.

    `tokens` optionally names a column of exact token counts per text; otherwise words and symbols
    are counted. A null role or text is treated as empty, and null keys form one conversation. Turns
    with a null turn number sort last; ties are broken by role and text; duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces no windows.

    Returns `key`, `offset` (the conversation's token count before the window's first new turn), `text`,
    `n_tokens`, `n_repeated` (leading turns repeated from earlier windows), `loss_spans`
    (zero-based code point offsets, end exclusive) and `conversation_tokens`.
    """
    body = F.coalesce(text, F.lit(""))
    token_count = (
        F.col(tokens) if tokens else F.regexp_count(body, F.lit(_APPROX_TOKEN_PATTERN))
    )
    normalized = turns.select(
        F.struct(F.col(key).alias("id")).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        body.alias("text"),
        (F.greatest(token_count, F.lit(0)).cast("long") + MARKER_TOKENS).alias(
            "tokens"
        ),
    )
    blocks = _aggregate_blocks(
        _assign_to_blocks(_with_prefix_sums(normalized), budget), budget, targets
    )
    windows = blocks.select(
        "conversation", F.inline(_pack_windows(F.col("turns"), F.col("open"), budget))
    )
    window_turns = F.col("turns")
    first_new = F.col("first_new")
    return windows.select(
        F.col("conversation.id").alias(key),
        (first_new - F.least(window_turns[0]["start"], F.lit(0))).alias("offset"),
        F.array_join(window_turns["written"], "").alias("text"),
        F.aggregate(
            window_turns["tokens"], F.lit(0).cast("long"), lambda acc, n: acc + n
        ).alias("n_tokens"),
        F.size(F.filter(window_turns, lambda t: t["start"] < first_new)).alias(
            "n_repeated"
        ),
        _loss_spans(window_turns, first_new).alias("loss_spans"),
        window_turns[0]["total"].alias("conversation_tokens"),
    )


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add token counts for the conversation (`total`) and its opening `system` turn, and each turn's `start` offset.

    Offsets are relative to the end of the opening system turn, so only that turn has a negative one.
    Sums are computed per segment of turn numbers to distribute a very long conversation across tasks.
    Segments that are skewed by duplicate or null turn numbers are also split across tasks.
    """

    def exclusive_prefix_sum(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window_spec = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("tokens").over(window_spec) - F.col("tokens")

    keys = ["conversation", "segment"]
    by_conversation = Window.partitionBy("conversation")
    turns = turns.withColumn(
        "segment", F.coalesce(F.expr(f"turn div {TURNS_PER_SEGMENT}"), F.lit(2**62))
    )
    system_turn = F.when(F.col("role") == "system", F.struct("text", "tokens")).alias(
        "system"
    )
    first_turn = F.min(F.struct("segment", "turn", "role", system_turn)).alias(
        "opening"
    )
    system_tokens = F.coalesce(
        F.min("opening").over(by_conversation)["system"]["tokens"], F.lit(0)
    )
    segment_stats = (
        turns.groupBy(*keys)
        .agg(F.count("*").alias("turns"), F.sum("tokens").alias("tokens"), first_turn)
        .select(
            *keys,
            "turns",
            exclusive_prefix_sum(["conversation"], "segment"),
            F.sum("tokens").over(by_conversation),
            system_tokens,
        )
        .toDF(*keys, "turns", "carried", "total", "system")
    )
    order_cols = ["turn", "role", "text", "tokens"]
    max_rows = 2 * TURNS_PER_SEGMENT
    unskewed, skewed = split_skewed_groups(
        turns, keys, max_rows, order_cols, F.col("tokens")
    )
    summed = unskewed.join(segment_stats.drop("turns").hint("merge"), keys).withColumn(
        "_before", exclusive_prefix_sum(keys, *order_cols)
    )
    if skewed:
        skewed_stats = Lookup.of(
            segment_stats.filter(F.col("turns") > max_rows).withColumn(
                GROUP, F.struct(*keys)
            ),
            GROUP,
            "turns",
        )
        summed = summed.union(
            skewed_stats.attach(skewed, "carried", "total", "system").select(
                summed.columns
            )
        )
    return summed.withColumn(
        "start", F.col("carried") + F.col("_before") - F.col("system")
    )


def _assign_to_blocks(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign each turn to its `own` block and any block whose windows may include it. Add window capacity as `room`."""
    start = F.col("start")
    capacity = F.greatest(budget.tokens - F.col("system"), "system")

    def get_block_index(position: Column) -> Column:
        return F.call_function(
            "div", F.greatest(position, F.lit(0)), capacity * budget.windows_per_block
        )

    last_block = get_block_index(F.col("total") - F.col("system") - 1)
    min_block = get_block_index(F.least(start, start + F.col("tokens") - capacity))
    max_block = F.when(start < 0, last_block).otherwise(
        F.least(get_block_index(start + budget.history), last_block)
    )
    assigned = turns.withColumn("block", F.explode(F.sequence(min_block, max_block)))
    return assigned.withColumns(
        {
            "room": capacity,
            "own": F.col("block") == get_block_index(start),
            "is_long": last_block > 0,
        }
    )


def _aggregate_blocks(
    assigned: DataFrame, budget: TokenBudget, targets: Sequence[str]
) -> DataFrame:
    """Collect each block's formatted `turns` and the start offset of the window that is `open` when it begins.

    A block is aggregated in the partition of the segment with the same index. A typical conversation
    fits entirely in segment 0 and block 0, so it avoids a second shuffle.
    """
    turn_struct = F.struct(
        *COUNT_COLUMNS,
        "total",
        F.col("role").isin(list(targets)).alias("target"),
        F.length(turn_header("role")).alias("header_length"),
        format_turn("role", "text").alias("written"),
    )

    def collect_turns(df: DataFrame, block_col: str, output_col: str) -> DataFrame:
        return df.groupBy("conversation", F.col(block_col).alias("block")).agg(
            F.collect_list(turn_struct).alias(output_col)
        )

    keys = ["conversation", "block"]
    colocated = collect_turns(assigned.filter("block = segment"), "segment", "staying")
    shuffled = collect_turns(assigned.filter("block <> segment"), "block", "moving")
    blocks = colocated.join(
        shuffled.join(
            _find_open_windows(assigned.filter("is_long"), budget), keys, "full"
        ),
        keys,
        "full",
    )
    return blocks.withColumn(
        "turns", F.sort_array(F.flatten(F.array_compact(F.array("staying", "moving"))))
    )


def _find_open_windows(assigned: DataFrame, budget: TokenBudget) -> DataFrame:
    """For each block, find the start offset of the window left `open` by the preceding blocks.

    Only a block's first few turns can start its first window. For each candidate, precompute which
    window would be open at the end of the block, then fold over those short lists in block order.
    """

    def compute_outcomes(own_turns: Column) -> Column:
        def find_last_window(first: Column) -> Column:
            return F.aggregate(
                own_turns,
                first["begin"],
                lambda acc, t: F.when(_fits_in_window(t, acc), acc).otherwise(
                    t["begin"]
                ),
            )

        candidates = F.filter(
            own_turns,
            lambda turn: turn["start"] <= own_turns[0]["start"] + turn["room"],
        )
        return F.transform(
            candidates,
            lambda first: first.withField("left_open", find_last_window(first)),
        )

    def append_open_offset(acc: Column, block: Column) -> Column:
        open_offset = F.element_at(acc, -1)
        first_overflow = F.get(
            F.filter(
                block["outcomes"], lambda turn: ~_fits_in_window(turn, open_offset)
            ),
            0,
        )
        return F.concat(
            acc, F.array(F.coalesce(first_overflow["left_open"], open_offset))
        )

    counts = F.sort_array(F.collect_list(F.struct(*COUNT_COLUMNS))).alias("turns")
    blocks = assigned.groupBy("conversation", "block").agg(counts)
    blocks = blocks.withColumn(
        "outcomes", let(_own_turns(F.col("turns"), budget), compute_outcomes)
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "outcomes")))
    conversations = blocks.groupBy("conversation").agg(sorted_blocks.alias("all"))
    open_offsets = F.aggregate(
        "all", F.array(F.lit(None).cast("long")), append_open_offset
    ).alias("open")
    return conversations.select(
        "conversation",
        F.inline(F.arrays_zip(F.col("all.block").alias("block"), open_offsets)),
    ).dropna()


def _own_turns(turns: Column, budget: TokenBudget) -> Column:
    """Return a block's own turns, each with `begin`: the start offset of its history if it opens a window."""
    max_history_turns = budget.history // MARKER_TOKENS

    def with_begin(turn: Column, i: Column) -> Column:
        history = F.greatest(
            F.least(F.lit(budget.history), turn["room"] - turn["tokens"]), F.lit(0)
        )
        lookback = F.slice(
            turns,
            F.greatest(i - max_history_turns, F.lit(0)) + 1,
            max_history_turns + 1,
        )
        earliest = F.filter(
            lookback, lambda other: other["start"] >= turn["start"] - history
        )[0]["start"]
        return F.struct(
            *[turn[name].alias(name) for name in COUNT_COLUMNS],
            F.greatest(earliest, F.lit(0)).alias("begin"),
        )

    return F.filter(F.transform(turns, with_begin), lambda turn: turn["own"])


def _fits_in_window(turn: Column, begin: Column) -> Column:
    """Return whether a turn fits in the window starting at `begin`, or false if `begin` is null.

    The first turn always shares a window with the system turn, regardless of length.
    """
    return begin.isNotNull() & (
        (turn["start"] + turn["tokens"] - begin <= turn["room"])
        | (turn["start"] == begin)
    )


def _pack_windows(turns: Column, open_offset: Column, budget: TokenBudget) -> Column:
    """Return the windows opened by a block's own turns, as (first_new, turns) structs."""

    def update_boundaries(acc: Column, turn: Column) -> Column:
        boundary = F.struct(
            turn["start"].alias("first_new"), turn["begin"].alias("begin")
        )
        current_begin = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["begin"], open_offset
        )
        return F.when(_fits_in_window(turn, current_begin), acc).otherwise(
            F.concat(acc, F.array(boundary))
        )

    def build_window(boundary: Column) -> Column:
        window_turns = F.filter(
            turns,
            lambda t: (t["start"] < 0)
            | (
                (t["start"] >= boundary["begin"])
                & _fits_in_window(t, boundary["begin"])
            ),
        )
        return F.struct(
            boundary["first_new"].alias("first_new"), window_turns.alias("turns")
        )

    initial = F.array().cast("array<struct<first_new:long,begin:long>>")
    return F.transform(
        F.aggregate(_own_turns(turns, budget), initial, update_boundaries), build_window
    )


def _loss_spans(turns: Column, first_new: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["length"] + F.length(turn["written"])
        span = F.struct(
            (acc["length"] + turn["header_length"]).alias("start"),
            (end - len(CLOSE)).alias("end"),
        )
        is_loss_target = turn["target"] & (turn["start"] >= first_new)
        spans = F.when(is_loss_target, F.concat(acc["spans"], F.array(span))).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(turns, initial, add_turn, lambda acc: acc["spans"])
