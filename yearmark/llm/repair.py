"""Repair conversation structure by removing blank and duplicate turns and enforcing alternating roles.

Texts are shuffled once, into blocks with a bounded number of turns. The edit search runs only on a
conversation summary of about 20 bytes per turn, and the edits are joined back to their blocks.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.llm.edit_search import (
    DELETE,
    MUST_DELETE,
    INSERT,
    KEEP,
    cheapest_edits,
    replay_edits,
)
from yearmark.llm.turns import ID_BYTES, concat_ids, turn_id, with_blocks
from yearmark.llm.workers import Memo, expand_rows

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
DEFECT_TYPES = {"b": "blank", "d": "duplicate", "t": "truncated"}
REPORT_METRICS = (*DEFECT_TYPES.values(), "illegal", "cost")


@dataclass(frozen=True)
class RepairResult:
    """The repaired `turns` (key, turn, role, text, edit), numbered from 0, and a `report` per conversation.

    The report counts `gaps` in turn numbers, `blank`, `duplicate` and `truncated` turns, and `illegal`
    role transitions. It also includes the total edit `cost` and an `audit` string with one letter per edit.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block_bits: int = 10,
) -> RepairResult:
    """Apply minimum-cost edits so each conversation is an optional system turn followed by user-assistant pairs.

    Roles are identified by their first letter. Each turn is assigned the first matching defect: blank, duplicate
    (same role and text as an earlier turn), or truncated (not ending in one of `.!?`). Deleting a turn costs 4
    and is required for blanks and duplicates. Changing a role, inserting an empty turn and keeping a
    truncated turn each cost 3. Ties between equal-cost repairs are broken by ASCII order.

    Null roles and texts are treated as empty, and a null key is a valid conversation. Null turn numbers sort
    first, ties are broken by role and text, and repeated rows count as duplicates. Texts are never shortened.
    Other columns are ignored, empty input produces empty output, and `gaps` is null if it overflows 64 bits.
    """
    message = F.struct(
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    rows = turns.select(
        F.struct(F.col(key).alias("id")).alias("conversation"), message.alias("said")
    )
    bucketed = with_blocks(rows, "conversation", "said.turn", ["said"], block_bits)
    blocks = bucketed.groupBy("conversation", "block").agg(
        F.sort_array(F.collect_list("said")).alias("said")
    )

    plan_schema = (
        f"{bucketed.select('conversation', 'block').schema.toDDL()}, first_turn bigint, "
        "steps array<struct<edit:string,source:int,role:string>>, "
        f"gaps bigint, {', '.join(f'{name} bigint' for name in REPORT_METRICS)}, audit string"
    )
    plans = expand_rows(
        _summarize_conversations(blocks),
        partial(_plan_blocks, Memo(cheapest_edits)),
        plan_schema,
    )
    key_col = F.col("conversation.id").alias(key)
    report = plans.filter(F.col("audit").isNotNull()).select(
        key_col, "gaps", *REPORT_METRICS, "audit"
    )
    joined = blocks.join(plans.hint("merge"), ["conversation", "block"])
    return RepairResult(
        joined.select(key_col, F.inline(F.transform("steps", _build_edited_turn))),
        report,
    )


def _summarize_conversations(blocks: DataFrame) -> DataFrame:
    """Summarize each conversation's `blocks` as role codes, defect codes, turn ids and turn number statistics."""

    def encode_role(message: Column) -> Column:
        letter = F.substring(message["role"], 1, 1)
        return F.when(letter.isin("s", "u", "a"), letter).otherwise("o")

    def detect_defect(message: Column) -> Column:
        last_char = F.substring(F.rtrim(message["text"], F.lit(WHITE_SPACE)), -1, 1)
        return (
            F.when(last_char.isin(*SENTENCE_ENDS), "-")
            .when(last_char == "", "b")
            .otherwise("t")
        )

    turn_numbers = F.array_distinct(F.array_compact("said.turn"))
    summary = F.struct(
        "block",
        F.array_join(F.transform("said", encode_role), "").alias("roles"),
        F.array_join(F.transform("said", detect_defect), "").alias("faults"),
        concat_ids(
            F.transform(
                "said", lambda message: turn_id(message["role"], message["text"])
            )
        ).alias("ids"),
        F.array(
            F.array_min(turn_numbers), F.array_max(turn_numbers), F.size(turn_numbers)
        ).alias("numbers"),
    )
    return blocks.groupBy("conversation").agg(
        F.sort_array(F.collect_list(summary)).alias("blocks")
    )


def _plan_blocks(audits: Memo, row: pa.StructScalar) -> Iterator[dict]:
    """Yield one row per block with the edit steps that produce its turns. Only the first row includes the report."""
    conversation = row.as_py()
    blocks = conversation.pop("blocks")
    roles = "".join(block["roles"] for block in blocks)
    defects = list(_classify_defects(blocks))
    encoded = "".join(
        r if d == "-" else r.upper() if d == "t" else MUST_DELETE
        for r, d in zip(roles, defects)
    )
    audit = audits[encoded]

    positions = [
        (i, offset)
        for i, block in enumerate(blocks)
        for offset in range(len(block["roles"]))
    ]
    steps, total_cost = [[] for _ in blocks], 0
    for edit, cost, num_consumed, output_role in replay_edits(encoded, audit):
        block_index, offset = positions[max(num_consumed - 1, 0)]
        total_cost += cost
        if edit != DELETE:
            steps[block_index].append((edit, offset, output_role))

    defect_counts = Counter(defects)
    num_illegal = sum(
        left + right not in VALID_ROLE_TRANSITIONS for left, right in pairwise(roles)
    )
    report = {name: defect_counts[code] for code, name in DEFECT_TYPES.items()}
    report |= dict(
        gaps=_count_gaps(blocks), illegal=num_illegal, cost=total_cost, audit=audit
    )
    first_turn = 0
    for block, block_steps in zip(blocks, steps):
        yield conversation | report | {
            "block": block["block"],
            "first_turn": first_turn,
            "steps": block_steps,
        }
        first_turn = first_turn + len(block_steps)
        report = {}


def _count_gaps(blocks: list[dict]) -> int | None:
    """Count missing turn numbers within and between blocks. Adjacent blocks may share a turn number."""
    turn_stats = [block["numbers"] for block in blocks if block["numbers"][-1]]
    within = sum(
        last - first + 1 - num_distinct for first, last, num_distinct in turn_stats
    )
    between = sum(
        max(first - last - 1, 0) for (_, last, _), (first, _, _) in pairwise(turn_stats)
    )
    return within + between if within + between < 2**63 else None


def _classify_defects(blocks: list[dict]) -> Iterator[str]:
    seen = set()
    for block in blocks:
        for offset, defect in enumerate(block["faults"]):
            turn_hash = block["ids"][offset * ID_BYTES : (offset + 1) * ID_BYTES]
            yield "d" if turn_hash in seen and defect != "b" else defect
            seen.add(turn_hash)


def _build_edited_turn(step: Column, place: Column) -> Column:
    source = F.col("said")[step["source"]]
    edit = step["edit"]
    return F.struct(
        (F.col("first_turn") + place).alias("turn"),
        F.when(edit == KEEP, source["role"])
        .when(step["role"] == "u", "user")
        .otherwise("assistant")
        .alias("role"),
        F.when(edit == INSERT, "").otherwise(source["text"]).alias("text"),
        edit.alias("edit"),
    )
