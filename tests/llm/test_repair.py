"""Tests for conversation repair. All turns are synthetic, and many are intentionally malformed."""

import random
import re
from itertools import product

import pytest

from tests.llm.plain_conversations import find_min_cost_repair, build_repair_report
from tests.llm.samples import LONG_TEXT, corpus
from tests.support import collect_sorted_tuples
from yearmark.llm.edit_search import cheapest_edits, replay_edits
from yearmark.llm.jobs import describe_repair
from yearmark.llm.repair import repair_conversations

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def turns_from_outline(outline: str) -> list[tuple[str, str]]:
    return [
        (s.lower(), "" if s == "x" else str(n) + "." * s.islower())
        for n, s in enumerate(outline)
    ]


def test_edit_search_matches_reference_on_all_short_outlines():
    for outline in (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoSUAx", repeat=length)
    ):
        assert (
            cheapest_edits(outline)
            == find_min_cost_repair(turns_from_outline(outline))[1]
        ), outline


@pytest.mark.parametrize("sound", ["ua", "UA", "uA"])
def test_edit_search_between_valid_runs_matches_reference(sound):
    rng = random.Random(sound)
    for _ in range(150):
        runs = [
            (sound * 9)[rng.randrange(2) : rng.randrange(14)] + rng.choice("suaoSUAOx")
            for _ in range(4)
        ]
        assert (
            cheapest_edits("".join(runs))
            == find_min_cost_repair(turns_from_outline("".join(runs)))[1]
        )


@pytest.mark.parametrize("symbols", ["suaoSUAOx", "UUUUSx", "xxxxxxsUA"])
def test_chunked_edit_search_matches_reference(symbols):
    rng = random.Random(symbols)
    for outline in (
        "".join(rng.choices(symbols, k=rng.randrange(20, 100))) for _ in range(100)
    ):
        assert (
            cheapest_edits(outline)
            == find_min_cost_repair(turns_from_outline(outline))[1]
        ), outline


@pytest.mark.parametrize("unit", ["ua", "u", "U", "x", "UUAS", "uauauauauauauxuA"])
def test_edit_search_scales_to_long_conversations(unit):
    outline = unit * (10_000 // len(unit))
    transitions = list(replay_edits(outline, cheapest_edits(outline)))
    assert re.fullmatch(
        "(ua)*", "".join(state for edit, _, _, state in transitions if edit != "D")
    )
    assert transitions[-1][2] == len(outline)


@pytest.mark.parametrize("block_bits", [1, 10])
def test_reports_and_repaired_turns_match_reference(spark, block_bits):
    rng = random.Random(block_bits)
    roles = ["user", "assistant", "system", "usher", "User", "tool", "", None]
    texts = [
        "Yes.",
        "No!\r\n",
        "Why? \x0b",
        "cut o",
        "so.\xa0",
        " \t",
        "",
        None,
        "語。",
        *(f"{n}." for n in range(20)),
    ]

    def make_random_row(conv_id: int | None) -> tuple:
        role = rng.choices(roles, [8, 8, 2, 1, 1, 1, 1, 1])[0]
        return conv_id, rng.choice([None, *range(-3, 12)]), role, rng.choice(texts)

    rows = [
        make_random_row(conv_id)
        for conv_id in (None, *range(150))
        for _ in range(rng.randint(1, 12))
    ]
    rows += [(200, None, "user", LONG_TEXT)] * 2
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    repair = repair_conversations(
        corpus(spark, rows, TURNS_SCHEMA).repartition(3), block_bits=block_bits
    )
    assert collect_sorted_tuples(describe_repair(repair)) == [
        (conv_id, *build_repair_report(turns))
        for conv_id, turns in conversations.items()
    ]


def test_blockwise_repair_handles_duplicate_and_null_turn_numbers(tight_spark):
    rng = random.Random(3)
    messages = [
        (rng.choice(["user", "assistant"]), f"{rng.randrange(30)}{rng.choice('.. ')}")
        for _ in range(60)
    ]
    conversations = {
        1: [(None, *message) for message in messages],
        2: [(rng.choice([3, 9, 9]), *message) for message in messages],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    repair = repair_conversations(corpus(tight_spark, rows, TURNS_SCHEMA), block_bits=2)
    assert collect_sorted_tuples(describe_repair(repair)) == [
        (conv_id, *build_repair_report(turns))
        for conv_id, turns in conversations.items()
    ]


def test_repaired_turns_record_their_edit_operation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 5, "user", "Hello!"),
        (1, 6, "user", "Bye."),
    ]
    repair = repair_conversations(
        corpus(spark, [*rows, (1, 7, "assistant", " ")], TURNS_SCHEMA)
    )
    assert collect_sorted_tuples(repair.report) == [(1, 3, 1, 0, 0, 2, 10, "KKIKRD")]
    assert [row[1:] for row in collect_sorted_tuples(repair.turns)] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hi.", "K"),
        (2, "assistant", "", "I"),
        (3, "user", "Hello!", "K"),
        (4, "assistant", "Bye.", "R"),
    ]


def test_repair_handles_empty_input_and_turn_gap_overflow(spark):
    assert (
        collect_sorted_tuples(
            describe_repair(repair_conversations(corpus(spark, [], TURNS_SCHEMA)))
        )
        == []
    )
    max_gap_rows = [
        (1, -(2**63), "user", "First."),
        (1, 2**63 - 1, "assistant", "Last."),
    ]
    assert collect_sorted_tuples(
        repair_conversations(corpus(spark, max_gap_rows, TURNS_SCHEMA)).report
    ) == [(1, None, 0, 0, 0, 0, 0, "KK")]
