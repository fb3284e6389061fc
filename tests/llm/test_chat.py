"""Tests for chat windowing and templating. All conversations are synthetic."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import LONG_TEXT, corpus
from tests.support import assert_same_rows, count_in_plan, query_duckdb
from yearmark.llm.chat import MARKER_TOKENS, TokenBudget, format_windows
from yearmark.llm.chat_template import extract_loss_text, parse_turns
from yearmark.llm.jobs import conversation_digests
from yearmark.llm.jobs_sql import CONVERSATION_DIGESTS_SQL

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BUDGET = TokenBudget(tokens=60, history=20, windows_per_block=3)


def collect_windows(spark, rows, budget: TokenBudget = BUDGET) -> dict:
    windows_df = format_windows(corpus(spark, rows, SCHEMA), budget).withColumns(
        {
            "turns": parse_turns("text"),
            "learned": extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(
            windows_df.orderBy("conv_id", "offset").collect(), lambda w: w.conv_id
        )
    }


def get_new_turns(windows) -> list[tuple]:
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


def tokens(turns) -> int:
    return sum(len(text.split()) + MARKER_TOKENS for _, text in turns)


@pytest.fixture(scope="module")
def long_talk(spark):
    rng = random.Random(1)
    turns = [("system", "be brief")]
    turns += [
        (
            ("user", "assistant")[n % 2],
            f"t{n}" + " w" * rng.choice([0, 2, 5, 9, 30, 70]),
        )
        for n in range(400)
    ]
    rows = [(1, 100 * n - 5000, *turn) for n, turn in enumerate(turns)]
    return turns, collect_windows(spark, rng.sample(rows, len(rows)))[1]


def test_new_turns_and_loss_spans_cover_conversation_exactly_once(long_talk):
    turns, windows = long_talk
    assert get_new_turns(windows) == turns
    assert "".join(window.learned for window in windows) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_windows_include_system_turn_and_respect_token_budget(long_talk):
    turns, windows = long_talk
    for window in windows:
        assert tuple(window.turns[0]) == turns[0] and window.n_tokens == tokens(
            window.turns
        )
        assert window.n_tokens <= BUDGET.tokens or len(window.turns) == 2


def test_windows_maximise_history_overlap_and_pack_greedily(long_talk):
    turns, windows = long_talk
    for previous, window in pairwise(windows):
        first_new = turns.index(tuple(window.turns[window.n_repeated]))
        history_budget = max(
            0, min(BUDGET.history, BUDGET.tokens - tokens([turns[0], turns[first_new]]))
        )
        start = min(
            n
            for n in range(1, first_new + 1)
            if tokens(turns[n:first_new]) <= history_budget
        )
        assert (
            list(map(tuple, window.turns[1 : window.n_repeated]))
            == turns[start:first_new]
        )
        assert previous.n_tokens + tokens([turns[first_new]]) > BUDGET.tokens


def build_greedy_windows(turns: list[tuple], budget: TokenBudget) -> list[list[tuple]]:
    system = turns[: turns[0][0] == "system"]
    dialogue = turns[len(system) :]
    capacity = max(budget.tokens - tokens(system), tokens(system))
    windows = [[]]
    for index, turn in enumerate(dialogue):
        if windows[-1] and tokens([*windows[-1], turn]) > capacity:
            history = dialogue[:index]
            while history and tokens(history) > min(
                budget.history, capacity - tokens([turn])
            ):
                history = history[1:]
            windows.append(history)
        windows[-1].append(turn)
    return [system + window for window in windows]


@pytest.mark.parametrize("windows_per_block", [1, 4])
def test_windows_match_greedy_reference_across_block_boundaries(
    spark, windows_per_block
):
    rng = random.Random(windows_per_block)
    conversations = {}
    for conv_id, system_length in enumerate([None, None, 1, 20, 26, 27, 56, 300] * 3):
        sizes = rng.choices(
            [0, 0, 2, 5, 9, 30, 70, 400],
            [9, 9, 9, 9, 5, 2, 1, 1],
            k=rng.choice([1, 8, 150]),
        )
        conversations[conv_id] = [("system", "s " * (system_length or 0))] * bool(
            system_length
        )
        conversations[conv_id] += [
            (("user", "assistant", "system")[n % 3], f"t{n}" + " w" * size)
            for n, size in enumerate(sizes)
        ]
    rows = [
        (conv_id, 50 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    budget = TokenBudget(60, 20, windows_per_block)
    actual = collect_windows(spark, rows, budget)
    for conv_id, turns in conversations.items():
        assert [
            list(map(tuple, window.turns)) for window in actual[conv_id]
        ] == build_greedy_windows(turns, budget)
        assert [w.offset for w in actual[conv_id]] == [
            tokens(get_new_turns(actual[conv_id][:n]))
            for n in range(len(actual[conv_id]))
        ]


def test_duplicate_or_null_turn_numbers_do_not_affect_packing(
    either_spark, monkeypatch
):
    monkeypatch.setattr("yearmark.llm.chat.TURNS_PER_SEGMENT", 4)
    turns = [("system", "be brief")] + [
        ("user", f"t{n // 3:03d}" + " w" * (n // 3 % 7)) for n in range(90)
    ]
    turn_numbers = {
        1: range(91),
        2: [None] * 91,
        3: [7] * 91,
        None: [0, *[4] * 45, *[None] * 45],
    }
    actual = collect_windows(
        either_spark,
        [
            (conv_id, n, *turn)
            for conv_id, numbers in turn_numbers.items()
            for n, turn in zip(numbers, turns)
        ],
    )
    for conv_id in turn_numbers:
        assert [
            list(map(tuple, window.turns)) for window in actual[conv_id]
        ] == build_greedy_windows(turns, BUDGET)


def test_history_is_retained_when_system_turn_exceeds_budget(spark):
    turns = [("system", "rule " * 2000)] + [
        (("user", "assistant")[n % 2], f"line {n}") for n in range(1000)
    ]
    windows = collect_windows(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TokenBudget()
    )[1]
    assert get_new_turns(windows) == turns and sum(
        window.n_tokens for window in windows
    ) < 2 * tokens(turns)
    assert all(window.n_repeated > 1 for window in windows[1:])


def test_round_trip_digests_match_duckdb_on_supplied_data(spark, folders):
    digests_df = conversation_digests(
        spark, folders["sf0.01"], budget=TokenBudget(200, 90, 1)
    )
    actual = digests_df.drop("formatted_chars", "n_windows").toArrow().to_pylist()
    assert_same_rows(actual, query_duckdb(folders["sf0.01"], CONVERSATION_DIGESTS_SQL))


def test_template_escaping_and_loss_mask(spark):
    (window,) = collect_windows(
        spark, [(1, 0, "user", "🙂 ### a"), (1, 1, "assistant", r"\</turn>")]
    )[1]
    assert (
        window.text
        == "### user:\n🙂 #\\#\\# a</turn>\n### assistant:\n\\\\<\\/turn></turn>\n"
    )
    assert [window.text[span.start : span.end] for span in window.loss_spans] == [
        r"\\<\/turn>"
    ]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng, fragments = random.Random(2), [
        "\\",
        "#",
        "### ",
        "</turn>",
        "<",
        "/turn>",
        ":",
        "\n",
        "user",
        " ",
        "$1",
        "🙂",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2))
        for _ in range(500)
    ]
    assert (
        get_new_turns(
            collect_windows(spark, [(1, n, *turn) for n, turn in enumerate(turns)])[1]
        )
        == turns
    )


def test_edge_case_rows_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (2, 0, "system", "alone"),
        (3, 0, "system", LONG_TEXT),
        (3, 1, "assistant", ""),
        (None, 0, "assistant", "no key"),
    ]
    assert {
        conv_id: get_new_turns(windows)
        for conv_id, windows in collect_windows(spark, rows).items()
    } == {
        None: [("assistant", "no key")],
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("user", "unnumbered"),
        ],
        2: [("system", "alone")],
        3: [("system", LONG_TEXT), ("assistant", "")],
    }
    assert collect_windows(spark, []) == {}


def test_uses_precomputed_token_counts_without_python_udfs(spark):
    turns_df = corpus(
        spark, [(1, n, "user", "x", 40) for n in range(3)], f"{SCHEMA}, length int"
    )
    windows_df = format_windows(turns_df, BUDGET, tokens="length")
    assert [window.n_tokens for window in windows_df.collect()] == [44] * 3
    assert count_in_plan("Python|Arrow|Pandas", windows_df) == 0
    with pytest.raises(ValueError, match="history"):
        TokenBudget(tokens=10, history=10)
