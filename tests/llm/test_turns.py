"""Tests for assigning conversation turns to blocks. All turns are synthetic."""

from collections import Counter

from tests.support import count_in_plan
from yearmark.llm.turns import with_blocks
from yearmark.runtime import create_local_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, text string"


def test_blocks_are_bounded_and_ordered_with_duplicate_or_null_turn_numbers(
    either_spark,
):
    rows = [(1, None, f"unnumbered {n}") for n in range(50)] + [
        (1, 5, "always the same")
    ] * 70
    rows += [(1, n, "numbered") for n in range(-9, 30)] + [
        (None, 0, f"no key {n % 4}") for n in range(30)
    ]
    result_rows = with_blocks(
        create_local_dataframe(either_spark, rows, TURNS_SCHEMA),
        "conv_id",
        "turn",
        ["turn", "text"],
        2,
    ).collect()
    assert Counter(row[:3] for row in result_rows) == Counter(rows)
    assert max(Counter((row.conv_id, row.block) for row in result_rows).values()) == 4
    for conv_id in 1, None:
        conv_rows = [row for row in result_rows if row.conv_id == conv_id]
        blocks = [
            row.block
            for row in sorted(
                conv_rows, key=lambda r: (r.turn is not None, r.turn, r.text, r.block)
            )
        ]
        assert blocks == sorted(blocks)


def test_block_assignment_avoids_shuffle_when_turn_numbers_are_not_skewed(spark):
    turns_df = create_local_dataframe(
        spark, [(1, n // 2, "twice") for n in range(40)], TURNS_SCHEMA
    )
    result_df = with_blocks(turns_df, "conv_id", "turn", ["turn", "text"], 2)
    assert all(row.block == (row.turn // 4, 0) for row in result_df.collect())
    assert count_in_plan("Exchange", result_df) == 0
