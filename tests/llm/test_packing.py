import random
import sys
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, corpus
from tests.support import query_duckdb
from yearmark.llm.byte_tokens import add_token_ids
from yearmark.llm.cutting_stock import (
    solve_knapsack,
    solve_lp_relaxation,
    round_patterns,
)
from yearmark.llm.jobs import (
    BPE_TOKENIZER,
    BYTE_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_path,
)
from yearmark.llm.packing import Packing, assemble_sequences


def reference_token_ids(tokenizer_name: str, texts: list[str | None]) -> list[bytes]:
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def make_unique_token_documents(spark, lengths: list[int]):
    """Create synthetic documents of the given lengths with globally unique token IDs."""
    ids = (
        np.split(np.arange(1, sum(lengths) + 1, dtype="<u4"), np.cumsum(lengths)[:-1])
        if lengths
        else []
    )
    return corpus(
        spark,
        [(doc_id, token_ids.tobytes()) for doc_id, token_ids in enumerate(ids)],
        "doc_id bigint, ids binary",
    )


def assert_gapless(spans: list[tuple[int, int]]) -> int:
    starts, lengths = zip(*sorted(spans))
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]] and min(lengths) > 0
    return sum(lengths)


@given(st.lists(st.floats(-1, 1), min_size=1, max_size=7))
@settings(deadline=None, max_examples=40)
def test_knapsack_matches_brute_force(prices):
    capacity = len(prices)
    price_by_length = np.array([0, *prices])
    patterns = [
        list(p)
        for n in range(capacity + 1)
        for p in combinations_with_replacement(range(1, capacity + 1), n)
    ]
    assert solve_knapsack(price_by_length)[0][capacity] == approx(
        max(price_by_length[p].sum() for p in patterns if sum(p) <= capacity)
    )


@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10**9) | st.integers(1, 5), max_size=15
    )
)
@settings(deadline=None)
def test_lp_relaxation_is_optimal_and_rounding_gap_is_bounded(demand):
    relaxation = solve_lp_relaxation(demand, 40, tolerance=0, max_pivots=10_000)
    assert relaxation.amounts.sum() == approx(relaxation.floor, rel=1e-6)
    pattern_counts = round_patterns(relaxation, demand, 40)
    packed_counts = Counter()
    for pattern, count in pattern_counts.items():
        packed_counts.update(
            {length: count * pattern.count(length) for length in pattern}
        )
    assert packed_counts == demand and max(map(sum, pattern_counts), default=0) <= 40
    assert (
        relaxation.floor * (1 - 1e-9)
        <= pattern_counts.total()
        <= relaxation.floor * (1 + 1e-6) + 3
    )


def test_column_generation_improves_on_greedy_solution():
    # Longest-first packing pairs 51 with 27 and wastes the remaining capacity. The optimal packing needs no padding.
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        round_patterns(
            solve_lp_relaxation(demand, 100, max_pivots=0), demand, 100
        ).total()
        == 1100
    )
    assert round_patterns(solve_lp_relaxation(demand, 100), demand, 100) == {
        (51, 26, 23): 600,
        (27, 27, 23, 23): 300,
    }


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, BPE_TOKENIZER])
def test_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\xa0\u2028\x1c\x85\u180e",
        "  ",
        "a",
        "'s",
        "'",
        "É",
        "12",
        "!?",
        "語",
        "🙂",
        "\U000e0fff",
    ]
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a<|endoftext|>  b",
        " " * 50_000 + "x",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode // 8, 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [f"a{chr(code_point)}'s 1{chr(code_point)}." for code_point in code_points]
    table = (
        add_token_ids(
            corpus(spark, list(enumerate(texts))), resolve_tokenizer_path(name), 1
        )
        .orderBy("doc_id")
        .toArrow()
    )
    assert table["token_ids"].to_pylist() == reference_token_ids(name, texts)


@pytest.mark.parametrize(
    "lengths, most_pieces",
    [
        ([n * 7 % 61 + 1 for n in range(300)], 300),
        ([33] * 200, 400),
        ([64, 128, 0, 1000], 19),
        ([16], 1),
        ([], 0),
    ],
    ids=["mixed", "awkward", "long", "power of two", "none"],
)
def test_sequences_contain_each_token_once_with_bounded_padding(
    either_spark, lengths, most_pieces
):
    packing = Packing.plan(
        make_unique_token_documents(either_spark, lengths), 64, ids="ids"
    )
    sequences = assemble_sequences(packing.place(packing.pieces), 64).collect()
    first_token_ids = np.cumsum([1, *lengths])
    packed_ids = []
    for sequence in sequences:
        ids, n = np.frombuffer(sequence.token_ids, "<u4"), sequence.n_tokens
        assert (
            assert_gapless([(piece.offset, piece.length) for piece in sequence.pieces])
            == n
        )
        assert len(ids) == (n if n.bit_count() == 1 else 64) and not ids[n:].any()
        assert [ids[p.offset] for p in sequence.pieces] == [
            first_token_ids[p.doc_id] + p.start for p in sequence.pieces
        ]
        packed_ids += ids[:n].tolist()
    assert sorted(packed_ids) == list(range(1, sum(lengths) + 1))
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert (len(sequences) - 1) * 64 * 0.99 <= sum(lengths)
    assert sum(len(sequence.pieces) for sequence in sequences) <= most_pieces


def test_packing_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (None, bytes(12)),
        (1, bytes(20)),
        (1, bytes(20)),
        (1, bytes(12)),
        (2, None),
    ]
    packing = Packing.plan(
        corpus(spark, rows, "doc_id bigint, ids binary"), 8, ids="ids"
    )
    placements = (
        packing.place(packing.pieces)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert sorted(map(tuple, placements)) == [
        (0, 0, 5),
        (0, 5, 3),
        (1, 0, 5),
        (1, 5, 3),
    ]


def test_job_packs_all_tokens_and_splits_only_at_multiples_of_sequence_length(
    spark, folders
):
    docs = query_duckdb(folders["sf0.01"], "SELECT doc_id, text FROM documents")
    ids = dict(
        zip(
            [doc["doc_id"] for doc in docs],
            reference_token_ids(BYTE_TOKENIZER, [doc["text"] for doc in docs]),
        )
    )
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for doc_id, start, length, checksum, size, sequence_id, offset in packed_pieces(
        spark, folders["sf0.01"]
    ).collect():
        assert (checksum, 4 * size) == (
            zlib.crc32(ids[doc_id][4 * start : 4 * (start + length)]),
            len(ids[doc_id]),
        )
        assert start % 2048 == 0
        spans_by_doc[doc_id].append((start, length))
        spans_by_sequence[sequence_id].append((offset, length))
    assert {
        doc_id: 4 * assert_gapless(spans) for doc_id, spans in spans_by_doc.items()
    } == {d: len(ids[d]) for d in ids}
    sequence_lengths = list(map(assert_gapless, spans_by_sequence.values()))
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.995 * 2048
