"""Tests for fuzzy-hash fingerprints. All texts and the edits applied to them are synthetic."""

import zlib
from itertools import combinations, count, pairwise

import pytest

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, corpus, random_words
from tests.support import collect_sorted_tuples
from yearmark.llm.fingerprints import (
    MIN_TARGET_PIECES,
    MAX_PIECES,
    BASE64_ALPHABET,
    add_fingerprints,
    fingerprint,
    fingerprint_similarity,
)
from yearmark.llm.neighbours import with_next_text
from yearmark.runtime import create_local_dataframe


def reference_fingerprint(data: bytes) -> str:
    window = int.from_bytes(b"\n" * 8)
    rolling_hashes = []
    for byte in data[:-1]:
        window = (window << 8 | byte) % 2**64
        rolling_hashes.append(window * 0x9E3779B97F4A7C15 % 2**64)

    def hash_pieces(block_size: int) -> list[int]:
        boundaries = [
            0,
            *(
                i
                for i, value in enumerate(rolling_hashes, 1)
                if value < 2**64 // block_size
            ),
            len(data),
        ]
        return [
            zlib.crc32(data[start:end]) for start, end in pairwise(boundaries) if data
        ]

    def build_signature(block_size: int) -> str:
        hashes = hash_pieces(block_size)
        selected_indices = sorted(
            range(len(hashes)), key=lambda i: (hashes[:i].count(hashes[i]), hashes[i])
        )[:MAX_PIECES]
        return "".join(
            BASE64_ALPHABET[hashes[i] % 64] for i in sorted(selected_indices)
        )

    block_size = next(4 << n for n in count() if len(hash_pieces(4 << n)) <= MAX_PIECES)
    block_size = (
        max(4, block_size // 2)
        if len(hash_pieces(block_size)) < MIN_TARGET_PIECES
        else block_size
    )
    return f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}:{build_signature(4 * block_size)}:{zlib.crc32(data):08x}"


def reference_similarity(left: str, right: str) -> float:
    left_signatures, right_signatures = (
        {int(f.split(":")[0]) << n: f.split(":")[n + 1] for n in range(3)}
        for f in (left, right)
    )
    if left == right or not left_signatures.keys() & right_signatures:
        return float(left == right)
    a, b = (
        signatures[min(left_signatures.keys() & right_signatures)]
        for signatures in (left_signatures, right_signatures)
    )
    distances = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_row, distances = distances, [row]
        for column, char_b in enumerate(b):
            distances.append(
                min(
                    prev_row[column] + (char_a != char_b),
                    prev_row[column + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return (max(len(a), len(b)) - distances[-1]) / max(len(a), len(b), 8)


def compute_similarities(spark, pairs) -> list[float]:
    fingerprint_pairs = [
        [text if text is None else fingerprint(text.encode()) for text in pair]
        for pair in pairs
    ]
    return [
        row[0]
        for row in create_local_dataframe(
            spark, fingerprint_pairs, "a string, b string"
        )
        .select(fingerprint_similarity("a", "b"))
        .collect()
    ]


TEXTS = [
    "",
    "a",
    "short text",
    "\0" * 999,
    "ab" * 999,
    "one of many lines\n" * 400,
    LONG_TEXT,
]


@pytest.mark.parametrize("text", TEXTS, ids=len)
def test_fingerprint_matches_rolling_hash_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text.encode())


def test_similarity_decreases_as_more_text_changes(spark):
    words = random_words(1, 2000)
    other_words = random_words(2, 2000)
    variants = [
        words,
        ["new", *words],
        words[:-1],
        words[:1000] + other_words[1000:],
        words[:1000],
        other_words,
        words[:20],
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    identical, prefixed, truncated, half_replaced, halved, unrelated, tiny = scores = (
        compute_similarities(spark, pairs)
    )
    assert (
        identical == 1
        and min(prefixed, truncated) > 0.9
        and unrelated < 0.2
        and tiny == 0
    )
    assert 0.3 < half_replaced < 0.7 and 0.3 < halved < 0.7
    assert compute_similarities(spark, [pair[::-1] for pair in pairs]) == scores


def test_short_and_null_texts_produce_no_false_matches(spark):
    empty_score, null_score, *short_scores = compute_similarities(
        spark, [("", ""), ("a", None), ("", "a"), *(("a", str(n)) for n in range(200))]
    )
    assert empty_score == 1 and null_score is None and max(short_scores) <= 0.125


def test_add_fingerprints_handles_edge_case_rows(spark):
    rows = add_fingerprints(corpus(spark, EDGE_CASE_ROWS)).collect()
    assert [row.fingerprint for row in rows] == [
        fingerprint((text or "").encode()) for _, text in EDGE_CASE_ROWS
    ]
    assert add_fingerprints(corpus(spark, [])).collect() == []


def test_similarity_matches_edit_distance_reference(spark):
    texts = [
        " ".join(random_words(1, size) + random_words(size, size // 3))
        for size in (0, 1, 3, 40, 90, 170, 400, 900, 4000)
    ]
    pairs = list(combinations(texts + TEXTS[:-1], 2))
    assert compute_similarities(spark, pairs) == [
        reference_similarity(*(fingerprint(text.encode()) for text in pair))
        for pair in pairs
    ]


def test_repetitive_text_stays_similar_after_single_character_insertion(spark):
    texts = [
        (" ".join(random_words(n, 3 + n % 9)) + "\n") * (60 + 40 * n) for n in range(60)
    ]
    assert (
        min(
            compute_similarities(
                spark, [(text, f"{text[:777]}#{text[777:]}") for text in texts]
            )
        )
        > 0.8
    )
    assert max(compute_similarities(spark, pairwise(texts))) < 0.6


def test_with_next_text_pairs_consecutive_rows_and_wraps_around(spark):
    rows = [*EDGE_CASE_ROWS, *((n * n, str(n)) for n in range(3, 400))]
    rows.remove(next(row for row in rows if row[0] == -(2**63)))
    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is not None, row),
    )
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert (
        collect_sorted_tuples(with_next_text(corpus(spark, rows))) == expected
        and collect_sorted_tuples(with_next_text(corpus(spark, []))) == []
    )
