"""Fuzzy text fingerprints using context-triggered piecewise hashing.

A piece ends wherever a rolling hash of the last few bytes falls below a threshold, so boundaries
are content-defined (Kornblum, 2006). Each piece contributes one symbol to a signature,
and an edit changes only the symbols of the affected pieces.

The fingerprint format is `block:fine:medium:coarse:checksum`. The three signatures cover the whole text
with pieces of about one, two and four times `block` bytes, so that texts of fairly different
lengths still have a block size in common.

Repetitive text has few distinct rolling hashes, so doubling the block size once can take it from too
many pieces to almost none. In that case the smaller size is used and the signatures drop repeated pieces.
"""

import string
import zlib
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.lists import let
from yearmark.llm.workers import CHUNK_BYTES, utf8, value_udf

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
ROLLING_WINDOW_BYTES = 8
MIN_BLOCK_SIZE = 4
MAX_PIECES = 128
MIN_TARGET_PIECES = 32
NUM_SIGNATURES = 3
# Signatures shorter than this match by chance too often to receive a full score.
MIN_SIGNIFICANT_PIECES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(data: bytes) -> str:
    """Compute the fingerprint at the smallest block size that splits `data` into at most `MAX_PIECES` pieces.

    If that yields fewer than `MIN_TARGET_PIECES` pieces, use half that block size.
    """
    block_size, ends, hashes = (
        MIN_BLOCK_SIZE,
        np.empty(0, np.intp),
        np.empty(0, np.uint64),
    )
    for start in range(0, len(data), CHUNK_BYTES):
        ends, hashes = map(
            np.append, (ends, hashes), _find_piece_boundaries(data, start, block_size)
        )
        while len(ends) >= MAX_PIECES:
            block_size *= 2
            is_boundary = hashes < 2**64 // block_size
            ends, hashes = ends[is_boundary], hashes[is_boundary]
    if block_size > MIN_BLOCK_SIZE and len(ends) + 1 < MIN_TARGET_PIECES:
        block_size //= 2
        boundaries_per_chunk = [
            _find_piece_boundaries(data, start, block_size)
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        ends, hashes = map(np.concatenate, zip(*boundaries_per_chunk))

    def build_signature(size: int) -> str:
        boundaries = [0, *ends[hashes < 2**64 // size].tolist(), len(data)]
        view = memoryview(data)
        piece_hashes = [zlib.crc32(view[a:b]) for a, b in pairwise(boundaries) if a < b]
        return "".join(
            [
                BASE64_ALPHABET[piece_hash % len(BASE64_ALPHABET)]
                for piece_hash in _limit_pieces(piece_hashes)
            ]
        )

    return ":".join(
        [
            str(block_size),
            *(build_signature(block_size << n) for n in range(NUM_SIGNATURES)),
            f"{zlib.crc32(data):08x}",
        ]
    )


def _limit_pieces(piece_hashes: list[int]) -> list[int]:
    """Keep at most `MAX_PIECES` hashes in their original order, selected by lowest occurrence number, then lowest hash."""
    if len(piece_hashes) <= MAX_PIECES:
        return piece_hashes
    sort_order = np.argsort(piece_hashes, kind="stable")
    sorted_hashes = np.sort(piece_hashes)
    occurrence = np.arange(len(piece_hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return [
        piece_hashes[i]
        for i in np.sort(sort_order[np.argsort(occurrence, kind="stable")[:MAX_PIECES]])
    ]


def _find_piece_boundaries(
    data: bytes, start: int, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece end offsets and their rolling hashes for the chunk beginning at `start`."""
    hashes = _rolling_hashes(data, start, min(start + CHUNK_BYTES, len(data) - 1))
    boundary_indices = np.flatnonzero(hashes < 2**64 // block_size)
    return start + boundary_indices + 1, hashes[boundary_indices]


def _rolling_hashes(data: bytes, start: int, stop: int) -> np.ndarray:
    """Compute a multiplicative hash of the byte window ending at each position."""
    padded = data[max(0, start - ROLLING_WINDOW_BYTES) : stop].rjust(
        stop - start + ROLLING_WINDOW_BYTES, b"\n"
    )
    return (
        np.ndarray(stop - start, ">u8", padded, offset=1, strides=(1,))
        * _HASH_MULTIPLIER
    )


def add_fingerprints(
    docs: DataFrame, text_cols: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Add a fingerprint column for each output name and input column in `text_cols` (default: `fingerprint` from `text`).

    Existing columns with those names are replaced. Texts are hashed in full, equal texts have equal fingerprints, and
    null is treated as empty. Rows are processed independently without a shuffle, and empty input returns no rows.
    """
    fingerprint_udf = value_udf(docs.sparkSession, lambda: fingerprint, "string")
    return docs.withColumns(
        {
            name: fingerprint_udf(utf8(text))
            for name, text in (text_cols or {"fingerprint": "text"}).items()
        }
    )


def compare_texts(
    docs: DataFrame, other_texts: Mapping[str, Column | str], text: str = "text"
) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and a `near_<name>` similarity for each of `other_texts`."""
    fingerprinted = add_fingerprints(
        docs,
        {"fingerprint": text}
        | {f"{name}_fingerprint": other_texts[name] for name in other_texts},
    )
    return fingerprinted.withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in other_texts
        }
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is the normalized Levenshtein similarity of the signatures at the smallest common block size.
    Identical fingerprints score 1, and those without a common block size score 0.
    """

    def score_pair(pair: Column) -> Column:
        block_sizes = [pair[side][0].cast("double") for side in (0, 1)]
        level_offsets = [
            F.round(F.log2(F.greatest(*block_sizes) / block_size)).cast("int")
            for block_size in block_sizes
        ]
        signatures = [
            F.get(pair[side], 1 + offset) for side, offset in enumerate(level_offsets)
        ]
        max_length = F.greatest(*map(F.length, signatures))
        similarity = (max_length - F.levenshtein(*signatures)) / F.greatest(
            max_length, F.lit(MIN_SIGNIFICANT_PIECES)
        )
        level_diff = level_offsets[0] + level_offsets[1]
        return (
            F.when(pair[0] == pair[1], 1.0)
            .when(level_diff < NUM_SIGNATURES, similarity)
            .when(level_diff.isNotNull(), 0.0)
        )

    return let(F.array(F.split(left, ":"), F.split(right, ":")), score_pair)
