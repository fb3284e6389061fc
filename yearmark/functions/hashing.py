"""Signed feature hashing with standard MurmurHash3.

Spark's built-in hash functions use a fixed seed of 42, so their bucket assignments would not
match those of other tools. The hash is therefore computed on Arrow batches instead.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearmark.functions.sparse import cell

# Reference constants for MurmurHash3 (x86, 32-bit).
WORD_MULTIPLIERS = (0xCC9E2D51, 0x1B873593)
STATE_INCREMENT = 0xE6546B64
FINAL_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
# Reference constants for SplitMix64.
SPLITMIX_STEP = 0x9E3779B97F4A7C15
SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
QUANTILE_BITS = 10

_NORMAL_QUANTILES = np.array(
    [
        NormalDist().inv_cdf((n + 0.5) / 2**QUANTILE_BITS)
        for n in range(2**QUANTILE_BITS)
    ]
)


def hashed_cells(terms: Column, n_buckets: int) -> Column:
    """Hash each term array into non-zero cells. Each occurrence adds +1 or -1 to bucket |hash| mod `n_buckets`."""

    @F.arrow_udf("array<struct<slot:int,value:double>>")
    def sum_by_bucket(term_lists: pa.Array) -> pa.Array:
        encoded = term_lists.flatten().dictionary_encode()
        hashes = murmur3(encoded.dictionary).astype(np.int64)[
            encoded.indices.to_numpy()
        ]
        row_indices = np.repeat(
            np.arange(len(term_lists)),
            pc.list_value_length(term_lists).fill_null(0).to_numpy(),
        )
        flat_indices, inverse = np.unique(
            row_indices * n_buckets + np.abs(hashes) % n_buckets, return_inverse=True
        )
        sums = np.bincount(inverse, np.where(hashes < 0, -1.0, 1.0)).astype(np.float64)
        flat_indices = flat_indices[sums != 0]
        sums = sums[sums != 0]
        offsets = np.searchsorted(
            flat_indices, np.arange(len(term_lists) + 1) * n_buckets
        ).astype(np.int32)
        cells = pa.StructArray.from_arrays(
            [(flat_indices % n_buckets).astype(np.int32), sums], ["slot", "value"]
        )
        return pa.ListArray.from_arrays(offsets, cells)

    # Mark the UDF nondeterministic so Catalyst does not inline it into a model's call, which would fail to plan.
    sums = sum_by_bucket.asNondeterministic()(terms)
    return F.transform(
        sums, lambda c: cell(c["slot"], c["slot"].cast("string"), c["value"])
    )


def murmur3(texts: pa.Array) -> np.ndarray:
    """Return the signed 32-bit MurmurHash3 (seed 0) of each string's UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    # Zero-pad each string so that its full 32-bit words are followed by exactly one tail word.
    words = np.frombuffer(
        b"".join(text + bytes(4 - len(text) % 4) for text in encoded), "<u4"
    )
    words = _rotate_left(words * WORD_MULTIPLIERS[0], 15) * WORD_MULTIPLIERS[1]
    tail_indices = np.cumsum(lengths // 4 + 1) - 1
    cursor = tail_indices - lengths // 4

    state = np.zeros(len(encoded), np.uint32)
    active = np.flatnonzero(cursor < tail_indices)
    while active.size:
        state[active] = (
            _rotate_left(state[active] ^ words[cursor[active]], 13) * 5
            + STATE_INCREMENT
        )
        cursor[active] += 1
        active = active[cursor[active] < tail_indices[active]]

    state ^= words[tail_indices] ^ lengths.astype(np.uint32)
    state = (state ^ state >> 16) * FINAL_MULTIPLIERS[0]
    state = (state ^ state >> 13) * FINAL_MULTIPLIERS[1]
    return (state ^ state >> 16).view(np.int32)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (32 - bits)


def hashed_normal_matrix(slots: np.ndarray, columns: range, seed: int) -> np.ndarray:
    """Return a slice of a virtual standard normal matrix, generating each entry by hashing its row and column index."""
    initial_state = np.uint64((seed + 1) * SPLITMIX_ROUNDS[0][1] % 2**64)
    state = (
        slots.astype(np.uint64)[:, None] << 32 | np.array(columns, np.uint64)
    ) * np.uint64(SPLITMIX_STEP) + initial_state
    for shift, multiplier in SPLITMIX_ROUNDS:
        state ^= state >> shift
        state *= np.uint64(multiplier)
    return (_NORMAL_QUANTILES / _NORMAL_QUANTILES.std())[
        (state >> 64 - QUANTILE_BITS).view(np.int64)
    ]


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a pseudorandom 64-bit hash of each row's non-map columns, including its key, independent of row order."""
    hashable_cols = [
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    ]
    return F.xxhash64(F.lit(seed), *hashable_cols)
