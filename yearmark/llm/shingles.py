"""Compute the distinct word shingle sets of a corpus and prefilter them for similarity matching."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from yearmark.llm.workers import sorted_distinct, split_words, utf8, value_udf
from yearmark.runtime import materialize

SAMPLED_PER_SET = 7
# The prefilter's sampling rate, as a multiple of the maximum fraction of unshared shingles in a matching set.
SCREEN_MARGIN = Fraction(8, 5)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(data: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle, and a text with no words yields none.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, split_words(data.lower())), np.uint64)
    count = max(len(hashes) - shingle_size + 1, min(len(hashes), 1))
    shingles = np.zeros(count, np.uint64)
    for offset in range(min(shingle_size, len(hashes))):
        shingles *= _HASH_MULTIPLIER
        shingles += hashes[offset : offset + count]
    return sorted_distinct(shingles.view(np.int64))


def digest(tokens: np.ndarray) -> int:
    """Return a signed 64-bit hash of an entire shingle set."""
    return xxh3_64_intdigest(tokens) - 2**63


@dataclass(frozen=True)
class ShingledTexts:
    """Shingle sets for a DataFrame of (id, text). They are larger than the texts, so they are recomputed on demand."""

    texts: DataFrame
    words: int

    def per_set(self, func: Callable[[np.ndarray], object], return_type: str) -> Column:
        """Return a column that applies `func` to the shingle set of each row's text."""
        shingle_size = self.words

        def apply_to_text(data: bytes) -> object:
            return func(shingle_set(data, shingle_size))

        return value_udf(self.texts.sparkSession, lambda: apply_to_text, return_type)(
            utf8("text")
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Each row's `id`, 128-bit `set` fingerprint, set `size` and `lowest` hashes (a bottom-k sketch)."""

        def build_profile(tokens: np.ndarray) -> tuple:
            return (
                (digest(tokens), int(tokens.sum())),
                len(tokens),
                tokens[:SAMPLED_PER_SET],
            )

        profile = self.per_set(
            build_profile,
            "set struct<digest:bigint,sum:bigint>, size bigint, lowest array<bigint>",
        )
        return materialize(
            self.texts.select("id", profile.alias("profile")).select("id", "profile.*")
        )

    @cached_property
    def sets(self) -> DataFrame:
        """The distinct non-empty sets in `rows`, each with its smallest id and its row count as `copies`."""
        grouped = self.rows.filter("size > 0").groupBy("set", "size", "lowest")
        return materialize(
            grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies")).filter(
                "id is not null"
            )
        )

    def linkable(self, threshold: Fraction) -> DataFrame:
        """Return the `sets` that could reach a Jaccard `threshold`, with the fraction found unshared as `lonely`.

        A matching set must share at least `threshold` of its shingles with other sets. Checking one
        hash range across the corpus for unshared shingles is enough to rule out most sets.
        """
        max_distance = 1 - threshold
        max_hash = int(min(1, SCREEN_MARGIN * max_distance) * (2**64 - 1)) - 2**63
        sample_col = self.per_set(
            lambda t: (digest(t), t[t <= max_hash]),
            "digest bigint, tokens array<bigint>",
        )
        samples = self.texts.select(sample_col.alias("sample"))
        postings = samples.select(
            "sample.digest", F.explode_outer("sample.tokens").alias("token")
        )
        digest_bounds = postings.groupBy("token").agg(
            F.min("digest").alias("digest"), F.max("digest").alias("other")
        )
        unshared_counts = (
            digest_bounds.filter("digest = other and token is not null")
            .groupBy("digest")
            .count()
        )

        joined = self.sets.join(
            unshared_counts, F.col("set.digest") == F.col("digest"), "left"
        ).fillna(0, ["count"])
        candidates = joined.filter(
            F.col("count") * max_distance.denominator
            <= F.col("size") * max_distance.numerator
        )
        return materialize(
            candidates.select(
                "id", "size", "lowest", (F.col("count") / F.col("size")).alias("lonely")
            )
        )
