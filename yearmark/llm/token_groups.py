"""Bounded groups of token sets, stored as a token union and a bit matrix, with Jaccard similarity comparisons."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa

from yearmark.llm.workers import sorted_distinct

GROUP_FIELDS = (
    "ids array<bigint>, sizes array<bigint>, tokens array<bigint>, bits binary"
)
TOKENS_PER_PRODUCT = 4096
# Probe and index prefixes get one extra token per this many tokens. Each one raises the required prefix overlap by one.
TOKENS_PER_SPARE = 24

# Similar pairs across two groups, as (left member indices, right member indices, overlap counts).
Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def min_overlap(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return ceil(ratio * size) for each size, using exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def smaller_set_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the minimum overlap ratio for the smaller set of a similar pair. The larger set needs `threshold`."""
    return 2 * threshold / (1 + threshold)


@dataclass(frozen=True)
class Group:
    """Token sets with their `ids` and `sizes`. Row i of `bits` is a bitmap of the members containing `tokens[i]`."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, token_sets: Sequence[np.ndarray]) -> "Group":
        tokens = sorted_distinct(np.concatenate(token_sets))
        bits = np.zeros((len(tokens), (len(token_sets) + 7) // 8), np.uint8)
        for member, token_set in enumerate(token_sets):
            bits[np.searchsorted(tokens, token_set), member // 8] |= 128 >> member % 8
        return cls(
            ids, np.array([len(token_set) for token_set in token_sets]), tokens, bits
        )

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Group":
        ids, sizes, tokens = (
            row[name].values.to_numpy() for name in ("ids", "sizes", "tokens")
        )
        return cls(
            ids,
            sizes,
            tokens,
            np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(len(tokens), -1),
        )

    def fields(self) -> dict:
        return {
            "ids": self.ids,
            "sizes": self.sizes,
            "tokens": self.tokens,
            "bits": self.bits.tobytes(),
        }

    def links_within(self, threshold: Fraction) -> Links:
        """Return each similar pair within this group once."""
        rows = np.flatnonzero(np.bitwise_count(self.bits).sum(axis=1) > 1)
        left, right, overlaps = self._compare(
            np.arange(len(self.ids)), rows, self, rows, threshold
        )
        is_ordered = left < right
        return left[is_ordered], right[is_ordered], overlaps[is_ordered]

    def links_to(self, other: "Group", threshold: Fraction) -> Links:
        """Return similar pairs between this group and `other`. Pairs whose left set is larger may be omitted.

        A member's overlap with the other group's token union is an upper bound on its overlap with any member there.
        Only members whose bound reaches the minimum overlap are compared exactly.
        """
        _, left_rows, right_rows = np.intersect1d(
            self.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        upper_bounds = np.zeros(len(self.ids))
        for start in range(0, len(left_rows), TOKENS_PER_PRODUCT):
            upper_bounds += self._holders(
                left_rows[start : start + TOKENS_PER_PRODUCT]
            ).sum(axis=0)
        candidates = np.flatnonzero(
            upper_bounds
            >= min_overlap(smaller_set_overlap_ratio(threshold), self.sizes)
        )
        return (
            self._compare(candidates, left_rows, other, right_rows, threshold)
            if len(candidates)
            else (candidates,) * 3
        )

    def facing_outward(
        self, shared_tokens: np.ndarray, threshold: Fraction
    ) -> tuple["Group", np.ndarray, np.ndarray] | None:
        """Apply prefix filtering for cross-group matching. `shared_tokens` also occur in other groups, rarest first.

        Returns the members with enough shared tokens, restricted to those tokens, plus the probe and index
        tokens. Sets that overlap in n tokens still share k if each drops its n - k most frequent. So in a similar pair,
        the smaller set's probe prefix overlaps the larger set's index prefix by more than its number of extra tokens.
        """
        bits = self.bits[np.searchsorted(self.tokens, shared_tokens)]
        token_sets = [
            shared_tokens[bits[:, member // 8] & (128 >> member % 8) > 0]
            for member in range(len(self.ids))
        ]

        def get_prefixes(ratio: Fraction) -> list[np.ndarray]:
            prefix_specs = zip(
                token_sets,
                min_overlap(ratio, self.sizes),
                self.sizes // TOKENS_PER_SPARE,
            )
            return [
                tokens[: (len(tokens) - n + 1 + extra) * (len(tokens) >= n)]
                for tokens, n, extra in prefix_specs
            ]

        probe_prefixes = get_prefixes(smaller_set_overlap_ratio(threshold))
        index_prefixes = get_prefixes(threshold)
        candidates = [
            member for member, prefix in enumerate(index_prefixes) if len(prefix)
        ]
        if not candidates:
            return None
        pruned = replace(
            Group.of(self.ids[candidates], [token_sets[i] for i in candidates]),
            sizes=self.sizes[candidates],
        )
        return (
            pruned,
            sorted_distinct(np.concatenate(probe_prefixes)),
            sorted_distinct(np.concatenate(index_prefixes)),
        )

    def _holders(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.ids)).astype(
            np.float32
        )

    def _compare(
        self,
        candidates: np.ndarray,
        left_rows: np.ndarray,
        other: "Group",
        right_rows: np.ndarray,
        threshold: Fraction,
    ) -> Links:
        """Compare `candidates` with every member of `other`. `left_rows` and `right_rows` index the common tokens."""
        overlaps = np.zeros((len(candidates), len(other.ids)), np.int64)
        for start in range(0, len(left_rows), TOKENS_PER_PRODUCT):
            batch = slice(start, start + TOKENS_PER_PRODUCT)
            overlaps += (
                self._holders(left_rows[batch])[:, candidates].T
                @ other._holders(right_rows[batch])
            ).astype(np.int64)
        union_sizes = self.sizes[candidates, None] + other.sizes - overlaps
        left, right = np.nonzero(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        return candidates[left], right, overlaps[left, right]
