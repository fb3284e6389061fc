"""Pack tokenized documents into fixed-capacity training sequences with little padding and few splits.

Packing is planned on the histogram of piece lengths, which has at most `capacity` entries.
The planned patterns define numbered slots for each length, and the n-th piece of a given length
is assigned to the n-th slot. One shuffle therefore places all pieces, regardless of their number.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearmark.functions.lists import constant_array
from yearmark.llm.bpe import ID_BYTES
from yearmark.llm.cutting_stock import Pattern, solve_lp_relaxation, round_patterns
from yearmark.operators.lookup import Lookup
from yearmark.operators.ordering import running_totals
from yearmark.runtime import create_local_dataframe, materialize

PIECES_PER_BUCKET = 256
# A series of slots: `copies` adjacent slots starting at `offset`, in each sequence from `sequence` onward.
SERIES_TYPE = "array<struct<first_rank:bigint,copies:int,sequence:bigint,offset:int>>"


@dataclass(frozen=True)
class Packing:
    """A packing plan: document `pieces` (key, start, length, doc_tokens, token_ids) and their sequence `patterns`."""

    pieces: DataFrame
    patterns: Counter[Pattern]
    capacity: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        capacity: int,
        max_padding: float = 0.01,
        key: str = "doc_id",
        ids: str = "token_ids",
    ) -> "Packing":
        """Split documents into pieces and choose the packing patterns. `ids` holds packed 32-bit integers.

        Each document yields as many full sequences as possible, plus one piece for the remainder. Remainders in
        underfilled patterns are split further only if the padding ratio would exceed `max_padding`, e.g. when most
        documents have the same length. Documents with null or empty ids yield no pieces. Null and duplicate
        keys get no special treatment. Other columns are ignored, and empty input yields no pieces.
        """
        size = (F.octet_length(ids) / ID_BYTES).cast("long").alias("doc_tokens")
        docs_df = materialize(
            docs.select(key, F.col(ids).alias("token_ids"), size)
        ).filter(F.col("doc_tokens") > 0)
        remainder = (F.col("doc_tokens") % capacity).cast("int")
        full_chunks = F.expr(f"doc_tokens div {capacity}")
        histogram = (
            docs_df.groupBy(remainder).agg(F.count("*"), F.sum(full_chunks)).collect()
        )
        remainders = {length: n for length, n, _ in histogram if length}
        num_full = sum(n for _, _, n in histogram)
        splits, patterns = _choose_patterns(remainders, num_full, capacity, max_padding)

        def to_spans(lengths: Pattern) -> list[dict]:
            return [
                {"start": start, "length": n}
                for start, n in zip(accumulate(lengths, initial=0), lengths)
            ]

        def make_span(start: Column, length: Column) -> Column:
            return F.struct(
                start.cast("long").alias("start"), length.cast("long").alias("length")
            )

        spans_by_remainder = [
            to_spans(splits.get(length, ())) for length in range(capacity)
        ]
        remainder_spans = constant_array(
            spans_by_remainder, "array<struct<start:int,length:int>>"
        )[remainder]
        all_spans = F.concat(
            F.transform(
                F.array_repeat(F.lit(capacity), full_chunks.cast("int")),
                lambda n, i: make_span(n * i, n),
            ),
            F.transform(
                remainder_spans,
                lambda s: make_span(full_chunks * capacity + s["start"], s["length"]),
            ),
        )
        id_slice = F.expr(
            f"substring(token_ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
        )
        pieces = docs_df.select("*", F.inline(all_spans))
        return cls(
            pieces.select(
                key, "start", "length", "doc_tokens", id_slice.alias("token_ids")
            ),
            patterns,
            capacity,
        )

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add each piece's zero-based `sequence_id` and its `offset` in that sequence. Pieces are contiguous.

        `pieces` must contain all rows of `self.pieces`. Callers may first replace `token_ids` with a smaller payload.
        """
        series = create_local_dataframe(
            pieces.sparkSession,
            self._series().items(),
            f"length bigint, _series {SERIES_TYPE}",
        )
        matching_series = F.array_max(
            F.filter("_series", lambda slots: slots["first_rank"] <= F.col("_rank"))
        )
        ranked = (
            self._ranked(pieces)
            .join(F.broadcast(series), "length")
            .withColumn("_own", matching_series)
        )
        return ranked.select(
            *pieces.drop("sequence_id", "offset").columns,
            F.expr("_own.sequence + (_rank - _own.first_rank) div _own.copies").alias(
                "sequence_id"
            ),
            F.expr(
                "_own.offset + (_rank - _own.first_rank) % _own.copies * length"
            ).alias("offset"),
        )

    def _series(self) -> dict[int, list[tuple]]:
        series = defaultdict(list)
        next_rank = Counter()
        sequence_id = 0
        for pattern, count in sorted(self.patterns.items(), reverse=True):
            offset = 0
            for length, group in groupby(pattern):
                copies = len(list(group))
                series[length].append((next_rank[length], copies, sequence_id, offset))
                next_rank[length], offset = (
                    next_rank[length] + copies * count,
                    offset + copies * length,
                )
            sequence_id += count
        return series

    def _ranked(self, pieces: DataFrame) -> DataFrame:
        """Add a pseudorandom `_rank` within each length. Frequent lengths are hash-bucketed to avoid skew."""
        counts = _count_pieces(self.patterns)
        buckets = constant_array(
            [counts[n] // PIECES_PER_BUCKET + 1 for n in range(self.capacity + 1)],
            "bigint",
        )
        salt = F.xxhash64(*pieces.columns)
        salted = pieces.withColumn(
            "_bucket",
            F.struct("length", F.pmod(salt, buckets[F.col("length").cast("int")])),
        )
        sizes = running_totals(
            salted.groupBy("length", "_bucket").count(),
            ["_bucket"],
            F.col("count"),
            by=["length"],
        )
        ranked = salted.withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("_bucket").orderBy(salt)) - 1,
        )
        joined = Lookup.of(
            sizes.select("_bucket", "count", "_before"), "_bucket", "count"
        ).attach(ranked, "_before")
        return joined.withColumn("_rank", F.col("_before") + F.col("_rank"))


def assemble_sequences(
    placed: DataFrame, capacity: int, pad_id: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Build one row per sequence: `sequence_id`, `n_tokens`, `token_ids`, and `pieces` for attention masks.

    Each sequence is padded to `capacity` unless its length is a power of two, which already batches well.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", key, "start", "token_ids"))
    )
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little") * capacity).substr(
        F.lit(1), pad_length * ID_BYTES
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    pieces = F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
        "pieces"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).alias("token_ids"),
        pieces,
    )


def _choose_patterns(
    remainders: Mapping[int, int], num_full: int, capacity: int, max_padding: float
) -> tuple[dict[int, Pattern], Counter[Pattern]]:
    """Return the split of each remainder length and the packing patterns. One partial sequence is always allowed."""
    splits, tokens = {n: (n,) for n in remainders}, num_full * capacity + sum(
        n * k for n, k in remainders.items()
    )
    while True:
        demand = _count_pieces({splits[length]: n for length, n in remainders.items()})
        patterns = round_patterns(
            solve_lp_relaxation(demand, capacity), demand, capacity
        ) + Counter({(capacity,): num_full})
        underfilled = [
            pattern
            for pattern in patterns
            if sum(pattern) < (1 - max_padding) * capacity
        ]
        lengths_to_split = {
            length for pattern in underfilled for length in pattern if length > 1
        }
        if (patterns.total() - 1) * capacity * (
            1 - max_padding
        ) <= tokens or not lengths_to_split:
            return splits, patterns
        parts = {length: _split_at_power_of_two(length) for length in lengths_to_split}
        splits = {
            rem: tuple(n for piece in split for n in parts.get(piece, [piece]))
            for rem, split in splits.items()
        }


def _split_at_power_of_two(length: int) -> Pattern:
    """Split `length` into the largest power of two below it and the remainder. Powers of two pack best."""
    power_of_two = 1 << (length - 1).bit_length() - 1
    return power_of_two, length - power_of_two


def _count_pieces(patterns: Mapping[Pattern, int]) -> Counter[int]:
    counts = Counter()
    for pattern, count in patterns.items():
        for length in pattern:
            counts[length] += count
    return counts
