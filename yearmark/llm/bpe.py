"""Byte-pair encoding (BPE) and decoding of full texts, configured by a tokenizer `.json` file.

A word's symbols are stored in a doubly linked list, and candidate merges in a priority queue ordered
by rank. Merging makes some entries stale; they are skipped when popped. Encoding a word of n symbols
therefore takes O(n log n) at any length. Normalization and pre-tokenization are delegated to the
`tokenizers` library, because the vocabulary was built with its Unicode tables.

Token ids are packed as little-endian unsigned 32-bit integers, the format that trainers memory-map.
"""

import json
import re
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yearmark.llm.workers import Memo, split_words, utf8, value_udf

ID_BYTES = 4
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

_NONE = -1
_LATIN_LETTERS = [chr(code) for code in range(0x250) if chr(code).isalpha()]
_BEFORE_SPACE_PATTERN = re.compile(rb"(?<=[!-~])(?= )")


@dataclass(frozen=True, repr=False)
class BytePairCodec:
    """BPE encoder and decoder for the tokenizer JSON in `definition`.

    All methods work row by row without a shuffle, and overwrite any existing output columns.
    Null text and null ids are treated as empty. There is no truncation, padding or special token
    insertion. Empty input returns an empty DataFrame.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __post_init__(self) -> None:
        config = json.loads(self.definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            option
            for option in UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            unsupported.append("normalized added tokens")
        if (
            model["type"] != "BPE"
            or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        ):
            unsupported.append("its kind of model or decoder")
        if unsupported:
            raise ValueError(
                f"this tokenizer is not supported: {', '.join(unsupported)}"
            )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the packed `token_ids` and their count, `n_tokens`."""
        ids = self._udf(docs, lambda coder: coder.encode, "binary")(utf8(text_col))
        return docs.withColumns({"token_ids": ids, "n_tokens": _token_count(ids)})

    def decode(self, encoded: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add `decoded`, the concatenated vocabulary strings of the packed ids. Unknown ids are skipped."""
        decoded = self._udf(encoded, lambda coder: coder.decode, "string")(
            F.coalesce(ids_col, F.lit(b""))
        )
        return encoded.withColumn("decoded", decoded)

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Apply `encode` and then `decode` in a single Python UDF."""

        def make_round_trip(coder: _Coder) -> Callable[[bytes], tuple[bytes, str]]:
            return lambda data: (ids := coder.encode(data), coder.decode(ids))

        result = self._udf(docs, make_round_trip, "ids binary, text string")(
            utf8(text_col)
        )
        return docs.withColumns(
            {
                "token_ids": result["ids"],
                "n_tokens": _token_count(result["ids"]),
                "decoded": result["text"],
            }
        )

    def _udf(
        self, df: DataFrame, make_func: Callable[["_Coder"], Callable], return_type: str
    ) -> Callable:
        return value_udf(
            df.sparkSession,
            lambda: make_func(_Coder(json.loads(self.definition))),
            return_type,
        )


def _token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")


class _Coder:
    def __init__(self, config: dict):
        model = config["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.unknown = self.ids.get(model["unk_token"])
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merged = [self.ids[left + right] for left, right in pairs]
        # Indexed as `ranks[left][right]`. The extra last entry is for the `_NONE` sentinel, which never merges.
        self.ranks: list[dict[int, int]] = [
            {} for _ in range(max(self.ids.values()) + 2)
        ]
        for rank, (left, right) in enumerate(pairs):
            self.ranks[self.ids[left]][self.ids[right]] = rank

        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.added = {
            content.encode(): _pack_ids([token_id])
            for content, token_id in added_ids.items()
        }
        added_pattern = b"|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.split_at_added = re.compile(b"(" + (added_pattern or b"(?!)") + b")").split

        splitter_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        splitter = Tokenizer.from_str(json.dumps(splitter_config))
        self.normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self.split = (
            splitter.pre_tokenizer.pre_tokenize_str
            if splitter.pre_tokenizer
            else lambda text: [(text, ())]
        )
        self.runs = self._choose_runs()
        self.letters = self._plain_letters()
        self.is_plain_word = re.compile(
            f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)"
        ).fullmatch
        self.marks = self._closing_marks()
        self.known_runs, self.known_words = Memo(self._encode_run), Memo(
            self._encode_word
        )

        self.glue, to_bytes = (
            (b"", make_byte_decoder()) if config["decoder"] else (b" ", str.encode)
        )
        id_to_bytes = {
            token_id: self.glue + to_bytes(piece)
            for piece, token_id in (self.ids | added_ids).items()
        }
        self.strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def encode(self, data: bytes) -> bytes:
        sections = self.split_at_added(data)
        encode_run = self.known_runs.__getitem__
        return b"".join(
            [
                self.added.get(part) or b"".join(map(encode_run, self.runs(part)))
                for part in sections
            ]
        )

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4")
        # Arrow's `take` stores the selected strings contiguously in one buffer.
        pieces = self.strings.take(ids[ids < len(self.strings)])
        joined = memoryview(pieces.buffers()[2] or b"")[
            len(self.glue) : pieces.total_values_length
        ]
        return str(joined, "utf-8", "replace")

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a word's symbols, lowest rank first, breaking ties from left to right."""
        ranks = self.ranks
        merged_ids = self.merged
        n = len(symbols)
        # Rank of the current candidate merge at each position. A queue entry with a different rank is stale.
        pair_ranks = [
            *map(dict.get, map(ranks.__getitem__, symbols), symbols[1:]),
            None,
            None,
        ]
        # Pack (rank, position) into one integer, which sorts the same and is much cheaper to compare.
        queue = [
            rank * n + pos for pos, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(queue)
        # The sentinel follows the last symbol and, at index -1, also precedes the first.
        symbols = [*symbols, _NONE]
        prev_links = [*range(-1, n)]
        next_links = [*range(1, n + 1)]
        while queue:
            entry = heappop(queue)
            rank, pos = entry // n, entry % n
            if pair_ranks[pos] != rank:
                continue
            prev_pos = prev_links[pos]
            removed_pos = next_links[pos]
            next_links[pos] = next_pos = next_links[removed_pos]
            symbols[pos] = merged_id = merged_ids[rank]
            prev_links[next_pos], symbols[removed_pos], pair_ranks[removed_pos] = (
                pos,
                _NONE,
                None,
            )
            pair_ranks[prev_pos] = rank = ranks[symbols[prev_pos]].get(merged_id)
            if rank is not None:
                heappush(queue, rank * n + prev_pos)
            pair_ranks[pos] = rank = ranks[merged_id].get(symbols[next_pos])
            if rank is not None:
                heappush(queue, rank * n + pos)
        return [symbol for symbol in symbols if symbol != _NONE]

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self.split(self.normalize(text)) if word]

    def _choose_runs(self) -> Callable:
        """Choose a function that splits text into short runs that can be encoded independently and cached."""
        if self._words("a \n b . .") == self._words("a") + self._words(
            "b"
        ) + 2 * self._words("."):
            return split_words
        if self._words("a b . .") == self._words("a") + self._words(
            " b"
        ) + 2 * self._words(" ."):
            return _BEFORE_SPACE_PATTERN.split
        return lambda data: [data]

    def _plain_letters(self) -> dict[int, str]:
        """Build a translation table for Latin letters that do not split a word, so their runs can skip the splitter."""
        probes = {letter: self._words(f"a{letter}a") for letter in _LATIN_LETTERS}
        unsplit = {
            letter: words[0] for letter, words in probes.items() if len(words) == 1
        }
        return {
            ord(letter): word[1:-1]
            for letter, word in unsplit.items()
            if re.fullmatch("a.+a", word)
        }

    def _closing_marks(self) -> dict[str, bytes]:
        """Return the packed ids of each punctuation mark that is split off from the end of a word."""
        separable = [
            mark
            for mark in string.punctuation
            if self._words(f"a{mark}") == self._words("a") + self._words(mark)
        ]
        return {
            mark: b"".join(map(self._encode_word, self._words(mark)))
            for mark in separable
        }

    def _encode_run(self, run: bytes) -> bytes:
        text = run.decode()
        if self.is_plain_word(text):
            return self.known_words[text.translate(self.letters)]
        if text[-1:] in self.marks and self.is_plain_word(word := text[:-1]):
            return self.known_words[word.translate(self.letters)] + self.marks[text[-1]]
        return b"".join(map(self.known_words.__getitem__, self._words(text)))

    def _encode_word(self, word: str) -> bytes:
        symbols = list(map(self.ids.get, [*word[:-1], word[-1] + self.word_end]))
        if None in symbols:
            symbols_with_unk = [
                self.unknown if symbol is None else symbol for symbol in symbols
            ]
            symbols = [symbol for symbol in symbols_with_unk if symbol is not None]
        return _pack_ids(self.merge(symbols))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_byte_decoder() -> Callable[[str], bytes]:
    """Build a decoder for the byte-level alphabet, where visible bytes map to themselves and the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    char_to_byte = {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
    return lambda piece: (
        bytes(map(char_to_byte.get, piece))
        if char_to_byte.keys() >= set(piece)
        else piece.encode()
    )
