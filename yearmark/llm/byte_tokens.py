"""Tokenization that matches the `tokenizers` library but is several times faster for plain byte-level BPE.

Plain byte-level vocabularies use `tiktoken`. Other tokenizers fall back to `tokenizers`, as does any
text with a code point so new that the two libraries might classify it differently.
"""

import json
import re
import unicodedata
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from yearmark.llm.bpe import (
    UNSUPPORTED_OPTIONS,
    UNSUPPORTED_TOKEN_OPTIONS,
    make_byte_decoder,
)
from yearmark.llm.workers import utf8, value_udf

# The byte-level split pattern without its lookahead, which leaves the last space of a run for the next
# word. Patterns without a lookahead match much faster, so texts are split at those positions beforehand.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_WHITESPACE_RUN_END_PATTERN = re.compile(
    f"[{WHITE_SPACE}][{WHITE_SPACE}][^{WHITE_SPACE}]"
)
_NON_LATIN_PATTERN = re.compile("[\u0370-\U0010ffff]")


def add_token_ids(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace `token_ids`: the text's ids followed by `eos_id`, as little-endian unsigned 32-bit integers.

    Null text is treated as empty. No other tokens are added and nothing is truncated. Works row by row.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encode = value_udf(
        docs.sparkSession, lambda: _Encoder(definition, eos_id).encode, "binary"
    )
    return docs.withColumn("token_ids", encode(utf8(text_col)))


class _Encoder:
    def __init__(self, definition: str, eos_id: int | None):
        config = json.loads(definition)
        self.general = Tokenizer.from_str(definition)
        self.general.no_truncation()
        self.general.no_padding()
        self.added = [token["content"] for token in config["added_tokens"]]
        self.ending = b"" if eos_id is None else eos_id.to_bytes(4, "little")
        self.fast = (
            _to_tiktoken_encoding(config) if _is_plain_byte_level(config) else None
        )

    def encode(self, data: bytes) -> bytes:
        text = data.decode()
        if (
            self.fast is None
            or any(token in text for token in self.added)
            or _has_unassigned_code_points(text)
        ):
            return (
                np.array(
                    self.general.encode(text, add_special_tokens=False).ids, "<u4"
                ).tobytes()
                + self.ending
            )
        offsets = [
            0,
            *(run.start() + 1 for run in _WHITESPACE_RUN_END_PATTERN.finditer(text)),
            len(text),
        ]
        parts = [
            self.fast.encode_to_numpy(text[start:stop], disallowed_special=())
            for start, stop in pairwise(offsets)
        ]
        return b"".join([*parts, self.ending])


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses only the standard byte-level split and BPE merges ranked in token id order."""
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    is_standard_split = [
        splitter.get(name) for name in ("type", "use_regex", "add_prefix_space")
    ] == ["ByteLevel", 1, 0]
    options = [
        config["normalizer"],
        *(model.get(name) for name in (*UNSUPPORTED_OPTIONS, "end_of_word_suffix")),
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in UNSUPPORTED_TOKEN_OPTIONS
    ]
    if model["type"] != "BPE" or not is_standard_split or any(options):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    model = config["model"]
    to_bytes = make_byte_decoder()
    ranks = {
        to_bytes(piece): rank
        for piece, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _has_unassigned_code_points(text: str) -> bool:
    return not text.isascii() and "Cn" in map(
        unicodedata.category, set(_NON_LATIN_PATTERN.findall(text))
    )
