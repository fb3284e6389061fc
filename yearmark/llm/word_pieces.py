"""Count greedy WordPiece tokens in linear time, without materializing them.

Longest-match-first tokenization backtracks after every piece. The automaton of Song et al. ("Fast
WordPiece Tokenization", 2021) avoids this: when the trie has no edge for the next character, a
failure link gives the node to resume from, and a failure pop count gives the number of completed pieces.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from yearmark.llm.workers import Memo, split_words, utf8, value_udf

CONTINUES = "##"
WORD_START = "▁"

# Each punctuation mark and ASCII symbol is treated as a separate word.
_WORD = regex.compile(r"[^\s\p{P}$+<=>^`|~]+|\S")
_FIRST, _LATER = 0, 1
# A text's three counts are packed into bit fields of one integer and summed together.
_FIELD_BITS = 32


class PieceCounter:
    """Counts WordPiece tokens per word. Continuation pieces in `vocabulary` are prefixed with `##`."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(piece) for piece in vocabulary}
        self.links: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for char, node in self.edges[parent].items():
                self.links[node], self.popped[node] = (
                    (_LATER, 1) if node in terminals else self._fail(parent, char)
                )
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching cannot tokenize it."""
        edges, node, n_pieces = self.edges, _FIRST, 0
        for char in word:
            if char in edges[node]:
                node = edges[node][char]
                continue
            node, n_popped = self._fail(node, char)
            if node is None:
                return None
            n_pieces += n_popped
        while node is not None and node > _LATER:
            node, n_pieces = self.links[node], n_pieces + self.popped[node]
        return None if node is None else n_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUES) and piece != CONTINUES
        node, chars = (
            (_LATER, piece.removeprefix(CONTINUES))
            if is_continuation
            else (_FIRST, piece)
        )
        for char in chars:
            node = self.edges[node].setdefault(char, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _fail(self, node: int, char: str) -> tuple[int | None, int]:
        """Follow failure links until `char` matches an edge. Return the next node and the number of pieces popped."""
        n_popped = 0
        while True:
            node, n_popped = self.links[node], n_popped + self.popped[node]
            if node is None:
                return None, 0
            if char in self.edges[node]:
                return self.edges[node][char], n_popped


def read_word_pieces(path: str) -> list[str]:
    """Load a vocabulary from a WordPiece `.txt` list, a tokenizer `.json` or a SentencePiece `.model`.

    SentencePiece marks word-initial pieces instead of continuations, and lets any single character start a word.
    """
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        special_checks = model.is_control, model.is_unknown, model.is_byte
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        converted = {
            piece[1:] if piece.startswith(WORD_START) else CONTINUES + piece
            for piece in pieces
        }
        return sorted(
            (converted | {piece for piece in pieces if len(piece) == 1}) - {""}
        )
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return [line for line in content.split("\n") if line]
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUES:
        raise ValueError(f"{path} does not mark continuing pieces with {CONTINUES}")
    return list(model["vocab"])


def count_tokens(
    docs: DataFrame,
    vocabulary: Sequence[str],
    *,
    text: str = "text",
    lower: bool = False,
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each full text, replacing any existing columns with those names.

    Words are delimited by whitespace and punctuation, and have no length limit. A word that the
    vocabulary cannot tokenize counts as one unknown token. Null and empty texts count 0. Rows are processed
    independently, without a shuffle, and empty input gives empty output.
    """
    output_cols = "n_words", "n_tokens", "n_unknown"

    def build_counter() -> Callable[[bytes], tuple[int, ...]]:
        counter = PieceCounter(vocabulary)

        def count_segment(segment: bytes) -> int:
            pieces = list(
                map(
                    counter.count,
                    _WORD.findall(
                        segment.decode().lower() if lower else segment.decode()
                    ),
                )
            )
            n_unknown = pieces.count(None)
            return (
                len(pieces)
                | (sum(filter(None, pieces)) + n_unknown) << _FIELD_BITS
                | n_unknown << 2 * _FIELD_BITS
            )

        cache = Memo(count_segment)

        def count_text(data: bytes) -> tuple[int, ...]:
            packed = sum(map(cache.__getitem__, split_words(data)))
            return tuple(
                (packed >> field * _FIELD_BITS) % (1 << _FIELD_BITS)
                for field in range(len(output_cols))
            )

        return count_text

    counts = value_udf(
        docs.sparkSession,
        build_counter,
        ", ".join(f"{name} bigint" for name in output_cols),
    )(utf8(text))
    return docs.withColumns({name: counts[name] for name in output_cols})
