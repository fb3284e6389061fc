"""Fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms share their prefixes in a trie: a position is a trie node
plus the number of edits used to reach it. Sets of positions form the states of a single lazily
built DFA, so matching a word through cached states costs one lookup per letter regardless of
lexicon size, and most words are rejected after a few letters.
"""

from collections.abc import Iterable, Iterator

STEM_MARK = "*"
LETTERS_PER_EDIT = 4
# The state cache is cleared once it exceeds this many positions, then rebuilt on demand.
REMEMBERED_POSITIONS = 1_000_000

# (trie node, edit count, letter required to complete a pending transposition)
Position = tuple[int, int, str]


class Lexicon:
    """Matches lowercase words against `terms`.

    A term ending in `*` is a stem and matches any word with that prefix. Other terms allow
    one edit per four letters, up to `max_edits`. An edit is an insertion, deletion or substitution
    of a letter, or a transposition of two adjacent letters.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1):
        self._children: list[dict[str, int]] = [{}]
        self._edits_below = [0]
        self._words: dict[int, tuple[str, int]] = {}
        self._stems: dict[int, str] = {}
        for term in terms:
            if term.endswith(STEM_MARK):
                self._stems[self._insert(term.removesuffix(STEM_MARK), 0)] = term
            else:
                allowed_edits = min(max_edits, len(term) // LETTERS_PER_EDIT)
                self._words[self._insert(term, allowed_edits)] = term, allowed_edits
        self._alphabet = {letter for children in self._children for letter in children}
        self._forget_states()

    def match(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return (term, edits) for all exact matches, or for the closest fuzzy match if there are none."""
        if self._remembered > REMEMBERED_POSITIONS:
            self._forget_states()
        state, dead_state = self._start, self._dead
        for letter in word:
            state = state.moves.get(letter) or self._move(state, letter)
            if state is dead_state:
                break
        return state.matches

    def _forget_states(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._remembered = 0
        self._dead = self._state([], frozenset())
        self._start = self._state([(0, 0, "")], frozenset())

    def _insert(self, term: str, allowed_edits: int) -> int:
        path = [0]
        for letter in term:
            path.append(
                self._children[path[-1]].setdefault(letter, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._edits_below.append(0)
        for node in path:
            self._edits_below[node] = max(self._edits_below[node], allowed_edits)
        return path[-1]

    def _move(self, state: "_State", letter: str) -> "_State":
        # Letters outside the lexicon's alphabet are equivalent, so they share one transition.
        letter = letter if letter in self._alphabet else "\0"
        if letter not in state.moves:
            state.moves[letter] = self._state(
                self._advance(state.positions, letter), state.stems
            )
        return state.moves[letter]

    def _advance(
        self, positions: Iterable[Position], letter: str
    ) -> Iterator[Position]:
        for node, edits, pending_letter in positions:
            if pending_letter:
                if pending_letter == letter:
                    yield node, edits, ""
                continue
            if letter in self._children[node]:
                yield self._children[node][letter], edits, ""
            if edits < self._edits_below[node]:
                yield node, edits + 1, ""
                for expected, child in self._children[node].items():
                    yield child, edits + 1, ""
                    if letter in self._children[child]:
                        yield self._children[child][letter], edits + 1, expected

    def _state(self, reached: Iterable[Position], stems: frozenset[str]) -> "_State":
        """Get or create the state for the positions within the edit limit, plus those reachable by deletions."""
        positions, stack = set(), list(reached)
        while stack:
            node, edits, pending_letter = position = stack.pop()
            if edits <= self._edits_below[node] and position not in positions:
                positions.add(position)
                if not pending_letter and edits < self._edits_below[node]:
                    stack += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        stems |= {
            self._stems[node]
            for node, edits, _ in positions
            if edits == 0 and node in self._stems
        }
        key = frozenset(positions), stems
        if key not in self._states:
            self._states[key] = _State(*key, self._accepted(*key))
            self._remembered += len(positions)
        return self._states[key]

    def _accepted(
        self, positions: Iterable[Position], stems: Iterable[str]
    ) -> tuple[tuple[str, int], ...]:
        terminals = [
            (edits, *self._words[node])
            for node, edits, pending_letter in positions
            if not pending_letter and node in self._words
        ]
        word_matches = [
            (edits, term)
            for edits, term, allowed_edits in terminals
            if edits <= allowed_edits
        ]
        matches = sorted(word_matches + [(0, stem) for stem in stems])
        exact_matches = [match for match in matches if match[0] == 0]
        return tuple((term, edits) for edits, term in exact_matches or matches[:1])


class _State:
    __slots__ = ("matches", "moves", "positions", "stems")

    def __init__(
        self, positions: frozenset[Position], stems: frozenset[str], matches: tuple
    ):
        self.positions = positions
        self.stems = stems
        self.matches = matches
        self.moves: dict[str, _State] = {}
