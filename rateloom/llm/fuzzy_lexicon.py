"""Fuzzy matching of words against a lexicon by edit distance.

The Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes
reachable from the characters consumed so far, each with its minimum edit distance. States and
transitions are built lazily and cached. After that, each character costs one table lookup, and the
lookups are vectorized across all words in a chunk of text.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

NO_TERM = -1
# Within a word, these characters are wildcards that match any letter at no edit cost.
OBFUSCATION_CHARS = "*@$!"

# Minimum term lengths at which one and two edits are allowed, respectively.
_EDIT_LENGTH_THRESHOLDS = (4, 9)
_MAX_STATES = 100_000
_DEAD, _START, _UNKNOWN = 0, 1, -1

_State = tuple[tuple[int, int], ...]


class Term(NamedTuple):
    """A lowercase lexicon entry. A stem also matches words that start with it."""

    text: str
    is_stem: bool = False

    @property
    def allowed_edits(self) -> int:
        return sum(len(self.text) >= length for length in _EDIT_LENGTH_THRESHOLDS)


@dataclass
class _TrieNode:
    """``budget`` is the maximum edits allowed in this subtree; ``tail`` matches a stem's suffix."""

    budget: int = 0
    term: int = NO_TERM
    tail: int | None = None
    is_tail: bool = False
    children: dict[int, int] = field(default_factory=dict)


class FuzzyLexicon:
    """Matches each word to the closest term by Levenshtein distance."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = list(terms)
        alphabet = {char for term in terms for char in term.text}
        self._letters = sorted(map(ord, alphabet.union(OBFUSCATION_CHARS)))
        self._wildcards = {
            self._letters.index(ord(char)) + 1 for char in OBFUSCATION_CHARS
        }
        # Beyond this length only stem tail nodes remain active, and they accept any character.
        self._deciding_letters = max(
            (len(t.text) + t.allowed_edits + 1 for t in terms), default=0
        )
        self._nodes = [_TrieNode()]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._states: list[_State] = []

    def match(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term index and edit distance for each word ``codes[start:end]``.

        Ties resolve to the first term in the lexicon.
        """
        if not 0 < len(self._states) <= _MAX_STATES:
            self._reset()
        state_ids = np.full(len(starts), _START)
        active = np.arange(len(starts))
        for offset in range(self._deciding_letters):
            positions = starts[active] + offset
            next_ids = self._advance(state_ids[active], self._symbols[codes[positions]])
            state_ids[active] = next_ids
            active = active[(next_ids != _DEAD) & (positions + 1 < ends[active])]
        return self._accepted[state_ids, 1], self._accepted[state_ids, 0]

    def _insert(self, term_id: int, term: Term) -> None:
        path = [self._nodes[0]]
        for char in term.text:
            symbol = self._letters.index(ord(char)) + 1
            if symbol not in path[-1].children:
                path[-1].children[symbol] = len(self._nodes)
                self._nodes.append(_TrieNode())
            path.append(self._nodes[path[-1].children[symbol]])
        if term.is_stem:
            path[-1].tail = len(self._nodes)
            self._nodes.append(_TrieNode(is_tail=True))
            path.append(self._nodes[-1])
        path[-1].term = term_id
        for node in path:
            node.budget = max(node.budget, term.allowed_edits)

    def _reset(self) -> None:
        """Clear cached states to bound memory. Symbol 0 is any character outside the alphabet."""
        self._symbols = np.zeros(sys.maxunicode + 1, np.uint16)
        self._symbols[self._letters] = np.arange(1, len(self._letters) + 1)
        self._states, self._numbers = [], {}
        self._moves = np.full((1, len(self._letters) + 1), _UNKNOWN, np.int32)
        self._accepted = np.zeros((1, 2), np.int32)
        self._number([])
        self._number([(0, 0)])

    def _advance(self, state_ids: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_ids = self._moves[state_ids, symbols]
        misses = np.flatnonzero(next_ids == _UNKNOWN)
        for source, symbol in set(
            zip(state_ids[misses].tolist(), symbols[misses].tolist(), strict=True)
        ):
            target = self._number(self._read(self._states[source], symbol))
            self._moves[source, symbol] = target
        next_ids[misses] = self._moves[state_ids[misses], symbols[misses]]
        return next_ids

    def _read(self, state: _State, symbol: int) -> list[tuple[int, int]]:
        """Return the (node, edits) pairs a symbol reaches by insertion, substitution or match."""
        successors = []
        is_literal = symbol not in self._wildcards
        for node_id, edits in state:
            node = self._nodes[node_id]
            successors.append((node_id, edits + (not node.is_tail)))
            for edge_symbol, child in node.children.items():
                successors.append(
                    (child, edits + (is_literal and edge_symbol != symbol))
                )
        return successors

    def _number(self, frontier: list[tuple[int, int]]) -> int:
        """Return the state ID for the epsilon closure (deletions and stem tails) of these nodes."""
        min_edits = {}
        while frontier:
            node_id, edits = frontier.pop()
            node = self._nodes[node_id]
            if edits < min_edits.get(node_id, node.budget + 1):
                min_edits[node_id] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
                frontier += [] if node.tail is None else [(node.tail, edits)]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._add(state)
        return self._numbers[state]

    def _add(self, state: _State) -> None:
        state_id = self._numbers[state] = len(self._states)
        self._states.append(state)
        if state_id == len(self._moves):
            self._moves = np.concatenate(
                [self._moves, np.full_like(self._moves, _UNKNOWN)]
            )
            self._accepted = np.concatenate([self._accepted, self._accepted])
        matches = (
            (edits, term_id)
            for node_id, edits in state
            if (term_id := self._nodes[node_id].term) != NO_TERM
            and edits <= self.terms[term_id].allowed_edits
        )
        self._accepted[state_id] = min(matches, default=(0, NO_TERM))
