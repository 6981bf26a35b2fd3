"""Fuzzy term lookup using a Levenshtein automaton intersected with a trie."""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np

from tailwater.llm.text import Words

NO_TERM = UNKNOWN = -1
DEAD, START = 0, 1
OTHER_LETTER = 0
# The transition cache is cleared once it exceeds this many states.
MAX_STATES = 200_000

# Maps each reachable trie node to the number of edits needed to reach it.
State = dict[int, int]


class FuzzyLexicon:
    """Matches words against terms, each with its own maximum Levenshtein distance.

    The product of the trie and the edit automaton is determinized lazily, as words reach new
    states. Transitions are cached in one table, so all words advance a letter per vectorized step.
    """

    def __init__(self, terms: Sequence[str], edit_limits: Sequence[int]):
        alphabet = sorted({ord(letter) for term in terms for letter in term})
        self._letter_of = np.full(max(alphabet, default=0) + 2, OTHER_LETTER, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._n_letters = len(alphabet) + 1
        self._budgets = list(edit_limits)
        self._children: list[dict[int, int]] = [{}]
        self._node_budgets = [max(edit_limits, default=0)]
        self._term_at = {}
        for term_idx, (term, edit_limit) in enumerate(
            zip(terms, edit_limits, strict=True)
        ):
            self._term_at.setdefault(self._insert(term, edit_limit), term_idx)
        self._forget()

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching words, their nearest terms and the edit distances.

        Ties go to the first term.
        """
        if len(self._states) > MAX_STATES:
            self._forget()
        letters = self._letter_of.take(words.units, mode="clip")
        end_states = np.full(len(words.starts), DEAD)
        active = np.arange(len(end_states))
        pos = words.starts
        states = np.full(len(end_states), START)
        while len(active):
            states = self._advance(states, letters[pos])
            pos = pos + 1
            has_ended = pos == words.ends[active]
            end_states[active[has_ended]] = states[has_ended]
            remaining = np.flatnonzero(~has_ended & (states != DEAD))
            active = active[remaining]
            pos = pos[remaining]
            states = states[remaining]
        accepted = np.flatnonzero(self._verdicts[end_states, 1] != NO_TERM)
        distances, terms = self._verdicts[end_states[accepted]].T
        return accepted, terms, distances

    def _insert(self, term: str, edit_limit: int) -> int:
        node = 0
        for letter in term:
            node = self._children[node].setdefault(
                int(self._letter_of[ord(letter)]), len(self._children)
            )
            if node == len(self._children):
                self._children.append({})
                self._node_budgets.append(edit_limit)
            self._node_budgets[node] = max(self._node_budgets[node], edit_limit)
        return node

    def _forget(self) -> None:
        self._states, self._numbers = [], {}
        self._table = np.full((1, self._n_letters), UNKNOWN, np.int32)
        self._verdicts = np.zeros((1, 2), np.int64)
        self._number({})
        self._number(self._closure([(0, 0)]))

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        flat_indices = states * np.int64(self._n_letters) + letters
        for flat_idx in np.unique(
            flat_indices[self._table.take(flat_indices) == UNKNOWN]
        ).tolist():
            state, letter = divmod(flat_idx, self._n_letters)
            next_state = self._number(self._step(self._states[state], letter))
            self._table[state, letter] = next_state
        return self._table.take(flat_indices)

    def _step(self, packed_state: bytes, letter: int) -> State:
        """Return the state after consuming ``letter`` as an insertion, match or substitution."""
        candidates = []
        for node, edits in batched(array("i", packed_state), 2):
            if edits < self._node_budgets[node]:
                candidates.append((node, edits + 1))
                candidates += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
            if letter in self._children[node]:
                candidates.append((self._children[node][letter], edits))
        return self._closure(candidates)

    def _closure(self, candidates: list[tuple[int, int]]) -> State:
        """Return the epsilon closure over deletions, pruning candidates above the edit limit."""
        state: State = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < state.get(node, self._node_budgets[node] + 1):
                state[node] = edits
                if edits < self._node_budgets[node]:
                    candidates += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return state

    def _number(self, state: State) -> int:
        key = array("i", chain.from_iterable(sorted(state.items()))).tobytes()
        if key not in self._numbers:
            state_id = self._numbers[key] = len(self._states)
            self._states.append(key)
            if state_id == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, UNKNOWN)]
                )
                self._verdicts = np.concatenate([self._verdicts, self._verdicts])
            terminals = [
                (state[node], self._term_at[node])
                for node in state
                if node in self._term_at
            ]
            matches = [
                (edits, term)
                for edits, term in terminals
                if edits <= self._budgets[term]
            ]
            self._verdicts[state_id] = min(matches, default=(0, NO_TERM))
        return self._numbers[key]
