"""Fuzzy matching by intersecting Levenshtein automata with a lexicon trie (based on Schulz and Mihov, 2002).

A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance. States and
transitions are built lazily and cached, so matching costs one lookup per character regardless of lexicon size. Most
words are rejected after three or four characters.
"""

from collections.abc import Iterable, Sequence

import numpy as np

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_STATES = 1 << 16


class LexiconAutomaton:
    """Finds the closest term to a word, subject to a maximum edit distance for each term."""

    def __init__(self, terms: Sequence[str], edit_limits: Sequence[int]):
        self._budgets = edit_limits
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Symbol 0 represents any character that does not appear in the lexicon.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbols[alphabet] = range(1, len(alphabet) + 1)
        self._n_symbols = len(alphabet) + 1

        self._children: list[dict[int, int]] = [{}]
        self._best_budget = [max(edit_limits, default=0)]
        self._term_at = {}
        for term_id, (term, max_edits) in enumerate(zip(terms, edit_limits)):
            node = 0
            for symbol in self._symbols[list(map(ord, term))].tolist():
                node = self._children[node].setdefault(symbol, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._best_budget.append(0)
                self._best_budget[node] = max(self._best_budget[node], max_edits)
            self._term_at.setdefault(node, term_id)
        self._forget_states()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term index (or ``NO_TERM``) and edit distance per code point span. Ties go to the first term."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state_ids = np.full(len(starts), _START)
        positions = starts.copy()
        active = np.flatnonzero(starts < ends)
        while len(active):
            transitions = state_ids[active] * self._n_symbols + self._symbols.take(
                code_points[positions[active]], mode="clip"
            )
            for transition in np.unique(
                transitions[self._moves[transitions] == _UNKNOWN]
            ).tolist():
                target = self._read(*divmod(transition, self._n_symbols))
                self._moves[transition] = target
            state_ids[active] = next_state_ids = self._moves[transitions]
            positions[active] += 1
            active = active[
                (next_state_ids != _DEAD) & (positions[active] < ends[active])
            ]
        return self._accepted[state_ids, 1], self._accepted[state_ids, 0]

    def _forget_states(self) -> None:
        self._states, self._numbers = [], {}
        self._moves, self._accepted = np.empty(0, np.int32), np.empty((0, 2), np.int32)
        self._state([])
        self._state([(0, 0)])

    def _read(self, state_id: int, symbol: int) -> int:
        """Return the next state ID after consuming ``symbol`` as an insertion, substitution or exact match."""
        reachable = []
        for node, edits in self._states[state_id]:
            if edits < self._best_budget[node]:
                reachable.append((node, edits + 1))
                reachable += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
            if symbol in self._children[node]:
                reachable.append((self._children[node][symbol], edits))
        return self._state(reachable)

    def _state(self, reachable: Iterable[tuple[int, int]]) -> int:
        """Get or create the state ID for these nodes plus all nodes reachable from them by deletions."""
        min_edits, pending = {}, list(reachable)
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._best_budget[node] + 1):
                min_edits[node] = edits
                if edits < self._best_budget[node]:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._accepted):
                self._accepted = np.pad(self._accepted, ((0, state_id + 1), (0, 0)))
                self._moves = np.pad(
                    self._moves,
                    (0, (state_id + 1) * self._n_symbols),
                    constant_values=_UNKNOWN,
                )
            candidates = [
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            ]
            matches = [
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._budgets[term_id]
            ]
            self._accepted[state_id] = min(matches, default=(0, NO_TERM))
        return state_id
