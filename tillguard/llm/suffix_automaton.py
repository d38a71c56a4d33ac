"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985).

Each state represents the word sequences that share the same end positions in the items. Scanning a text tracks, at
each word, the longest sequence ending there that occurs in any item, in time linear in the length of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np

_ROOT = 0
_UNKNOWN = 0


class SuffixAutomaton:
    """Finds the items' *windows* in texts: n-grams of ``window`` words, or the entire item if it is shorter."""

    def __init__(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int
    ):
        self._window = window
        self._symbols: dict[bytes, int] = {}
        encoded_items = [
            (
                item_id,
                [
                    self._symbols.setdefault(word, len(self._symbols) + 1)
                    for word in words
                ],
            )
            for item_id, words in items
            if words
        ]
        self._shortest = min([window, *(len(symbols) for _, symbols in encoded_items)])
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        prefix_states = [list(self._insert(symbols)) for _, symbols in encoded_items]

        # A state has at most one sequence of each length, and a complete item is the longest sequence in its state.
        self._short_items: dict[int, set[str | None]] = defaultdict(set)
        for (item_id, _), states in zip(encoded_items, prefix_states):
            if len(states) < window:
                self._short_items[states[-1]].add(item_id)
        self._window_state, self._short_suffix = self._follow_links()
        self._window_items: dict[int, list[str | None]] = defaultdict(list)
        for (item_id, _), states in zip(encoded_items, prefix_states):
            for state in {self._window_state[state] for state in states[window - 1 :]}:
                self._window_items[state].append(item_id)

    def search(
        self, words: Sequence[bytes]
    ) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return the word span of the longest matching window ending at each word, and the IDs of all matched items."""
        spans = []
        window_states = set()
        short_item_states = set()
        for end, state, match_length in self._long_matches(words):
            is_short_item = (
                match_length == self._length[state] and state in self._short_items
            )
            item_state = state if is_short_item else self._short_suffix[state]
            if match_length >= self._window:
                window_states.add(self._window_state[state])
                spans.append((end - self._window, end))
            elif item_state:
                spans.append((end - self._length[item_state], end))
            while item_state and item_state not in short_item_states:
                short_item_states.add(item_state)
                item_state = self._short_suffix[item_state]
        return spans, set().union(
            *map(self._window_items.get, window_states),
            *map(self._short_items.get, short_item_states),
        )

    def _long_matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match at each word, if it is long enough to be a window."""
        symbols = np.fromiter(
            map(self._symbols.get, words, repeat(_UNKNOWN)), np.int64, len(words)
        )
        # An out-of-vocabulary word resets the automaton to the root, so only scan long enough runs of known words.
        breaks = np.concatenate(
            [[-1], np.flatnonzero(symbols == _UNKNOWN), [len(words)]]
        )
        transitions = self._next
        suffix_links = self._link
        lengths = self._length
        min_length = self._shortest
        runs = np.flatnonzero(breaks[1:] - breaks[:-1] > min_length)
        for prev_break, next_break in zip(
            breaks[runs].tolist(), breaks[runs + 1].tolist()
        ):
            state, match_length = _ROOT, 0
            for end, symbol in enumerate(
                symbols[prev_break + 1 : next_break].tolist(), prev_break + 2
            ):
                while symbol not in transitions[state]:
                    state = suffix_links[state]
                    match_length = lengths[state]
                state = transitions[state][symbol]
                match_length += 1
                if match_length >= min_length:
                    yield end, state, match_length

    def _insert(self, symbols: Sequence[int]) -> Iterator[int]:
        """Insert one item and yield the state of each of its prefixes."""
        last = _ROOT
        for symbol in symbols:
            if symbol in self._next[last]:
                last = self._solid_target(last, symbol)
            else:
                state = last
                last = self._new_state(self._length[last] + 1, _ROOT, {})
                while state >= 0 and symbol not in self._next[state]:
                    self._next[state][symbol] = last
                    state = self._link[state]
                if state >= 0:
                    self._link[last] = self._solid_target(state, symbol)
            yield last

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest sequence extends that of ``state`` by ``symbol``, cloning if necessary."""
        target = self._next[state][symbol]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._new_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(symbol) == target:
            self._next[state][symbol] = clone
            state = self._link[state]
        return clone

    def _new_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._length.append(length)
        self._link.append(suffix_link)
        self._next.append(transitions)
        return len(self._next) - 1

    def _follow_links(self) -> tuple[list[int], list[int]]:
        """Build two per-state lookup tables from the suffix links.

        The first gives the state of the last ``window`` words. The second gives the state of the longest proper
        suffix that is a short item.
        """
        window_state = [_ROOT] * len(self._link)
        short_suffix = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            parent = self._link[state]
            window_state[state] = (
                window_state[parent] if self._length[parent] >= self._window else state
            )
            short_suffix[state] = (
                parent if parent in self._short_items else short_suffix[parent]
            )
        return window_state, short_suffix
