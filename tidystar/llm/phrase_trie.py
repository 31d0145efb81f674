"""A trie over phrases of word numbers, stored as a double array.

State ``s`` followed by word ``w`` leads to ``t = base[s] + w`` if ``check[t] == s``.  States of
single words are the word numbers themselves.  Because a step is two array lookups, numpy moves
the states of all positions of a text forward at once.
"""

from __future__ import annotations

import numpy as np

_WINDOW = 512


class PhraseTrie:
    """Phrases (rows of equal length, numbers from 1 up to ``words``) by their row number."""

    def __init__(self, phrases: np.ndarray, words: int):
        self.length = phrases.shape[1]
        self.size = len(phrases)
        self._used = np.zeros(2 * words + 2, bool)
        self._used[:words + 1] = True
        self._start = words + 1
        self.base = np.zeros(len(self._used), np.int64)
        self.check = np.full(len(self._used), -1, np.int64)
        order = np.lexsort(phrases.T[::-1])
        phrases = phrases[order]
        states = phrases[:, 0].astype(np.int64)
        for level in range(1, self.length):
            states = self._add_level(states, phrases[:, level].astype(np.int64), words)
        self.phrase = np.full(len(self.check), -1, np.int64)
        self.phrase[states] = order

    def _add_level(self, parents: np.ndarray, symbols: np.ndarray, words: int) -> np.ndarray:
        """Place the children of every parent; return the state of each phrase after them."""
        new = np.ones(len(parents), bool)
        new[1:] = (parents[1:] != parents[:-1]) | (symbols[1:] != symbols[:-1])
        children, child_parents = symbols[new], parents[new]
        firsts = np.flatnonzero(np.r_[True, child_parents[1:] != child_parents[:-1]])
        sizes = np.diff(np.r_[firsts, len(children)])
        for group in np.argsort(-sizes, kind="stable"):
            block = children[firsts[group]:firsts[group] + sizes[group]]
            parent = child_parents[firsts[group]]
            base = self._free_place(block - block[0], words) - block[0]
            self.base[parent] = base
            self.check[base + block] = parent
        found = self.base[child_parents] + children
        return found[np.cumsum(new) - 1]

    def _free_place(self, gaps: np.ndarray, words: int) -> int:
        """The first place where slots at all ``gaps`` are free; the slots are then taken."""
        start = self._start
        while True:
            need = start + _WINDOW + words + 1
            if need > len(self._used):
                more = max(need, 2 * len(self._used)) - len(self._used)
                self._used = np.r_[self._used, np.zeros(more, bool)]
                self.base = np.r_[self.base, np.zeros(more, np.int64)]
                self.check = np.r_[self.check, np.full(more, -1, np.int64)]
            places = start + np.flatnonzero(~self._used[start:start + _WINDOW])
            if start == self._start and len(places) < _WINDOW // 20:
                self._start += _WINDOW      # nearly full: later searches begin behind it
            for gap in (gaps[1:] if len(gaps) < 30 else gaps[1::len(gaps) // 10]):
                places = places[~self._used[places + gap]]
            for place in places:
                if not self._used[place + gaps].any():
                    self._used[place + gaps] = True
                    return int(place)
            start += _WINDOW

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions, phrase numbers) of all phrases in a stream of word numbers.

        Zeros stand for words outside the trie and for borders that no phrase crosses.
        """
        positions = np.flatnonzero(stream)
        positions = positions[positions <= len(stream) - self.length]
        states = stream[positions].astype(np.int64)
        for level in range(1, self.length):
            symbols = stream[positions + level]
            following = self.base[states] + symbols
            alive = (symbols > 0) & (self.check[following] == states)
            positions, states = positions[alive], following[alive]
        phrases = self.phrase[states]
        return positions[phrases >= 0], phrases[phrases >= 0]
