"""A double-array trie of phrases that numpy walks for many text positions at once.

A phrase is a row of word numbers, and a word number is spelt in digits of
``DIGIT_BITS`` bits.  The state after a digit is ``base[state] + digit``,
and ``check`` there names the state that it came from.
"""

from __future__ import annotations

import numpy as np

DIGIT_BITS = 7
WORD_DIGITS = 3
MOST_WORDS = 1 << DIGIT_BITS * WORD_DIGITS
DEAD = 0  # the slot that no state uses


class PhraseTrie:
    """All of ``phrases``, one row of word numbers each, all of the same length."""

    def __init__(self, phrases: np.ndarray):
        self.words = phrases.shape[1]
        shifts = DIGIT_BITS * np.arange(WORD_DIGITS - 1, -1, -1)
        digits = (phrases[:, :, None] >> shifts & (1 << DIGIT_BITS) - 1).reshape(len(phrases), -1)
        self.base, self.check = np.zeros(1 << 10, np.int32), np.full(1 << 10, -1, np.int32)
        self.check[:2] = 0  # the dead slot and the root
        self.used = 2
        random = np.random.default_rng(0)
        state = np.ones(len(phrases), np.int64)
        for level in range(digits.shape[1]):
            edges, edge_of = np.unique(state << DIGIT_BITS | digits[:, level], return_inverse=True)
            state = self._place(edges >> DIGIT_BITS, edges & (1 << DIGIT_BITS) - 1, random)[edge_of]
        end = int(np.flatnonzero(self.check >= 0)[-1]) + 1 + (1 << DIGIT_BITS)
        self.base, self.check = self.base[:end].copy(), self.check[:end].copy()

    def _place(self, parents: np.ndarray, digits: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Find a base for each parent at which all its children fall on free slots; returns the children's slots."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        children = np.diff(np.append(first, len(parents)))
        group = np.repeat(np.arange(len(first)), children)
        slots = np.zeros(len(parents), np.int64)
        # Large families get room of their own, the others then fill the gaps, larger ones first.
        large = np.flatnonzero(children > 32)
        if len(large):
            room = int(np.flatnonzero(self.check >= 0)[-1]) + 1
            self._grow(room + (len(large) << DIGIT_BITS))
            self.base[parents[first[large]]] = room + (np.arange(len(large)) << DIGIT_BITS)
            mine = np.flatnonzero(children[group] > 32)
            slots[mine] = self.base[parents[mine]] + digits[mine]
            self.check[slots[mine]] = parents[mine]
            self.used += len(mine)
        for least, most in ((9, 32), (3, 8), (1, 2)):
            waiting = np.flatnonzero((children >= least) & (children <= most))
            room = 2 * (self.used + int(children[waiting].sum()))
            while len(waiting):
                self._grow(room)
                mine = np.flatnonzero(np.isin(group, waiting))
                base = np.zeros(len(first), np.int64)
                base[waiting] = random.integers(2, room + (1 << DIGIT_BITS), len(waiting))
                wanted = base[group[mine]] + digits[mine]
                _, winners = np.unique(wanted, return_index=True)
                free = np.zeros(len(mine), bool)
                free[winners] = True
                free &= self.check[wanted] < 0
                failed = np.zeros(len(first), bool)
                failed[group[mine[~free]]] = True
                placed = ~failed[group[mine]]
                slots[mine[placed]] = wanted[placed]
                self.check[wanted[placed]] = parents[mine[placed]]
                self.used += int(placed.sum())
                done = waiting[~failed[waiting]]
                self.base[parents[first[done]]] = base[done]
                if 32 * len(done) < len(waiting):
                    room += room // 4
                waiting = waiting[failed[waiting]]
        return slots

    def _grow(self, size: int) -> None:
        """Lengthen the arrays if a family that begins before slot ``size`` might not fit."""
        extra = max(0, size + (2 << DIGIT_BITS) - len(self.base))
        self.base = np.concatenate([self.base, np.zeros(extra, np.int32)])
        self.check = np.concatenate([self.check, np.full(extra, -1, np.int32)])

    def starts(self, words: np.ndarray) -> np.ndarray:
        """For each place in a row of word numbers (-1: unknown), whether a phrase of the trie starts there."""
        found = np.zeros(len(words), bool)
        at = np.arange(max(0, len(words) - self.words + 1))
        state = np.ones(len(at), np.int64)
        for k in range(self.words):
            known = words[at + k] >= 0
            at, state = at[known], state[known]
            for digit in range(WORD_DIGITS - 1, -1, -1):
                following = self.base[state] + (words[at + k] >> DIGIT_BITS * digit & (1 << DIGIT_BITS) - 1)
                alive = self.check[following] == state
                at, state = at[alive], following[alive]
        found[at] = True
        return found
