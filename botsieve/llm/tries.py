"""Double-array tries over short rows of numbers, built and searched with array operations."""

from __future__ import annotations

import numpy as np

BITS = 5
LABELS = 1 << BITS
DIGITS = 4
LARGEST = (1 << BITS * DIGITS) - 1  # largest number in a row


def _digit(numbers: np.ndarray, place: int) -> np.ndarray:
    return numbers >> BITS * (DIGITS - 1 - place) & (LABELS - 1)


class DoubleArrayTrie:
    """A trie of distinct rows of ``width`` numbers from 0 to ``LARGEST``.

    Every number takes ``DIGITS`` levels. The child of state ``s`` by label
    ``c`` is ``next[s] + c``, if ``owner`` names ``s`` there. At the last level,
    ``next`` holds the row's place in the sorted rows.
    """

    def __init__(self, rows: np.ndarray):
        self.width = rows.shape[1]
        rows = rows[np.lexsort(rows.T[::-1])]
        self.rows = rows
        self.next, self.owner = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        state, split = np.zeros(len(rows), np.int64), np.zeros(max(len(rows) - 1, 0), bool)
        for level in range(self.width * DIGITS if len(rows) else 0):
            label = _digit(rows[:, level // DIGITS], level % DIGITS)
            split = split | (label[1:] != label[:-1])
            first = np.append(0, np.flatnonzero(split) + 1)
            child = self._place(state[first], label[first])
            state = np.repeat(child, np.diff(np.append(first, len(rows))))
        self.next[state] = np.arange(len(rows))

    def _place(self, parent: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Choose ``next`` for every parent so that no two children share a state; return the children."""
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        size = np.diff(np.append(first, len(parent)))
        base = np.empty(len(first), np.int64)
        # Parents with many children get a block of their own. The others share
        # a region three times their number: each tries random places until all
        # its children fit, and the region grows for those that find none.
        wide = np.flatnonzero(size >= LABELS // 4)
        base[wide] = len(self.next) + LABELS * np.arange(len(wide))
        self._grow(LABELS * len(wide))
        child = np.repeat(base, size) + label
        done = np.repeat(size >= LABELS // 4, size)
        self.owner[child[done]] = np.repeat(parent[first], size)[done]
        open_, random = np.flatnonzero(size < LABELS // 4), np.random.default_rng(7)
        low = len(self.next)
        while len(open_):
            self._grow(3 * int(size[open_].sum()) + LABELS)
            for _ in range(20):
                base[open_] = random.integers(low, len(self.next) - LABELS + 1, len(open_))
                at = np.repeat(first[open_] - (np.cumsum(size[open_]) - size[open_]), size[open_]) + np.arange(size[open_].sum())
                turn = np.repeat(np.arange(len(open_)), size[open_])
                slot = base[open_][turn] + label[at]
                free = self.owner[slot] < 0
                claim = np.full(len(self.next) - low, -1, np.int64)
                claim[slot[free] - low] = turn[free]
                fits = np.logical_and.reduceat(free & (claim[slot - low] == turn), np.cumsum(size[open_]) - size[open_])
                self.owner[slot[fits[turn]]] = parent[at[fits[turn]]]
                open_ = open_[~fits]
                if not len(open_):
                    break
        self.next[parent[first]] = base
        return np.repeat(base, size) + label

    def _grow(self, states: int) -> None:
        self.next = np.append(self.next, np.zeros(states, np.int32))
        self.owner = np.append(self.owner, np.full(states, -1, np.int32))

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """For every position, the place of the row that starts there, or -1.

        All positions take each level together; those without a way on drop out.
        """
        found = np.full(len(numbers), -1, np.int64)
        at = np.arange(max(len(numbers) - self.width + 1, 0))
        state = np.zeros(len(at), np.int64)
        for level in range(self.width * DIGITS):
            child = self.next[state] + _digit(numbers[at + level // DIGITS], level % DIGITS)
            known = child < len(self.owner)
            known[known] = self.owner[child[known]] == state[known]
            at, state = at[known], child[known].astype(np.int64)
        found[at] = self.next[state]
        return found
