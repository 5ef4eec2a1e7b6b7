"""A minimal perfect hash: it numbers n distinct keys from 0 to n - 1 without gaps, in a few bits a key."""

from __future__ import annotations

import numpy as np

from screenlake.llm.hashing import mixed


class PerfectHash:
    """Each level has twice as many slots as keys. A key alone in its slot stays there; the others go on to the next level.

    A key's number is the count of taken slots before its own. The keys are kept in that order, so that a key outside
    the set is noticed.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        keys = left = np.unique(np.asarray(keys, np.uint64))
        taken = 0
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slots, minlength=2 * len(left)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[slots]]
        self.keys = np.empty(taken, np.uint64)
        self.keys[self._find(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(mixed(keys) + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (alone, numbers) in enumerate(self.levels):
            slots = self._slots(keys[left], level, len(alone))
            here = alone[slots]
            found[left[here]] = numbers[slots[here]]
            left = left[~here]
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers, -1 for those outside the set."""
        keys = np.asarray(keys, np.uint64)
        found = self._find(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
