"""Cuckoo filter: a compact set of keys that allows deletions.

Each key leaves a 16-bit mark in one of two buckets of four slots. A key that was inserted is always
found; one that was not is found by chance about once in 8,000 times. Keys are random 64-bit numbers,
such as hashes, and whole arrays of them are handled at a time.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.9  # share of slots that may be taken
TURNS = 500


def _ranks(sorted_values: np.ndarray) -> np.ndarray:
    """Position of each value among its equals."""
    at = np.arange(len(sorted_values))
    starts = np.r_[True, sorted_values[1:] != sorted_values[:-1]] if len(at) else np.zeros(0, bool)
    return at - np.maximum.accumulate(np.where(starts, at, 0))


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` keys."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n, 1) / (FULL * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    @property
    def room(self) -> int:
        """Keys that can still be inserted."""
        return max(0, int(FULL * self.slots.size) - int(np.count_nonzero(self.slots)))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64, copy=False)
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1  # 0 is an empty slot
        return marks, (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ ((marks.astype(np.int64) * 0x5BD1E995 >> 8) & (len(self.slots) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(keys)
        return ((self.slots[buckets] == marks[:, None]) | (self.slots[self._other(marks, buckets)] == marks[:, None])).any(axis=1)

    def _put(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Fill free slots of the buckets; returns which marks found none. Buckets are sorted."""
        free = self.slots[buckets] == 0
        nth = free.cumsum(axis=1) * free == (_ranks(buckets) + 1)[:, None]
        fits = nth.any(axis=1)
        self.slots[buckets[fits], nth[fits].argmax(axis=1)] = marks[fits]
        return ~fits

    def insert(self, keys: np.ndarray) -> None:
        """Insert distinct keys that are not in the filter, at most ``room`` of them."""
        marks, buckets = self._places(keys)
        dice = np.random.default_rng(len(keys))
        for turn in range(TURNS):
            order = np.argsort(buckets, kind="stable")
            marks, buckets = marks[order], buckets[order]
            left = self._put(marks, buckets)
            marks, buckets = marks[left], buckets[left]
            if not len(marks):
                return
            if turn:  # both buckets are full: one mark a bucket takes another's slot
                at = np.unique(buckets, return_index=True)[1]
                slots = dice.integers(0, SLOTS, len(at))
                taken = self.slots[buckets[at], slots]
                self.slots[buckets[at], slots] = marks[at]
                marks[at] = taken
                buckets[at] = self._other(taken, buckets[at])
            else:
                buckets = self._other(marks, buckets)
        raise OverflowError("the filter is too full")

    def delete(self, keys: np.ndarray) -> None:
        """Delete distinct keys that were inserted."""
        marks, buckets = self._places(keys)
        for _ in range(2):
            order = np.argsort(buckets * 65536 + marks, kind="stable")
            marks, buckets = marks[order], buckets[order]
            equal = self.slots[buckets] == marks[:, None]
            nth = equal.cumsum(axis=1) * equal == (_ranks(buckets * 65536 + marks) + 1)[:, None]
            found = nth.any(axis=1)
            self.slots[buckets[found], nth[found].argmax(axis=1)] = 0
            marks, buckets = marks[~found], self._other(marks[~found], buckets[~found])
