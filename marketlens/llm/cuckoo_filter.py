"""A compact set that can also forget its members."""

from __future__ import annotations

import numpy as np

#: Buckets of a filter, and places in each.
_BUCKET_BITS, _PLACES = 16, 4
_MASK = (1 << _BUCKET_BITS) - 1
#: Members up to which adding is quick and certain: half of all places.
GOOD_SIZE = (1 << _BUCKET_BITS) * _PLACES // 2
#: Turns after which a filter counts as full; one that is half full takes a few dozen.
_MOST_TURNS = 5000


class CuckooFilter:
    """A set of 64-bit hashes that may take a strange one for a member, but never misses one.

    A hash leaves a print of 16 bits in one of two buckets. The print leads from one bucket to the
    other, so it can move there without the hash. A hash that was added twice has to be removed twice.
    """

    def __init__(self, content: bytes | None = None):
        shape = (1 << _BUCKET_BITS, _PLACES)
        self.prints = (np.zeros(shape, np.uint16) if content is None
                       else np.frombuffer(content, np.uint16).reshape(shape).copy())

    @staticmethod
    def _print_and_bucket(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (hashes >> _BUCKET_BITS & 0xFFFF).astype(np.uint16)
        return np.maximum(prints, 1), hashes & _MASK  # 0 marks a free place

    @staticmethod
    def _other(prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (prints.astype(np.int64) * 0x5BD1 & _MASK)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, buckets = self._print_and_bucket(hashes)
        held = self.prints[buckets], self.prints[self._other(prints, buckets)]
        return (held[0] == prints[:, None]).any(axis=1) | (held[1] == prints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Place all prints, one for each bucket at a time; in a full bucket, another one has to move."""
        prints, buckets = self._print_and_bucket(hashes)
        for turn in range(_MOST_TURNS):
            if not len(prints):
                return
            first = np.unique(buckets, return_index=True)[1]
            at = buckets[first]
            free = self.prints[at] == 0
            place = np.where(free.any(axis=1), free.argmax(axis=1), turn % _PLACES)
            moved = self.prints[at, place]
            self.prints[at, place] = prints[first]
            homeless = moved != 0
            prints = np.append(np.delete(prints, first), moved[homeless])
            buckets = np.append(np.delete(buckets, first), self._other(moved, at)[homeless])
        raise ValueError("the filter is full")

    def remove(self, hashes: np.ndarray) -> None:
        """Forget hashes that have been added."""
        prints, buckets = self._print_and_bucket(hashes)
        while len(prints):
            # Hashes that share both buckets take turns. Others never share a bucket and a print.
            first = np.unique(np.minimum(buckets, self._other(prints, buckets)), return_index=True)[1]
            own, at = prints[first][:, None], buckets[first]
            at = np.where((self.prints[at] == own).any(axis=1), at, self._other(prints[first], at))
            self.prints[at, (self.prints[at] == own).argmax(axis=1)] = 0
            prints, buckets = np.delete(prints, first), np.delete(buckets, first)
