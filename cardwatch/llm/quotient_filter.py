"""Counting quotient filters of word n-grams: exact counters that merge like sorted lists."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

QUOTIENT_BITS = 16
REMAINDER_BYTES = 6
# Counters are one byte; larger ones follow in a list of their own.
LARGE = 255
_ODD = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_INVERSE = tuple(np.uint64(pow(int(x), -1, 2**64)) for x in _ODD)
_HALF = np.uint64(32)
_LOW = np.uint64(2**48 - 1)
_REMAINDER = np.uint64(48)


def _mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads neighbours evenly."""
    for odd in _ODD:
        x = (x ^ (x >> _HALF)) * odd
    return x ^ (x >> _HALF)


def _unmix(x: np.ndarray) -> np.ndarray:
    for inverse in reversed(_INVERSE):
        x = (x ^ (x >> _HALF)) * inverse
    return x ^ (x >> _HALF)


@dataclass
class Counts:
    """Distinct n-grams in filter order with their counts.

    ``key`` holds the permuted first two word ids, mixed with ``rest``, the
    packed third and fourth. Both together give back the n-gram.
    """

    key: np.ndarray
    rest: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, rest: np.ndarray) -> Counts:
        """Count n-grams given as two packed pairs of word ids."""
        return cls(permuted(first, rest), rest, np.ones(len(first), np.uint8)).summed()

    def summed(self) -> Counts:
        """Sort by key and add up equal n-grams."""
        order = np.argsort(self.key)
        key, rest = self.key[order], self.rest[order]
        same_key = key[1:] == key[:-1]
        if np.any(same_key & (rest[1:] != rest[:-1])):
            order = np.lexsort((self.rest, self.key))
            key, rest = self.key[order], self.rest[order]
            same_key = key[1:] == key[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~(same_key & (rest[1:] == rest[:-1]))])[:len(key)])
        n = np.add.reduceat(self.n[order], starts, dtype=np.int64) if len(starts) else self.n[order]
        return Counts(key[starts], rest[starts], n)

    def words(self) -> np.ndarray:
        """Word ids, four columns, 0 where an n-gram is shorter."""
        first = _unmix(self.key) ^ _mix(self.rest)
        return np.stack([first >> _HALF, first & np.uint64(2**32 - 1), self.rest >> _HALF, self.rest & np.uint64(2**32 - 1)], axis=1).astype(np.int64)

    def where(self, chosen: np.ndarray) -> Counts:
        return Counts(self.key[chosen], self.rest[chosen], self.n[chosen])


def permuted(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Permute packed n-grams; its leading bits are the quotient."""
    return _mix(first ^ _mix(rest))


def to_filters(counts: Counts, length: int, shards: int) -> Iterable[tuple[int, bytes]]:
    """Cut counts of n-grams of one length into (shard, filter), a shard being a range of quotients.

    A filter lists how many n-grams each of its quotients has, the full
    remainders, the third and fourth words and the counters. Nothing is lost.
    """
    slots = 2**QUOTIENT_BITS // shards
    quotients = (counts.key >> _REMAINDER).astype(np.int64)
    edges = np.searchsorted(quotients, np.arange(shards + 1) * slots)
    for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if a == b:
            continue
        runs = np.bincount(quotients[a:b] - shard * slots, minlength=slots).astype("<u4")
        remainders = counts.key[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
        others = counts.rest[a:b].astype(">u8").view(np.uint8).reshape(-1, 8)[:, :4 * (length - 2)]
        n = counts.n[a:b]
        yield shard, b"".join([runs.tobytes(), remainders.tobytes(), others.tobytes(), np.minimum(n, LARGE).astype(np.uint8).tobytes(),
                               n[n >= LARGE].astype("<i8").tobytes()])


def from_filter(data: bytes, length: int, shard: int, shards: int) -> Counts:
    """The counts in a filter."""
    slots = 2**QUOTIENT_BITS // shards
    runs = np.frombuffer(data, "<u4", slots)
    size, at = int(runs.sum()), 4 * slots
    key = np.zeros((size, 8), np.uint8)
    key[:, :REMAINDER_BYTES] = np.frombuffer(data, np.uint8, size * REMAINDER_BYTES, at).reshape(size, -1)
    at += size * REMAINDER_BYTES
    rest = np.zeros((size, 8), np.uint8)
    others = 4 * (length - 2)
    rest[:, :others] = np.frombuffer(data, np.uint8, size * others, at).reshape(size, others)
    at += size * others
    n = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
    n[n == LARGE] = np.frombuffer(data, "<i8", offset=at + size)
    quotients = np.repeat(np.arange(slots, dtype=np.uint64) + np.uint64(shard * slots), runs)
    return Counts(key.view("<u8").ravel() & _LOW | quotients << _REMAINDER, rest.view(">u8").ravel().astype(np.uint64), n)


def merged(filters: Iterable[Counts]) -> Counts:
    """One sorted list of counts from several."""
    parts = list(filters)
    return Counts(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("key", "rest", "n"))).summed()
