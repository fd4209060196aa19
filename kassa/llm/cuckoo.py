"""Cuckoo filters over 128-bit digests: compact sets that may take an unknown key for a member, never the reverse.

A filter is a list of tables; each is an array of buckets of four 16-bit
fingerprints. A fingerprint lies in one of two buckets, and either follows
from the other, so members can move and be removed. A table that is full gets
a larger one beside it.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4


def _keys(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers (before cutting them to a table's size) and fingerprints (never 0) of digests."""
    words = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return words[:, 0], (words[:, 1] % 65535 + 1).astype(np.uint16)


def _other(buckets: np.ndarray, prints: np.ndarray, size: int) -> np.ndarray:
    return buckets ^ (prints.astype(np.uint64) * np.uint64(0x5BD1E995) & np.uint64(size - 1))


def _ranks(keys: np.ndarray) -> np.ndarray:
    """For each key, how many equal ones come before it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.searchsorted(ordered, ordered)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys)) - first
    return ranks


class CuckooFilter:
    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def contains(self, digests: list[bytes]) -> np.ndarray:
        return self._tables_with(*_keys(digests)) > 0

    def _tables_with(self, hashes: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """In how many tables each key's fingerprint is found."""
        found = np.zeros(len(hashes), np.int64)
        for table in self.tables:
            one = hashes & np.uint64(len(table) - 1)
            found += np.any([(table[buckets] == prints[:, None]).any(axis=1) for buckets in (one, _other(one, prints, len(table)))], axis=0)
        return found

    def add(self, digests: list[bytes]) -> None:
        """Add distinct keys that are not members yet. Tables are filled to 80 %, so that keys find a place quickly."""
        if not digests:
            return
        hashes, prints = _keys(digests)
        size = 16
        if self.tables:
            last = self.tables[-1]
            trial = last.copy()
            if np.count_nonzero(last) + len(prints) <= 0.8 * last.size and self._placed(trial, hashes, prints):
                self.tables[-1] = trial
                return
            size = 2 * len(last)
        while size * SLOTS * 0.8 < len(prints):
            size *= 2
        table = np.zeros((size, SLOTS), np.uint16)
        while not self._placed(table, hashes, prints):
            table = np.zeros((2 * len(table), SLOTS), np.uint16)
        self.tables.append(table)

    @staticmethod
    def _placed(table: np.ndarray, hashes: np.ndarray, prints: np.ndarray) -> bool:
        """Place all fingerprints in turns, moving others to their second bucket; False if some are left over."""
        rng, buckets = np.random.default_rng(len(prints)), hashes & np.uint64(len(table) - 1)
        for turn in range(200):
            free = table[buckets] == 0
            ranks = _ranks(buckets)
            fits = ranks < free.sum(axis=1)
            slots = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(fits.sum()), ranks[fits]]
            table[buckets[fits], slots] = prints[fits]
            buckets, prints = buckets[~fits], prints[~fits]
            if not len(prints):
                return True
            if turn:  # the first turn tries both buckets before anything is moved
                one = _ranks(buckets) == 0  # one move per bucket and turn
                slots = rng.integers(0, SLOTS, one.sum())
                moved = table[buckets[one], slots]
                table[buckets[one], slots] = prints[one]
                prints = prints.copy()
                prints[one] = moved
            buckets = _other(buckets, prints, len(table))
        return False

    def remove(self, digests: list[bytes]) -> None:
        """Remove distinct keys that are members.

        If several tables hold a key's fingerprint, one of them holds another member's, and nothing tells which. The
        key then stays, as one more unknown key that is taken for a member.
        """
        if not digests:
            return
        hashes, prints = _keys(digests)
        sure = self._tables_with(hashes, prints) == 1
        hashes, prints = hashes[sure], prints[sure]
        for table in self.tables:
            for second in (False, True):
                buckets = hashes & np.uint64(len(table) - 1)
                buckets = _other(buckets, prints, len(table)) if second else buckets
                same = table[buckets] == prints[:, None]
                ranks = _ranks(buckets * np.uint64(65536) + prints)  # equal fingerprints of one bucket take one slot each
                hit = ranks < same.sum(axis=1)
                slots = np.argsort(~same[hit], axis=1, kind="stable")[np.arange(hit.sum()), ranks[hit]]
                table[buckets[hit], slots] = 0
                hashes, prints = hashes[~hit], prints[~hit]
