"""Minimal perfect hashing: a number from 0 to n - 1 for each of n known 64-bit keys.

Keys are hashed into a row of bits twice as long as their number. Those that are
alone at their bit are placed there, the others go on to a shorter row. A key's
number is the count of set bits before its own, so a function takes about four
bits a key. Keys are dealt to buckets first, which are built independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from evalspark.llm.words import bounds, mixed

SLACK = 2
ONES = np.array([bin(k).count("1") for k in range(256)], np.uint8)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key."""
    return (mixed(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(mixed(keys) + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def place_keys(keys: np.ndarray) -> list[bytes]:
    """The rows of bits of a bucket's distinct keys, eight bits a byte."""
    keys, rows = keys.astype(np.uint64), []
    while len(keys):
        size = 8 * (-(-SLACK * len(keys) // 8) + 1)
        at = _bit(keys, len(rows), size)
        alone = np.bincount(at, minlength=size) == 1
        rows.append(np.packbits(alone, bitorder="little").tobytes())
        keys = keys[~alone[at]]
    return rows


@dataclass
class MinimalHash:
    """Numbers of the keys of all buckets, from each bucket's rows of bits."""

    buckets: list[list[bytes]]

    def __post_init__(self) -> None:
        self.rows = [[np.frombuffer(r, np.uint8) for r in rows] for rows in self.buckets]
        held = [[int(ONES[r].sum()) for r in rows] for rows in self.rows]
        first = bounds(np.array([sum(h) for h in held], np.int64))
        self.size = int(first[-1])
        self.before = [
            [start + (np.cumsum(ONES[r], dtype=np.int64) - ONES[r]) for start, r in zip(begin + bounds(np.array(h, np.int64)), rows)]
            for begin, h, rows in zip(first, held, self.rows)
        ]

    def __reduce__(self):
        return MinimalHash, (self.buckets,)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. An unknown key gets -1 or the number of another, so compare the key kept under it."""
        keys, out = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
        bucket = bucket_of(keys, len(self.rows)) if self.rows else np.zeros(len(keys), np.int64)
        order = np.argsort(bucket, kind="stable")
        for rows, before, left in zip(self.rows, self.before, np.split(order, np.searchsorted(bucket[order], np.arange(1, len(self.rows))))):
            for level, (row, rank) in enumerate(zip(rows, before)):
                at = _bit(keys[left], level, 8 * len(row))
                byte, bit = row[at >> 3], (at & 7).astype(np.uint8)
                hit = (byte >> bit) & 1 == 1
                inside = byte[hit] & ((np.uint8(1) << bit[hit]) - np.uint8(1))
                out[left[hit]] = rank[at[hit] >> 3] + ONES[inside]
                left = left[~hit]
        return out
