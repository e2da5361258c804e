"""Binary fuse filters: small static sets of 64-bit digests with rare false positives.

A key is in the set if its fingerprint equals the exclusive-or of three slots,
one in each of three neighbouring segments. Building peels slots that a single
key uses, a whole layer of them at a time, and then fills them in reverse. A
filter takes about nine bits a key, lets 1 in 256 other keys pass and never
misses a key of its own.
"""

from __future__ import annotations

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, and its fingerprint."""
    h = _mix(keys + np.uint64(seed))
    start = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    within = _mix(h + np.uint64(1))
    mask = np.uint64(segment - 1)
    parts = [(start + np.uint64(k)) * np.uint64(segment) + ((within >> np.uint64(21 * k)) & mask) for k in range(3)]
    return np.stack(parts, axis=1).astype(np.int64), (h & np.uint64(0xFF)).astype(np.uint8)


def build_filter(digests: np.ndarray) -> bytes:
    """The filter of these 64-bit digests; repeated ones count once, and none at all give a filter that holds nothing."""
    keys = np.unique(np.asarray(digests).astype(np.int64).view(np.uint64))
    if not len(keys):
        return b""
    segment = 1 << min(18, max(2, int(np.log(len(keys)) / np.log(3.33) + 2.25)))
    load = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 2)))
    seed = 0
    while True:
        segments = max(1, int(np.ceil(len(keys) * load / segment)))
        filled = _fill(keys, seed, segment, segments)
        if filled is not None:
            header = np.array([(seed, segment, segments)], HEADER)
            return header.tobytes() + filled.tobytes()
        seed, load = seed + 1, load * 1.02


def _fill(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray | None:
    """The slots' contents, or None if the keys cannot be peeled with this seed."""
    slots, prints = _slots(keys, seed, segment, segments)
    size = (segments + 2) * segment
    uses = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    numbers = np.arange(len(keys))
    for k in range(3):
        np.bitwise_xor.at(owner, slots[:, k], numbers)
    layers, left = [], len(keys)
    free = np.flatnonzero(uses == 1)
    while len(free):
        peeled, first = np.unique(owner[free], return_index=True)
        layers.append((peeled, free[first]))
        left -= len(peeled)
        touched = slots[peeled]
        np.subtract.at(uses, touched.ravel(), 1)
        np.bitwise_xor.at(owner, touched.ravel(), np.repeat(peeled, 3))
        touched = np.unique(touched)
        free = touched[uses[touched] == 1]
    if left:
        return None
    table = np.zeros(size, np.uint8)
    for peeled, own in reversed(layers):
        table[own] = 0
        at = slots[peeled]
        table[own] = prints[peeled] ^ table[at[:, 0]] ^ table[at[:, 1]] ^ table[at[:, 2]]
    return table


def may_contain(stored: bytes, digests: np.ndarray) -> np.ndarray:
    """Which of the digests may be in the filter; every digest that is gets True."""
    keys = np.asarray(digests).astype(np.int64).view(np.uint64)
    if not stored:
        return np.zeros(len(keys), bool)
    seed, segment, segments = np.frombuffer(stored, HEADER, 1)[0].item()
    table = np.frombuffer(stored, np.uint8, offset=HEADER.itemsize)
    slots, prints = _slots(keys, seed, segment, segments)
    return (table[slots[:, 0]] ^ table[slots[:, 1]] ^ table[slots[:, 2]]) == prints
