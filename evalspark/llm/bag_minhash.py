"""BagMinHash: signatures whose agreement estimates the weighted Jaccard similarity of multisets.

Every element of a multiset owns random points in time and height, the same in
every multiset. A point counts if its height is within the element's weight, and
each of the signature's registers keeps the earliest point that falls to it. Two
multisets then agree in a register with the probability of their weighted
Jaccard similarity. Heights are split at 1, 2, 4, 8 and so on, with a Poisson
process for each level, so a heavy element needs few processes; and points later
than a time by which the registers are almost surely full are never drawn.
"""

from __future__ import annotations

import numpy as np

from evalspark.llm.words import mixed

POINTS_PER_REGISTER = 7.0
GOLDEN = 0x9E3779B97F4A7C15


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from random bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(
    owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int, registers: int
) -> np.ndarray:
    """One row of ``registers`` 32-bit values for each of ``owners`` multisets.

    The arrays list distinct elements (64-bit hashes) with their owner and
    integer weight. A multiset without elements gets a row of zeros.
    """
    result = np.zeros((owners, registers), np.uint32)
    mass = np.bincount(owner, weight, owners)
    open_ = mass > 0
    density = POINTS_PER_REGISTER
    while open_.any():
        use = open_[owner]
        latest = density * registers / np.maximum(mass, 1)
        packed = _earliest(owner[use], element[use], weight[use], latest, owners, registers)
        full = open_ & (packed != np.iinfo(np.uint64).max).all(axis=1)
        result[full] = packed[full].astype(np.uint32)
        open_ &= ~full
        density *= 2
    return result


def _earliest(
    owner: np.ndarray, element: np.ndarray, weight: np.ndarray, latest: np.ndarray, owners: int, registers: int
) -> np.ndarray:
    """For each register the earliest point up to ``latest``: time in the upper half, its name in the lower."""
    packed = np.full(owners * registers, np.iinfo(np.uint64).max, np.uint64)
    level, floor = 0, 0
    while len(owner):
        width = max(1, floor)
        seed = mixed(element + np.uint64(level))
        alive, time, draw = np.arange(len(owner)), np.zeros(len(owner)), 0
        while len(alive):
            draw += 1
            bits = mixed(seed[alive] + np.uint64((draw * GOLDEN) & 0xFFFFFFFFFFFFFFFF))
            time = time - np.log(_unit(bits)) / width
            kept = time <= latest[owner[alive]]
            alive, time, bits = alive[kept], time[kept], mixed(bits[kept])
            place = (bits & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            within = floor + width * _unit(mixed(bits)) <= weight[alive] if floor else np.ones(len(alive), bool)
            who = owner[alive[within]]
            when = (time[within] / latest[who] * 0xFFFFFFFE).astype(np.uint64)
            name = bits[within] >> np.uint64(32)
            np.minimum.at(packed, who * registers + place[within].astype(np.int64), (when << np.uint64(32)) | name)
        level, floor = level + 1, width if floor == 0 else 2 * floor
        heavy = weight > floor
        owner, element, weight = owner[heavy], element[heavy], weight[heavy]
    return packed.reshape(owners, registers)
