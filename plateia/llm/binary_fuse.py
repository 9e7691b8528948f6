"""Binary fuse filters: static sets of 64-bit keys with one byte per key.

After Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters"
(2022).  A key maps to three slots in neighbouring segments, whose bytes combined
by exclusive or give the key's fingerprint.  A filter answers yes for every key
it was built from, and for about one in 256 others.  It never changes once built.
"""

from __future__ import annotations

import math

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Bits of each key spread over all 64 places."""
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def slots_and_prints(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of every key, and its fingerprint."""
    h = mixed(keys, seed)
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (h & inside)
    return np.stack([first, second, third], axis=1).astype(np.int64), ((h ^ (h >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Filter over the keys (uint64, repeats allowed)."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 2 ** max(2, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 200):
        table = fill(keys, seed, segment, segments)
        if table is not None:
            return np.array([(seed, segment, segments)], HEADER).tobytes() + table.tobytes()
        segments += seed % 10 == 0  # a little more room for the rare set that resists
    raise RuntimeError("no seed gives a binary fuse filter for these keys")


def fill(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray | None:
    """Slot bytes that give every key its fingerprint, or None if this seed allows none.

    Slots held by one key only are peeled off round by round; filled in the
    reverse order, each such slot is still free when its key's turn comes.
    """
    slots, prints = slots_and_prints(keys, seed, segment, segments)
    size = (segments + 2) * segment
    held = np.bincount(slots.ravel(), minlength=size)
    names = np.zeros(size, np.int64)  # exclusive or of the keys in a slot: the key itself once it is alone
    np.bitwise_xor.at(names, slots.ravel(), np.repeat(np.arange(len(keys)), 3))
    rounds, peeled, alone = [], 0, np.flatnonzero(held == 1)
    while len(alone):
        own, at = np.unique(names[alone], return_index=True)
        rounds.append((own, alone[at]))
        peeled += len(own)
        touched = slots[own].ravel()
        np.subtract.at(held, touched, 1)
        np.bitwise_xor.at(names, touched, np.repeat(own, 3))
        touched = np.unique(touched)
        alone = touched[held[touched] == 1]
    if peeled < len(keys):
        return None
    table = np.zeros(size, np.uint8)
    for own, free in reversed(rounds):
        table[free] = prints[own] ^ np.bitwise_xor.reduce(table[slots[own]], axis=1)
    return table


def contains(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter may hold it; never False for a key that it holds."""
    seed, segment, segments = (int(x) for x in np.frombuffer(stored, HEADER, 1)[0])
    table = np.frombuffer(stored, np.uint8, offset=HEADER.itemsize)
    slots, prints = slots_and_prints(keys, seed, segment, segments)
    return np.bitwise_xor.reduce(table[slots], axis=1) == prints
