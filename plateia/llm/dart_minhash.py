"""Weighted min-hash signatures by dart throwing.

After Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).  Every
element owns a region as wide as its weight.  Hashed darts fall on it in a fixed
order of ranks, the same wherever the element occurs, and each dart belongs to
one coordinate of the signature, which keeps its earliest dart.  Two sets agree
in a coordinate with a chance equal to their weighted Jaccard similarity.  A set
needs about the same number of darts whatever its size, so large sets cost little
more than reading them.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STEP, BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2 ** 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Bits of each number spread over all 64 places."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the number of the text each is from.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data]))
    start, end = edges[::2] + 1, edges[1::2] + 1
    # A word's hash is a polynomial of its bytes: the difference of two running sums, shifted to place 0.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + U(1)) * powers(STEP, len(data)), dtype=np.uint64)])
    words = mixed((sums[end] - sums[start]) * powers(BACK, len(data))[start])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start - 1, side="right")
    n, past_end = len(words), width - 1
    words = np.append(words, np.zeros(past_end, np.uint64))
    text = np.append(text, np.full(past_end, -1))
    hashed = np.zeros(n, np.uint64)
    for place in range(width):
        inside = text[place:place + n] == text[:n]
        hashed = mixed(hashed + np.where(inside, words[place:place + n], U(place)))
    text = text[:n]
    first = np.diff(text, prepend=-1) != 0
    return hashed[inside | first], text[inside | first]


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """A row of ``size`` values for each of the sets 0 to ``sets`` - 1; ``owner`` names the set of each element.

    Weights lie between 0 and 1 and are 1 unless given.  Repeated elements of weight 1 count once.
    """
    best = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    weights = np.ones(len(elements)) if weights is None else weights
    total = np.bincount(owner, weights, sets)
    # So many darts leave a coordinate empty in about one set of seven; those sets get twice as many, and so on.
    darts, open_sets = size * np.log(size) + 2 * size, total > 0
    while open_sets.any():
        own = open_sets[owner]
        element, of, weight = elements[own], owner[own], weights[own]
        last = (darts / np.maximum(total, 1e-9))[of]
        rank, turn = np.zeros(len(element)), 0
        while len(element):
            turn += 1
            drawn = mixed(element + U(turn * STEP % 2 ** 64))
            rank = rank - np.log(((drawn >> U(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            thrown = rank <= last
            element, of, weight, last, rank, drawn = (x[thrown] for x in (element, of, weight, last, rank, drawn))
            drawn = mixed(drawn ^ element)
            hit = (drawn >> U(40)) * 2.0 ** -24 < weight
            place = of * size + (drawn % U(size)).astype(np.int64)
            value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << U(32)) | (element & U(0xFFFFFFFF))
            np.minimum.at(best, place[hit], value[hit])
        open_sets &= (best.reshape(sets, size) == np.iinfo(np.uint64).max).any(axis=1)
        darts *= 2
    return best.reshape(sets, size)
