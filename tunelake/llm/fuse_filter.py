"""A static binary-fuse filter over 64-bit keys, built and probed with numpy.

Each key maps to three slots of neighbouring segments; the stored bytes are
chosen so that the xor of a key's three slots equals its fingerprint. A key of
the set is always found; another key is taken for one with probability 1/256.
The filter takes about 9 to 10 bits per key.
"""

from __future__ import annotations

import math

import numpy as np

from tunelake.llm.wordhash import mix

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key (3 x n) and its fingerprint."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of keys, as bytes; repeated keys count once."""
    keys = np.unique(np.asarray(keys, dtype=np.uint64))
    n = max(2, len(keys))
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(slots / segment) - 2)
    for seed in range(1, 1 << 16):
        if seed % 20 == 0:
            segments += 1 + segments // 10
        places, prints = _places(keys, seed, segment, segments)
        order = _peel(places, segment * (segments + 2))
        if order is not None:
            table = np.zeros(segment * (segments + 2), dtype=np.uint8)
            for which, slot in reversed(order):
                three = places[:, which]
                table[slot] = 0
                table[slot] = prints[which] ^ table[three[0]] ^ table[three[1]] ^ table[three[2]]
            return np.array([(seed, segment, segments)], dtype=_HEADER).tobytes() + table.tobytes()
    raise RuntimeError("no seed separates the keys")


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot that only this key still uses), or None when some keys stay entangled."""
    ids = np.arange(places.shape[1])
    uses = np.bincount(places.ravel(), minlength=size)
    total = np.bincount(places.ravel(), weights=np.tile(ids, 3), minlength=size).astype(np.int64)
    order, left = [], len(ids)
    ready = np.flatnonzero(uses == 1)
    while len(ready):
        which, at = np.unique(total[ready], return_index=True)
        order.append((which, ready[at]))
        left -= len(which)
        touched = places[:, which].ravel()
        np.subtract.at(uses, touched, 1)
        np.subtract.at(total, touched, np.tile(which, 3))
        touched = np.unique(touched)
        ready = touched[uses[touched] == 1]
    return None if left else order


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter may hold it."""
    head = np.frombuffer(data, dtype=_HEADER, count=1)[0]
    table = np.frombuffer(data, dtype=np.uint8, offset=_HEADER.itemsize)
    places, prints = _places(np.asarray(keys, dtype=np.uint64), int(head["seed"]), int(head["segment"]), int(head["segments"]))
    return table[places[0]] ^ table[places[1]] ^ table[places[2]] == prints
