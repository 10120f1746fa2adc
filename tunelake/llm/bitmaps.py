"""Compressed sets of small numbers, such as the documents of a block that hold a token.

A set is its members as 16-bit numbers, or one bit per possible member when that
is shorter; the first byte tells which.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_LIST, _BITS = b"\0", b"\1"


def pack(members: np.ndarray, size: int) -> bytes:
    """The set of ascending ``members``, all below ``size``, which is at most 65,536."""
    if 16 * len(members) <= size:
        return _LIST + members.astype("<u2").tobytes()
    bits = np.zeros(size, dtype=bool)
    bits[members] = True
    return _BITS + np.packbits(bits, bitorder="little").tobytes()


def members(packed: bytes) -> np.ndarray:
    """The members in ascending order."""
    if packed[:1] == _LIST:
        return np.frombuffer(packed, dtype="<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, dtype=np.uint8, offset=1), bitorder="little"))


def count(packed: bytes) -> int:
    """The number of members."""
    if packed[:1] == _LIST:
        return len(packed) // 2
    return int.from_bytes(packed[1:]).bit_count()


def count_union(sets: Iterable[bytes]) -> int:
    """The number of members of at least one set."""
    bits = 0
    for packed in sets:
        if packed[:1] == _LIST:
            for member in members(packed).tolist():
                bits |= 1 << member
        else:
            bits |= int.from_bytes(packed[1:], "little")
    return bits.bit_count()
