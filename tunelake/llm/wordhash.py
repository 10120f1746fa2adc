"""Vectorised word and shingle hashing for batches of whole texts.

Words are the runs between characters of ``[\\x20\\x09-\\x0D]`` after A-Z are
lower-cased. Texts are joined into byte blocks of bounded size and hashed
with numpy prefix sums, so no Python code runs per word and memory does not
depend on the number of texts in a batch. A text longer than a block makes a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text hashed at once; the arrays made for a block take about 60 times as much.
BLOCK_BYTES = 1 << 20

#: An odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[str, np.ndarray] = {}


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n (or more) powers of the multiplier and of its inverse."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 2)
        with np.errstate(over="ignore"):
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_blocks(texts: Iterable[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts as UTF-8 in blocks: (position of the first text, texts). A missing text is empty."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if block and size + len(data) > block_bytes:
            yield first, block
            first, size, block = i, 0, []
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


class Words:
    """The words of a block of texts, in order.

    ``hashes`` holds one 64-bit hash per word, ``text`` the index of its text
    in the block, ``bounds`` the index of each text's first word (one more at
    the end), and ``tail`` the word's last three bytes as a number.
    """

    def __init__(self, texts: list[bytes]):
        raw = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
        space = _IS_SPACE[raw]
        before = np.empty_like(space)
        before[0] = True
        before[1:] = space[:-1]
        starts = np.flatnonzero(before & ~space)
        ends = np.flatnonzero(space & ~before)
        up, down = _powers_of_base(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        self.hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        last = raw[ends - 1].astype(np.uint32) if len(ends) else np.empty(0, dtype=np.uint32)
        for back in (2, 3):
            at = ends - back
            last |= np.where(at >= starts, raw[at], 0).astype(np.uint32) << np.uint32(8 * (back - 1))
        self.tail = last


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words for each text of a block.

    Returns (hashes, bounds): text i has the ascending hashes
    ``hashes[bounds[i]:bounds[i + 1]]``. A text of fewer words has its whole
    word sequence as its one shingle; a text without words has none.
    """
    words = Words(texts)
    n = len(words.hashes)
    counts = np.diff(words.bounds)
    salt = [np.uint64(pow(_BASE, 3 + 2 * k, 1 << 64)) for k in range(width)]
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        part = np.zeros(n, dtype=np.uint64)
        part[: max(0, n - k)] = mix(words.hashes[k:] ^ salt[k])
        inside = np.arange(n) + k < words.bounds[1:][words.text] if n else np.zeros(0, dtype=bool)
        sums += np.where(inside, part, np.uint64(0))
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    place = np.arange(n) - words.bounds[:-1][words.text] if n else np.zeros(0, dtype=np.int64)
    keep = place < per_text[words.text] if n else np.zeros(0, dtype=bool)
    hashes = mix(sums[keep])
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][per_text > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return hashes[fresh], kept[bounds]
