"""Encode texts word by word, encoding each distinct word of a batch once.

Both tokenizers used here never let a token cross the start of a word, so a
text's ids are its words' ids put together. Words are kept between batches in
two tables: when the newer one is full it becomes the older one, and words still
in use move on to the next. This bounds memory and keeps frequent words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

#: Words in each of the two tables of a Python worker.
MAX_WORDS = 300_000
#: Characters of text whose words are looked up together.
BATCH_CHARS = 1 << 20


class WordCache:
    """What ``encode_words`` makes of words: their ids as bytes, or anything else."""

    def __init__(self, encode_words: Callable[[list[str]], list], max_words: int = MAX_WORDS):
        self._encode = encode_words
        self._max = max_words
        self._known: dict = {}
        self._older: dict = {}

    def look_up(self, texts: list[list[str]]) -> Callable[[str], Any]:
        """A function that gives the value of any word of these texts, until the next call."""
        if len(self._known) > self._max:
            self._known, self._older = {}, self._known
        missing = set().union(*texts).difference(self._known)
        self._known.update((w, self._older[w]) for w in missing & self._older.keys())
        new = list(missing.difference(self._older))
        if new:
            self._known.update(zip(new, self._encode(new)))
        return self._known.__getitem__

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are given as their words."""
        look = self.look_up(texts)
        return [b"".join(map(look, words)) for words in texts]


def batches(texts: list[str | None], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Whole texts in batches of about ``chars`` characters; a missing text is empty."""
    batch, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        batch.append(text)
        size += len(text)
        if size >= chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
