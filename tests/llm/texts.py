"""Small made-up corpora, and plain Python versions of what operators compute."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, keep string, version int, digest string"
_WORDS = "river stone cloud tree light song quiet morning over under walks sings slowly north Ärger été".split()


def words(n: int, seed: int) -> list[str]:
    """Made-up prose."""
    pick = random.Random(seed)
    return [pick.choice(_WORDS) + str(pick.randrange(40)) for _ in range(n)]


def corpus() -> list[tuple]:
    """Rows with nulls, empty texts, copies, near-copies, repeated rows, shared lines and one long text."""
    texts: list[str | None] = [None, "", " \t ", "one", "one two", "ONE two", "x" * 5000]
    base = words(120, 1)
    for i in range(12):  # near-copies of one text, then copies of one of them
        edited = list(base)
        edited[i * 7] = "changed"
        texts.append(" ".join(edited))
    texts += [texts[-1]] * 5 + [texts[-1].replace(" ", "\n  ")]
    texts += ["\n".join([" ".join(words(9, 50 + i)), " Shared FOOTER ", "", "tail"]) for i in range(14)]
    texts.append(" ".join(words(20_000, 3)))
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "k", 1, "d") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[9], (None, "without an id", "s1", "k", 1, "d")]


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def split_words(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", fold(text or "")) if w]
