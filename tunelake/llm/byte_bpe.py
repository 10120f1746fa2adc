"""Token ids of whole texts by a byte-level BPE tokenizer file of the tokenizers library.

The file's split pattern starts a new token at a space or line break, unless white
space surrounds it or it ends a run of white space at the end of the text. So
Arrow cuts the texts there and numbers their distinct words, each distinct word
goes through the library once, and numpy puts the words' ids together. A mark
after a letter is a token of its own, so words are encoded without it. Texts with
longer white space go through the library whole. Strings of special tokens in a
text are ordinary text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tunelake.llm.word_cache import WordCache

#: Bytes of text encoded at once.
BATCH_BYTES = 1 << 22

_SPACE = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space or line break inside longer white space.
_CROSSING = f"{_SPACE}[ \\n]({_SPACE}|$)"
_MARKS = ".,;:!?"
_MARKED = f"\\pL[{_MARKS}]$"


def default_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteBpe:
    """Encodes texts into little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of_id = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for piece, i in vocabulary.items():
            self._bytes_of_id[i] = len(piece)  # one character stands for one byte
        self._marks = self._whole(list(_MARKS))
        self._words = WordCache(lambda words: self.encode_words([w if w[:1] == "\n" else " " + w for w in words]))

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each start with a space or line break.

        Those without white space at their second character or end are encoded as one text and cut apart.
        """
        odd = [i for i, w in enumerate(words) if w[1:2].isspace() or w[-1].isspace()]
        out = dict(zip(odd, self._whole([words[i] for i in odd])))
        plain = [w for i, w in enumerate(words) if i not in out] if odd else words
        if not plain:
            return [out[i] for i in range(len(words))]
        line = self._whole(["".join(plain)])[0]
        ends = np.cumsum(self._bytes_of_id[np.frombuffer(line, dtype="<u4")])
        wanted = np.cumsum(pc.binary_length(pa.array(plain)).to_numpy(), dtype=np.int64)
        cuts = (4 * (np.searchsorted(ends, wanted) + 1)).tolist()
        found = [line[a:b] for a, b in zip([0, *cuts], cuts)]
        if not odd:
            return found
        rest = iter(found)
        return [out[i] if i in out else next(rest) for i in range(len(words))]

    def encode_flat(self, texts: pa.Array, end_id: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of texts in batches: all ids of a batch's texts one after another, and where each text ends.

        A missing text is empty. With ``end_id``, that id follows each text.
        """
        texts = texts.fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES)))
            yield self._encode_batch(texts.slice(start, end - start), end_id)
            start = end

    def _encode_batch(self, texts: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(texts, _CROSSING)
        words = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"), " ")
        counts = pc.list_value_length(words).to_numpy().astype(np.int64)
        firsts = np.cumsum(counts) - counts
        words = words.flatten()
        starts = pc.if_else(whole, texts, words.take(pa.array(firsts))).dictionary_encode()
        words = words.dictionary_encode()
        marked = pc.match_substring_regex(words.dictionary, _MARKED)
        bare = pc.if_else(marked, pc.utf8_slice_codeunits(words.dictionary, 0, -1), words.dictionary)
        stems = bare.dictionary_encode()
        known = stems.dictionary.to_pylist()
        # Codes of words, marks, first words (which have no space before them) and the end id, in this order.
        ids = list(map(self._words.look_up([known]), known)) + self._marks + self._whole(starts.dictionary.to_pylist())
        word_codes = words.indices.to_numpy()
        codes = stems.indices.to_numpy()[word_codes].astype(np.int64)
        codes[firsts] = starts.indices.to_numpy() + len(known) + len(_MARKS)
        mark = np.full(len(bare), -1)
        for i, m in enumerate(_MARKS):
            mark[pc.and_(marked, pc.ends_with(words.dictionary, m)).to_numpy(zero_copy_only=False)] = i
        mark = mark[word_codes]
        mark[firsts] = -1
        at = np.flatnonzero(mark >= 0) + 1
        extra, text_ends = mark[at - 1] + len(known), np.cumsum(counts)
        ends = text_ends + np.searchsorted(at, text_ends, side="right")
        codes = np.insert(codes, at, extra)
        if end_id is not None:
            ids.append(np.array([end_id], dtype="<u4").tobytes())
            codes = np.insert(codes, ends, len(ids) - 1)
            ends = ends + np.arange(1, len(ends) + 1)
        found = pa.array(ids, type=pa.binary()).take(pa.array(codes))
        _, bounds, data = found.buffers()
        upto = np.frombuffer(bounds, dtype=np.int32)[1 : len(found) + 1] // 4
        return np.frombuffer(data, dtype="<u4")[: upto[-1]] if upto[-1] else np.zeros(0, dtype="<u4"), upto[ends - 1]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        out: list[bytes] = []
        for ids, ends in self.encode_flat(pa.array(texts, type=pa.string())):
            cuts, data = (4 * ends).tolist(), ids.tobytes()
            out.extend(data[a:b] for a, b in zip([0, *cuts], cuts))
        return out


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> ByteBpe:
    """One encoder per Python worker and tokenizer, so words stay known between tasks."""
    return ByteBpe(definition)


def token_ids(text: Column, definition: str, end_id: int) -> Column:
    """Ids of a text column as little-endian unsigned 16-bit numbers, with ``end_id`` at the end.

    ``definition`` is the content of a tokenizer file, so executors need no
    file. The vocabulary must have at most 65,536 ids.
    """
    if Tokenizer.from_str(definition).get_vocab_size() > 1 << 16:
        raise ValueError("the vocabulary has over 65,536 ids")

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for ids, ends in encoder(definition).encode_flat(texts, end_id):
            offsets = np.concatenate(([0], 2 * ends)).astype(np.int32)
            parts.append(pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u2"))]))
        return pa.concat_arrays(parts)

    return encode(text)
