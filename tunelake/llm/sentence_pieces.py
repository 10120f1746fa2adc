"""SentencePiece encoding and decoding in numpy batches.

Distinct words of equal length are encoded together: every candidate substring
is hashed from prefix sums of its characters and looked up among the sorted
piece keys. A unigram model takes the segmentation with the largest sum of
piece scores (Viterbi: vectorised maxima over the last piece, with
backpointers). A BPE model, whose scores are merge ranks and not
log-probabilities, needs merges instead: each step joins the best-ranked pair
of neighbours in every word, the leftmost of equals.

A character without a piece becomes its UTF-8 bytes' pieces, or the unknown id
in a model without byte pieces. Spaces are kept as they are; the models used
here do not normalise text. The character U+2581 stands for a space in the
models, so it decodes to a space. A missing text is empty and has no ids.
"""

from __future__ import annotations

import functools
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tunelake.llm.word_cache import WordCache, batches
from tunelake.llm.wordhash import mix
from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

SPACE = "▁"
#: Taken off the least piece score for a character without a piece, as the library does.
UNKNOWN_PENALTY = 10.0
#: Characters of equal-length words that are encoded at once.
GROUP_CHARS = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class _Prefixes:
    """Hashes of any substrings of equally long words, given as a matrix of code points."""

    def __init__(self, chars: np.ndarray):
        n = chars.shape[1]
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        back = np.full(n + 1, _INVERSE, dtype=np.uint64)
        powers[0] = back[0] = 1
        self._back = np.multiply.accumulate(back)
        self._sums = np.zeros((len(chars), n + 1), dtype=np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(powers)[:n], axis=1, out=self._sums[:, 1:])

    def hashes(self, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        part = (self._sums[rows, end] - self._sums[rows, start]) * self._back[start]
        return mix(part + (end - start).astype(np.uint64))


class SentencePieces:
    """Encodes and decodes with the pieces of a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model normalises text, which is not supported")
        self._prefix = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self._merges = proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
        kind = model_pb2.ModelProto.SentencePiece
        self._unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN)
        self._byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self._text = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == kind.BYTE
            else p.piece.replace(SPACE, " ").encode("utf-8") if p.type in (kind.NORMAL, kind.USER_DEFINED) else b""
            for p in proto.pieces
        ]
        pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        self._longest = max(map(len, pieces))
        keys, ids = np.zeros(len(pieces), dtype=np.uint64), np.zeros(len(pieces), dtype=np.int64)
        scores, at = np.zeros(len(pieces)), 0
        for rows in self._by_length(list(pieces)):
            chars = np.array([[ord(c) for c in piece] for piece in rows])
            every = np.arange(len(rows))
            keys[at : at + len(rows)] = _Prefixes(chars).hashes(every, every * 0, every * 0 + chars.shape[1])
            ids[at : at + len(rows)] = [pieces[p][0] for p in rows]
            scores[at : at + len(rows)] = [pieces[p][1] for p in rows]
            at += len(rows)
        order = np.argsort(keys)
        self._keys, self._ids, self._scores = keys[order], ids[order], scores[order]
        self._unknown_score = float(scores.min()) - UNKNOWN_PENALTY
        self._words = WordCache(self._encode_words)

    @staticmethod
    def _by_length(words: list[str]) -> list[list[str]]:
        """Words in groups of equal length and bounded size."""
        words = sorted(words, key=len)
        groups: list[list[str]] = []
        for word in words:
            if not groups or len(groups[-1][0]) != len(word) or len(groups[-1]) * len(word) >= GROUP_CHARS:
                groups.append([])
            groups[-1].append(word)
        return groups

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each hash among the sorted keys, and whether it is there."""
        at = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return at, self._keys[at] == hashes

    def _score(self, hashes: np.ndarray) -> np.ndarray:
        at, found = self._look_up(hashes)
        return np.where(found, self._scores[at], -np.inf)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        out: dict[str, bytes] = {"": b""}
        for group in self._by_length([w for w in words if w]):
            chars = np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(group), -1)
            prefixes = _Prefixes(chars)
            split = self._merge if self._merges else self._viterbi
            for rows, bounds in split(prefixes, *chars.shape):
                self._emit(out, group, prefixes, rows, bounds)
        return [out[w] for w in words]

    def _merge(self, prefixes: _Prefixes, n: int, length: int):
        """Segmentations (words, bounds) of a BPE model, in groups of equally many pieces."""
        rows, bounds = np.arange(n), np.tile(np.arange(length + 1), (n, 1))
        scores = self._score(prefixes.hashes(rows[:, None], bounds[:, :-2], bounds[:, 2:]))
        while scores.shape[1]:
            best = scores.argmax(axis=1)
            open_ = scores[np.arange(len(rows)), best] > -np.inf
            if not open_.all():
                yield rows[~open_], bounds[~open_]
                rows, bounds, scores, best = rows[open_], bounds[open_], scores[open_], best[open_]
            if not len(rows):
                return
            each = np.arange(len(rows))
            stays = np.ones(bounds.shape, dtype=bool)
            stays[each, best + 1] = False
            bounds = bounds[stays].reshape(len(rows), -1)
            stays = np.ones(scores.shape, dtype=bool)
            stays[each, best] = False
            scores = scores[stays].reshape(len(rows), -1)
            for at, has in ((best - 1, best > 0), (best, best < scores.shape[1])):
                r, a = each[has], at[has]
                scores[r, a] = self._score(prefixes.hashes(rows[r], bounds[r, a], bounds[r, a + 2]))
        yield rows, bounds

    def _viterbi(self, prefixes: _Prefixes, n: int, length: int):
        """Segmentations (words, bounds) of a unigram model, one word at a time after the common forward pass."""
        rows = np.arange(n)
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        start = np.zeros((n, length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            first = np.arange(max(0, end - self._longest), end)
            scores = self._score(prefixes.hashes(rows[:, None], np.tile(first, (n, 1)), np.full((n, len(first)), end)))
            scores[:, -1] = np.where(scores[:, -1] == -np.inf, self._unknown_score, scores[:, -1])
            scores += best[:, first]
            choice = scores.argmax(axis=1)
            best[:, end], start[:, end] = scores[rows, choice], first[choice]
        for row in range(n):
            bounds = [length]
            while bounds[-1]:
                bounds.append(int(start[row, bounds[-1]]))
            yield np.array([row]), np.array([bounds[::-1]])

    def _emit(self, out: dict[str, bytes], group: list[str], prefixes: _Prefixes, rows: np.ndarray, bounds: np.ndarray) -> None:
        at, found = self._look_up(prefixes.hashes(rows[:, None], bounds[:, :-1], bounds[:, 1:]))
        ids = np.where(found, self._ids[at], -1)
        data, width = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
        whole = found.all(axis=1)
        for k, row in enumerate(rows.tolist()):
            word = group[row]
            if whole[k]:
                out[word] = data[k * width : (k + 1) * width]
                continue
            pieces: list[int] = []
            for i, a, b in zip(ids[k].tolist(), bounds[k, :-1].tolist(), bounds[k, 1:].tolist()):
                if i >= 0:
                    pieces.append(i)
                elif self._byte:
                    pieces.extend(self._byte[x] for x in word[a:b].encode("utf-8", "surrogatepass"))
                elif not pieces or pieces[-1] != self._unknown:  # a run of unknown characters is one piece
                    pieces.append(self._unknown)
            out[word] = np.array(pieces, dtype="<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        out: list[bytes] = []
        for batch in batches(texts):
            marked = [(self._prefix + t).replace(" ", SPACE) if t else "" for t in batch]
            out.extend(self._words.encode([_WORD.findall(t) for t in marked]))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids."""
        text = b"".join(map(self._text.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" " if self._prefix else "")


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> SentencePieces:
    """One codec per Python worker and model, so words stay known between tasks."""
    return SentencePieces(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) for every row: the ids of the text, and the text decoded from them."""
    prepare(docs.sparkSession)

    @F.pandas_udf("ids binary, text string")
    def code(texts: pd.Series) -> pd.DataFrame:
        ids = codec(model).encode(texts.tolist())
        return pd.DataFrame({"ids": ids, "text": [codec(model).decode(i) for i in ids]})

    return docs.select("doc_id", code("text").alias("coded")).select("doc_id", "coded.ids", "coded.text")


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode all documents of the corpus.

    Returns (doc_id, n_tokens, ids_crc32, decoded_sha256): the number of ids, a
    checksum of them as little-endian unsigned 32-bit numbers, and the SHA-256
    of the text decoded from them. The model is by default the 32k piece model
    in the folder that TOKENIZER_DIR names.
    """
    model = Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    coded = encode_documents(read_table(spark, root, "documents"), model)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
