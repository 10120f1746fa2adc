"""Align the tokens of two tokenizers and score how firmly pairs of ids belong together.

Both tokenizers cut a text's bytes. Where tokens of both end at the same byte, a
group of tokens ends and the two tokens that end there are linked. How often a
pair of ids is linked in the whole corpus tells which ids stand for each other.

The counts come from an inverted index. Documents are read in blocks; for each
pair a block has compressed bitmaps of its documents, one plane per binary digit
of the number of links. The union of the planes counts documents, and their
sizes, times their digits' weights, count links. Scored pairs return to the
blocks that hold them, where the planes say which documents get which score. A
pair found everywhere has one row per block, not one per document.

No token of either tokenizer crosses the start of a word, so each distinct word
is aligned once. Byte-level tokens come from a file of the tokenizers library,
pieces from a SentencePiece model that adds a space before the text and has byte
pieces. Strings of special tokens in a text are ordinary text.

A text that is missing or empty, or that the tokens of either side do not give
back (such as one with the character that stands for a space in pieces), has no
tokens, and all its numbers are zero. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tunelake.llm import bitmaps
from tunelake.llm.byte_bpe import ByteBpe, default_file
from tunelake.llm.sentence_pieces import SPACE
from tunelake.llm.word_cache import WordCache
from tunelake.llm.workers import prepare
from tunelake.sources.scratch import scratch_folder
from tunelake.sources.tables import read_table

#: A block ends after so many characters of text, or so many documents.
BLOCK_CHARS = 1 << 23
BLOCK_DOCS = 1 << 16

#: White space around a space that tokenizers may join across it.
_JOINED_SPACES = re.compile(r"  |[^\S ] (?!\S)")
_WORD_START = re.compile(r"(?<=\S)(?= )|(?<=[^\S ])(?= \S)")

INDEX = (
    "block long, number int, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, "
    "a int, b int, planes array<binary>"
)
_ARROW = pa.schema([
    ("block", pa.int64()), ("number", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("planes", pa.list_(pa.binary())),
])


class Aligned(NamedTuple):
    """Aligned tokens of a text: groups like ``a1,a2|b1``, links as pairs of 32-bit ids, and token counts."""

    groups: str
    links: bytes
    n_a: int
    n_b: int


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary.

    Printable characters of Latin-1 stand for their own byte, the characters
    from U+0100 on for the other bytes in ascending order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in token if c in byte)
    return tokens


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece; control pieces have none."""
    return [
        b"" if pieces.is_control(i) or pieces.is_unknown(i)
        else bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
        else pieces.id_to_piece(i).replace(SPACE, " ").encode("utf-8")
        for i in range(len(pieces))
    ]


class Aligner:
    """Aligns texts by the content of a tokenizer file (A) and a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self._a, self._b = ByteBpe(definition), SentencePieceProcessor(model_proto=model)
        self._tokens = byte_level_tokens(definition), piece_tokens(self._b)
        self._lengths = tuple(np.array([len(t) for t in tokens]) for tokens in self._tokens)
        # Every id's name, followed by what may come after it: more of its side, the other side, or the next group.
        names = [str(i) for i in range(max(map(len, self._tokens)))]
        self._names = [name + mark for mark in ",|;" for name in names]
        self._name_lengths = np.array([len(name) for name in self._names])
        self._words = WordCache(self._align_words)

    def _ids(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of words that start with a space, one after another, and their number per word, for both sides."""
        a = self._a.encode_words(words)
        b = self._b.encode([w[1:] for w in words])
        if " " in words:
            b[words.index(" ")] = [self._b.piece_to_id(SPACE)]
        ids = [np.frombuffer(b"".join(a), dtype="<u4").astype(np.int64), np.fromiter(chain.from_iterable(b), dtype=np.int64)]
        return ids, [np.array([len(x) // 4 for x in a]), np.array([len(x) for x in b])]

    def _given_back(self, words: list[str], ids: list[np.ndarray], counts: list[np.ndarray]) -> bool:
        """Whether the tokens of both sides join to exactly these words."""
        sizes = np.cumsum([len(w.encode("utf-8")) for w in words])
        whole = "".join(words).encode("utf-8")
        return all(
            b"".join(map(tokens.__getitem__, side.tolist())) == whole
            and np.array_equal(np.concatenate(([0], np.cumsum(lengths[side])))[np.cumsum(n)], sizes)
            for tokens, lengths, side, n in zip(self._tokens, self._lengths, ids, counts)
        )

    def _align_words(self, words: list[str]) -> list[tuple[str, bytes, int, int] | None]:
        """Groups, links and token counts of distinct words, or null for one that its tokens do not give back."""
        plain = [w for w in words if SPACE not in w]  # in a piece, this character would be a space
        found = dict(zip(plain, self._align_plain_words(plain))) if plain else {}
        return [found.get(w) for w in words]

    def _align_plain_words(self, words: list[str]) -> list[tuple[str, bytes, int, int] | None]:
        ids, counts = self._ids(words)
        if not self._given_back(words, ids, counts):
            if len(words) == 1:
                return [None]
            half = len(words) // 2
            return self._align_plain_words(words[:half]) + self._align_plain_words(words[half:])
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(self._lengths, ids)]
        _, last_a, last_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = np.stack([ids[0][last_a], ids[1][last_b]], axis=1).astype("<u4").tobytes()
        named, places = [], []
        for side, last, mark in ((ids[0], last_a, 1), (ids[1], last_b, 2)):
            marks = np.zeros(len(side), dtype=np.int64)
            marks[last] = mark
            named.append(side + marks * (len(self._names) // 3))
            places.append(2 * np.searchsorted(last, np.arange(len(side))) + mark)
        named = np.concatenate(named)[np.argsort(np.concatenate(places), kind="stable")]
        groups = "".join(map(self._names.__getitem__, named.tolist()))
        text_ends = np.cumsum(self._name_lengths[named])[np.cumsum(counts[0] + counts[1]) - 1].tolist()
        link_ends = (8 * np.searchsorted(last_a, np.cumsum(counts[0]) - 1) + 8).tolist()
        return [
            (groups[t0:t1], links[k0:k1], n_a, n_b)
            for t0, t1, k0, k1, n_a, n_b in zip([0, *text_ends], text_ends, [0, *link_ends], link_ends, counts[0].tolist(), counts[1].tolist())
        ]

    @staticmethod
    def _split(text: str) -> list[str]:
        """The words of a text, each with the white space before it."""
        if _JOINED_SPACES.search(text):
            return _WORD_START.split(text)
        return [" " + word for word in text[1:].split(" ")]

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """The alignment of each text with a space before it."""
        words = [self._split(" " + text) if text else [] for text in texts]
        look = self._words.look_up(words)
        out = []
        for own in words:
            parts = [look(w) for w in own]
            if not parts or None in parts:
                out.append(Aligned("", b"", 0, 0))
                continue
            groups, links, n_a, n_b = zip(*parts)
            out.append(Aligned("".join(groups)[:-1], b"".join(links), sum(n_a), sum(n_b)))
        return out


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker, so words stay known between tasks."""
    return Aligner(definition, model)


def pair_planes(links: list[bytes]) -> Iterator[tuple[int, int, list[bytes]]]:
    """For every pair of ids that the documents of a block link: bitmaps of the documents by binary digits of its count."""
    pairs = np.frombuffer(b"".join(links), dtype="<u4").reshape(-1, 2).astype(np.uint64)
    if not len(pairs):
        return
    codes = (pairs[:, 0] << np.uint64(32)) | pairs[:, 1]
    docs = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
    order = np.argsort(codes, kind="stable")  # documents stay in order within a pair
    codes, docs = codes[order], docs[order]
    fresh = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (docs[1:] != docs[:-1]))))
    times = np.diff(np.append(fresh, len(codes)))
    codes, docs = codes[fresh], docs[fresh]
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    bounds = [*starts.tolist(), len(codes)]
    most = np.maximum.reduceat(times, starts).tolist()
    for code, start, end, top in zip(codes[starts].tolist(), bounds, bounds[1:], most):
        if top == 1:
            planes = [bitmaps.pack(docs[start:end], len(links))]
        else:
            digits = range(top.bit_length())
            planes = [bitmaps.pack(docs[start:end][times[start:end] >> d & 1 > 0], len(links)) for d in digits]
        yield code >> 32, code & 0xFFFFFFFF, planes


def write_index(docs: DataFrame, path: str, definition: str, model: bytes) -> None:
    """Align ``docs`` (doc_id, text) and write their counts and the pairs' bitmaps to ``path``, as rows of ``INDEX``.

    Rows with a ``number`` are documents, the others pairs of a block.
    """
    prepare(docs.sparkSession)

    def block_rows(block: int, doc_ids: list, aligned: list[tuple]) -> Iterator[pa.RecordBatch]:
        links, n_a, n_b, digests = zip(*aligned)
        found = {
            "number": range(len(links)), "doc_id": doc_ids, "n_a": n_a, "n_b": n_b, "n_links": [len(x) // 8 for x in links],
            "groups_sha256": digests,
        }
        yield _batch(block, len(links), found)
        pairs = list(pair_planes(list(links)))
        if pairs:
            a, b, planes = zip(*pairs)
            yield _batch(block, len(pairs), {"a": a, "b": b, "planes": planes})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, doc_ids, aligned = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column("text").to_pylist()
                doc_ids.extend(part.column("doc_id").to_pylist())
                for found in aligner(definition, model).align(texts):
                    digest = hashlib.sha256(found.groups.encode()).hexdigest() if found.n_a else ""
                    aligned.append((found.links, found.n_a, found.n_b, digest))
                size += sum(len(t or "") for t in texts)
                if size >= BLOCK_CHARS or len(aligned) > BLOCK_DOCS - 256:
                    yield from block_rows(block, doc_ids, aligned)
                    block, size, doc_ids, aligned = block + 1, 0, [], []
        if aligned:
            yield from block_rows(block, doc_ids, aligned)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, INDEX)
    rows.write.option("compression", "zstd").parquet(path)


def _batch(block: int, rows: int, columns: dict) -> pa.RecordBatch:
    columns = {"block": [block] * rows} | columns
    arrays = [pa.array(columns[f.name], type=f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _ARROW]
    return pa.RecordBatch.from_arrays(arrays, schema=_ARROW)


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, docs, links, best) for every linked pair of ids.

    ``docs`` counts documents and ``links`` links; ``best`` says whether no
    other id of A is linked to ``b`` more often.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = batch.column("planes").to_pylist()
            links = [sum(bitmaps.count(p) << digit for digit, p in enumerate(own)) for own in planes]
            docs = [n if len(own) == 1 else bitmaps.count_union(own) for n, own in zip(links, planes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(docs, type=pa.int64()), pa.array(links, type=pa.int64())],
                ["a", "b", "docs", "links"],
            )

    parts = index.where("number is null").select("a", "b", "planes").mapInArrow(count, "a int, b int, docs long, links long")
    totals = parts.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
    return totals.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def score_documents(index: DataFrame) -> DataFrame:
    """Counts of every document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``n_best`` counts the links whose pair is the most frequent one of its id of
    B, and ``count_sum`` adds up how often the links' pairs occur in the corpus.
    """
    scored = (
        index.where("number is null").select("block", "a", "b", "planes")
        .join(pair_counts(index).select("a", "b", "links", "best"), ["a", "b"])
        .select(F.col("block").alias("of_block"), "planes", "links", "best")
    )
    documents = index.where("number is not null").select("block", "number", "doc_id", "n_a", "n_b", "n_links", "groups_sha256")

    def add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        best, total = np.zeros((2, docs.num_rows), dtype=np.int64)
        for planes, links, is_best in zip(*(pairs.column(c).to_pylist() for c in ("planes", "links", "best"))):
            for digit, packed in enumerate(planes):
                held_by = bitmaps.members(packed)
                total[held_by] += links << digit
                if is_best:
                    best[held_by] += 1 << digit
        at = docs.column("number").to_numpy()
        columns = [docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_links", "n_links")]
        columns += [pa.array(best[at]), pa.array(total[at]), docs.column("groups_sha256")]
        return pa.table(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return documents.groupBy("block").cogroup(scored.groupBy("of_block")).applyInArrow(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def document_alignments(spark: SparkSession, root: str, definition_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Align all documents of the corpus and score their links.

    The tokenizers are by default the 50k byte-level vocabulary and the 32k
    piece model in the folder that TOKENIZER_DIR names.
    """
    path = scratch_folder(spark, "token-alignment")
    model = Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    write_index(read_table(spark, root, "documents"), path, Path(definition_file or default_file()).read_text(encoding="utf-8"), model)
    return score_documents(spark.read.schema(INDEX).parquet(path))
