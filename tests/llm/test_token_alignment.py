"""Token alignment against plain Python over the tokenizer libraries' own ids of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import SCHEMA, corpus
from tunelake.llm import bitmaps, token_alignment
from tunelake.llm.byte_bpe import default_file
from tunelake.sources.tables import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SPACES = [
    " lead", "trail ", "  two", "a  b", "a   b ", "x\n y", "x\n  y", "x \n y", "x\n \ny", "\n", " ", "   ", "a\t b", "\t \t", "x \x1c y", "x\x85 \x85y",
    "a   b", "line.\nNext line  \n\n  indented", "<|endoftext|> <s> </s> <0x0A>", "😀 été 中文字", "ab▁c", "▁", "\x00 nul", "é don't",
]


def plain_scores(rows):
    byte_bpe, pieces = Tokenizer.from_file(default_file()), SentencePieceProcessor(model_file=MODEL)
    byte_bpe.encode_special_tokens = True
    tokens_a = token_alignment.byte_level_tokens(byte_bpe.to_str())
    tokens_b = token_alignment.piece_tokens(pieces)
    found = []
    for doc_id, text in rows:
        a = byte_bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if any(b"".join(t[i] for i in ids) != whole for t, ids in ((tokens_a, a), (tokens_b, b))):
            a = b = []
        ends = [dict(zip(np.cumsum([len(t[i]) for i in ids]).tolist(), range(len(ids)))) for t, ids in ((tokens_a, a), (tokens_b, b))]
        cuts = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
        groups, i, j = [], 0, 0
        for x, y in cuts:
            groups.append(",".join(map(str, a[i : x + 1])) + "|" + ",".join(map(str, b[j : y + 1])))
            i, j = x + 1, y + 1
        found.append((doc_id, len(a), len(b), ";".join(groups), [(a[x], b[y]) for x, y in cuts]))
    counts = Counter(link for *_, links in found for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return Counter(
        (d, n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for d, n_a, n_b, groups, links in found
    )


def test_odd_texts(spark, scratch_dir):
    rows = corpus() + [(200 + i, text, None, None, 0, None) for i, text in enumerate(SPACES)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("digest", "n_a")
    path = scratch_dir + "/index"
    with open(default_file(), encoding="utf-8") as definition, open(MODEL, "rb") as model:
        token_alignment.write_index(docs, path, definition.read(), model.read())
    index = spark.read.parquet(path)
    assert Counter(map(tuple, token_alignment.score_documents(index).collect())) == plain_scores([r[:2] for r in rows])


def test_documents_of_tables(spark, odd):
    rows = [tuple(r) for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()]
    assert Counter(map(tuple, token_alignment.document_alignments(spark, odd).collect())) == plain_scores(rows)


def test_pair_counts(spark, scratch_dir):
    docs = spark.createDataFrame([(i, "yes yes yes" if i % 2 else "yes") for i in range(40)] + [(99, None)], "doc_id long, text string")
    path = scratch_dir + "/index"
    with open(default_file(), encoding="utf-8") as definition, open(MODEL, "rb") as model:
        token_alignment.write_index(docs, path, definition.read(), model.read())
    row, = token_alignment.pair_counts(spark.read.parquet(path)).collect()
    assert (row.docs, row.links, row.best) == (40, 80, True)


def test_no_documents(spark, scratch_dir):
    with open(default_file(), encoding="utf-8") as definition, open(MODEL, "rb") as model:
        token_alignment.write_index(spark.createDataFrame([], SCHEMA), scratch_dir + "/index", definition.read(), model.read())
    index = spark.read.schema(token_alignment.INDEX).parquet(scratch_dir + "/index")
    assert token_alignment.score_documents(index).collect() == []


def test_bitmaps():
    draw = np.random.default_rng(1)
    for size in (1, 9, 300, 1 << 16):
        sets = [np.flatnonzero(draw.random(size) < share) for share in (0, 0.01, 0.5, 1)]
        packed = [bitmaps.pack(s, size) for s in sets]
        assert all((bitmaps.members(p) == s).all() and bitmaps.count(p) == len(s) for p, s in zip(packed, sets))
        assert bitmaps.count_union(packed[:3]) == len(set().union(*(s.tolist() for s in sets[:3])))
