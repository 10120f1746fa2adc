"""Tokenizers against their libraries, and exact round trips of packing and token files."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import os
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer

from tests.llm.texts import SCHEMA, corpus
from tunelake.llm.byte_bpe import ByteBpe, default_file
from tunelake.llm.packing import fill_sequences, pack
from tunelake.llm.sentence_pieces import SentencePieces
from tunelake.llm.token_files import compress, expand, read_document, read_token_files, write_token_files


def _strings(alphabet: str, n: int, length: int) -> list[str]:
    pick = random.Random(7)
    return ["".join(pick.choice(alphabet) for _ in range(pick.randint(0, length))) for _ in range(n)]


def _ids(texts: list[str]) -> list[list[int]]:
    library = Tokenizer.from_file(default_file())
    library.encode_special_tokens = True
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_byte_bpe_equals_library():
    texts = _strings(" \n\tab's.,é1\u3000", 4000, 14) + ["<|endoftext|> a, b.", "don't  stop,"]
    got = ByteBpe(Path(default_file()).read_text(encoding="utf-8")).encode(texts)
    assert [np.frombuffer(b, dtype="<u4").tolist() for b in got] == _ids(texts)


def test_pieces_equal_library():
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), SentencePieces(model)
    texts = _strings("  \n\ttheingo's1.日🙂", 4000, 14)
    ids = own.encode(texts)
    assert [np.frombuffer(b, dtype="<u4").tolist() for b in ids] == library.encode(texts)
    assert [own.decode(b) for b in ids] == texts


def test_unigram_pieces_equal_library():
    proto = model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -2, 1), ("a", -3, 1), ("b", -3.1, 1), ("ab", -4, 1), ("▁a", -3.5, 1), ("aba", -6.05, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    proto.normalizer_spec.name, proto.normalizer_spec.remove_extra_whitespaces = "identity", False
    model = proto.SerializeToString()
    texts = _strings("aabb cd", 2000, 14)
    got = SentencePieces(model).encode(texts)
    assert [np.frombuffer(b, dtype="<u4").tolist() for b in got] == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)


def test_packing_holds_every_token_once(spark):
    rows = corpus()
    pieces = pack(spark.createDataFrame(rows, SCHEMA), Path(default_file()).read_text(encoding="utf-8"), length=256).collect()
    wanted = Counter((r[0], tuple(ids + [1])) for r, ids in zip(rows, _ids([r[1] or "" for r in rows])))
    total = sum(len(ids) * n for (_, ids), n in wanted.items())
    assert sum(p.length for p in pieces) == total
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        size = sum(p.length for p in parts)
        assert size <= 256 and size & (size - 1) == 0
    whole = {(d, ids) for d, ids in wanted}
    for p in pieces:
        ids = tuple(np.frombuffer(p.ids, dtype="<u4").tolist())
        assert any(d == p.doc_id and len(x) == p.doc_tokens and x[p.start : p.start + p.length] == ids for d, x in whole)


def test_sequences_keep_the_mixture():
    sizes = [np.full(300, 90), np.full(100, 90)]
    given = np.zeros(2)
    for queue, _, _, taken, sequence, _ in fill_sequences(sizes, np.array([0.75, 0.25]), np.zeros(2), 1024, least_piece=64):
        given[queue] += taken
        if sequence % 5 == 4 and sequence < 30:
            assert abs(given[0] / given.sum() - 0.75) < 0.05


def test_token_files_round_trip(spark, scratch_dir):
    rows = corpus()
    path = f"{scratch_dir}/tokens"
    write_token_files(spark.createDataFrame(rows, SCHEMA), path, Path(default_file()).read_text(encoding="utf-8"))
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    wanted = Counter((r[0], tuple(ids + [0])) for r, ids in zip(rows, _ids([r[1] or "" for r in rows])))
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, dtype="<u4").tolist())) for r in found) == wanted
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    block = max(spark.read.parquet(path).collect(), key=lambda b: b.n_ids).asDict()
    tokens = np.frombuffer(block["doc_tokens"], dtype="<u8")
    number = int(tokens.argmax())
    document = read_document(block, number)
    assert len(document) == tokens[number]
    assert (read_document(block, number, 40, 25) == document[40:65]).all()


def test_grammar_expands_to_the_same_ids():
    ids = np.random.default_rng(1).zipf(1.5, 60_000).clip(0, 500).astype(np.uint32)
    ids[::97] = 0
    rules, symbols, rounds = compress(ids, 0)
    assert len(symbols) < len(ids) * 0.8
    assert (expand(symbols, rules, np.array(rounds, dtype=np.uint32)) == ids).all()
