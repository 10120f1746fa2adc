"""Token-id files compressed by a grammar, with random access to documents.

Documents are range-partitioned by id, so the files hold them in ascending
order. Each shard is cut into blocks of whole documents. In a block, frequent
pairs of neighbouring ids are replaced by new symbols, again and again (Re-Pair,
with many pairs per round), until a round no longer pays. A row of the files
holds one block: the rules, the number of ids each rule expands to, the
remaining symbols, and where each document starts among them. The end id takes
part in no rule, so each document's symbols stand by themselves.

A missing text is a document of only the end id. Documents without an id come
first. Rows that repeat an id follow each other, ordered by their text's hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunelake.llm.byte_bpe import default_file, encoder
from tunelake.llm.workers import prepare
from tunelake.sources.scratch import scratch_folder
from tunelake.sources.tables import read_table

#: A block ends after so many ids, at the end of a batch of documents.
BLOCK_IDS = 1 << 20
#: A round replaces at most so many different pairs, each found at least so often.
PAIRS_PER_ROUND = 4096
LEAST_COUNT = 16
#: Rounds end when one shortens the block by less than this share.
LEAST_GAIN = 0.01

BLOCKS = (
    "shard int, block int, n_ids long, doc_ids array<long>, doc_symbols binary, doc_tokens binary, "
    "rounds binary, rules binary, rule_lengths binary, symbols binary"
)

_SLOTS = 1 << 18


def _frequent_pairs(symbols: np.ndarray, end_id: int, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs (first << 32 | second), the positions where they start, and which pair it is there.

    Pairs are counted by hash. Of pairs that share a slot one is taken; as the
    hash differs by ``turn``, the others have slots of their own in later rounds.
    """
    codes = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
    slots = ((codes * np.uint64(0x9E3779B97F4A7C15 + 2 * turn)) >> np.uint64(46)).astype(np.int64)
    ends = np.flatnonzero(symbols == end_id)
    slots[ends[ends < len(slots)]] = _SLOTS
    slots[ends[ends > 0] - 1] = _SLOTS
    counts = np.bincount(slots, minlength=_SLOTS + 1)
    counts[_SLOTS] = 0
    top = np.argpartition(counts, -PAIRS_PER_ROUND)[-PAIRS_PER_ROUND:]
    top = top[counts[top] >= LEAST_COUNT]
    number = np.full(_SLOTS + 1, -1, dtype=np.int32)
    number[top] = np.arange(len(top))
    which = number[slots]
    at = np.flatnonzero(which >= 0)
    which, codes = which[at], codes[at]
    pairs = np.zeros(len(top), dtype=np.uint64)
    pairs[which] = codes
    taken = pairs[which] == codes
    at, which = at[taken], which[taken]
    kept = np.bincount(which, minlength=len(top)) >= LEAST_COUNT
    number = np.cumsum(kept) - 1
    return pairs[kept], at[kept[which]], number[which[kept[which]]]


def compress(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Rules (n x 2), remaining symbols, and the first new symbol of each round."""
    symbols = ids.astype(np.uint32)
    next_symbol = int(symbols.max()) + 1 if len(symbols) else 1
    rules, rounds = [], []
    while len(symbols) > 2:
        pairs, at, which = _frequent_pairs(symbols, end_id, len(rounds))
        if not len(pairs):
            break
        # Of pairs that overlap in a row, every other one is replaced.
        fresh = np.concatenate(([True], np.diff(at) > 1))
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        replaced = (np.arange(len(at)) - run_start) % 2 == 0
        at, which = at[replaced], which[replaced]
        if len(at) < LEAST_GAIN * len(symbols):
            break
        symbols[at] = which + next_symbol
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        rounds.append(next_symbol)
        next_symbol += len(pairs)
    return np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), symbols, rounds


def expand(symbols: np.ndarray, rules: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for; undoes the rounds from the last to the first."""
    for first in rounds[::-1].tolist():
        new = symbols >= first
        rule = rules[symbols[new] - rounds[0]]
        at = (np.cumsum(new + 1) - 2)[new]
        symbols = np.repeat(symbols, new + 1)
        symbols[at], symbols[at + 1] = rule[:, 0], rule[:, 1]
    return symbols


def expansion_lengths(rules: np.ndarray, rounds: list[int]) -> np.ndarray:
    """The number of ids that each rule expands to."""
    lengths = np.ones(len(rules), dtype=np.uint32)
    for first, last in zip(rounds, [*rounds[1:], rounds[0] + len(rules)] if rounds else []):
        part = rules[first - rounds[0] : last - rounds[0]]
        size = np.where(part >= rounds[0], lengths[np.maximum(part.astype(np.int64) - rounds[0], 0)], 1)
        lengths[first - rounds[0] : last - rounds[0]] = size.sum(axis=1)
    return lengths


def _block(shard: int, block: int, doc_ids: list, ids: np.ndarray, tokens: np.ndarray, end_id: int) -> dict:
    rules, symbols, rounds = compress(ids, end_id)
    ends = np.flatnonzero(symbols == end_id) + 1
    if len(ends) != len(tokens):  # the end id also occurs inside texts
        at_end = np.zeros(len(ids) + 1, dtype=bool)
        at_end[np.cumsum(tokens)] = True
        lengths = np.ones(len(symbols), dtype=np.int64)
        if rounds:
            new = symbols >= rounds[0]
            lengths[new] = expansion_lengths(rules, rounds)[symbols[new] - rounds[0]]
        ends = np.flatnonzero(at_end[np.cumsum(lengths)]) + 1
    return {
        "shard": shard, "block": block, "n_ids": len(ids), "doc_ids": doc_ids,
        "doc_symbols": ends.astype("<u8").tobytes(), "doc_tokens": tokens.astype("<u8").tobytes(),
        "rounds": np.array(rounds, dtype="<u4").tobytes(), "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": expansion_lengths(rules, rounds).astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(),
    }


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path`` in ascending order of doc_id."""
    prepare(docs.sparkSession)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, block, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, found, tokens = [], [], []
        for batch in batches:
            names = iter(zip(batch["doc_id"].tolist(), batch["no_id"]))
            for ids, ends in encoder(definition).encode_flat(pa.array(batch["text"], type=pa.string()), end_id):
                doc_ids.extend(None if missing else int(doc_id) for _, (doc_id, missing) in zip(ends, names))
                found.append(ids)
                tokens.append(np.diff(ends, prepend=0))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield pd.DataFrame([_block(shard, block, doc_ids, np.concatenate(found), np.concatenate(tokens), end_id)])
                    block, size, doc_ids, found, tokens = block + 1, 0, [], [], []
        if found:
            yield pd.DataFrame([_block(shard, block, doc_ids, np.concatenate(found), np.concatenate(tokens), end_id)])

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "text")
        .repartitionByRange(F.col("no_id").desc(), "doc_id")
        .sortWithinPartitions(F.col("no_id").desc(), "doc_id", F.xxhash64("text"))
    )
    ordered.mapInPandas(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents from token files: (doc_id, start, n_tokens, ids_crc32, ids), ``start`` counting all ids before.

    Shards are in order, so a document's start is the sum of the ids of
    earlier shards, of earlier blocks of its shard, and of its block.
    """
    prepare(spark)
    files = spark.read.schema(BLOCKS).parquet(path)
    sizes = files.select("shard", "block", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    starts = sizes.join(shards, "shard").select("shard", "block", (
        F.col("before") + F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    ).alias("first"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = expand(*(np.frombuffer(x, dtype="<u4") for x in (row.symbols,)), np.frombuffer(row.rules, dtype="<u4").reshape(-1, 2), np.frombuffer(row.rounds, dtype="<u4"))
                data = ids.astype("<u4").tobytes()
                tokens = np.frombuffer(row.doc_tokens, dtype="<u8").astype(np.int64)
                ends = np.cumsum(tokens)
                parts = [data[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), tokens.tolist())]
                yield pd.DataFrame({
                    "doc_id": pd.array([None if d is None or d != d else int(d) for d in row.doc_ids], dtype="Int64"),
                    "start": row.first + ends - tokens, "n_tokens": tokens,
                    "ids_crc32": [zlib.crc32(p) for p in parts], "ids": parts,
                })

    return files.join(starts, ["shard", "block"]).mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    )


def read_document(row: dict, number: int, start: int = 0, length: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of one document of a block, expanding only the symbols they need."""
    rules = np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2)
    rounds = np.frombuffer(row["rounds"], dtype="<u4")
    ends = np.frombuffer(row["doc_symbols"], dtype="<u8").astype(np.int64)
    symbols = np.frombuffer(row["symbols"], dtype="<u4")[ends[number - 1] if number else 0 : ends[number]]
    sizes = np.ones(len(symbols), dtype=np.int64)
    if len(rounds):
        new = symbols >= rounds[0]
        sizes[new] = np.frombuffer(row["rule_lengths"], dtype="<u4")[symbols[new] - rounds[0]]
    upto = np.cumsum(sizes)
    stop = int(upto[-1]) if length is None else min(int(upto[-1]), start + length)
    a, b = np.searchsorted(upto, start, side="right"), np.searchsorted(upto, stop) + 1
    skipped = int(upto[a - 1]) if a else 0
    return expand(symbols[a:b], rules, rounds)[start - skipped : stop - skipped]


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents of the corpus as token files and list the documents read back from them."""
    path = scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, Path(default_file()).read_text(encoding="utf-8"))
    return read_token_files(spark, path).drop("ids")
