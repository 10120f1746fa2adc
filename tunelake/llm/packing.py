"""Pack documents into training sequences with a steady mixture of sources.

Documents are dealt over lanes by the hash of their id, so each lane holds a
share of every source, however large one source is. A lane is packed by
deficit round robin: each sequence credits every source with its target share
of tokens, the source with the largest credit gives the next piece, and what a
source is owed or has overdrawn is carried to the next sequence. As a lane
packs all its tokens, its closing credits follow from token counts alone; their
running sums give every lane the credits that the lanes before it left over,
so lanes are packed in parallel.

Documents may be cut. All sequences have ``length`` tokens but the last ones of
a lane, whose lengths are falling powers of two; so no padding is needed.

A missing text is a document of only the end id. Documents without a source
share a queue with those whose source is empty. Repeated rows are packed as
often as they occur.
"""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunelake.llm.byte_bpe import default_file, token_ids
from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

#: Bytes of text per lane, which one task packs in memory.
LANE_BYTES = 8 << 20
#: A piece has at least so many tokens, unless its document or sequence ends.
LEAST_PIECE = 256

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, source string, ids binary"
)


def sequence_lengths(tokens: int, length: int) -> list[int]:
    """Lengths of the sequences that hold exactly ``tokens`` tokens."""
    rest = tokens % length
    return [length] * (tokens // length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def fill_sequences(
    sizes: list[np.ndarray], shares: np.ndarray, credits: np.ndarray, length: int, least_piece: int = LEAST_PIECE
) -> list[tuple[int, int, int, int, int, int]]:
    """Deal the documents of several queues over sequences by deficit round robin.

    ``sizes`` holds the token counts of each queue's documents. Returns pieces
    (queue, document, start, length, sequence, offset).
    """
    credits = credits.astype(float).copy()
    open_queues = np.array([len(s) > 0 for s in sizes])
    at, start, pieces = [0] * len(sizes), [0] * len(sizes), []
    for sequence, room in enumerate(sequence_lengths(int(sum(s.sum() for s in sizes)), length)):
        credits += shares * room
        offset = 0
        while offset < room:
            q = int(np.where(open_queues, credits, -np.inf).argmax())
            left = int(sizes[q][at[q]]) - start[q]
            take = min(left, room - offset, max(least_piece, int(credits[q])))
            pieces.append((q, at[q], start[q], take, sequence, offset))
            credits[q] -= take
            offset += take
            start[q] += take
            if take == left:
                at[q], start[q] = at[q] + 1, 0
                open_queues[q] = at[q] < len(sizes[q])
    return pieces


def pack(
    docs: DataFrame,
    definition: str,
    length: int = 2048,
    end_id: int = 1,
    mixture: dict[str, float] | None = None,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) into sequences of at most ``length`` tokens.

    ``definition`` is a tokenizer file's content; ``mixture`` gives target
    proportions per source, by default those of the corpus. Returns one row
    per piece: doc_id, start (tokens of the document before it), length,
    ids_crc32, doc_tokens, sequence_id, offset (in its sequence), source and
    ids (little-endian unsigned 32-bit).
    """
    prepare(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lanes = size // LANE_BYTES + 1
    tokens = (
        docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"),
            F.coalesce("source", F.lit("")).alias("source"), "text",
        )
        .withColumn("lane", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(lanes)))
        .select("doc_id", "no_id", "source", "lane", token_ids(F.col("text"), definition, end_id).alias("ids"))
        .checkpoint(eager=True)
    )
    credits = _opening_credits(tokens, mixture)

    def pack_lane(key: tuple, rows: pd.DataFrame, credits: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["source", "doc_id"], kind="stable").reset_index(drop=True)
        counts = (rows["ids"].map(len) // 2).to_numpy()
        by_source = rows.groupby("source", sort=True).indices
        queues = [np.asarray(g) for g in by_source.values()]
        owed = credits.set_index("source").loc[list(by_source)]
        pieces = fill_sequences(
            [counts[q] for q in queues], owed["share"].to_numpy(), owed["credit"].to_numpy(), length
        )
        ids, names = rows["ids"].tolist(), rows["source"].tolist()
        doc_ids = [None if missing else d for d, missing in zip(rows["doc_id"].tolist(), rows["no_id"])]
        out = []
        for q, document, start, taken, sequence, offset in pieces:
            i = queues[q][document]
            part = np.frombuffer(ids[i], dtype="<u2")[start : start + taken].astype("<u4").tobytes()
            out.append((doc_ids[i], start, taken, zlib.crc32(part), counts[i], (int(key[0]) << 32) + sequence, offset, names[i], part))
        packed = pd.DataFrame(out, columns=[field.split()[0] for field in PIECES.split(", ")])
        return packed.assign(doc_id=pd.array([piece[0] for piece in out], dtype="Int64"))

    return tokens.groupBy("lane").cogroup(credits.groupBy("lane")).applyInPandas(pack_lane, PIECES)


def _opening_credits(tokens: DataFrame, mixture: dict[str, float] | None) -> DataFrame:
    """(lane, source, share, credit): each source's target share and what earlier lanes still owe it."""
    counts = tokens.groupBy("lane", "source").agg(F.sum(F.length("ids") / 2).alias("n")).checkpoint(eager=True)
    sources = counts.groupBy("source").agg(F.sum("n").alias("weight"))
    if mixture is not None:
        given = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        sources = sources.withColumn("weight", F.coalesce(given[F.col("source")], F.lit(0.0)))
    total = sources.agg(F.sum("weight")).first()[0] or 1.0
    lanes = counts.groupBy("lane").agg(F.sum("n").alias("lane_n"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("lane", F.coalesce(F.sum("lane_n").over(earlier), F.lit(0.0)).alias("packed"))
    return (
        counts.withColumn("given", F.coalesce(F.sum("n").over(before), F.lit(0.0)))
        .join(lanes, "lane").join(sources, "source")
        .withColumn("share", F.col("weight") / F.lit(total))
        .select(*[F.col(c).alias(c) for c in ("lane", "source", "share")], (F.col("share") * F.col("packed") - F.col("given")).alias("credit"))
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the corpus packed into sequences of 2048 tokens, without the ids themselves."""
    definition = Path(default_file()).read_text(encoding="utf-8")
    return pack(read_table(spark, root, "documents"), definition).drop("ids")
