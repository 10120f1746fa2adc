"""Exact duplicate texts, found load by load against immutable snapshots.

A snapshot holds one row per distinct text seen so far (its digest, the least
document id and the number of documents) and, per digest bucket, a static
binary-fuse filter of those digests. A new load is first grouped by itself;
its distinct digests are screened by the filters, and only the positives are
joined to the snapshot, where the whole 32-byte digests are compared. Texts
themselves are never moved.

Texts are equal when they are identical after each run of ``[\\x20\\x09-\\x0D]``
became one space. A missing text is empty, so all missing and empty texts form
one group. Rows that repeat a document id each count as a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import fuse_filter
from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

#: Distinct texts per filter.
KEYS_PER_FILTER = 100_000


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts: ``texts`` (digest, keep_id, copies, bucket) and ``filters`` (bucket, filter)."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def _digest(text: str) -> Column:
    """The SHA-256 of a normalised text."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def with_digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, digest): the SHA-256 of each normalised text."""
    return docs.select(F.col(doc_id).alias("doc_id"), _digest(text).alias("digest"))


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per digest; copies are merged before the shuffle, so a text of any number of documents is light."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _key(digests: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest as a number."""
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), dtype="<u8")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def take_snapshot(texts: DataFrame, keys_per_filter: int = KEYS_PER_FILTER) -> Snapshot:
    """Freeze distinct texts and build one filter per bucket of digests."""
    prepare(texts.sparkSession)
    texts = texts.checkpoint(eager=True)
    buckets = texts.count() // keys_per_filter + 1
    texts = texts.withColumn("bucket", _bucket(buckets))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [key[0]], "filter": [fuse_filter.build(_key(rows["digest"]))]})

    filters = texts.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")
    return Snapshot(texts, filters.checkpoint(eager=True), buckets)


def screen(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``maybe_seen``: false only for digests that the snapshot surely lacks."""

    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if len(filters) and len(rows):
            return rows.assign(maybe_seen=fuse_filter.contains(filters["filter"].iloc[0], _key(rows["digest"])))
        return rows.assign(maybe_seen=False)

    rows = texts.withColumn("bucket", _bucket(snapshot.buckets))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(
        probe, f"{fields}, maybe_seen boolean"
    ).drop("bucket")


def merge_load(snapshot: Snapshot, load: DataFrame) -> DataFrame:
    """Distinct texts (digest, keep_id, copies) of a snapshot and a new load's distinct texts together."""
    screened = screen(load, snapshot).checkpoint(eager=True)
    old = snapshot.texts.select("digest", "keep_id", "copies")
    seen = screened.where("maybe_seen").select(
        "digest", F.col("keep_id").alias("new_id"), F.col("copies").alias("new_copies")
    )
    merged = old.join(seen, "digest", "full").select(
        "digest",
        F.least("keep_id", "new_id").alias("keep_id"),
        (F.coalesce("copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("copies"),
    )
    return merged.union(screened.where("not maybe_seen").select("digest", "keep_id", "copies"))


def exact_duplicates(docs: DataFrame, loads: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document that stays for each document: the one of its equal texts with the least id.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per row
    of ``docs``, which are taken as arriving in ``loads`` loads. Of rows that
    repeat the least id, all are marked as kept. Without any id in a group,
    ``keep_id`` is null and ``kept`` is true.
    """
    prepare(docs.sparkSession)
    digests = with_digest(docs, doc_id, text).withColumn(
        "load", F.pmod(F.xxhash64("doc_id"), F.lit(loads))
    ).checkpoint(eager=True)
    texts = distinct_texts(digests.where(F.col("load") == 0))
    for load in range(1, loads):
        texts = merge_load(take_snapshot(texts), distinct_texts(digests.where(F.col("load") == load)))
    return digests.drop("load").join(texts, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents of the corpus."""
    return exact_duplicates(read_table(spark, root, "documents"))


def without_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of equal texts; all columns stay.

    Rows that repeat a kept id and its text are reduced to one. Different texts
    stay apart even where they share an id or have none.
    """
    kept = exact_duplicates(docs, doc_id=doc_id, text=text).where("kept").select(
        F.col("doc_id").alias("_kept"), F.unhex("text_sha256").alias("_kept_digest")
    ).distinct()
    return docs.withColumn("_digest", _digest(text)).join(
        kept, (F.col("_digest") == F.col("_kept_digest")) & F.col(doc_id).eqNullSafe(F.col("_kept")), "left_semi"
    ).dropDuplicates(["_digest"]).drop("_digest")
