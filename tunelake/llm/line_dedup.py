"""Drop lines that many documents share, such as menus, footers and licence lines.

Everything runs as DataFrame operations. Each line becomes a 128-bit key hash
with its document and position; only these small rows are shuffled. They are
range-partitioned by hash and document and sorted by document and position, so
a line that a third of all documents share is spread over many tasks, and the
first occurrence in each document streams out of an aggregate. The result is
one compressed bitmap per document, which is then applied to the text.

A line's key is the line without ``[\\x20\\x09-\\x0D]`` at both ends and with
A-Z lower-cased. A missing or empty text is one empty line. Rows that repeat a
document id count as one document when lines are counted; each row is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.scratch import checkpoint_root
from tunelake.sources.tables import read_table

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    bare = F.btrim(line, F.lit(_SPACES))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Bitmaps of the lines to keep: (doc_id, version, keep), for documents that lose a line.

    ``keep`` maps the index of a run of 64 lines to their bits, the lowest bit
    first; runs in which every line stays are left out. ``version`` is the
    text's hash and tells apart rows that repeat an id with another text.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    lines = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("version"), F.posexplode(_lines(F.col(text))).alias("pos", "line")
    ).select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
    lines = lines.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"), "doc_id", "version", "pos"
    ).checkpoint(eager=True)
    first = (
        lines.select("h1", "h2", "doc_id", "pos")
        .repartitionByRange("h1", "h2", "doc_id")
        .sortWithinPartitions("h1", "h2", "doc_id", "pos")
        .groupBy("h1", "h2", "doc_id").agg(F.min("pos").alias("pos"))
    )
    shared = first.groupBy("h1", "h2").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs)
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (
        lines.join(shared, ["h1", "h2"], "left_semi")
        .groupBy("doc_id", "version", F.expr("cast(pos div 64 as int)").alias("run"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("run", "bits")))).alias("keep"))
    )


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    Returns (doc_id, n_lines, n_dropped, kept_text), one row per row of
    ``docs``; a text that loses all lines becomes empty.
    """
    keep = keep_bitmaps(docs, min_docs, min_chars, doc_id, text).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "keep"
    )
    body = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    joined = body.join(
        keep, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left"
    )
    stays = F.expr("""
        filter(split(text, '\n', -1), (line, i) ->
               coalesce(shiftrightunsigned(keep[cast(i div 64 as int)], i % 64) & 1L, 1L) = 1L)""")
    return joined.select(
        "doc_id",
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(
            F.expr("aggregate(map_values(keep), 0L, (n, bits) -> n + bit_count(~bits))"), F.lit(0)
        ).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.concat_ws("\n", stays)).alias("kept_text"),
    )


def shared_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Lines lost by each document of the corpus and a checksum of what is left of it."""
    kept = drop_shared_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
