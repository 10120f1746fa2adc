"""A text-quality classifier made of two compression dictionaries.

A text is compressed twice, once with a zstandard dictionary of good texts and
once with one of bad texts. The difference of the two sizes per byte of text,
calibrated by logistic regression on labelled documents, is the probability
that the text is good. Only the text itself enters the score.

The dictionaries come from a bounded sample: of each label, ``sample_docs``
documents (the ones least by the hash of their id) are taken, and of those the
shortest whole texts that fit ``dictionary_bytes``. Calibration uses every
labelled training document. A missing or empty text compresses to the same
size both ways and gets the score of a difference of zero. If a label is
missing among the training documents, every text gets the share of good labels
(0.5 without any labels).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tunelake.llm.workers import prepare
from tunelake.sources.tables import read_table

#: Compression level; level 3 finds long matches at moderate cost.
LEVEL = 3
#: Steps per unit into which differences are rounded for calibration.
_GRID = 2000


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the calibration of their size difference."""

    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept apart from training, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = dict(level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    if len(content) < 8:
        return zstandard.ZstdCompressor(**options)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, **options)


def size_difference(text: Column, good: bytes, bad: bytes) -> Column:
    """Bytes saved per byte of text by the good dictionary over the bad one."""
    made: list[zstandard.ZstdCompressor] = []

    @F.pandas_udf(T.DoubleType())
    def measure(texts: pd.Series) -> pd.Series:
        if not made:
            made.extend((_compressor(good), _compressor(bad)))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = text.encode("utf-8", "surrogatepass") if text else b""
            if data:
                out[i] = (len(made[1].compress(data)) - len(made[0].compress(data))) / len(data)
        return pd.Series(out)

    return measure(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, quality) of labelled documents that are not held out; of conflicting labels the lower holds."""
    return (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )


def build_dictionaries(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 2000, dictionary_bytes: int = 1 << 19
) -> QualityModel:
    """Dictionary contents from a bounded sample of whole labelled texts."""
    labelled = training_labels(labels)
    sample = [
        labelled.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs) for q in (0, 1)
    ]
    size = F.octet_length("text")
    texts = (
        docs.select(F.col("doc_id"), F.col("text")).where(F.length("text") > 0)
        .join(F.broadcast(sample[0].union(sample[1])), "doc_id")
        .withColumn("upto", F.sum(size + 1).over(Window.partitionBy("quality").orderBy(size, "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("upto") <= dictionary_bytes)
        .orderBy("quality", "upto").collect()
    )
    content = {q: "\n".join(r.text for r in texts if r.quality == q).encode("utf-8", "surrogatepass") for q in (0, 1)}
    return QualityModel(good=content[1], bad=content[0])


def calibrate(differences: DataFrame, labels: DataFrame, model: QualityModel) -> QualityModel:
    """Fit the logistic curve from size difference to the share of good labels.

    ``differences`` holds (doc_id, difference). Values are counted on a fixed
    grid, so what reaches the driver does not grow with the documents.
    """
    on_grid = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("difference"))) * _GRID)
    counts = (
        differences.join(training_labels(labels), "doc_id")
        .groupBy(on_grid.alias("x"), "quality").agg(F.count("*").alias("n")).collect()
    )
    if not counts:
        return model
    n = np.array([r.n for r in counts], dtype=float)
    y = np.array([r.quality for r in counts], dtype=float)
    share = float(np.clip((n * y).sum() / n.sum(), 1e-6, 1 - 1e-6))
    weights = np.array([math.log(share / (1 - share)), 0.0])
    if 0 < (n * y).sum() < n.sum():
        rows = np.stack([np.ones(len(counts)), np.array([r.x for r in counts]) * (50 / _GRID)], axis=1)
        ridge = np.diag([1e-3, 1e-3])
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            gradient = rows.T @ (n * (y - p)) - ridge @ weights
            step = np.linalg.solve(rows.T @ (rows * (n * p * (1 - p))[:, None]) + ridge, gradient)
            weights += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-9:
                break
    return QualityModel(model.good, model.bad, float(weights[0]), float(weights[1] * 50))


def probability(difference: Column, model: QualityModel) -> Column:
    """The calibrated probability that a text is good."""
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * difference)))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on ``labels`` and score every document: (doc_id, held_out, score, predicted)."""
    prepare(docs.sparkSession)
    model = build_dictionaries(docs, labels)
    differences = docs.select(
        "doc_id", size_difference(F.col("text"), model.good, model.bad).alias("difference")
    ).checkpoint(eager=True)
    score = probability(F.col("difference"), calibrate(differences, labels, model))
    return differences.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents with a quality score of at least ``threshold``; all columns stay."""
    prepare(docs.sparkSession)
    model = build_dictionaries(docs, labels)
    difference = size_difference(F.col("text"), model.good, model.bad)
    model = calibrate(docs.select("doc_id", difference.alias("difference")), labels, model)
    return docs.where(probability(difference, model) >= threshold)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents of the corpus."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
