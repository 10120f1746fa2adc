"""Learned operators: exact parts against plain Python, the rest by held-out quality."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, corpus, split_words
from tunelake.llm import language_model
from tunelake.llm.language_model import (
    BUCKETS, CLASSES, RIDGE, STEPS, class_chances, class_log_probabilities, document_scores, score_texts, word_weights,
)
from tunelake.llm.neighbours import nearest
from tunelake.llm.quality import document_quality, score_documents
from tunelake.llm.url_filter import judge_urls
from tunelake.sources.tables import read_table


def test_base_score_and_counts(spark):
    rows = corpus()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = [split_words(r[1]) + [None] for r in rows]
    counts = Counter(w for r, t in zip(rows, tokens) if not held(r[0]) for w in t)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (r[0] or 0, len(t), sum(counts[w] > 0 for w in t), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 4))
        for r, t in zip(rows, tokens)
    )
    got = score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want


def test_model_beats_single_words_on_held_out_texts(spark, sf001):
    held = document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(0).normal(size=(BUCKETS, CLASSES))
    assert np.allclose(np.exp(class_log_probabilities(weights, np.arange(300))).sum(axis=1), 1)


def test_chances_with_word_weights_match_plain_softmax():
    pick = np.random.default_rng(1)
    chances = pick.dirichlet(np.ones(CLASSES), size=5).astype(np.float32)
    weights = pick.integers(-40, 40, size=(3, CLASSES)).astype(np.int8)
    for context in range(5):
        for row in range(3):
            shares = [float(chances[context, k]) * math.exp(int(weights[row, k]) / STEPS) for k in range(CLASSES)]
            got = class_chances(chances, np.full(CLASSES, context), np.arange(CLASSES), weights, np.full(CLASSES, row))
            assert np.allclose(got, np.log10(np.array(shares) / sum(shares)), atol=1e-5)


def test_word_weights_reach_the_gradients_zero():
    pick = np.random.default_rng(3)
    expected = pick.dirichlet(np.ones(CLASSES), size=4)
    followed = pick.integers(0, 30, size=(4, CLASSES)).astype(float)
    weights = word_weights(followed, expected, updates=200) / STEPS
    shares = expected * np.exp(weights)
    fitted = shares / shares.sum(axis=1, keepdims=True) * followed.sum(axis=1, keepdims=True)
    # Weights are rounded, so counts fit to within half a step.
    assert (np.abs(followed - fitted - RIDGE * weights) <= (fitted + RIDGE) / STEPS + 0.5).all()


def test_word_order_counts_and_rare_words_score_like_frequent_ones(spark, monkeypatch):
    # Made-up sentences of words that end alike, so only the words themselves tell what follows.
    texts = ["red ant sees blue pot"] * 40 + ["hot ant sees cold pot"] * 40 + ["red ant sees blue pot", "pot blue sees ant red", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r for r in score_texts(docs).collect()}
    assert whole[80].base_score == whole[81].base_score and whole[80].score > whole[81].score + 1
    monkeypatch.setattr(language_model, "MAX_HEAD", 1)
    for r in score_texts(docs).collect():
        assert math.isclose(r.score, whole[r.doc_id].score, abs_tol=1e-5) and r.n_known == whole[r.doc_id].n_known


def test_quality_on_held_out_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    scored = document_quality(spark, sf001)
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    held = scored.where("held_out").join(labels, "doc_id")
    good, bad = (held.where(f"quality = {q}").agg(F.avg("score")).first()[0] for q in (1, 0))
    assert good > bad + 0.2


def test_quality_without_labels(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    got = score_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in got.collect()} == {0.5}


def test_url_rules_and_judgement(spark):
    # Made-up addresses: paths of blocked and allowed sites read differently.
    rows = [(i, f"http://shop{i}.com/garden/tulip{i}") for i in range(60)] + [(100 + i, f"https://x.net/es/win-cash-{i}") for i in range(60)]
    rows += [(300, "http://a.org/garden/tulip7"), (301, "http://a.org/win-cash-3"), (302, None), (303, "no address"), (303, "no address"),
             (304, "HTTP://WWW.Example.com/en/x?y"), (305, "http://example.com/en/"), (306, "http://com"), (307, "http://notcom.de?a=/b")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[0].rule, got[0].verdict, got[100].rule, got[100].verdict) == ("com/", "allow", "net/es/", "block")
    assert (got[300].verdict, got[301].verdict) == ("allow", "block")
    assert (got[302].host, got[302].path, got[302].rule) == ("", "", None)
    assert (got[304].host, got[304].path, got[304].rule) == ("www.example.com", "/en/x", "www.example.com/en/")
    assert (got[305].rule, got[306].rule, got[307].host, got[307].path) == ("example.com/en/", None, "notcom.de", "")


def test_neighbours_match_brute_force(spark):
    pick = np.random.default_rng(2)
    points = pick.normal(size=(900, 16)).round(3)
    points[200:500] = points[200]  # a large group of equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[0][1]), rows[3]]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    hits = total = 0
    for q in range(0, 900, 50):
        scores = (points * points[q]).sum(axis=1) / np.linalg.norm(points, axis=1) / np.linalg.norm(points[q])
        scores[q] = -2
        want = np.lexsort((np.arange(900), -scores.round(12)))[:5].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        hits, total = hits + len(set(want) & set(got)), total + 5
    assert hits >= 0.9 * total
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 250), key=lambda r: r.rank)] == [200, 201, 202, 203, 204]
