"""Duplicate lines and texts against plain Python versions on a made-up corpus."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from tests.llm.texts import SCHEMA, corpus, fold, split_words, words
from tunelake.llm import fuse_filter
from tunelake.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from tunelake.llm.line_dedup import drop_shared_lines


def test_lines_shared_by_many_documents_go(spark):
    rows = corpus()
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < 10]
        want[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, got)) == want
    assert sum(r.n_dropped for r in got) >= 28


def test_equal_texts_are_grouped(spark):
    rows = corpus()
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normal(text)].append(doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        group = groups[normal(text)]
        first = min((i for i in group if i is not None), default=None)
        want[doc_id, first, len(group), doc_id == first, hashlib.sha256(normal(text).encode()).hexdigest()] += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    for loads in (1, 3):
        assert Counter(map(tuple, exact_duplicates(docs, loads=loads).collect())) == want
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_different_texts_stay_without_or_under_one_id(spark):
    rows = [(None, "one text"), (None, "another text"), (None, "one  text"), (7, "a third"), (7, "a fourth"), (7, "a fourth"), (9, "a third")]
    kept = without_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.replace("  ", " ")) for r in kept) == [
        (0, "another text"), (0, "one text"), (7, "a fourth"), (7, "a third"),
    ]


def test_filter_finds_every_key_and_few_others():
    keys = np.random.default_rng(5).integers(0, 1 << 63, 20_000).astype(np.uint64)
    for n in (0, 1, 2, 50, 10_000):
        data = fuse_filter.build(keys[:n])
        assert fuse_filter.contains(data, keys[:n]).all()
        assert fuse_filter.contains(data, keys[n:]).mean() < 0.02


def _components(rows, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = split_words(text)
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    ids = list(sets)
    label = {i: i for i in ids}
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}
