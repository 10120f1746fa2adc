"""Graph queries against brute-force versions computed in plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import scale_dir
from tests.oracle import duck
from tunelake.plans import graphs
from tunelake.plans.sessions import SONG_TRANSITIONS_TOP_SQL

SCALES = ["sf0.001", "odd"]

ALL_TRANSITIONS_SQL = SONG_TRANSITIONS_TOP_SQL.split("SELECT CAST(row_number()")[0] + "SELECT * FROM c"


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    root = scale_dir(scale)
    rows = duck(root).execute(
        "SELECT DISTINCT userId, sessionId FROM listen_events WHERE userId <> ''"
    ).fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, _ in rows:
        parent.setdefault(u, u)
    by_session = defaultdict(list)
    for u, s in rows:
        if s is not None:
            by_session[s].append(u)
    for members in by_session.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r["user_id"]: (r["component"], r["size"]) for r in graphs.user_session_components_at(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_matches_power_iteration(spark, scale):
    root = scale_dir(scale)
    edges = duck(root).execute(ALL_TRANSITIONS_SQL).fetchall()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
    out = m.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        contrib = (rank[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        if np.abs(new - rank).max() < 1e-12:
            rank = new
            break
        rank = new
    got = {r["song"]: r["rank"] for r in graphs.song_transition_pagerank_at(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for s in nodes:
        assert abs(got[s] - rank[idx[s]]) < 1e-7
