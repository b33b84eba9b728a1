"""PageRank and connected components against plain-Python solutions."""

from collections import defaultdict

import numpy as np

from cumulus.plans import league_graph
from cumulus.sources.readers import read_source


def _lines(spark, folder):
    d = read_source(spark, folder, "game_details").select("player_id", "game_id", "team_id")
    return [tuple(r) for r in d.collect()]


def test_teammate_components_match_union_find(spark, odd):
    lines = _lines(spark, odd)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for p, g, t in lines:
        find(p)
        groups[(g, t)].append(p)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members_of = defaultdict(list)
    for p in parent:
        members_of[find(p)].append(p)
    want = {p: min(ms) for ms in members_of.values() for p in ms}
    got = {r.player_id: r.component_id
           for r in league_graph.teammate_components(spark, odd).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, odd):
    lines = _lines(spark, odd)
    players = sorted({p for p, _, _ in lines})
    idx = {p: i for i, p in enumerate(players)}
    by_game = defaultdict(list)
    for p, g, t in lines:
        by_game[g].append((p, t))
    out = defaultdict(set)
    for rows in by_game.values():
        for a, ta in rows:
            for b, tb in rows:
                if a != b and ta != tb:
                    out[a].add(b)
    n = len(players)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        dangling = 0.0
        for p in players:
            if out[p]:
                share = r[idx[p]] / len(out[p])
                for q in out[p]:
                    nxt[idx[q]] += share
            else:
                dangling += r[idx[p]]
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.player_id: row.rank for row in league_graph.player_pagerank(spark, odd).collect()}
    assert set(got) == set(players)
    for p in players:
        assert abs(got[p] - r[idx[p]]) <= 1e-4 * r[idx[p]]
    assert abs(sum(got.values()) - 1.0) < 1e-9
