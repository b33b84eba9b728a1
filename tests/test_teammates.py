"""Triangles and shortest chains against plain-Python walks over the same links."""

from collections import defaultdict, deque
from itertools import combinations
from random import Random

from cumulus.operators.graph import shortest_chains, triangle_counts
from cumulus.plans.teammates import player_separation, teammate_clustering
from cumulus.sources.readers import read_source
from tables import write_tables


def neighbours(pairs):
    out = defaultdict(set)
    for a, b in pairs:
        if a != b:
            out[a].add(b)
            out[b].add(a)
    return out


def distances(near, start):
    found, queue = {start: 0}, deque([start])
    while queue:
        a = queue.popleft()
        for b in near[a] - found.keys():
            found[b] = found[a] + 1
            queue.append(b)
    return found


def made_up_links():
    """A hub that everyone knows, random links, repeats, reversed links, a loop and a long chain."""
    r = Random(4)
    pairs = [(0, i) for i in range(1, 40)] + [(r.randrange(1, 40), r.randrange(1, 40)) for _ in range(120)]
    return pairs + [(b, a) for a, b in pairs[:30]] + pairs[:5] + [(3, 3)] + [(i, i + 1) for i in range(100, 109)]


def test_triangles_match_all_pairs_of_neighbours(spark):
    near = neighbours(made_up_links())
    got = {r.node: (r.neighbours, r.triangles)
           for r in triangle_counts(spark.createDataFrame(made_up_links(), "x long, y long"), "x", "y").collect()}
    assert got == {a: (len(bs), sum(c in near[b] for b, c in combinations(bs, 2))) for a, bs in near.items()}


def test_chains_are_shortest_ways(spark):
    near = neighbours(made_up_links())
    links = spark.createDataFrame(made_up_links(), "x long, y long")
    rows = shortest_chains(links, spark.createDataFrame([(7,), (100,), (100,), (None,)], "s long"), "x", "y").collect()
    assert {(r.start, r.node): r.distance for r in rows} == {
        (s, n): d for s in (7, 100) for n, d in distances(near, s).items()}
    assert len(rows) == len({(r.start, r.node) for r in rows})
    for r in rows:
        assert (r.chain[0], r.chain[-1], len(r.chain)) == (r.start, r.node, r.distance + 1)
        assert all(b in near[a] for a, b in zip(r.chain, r.chain[1:]))


def test_player_separation_matches_a_search(spark, odd):
    sides = defaultdict(set)
    for g, t, p in read_source(spark, odd, "game_details").select("game_id", "team_id", "player_id").collect():
        sides[g, t].add(p)
    players = set().union(*sides.values())
    near = neighbours(pair for squad in sides.values() for pair in combinations(squad, 2))
    want = {(s, p): d for s in (min(players), max(players)) for p, d in distances(near, s).items()}
    rows = player_separation(spark, odd).collect()
    assert {(r.start_id, r.player_id): r.distance for r in rows} == want
    assert player_separation(spark, odd, [-5]).count() == 0


def test_players_alone_and_empty_tables(spark, tmp_path):
    line = lambda game, team, player: (game, team, "ABC", player, "name") + (None,) * 19
    folder = write_tables(spark, tmp_path / "few", game_details=[
        line(1, 1, 10), line(1, 1, 11), line(1, 1, 11), line(1, 2, 12)])
    assert sorted(map(tuple, teammate_clustering(spark, folder).collect())) == [
        (10, 1, 0, None), (11, 1, 0, None), (12, 0, 0, None)]
    assert sorted((r.start_id, r.player_id, r.chain) for r in player_separation(spark, folder).collect()) == [
        (10, 10, [10]), (10, 11, [10, 11]), (12, 12, [12])]
    empty = write_tables(spark, tmp_path / "none")
    assert teammate_clustering(spark, empty).count() == player_separation(spark, empty).count() == 0
