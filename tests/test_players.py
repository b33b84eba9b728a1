"""Player season snapshots and scoring history against a brute-force rebuild."""

import datetime as dt

from cumulus.plans import players
from tables import write_tables

SEASON_START = {2018: dt.date(2018, 11, 1), 2019: dt.date(2019, 11, 1),
                2020: dt.date(2020, 11, 1), 2021: dt.date(2021, 11, 1)}
MARKERS = ("DNP", "DND", "NWT")


def line(game, team, player, pts, comment=None, minutes="20:00"):
    # Made-up box score line for the test.
    counts = [1, 2, 0, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, pts, 0]
    return (game, team, "ABC", player, f"player {player}", None, comment, minutes, *counts)


def game(game_id, season):
    return (game_id, SEASON_START[season], season, 1, 2, 100, 90, 1)


GAMES = [game(1, 2018), game(2, 2018), game(3, 2019), game(4, 2021), game(5, 2021)]
LINES = [
    line(1, 1, 10, 25), line(2, 1, 10, 23),             # star in 2018
    line(2, 1, 10, 23),                                  # repeated line
    line(3, 1, 10, None, comment="DNP - Coach's Decision", minutes=None),  # no played game
    line(5, 1, 10, 8),                                   # back after a gap, bad
    line(1, 2, 11, 12), line(1, 2, 11, 16),              # same game twice: greatest kept
    line(4, 2, 11, 11), line(5, 2, 11, 15),
    line(3, 2, 12, 30),                                  # one season only
    line(99, 2, 13, 40),                                 # game not in the games table
]


def band(ppg):
    if ppg is None:
        return None
    if ppg > 20:
        return "star"
    if ppg > 15:
        return "good"
    if ppg > 10:
        return "average"
    return "bad"


def brute_force_snapshots(through):
    season_of = {g[0]: g[2] for g in GAMES}
    best = {}
    for ln in LINES:
        gid, team, pid, pts = ln[0], ln[1], ln[3], ln[22]
        if gid not in season_of:
            continue
        key = (gid, team, pid)
        if key not in best or (pts or -1) > (best[key][22] or -1):
            best[key] = ln
    stats = {}
    for (gid, _team, pid), ln in best.items():
        s = stats.setdefault((pid, season_of[gid]), {"games": 0, "played": 0, "pts": []})
        s["games"] += 1
        comment, minutes, pts = ln[6], ln[7], ln[22]
        if minutes is not None and not any(m in (comment or "") for m in MARKERS):
            s["played"] += 1
        if pts is not None:
            s["pts"].append(pts)
    out = set()
    for pid in {p for p, _ in stats}:
        seasons = sorted(s for p, s in stats if p == pid)
        items = []
        label = None
        last_active = None
        for cur in range(seasons[0], through + 1):
            if (pid, cur) in stats:
                st = stats[(pid, cur)]
                total = sum(st["pts"]) if st["pts"] else None
                ppg = total / st["played"] if st["played"] else None
                items.append((cur, st["games"], st["played"], total, ppg))
                if ppg is not None:
                    label = band(ppg)
                last_active = cur
            out.add((f"player {pid}", pid, tuple(items), label, cur == last_active, cur,
                     cur - last_active))
    return out


def spark_rows(df):
    return {
        (r.player_name, r.player_id, tuple(tuple(x) for x in r.seasons), r.scoring_class,
         r.is_active, r.current_season, r.seasons_since_active)
        for r in df.collect()
    }


def test_snapshots_match_brute_force(spark, tmp_path):
    folder = write_tables(spark, tmp_path, games=GAMES, game_details=LINES)
    got = spark_rows(players.player_season_snapshots(spark, folder))
    assert got == brute_force_snapshots(2021)
    early = spark_rows(players.player_season_snapshots(spark, folder, through=2019))
    assert early == brute_force_snapshots(2019)


def test_season_steps_equal_the_backfill(spark, tmp_path):
    folder = write_tables(spark, tmp_path, games=GAMES, game_details=LINES)
    stats = players.season_facts(spark, folder)
    snaps = None
    stepped = set()
    for season in range(2018, 2022):
        snaps = players.season_step(snaps, stats, season).cache()
        stepped |= spark_rows(snaps)
    assert stepped == brute_force_snapshots(2021)


def test_history_is_the_runs_of_the_snapshots(spark, tmp_path):
    folder = write_tables(spark, tmp_path, games=GAMES, game_details=LINES)
    snaps = sorted(brute_force_snapshots(2021), key=lambda r: (r[1], r[5]))
    want = []
    for r in snaps:
        name, pid, _items, label, active, season, _since = r
        if want and want[-1][1] == pid and want[-1][2:4] == (label, active):
            want[-1] = (*want[-1][:5], season)
        else:
            want.append((name, pid, label, active, season, season))
    got = players.player_scoring_history(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert len([w for w in want if w[1] == 10]) == 3
