"""League tables as one state that is replaced whole."""

import datetime as dt

import pytest

import cumulus.tables as stored
from cumulus.plans.league import league_run
from cumulus.plans.warehouse import Warehouse
from tables import write_tables
from test_golden import box_line, game


def state(wh):
    return {n: sorted(map(str, wh.league.read(n).collect())) for n in wh.league.tables}


def test_a_stop_leaves_the_former_state_and_a_rerun_replaces_it(spark, tmp_path, monkeypatch):
    day = dt.date(2020, 11, 1)
    games = [game(1, day, 10, 20, 1), game(2, day, 20, 10, 0, season=2021)]
    lines = [box_line(1, 10, 100, 7), box_line(1, 10, 100, 9), box_line(1, 20, 200, 3), box_line(1, 10, 101, 5),
             box_line(2, 10, 100, 1), box_line(9, 10, 100, 4)]
    first = write_tables(spark, tmp_path / "a", games=games, game_details=lines)
    later = write_tables(spark, tmp_path / "b", games=games[:1], game_details=lines[:4])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = {(r.table_name, r.part): r.rows for r in league_run(spark, first, wh.root).collect()}
    assert report == {
        ("fct_game_details", "2020"): 3, ("fct_game_details", "2021"): 1, ("vertices", "game"): 2,
        ("vertices", "player"): 3, ("edges", "plays_in"): 5, ("edges", "plays_on"): 3, ("quarantine", "orphan_game_details"): 1}
    old = state(wh)

    real, done = stored.assert_keys, []

    def stops(df, keys, what="rows"):
        done.append(what)
        if len(done) == 3:
            raise KeyboardInterrupt
        return real(df, keys, what)

    monkeypatch.setattr(stored, "assert_keys", stops)
    with pytest.raises(KeyboardInterrupt):
        league_run(spark, later, wh.root)
    assert state(wh) == old
    league_run(spark, later, wh.root)
    new = state(wh)
    assert new != old and len(new["orphan_game_details"]) == 0 and len(new["fct_game_details"]) == 3
    league_run(spark, later, wh.root)
    assert state(wh) == new


def test_repeated_keys_are_not_published(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    twice = [game(1, dt.date(2020, 11, 1), 10, 20, 1)] * 2
    with pytest.raises(stored.KeyViolation):
        league_run(spark, write_tables(spark, tmp_path / "in", games=twice), wh.root)
    assert wh.league.current() is None
