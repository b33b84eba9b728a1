"""Small hand-checked cases for each model family."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cumulus.functions.text import clock_minutes
from cumulus.operators.dimensions import change_streaks
from cumulus.plans import actors, games, league_graph, web
from cumulus.plans.warehouse import Warehouse
from tables import write_tables

D = dt.date


def credit(actorid, film, year, rating, actor=None):
    # Made-up film credits for the test.
    return (actor or f"name {actorid}", actorid, film, year, 100, rating, f"id-{film}")


def test_dimension_and_history_through_1973(spark, tmp_path):
    folder = write_tables(spark, tmp_path, actor_films=[
        credit("a1", "f1", 1970, 8.5), credit("a1", "f2", 1970, 8.0),
        credit("a1", "f3", 1972, 8.0), credit("b1", "f4", 1971, 6.0),
        credit("b1", "f5", 1972, None), credit("c1", "f6", 1972, None),
    ])
    snaps = actors.actors_backfill(spark, folder, through=1973)
    got = {(r.actorid, r.current_year): ([f.film for f in r.films], r.quality_class, r.is_active)
           for r in snaps.collect()}
    assert got == {
        ("a1", 1970): (["f1", "f2"], "star", True),
        ("a1", 1971): (["f1", "f2"], "star", False),
        ("a1", 1972): (["f1", "f2", "f3"], "good", True),
        ("a1", 1973): (["f1", "f2", "f3"], "good", False),
        ("b1", 1971): (["f4"], "bad", True),
        ("b1", 1972): (["f4", "f5"], "bad", True),
        ("b1", 1973): (["f4", "f5"], "bad", False),
        ("c1", 1972): (["f6"], None, True),
        ("c1", 1973): (["f6"], None, False),
    }
    history = actors.actors_history_scd(spark, folder, through=1973).collect()
    assert len(history) == 8
    b1 = sorted((r.start_year, r.end_year) for r in history if r.actorid == "b1")
    assert b1 == [(1971, 1972), (1973, 1973)]


def test_namesakes_stay_separate(spark, tmp_path):
    folder = write_tables(spark, tmp_path, actor_films=[
        credit("x1", "f1", 1990, 7.5, actor="Same Name"),
        credit("x2", "f2", 1990, 5.0, actor="Same Name"),
    ])
    rows = actors.actors_year_step(spark, folder, year=1990).collect()
    assert sorted((r.actorid, r.quality_class) for r in rows) == [("x1", "good"), ("x2", "bad")]


def test_null_safe_change_gives_three_runs(spark):
    snaps = spark.createDataFrame(
        [("a", 2000, "good"), ("a", 2001, None), ("a", 2002, "good")],
        "actorid string, current_year int, quality_class string")
    streaks = change_streaks(snaps, "actorid", "current_year", ["quality_class"])
    assert sorted(r._streak for r in streaks.collect()) == [0, 1, 2]


def request(user, day, host="h.example", device=1, hour=10):
    # Made-up web requests for the test.
    when = f"{day.isoformat()} {hour:02d}:00:00.000000"
    return ("/page", None, None if user is None else Decimal(user),
            None if device is None else Decimal(device), host, when)


BIG_ID = "18446744073709551615"  # above 2**63


def test_date_lists_and_masks_as_of_january_31(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path,
        web_events=[
            request("1", D(2023, 1, 31)), request("1", D(2023, 1, 30)),
            request("1", D(2023, 1, 1)), request("1", D(2023, 1, 1), hour=11),
            request("2", D(2023, 1, 31)), request("3", D(2023, 1, 1)),
            request(None, D(2023, 1, 15)),
            request(BIG_ID, D(2023, 1, 20), device=2),
            request("4", D(2023, 1, 10), device=99),
        ],
        devices=[
            (Decimal(1), "Heron", 1, 0, 0, "Desktop", "Harbor"),
            (Decimal(2), "Heron", 1, 0, 0, "Phone", "Harbor"),
            (Decimal(2), "Corvid", 2, 0, 0, "Phone", "Harbor"),
        ],
    )
    masks = {int(r.user_id): (r.datelist_int, r.datelist_bits, r.dim_monthly_active)
             for r in web.user_activity_bitmask(spark, folder).collect()}
    assert masks[1] == (3221225474, "11000000000000000000000000000010", True)
    assert masks[2] == (2147483648, "10000000000000000000000000000000", True)
    assert masks[3] == (2, "00000000000000000000000000000010", True)
    assert int(BIG_ID) in masks and 4 in masks and None not in masks
    pairs = {(int(r.user_id), r.browser_type)
             for r in web.user_browser_bitmask(spark, folder).collect()}
    assert (int(BIG_ID), "Heron") in pairs and (int(BIG_ID), "Corvid") in pairs
    assert all(u != 4 for u, _ in pairs)
    early = web.user_activity_bitmask(spark, folder, day=D(2023, 3, 15)).collect()
    assert {int(r.user_id): r.datelist_int for r in early}[3] == 0


def test_metric_arrays_slots_reruns_and_skips(spark, tmp_path):
    rows = ([request("1", D(2023, 1, 1))] * 2 + [request("1", D(2023, 1, 3))]
            + [request("2", D(2023, 1, 3))] * 4 + [request("3", D(2023, 1, 2))])
    folder = write_tables(spark, tmp_path / "in", web_events=rows)
    wh = str(tmp_path / "wh")
    out = web.user_metric_array_day(spark, folder, D(2023, 1, 3), warehouse=wh)
    got = {int(r.user_id): r.metric_array for r in out.collect()}
    assert got == {1: [2, 0, 1], 2: [0, 0, 4], 3: [0, 1, 0]}
    again = web.user_metric_array_day(spark, folder, D(2023, 1, 3), warehouse=wh)
    assert {int(r.user_id): r.metric_array for r in again.collect()} == got
    sums = web.metric_array_slot_sums(spark, folder, D(2023, 1, 3)).collect()
    assert [r.summed_array for r in sums] == [[2, 1, 5]]
    # Skipping day 2: the update of day 3 applies to the state after day 1.
    skip = Warehouse(spark, str(tmp_path / "skip"))
    daily = web.user_daily_hits(web.events_with_day(spark, folder))
    web.metric_array_step(skip.array_metrics, daily, ["user_id"], "site_hits", D(2023, 1, 1))
    out = web.metric_array_step(skip.array_metrics, daily, ["user_id"], "site_hits",
                                D(2023, 1, 3))
    assert {int(r.user_id): r.metric_array for r in out.collect()}[1] == [2, 0, 1]


def box_line(game, team, player, pts, comment=None, minutes="10:00"):
    # Made-up box score line for the test.
    counts = [1, 2, 0, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, pts, 0]
    return (game, team, "ABC", player, f"player {player}", None, comment, minutes, *counts)


def game(game_id, day, home, visitor, home_wins, season=2020):
    return (game_id, day, season, home, visitor, 100, 90, home_wins)


def test_minutes_parsing(spark):
    df = spark.createDataFrame([("12:30",), ("7",), (None,), ("x",), ("7:xx",)], "m string")
    assert [r[0] for r in df.select(clock_minutes("m")).collect()] == [12.5, 7.0, None, None, None]


def test_fact_table_rules(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path,
        games=[game(1, D(2021, 1, 5), 10, 20, 1), game(2, D(2021, 1, 5), 30, 10, 0)],
        game_details=[
            box_line(1, 10, 7, 5, "DNP - rest"), box_line(1, 10, 7, 9),
            box_line(2, 10, 7, 3, "NWT - away"), box_line(3, 10, 7, 4),
            box_line(1, 20, 8, 2, "DND - ill"), box_line(1, 20, 9, 2, None),
        ],
    )
    rows = games.fct_game_details(spark, folder).collect()
    by_key = {(r.dim_game_id, r.dim_player_id): r for r in rows}
    assert set(by_key) == {(1, 7), (2, 7), (1, 8), (1, 9)}
    assert by_key[(1, 7)].m_pts == 9 and not by_key[(1, 7)].dim_did_not_play
    assert by_key[(2, 7)].dim_not_with_team and not by_key[(2, 7)].dim_is_playing_at_home
    assert by_key[(1, 8)].dim_did_not_dress and not by_key[(1, 8)].dim_did_not_play
    assert not any([by_key[(1, 9)].dim_did_not_play, by_key[(1, 9)].dim_did_not_dress,
                    by_key[(1, 9)].dim_not_with_team])


def test_graph_case(spark, tmp_path):
    import json
    team = (10, "TEN", "Tens", "Town", "Big Arena", 1950)
    folder = write_tables(
        spark, tmp_path,
        games=[game(1, D(2021, 1, 5), 10, 20, 1), game(2, D(2021, 1, 6), 20, 10, None)],
        teams=[team, (10, "TEN", "Tens", "Town", None, 1950)],
        game_details=[box_line(1, 10, 7, 5), box_line(1, 10, 7, 5), box_line(2, 20, 7, 3)],
    )
    gv = [json.loads(r.properties) for r in league_graph.game_vertices(spark, folder).collect()]
    assert sorted(v["winning_team"] for v in gv) == [10, 10]
    tv = league_graph.team_vertices(spark, folder).collect()
    assert len(tv) == 1
    assert json.loads(tv[0].properties)["arena"] in ("Big Arena", None)
    pv = json.loads(league_graph.player_vertices(spark, folder).collect()[0].properties)
    assert (pv["number_of_games"], pv["total_points"], pv["teams"]) == (3, 13, [10, 20])
    assert league_graph.plays_in_edges(spark, folder).count() == 2


def test_null_keys_group_together(spark, tmp_path):
    folder = write_tables(spark, tmp_path, web_events=[
        request(None, D(2023, 1, 2), device=None), request(None, D(2023, 1, 2), device=None),
        request("5", D(2023, 1, 2)),
    ])
    assert games.web_events_dedup(spark, folder).count() == 2
    assert web.host_daily_visitors(spark, folder).select(F.sum("hits")).first()[0] == 1
