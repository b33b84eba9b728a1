"""Ordered paths and last sources against a walk over each user's requests; runs on empty tables."""

import datetime as dt
import random

from cumulus.operators.activity import last_source, path_steps
from cumulus.plans import home_win, runs
from tables import write_tables

START = dt.datetime(2023, 1, 1)
HOURS = dt.timedelta(hours=1)


def made_up_requests(n=400):
    r = random.Random(6)
    return [(r.randrange(25), START + r.randrange(60) * HOURS, r.choice(["a", "b", "c", "other", None]), r.choice(["x", "y", None, None]))
            for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "user int, t timestamp_ntz, page string, site string")


def test_steps_equal_a_walk(spark):
    rows = made_up_requests()
    want = {}
    for user in {x[0] for x in rows}:
        reached = [t for u, t, p, _ in rows if u == user and p == "a"]
        for step, page in enumerate("abc", 1):
            if step > 1:
                reached = [t for u, t, p, _ in rows if u == user and p == page
                           and any(dt.timedelta(0) < t - before <= 5 * HOURS for before in reached)]
            if reached:
                want[user, step] = min(reached)
    got = path_steps(frame(spark, rows + rows[:50]), "user", "t", "page", "abc", 5 * HOURS).collect()
    assert {(x.user, x.step): x.reached_at for x in got} == want and len(got) == len(want)
    assert {step for _, step in want} == {1, 2, 3}


def test_sources_equal_a_walk(spark):
    rows = made_up_requests()
    want = {}
    for user, t, page, _ in rows:
        if page == "b":
            past = [(-before.timestamp(), site) for u, before, _, site in rows if u == user and site and before <= t]
            last = min(past, default=None)
            want[user, t] = last[1] if last and t.timestamp() + last[0] <= 4 * 3600 else None
    df = frame(spark, rows + rows[:50]).selectExpr("*", "coalesce(page = 'b', false) as goal")
    got = last_source(df, "user", "t", "site", "goal", 4 * HOURS).collect()
    assert {(x.user, x.t): x.site for x in got} == want and len(got) == len(want)
    assert {"x", "y", None} == set(want.values())


def test_runs_on_empty_tables(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in")
    assert {r.rows for r in runs.daily_activity_run(spark, folder, dt.date(2023, 1, 3)).collect()} == {0}
    assert {r.rows for r in runs.yearly_actors_run(spark, folder).collect()} == {0}
    assert home_win.home_win_model(spark, folder).count() == 0
