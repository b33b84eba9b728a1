"""Visitor summaries against plain sets of users."""

import datetime as dt
import random
from itertools import combinations

import numpy as np

from cumulus.plans import approx, visitors
from cumulus.plans.warehouse import Warehouse
from tables import write_tables
from test_golden import request

DAY = dt.date(2023, 1, 1)


def days(a, b):
    return [DAY + dt.timedelta(days=i) for i in range(a, b)]


def files(wh, day):
    import pathlib
    return {f.name for f in pathlib.Path(wh.root, "daily_visitors", f"day={day}").iterdir()}


def test_any_range_from_stored_days(spark, tmp_path):
    r = random.Random(1)
    rows = [(r.choice("abc"), r.randrange(80), r.choice(days(0, 12))) for _ in range(900)]
    events = lambda x: spark.createDataFrame(x, "host string, u int, day date").selectExpr(
        "host", "cast(u as decimal(38,0)) as user_id", "day")
    wh = Warehouse(spark, str(tmp_path))
    visitors.store_daily_visitors(wh, events([x for x in rows if x[2] < days(0, 9)[-1]]), days(0, 8))
    before = files(wh, DAY)
    # The ninth day first lacks some of its requests and is then stored again.
    ninth = [x for x in rows if x[2] == days(8, 9)[0]]
    visitors.store_daily_visitors(wh, events(ninth[:5] + ninth[:5]), days(8, 9))
    visitors.store_daily_visitors(wh, events(rows + [("d", None, DAY)]), days(8, 13))
    assert files(wh, DAY) == before
    numbers = [x.number for x in wh.user_numbers.read().collect()]
    assert len(set(numbers)) == len(numbers) == len({u for _, u, _ in rows})
    ranges = [(a, b) for a in days(0, 13) for b in days(0, 13) if a <= b]
    got = {(x.host, x.first_day, x.last_day): x.visitors for x in visitors.visitors_between(wh, ranges).collect()}
    want = {(h, a, b): len({u for k, u, d in rows if k == h and a <= d <= b}) for h in "abc" for a, b in ranges}
    assert got == {k: n for k, n in want.items() if n}


def test_shared_audiences_stay_within_their_error(spark, tmp_path):
    spans = {"a": (0, 60_000), "b": (50_000, 120_000), "c": (59_990, 60_010), "d": (200_000, 200_003)}
    rows = spark.range(120_000).selectExpr("id", "explode(array('a', 'b', 'c', 'd')) as host")
    inside = " or ".join(f"(host = '{h}' and id >= {a} and id < {b})" for h, (a, b) in spans.items())
    rows = rows.where(inside).unionByName(spark.range(200_000, 200_003).selectExpr("id", "'d' as host"))
    sketches = rows.selectExpr("host", "cast(id as string) as u").groupBy("host").agg(
        visitors.F.theta_sketch_agg("u", visitors.F.lit(visitors.SUMMARY)).alias("users"))
    got = {(x.host_a, x.host_b): tuple(x)[2:] for x in visitors.audience_pairs(sketches).collect()}
    assert set(got) == set(combinations("abcd", 2))
    for (a, b), found in got.items():
        x, y = set(range(*spans[a])), set(range(*spans[b]))
        want = len(x & y), len(x - y), len(y - x)
        assert all(abs(f - w) <= 0.05 * len(x | y) for f, w in zip(found, want))
    assert got["c", "d"] == (0, 20, 3)


def cheapest(values, least, price):
    """All ways to cut, in order of total, number of cuts and cuts."""
    n, fee = len(values), price * (np.diff(values) ** 2).mean() / 2
    ways = []
    for k in range(n // least):
        for cuts in combinations(range(least, n), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                ways.append((round(total + fee * k, 6), k, list(cuts)))
    return min(ways)[2]


def test_level_cuts_equal_all_ways_to_cut(spark):
    r = np.random.default_rng(2)
    found = 0
    for i in range(60):
        values = r.integers(0, 6, 18).astype(float) + np.repeat(r.integers(0, 20, 3), 6)
        assert visitors.level_cuts(values, 4, 3.0) == cheapest(values, 4, 3.0)
        found += bool(visitors.level_cuts(values, 4, 3.0))
    assert found > 10
    steady = np.full(59, 7.0)
    assert visitors.level_cuts(steady) == [] and visitors.level_cuts(steady[:3]) == []
    arrays = [("up", dt.date(2023, 1, 1), [4, 5] * 15 + [4]), ("up", dt.date(2023, 2, 1), [5, 4] * 5 + [50, 51] * 9),
              ("new", dt.date(2023, 2, 1), [30] * 28), ("same", dt.date(2023, 1, 1), [0] * 31)]
    got = visitors.level_shifts(spark.createDataFrame(arrays, "host string, month_start date, metric_array array<long>"),
                                DAY, dt.date(2023, 2, 28)).collect()
    assert {(x.host, x.shift_day) for x in got} == {("up", dt.date(2023, 2, 11)), ("new", dt.date(2023, 2, 1))}
    assert next(x for x in got if x.host == "new").level_after == 30


def test_top_hosts_among_many(spark, tmp_path):
    # Made-up requests: four large hosts among more hosts than a summary has counters.
    hosts = ["big1"] * 600 + ["big2"] * 520 + ["mid"] * 440 + ["low"] * 350 + [f"h{i}" for i in range(8090)]
    random.Random(4).shuffle(hosts)
    folder = write_tables(spark, tmp_path, web_events=[request("1", DAY, h) for h in hosts])
    got = {x.host: x.est_hits for x in approx.approx_top_hosts_per_day(spark, folder).collect()}
    assert {"big1", "big2"} <= set(got) <= {"big1", "big2", "mid"}
    assert all(abs(got[h] - n) <= 100 for h, n in (("big1", 600), ("big2", 520)))
