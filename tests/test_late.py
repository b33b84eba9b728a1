"""Late requests against building every table from all requests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cumulus.plans import late, web
from cumulus.plans.warehouse import Warehouse
from cumulus.sources.schemas import WEB_EVENTS
from cumulus.tables import PartitionedTable
from test_golden import request

END = dt.date(2023, 2, 3)


def tables(wh):
    names = ["users_cumulated", "user_devices_cumulated", "host_activity_datelist", "array_metrics", "host_activity_reduced"]
    out = {}
    for name in names:
        df = getattr(wh, name).read()
        out[name] = sorted(map(str, df.select(*sorted(df.columns)).collect()))
    return out


def files(wh, name, part):
    return {f.name for f in (wh_path(wh) / name / part).iterdir() if f.name.startswith("part-")}


def wh_path(wh):
    import pathlib
    return pathlib.Path(wh.root)


def made_up_requests():
    r = random.Random(5)
    day = lambda: dt.date(2023, 1, 20) + dt.timedelta(days=r.randrange(15))
    rows = [request(r.choice(["1", "2", "3", None]), day(), r.choice(["a", "b"]), r.choice([1, 2, None]), r.randrange(24))
            for _ in range(60)]
    rows.append(request("9", dt.date(2023, 1, 25), hour=23))
    rows += rows[:5]
    again = list(rows[0])
    again[4] = "0-other"  # the same request, seen at a host that comes first
    late_rows = [x for x in rows if int(x[5][11:13]) >= 15] + [tuple(again)]
    return [x for x in rows if int(x[5][11:13]) < 15], late_rows


def test_equals_backfill_resumes_and_repeats(spark, tmp_path, monkeypatch):
    devices = spark.createDataFrame([(1, "Heron", 1, 0, 0, "Phone", "x"), (2, "Corvid", 1, 0, 0, "Phone", "x")],
                                    "device_id int, browser_type string, a int, b int, c int, device_type string, os_type string")
    devices = devices.withColumn("device_id", F.col("device_id").cast("decimal(38,0)"))
    early_rows, late_rows = made_up_requests()
    early, lated = (spark.createDataFrame(x, WEB_EVENTS) for x in (early_rows, late_rows))
    whole = Warehouse(spark, str(tmp_path / "whole"))
    late.store_activity(whole, early.unionByName(lated), devices, END)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    late.store_activity(wh, early, devices, END)
    want = tables(whole)
    assert tables(wh) != want
    untouched = files(wh, "users_cumulated", "date=2023-01-05")

    real, calls = late.correct_arrays, []

    def stops(wh, kind, batch):
        calls.append(kind)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return real(wh, kind, batch)

    monkeypatch.setattr(late, "correct_arrays", stops)
    with pytest.raises(KeyboardInterrupt):
        late.apply_late_requests(wh, lated, early, devices, END)
    with pytest.raises(RuntimeError):
        late.apply_late_requests(wh, lated.limit(1), early, devices, END)
    first = late.apply_late_requests(wh, lated, early, devices, END).collect()
    assert tables(wh) == want
    assert files(wh, "users_cumulated", "date=2023-01-05") == untouched
    again = late.apply_late_requests(wh, lated.orderBy("url", "event_time"), early, devices, END).collect()
    assert tables(wh) == want and sorted(again) == sorted(first)
    count = lambda rows, r: sum(x[2] == r.user_id and x[5].startswith(str(r.day)) for x in rows)
    assert {(r.user_id, r.day) for r in first} == {(x[2], dt.date.fromisoformat(x[5][:10])) for x in late_rows if x[2]}
    assert all((r.hits_before, r.hits_after) == (count(early_rows, r), count(early_rows + late_rows, r)) for r in first)
    assert all(r.newly_active == (r.hits_before == 0) for r in first)


def test_first_request_after_the_first_days(spark, tmp_path):
    from tables import write_tables

    folder = write_tables(spark, tmp_path / "in", web_events=[request("1", dt.date(2023, 1, 20))])
    assert web.user_datelist_day(spark, folder, dt.date(2023, 1, 10)).count() == 0
    assert [r.dates_active for r in web.user_datelist_day(spark, folder, dt.date(2023, 1, 20)).collect()] == [[dt.date(2023, 1, 20)]]


def test_snapshots_are_stored_without_shuffling_them(spark, tmp_path, monkeypatch):
    """Only the short row per key is shuffled; what is written comes straight from it."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    activity = spark.createDataFrame([("a", days[1]), ("a", days[3]), ("b", days[2]), ("b", days[2])], "host string, day date")
    plans, write = [], PartitionedTable.write_checked

    def seen(table, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(table, df)

    monkeypatch.setattr(PartitionedTable, "write_checked", seen)
    table = Warehouse(spark, str(tmp_path / "wh")).host_activity_datelist
    web.datelist_backfill_job(table, activity, ["host"], "host_activity_datelist", days[4])
    assert len(plans) == 1 and "Rebalance" not in plans[0].split("InMemoryRelation")[0]
    got = {(r.host, r.date): r.host_activity_datelist for r in table.read().collect()}
    assert got == {
        ("a", days[1]): [days[1]], ("a", days[2]): [days[1]], ("a", days[3]): [days[3], days[1]],
        ("a", days[4]): [days[3], days[1]], ("b", days[2]): [days[2]], ("b", days[3]): [days[2]], ("b", days[4]): [days[2]]}
    assert table.has_partition(date=days[0])
