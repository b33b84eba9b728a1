"""Erasing users against building every table from the requests of all others."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cumulus.plans.erasure import erase_users, user_tables
from cumulus.plans.late import store_activity
from cumulus.plans.quality import web_events_load
from cumulus.plans.warehouse import Warehouse
from cumulus.sources.readers import read_source
from cumulus.tables import PartitionedTable
from tables import write_tables
from test_late import files

END = dt.date(2023, 2, 3)
GONE = {7, 17, 404}


def request(user, time, device=1, host="a.example"):
    return ("/", None, None if user is None else Decimal(user), Decimal(device), host, time)


# Made-up requests: repeated, anonymous and unreadable ones, and days that only erased users have.
REQUESTS = [
    request(1, "2023-01-02 10:00:00"), request(7, "2023-01-02 10:00:00"), request(7, "2023-01-02 10:00:00"),
    request(7, "2023-01-01 09:00:00"), request(17, "2023-02-02T08:00:00", 2), request(17, "2023-01-05 08:00:00", 9),
    request(None, "2023-01-02 11:00:00"), request(None, "2023-01-01 11:00:00"), request(2, "2023-01-31 11:00:00", 2),
    request(7, "soon"), request(7, None), request(1, None), request(None, "later"), request(7, "2022-12-31 23:00:00"),
]
DEVICES = [(Decimal(device), browser, 1, 0, 0, "desktop", "any") for device, browser in
           [(1, "Firefox"), (1, "Safari"), (2, "Chrome")]]


def stored(spark, path, requests):
    folder = write_tables(spark, path / "in", web_events=requests, devices=DEVICES)
    wh = Warehouse(spark, str(path / "wh"))
    web_events_load(spark, folder, warehouse=wh.root)
    store_activity(wh, read_source(spark, folder, "web_events"), read_source(spark, folder, "devices"), END)
    return wh


def content(wh):
    tables = user_tables(wh) | {"hosts": wh.host_activity_datelist, "unreadable": wh.unreadable_web_events}
    return {name: sorted(map(str, t.read().collect())) for name, t in tables.items()}


def ids(spark, users):
    return spark.createDataFrame([(u,) for u in users], "user_id int").select(F.col("user_id").cast("decimal(38,0)"))


def test_equals_tables_of_all_others_after_a_stop(spark, tmp_path, monkeypatch):
    wh = stored(spark, tmp_path / "all", REQUESTS)
    others = content(stored(spark, tmp_path / "others", [r for r in REQUESTS if r[2] not in GONE]))
    before = content(wh)
    untouched = files(wh, "host_activity_datelist", "date=2023-02-03")
    users = ids(spark, [*GONE, 7, None])

    write, calls = PartitionedTable.write, []

    def stop(table, *args, **kwargs):
        calls.append(table.path)
        if len(calls) == 5:
            raise OSError("stopped")
        return write(table, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(PartitionedTable, "write", stop)
        with pytest.raises(OSError):
            erase_users(wh, users, "first")
    assert content(wh) not in (before, others)
    with pytest.raises(ValueError):
        erase_users(wh, ids(spark, [1]), "first")

    report = {(r.table_name, r.part): (r.rows_erased, r.rows_left) for r in erase_users(wh, users, "first").collect()}
    after = content(wh)
    others["hosts"] = before["hosts"]  # hosts keep their activity
    assert after == others
    assert files(wh, "host_activity_datelist", "date=2023-02-03") == untouched

    requests = {k: v for k, v in report.items() if k[0] == "web_events"}
    assert requests == {
        ("web_events", "2022-12-31"): (1, 0), ("web_events", "2023-01-01"): (1, 1), ("web_events", "2023-01-02"): (2, 2),
        ("web_events", "2023-01-05"): (1, 0), ("web_events", "2023-02-02"): (1, 0), ("web_events", "quarantine"): (2, 2)}
    assert report["users_cumulated", "2023-01-01"] == (1, 0) and report["users_cumulated", "2023-02-03"] == (2, 2)
    assert report["user_devices_cumulated", "2023-02-03"] == (3, 3)
    assert report["array_metrics", "2023-01-01"] == (2, 2) and report["array_metrics", "2023-02-01"] == (1, 0)
    assert Counter(name for name, _ in report)["users_cumulated"] == 34
    assert wh.users_cumulated.has_partition(date="2023-01-01") and wh.users_to_erase.read().isEmpty()

    # The same request and the same users under another name change nothing.
    day = files(wh, "users_cumulated", "date=2023-02-03")
    assert erase_users(wh, users, "first").count() == len(report)
    assert erase_users(wh, users, "second").isEmpty()
    assert files(wh, "users_cumulated", "date=2023-02-03") == day and content(wh) == after


def test_nobody_and_nothing_stored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert erase_users(wh, ids(spark, [7]), "a").isEmpty()
    assert erase_users(wh, ids(spark, []), "b").isEmpty()


def test_rows_that_stay_are_not_shuffled(spark, tmp_path, monkeypatch):
    wh = stored(spark, tmp_path / "all", REQUESTS)
    plans, write = {}, PartitionedTable.write_checked

    def seen(table, df):
        plans[table.path] = df._jdf.queryExecution().executedPlan().toString()
        write(table, df)

    monkeypatch.setattr(PartitionedTable, "write_checked", seen)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that are too large to be sent around
    try:
        erase_users(wh, ids(spark, GONE), "first")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for table in (wh.web_events.in_force(), wh.users_cumulated, wh.user_devices_cumulated, wh.array_metrics):
        assert "SortMergeJoin" not in plans[table.path] and "hashpartitioning" not in plans[table.path]
