"""Correcting stored tables with requests and credits that arrive after their period was processed.

Only what late rows touch is written again: date-list snapshots that lack one
of their days, months of hit arrays that hold one of their days, and yearly
snapshots from an actor's first late credit on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.time import event_day
from cumulus.operators.activity import active_days_per_key, insert_days
from cumulus.operators.metrics import set_array_slots
from cumulus.operators.dimensions import scd2_history
from cumulus.plans import actors as A
from cumulus.plans import web as W
from cumulus.plans.warehouse import Warehouse, read_date_partition
from cumulus.tables import PartitionedTable

RUN, CREDITS_RUN = "late_requests", "late_credits"
MOST_AT_HAND = 2_000_000


def store_activity(wh: Warehouse, events: DataFrame, devices: DataFrame, through: dt.date) -> None:
    """Store user, user-browser and host date lists and both hit arrays through a day."""
    events = _in_history(events, through)
    for kind in ("user", "user_browser", "host"):
        keys, list_col, name = W.DATELISTS[kind]
        W.datelist_backfill_job(getattr(wh, name), W.activity_rows(kind, events, devices), keys, list_col, through)
    for kind in ("user", "host"):
        keys, metric, name, daily = W.METRICS[kind]
        W.metric_array_backfill_job(getattr(wh, name), daily(events), keys, metric, through)


def _in_history(events: DataFrame, through: dt.date) -> DataFrame:
    return events.withColumn("day", event_day("event_time")).where(F.col("day").between(W.HISTORY_START, through))


def fingerprint(rows: DataFrame) -> str:
    """Name of a batch that depends on its rows only, not on their order."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns]
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cells).cast("decimal(38,0)"))).first()
    return f"{n}-{int(total or 0) % 2**64:016x}"


def at_hand(listed: DataFrame) -> bool:
    """Whether ``listed`` has so few rows that every executor can hold them all."""
    return listed.count() <= MOST_AT_HAND


def _start(wh: Warehouse, run: str, batch: str) -> None:
    """Note the batch as begun, unless another one was left unfinished."""
    for other in wh.keys_run(run):
        if other != batch and not wh.step_done(run, other, "finished"):
            raise RuntimeError(f"late batch {other} has to be finished first")
    wh.mark_step(run, batch, "started")


def correct_datelist(
    table: PartitionedTable, late: DataFrame, keys: list[str], list_col: str, through: dt.date
) -> list[dt.date]:
    """Put late ``(keys, day)`` rows into all stored snapshots from their day on.

    Returns the dates written again, those whose snapshot lacked a day.  Snapshot
    ``through`` holds all days of the earlier ones, so with the late days it
    gives each of them.  Lists only ever grow, so a snapshot is complete once it
    holds as many days as it should; that is asked of every snapshot, which also
    completes a correction that stopped between two dates.
    """
    due = active_days_per_key(late, keys, through).select(*keys, F.col("_days").alias("_late"), F.lit(through).alias("date"))
    newest = insert_days(read_date_partition(table, through), due, keys, list_col)
    with W.kept(newest.select(*keys, F.col(list_col).alias("_days"), F.array_min(list_col).alias("_first"))) as per_key:
        added = dict(per_key.select(F.explode("_days").alias("day")).groupBy("day").count().collect())
        stored = dict(table.read().groupBy("date").agg(F.sum(F.size(list_col))).collect())
        dates = [d for d in _days(min(added, default=None), through)
                 if stored.get(d, 0) < sum(n for day, n in added.items() if day <= d)]
        if dates:
            W.write_snapshots(table, per_key, keys, list_col, dates)
    return dates


def _days(first: dt.date | None, last: dt.date) -> list[dt.date]:
    return [] if first is None else [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def plan_hits(
    wh: Warehouse, kind: str, late: DataFrame, earlier: DataFrame, batch: str
) -> None:
    """Store what each late day's hits were and will be, before any array is changed.

    The arrays are later set to these numbers, so a stop in between never
    counts a request twice.  An earlier request that repeats a late one is
    taken into account: the change is the difference that the late rows make
    to the count of all requests with the same user, device and time.
    """
    keys, metric, name, daily = W.METRICS[kind]
    table = wh.late_hits(keys[0])
    if table.has_partition(batch=batch):
        return
    same = ["user_id", "device_id", "event_time"]
    of_late = late.select(*[F.col(c).alias(f"_{c}") for c in same]).distinct()
    repeated = earlier.join(of_late, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same], "left_semi")
    now, then = daily(repeated.unionByName(late)), daily(repeated).withColumnRenamed("value", "_then")
    more = now.join(then, [*keys, "day"], "full").select(
        *keys, "day", (F.coalesce("value", F.lit(0)) - F.coalesce("_then", F.lit(0))).alias("more"))
    arrays = getattr(wh, name).read().where(F.col("metric_name") == metric)
    month = F.trunc("day", "month").alias("month_start")
    before = F.coalesce(F.try_element_at("metric_array", F.dayofmonth("day")), F.lit(0)).cast("bigint")
    table.write(
        more.withColumn("month_start", month).join(arrays, [*keys, "month_start"], "left")
        .select(*keys, "day", before.alias("hits_before"), (before + F.col("more")).alias("hits_after"), F.lit(batch).alias("batch")),
        periods=[{"batch": batch}])


def correct_arrays(wh: Warehouse, kind: str, batch: str) -> list[dt.date]:
    """Set the planned hits of a batch in the stored arrays; returns the months written again."""
    keys, metric, name, _ = W.METRICS[kind]
    changed = wh.late_hits(keys[0]).read_partition(batch=batch).where("hits_before != hits_after")
    months = sorted(r[0] for r in changed.select(F.trunc("day", "month")).distinct().collect())
    if months:
        table = getattr(wh, name)
        arrays = table.read().where((F.col("metric_name") == metric) & F.col("month_start").isin(months))
        table.write(set_array_slots(arrays, changed, keys, metric, value="hits_after"))
    return months


def apply_late_requests(
    wh: Warehouse, late: DataFrame, earlier: DataFrame, devices: DataFrame, through: dt.date = W.SPAN_END
) -> DataFrame:
    """Correct all stored date lists and hit arrays with a batch of late requests.

    ``earlier`` holds the requests that the tables were built from; only those
    that repeat a late one are used.  Afterwards every table equals its backfill
    over all requests through ``through``.  A batch is known by its rows: given
    again, it changes nothing, and after a stop it resumes where it was.  While
    one batch is unfinished no other is taken.

    Returns ``(user_id, day, hits_before, hits_after, newly_active)``, one row
    per user and day with late requests.
    """
    batch = fingerprint(late)
    if not wh.step_done(RUN, batch, "finished"):
        _start(wh, RUN, batch)
        rows, before = _in_history(late, through), _in_history(earlier, through)
        for kind in ("user", "host"):
            plan_hits(wh, kind, rows, before, batch)
        for kind, (keys, list_col, name) in W.DATELISTS.items():
            table = getattr(wh, name)
            if table.has_partition(date=through):
                correct_datelist(table, W.activity_rows(kind, rows, devices), keys, list_col, through)
        for kind in ("user", "host"):
            correct_arrays(wh, kind, batch)
        wh.mark_step(RUN, batch, "finished")
    return wh.late_hits("user_id").read_partition(batch=batch).select(
        "user_id", "day", "hits_before", "hits_after", (F.col("hits_before") == 0).alias("newly_active"))


def store_actors(wh: Warehouse, credits: DataFrame, through: int = A.LAST_YEAR, history_through: int = A.SCD_CUTOFF) -> None:
    """Store the yearly actor snapshots and the type-2 history of the given credits."""
    A.backfill_job(wh.actors, credits, through)
    A.history_job(wh.actors_history_scd, A.snapshots(credits, history_through), history_through)


def correct_snapshots(table: PartitionedTable, rebuilt: DataFrame, first_late: DataFrame) -> list[int]:
    """Replace the snapshots of actors with late credits from their first late year on.

    ``first_late`` holds ``(actorid, first_year)``.  Returns the years written
    again, those in which the rebuilt rows differ from the stored ones; so a
    correction that stopped is completed, and a finished one writes nothing.
    Rows are compared by the sum of their hashes per year, which moves none.
    """
    first_late = F.broadcast(first_late) if at_hand(first_late) else first_late
    due = rebuilt.join(first_late, "actorid").where("current_year >= first_year").select(rebuilt.columns)
    stored = table.read().join(first_late, "actorid", "left")
    late = F.coalesce(F.col("current_year") >= F.col("first_year"), F.lit(False))
    new, old = _sums_by_year(due), _sums_by_year(stored.where(late).select(rebuilt.columns))
    years = sorted(y for y in new if new[y] != old.get(y))
    if years:
        of = F.col("current_year").isin(years)
        table.write(stored.where(of & ~late).select(rebuilt.columns).unionByName(due.where(of)))
    return years


def _sums_by_year(snapshots: DataFrame) -> dict[int, tuple]:
    """Rows and the sum of their hashes per year."""
    whole = F.xxhash64(F.to_json(F.struct(*sorted(snapshots.columns)))).cast("decimal(38,0)")
    found = snapshots.groupBy("current_year").agg(F.count(F.lit(1)).alias("n"), F.sum(whole).alias("total"))
    return {r.current_year: (r.n, r.total) for r in found.collect()}


def apply_late_credits(
    wh: Warehouse, late: DataFrame, earlier: DataFrame, through: int = A.LAST_YEAR, history_through: int = A.SCD_CUTOFF
) -> DataFrame:
    """Correct the stored actor snapshots and type-2 history with a batch of late film credits.

    ``earlier`` holds the credits that the tables were built from; only those
    of actors with late credits are used.  Afterwards both tables equal their
    backfills over all credits.  Credits without an actor id or year, or after
    ``through``, change nothing.  A batch given again changes nothing, and after
    a stop it resumes where it was.

    Returns the runs of the history that are no more (``change`` = ``removed``)
    or are new (``added``).  They are stored before the history is replaced.
    """
    batch = fingerprint(late)
    if not wh.step_done(CREDITS_RUN, batch, "finished"):
        _start(wh, CREDITS_RUN, batch)
        first_late = late.where((F.col("year") <= through) & F.col("actorid").isNotNull()).groupBy("actorid").agg(
            F.min("year").alias("first_year"))
        whole = earlier.unionByName(late).join(first_late.select("actorid"), "actorid", "left_semi")
        correct_snapshots(wh.actors, A.snapshots(whole, through), first_late)
        if not wh.step_done(CREDITS_RUN, batch, "history"):
            history = wh.actors_history_scd.read()
            runs = scd2_history(A.snapshots(whole, history_through), "actorid", "current_year", A.TRACKED, history_through)
            _plan_runs(wh, history.join(first_late, "actorid", "left_semi"), runs, batch)
            wh.actors_history_scd.replace(history.join(first_late, "actorid", "left_anti").unionByName(runs))
            wh.mark_step(CREDITS_RUN, batch, "history")
        wh.mark_step(CREDITS_RUN, batch, "finished")
    return wh.late_runs.read_partition(batch=batch).drop("batch")


def _plan_runs(wh: Warehouse, old: DataFrame, new: DataFrame, batch: str) -> None:
    """Store which runs a batch removes and adds, unless that was done before a stop."""
    if wh.late_runs.has_partition(batch=batch):
        return
    columns = ["actorid", "start_year", "end_year", "quality_class", "is_active"]
    old, new = old.select(columns), new.select(columns)
    changes = old.subtract(new).withColumn("change", F.lit("removed")).unionByName(
        new.subtract(old).withColumn("change", F.lit("added")))
    wh.late_runs.write(changes.withColumn("batch", F.lit(batch)), periods=[{"batch": batch}])
