"""Erasing users who ask for it from the stored tables.

Only partitions that hold rows of these users are written again.  Anonymous
requests stay, and a period that loses all its rows stays as an empty one, so
the next daily step still finds it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.plans.late import at_hand, fingerprint
from cumulus.plans.warehouse import Warehouse, empty
from cumulus.tables import PartitionedTable

RUN = "erasure"


def user_tables(wh: Warehouse) -> dict[str, PartitionedTable]:
    """Every partitioned table with rows by ``user_id`` that an erasure covers."""
    tables = {
        "users_cumulated": wh.users_cumulated,
        "user_devices_cumulated": wh.user_devices_cumulated,
        "user_device_types_cumulated": wh.user_device_types_cumulated,
        "array_metrics": wh.array_metrics,
        "late_hits_by_user_id": wh.late_hits("user_id"),
    }
    requests = wh.web_events.in_force()
    return tables if requests is None else {"web_events": requests} | tables


def marked(rows: DataFrame, users: DataFrame, few: bool) -> DataFrame:
    """``rows`` with ``_erased``, true for those of ``users``; with ``few`` users they stay where they are."""
    users = users.withColumn("_erased", F.lit(True))
    return rows.join(F.broadcast(users) if few else users, "user_id", "left").withColumn(
        "_erased", F.coalesce("_erased", F.lit(False)))


def rows_by_part(rows: DataFrame, part, users: DataFrame, few: bool) -> DataFrame:
    """``(part, rows_erased, rows_left)`` of the parts that hold rows of ``users``.

    For a join that shuffles, rows are counted by user first, so a user or the
    anonymous requests with a large share of a table reach it as one row per part.
    """
    rows = rows.select(part.cast("string").alias("part"), "user_id", F.lit(1).cast("bigint").alias("n"))
    if not few:
        rows = rows.groupBy("part", "user_id").agg(F.sum("n").alias("n"))
    erased = F.when(F.col("_erased"), F.col("n")).otherwise(0)
    return marked(rows, users, few).groupBy("part").agg(
        F.sum(erased).alias("rows_erased"), F.sum(F.col("n") - erased).alias("rows_left")).where("rows_erased > 0")


def report(wh: Warehouse, users: DataFrame, few: bool) -> DataFrame:
    """What erasing ``users`` removes from and leaves in each stored part."""
    parts = [rows_by_part(t.read(), F.col(t.partition_by[0]), users, few).withColumn("table_name", F.lit(name))
             for name, t in user_tables(wh).items()]
    if wh.unreadable_web_events.exists():
        parts.append(rows_by_part(wh.unreadable_web_events.read(), F.lit("quarantine"), users, few)
                     .withColumn("table_name", F.lit("web_events")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erase_from(table: PartitionedTable, users: DataFrame, few: bool) -> None:
    """Write the partitions that hold rows of ``users`` again without them.

    Keys still hold when rows are left out.  With ``few`` users the other rows
    stay in the order of their files, so they are written without a shuffle.
    """
    by = table.partition_by
    found = marked(table.read().select("user_id", *by), users, few).groupBy(*by).agg(
        F.bool_or("_erased").alias("_some"), F.bool_and("_erased").alias("_all")).where("_some").collect()
    parts = [({c: r[c] for c in by}, r["_all"]) for r in found]
    if not parts:
        return
    of = reduce(or_, [reduce(and_, [F.col(c) == F.lit(v) for c, v in p.items()]) for p, _ in parts])
    left = marked(table.read().where(of), users, few).where("not _erased")
    if few:
        table.write(left, periods=[p for p, gone in parts if gone], checked=True)
    else:
        table.write(left, periods=[p for p, _ in parts])


def erase_users(wh: Warehouse, users: DataFrame, request: str) -> DataFrame:
    """Erase the ``user_id`` values of ``users`` from all stored tables.

    Covered are the typed requests and their quarantine, the date lists, the
    hit arrays and the record of late corrections.  Each then equals the
    table built from all other requests.  Null and unknown ids erase nothing.

    ``request`` names the erasure (letters, digits and hyphens).  What it
    removes is recorded before the first table changes, so after a stop the
    same call resumes and reports the same.  Once finished it changes nothing;
    users who come back are erased under a new name.  A name used for other
    users is an error, so take ``users`` from a source that the erasure leaves
    alone.

    Two kinds of copies are outside its reach.  Versions of the typed requests
    and their quarantine that are no longer in force stay in the folders that
    ``superseded()`` lists, until the storage's own retention removes them.
    Visitor bitmaps and sketches hold numbers and hashes instead of ids; store
    them again from the requests that are left.

    Returns ``(table_name, part, rows_erased, rows_left)`` for each part that
    lost rows.
    """
    users = users.where("user_id is not null").select("user_id").distinct()
    same_users = f"users-{fingerprint(users)}"
    period = {"request": request}
    if not wh.step_done(RUN, request, "planned"):
        wh.users_to_erase.write(users.withColumn("request", F.lit(request)), periods=[period])
        listed = wh.users_to_erase.read_partition(**period).select("user_id")
        planned = report(wh, listed, at_hand(listed))
        wh.erasures.write(planned.withColumn("request", F.lit(request)), periods=[period])
        wh.mark_step(RUN, request, same_users)
        wh.mark_step(RUN, request, "planned")
    elif not wh.step_done(RUN, request, same_users):
        raise ValueError(f"erasure {request} was started for other users")
    if not wh.step_done(RUN, request, "finished"):
        listed = wh.users_to_erase.read_partition(**period).select("user_id")
        few = at_hand(listed)
        for table in user_tables(wh).values():
            erase_from(table, listed, few)
        unreadable = wh.unreadable_web_events
        if unreadable.exists() and not unreadable.read().join(listed, "user_id", "left_semi").isEmpty():
            unreadable.replace(unreadable.read().join(listed, "user_id", "left_anti"))
        if not report(wh, listed, few).isEmpty():
            raise RuntimeError(f"erasure {request}: rows of these users were written meanwhile; run it again")
        wh.users_to_erase.write(empty(wh.spark, wh.users_to_erase.schema), periods=[period])
        wh.mark_step(RUN, request, "finished")
    return wh.erasures.read_partition(**period).drop("request")
