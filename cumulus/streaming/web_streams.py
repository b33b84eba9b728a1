"""Structured Streaming versions of the web-event models.

Every job reads ``web_events`` as a file stream with the declared schema,
derives the local event time, and keeps its state (deduplication keys or
windowed counts) under a watermark of ``LATE_DELAY`` so rows arriving up to
three days after later-timed rows are still counted.  Sinks are updated in
``foreachBatch`` with idempotent upserts: a replayed micro-batch rewrites the
same values, and the checkpoint makes a restart resume after the last
committed batch, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.time import local_timestamp, wall_clock_instant
from cumulus.operators.metrics import backfill_metric_array
from cumulus.plans.web import HISTORY_START, SPAN_END, USER_HITS
from cumulus.session import new_run_dir
from cumulus.sources.readers import stream_source
from cumulus.sources.schemas import (
    BIGINT, DATE, ID, STRING, TS_NTZ, WEB_EVENTS, schema,
)
from cumulus.tables import PartitionedTable, path_exists

# Rows up to three days late must count; one more day of state is margin.
LATE_DELAY = "4 days"

log = logging.getLogger(__name__)


@dataclass
class StreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"


def _paths(spark: SparkSession, name: str, root: str | None) -> StreamPaths:
    return StreamPaths((root or new_run_dir(spark, name)).rstrip("/"))


def timed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 late: str = LATE_DELAY) -> DataFrame:
    """The request stream with ``ts_ntz``, ``day`` and ``ts``; rows up to ``late`` behind still count."""
    s = stream_source(spark, folder, "web_events", max_files_per_trigger)
    ts_ntz = local_timestamp("event_time")
    return s.select(
        "*",
        ts_ntz.alias("ts_ntz"),
        ts_ntz.cast("date").alias("day"),
        wall_clock_instant(ts_ntz).alias("ts"),
    ).withWatermark("ts", late)


def _run(writer, checkpoint: str) -> None:
    """Process all files that are there; warns of rows that came too late to count."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    lost = sum(o.numRowsDroppedByWatermark for p in q.recentProgress for o in p.stateOperators)
    if lost:
        log.warning("%d rows came later than the watermark allows and were not counted", lost)


def upsert_partitions(table: PartitionedTable, updates: DataFrame, keys: list[str],
                      merge=None) -> None:
    """Replace the rows of ``keys`` in ``updates`` within the partitions they touch.

    ``merge(old, new)`` combines a stored row with its update (both present);
    by default the update wins.  Only touched partitions are read and
    rewritten; the set of touched partitions is small by construction
    (months, days or hash buckets).  ``updates`` is used twice (to find the
    touched partitions, then to write them), so it is persisted for the call
    instead of running the micro-batch plan again.
    """
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _upsert(table, updates, keys, merge)
    finally:
        updates.unpersist()


def _upsert(table: PartitionedTable, updates: DataFrame, keys: list[str], merge) -> None:
    parts = [r.asDict() for r in updates.select(*table.partition_by).distinct().collect()]
    existing = None
    for p in parts:
        vals = {k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in p.items()}
        if table.has_partition(**vals):
            df = table.read_partition(**vals)
            existing = df if existing is None else existing.unionByName(df)
    cols = [f.name for f in table.schema.fields]
    if existing is None:
        table.write(updates.select(*cols))
        return
    if merge is None:
        kept = existing.join(updates.select(*keys), keys, "left_anti")
        table.write(kept.unionByName(updates.select(*cols)))
    else:
        table.write(merge(existing, updates).select(*cols))


# -- deduplication ------------------------------------------------------------
def stream_web_events_dedup(spark: SparkSession, folder: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new distinct (user, device, event time text) once to a sink.

    Rows with an unreadable time have no event time, so their keys stay in
    state for good; all others leave the state once the watermark passes.
    """
    p = _paths(spark, "stream_web_events_dedup", root)
    s = timed_stream(spark, folder, max_files_per_trigger)
    uniq = s.dropDuplicates(["user_id", "device_id", "event_time", "ts"])
    out = uniq.select(*[f.name for f in WEB_EVENTS.fields])
    _run(out.writeStream.format("parquet").option("path", p.sink).outputMode("append"),
         p.checkpoint)
    if not path_exists(spark, p.sink):
        return spark.createDataFrame([], WEB_EVENTS)
    return spark.read.schema(WEB_EVENTS).parquet(p.sink)


# -- host daily hits ------------------------------------------------------------
HOST_DAILY_HITS = schema(("host", STRING), ("day", DATE), ("hits", BIGINT))


def stream_host_daily_hits(spark: SparkSession, folder: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (host, day): deduplicated signed-in requests, upserted by key."""
    p = _paths(spark, "stream_host_daily_hits", root)
    sink = PartitionedTable(spark, p.sink, HOST_DAILY_HITS, ["day"], ["host", "day"])
    s = timed_stream(spark, folder, max_files_per_trigger).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    uniq = s.dropDuplicates(["user_id", "device_id", "event_time", "ts"])
    counts = uniq.groupBy("host", F.window("ts", "1 day")).agg(
        F.min("day").alias("day"), F.count(F.lit(1)).alias("hits"))

    def sink_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(sink, batch.select("host", "day", "hits"), ["host", "day"])

    _run(counts.writeStream.outputMode("update").foreachBatch(sink_batch), p.checkpoint)
    return sink.read()


# -- users' daily hits -----------------------------------------------------------
USER_DAY_HITS = schema(("user_id", ID), ("day", DATE), ("hits", BIGINT), ("batch", BIGINT))


def user_day_hits(spark: SparkSession, folder: str, name: str, root: str | None = None,
                  max_files_per_trigger: int | None = None, late: str = LATE_DELAY) -> DataFrame:
    """Hits per user and day of the whole stream; a null user stands for anonymous requests.

    Every micro-batch stores only the counts it has changed, in a folder of its
    own that a replay replaces.  Counts only grow, so the greatest one of a user
    and day is the newest.
    """
    p = _paths(spark, name, root)
    s = timed_stream(spark, folder, max_files_per_trigger, late).where(F.col("ts").isNotNull())
    daily = s.groupBy("user_id", F.window("ts", "1 day")).agg(
        F.min("day").alias("day"), F.count(F.lit(1)).alias("hits"))

    def sink_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", "day", "hits").write.mode("overwrite").parquet(f"{p.sink}/batch={batch_id}")

    _run(daily.writeStream.outputMode("update").foreachBatch(sink_batch), p.checkpoint)
    stored = PartitionedTable(spark, p.sink, USER_DAY_HITS, ["batch"]).read()
    return stored.groupBy("user_id", "day").agg(F.max("hits").alias("value"))


def stream_user_datelist(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's distinct active days within the history, newest first.

    ``date`` is the newest day of any request in the stream, anonymous ones
    included.
    """
    days = user_day_hits(spark, folder, "stream_user_datelist", root, max_files_per_trigger).where(
        F.col("day").between(HISTORY_START, SPAN_END))
    newest = days.agg(F.max("day").alias("date"))
    lists = days.where("user_id is not null").groupBy("user_id").agg(
        F.sort_array(F.collect_set("day"), asc=False).alias("dates_active"))
    return lists.join(F.broadcast(newest))  # one row


def stream_user_metric_array(spark: SparkSession, folder: str, root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per user and month: full-month arrays of daily hits."""
    days = user_day_hits(spark, folder, "stream_user_metric_array", root, max_files_per_trigger)
    return backfill_metric_array(days.where("user_id is not null"), ["user_id"], USER_HITS, SPAN_END)


# -- hourly active users ---------------------------------------------------------
HOURLY_USER_HITS = schema(
    ("host", STRING), ("hour_start", TS_NTZ), ("user_id", ID), ("hits", BIGINT), ("day", DATE),
)


def stream_hourly_active_users(spark: SparkSession, folder: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per host and clock hour: distinct signed-in users and their requests.

    The stream keeps per (host, hour, user) counts; the sink stores them by
    day, and the result folds them to one row per host and hour, so no
    growing user set is ever held in one state row.
    """
    p = _paths(spark, "stream_hourly_active_users", root)
    sink = PartitionedTable(spark, p.sink, HOURLY_USER_HITS, ["day"],
                            ["host", "hour_start", "user_id"])
    s = timed_stream(spark, folder, max_files_per_trigger).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    hour = F.make_timestamp_ntz(F.year("ts_ntz"), F.month("ts_ntz"), F.dayofmonth("ts_ntz"),
                                F.hour("ts_ntz"), F.lit(0), F.lit(0))
    per_user = s.groupBy("host", F.window("ts", "1 hour"), "user_id").agg(
        F.min(hour).alias("hour_start"), F.min("day").alias("day"),
        F.count(F.lit(1)).alias("hits"))

    def sink_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(sink, batch.select(*[f.name for f in HOURLY_USER_HITS.fields]),
                          ["host", "hour_start", "user_id"])

    _run(per_user.writeStream.outputMode("update").foreachBatch(sink_batch), p.checkpoint)
    return sink.read().groupBy("host", "hour_start").agg(
        F.count(F.lit(1)).alias("users"), F.sum("hits").cast("bigint").alias("hits"))
