"""Streams over several files, with late rows and a restart, equal the batch jobs.

The sf0.01 requests are stored in arrival order (a few rows arrive up to two
days after later-timed ones), so splitting the file keeps that order across
micro-batches.
"""

import shutil

import pyarrow.parquet as pq

from compare import rows_of_spark
from cumulus.plans import games, web
from cumulus.streaming import web_streams as S


def split_source(source, folder, parts=3):
    """Copy web_events into ``parts`` files in arrival order; the later files
    also carry rows whose event times are older than rows already sent."""
    table = pq.read_table(f"{source}/web_events.parquet")
    n = table.num_rows
    step = n // parts
    for i in range(parts):
        chunk = table.slice(i * step, n - i * step if i == parts - 1 else step)
        pq.write_table(chunk, f"{folder}/web_events-{i:03d}.parquet")
    pq.write_table(pq.read_table(f"{source}/devices.parquet"), f"{folder}/devices.parquet")


def staged(tmp_path, source):
    src = tmp_path / "src"
    src.mkdir()
    split_source(source, src)
    return str(src)


def test_dedup_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    src = staged(tmp_path, sf001)
    root = str(tmp_path / "run")
    first = tmp_path / "first"
    first.mkdir()
    # The first run sees only the first file; the restart picks up the rest.

    shutil.copy(f"{src}/web_events-000.parquet", first / "web_events-000.parquet")
    S.stream_web_events_dedup(spark, str(first), root=root, max_files_per_trigger=1)
    shutil.copy(f"{src}/web_events-001.parquet", first / "web_events-001.parquet")
    shutil.copy(f"{src}/web_events-002.parquet", first / "web_events-002.parquet")
    out = S.stream_web_events_dedup(spark, str(first), root=root, max_files_per_trigger=1)
    keys = ["user_id", "device_id", "event_time"]
    batch = games.web_events_dedup(spark, sf001)
    assert rows_of_spark(out.select(*keys)) == rows_of_spark(batch.select(*keys))


def test_host_hits_stream_equals_batch(spark, sf001, tmp_path):
    src = staged(tmp_path, sf001)
    out = S.stream_host_daily_hits(spark, src, root=str(tmp_path / "r"), max_files_per_trigger=1)
    batch = web.host_daily_visitors(spark, sf001).select("host", "day", "hits")
    assert rows_of_spark(out) == rows_of_spark(batch)


def test_user_datelist_stream_equals_batch(spark, sf001, tmp_path):
    src = staged(tmp_path, sf001)
    out = S.stream_user_datelist(spark, src, root=str(tmp_path / "r"), max_files_per_trigger=1)
    batch = web.user_datelist_backfill(spark, sf001, latest_only=True)
    assert rows_of_spark(out) == rows_of_spark(batch)


def test_user_metric_array_stream_equals_batch(spark, sf001, tmp_path):
    src = staged(tmp_path, sf001)
    out = S.stream_user_metric_array(spark, src, root=str(tmp_path / "r"),
                                     max_files_per_trigger=1)
    batch = web.metric_arrays(spark, sf001, "user")
    assert rows_of_spark(out) == rows_of_spark(batch)


def test_hourly_users_stream_counts_every_row(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    src = staged(tmp_path, sf001)
    out = S.stream_hourly_active_users(spark, src, root=str(tmp_path / "r"),
                                       max_files_per_trigger=1)
    ev = web.events_with_day(spark, sf001).where("user_id IS NOT NULL AND day IS NOT NULL")
    assert out.agg(F.sum("hits")).first()[0] == ev.count()
