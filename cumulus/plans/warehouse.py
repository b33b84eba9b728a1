"""The stored model tables of one warehouse folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources import schemas as S
from cumulus.tables import AppendTable, PartitionedTable, TableSet, VersionedTable, list_dirs, path_exists, touch


class Warehouse:
    """Names, layouts and keys of every stored table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _p(self, name: str) -> str:
        return f"{self.root}/{name}"

    # cumulative dimensions
    @property
    def actors(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("actors"), S.ACTORS, ["current_year"],
                                ["actorid", "current_year"])

    @property
    def actors_history_scd(self) -> VersionedTable:
        return VersionedTable(self.spark, self._p("actors_history_scd"), S.ACTORS_HISTORY_SCD,
                              ["actorid", "start_year"])

    # activity date lists
    @property
    def users_cumulated(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("users_cumulated"), S.USERS_CUMULATED,
                                ["date"], ["user_id", "date"])

    @property
    def user_devices_cumulated(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("user_devices_cumulated"),
                                S.USER_DEVICES_CUMULATED, ["date"],
                                ["user_id", "browser_type", "date"])

    @property
    def user_device_types_cumulated(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("user_device_types_cumulated"),
                                S.USER_DEVICE_TYPES_CUMULATED, ["date"],
                                ["user_id", "device_type", "date"])

    @property
    def host_activity_datelist(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("host_activity_datelist"),
                                S.HOST_ACTIVITY_DATELIST, ["date"], ["host", "date"])

    # reduced facts
    @property
    def array_metrics(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("array_metrics"), S.USER_ARRAY_METRICS,
                                ["month_start", "metric_name"],
                                ["user_id", "month_start", "metric_name"])

    @property
    def host_activity_reduced(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("host_activity_reduced"),
                                S.HOST_ACTIVITY_REDUCED, ["month_start", "metric_name"],
                                ["host", "month_start", "metric_name"])

    # corrections by late requests: hits of a day before and after each batch
    def late_hits(self, key: str) -> PartitionedTable:
        """Corrected daily hits per ``user_id`` or ``host``, by batch."""
        schema = {"user_id": S.LATE_USER_HITS, "host": S.LATE_HOST_HITS}[key]
        return PartitionedTable(self.spark, self._p(f"late_hits_by_{key}"), schema, ["batch"], ["batch", key, "day"])

    @property
    def late_runs(self) -> PartitionedTable:
        """Runs of the actor history that late credits removed or added, by batch."""
        return PartitionedTable(self.spark, self._p("late_runs"), S.LATE_RUNS, ["batch"],
                                ["batch", "actorid", "start_year", "change"])

    # erasure: users to be removed, and what each request removed
    @property
    def users_to_erase(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("users_to_erase"), S.USERS_TO_ERASE, ["request"],
                                ["request", "user_id"])

    @property
    def erasures(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("erasures"), S.ERASURES, ["request"],
                                ["request", "table_name", "part"])

    # visitors by day
    @property
    def user_numbers(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("user_numbers"), S.USER_NUMBERS, ["first_day"], ["user_id"])

    @property
    def daily_visitors(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self._p("daily_visitors"), S.DAILY_VISITORS, ["day"],
                                ["host", "bucket", "day"])

    @property
    def host_audiences(self) -> VersionedTable:
        return VersionedTable(self.spark, self._p("host_audiences"), S.HOST_AUDIENCES, ["host"])

    # facts, loads and graph
    @property
    def league(self) -> TableSet:
        """Fact table, graph and quarantined lines of one state of the league."""
        return TableSet(self.spark, self._p("league"), {
            "fct_game_details": (
                S.FCT_GAME_DETAILS, ["dim_game_id", "dim_team_id", "dim_player_id"], ["dim_season"]),
            "vertices": (S.VERTICES, ["identifier", "type"], ["type"]),
            "edges": (S.EDGES, S.EDGE_KEY, ["edge_type"]),
            "orphan_game_details": (S.GAME_DETAILS, [], []),
        })

    @property
    def fct_game_details(self) -> VersionedTable:
        return VersionedTable(self.spark, self._p("fct_game_details"), S.FCT_GAME_DETAILS,
                              ["dim_game_id", "dim_team_id", "dim_player_id"], ["dim_season"])

    @property
    def vertices(self) -> AppendTable:
        return AppendTable(self.spark, self._p("vertices"), S.VERTICES)

    @property
    def edges(self) -> AppendTable:
        return AppendTable(self.spark, self._p("edges"), S.EDGES)

    @property
    def web_events(self) -> VersionedTable:
        return VersionedTable(self.spark, self._p("web_events_typed"), S.TYPED_WEB_EVENTS, partition_by=["event_date"])

    @property
    def unreadable_web_events(self) -> VersionedTable:
        return self.quarantine("web_events", S.UNREADABLE_WEB_EVENTS)

    def versioned(self, name: str, schema, keys=(), partition_by=()) -> VersionedTable:
        return VersionedTable(self.spark, self._p(name), schema, keys, partition_by)

    def quarantine(self, name: str, schema) -> VersionedTable:
        return VersionedTable(self.spark, self._p(f"quarantine/{name}"), schema)

    # run log of restartable entry points
    def step_done(self, run: str, key: str, step: str) -> bool:
        return path_exists(self.spark, f"{self._p('_runs')}/{run}/{key}/{step}")

    def keys_run(self, run: str) -> list[str]:
        """Keys under which a run has finished at least one step."""
        return list_dirs(self.spark, f"{self._p('_runs')}/{run}")

    def mark_step(self, run: str, key: str, step: str) -> None:
        touch(self.spark, f"{self._p('_runs')}/{run}/{key}/{step}")


def dates_present(table: PartitionedTable) -> list[dt.date]:
    return sorted(dt.date.fromisoformat(v) for v in table.partition_values())


def years_present(table: PartitionedTable) -> list[int]:
    return sorted(int(v) for v in table.partition_values())


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_date_partition(table: PartitionedTable, day: dt.date) -> DataFrame:
    return table.read_partition(**{table.partition_by[0]: day.isoformat()})


def first_value(df: DataFrame, col: str):
    row = df.agg(F.min(col)).first()
    return row[0] if row else None
