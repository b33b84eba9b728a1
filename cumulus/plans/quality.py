"""Typed loads with quarantine, and source data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cumulus.functions.time import local_timestamp
from cumulus.operators.checks import domain_violations as domain_check
from cumulus.operators.checks import key_violations as key_check
from cumulus.operators.checks import minimal_keys, null_profile
from cumulus.operators.facts import line_issue
from cumulus.plans.actors import credits, snapshots
from cumulus.plans.warehouse import Warehouse
from cumulus.session import new_run_dir
from cumulus.sources.readers import read_source
from cumulus.sources.schemas import (
    ACTOR_FILMS,
    BOX_SCORE_COUNTS,
    GAME_DETAILS,
    GAMES,
    QUALITY_CLASSES,
    SOURCES,
    START_POSITIONS,
)

DECLARED_KEYS = {
    "teams": ["team_id"],
    "games": ["game_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "actor_films": ["actorid", "filmid"],
    "devices": ["device_id", "browser_type"],
}
#: Columns that measure something and so never belong to a key.
MEASURES = {
    "actor_films": ["votes", "rating"],
    "games": ["pts_home", "pts_away", "home_team_wins"],
    "game_details": ["min", *BOX_SCORE_COUNTS],
}


def _warehouse(spark: SparkSession, name: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, name))


def _with_reason(base: StructType, name: str = "reason") -> StructType:
    return StructType([*base.fields, StructField(name, StringType())])


def split_by_reason(df: DataFrame, reason) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason`` column)."""
    tagged = df.withColumn("_reason", reason)
    ok = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return ok, bad


def web_events_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Typed requests partitioned by event date; unreadable times quarantined.

    A rerun commits a new version of both tables, so it replaces, never appends.
    """
    wh = _warehouse(spark, "web_events_load", warehouse)
    raw = read_source(spark, folder, "web_events")
    ts = local_timestamp("event_time")
    reason = F.when(F.col("event_time").isNull(), F.lit("null_event_time")).when(
        ts.isNull(), F.lit("unparseable_event_time"))
    ok, bad = split_by_reason(raw, reason)
    typed = ok.select(
        "url", "referrer", "user_id", "device_id", "host",
        local_timestamp("event_time").alias("event_time"),
        local_timestamp("event_time").cast("date").alias("event_date"),
    )
    wh.unreadable_web_events.replace(bad)
    wh.web_events.replace(typed)
    return wh.web_events.read()


def game_details_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Every line with ``issue``: the first failing consistency rule, else NULL."""
    wh = _warehouse(spark, "game_details_load", warehouse)
    d = read_source(spark, folder, "game_details")
    c = {k: F.col(f"`{k}`") for k in BOX_SCORE_COUNTS}
    negative = F.lit(False)
    for k in BOX_SCORE_COUNTS:
        if k != "plus_minus":
            negative = negative | F.coalesce(c[k] < 0, F.lit(False))
    issue = line_issue([
        ("negative", negative),
        ("fgm_gt_fga", c["fgm"] > c["fga"]),
        ("fg3m_gt_fg3a", c["fg3m"] > c["fg3a"]),
        ("ftm_gt_fta", c["ftm"] > c["fta"]),
        ("fg3m_gt_fgm", c["fg3m"] > c["fgm"]),
        ("reb_sum", c["reb"] != c["oreb"] + c["dreb"]),
        ("pts_sum", c["pts"] != 2 * c["fgm"] + c["fg3m"] + c["ftm"]),
    ])
    out = d.withColumn("issue", issue)
    result_schema = _with_reason(GAME_DETAILS, "issue")
    wh.quarantine("game_details", result_schema).replace(out.where(F.col("issue").isNotNull()))
    table = wh.versioned("game_details_typed", result_schema)
    table.replace(out)
    return table.read()


def actor_films_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Credits with ids, year and sane rating and votes; the rest quarantined."""
    wh = _warehouse(spark, "actor_films_load", warehouse)
    a = read_source(spark, folder, "actor_films")
    reason = (
        F.when(F.col("actorid").isNull(), F.lit("null_actorid"))
        .when(F.col("filmid").isNull(), F.lit("null_filmid"))
        .when(F.col("year").isNull(), F.lit("null_year"))
        .when(F.col("rating").isNotNull() & ((F.col("rating") < 0) | (F.col("rating") > 10)),
              F.lit("rating_out_of_range"))
        .when(F.col("votes") < 0, F.lit("negative_votes"))
    )
    ok, bad = split_by_reason(a, reason)
    wh.quarantine("actor_films", _with_reason(ACTOR_FILMS)).replace(bad)
    table = wh.versioned("actor_films_typed", ACTOR_FILMS)
    table.replace(ok)
    return table.read()


def games_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Games whose result agrees with their score; the rest quarantined."""
    wh = _warehouse(spark, "games_load", warehouse)
    g = read_source(spark, folder, "games")
    w, h, v = F.col("home_team_wins"), F.col("pts_home"), F.col("pts_away")
    known = w.isNotNull() & h.isNotNull() & v.isNotNull()
    reason = (
        F.when(F.col("home_team_id") == F.col("visitor_team_id"), F.lit("same_teams"))
        .when(w.isNotNull() & ~w.isin(0, 1), F.lit("bad_result_code"))
        .when(known & (w == 1) & (h <= v), F.lit("home_win_not_ahead"))
        .when(known & (w == 0) & (h >= v), F.lit("home_loss_not_behind"))
    )
    ok, bad = split_by_reason(g, reason)
    wh.quarantine("games", _with_reason(GAMES)).replace(bad)
    table = wh.versioned("games_typed", GAMES, keys=["game_id"])
    table.replace(ok)
    return table.read()


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or partly NULL declared keys of the source tables."""
    out = None
    for name, keys in DECLARED_KEYS.items():
        part = key_check(read_source(spark, folder, name), keys, name)
        out = part if out is None else out.unionByName(part)
    return out


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the allowed sets of the enumerated columns."""
    parts = [
        domain_check(read_source(spark, folder, "game_details"), "start_position",
                     START_POSITIONS, "game_details"),
        domain_check(read_source(spark, folder, "games"), "home_team_wins", [0, 1], "games"),
        domain_check(snapshots(credits(spark, folder)), "quality_class", QUALITY_CLASSES,
                     "actors"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULL count and distinct values of every source column."""
    out = None
    for name in SOURCES:
        part = null_profile(read_source(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every minimal set of columns that identifies the rows of a source table.

    Measures are not searched.  Rows that are equal in all searched columns
    count as one, so copies of a row do not hide a key.
    """
    found = []
    for name, schema in SOURCES.items():
        columns = [c for c in schema.names if c not in MEASURES.get(name, [])]
        for key in minimal_keys(read_source(spark, folder, name), columns):
            found.append((name, ",".join(key), len(key)))
    return spark.createDataFrame(found, "table_name string, key_columns string, num_columns int")
