"""Player career models: yearly cumulative season snapshots and scoring history.

The league counterpart of the actor models.  A snapshot row holds, for one
player and season, every season so far as a struct (games, games played,
points, points per game), the scoring class of the latest season with a
played game, whether the player had a line that season, and the seasons since
the last one with a line.  The type-2 history collapses the snapshots into
runs of equal (scoring_class, is_active).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.dimensions import (
    backfill_dimension,
    cumulate_dimension,
    period_rollup,
    scd2_history,
)
from cumulus.plans.games import player_season_stats

# Points per game, strict lower bounds of the scoring classes, best first;
# lower (or no played game yet) means 'bad'.
SCORING_BANDS = [("star", 20.0), ("good", 15.0), ("average", 10.0)]
SCORING_DEFAULT = "bad"
SEASON_FIELDS = ["season", "games", "played", "total_points", "points_per_game"]
TRACKED = ["scoring_class", "is_active"]

_SHAPE = dict(
    items_col="seasons",
    label_col="scoring_class",
    period_col="current_season",
    name_col="player_name",
    bands=SCORING_BANDS,
    default=SCORING_DEFAULT,
    since_active_col="seasons_since_active",
)


def season_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (player, season) with the season's totals."""
    return player_season_stats(spark, folder)


def season_snapshots(stats: DataFrame, through: int, since: int | None = None) -> DataFrame:
    """Every season snapshot through ``through`` in one job."""
    return backfill_dimension(
        stats, "player_id", "season", SEASON_FIELDS, "points_per_game", "player_name",
        through, since=since, **_SHAPE,
    )


def season_step(previous: DataFrame | None, stats: DataFrame, season: int) -> DataFrame:
    """Snapshot ``season`` from snapshot ``season - 1`` and that season's totals."""
    rollup = period_rollup(
        stats.where(F.col("season") == F.lit(season)), "player_id", "season", SEASON_FIELDS,
        "points_per_game", "player_name",
    )
    return cumulate_dimension(previous, rollup, "player_id", season, **_SHAPE)


def _newest_season(stats: DataFrame) -> int | None:
    return stats.agg(F.max("season")).first()[0]


def player_season_snapshots(spark: SparkSession, folder: str,
                            through: int | None = None) -> DataFrame:
    """Every player's cumulative snapshot for each season through ``through``
    (default: the newest season with a line)."""
    stats = season_facts(spark, folder)
    if through is None:
        through = _newest_season(stats) or 0
    return season_snapshots(stats, through)


def player_scoring_history(spark: SparkSession, folder: str,
                           through: int | None = None) -> DataFrame:
    """Type-2 history of (scoring_class, is_active) per player, bounds inclusive."""
    stats = season_facts(spark, folder)
    if through is None:
        through = _newest_season(stats) or 0
    snaps = season_snapshots(stats, through)
    return scd2_history(snaps, "player_id", "current_season", TRACKED, through,
                        name_col="player_name").select(
        "player_name", "player_id", "scoring_class", "is_active",
        F.col("start_year").alias("start_season"), F.col("end_year").alias("end_season"),
    )
