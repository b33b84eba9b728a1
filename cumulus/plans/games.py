"""Basketball and device models: fact table, deduplication and season reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.text import has_any_marker
from cumulus.operators.dedup import deduplicate
from cumulus.operators.facts import GRAIN, best_line_order, build_game_fact
from cumulus.plans.warehouse import Warehouse
from cumulus.session import new_run_dir
from cumulus.sources.readers import read_source
from cumulus.sources.schemas import GAME_DETAILS


def _warehouse(spark: SparkSession, name: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, name))


def fct_game_details(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build, check and store the player-game fact table, partitioned by season.

    A rerun writes a new committed version, so it replaces and never appends.
    """
    wh = _warehouse(spark, "fct_game_details", warehouse)
    fact = build_game_fact(read_source(spark, folder, "game_details"),
                           read_source(spark, folder, "games"))
    wh.fct_game_details.replace(fact)
    return wh.fct_game_details.read()


def game_details_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One whole box score line per (game, team, player)."""
    return deduplicate(read_source(spark, folder, "game_details"), GRAIN, best_line_order())


def web_events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One whole request per (user, device, event time text); NULLs group together."""
    return deduplicate(read_source(spark, folder, "web_events"),
                       ["user_id", "device_id", "event_time"])


def devices_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One whole device listing per device, browser and browser version."""
    return deduplicate(
        read_source(spark, folder, "devices"),
        ["device_id", "browser_type", "browser_version_major", "browser_version_minor",
         "browser_version_patch"],
    )


def scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Box score lines of known games, one per (game, team, player), with season.

    Of repeated lines the one with the greatest points is kept.
    """
    lines = deduplicate(read_source(spark, folder, "game_details"), GRAIN, best_line_order())
    games = read_source(spark, folder, "games").select("game_id", "season")
    return lines.join(games, "game_id")


def player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and season: games, played, absent, points and points per game."""
    lines = scored_lines(spark, folder)
    played = F.col("min").isNotNull() & ~has_any_marker("comment")
    agg = lines.groupBy("player_id", "season").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(played, F.lit(1))).alias("played"),
        F.sum("pts").alias("total_points"),
    )
    return agg.select(
        "player_id", "season", "player_name",
        F.col("games").cast("bigint"),
        F.col("played").cast("bigint"),
        (F.col("games") - F.col("played")).cast("bigint").alias("absent"),
        F.col("total_points").cast("bigint"),
        F.when(F.col("played") > 0, F.col("total_points") / F.col("played")).alias("points_per_game"),
    )


def top_scorers_by_season(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` scorers of each season, every player tied at the cut included.

    ``rank() <= top`` is planned as a group limit before the shuffle, so only
    the leading players of each partition move to the season's task.
    """
    lines = scored_lines(spark, folder)
    totals = lines.groupBy("season", "player_id").agg(
        F.sum("pts").alias("total_points"), F.max("player_name").alias("player_name")
    ).where(F.col("total_points").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("total_points").desc())
    return totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top).select(
        "season", "player_id", "player_name",
        F.col("total_points").cast("bigint"), F.col("rank").cast("int"),
    )


def _decided_games(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "games").where(F.col("home_team_wins").isNotNull())


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Wins and losses per team and season, split by home and away."""
    g = _decided_games(spark, folder)
    home_win = F.col("home_team_wins") == 1
    sides = g.select(
        "season",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home"),
                     home_win.alias("win")),
            F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("home"),
                     (~home_win).alias("win")),
        )).alias("s"),
    ).select("season", "s.*")
    agg = sides.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("win"), 1)).alias("wins"),
        F.count(F.when(F.col("win") & F.col("home"), 1)).alias("home_wins"),
        F.count(F.when(F.col("win") & ~F.col("home"), 1)).alias("away_wins"),
    )
    return agg.select(
        "team_id", "season",
        F.col("games").cast("bigint"), F.col("wins").cast("bigint"),
        (F.col("games") - F.col("wins")).cast("bigint").alias("losses"),
        F.col("home_wins").cast("bigint"), F.col("away_wins").cast("bigint"),
        (F.col("wins") / F.col("games")).alias("win_pct"),
    )


def home_win_rate_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Share of decided games won by the home team, per season."""
    g = _decided_games(spark, folder)
    agg = g.groupBy("season").agg(
        F.count(F.lit(1)).alias("decided_games"),
        F.count(F.when(F.col("home_team_wins") == 1, 1)).alias("home_wins"),
    )
    return agg.select(
        "season", F.col("decided_games").cast("bigint"), F.col("home_wins").cast("bigint"),
        (F.col("home_wins") / F.col("decided_games")).alias("home_win_rate"),
    )


def orphan_game_details(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Lines whose game is NULL or unknown: stored whole, reported per key."""
    wh = _warehouse(spark, "orphan_game_details", warehouse)
    lines = read_source(spark, folder, "game_details")
    games = read_source(spark, folder, "games").select("game_id")
    orphans = lines.join(games, "game_id", "left_anti")
    quarantine = wh.quarantine("orphan_game_details", GAME_DETAILS)
    quarantine.replace(orphans)
    return quarantine.read().groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("lines"))


def team_form_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and current winning and losing streaks per team and season.

    A team's games, home and away, follow one another by date and then game id.
    """
    home_win = F.col("home_team_wins") == 1
    sides = _decided_games(spark, folder).where("home_team_id != visitor_team_id").select(
        "season", "game_date_est", "game_id",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), home_win.alias("win")),
            F.struct(F.col("visitor_team_id").alias("team_id"), (~home_win).alias("win")),
        )))
    order = [F.col("game_date_est"), F.col("game_id")]
    season = Window.partitionBy("team_id", "season")
    numbered = sides.select(
        "team_id", "season", "win",
        F.row_number().over(season.orderBy(*order)).alias("n"),
        F.row_number().over(Window.partitionBy("team_id", "season", "win").orderBy(*order)).alias("m"))
    # Within a streak both numbers rise together.
    streaks = numbered.groupBy("team_id", "season", "win", (F.col("n") - F.col("m")).alias("streak")).agg(
        F.count(F.lit(1)).alias("length"), F.max("n").alias("last"))
    longest = lambda won: F.coalesce(F.max(F.when(F.col("win") == won, F.col("length"))), F.lit(0)).cast("bigint")
    latest = F.max_by(F.struct("win", "length"), "last")
    current = lambda won: F.when(latest["win"] == won, latest["length"]).otherwise(0).cast("bigint")
    return streaks.groupBy("team_id", "season").agg(
        longest(True).alias("longest_win_streak"), longest(False).alias("longest_loss_streak"),
        current(True).alias("current_win_streak"), current(False).alias("current_loss_streak"))
