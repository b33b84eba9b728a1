"""Denormalised fact tables from detail lines and their headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.text import clock_minutes, marker_flags
from cumulus.operators.dedup import deduplicate
from cumulus.sources.schemas import BOX_SCORE_COUNTS

GRAIN = ["game_id", "team_id", "player_id"]


def best_line_order() -> list[Column]:
    """Among repeated box score lines, the greatest points first, then a total order."""
    rest = [c for c in ["team_abbreviation", "player_name", "start_position", "comment", "min",
                        *BOX_SCORE_COUNTS] if c != "pts"]
    return [F.col("pts").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]]


def build_game_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """One row per (game, team, player): line attributes plus game date and season.

    Lines without a game are dropped (inner join).  Repeated lines collapse to
    the one with the greatest points.  ``dim_is_playing_at_home`` compares the
    team to the home team; absence flags come from markers in ``comment``;
    ``m_minutes`` parses ``min``.
    """
    g = games.select("game_id", "game_date_est", "season", "home_team_id")
    lines = deduplicate(details, GRAIN, best_line_order())
    j = lines.join(g, "game_id", "inner")
    return j.select(
        F.col("game_id").alias("dim_game_id"),
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        *marker_flags("comment"),
        clock_minutes("min").alias("m_minutes"),
        *[
            F.col(f"`{c}`").alias(f"m_{'turnovers' if c == 'TO' else c}")
            for c in BOX_SCORE_COUNTS
        ],
    )


def line_issue(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing rule, NULL when every rule passes.

    A rule is a column that is true when the line is wrong; a NULL result
    (a rule over a NULL value) does not fail.
    """
    out = None
    for name, failing in rules:
        cond = F.coalesce(failing, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
