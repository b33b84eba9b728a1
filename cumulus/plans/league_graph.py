"""The league as a property graph: game, player and team vertices; plays_in,
plays_on, shares_team and plays_against edges; components and PageRank.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.dedup import deduplicate
from cumulus.operators.graph import (
    connected_components,
    edges,
    pagerank,
    vertex_type_counts as count_by_type,
    vertices,
)
from cumulus.plans.warehouse import Warehouse
from cumulus.session import new_run_dir
from cumulus.sources.readers import read_source
from cumulus.sources.schemas import EDGE_KEY, EDGE_TYPES, VERTEX_TYPES
from cumulus.tables import AppendTable, KeyViolation, assert_keys


def _warehouse(spark: SparkSession, name: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_dir(spark, name))


# -- builders -------------------------------------------------------------------
def game_vertex_rows(games: DataFrame) -> DataFrame:
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(
        F.col("visitor_team_id")
    )
    return vertices(games, F.col("game_id"), "game",
                    {"pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"),
                     "winning_team": winner})


def player_vertex_rows(details: DataFrame) -> DataFrame:
    per_player = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.sort_array(F.collect_set("team_id")).alias("teams"),
    )
    return vertices(per_player, F.col("player_id"), "player",
                    {c: F.col(c) for c in ["player_name", "number_of_games", "total_points",
                                           "teams"]})


def team_vertex_rows(teams: DataFrame) -> DataFrame:
    one = deduplicate(teams, ["team_id"])
    return vertices(one, F.col("team_id"), "team",
                    {"abbreviation": F.col("abbreviation"), "nickname": F.col("nickname"),
                     "city": F.col("city"), "arena": F.col("arena"),
                     "year_founded": F.col("yearfounded")})


def player_game_lines(details: DataFrame) -> DataFrame:
    """One line per (player, game); of differing lines the lowest team id, then
    a total order, is kept."""
    return deduplicate(details, ["player_id", "game_id"])


def plays_in_rows(details: DataFrame) -> DataFrame:
    lines = player_game_lines(details)
    return edges(lines, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in",
                 {c: F.col(c) for c in ["start_position", "pts", "team_id", "team_abbreviation"]})


def plays_on_rows(details: DataFrame) -> DataFrame:
    per = details.select("player_id", "team_id", "game_id").distinct().groupBy(
        "player_id", "team_id").agg(F.count(F.lit(1)).alias("num_games"))
    return edges(per, F.col("player_id"), "player", F.col("team_id"), "team", "plays_on",
                 {"num_games": F.col("num_games")})


def player_game_points(details: DataFrame) -> DataFrame:
    """One ``(player_id, game_id, team_id, pts)`` row per player and game.

    Of differing lines the lowest team id is kept, and of that team's lines
    the greatest points (as in the fact table).  Two hash aggregations over
    four columns, both with map-side partial aggregation: the scan reads only
    those columns and repeated lines are folded before they move.
    """
    per_team = details.groupBy("player_id", "game_id", "team_id").agg(F.max("pts").alias("pts"))
    return per_team.groupBy("player_id", "game_id").agg(
        F.min("team_id").alias("team_id"), F.min_by("pts", "team_id").alias("pts")
    )


def player_pairs(details: DataFrame, same_team: bool) -> DataFrame:
    """Ordered pairs of distinct players in common games, with games and points.

    Lines are first cut to one per (player, game).  Teammates join on
    (game, team); opponents join on game with different teams.  The pairs are
    the requested output, not a step towards it: only the players of one game
    meet in a task, and the count and sums are folded partially right after
    the join, so repeated meetings move as one row per task.
    """
    lines = player_game_points(details)
    a = lines.select(*[F.col(c).alias(f"a_{c}") for c in lines.columns])
    b = lines.select(*[F.col(c).alias(f"b_{c}") for c in lines.columns])
    cond = (F.col("a_game_id") == F.col("b_game_id")) & (F.col("a_player_id") != F.col("b_player_id"))
    if same_team:
        cond = cond & (F.col("a_team_id") == F.col("b_team_id"))
    else:
        cond = cond & (F.col("a_team_id") != F.col("b_team_id"))
    met = a.join(b, cond)
    return met.groupBy("a_player_id", "b_player_id").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("a_pts").alias("subject_points"),
        F.sum("b_pts").alias("object_points"),
    )


def pair_edge_rows(details: DataFrame, same_team: bool) -> DataFrame:
    pairs = player_pairs(details, same_team)
    return edges(pairs, F.col("a_player_id"), "player", F.col("b_player_id"), "player",
                 "shares_team" if same_team else "plays_against",
                 {c: F.col(c) for c in ["num_games", "subject_points", "object_points"]})


# -- stored writes --------------------------------------------------------------
def _append(table: AppendTable, rows: DataFrame, kind: str, kinds: list[str], keys: list[str]) -> DataFrame:
    """Check the keys and the type of new rows, append them, and return them as stored.

    The rows are computed once and kept for the check and the write; the
    table is then read back for their types only.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        types = [r[0] for r in rows.select(kind).distinct().collect()]
        if not set(types) <= set(kinds):
            raise KeyViolation(f"{kind} outside {kinds}: {types}")
        assert_keys(rows.unionByName(table.read().where(F.col(kind).isin(types))), keys, table.path)
        table.append(rows)
    finally:
        rows.unpersist()
    return table.read().where(F.col(kind).isin(types))


def append_vertices(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append vertices after checking (identifier, type); returns those of their types."""
    return _append(wh.vertices, rows, "type", VERTEX_TYPES, ["identifier", "type"])


def append_edges(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append edges after checking the five key columns; returns those of their types."""
    return _append(wh.edges, rows, "edge_type", EDGE_TYPES, EDGE_KEY)


def game_vertices(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append one ``game`` vertex per game with its score and winner."""
    wh = _warehouse(spark, "game_vertices", warehouse)
    return append_vertices(wh, game_vertex_rows(read_source(spark, folder, "games")))


def player_vertices(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append one ``player`` vertex per player with name, games, points and teams."""
    wh = _warehouse(spark, "player_vertices", warehouse)
    return append_vertices(wh, player_vertex_rows(read_source(spark, folder, "game_details")))


def team_vertices(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append one ``team`` vertex per team from one of its listings."""
    wh = _warehouse(spark, "team_vertices", warehouse)
    return append_vertices(wh, team_vertex_rows(read_source(spark, folder, "teams")))


def vertex_type_counts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write game, player and team vertices, then count the stored vertices by type."""
    wh = _warehouse(spark, "vertex_type_counts", warehouse)
    append_vertices(wh, game_vertex_rows(read_source(spark, folder, "games")))
    append_vertices(wh, player_vertex_rows(read_source(spark, folder, "game_details")))
    append_vertices(wh, team_vertex_rows(read_source(spark, folder, "teams")))
    return count_by_type(wh.vertices.read()).select(
        "type", F.col("vertices").cast("bigint"))


def plays_in_edges(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append one player-to-game edge per (player, game)."""
    wh = _warehouse(spark, "plays_in_edges", warehouse)
    return append_edges(wh, plays_in_rows(read_source(spark, folder, "game_details")))


def plays_on_edges(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append one player-to-team edge per (player, team) with its number of games."""
    wh = _warehouse(spark, "plays_on_edges", warehouse)
    return append_edges(wh, plays_on_rows(read_source(spark, folder, "game_details")))


def shares_team_edges(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append teammate edges, both directions, with common games and points."""
    wh = _warehouse(spark, "shares_team_edges", warehouse)
    return append_edges(wh, pair_edge_rows(read_source(spark, folder, "game_details"), True))


def plays_against_edges(spark: SparkSession, folder: str,
                        warehouse: str | None = None) -> DataFrame:
    """Append opponent edges, both directions, with common games and points."""
    wh = _warehouse(spark, "plays_against_edges", warehouse)
    return append_edges(wh, pair_edge_rows(read_source(spark, folder, "game_details"), False))


def teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of players linked by playing for one team in one game."""
    d = read_source(spark, folder, "game_details")
    links = d.select("player_id", F.struct("game_id", "team_id").alias("side"))
    return connected_components(links, "player_id", "side").select(
        "player_id", F.col("component_id").cast("bigint"))


def player_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank over the opponent graph (one link per ordered pair of opponents).

    A player listed for both teams of a game faced the players of either.
    """
    d = read_source(spark, folder, "game_details").where("player_id is not null")
    sides = d.select("game_id", "team_id", "player_id").distinct()
    faced = sides.select("game_id", F.col("team_id").alias("_other"), F.col("player_id").alias("dst"))
    pairs = (
        sides.withColumnRenamed("player_id", "src").join(faced, "game_id")
        .where("team_id != _other and src != dst").select("src", "dst").distinct()
    )
    return pagerank(d.select(F.col("player_id").alias("node")), pairs, "node").select(
        F.col("node").alias("player_id"), F.col("rank").cast("double"))


def graph_edge_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """plays_in edges whose player or game vertex is missing."""
    games = read_source(spark, folder, "games")
    details = read_source(spark, folder, "game_details")
    game_ids = game_vertex_rows(games).select(F.col("identifier").alias("object_identifier"),
                                              F.lit(True).alias("_game"))
    player_ids = player_vertex_rows(details).select(
        F.col("identifier").alias("subject_identifier"), F.lit(True).alias("_player"))
    e = details.select(F.col("player_id").cast("string").alias("subject_identifier"),
                       F.col("game_id").cast("string").alias("object_identifier")).distinct()
    j = e.join(game_ids, "object_identifier", "left").join(player_ids, "subject_identifier", "left")
    missing = (
        F.when(F.col("_game").isNull() & F.col("_player").isNull(), F.lit("both"))
        .when(F.col("_game").isNull(), F.lit("object"))
        .when(F.col("_player").isNull(), F.lit("subject"))
    )
    return j.select("subject_identifier", "object_identifier", missing.alias("missing")).where(
        F.col("missing").isNotNull())
